"""URL filters against plain string checks and regular expressions."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm import urls as U
from strata.llm.jobs import CRAWL_RULES


def as_regex(pattern):
    out = ""
    for token in re.findall(r"\*\*|\\.|.", pattern, re.S):
        out += {"**": "(?s:.)*", "*": "[^/]*", "?": "[^/]"}.get(token, re.escape(token[-1]))
    return re.compile(out)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab/.*?\\", min_size=1, max_size=90), min_size=1, max_size=5),
       st.lists(st.text("ab/.*", max_size=12), min_size=1, max_size=8))
def test_automaton_matches_like_regular_expressions(patterns, texts):
    found = U.Automaton(patterns).matches([t.encode() for t in texts])
    expected = [[bool(as_regex(p).fullmatch(t)) for p in patterns] for t in texts]
    assert found.tolist() == expected


def plain(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


URLS = [None, "", "no scheme", "http://Example.ORG/es/1", "https://a.example.org/en/12?x", "http://example.org/en/2",
        "http://example.org", "http://org/", "http://xorg/", "http://shop.com/fr/", "http://shop.com/de/#x",
        "http://shop.com/x.org/y", "http://shop.net/a://b.org/", "://x.org/es/", "http://x.com?/fr/", "HTTP://ÉX.com/de/",
        "http://example.org/es/" + "long/" * 20_000, "http:///org/", "http://shop.com/fr", "http://a.b\n.org/x"]


def test_verdicts_match_plain_checks_on_odd_rows(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS + URLS[3:5])], "page_id long, url string")
    pages = pages.withColumn("rule", F.lit("old"))
    got = [(r.host, r.path, r.rule, r.verdict) for r in U.judge(pages, CRAWL_RULES).collect()]
    assert got == [plain(u, CRAWL_RULES) for u in URLS + URLS[3:5]]
    assert U.judge(pages.limit(0), CRAWL_RULES).count() == 0


def test_unwanted_pages_are_blocked_unless_a_rule_allows_them(spark):
    pages = spark.createDataFrame([("http://a.net/x/setup.exe",), ("http://a.org/setup.exe",), ("http://win.casino/a",),
                                   ("http://a.net/casino/",)], "url string")
    assert [r.verdict for r in U.judge(pages, CRAWL_RULES).collect()] == ["block", "allow", "block", "allow"]
    assert [r.verdict for r in U.judge(pages, [], []).collect()] == ["allow"] * 4
