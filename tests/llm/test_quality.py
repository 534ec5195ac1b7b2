"""Quality rules: counts against a brute-force version, verdicts on made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import quality as Q


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated)]


rng = random.Random(4)
ODD = [None, "", " \t\n", "a", "a b", "a b c", "a b c a b c", "a a a", "a a a a", "x\n\nx\n \ny\nx", "\x0b\x0cÉ中😀 #*$%&|<> \x85 \xa0b",
       "no end\n", "w " * 30_000, *(" ".join(rng.choices("abcd", k=n)) for n in range(3, 60, 3)),
       *("\n".join(rng.choices(["a b", "c", " ", "c d e f", ""], k=12)) for _ in range(20))]


def test_counts_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD + ODD[:3])], "doc_id long, text string, lang string")
    docs = docs.withColumn("n_words", F.lit("old"))
    got = sorted(Q.score_quality(spark, docs).select("doc_id", *Q.COUNTS, "base_failed").collect())
    expected = [counts(t) for t in ODD + ODD[:3]]
    assert [list(r)[1:-1] for r in got] == expected
    assert [r.base_failed for r in got] == [c[0] < 50 or 100 * c[4] > 50 * c[0] for c in expected]


def test_only_texts_unlike_their_language_go(spark):
    """Made-up prose, with a table, a shouted and a symbol-laden text among it."""
    def prose(n):
        return " ".join(rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < 0.4 else
                        "".join(rng.choices("aeinrstol", k=rng.randint(3, 9))) for _ in range(n)) + "."
    plain = [prose(rng.randint(60, 400)) for _ in range(200)]
    bad = [prose(200).upper(), re.sub(" ", " &&& %%% ", prose(150)),
           " | ".join("".join(rng.choices("aeinrst", k=8)) for _ in range(200))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(plain + bad)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in Q.score_quality(spark, docs).collect()}
    assert [i for i, k in kept.items() if not k] == [200, 201, 202]


@pytest.mark.parametrize("a, b, distance", [("array(1D, 1D)", "array(2D, 2D)", 0), ("array(1D, 0D)", "array(0D, 3D)", 1),
                                            ("array(1D, 1D)", "array(1D, 0D)", 0.5579230452841438)])
def test_distance(spark, a, b, distance):
    got = spark.sql(f"SELECT {a} AS a, {b} AS b").select(Q.js_distance("a", "b")).first()[0]
    assert got == pytest.approx(distance, abs=1e-9)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert Q.score_quality(spark, docs).count() == 0
