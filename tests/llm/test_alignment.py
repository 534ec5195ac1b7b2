"""Token alignment against a plain walk over both token lists."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import alignment as A, jobs


def byte_letters():
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@pytest.fixture(scope="module")
def encode():
    folder, letters = os.environ["TOKENIZER_DIR"], byte_letters()
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def both(text):
        if not text:
            return [], []
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = [(i, A.piece_bytes(b.id_to_piece(i))) for i in b.encode(text)]
        whole = (" " + text).encode()
        same = all(b"".join(x for _, x in side) == whole for side in (left, right))
        return (left, right) if same else ([], [])
    return both


def expected(texts, encode):
    found = []
    for text in texts:
        sides = encode(text)
        spans = []
        for side in sides:
            at, out = 0, []
            for i, token in side:
                out.append((i, at, at + len(token)))
                at += len(token)
            spans.append(out)
        a, b = spans
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        at_end = {e: j for j, _, e in b}
        links = [(i, at_end[e]) for i, _, e in a if e in at_end]
        groups, rest = [], [list(reversed(side)) for side in spans]
        for end in ends:
            group = [[], []]
            for ids, side in zip(group, rest):
                while side and side[-1][2] <= end:
                    ids.append(str(side.pop()[0]))
            groups.append("|".join(map(",".join, group)))
        crossing = sum(s < e2 and s2 < e for _, s, e in a for _, s2, e2 in b) if len(a) < 100 else None
        found.append((len(a), len(b), len(ends), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "", crossing))
    counts = Counter(pair for f in found for pair in f[3])
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [(a, b, n, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups, crossing)
            for a, b, n, links, groups, crossing in found]


ODD = [None, "", " ", "a", "<|endoftext|> and </s>", "naïve café, 東京 😀", "▁ a low line", "tab\tand\r\nbreak", "x" * 3000,
       "two  blanks   here", "\x00 zero", "é and  ", "a", "The end. The end. The end."]


def test_odd_texts_and_copies(spark, encode):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, pairs int")
    got = {r.doc_id: tuple(r)[1:] for r in A.score_links(spark, A.align(spark, docs)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps").collect()}
    for i, want in enumerate(expected(ODD, encode)):
        assert got[i][:7] == want[:7] and want[7] in (None, got[i][7]), ODD[i]


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_whole_tables_equal_a_plain_walk(spark, data_root, table, encode):
    folder = os.path.join(data_root, table)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = Counter((r.doc_id, *w[:7]) for r, w in zip(docs, expected([r.text for r in docs], encode)))
    assert Counter(tuple(r)[:8] for r in jobs.run_align_tokenizers(spark, folder).collect()) == want


def test_every_link_is_among_the_linkable_pairs():
    assert A.linkable_pairs([b"ab", b"b"], [b"b", b"cab", b"a"]).tolist() == [0, 1, 3, 4]


def test_an_empty_table_gives_no_rows(spark):
    assert A.score_links(spark, A.align(spark, spark.createDataFrame([], "doc_id long, text string"))).count() == 0
