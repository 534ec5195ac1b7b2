"""SimHash groups against brute force on small rows."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import simhash as S


def slow_fingerprint(text, k=4):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace(
        "\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(fps, bits):
    label = list(range(len(fps)))
    changed = True
    while changed:
        changed = False
        for i in range(len(fps)):
            for j in range(len(fps)):
                if bin(fps[i] ^ fps[j]).count("1") <= bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_match_the_definition():
    for text in [None, "", " \t ", "One", "one two", "A b\tC d\ne F", "é É x y z", "a b c d " * 30]:
        assert S.fingerprint(text, 4) % 2**64 == slow_fingerprint(text)


@pytest.mark.parametrize("bits", [0, 1, 3, 4, 5])
def test_some_segment_always_differs_in_one_bit_at_most(bits):
    assert sum(w for _, w in S.segments(bits)) == 64
    masks, rng = S.variant_masks(bits), random.Random(bits)
    for _ in range(500):
        apart = sum(1 << b for b in rng.sample(range(64), bits))
        assert any(int(m) & apart == 0 for m in masks)


def clustered(rng, centres, members, flips):
    """Made-up fingerprints around a few centres."""
    out = set()
    for _ in range(centres):
        c = rng.getrandbits(64)
        for _ in range(members):
            f = c
            for b in rng.sample(range(64), rng.randint(0, flips)):
                f ^= 1 << b
            out.add(f)
    return sorted(out)


@pytest.mark.parametrize("block", [20_000, 25])
def test_links_connect_what_all_pairs_connect(spark, block):
    fps = clustered(random.Random(3), 6, 60, 4) + clustered(random.Random(4), 40, 3, 4)
    rows = [(int(np.uint64(f).view(np.int64)),) for f in fps]
    links = S.fingerprint_links(spark, spark.createDataFrame(rows, "fp long"), 4, block).collect()
    at = {r[0]: i for i, r in enumerate(rows)}
    assert all(bin((a ^ b) % 2**64).count("1") <= 4 for a, b in links)
    root = list(range(len(fps)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        x, y = find(at[a]), find(at[b])
        root[max(x, y)] = min(x, y)
    assert [find(i) for i in range(len(fps))] == slow_components(fps, 4)


ODD = [(5, "a b c d e f g"), (3, "a b c d e f g"), (None, "a b c d e f g"), (9, None), (8, "  "), (3, "a b c d e f g"),
       (7, "quite another text with other words"), (None, "only without an id here"), (10, "x" * 200_000)]


def test_odd_rows_keep_their_row_and_group(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("fp", F.lit(1)).withColumn("copies", F.lit(2))
    got = S.near_duplicates(spark, docs).collect()
    assert len(got) == len(ODD)
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [
        (-1, -1), (-1, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8), (10, 10)]
    kept = S.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 3, 7, 8, 10]


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert S.near_duplicates(spark, docs).count() == 0
    assert S.drop_near_duplicates(spark, docs).count() == 0
