"""Nearest vectors against brute force."""

import math

import numpy as np
import pytest

from strata.llm import topk as K


def brute_force(rows, every, k):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (i, q) in enumerate(usable):
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for n, (j, v) in enumerate(usable)
                            if n != at and len(v) == len(q))
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])]
    return sorted(out)


def test_results_equal_brute_force_on_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 0.2, 6).tolist()) for i in range(400)]
    rows += rows[5:60]                                    # repeated rows and ties
    rows += [(900, None), (910, [None] * 6), (920, [math.nan] + [0.1] * 5), (930, [math.inf] * 6), (None, [0.1] * 6),
             (940, [0.1, 0.2]), (941, [0.3, 0.2]), (950, []), (960, [0.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS rank", "2 AS score")
    got = K.nearest_vectors(spark, table.repartition(3), every=10, k=7, block_rows=100, pack_rows=10)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10, 7)


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_pruning_keeps_every_true_member(spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (30, 32))
    vectors = np.floor(200 * (centres[rng.integers(0, 30, 5000)] + rng.normal(0, spread, (5000, 32)))).astype(np.int64)
    segments, sizes = K.Segments(vectors), []
    for q in vectors[:40]:
        scores = vectors @ q
        possible = K.possible_members(segments, q, 10, len(vectors))
        sizes.append(len(possible))
        assert set(np.flatnonzero(scores > np.sort(scores)[-10])) <= set(possible)
        assert (scores[possible] >= np.sort(scores)[-10]).sum() == (scores >= np.sort(scores)[-10]).sum()
    assert np.mean(sizes) < 2500


def test_an_empty_table_gives_no_rows(spark):
    assert K.nearest_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>"), 100).count() == 0
