"""Running sums, last values and as-of lookups against plain loops, with one group that holds most rows."""

import random

import pytest
from pyspark.sql import functions as F

from strata.operators.running import as_of, last_before, running_sum


@pytest.fixture(scope="module")
def made():
    rng = random.Random(5)
    return [(i, rng.choice(["hot"] * 8 + ["a", None]), rng.choice([None, *range(300)]), rng.choice([None, *range(9)])) for i in range(4000)]


def walk(rows):
    """Per id: the sum and the last known value ahead of it in its group."""
    out, sums, last = {}, {}, {}
    for i, key, at, value in sorted(rows, key=lambda r: (r[2] is not None, r[2] or 0, r[0])):
        out[i] = (sums.get(key, 0), last.get(key))
        sums[key] = sums.get(key, 0) + (value or 0)
        last[key] = last.get(key) if value is None else value
    return out


def test_sums_and_last_values_of_a_hot_group(spark, made):
    df = spark.createDataFrame(made, "id long, k string, at int, v int")
    want = walk(made)
    sums = running_sum(df, ["k"], ["at", "id"], "v", "s")
    assert {r.id: r.s for r in sums.collect()} == {i: s for i, (s, _) in want.items()}
    last = last_before(df, ["k"], ["at", "id"], "v", "l")
    assert {r.id: r.l for r in last.collect()} == {i: x for i, (_, x) in want.items()}


def test_positions_without_groups_and_empty_tables(spark, made):
    df = spark.createDataFrame(made, "id long, k string, at int, v int")
    assert sorted((r.id, r.n) for r in running_sum(df, [], ["id"], F.lit(1), "n").collect()) == [(i, i) for i in range(len(made))]
    assert running_sum(df.limit(0), ["k"], ["id"], "v", "n").count() == 0


def test_as_of_equals_a_search_through_the_history(spark, made):
    asks = [r for r in made if r[2] is not None]
    history = [(k, at * 3 % 280, f"{k}{at}") for k in ("hot", "a", None) for at in range(0, 280, 7)]
    got = as_of(spark.createDataFrame(asks, "id long, k string, at int, v int"), spark.createDataFrame(history, "k string, since int, x string"),
                ["k"], "at", "since", "x", "held")
    assert got.columns == ["id", "k", "at", "v", "held"]
    for r in got.collect():
        known = [(since, x) for k, since, x in history if k == r.k and since <= r.at]
        assert r.held == (max(known)[1] if known else None)
