"""Shards: every row once, gapless random slots, and stable shards when one is added."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import sharding as S


def test_one_more_shard_takes_rows_only_into_itself():
    keys = np.random.default_rng(1).integers(-2**63, 2**63, 50_000)
    for n in range(1, 30):
        old, new = S.jump_hash(keys, n), S.jump_hash(keys, n + 1)
        assert ((old == new) | (new == n)).all()
        assert abs((old == 0).mean() - 1 / n) < 0.01


ODD = [(1, "a"), (1, "a"), (1, "b"), (None, "no id"), (None, None), (2, ""), (3, None), (4, "é" * 100_000)]


@pytest.mark.parametrize("bucket_bytes", [64 << 20, 2_000])
def test_rows_round_trip_with_gapless_slots(spark, bucket_bytes):
    many = [(i, "x" * (i % 50)) for i in range(100, 1100)]
    docs = spark.createDataFrame(ODD + many, "doc_id long, text string").withColumn("slot", F.lit("mine"))
    out = S.shuffle_into_shards(spark, docs, 5, bucket_bytes=bucket_bytes).toPandas()
    key = lambda r: (r[0] or -1, r[1] or "", r[1] is None)
    rows = [(None if i != i else int(i), t) for i, t in zip(out.doc_id, out.text)]
    assert sorted(rows, key=key) == sorted(ODD + many, key=key)
    for _, shard in out.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        if len(shard) > 50:
            ids = shard.sort_values("slot").doc_id.dropna().to_numpy()
            assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.35
    assert out[out.doc_id == 1]["shard"].nunique() == 1
    assert ((out["shard"] == out.grown_shard) | (out.grown_shard == 5)).all()


def test_the_same_seed_gives_the_same_slots(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.hex("id").alias("text"))
    a = S.shuffle_into_shards(spark, docs, 3, seed=7).select("doc_id", "shard", "slot")
    b = S.shuffle_into_shards(spark, docs.repartition(5), 3, seed=7).select("doc_id", "shard", "slot")
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_an_empty_table_writes_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    S.write_shards(spark, docs, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out", 4)
    assert S.shuffle_into_shards(spark, docs, 4).count() == 0
