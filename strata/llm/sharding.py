"""Shuffling documents into shards, larger than any one machine's memory.

A two-pass external shuffle.  The first pass scatters documents into buckets
small enough for one task's memory, by seeded hashes of their ids.  The second
puts each bucket in a random order by a Fisher-Yates shuffle and writes it.  As
the scatter is uniform and the buckets of a shard are independent, a shard read
from slot 0 on is in random order.

The id and the number of shards alone decide a document's shard, by jump
consistent hashing: with one shard more, documents move only into the new one.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import configure, scratch_path

ADDED = ["shard", "slot", "grown_shard"]


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key; raising ``shards`` by one moves 1/(shards + 1) of the keys, all to the new shard."""
    key = keys.astype(np.int64).view(np.uint64).copy()
    shard, ahead = np.zeros(key.size, np.int64), np.zeros(key.size, np.int64)
    moving = np.arange(key.size)
    while moving.size:
        shard[moving] = ahead[moving]
        key[moving] = key[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = 2.0**31 / ((key[moving] >> np.uint64(33)).astype(float) + 1)
        ahead[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard.astype(np.int32)


@lru_cache(maxsize=4)
def shuffled(seed: int, bucket: int, rows: int) -> np.ndarray:
    """A Fisher-Yates shuffle of the bucket's row numbers."""
    return np.random.default_rng([seed, bucket]).permutation(rows)


def _shard_of(key: Column, shards: int) -> Column:
    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return shard(key)


def write_shards(spark: SparkSession, docs: DataFrame, path: str, shards: int, doc_id: str = "doc_id",
                 text: str = "text", seed: int = 0, bucket_bytes: int = 64 << 20) -> None:
    """Write the documents to ``path``, one folder for each shard, in random order.

    All columns are kept; shard, slot (gapless from 0 within the shard) and
    grown_shard (the shard if there were one more) are added and replace input
    columns of those names.  Repeated ids share a shard, as do all null ids; null
    and empty texts are documents like others.  An empty table writes no rows.

    One number per bucket, a row count, reaches the driver.
    """
    configure(spark)
    docs = docs.drop(*ADDED)
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)))).first()[0] or 0
    parts = max(1, math.ceil(size / shards / bucket_bytes))
    key = F.xxhash64(F.lit(seed), F.col(doc_id))
    # The second hash deals a shard's documents over its buckets, whatever the first decided.
    bucket = F.col("shard") * parts + F.pmod(F.xxhash64(F.lit(seed + 1), F.col(doc_id)), F.lit(parts)).cast("int")
    counts = np.zeros(shards * parts, np.int64)
    found = docs.select(_shard_of(key, shards).alias("shard"), doc_id).groupBy(bucket.alias("b")).count().toPandas()
    counts[found["b"].to_numpy(np.int64)] = found["count"].to_numpy(np.int64)
    by_shard = counts.reshape(shards, parts)
    first_slots = (by_shard.cumsum(axis=1) - by_shard).ravel()
    sizes = spark.sparkContext.broadcast((counts, first_slots))

    @F.pandas_udf("long")
    def slot(buckets: pd.Series, numbers: pd.Series) -> pd.Series:
        counts, first_slots = sizes.value
        bucket, number = buckets.to_numpy(), numbers.to_numpy()
        out = np.empty(bucket.size, np.int64)
        for b in np.unique(bucket).tolist():
            mine = bucket == b
            out[mine] = first_slots[b] + shuffled(seed, b, int(counts[b]))[number[mine]]
        return pd.Series(out)

    names = [c for c in docs.columns]
    scattered = (docs.withColumns({"shard": _shard_of(key, shards), "grown_shard": _shard_of(key, shards + 1)})
                 .withColumn("_bucket", bucket).repartitionById(shards * parts, F.col("_bucket")))
    # A fixed order to number from, so that a task run again gives each row the same slot.
    order = Window.partitionBy("_bucket").orderBy(F.xxhash64(F.lit(seed + 2), F.col(doc_id)), doc_id, F.xxhash64(text))
    numbered = scattered.withColumn("_number", F.row_number().over(order) - 1)
    (numbered.withColumn("slot", slot("_bucket", "_number")).sortWithinPartitions("shard", "slot")
     .select(*names, "slot", "grown_shard", "shard").write.partitionBy("shard").parquet(path))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, shards: int, **options) -> DataFrame:
    """The documents as ``write_shards`` stores them, in a new folder below the shared checkpoint folder."""
    path = scratch_path(spark, "shards")
    write_shards(spark, docs, path, shards, **options)
    kept = docs.drop(*ADDED)
    return spark.read.schema(kept.withColumns({"slot": F.lit(0).cast("long"), "grown_shard": F.lit(0),
                                               "shard": F.lit(0)}).schema).parquet(path)
