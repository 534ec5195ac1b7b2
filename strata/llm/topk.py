"""Exact nearest vectors by inner product from an impact-ordered index.

Vectors are cut into blocks.  In each block and dimension the vectors are
sorted by value and cut into posting segments of about equal value (a quantised
impact).  A query takes the segments of all dimensions in descending order of
what they can add to its score and adds each segment's least contribution to
its members.  It stops as soon as what is still unprocessed provably cannot lift
all but a few vectors into the best k.  Those few are scored exactly.

Queries are a stated set and meet every block, packed by the hundred, through an
equality join on the block's group.  Only the best k of each block are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import configure, stage_table

LEVELS = 24


class Segments:
    """The posting segments of a block of integer vectors (rows)."""

    def __init__(self, vectors: np.ndarray):
        n, self.dims = vectors.shape
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        dim, start, end, low, high = [], [], [], [], []
        for d in range(self.dims):
            values = vectors[self.order[d], d]
            step = (int(values[-1]) - int(values[0])) // LEVELS + 1
            cuts = np.flatnonzero(np.diff((values - values[0]) // step)) + 1
            first = np.concatenate(([0], cuts))
            last = np.append(cuts, n)
            dim += [d] * first.size
            start += first.tolist()
            end += last.tolist()
            low += values[first].tolist()
            high += values[last - 1].tolist()
        self.dim, self.start, self.end = np.array(dim, np.int64), start, end
        self.low, self.high = np.array(low, np.int64), np.array(high, np.int64)


def possible_members(segments: Segments, query: np.ndarray, k: int, rows: int) -> np.ndarray:
    """Rows that may be among the best ``k``; no true member is missing."""
    if not segments.dims or rows <= 4 * k:
        return np.arange(rows)
    weight = query[segments.dim]
    ends = np.stack((weight * segments.low, weight * segments.high))
    least, most = ends.min(0), ends.max(0)
    worst = np.full(segments.dims, np.iinfo(np.int64).max)
    np.minimum.at(worst, segments.dim, least)
    # Impacts count from each dimension's worst contribution, so none is negative.
    most, least = most - worst[segments.dim], least - worst[segments.dim]
    order = np.argsort(-most, kind="stable")
    # What a row can still gain: the width of the segments it was seen in, and in each dimension
    # the highest impact not yet processed.
    width = np.zeros(segments.dims, np.int64)
    np.maximum.at(width, segments.dim, most - least)
    ahead = np.zeros(segments.dims, np.int64)
    np.maximum.at(ahead, segments.dim, most)
    dims, impacts = segments.dim[order], most[order]
    by_dim = np.argsort(dims, kind="stable")
    following = np.zeros(order.size, np.int64)
    following[by_dim[:-1]] = np.where(dims[by_dim[1:]] == dims[by_dim[:-1]], impacts[by_dim[1:]], 0)
    gains = int(np.maximum(ahead, width).sum()) + np.cumsum(
        np.maximum(following, width[dims]) - np.maximum(impacts, width[dims]))
    dims, adds = dims.tolist(), least[order].tolist()
    score = np.zeros(rows, np.int64)
    checks = set(np.linspace(order.size // 2, order.size - 1, 6).astype(int).tolist())
    for i, s in enumerate(order.tolist()):
        if adds[i]:
            score[segments.order[dims[i], segments.start[s]:segments.end[s]]] += adds[i]
        if i in checks:
            possible = np.flatnonzero(score + gains[i] >= np.partition(score, rows - k)[rows - k])
            if possible.size <= max(2 * k, rows // 50) or i == order.size - 1:
                return possible
    return np.arange(rows)


def search(segments: Segments, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int,
           own: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the best ``k`` rows but ``own``, ties to smaller ids."""
    rows = possible_members(segments, query, k + (own is not None), len(ids))
    if own is not None:
        rows = rows[rows != own]
    scores = vectors[rows] @ query
    best = np.lexsort((ids[rows], -scores))[:k]
    return ids[rows[best]], scores[best]


def quantised(batch: pa.ListArray, scale: int) -> np.ndarray:
    """floor(scale * x) of each vector of a batch of equally long ones."""
    flat = batch.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).astype(np.int64).reshape(len(batch), -1)


def _usable(vector: str) -> Column:
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _blocks(batches: Iterator[pa.RecordBatch], scale: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Blocks of at most ``rows`` vectors of one length, numbered within the partition."""
    held: dict[int, list] = {}
    done = 0

    def block(dims: int) -> pa.RecordBatch:
        nonlocal done
        ids, vectors = (np.concatenate(x) for x in zip(*held.pop(dims)))
        done += 1
        return pa.RecordBatch.from_arrays(
            [pa.array([part * (1 << 32) + done]), pa.array([dims], pa.int32()),
             pa.array([ids.tobytes()]), pa.array([vectors.tobytes()])], names=["block", "dims", "ids", "vectors"])

    for batch in batches:
        part = batch.column(0)[0].as_py() if len(batch) else 0
        lengths = batch.column(2).value_lengths().to_numpy()
        for dims in np.unique(lengths).tolist():
            mine = batch.filter(pa.array(lengths == dims))
            for at in range(0, len(mine), rows):
                some = mine.slice(at, rows)
                held.setdefault(dims, []).append((some.column(1).to_numpy(), quantised(some.column(2), scale)))
                if sum(len(ids) for ids, _ in held[dims]) >= rows:
                    yield block(dims)
    for dims in list(held):
        yield block(dims)


def _query_packs(batches: Iterator[pa.RecordBatch], every: int) -> Iterator[pa.RecordBatch]:
    """The queries of each block: their ids, rows and vectors."""
    for batch in batches:
        for block, dims, ids, vectors in zip(*(c.to_pylist() for c in batch.columns)):
            ids = np.frombuffer(ids, np.int64)
            asked = np.flatnonzero(ids % every == 0)
            if asked.size:
                vectors = np.frombuffer(vectors, np.int64).reshape(ids.size, dims)[asked]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(asked.size, block)), pa.array(np.full(asked.size, dims, np.int32)),
                     pa.array(asked), pa.array(ids[asked]), pa.array([v.tobytes() for v in vectors], pa.binary())],
                    names=["home", "dims", "row", "query_id", "query"])


def _search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best rows of one block for each query of a pack."""
    known, index = None, None
    for batch in batches:
        for block, dims, ids, vectors, asked in zip(*(c.to_pylist() for c in batch.columns)):
            if block != known:
                ids = np.frombuffer(ids, np.int64)
                vectors = np.frombuffer(vectors, np.int64).reshape(ids.size, dims)
                known, index = block, (Segments(vectors), vectors, ids)
            for q in asked:
                found, scores = search(*index, np.frombuffer(q["query"], np.int64), k,
                                       q["row"] if q["home"] == block else None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(found.size, q["home"])), pa.array(np.full(found.size, q["row"])),
                     pa.array(np.full(found.size, q["query_id"])), pa.array(found), pa.array(scores)],
                    names=["home", "row", "query_id", "vec_id", "score"])


def nearest_vectors(spark: SparkSession, vectors: DataFrame, every: int, k: int = 10, vec_id: str = "vec_id",
                    vector: str = "embedding", scale: int = 1024, block_rows: int = 16_384,
                    pack_rows: int = 256) -> DataFrame:
    """For each vector whose id is divisible by ``every``: its ``k`` highest scores among all other rows.

    Gives query_id, rank (from 1), vec_id and score, the inner product of the
    vectors' components as floor(scale * x); ties go to smaller ids, and a query
    with fewer than ``k`` other rows returns them all.  Vectors that are null or
    hold null or non-finite components take no part, nor do null ids; vectors
    meet only those of their own length.  A repeated row is a row of its own: it
    can be found, and asks for itself.  An empty table gives an empty result.
    """
    configure(spark)
    usable = vectors.select(F.spark_partition_id().alias("part"), F.col(vec_id).cast("long").alias("id"),
                            F.col(vector).alias("vector")).where(F.col("id").isNotNull() & _usable("vector"))
    blocks = stage_table(spark, usable.mapInArrow(lambda it: _blocks(it, scale, block_rows),
                                                  "block long, dims int, ids binary, vectors binary"), "blocks")
    queries = stage_table(spark, blocks.mapInArrow(lambda it: _query_packs(it, every),
                                                   "home long, dims int, row long, query_id long, query binary"),
                          "queries")
    # Each pack of queries goes to every group of blocks; a group is about one block.
    groups = max(1, blocks.count())
    packs = max(1, -(-queries.count() // pack_rows))
    packed = (queries.groupBy("dims", F.pmod(F.xxhash64("home", "row"), F.lit(packs)).alias("pack"))
              .agg(F.collect_list(F.struct("home", "row", "query_id", "query")).alias("asked"))
              .select("dims", "asked", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("g")))
    meets = (blocks.withColumn("g", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int")).join(packed, ["dims", "g"])
             .select("block", "dims", "ids", "vectors", "asked"))
    found = meets.mapInArrow(lambda it: _search_blocks(it, k),
                             "home long, row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("home", "row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
