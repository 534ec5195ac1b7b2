"""A Merkle manifest of a dataset: one hash that changes with any row, and short proofs for rows.

Every row is a leaf.  The leaves of each tree (a source, say) are put in order and
hashed together three by three, level by level, up to one subroot; the subroots are
hashed in the same way into the root.  A row's proof is the hashes that stand
beside its path to the root.  With the row alone, anyone can fold them into the
root again, and a changed row gives another one.

Proofs are made for many rows at once, as an octopus multiproof.  Each partition of
leaves works out which nodes it can't derive from its own leaves, takes the union of
these over all its rows, fetches each once, derives the nodes its rows share, and
then expands the proof of every row by itself.

Trees are built in blocks of 3^7 leaves, so no task holds a whole source.  A
partition joins several blocks, small trees included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.running import running_sum
from strata.session import configure, stage_table

ARITY = 3
#: Levels that one task builds at once: blocks of 3^7 leaves.
LEVELS = 7
#: Blocks that share a partition, on average.
BLOCKS = 4
#: The number of the tree whose leaves are the subroots.
TOP = -1
NODE = "tree long, size long, level int, index long, hash string"


def row_hash(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the columns, each as ``-`` if null, else its length in UTF-8 bytes, a colon and the value."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def height(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def missing_nodes(size: int, leaves: Iterable[int]) -> list[tuple[int, int]]:
    """(level, index) of the fewest nodes that, with the given leaves, prove each of these leaves."""
    have, missing, level = set(leaves), [], 0
    while size > 1:
        parents = {i // ARITY for i in have}
        missing += [(level, i) for p in sorted(parents) for i in range(p * ARITY, min(size, (p + 1) * ARITY)) if i not in have]
        have, size, level = parents, -(-size // ARITY), level + 1
    return missing


def sides(size: int, leaves: dict[int, str], fetched: dict[tuple[int, int], str]) -> tuple[list[dict[int, tuple[str, str]]], str]:
    """For every level and node on a leaf's path, the hashes to its left and right; and the tree's root."""
    have, levels = leaves, []
    while size > 1:
        level, beside, above = len(levels), {}, {}
        for p in {i // ARITY for i in have}:
            run = range(p * ARITY, min(size, (p + 1) * ARITY))
            hashes = [have[i] if i in have else fetched[level, i] for i in run]
            above[p] = _hash("".join(hashes))
            for at, i in enumerate(run):
                if i in have:
                    beside[i] = ("".join(hashes[:at]), "".join(hashes[at + 1:]))
        levels.append(beside)
        have, size = above, -(-size // ARITY)
    return levels, next(iter(have.values()))


def _climb(nodes: pa.Table, levels: int) -> pa.Table:
    """The nodes up to ``levels`` above whole blocks of nodes of one level."""
    block = ARITY ** levels
    rows = sorted(zip(*(nodes[c].to_pylist() for c in ("tree", "size", "level", "index", "hash"))))
    out: list[tuple] = []
    at = 0
    while at < len(rows):
        tree, size, level, first, _ = rows[at]
        end = at
        while end < len(rows) and rows[end][0] == tree and rows[end][3] // block == first // block:
            end += 1
        hashes, width = [r[4] for r in rows[at:end]], size
        for _ in range(level):
            width = -(-width // ARITY)
        for up in range(level + 1, level + 1 + levels):
            if width == 1:
                break
            hashes = [_hash("".join(hashes[i:i + ARITY])) for i in range(0, len(hashes), ARITY)]
            first, width = first // ARITY, -(-width // ARITY)
            out += [(tree, size, up, first + i, h) for i, h in enumerate(hashes)]
        at = end
    columns = list(zip(*out)) or [[]] * 5
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["tree", "size", "level", "index", "hash"])


def _part(rows: int, levels: int) -> Column:
    """A partition number that keeps whole blocks together."""
    block = ARITY ** levels
    count = max(1, -(-rows // (BLOCKS * block)))
    return F.pmod(F.xxhash64("tree", F.expr(f"index div {block}")), F.lit(count)).alias("part")


def _grow(spark: SparkSession, leaves: DataFrame, rows: int, largest: int, levels: int) -> DataFrame:
    """All nodes of the trees that stand on ``leaves`` (the columns of NODE), the leaves included."""
    nodes = base = stage_table(spark, leaves, "nodes")
    for level in range(levels, height(largest) + levels, levels):
        above = base.groupBy(_part(rows, levels)).applyInArrow(lambda table: _climb(table, levels), NODE)
        above = stage_table(spark, above, "nodes")
        nodes = nodes.unionByName(above)
        base, rows = above.where(F.col("level") == level), -(-rows // ARITY ** levels)
    return nodes


@dataclass
class Manifest:
    """``leaves`` holds each row as ``row`` with its tree's number and size, its index there and its hash;
    ``subroots`` each tree's number, key, size and hash."""
    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    trees: int
    rows: int
    root: str | None
    levels: int


def build(spark: SparkSession, rows: DataFrame, leaf: str, tree: str, order: str, levels: int = LEVELS) -> Manifest:
    """The manifest of ``rows``, whose hashes are in column ``leaf``.

    Leaves stand by ``order`` in the tree of their ``tree`` value; trees stand by
    that value, null first, text bytewise.  Null order values come first; rows of
    equal order stand by hash, so copies can't change the root.  An empty table
    has no root.  All columns are kept inside ``row``, whatever their names.
    """
    configure(spark)
    leaves = running_sum(rows.select(F.struct("*").alias("row"), F.col(tree).alias("key"), F.col(order).alias("place"),
                                     F.col(leaf).alias("hash")), ["key"], ["place", "hash"], F.lit(1), "index")
    leaves = stage_table(spark, leaves.drop("place"), "leaves")
    sizes = leaves.groupBy("key").agg(F.count("*").alias("size"))
    trees = stage_table(spark, running_sum(sizes, [], ["key"], F.lit(1), "tree"), "trees")
    count, total, largest = trees.agg(F.count("*"), F.sum("size"), F.max("size")).first()
    named = trees.select("tree", "size", F.col("key").alias("_key"))
    leaves = leaves.join(named, F.col("key").eqNullSafe(F.col("_key"))).select(
        "row", F.col("tree").cast("long").alias("tree"), "size", F.col("index").cast("long").alias("index"), "hash")
    if not count:
        return Manifest(leaves, spark.createDataFrame([], NODE), trees.withColumn("hash", F.lit("")), 0, 0, None, levels)
    nodes = _grow(spark, leaves.select("tree", "size", F.lit(0).alias("level"), "index", "hash"), total, largest, levels)
    steps = [F.when(F.col("size") > ARITY ** i, 1).otherwise(0) for i in range(height(largest))]
    last = trees.select(F.col("tree").alias("_tree"), "key", sum(steps, F.lit(0)).alias("_top"))
    subroots = stage_table(spark, nodes.join(last, (F.col("tree") == F.col("_tree")) & (F.col("level") == F.col("_top")))
                           .select("tree", "key", "size", "hash"), "subroots")
    upper = _grow(spark, subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"),
                                         F.lit(0).alias("level"), F.col("tree").alias("index"), "hash"), count, count, levels)
    root = upper.where(F.col("level") == height(count)).first().hash
    return Manifest(leaves, nodes.unionByName(upper), subroots, count, total, root, levels)


def proofs(spark: SparkSession, manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """``row``, ``hash``, ``subroot`` and ``proof`` of the given leaves of a manifest, or of all.

    A proof has one entry per level from the leaf to the root: the hashes to the
    left and to the right of the path there, joined.
    """
    trees = manifest.trees
    wanted = (manifest.leaves if leaves is None else leaves).withColumn("part", _part(manifest.rows, manifest.levels))

    def lacking(table: pa.Table) -> pa.Table:
        mine: dict[tuple[int, int], list[int]] = {}
        for tree, size, index in zip(*(table[c].to_pylist() for c in ("tree", "size", "index"))):
            mine.setdefault((tree, size), []).append(index)
        needs = [(tree, *node) for (tree, size), own in mine.items() for node in missing_nodes(size, own)]
        needs += [(TOP, *node) for node in missing_nodes(trees, [tree for tree, _ in mine])]
        part = table["part"][0].as_py()
        columns = list(zip(*needs)) or [[]] * 3
        return pa.table([pa.array([part] * len(needs), pa.int64()), pa.array(columns[0], pa.int64()),
                         pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64())],
                        names=["part", "tree", "level", "index"])

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        fetched: dict[int, dict[tuple[int, int], str]] = {}
        for tree, level, index, value in zip(*(others[c].to_pylist() for c in ("tree", "level", "index", "hash"))):
            fetched.setdefault(tree, {})[level, index] = value
        mine: dict[int, tuple[int, dict[int, str]]] = {}
        at = list(zip(*(own[c].to_pylist() for c in ("tree", "size", "index", "hash"))))
        for tree, size, index, value in at:
            mine.setdefault(tree, (size, {}))[1][index] = value
        beside = {tree: sides(size, hashes, fetched.get(tree, {})) for tree, (size, hashes) in mine.items()}
        upper, _ = sides(trees, {tree: root for tree, (_, root) in beside.items()}, fetched.get(TOP, {}))
        lefts, rights, ends = [], [], [0]
        for tree, _, index, _ in at:
            for levels, i in ((beside[tree][0], index), (upper, tree)):
                for level in levels:
                    left, right = level[i]
                    lefts.append(left)
                    rights.append(right)
                    i //= ARITY
            ends.append(len(lefts))
        steps = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], ["left", "right"])
        proof = pa.ListArray.from_arrays(pa.array(np.array(ends, np.int32)), steps)
        subroots = pa.array([beside[tree][1] for tree, *_ in at], pa.string())
        return pa.table([own["row"], own["hash"], subroots, proof], names=["row", "hash", "subroot", "proof"])

    needs = wanted.select("part", "tree", "size", "index").groupBy("part").applyInArrow(
        lacking, "part long, tree long, level int, index long")
    fetched = manifest.nodes.drop("size").join(needs, ["tree", "level", "index"])
    schema = T.StructType([manifest.leaves.schema["row"], *T.StructType.fromDDL(
        "hash string, subroot string, proof array<struct<left:string,right:string>>").fields])
    return wanted.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(expand, schema)


def fold(leaf: str | Column, proof: str) -> Column:
    """The root that a leaf's hash and a proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda h, step: F.sha2(F.concat(step["left"], h, step["right"]), 256))


def proof_hash(proof: str) -> Column:
    """SHA-256 of all hashes of a proof, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
