"""The manifest against a tree built node by node in plain Python."""

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from strata.llm import jobs, manifest as M


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(hashes):
    """(root, for each leaf its siblings as (left, right) per level)."""
    paths, own, level = [[] for _ in hashes], [[i] for i in range(len(hashes))], list(hashes)
    while len(level) > 1:
        above, holds = [], []
        for at in range(0, len(level), 3):
            run = level[at:at + 3]
            for i, leaves in enumerate(own[at:at + 3]):
                for leaf in leaves:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(digest(*run))
            holds.append([x for leaves in own[at:at + 3] for x in leaves])
        level, own = above, holds
    return level[0], paths


def expected(rows):
    """For documents (doc_id, text, lang, source, n_chars): what the job returns, by id."""
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        mine = sorted((r for r in rows if r[3] == s), key=lambda r: r[0])
        trees[s] = (mine, *tree_of([leaf_of(r[0], r[3], r[2], r[4], r[1]) for r in mine]))
    root, upper = tree_of([trees[s][1] for s in sources])
    out = {}
    for at, s in enumerate(sources):
        mine, subroot, paths = trees[s]
        for r, path in zip(mine, paths):
            text = r[1].replace("\n", "") if r[1] and zlib.crc32(str(r[0]).encode()) % 2 == 0 else r[1]
            folded, proof = leaf_of(r[0], r[3], r[2], r[4], text), path + upper[at]
            for left, right in proof:
                folded = digest(left, folded, right)
            out[r[0]] = (leaf_of(r[0], r[3], r[2], r[4], r[1]), subroot, root, digest(*(a + b for a, b in proof)), folded, folded == root)
    return out


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_whole_tables_equal_plain_trees(spark, data_root, table):
    folder = os.path.join(data_root, table)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars").collect()
    want = expected([tuple(r) for r in docs])
    got = {r[0]: tuple(r)[1:] for r in jobs.run_manifest(spark, folder).collect()}
    assert got == want
    assert {True, False} == {x[-1] for x in want.values()}


def test_blocks_proofs_for_few_rows_and_nulls(spark):
    # One source holds most rows; two more have one row each, one of them without a name.
    rows = [(i, f"t{i}", None, "big" if i < 300 else None if i == 300 else "z", i) for i in range(302)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    leaves = docs.withColumn("leaf", M.row_hash(["doc_id", "source", "lang", "n_chars", "text"])).withColumn("tree", F.lit("x"))
    made = M.build(spark, leaves, leaf="leaf", tree="source", order="doc_id", levels=2)
    want = expected(rows)
    assert made.root == want[0][2] and made.trees == 3
    few = M.proofs(spark, made, made.leaves.where("row.doc_id IN (0, 1, 77, 299, 300, 301)"))
    got = few.select("row.doc_id", "hash", "subroot", M.proof_hash("proof"), M.fold("hash", "proof")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {i: (*want[i][:2], want[i][3], made.root) for i in (0, 1, 77, 299, 300, 301)}


def test_missing_nodes_are_the_fewest():
    assert M.missing_nodes(9, range(9)) == []
    assert M.missing_nodes(9, [0]) == [(0, 1), (0, 2), (1, 1), (1, 2)]
    assert M.missing_nodes(10, [0, 3]) == [(0, 1), (0, 2), (0, 4), (0, 5), (1, 2), (2, 1)]


def test_copies_null_ids_and_empty_tables(spark):
    ddl = "doc_id long, leaf string, source string"
    rows = [(None, "a", "s"), (None, "a", "s"), (1, "b", "s"), (1, "b", "s"), (1, "a", "s")]
    made = M.build(spark, spark.createDataFrame(rows, ddl), "leaf", "source", "doc_id")
    assert made.root == tree_of(["a", "a", "a", "b", "b"])[0]
    assert {r[0] for r in M.proofs(spark, made).select(M.fold("hash", "proof")).collect()} == {made.root}
    none = M.build(spark, spark.createDataFrame([], ddl), "leaf", "source", "doc_id")
    assert none.root is None and M.proofs(spark, none).count() == 0
