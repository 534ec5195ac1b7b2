"""Mixing: targets by plain resharing, quotas met, and an even spread over shards."""

import random
from collections import Counter

from pyspark.sql import functions as F

from strata.llm import mixing as M


def plain_targets(words):
    """Targets by repeated resharing, as one would do by hand."""
    names = sorted(words, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(words.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * words[s]}
        if not over:
            return target | share
        target |= {s: 3 * words[s] for s in over}
        left -= sum(3 * words[s] for s in over)
        free -= over
    return target


rng = random.Random(8)
ROWS = [(i, "w " * rng.choice([3, 8, 20, 90]), rng.choice(["a", "a", "a", "b", "é", "Z", None, "tiny"][:7])) for i in range(3000)]
ROWS += [(5000, "w " * 9, "tiny"), (5001, None, "b"), (5002, "", "empty"), (None, "w w w", "a"), (3, "w " * 7, "b"),
         (6000, "w " * 5, "a"), (6000, "w " * 5, "a"), (6001, "w " * 20_000, "a")]
SCHEMA = "doc_id long, text string, source string"


def test_targets_are_met_and_no_document_is_taken_too_often(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("size", F.lit("mine")).repartition(4)
    rows = M.Mix(spark, docs, block_docs=50).takings().collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((i, len((t or "").split())) for i, t, _ in ROWS)
    words, taken = Counter(), Counter()
    for r in rows:
        words[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    targets = plain_targets(words)
    for r in rows:
        assert r.source_size == words[r.source] and abs(r.target - targets[r.source]) < 1e-6 * sum(words.values())
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 5 + target / 1000, source


def test_the_mix_holds_the_documents_as_often_as_decided(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("size", F.lit("mine"))
    mix = M.Mix(spark, docs, block_docs=50, depth=3)
    out = mix.documents(docs)
    assert out.columns == docs.columns
    got = Counter((r.doc_id, r.source, r.text) for r in out.collect())
    sizes = {(i, s): t for i, t, s in ROWS}
    wanted = Counter()
    for r in mix.takings().collect():
        if r.size:
            wanted[r.doc_id, r.source, sizes[r.doc_id, r.source]] += r.taken // r.size
    assert {k: n for k, n in got.items() if (k[2] or "").split()} == {k: n for k, n in wanted.items() if n}
    parts = out.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n"), F.avg((F.col("source") == "b").cast("int")).alias("b"))
    share = parts.collect()
    assert len(share) == 8 and max(r.n for r in share) < 1.6 * min(r.n for r in share)


def test_reruns_agree_and_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    a, b = (M.Mix(spark, d, block_docs=50).takings() for d in (docs, docs.repartition(7)))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    none = spark.createDataFrame([], SCHEMA)
    mix = M.Mix(spark, none)
    assert mix.takings().count() == 0 and mix.documents(none).count() == 0
