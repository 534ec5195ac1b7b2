"""Mixing sources to target weights, evenly over output shards.

Each source has a target number of words.  A source is dealt into random blocks
of about a thousand documents.  All its blocks are taken as often as they fit the
target; a further pass takes whole blocks, in permuted order, until the next one
would go too far, and of that one only the documents that fit.

A splitting tree then deals the taken blocks over the output shards.  A node
holds how many blocks of each source it still has to deal, and passes a random
half of them to each side.  The counts on either side follow the multivariate
hypergeometric distribution, so every shard gets about the same mix while the
totals stay exact.  The places so found are filled with a source's blocks in
permuted order, no block twice in a pass, and each shard is shuffled on its own.

Everything runs in Spark's own functions.  What is decided per source and per
block is small; documents only meet it in a join on their block.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import configure, stage_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """The words of a text; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with ``words`` and ``weight``.

    The sum of all words is shared by weight.  No source gets more than ``most``
    times its own; what is over goes to the others by weight.
    """
    total = sources.agg(F.sum("words")).first()[0] or 0
    limit, level, before = most * F.col("words"), 0.0, None
    while level != before:
        # Words per unit of weight, once the sources that this level fills are set aside.
        before, filled = level, limit <= level * F.col("weight")
        full, weight = sources.agg(F.coalesce(F.sum(F.when(filled, limit)), F.lit(0)),
                                   F.coalesce(F.sum(F.when(~filled, F.col("weight"))), F.lit(0))).first()
        level = max(level, (total - full) / weight) if weight else level
    return sources.withColumn("target", F.least(limit.cast("double"), level * F.col("weight")))


def repeating_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source with its words and a weight: sources by code point, null last, weigh as given, repeating."""
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"), F.count("*").alias("docs"))
    return sources.selectExpr("*", f"element_at(array({', '.join(map(str, weights))}), int((row_number() OVER "
                                   f"(ORDER BY source IS NULL, source) - 1) % {len(weights)}) + 1) AS weight")


def _block(blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text_hash")), blocks).cast("int")


def _picked(rows: DataFrame) -> DataFrame:
    """Of each block that is taken in part, the documents that fit into its ``room``.

    From the longest to the shortest, each document is taken if it still fits;
    in the end the shortest one left out is added if that comes nearer.
    """
    lists = rows.groupBy("source", "block", "room").agg(F.reverse(F.sort_array(F.collect_list(
        F.struct((F.col("size") * F.col("n")).alias("words"), "doc_id", "text_hash")))).alias("docs"))
    chosen = F.expr("""aggregate(docs, named_struct('left', double(room), 'taken', slice(docs, 1, 0), 'last', slice(docs, 1, 0)),
        (a, d) -> CASE WHEN d.words <= a.left
            THEN named_struct('left', a.left - d.words, 'taken', array_append(a.taken, d), 'last', a.last)
            ELSE named_struct('left', a.left, 'taken', a.taken, 'last', array(d)) END,
        a -> CASE WHEN size(a.last) > 0 AND get(a.last, 0).words < 2 * a.left THEN concat(a.taken, a.last) ELSE a.taken END)""")
    return lists.select("source", F.explode(chosen).alias("d")).select(
        F.col("source").alias("picked_source"), F.col("d.doc_id").alias("picked_id"),
        F.col("d.text_hash").alias("picked_hash"), F.col("d.words").alias("picked_words"))


def _deal(blocks: DataFrame, depth: int, seed: int) -> DataFrame:
    """For each source ``s`` and block ``b``: the shard that each pass over the block goes to."""
    # First the quotas: one place for each block to take, dealt down the tree by halves.
    places = (blocks.groupBy("source").agg(F.sum("passes").alias("quota"))
              .where("quota > 0").select("source", F.explode(F.expr("sequence(1L, quota)")).alias("place"), F.lit(0).alias("node")))
    for level in range(depth):
        rank = f"row_number() OVER (PARTITION BY node ORDER BY xxhash64({seed}, {level}, source, place), source, place)"
        places = places.selectExpr("source", "place", "node", f"{rank} AS r", "count(*) OVER (PARTITION BY node) AS size")
        places = places.selectExpr("source", "place", "node * 2 + int(2 * r > size) AS node")
    # Then the blocks that fill them: pass by pass, each in its own order.
    taken = blocks.select("source", "block", F.explode(F.expr("sequence(1, passes)")).alias("pass")).selectExpr(
        "source", "block", "pass", f"row_number() OVER (PARTITION BY source ORDER BY pass, xxhash64({seed}, pass, block), block) AS place")
    met = taken.join(places, taken["source"].eqNullSafe(places["source"]) & (taken["place"] == places["place"]))
    return met.groupBy(taken["source"].alias("s"), F.col("block").alias("b")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pass", "node"))), lambda p: p["node"]).alias("shards"))


class Mix:
    """What a mix takes of each document, decided from sizes alone.

    ``sizes`` has one row for each document, ``n`` times if its row is repeated;
    repeated rows are taken equally often.  ``sources`` has the targets and
    ``blocks`` the passes over each block and the shards they go to.  There are
    ``2 ** depth`` shards; by default their number follows the words to mix.
    """

    def __init__(self, spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 source: str = "source", weigh=repeating_weights, most: int = 3, block_docs: int = 1000,
                 depth: int | None = None, shard_words: int = 8_000_000, seed: int = 0):
        configure(spark)
        self.seed, self.keys = seed, (doc_id, text, source)
        rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(source).alias("source"),
                           word_count(text).alias("size"))
        sizes = stage_table(spark, rows.groupBy("doc_id", "text_hash", "source", "size").agg(F.count("*").alias("n")), "sizes")
        sources = source_targets(stage_table(spark, weigh(sizes), "sources"), most)
        # Whole passes over the source, and the words that one more pass has to add.
        whole = F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words"))).otherwise(0).cast("int")
        self.sources = stage_table(spark, sources.withColumn("whole", whole).select(
            F.col("source").alias("name"), "words", "target", "whole", (F.col("target") - whole * F.col("words")).alias("rest"),
            F.ceil(F.col("docs") / block_docs).alias("n_blocks")), "targets")
        self.sizes = (sizes.join(self.sources, sizes["source"].eqNullSafe(self.sources["name"]))
                      .withColumn("block", _block(F.col("n_blocks"), seed)))
        blocks = stage_table(spark, self.sizes.groupBy("source", "block", "whole").agg(
            F.sum(F.col("size") * F.col("n")).alias("words")), "blocks")
        further, self.picked = self._further_pass(spark, blocks)
        blocks = blocks.join(further, blocks["source"].eqNullSafe(further["s"]) & (blocks["block"] == further["b"]), "left").select(
            "source", "block", (F.col("whole") + F.coalesce(F.col("all_fit").cast("int"), F.lit(0))).alias("sure"),
            (F.col("whole") + F.col("again").isNotNull().cast("int")).alias("passes"))
        if depth is None:       # as many shards as keep each to about shard_words, so that a task's share doesn't grow
            words = self.sources.agg(F.sum("words")).first()[0] or 0
            depth = max(3, math.ceil(math.log2(max(1, words / shard_words))))
        dealt = _deal(blocks.where("passes > 0"), depth, seed)
        self.blocks = stage_table(spark, blocks.join(
            dealt, blocks["source"].eqNullSafe(dealt["s"]) & (blocks["block"] == dealt["b"]), "left").select(
                F.col("source").alias("block_source"), F.col("block").alias("block_number"), "sure", "shards"), "passes")

    def _further_pass(self, spark: SparkSession, blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The blocks taken once more to reach the targets, and the documents taken of those that only fit in part.

        A very long document can leave much room in a block taken in part.  The
        pass then goes on behind that block, until under a thousandth of the
        target is missing or the source ends.
        """
        wanted = self.sources.select("name", F.col("rest").alias("missing"), F.lit(0).alias("from_block"), "target")
        further, picked = [], []
        while not further or not wanted.isEmpty():
            room = ("missing - coalesce(sum(words) OVER (PARTITION BY source ORDER BY block "
                    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS room")
            step = stage_table(spark, blocks.join(wanted, blocks["source"].eqNullSafe(wanted["name"])).where("block >= from_block")
                               .selectExpr("source AS s", "block AS b", "words AS block_words", "target AS aim", room)
                               .where("room > 0").withColumn("all_fit", F.expr("block_words <= room")), "step")
            part = step.where("NOT all_fit")
            found = stage_table(spark, _picked(self.sizes.join(
                part, self.sizes["source"].eqNullSafe(part["s"]) & (self.sizes["block"] == part["b"]))), "picked")
            further.append(step.select("s", "b", "all_fit", F.lit(True).alias("again")))
            picked.append(found)
            used = found.groupBy("picked_source").agg(F.sum("picked_words").alias("used"))
            wanted = stage_table(spark, part.join(used, part["s"].eqNullSafe(used["picked_source"]), "left").select(
                F.col("s").alias("name"), (F.col("room") - F.coalesce("used", F.lit(0))).alias("missing"),
                (F.col("b") + 1).alias("from_block"), F.col("aim").alias("target")).where("missing > target / 1000"), "wanted")
        return reduce(DataFrame.unionByName, further), reduce(DataFrame.unionByName, picked)

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        """Add ``copies`` and ``shards`` to rows with source, block, doc_id and text_hash."""
        b, p = self.blocks, self.picked
        return (rows.join(b, rows["source"].eqNullSafe(b["block_source"]) & (rows["block"] == b["block_number"]))
                .join(p, rows["source"].eqNullSafe(p["picked_source"]) & rows["doc_id"].eqNullSafe(p["picked_id"])
                      & (rows["text_hash"] == p["picked_hash"]), "left")
                .withColumn("copies", F.col("sure") + F.col("picked_hash").isNotNull().cast("int")))

    def takings(self) -> DataFrame:
        """For every document row: doc_id, source, size, source_size, target and taken (words, repeats counted)."""
        return (self._with_copies(self.sizes).withColumn("_row", F.explode(F.expr("sequence(1L, n)")))
                .select("doc_id", "source", "size", F.col("words").alias("source_size"), "target",
                        (F.col("copies") * F.col("size")).alias("taken")))

    def documents(self, docs: DataFrame) -> DataFrame:
        """The mix itself: all columns of the documents, one row per copy, in one shuffled partition per shard.

        ``docs`` are the documents that the mix was made from.
        """
        doc_id, text, source = self.keys
        s = self.sources
        rows = docs.select(F.struct("*").alias("_row"), F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                           F.col(source).alias("source"))
        rows = (rows.join(s, rows["source"].eqNullSafe(s["name"])).withColumn("block", _block(F.col("n_blocks"), self.seed)))
        copies = self._with_copies(rows).where("copies > 0").select(
            "_row", "doc_id", "text_hash", F.posexplode(F.slice("shards", 1, F.col("copies"))).alias("copy", "shard"))
        shards = self.blocks.agg(F.max(F.array_max("shards"))).first()[0] or 0
        return (copies.repartitionById(shards + 1, F.col("shard"))
                .sortWithinPartitions(F.xxhash64(F.lit(self.seed), "copy", "doc_id", "text_hash"), "copy").select("_row.*"))
