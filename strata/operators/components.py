"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import stage_table


def connected_components(spark: SparkSession, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its smallest node.

    Alternates two steps until nothing changes.  The first links every larger
    neighbour of a node to the node's smallest neighbour, the second does the
    same for the smaller neighbours.  A chain of n nodes halves in each round,
    so the rounds grow with the logarithm of the longest chain and need no
    limit.  A node's neighbours are never gathered: a partially aggregated
    minimum meets the edges again in a join, which adaptive execution splits
    when one node holds most of them.  Null ends and self-links are ignored.
    """
    pair = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b")
    links = stage_table(spark, pair.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                        "links")
    before = _summary(links)
    while before[0]:
        links = stage_table(spark, _small_star(_large_star(links)), "links")
        now = _summary(links)
        if now == before:
            break
        before = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))


def _summary(links: DataFrame) -> tuple:
    """Row count and sum of row hashes: equal for equal link tables."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each neighbour larger than a node to the node's smallest neighbour (or itself)."""
    lowest = links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
    return (links.join(lowest, links["b"] == lowest["n"], "left")
            .select("a", F.coalesce("low", "b").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
    joined = links.join(lowest, links["a"] == lowest["n"])
    return (joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select(F.col("n").alias("a"), F.col("low").alias("b")))
            .distinct())
