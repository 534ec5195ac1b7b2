"""Running sums, positions and last known values in ordered groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strata.session import stage_table


def _column(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _running(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str, of_range: Column,
             ahead: Callable[[str, WindowSpec], Column], joined: Callable[[Column, Column], Column]) -> DataFrame:
    """Fold ``value`` over the rows ahead of each row in its group.

    A group may hold most of all rows, so no task gets one whole.  The rows are
    range-partitioned by group and order; Spark samples them, so a large group is
    cut into several ranges.  Each range is folded on its own, and only a group
    that goes on from an earlier range needs a starting value: one row per range
    at most, which is why that side may be broadcast.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = stage_table(spark, rows.withColumn("_range_value", value).repartitionByRange(ranges, *keys, *order)
                         .withColumn("_range", F.spark_partition_id()), "ranges")
    folded = placed.groupBy("_range", *keys).agg(of_range.alias("_range_fold"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    start = folded.select(F.col("_range").alias("_range_at"), *[F.col(k).alias(f"_range_{k}") for k in keys],
                          ahead("_range_fold", earlier).alias("_range_start")).where("_range_start IS NOT NULL")
    same = F.col("_range") == F.col("_range_at")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_range_{k}"))
    own = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    result = joined(ahead("_range_value", own), F.col("_range_start"))
    return placed.join(F.broadcast(start), same, "left").select(*rows.columns, result.alias(name))


def running_sum(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str | Column, name: str) -> DataFrame:
    """The rows with ``name``: the sum of ``value`` over the rows ahead of each in its group.

    Nulls come first in the order, are a group like any other among ``keys`` and
    add nothing as values.  Rows that tie in ``order`` follow each other in any
    order.  With ``F.lit(1)`` as value the result is the row's position from 0.
    Column names starting with ``_range`` are taken.
    """
    return _running(rows, keys, order, F.coalesce(_column(value), F.lit(0)), name, F.sum("_range_value"),
                    lambda c, w: F.sum(c).over(w), lambda own, start: F.coalesce(own, F.lit(0)) + F.coalesce(start, F.lit(0)))


def last_before(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str | Column, name: str) -> DataFrame:
    """The rows with ``name``: the last value that isn't null among the rows ahead of each in its group.

    Null where there is none.  Order, groups, ties and names are as for ``running_sum``.
    """
    known = F.when(F.col("_range_value").isNotNull(), F.struct(*order))
    return _running(rows, keys, order, _column(value), name, F.max_by("_range_value", known),
                    lambda c, w: F.last(c, ignorenulls=True).over(w), lambda own, start: F.coalesce(own, start))


def as_of(rows: DataFrame, history: DataFrame, keys: Sequence[str], at: str, since: str, value: str, name: str) -> DataFrame:
    """The rows with ``name``: the ``value`` that ``history`` gives their keys at the time ``at``.

    A value holds from ``since`` until the next one of the same keys; at equal times the
    new one holds.  Null where no value holds yet.  Both sides are merged in one
    order, so that neither times nor keys with very many rows are compared in pairs.
    A null time comes before all others.
    """
    events = rows.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_asks"), F.lit(None).alias("_value"), F.struct("*").alias("_row"))
    known = history.select(*keys, F.col(since).alias("_at"), F.lit(0).alias("_asks"), F.struct(F.col(value).alias("v")).alias("_value"))
    merged = last_before(known.unionByName(events, allowMissingColumns=True), keys, ["_at", "_asks"], "_value", "_held")
    return merged.where("_asks = 1").select("_row.*", F.col("_held.v").alias(name))
