"""Order history from a change feed that arrives in batches, some of it late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = ["order_id", "version", "valid_from", "valid_to", "customer_id", "order_date", "status", "is_deleted", "is_late", "batch_no"]


def history_in_batches(snapshot: DataFrame, batches: DataFrame) -> DataFrame:
    """Every order's versions in the order in which they were applied.

    The snapshot row comes first, then the changes batch by batch, within a
    batch by (changed_at, change_id); a change counts at its first delivery.  A
    change later than all applied before it opens a version and ends the one
    open until then.  Any other is late: it is kept with an empty interval.
    Nothing that a later batch brings alters a closed version or a number.
    """
    first = batches.groupBy("change_id").agg(F.min_by(F.struct(*[c for c in batches.columns if c != "change_id"]),
                                                      F.struct("batch_no", "delivery_id")).alias("c")).select("change_id", "c.*")
    deleted = F.col("op") == "delete"
    kept = [F.when(~deleted, F.col(c)).alias(c) for c in ("customer_id", "order_date", "status")]
    changes = first.select("order_id", F.lit(1).alias("kind"), "batch_no", F.col("changed_at").alias("valid_from"), "change_id",
                           *kept, deleted.alias("is_deleted"))
    start = F.date_trunc("day", "order_date").cast("timestamp_ntz")
    rows = changes.unionByName(snapshot.select(
        "order_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("batch_no"), start.alias("valid_from"),
        F.lit(None).cast("long").alias("change_id"), "customer_id", F.col("order_date").cast("date").alias("order_date"), "status",
        F.lit(False).alias("is_deleted")))
    applied = Window.partitionBy("order_id").orderBy("kind", "batch_no", "valid_from", "change_id")
    place = F.when(F.col("kind") == 1, F.struct("valid_from", "change_id"))
    latest = F.max(place).over(applied.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.select("*", F.row_number().over(applied).alias("version"), F.coalesce(place <= latest, F.lit(False)).alias("is_late"))
    # The open version ends where the next one that isn't late begins.
    following = F.min(F.when(~F.col("is_late") & (F.col("kind") == 1), F.struct("version", "valid_from"))).over(
        Window.partitionBy("order_id").orderBy("version").rowsBetween(1, Window.unboundedFollowing))
    ends = F.when(F.col("is_late"), F.col("valid_from")).when(following.isNotNull(), F.greatest("valid_from", following["valid_from"]))
    return rows.withColumn("valid_to", ends).select(*COLUMNS)
