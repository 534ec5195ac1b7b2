"""How long orders stay pending, and whether for lack of stock or although the shelf holds enough."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.allocation import PENDING
from strata.operators.intervals import hours, overlap_join
from strata.operators.running import running_sum


def wait_causes(items: DataFrame, products: DataFrame, history: DataFrame, counts: DataFrame,
                end: datetime.datetime = datetime.datetime(2026, 7, 1)) -> DataFrame:
    """For each line of an order that was pending, the hours it waited, with too little and with enough stock.

    ``history`` holds the orders' versions, ``counts`` the stock counts of each
    product; a count is in force until the product's next one.  Open versions and last
    counts run on to ``end``.  Time before a product's first count has no known
    cause.  Copies of a line count once.
    """
    close = F.lit(end).cast("timestamp_ntz")
    waits = history.where(F.col("status") == PENDING).select(
        "order_id", F.col("valid_from").alias("since"), F.least(F.coalesce("valid_to", close), close).alias("until"))
    waited = waits.groupBy("order_id").agg(F.sum(F.greatest(hours("since", "until"), F.lit(0.0))).alias("hours_waited"))
    lines = (items.where("quantity > 0").select("order_item_id", "order_id", "product_id", "quantity").join(waited, "order_id")
             .join(products.select("product_id"), "product_id").dropDuplicates(["order_item_id"]))
    later = Window.partitionBy("product_id").orderBy("counted_at", "file_id")
    shelf = counts.select("product_id", "counted", F.col("counted_at").alias("since"),
                          F.least(F.coalesce(F.lead("counted_at").over(later), close), close).alias("until"))
    asked = lines.select("order_item_id", "order_id", "product_id", "quantity").join(waits, "order_id")
    spans = overlap_join(asked, shelf, ["product_id"]).withColumn("_hours", hours("overlap_from", "overlap_to"))
    enough = F.col("counted") >= F.col("quantity")
    causes = spans.groupBy("order_item_id").agg(F.sum(F.when(~enough, F.col("_hours"))).alias("short"),
                                                F.sum(F.when(enough, F.col("_hours"))).alias("in_stock"))
    return lines.join(causes, "order_item_id", "left").select(
        "order_item_id", "order_id", "product_id", "quantity", "hours_waited",
        F.coalesce("short", F.lit(0.0)).alias("hours_short"), F.coalesce("in_stock", F.lit(0.0)).alias("hours_in_stock"))


def pending_waits(history: DataFrame) -> DataFrame:
    """The waits in the orders' versions: each longest run of successive pending ones, from ``waiting_since`` to ``resolved_at``.

    An open wait has a null end.  The versions of other statuses ahead of a pending
    one tell its run, so an order with very many versions is spread over tasks.
    """
    other = F.when(F.col("status") == PENDING, 0).otherwise(1)
    return (running_sum(history, ["order_id"], ["version"], other, "run").where(F.col("status") == PENDING)
            .groupBy("order_id", "run").agg(F.min_by("valid_from", "version").alias("waiting_since"),
                                            F.max_by("valid_to", "version").alias("resolved_at")).drop("run"))
