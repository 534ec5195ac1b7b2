"""Small stored summaries of who bought when, to compare periods without rereading sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Theta sketches keep up to 2^14 hashes: the standard error is 0.8% of the union.
LOG_ENTRIES = 14


def buyers_by_day(sales: DataFrame) -> DataFrame:
    """One theta sketch of the distinct customers of each day: order_date and buyers."""
    return sales.groupBy("order_date").agg(F.theta_sketch_agg("customer_id", LOG_ENTRIES).alias("buyers"))


def buyers_in_both(by_day: DataFrame) -> DataFrame:
    """For every two months with buyers, how many customers bought in either and in both.

    Months are united from the daily sketches.  Each month is paired with the later
    ones, which a window hands to it: one row per month, bounded by the calendar.
    """
    months = by_day.groupBy(F.trunc("order_date", "month").cast("date").alias("month")).agg(
        F.theta_union_agg("buyers", LOG_ENTRIES).alias("buyers"))
    later = Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    pairs = (months.withColumn("others", F.collect_list(F.struct("month", "buyers")).over(later))
             .select(F.col("month").alias("month_a"), "buyers", F.explode("others").alias("other")))
    return pairs.select("month_a", F.col("other.month").alias("month_b"),
                        F.theta_sketch_estimate(F.theta_union("buyers", "other.buyers", LOG_ENTRIES)).cast("double").alias("buyers_either"),
                        F.theta_sketch_estimate(F.theta_intersection("buyers", "other.buyers")).cast("double").alias("buyers_both"))
