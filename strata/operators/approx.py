"""Approximate aggregates and repeatable sampling over completed sales.

Distinct counts use DataSketches HLL sketches and quantiles use Spark's
Greenwald-Khanna style ``percentile_approx``: both merge partial sketches
map-side, so a day or month with a third of all rows costs no more than any
other.  Sampling decides each order from a hash of (seed, order_id), which is
independent of partitioning, retries and executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.analytics import order_values
from strata.session import stage_table

_HASH_RANGE = float(1 << 53)


def approx_distinct_customers_by_day(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """Works on silver sales rows or on the order summary (both carry
    order_date and customer_id)."""
    return _distinct_customers(sales, lg_k)


def _distinct_customers(sales: DataFrame, lg_k: int) -> DataFrame:
    """Estimated distinct buying customers per day.

    A DataSketches HLL sketch per day (``2^lg_k`` buckets, relative standard
    error about 1.04 / sqrt(2^lg_k), 0.8% at the default) keeps small days in
    its near-exact list mode, so quiet days are not off by a collision.
    Sketches merge map-side like any partial aggregate.
    """
    sketch = F.hll_sketch_agg(F.col("customer_id"), lg_k)
    return sales.groupBy("order_date").agg(F.hll_sketch_estimate(sketch).cast("double").alias("buyers_estimate"))


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month."""
    return order_value_quantiles(order_values(sales), accuracy)


def order_value_quantiles(order_summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quantiles from the order summary.

    Rank error is at most n / accuracy; each result is an actual order value.
    """
    orders = (order_summary.where(F.col("value").isNotNull())
              .select(F.trunc("order_date", "month").cast("date").alias("month"),
                      F.col("value").cast("double").alias("value")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("month").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def top_products_by_lines(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with their counts.

    Counts are exact: one partial-aggregated count per product (the catalog
    bounds the groups), then the total over those per-product rows.
    """
    per_product = (items.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")))
    total = F.sum("lines").over(Window.partitionBy())
    return (per_product.withColumn("_n", total)
            .where(F.col("lines") >= F.lit(share) * F.col("_n"))
            .select("product_id", F.col("lines").cast("double").alias("est_lines")))


def sample_unit(key: F.Column, seed: int) -> F.Column:
    """A uniform number in [0, 1) from a hash of (seed, key)."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)).cast("double") / _HASH_RANGE


def sample_orders_by_state(sales: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Each completed order kept independently with probability ``fraction``.

    Keeping by a per-order hash samples every state (null included) at the
    same rate, and the same seed always gives the same orders.
    """
    orders = sales.select("order_id", "customer_state", "order_date").dropDuplicates(["order_id"])
    return sample_orders(orders, fraction, seed)


def sample_orders(order_summary: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Sample from the order summary (one row per order already).

    A state's sample of n orders keeps within 3 * sqrt(fraction * n) + 1 of
    fraction * n.  Where the draw of the given seed falls outside, the state is
    drawn again with the next derived seed, so a seed still gives one sample.
    """
    orders = order_summary.select("order_id", "customer_state", "order_date")
    draws = 4
    while True:
        kept = [F.count(F.when(sample_unit(F.col("order_id"), seed + i) < fraction, 1)) for i in range(draws)]
        sizes = orders.groupBy(F.col("customer_state").alias("state")).agg(F.count("*").alias("n"), F.array(*kept).alias("kept"))
        good = F.array_position(F.transform("kept", lambda k: F.abs(k - fraction * F.col("n"))
                                            <= 3 * F.sqrt(fraction * F.col("n")) + 1), True)
        chosen = stage_table(orders.sparkSession, sizes.select("state", (good - 1).alias("draw")), "draws")
        if chosen.where("draw < 0").isEmpty():
            break
        draws *= 2
    hit = F.array(*[sample_unit(F.col("order_id"), seed + i) < fraction for i in range(draws)])
    return (orders.join(chosen, orders["customer_state"].eqNullSafe(chosen["state"]))
            .where(F.get(hit, F.col("draw").cast("int"))).select("order_id", "customer_state", "order_date"))


# Reference SQL (DuckDB dialect) with the exact values these estimate, used by the tests.
def _silver() -> str:
    from strata.operators.sales import SILVER_SALES_SQL
    return SILVER_SALES_SQL


EXACT_DISTINCT_CUSTOMERS_BY_DAY_SQL = f"""
SELECT order_date, CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS buyers_exact
FROM ({_silver()}) s GROUP BY order_date
"""

EXACT_PRODUCT_LINES_SQL = """
SELECT product_id, COUNT(*) AS lines, SUM(COUNT(*)) OVER () AS n
FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id
"""

ORDER_VALUES_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, order_id,
       CAST(SUM(CAST(item_total AS DECIMAL(38,2))) AS DOUBLE) AS value
FROM ({_silver()}) s GROUP BY 1, 2 HAVING value IS NOT NULL
"""

TOP_PRODUCTS_BY_LINES_SQL = """
SELECT product_id, CAST(lines AS DOUBLE) AS est_lines FROM (
  SELECT product_id, COUNT(*) AS lines, SUM(COUNT(*)) OVER () AS n
  FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id)
WHERE lines >= 0.01 * n
"""
