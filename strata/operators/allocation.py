"""Stock on hand dealt to the lines of pending orders, oldest order first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.running import running_sum

PENDING = "pendente"


def stock_by_product(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Units counted under exactly each product's name; products that share a name each get all of them."""
    counted = stock.groupBy("produto").agg(F.sum("estoque_atual").cast("bigint").alias("stock_units"))
    return products.select("product_id", F.col("name").alias("produto")).join(counted, "produto", "left").select(
        "product_id", "stock_units")


def allocate_stock(items: DataFrame, orders: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """What each line of a pending order gets of its product's stock.

    The lines of a product queue by the day of their order, then by order and line
    id.  A line gets what the lines ahead of it leave, so the last one served may be
    filled in part.  ``order_ready`` tells whether all lines of the order are filled.

    Copies of a line count once; lines without a product in the catalog or without a
    positive quantity ask for nothing.  Unknown or negative stock is none.  The
    queue's running totals are made in ranges, as one product may have most of the
    demand.
    """
    pending = orders.where(F.col("status") == PENDING).select("order_id", F.col("order_date").cast("date").alias("_day"))
    lines = (items.where("quantity > 0").select("order_item_id", "order_id", "product_id", "quantity")
             .join(pending, "order_id").dropDuplicates(["order_item_id"]))
    lines = lines.join(stock_by_product(stock, products), "product_id")
    queue = running_sum(lines, ["product_id"], ["_day", "order_id", "order_item_id"], "quantity", "demand_before")
    left = F.greatest(F.coalesce("stock_units", F.lit(0)), F.lit(0)) - F.col("demand_before")
    dealt = queue.withColumn("allocated", F.least(F.greatest(left, F.lit(0)), F.col("quantity")).cast("bigint"))
    ready = dealt.groupBy("order_id").agg(F.bool_and(F.col("allocated") == F.col("quantity")).alias("order_ready"))
    return dealt.join(ready, "order_id").select("order_item_id", "order_id", "product_id", "quantity", "demand_before",
                                                "allocated", "order_ready")


# Reference SQL (DuckDB dialect) over the source tables, used by the tests.
PENDING_ORDER_ALLOCATION_SQL = """
WITH st AS (SELECT produto, SUM(estoque_atual) AS units FROM stock_counts GROUP BY produto),
     q AS (SELECT DISTINCT i.order_item_id, i.order_id, i.product_id, i.quantity, CAST(o.order_date AS DATE) AS day,
                  GREATEST(COALESCE(st.units, 0), 0) AS stock
           FROM order_items i JOIN shop_orders o USING (order_id) JOIN products p USING (product_id)
           LEFT JOIN st ON st.produto = p.name WHERE o.status = 'pendente' AND i.quantity > 0),
     b AS (SELECT *, COALESCE(SUM(quantity) OVER (PARTITION BY product_id ORDER BY day, order_id, order_item_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS demand_before FROM q),
     a AS (SELECT *, LEAST(GREATEST(stock - demand_before, 0), quantity) AS allocated FROM b)
SELECT order_item_id, order_id, product_id, quantity, CAST(demand_before AS BIGINT) AS demand_before,
       CAST(allocated AS BIGINT) AS allocated, BOOL_AND(allocated = quantity) OVER (PARTITION BY order_id) AS order_ready
FROM a
"""
