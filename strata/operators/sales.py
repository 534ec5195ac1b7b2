"""Sales models: completed order lines (silver) and their gold aggregates.

All models are plain DataFrame functions with no I/O.  An order counts as
completed only when its status is exactly ``concluido``: case, blanks and
accents matter, so dirty variants are excluded rather than guessed at.

Plan shape: the status filter reaches the orders scan; lines meet completed
orders in a shuffle on order_id, and orders meet customers on customer_id, where
adaptive execution splits the partition of a heavy customer.  Products (a small
catalog) come last, by a size-checked broadcast chosen by Spark, so that their
texts are not shuffled with every line.  Sums are exact decimals (see ``strata.functions.money``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import exact_sum, line_total, money

COMPLETED = "concluido"

SILVER_SALES_COLUMNS = [
    "order_id", "order_date", "status", "customer_id", "customer_name", "customer_city",
    "customer_state", "product_id", "product_name", "product_category", "quantity",
    "unit_price", "item_total",
]


def completed_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'concluido', with order_date as a DATE."""
    return (orders.where(F.col("status") == COMPLETED)
            .select("order_id", "customer_id", F.col("order_date").cast("date").alias("order_date"),
                    "status"))


def silver_sales(items: DataFrame, orders: DataFrame, products: DataFrame,
                 customers: DataFrame) -> DataFrame:
    """One row per line of a completed order, joined to order, product and customer.

    Inner joins drop lines with null or unmatched keys; repeated lines stay.
    unit_price is the price paid on the line; item_total = quantity x unit_price
    (exact, as DOUBLE; null when the price is null).
    """
    cust = customers.select("customer_id", F.col("name").alias("customer_name"),
                            F.col("city").alias("customer_city"),
                            F.col("state").alias("customer_state"))
    prod = products.select("product_id", F.col("name").alias("product_name"),
                           F.col("category").alias("product_category"))
    lines = items.select("order_id", "product_id", "quantity", "unit_price")
    orders_c = completed_orders(orders).join(cust, "customer_id")
    joined = lines.join(orders_c, "order_id").join(prod, "product_id")
    return joined.select(
        "order_id", "order_date", "status", "customer_id", "customer_name", "customer_city",
        "customer_state", "product_id", "product_name", "product_category", "quantity",
        F.col("unit_price").cast("double").alias("unit_price"),
        line_total("quantity", "unit_price").cast("double").alias("item_total"),
    )


ORDER_SUMMARY_KEYS = ["order_id", "order_date", "customer_id", "customer_name", "customer_city", "customer_state"]


def order_summary(items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per completed order with at least one silver line: its day,
    customer, line count, units and exact value (decimal; null if no line is
    priced).

    Equal to aggregating ``silver_sales`` per order, but planned for scale:
    lines meet the product catalog in a broadcast, collapse to one row per
    order with a map-side partial aggregation (a few lines become one row
    before the shuffle), and that shuffle on order_id is reused by the join
    with the completed orders.
    """
    per_order = (items.select("order_id", "product_id", "quantity", "unit_price")
                 .join(products.select("product_id"), "product_id")
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum("quantity").cast("bigint").alias("units"),
                      F.sum(line_total("quantity", "unit_price")).alias("value")))
    cust = customers.select("customer_id", F.col("name").alias("customer_name"),
                            F.col("city").alias("customer_city"), F.col("state").alias("customer_state"))
    done = completed_orders(orders).join(cust, "customer_id").select(*ORDER_SUMMARY_KEYS)
    return per_order.join(done, "order_id").select(*ORDER_SUMMARY_KEYS, "lines", "units", "value")


def orders_of_sales(sales: DataFrame) -> DataFrame:
    """The order summary computed from silver sales rows."""
    return (sales.groupBy(*ORDER_SUMMARY_KEYS)
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                 F.sum(money("item_total")).alias("value")))


def sales_by_day_of_orders(orders: DataFrame) -> DataFrame:
    """Gold sales by day from the order summary, oldest first."""
    return (orders.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("num_pedidos"), F.sum("value").cast("double").alias("receita"))
            .orderBy("order_date"))


def sales_by_day(sales: DataFrame) -> DataFrame:
    """Completed orders and exact revenue per day, oldest first."""
    per_order = sales.groupBy("order_id", "order_date").agg(F.sum(money("item_total")).alias("value"))
    return sales_by_day_of_orders(per_order)


def sales_by_category(sales: DataFrame) -> DataFrame:
    """Units and exact revenue per category (null is a group), highest revenue first."""
    return (sales.groupBy("product_category")
            .agg(F.sum("quantity").cast("bigint").alias("unidades_vendidas"),
                 exact_sum("item_total").alias("receita"))
            .orderBy(F.desc_nulls_last("receita"), F.asc_nulls_last("product_category")))


def revenue_by_customer(sales: DataFrame) -> DataFrame:
    """Exact revenue per customer name; namesakes merge, text compares exactly."""
    return sales.groupBy("customer_name").agg(exact_sum("item_total").alias("receita"))


def revenue_by_customer_of_orders(orders: DataFrame) -> DataFrame:
    """Revenue per customer name from the order summary."""
    return orders.groupBy("customer_name").agg(F.sum("value").cast("double").alias("receita"))


def top_names(revenue: DataFrame, k: int = 3) -> DataFrame:
    """The k names with the highest revenue; null revenue last, ties by name."""
    return revenue.orderBy(F.desc_nulls_last("receita"), F.asc_nulls_last("customer_name")).limit(k)


def top_customers(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k names with the highest revenue; null revenue last, ties by name."""
    return top_names(revenue_by_customer(sales), k)


def project_filter(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of completed orders with renamed columns and the line total."""
    o = completed_orders(orders).select("order_id", "order_date")
    return (items.join(o, "order_id")
            .select("order_id", "order_date", "product_id", "quantity",
                    F.col("unit_price").cast("double").alias("unit_price"),
                    line_total("quantity", "unit_price").cast("double").alias("item_total")))


# Reference SQL (DuckDB dialect) over the source tables, used by the tests.
SILVER_SALES_SQL = """
SELECT o.order_id, CAST(o.order_date AS DATE) AS order_date, o.status, o.customer_id,
       c.name AS customer_name, c.city AS customer_city, c.state AS customer_state,
       i.product_id, p.name AS product_name, p.category AS product_category, i.quantity,
       CAST(i.unit_price AS DOUBLE) AS unit_price,
       CAST(i.quantity * i.unit_price AS DOUBLE) AS item_total
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
JOIN customers c ON o.customer_id = c.customer_id
WHERE o.status = 'concluido'
"""

SALES_BY_DAY_SQL = f"""
SELECT order_date, COUNT(DISTINCT order_id) AS num_pedidos,
       CAST(SUM(CAST(item_total AS DECIMAL(38,2))) AS DOUBLE) AS receita
FROM ({SILVER_SALES_SQL}) s GROUP BY order_date ORDER BY order_date
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT product_category, CAST(SUM(quantity) AS BIGINT) AS unidades_vendidas,
       CAST(SUM(CAST(item_total AS DECIMAL(38,2))) AS DOUBLE) AS receita
FROM ({SILVER_SALES_SQL}) s GROUP BY product_category ORDER BY receita DESC NULLS LAST
"""

REVENUE_BY_CUSTOMER_SQL = f"""
SELECT customer_name, CAST(SUM(CAST(item_total AS DECIMAL(38,2))) AS DOUBLE) AS receita
FROM ({SILVER_SALES_SQL}) s GROUP BY customer_name
"""

TOP_CUSTOMERS_SQL = f"""
SELECT * FROM ({REVENUE_BY_CUSTOMER_SQL}) r
ORDER BY receita DESC NULLS LAST, customer_name ASC LIMIT 3
"""

PROJECT_FILTER_SQL = """
SELECT i.order_id, CAST(o.order_date AS DATE) AS order_date, i.product_id, i.quantity,
       CAST(i.unit_price AS DOUBLE) AS unit_price,
       CAST(i.quantity * i.unit_price AS DOUBLE) AS item_total
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.status = 'concluido'
"""
