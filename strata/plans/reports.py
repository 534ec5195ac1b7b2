"""Runnable report and data-quality jobs over the shop tables.

Each job reads the source tables it needs from ``source_dir`` and returns the
report as a lazy DataFrame; jobs marked as publishing write to the lake first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.types import coerce_date_columns, normalize_types, type_report
from strata.operators import analytics as A
from strata.operators import audit as U
from strata.operators import quality as Q
from strata.operators import sales as S
from strata.plans.common import open_lake, sources

PROFILED_TABLES = ("customers", "products", "shop_orders", "order_items", "order_changes", "stock_counts")
TYPED_TABLES = ("customers", "products", "shop_orders", "order_items", "order_changes")


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    items, orders, products, customers = sources(
        spark, source_dir, "order_items", "shop_orders", "products", "customers")
    return S.silver_sales(items, orders, products, customers)


def run_normalize_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lake type of every source column, decided from the schema alone."""
    rows = []
    for name, df in zip(TYPED_TABLES, sources(spark, source_dir, *TYPED_TABLES)):
        rows.extend(type_report(normalize_types(df), name))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, lake_type string")


def run_coerce_date_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders with their *_date timestamp column turned into a calendar day."""
    (orders,) = sources(spark, source_dir, "shop_orders")
    return coerce_date_columns(orders).select("order_id", "customer_id", "order_date", "status")


def run_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every column of the source tables."""
    return Q.column_profile(dict(zip(PROFILED_TABLES, sources(spark, source_dir, *PROFILED_TABLES))))


def run_order_status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order status texts with counts and their normalised form."""
    return Q.order_status_profile(*sources(spark, source_dir, "shop_orders", "order_changes"))


def run_dedup_order_items(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish the order lines with re-extracted copies removed."""
    (items,) = sources(spark, source_dir, "order_items")
    return open_lake(spark, lake_root).publish(Q.dedup_order_items(items), "silver", "order_items")


def run_orphan_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order or product is missing."""
    return Q.orphan_order_items(*sources(spark, source_dir, "order_items", "shop_orders", "products"))


def run_orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot orders that have no order line at all."""
    return Q.orders_without_items(*sources(spark, source_dir, "shop_orders", "order_items"))


def run_customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered customers who never placed an order."""
    return Q.customers_without_orders(*sources(spark, source_dir, "customers", "shop_orders"))


def run_price_deviation_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, how often and how far lines were priced away from list price."""
    return Q.price_deviation_by_product(*sources(spark, source_dir, "order_items", "products"))


def run_stock_name_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each stock product name matches the catalog: exact, normalized or unknown."""
    return Q.stock_name_reconciliation(*sources(spark, source_dir, "stock_counts", "products"))


def run_customer_email_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails (trimmed, lower case) shared by two or more customer accounts."""
    return Q.customer_email_duplicates(*sources(spark, source_dir, "customers"))


def run_sales_by_month_category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and orders by month and category, with subtotals and a total."""
    return A.sales_by_month_category_rollup(_silver(spark, source_dir))


def run_revenue_by_state_city_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers and revenue by state and city, with subtotals and a total."""
    return A.revenue_by_state_city_rollup(_silver(spark, source_dir))


def run_daily_revenue_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with a trailing seven-day average and a running total."""
    return A.daily_revenue_moving_average(S.sales_by_day(_silver(spark, source_dir)))


def run_top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products with the highest revenue in each category."""
    return A.top_products_per_category(_silver(spark, source_dir))


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per completed order (see ``strata.operators.sales.order_summary``)."""
    items, orders, products, customers = sources(
        spark, source_dir, "order_items", "shop_orders", "products", "customers")
    return S.order_summary(items, orders, products, customers)


def run_order_value_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: completed orders, lines per order, average and largest order value."""
    return A.order_value_by_day_of_orders(order_summary(spark, source_dir))


def run_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every buying customer."""
    return A.customer_rfm_of_orders(order_summary(spark, source_dir))


def run_monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of first order, and how many buy again each later month."""
    return A.monthly_cohort_retention_of_orders(order_summary(spark, source_dir))


def run_customer_lifetime_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer id: first and last completed order, orders, revenue, average order value."""
    return A.customer_lifetime_stats_of_orders(order_summary(spark, source_dir))


def run_cancellation_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share and value of order lines of cancelled orders, per product category."""
    return A.cancellation_rate_by_category(*sources(spark, source_dir, "order_items", "shop_orders", "products"))


def run_stock_days_of_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, stock on hand against the last 30 days of sales."""
    stock, products = sources(spark, source_dir, "stock_counts", "products")
    return A.stock_days_of_cover(stock, products, _silver(spark, source_dir))


def run_sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line between bronze and gold: sold, or the first reason why it is not in sales."""
    return U.sales_reconciliation(*sources(spark, source_dir, "order_items", "shop_orders", "products", "customers"))


def run_source_constraint_check(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Check keys, references and required values on the lake's copies; publish the offending rows."""
    names = {"customers": "customers", "products": "products", "orders": "shop_orders", "order_items": "order_items"}
    tables = dict(zip(names, sources(spark, source_dir, *names.values())))
    broken = open_lake(spark, lake_root).publish(U.constraint_violations(tables), "bronze", "constraint_violations")
    return U.constraint_report(tables, broken)
