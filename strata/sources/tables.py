"""Readers for the shop's operational tables as the lake receives them.

Each table is a Parquet data set named after the table under a base folder.
Column pruning and filters reach the Parquet scan, so readers load lazily and
never select more than the caller uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = ("customers", "products", "shop_orders", "order_items",
               "order_changes", "stock_counts", "landing_files")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One source table from ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def read_sources(spark: SparkSession, base: str, names=SHOP_TABLES) -> dict[str, DataFrame]:
    return {n: read_source(spark, base, n) for n in names}


# Columns of the shop's source tables, in stored order.
SHOP_COLUMNS = {
    "customers": ["customer_id", "name", "email", "city", "state", "created_at"],
    "products": ["product_id", "name", "category", "price"],
    "shop_orders": ["order_id", "customer_id", "order_date", "status"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
    "order_changes": ["change_id", "order_id", "op", "customer_id", "order_date", "status", "changed_at"],
    "stock_counts": ["count_id", "file_name", "produto", "estoque_atual"],
    "landing_files": ["file_id", "file_name", "dropped_at", "body"],
}
