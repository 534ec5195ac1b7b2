"""The sales pipeline: source tables to bronze, silver sales and gold.

``sales_refresh`` rebuilds every sales table; each layer reads the published
layer before it, so gold is always derived from what silver holds.  Every
publish is a staged replace: a rerun over unchanged input gives identical
tables and a failed run leaves the earlier tables readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.types import coerce_date_columns
from strata.lake import Lake
from strata.operators import sales as S
from strata.operators.sketches import buyers_by_day, buyers_in_both
from strata.plans.common import open_lake, sources

# Declared bronze column types per table (Spark DDL).
BRONZE_DECLARED = {
    "customers": "customer_id BIGINT, name STRING, email STRING, city STRING, state STRING, "
                 "created_at TIMESTAMP_NTZ",
    "products": "product_id BIGINT, name STRING, category STRING, price DOUBLE",
    "orders": "order_id BIGINT, customer_id BIGINT, order_date DATE, status STRING",
    "order_items": "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, "
                   "unit_price DOUBLE",
}

# Bronze table name -> source table name.
BRONZE_SOURCES = {"customers": "customers", "products": "products", "orders": "shop_orders",
                  "order_items": "order_items"}

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType())])


# Join keys to bucket bronze tables on: order lines and orders on order_id
# (so silver joins them without shuffling the lines), customers on customer_id.
BRONZE_BUCKET_KEYS = {"order_items": ["order_id"], "orders": ["order_id"], "customers": ["customer_id"]}


def bronze_ingest(lake: Lake, tables: dict[str, DataFrame], buckets: int | None = None) -> DataFrame:
    """Snapshot source tables into bronze with declared types; report row counts.

    ``tables`` maps bronze names to source frames.  Timestamp columns named
    ``*_date`` become dates first; nothing is filtered or deduplicated.  The
    count is taken from the published table, which Parquet answers from its
    file footers.

    With ``buckets=n`` order lines, orders and customers are stored bucketed
    by their join keys: the ingest pays one shuffle per table, and every job
    that later joins them through the catalog skips shuffling the order
    lines.  Worth it when bronze is read by several jobs between refreshes;
    a pipeline that rebuilds bronze for a single silver build is faster
    without (the default).  Use the session's shuffle partition count, or a
    multiple of it, for ``n``.
    """
    from strata.functions.types import cast_to_declared
    frames = {("bronze", name): cast_to_declared(coerce_date_columns(df), BRONZE_DECLARED[name])
              for name, df in tables.items()}
    specs = ({("bronze", name): (buckets, keys) for name, keys in BRONZE_BUCKET_KEYS.items() if name in tables}
             if buckets else None)
    published = lake.publish_many(frames, buckets=specs)
    counts = [(name, published[("bronze", name)].count()) for name in tables]
    return lake.spark.createDataFrame(counts, COUNT_SCHEMA)


# Key column of each bronze table, used to split database extracts into ranges.
BRONZE_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id",
               "order_items": "order_item_id"}


def bronze_ingest_from_database(lake: Lake, jdbc_url: str, source_tables: dict[str, str] | None = None,
                                num_partitions: int = 8) -> DataFrame:
    """Snapshot database tables into bronze: each extract is read in parallel
    key ranges, then published with declared types like ``bronze_ingest``.

    ``source_tables`` maps bronze names to database table names (by default
    the same names, with ``orders`` read from ``shop_orders``).
    """
    from strata.sources import jdbc
    names = source_tables or {"customers": "customers", "products": "products", "orders": "shop_orders",
                              "order_items": "order_items"}
    frames = {name: jdbc.read_table(lake.spark, jdbc_url, table, key=BRONZE_KEYS[name],
                                    num_partitions=num_partitions)
              for name, table in names.items()}
    return bronze_ingest(lake, frames)


def build_silver_sales(lake: Lake) -> DataFrame:
    """Publish silver.sales from the bronze tables."""
    b = {n: lake.table("bronze", n) for n in BRONZE_DECLARED}
    return lake.publish(S.silver_sales(b["order_items"], b["orders"], b["products"],
                                       b["customers"]), "silver", "sales")


def build_gold_sales(lake: Lake) -> dict[str, DataFrame]:
    """Publish gold.sales_by_day and gold.sales_by_category from silver.sales."""
    silver = lake.table("silver", "sales")
    out = lake.publish_many({("gold", "sales_by_day"): S.sales_by_day(silver),
                             ("gold", "sales_by_category"): S.sales_by_category(silver)})
    return {"sales_by_day": out[("gold", "sales_by_day")], "sales_by_category": out[("gold", "sales_by_category")]}


def sales_refresh(lake: Lake, tables: dict[str, DataFrame]) -> DataFrame:
    """Rebuild bronze, silver and gold sales; return gold sales by day, oldest first."""
    bronze_ingest(lake, tables)
    build_silver_sales(lake)
    gold = build_gold_sales(lake)
    return gold["sales_by_day"].orderBy("order_date")


def _source_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    frames = sources(spark, source_dir, *BRONZE_SOURCES.values())
    return dict(zip(BRONZE_SOURCES, frames))


def _silver_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    items, orders, products, customers = sources(
        spark, source_dir, "order_items", "shop_orders", "products", "customers")
    return S.silver_sales(items, orders, products, customers)


# ------------------------------------------------------------------ jobs
def run_sales_refresh(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild bronze, silver sales and gold sales by day and by category; return gold by day."""
    return sales_refresh(open_lake(spark, lake_root), _source_tables(spark, source_dir))


def run_bronze_ingest(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Snapshot the four source tables into bronze with declared types; report row counts."""
    return bronze_ingest(open_lake(spark, lake_root), _source_tables(spark, source_dir))


def run_silver_sales(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish silver sales: one row per line of a completed order, with its line total."""
    lake = open_lake(spark, lake_root)
    return lake.publish(_silver_from_sources(spark, source_dir), "silver", "sales")


def _orders_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    items, orders, products, customers = sources(
        spark, source_dir, "order_items", "shop_orders", "products", "customers")
    return S.order_summary(items, orders, products, customers)


def run_gold_sales_by_day(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish gold sales by day: completed orders and revenue, oldest day first."""
    lake = open_lake(spark, lake_root)
    out = lake.publish(S.sales_by_day_of_orders(_orders_from_sources(spark, source_dir)), "gold", "sales_by_day")
    return out.orderBy("order_date")


def run_gold_sales_by_category(spark: SparkSession, source_dir: str,
                               lake_root: str | None = None) -> DataFrame:
    """Publish gold sales by category: units and revenue, highest revenue first."""
    lake = open_lake(spark, lake_root)
    out = lake.publish(S.sales_by_category(_silver_from_sources(spark, source_dir)),
                       "gold", "sales_by_category")
    return out.orderBy(F.desc_nulls_last("receita"), F.asc_nulls_last("product_category"))


def run_revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer name over completed orders (namesakes merge)."""
    return S.revenue_by_customer_of_orders(_orders_from_sources(spark, source_dir))


def run_gold_top_customers(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish the three customer names with the highest revenue (gold.top_clientes)."""
    lake = open_lake(spark, lake_root)
    top = S.top_names(S.revenue_by_customer_of_orders(_orders_from_sources(spark, source_dir)))
    out = lake.publish(top, "gold", "top_clientes")
    return out.orderBy(F.desc_nulls_last("receita"), F.asc_nulls_last("customer_name"))


def run_buyers_across_months(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish a sketch of each day's buyers, and estimate from these who bought in both of any two months."""
    lake = open_lake(spark, lake_root)
    return buyers_in_both(lake.publish(buyers_by_day(_silver_from_sources(spark, source_dir)), "gold", "buyers_by_day"))


def run_project_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of completed orders with their day, price paid and line total."""
    items, orders = sources(spark, source_dir, "order_items", "shop_orders")
    return S.project_filter(items, orders)


# Reference SQL (DuckDB dialect) for the bronze row counts, used by the tests.
BRONZE_COUNTS_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
"""
