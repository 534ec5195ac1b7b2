"""Table lifecycle jobs: publish, declared types, CTAS, scripts, drop, path reads,
ad hoc SQL and the layer inventory, each run against a fresh lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.lake import Lake, TableBuild
from strata.plans.common import open_lake, sources
from strata.plans.sales import BRONZE_DECLARED, bronze_ingest, sales_refresh, _source_tables

ORDER_ITEMS_DECLARED = BRONZE_DECLARED["order_items"]

# Revenue by customer state and product category over the published bronze
# tables (Spark SQL, names resolved through the catalog).
STATE_CATEGORY_REVENUE_SQL = """
SELECT c.state AS customer_state, p.category AS product_category,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST(SUM(CAST(i.quantity AS DECIMAL(19,0)) * CAST(i.unit_price AS DECIMAL(18,2))) AS DOUBLE) AS receita
FROM bronze.order_items i
JOIN bronze.orders o ON i.order_id = o.order_id
JOIN bronze.products p ON i.product_id = p.product_id
JOIN bronze.customers c ON o.customer_id = c.customer_id
WHERE o.status = 'concluido'
GROUP BY c.state, p.category
"""

UNITS_BY_PRODUCT_SQL = """
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units, COUNT(*) AS lines
FROM bronze.order_items GROUP BY product_id
"""


def run_publish_table(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish all orders, then replace the table with its own pending rows."""
    lake = open_lake(spark, lake_root)
    (orders,) = sources(spark, source_dir, "shop_orders")
    lake.publish(orders.select("order_id", "customer_id", "order_date", "status"), "silver", "orders_pub")
    pending = lake.table("silver", "orders_pub").where(F.col("status") == "pendente")
    lake.publish(pending, "silver", "orders_pub")
    return lake.table("silver", "orders_pub")


def run_publish_declared_schema(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish the order lines with caller-declared column types."""
    (items,) = sources(spark, source_dir, "order_items")
    return open_lake(spark, lake_root).publish_declared(items, "bronze", "order_items", ORDER_ITEMS_DECLARED)


def run_create_table_as(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Build gold.units_by_product from a SQL query over bronze order lines."""
    lake = open_lake(spark, lake_root)
    (items,) = sources(spark, source_dir, "order_items")
    lake.publish(items, "bronze", "order_items")
    lake.create_table_as("gold", "units_by_product", UNITS_BY_PRODUCT_SQL)
    return lake.table("gold", "units_by_product")


def run_sql_script(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """A four-step script whose third step reads a missing table."""
    lake = open_lake(spark, lake_root)
    (orders,) = sources(spark, source_dir, "shop_orders")
    lake.publish(orders, "bronze", "orders")
    return lake.run_script([
        TableBuild("silver", "s1", "SELECT * FROM bronze.orders WHERE status = 'cancelado'"),
        TableBuild("silver", "s2", "SELECT * FROM bronze.orders WHERE status = 'pendente'"),
        TableBuild("silver", "s_missing", "SELECT * FROM bronze.table_that_does_not_exist"),
        TableBuild("silver", "s3", "SELECT * FROM bronze.orders"),
    ])


def run_drop_table(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Drop with and without files, and a missing table; report what remains."""
    lake = open_lake(spark, lake_root)
    (orders,) = sources(spark, source_dir, "shop_orders")
    for name in ("sales", "sales_by_day", "sales_keep"):
        lake.publish(orders, "silver", name)
    lake.drop_table("silver", "sales")
    lake.drop_table("silver", "sales_keep", delete_files=False)
    lake.drop_table("silver", "missing_table")
    rows = [(n, lake.is_catalogued("silver", n), lake.has_files("silver", n))
            for n in ("sales", "sales_by_day", "sales_keep", "missing_table")]
    return spark.createDataFrame(rows, "table_name string, catalogued boolean, has_files boolean")


def run_path_table_scan(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish bronze order_items, unregister it, then read it by path."""
    lake = open_lake(spark, lake_root)
    (items,) = sources(spark, source_dir, "order_items")
    lake.publish_declared(items, "bronze", "order_items", ORDER_ITEMS_DECLARED)
    lake.unregister("bronze", "order_items")
    return lake.read_table("bronze", "order_items")


def run_sql_query(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish the bronze tables, answer catalog statements, then run the revenue SQL."""
    lake = open_lake(spark, lake_root)
    bronze_ingest(lake, _source_tables(spark, source_dir))
    schemas = {r[0] for r in lake.query("SHOW SCHEMAS").collect()}
    if "bronze" not in schemas:
        raise RuntimeError("bronze layer missing from the catalog")
    lake.query("DESCRIBE TABLE bronze.orders").collect()
    return lake.query(STATE_CATEGORY_REVENUE_SQL)


def run_layer_inventory(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild the sales lake, then list each layer's tables with file counts and sizes."""
    lake = open_lake(spark, lake_root)
    sales_refresh(lake, _source_tables(spark, source_dir))
    return lake.inventory()


def compact_tables(lake: Lake, tables: list[tuple[str, str]]) -> DataFrame:
    """Merge the small files of each (layer, table); report rows, files before and after, and bytes after."""
    rows = []
    for layer, table in tables:
        before = lake.file_sizes(layer, table)[0]
        lake.compact(layer, table)
        rows.append((table, lake.table(layer, table).count(), before, *lake.file_sizes(layer, table)))
    return lake.spark.createDataFrame(rows, "table_name string, row_count bigint, files_before bigint, files_after bigint, bytes_after bigint")


# Reference SQL (DuckDB dialect) over the source tables, used by the tests.
PUBLISH_TABLE_SQL = """
SELECT order_id, customer_id, order_date, status FROM shop_orders WHERE status = 'pendente'
"""

PUBLISH_DECLARED_SCHEMA_SQL = """
SELECT order_item_id, order_id, product_id, quantity, CAST(unit_price AS DOUBLE) AS unit_price FROM order_items
"""

CREATE_TABLE_AS_SQL = """
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units, COUNT(*) AS lines FROM order_items GROUP BY product_id
"""

SQL_SCRIPT_SQL = """
SELECT 1 AS position, 'done' AS outcome, (SELECT COUNT(*) FROM shop_orders WHERE status = 'cancelado') AS rows
UNION ALL SELECT 2, 'done', (SELECT COUNT(*) FROM shop_orders WHERE status = 'pendente')
UNION ALL SELECT 3, 'failed', NULL
UNION ALL SELECT 4, 'skipped', NULL
"""

DROP_TABLE_SQL = """
SELECT * FROM (VALUES ('sales', false, false), ('sales_by_day', true, true), ('sales_keep', false, true),
                      ('missing_table', false, false)) t(table_name, catalogued, has_files)
"""

SQL_QUERY_SQL = """
SELECT c.state AS customer_state, p.category AS product_category, COUNT(DISTINCT o.order_id) AS orders,
       CAST(SUM(i.quantity * i.unit_price) AS DOUBLE) AS receita
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id JOIN customers c ON o.customer_id = c.customer_id
WHERE o.status = 'concluido' GROUP BY c.state, p.category
"""
