"""Data quality checks over the operational extract.

Each check is a single declarative plan: anti and left joins against unique
keys, grouped counts, or per-column profiles.  Nothing collects rows to the
driver; the only Python is the Unicode folding of distinct texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import fold_col, status_key

_UNGROUPABLE = (T.MapType,)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column.

    One small aggregate per column, unioned: each branch scans only its own
    Parquet column and shuffles only the column's distinct values after a
    map-side partial aggregation, so no branch multiplies the rows.
    """
    parts = []
    for table_name, df in tables.items():
        for field in df.schema.fields:
            if isinstance(field.dataType, _UNGROUPABLE):
                continue
            c = F.col(f"`{field.name}`")
            parts.append(df.select(c).agg(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                (F.count(F.lit(1)) - F.count(c)).alias("nulls"),
                F.count_distinct(c).alias("distinct_values"),
            ))
    return reduce(DataFrame.unionByName, parts)


def order_status_profile(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Raw status texts (null included) with counts and their normal form.

    Counts are taken per source first; the Unicode folding runs on the few
    distinct statuses that remain.
    """
    o = orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders_rows"))
    c = changes.groupBy("status").agg(F.count(F.lit(1)).alias("change_rows"))
    both = o.join(c, o["status"].eqNullSafe(c["status"]), "full_outer").select(
        F.coalesce(o["status"], c["status"]).alias("status"),
        F.coalesce("orders_rows", F.lit(0)).cast("bigint").alias("orders_rows"),
        F.coalesce("change_rows", F.lit(0)).cast("bigint").alias("change_rows"))
    return both.select("status", status_key("status").alias("normalized"), "orders_rows", "change_rows")


def dedup_order_items(items: DataFrame) -> DataFrame:
    """One row per order_item_id; rows sharing the key are exact copies."""
    return items.dropDuplicates(["order_item_id"]).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price")


def orphan_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order is missing, or whose product is null or missing."""
    o = orders.select("order_id", F.lit(True).alias("_has_order"))
    p = products.select("product_id", F.lit(True).alias("_has_product"))
    flagged = (items.select("order_item_id", "order_id", "product_id")
               .join(o, "order_id", "left").join(p, "product_id", "left")
               .select("order_item_id", "order_id", "product_id",
                       F.col("_has_order").isNull().alias("missing_order"),
                       F.col("_has_product").isNull().alias("missing_product")))
    return flagged.where(F.col("missing_order") | F.col("missing_product"))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Snapshot orders that no order line points to, whatever their status."""
    return (orders.join(items.select("order_id"), "order_id", "left_anti")
            .select("order_id", "customer_id", F.col("order_date").cast("date").alias("order_date"),
                    "status"))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose id appears on no order of any status."""
    return (customers.join(orders.select("customer_id").where(F.col("customer_id").isNotNull()),
                           "customer_id", "left_anti")
            .select("customer_id", "name", "created_at"))


def price_deviation_by_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """How often and how far lines were priced away from the list price."""
    p = products.where(F.col("price").isNotNull()).select("product_id", "price")
    lines = items.where(F.col("unit_price").isNotNull()).select("product_id", "unit_price").join(p, "product_id")
    # A list price of zero has no percentage; such lines count, but not in the average.
    pct = F.try_divide((F.col("price") - F.col("unit_price")).cast("double"), F.col("price").cast("double")) * 100
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("unit_price") < F.col("price"), 1)).alias("discounted_lines"),
        F.count(F.when(F.col("unit_price") > F.col("price"), 1)).alias("premium_lines"),
        F.avg(pct).cast("double").alias("avg_discount_pct"))


def stock_name_reconciliation(stock: DataFrame, products: DataFrame) -> DataFrame:
    """How each distinct stock name matches the catalog: exact, normalized or unknown.

    Stock rows and catalog names are reduced to distinct texts before the
    Unicode folding, so the Python work is bounded by distinct names.
    """
    names = (stock.where(F.col("produto").isNotNull()).groupBy("produto")
             .agg(F.count(F.lit(1)).alias("rows")))
    catalog = products.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    catalog_folded = (catalog.select(fold_col("name").alias("key"), "n").groupBy("key")
                      .agg(F.sum("n").alias("normalized_products")))
    exact = catalog.select(F.col("name").alias("produto"), F.col("n").alias("exact_products"))
    out = (names.join(exact, "produto", "left")
           .withColumn("key", fold_col("produto"))
           .join(catalog_folded, "key", "left")
           .select("produto", "rows",
                   F.coalesce("exact_products", F.lit(0)).cast("bigint").alias("exact_products"),
                   F.coalesce("normalized_products", F.lit(0)).cast("bigint").alias("normalized_products")))
    return out.withColumn(
        "status",
        F.when(F.col("exact_products") > 0, "exact")
        .when(F.col("normalized_products") > 0, "normalized").otherwise("unknown"))


def customer_email_duplicates(customers: DataFrame) -> DataFrame:
    """Emails (trimmed, lower case) held by two or more accounts, with their ids."""
    keyed = customers.where(F.col("email").isNotNull()).select(
        F.lower(F.trim("email")).alias("email"), "customer_id", "created_at")
    return (keyed.groupBy("email")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
                 F.min("created_at").alias("first_created_at"))
            .where(F.col("accounts") >= 2))


# Reference SQL (DuckDB dialect) over the source tables, used by the tests.
ORDER_STATUS_PROFILE_SQL = """
WITH o AS (SELECT status, COUNT(*) AS n FROM shop_orders GROUP BY status),
     c AS (SELECT status, COUNT(*) AS n FROM order_changes GROUP BY status)
SELECT COALESCE(o.status, c.status) AS status,
       strip_accents(lower(trim(COALESCE(o.status, c.status)))) AS normalized,
       CAST(COALESCE(o.n, 0) AS BIGINT) AS orders_rows, CAST(COALESCE(c.n, 0) AS BIGINT) AS change_rows
FROM o FULL OUTER JOIN c ON o.status IS NOT DISTINCT FROM c.status
"""

DEDUP_ORDER_ITEMS_SQL = """
SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price FROM order_items
"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT i.order_item_id, i.order_id, i.product_id,
       o.order_id IS NULL AS missing_order, p.product_id IS NULL AS missing_product
FROM order_items i
LEFT JOIN shop_orders o ON i.order_id = o.order_id
LEFT JOIN products p ON i.product_id = p.product_id
WHERE o.order_id IS NULL OR p.product_id IS NULL
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, status FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, name, created_at FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""

PRICE_DEVIATION_BY_PRODUCT_SQL = """
SELECT i.product_id, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE i.unit_price < p.price) AS discounted_lines,
       COUNT(*) FILTER (WHERE i.unit_price > p.price) AS premium_lines,
       AVG(CAST((p.price - i.unit_price) AS DOUBLE) / CAST(p.price AS DOUBLE) * 100) AS avg_discount_pct
FROM order_items i JOIN products p ON i.product_id = p.product_id
WHERE p.price IS NOT NULL AND i.unit_price IS NOT NULL
GROUP BY i.product_id
"""

STOCK_NAME_RECONCILIATION_SQL = """
WITH n AS (SELECT produto, COUNT(*) AS rows FROM stock_counts WHERE produto IS NOT NULL GROUP BY produto),
     e AS (SELECT name, COUNT(*) AS k FROM products GROUP BY name),
     f AS (SELECT lower(trim(regexp_replace(strip_accents(name), ' +', ' ', 'g'))) AS key, COUNT(*) AS k
           FROM products GROUP BY 1),
     j AS (SELECT n.produto, n.rows, CAST(COALESCE(e.k, 0) AS BIGINT) AS exact_products,
                  CAST(COALESCE(f.k, 0) AS BIGINT) AS normalized_products
           FROM n LEFT JOIN e ON n.produto = e.name
           LEFT JOIN f ON lower(trim(regexp_replace(strip_accents(n.produto), ' +', ' ', 'g'))) = f.key)
SELECT *, CASE WHEN exact_products > 0 THEN 'exact' WHEN normalized_products > 0 THEN 'normalized'
               ELSE 'unknown' END AS status FROM j
"""

CUSTOMER_EMAIL_DUPLICATES_SQL = """
SELECT lower(trim(email)) AS email, COUNT(*) AS accounts, list_sort(list(customer_id)) AS customer_ids,
       MIN(created_at) AS first_created_at
FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""


def _column_profile_sql() -> str:
    from strata.sources.tables import SHOP_COLUMNS
    tables = ("customers", "products", "shop_orders", "order_items", "order_changes", "stock_counts")
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
             f"COUNT(*) - COUNT(\"{c}\") AS nulls, COUNT(DISTINCT \"{c}\") AS distinct_values FROM {t}"
             for t in tables for c in SHOP_COLUMNS[t]]
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()
