"""Audits between the source, the published tables and what changed in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import line_total
from strata.operators.sales import COMPLETED


def sales_reconciliation(items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order line is sold, or missing from sales for the first reason that fits."""
    o = orders.select("order_id", "status", "customer_id", F.lit(True).alias("has_order"))
    p = products.select("product_id", F.lit(True).alias("has_product"))
    c = customers.select("customer_id", F.lit(True).alias("has_customer"))
    # Lines are summed per order first, so a hot order or product meets the joins as one row.
    lines = (items.join(p, "product_id", "left").groupBy("order_id", F.col("has_product").isNotNull().alias("has_product"))
             .agg(F.count("*").alias("lines"), F.sum(line_total("quantity", "unit_price")).alias("value")))
    outcome = (F.when(F.col("has_order").isNull(), "no_order")
               .when(~F.col("status").eqNullSafe(F.lit(COMPLETED)), "not_completed")
               .when(~F.col("has_product"), "no_product").when(F.col("has_customer").isNull(), "no_customer").otherwise("sold"))
    return (lines.join(o.join(c, "customer_id", "left"), "order_id", "left")
            .groupBy(outcome.alias("outcome"))
            .agg(F.sum("lines").alias("lines"), F.count_distinct("order_id").alias("orders"),
                 F.sum("value").cast("double").alias("value")))


def sales_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """The days whose published orders or revenue differ between two versions of gold sales by day."""
    b = before.select(F.col("order_date").alias("day_b"), F.col("num_pedidos").alias("pedidos_before"),
                      F.col("receita").alias("receita_before"), F.lit(True).alias("in_b"))
    a = after.select(F.col("order_date").alias("day_a"), F.col("num_pedidos").alias("pedidos_after"),
                     F.col("receita").alias("receita_after"), F.lit(True).alias("in_a"))
    cents = [F.coalesce(F.col(c), F.lit(0.0)).cast("decimal(30,2)") for c in ("receita_after", "receita_before")]
    same = F.col("pedidos_before").eqNullSafe(F.col("pedidos_after")) & F.col("receita_before").eqNullSafe(F.col("receita_after"))
    change = F.when(F.col("in_b").isNull(), "added").when(F.col("in_a").isNull(), "removed").otherwise("changed")
    return (b.join(a, F.col("day_b").eqNullSafe(F.col("day_a")), "full_outer").where((change != "changed") | ~same)
            .select(F.coalesce("day_b", "day_a").alias("order_date"), change.alias("change"), "pedidos_before", "pedidos_after",
                    "receita_before", "receita_after", (cents[0] - cents[1]).cast("double").alias("receita_change")))


#: Columns that refer to the key of another table.
REFERENCES = [("orders", "customer_id", "customers"), ("order_items", "order_id", "orders"),
              ("order_items", "product_id", "products")]


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rule, key, row) for each row that breaks a rule of the source.

    No column may be null, each table's first column is its key, and
    ``REFERENCES`` must find theirs.  ``row`` is the offending row as JSON.
    """
    found = []
    for name, df in tables.items():
        key = df.columns[0]
        # Written out after the joins, so that these shuffle the columns and not the longer text.
        row = [F.lit(name).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row")]
        nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), c) for c in df.columns]), lambda c: c.isNotNull())
        found.append(df.select(row[0], F.explode(nulls).alias("column_name"), F.lit("not_null").alias("rule"), row[1]))
        # Copies are counted map-side; only keys that repeat are joined back.
        repeated = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
            F.count("*").alias("n")).where("n > 1").drop("n")
        firsts = (df.join(repeated, F.col(key) == F.col("_key")).select("_key", *row)
                  .groupBy("table_name", "_key", "row").agg(F.count("*").alias("copies")))
        least = firsts.groupBy("_key").agg(F.min("row").alias("kept"))
        extra = firsts.join(least, "_key").withColumn("copies", F.col("copies") - (F.col("row") == F.col("kept")).cast("int"))
        found.append(extra.where("copies > 0").select("table_name", F.lit(key).alias("column_name"), F.lit("unique").alias("rule"), "row",
                                                      F.explode(F.expr("sequence(1L, copies)")).alias("_copy")).drop("_copy"))
        for _, column, other in (r for r in REFERENCES if r[0] == name and r[2] in tables):
            keys = tables[other].select(F.col(tables[other].columns[0]).alias("_key")).distinct()
            found.append(df.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_key"), "left_anti").select(
                row[0], F.lit(column).alias("column_name"), F.lit("references").alias("rule"), row[1]))
    return reduce(DataFrame.unionByName, found)


def constraint_report(tables: dict[str, DataFrame], violations: DataFrame) -> DataFrame:
    """The number of violations of every rule, zero included."""
    rules = [(t, c, "not_null") for t, df in tables.items() for c in df.columns]
    rules += [(t, df.columns[0], "unique") for t, df in tables.items()]
    rules += [(t, c, "references") for t, c, other in REFERENCES if t in tables and other in tables]
    every = violations.sparkSession.createDataFrame(rules, "table_name string, column_name string, rule string")
    counts = violations.groupBy("table_name", "column_name", "rule").agg(F.count("*").alias("violations"))
    return every.join(counts, ["table_name", "column_name", "rule"], "left").select(
        "table_name", "column_name", "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


# Reference SQL (DuckDB dialect) over the source tables, used by the tests.
SALES_RECONCILIATION_SQL = """
SELECT outcome, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(CAST(quantity * unit_price AS DECIMAL(38,2))) AS DOUBLE) AS value
FROM (SELECT i.*, CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN o.status IS DISTINCT FROM 'concluido' THEN 'not_completed'
                       WHEN p.product_id IS NULL THEN 'no_product' WHEN c.customer_id IS NULL THEN 'no_customer' ELSE 'sold' END AS outcome
      FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id LEFT JOIN products p ON i.product_id = p.product_id
      LEFT JOIN customers c ON o.customer_id = c.customer_id)
GROUP BY outcome
"""


def _constraint_sql() -> str:
    columns = {"customers": "customer_id name email city state created_at", "products": "product_id name category price",
               "orders": "order_id customer_id order_date status", "order_items": "order_item_id order_id product_id quantity unit_price"}
    source = {"orders": "shop_orders"}
    parts = []
    for table, names in columns.items():
        at, names = source.get(table, table), names.split()
        parts += [f"SELECT '{table}', '{c}', 'not_null', COUNT(*) FROM {at} WHERE {c} IS NULL" for c in names]
        parts.append(f"SELECT '{table}', '{names[0]}', 'unique', COUNT({names[0]}) - COUNT(DISTINCT {names[0]}) FROM {at}")
    for table, column, other in REFERENCES:
        key = columns[other].split()[0]
        parts.append(f"SELECT '{table}', '{column}', 'references', COUNT(*) FROM {source.get(table, table)} t "
                     f"WHERE t.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {source.get(other, other)} k WHERE k.{key} = t.{column})")
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) r(table_name, column_name, rule, violations)"


SOURCE_CONSTRAINT_CHECK_SQL = _constraint_sql()
