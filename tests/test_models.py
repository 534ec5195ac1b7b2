"""Sales and stock models on made-up rows covering the cases the extracts rarely show."""

import datetime as dt
from decimal import Decimal

from strata.functions.types import coerce_date_columns, lake_type, normalize_types
from strata.operators import sales as S

T = dt.datetime


def shop(spark):
    # Made-up shop rows covering the odd cases.
    customers = spark.createDataFrame(
        [(1, "Ana", "SP"), (2, "Ana", "RJ"), (3, "Bia", "SP")], "customer_id BIGINT, name STRING, state STRING"
    ).selectExpr("customer_id", "name", "'c' AS city", "state")
    products = spark.createDataFrame(
        [(10, "Caneca", "Casa", Decimal("10.00")), (11, "Mesa", None, Decimal("99.90"))],
        "product_id BIGINT, name STRING, category STRING, price DECIMAL(10,2)")
    orders = spark.createDataFrame([
        (100, 1, T(2025, 1, 1, 10, 30), "concluido"),
        (101, 2, T(2025, 1, 1), "Concluido"),      # dirty status: excluded
        (102, 3, T(2025, 1, 2), "concluido"),
        (103, None, T(2025, 1, 2), "concluido"),   # null customer: dropped
        (104, 3, T(2025, 1, 3), None),
    ], "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, status STRING")
    items = spark.createDataFrame([
        (1, 100, 10, 2, Decimal("9.99")),          # paid price differs from list price
        (1, 100, 10, 2, Decimal("9.99")),          # repeated extract row counts again
        (2, 100, 11, 1, None),                     # null price
        (3, 102, 11, 3, Decimal("0.10")),
        (4, 999, 10, 1, Decimal("1.00")),          # orphan order
        (5, 102, None, 1, Decimal("1.00")),        # null product
    ], "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, unit_price DECIMAL(10,2)")
    return items, orders, products, customers


def test_silver_sales_rules(spark):
    silver = S.silver_sales(*shop(spark))
    rows = sorted((r.order_id, r.product_id, r.unit_price, r.item_total) for r in silver.collect())
    assert rows == [(100, 10, 9.99, 19.98), (100, 10, 9.99, 19.98), (100, 11, None, None), (102, 11, 0.1, 0.3)]
    assert silver.schema["order_date"].dataType.simpleString() == "date"


def test_gold_sums_are_exact_and_null_aware(spark):
    silver = S.silver_sales(*shop(spark))
    by_day = [(r.order_date, r.num_pedidos, r.receita) for r in S.sales_by_day(silver).collect()]
    assert by_day == [(dt.date(2025, 1, 1), 1, 39.96), (dt.date(2025, 1, 2), 1, 0.3)]
    by_cat = {r.product_category: (r.unidades_vendidas, r.receita) for r in S.sales_by_category(silver).collect()}
    assert by_cat == {"Casa": (4, 39.96), None: (4, 0.3)}


def test_top_customers_tie_breaks_by_name(spark):
    sales = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 5.0), ("d", 1.0), ("e", None)],
                                  "customer_name STRING, item_total DOUBLE")
    assert [r.customer_name for r in S.top_customers(sales).collect()] == ["a", "b", "c"]


def test_type_rules_from_schema_only(spark):
    df = spark.createDataFrame([], "a INT, b DECIMAL(10,2), c BOOLEAN, d TIMESTAMP_NTZ, e DATE, f STRING, "
                                   "g ARRAY<INT>, h FLOAT, i TINYINT, j VOID")
    assert [lake_type(f.dataType) for f in normalize_types(df).schema.fields] == [
        "bigint", "double", "boolean", "timestamp", "date", "string", "array<int>", "double", "bigint", "string"]


def test_coerce_date_columns_only_touches_timestamp_named_date(spark):
    df = spark.createDataFrame([(T(2025, 3, 1, 23, 59), T(2025, 3, 1, 23, 59), "2025-03-01", T(2025, 3, 1))],
                               "order_date TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, ship_date STRING, Due_Date TIMESTAMP_NTZ")
    out = coerce_date_columns(df)
    assert [t for _, t in out.dtypes] == ["date", "timestamp_ntz", "string", "timestamp_ntz"]
    assert out.first().order_date == dt.date(2025, 3, 1)
