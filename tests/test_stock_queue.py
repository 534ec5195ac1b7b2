"""Allocation with one product in most demand, stock counts between sales, waits and buyers, against plain loops."""

import datetime
from collections import defaultdict

import pandas as pd
import pytest
from strata.operators.allocation import allocate_stock
from strata.operators.intervals import overlap_join
from strata.operators.sales import SILVER_SALES_SQL
from strata.plans import sales

END = pd.Timestamp("2026-07-01")


def test_a_product_with_most_of_the_demand(spark):
    orders = spark.range(3000).selectExpr("id AS order_id", "timestampadd(HOUR, int(id % 70), timestamp_ntz'2025-01-01 00:00:00') AS order_date",
                                          "'pendente' AS status")
    items = orders.selectExpr("order_id AS order_item_id", "order_id", "IF(order_id % 50 = 0, 2, 1) AS product_id", "int(order_id % 3) AS quantity")
    products = spark.createDataFrame([(1, "hot"), (2, "cold")], "product_id long, name string")
    counted = spark.createDataFrame([("hot", 1000), ("hot", None), ("cold", -5)], "produto string, estoque_atual long")
    got = sorted(allocate_stock(items.union(items), orders, products, counted).collect(), key=lambda r: (r.order_id % 70 // 24, r.order_id))
    ahead, left = {1: 0, 2: 0}, {1: 1000, 2: 0}
    for r in got:
        given = min(left[r.product_id], r.quantity)
        assert (r.demand_before, r.allocated, r.order_ready) == (ahead[r.product_id], given, given == r.quantity)
        ahead[r.product_id] += r.quantity
        left[r.product_id] -= given
    assert len(got) == 2000 and left[1] == 0


def test_long_and_empty_spans_overlap_once(spark):
    at = lambda day: datetime.datetime(2020, 1, 1) + datetime.timedelta(days=day)
    left = [(i % 2, i, at(i * 11 % 400), at(i * 11 % 400 + (900 if i % 5 == 0 else i % 3))) for i in range(60)]
    right = [(i % 2, i, at(i * 7 % 500), at(i * 7 % 500 + (i % 4) * 20)) for i in range(60)]
    got = overlap_join(spark.createDataFrame(left, "k int, a int, since timestamp_ntz, until timestamp_ntz"),
                       spark.createDataFrame(right, "k int, b int, since timestamp_ntz, until timestamp_ntz"), ["k"])
    want = sorted((k, a, b, max(s, t), min(u, v)) for k, a, s, u in left for j, b, t, v in right if k == j and max(s, t) < min(u, v))
    assert sorted(map(tuple, got.select("k", "a", "b", "overlap_from", "overlap_to").collect())) == want


def test_buyers_across_months(spark, medium_dir, duck_medium):
    months = defaultdict(set)
    for customer, day in duck_medium.execute(f"SELECT customer_id, order_date FROM ({SILVER_SALES_SQL}) s").fetchall():
        months[day.replace(day=1)].add(customer)
    got = {(r.month_a, r.month_b): r for r in sales.run_buyers_across_months(spark, medium_dir).collect()}
    assert got.keys() == {(a, b) for a in months for b in months if a < b}
    for (a, b), r in got.items():
        either = len(months[a] | months[b])
        assert abs(r.buyers_either - either) <= 0.05 * either and abs(r.buyers_both - len(months[a] & months[b])) <= 0.05 * either
