"""Estimates within their stated error, sampling bounds, and basket mining
against brute force on the small tables."""

import itertools
import math
import os
from collections import Counter

import pytest

from strata.operators import approx as X
from strata.operators import basket as B
from strata.operators import sales as S


@pytest.fixture(scope="module")
def silver(spark, medium_dir):
    t = {n: spark.read.parquet(f"{medium_dir}/{n}.parquet")
         for n in ("order_items", "shop_orders", "products", "customers")}
    return S.silver_sales(t["order_items"], t["shop_orders"], t["products"], t["customers"]).cache()


def test_distinct_customers_within_five_percent(silver, duck_medium):
    got = {r.order_date: r.buyers_estimate for r in X.approx_distinct_customers_by_day(silver).collect()}
    exact = {r[0]: r[1] for r in duck_medium.execute(X.EXACT_DISTINCT_CUSTOMERS_BY_DAY_SQL).fetchall()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_are_order_values_within_rank_bound(silver, duck_medium):
    values = {}
    for month, _, value in duck_medium.execute(X.ORDER_VALUES_BY_MONTH_SQL).fetchall():
        values.setdefault(month, []).append(value)
    for r in X.approx_order_value_quantiles(silver).collect():
        vals = sorted(values[r.month])
        n = len(vals)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, medium_dir, duck_medium):
    items = spark.read.parquet(f"{medium_dir}/order_items.parquet")
    got = {r.product_id: r.est_lines for r in X.top_products_by_lines(items).collect()}
    exact = duck_medium.execute(X.EXACT_PRODUCT_LINES_SQL).fetchall()
    n = exact[0][2]
    must = {p for p, c, _ in exact if c >= 0.01 * n}
    allowed = {p for p, c, _ in exact if c >= 0.009 * n}
    assert must <= set(got) <= allowed
    counts = {p: c for p, c, _ in exact}
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_sample_is_repeatable_and_stratified(silver):
    a = X.sample_orders_by_state(silver, seed=5)
    assert sorted(a.collect()) == sorted(X.sample_orders_by_state(silver, seed=5).collect())
    population = Counter(r.customer_state for r in silver.select("order_id", "customer_state").distinct().collect())
    sample = Counter(r.customer_state for r in a.collect())
    assert a.count() == a.select("order_id").distinct().count()
    for state, n in population.items():
        assert abs(sample.get(state, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def brute_itemsets(baskets, min_count):
    found, size = {}, 1
    candidates = {frozenset([i]) for b in baskets for i in b}
    while candidates:
        counts = {c: sum(1 for b in baskets if c <= b) for c in candidates}
        level = {c: k for c, k in counts.items() if k >= min_count}
        found.update(level)
        size += 1
        items = sorted({i for c in level for i in c})
        candidates = {frozenset(c) for c in itertools.combinations(items, size)
                      if all(frozenset(s) in level for s in itertools.combinations(c, size - 1))}
    return found


def test_itemsets_and_rules_match_brute_force(spark, small_dir):
    t = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("order_items", "shop_orders", "products", "customers")}
    silver = S.silver_sales(t["order_items"], t["shop_orders"], t["products"], t["customers"])
    baskets = [frozenset(r.items) for r in B.transactions(silver).collect()]
    n = len(baskets)
    support = 0.004
    c = B.min_count(support, n)
    want = brute_itemsets(baskets, c)
    got = {frozenset(r.items): r.freq for r in B.frequent_itemsets(silver, support).collect()}
    assert got == want
    rules = {(tuple(r.antecedent), r.consequent): r for r in B.association_rules(silver, support, 0.1).collect()}
    expect = {}
    for s, f in want.items():
        if len(s) < 2:
            continue
        for item in s:
            ante = s - {item}
            conf = f / want[ante]
            if conf >= 0.1:
                expect[(tuple(sorted(ante)), item)] = (conf, conf / (want[frozenset([item])] / n), f / n)
    assert set(rules) == set(expect)
    for key, (conf, lift, sup) in expect.items():
        r = rules[key]
        assert math.isclose(r.confidence, conf) and math.isclose(r.lift, lift) and math.isclose(r.support, sup)


def test_only_orders_with_several_frequent_products_are_mined(spark, monkeypatch):
    orders = {1: [1, 2], 2: [1, 2, 5], 3: [1, 3], 4: [4], 5: [2]}
    sales = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products], "order_id long, product_id long")
    mined = []

    class Watched(B.FPGrowth):
        def fit(self, baskets):
            mined.extend(sorted(r["items"]) for r in baskets.collect())
            return super().fit(baskets)

    monkeypatch.setattr(B, "FPGrowth", Watched)
    found = {tuple(r["items"]): r.freq for r in B.frequent_itemsets(sales, 0.4).collect()}
    assert found == {(1,): 3, (2,): 3, (1, 2): 2} and mined == [[1, 2], [1, 2]]
    # Nothing is mined where no order holds two frequent products.
    assert {tuple(r["items"]): r.freq for r in B.frequent_itemsets(sales, 0.6).where("size = 1").collect()} == {(1,): 3, (2,): 3}
    assert B.association_rules(sales.where("order_id > 3"), 0.4).count() == 0
