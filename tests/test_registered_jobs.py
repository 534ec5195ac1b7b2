"""Jobs without reference SQL, run with their own parameters and held against
plain Python over the same tables."""

import itertools
import math

import pandas as pd
import pytest
from strata.operators.approx import EXACT_DISTINCT_CUSTOMERS_BY_DAY_SQL, ORDER_VALUES_BY_MONTH_SQL
from strata.operators.sales import SILVER_SALES_SQL
from strata.plans import lifecycle


def test_inventory_lists_the_published_tables(spark, small_dir):
    got = lifecycle.run_layer_inventory(spark, small_dir).collect()
    assert {(r.layer, r.table_name) for r in got} == {
        *(("bronze", t) for t in ("customers", "products", "orders", "order_items")), ("silver", "sales"),
        ("gold", "sales_by_day"), ("gold", "sales_by_category")}
