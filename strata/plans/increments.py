"""Sales that arrive in loads: bronze grows, and gold is rewritten only where it changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from strata.functions.types import cast_to_declared, coerce_date_columns
from strata.lake import Lake
from strata.operators import sales as S
from strata.plans.orders import refresh_changed_days
from strata.plans.sales import BRONZE_DECLARED
from strata.session import stage_table

GOLD, APPLIED = ("gold", "sales_by_day"), ("gold", "sales_by_day_loads")
GROWING = ("orders", "order_items")


def publish_reference_tables(lake: Lake, customers: DataFrame, products: DataFrame) -> None:
    """Publish the complete bronze customers and products, which the loads of orders refer to."""
    lake.publish_many({("bronze", name): cast_to_declared(coerce_date_columns(df), BRONZE_DECLARED[name])
                       for name, df in (("customers", customers), ("products", products))})


def append_sales(lake: Lake, load: str, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Append a load of orders and order lines to bronze and bring gold sales by day up to date.

    Only the days of new orders, and of orders that got new lines, are worked out
    again.  A line may come before its order: it waits in bronze and counts once the
    order is there.  The result is the same however the rows were split into loads.

    Which loads gold already shows is noted after gold itself.  So a run that failed
    anywhere can be repeated under the same name: rows that bronze has are not
    added again, and the days they touch are still rewritten.
    """
    for name, df in zip(GROWING, (orders, order_items)):
        lake.append(cast_to_declared(coerce_date_columns(df), BRONZE_DECLARED[name]), "bronze", name, load)
    known = {name: lake.loads("bronze", name) for name in GROWING}
    shown = {tuple(r) for r in lake.read_table(*APPLIED).collect()} if lake.has_files(*APPLIED) else set()
    fresh = {name: [path for x, path in loads.items() if (name, x) not in shown] for name, loads in known.items()}
    if lake.has_files(*GOLD) and not any(fresh.values()):
        return lake.read_table(*GOLD)
    bronze = {name: lake.read_table("bronze", name) for name in BRONZE_DECLARED}
    if shown and lake.has_files(*GOLD):
        new = {name: reduce(DataFrame.unionByName, [lake.spark.read.schema(bronze[name].schema).parquet(p) for p in paths], bronze[name].limit(0))
               for name, paths in fresh.items()}
        days = new["orders"].select("order_date").unionByName(
            bronze["orders"].join(new["order_items"].select("order_id").distinct(), "order_id", "left_semi").select("order_date"))
        days = stage_table(lake.spark, days.distinct(), "days")
        orders_then = bronze["orders"].join(days, "order_date", "left_semi")
        silver = S.silver_sales(bronze["order_items"], orders_then, bronze["products"], bronze["customers"])
        gold = refresh_changed_days(lake, lake.read_table(*GOLD), days, silver)
    else:
        gold = lake.publish(S.sales_by_day(S.silver_sales(*[bronze[x] for x in ("order_items", "orders", "products", "customers")])), *GOLD)
    lake.publish(lake.spark.createDataFrame([(name, x) for name, loads in known.items() for x in loads], "table_name string, load string"), *APPLIED)
    return gold
