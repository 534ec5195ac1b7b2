"""Runnable streaming jobs.  Each runs its stream until caught up, then once
more from its saved progress (a restart that must change nothing), and returns
the kept table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.common import open_lake, sources
from strata.streaming import alerts as A
from strata.streaming import jobs as J
from strata.streaming.sources import run_until_caught_up, stream_table


def _twice(start) -> None:
    run_until_caught_up(start())
    run_until_caught_up(start())


def run_landing_stream_ingest(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Ingest dropped stock files as a stream, each exactly once across restarts."""
    lake = open_lake(spark, lake_root)
    sink = lake.table_path("bronze", "landing_parsed")
    ckpt = f"{lake.root}/_checkpoints/landing_ingest"
    _twice(lambda: J.start_landing_ingest(stream_table(spark, source_dir, "landing_files"), sink, ckpt))
    return J.ingested_records(lake, sink)


def run_orders_cdc_stream_merge(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Keep the current orders from the change feed read as a stream."""
    lake = open_lake(spark, lake_root)
    (snapshot,) = sources(spark, source_dir, "shop_orders")
    ckpt = f"{lake.root}/_checkpoints/orders_merge"
    _twice(lambda: J.start_orders_merge(lake, stream_table(spark, source_dir, "order_changes"), snapshot, ckpt))
    return lake.table("silver", "orders")


def run_stream_stock_by_category(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Keep gold stock by category current while stock counts stream in."""
    lake = open_lake(spark, lake_root)
    (products,) = sources(spark, source_dir, "products")
    ckpt = f"{lake.root}/_checkpoints/stock_by_category"
    _twice(lambda: J.start_stock_by_category(lake, stream_table(spark, source_dir, "stock_counts"), products, ckpt))
    return lake.table("gold", "estoque_por_categoria")


def run_stream_sales_by_day(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Keep gold sales by day current while order lines stream in."""
    lake = open_lake(spark, lake_root)
    orders, products, customers = sources(spark, source_dir, "shop_orders", "products", "customers")
    ckpt = f"{lake.root}/_checkpoints/sales_by_day"
    _twice(lambda: J.start_sales_by_day(lake, stream_table(spark, source_dir, "order_items"), orders, products,
                                        customers, ckpt))
    return lake.table("gold", "sales_by_day")


def run_stream_changes_per_hour(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Keep changes and changed orders per hour and kind from the change feed stream."""
    lake = open_lake(spark, lake_root)
    ckpt = f"{lake.root}/_checkpoints/changes_per_hour"
    _twice(lambda: J.start_changes_per_hour(lake, stream_table(spark, source_dir, "order_changes"), ckpt))
    return lake.table("gold", "order_changes_per_hour")


def run_stream_early_cancellations(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Find orders cancelled within three days of being placed while orders and changes stream in."""
    lake = open_lake(spark, lake_root)
    ckpt = f"{lake.root}/_checkpoints/early_cancellations"
    _twice(lambda: A.start_early_cancellations(lake, stream_table(spark, source_dir, "shop_orders"),
                                               stream_table(spark, source_dir, "order_changes"), ckpt))
    return A.early_cancellations(lake)


def run_stream_overdue_orders(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Raise one alert for every order that stays pending for seven days while its changes stream in."""
    lake = open_lake(spark, lake_root)
    (snapshot,) = sources(spark, source_dir, "shop_orders")
    ckpt = f"{lake.root}/_checkpoints/overdue_orders"
    _twice(lambda: A.start_overdue_orders(lake, stream_table(spark, source_dir, "order_changes"), snapshot, ckpt))
    return lake.table("gold", "overdue_orders")
