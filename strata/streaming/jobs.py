"""Streaming jobs: landing ingest, order merge and continuously kept gold tables.

Exactly-once across stops and restarts comes from Spark itself: the file
source logs which files each micro-batch read, stateful operators (dedup,
aggregation) keep their state in the checkpoint, and every sink is idempotent
for a replayed batch (the Parquet file sink's commit log, a full
replace of a table).

The kept gold tables are aggregates whose size is bounded by the calendar or
the catalog (days, hours x change kinds, categories), so they are written in
complete mode.  What the dedups remember grows with the keys seen; it lies in
RocksDB on the executors' disks, not in their memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.money import line_total, money
from strata.lake import Lake
from strata.operators import cdc as C
from strata.operators import sales as S
from strata.operators import stock as K
from strata.sources import landing as L


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_writer(df: DataFrame, checkpoint: str, once: bool):
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if once else w


# ------------------------------------------------------------------ landing
def start_landing_ingest(files: DataFrame, sink_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Parse arriving landing files; append one row per file (records included)
    to a Parquet folder through Spark's exactly-once file sink."""
    parsed = L.parse_landing_files(files)
    return (stream_writer(parsed, checkpoint, once).format("parquet").option("path", sink_path)
            .outputMode("append").start())


def ingested_records(lake: Lake, sink_path: str) -> DataFrame:
    """Records of every readable file ingested so far, with its dropped_at."""
    parsed = lake.spark.read.parquet(sink_path)
    return L.landing_records(parsed).select("file_id", "record_no", "produto", "estoque_atual", "dropped_at")


def ingested_quarantine(lake: Lake, sink_path: str) -> DataFrame:
    return L.quarantined(lake.spark.read.parquet(sink_path))


# ------------------------------------------------------------------- orders
def start_orders_merge(lake: Lake, changes: DataFrame, snapshot: DataFrame, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """Keep silver.orders current while changes stream in.

    The stream keeps no state of its own.  Each micro-batch is folded into
    silver.order_changes_latest, which holds one row per changed order (the
    latest by changed_at, change_id), and the orders are published from it.  A
    batch replayed after a failure, a change delivered twice and a change that
    arrives after a newer one all leave that maximum as it is.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = C.latest_changes(batch)
        if lake.has_files("silver", "order_changes_latest"):
            latest = C.merge_latest(lake.read_table("silver", "order_changes_latest"), latest)
        latest = lake.publish(latest, "silver", "order_changes_latest")
        lake.publish(C.current_orders(snapshot, latest), "silver", "orders")

    return stream_writer(changes, checkpoint, once).foreachBatch(merge).start()


# ---------------------------------------------------------------- kept gold
def _publish_complete(lake: Lake, layer: str, table: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        lake.publish(batch, layer, table)
    return publish


def start_stock_by_category(lake: Lake, stock: DataFrame, products: DataFrame, checkpoint: str,
                            once: bool = True) -> StreamingQuery:
    """gold.estoque_por_categoria kept current as stock count rows stream in."""
    valued = K.stock_valuation(stock, products)
    agg = (valued.groupBy("categoria")
           .agg(F.sum("estoque_atual").cast("bigint").alias("unidades_em_estoque"),
                F.sum(money("valor_em_estoque")).alias("_valor")))
    out = agg.select("categoria", "unidades_em_estoque", F.col("_valor").cast("double").alias("valor_total"))
    return (stream_writer(out, checkpoint, once).outputMode("complete")
            .foreachBatch(_publish_complete(lake, "gold", "estoque_por_categoria")).start())


def start_sales_by_day(lake: Lake, items: DataFrame, orders: DataFrame, products: DataFrame,
                       customers: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
    """gold.sales_by_day kept current as order lines stream in.

    Revenue adds up line by line.  Distinct orders per day are counted by a
    second branch that keeps only the first line of each order (streaming
    dedup on order_id); an order has one day, so the count adds up too.
    """
    cust = customers.select("customer_id")
    orders_c = S.completed_orders(orders).select("order_id", "customer_id", "order_date").join(cust, "customer_id")
    lines = (items.select("order_id", "product_id", "quantity", "unit_price")
             .join(products.select("product_id"), "product_id")
             .join(orders_c.select("order_id", "order_date"), "order_id"))
    revenue = lines.select("order_date", line_total("quantity", "unit_price").alias("amount"),
                           F.lit(0).alias("new_order"))
    firsts = lines.dropDuplicates(["order_id"]).select(
        "order_date", F.lit(None).cast(revenue.schema["amount"].dataType).alias("amount"),
        F.lit(1).alias("new_order"))
    agg = (revenue.unionByName(firsts).groupBy("order_date")
           .agg(F.sum("new_order").cast("bigint").alias("num_pedidos"),
                F.sum("amount").cast("double").alias("receita")))
    return (stream_writer(agg, checkpoint, once).outputMode("complete")
            .foreachBatch(_publish_complete(lake, "gold", "sales_by_day")).start())


def start_changes_per_hour(lake: Lake, changes: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
    """gold.order_changes_per_hour: distinct changes and orders per hour and kind.

    Redelivered change_ids are dropped by a streaming dedup; distinct orders
    come from a second dedup on (hour, kind, order).  No watermark: changes
    count however late they arrive, so both dedups keep their keys.
    """
    hourly = changes.withColumn("window_start", F.date_trunc("hour", "changed_at").cast("timestamp_ntz"))
    per_change = hourly.dropDuplicates(["change_id"]).select("window_start", "op", F.lit(1).alias("c"), F.lit(0).alias("o"))
    per_order = hourly.dropDuplicates(["window_start", "op", "order_id"]).select(
        "window_start", "op", F.lit(0).alias("c"), F.lit(1).alias("o"))
    agg = (per_change.unionByName(per_order).groupBy("window_start", "op")
           .agg(F.sum("c").cast("bigint").alias("changes"), F.sum("o").cast("bigint").alias("orders")))
    return (stream_writer(agg, checkpoint, once).outputMode("complete")
            .foreachBatch(_publish_complete(lake, "gold", "order_changes_per_hour")).start())


# Reference SQL (DuckDB dialect) for the hourly change counts, used by the tests.
CHANGES_PER_HOUR_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, op, COUNT(DISTINCT change_id) AS changes,
       COUNT(DISTINCT order_id) AS orders
FROM order_changes GROUP BY 1, 2
"""
