"""Alerts on orders while they stream in: early cancellations and orders pending too long.

Spark's own watermark drops rows that come too late, and both alerts must count
them.  So each micro-batch is worked out with ordinary joins against lake tables.
What a batch adds is a load named after it, which a replayed batch does not add
again; the tables it replaces are written last.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.lake import Lake
from strata.operators import cdc as C
from strata.operators.waits import pending_waits
from strata.session import stage_table
from strata.streaming.jobs import stream_writer

CANCELLED = "cancelado"
#: An order is cancelled early on its own day or one of the two after it.
EARLY_DAYS = 3
OVERDUE = "INTERVAL 7 DAYS"

# Everything that arrived, what may still find a partner, what came too late for that, and the pairs found.
ARRIVED, HELD = ("silver", "cancellation_arrivals"), ("silver", "cancellation_held")
LATE, FOUND = ("silver", "cancellation_late"), ("silver", "cancellation_found")
ARRIVAL = "order_id bigint, day date, is_order boolean, customer_id bigint, cancelled_at timestamp_ntz"
EARLY = "order_id bigint, customer_id bigint, order_date date, cancelled_at timestamp_ntz"

CHANGES, WAITS = ("silver", "pending_changes"), ("silver", "pending_waits")
ALERTS, NOTICES = ("gold", "overdue_orders"), ("gold", "overdue_notices")
CHANGE = ("change_id bigint, order_id bigint, op string, customer_id bigint, order_date date, status string, "
          "changed_at timestamp_ntz")
ALERT = "order_id bigint, waiting_since timestamp_ntz, overdue_at timestamp_ntz, resolved_at timestamp_ntz"


def _read(lake: Lake, table: tuple[str, str], schema: str) -> DataFrame:
    return lake.read_table(*table) if lake.has_files(*table) else lake.spark.createDataFrame([], schema)


# ------------------------------------------------------- early cancellations
def _pairs(orders: DataFrame, cancellations: DataFrame) -> DataFrame:
    o = orders.where("is_order").select("order_id", "customer_id", F.col("day").alias("order_date"))
    c = cancellations.where("NOT is_order").select("order_id", "day", "cancelled_at")
    after = F.datediff("day", "order_date")
    return o.join(c, "order_id").where((after >= 0) & (after < EARLY_DAYS)).select(
        "order_id", "customer_id", "order_date", "cancelled_at")


def _horizon(held: DataFrame, patience_days: int) -> datetime.date | None:
    """The day before which nothing is waited for: ``patience_days`` behind the stream that is further back."""
    newest = [r.day for r in held.groupBy("is_order").agg(F.max("day").alias("day")).collect()]
    return min(newest) - datetime.timedelta(days=patience_days) if len(newest) == 2 else None


def start_early_cancellations(lake: Lake, orders: DataFrame, changes: DataFrame, checkpoint: str,
                              patience_days: int = 7, once: bool = True) -> StreamingQuery:
    """Match orders with cancellations of their first three days, both arriving as streams in any order.

    Of an order's cancellations only the first of each day matters, so an order
    changed very often takes few rows.  Both sides are held until the slower
    stream is ``patience_days`` past them; that bounds what a batch is matched with.
    Rows that arrive later still are set aside in silver.cancellation_late and
    matched with everything that ever arrived, so no pair is lost.  Rows without an
    id or a time match nothing.
    """
    placed = orders.select("order_id", F.to_date("order_date").alias("day"), F.lit(True).alias("is_order"), "customer_id",
                           F.lit(None).cast("timestamp_ntz").alias("cancelled_at"))
    cancelled = changes.where(F.col("status") == CANCELLED).select(
        "order_id", F.to_date("changed_at").alias("day"), F.lit(False).alias("is_order"), F.lit(None).cast("bigint").alias("customer_id"),
        F.col("changed_at").cast("timestamp_ntz").alias("cancelled_at"))

    def match(batch: DataFrame, batch_id: int) -> None:
        load = f"batch_{batch_id}"
        arrived = stage_table(lake.spark, batch.where("order_id IS NOT NULL AND day IS NOT NULL").groupBy(
            "order_id", "day", "is_order", "customer_id").agg(F.min("cancelled_at").alias("cancelled_at")), "arrivals")
        lake.append(arrived, *ARRIVED, load)
        held = _read(lake, HELD, ARRIVAL)
        near = held.unionByName(arrived)
        found = _pairs(arrived, near).unionByName(_pairs(held, arrived))
        horizon = _horizon(held, patience_days)
        late = arrived.where(F.col("day") < F.lit(horizon))
        if horizon is not None and not late.isEmpty():
            lake.append(late, *LATE, load)
            ever = lake.read_table(*ARRIVED)
            found = found.unionByName(_pairs(late, ever)).unionByName(_pairs(ever, late))
        lake.append(found.distinct(), *FOUND, load)
        horizon = _horizon(near, patience_days)
        if horizon is not None:
            near = near.where(F.col("day") > F.lit(horizon - datetime.timedelta(days=EARLY_DAYS)))
        lake.publish(near.distinct(), *HELD)

    return stream_writer(placed.unionByName(cancelled), checkpoint, once).foreachBatch(match).start()


def early_cancellations(lake: Lake) -> DataFrame:
    """Orders cancelled within three days so far, each with its first such cancellation."""
    return _read(lake, FOUND, EARLY).groupBy("order_id", "customer_id", "order_date").agg(
        F.min("cancelled_at").alias("cancelled_at"))


# ------------------------------------------------------------ overdue orders
def start_overdue_orders(lake: Lake, changes: DataFrame, snapshot: DataFrame, checkpoint: str,
                         once: bool = True) -> StreamingQuery:
    """Keep gold.overdue_orders: one alert for every time an order stayed pending for seven days.

    The latest changed_at so far is the stream's clock.  silver.pending_waits holds
    the waits that are open or were overdue; the open ones act as timers, which go off
    when the clock passes them, without a further change of their order.  A batch
    works out the waits of the orders it changes from all their changes, so a late
    one corrects or withdraws alerts.  What each batch raised, changed or withdrew is
    added once to gold.overdue_notices.

    A batch rewrites the kept waits and alerts, not the orders or their changes.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        columns = [c.split()[0] for c in CHANGE.split(", ")]
        fresh = stage_table(lake.spark, batch.dropDuplicates(["change_id"]).withColumns(
            {"changed_at": F.col("changed_at").cast("timestamp_ntz"), "order_date": F.to_date("order_date")}).select(*columns), "changes")
        lake.append(fresh, *CHANGES, f"batch_{batch_id}")
        seen = lake.read_table(*CHANGES)
        if lake.has_files(*WAITS):
            touched = fresh.select("order_id").distinct()
            waits = pending_waits(C.order_history_balanced(snapshot.join(touched, "order_id", "left_semi"),
                                                           seen.join(touched, "order_id", "left_semi")))
            waits = waits.unionByName(lake.read_table(*WAITS).join(touched, "order_id", "left_anti"))
        else:
            waits = pending_waits(C.order_history_balanced(snapshot, seen))
        due = F.col("waiting_since") + F.expr(OVERDUE)
        waits = stage_table(lake.spark, waits.where(F.col("resolved_at").isNull() | (F.col("resolved_at") >= due)), "waits")
        clock = F.lit(seen.agg(F.max("changed_at")).first()[0]).cast("timestamp_ntz")
        alerts = waits.where(F.coalesce("resolved_at", clock) >= due).select(
            "order_id", "waiting_since", due.alias("overdue_at"), "resolved_at")
        lake.append(_notices(_read(lake, ALERTS, ALERT), alerts), *NOTICES, f"batch_{batch_id}")
        lake.publish(alerts, *ALERTS)
        lake.publish(waits, *WAITS)

    return stream_writer(changes, checkpoint, once).foreachBatch(update).start()


def _notices(before: DataFrame, after: DataFrame) -> DataFrame:
    """What became of each alert that differs: raised, withdrawn, or changed in its end."""
    key = ["order_id", "waiting_since", "overdue_at"]
    old = before.select(*key, F.struct("resolved_at").alias("_old"))
    new = after.select(*key, F.struct("resolved_at").alias("_new"))
    notice = F.when(F.col("_old").isNull(), "raised").when(F.col("_new").isNull(), "withdrawn").otherwise("changed")
    return (old.join(new, key, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(*key, F.col("_new.resolved_at").alias("resolved_at"), notice.alias("notice")))


# Reference SQL (DuckDB dialect) over the complete source tables, used by the tests.
EARLY_CANCELLATIONS_SQL = """
SELECT o.order_id, o.customer_id, CAST(o.order_date AS DATE) AS order_date, MIN(c.changed_at) AS cancelled_at
FROM shop_orders o JOIN order_changes c ON c.order_id = o.order_id AND c.status = 'cancelado'
 AND c.changed_at >= CAST(o.order_date AS DATE) AND c.changed_at < CAST(o.order_date AS DATE) + INTERVAL 72 HOUR
GROUP BY ALL
"""

OVERDUE_ORDERS_SQL = f"""
WITH h AS ({C.ORDER_STATUS_HISTORY_SQL}),
     r AS (SELECT *, SUM(CASE WHEN status = 'pendente' THEN 0 ELSE 1 END) OVER (PARTITION BY order_id ORDER BY version) AS run FROM h),
     w AS (SELECT order_id, FIRST(valid_from ORDER BY version) AS waiting_since, LAST(valid_to ORDER BY version) AS resolved_at
           FROM r WHERE status = 'pendente' GROUP BY order_id, run)
SELECT order_id, waiting_since, waiting_since + INTERVAL 168 HOUR AS overdue_at, resolved_at
FROM w WHERE COALESCE(resolved_at, (SELECT MAX(changed_at) FROM order_changes)) >= waiting_since + INTERVAL 168 HOUR
"""
