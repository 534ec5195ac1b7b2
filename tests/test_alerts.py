"""Alerts on streamed orders: any order of arrival and any restart end in the same result."""

import datetime as dt

from pyspark.sql import functions as F

from strata.streaming import alerts as A
from strata.streaming.sources import run_until_caught_up, stream_folder
from tests.compare import assert_same

CHANGE = "change_id long, order_id long, op string, customer_id long, order_date date, status string, changed_at timestamp_ntz"
ORDER = "order_id long, customer_id long, order_date timestamp_ntz, status string"


def day(n, hour=0):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n, hours=hour)


def change(number, order, status, at, op="update"):
    return (number, order, op, None if op == "delete" else 7, None, status, at)


def test_early_cancellations_in_any_order_of_arrival(spark, lake, small_dir, duck_small, tmp_path):
    tables = {t: spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("shop_orders", "order_changes")}
    # Slices by hash reach back over the whole time span, so the later ones hold many late rows.
    for run in range(3):
        for name, rows in tables.items():
            slice_of = F.pmod(F.xxhash64("order_id", F.lit(name)), F.lit(3))
            rows.where(slice_of == run).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        for _ in range(2 if run == 2 else 1):
            streams = [stream_folder(spark, str(tmp_path / n), rows.schema) for n, rows in tables.items()]
            run_until_caught_up(A.start_early_cancellations(lake, *streams, str(tmp_path / "progress")))
    assert_same(A.early_cancellations(lake), duck_small.execute(A.EARLY_CANCELLATIONS_SQL).df())
    assert lake.read_table(*A.LATE).count() > 0
    newest = lake.read_table(*A.ARRIVED).groupBy("is_order").agg(F.max("day").alias("d")).agg(F.min("d")).first()[0]
    assert lake.read_table(*A.HELD).agg(F.min("day")).first()[0] >= newest - dt.timedelta(days=9)


def test_early_means_three_calendar_days(spark, lake, tmp_path):
    spark.createDataFrame([(n, 5, day(0, 15), "x") for n in range(1, 6)], ORDER).write.parquet(str(tmp_path / "o"))
    spark.createDataFrame([
        change(1, 1, "cancelado", day(0)), change(1, 1, "cancelado", day(0)), change(2, 1, "cancelado", day(1)),
        change(3, 2, "cancelado", day(3)), change(4, 3, "cancelado", day(3) - dt.timedelta(microseconds=1)),
        change(5, 4, "Cancelado", day(1)), change(6, 5, "cancelado", day(0) - dt.timedelta(seconds=1)),
        change(7, 99, "cancelado", day(1))], CHANGE).write.parquet(str(tmp_path / "c"))
    run_until_caught_up(A.start_early_cancellations(lake, stream_folder(spark, str(tmp_path / "o"), ORDER),
                                                    stream_folder(spark, str(tmp_path / "c"), CHANGE), str(tmp_path / "p")))
    got = sorted(A.early_cancellations(lake).collect())
    assert [(r.order_id, r.cancelled_at) for r in got] == [(1, day(0)), (3, day(3) - dt.timedelta(microseconds=1))]
    assert got[0].order_date == day(0).date()


def test_overdue_alerts_are_raised_corrected_and_withdrawn(spark, lake, tmp_path):
    snapshot = spark.createDataFrame([(1, 5, day(0), "pendente"), (2, 5, day(0), "pendente"), (3, 5, day(0), "concluido"),
                                      (4, 5, day(20), "pendente")], ORDER)
    alerts = lambda: {(r.order_id, r.waiting_since): r.resolved_at for r in lake.read_table(*A.ALERTS).collect()}
    progress = str(tmp_path / "progress")

    def arrive(*changes):
        spark.createDataFrame(changes, CHANGE).coalesce(1).write.mode("append").parquet(str(tmp_path / "c"))
        run()

    def run():
        run_until_caught_up(A.start_overdue_orders(lake, stream_folder(spark, str(tmp_path / "c"), CHANGE), snapshot, progress))

    arrive(change(1, 3, "pendente", day(6)))
    assert alerts() == {}
    # Time passes through another order's change; nothing happens to orders 1 and 2 themselves.
    arrive(change(2, 9, "concluido", day(7), "insert"))
    assert alerts() == {(1, day(0)): None, (2, day(0)): None}
    # Order 1 was settled on day 2, which is only learnt now; order 2 is settled late; order 3 waits on.
    late = change(3, 1, "concluido", day(2))
    arrive(late, late, change(4, 2, "concluido", day(9)), change(5, 3, "pendente", day(10)), change(6, 3, None, day(14), "delete"))
    assert alerts() == {(2, day(0)): day(9), (3, day(6)): day(14)}
    run()
    arrive(late)
    assert alerts() == {(2, day(0)): day(9), (3, day(6)): day(14)}
    told = sorted((r.order_id, r.notice) for r in lake.read_table(*A.NOTICES).collect())
    assert told == [(1, "raised"), (1, "withdrawn"), (2, "changed"), (2, "raised"), (3, "raised")]


def test_overdue_orders_in_slices_equal_one_run(spark, lake, small_dir, duck_small, tmp_path):
    changes = spark.read.parquet(f"{small_dir}/order_changes.parquet")
    snapshot = spark.read.parquet(f"{small_dir}/shop_orders.parquet")
    for run in range(2):
        changes.where(F.pmod(F.xxhash64("change_id"), F.lit(2)) == run).coalesce(1).write.mode("append").parquet(str(tmp_path / "c"))
        run_until_caught_up(A.start_overdue_orders(lake, stream_folder(spark, str(tmp_path / "c"), changes.schema), snapshot,
                                                   str(tmp_path / "progress")))
    assert_same(lake.read_table(*A.ALERTS), duck_small.execute(A.OVERDUE_ORDERS_SQL).df())
