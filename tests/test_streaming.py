"""Streams stopped and restarted from saved progress end equal to the batch result."""

import tempfile

from pyspark.sql import functions as F

from strata.lake import Lake
from strata.streaming import jobs as J
from strata.streaming.sources import run_until_caught_up, stream_folder


def split_into_files(df, folder, parts, key):
    """Write the rows as ``parts`` files, one per slice of ``key``."""
    for i in range(parts):
        df.where(F.pmod(F.col(key), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part={i}")


def arrive(src, dst, i):
    import shutil
    shutil.copytree(f"{src}/part={i}", f"{dst}/part={i}")


def stream_in_three_runs(spark, df, key, start):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    staged, incoming = f"{root}/staged", f"{root}/incoming"
    split_into_files(df, staged, 3, key)
    for i in range(3):
        arrive(staged, incoming, i)
        run_until_caught_up(start(stream_folder(spark, f"{incoming}/*", df.schema), f"{root}/ckpt"))
    run_until_caught_up(start(stream_folder(spark, f"{incoming}/*", df.schema), f"{root}/ckpt"))


def test_changes_per_hour_counts_redelivered_change_once(spark, small_dir):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    changes = spark.read.parquet(f"{small_dir}/order_changes.parquet")
    stream_in_three_runs(spark, changes.unionByName(changes.limit(50)), "order_id",
                         lambda s, ck: J.start_changes_per_hour(lake, s, ck))
    hourly = changes.withColumn("window_start", F.date_trunc("hour", "changed_at").cast("timestamp_ntz"))
    want = sorted(hourly.groupBy("window_start", "op").agg(
        F.count_distinct("change_id").alias("changes"), F.count_distinct("order_id").alias("orders")).collect())
    assert sorted(lake.table("gold", "order_changes_per_hour").collect()) == want


def test_landing_folder_stream_ingests_each_file_once(spark, tmp_path):
    from strata.streaming.sources import stream_landing_folder
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    drop = tmp_path / "landing"
    drop.mkdir()
    sink, ckpt = lake.table_path("bronze", "landing_parsed"), str(tmp_path / "ckpt")
    # Made-up stock files arriving in two waves.
    (drop / "a.csv").write_text("produto,estoque_atual\nx,1\ny,2\n", encoding="utf-8")
    run_until_caught_up(J.start_landing_ingest(stream_landing_folder(spark, str(drop)), sink, ckpt))
    (drop / "b.json").write_text('[{"produto": "z", "estoque_atual": 3}]', encoding="utf-8")
    (drop / "c.csv").write_text('produto,estoque_atual\n"sem fim,1\n', encoding="utf-8")
    run_until_caught_up(J.start_landing_ingest(stream_landing_folder(spark, str(drop)), sink, ckpt))
    run_until_caught_up(J.start_landing_ingest(stream_landing_folder(spark, str(drop)), sink, ckpt))
    recs = sorted((r.produto, r.estoque_atual) for r in J.ingested_records(lake, sink).collect())
    assert recs == [("x", 1), ("y", 2), ("z", 3)]
    assert [r.file_name for r in J.ingested_quarantine(lake, sink).collect()] == ["c.csv"]


def test_a_file_much_older_than_the_newest_is_ingested(spark, tmp_path):
    import os
    import time

    from strata.streaming.sources import stream_landing_folder
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    drop = tmp_path / "landing"
    drop.mkdir()
    sink, ckpt = lake.table_path("bronze", "landing_parsed"), str(tmp_path / "ckpt")
    (drop / "new.csv").write_text("produto,estoque_atual\nx,1\n", encoding="utf-8")
    run_until_caught_up(J.start_landing_ingest(stream_landing_folder(spark, str(drop)), sink, ckpt))
    (drop / "old.csv").write_text("produto,estoque_atual\ny,2\n", encoding="utf-8")
    os.utime(drop / "old.csv", (time.time() - 30 * 86400,) * 2)
    run_until_caught_up(J.start_landing_ingest(stream_landing_folder(spark, str(drop)), sink, ckpt))
    assert sorted(r.produto for r in J.ingested_records(lake, sink).collect()) == ["x", "y"]
