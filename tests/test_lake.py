"""Publish, declared types, CTAS, scripts, drop and inventory on a private lake."""

import pytest
from pyspark.sql import functions as F

from strata.lake import TableBuild, valid_name


def frame(spark, rows, ddl="id BIGINT, v STRING"):
    return spark.createDataFrame(rows, ddl)


def test_publish_replaces_whole_table_and_reruns_equal(spark, lake):
    lake.publish(frame(spark, [(1, "a"), (2, "b")]), "silver", "t")
    lake.publish(frame(spark, [(3, "c")]), "silver", "t")
    assert sorted(lake.table("silver", "t").collect()) == [(3, "c")]
    lake.publish(frame(spark, [(3, "c")]), "silver", "t")
    assert sorted(lake.table("silver", "t").collect()) == [(3, "c")]


def test_publish_frame_reading_its_own_target(spark, lake):
    lake.publish(frame(spark, [(1, "keep"), (2, "drop"), (3, "keep")]), "silver", "t")
    lake.publish(lake.table("silver", "t").where(F.col("v") == "keep"), "silver", "t")
    assert sorted(r.id for r in lake.table("silver", "t").collect()) == [1, 3]


def test_publish_empty_frame_keeps_columns(spark, lake):
    lake.publish(frame(spark, []), "gold", "empty")
    back = lake.table("gold", "empty")
    assert back.columns == ["id", "v"] and back.count() == 0


def test_changed_schema_replaces_columns(spark, lake):
    lake.publish(frame(spark, [(1, "a")]), "silver", "t")
    lake.publish(spark.createDataFrame([(1.5,)], "x DOUBLE"), "silver", "t")
    assert lake.table("silver", "t").columns == ["x"]


@pytest.mark.parametrize("bad", ["", "1abc", "a-b", "a b", "sales;drop"])
def test_invalid_names_are_refused(spark, lake, bad):
    with pytest.raises(ValueError):
        lake.publish(frame(spark, [(1, "a")]), "silver", bad)


def test_names_are_lower_cased():
    assert valid_name("Sales_By_Day") == "sales_by_day"


def test_failed_build_keeps_previous_table(spark, lake):
    lake.publish(frame(spark, [(1, "a")]), "gold", "t")
    with pytest.raises(Exception):
        lake.create_table_as("gold", "t", "SELECT * FROM gold.no_such_table")
    # A failure while writing (ANSI overflow in a cast) also leaves it intact.
    overflow = spark.createDataFrame([(3_000_000_000,)], "q BIGINT")
    with pytest.raises(Exception):
        lake.publish_declared(overflow, "gold", "t", "q INT")
    assert lake.table("gold", "t").collect() == [(1, "a")]


def test_declared_schema_casts_drops_and_checks(spark, lake):
    df = spark.createDataFrame([(1, 2, "9.50", "x")], "a INT, b INT, price STRING, extra STRING")
    out = lake.publish_declared(df, "bronze", "t", "a BIGINT, price DOUBLE")
    assert out.dtypes == [("a", "bigint"), ("price", "double")]
    assert out.collect() == [(1, 9.5)]
    with pytest.raises(ValueError):
        lake.publish_declared(df, "bronze", "t2", "a BIGINT, missing INT")


def test_create_table_as_keeps_query_types(spark, lake):
    lake.publish(spark.createDataFrame([(1, 2), (1, 3), (None, 4)], "p BIGINT, q INT"), "bronze", "items")
    out = lake.create_table_as("gold", "u", "SELECT p, SUM(q) AS units, COUNT(*) AS lines FROM bronze.items GROUP BY p")
    assert dict(out.dtypes) == {"p": "bigint", "units": "bigint", "lines": "bigint"}
    assert sorted(out.collect(), key=repr) == sorted([(1, 5, 2), (None, 4, 1)], key=repr)


def test_script_stops_at_first_error_without_rollback(spark, lake):
    lake.publish(frame(spark, [(1, "a"), (2, "b")]), "bronze", "src")
    result = lake.run_script([
        TableBuild("silver", "s1", "SELECT * FROM bronze.src WHERE id = 1"),
        "SELECT * FROM bronze.missing_table",
        TableBuild("silver", "s3", "SELECT * FROM bronze.src"),
    ]).orderBy("position").collect()
    assert [(r.position, r.outcome, r.rows) for r in result] == [(1, "done", 1), (2, "failed", None),
                                                                 (3, "skipped", None)]
    assert lake.is_catalogued("silver", "s1") and not lake.is_catalogued("silver", "s3")


def test_drop_modes_and_prefix_sibling(spark, lake):
    for name in ("sales", "sales_by_day", "sales_keep"):
        lake.publish(frame(spark, [(1, "a")]), "silver", name)
    assert lake.drop_table("silver", "sales") is True
    assert lake.drop_table("silver", "sales_keep", delete_files=False) is False
    assert lake.drop_table("silver", "missing_table") is False
    assert not lake.is_catalogued("silver", "sales") and not lake.has_files("silver", "sales")
    assert lake.is_catalogued("silver", "sales_by_day") and lake.has_files("silver", "sales_by_day")
    assert not lake.is_catalogued("silver", "sales_keep") and lake.has_files("silver", "sales_keep")
    assert lake.read_table("silver", "sales_keep").collect() == [(1, "a")]
    with pytest.raises(ValueError):
        lake.drop_table("silver", "")


def test_read_by_path_after_unregister_many_files(spark, lake):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 7).cast("string").alias("v")).repartition(5)
    lake.publish(df, "bronze", "many")
    lake.unregister("bronze", "many")
    assert lake.read_table("bronze", "many").count() == 1000


def test_inventory_lists_tables_with_data(spark, lake):
    assert lake.inventory().count() == 0
    lake.publish(frame(spark, [(1, "a")]), "bronze", "a")
    lake.publish(frame(spark, [(1, "a")]), "gold", "b")
    inv = {(r.layer, r.table_name): (r.files, r.bytes) for r in lake.inventory().collect()}
    assert set(inv) == {("bronze", "a"), ("gold", "b")}
    assert all(files >= 1 and size > 0 for files, size in inv.values())


def test_inventory_of_missing_root_is_empty(spark):
    from strata.lake import Lake
    assert Lake(spark, "/tmp/strata-no-such-root-xyz").inventory().count() == 0


def test_sales_refresh_rerun_gives_identical_tables(spark, small_dir, lake):
    from strata.plans.sales import _source_tables, sales_refresh
    tables = _source_tables(spark, small_dir)
    sales_refresh(lake, tables)
    names = ["bronze.orders", "silver.sales", "gold.sales_by_day", "gold.sales_by_category"]
    first = {n: sorted(lake.table(*n.split(".")).collect(), key=repr) for n in names}
    sales_refresh(lake, tables)
    assert {n: sorted(lake.table(*n.split(".")).collect(), key=repr) for n in names} == first


def test_attach_registers_tables_of_an_existing_root(spark, lake):
    from strata.lake import Lake
    lake.publish(frame(spark, [(1, "a")]), "bronze", "t1")
    lake.publish(frame(spark, [(2, "b")]), "gold", "t2")
    lake.unregister("bronze", "t1")
    lake.unregister("gold", "t2")
    again = Lake(spark, lake.root)
    assert sorted(again.attach()) == ["bronze.t1", "gold.t2"]
    assert again.table("gold", "t2").collect() == [(2, "b")]
    assert again.attach() == []


def test_publish_can_normalize_types(spark, lake):
    from decimal import Decimal
    df = spark.createDataFrame([(1, Decimal("2.50"))], "q INT, price DECIMAL(10,2)")
    out = lake.publish(df, "bronze", "n", normalize=True)
    assert out.dtypes == [("q", "bigint"), ("price", "double")] and out.collect() == [(1, 2.5)]


def test_bucketed_tables_join_without_shuffle(spark, lake):
    a = spark.range(0, 5000).selectExpr("id % 500 AS k", "id AS v")
    b = spark.range(0, 500).selectExpr("id AS k", "cast(id AS string) AS name")
    lake.publish(a, "bronze", "a", buckets=(8, ["k"]))
    lake.publish(b, "bronze", "b", buckets=(8, ["k"]))
    joined = lake.table("bronze", "a").join(lake.table("bronze", "b"), "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
        assert joined.count() == 5000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    files = [f for f in __import__("os").listdir(lake.table_path("bronze", "a")) if f.endswith(".parquet")]
    assert len(files) <= 8


def test_two_lakes_with_equal_names_keep_their_own_rows(spark, lake, tmp_path):
    from strata.lake import Lake
    other = Lake(spark, str(tmp_path / "other"))
    lake.publish(frame(spark, [(1, "a")]), "bronze", "t")
    lake.publish(frame(spark, [(9, "z")]), "bronze", "only_here")
    other.publish(spark.createDataFrame([(2.5,)], "x DOUBLE"), "bronze", "t")
    assert lake.table("bronze", "t").collect() == [(1, "a")] and other.table("bronze", "t").collect() == [(2.5,)]
    assert lake.read_table("bronze", "t").collect() == [(1, "a")]
    assert lake.query("SELECT v FROM bronze.t").collect() == [("a",)]
    assert not other.is_catalogued("bronze", "only_here") and lake.is_catalogued("bronze", "only_here")


def test_a_publish_stopped_at_any_step_leaves_the_old_table(spark, lake, monkeypatch):
    from strata.lake import Lake
    lake.publish(frame(spark, [(1, "a")]), "gold", "t")
    for step in ("_mark", "_register"):
        again = Lake(spark, lake.root)
        monkeypatch.setattr(again, step, lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            again.publish(frame(spark, [(1, "a")] if step == "_register" else [(2, "b")]), "gold", "t")
        assert Lake(spark, lake.root).read_table("gold", "t").collect() == [(1, "a")]


def test_publish_writes_each_version_once_in_place(spark, lake, monkeypatch):
    lake.publish(frame(spark, [(1, "a")]), "gold", "t")
    first = lake.table_path("gold", "t")
    lake.publish(frame(spark, [(2, "b")]), "gold", "t")
    assert lake.table_path("gold", "t") != first and not hasattr(lake, "_rename")


def test_dropped_tables_stay_dropped_in_later_runs(spark, lake):
    from strata.lake import Lake
    lake.publish(frame(spark, [(1, "a")]), "silver", "gone")
    lake.publish(frame(spark, [(1, "a")]), "silver", "kept")
    later = Lake(spark, lake.root)
    assert later.drop_table("silver", "gone") is False      # an earlier run's files are left for the operator
    assert not later.has_files("silver", "gone")
    third = Lake(spark, lake.root)
    third.unregister("silver", "kept")
    assert third.attach() == ["silver.kept"]
    assert [r.table_name for r in third.inventory().collect()] == ["kept"]
    third.publish(frame(spark, [(5, "e")]), "silver", "gone")
    assert third.table("silver", "gone").collect() == [(5, "e")]


def test_dropped_landing_files_are_listed_by_prefix(spark, lake):
    import os
    os.makedirs(lake.landing_root)
    for name in ("estoque_1.csv", "estoque_2.csv", "Estoque_1.csv"):
        with open(f"{lake.landing_root}/{name}", "w") as f:
            f.write("produto,estoque_atual\nx,1\n")
    listed = lambda prefix: sorted(r.table_name for r in lake.inventory(["landing"], prefix).collect())
    assert listed("") == ["Estoque_1.csv", "estoque_1.csv", "estoque_2.csv"]
    assert listed("estoque_1") == ["estoque_1.csv"] and listed("%") == []


def test_tables_are_packed_tighter_than_by_default(spark, lake, tmp_path):
    words = spark.range(0, 50_000, 1, 1).selectExpr("id", "concat('customer ', id * 7919 % 50000) AS name")
    words.write.parquet(f"{tmp_path}/plain", compression="snappy")
    lake.publish(words, "bronze", "packed")
    plain = sum(p.stat().st_size for p in (tmp_path / "plain").glob("*.parquet"))
    assert lake.file_sizes("bronze", "packed")[1] < 0.8 * plain
