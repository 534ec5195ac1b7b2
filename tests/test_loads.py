"""Tables that grow by loads: repeats, failures, merging, and gold that follows."""

import datetime

import pytest
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.plans import increments
from strata.plans.lifecycle import compact_tables
from strata.plans.sales import _source_tables


def ids(df):
    return sorted(r.id for r in df.collect())


def test_loads_count_once_and_survive_a_merge(spark, lake):
    for n in range(4):
        rows = spark.range(n * 10, n * 10 + 10).withColumn("v", F.lit(None).cast("string")).repartition(5)
        assert lake.append(rows, "bronze", "t", f"day_{n}") is True
    assert lake.append(spark.range(5).withColumn("v", F.lit("x")), "bronze", "t", "day_2") is False
    assert ids(lake.table("bronze", "t")) == ids(lake.read_table("bronze", "t")) == list(range(40))
    report = compact_tables(lake, [("bronze", "t")]).first()
    assert (report.row_count, report.files_before > 10, report.files_after) == (40, True, 1)
    assert ids(lake.table("bronze", "t")) == list(range(40)) and lake.compact("bronze", "t") is False
    # A merged table still knows its loads, in a later run too.
    later = Lake(spark, lake.root)
    later.attach()
    assert later.append(spark.range(5).withColumn("v", F.lit("x")), "bronze", "t", "day_2") is False
    assert later.append(spark.range(40, 42).withColumn("v", F.lit("x")), "bronze", "t", "day_4") is True
    assert ids(later.table("bronze", "t")) == list(range(42))
    assert {(r.table_name, r.files > 0) for r in later.inventory(["bronze"]).collect()} == {("t", True)}


def test_a_failed_load_or_merge_changes_nothing(spark, lake, monkeypatch):
    lake.append(spark.range(10).repartition(4), "bronze", "t", "one")
    with pytest.raises(Exception):
        lake.append(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "bronze", "t", "two")
    with pytest.raises(ValueError):
        lake.append(spark.range(3).selectExpr("string(id) AS id"), "bronze", "t", "two")
    assert ids(lake.table("bronze", "t")) == list(range(10))
    assert lake.append(spark.range(10, 12), "bronze", "t", "two") is True
    # A load that arrives while files are merged makes the merge fail.
    reader = Lake.read_table

    def slow(self, *name):
        if name == ("bronze", "t"):
            monkeypatch.setattr(Lake, "read_table", reader)
            Lake(spark, lake.root).append(spark.range(12, 13), "bronze", "t", "three")
        return reader(self, *name)

    monkeypatch.setattr(Lake, "read_table", slow)
    with pytest.raises(RuntimeError):
        lake.compact("bronze", "t")
    assert ids(Lake(spark, lake.root).read_table("bronze", "t")) == list(range(13))


def test_a_replaced_table_forgets_its_loads(spark, lake):
    lake.append(spark.range(3), "bronze", "t", "one")
    lake.publish(spark.range(1), "bronze", "t")
    assert lake.append(spark.range(5, 7), "bronze", "t", "one") is True
    assert ids(lake.table("bronze", "t")) == [0, 5, 6]


def test_landing_names_compare_as_text(spark, lake):
    assert lake.list_landing().count() == 0
    import os
    os.makedirs(lake.landing_root)
    for name, text in {"a_1.csv": "é", "A_1.csv": "", "axb": "xy", "a": "1"}.items():
        with open(f"{lake.landing_root}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    assert sorted(map(tuple, lake.list_landing("a_").collect())) == [("a_1.csv", 2)]
    assert lake.list_landing().count() == 4 and lake.list_landing("b").count() == 0


def test_landing_is_listed_by_tasks_with_hidden_files_and_without_folders(spark, lake):
    import os
    os.makedirs(f"{lake.landing_root}/folder")
    for name in ("a.csv", "_a.csv", ".a", "b._COPYING_", "a, b%20é.json", "folder/inside.csv"):
        with open(f"{lake.landing_root}/{name}", "w", encoding="utf-8") as file:
            file.write("12")
    listed = lake.list_landing()
    assert listed.inputFiles()      # found by Spark, not row by row beforehand
    assert sorted(map(tuple, listed.collect())) == sorted(
        (name, 2) for name in ("a.csv", "_a.csv", ".a", "b._COPYING_", "a, b%20é.json"))


def gold_rows(df):
    return sorted(map(tuple, df.collect()))


def test_gold_follows_loads_through_failures(spark, lake, small_dir, duck_small, monkeypatch):
    from strata.operators.sales import SALES_BY_DAY_SQL
    tables = _source_tables(spark, small_dir)
    increments.publish_reference_tables(lake, tables["customers"], tables["products"])
    split = F.pmod(F.xxhash64("order_id"), F.lit(2))
    early, late = (tables["orders"].where(split == i) for i in (0, 1))
    # All lines come first; half of the orders follow later.
    increments.append_sales(lake, "one", early, tables["order_items"])
    first = gold_rows(lake.read_table("gold", "sales_by_day"))
    real = increments.refresh_changed_days

    def broken(*_):
        raise OSError("made to fail")

    monkeypatch.setattr(increments, "refresh_changed_days", broken)
    with pytest.raises(OSError):
        increments.append_sales(lake, "two", late, tables["order_items"].limit(0))
    assert gold_rows(lake.read_table("gold", "sales_by_day")) == first
    monkeypatch.setattr(increments, "refresh_changed_days", real)
    gold = increments.append_sales(lake, "two", late, tables["order_items"].limit(0))
    want = [(d.date() if isinstance(d, datetime.datetime) else d, n, r) for d, n, r in duck_small.execute(SALES_BY_DAY_SQL).fetchall()]
    assert [r[:2] for r in gold_rows(gold)] == [r[:2] for r in want]
    assert all(abs(a[2] - b[2]) < 1e-6 for a, b in zip(gold_rows(gold), want))
    assert lake.table("bronze", "orders").count() == tables["orders"].count()
