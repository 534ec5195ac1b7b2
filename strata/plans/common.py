"""Shared set-up for the runnable jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.lake import Lake
from strata.session import configure, fit_shuffles, scratch_path
from strata.sources.tables import read_source, table_path


def open_lake(spark: SparkSession, lake_root: str | None = None) -> Lake:
    """The lake at ``lake_root``; by default a fresh one in the shared folder."""
    configure(spark)
    return Lake(spark, lake_root or scratch_path(spark, "lake"))


def sources(spark: SparkSession, source_dir: str, *names: str):
    configure(spark)
    fit_shuffles(spark, *[table_path(source_dir, n) for n in names])
    return [read_source(spark, source_dir, n) for n in names]
