"""strata: layered (landing, bronze, silver, gold) lake pipelines on Spark.

The package ingests operational tables and dropped files, normalises their
types, publishes them repeatably as catalogued Parquet tables and builds the
sales and stock models on top of them with DataFrames and Spark SQL.
"""

from strata.lake import Lake
from strata.session import build_session, configure, shared_dir

__all__ = ["Lake", "build_session", "configure", "shared_dir"]
