"""Streaming inputs and runs.

A source table is streamed from its folder of Parquet files (or, when it is a
single file, from a glob matching exactly that file).  New files are picked up
by Spark's file source, which records what it has read in the query's
checkpoint, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.sources.tables import table_path


#: Files are ingested however old they are: Spark by default skips those a week older than the newest.
ANY_AGE = {"maxFileAge": "36500d"}


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``<base>/<name>.parquet`` (folder or single file)."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    source = path if _is_dir(spark, path) else f"{base.rstrip('/')}/{name}[.]parquet"
    reader = spark.readStream.schema(schema).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def stream_folder(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that arrives in ``folder``."""
    reader = spark.readStream.schema(schema).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_landing_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream files dropped into a landing folder, one row per file:
    (file_id, file_name, body, dropped_at).  file_id is a hash of the path."""
    from pyspark.sql import functions as F
    reader = spark.readStream.format("text").option("wholetext", "true").options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(folder).select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("path"),
                                     F.col("_metadata.file_modification_time").alias("mtime"))
    return raw.select(F.xxhash64("path").alias("file_id"), F.substring_index("path", "/", -1).alias("file_name"),
                      "body", F.col("mtime").cast("timestamp_ntz").alias("dropped_at"))


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
