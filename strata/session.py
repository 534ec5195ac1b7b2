"""Session defaults shared by every job.

Jobs never create their own session: they take the caller's and only set the
SQL options that the models rely on (ANSI arithmetic, adaptive execution with
skew handling).  ``build_session`` exists for local runs and tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL options the models depend on; all are runtime settings.
SESSION_DEFAULTS = {
    # Overflow in casts and arithmetic raises instead of wrapping or nulling.
    "spark.sql.ansi.enabled": "true",
    # Re-plan at stage boundaries: coalesce small shuffles, split skewed join
    # partitions (a single customer holds a few percent of all orders) and
    # turn joins into broadcasts once a side is measured to be small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Order lines take a few bytes each once packed, so the usual 64 and 128 MB
    # of them are many millions of rows to sort or hash in one task.  Smaller
    # tasks need no more memory when the tables grow; there are just more of them.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "16m",
    # Parquet timestamps written without a zone read back as TIMESTAMP_NTZ.
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Zoned timestamps (file modification times, for one) convert the same
    # way on every machine.
    "spark.sql.session.timeZone": "UTC",
    # Arrow batches sent to Python workers are cut by size as well as by
    # rows, so a batch of long texts cannot exhaust worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 1024 * 1024),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL options every job relies on to an existing session and
    make this package importable by the session's Python workers."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


#: Shuffles start with a partition for so many bytes of stored tables.  Adaptive execution joins
#: small partitions, but nothing splits a large one that holds many keys.
INPUT_PER_PARTITION = 4 * 1024 * 1024


def fit_shuffles(spark: SparkSession, *paths: str) -> None:
    """Let shuffles start with as many partitions as the tables at ``paths`` need.

    Otherwise their number is fixed, and each task sorts and hashes more rows as
    tables grow.  The session's own ``spark.sql.shuffle.partitions`` stays the least.
    """
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    size = 0
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
        fs = path.getFileSystem(conf)
        size += sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(path) or [])
    least, before = int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(initial, None) or 0)
    wanted = max(before, -(-size // INPUT_PER_PARTITION))
    if before or wanted > least:
        spark.conf.set(initial, str(max(least, wanted)))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, once per context.

    Arrow-batched UDFs and ``mapInPandas`` functions live in this package, so
    workers must import it.  The package is zipped in memory, written to the
    shared checkpoint folder through the Hadoop file system (so it works on
    HDFS or object stores too) and added with ``addPyFile``.  Clusters that
    install the package on every executor can skip this by setting
    ``spark.strata.shipPackage`` to ``false``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    if spark.conf.get("spark.strata.shipPackage", "true").lower() == "false":
        _SHIPPED.add(sc.applicationId)
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("strata", os.path.relpath(full, root)))
    target = f"{scratch_path(spark, 'pyfiles')}/strata.zip"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(path, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def build_session(app_name: str = "strata", master: str = "local[*]",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (SparkSession.builder.appName(app_name).master(master)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or need scratch tables write below it.  Where the
    session names no such folder, a local session gets a new temporary one; on a
    cluster, where machines don't share it, that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set: configure a shared folder")
        path = tempfile.mkdtemp(prefix="strata-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet below the shared checkpoint folder and read it back.

    Cuts lineage for results that several later steps read: every executor can
    reach the files, so losing one costs no recomputation.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
