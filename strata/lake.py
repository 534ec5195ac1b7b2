"""The lake: layers of catalogued Parquet tables under one storage root.

A layer (bronze, silver, gold or any other valid name) is a database, and a
table is an external Parquet table in it.  Every table is external so that
dropping it can keep its files.

Publishing is a full, repeatable replace that moves no data.  Each version is
written straight to a folder of its own below ``<root>/<layer>/<table>``.  Only
when it is complete does a small marker file name it the current one.  A write
that fails at any step therefore leaves the earlier version readable, and a
frame may read the very table it replaces.  Markers are numbered and never
overwritten, so two writers of one table cannot both succeed unnoticed.

A table may also grow by loads.  ``append`` writes each load to a folder of its own
and adds it with a marker, so a load that fails shows no rows and a load that is
repeated adds none.  ``compact`` merges the folders into few large files.

Table names belong to the lake that uses them: lakes with equal table names in
one session each see their own rows.

Files are only ever deleted when this ``Lake`` object wrote them in the same
run.  Versions replaced or dropped by a later run stay in their folder, listed
in ``replaced``, for the operator to purge.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.types import cast_to_declared, normalize_types

NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*\Z")


def valid_name(name: str, what: str = "table") -> str:
    """Lower-case a layer or table name and refuse anything but [a-z][a-z0-9_]*."""
    if name is None or not str(name).strip():
        raise ValueError(f"empty {what} name")
    lowered = str(name).lower()
    if not NAME_PATTERN.match(lowered):
        raise ValueError(f"invalid {what} name {name!r}: use [a-z][a-z0-9_]*")
    return lowered


@dataclass(frozen=True)
class TableBuild:
    """A script step that builds ``layer.table`` from a SELECT statement."""

    layer: str
    table: str
    sql: str


INVENTORY_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("files", T.LongType()),
    T.StructField("bytes", T.LongType()),
])

SCRIPT_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("rows", T.LongType()),
])


#: Which lake each catalog name stands for, by Spark application.
_CATALOG: dict[str, dict[tuple[str, str], str]] = {}
CURRENT, UNLISTED, DROPPED = "current", "unlisted", "dropped"
#: A load added to the version before it, and a version that holds the same rows in other files.
ADDED, MERGED = "added", "merged"
LOAD_PATTERN = re.compile(r"[a-z0-9_]+\Z")
#: Tables are written once and read often: packed tighter than by default.
COMPRESSION = "zstd"


class Lake:
    """Owns a storage root, its layer databases and their tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()
        self._listed: dict[tuple[str, str], tuple[T.StructType, tuple[int, Sequence[str]] | None]] = {}
        self.replaced: list[str] = []

    # ----------------------------------------------------------------- paths
    def _path(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return jpath.getFileSystem(conf), jpath

    def _exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def _children(self, path: str, folders: bool = True) -> list[str]:
        """Names of the visible folders (or of all files) in a folder; none if it is missing."""
        if not self._exists(path):
            return []
        fs, p = self._path(path)
        found = [(x.getPath().getName(), x.isDirectory()) for x in fs.listStatus(p)]
        return sorted(n for n, is_dir in found if is_dir == folders and not (folders and n.startswith(("_", "."))))

    def _delete_made(self, path: str) -> None:
        """Delete a folder, but only one this object created in this run."""
        if path not in self._made:
            raise PermissionError(f"refusing to delete {path}: not written by this run")
        fs, p = self._path(path)
        fs.delete(p, True)
        self._made.discard(path)

    def _home(self, layer: str, table: str) -> str:
        return f"{self.layer_path(layer)}/{valid_name(table)}"

    def _markers(self, layer: str, table: str) -> list[tuple[int, str, str]]:
        """(number, state, folder) of every marker so far, oldest first."""
        names = [n for n in self._children(f"{self._home(layer, table)}/_versions", folders=False) if n[:1].isdigit()]
        return [(int(number), state, folder) for number, state, folder in (n.split(".") for n in names)]

    def _version(self, layer: str, table: str) -> tuple[int, str, list[str]]:
        """The last marker's number, the table's state and the folders that hold its rows; (0, current, []) without markers."""
        number, state, folders = 0, CURRENT, []
        for number, event, folder in self._markers(layer, table):
            if event == ADDED:
                folders = [*(folders if state != DROPPED else []), folder]
            elif event in (CURRENT, MERGED):
                folders = [folder]
            state = event if event in (UNLISTED, DROPPED) else CURRENT
        return number, state, folders

    def _mark(self, layer: str, table: str, state: str, folder: str, after: int | None = None) -> None:
        """Change what counts as the table: one new, empty file.  With ``after``, fail if a marker came since that one."""
        number = (self._version(layer, table)[0] if after is None else after) + 1
        taken = [n for n, *_ in self._markers(layer, table) if n >= number]
        if taken:
            raise RuntimeError(f"{layer}.{table} was changed by another writer")
        fs, p = self._path(f"{self._home(layer, table)}/_versions/{number:012d}.{state}.{folder}")
        fs.create(p, False).close()

    @property
    def landing_root(self) -> str:
        """Folder for dropped files; not catalogued."""
        return f"{self.root}/landing"

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/{valid_name(layer, 'layer')}"

    def table_path(self, layer: str, table: str) -> str:
        """The folder with the table's current files, or a pattern that matches them all if several loads
        hold them; the table's own folder if it was never published."""
        folders = self._version(layer, table)[2]
        return f"{self._home(layer, table)}/{folders[0] if len(folders) == 1 else '{' + ','.join(folders) + '}' if folders else ''}".rstrip("/")

    def _files(self, layer: str, table: str) -> Iterator[int]:
        """The size of each visible data file of the table, read from the file system's listing."""
        home = self._home(layer, table)
        for path in [f"{home}/{folder}" for folder in self._version(layer, table)[2]] or [home]:
            if self._exists(path):
                fs, p = self._path(path)
                found = fs.listFiles(p, True)
                while found.hasNext():
                    status = found.next()
                    if not status.getPath().getName().startswith(("_", ".")):
                        yield int(status.getLen())

    def file_sizes(self, layer: str, table: str) -> tuple[int, int]:
        """How many data files hold the table, and their total size in bytes."""
        sizes = list(self._files(layer, table))
        return len(sizes), sum(sizes)

    def has_files(self, layer: str, table: str) -> bool:
        """True if the table's own folder holds at least one visible data file."""
        return self._version(layer, table)[1] != DROPPED and any(True for _ in self._files(layer, table))

    # --------------------------------------------------------------- catalog
    def ensure_layer(self, layer: str) -> str:
        layer = valid_name(layer, "layer")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.layer_path(layer)}'")
        return layer

    def _own_names(self) -> None:
        """Point the catalog's table names at this lake, if another one has used them since."""
        names = _CATALOG.setdefault(self.spark.sparkContext.applicationId, {})
        for key in [k for k, root in names.items() if root != self.root and k not in self._listed]:
            self.spark.sql(f"DROP TABLE IF EXISTS `{key[0]}`.`{key[1]}`")
            del names[key]
        for key, (schema, buckets) in list(self._listed.items()):
            if names.get(key) != self.root:
                self._register(*key, schema, buckets)

    def is_catalogued(self, layer: str, table: str) -> bool:
        self._own_names()
        return bool(self.spark.catalog.tableExists(f"{valid_name(layer, 'layer')}.{valid_name(table)}"))

    def _register(self, layer: str, table: str, schema: T.StructType,
                  buckets: tuple[int, Sequence[str]] | None = None) -> None:
        name = f"`{layer}`.`{table}`"
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        _CATALOG.setdefault(self.spark.sparkContext.applicationId, {})[layer, table] = self.root
        self._listed[layer, table] = (schema, buckets)
        if buckets is None:
            self.spark.catalog.createTable(f"{layer}.{table}", path=self.table_path(layer, table),
                                           source="parquet", schema=schema)
            return
        n, cols = buckets
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        keys = ", ".join(f"`{c}`" for c in cols)
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({keys}) "
                       f"SORTED BY ({keys}) INTO {int(n)} BUCKETS LOCATION '{self.table_path(layer, table)}'")

    def unregister(self, layer: str, table: str) -> None:
        """Remove the catalog entry only; the files stay."""
        self._own_names()
        key = (valid_name(layer, "layer"), valid_name(table))
        self.spark.sql(f"DROP TABLE IF EXISTS `{key[0]}`.`{key[1]}`")
        self._listed.pop(key, None)
        _CATALOG[self.spark.sparkContext.applicationId].pop(key, None)

    # ---------------------------------------------------------------- publish
    def publish(self, df: DataFrame, layer: str, table: str, normalize: bool = False,
                buckets: tuple[int, Sequence[str]] | None = None) -> DataFrame:
        """Replace ``layer.table`` with ``df`` and return the table read back.

        The frame keeps its own column types unless ``normalize`` maps them
        to the six lake types first (decimals to double, small integers to
        bigint).  It may read the table it replaces: all reading finishes
        before the new version becomes the current one.

        ``buckets=(n, [keys])`` stores the table hash-bucketed and sorted by
        its join keys.  Two tables bucketed alike on a join key, read through
        the catalog, join without shuffling either side; a table bucketed on
        the key joins a shuffled side without being shuffled itself.
        """
        if normalize:
            df = normalize_types(df)
        layer = self.ensure_layer(layer)
        table = valid_name(table)
        old = self._version(layer, table)[2]
        return self._replace(df, layer, table, CURRENT, old, None, buckets)

    def _replace(self, df: DataFrame, layer: str, table: str, state: str, old: list[str], after: int | None,
                 buckets: tuple[int, Sequence[str]] | None = None) -> DataFrame:
        """Write ``df`` to a new folder that takes the place of the ``old`` ones."""
        folder = f"data-{uuid.uuid4().hex[:12]}"
        target = f"{self._home(layer, table)}/{folder}"
        self._made.add(target)
        try:
            if buckets is None:
                df.write.mode("errorifexists").parquet(target, compression=COMPRESSION)
            else:
                self._write_bucketed(df, layer, target, buckets)
            self._mark(layer, table, state, folder, after)
        except Exception:
            if self._exists(target):
                self._delete_made(target)
            raise
        self._register(layer, table, df.schema, buckets)
        for path in [f"{self._home(layer, table)}/{name}" for name in old]:
            if path in self._made:
                self._delete_made(path)
            else:
                self.replaced.append(path)
        return self.read_table(layer, table)

    def loads(self, layer: str, table: str) -> dict[str, str]:
        """The loads added since the table was last replaced, with their folders, in order."""
        found: dict[str, str] = {}
        for _, event, folder in self._markers(layer, table):
            if event == ADDED:
                found[folder.split("-")[1]] = f"{self._home(layer, table)}/{folder}"
            elif event in (CURRENT, DROPPED):
                found = {}
        return found

    def append(self, df: DataFrame, layer: str, table: str, load: str) -> bool:
        """Add the rows of a named load to ``layer.table``; False if that load is there already.

        A load shows all of its rows or none, so a failed run can simply be
        repeated under the same name.  The first load makes the table and sets its
        columns; later ones must have the same, in any order.
        """
        if not LOAD_PATTERN.match(load):
            raise ValueError(f"invalid load name {load!r}: use [a-z0-9_]+")
        layer, table = self.ensure_layer(layer), valid_name(table)
        if load in self.loads(layer, table):
            return False
        if self.has_files(layer, table):
            schema = self.read_table(layer, table).schema
            if {(f.name, f.dataType) for f in schema} != {(f.name, f.dataType) for f in df.schema}:
                raise ValueError(f"{layer}.{table} has other columns than load {load}")
            df = df.select(*[f"`{name}`" for name in schema.names])
        folder = f"load-{load}-{uuid.uuid4().hex[:12]}"
        target = f"{self._home(layer, table)}/{folder}"
        self._made.add(target)
        try:
            df.write.mode("errorifexists").parquet(target, compression=COMPRESSION)
            self._mark(layer, table, ADDED, folder)
        except Exception:
            if self._exists(target):
                self._delete_made(target)
            raise
        self._register(layer, table, df.schema)
        return True

    def compact(self, layer: str, table: str, file_bytes: int = 256 << 20) -> bool:
        """Merge a table's files into ones of about ``file_bytes``; False if they are few enough already.

        Rows and types stay as they are.  The earlier files serve all readers until
        the new ones are complete.  Neighbouring files are read by one task and
        written as one, without a shuffle.  A load added meanwhile makes it fail,
        rather than be lost.
        """
        layer, table = self.ensure_layer(layer), valid_name(table)
        number, _, folders = self._version(layer, table)
        files, size = self.file_sizes(layer, table)
        wanted = max(1, -(-size // file_bytes))
        if files <= wanted:
            return False
        self._replace(self.read_table(layer, table).coalesce(wanted), layer, table, MERGED, folders, number)
        return True

    def _write_bucketed(self, df: DataFrame, layer: str, target: str, buckets: tuple[int, Sequence[str]]) -> None:
        """Bucketed files need a catalog write: register the new version's folder
        under a temporary external name, then drop only that name.  Rows are
        first hash-partitioned on the bucket keys (the same hash as the
        buckets), so each task writes exactly one bucket file."""
        n, cols = buckets
        temp = f"`{layer}`.`_new_{uuid.uuid4().hex[:12]}`"
        try:
            (df.repartition(int(n), *cols).write.format("parquet").bucketBy(int(n), *cols).sortBy(*cols)
             .option("path", target).mode("errorifexists").saveAsTable(temp))
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp}")

    def publish_many(self, frames: dict[tuple[str, str], DataFrame], max_parallel: int = 4,
                     buckets: dict[tuple[str, str], tuple[int, Sequence[str]]] | None = None) -> dict:
        """Publish independent tables as concurrent Spark jobs.

        Small tables alone leave most executors idle; running their writes
        side by side fills the cluster.  Each table still becomes current on its
        own.  Returns the read-back frames by (layer, table).
        """
        from concurrent.futures import ThreadPoolExecutor
        for layer in {layer for layer, _ in frames}:
            self.ensure_layer(layer)
        with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(frames)))) as pool:
            futures = {key: pool.submit(self.publish, df, *key, buckets=(buckets or {}).get(key))
                       for key, df in frames.items()}
            return {key: f.result() for key, f in futures.items()}

    def publish_declared(self, df: DataFrame, layer: str, table: str,
                         declared: str | T.StructType) -> DataFrame:
        """Publish with caller-declared column types.

        Each declared column is taken by name and cast; undeclared columns are
        dropped.  A missing column raises before anything is written, and a
        value that does not fit its type (ANSI cast) fails the write, so
        the earlier table stays as it was.
        """
        return self.publish(cast_to_declared(df, declared), layer, table)

    def create_table_as(self, layer: str, table: str, select_sql: str) -> DataFrame:
        """Build ``layer.table`` from a query, keeping the query's column types.

        The query is analysed and run before the old table is touched, so a
        failing query leaves the earlier table readable and unchanged.
        """
        return self.publish(self.query(select_sql), layer, table)

    # ------------------------------------------------------------------ reads
    def read_table(self, layer: str, table: str) -> DataFrame:
        """Read a table from storage, whether or not it is catalogued."""
        key = (valid_name(layer, "layer"), valid_name(table))
        reader = self.spark.read.schema(self._listed[key][0]) if key in self._listed else self.spark.read
        return reader.parquet(self.table_path(layer, table))

    def table(self, layer: str, table: str) -> DataFrame:
        """Read a catalogued table by name."""
        return self.query(f"SELECT * FROM `{valid_name(layer, 'layer')}`.`{valid_name(table)}`")

    def query(self, sql: str) -> DataFrame:
        """Any Spark SQL over this lake's catalogued tables, catalog statements included."""
        self._own_names()
        return self.spark.sql(sql)

    # ---------------------------------------------------------------- scripts
    def run_script(self, steps: Sequence[str | TableBuild]) -> DataFrame:
        """Run statements in order, each to completion; stop at the first error.

        Nothing is rolled back: tables built before the error remain.  A plain
        SQL string runs as given (queries are drained, not collected); a
        ``TableBuild`` publishes its SELECT and reports the rows written.
        Returns one row per step: position, outcome (done, failed or skipped)
        and rows (for builds that completed).
        """
        outcomes: list[tuple[int, str, int | None]] = []
        failed = False
        for position, step in enumerate(steps, start=1):
            if failed:
                outcomes.append((position, "skipped", None))
                continue
            try:
                if isinstance(step, TableBuild):
                    built = self.create_table_as(step.layer, step.table, step.sql)
                    outcomes.append((position, "done", built.count()))
                else:
                    result = self.query(step)
                    if result.columns:
                        result.write.format("noop").mode("overwrite").save()
                    outcomes.append((position, "done", None))
            except Exception:
                failed = True
                outcomes.append((position, "failed", None))
        return self.spark.createDataFrame(outcomes, SCRIPT_SCHEMA)

    # ------------------------------------------------------------------- drop
    def drop_table(self, layer: str, table: str, delete_files: bool = True) -> bool:
        """Unregister ``layer.table`` and, by default, delete its own folder.

        A missing table is not an error.  Only the table's folder is touched,
        so dropping ``sales`` spares ``sales_by_day``.  Returns True if files
        were deleted.  Files of an earlier run stay where they are, but the table
        counts as dropped from then on, in later runs too.
        """
        layer = valid_name(layer, "layer")
        table = valid_name(table)
        self.unregister(layer, table)
        if not self._exists(self._home(layer, table)):
            return False
        folders = self._version(layer, table)[2]
        self._mark(layer, table, DROPPED if delete_files else UNLISTED, (folders or [""])[-1])
        made = [path for path in (f"{self._home(layer, table)}/{folder}" for folder in folders) if path in self._made]
        for path in made if delete_files else []:
            self._delete_made(path)
        return delete_files and bool(made)

    def attach(self) -> list[str]:
        """Register every table found under the root that the catalog lacks.

        The session catalog lives in memory, so a new session re-attaches an
        existing lake with this.  Layer and table folders are the visible
        folders two levels below the root.  Dropped tables stay out.  Returns the
        names registered.
        """
        added = []
        for layer in filter(NAME_PATTERN.match, self._children(self.root)):
            for table in filter(NAME_PATTERN.match, self._children(f"{self.root}/{layer}")):
                if self._version(layer, table)[1] != CURRENT or not self.has_files(layer, table):
                    continue
                self.ensure_layer(layer)
                if not self.is_catalogued(layer, table):
                    self._register(layer, table, self.spark.read.parquet(self.table_path(layer, table)).schema)
                    added.append(f"{layer}.{table}")
        return added

    # -------------------------------------------------------------- inventory
    def inventory(self, layers: Iterable[str] | None = None, prefix: str = "") -> DataFrame:
        """Data files per layer and table: file count and total bytes.

        Lists tables whose name starts with ``prefix``, as exact text.  Files
        dropped into the landing area count under their own names.  Reads only
        file metadata (never content).  Hidden, marker and empty files, replaced
        versions and dropped tables are not counted; a missing root gives no rows.
        """
        if not self._exists(self.root):
            return self.spark.createDataFrame([], INVENTORY_SCHEMA)
        fs, p = self._path(self.root)
        qualified = fs.makeQualified(p).toString().rstrip("/")
        versions = [(layer, table, self._version(layer, table)) for layer in filter(NAME_PATTERN.match, self._children(self.root))
                    for table in filter(NAME_PATTERN.match, self._children(f"{self.root}/{layer}"))]
        current = self.spark.createDataFrame(
            [(layer, table, folder) for layer, table, (n, state, folders) in versions if n
             for folder in (folders if state != DROPPED else ["-"])],
            "layer string, table_name string, folder string")
        files = (self.spark.read.format("binaryFile")
                 .option("recursiveFileLookup", "true")
                 .load(self.root)
                 .select("path", "length")
                 .where(F.col("length") > 0))
        parts = F.split(F.substring(F.col("path"), len(qualified) + 2, 1 << 20), "/")
        out = (files.select(parts.getItem(0).alias("layer"), F.get(parts, F.lit(1)).alias("table_name"),
                            F.get(parts, F.lit(2)).alias("at"), F.size(parts).alias("depth"), "length")
               .where((F.col("depth") >= 3) | ((F.col("layer") == "landing") & (F.col("depth") == 2)))
               .join(current, ["layer", "table_name"], "left")
               .where(F.col("folder").isNull() | (F.col("folder") == "") | (F.col("folder") == F.col("at")))
               .where(F.col("table_name").startswith(F.lit(prefix))))
        if layers is not None:
            out = out.where(F.col("layer").isin([valid_name(x, "layer") for x in layers]))
        return (out.groupBy("layer", "table_name")
                .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")))

    def list_landing(self, prefix: str = "") -> DataFrame:
        """Name and size of every file dropped into the landing area whose name starts with ``prefix``.

        Names compare as exact text.  Empty files and names of any form are
        listed; a missing area or a prefix without files gives no rows.
        """
        schema = "file_name string, bytes bigint"
        if not self._exists(self.landing_root):
            return self.spark.createDataFrame([], schema)
        fs, p = self._path(self.landing_root)
        at = fs.makeQualified(p).toString().rstrip("/") + "/"
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.landing_root)
        sizes = files.select(F.substring("path", len(at) + 1, 1 << 20).alias("file_name"), F.col("length").alias("bytes"))
        # All names come in one call and tasks look up the sizes, as a call per file takes minutes where many files lie.
        joined = self.spark._jvm.org.apache.hadoop.util.StringUtils.arrayToString(files._jdf.inputFiles())
        found = [unquote(f).rsplit("/", 1) for f in re.split(r",(?=[a-z][a-z0-9+.-]*:/)", joined) if f]
        folder = unquote(at.split(":", 1)[-1]).strip("/")
        names = [(name,) for inside, name in found if inside.split(":", 1)[-1].strip("/") == folder and name.startswith(prefix)]
        known = set(names)
        # Spark's readers pass over hidden files, of which there are few.
        hidden = [(status.getPath().getName(), int(status.getLen())) for pattern in ("[._]*", "*._COPYING_")
                  for status in fs.globStatus(self._path(f"{self.landing_root}/{pattern}")[1]) or [] if status.isFile()]
        rows = sorted({row for row in hidden if row[0].startswith(prefix) and row[:1] not in known})
        listed = self.spark.createDataFrame(names, "file_name string").join(sizes, "file_name", "left")
        return listed.select("file_name", F.coalesce("bytes", F.lit(0)).alias("bytes")).unionByName(self.spark.createDataFrame(rows, schema))
