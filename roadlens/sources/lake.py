"""Table sinks: a layered lake of Parquet tables, named in the session catalog.

A table lies in version folders under ``<root>/<layer>/<name>``. Replacing a table
writes a new version; the newest one that Spark has committed is the table.
So readers see the old rows or the new ones, and a write that stops halfway leaves
the old table. Appends and partition updates go to the current version under
Spark's own commit. The view ``<layer>.<name>`` follows for users of SQL.
A version may keep partitions of older ones where they lie, so that rewriting some
partitions (``rewrite_partitions``) neither copies nor reads the others.

``lasting_lake`` holds the tables that later sessions go on with, ``fresh_lake`` those of
one run. Old versions stay until the platform removes them (``old_versions`` lists them).
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set below the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_roadlens_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, tag: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate tables."""
    return f"{scratch_root(spark)}/{tag}-{uuid.uuid4().hex[:12]}"


def read_if_present(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path. Any other failure is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def partitioned_writer(df: DataFrame, columns: Sequence[str]) -> DataFrameWriter:
    """A writer that puts each partition into few files.

    Rows are gathered by partition first; adaptive execution splits the large
    partitions over several tasks.
    """
    return df.hint("rebalance", *map(F.col, columns)).write.partitionBy(*columns) if columns else df.write


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Folder:
    """A folder in whatever store the session's paths lead to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._at = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._store = self._at.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._store.exists(self._at)

    def folders(self) -> list[str]:
        """Names of the folders in it, in order; none if it doesn't exist."""
        return sorted(s.getPath().getName() for s in self._store.listStatus(self._at) if s.isDirectory()) if self.exists() else []

    def size(self) -> int:
        """Bytes of all files in it."""
        return self._store.getContentSummary(self._at).getLength()

    def data_files(self) -> list[str]:
        """Paths of all Parquet files in it and in the folders below."""
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
        return [path for path, in files.load(self.path).select("path").collect()]

    def state(self) -> str:
        """A text that changes when files are added, removed or replaced."""
        held = self._store.getContentSummary(self._at)
        changed = self._store.getFileStatus(self._at).getModificationTime()
        return f"{held.getFileCount()}-{held.getLength()}-{changed}"

    def read_text(self) -> str:
        stream = self._store.open(self._at)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._store.create(self._at, True)
        stream.write(bytearray(text.encode()))
        stream.close()

    def delete(self) -> None:
        self._store.delete(self._at, True)


class Lake:
    """Bronze, silver and gold tables under one root folder."""

    VERSION = re.compile(r"v(\d{8})-[0-9a-f]{12}")
    #: Hidden from Spark's readers: the columns of a version, so that reads open no file footers.
    SCHEMA = "_schema.json"
    #: Hidden too: what a version keeps of older ones, as lists of partition folders by name of the older version.
    KEPT = "_kept.json"

    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register_tables = register
        self._written: list[str] = []
        self._named: dict[tuple[str, str], tuple] = {}

    # -- naming ---------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def scratch(self, tag: str) -> str:
        return f"{self.root}/_work/{tag}-{uuid.uuid4().hex[:12]}"

    def _versions(self, layer: str, name: str) -> list[str]:
        return [v for v in Folder(self.spark, self.path(layer, name)).folders() if self.VERSION.fullmatch(v)]

    def location(self, layer: str, name: str) -> str | None:
        """The folder that holds the table now, None if there is no table.

        A table that something else wrote, such as a stream, lies in the table's folder itself.
        """
        base, versions = self.path(layer, name), self._versions(layer, name)
        for version in reversed(versions):
            if Folder(self.spark, f"{base}/{version}/_SUCCESS").exists():
                return f"{base}/{version}"
        return base if not versions and Folder(self.spark, base).exists() else None

    def old_versions(self, layer: str, name: str) -> list[str]:
        """Folders that no new reader of the table opens."""
        current = self.location(layer, name)
        used = {current, *(f"{self.path(layer, name)}/{v}" for v in (self._kept(current) if current else {}))}
        return [path for v in self._versions(layer, name) if (path := f"{self.path(layer, name)}/{v}") not in used]

    def _new_version(self, layer: str, name: str) -> str:
        versions = self._versions(layer, name)
        number = int(self.VERSION.fullmatch(versions[-1])[1]) + 1 if versions else 1
        return f"{self.path(layer, name)}/v{number:08d}-{uuid.uuid4().hex[:12]}"

    def _schema(self, location: str) -> StructType | None:
        record = Folder(self.spark, f"{location}/{self.SCHEMA}")
        return StructType.fromJson(json.loads(record.read_text())) if record.exists() else None

    def _kept(self, location: str) -> dict[str, list[str]]:
        record = Folder(self.spark, f"{location}/{self.KEPT}")
        return json.loads(record.read_text()) if record.exists() else {}

    def _kept_folders(self, location: str) -> Iterator[tuple[str, str]]:
        """Every kept partition as the path of its folder and its name, such as ``day=2024-01-01``."""
        for version, parts in self._kept(location).items():
            yield from ((f"{os.path.dirname(location)}/{version}/{part}", part) for part in parts)

    def _register(self, layer: str, name: str, location: str, schema: StructType) -> None:
        """Record the columns and let the view of that name show the table."""
        state = location, schema.json()
        if self._named.get((layer, name)) == state:
            return
        if self._schema(location) != schema:
            Folder(self.spark, f"{location}/{self.SCHEMA}").write_text(schema.json())
        if self.register_tables:
            kept = [(f"{os.path.dirname(location)}/{v}", parts) for v, parts in self._kept(location).items()]
            name_view(self.spark, layer, name, location, schema, [(old, parts, self._schema(old)) for old, parts in kept])
        self._named[layer, name] = state

    def exists(self, layer: str, name: str) -> bool:
        return self.read_if_present(layer, name) is not None

    def partition_states(self, layer: str, name: str) -> dict[str, str]:
        """``Folder.state`` of each partition folder of a table, such as ``day=2024-01-01``."""
        location, states = self.location(layer, name), {}
        if location is None:
            return states
        own = [(f"{location}/{part}", part) for part in Folder(self.spark, location).folders() if "=" in part]
        for path, part in [*own, *self._kept_folders(location)]:
            states.setdefault(part.split("/")[0], []).append(Folder(self.spark, path).state())
        return {part: " ".join(found) for part, found in states.items()}

    def files(self, layer: str, name: str) -> DataFrame:
        """The table's data files: the version and the partition that each belongs to ('' if none), and its bytes."""
        location = self.location(layer, name)
        found = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
                 .load([location, *(path for path, _ in self._kept_folders(location))]))
        inner = F.regexp_extract("path", r"/(v\d{8}-[0-9a-f]{12}/.*)$", 1)
        return found.select(F.substring_index(inner, "/", 1).alias("version"),
                            F.regexp_extract(inner, "^[^/]+/(?:(.*)/)?[^/]+$", 1).alias("part"), F.col("length").alias("bytes"))

    def _partitions(self, layer: str, name: str) -> dict[str, list[str]]:
        """The table's partition folders by the version that holds them."""
        found: dict[str, list[str]] = {}
        for version, part in self.files(layer, name).select("version", "part").distinct().orderBy("version", "part").collect():
            found.setdefault(version, []).append(part)
        return found

    # -- reads ----------------------------------------------------------
    def read_if_present(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame | None:
        """The table, or None if there is none. Any other failure is raised."""
        location = self.location(layer, name)
        if location is None:
            return None
        schema = schema or self._schema(location)
        reader = self.spark.read.schema(schema) if schema else self.spark.read.option("mergeSchema", "true")
        rows = reader.parquet(location)
        for version, parts in self._kept(location).items():
            rows = rows.unionByName(self._read_parts(layer, name, version, parts, rows.schema))
        return rows

    def _read_parts(self, layer: str, name: str, version: str, parts: Sequence[str], schema: StructType) -> DataFrame:
        root = f"{self.path(layer, name)}/{version}"
        return self.spark.read.schema(schema).option("basePath", root).parquet(*(f"{root}/{part}".rstrip("/") for part in parts))

    def read(self, layer: str, name: str, require_rows: bool = False) -> DataFrame:
        """The table; fails if there is none, and with ``require_rows`` if it is empty."""
        rows = self.read_if_present(layer, name)
        if rows is None or require_rows and rows.isEmpty():
            raise ValueError(f"table {layer}.{name} {'does not exist' if rows is None else 'has no rows'}")
        return rows

    # -- writes ---------------------------------------------------------
    def append(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> None:
        """Append rows. New columns are accepted (older rows have NULL in them); a column of another type is not."""
        self._add(df, layer, name, partition_by, "append")

    def replace_partitions(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str]) -> None:
        """Replace only the partitions present in ``df``; a rerun leaves the table unchanged."""
        self._add(df, layer, name, partition_by, "overwrite")

    def _add(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str], mode: str) -> None:
        location = self.location(layer, name)
        known = self._schema(location) if location else None
        schema = _stored(_with_columns(known, df.schema), partition_by)
        if mode == "overwrite" and location and self._kept(location):
            full = df.select(*(F.col(_quote(f.name)) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
            self._switch_parts(layer, name, schema, [partitioned_writer(full, partition_by)])
            return
        writer = partitioned_writer(df, partition_by)
        if location:
            writer = writer.mode(mode).option("partitionOverwriteMode", "dynamic")
        else:
            location = self._new_version(layer, name)
        writer.parquet(location)
        self._register(layer, name, location, schema)

    def replace(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> None:
        """Replace all rows and the schema of a table. ``df`` may read the table itself."""
        location = self._new_version(layer, name)
        partitioned_writer(df, partition_by).parquet(location)
        self._register(layer, name, location, _stored(df.schema, partition_by))

    def replace_as_laid_out(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> None:
        """``replace`` for rows whose order and partitions are the files to write."""
        location = self._new_version(layer, name)
        (df.write.partitionBy(*partition_by) if partition_by else df.write).parquet(location)
        self._register(layer, name, location, _stored(df.schema, partition_by))

    def rewrite_partitions(self, layer: str, name: str, files: dict[str, int], partition_by: Sequence[str], sort_by: Sequence[str],
                           target_file_bytes: int) -> None:
        """Rewrite some partitions, each into the given number of files sorted by ``sort_by``; the others stay where they lie.

        ``files`` has the partitions' folder names. A table without partitions has one, ''. Partitions that get one file
        are written together, the others one after another, each by many tasks.
        """
        schema, held = self.read(layer, name).schema, self._partitions(layer, name)

        def writer(parts: set[str], tasks: int) -> DataFrameWriter:
            found = [self._read_parts(layer, name, version, there, schema)
                     for version, all_parts in held.items() if (there := [p for p in all_parts if p in parts])]
            rows = reduce(DataFrame.unionByName, found)
            if len(parts) == 1:
                rows = rows.repartitionByRange(tasks, *sort_by) if tasks > 1 else rows.repartition(1)
            else:
                rows = rows.repartition(tasks, *partition_by)
            write = rows.sortWithinPartitions(*partition_by, *sort_by).write
            return write.partitionBy(*partition_by) if partition_by else write

        single = {part for part, count in files.items() if count == 1}
        size = self.files(layer, name).where(F.col("part").isin(*single)).agg(F.sum("bytes")).first()[0] or 0
        # Many more tasks than files of the target size, so that few tasks sort several large partitions.
        tasks = max(1, min(4 * len(single), math.ceil(8 * size / target_file_bytes)))
        writers = [writer(single, tasks if len(single) > 1 else 1)] if single else []
        self._switch_parts(layer, name, schema, writers + [writer({part}, count) for part, count in files.items() if count > 1])

    def _switch_parts(self, layer: str, name: str, schema: StructType, writers: Sequence[DataFrameWriter]) -> None:
        """Write partitions to a new version that keeps all others, then switch the table to it."""
        held, new = self._partitions(layer, name), self._new_version(layer, name)
        for writer in writers:
            writer.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(new)
        written = {os.path.dirname(path.split(f"/{os.path.basename(new)}/")[1]) for path in Folder(self.spark, new).data_files()}
        kept = {version: rest for version, parts in held.items() if (rest := [p for p in parts if p not in written])}
        Folder(self.spark, f"{new}/{self.KEPT}").write_text(json.dumps(kept))
        Folder(self.spark, f"{new}/{self.SCHEMA}").write_text(schema.json())
        Folder(self.spark, f"{new}/_SUCCESS").write_text("")
        self._register(layer, name, new, schema)

    def stored_bytes(self, layer: str, name: str) -> int:
        """Size of the table's files."""
        location = self.location(layer, name)
        return sum(Folder(self.spark, path).size() for path in (location, *(path for path, _ in self._kept_folders(location))))

    def recluster(self, layer: str, name: str, partition_by: Sequence[str], sort_by: Sequence[str]) -> DataFrame:
        """Rewrite a table into fewer, larger files sorted by ``sort_by`` in each partition; its rows stay the same."""
        rows, new = self.read(layer, name), self._new_version(layer, name)
        rewrite_clustered(rows, self.stored_bytes(layer, name), new, partition_by, sort_by)
        self._register(layer, name, new, rows.schema)
        return self.read(layer, name)

    def materialize(self, df: DataFrame, tag: str) -> DataFrame:
        """Write ``df`` to a fresh folder of this lake and read it back, cutting lineage."""
        target = self.scratch(tag)
        self._written.append(target)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    @contextmanager
    def passing_tables(self) -> Iterator[None]:
        """Remove the tables that ``materialize`` writes inside the block when it ends."""
        before = len(self._written)
        try:
            yield
        finally:
            for target in self._written[before:]:
                Folder(self.spark, target).delete()
            del self._written[before:]


def _stored(schema: StructType, partition_by: Sequence[str]) -> StructType:
    """The columns as a reader of the files gets them: nullable, partition columns last."""
    inner = [StructField(f.name, f.dataType) for f in schema if f.name not in partition_by]
    return StructType(inner + [StructField(c, schema[c].dataType) for c in partition_by])


def _with_columns(known: StructType | None, added: StructType) -> StructType:
    """The columns of a table after rows with the columns ``added`` have come in."""
    names = set(known.names) if known else set()
    for field in added:
        if field.name in names and known[field.name].dataType != field.dataType:
            raise ValueError(f"column {field.name} is {known[field.name].dataType.simpleString()} in the table, "
                             f"{field.dataType.simpleString()} in the new rows")
    return StructType(list(known or []) + [f for f in added if f.name not in names])


def name_view(spark: SparkSession, layer: str, name: str, location: str, schema: StructType | None = None,
              kept: Sequence[tuple[str, Sequence[str], StructType]] = ()) -> None:
    """Let the view ``layer.name`` show the Parquet table at ``location``; readers see the old or the new one.

    ``kept`` adds partitions of other tables: folder, names of partition folders and columns of each.
    """
    def select(path: str, options: str = "", there: StructType | None = None) -> str:
        columns = ", ".join(f"CAST({_quote(f.name) if f.name in there.names else 'NULL'} AS {f.dataType.simpleString()}) AS {_quote(f.name)}"
                            for f in schema) if there else "*"
        return f"SELECT {columns} FROM parquet.{_quote(path)} WITH ('mergeSchema' = 'true'{options})"

    parts = [select(location, there=schema if kept else None)]
    for folder, names, there in kept:
        parts.append(select(f"{folder}/{{{','.join(names)}}}", f", 'basePath' = '{folder}'", there))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(layer)}")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(layer)}.{_quote(name)} AS " + " UNION ALL ".join(parts))


def lasting_lake(spark: SparkSession, data_dir: str) -> Lake:
    """The tables of one input folder that every session goes on with.

    They lie under the setting ``spark.roadlens.lake.dir``, by default a folder of the warehouse.
    """
    root = spark.conf.get("spark.roadlens.lake.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/roadlens"
    return Lake(spark, f"{root.rstrip('/')}/{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}")


def fresh_lake(spark: SparkSession) -> Lake:
    """A lake in a new folder, for jobs whose output must not see earlier runs."""
    return Lake(spark, new_run_dir(spark, "lake"))


def rewrite_clustered(rows: DataFrame, stored_bytes: int, dest_path: str, partition_by,
                      sort_by, target_file_bytes: int = 128 * 1024 * 1024) -> None:
    """Write the rows of a table into few, large files clustered by ``sort_by``.

    Rows are range-partitioned on the partition columns then ``sort_by``, so each
    output file covers one contiguous key range of one partition and is sorted
    inside. The number of files follows the table's size, not its file count. The
    result goes to a new location so readers of the old one never see a mix.
    """
    n_files = max(1, math.ceil(stored_bytes / target_file_bytes))
    keys = [*partition_by, *sort_by]
    writer = rows.repartitionByRange(n_files, *keys).sortWithinPartitions(*keys).write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(dest_path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write one CSV folder with a header line, replacing the previous export.

    Timestamps are ISO-8601 in UTC, booleans ``true``/``false``, NULL an empty
    field; text with commas or quotes is quoted.
    """
    (df.write.mode("overwrite")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
