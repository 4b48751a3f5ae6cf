"""Readers of landed raw data and the audit-column stamp used at ingestion."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.sources.schemas import DECLARED


def ensure_utc(spark: SparkSession) -> None:
    """All dates and hours in this library are UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_raw(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
             options: dict | None = None) -> DataFrame:
    """Scan landed files under a declared schema (Parquet, CSV or JSON).

    Parquet files whose physical types do not fit the schema fail the scan.
    CSV and JSON are read in FAILFAST mode for the same reason.
    """
    ensure_utc(spark)
    reader = spark.read.schema(schema)
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "FAILFAST")
    if fmt == "csv":
        reader = reader.option("header", True)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


def as_timestamp(value: dt.datetime | str) -> Column:
    """A UTC timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def stamp_audit(df: DataFrame, source: str, now: dt.datetime) -> DataFrame:
    """Fill the landing audit columns where absent or NULL.

    ``_ingestion_time`` defaults to ``now``, ``_source_file`` to the path read and
    ``ingestion_date`` is always the UTC date of ``_ingestion_time``.
    """
    cols = set(df.columns)
    ingest = F.col("_ingestion_time") if "_ingestion_time" in cols else F.lit(None)
    src = F.col("_source_file") if "_source_file" in cols else F.lit(None)
    ingest = F.coalesce(ingest.cast("timestamp"), as_timestamp(now))
    return df.withColumns({
        "_ingestion_time": ingest,
        "_source_file": F.coalesce(src.cast("string"), F.lit(source)),
        "ingestion_date": F.to_date(ingest),
    })


class RawTables:
    """The landed tables of one data folder, each read under its declared schema.

    ``data_dir`` holds one Parquet file or folder per table, named
    ``<table>.parquet``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        ensure_utc(spark)

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.path(name), DECLARED[name])

    def version(self, *names: str) -> str:
        """A digest of the files of some tables, which changes with any file. Their contents aren't read."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load([self.path(n) for n in names]).coalesce(self.spark.sparkContext.defaultParallelism))
        mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        return "-".join(map(str, files.agg(F.count(F.lit(1)), F.sum(mark)).first()))

    def gps(self) -> DataFrame:
        return self.read("gps_readings")

    def telemetry(self) -> DataFrame:
        return self.read("telemetry_readings")

    def trips(self) -> DataFrame:
        return self.read("trips")

    def vehicles(self) -> DataFrame:
        return self.read("vehicles")

    def maintenance(self) -> DataFrame:
        return self.read("maintenance_logs")

    def deliveries(self) -> DataFrame:
        return self.read("deliveries")

    def weather(self) -> DataFrame:
        return self.read("weather_readings")

    def snapshot(self) -> DataFrame:
        return self.read("fleet_snapshot")

    def job_runs(self) -> DataFrame:
        return self.read("job_runs")

    def task_runs(self) -> DataFrame:
        return self.read("task_runs")


def stream_location(spark: SparkSession, path: str) -> tuple[str, dict]:
    """(folder, reader options) to stream a landed table that may be one file.

    Spark's file stream source watches folders; a single-file table is watched
    through its folder with a file-name filter.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return str(jvm_path.getParent()), {"pathGlobFilter": jvm_path.getName()}
    return path, {}
