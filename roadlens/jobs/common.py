"""Shared pieces of the runnable jobs: run parameters and the layered builds.

A job takes ``(spark, data_dir)`` where ``data_dir`` holds the landed tables.
``Layers`` returns lazy DataFrames; jobs that own a table write it through the
lake and return the table read back. Reports read ``StoredLayers``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlens.config import DATA_SPAN, DEFAULT_AS_OF, DEFAULT_NOW
from roadlens.operators.features import date_range, prediction_features
from roadlens.operators.gps import clean_gps
from roadlens.operators.health import health_summary
from roadlens.operators.kpis import daily_kpis
from roadlens.operators.telemetry import clean_telemetry
from roadlens.sources.lake import new_run_dir, partitioned_writer, read_if_present
from roadlens.sources.raw import RawTables


@dataclass(frozen=True)
class RunParams:
    """The clock, the reporting date and the data span of a run."""

    now: dt.datetime = DEFAULT_NOW
    as_of: dt.date = DEFAULT_AS_OF
    span_start: dt.date = DATA_SPAN[0]
    span_end: dt.date = DATA_SPAN[1]


DEFAULT_RUN = RunParams()


class Layers:
    """Lazy silver and gold frames of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN):
        self.spark = spark
        self.data_dir = data_dir
        self.run = run
        self.raw = RawTables(spark, data_dir)

    def gps_clean(self) -> DataFrame:
        return clean_gps(self.raw.gps(), self.run.now)

    def telemetry_clean(self) -> DataFrame:
        return clean_telemetry(self.raw.telemetry(), self.run.now)

    def kpis(self) -> DataFrame:
        return daily_kpis(self.gps_clean(), self.telemetry_clean())

    def health(self) -> DataFrame:
        return health_summary(self.telemetry_clean(), self.run.as_of, self.run.now)

    def features(self, require_rows: bool = True) -> DataFrame:
        """Prediction features of the run's as_of date."""
        return prediction_features(self.telemetry_clean(), self.raw.vehicles(), self.raw.maintenance(),
                                   [self.run.as_of], require_rows=require_rows)

    def feature_history(self) -> DataFrame:
        """Prediction features of every date of the span, each with its own window."""
        dates = date_range(self.run.span_start, self.run.span_end)
        return prediction_features(self.telemetry_clean(), self.raw.vehicles(), self.raw.maintenance(), dates)


class StoredLayers(Layers):
    """Silver and gold tables of one data folder, each built on first use and then read back.

    A session builds a table once for the same input files and run dates. New
    files or other dates get a table of their own, so a report never sees old rows.
    """

    FEEDS = ("gps_readings", "telemetry_readings")
    FEATURE_SOURCES = ("telemetry_readings", "vehicles", "maintenance_logs")

    def __init__(self, spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN):
        super().__init__(spark, data_dir, run)
        #: Folder of each table read so far.
        self.places: dict[str, str] = {}

    def table(self, name: str, sources: tuple[str, ...], dates: tuple, build: Callable[[], DataFrame],
              partition_by: tuple[str, ...] = ()) -> DataFrame:
        """The stored result of ``build``, which depends on the landed ``sources`` and on ``dates``."""
        parts = name, self.data_dir, self.raw.version(*sources), *map(str, (self.run.now, *dates))
        key = "roadlens.table." + hashlib.sha256("|".join(parts).encode()).hexdigest()
        known = json.loads(self.spark.conf.get(key, "null"))
        stored = known and read_if_present(self.spark, known["path"], StructType.fromJson(known["schema"]))
        if stored is None:
            rows, path = build(), new_run_dir(self.spark, name)
            partitioned_writer(rows, partition_by).parquet(path)
            known = {"path": path, "schema": rows.schema.jsonValue()}
            self.spark.conf.set(key, json.dumps(known))
            stored = self.spark.read.schema(rows.schema).parquet(path)
        self.places[name] = known["path"]
        return stored

    def gps_clean(self) -> DataFrame:
        return self.table("gps-clean", self.FEEDS[:1], (), super().gps_clean, ("event_date",))

    def telemetry_clean(self) -> DataFrame:
        return self.table("telemetry-clean", self.FEEDS[1:], (), super().telemetry_clean, ("event_date",))

    def kpis(self) -> DataFrame:
        return self.table("kpis", self.FEEDS, (), super().kpis, ("report_date",))

    def health(self) -> DataFrame:
        return self.table("health", self.FEEDS[1:], (self.run.as_of,), super().health)

    def features(self, require_rows: bool = True) -> DataFrame:
        build = super().features
        return self.table(f"features-{require_rows}", self.FEATURE_SOURCES, (self.run.as_of,), lambda: build(require_rows))

    def feature_history(self) -> DataFrame:
        return self.table("feature-history", self.FEATURE_SOURCES, (self.run.span_start, self.run.span_end),
                          super().feature_history, ("feature_date",))
