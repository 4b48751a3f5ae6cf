"""Streaming jobs run over everything landed so far (available-now triggers)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadlens.sources.lake import fresh_lake, new_run_dir
from roadlens.sources.raw import RawTables
from roadlens.streaming.gps_upsert import run_gps_stream
from roadlens.streaming.late_deliveries import CLOCK, delivery_source, late_delivery_stream, read_late_deliveries
from roadlens.streaming.telemetry import alert_stream, hourly_stream, hourly_view, read_alerts


def gps_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed GPS into bronze and upsert clean GPS; returns the clean table."""
    lake = fresh_lake(spark)
    return run_gps_stream(spark, RawTables(spark, data_dir).path("gps_readings"), lake,
                          new_run_dir(spark, "gps-stream-checkpoint"))


def telemetry_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised from the telemetry stream, read back from the alert sink."""
    lake = fresh_lake(spark)
    sink = lake.path("alerts", "telemetry_alerts")
    q = alert_stream(spark, RawTables(spark, data_dir).path("telemetry_readings"), sink,
                     new_run_dir(spark, "alert-checkpoint"))
    q.awaitTermination()
    return read_alerts(spark, sink)


def hourly_kpis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-vehicle sensor metrics maintained from the telemetry stream."""
    lake = fresh_lake(spark)
    q = hourly_stream(spark, RawTables(spark, data_dir).path("telemetry_readings"), lake,
                      new_run_dir(spark, "hourly-checkpoint"))
    q.awaitTermination()
    return hourly_view(lake.read("gold", "hourly_sensor_kpis"))


def late_delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for deliveries that stayed open beyond their deadline, once all landed records are read and all deadlines have passed."""
    run = new_run_dir(spark, "late-deliveries")
    end = spark.createDataFrame([(dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc),)], CLOCK)
    end.limit(0).write.parquet(f"{run}/clock")

    def read_on() -> None:
        late_delivery_stream(delivery_source(spark, RawTables(spark, data_dir).path("deliveries")),
                             spark.readStream.schema(CLOCK).parquet(f"{run}/clock"), f"{run}/alerts", f"{run}/progress",
                             available_now=True).awaitTermination()

    read_on()
    end.write.mode("append").parquet(f"{run}/clock")
    read_on()
    return read_late_deliveries(spark, f"{run}/alerts")
