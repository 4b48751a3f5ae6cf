"""Live telemetry: first-arrival dedup, anomaly alerts and hourly KPIs.

Only the first-arriving copy of a reading (vehicle and timestamp) counts, however
late it or a later copy comes. Each micro-batch keeps its earliest copies and
leaves out the readings that earlier batches have listed as seen. That list is a
table partitioned by event date, so a batch reads only the dates it touches.

Everything is written under the number of its micro-batch and replaced if the
batch is repeated, so a restart neither repeats nor loses a reading.

Hourly KPIs are merged into a table per micro-batch from additive partials
(counts, sums, extremes), so late readings, even days late, still count. Each
rewritten date partition records the batch that wrote it, and a replayed batch
skips partitions it already wrote, so a restart never counts a batch twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadlens.functions.numeric import count_true
from roadlens.operators.telemetry import sensor_flags
from roadlens.sources.lake import Lake, partitioned_writer, read_if_present
from roadlens.sources.raw import ensure_utc, stream_location
from roadlens.sources.schemas import TELEMETRY_RAW

SEEN = "vehicle_id string, timestamp timestamp, event_date date, batch long"
FAR_FUTURE = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
ALERT_COLUMNS = ["vehicle_id", "event_timestamp", "engine_temp_c", "oil_pressure_psi",
                 "avg_tire_pressure_psi", "battery_voltage_v", "alerts"]
HOURLY_COLUMNS = ["window_start", "vehicle_id", "readings", "avg_engine_temp_c", "max_engine_temp_c",
                  "min_oil_pressure_psi", "avg_battery_voltage_v", "engine_temp_anomalies",
                  "oil_pressure_anomalies", "tire_pressure_anomalies", "avg_health_score"]


def new_readings(spark: SparkSession, batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """First-arriving copies of a batch whose reading no earlier batch has seen.

    Columns are those of the raw feed. A reading without vehicle or timestamp is dropped.
    """
    key = ["vehicle_id", "timestamp"]
    rest = F.struct(*(c for c in TELEMETRY_RAW.names if c not in key))
    arrival = F.struct(F.coalesce("_ingestion_time", F.lit(FAR_FUTURE)), "_source_file", rest)  # values settle ties
    firsts = (batch.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy(*key).agg(F.min_by(rest, arrival).alias("r")).select(*key, "r.*"))
    seen = read_if_present(spark, seen_path, SEEN)
    if seen is None:
        return firsts
    dates = [r[0] for r in batch.select(F.to_date("timestamp")).distinct().collect()]
    earlier = seen.where(F.col("event_date").isin(dates) & (F.col("batch") < batch_id))
    return firsts.join(earlier, key, "left_anti")


def mark_seen(readings: DataFrame, batch_id: int, seen_path: str) -> None:
    """List a batch's readings as seen; a repeated batch replaces its own list."""
    rows = readings.select("vehicle_id", "timestamp", F.to_date("timestamp").alias("event_date"),
                           F.lit(batch_id).cast("long").alias("batch"))
    replace_batch(rows, seen_path, ["event_date", "batch"])


def replace_batch(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    (partitioned_writer(rows, partition_by).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path))


def each_first_arrival(stream: DataFrame, checkpoint: str, use: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """A stream writer that hands every micro-batch's new readings to ``use``, then lists them as seen."""
    spark, seen_path = stream.sparkSession, f"{checkpoint}/seen"

    def process(batch: DataFrame, batch_id: int) -> None:
        readings = new_readings(spark, batch, batch_id, seen_path).persist()
        try:
            use(readings, batch_id)
            mark_seen(readings, batch_id, seen_path)
        finally:
            readings.unpersist()

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/progress")


def alerts_of(readings: DataFrame) -> DataFrame:
    """Readings whose engine, oil or tyre flag is true, or whose battery is unhealthy."""
    d = sensor_flags(readings)
    kinds = F.filter(F.array(
        F.when(F.coalesce(F.col("_engine_anom"), F.lit(False)), F.lit("ENGINE_TEMP")),
        F.when(F.coalesce(F.col("_oil_anom"), F.lit(False)), F.lit("OIL_PRESSURE")),
        F.when(F.coalesce(F.col("_tire_anom"), F.lit(False)), F.lit("TIRE_PRESSURE")),
        F.when(F.coalesce(~F.col("_battery_ok"), F.lit(False)), F.lit("BATTERY"))), lambda x: x.isNotNull())
    out = d.select("vehicle_id", F.col("timestamp").alias("event_timestamp"),
                   F.col("engine_temp").alias("engine_temp_c"), F.col("oil_pressure").alias("oil_pressure_psi"),
                   F.col("_tire_mean").alias("avg_tire_pressure_psi"),
                   F.col("battery_voltage").alias("battery_voltage_v"), kinds.alias("alerts"))
    return out.where(F.size("alerts") > 0)


def telemetry_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    ensure_utc(spark)
    folder, options = stream_location(spark, path)
    reader = spark.readStream.schema(TELEMETRY_RAW).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def alert_stream(spark: SparkSession, source_path: str, sink_path: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Continuously write alerts to a Parquet sink, partitioned by micro-batch."""
    def alert(readings: DataFrame, batch_id: int) -> None:
        replace_batch(alerts_of(readings).withColumn("batch", F.lit(batch_id).cast("long")), sink_path, ["batch"])

    writer = each_first_arrival(telemetry_source(spark, source_path, max_files_per_trigger), checkpoint, alert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    """All alerts written so far."""
    schema = alerts_of(spark.createDataFrame([], TELEMETRY_RAW)).schema
    found = read_if_present(spark, sink_path, schema)
    return spark.createDataFrame([], schema) if found is None else found.select(*ALERT_COLUMNS)


def hourly_partials(readings: DataFrame) -> DataFrame:
    """Additive per-(hour, vehicle) partials of one batch of first-arrival readings."""
    d = sensor_flags(readings).withColumn("window_start", F.date_trunc("hour", "timestamp"))
    return d.groupBy("window_start", "vehicle_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("engine_temp").alias("eng_sum"), F.count("engine_temp").alias("eng_n"),
        F.max("engine_temp").alias("max_engine_temp_c"), F.min("oil_pressure").alias("min_oil_pressure_psi"),
        F.sum("battery_voltage").alias("bat_sum"), F.count("battery_voltage").alias("bat_n"),
        count_true(F.col("_engine_anom")).alias("engine_temp_anomalies"),
        count_true(F.col("_oil_anom")).alias("oil_pressure_anomalies"),
        count_true(F.col("_tire_anom")).alias("tire_pressure_anomalies"),
        F.sum("_health").alias("hs_sum"), F.count("_health").alias("hs_n"))


PARTIAL_SUMS = ["readings", "eng_sum", "eng_n", "bat_sum", "bat_n", "engine_temp_anomalies",
                "oil_pressure_anomalies", "tire_pressure_anomalies", "hs_sum", "hs_n"]


def merge_hourly(spark: SparkSession, lake: Lake, batch: DataFrame, batch_id: int,
                 table: tuple[str, str] = ("gold", "hourly_sensor_kpis")) -> None:
    """Add one batch's partials into the hourly table, rewriting only the dates it touches."""
    part = hourly_partials(batch).withColumn("window_date", F.to_date("window_start"))
    part = lake.materialize(part, "hourly-batch")
    dates = [r["window_date"] for r in part.select("window_date").distinct().collect()]
    if not dates:
        return
    existing, done = None, set()
    if lake.exists(*table):
        existing = lake.read(*table).where(F.col("window_date").isin(dates))
        done = {r["window_date"] for r in existing.where(F.col("_batch_id") >= batch_id)
                .select("window_date").distinct().collect()}
    todo = [d for d in dates if d not in done]
    if not todo:
        return
    rows = part.where(F.col("window_date").isin(todo))
    if existing is not None:
        rows = rows.unionByName(existing.where(F.col("window_date").isin(todo)).drop("_batch_id"))
    merged = rows.groupBy("window_date", "window_start", "vehicle_id").agg(
        *[F.sum(c).alias(c) for c in PARTIAL_SUMS],
        F.max("max_engine_temp_c").alias("max_engine_temp_c"),
        F.min("min_oil_pressure_psi").alias("min_oil_pressure_psi"))
    merged = lake.materialize(merged.withColumn("_batch_id", F.lit(batch_id).cast("long")), "hourly-merge")
    lake.replace_partitions(merged, *table, partition_by=["window_date"])


def hourly_view(table: DataFrame) -> DataFrame:
    """The hourly KPI columns from the stored partials."""
    return table.select(
        "window_start", "vehicle_id", F.col("readings").cast("long"),
        F.try_divide(F.col("eng_sum"), F.col("eng_n")).alias("avg_engine_temp_c"), "max_engine_temp_c",
        "min_oil_pressure_psi", F.try_divide(F.col("bat_sum"), F.col("bat_n")).alias("avg_battery_voltage_v"),
        F.col("engine_temp_anomalies").cast("long"), F.col("oil_pressure_anomalies").cast("long"),
        F.col("tire_pressure_anomalies").cast("long"),
        F.try_divide(F.col("hs_sum"), F.col("hs_n")).alias("avg_health_score"))


def hourly_stream(spark: SparkSession, source_path: str, lake: Lake, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the hourly per-vehicle sensor table from the live telemetry stream."""
    def merge(readings: DataFrame, batch_id: int) -> None:
        merge_hourly(spark, lake, readings, batch_id)

    writer = each_first_arrival(telemetry_source(spark, source_path, max_files_per_trigger), checkpoint, merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
