"""Stream raw GPS into bronze and keep clean GPS upserted per micro-batch.

Two queries, each with its own checkpoint:

1. landing files -> bronze, through Spark's file sink, whose commit log makes
   the append exactly-once across restarts;
2. bronze (read as a stream through that log) -> ``foreachBatch`` upsert of
   the clean table, rewriting only the event dates a batch touches, plus the
   dates whose first segment a late point changes.

The upsert is idempotent, so a batch replayed after a stop leaves the same
table; the final table equals a batch rebuild over all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators.gps import CLEAN_GPS_COLUMNS
from roadlens.operators.incremental import update_clean_gps
from roadlens.sources.lake import Lake
from roadlens.sources.raw import ensure_utc, stream_location
from roadlens.sources.schemas import GPS_RAW


def bronze_stream(spark: SparkSession, landing_path: str, lake: Lake, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  table: tuple[str, str] = ("bronze", "gps_tracking_raw")) -> StreamingQuery:
    """Append every landed row to the bronze table (exactly-once file sink)."""
    ensure_utc(spark)
    folder, options = stream_location(spark, landing_path)
    reader = spark.readStream.schema(GPS_RAW).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(folder)
    writer = (rows.writeStream.format("parquet").partitionBy("ingestion_date")
              .option("checkpointLocation", f"{checkpoint}/bronze").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    sink = lake.path(*table)
    if lake.location(*table) not in (None, sink):
        raise ValueError(f"{'.'.join(table)} was loaded in batches; a stream needs a table of its own")
    return writer.start(sink)


def silver_upsert_stream(spark: SparkSession, lake: Lake, checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None, clock=None,
                         bronze: tuple[str, str] = ("bronze", "gps_tracking_raw"),
                         silver: tuple[str, str] = ("silver", "gps_tracking_clean")) -> StreamingQuery:
    """Upsert the clean GPS table from the bronze stream, one micro-batch at a time."""
    ensure_utc(spark)
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    reader = spark.readStream.schema(GPS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(lake.path(*bronze))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        update_clean_gps(spark, lake, batch, clock(), layer=silver[0], name=silver[1])

    writer = rows.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{checkpoint}/silver")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_gps_stream(spark: SparkSession, landing_path: str, lake: Lake, checkpoint: str,
                   max_files_per_trigger: int | None = None, clock=None) -> DataFrame:
    """Process everything landed so far (available-now triggers) and return clean GPS."""
    q = bronze_stream(spark, landing_path, lake, checkpoint, max_files_per_trigger)
    q.awaitTermination()
    q = silver_upsert_stream(spark, lake, checkpoint, max_files_per_trigger=max_files_per_trigger, clock=clock)
    q.awaitTermination()
    return lake.read("silver", "gps_tracking_clean").select(*CLEAN_GPS_COLUMNS)
