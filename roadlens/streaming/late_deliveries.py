"""Alerts for deliveries that are overdue and still open.

Spark keeps a summary of each delivery as the state of the stream. After each micro-batch, deliveries whose deadline is
still to come wait in a table, so a batch reads the changed and the waiting deliveries only. A clock stream moves time on,
so that an alert is raised when the deadline passes even if no record comes. Tables are written under the number of their
micro-batch and replaced if it is repeated, so a restart neither repeats nor loses an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.sources.lake import Folder, read_if_present
from roadlens.sources.raw import ensure_utc, stream_location
from roadlens.sources.schemas import DECLARED

CLOSED = ("COMPLETED", "FAILED", "CANCELLED")
GRACE = dt.timedelta(minutes=15)
CLOCK = "_ingestion_time timestamp"

ALERTS = "delivery_id string, vehicle_id string, driver_id string, deadline timestamp, alert_time timestamp, resolved_time timestamp"


def delivery_summaries(records: DataFrame) -> DataFrame:
    """One row per delivery: details of its first record, its first closing record, and when its records were read.

    Records that arrive first at the same instant give the greatest value of each column.
    """
    def of_first(column: str) -> Column:
        return F.max(F.struct(-F.unix_micros("_ingestion_time"), column))[column].alias(column)

    rows = records.where(F.col("_ingestion_time").isNotNull()).withColumn("read", F.current_timestamp())  # one instant per micro-batch
    return rows.groupBy("delivery_id").agg(
        *map(of_first, ("vehicle_id", "driver_id", "scheduled")), F.min("_ingestion_time").alias("arrival"),
        F.max("_ingestion_time").alias("latest"), F.min(F.when(F.col("closes"), F.struct("_ingestion_time", "read"))).alias("closed"),
        F.min("read").alias("first_read"), F.max("read").alias("read"))


def _raise_alerts(changed: DataFrame, batch_id: int, sink: str, waiting: str, grace: dt.timedelta, disorder: str) -> None:
    """Write the events of one micro-batch, given the summaries that it changed."""
    spark = changed.sparkSession
    now = F.max("latest") - F.expr(f"INTERVAL '{disorder}'")
    alert = F.when(F.col("scheduled").isNotNull(), F.greatest(F.col("scheduled") + F.lit(grace), "arrival"))
    rows, before = changed, None
    earlier = read_if_present(spark, f"{waiting}/{batch_id - 1}", changed.schema)
    if earlier is not None:
        latest, before = earlier.agg(F.max("latest"), now).first()
        still_open = earlier.where(F.col("delivery_id").isNotNull() & F.coalesce(alert >= F.lit(before), F.lit(False)))
        newest = F.max_by(F.struct(*(c for c in changed.columns if c != "delivery_id")), "read").alias("newest")
        rows = changed.unionByName(still_open).groupBy("delivery_id").agg(newest).select("delivery_id", "newest.*")
        rows = rows.unionByName(spark.range(1).select(F.lit(latest).cast("timestamp").alias("latest")), allowMissingColumns=True)
    # Written first, as the state of a micro-batch can be read only once.
    rows.write.mode("overwrite").parquet(f"{waiting}/{batch_id}")
    rows = spark.read.schema(changed.schema).parquet(f"{waiting}/{batch_id}")
    due = alert < F.lit(rows.agg(now).first()[0])
    closed = F.col("closed._ingestion_time")
    news = (F.col("first_read") == F.col("read")) | F.coalesce(F.col("closed.read") == F.col("read"), F.lit(False))
    if before is not None:
        due &= news | (alert >= F.lit(before))
    events = rows.where(F.col("delivery_id").isNotNull() & due & (closed.isNull() | (closed > alert)))
    (events.select("delivery_id", "vehicle_id", "driver_id", (F.col("scheduled") + F.lit(grace)).alias("deadline"),
                   alert.alias("alert_time"), closed.alias("resolved_time"))
     .write.mode("overwrite").parquet(f"{sink}/batch={batch_id}"))


def delivery_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery records as a stream of the files that land at ``path``."""
    ensure_utc(spark)
    folder, options = stream_location(spark, path)
    if max_files_per_trigger:
        options = {**options, "maxFilesPerTrigger": max_files_per_trigger}
    return spark.readStream.schema(DECLARED["deliveries"]).options(**options).parquet(folder)


def live_clock(spark: SparkSession) -> DataFrame:
    """The present time, once a second."""
    return spark.readStream.format("rate").load().select(F.col("timestamp").alias("_ingestion_time"))


def late_delivery_stream(records: DataFrame, clock: DataFrame, sink: str, checkpoint: str, grace: dt.timedelta = GRACE,
                         disorder: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Write an event when a delivery turns out late and another when a late one is closed.

    ``records`` arrive in order but for the time ``disorder``; alerts wait that long. The first record of a delivery sets
    its deadline. ``clock`` is a stream of arrival times without deliveries, such as ``live_clock``.
    """
    status = F.upper(F.trim("status"))
    rows = records.where(F.col("delivery_id").isNotNull()).select(
        "delivery_id", "vehicle_id", "driver_id", F.col("scheduled_delivery_time").alias("scheduled"), "_ingestion_time",
        F.coalesce(status.isin(*CLOSED), F.lit(False)).alias("closes"))
    waiting, made = f"{checkpoint}/waiting", set()

    def process(changed: DataFrame, batch_id: int) -> None:
        _raise_alerts(changed, batch_id, sink, waiting, grace, disorder)
        made.add(batch_id)
        if batch_id - 2 in made:  # no repeated batch needs it
            Folder(changed.sparkSession, f"{waiting}/{batch_id - 2}").delete()
            made.remove(batch_id - 2)

    writer = (delivery_summaries(rows.unionByName(clock, allowMissingColumns=True)).writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint).outputMode("update"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_late_deliveries(spark: SparkSession, sink: str) -> DataFrame:
    """One row per late delivery, with the time when it was closed, NULL while it is open."""
    events = read_if_present(spark, sink, ALERTS)
    if events is None:
        return spark.createDataFrame([], ALERTS)
    return events.groupBy("delivery_id", "vehicle_id", "driver_id", "deadline", "alert_time").agg(F.min("resolved_time").alias("resolved_time"))
