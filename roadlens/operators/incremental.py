"""Bring the clean (silver) tables up to date with newly arrived raw rows.

Only the event dates a batch touches are read and rewritten, with dynamic
partition overwrite. Stored rows keep when and in which file they arrived, so
copies are compared as in a full rebuild, whatever order batches come in.

GPS is the hard case: a late point changes its own row and the segment of the
vehicle's next point, which may lie on a later date. The update therefore
rewrites the dates of the new points plus, per vehicle, the next date that has
a point. A small table of each vehicle's last point of every date finds that
date, and gives the first segment of a rewritten date its start.

Rerunning an update with the same rows yields the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.series import DEFAULT_BUCKET_SECONDS
from roadlens.operators.gps import (GPS_TIEBREAK, clean_gps, dedup_latest, dedup_with_previous, derive_segments,
                                    filtered_gps)
from roadlens.operators.telemetry import clean_telemetry
from roadlens.sources.lake import Lake
from roadlens.sources.raw import as_timestamp

RAW_GPS_COLUMNS = ["vehicle_id", "timestamp", "latitude", "longitude", "speed", "heading", "altitude",
                   "gps_accuracy", "_ingestion_time", "_source_file"]


STORED_GPS = ("vehicle_id string, event_timestamp timestamp, latitude double, longitude double, speed_kmh double, "
              "heading_degrees double, altitude_m double, gps_accuracy_m double, is_valid_location boolean, "
              "location_region string, distance_from_prev_km double, time_from_prev_sec long, calculated_speed_kmh double, "
              "speed_anomaly_flag boolean, _processed_time timestamp, _data_quality_score double, event_date date, "
              "_ingestion_time timestamp, _source_file string")
#: When and in which file the kept copy of a reading arrived.
ARRIVAL = ("_ingestion_time", "_source_file")


def _silver_as_raw(silver: DataFrame) -> DataFrame:
    """Stored clean rows renamed back to raw names."""
    return silver.select(
        "vehicle_id", F.col("event_timestamp").alias("timestamp"), "latitude", "longitude",
        F.col("speed_kmh").alias("speed"), F.col("heading_degrees").alias("heading"),
        F.col("altitude_m").alias("altitude"), F.col("gps_accuracy_m").alias("gps_accuracy"), *ARRIVAL)


def last_points(clean: DataFrame) -> DataFrame:
    """Each vehicle's last point of every date."""
    last = F.max_by(F.struct("event_timestamp", "latitude", "longitude"), "event_timestamp").alias("p")
    return clean.groupBy("vehicle_id", "event_date").agg(last).select("vehicle_id", "p.*", "event_date")


def _last_name(name: str) -> str:
    """The table of each vehicle's last points, kept beside the clean table ``name``."""
    return f"{name}_last"


def gps_dates_to_rewrite(new_points: DataFrame, lasts: DataFrame | None) -> list[dt.date]:
    """Dates of the new points plus each touched vehicle's next date with a point."""
    touched = new_points.select("vehicle_id", F.to_date("timestamp").alias("d")).distinct()
    known = touched
    if lasts is not None:
        known = known.unionByName(lasts.select("vehicle_id", F.col("event_date").alias("d")))
    nxt = F.lead("d").over(Window.partitionBy("vehicle_id").orderBy("d"))
    dates = known.distinct().withColumn("next_d", nxt).join(touched, ["vehicle_id", "d"], "left_semi")
    rows = dates.select(F.explode(F.array("d", "next_d")).alias("d")).where(F.col("d").isNotNull()).distinct()
    # A list of calendar dates: bounded by the span of the data, used for partition pruning.
    return sorted(r["d"] for r in rows.collect())


def replace_clean_gps(lake: Lake, raw: DataFrame, now: dt.datetime, layer: str = "silver",
                      name: str = "gps_tracking_clean") -> None:
    """Build the clean GPS table from all raw rows, ready for updates."""
    lake.replace(clean_gps(raw, now, keep=ARRIVAL), layer, name, ["event_date"])
    lake.replace(last_points(lake.read(layer, name)), layer, _last_name(name), ["event_date"])


def update_clean_gps(spark: SparkSession, lake: Lake, new_raw: DataFrame, now: dt.datetime,
                     layer: str = "silver", name: str = "gps_tracking_clean",
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> list[dt.date]:
    """Upsert new raw GPS rows into the clean GPS table; returns the rewritten dates.

    A table without arrival columns is taken to be older than the new rows.
    """
    with lake.passing_tables():
        silver = lake.read_if_present(layer, name, STORED_GPS)
        lasts = lake.read_if_present(layer, _last_name(name))
        if lasts is None and silver is not None:
            lake.replace(last_points(silver), layer, _last_name(name), ["event_date"])
            lasts = lake.read(layer, _last_name(name))
        new_points = dedup_latest(filtered_gps(new_raw).select(*RAW_GPS_COLUMNS), tiebreak=GPS_TIEBREAK)
        new_points = lake.materialize(new_points, "gps-new")
        dates = gps_dates_to_rewrite(new_points, lasts)
        if not dates:
            return []
        rows = new_points.withColumn("_ctx", F.lit(False))
        if silver is not None:
            old = _silver_as_raw(silver.where(F.col("event_date").isin(dates))).withColumn("_ctx", F.lit(False))
            carry = (lasts.where((F.col("event_date") < F.lit(dates[-1])) & ~F.col("event_date").isin(dates))
                     .select("vehicle_id", F.col("event_timestamp").alias("timestamp"), "latitude", "longitude",
                             F.lit(True).alias("_ctx")))
            rows = rows.unionByName(old).unionByName(carry, allowMissingColumns=True)
        linked = dedup_with_previous(rows, bucket_seconds).where(~F.col("_ctx"))
        fresh = derive_segments(linked, now, keep=ARRIVAL).where(F.col("event_date").isin(dates))
        # The table is read above, so the new partitions are staged before they replace the old ones.
        staged = lake.materialize(fresh, "gps-update")
        lake.replace_partitions(staged, layer, name, ["event_date"])
        lake.replace_partitions(last_points(staged), layer, _last_name(name), ["event_date"])
        return dates


def update_clean_telemetry(spark: SparkSession, lake: Lake, new_raw: DataFrame, now: dt.datetime,
                           layer: str = "silver", name: str = "vehicle_telemetry_clean") -> list[dt.date]:
    """Upsert new raw telemetry into the clean table, rewriting only touched dates.

    Of copies from the same file, which arrive together, the newly read one stays.
    """
    with lake.passing_tables():
        fresh = lake.materialize(clean_telemetry(new_raw, now, keep=ARRIVAL), "tel-new")
        dates = sorted(r["event_date"] for r in fresh.select("event_date").distinct().collect())
        if not dates:
            return []
        silver = lake.read_if_present(layer, name, fresh.schema)
        rows = fresh.withColumn("_new", F.lit(1))
        if silver is not None:
            old = (silver.where(F.col("event_date").isin(dates)).withColumn("_processed_time", as_timestamp(now))
                   .withColumn("_new", F.lit(0)))
            rows = dedup_latest(rows.unionByName(old), ["vehicle_id", "event_timestamp"], ["_new"])
        staged = lake.materialize(rows.drop("_new"), "tel-update")
        lake.replace_partitions(staged, layer, name, ["event_date"])
        return dates
