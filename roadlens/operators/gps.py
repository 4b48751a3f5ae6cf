"""Clean GPS: raw readings -> one row per vehicle and instant (silver).

Order of steps (it matters): geofence, NULL keys, dedup, then the previous
point per vehicle. Segments therefore bridge dropped points and midnight, and
count toward the later point's date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.config import GpsRules, ServiceBox, Zones
from roadlens.functions.geo import haversine_km, in_box, region_of
from roadlens.functions.numeric import hundredths_sum, points
from roadlens.functions.series import DEFAULT_BUCKET_SECONDS, time_bucket, with_neighbours
from roadlens.sources.raw import as_timestamp

CLEAN_GPS_COLUMNS = [
    "vehicle_id", "event_timestamp", "latitude", "longitude", "speed_kmh", "heading_degrees",
    "altitude_m", "gps_accuracy_m", "is_valid_location", "location_region",
    "distance_from_prev_km", "time_from_prev_sec", "calculated_speed_kmh", "speed_anomaly_flag",
    "_processed_time", "_data_quality_score", "event_date",
]

SEGMENT_COLUMNS = ["distance_from_prev_km", "time_from_prev_sec", "calculated_speed_kmh"]


def filter_geofence(gps: DataFrame, box: ServiceBox = ServiceBox()) -> DataFrame:
    """Keep points inside the service box; NULL coordinates drop out."""
    return gps.where(in_box("latitude", "longitude", box))


def require_keys(df: DataFrame, keys=("vehicle_id", "timestamp")) -> DataFrame:
    """Drop rows with a NULL key column; other values are kept and flagged later."""
    return df.dropna(subset=list(keys))


# Value columns that break the remaining ties between copies of one reading,
# so the kept copy never depends on row order.
GPS_TIEBREAK = ["latitude", "longitude", "speed", "heading", "altitude", "gps_accuracy"]


def latest_copy_rank(partition: list[str], tiebreak=()) -> Column:
    """1 for the copy that arrived last (then greatest source file, then values) within ``partition``."""
    order = ["_ingestion_time", "_source_file", *tiebreak]
    w = Window.partitionBy(*partition).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return F.row_number().over(w)


def dedup_latest(df: DataFrame, keys=("vehicle_id", "timestamp"), tiebreak=()) -> DataFrame:
    """One row per key: the copy with the latest ``_ingestion_time``, then ``_source_file``."""
    return df.withColumn("_copy", latest_copy_rank(list(keys), tiebreak)).where("_copy = 1").drop("_copy")


def filtered_gps(raw: DataFrame, box: ServiceBox = ServiceBox()) -> DataFrame:
    """Geofence and NULL keys: the raw rows silver may keep."""
    return require_keys(filter_geofence(raw, box))


def dedup_with_previous(points_df: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                        dedup: bool = True) -> DataFrame:
    """Dedup per (vehicle, timestamp) and add the previous kept point per vehicle.

    Rows are hash-partitioned once on (vehicle_id, time bucket); the dedup and
    the previous-point window both reuse that partitioning, so the whole step
    costs one shuffle of the feed plus a shuffle of the small bucket summary.
    Rows have a vehicle and a timestamp (``require_keys``).
    """
    bucketed = points_df.withColumn("_bucket", time_bucket("timestamp", bucket_seconds))
    d = bucketed.repartition("vehicle_id", "_bucket")
    if dedup:
        d = d.withColumn("_copy", latest_copy_rank(["vehicle_id", "_bucket", "timestamp"], GPS_TIEBREAK))
        d = d.where("_copy = 1").drop("_copy")
    # The bucket summary is a partial aggregate over the un-shuffled rows; its
    # ordering ends in the dedup tie-breakers so it picks the copy dedup keeps.
    tiebreak = ["_ingestion_time", "_source_file", *GPS_TIEBREAK] if dedup else []
    d = with_neighbours(d, ["vehicle_id"], ["timestamp"], ["latitude", "longitude", "timestamp"],
                        direction="prev", bucket="_bucket", prefix="prev_",
                        boundary_source=bucketed, boundary_order=["timestamp", *tiebreak], null_keys=False)
    return d.drop("_bucket")


def derive_segments(df: DataFrame, now: dt.datetime, rules: GpsRules = GpsRules(),
                    zones: Zones = Zones(), box: ServiceBox = ServiceBox(), keep: Sequence[str] = ()) -> DataFrame:
    """Segment distance, time and speed, flags, region and quality; silver column names, then those to ``keep``."""
    km = haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude",
                      rules.earth_radius_km)
    secs = (F.unix_seconds("timestamp") - F.unix_seconds("prev_timestamp")).cast("long")
    d = df.withColumns({"_km": km, "_secs": secs})
    d = d.withColumn("_calc", F.when(F.col("_secs") > 0, F.col("_km") / F.col("_secs") * 3600.0))
    anomaly = F.coalesce(
        (F.col("speed") > rules.max_reported_speed_kmh)
        | (F.col("_calc") > rules.max_calculated_speed_kmh), F.lit(False))
    d = d.withColumn("_anomaly", anomaly)
    quality = hundredths_sum([
        points(F.col("latitude").isNotNull(), 20),
        points(F.col("longitude").isNotNull(), 20),
        points(F.col("speed").isNotNull(), 20),
        points(F.col("gps_accuracy") <= rules.max_good_accuracy_m, 20),
        points(~F.col("_anomaly"), 20),
    ])
    return d.select(
        "vehicle_id",
        F.col("timestamp").alias("event_timestamp"),
        "latitude", "longitude",
        F.col("speed").alias("speed_kmh"),
        F.col("heading").alias("heading_degrees"),
        F.col("altitude").alias("altitude_m"),
        F.col("gps_accuracy").alias("gps_accuracy_m"),
        F.coalesce(in_box("latitude", "longitude", box), F.lit(False)).alias("is_valid_location"),
        region_of("latitude", "longitude", zones).alias("location_region"),
        F.col("_km").alias("distance_from_prev_km"),
        F.col("_secs").alias("time_from_prev_sec"),
        F.col("_calc").alias("calculated_speed_kmh"),
        F.col("_anomaly").alias("speed_anomaly_flag"),
        as_timestamp(now).alias("_processed_time"),
        quality.alias("_data_quality_score"),
        F.to_date("timestamp").alias("event_date"),
        *keep,
    )


def clean_gps(raw: DataFrame, now: dt.datetime, box: ServiceBox = ServiceBox(),
              zones: Zones = Zones(), rules: GpsRules = GpsRules(),
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS, keep: Sequence[str] = ()) -> DataFrame:
    """Raw GPS -> clean GPS (silver), one row per (vehicle_id, event_timestamp)."""
    kept = filtered_gps(raw, box)
    return derive_segments(dedup_with_previous(kept, bucket_seconds), now, rules, zones, box, keep)


# Reference SQL (DuckDB) of the clean GPS build over the landed ``gps_readings``.
CLEAN_GPS_SQL = """
WITH f AS (
  SELECT * FROM gps_readings
  WHERE latitude BETWEEN 40.5 AND 40.9 AND longitude BETWEEN -74.3 AND -73.7
    AND vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
), d AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY vehicle_id, "timestamp"
    ORDER BY _ingestion_time DESC NULLS LAST, _source_file DESC NULLS LAST, latitude DESC NULLS LAST,
      longitude DESC NULLS LAST, speed DESC NULLS LAST, heading DESC NULLS LAST, altitude DESC NULLS LAST,
      gps_accuracy DESC NULLS LAST) = 1
), p AS (
  SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag("timestamp") OVER w AS pts
  FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp")
), s AS (
  SELECT *,
    CASE WHEN plat IS NOT NULL AND plon IS NOT NULL THEN
      2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(latitude - plat) / 2), 2)
        + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2)))) END AS km,
    CAST(floor(epoch("timestamp")) AS BIGINT) - CAST(floor(epoch(pts)) AS BIGINT) AS secs
  FROM p
), c AS (
  SELECT *, CASE WHEN secs > 0 THEN km / secs * 3600.0 END AS calc FROM s
), a AS (
  SELECT *, coalesce(speed > 120 OR calc > 150, false) AS anomaly FROM c
)
SELECT vehicle_id, "timestamp" AS event_timestamp, latitude, longitude, speed AS speed_kmh,
  heading AS heading_degrees, altitude AS altitude_m, gps_accuracy AS gps_accuracy_m,
  true AS is_valid_location,
  CASE WHEN latitude >= 40.7 AND longitude >= -74.0 THEN 'NYC-MANHATTAN'
       WHEN latitude < 40.7 AND longitude >= -74.0 THEN 'NYC-BROOKLYN'
       WHEN latitude >= 40.7 AND longitude < -74.0 THEN 'NYC-QUEENS' ELSE 'NYC-BRONX' END AS location_region,
  km AS distance_from_prev_km, secs AS time_from_prev_sec, calc AS calculated_speed_kmh,
  anomaly AS speed_anomaly_flag, TIMESTAMPTZ '2024-01-31 12:00:00+00' AS _processed_time,
  (CASE WHEN latitude IS NOT NULL THEN 20 ELSE 0 END + CASE WHEN longitude IS NOT NULL THEN 20 ELSE 0 END
   + CASE WHEN speed IS NOT NULL THEN 20 ELSE 0 END + CASE WHEN gps_accuracy <= 10 THEN 20 ELSE 0 END
   + CASE WHEN NOT anomaly THEN 20 ELSE 0 END) / 100.0 AS _data_quality_score,
  CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM a
"""
