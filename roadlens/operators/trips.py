"""Taxi trip records -> GPS points (two per trip) and trip profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.config import ServiceBox
from roadlens.functions.geo import in_box, planar_heading
from roadlens.functions.numeric import r
from roadlens.functions.series import DEFAULT_BUCKET_SECONDS, time_bucket, with_neighbours

MILES_TO_KM = 1.60934
POINT_COLUMNS = ["vehicle_id", "timestamp", "latitude", "longitude", "speed", "heading", "altitude",
                 "gps_accuracy", "point_type"]


def trip_profile(trips: DataFrame) -> DataFrame:
    return trips.agg(
        F.count(F.lit(1)).cast("long").alias("trip_count"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
        r(F.avg("trip_distance"), 2).alias("avg_distance"),
        r(F.min("trip_distance"), 2).alias("min_distance"),
        r(F.max("trip_distance"), 2).alias("max_distance"),
        r(F.stddev_samp("trip_distance"), 2).alias("stddev_distance"))


def trips_by_vendor(trips: DataFrame) -> DataFrame:
    return trips.groupBy("VendorID").agg(F.count(F.lit(1)).cast("long").alias("trips")).orderBy(
        F.asc_nulls_first("VendorID"))


def trip_vehicle_id(vendor="VendorID", pickup="tpep_pickup_datetime") -> F.Column:
    """'VEH-' + vendor (2 digits) + md5 bucket of the pickup second (4 digits).

    The bucket is the first 8 hex digits of md5('yyyy-MM-dd HH:mm:ss'), read as
    an unsigned number, mod 10000; a NULL vendor gives a NULL id.
    """
    text = F.date_format(F.col(pickup), "yyyy-MM-dd HH:mm:ss")
    bucket = F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(10000))
    return F.when(F.col(vendor).isNotNull(), F.concat(
        F.lit("VEH-"), F.lpad(F.col(vendor).cast("string"), 2, "0"), F.lpad(bucket.cast("string"), 4, "0")))


def trip_speed_kmh(distance="trip_distance", start="tpep_pickup_datetime", end="tpep_dropoff_datetime") -> F.Column:
    """Mean trip speed in km/h; 0 unless the duration is positive."""
    micros = F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))
    hours = micros / 3.6e9
    return F.when(micros > 0, F.col(distance) * MILES_TO_KM / hours).otherwise(F.lit(0.0))


def trips_to_points(trips: DataFrame, box: ServiceBox = ServiceBox(),
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Two GPS points per trip (one scan), kept inside the box, with planar heading.

    Heading comes from the vehicle's previous kept point ordered by time, pickup
    before drop-off, then latitude and longitude; the first point gets 0.
    """
    def point(kind, rank, ts, lat, lon, speed):
        return F.struct(F.lit(kind).alias("point_type"), F.lit(rank).alias("_rank"), F.col(ts).alias("timestamp"),
                        F.col(lat).alias("latitude"), F.col(lon).alias("longitude"), speed.alias("speed"))

    pts = trips.select(
        trip_vehicle_id().alias("vehicle_id"),
        F.inline(F.array(
            point("PICKUP", 0, "tpep_pickup_datetime", "pickup_latitude", "pickup_longitude", trip_speed_kmh()),
            point("DROPOFF", 1, "tpep_dropoff_datetime", "dropoff_latitude", "dropoff_longitude", F.lit(0.0)))))
    pts = pts.where(in_box("latitude", "longitude", box))
    pts = pts.withColumn("_bucket", time_bucket("timestamp", bucket_seconds))
    pts = with_neighbours(pts, ["vehicle_id"], ["timestamp", "_rank", "latitude", "longitude"],
                          ["latitude", "longitude"], direction="prev", bucket="_bucket", prefix="prev_")
    heading = F.when(F.col("prev_latitude").isNull(), F.lit(0.0)).otherwise(
        planar_heading(F.col("latitude") - F.col("prev_latitude"), F.col("longitude") - F.col("prev_longitude")))
    return pts.select("vehicle_id", "timestamp", "latitude", "longitude", "speed", heading.alias("heading"),
                      F.lit(10.0).alias("altitude"), F.lit(5.0).alias("gps_accuracy"), "point_type")


# Reference SQL (DuckDB) over the landed ``trips``.
TRIPS_BY_VENDOR_SQL = """
SELECT VendorID, count(*) AS trips FROM trips GROUP BY VendorID ORDER BY VendorID NULLS FIRST
"""

TRIP_PROFILE_SQL = """
SELECT count(*) AS trip_count, min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
  round(avg(trip_distance), 2) AS avg_distance, round(min(trip_distance), 2) AS min_distance,
  round(max(trip_distance), 2) AS max_distance, round(stddev_samp(trip_distance), 2) AS stddev_distance
FROM trips
"""
