"""Trips of vehicles: GPS tracks cut at long stops, with the deliveries made on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRIP_COLUMNS = ["vehicle_id", "start_time", "end_time", "start_latitude", "start_longitude", "end_latitude", "end_longitude",
                "moving_points", "distance_km", "deliveries"]


def _pieces(gps: DataFrame, stop: str) -> DataFrame:
    """Trips as seen within one day of a vehicle.

    Besides its own distance, a piece has the distance ``before`` it, from the day's start or the piece before, and
    ``after`` it. They count if it turns out to go on from the day before or into the next.
    """
    day = Window.partitionBy("vehicle_id", "event_date")
    past = day.orderBy("event_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    so_far = day.orderBy("event_timestamp").rowsBetween(Window.unboundedPreceding, 0)
    time, km = F.col("event_timestamp"), F.coalesce("distance_from_prev_km", F.lit(0.0))
    moved_at = F.when(F.col("speed_kmh") > 0, time)
    last_move = F.last(moved_at, ignorenulls=True).over(past)
    begins = moved_at.isNotNull() & (last_move.isNull() | (time > last_move + F.expr(f"INTERVAL {stop}")))
    rows = gps.select("vehicle_id", "event_date", "event_timestamp", "latitude", "longitude", km.alias("km"), moved_at.alias("moved_at"),
                      begins.cast("int").alias("begins"))
    rows = rows.withColumn("piece", F.sum("begins").over(so_far))
    whole = Window.partitionBy("vehicle_id", "event_date", "piece")
    rows = rows.withColumns({"end_time": F.max("moved_at").over(whole),
                             "lead": F.sum(F.when(F.col("piece") == 0, F.col("km"))).over(day)})
    place = F.struct("latitude", "longitude")
    moving = F.col("moved_at").isNotNull()
    inside = (F.col("begins") == 0) & (time <= F.col("end_time"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("km"))), F.lit(0.0))
    return rows.where("piece > 0").groupBy("vehicle_id", "event_date", "piece").agg(
        F.min("moved_at").alias("start_time"), F.max("moved_at").alias("end_time"), F.count("moved_at").alias("moving_points"),
        F.min_by(place, F.when(moving, time)).alias("start"), F.max_by(place, F.when(moving, time)).alias("end"),
        total(inside).alias("km"), total(time > F.col("end_time")).alias("after"),
        (total(F.col("begins") == 1) + F.coalesce(F.max(F.when(F.col("piece") == 1, F.col("lead"))), F.lit(0.0))).alias("before"))


def vehicle_trips(gps: DataFrame, deliveries: DataFrame, max_stop_minutes: int = 30) -> DataFrame:
    """One row per trip of every vehicle, from clean GPS.

    Moving points belong to one trip as long as each follows the last within ``max_stop_minutes`` (a day
    at most); midnight ends no trip. Its distance includes standing points on the way. ``deliveries`` are
    current delivery records; completed ones count in the trip during which they were handed over.
    """
    stop = f"{max_stop_minutes} MINUTES"
    track = Window.partitionBy("vehicle_id").orderBy("start_time")  # a few pieces a day
    pieces = _pieces(gps, stop).withColumns({"last_end": F.lag("end_time").over(track), "last_after": F.lag("after").over(track)})
    goes_on = F.coalesce(F.col("start_time") <= F.col("last_end") + F.expr(f"INTERVAL {stop}"), F.lit(False))
    pieces = pieces.withColumn("goes_on", goes_on).withColumn("trip", F.sum((~F.col("goes_on")).cast("int")).over(track))
    link = F.when(F.col("goes_on"), F.col("before") + F.col("last_after")).otherwise(0.0)
    trips = pieces.groupBy("vehicle_id", "trip").agg(
        F.min_by("start", "start_time").alias("start"), F.max_by("end", "end_time").alias("end"), F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"), F.sum("moving_points").alias("moving_points"), F.sum(F.col("km") + link).alias("distance_km"))
    days = F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time")))
    handed_over = (deliveries.where("status = 'COMPLETED' and actual_delivery_time is not null")
                   .select("vehicle_id", F.to_date("actual_delivery_time").alias("day"), "actual_delivery_time"))
    made = (trips.select("vehicle_id", "start_time", "end_time", days.alias("day")).join(handed_over, ["vehicle_id", "day"])
            .where(F.col("actual_delivery_time").between(F.col("start_time"), F.col("end_time")))
            .groupBy("vehicle_id", "start_time").agg(F.count("*").alias("deliveries")))
    return trips.join(made, ["vehicle_id", "start_time"], "left").select(
        "vehicle_id", "start_time", "end_time", *(F.col(f"{edge}.{c}").alias(f"{edge}_{c}") for edge in ("start", "end") for c in ("latitude", "longitude")),
        "moving_points", "distance_km", F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"))
