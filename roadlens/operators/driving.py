"""Driving behaviour and sensor trends per vehicle and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.numeric import count_true
from roadlens.functions.series import DEFAULT_BUCKET_SECONDS, time_bucket, with_neighbours


#: Changes of speed, in km/h per second, that count as events (3 m/s2).
HARD_BRAKE_KMH_S, RAPID_ACCEL_KMH_S = -10.8, 10.8


def with_acceleration(gps: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Clean GPS with ``prev_event_timestamp`` and ``acceleration`` (km/h per second) since the previous point."""
    g = gps.withColumn("_bucket", time_bucket("event_timestamp", bucket_seconds))
    g = with_neighbours(g, ["vehicle_id"], ["event_timestamp"], ["event_timestamp", "speed_kmh"], "prev", "_bucket",
                        "prev_", null_keys=False)
    s = F.col("time_from_prev_sec")
    return (g.withColumn("acceleration", F.when(s > 0, (F.col("speed_kmh") - F.col("prev_speed_kmh")) / s))
            .drop("_bucket", "prev_speed_kmh"))


def driving_events(gps: DataFrame, tel: DataFrame, hard_brake_kmh_s: float = HARD_BRAKE_KMH_S,
                   rapid_accel_kmh_s: float = RAPID_ACCEL_KMH_S, max_gap_minutes: float = 15.0,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Hard braking, rapid acceleration, speed variance, idle minutes and engine hours.

    Acceleration uses the previous clean GPS point (events count on the later
    point's date); idle and engine time use the gap to the next telemetry
    reading within ``max_gap_minutes`` (counted on the earlier reading's date).
    """
    g_day = with_acceleration(gps, bucket_seconds).groupBy("vehicle_id", "event_date").agg(
        count_true(F.col("acceleration") <= hard_brake_kmh_s).alias("hard_braking_events"),
        count_true(F.col("acceleration") >= rapid_accel_kmh_s).alias("rapid_acceleration_events"),
        F.var_samp("speed_kmh").alias("speed_variance"))

    t = tel.withColumn("_bucket", time_bucket("event_timestamp", bucket_seconds))
    t = with_neighbours(t, ["vehicle_id"], ["event_timestamp"], ["event_timestamp"], "next", "_bucket", "next_",
                        null_keys=False)
    gap_s = (F.unix_micros("next_event_timestamp") - F.unix_micros("event_timestamp")) / 1e6
    t = t.withColumn("_gap", F.when(gap_s <= max_gap_minutes * 60, gap_s))
    t_day = t.groupBy("vehicle_id", "event_date").agg(
        F.sum(F.when(F.col("is_idling"), F.col("_gap"))).alias("_idle_s"),
        F.sum(F.when(F.col("rpm") > 0, F.col("_gap"))).alias("_engine_s"))

    j = g_day.join(t_day, ["vehicle_id", "event_date"], "full")
    return j.select(
        "vehicle_id", "event_date",
        F.coalesce("hard_braking_events", F.lit(0)).cast("long").alias("hard_braking_events"),
        F.coalesce("rapid_acceleration_events", F.lit(0)).cast("long").alias("rapid_acceleration_events"),
        "speed_variance",
        F.coalesce(F.col("_idle_s") / 60.0, F.lit(0.0)).alias("idle_minutes"),
        F.coalesce(F.col("_engine_s") / 3600.0, F.lit(0.0)).alias("engine_hours"))


def sensor_trend(tel: DataFrame, as_of: dt.date, col: str = "battery_voltage_v", lookback_days: int = 7) -> DataFrame:
    """Least-squares slope of a sensor against time in days over the trailing window.

    Time is measured from ``as_of`` midnight to keep the regression well
    conditioned; the slope is the same. NULL with fewer than two distinct times.
    """
    start = as_of - dt.timedelta(days=lookback_days)
    d = tel.where(F.col("event_date").between(F.lit(start), F.lit(as_of)) & F.col(col).isNotNull())
    origin = dt.datetime.combine(as_of, dt.time(0), tzinfo=dt.timezone.utc)
    origin_us = int(origin.timestamp()) * 1_000_000
    days = (F.unix_micros("event_timestamp") - F.lit(origin_us)) / 8.64e10
    g = d.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.regr_slope(F.col(col), days).alias("trend"),
        F.countDistinct("event_timestamp").alias("_times"))
    return g.select("vehicle_id", "readings",
                    F.when(F.col("_times") >= 2, F.col("trend")).alias(f"{col.rsplit('_', 1)[0]}_trend"))


def driver_scorecard(deliveries: DataFrame, gps: DataFrame, hard_brake_kmh_s: float = HARD_BRAKE_KMH_S,
                     rapid_accel_kmh_s: float = RAPID_ACCEL_KMH_S) -> DataFrame:
    """Punctuality and driving behaviour of each driver.

    ``deliveries`` are clean deliveries with their actual times. A driver has the
    wheel of a delivery's vehicle from pickup to delivery. Points and deliveries
    meet by vehicle and hour, so neither a busy vehicle nor a long trip lands in
    one task. A point counts once for a driver whose deliveries overlap.
    """
    own = deliveries.where("driver_id is not null")
    punctual = own.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.avg(F.col("is_on_time").cast("double")).alias("on_time_rate"))

    hour = lambda c: F.floor(F.unix_seconds(c) / 3600)
    trips = (own.where("vehicle_id is not null and actual_pickup_time <= actual_delivery_time")
             .select("driver_id", "vehicle_id", F.col("actual_pickup_time").alias("_from"),
                     F.col("actual_delivery_time").alias("_to"),
                     F.explode(F.sequence(hour("actual_pickup_time"), hour("actual_delivery_time"))).alias("_hour")))
    values = ["distance_from_prev_km", "acceleration", "speed_anomaly_flag"]
    driven = (with_acceleration(gps).withColumn("_hour", hour("event_timestamp")).join(trips, ["vehicle_id", "_hour"])
              .where(F.col("event_timestamp").between(F.col("_from"), F.col("_to")))
              .groupBy("driver_id", "vehicle_id", "event_timestamp")
              .agg(F.max(F.col("prev_event_timestamp") >= F.col("_from")).alias("_same_trip"),
                   *(F.any_value(v).alias(v) for v in values)))
    behaviour = driven.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("gps_points"),
        F.sum(F.when(F.col("_same_trip"), F.col("distance_from_prev_km"))).alias("distance_km"),
        count_true(F.col("_same_trip") & (F.col("acceleration") <= hard_brake_kmh_s)).alias("hard_braking_events"),
        count_true(F.col("_same_trip") & (F.col("acceleration") >= rapid_accel_kmh_s)).alias("rapid_acceleration_events"),
        count_true(F.col("speed_anomaly_flag")).alias("speed_anomalies"))
    counts = ["gps_points", "distance_km", "hard_braking_events", "rapid_acceleration_events", "speed_anomalies"]
    return punctual.join(behaviour, "driver_id", "left").fillna(0, counts).select(
        "driver_id", "deliveries", "on_time_rate", *counts)


SLOT_MICROS = 900 * 1_000_000
DAY_MICROS = 86_400 * 1_000_000


def _state_changes(readings: DataFrame, holds: Column, moving: int, idling: int, max_gap_minutes: float) -> DataFrame:
    """Instants at which a state begins (+1) and ends (-1), cut at the borders of 15-minute slots.

    A reading's state lasts until the vehicle's next reading, if that follows soon
    enough. A reading without the state leaves two changes that cancel out, so each
    day with a reading is known.
    """
    rows = readings.select("vehicle_id", "event_timestamp", F.coalesce(holds, F.lit(False)).alias("_holds"))
    rows = with_neighbours(rows.withColumn("_bucket", time_bucket("event_timestamp")), ["vehicle_id"], ["event_timestamp"],
                           ["event_timestamp"], "next", "_bucket", "next_", null_keys=False)
    start, following = F.unix_micros("event_timestamp"), F.unix_micros("next_event_timestamp")
    lasts = F.col("_holds") & (following - start <= int(max_gap_minutes * 60_000_000))
    spans = rows.select("vehicle_id", start.alias("a"), F.when(lasts, following).otherwise(start).alias("b"))
    slot = lambda c: F.floor(c / F.lit(SLOT_MICROS))
    pieces = spans.select("vehicle_id", "a", "b", F.explode(F.sequence(
        slot(F.col("a")), slot(F.greatest(F.col("a"), F.col("b") - 1)))).alias("slot"))
    change = lambda at, sign: F.struct(at.alias("at"), F.lit(sign * moving).alias("moving"), F.lit(sign * idling).alias("idling"))
    return pieces.select("vehicle_id", "slot", F.inline(F.array(
        change(F.greatest(F.col("a"), F.col("slot") * SLOT_MICROS), 1),
        change(F.least(F.col("b"), (F.col("slot") + 1) * SLOT_MICROS), -1))))


def fleet_utilization(gps: DataFrame, tel: DataFrame, max_gap_minutes: float = 15.0) -> DataFrame:
    """Share of each UTC day that every vehicle spent moving, idling and parked.

    A vehicle moves while its GPS reading has a speed; else it idles while its
    telemetry reading says so; else it is parked. Running counts of open states
    within a vehicle's 15-minute slot give the time in each, so a vehicle that
    reports very often is spread over many tasks.
    """
    changes = (_state_changes(gps, F.col("speed_kmh") > 0, 1, 0, max_gap_minutes)
               .unionByName(_state_changes(tel, F.col("is_idling"), 0, 1, max_gap_minutes)))
    order = Window.partitionBy("vehicle_id", "slot").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = changes.select("vehicle_id", "slot", (F.lead("at").over(order) - F.col("at")).alias("micros"),
                           F.sum("moving").over(so_far).alias("moving"), F.sum("idling").over(so_far).alias("idling"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("slot") * SLOT_MICROS / DAY_MICROS).cast("int"))
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("micros"))), F.lit(0))
    days = timed.groupBy("vehicle_id", day.alias("event_date")).agg(
        total(F.col("moving") > 0).alias("_moving"), total((F.col("moving") == 0) & (F.col("idling") > 0)).alias("_idling"))
    return days.select("vehicle_id", "event_date", (F.col("_moving") / DAY_MICROS).alias("moving_share"),
                       (F.col("_idling") / DAY_MICROS).alias("idling_share"),
                       ((DAY_MICROS - F.col("_moving") - F.col("_idling")) / DAY_MICROS).alias("parked_share"))
