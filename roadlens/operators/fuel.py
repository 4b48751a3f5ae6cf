"""Fuel use and refuelling of vehicles, measured by their fuel gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.series import time_bucket, with_neighbours


def measured_fuel_use(telemetry: DataFrame, kpis: DataFrame, vehicles: DataFrame, min_refuelling_pct: float = 10.0) -> DataFrame:
    """Refuelling, fuel used and kilometres per litre of every vehicle and day.

    ``telemetry`` is the clean table; gauge values outside 0 to 100 are ignored. A rise of at least
    ``min_refuelling_pct`` between two readings is a refuelling. All other changes are use, so that
    small rises, which are noise of the gauge, cancel small falls. A change counts on the day of the later
    reading. Litres are NULL for vehicles without a known tank capacity.
    """
    gauge = (telemetry.where("fuel_level_pct between 0 and 100")
             .select("vehicle_id", "event_timestamp", "event_date", "fuel_level_pct", time_bucket("event_timestamp").alias("bucket")))
    linked = with_neighbours(gauge, ["vehicle_id"], ["event_timestamp"], ["fuel_level_pct"], bucket="bucket", null_keys=False)
    change = F.col("fuel_level_pct") - F.col("prev_fuel_level_pct")
    filled = F.round(change, 1) >= min_refuelling_pct
    days = linked.groupBy("vehicle_id", "event_date").agg(
        F.count_if(filled).alias("refuellings"), F.coalesce(F.sum(F.when(filled, change)), F.lit(0.0)).alias("filled_pct"),
        F.coalesce(F.sum(F.when(~filled, -change)), F.lit(0.0)).alias("used_pct"))
    driven = kpis.select("vehicle_id", F.col("report_date").alias("event_date"), F.col("total_distance_km").alias("distance_km"))
    litres = lambda percent: F.col(percent) / 100 * F.col("tank_capacity_l")
    return (days.join(driven, ["vehicle_id", "event_date"], "left").join(vehicles.select("vehicle_id", "tank_capacity_l"), "vehicle_id", "left")
            .select("vehicle_id", "event_date", "refuellings", litres("filled_pct").alias("refuelled_l"), litres("used_pct").alias("fuel_used_l"), "distance_km")
            .withColumn("km_per_l", F.when(F.col("fuel_used_l") > 0, F.col("distance_km") / F.col("fuel_used_l"))))
