"""Hourly weather: clean reports per station and hour, and vehicle exposure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.config import Zones
from roadlens.functions.geo import region_of

WEATHER_COLUMNS = ["location_id", "hour", "location_region", "temperature", "precipitation", "humidity",
                   "wind_speed", "visibility", "weather_condition", "road_condition"]
MEASURES = ["temperature", "precipitation", "humidity", "wind_speed", "visibility"]
BROKEN_SENSOR = -999.0


def clean_weather(raw: DataFrame, zones: Zones = Zones()) -> DataFrame:
    """One report per (station, UTC hour): the latest within the hour; -999 becomes NULL."""
    d = raw.withColumn("hour", F.date_trunc("hour", F.col("timestamp")))
    keep = ["latitude", "longitude", "weather_condition", "road_condition", *MEASURES]
    best = d.groupBy("location_id", "hour").agg(F.max_by(F.struct(*keep), F.col("timestamp")).alias("r"))
    out = best.select("location_id", "hour", *[F.col("r")[c].alias(c) for c in keep])
    out = out.withColumns({m: F.when(F.col(m) != BROKEN_SENSOR, F.col(m)) for m in MEASURES})
    out = out.withColumn("location_region", region_of("latitude", "longitude", zones))
    return out.select(*WEATHER_COLUMNS)


def weather_exposure(gps: DataFrame, weather: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Rain days, snow days and extreme-temperature hours met by each vehicle.

    GPS points are reduced to distinct (vehicle, region, hour) and weather to
    per-(region, hour) flags before the equi-join, so neither side is joined
    at reading granularity.
    """
    start = as_of - dt.timedelta(days=days - 1)
    seen = (gps.where(F.col("event_date").between(F.lit(start), F.lit(as_of)))
            .select("vehicle_id", "location_region", F.date_trunc("hour", "event_timestamp").alias("hour"))
            .distinct())
    t = F.col("temperature")
    wx = weather.groupBy("location_region", "hour").agg(
        F.max(F.col("weather_condition") == "RAIN").alias("rain"),
        F.max(F.col("weather_condition") == "SNOW").alias("snow"),
        F.max((t < 0) | (t > 35)).alias("extreme"))
    j = seen.join(wx, ["location_region", "hour"], "left")
    day = F.to_date("hour")
    g = j.groupBy("vehicle_id").agg(
        F.countDistinct(F.when(F.col("rain"), day)).alias("rain_days"),
        F.countDistinct(F.when(F.col("snow"), day)).alias("snow_days"),
        F.countDistinct(F.when(F.col("extreme"), F.col("hour"))).alias("hot_cold_hours"))
    return g.select("vehicle_id", F.col("rain_days").cast("int").alias("rain_exposure_days_30d"),
                    F.col("snow_days").cast("int").alias("snow_exposure_days_30d"),
                    F.col("hot_cold_hours").cast("double").alias("extreme_temp_hours_30d"))
