"""Clean telemetry: raw sensor readings -> one row per vehicle and instant (silver).

Out-of-range values are kept and flagged, never filtered. A flag is NULL when
its input is NULL; a NULL flag earns no health points and is not an anomaly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.config import SensorRules
from roadlens.functions.numeric import hundredths_sum, points
from roadlens.operators.gps import dedup_latest, require_keys
from roadlens.sources.raw import as_timestamp

CLEAN_TELEMETRY_COLUMNS = [
    "vehicle_id", "event_timestamp", "engine_temp_c", "engine_temp_anomaly", "oil_pressure_psi",
    "oil_pressure_anomaly", "avg_tire_pressure_psi", "tire_pressure_variance",
    "tire_pressure_anomaly", "fuel_level_pct", "battery_voltage_v", "battery_health_flag",
    "odometer_km", "rpm", "throttle_pct", "is_braking", "is_idling", "overall_health_score",
    "_processed_time", "_data_quality_score", "event_date",
]

TIRES = ["tire_pressure_fl", "tire_pressure_fr", "tire_pressure_rl", "tire_pressure_rr"]

# Value columns that break the remaining ties between copies of one reading.
TELEMETRY_TIEBREAK = ["engine_temp", "oil_pressure", *TIRES, "fuel_level", "battery_voltage", "odometer",
                      "rpm", "throttle_position", "brake_status"]


def sensor_flags(df: DataFrame, rules: SensorRules = SensorRules()) -> DataFrame:
    """Tyre statistics, anomaly flags, idling, health and quality on raw column names."""
    mean = sum(F.col(t) for t in TIRES) / 4.0
    d = df.withColumn("_tire_mean", mean)
    variance = sum(F.pow(F.col(t) - F.col("_tire_mean"), 2) for t in TIRES) / 4.0
    d = d.withColumn("_tire_var", variance)
    engine = F.col("engine_temp")
    oil = F.col("oil_pressure")
    d = d.withColumns({
        "_engine_anom": (engine < rules.engine_min_c) | (engine > rules.engine_max_c),
        "_oil_anom": (oil < rules.oil_min_psi) | (oil > rules.oil_max_psi),
        "_tire_anom": (F.col("_tire_mean") < rules.tire_mean_min_psi)
        | (F.col("_tire_mean") > rules.tire_mean_max_psi)
        | (F.col("_tire_var") > rules.tire_variance_max),
        "_battery_ok": F.col("battery_voltage").between(rules.battery_min_v, rules.battery_max_v),
        "_idling": (F.col("rpm") < rules.idle_rpm_below)
        & (F.col("throttle_position") < rules.idle_throttle_below),
    })
    health = hundredths_sum([
        points(~F.col("_engine_anom"), 25),
        points(~F.col("_oil_anom"), 25),
        points(~F.col("_tire_anom"), 25),
        points(F.col("_battery_ok"), 25),
    ])
    quality = hundredths_sum([
        points(engine.isNotNull(), 20),
        points(oil.isNotNull(), 20),
        points(F.col("_tire_mean").isNotNull(), 20),
        points(F.col("battery_voltage").isNotNull(), 20),
        points(F.col("odometer").isNotNull(), 20),
    ])
    return d.withColumns({"_health": health, "_quality": quality})


def to_clean_columns(d: DataFrame, now: dt.datetime, keep: Sequence[str] = ()) -> DataFrame:
    return d.select(
        "vehicle_id",
        F.col("timestamp").alias("event_timestamp"),
        F.col("engine_temp").alias("engine_temp_c"),
        F.col("_engine_anom").alias("engine_temp_anomaly"),
        F.col("oil_pressure").alias("oil_pressure_psi"),
        F.col("_oil_anom").alias("oil_pressure_anomaly"),
        F.col("_tire_mean").alias("avg_tire_pressure_psi"),
        F.col("_tire_var").alias("tire_pressure_variance"),
        F.col("_tire_anom").alias("tire_pressure_anomaly"),
        F.col("fuel_level").alias("fuel_level_pct"),
        F.col("battery_voltage").alias("battery_voltage_v"),
        F.col("_battery_ok").alias("battery_health_flag"),
        F.col("odometer").alias("odometer_km"),
        "rpm",
        F.col("throttle_position").alias("throttle_pct"),
        F.col("brake_status").alias("is_braking"),
        F.col("_idling").alias("is_idling"),
        F.col("_health").alias("overall_health_score"),
        as_timestamp(now).alias("_processed_time"),
        F.col("_quality").alias("_data_quality_score"),
        F.to_date("timestamp").alias("event_date"),
        *keep,
    )


def clean_telemetry(raw: DataFrame, now: dt.datetime, rules: SensorRules = SensorRules(),
                    keep: Sequence[str] = ()) -> DataFrame:
    """Raw telemetry -> clean telemetry (silver), one row per (vehicle_id, event_timestamp)."""
    kept = dedup_latest(require_keys(raw), tiebreak=TELEMETRY_TIEBREAK)
    return to_clean_columns(sensor_flags(kept, rules), now, keep)


# Reference SQL (DuckDB) of the clean telemetry build over the landed ``telemetry_readings``.
CLEAN_TELEMETRY_SQL = """
WITH d AS (
  SELECT * FROM telemetry_readings WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, "timestamp"
    ORDER BY _ingestion_time DESC NULLS LAST, _source_file DESC NULLS LAST, engine_temp DESC NULLS LAST,
      oil_pressure DESC NULLS LAST, tire_pressure_fl DESC NULLS LAST, tire_pressure_fr DESC NULLS LAST,
      tire_pressure_rl DESC NULLS LAST, tire_pressure_rr DESC NULLS LAST, fuel_level DESC NULLS LAST,
      battery_voltage DESC NULLS LAST, odometer DESC NULLS LAST, rpm DESC NULLS LAST,
      throttle_position DESC NULLS LAST, brake_status DESC NULLS LAST) = 1
), m AS (
  SELECT *, (tire_pressure_fl + tire_pressure_fr + tire_pressure_rl + tire_pressure_rr) / 4.0 AS tmean FROM d
), v AS (
  SELECT *, (pow(tire_pressure_fl - tmean, 2) + pow(tire_pressure_fr - tmean, 2) + pow(tire_pressure_rl - tmean, 2)
             + pow(tire_pressure_rr - tmean, 2)) / 4.0 AS tvar FROM m
), f AS (
  SELECT *, engine_temp < 0 OR engine_temp > 110 AS ea, oil_pressure < 30 OR oil_pressure > 100 AS oa,
    tmean < 20 OR tmean > 50 OR tvar > 5 AS ta, battery_voltage BETWEEN 12 AND 15 AS bok FROM v
)
SELECT vehicle_id, "timestamp" AS event_timestamp, engine_temp AS engine_temp_c, ea AS engine_temp_anomaly,
  oil_pressure AS oil_pressure_psi, oa AS oil_pressure_anomaly, tmean AS avg_tire_pressure_psi,
  tvar AS tire_pressure_variance, ta AS tire_pressure_anomaly, fuel_level AS fuel_level_pct,
  battery_voltage AS battery_voltage_v, bok AS battery_health_flag, odometer AS odometer_km, rpm,
  throttle_position AS throttle_pct, brake_status AS is_braking,
  rpm < 1000 AND throttle_position < 10 AS is_idling,
  (CASE WHEN NOT ea THEN 25 ELSE 0 END + CASE WHEN NOT oa THEN 25 ELSE 0 END + CASE WHEN NOT ta THEN 25 ELSE 0 END
   + CASE WHEN bok THEN 25 ELSE 0 END) / 100.0 AS overall_health_score,
  TIMESTAMPTZ '2024-01-31 12:00:00+00' AS _processed_time,
  (CASE WHEN engine_temp IS NOT NULL THEN 20 ELSE 0 END + CASE WHEN oil_pressure IS NOT NULL THEN 20 ELSE 0 END
   + CASE WHEN tmean IS NOT NULL THEN 20 ELSE 0 END + CASE WHEN battery_voltage IS NOT NULL THEN 20 ELSE 0 END
   + CASE WHEN odometer IS NOT NULL THEN 20 ELSE 0 END) / 100.0 AS _data_quality_score,
  CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM f
"""
