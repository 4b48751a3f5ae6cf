"""Per-vehicle health snapshot and point-in-time latest readings (gold)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.numeric import count_true
from roadlens.sources.raw import as_timestamp

HEALTH_COLUMNS = [
    "snapshot_timestamp", "vehicle_id", "last_reading_timestamp", "overall_health_score",
    "health_status", "engine_temp_c", "oil_pressure_psi", "avg_tire_pressure_psi",
    "battery_voltage_v", "odometer_km", "engine_temp_anomaly", "oil_pressure_anomaly",
    "tire_pressure_anomaly", "engine_anomalies_7d", "oil_anomalies_7d", "days_until_maintenance",
]

LATEST_COLUMNS = ["event_timestamp", "overall_health_score", "engine_temp_c", "oil_pressure_psi",
                  "avg_tire_pressure_psi", "battery_voltage_v", "odometer_km",
                  "engine_temp_anomaly", "oil_pressure_anomaly", "tire_pressure_anomaly"]


def latest_reading(tel: DataFrame, as_of: dt.date | None = None, cols=LATEST_COLUMNS) -> DataFrame:
    """Newest clean reading per vehicle, optionally among rows with event_date <= as_of.

    ``max_by`` is an aggregate, so each task keeps one running candidate per
    vehicle and a hot vehicle is reduced map-side before the shuffle.
    """
    rows = tel if as_of is None else tel.where(F.col("event_date") <= F.lit(as_of))
    latest = rows.groupBy("vehicle_id").agg(
        F.max_by(F.struct(*cols), F.col("event_timestamp")).alias("r"))
    return latest.select("vehicle_id", *[F.col("r")[c].alias(c) for c in cols])


def health_status(score="overall_health_score") -> F.Column:
    s = F.col(score)
    return F.when(s >= 0.8, "HEALTHY").when(s >= 0.6, "WARNING").otherwise("CRITICAL")


def days_until_maintenance(score="overall_health_score") -> F.Column:
    s = F.col(score)
    return (F.when(s < 0.5, 3).when(s < 0.7, 7).when(s < 0.85, 14).otherwise(30)).cast("int")


def recent_anomalies(tel: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Engine and oil anomaly counts over event_date in as_of - days .. as_of."""
    window = tel.where(F.col("event_date").between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of)))
    return window.groupBy("vehicle_id").agg(
        count_true(F.col("engine_temp_anomaly")).alias("engine_anomalies_7d"),
        count_true(F.col("oil_pressure_anomaly")).alias("oil_anomalies_7d"),
    )


def health_summary(tel: DataFrame, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Latest reading + recent anomaly counts + status and days until maintenance."""
    latest = latest_reading(tel)
    recent = recent_anomalies(tel, as_of)
    j = latest.join(recent, "vehicle_id", "left")
    return j.select(
        as_timestamp(now).alias("snapshot_timestamp"),
        "vehicle_id",
        F.col("event_timestamp").alias("last_reading_timestamp"),
        "overall_health_score",
        health_status().alias("health_status"),
        "engine_temp_c", "oil_pressure_psi", "avg_tire_pressure_psi", "battery_voltage_v",
        "odometer_km", "engine_temp_anomaly", "oil_pressure_anomaly", "tire_pressure_anomaly",
        F.coalesce("engine_anomalies_7d", F.lit(0)).cast("long").alias("engine_anomalies_7d"),
        F.coalesce("oil_anomalies_7d", F.lit(0)).cast("long").alias("oil_anomalies_7d"),
        days_until_maintenance().alias("days_until_maintenance"),
    )


def latest_readings_as_of(tel: DataFrame, as_of: dt.date) -> DataFrame:
    """Point-in-time snapshot: each vehicle's newest reading with event_date <= as_of."""
    cols = ["event_timestamp", "overall_health_score", "engine_temp_c", "oil_pressure_psi",
            "battery_voltage_v", "odometer_km"]
    return latest_reading(tel, as_of, cols)


# Reference SQL (DuckDB) of the health snapshot over a CTE named clean_telemetry.
HEALTH_SUMMARY_SQL = """
WITH latest AS (
  SELECT * FROM clean_telemetry QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_timestamp DESC) = 1
), recent AS (
  SELECT vehicle_id, count_if(engine_temp_anomaly) AS e7, count_if(oil_pressure_anomaly) AS o7 FROM clean_telemetry
  WHERE event_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30' GROUP BY vehicle_id
)
SELECT TIMESTAMPTZ '2024-01-31 12:00:00+00' AS snapshot_timestamp, l.vehicle_id,
  l.event_timestamp AS last_reading_timestamp, l.overall_health_score,
  CASE WHEN l.overall_health_score >= 0.8 THEN 'HEALTHY' WHEN l.overall_health_score >= 0.6 THEN 'WARNING'
       ELSE 'CRITICAL' END AS health_status,
  l.engine_temp_c, l.oil_pressure_psi, l.avg_tire_pressure_psi, l.battery_voltage_v, l.odometer_km,
  l.engine_temp_anomaly, l.oil_pressure_anomaly, l.tire_pressure_anomaly,
  coalesce(r.e7, 0) AS engine_anomalies_7d, coalesce(r.o7, 0) AS oil_anomalies_7d,
  CASE WHEN l.overall_health_score < 0.5 THEN 3 WHEN l.overall_health_score < 0.7 THEN 7
       WHEN l.overall_health_score < 0.85 THEN 14 ELSE 30 END AS days_until_maintenance
FROM latest l LEFT JOIN recent r ON l.vehicle_id = r.vehicle_id
"""

LATEST_READINGS_AS_OF_SQL = """
SELECT vehicle_id, event_timestamp, overall_health_score, engine_temp_c, oil_pressure_psi, battery_voltage_v,
  odometer_km
FROM clean_telemetry WHERE event_date <= DATE '2024-01-15'
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_timestamp DESC) = 1
"""
