"""Daily fleet KPIs per vehicle and report date (gold).

Each feed is aggregated on its own first (partial + final aggregation, so a hot
vehicle is pre-combined map-side) and only the small per-day results are
joined with a full outer join: a vehicle seen in one feed only still gets a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.config import FeatureRules, SensorRules
from roadlens.functions.numeric import count_true, div, hundredths_sum, points

KPI_COLUMNS = [
    "report_date", "vehicle_id", "total_distance_km", "daily_mileage_km", "avg_speed_kmh",
    "max_speed_kmh", "estimated_fuel_consumed_l", "idle_time_pct", "avg_engine_temp_c",
    "max_engine_temp_c", "std_engine_temp_c", "avg_oil_pressure_psi", "min_oil_pressure_psi",
    "avg_tire_pressure_psi", "avg_tire_pressure_variance", "avg_battery_voltage_v",
    "min_battery_voltage_v", "engine_temp_anomalies", "oil_pressure_anomalies",
    "tire_pressure_anomalies", "speed_anomalies", "avg_health_score", "maintenance_risk_score",
]


def daily_gps_metrics(gps: DataFrame) -> DataFrame:
    """Per vehicle and day: segment km, mean and max speed, readings, speed anomalies."""
    return gps.groupBy(F.col("event_date").alias("report_date"), "vehicle_id").agg(
        F.sum("distance_from_prev_km").alias("total_distance_km"),
        F.avg("speed_kmh").alias("avg_speed_kmh"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        F.count(F.lit(1)).alias("gps_readings"),
        count_true(F.col("speed_anomaly_flag")).alias("speed_anomalies"),
    )


def daily_telemetry_metrics(tel: DataFrame) -> DataFrame:
    """Per vehicle and day: sensor means, extremes, counts and mean health."""
    return tel.groupBy(F.col("event_date").alias("report_date"), "vehicle_id").agg(
        F.avg("engine_temp_c").alias("avg_engine_temp_c"),
        F.max("engine_temp_c").alias("max_engine_temp_c"),
        F.stddev_samp("engine_temp_c").alias("std_engine_temp_c"),
        F.avg("oil_pressure_psi").alias("avg_oil_pressure_psi"),
        F.min("oil_pressure_psi").alias("min_oil_pressure_psi"),
        F.avg("avg_tire_pressure_psi").alias("avg_tire_pressure_psi"),
        F.avg("tire_pressure_variance").alias("avg_tire_pressure_variance"),
        F.avg("battery_voltage_v").alias("avg_battery_voltage_v"),
        F.min("battery_voltage_v").alias("min_battery_voltage_v"),
        F.min("odometer_km").alias("_odo_min"),
        F.max("odometer_km").alias("_odo_max"),
        count_true(F.col("is_idling")).alias("_idle_rows"),
        F.count(F.lit(1)).alias("_tel_rows"),
        count_true(F.col("engine_temp_anomaly")).alias("engine_temp_anomalies"),
        count_true(F.col("oil_pressure_anomaly")).alias("oil_pressure_anomalies"),
        count_true(F.col("tire_pressure_anomaly")).alias("tire_pressure_anomalies"),
        F.avg("overall_health_score").alias("avg_health_score"),
    )


def maintenance_risk(rules: SensorRules = SensorRules()) -> F.Column:
    """0.3 hot engine + 0.3 low oil + 0.2 tyre variance + 0.2 low battery, in hundredths."""
    return hundredths_sum([
        points(F.col("max_engine_temp_c") > rules.engine_max_c, 30),
        points(F.col("min_oil_pressure_psi") < rules.oil_min_psi, 30),
        points(F.col("avg_tire_pressure_variance") > rules.tire_variance_max, 20),
        points(F.col("min_battery_voltage_v") < rules.battery_min_v, 20),
    ])


def daily_kpis(gps: DataFrame, tel: DataFrame, features: FeatureRules = FeatureRules(),
               rules: SensorRules = SensorRules()) -> DataFrame:
    """Clean GPS + clean telemetry -> one KPI row per (report_date, vehicle_id)."""
    g = daily_gps_metrics(gps)
    t = daily_telemetry_metrics(tel)
    j = g.join(t, ["report_date", "vehicle_id"], "full")
    distance = F.coalesce(F.col("total_distance_km"), F.lit(0.0))
    return j.select(
        "report_date", "vehicle_id",
        distance.alias("total_distance_km"),
        F.coalesce(F.col("_odo_max") - F.col("_odo_min"), F.lit(0.0)).alias("daily_mileage_km"),
        "avg_speed_kmh", "max_speed_kmh",
        (distance / features.km_per_litre).alias("estimated_fuel_consumed_l"),
        (100.0 * div(F.col("_idle_rows"), F.col("_tel_rows"))).alias("idle_time_pct"),
        "avg_engine_temp_c", "max_engine_temp_c", "std_engine_temp_c",
        "avg_oil_pressure_psi", "min_oil_pressure_psi", "avg_tire_pressure_psi",
        "avg_tire_pressure_variance", "avg_battery_voltage_v", "min_battery_voltage_v",
        F.coalesce("engine_temp_anomalies", F.lit(0)).cast("long").alias("engine_temp_anomalies"),
        F.coalesce("oil_pressure_anomalies", F.lit(0)).cast("long").alias("oil_pressure_anomalies"),
        F.coalesce("tire_pressure_anomalies", F.lit(0)).cast("long").alias("tire_pressure_anomalies"),
        F.coalesce("speed_anomalies", F.lit(0)).cast("long").alias("speed_anomalies"),
        "avg_health_score",
        maintenance_risk(rules).alias("maintenance_risk_score"),
    )


# Reference SQL (DuckDB) of the daily KPIs over CTEs named clean_gps and clean_telemetry.
DAILY_KPIS_SQL = """
SELECT coalesce(g.report_date, t.report_date) AS report_date, coalesce(g.vehicle_id, t.vehicle_id) AS vehicle_id,
  coalesce(g.total_distance_km, 0.0) AS total_distance_km,
  coalesce(t.odo_max - t.odo_min, 0.0) AS daily_mileage_km, g.avg_speed_kmh, g.max_speed_kmh,
  coalesce(g.total_distance_km, 0.0) / 10.0 AS estimated_fuel_consumed_l,
  100.0 * t.idle_rows / t.tel_rows AS idle_time_pct,
  t.avg_engine_temp_c, t.max_engine_temp_c, t.std_engine_temp_c, t.avg_oil_pressure_psi, t.min_oil_pressure_psi,
  t.avg_tire_pressure_psi, t.avg_tire_pressure_variance, t.avg_battery_voltage_v, t.min_battery_voltage_v,
  coalesce(t.engine_temp_anomalies, 0) AS engine_temp_anomalies,
  coalesce(t.oil_pressure_anomalies, 0) AS oil_pressure_anomalies,
  coalesce(t.tire_pressure_anomalies, 0) AS tire_pressure_anomalies,
  coalesce(g.speed_anomalies, 0) AS speed_anomalies, t.avg_health_score,
  (CASE WHEN t.max_engine_temp_c > 110 THEN 30 ELSE 0 END + CASE WHEN t.min_oil_pressure_psi < 30 THEN 30 ELSE 0 END
   + CASE WHEN t.avg_tire_pressure_variance > 5 THEN 20 ELSE 0 END
   + CASE WHEN t.min_battery_voltage_v < 12 THEN 20 ELSE 0 END) / 100.0 AS maintenance_risk_score
FROM (
  SELECT event_date AS report_date, vehicle_id, sum(distance_from_prev_km) AS total_distance_km,
    avg(speed_kmh) AS avg_speed_kmh, max(speed_kmh) AS max_speed_kmh, count_if(speed_anomaly_flag) AS speed_anomalies
  FROM clean_gps GROUP BY ALL) g
FULL OUTER JOIN (
  SELECT event_date AS report_date, vehicle_id, avg(engine_temp_c) AS avg_engine_temp_c,
    max(engine_temp_c) AS max_engine_temp_c, stddev_samp(engine_temp_c) AS std_engine_temp_c,
    avg(oil_pressure_psi) AS avg_oil_pressure_psi, min(oil_pressure_psi) AS min_oil_pressure_psi,
    avg(avg_tire_pressure_psi) AS avg_tire_pressure_psi, avg(tire_pressure_variance) AS avg_tire_pressure_variance,
    avg(battery_voltage_v) AS avg_battery_voltage_v, min(battery_voltage_v) AS min_battery_voltage_v,
    min(odometer_km) AS odo_min, max(odometer_km) AS odo_max, count_if(is_idling) AS idle_rows, count(*) AS tel_rows,
    count_if(engine_temp_anomaly) AS engine_temp_anomalies, count_if(oil_pressure_anomaly) AS oil_pressure_anomalies,
    count_if(tire_pressure_anomaly) AS tire_pressure_anomalies, avg(overall_health_score) AS avg_health_score
  FROM clean_telemetry GROUP BY ALL) t
ON g.report_date = t.report_date AND g.vehicle_id = t.vehicle_id
"""
