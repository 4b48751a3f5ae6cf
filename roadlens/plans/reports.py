"""Fleet reports over the gold tables: sorts, top-k lists, trends and saved views.

``health`` is the vehicle health snapshot, ``kpis`` the daily KPI table and
``features`` the prediction feature table. "Last 30 days" always means
report_date in as_of - 30 .. as_of with an explicit ``as_of``. Every top-k has
a unique tie-breaker (vehicle_id or date) so results are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.config import Costs
from roadlens.functions.numeric import div, r


def status_order() -> F.Column:
    """CRITICAL first, then WARNING, then HEALTHY."""
    s = F.col("health_status")
    return F.when(s == "CRITICAL", 1).when(s == "WARNING", 2).when(s == "HEALTHY", 3).otherwise(4)


def share_pct(count_col: str = "n") -> F.Column:
    """100 x count / total over all grouped rows (a one-row window over group counts)."""
    return 100.0 * F.col(count_col) / F.sum(count_col).over(Window.partitionBy())


def sensor_anomalies(prefix: str = "") -> F.Column:
    return (F.col(f"{prefix}engine_temp_anomalies") + F.col(f"{prefix}oil_pressure_anomalies")
            + F.col(f"{prefix}tire_pressure_anomalies"))


def all_anomalies() -> F.Column:
    return sensor_anomalies() + F.col("speed_anomalies")


def last_days(kpis: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    return kpis.where(F.col("report_date").between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of)))


def latest_day(kpis: DataFrame) -> DataFrame:
    """Rows of the table's latest report_date (semi join to a one-row aggregate)."""
    latest = kpis.agg(F.max("report_date").alias("report_date"))
    return kpis.join(F.broadcast(latest), "report_date", "left_semi")


# -- health snapshot reports ------------------------------------------------

def health_overview(health: DataFrame) -> DataFrame:
    g = health.groupBy("health_status").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("overall_health_score").alias("h"),
        F.avg("days_until_maintenance").alias("dm"))
    return g.select(
        "health_status",
        F.col("n").cast("long").alias("vehicle_count"),
        r(share_pct("n"), 2).alias("percentage"),
        r("h", 3).alias("avg_health_score"),
        r("dm", 1).alias("avg_days_until_maintenance"),
    ).orderBy(status_order())


def maintenance_priority(health: DataFrame, days: int = 7, k: int = 20) -> DataFrame:
    due = health.where(F.col("days_until_maintenance") <= days)
    return due.orderBy("days_until_maintenance", "overall_health_score", "vehicle_id").limit(k).select(
        "vehicle_id", "health_status",
        r("overall_health_score", 3).alias("health_score"),
        "days_until_maintenance",
        r("engine_temp_c", 1).alias("current_engine_temp"),
        r("oil_pressure_psi", 1).alias("current_oil_pressure"),
        r("battery_voltage_v", 2).alias("current_battery_voltage"),
        r("odometer_km", 0).alias("odometer_km"),
        "engine_temp_anomaly", "oil_pressure_anomaly", "tire_pressure_anomaly",
        "engine_anomalies_7d", "oil_anomalies_7d",
    )


def due_for_maintenance(health: DataFrame, days: int = 7) -> DataFrame:
    return health.where(F.col("days_until_maintenance") <= days).orderBy(
        "days_until_maintenance", "vehicle_id").select(
        "vehicle_id", "health_status", "overall_health_score", "days_until_maintenance",
        "engine_temp_anomaly", "oil_pressure_anomaly", "tire_pressure_anomaly", "odometer_km")


# -- KPI reports ------------------------------------------------------------

def performance_trend(kpis: DataFrame, k: int = 30) -> DataFrame:
    g = kpis.groupBy("report_date").agg(
        F.countDistinct("vehicle_id").alias("active_vehicles"),
        F.sum("total_distance_km").alias("td"),
        F.avg("total_distance_km").alias("ad"),
        F.avg("avg_speed_kmh").alias("sp"),
        F.sum("estimated_fuel_consumed_l").alias("fu"),
        F.avg("idle_time_pct").alias("idle"),
        F.avg("avg_health_score").alias("hs"),
        F.avg("maintenance_risk_score").alias("rk"),
        F.sum(sensor_anomalies()).alias("an"))
    return g.orderBy(F.desc("report_date")).limit(k).select(
        "report_date", F.col("active_vehicles").cast("long"),
        r("td", 2).alias("total_distance_km"), r("ad", 2).alias("avg_distance_per_vehicle"),
        r("sp", 2).alias("fleet_avg_speed"), r("fu", 2).alias("total_fuel_consumed"),
        r("idle", 2).alias("avg_idle_time_pct"), r("hs", 3).alias("fleet_avg_health_score"),
        r("rk", 3).alias("fleet_avg_risk_score"), F.col("an").cast("long").alias("total_anomalies"))


def _efficiency(kpis: DataFrame, as_of: dt.date) -> DataFrame:
    g = last_days(kpis, as_of).groupBy("vehicle_id").agg(
        F.sum("total_distance_km").alias("total_distance"),
        F.sum("estimated_fuel_consumed_l").alias("total_fuel"),
        F.avg("avg_health_score").alias("hs"),
        F.sum(sensor_anomalies()).alias("an"))
    g = g.where((F.col("total_distance") > 0) & (F.col("total_fuel") > 0))
    return g.withColumn("_eff", r(div("total_distance", "total_fuel"), 2))


def most_efficient(kpis: DataFrame, as_of: dt.date, k: int = 10) -> DataFrame:
    g = _efficiency(kpis, as_of)
    return g.orderBy(F.desc("_eff"), "vehicle_id").limit(k).select(
        "vehicle_id", "total_distance", "total_fuel", F.col("_eff").alias("fuel_efficiency_km_per_l"),
        r("hs", 3).alias("avg_health_score"), F.col("an").cast("long").alias("total_anomalies"),
        F.lit("Top Performer").alias("category"))


def least_efficient(kpis: DataFrame, as_of: dt.date, k: int = 10) -> DataFrame:
    g = _efficiency(kpis, as_of)
    return g.orderBy(F.asc("_eff"), "vehicle_id").limit(k).select(
        "vehicle_id", "total_distance", "total_fuel", F.col("_eff").alias("fuel_efficiency_km_per_l"),
        r("hs", 3).alias("avg_health_score"), F.col("an").cast("long").alias("total_anomalies"),
        F.lit("Needs Attention").alias("category"))


def anomaly_leaders(kpis: DataFrame, as_of: dt.date, k: int = 20) -> DataFrame:
    g = last_days(kpis, as_of).groupBy("vehicle_id").agg(
        F.sum("engine_temp_anomalies").alias("total_engine_anomalies"),
        F.sum("oil_pressure_anomalies").alias("total_oil_anomalies"),
        F.sum("tire_pressure_anomalies").alias("total_tire_anomalies"),
        F.sum("speed_anomalies").alias("total_speed_anomalies"),
        F.avg("avg_health_score").alias("hs"),
        F.avg("maintenance_risk_score").alias("rk"))
    g = g.withColumn("total_anomalies", F.col("total_engine_anomalies") + F.col("total_oil_anomalies")
                     + F.col("total_tire_anomalies") + F.col("total_speed_anomalies"))
    return g.where(F.col("total_anomalies") > 0).orderBy(F.desc("total_anomalies"), "vehicle_id").limit(k).select(
        "vehicle_id",
        *[F.col(c).cast("long").alias(c) for c in ("total_engine_anomalies", "total_oil_anomalies",
                                                   "total_tire_anomalies", "total_speed_anomalies",
                                                   "total_anomalies")],
        r("hs", 3).alias("avg_health_score"), r("rk", 3).alias("avg_risk_score"))


def anomaly_trend(kpis: DataFrame, k: int = 30) -> DataFrame:
    g = kpis.groupBy("report_date").agg(
        F.sum("engine_temp_anomalies").alias("engine_temp_anomalies"),
        F.sum("oil_pressure_anomalies").alias("oil_pressure_anomalies"),
        F.sum("tire_pressure_anomalies").alias("tire_pressure_anomalies"),
        F.sum("speed_anomalies").alias("speed_anomalies"))
    g = g.withColumn("total_anomalies", all_anomalies())
    return g.orderBy(F.desc("report_date")).limit(k).select(
        "report_date", *[F.col(c).cast("long").alias(c) for c in (
            "engine_temp_anomalies", "oil_pressure_anomalies", "tire_pressure_anomalies",
            "speed_anomalies", "total_anomalies")])


def maintenance_cost_estimate(kpis: DataFrame, as_of: dt.date, k: int = 20,
                              costs: Costs = Costs()) -> DataFrame:
    g = last_days(kpis, as_of).groupBy("vehicle_id").agg(
        F.avg("maintenance_risk_score").alias("rk"), F.avg("avg_health_score").alias("hs"),
        F.sum("total_distance_km").alias("total_distance_km"))
    g = g.withColumn("_cost", r(F.col("total_distance_km") * F.col("rk") * costs.risk_cost_per_km_usd, 2))
    return g.orderBy(F.desc("_cost"), "vehicle_id").limit(k).select(
        "vehicle_id", r("rk", 3).alias("avg_risk_score"), r("hs", 3).alias("avg_health_score"),
        "total_distance_km", F.col("_cost").alias("estimated_maintenance_cost_usd"))


def operational_summary(kpis: DataFrame) -> DataFrame:
    day = latest_day(kpis)
    g = day.agg(
        F.countDistinct("vehicle_id").alias("total_vehicles"),
        F.sum("total_distance_km").alias("td"), F.avg("total_distance_km").alias("ad"),
        F.sum("estimated_fuel_consumed_l").alias("fu"),
        F.avg("idle_time_pct").alias("idle"), F.avg("avg_speed_kmh").alias("sp"),
        F.avg("avg_health_score").alias("hs"), F.sum(all_anomalies()).alias("an"))
    return g.select(
        F.col("total_vehicles").cast("long"), r("td", 2).alias("total_distance_km"),
        r("ad", 2).alias("avg_distance_per_vehicle"), r("fu", 2).alias("total_fuel_consumed_l"),
        r(F.when(F.col("fu") != 0, F.col("td") / F.col("fu")), 2).alias("fleet_fuel_efficiency"),
        r("idle", 2).alias("avg_idle_time_pct"), r("sp", 2).alias("avg_speed_kmh"),
        r("hs", 3).alias("fleet_health_score"), F.col("an").cast("long").alias("total_anomalies"))


def executive_summary(kpis: DataFrame) -> DataFrame:
    day = latest_day(kpis)
    g = day.agg(
        F.countDistinct("vehicle_id").alias("total_vehicles"),
        F.sum("total_distance_km").alias("td"), F.avg("avg_health_score").alias("hs"),
        F.count_if(F.col("maintenance_risk_score") > 0.5).alias("hr"),
        F.sum("estimated_fuel_consumed_l").alias("fu"), F.sum(all_anomalies()).alias("an"))
    return g.select(
        F.lit("Fleet Overview").alias("metric_category"), F.col("total_vehicles").cast("long"),
        r("td", 0).alias("total_distance_km"), r("hs", 3).alias("fleet_health_score"),
        F.col("hr").cast("long").alias("high_risk_vehicles"), r("fu", 0).alias("total_fuel_consumed_l"),
        F.col("an").cast("long").alias("total_anomalies"))


def top_risk(kpis: DataFrame, date: dt.date, k: int = 10) -> DataFrame:
    """The k vehicles with the highest maintenance risk on one report date."""
    return kpis.where(F.col("report_date") == F.lit(date)).orderBy(
        F.desc("maintenance_risk_score"), "vehicle_id").limit(k).select(
        "vehicle_id", "maintenance_risk_score", "avg_health_score", "total_distance_km",
        "engine_temp_anomalies", "oil_pressure_anomalies", "tire_pressure_anomalies")


def sensor_anomaly_leaders(tel: DataFrame, k: int = 10) -> DataFrame:
    g = tel.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.coalesce(F.col("engine_temp_anomaly"), F.lit(False))).alias("engine_anomalies"),
        F.count_if(F.coalesce(F.col("oil_pressure_anomaly"), F.lit(False))).alias("oil_anomalies"),
        F.count_if(F.coalesce(F.col("tire_pressure_anomaly"), F.lit(False))).alias("tire_anomalies"),
        F.avg("overall_health_score").alias("avg_health_score"))
    g = g.withColumn("total_anomalies", F.col("engine_anomalies") + F.col("oil_anomalies") + F.col("tire_anomalies"))
    return g.where(F.col("total_anomalies") > 0).orderBy(F.desc("total_anomalies"), "vehicle_id").limit(k).select(
        "vehicle_id", *[F.col(c).cast("long").alias(c) for c in (
            "readings", "engine_anomalies", "oil_anomalies", "tire_anomalies", "total_anomalies")],
        "avg_health_score")


# -- feature-table reports --------------------------------------------------

def flagged_vehicles(features: DataFrame) -> DataFrame:
    return features.where(F.col("will_require_maintenance_7d")).orderBy(
        F.desc("failure_risk_score"), "vehicle_id").select(
        "vehicle_id", r("failure_risk_score", 3).alias("failure_risk_score"),
        r("anomaly_score", 3).alias("anomaly_score"), "will_require_maintenance_7d",
        "days_since_last_maintenance", r("km_since_last_maintenance", 0).alias("km_since_last_maintenance"),
        r("avg_engine_temp_7d", 1).alias("avg_engine_temp_7d"),
        r("max_engine_temp_7d", 1).alias("max_engine_temp_7d"),
        r("min_oil_pressure_7d", 1).alias("min_oil_pressure_7d"),
        r("total_mileage_km", 0).alias("total_mileage_km"))


def label_summary(features: DataFrame) -> DataFrame:
    g = features.groupBy(F.col("will_require_maintenance_7d").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"), F.avg("failure_risk_score").alias("rk"),
        F.avg("anomaly_score").alias("an"))
    return g.select("predicted", F.col("count").cast("long"), r("rk", 3).alias("avg_risk_score"),
                    r("an", 3).alias("avg_anomaly_score"))


def savings_estimate(features: DataFrame, costs: Costs = Costs()) -> DataFrame:
    g = features.agg(F.count(F.lit(1)).alias("t"),
                     F.count_if(F.col("will_require_maintenance_7d")).alias("n"),
                     F.count_if(~F.col("will_require_maintenance_7d")).alias("nn"))
    n = F.col("n")
    saving = n * int(costs.reactive_usd - costs.preventive_usd)
    return g.select(
        F.col("t").cast("long").alias("total_vehicles"), n.cast("long").alias("predicted_maintenance"),
        F.col("nn").cast("long").alias("no_maintenance_needed"),
        (n * int(costs.reactive_usd)).cast("long").alias("cost_if_reactive_usd"),
        (n * int(costs.preventive_usd)).cast("long").alias("cost_with_predictive_usd"),
        saving.cast("long").alias("monthly_savings_usd"),
        (saving * 12).cast("long").alias("annual_savings_usd"),
        F.when(n > 0, 100.0 * (costs.reactive_usd - costs.preventive_usd) / costs.reactive_usd)
        .cast("double").alias("savings_percentage"))


def create_views(spark: SparkSession, health_table: str, kpi_table: str, schema: str = "gold") -> list[str]:
    """Create or replace the three dashboard views over the stored gold tables.

    The views are SQL over the table names, so they read the tables at query
    time and follow later rebuilds.
    """
    views = {
        "fleet_health_overview": f"""
            SELECT health_status, CAST(count(*) AS BIGINT) AS vehicle_count,
                   CAST(round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS DOUBLE) AS percentage,
                   CAST(round(avg(overall_health_score), 3) AS DOUBLE) AS avg_health_score
            FROM {health_table} GROUP BY health_status""",
        "maintenance_priority_list": f"""
            SELECT vehicle_id, health_status, overall_health_score, days_until_maintenance,
                   engine_temp_c, oil_pressure_psi, battery_voltage_v, last_reading_timestamp
            FROM {health_table} WHERE days_until_maintenance <= 14
            ORDER BY days_until_maintenance, vehicle_id""",
        "daily_fleet_performance": f"""
            SELECT report_date, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS active_vehicles,
                   sum(total_distance_km) AS total_distance_km, avg(avg_speed_kmh) AS avg_speed_kmh,
                   sum(estimated_fuel_consumed_l) AS total_fuel_l, avg(avg_health_score) AS avg_health_score
            FROM {kpi_table} GROUP BY report_date""",
    }
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {schema}")
    names = []
    for name, body in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {body}")
        names.append(f"{schema}.{name}")
    return names


DRILLDOWN = {"all_regions": "depot_region", "all_models": "vehicle_model", "all_dates": "report_date"}


def kpi_drilldown(kpis: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Fleet figures for every combination of depot region, vehicle model and date, with all subtotals.

    A dimension that is summed up is NULL and flagged in its ``all_`` column, which tells it from a group of
    vehicles whose value is unknown. All levels come from one pass over the KPIs.
    """
    known = vehicles.select("vehicle_id", "depot_region", "vehicle_model")
    anomalies = sum((F.coalesce(f"{kind}_anomalies", F.lit(0)) for kind in ("engine_temp", "oil_pressure", "tire_pressure", "speed")), F.lit(0))
    levels = kpis.join(known, "vehicle_id", "left").cube(*DRILLDOWN.values())
    return levels.agg(
        *((F.grouping(c) == 1).alias(flag) for flag, c in DRILLDOWN.items()),
        F.countDistinct("vehicle_id").alias("vehicles"), F.count("*").alias("vehicle_days"),
        F.sum("total_distance_km").alias("total_distance_km"), F.sum("estimated_fuel_consumed_l").alias("fuel_consumed_l"),
        F.sum(anomalies).alias("anomalies"), F.avg("avg_health_score").alias("avg_health_score"),
        F.avg("maintenance_risk_score").alias("avg_risk_score"),
    ).select(*DRILLDOWN, *DRILLDOWN.values(), "vehicles", "vehicle_days", "total_distance_km", "fuel_consumed_l", "anomalies",
             "avg_health_score", "avg_risk_score")


# Reference SQL (DuckDB) of reports over CTEs named kpis (daily KPIs) and clean_telemetry.
TOP_RISK_SQL = """
SELECT vehicle_id, maintenance_risk_score, avg_health_score, total_distance_km, engine_temp_anomalies,
  oil_pressure_anomalies, tire_pressure_anomalies
FROM kpis WHERE report_date = DATE '2024-01-07'
ORDER BY maintenance_risk_score DESC, vehicle_id LIMIT 10
"""

ANOMALY_TREND_SQL = """
SELECT report_date, sum(engine_temp_anomalies) AS engine_temp_anomalies,
  sum(oil_pressure_anomalies) AS oil_pressure_anomalies, sum(tire_pressure_anomalies) AS tire_pressure_anomalies,
  sum(speed_anomalies) AS speed_anomalies,
  sum(engine_temp_anomalies + oil_pressure_anomalies + tire_pressure_anomalies + speed_anomalies) AS total_anomalies
FROM kpis GROUP BY report_date ORDER BY report_date DESC LIMIT 30
"""

SENSOR_ANOMALY_LEADERS_SQL = """
SELECT vehicle_id, count(*) AS readings, count_if(engine_temp_anomaly) AS engine_anomalies,
  count_if(oil_pressure_anomaly) AS oil_anomalies, count_if(tire_pressure_anomaly) AS tire_anomalies,
  count_if(engine_temp_anomaly) + count_if(oil_pressure_anomaly) + count_if(tire_pressure_anomaly) AS total_anomalies,
  avg(overall_health_score) AS avg_health_score
FROM clean_telemetry GROUP BY vehicle_id HAVING total_anomalies > 0
ORDER BY total_anomalies DESC, vehicle_id LIMIT 10
"""

# Reports over a CTE named health (the health snapshot).
HEALTH_OVERVIEW_SQL = """
SELECT health_status, count(*) AS vehicle_count, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percentage,
  round(avg(overall_health_score), 3) AS avg_health_score,
  round(avg(days_until_maintenance), 1) AS avg_days_until_maintenance
FROM health GROUP BY health_status
ORDER BY CASE health_status WHEN 'CRITICAL' THEN 1 WHEN 'WARNING' THEN 2 WHEN 'HEALTHY' THEN 3 ELSE 4 END
"""

DUE_FOR_MAINTENANCE_SQL = """
SELECT vehicle_id, health_status, overall_health_score, days_until_maintenance, engine_temp_anomaly,
  oil_pressure_anomaly, tire_pressure_anomaly, odometer_km
FROM health WHERE days_until_maintenance <= 7 ORDER BY days_until_maintenance, vehicle_id
"""

PERFORMANCE_TREND_SQL = """
SELECT report_date, count(DISTINCT vehicle_id) AS active_vehicles, round(sum(total_distance_km), 2) AS total_distance_km,
  round(avg(total_distance_km), 2) AS avg_distance_per_vehicle, round(avg(avg_speed_kmh), 2) AS fleet_avg_speed,
  round(sum(estimated_fuel_consumed_l), 2) AS total_fuel_consumed, round(avg(idle_time_pct), 2) AS avg_idle_time_pct,
  round(avg(avg_health_score), 3) AS fleet_avg_health_score, round(avg(maintenance_risk_score), 3) AS fleet_avg_risk_score,
  sum(engine_temp_anomalies + oil_pressure_anomalies + tire_pressure_anomalies) AS total_anomalies
FROM kpis GROUP BY report_date ORDER BY report_date DESC LIMIT 30
"""

ANOMALY_LEADERS_SQL = """
SELECT vehicle_id, sum(engine_temp_anomalies) AS total_engine_anomalies, sum(oil_pressure_anomalies) AS total_oil_anomalies,
  sum(tire_pressure_anomalies) AS total_tire_anomalies, sum(speed_anomalies) AS total_speed_anomalies,
  sum(engine_temp_anomalies + oil_pressure_anomalies + tire_pressure_anomalies + speed_anomalies) AS total_anomalies,
  round(avg(avg_health_score), 3) AS avg_health_score, round(avg(maintenance_risk_score), 3) AS avg_risk_score
FROM kpis WHERE report_date BETWEEN DATE '2023-12-31' AND DATE '2024-01-30'
GROUP BY vehicle_id HAVING total_anomalies > 0 ORDER BY total_anomalies DESC, vehicle_id LIMIT 20
"""

MOST_EFFICIENT_SQL = """
SELECT vehicle_id, sum(total_distance_km) AS total_distance, sum(estimated_fuel_consumed_l) AS total_fuel,
  round(sum(total_distance_km) / sum(estimated_fuel_consumed_l), 2) AS fuel_efficiency_km_per_l,
  round(avg(avg_health_score), 3) AS avg_health_score,
  sum(engine_temp_anomalies + oil_pressure_anomalies + tire_pressure_anomalies) AS total_anomalies,
  'Top Performer' AS category
FROM kpis WHERE report_date BETWEEN DATE '2023-12-31' AND DATE '2024-01-30'
GROUP BY vehicle_id HAVING total_distance > 0 AND total_fuel > 0
ORDER BY fuel_efficiency_km_per_l DESC, vehicle_id LIMIT 10
"""

MAINTENANCE_COST_ESTIMATE_SQL = """
SELECT vehicle_id, round(avg(maintenance_risk_score), 3) AS avg_risk_score, round(avg(avg_health_score), 3) AS avg_health_score,
  sum(total_distance_km) AS total_distance_km,
  round(sum(total_distance_km) * avg(maintenance_risk_score) * 0.10, 2) AS estimated_maintenance_cost_usd
FROM kpis WHERE report_date BETWEEN DATE '2023-12-31' AND DATE '2024-01-30'
GROUP BY vehicle_id ORDER BY estimated_maintenance_cost_usd DESC, vehicle_id LIMIT 20
"""

EXECUTIVE_SUMMARY_SQL = """
SELECT 'Fleet Overview' AS metric_category, count(DISTINCT vehicle_id) AS total_vehicles,
  round(sum(total_distance_km), 0) AS total_distance_km, round(avg(avg_health_score), 3) AS fleet_health_score,
  count_if(maintenance_risk_score > 0.5) AS high_risk_vehicles, round(sum(estimated_fuel_consumed_l), 0) AS total_fuel_consumed_l,
  sum(engine_temp_anomalies + oil_pressure_anomalies + tire_pressure_anomalies + speed_anomalies) AS total_anomalies
FROM kpis WHERE report_date = (SELECT max(report_date) FROM kpis)
"""

DAILY_FLEET_PERFORMANCE_SQL = """
SELECT report_date, count(DISTINCT vehicle_id) AS active_vehicles, sum(total_distance_km) AS total_distance_km,
  avg(avg_speed_kmh) AS avg_speed_kmh, sum(estimated_fuel_consumed_l) AS total_fuel_l, avg(avg_health_score) AS avg_health_score
FROM kpis GROUP BY report_date
"""

MAINTENANCE_PRIORITY_LIST_SQL = """
SELECT vehicle_id, health_status, overall_health_score, days_until_maintenance, engine_temp_c, oil_pressure_psi,
  battery_voltage_v, last_reading_timestamp
FROM health WHERE days_until_maintenance <= 14 ORDER BY days_until_maintenance, vehicle_id
"""

LEAST_EFFICIENT_SQL = """
SELECT vehicle_id, sum(total_distance_km) AS total_distance, sum(estimated_fuel_consumed_l) AS total_fuel,
  round(sum(total_distance_km) / sum(estimated_fuel_consumed_l), 2) AS fuel_efficiency_km_per_l,
  round(avg(avg_health_score), 3) AS avg_health_score,
  sum(engine_temp_anomalies + oil_pressure_anomalies + tire_pressure_anomalies) AS total_anomalies,
  'Needs Attention' AS category
FROM kpis WHERE report_date BETWEEN DATE '2023-12-31' AND DATE '2024-01-30'
GROUP BY vehicle_id HAVING total_distance > 0 AND total_fuel > 0
ORDER BY fuel_efficiency_km_per_l ASC, vehicle_id LIMIT 10
"""

OPERATIONAL_SUMMARY_SQL = """
SELECT count(DISTINCT vehicle_id) AS total_vehicles, round(sum(total_distance_km), 2) AS total_distance_km,
  round(avg(total_distance_km), 2) AS avg_distance_per_vehicle, round(sum(estimated_fuel_consumed_l), 2) AS total_fuel_consumed_l,
  round(sum(total_distance_km) / nullif(sum(estimated_fuel_consumed_l), 0), 2) AS fleet_fuel_efficiency,
  round(avg(idle_time_pct), 2) AS avg_idle_time_pct, round(avg(avg_speed_kmh), 2) AS avg_speed_kmh,
  round(avg(avg_health_score), 3) AS fleet_health_score,
  sum(engine_temp_anomalies + oil_pressure_anomalies + tire_pressure_anomalies + speed_anomalies) AS total_anomalies
FROM kpis WHERE report_date = (SELECT max(report_date) FROM kpis)
"""
