"""Decision support over the dashboard snapshot (one row per vehicle).

These rules use their own scales (risk = 1 - current health, four tiers,
a what-if risk formula) and are kept separate from the health-summary
statuses and the feature-table risk ladders. Everything is computed for the
whole snapshot table, not one vehicle at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.numeric import r


def risk_columns(snap: DataFrame) -> DataFrame:
    """Adds ``_risk`` = 1 - current_health, ``_tier`` and ``_flagged`` (risk > 0.5)."""
    h = F.col("current_health")
    tier = F.when(h < 0.15, "Critical").when(h < 0.35, "High").when(h < 0.60, "Medium").when(h.isNotNull(), "Low")
    risk = F.lit(1.0) - h
    return snap.withColumns({"_risk": risk, "_tier": tier,
                             "_flagged": F.coalesce(risk > 0.5, F.lit(False))})


def risk_tiers(snap: DataFrame) -> DataFrame:
    d = risk_columns(snap)
    return d.select("vehicle_id", "current_health", F.col("_risk").alias("failure_risk_score"),
                    F.col("_tier").alias("risk_tier"),
                    F.col("_flagged").cast("int").alias("will_require_maintenance"))


def _share(df: DataFrame, group: str) -> DataFrame:
    g = df.groupBy(group).agg(F.count(F.lit(1)).alias("vehicles"))
    return g.select(group, F.col("vehicles").cast("long"),
                    (100.0 * F.col("vehicles") / F.sum("vehicles").over(Window.partitionBy())).alias("percentage"))


def health_bands(snap: DataFrame) -> DataFrame:
    h = F.col("initial_health")
    band = (F.when(h < 0.15, "Critical").when(h < 0.35, "Poor").when(h < 0.60, "Warning")
            .when(h <= 0.85, "Good").otherwise("Excellent"))
    return _share(snap.withColumn("band", band), "band")


def headline_kpis(snap: DataFrame) -> DataFrame:
    d = risk_columns(snap)
    return d.agg(
        F.count(F.lit(1)).cast("long").alias("total_vehicles"),
        F.count_if("_flagged").cast("long").alias("flagged_vehicles"),
        F.avg(F.when(F.col("_flagged"), F.col("estimated_maintenance_cost"))).alias("avg_flagged_cost"),
    ).select("total_vehicles", "flagged_vehicles",
             F.try_divide(100.0 * F.col("flagged_vehicles"), F.col("total_vehicles")).alias("flagged_pct"),
             "avg_flagged_cost")


def tier_distribution(snap: DataFrame) -> DataFrame:
    d = risk_columns(snap).where(F.col("_tier").isNotNull()).withColumn("risk_tier", F.col("_tier"))
    return _share(d, "risk_tier")


def risk_histogram(snap: DataFrame, bins: int = 30) -> DataFrame:
    """Vehicles per equal-width risk bin on 0..1; every bin present; risk 1 in the last."""
    d = risk_columns(snap).where(F.col("_risk").isNotNull())
    b = F.least(F.floor(F.col("_risk") * bins), F.lit(bins - 1)).cast("int")
    counts = d.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = snap.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    # The bin table has ``bins`` rows, a size fixed by the caller.
    j = all_bins.join(F.broadcast(counts), "bin", "left")
    return j.select("bin", (F.col("bin") / float(bins)).alias("bin_start"),
                    ((F.col("bin") + 1) / float(bins)).alias("bin_end"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("vehicles"))


def risk_map_points(snap: DataFrame) -> DataFrame:
    d = risk_columns(snap).where(F.col("_risk").isNotNull())
    return d.select("vehicle_id", "latitude", "longitude", F.col("_tier").alias("risk_tier"),
                    (F.col("_risk") * 20).alias("weight"))


def high_risk_alerts(snap: DataFrame, tiers=("Critical", "High"), k: int = 10) -> DataFrame:
    d = risk_columns(snap).where(F.col("_tier").isin(*tiers))
    return d.orderBy(F.desc("_risk"), "vehicle_id").limit(k).select(
        "vehicle_id", F.col("_tier").alias("risk_tier"), F.col("_risk").alias("failure_risk_score"),
        "engine_temp_c", "oil_pressure_psi", "battery_voltage", "days_since_maintenance")


def maintenance_backlog(snap: DataFrame) -> DataFrame:
    d = risk_columns(snap).where(F.col("_flagged"))
    return d.agg(
        F.count(F.lit(1)).cast("long").alias("flagged_vehicles"),
        F.coalesce(F.sum("estimated_maintenance_cost"), F.lit(0)).cast("long").alias("total_cost"),
        F.count_if(F.col("_tier") == "Critical").cast("long").alias("critical_vehicles"),
        F.avg("days_since_maintenance").alias("avg_days_since_maintenance"))


def priority_days() -> F.Column:
    risk = F.col("_risk")
    return F.when(risk > 0.9, 1).when(risk > 0.7, 3).otherwise(7).cast("int")


def maintenance_schedule(snap: DataFrame, k: int = 20) -> DataFrame:
    d = risk_columns(snap).where(F.col("_flagged"))
    return d.orderBy(F.desc("_risk"), "vehicle_id").limit(k).select(
        "vehicle_id", r("_risk", 3).alias("failure_risk_score"), priority_days().alias("priority_days"),
        F.col("_tier").alias("risk_tier"), "estimated_maintenance_cost")


def cost_impact(snap: DataFrame, emergency_factor: int = 3) -> DataFrame:
    d = risk_columns(snap).where(F.col("_flagged"))
    p = d.agg(F.coalesce(F.sum("estimated_maintenance_cost"), F.lit(0)).cast("long").alias("p"))
    return p.select(F.expr(
        f"stack(3, 'Preventive', p, 'Emergency', p * {emergency_factor}, 'Savings', p * {emergency_factor - 1}) "
        "AS (item, amount)")).select("item", F.col("amount").cast("long"))


def priority_distribution(snap: DataFrame) -> DataFrame:
    d = risk_columns(snap).where(F.col("_flagged")).withColumn("priority_days", priority_days())
    d = d.withColumn("priority", F.when(F.col("priority_days") == 1, "Immediate")
                     .when(F.col("priority_days") == 3, "Urgent").otherwise("Scheduled"))
    return d.groupBy("priority", "priority_days").agg(F.count(F.lit(1)).cast("long").alias("vehicles"))


def vehicle_detail(snap: DataFrame, ids) -> DataFrame:
    d = risk_columns(snap).where(F.col("vehicle_id").isin(*list(ids)))
    return d.select("vehicle_id", "vehicle_age_years", "total_mileage_km", "engine_temp_c",
                    "oil_pressure_psi", "battery_voltage", "days_since_maintenance",
                    F.col("_risk").alias("failure_risk_score"), F.col("_tier").alias("risk_tier"),
                    F.col("_flagged").cast("int").alias("will_require_maintenance"),
                    F.when(F.col("_flagged"), F.col("estimated_maintenance_cost")).otherwise(0)
                    .cast("int").alias("displayed_cost"))


def sensor_status(snap: DataFrame) -> DataFrame:
    e, o, b = F.col("engine_temp_c"), F.col("oil_pressure_psi"), F.col("battery_voltage")
    return snap.select(
        "vehicle_id",
        F.when(e > 100, "High").when(e > 90, "Warm").when(e.isNotNull(), "Normal").alias("engine_status"),
        F.when(o < 25, "Low").when(o > 30, "Normal").when(o.isNotNull(), "Monitor").alias("oil_status"),
        F.when(b < 12, "Low").when(b > 12.4, "Good").when(b.isNotNull(), "Fair").alias("battery_status"))


def _action_rows(d: DataFrame, rules: list[tuple[F.Column, str]], fallback: str | None) -> DataFrame:
    """One row per applying rule, numbered in rule order; optional fallback row."""
    acts = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(text)) for cond, text in rules]),
                    lambda x: x.isNotNull())
    if fallback is not None:
        acts = F.when(F.size(acts) > 0, acts).otherwise(F.array(F.lit(fallback)))
    return d.select("vehicle_id", F.posexplode(acts).alias("pos", "action")).select(
        "vehicle_id", (F.col("pos") + 1).cast("int").alias("seq"), "action")


def recommend_actions(snap: DataFrame) -> DataFrame:
    d = risk_columns(snap).where(F.col("_flagged"))
    rules = [(F.col("engine_temp_c") > 100, "Check engine cooling system"),
             (F.col("oil_pressure_psi") < 25, "Inspect oil pump and oil level"),
             (F.col("battery_voltage") < 12, "Test battery and charging system"),
             (F.col("days_since_maintenance") > 60, "Perform routine maintenance check")]
    return _action_rows(d, rules, "Perform general inspection")


def scenarios(snap: DataFrame) -> DataFrame:
    """What-if scenario parameters taken from snapshot rows."""
    return snap.select("vehicle_id",
                       F.col("vehicle_age_years").cast("double").alias("age"),
                       F.col("total_mileage_km").cast("double").alias("km"),
                       F.col("engine_temp_c").alias("engine"), F.col("oil_pressure_psi").alias("oil"),
                       F.col("battery_voltage").alias("battery"),
                       F.col("days_since_maintenance").cast("double").alias("days"))


def what_if_risk() -> F.Column:
    """Rule-based risk in 0..1 from six scenario parameters; NULL if any is NULL."""
    age, km, eng, oil, bat, days = (F.col(c) for c in ("age", "km", "engine", "oil", "battery", "days"))
    total = (0.15 * age / 15 + 0.15 * km / 500000
             + F.when(eng > 100, 0.25).when(eng > 90, 0.15).otherwise(0.0)
             + F.when(oil < 25, 0.20).when(oil < 30, 0.10).otherwise(0.0)
             + F.when(bat < 12, 0.15).when(bat < 12.4, 0.08).otherwise(0.0)
             + 0.20 * days / 180)
    present = age.isNotNull() & km.isNotNull() & eng.isNotNull() & oil.isNotNull() & bat.isNotNull() & days.isNotNull()
    return F.when(present, F.least(F.lit(1.0), total))


def what_if_assessment(snap: DataFrame) -> DataFrame:
    d = scenarios(snap).withColumn("risk_score", what_if_risk())
    risk = F.col("risk_score")
    flagged = risk > 0.5
    x = F.when(flagged, risk).otherwise(1 - risk)
    return d.select(
        "vehicle_id", "risk_score",
        F.when(risk > 0.8, "Critical").when(risk > 0.6, "High").when(risk > 0.4, "Medium")
        .when(risk.isNotNull(), "Low").alias("risk_level"),
        F.when(risk > 0.8, 1).when(risk > 0.6, 3).when(risk > 0.4, 7).cast("int").alias("service_within_days"),
        flagged.alias("flagged"),
        F.when(flagged, F.floor(500 * (1 + 2 * risk))).cast("long").alias("estimated_cost"),
        # least() skips NULL, so a NULL risk must be guarded explicitly.
        F.when(risk.isNotNull(), F.least(100 * x + 10, F.lit(99.0))).alias("confidence_pct"))


def what_if_actions(snap: DataFrame) -> DataFrame:
    d = scenarios(snap).withColumn("risk_score", what_if_risk()).where(F.col("risk_score") > 0.5)
    rules = [(F.col("engine") > 100, "Check engine cooling system"),
             (F.col("oil") < 25, "Inspect oil pump and oil level"),
             (F.col("battery") < 12, "Test battery and charging system"),
             (F.col("days") > 90, "Perform overdue routine maintenance"),
             (F.col("age") > 8, "Comprehensive aging vehicle inspection")]
    return _action_rows(d, rules, None)


def parameter_status(snap: DataFrame) -> DataFrame:
    d = scenarios(snap)
    checks = [("age", F.col("age") <= 8, "High"), ("km", F.col("km") < 200000, "High"),
              ("engine", F.col("engine") <= 95, "High"), ("oil", F.col("oil") >= 30, "Low"),
              ("battery", F.col("battery") >= 12.4, "Low"), ("days", F.col("days") <= 60, "Overdue")]
    structs = [F.struct(F.lit(name).alias("parameter"), F.col(name).alias("value"),
                        F.when(F.col(name).isNull(), F.lit(None)).when(ok, "Normal").otherwise(bad).alias("status"))
               for name, ok, bad in checks]
    return d.select("vehicle_id", F.inline(F.array(*structs)))


# Reference SQL (DuckDB) over the landed ``fleet_snapshot``.
RISK_TIERS_SQL = """
SELECT vehicle_id, current_health, 1.0 - current_health AS failure_risk_score,
  CASE WHEN current_health < 0.15 THEN 'Critical' WHEN current_health < 0.35 THEN 'High'
       WHEN current_health < 0.60 THEN 'Medium' WHEN current_health IS NOT NULL THEN 'Low' END AS risk_tier,
  CASE WHEN 1.0 - current_health > 0.5 THEN 1 ELSE 0 END AS will_require_maintenance
FROM fleet_snapshot
"""

HEALTH_BANDS_SQL = """
SELECT band, count(*) AS vehicles, 100.0 * count(*) / sum(count(*)) OVER () AS percentage FROM (
  SELECT CASE WHEN initial_health < 0.15 THEN 'Critical' WHEN initial_health < 0.35 THEN 'Poor'
              WHEN initial_health < 0.60 THEN 'Warning' WHEN initial_health <= 0.85 THEN 'Good'
              ELSE 'Excellent' END AS band FROM fleet_snapshot) GROUP BY band
"""

HEADLINE_KPIS_SQL = """
SELECT count(*) AS total_vehicles, count_if(1.0 - current_health > 0.5) AS flagged_vehicles,
  100.0 * count_if(1.0 - current_health > 0.5) / count(*) AS flagged_pct,
  avg(CASE WHEN 1.0 - current_health > 0.5 THEN estimated_maintenance_cost END) AS avg_flagged_cost
FROM fleet_snapshot
"""

SENSOR_STATUS_SQL = """
SELECT vehicle_id,
  CASE WHEN engine_temp_c > 100 THEN 'High' WHEN engine_temp_c > 90 THEN 'Warm'
       WHEN engine_temp_c IS NOT NULL THEN 'Normal' END AS engine_status,
  CASE WHEN oil_pressure_psi < 25 THEN 'Low' WHEN oil_pressure_psi > 30 THEN 'Normal'
       WHEN oil_pressure_psi IS NOT NULL THEN 'Monitor' END AS oil_status,
  CASE WHEN battery_voltage < 12 THEN 'Low' WHEN battery_voltage > 12.4 THEN 'Good'
       WHEN battery_voltage IS NOT NULL THEN 'Fair' END AS battery_status
FROM fleet_snapshot
"""

MAINTENANCE_BACKLOG_SQL = """
SELECT count(*) AS flagged_vehicles, coalesce(sum(estimated_maintenance_cost), 0) AS total_cost,
  count_if(current_health < 0.15) AS critical_vehicles, avg(days_since_maintenance) AS avg_days_since_maintenance
FROM fleet_snapshot WHERE 1.0 - current_health > 0.5
"""

TIER_DISTRIBUTION_SQL = """
SELECT risk_tier, count(*) AS vehicles, 100.0 * count(*) / sum(count(*)) OVER () AS percentage FROM (
  SELECT CASE WHEN current_health < 0.15 THEN 'Critical' WHEN current_health < 0.35 THEN 'High'
              WHEN current_health < 0.60 THEN 'Medium' ELSE 'Low' END AS risk_tier
  FROM fleet_snapshot WHERE current_health IS NOT NULL) GROUP BY risk_tier
"""

WHAT_IF_ASSESSMENT_SQL = """
WITH s AS (
  SELECT vehicle_id, CASE WHEN vehicle_age_years IS NULL OR total_mileage_km IS NULL OR engine_temp_c IS NULL
      OR oil_pressure_psi IS NULL OR battery_voltage IS NULL OR days_since_maintenance IS NULL THEN NULL ELSE
    least(1.0, 0.15 * vehicle_age_years / 15 + 0.15 * total_mileage_km / 500000
      + CASE WHEN engine_temp_c > 100 THEN 0.25 WHEN engine_temp_c > 90 THEN 0.15 ELSE 0.0 END
      + CASE WHEN oil_pressure_psi < 25 THEN 0.20 WHEN oil_pressure_psi < 30 THEN 0.10 ELSE 0.0 END
      + CASE WHEN battery_voltage < 12 THEN 0.15 WHEN battery_voltage < 12.4 THEN 0.08 ELSE 0.0 END
      + 0.20 * days_since_maintenance / 180) END AS r
  FROM fleet_snapshot
)
SELECT vehicle_id, r AS risk_score,
  CASE WHEN r > 0.8 THEN 'Critical' WHEN r > 0.6 THEN 'High' WHEN r > 0.4 THEN 'Medium'
       WHEN r IS NOT NULL THEN 'Low' END AS risk_level,
  CASE WHEN r > 0.8 THEN 1 WHEN r > 0.6 THEN 3 WHEN r > 0.4 THEN 7 END AS service_within_days,
  r > 0.5 AS flagged, CASE WHEN r > 0.5 THEN CAST(floor(500 * (1 + 2 * r)) AS BIGINT) END AS estimated_cost,
  CASE WHEN r IS NOT NULL THEN least(100 * CASE WHEN r > 0.5 THEN r ELSE 1 - r END + 10, 99.0) END AS confidence_pct
FROM s
"""

HIGH_RISK_ALERTS_SQL = """
SELECT vehicle_id, CASE WHEN current_health < 0.15 THEN 'Critical' ELSE 'High' END AS risk_tier,
  1.0 - current_health AS failure_risk_score, engine_temp_c, oil_pressure_psi, battery_voltage, days_since_maintenance
FROM fleet_snapshot WHERE current_health < 0.35 ORDER BY failure_risk_score DESC, vehicle_id LIMIT 10
"""

COST_IMPACT_SQL = """
WITH p AS (SELECT coalesce(sum(estimated_maintenance_cost), 0) AS p FROM fleet_snapshot WHERE 1.0 - current_health > 0.5)
SELECT 'Preventive' AS item, p AS amount FROM p UNION ALL SELECT 'Emergency', 3 * p FROM p
UNION ALL SELECT 'Savings', 2 * p FROM p
"""

PARAMETER_STATUS_SQL = """
SELECT vehicle_id, parameter, value,
  CASE WHEN value IS NULL THEN NULL
       WHEN parameter = 'age' THEN CASE WHEN value <= 8 THEN 'Normal' ELSE 'High' END
       WHEN parameter = 'km' THEN CASE WHEN value < 200000 THEN 'Normal' ELSE 'High' END
       WHEN parameter = 'engine' THEN CASE WHEN value <= 95 THEN 'Normal' ELSE 'High' END
       WHEN parameter = 'oil' THEN CASE WHEN value >= 30 THEN 'Normal' ELSE 'Low' END
       WHEN parameter = 'battery' THEN CASE WHEN value >= 12.4 THEN 'Normal' ELSE 'Low' END
       ELSE CASE WHEN value <= 60 THEN 'Normal' ELSE 'Overdue' END END AS status
FROM (
  SELECT vehicle_id, 'age' AS parameter, CAST(vehicle_age_years AS DOUBLE) AS value FROM fleet_snapshot
  UNION ALL SELECT vehicle_id, 'km', CAST(total_mileage_km AS DOUBLE) FROM fleet_snapshot
  UNION ALL SELECT vehicle_id, 'engine', engine_temp_c FROM fleet_snapshot
  UNION ALL SELECT vehicle_id, 'oil', oil_pressure_psi FROM fleet_snapshot
  UNION ALL SELECT vehicle_id, 'battery', battery_voltage FROM fleet_snapshot
  UNION ALL SELECT vehicle_id, 'days', CAST(days_since_maintenance AS DOUBLE) FROM fleet_snapshot)
"""

MAINTENANCE_SCHEDULE_SQL = """
SELECT vehicle_id, round(1.0 - current_health, 3) AS failure_risk_score,
  CASE WHEN 1.0 - current_health > 0.9 THEN 1 WHEN 1.0 - current_health > 0.7 THEN 3 ELSE 7 END AS priority_days,
  CASE WHEN current_health < 0.15 THEN 'Critical' WHEN current_health < 0.35 THEN 'High'
       WHEN current_health < 0.60 THEN 'Medium' ELSE 'Low' END AS risk_tier, estimated_maintenance_cost
FROM fleet_snapshot WHERE 1.0 - current_health > 0.5
ORDER BY 1.0 - current_health DESC, vehicle_id LIMIT 20
"""

PRIORITY_DISTRIBUTION_SQL = """
SELECT CASE d WHEN 1 THEN 'Immediate' WHEN 3 THEN 'Urgent' ELSE 'Scheduled' END AS priority, d AS priority_days,
  count(*) AS vehicles
FROM (SELECT CASE WHEN 1.0 - current_health > 0.9 THEN 1 WHEN 1.0 - current_health > 0.7 THEN 3 ELSE 7 END AS d
      FROM fleet_snapshot WHERE 1.0 - current_health > 0.5) GROUP BY d
"""

RISK_MAP_POINTS_SQL = """
SELECT vehicle_id, latitude, longitude,
  CASE WHEN current_health < 0.15 THEN 'Critical' WHEN current_health < 0.35 THEN 'High'
       WHEN current_health < 0.60 THEN 'Medium' ELSE 'Low' END AS risk_tier,
  (1.0 - current_health) * 20 AS weight
FROM fleet_snapshot WHERE current_health IS NOT NULL
"""

VEHICLE_DETAIL_SQL = """
SELECT vehicle_id, vehicle_age_years, total_mileage_km, engine_temp_c, oil_pressure_psi, battery_voltage,
  days_since_maintenance, 1.0 - current_health AS failure_risk_score,
  CASE WHEN current_health < 0.15 THEN 'Critical' WHEN current_health < 0.35 THEN 'High'
       WHEN current_health < 0.60 THEN 'Medium' WHEN current_health IS NOT NULL THEN 'Low' END AS risk_tier,
  CASE WHEN 1.0 - current_health > 0.5 THEN 1 ELSE 0 END AS will_require_maintenance,
  CASE WHEN 1.0 - current_health > 0.5 THEN estimated_maintenance_cost ELSE 0 END AS displayed_cost
FROM fleet_snapshot WHERE vehicle_id IN ('VEH-0001000', 'VEH-0000100')
"""
