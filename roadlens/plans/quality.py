"""Data-quality checks and pipeline monitoring.

Every check of a table is one aggregate with conditional counts, so a table is
scanned once per report and the counts combine map-side. Violations are
counted, never removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.config import RawRanges
from roadlens.sources.raw import as_timestamp


def outside_range(col: str, bounds: tuple[float, float]) -> F.Column:
    """Condition: the value lies outside the bounds, which count as inside."""
    lo, hi = bounds
    return (F.col(col) < lo) | (F.col(col) > hi)


def gps_rules(ranges: RawRanges = RawRanges()) -> dict[str, F.Column]:
    """Conditions that the raw GPS report counts."""
    return {"null_vehicle_id": F.col("vehicle_id").isNull(), "null_timestamp": F.col("timestamp").isNull(),
            "null_coordinates": F.col("latitude").isNull() | F.col("longitude").isNull(),
            **{f"invalid_{c}": outside_range(c, getattr(ranges, c)) for c in ("latitude", "longitude", "speed")}}


def telemetry_rules(ranges: RawRanges = RawRanges()) -> dict[str, F.Column]:
    """Conditions that the raw telemetry report counts."""
    sensors = {"engine_temp": "engine_temp", "oil_pressure": "oil_pressure", "battery": "battery_voltage", "fuel": "fuel_level"}
    return {"null_vehicle_id": F.col("vehicle_id").isNull(), "null_timestamp": F.col("timestamp").isNull(),
            **{f"invalid_{name}": outside_range(c, getattr(ranges, c)) for name, c in sensors.items()}}


def feed_facts(raw: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    """Counts of a feed per arrival date and vehicle, from which the reports below follow.

    The facts of several loads can be put together with ``union``: counts add up, and the vehicles
    stay distinct.
    """
    return raw.groupBy("ingestion_date", "vehicle_id").agg(
        F.count("*").alias("rows"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        *(F.count_if(broken).alias(name) for name, broken in rules.items()))


def profile_of_facts(facts: DataFrame, feed: str) -> DataFrame:
    """Rows, distinct vehicles as stored, time range and ingestion-date range."""
    return facts.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.countDistinct("vehicle_id").alias("vehicles"),
        F.min("first_timestamp").alias("first_timestamp"), F.max("last_timestamp").alias("last_timestamp"),
        F.min("ingestion_date").alias("first_ingestion_date"), F.max("ingestion_date").alias("last_ingestion_date"),
    ).select(F.lit(feed).alias("feed"), "*")


def checks_of_facts(facts: DataFrame, rules: dict[str, F.Column], by: tuple[str, ...] = ()) -> DataFrame:
    """All rows, distinct vehicles and the rows that break each rule, per value of ``by``."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return facts.groupBy(*by).agg(total("rows").alias("total_rows"), F.countDistinct("vehicle_id").alias("unique_vehicles"),
                                  *(total(name).alias(name) for name in rules))


def raw_profile(raw: DataFrame, feed: str) -> DataFrame:
    return profile_of_facts(feed_facts(raw, {}), feed)


def raw_gps_checks(raw: DataFrame, ranges: RawRanges = RawRanges()) -> DataFrame:
    rules = gps_rules(ranges)
    return checks_of_facts(feed_facts(raw, rules), rules)


def raw_telemetry_checks(raw: DataFrame, ranges: RawRanges = RawRanges()) -> DataFrame:
    rules = telemetry_rules(ranges)
    return checks_of_facts(feed_facts(raw, rules), rules)


def clean_gps_report(gps: DataFrame) -> DataFrame:
    return gps.agg(
        F.count(F.lit(1)).cast("long").alias("total_records"),
        F.countDistinct("vehicle_id").cast("long").alias("unique_vehicles"),
        F.round(F.avg("_data_quality_score"), 3).alias("avg_quality_score"),
        F.count_if(F.col("is_valid_location")).cast("long").alias("valid_locations"),
        F.count_if(F.col("speed_anomaly_flag")).cast("long").alias("speed_anomalies"),
        F.min("event_timestamp").alias("earliest_event"),
        F.max("event_timestamp").alias("latest_event"))


def clean_telemetry_report(tel: DataFrame) -> DataFrame:
    return tel.agg(
        F.count(F.lit(1)).cast("long").alias("total_records"),
        F.countDistinct("vehicle_id").cast("long").alias("unique_vehicles"),
        F.round(F.avg("_data_quality_score"), 3).alias("avg_quality_score"),
        F.round(F.avg("overall_health_score"), 3).alias("avg_health_score"),
        F.count_if(F.col("engine_temp_anomaly")).cast("long").alias("engine_anomalies"),
        F.count_if(F.col("oil_pressure_anomaly")).cast("long").alias("oil_anomalies"),
        F.count_if(F.col("tire_pressure_anomaly")).cast("long").alias("tire_anomalies"),
        F.count_if(~F.col("battery_health_flag")).cast("long").alias("battery_issues"))


def data_freshness(gps: DataFrame, tel: DataFrame, kpis: DataFrame, now: dt.datetime) -> DataFrame:
    """Latest data time of each table and whole hours elapsed until ``now``."""
    parts = [
        gps.agg(F.max("event_timestamp").alias("t")).select(F.lit("gps_tracking_clean").alias("table_name"), "t"),
        tel.agg(F.max("event_timestamp").alias("t")).select(F.lit("vehicle_telemetry_clean").alias("table_name"), "t"),
        kpis.agg(F.max("report_date").alias("d")).select(
            F.lit("fleet_performance_kpis").alias("table_name"), F.col("d").cast("timestamp").alias("t")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.select("table_name", F.col("t").alias("latest_data_time"),
                    F.timestamp_diff("HOUR", F.col("t"), as_timestamp(now)).cast("long").alias("hours_since_update"))


def layer_counts(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``tables`` maps a table name to (frame, its date column)."""
    out = None
    for name, (df, date_col) in tables.items():
        part = df.agg(F.count(F.lit(1)).cast("long").alias("record_count"),
                      F.max(date_col).alias("latest_date")).select(
            F.lit(name).alias("table_name"), "record_count", "latest_date")
        out = part if out is None else out.unionByName(part)
    return out


def recent_runs(runs: DataFrame, job_name: str, k: int = 10) -> DataFrame:
    return runs.where(F.col("job_name") == job_name).orderBy(
        F.desc("start_time"), F.desc("run_id")).limit(k).select(
        "run_id", "start_time", "end_time", "state", "result_state",
        F.timestamp_diff("MINUTE", F.col("start_time"), F.col("end_time")).cast("long").alias("duration_minutes"))


def task_failures(task_runs: DataFrame, job_name: str, now: dt.datetime, days: int = 7) -> DataFrame:
    """Failures per task since midnight UTC of (now's date - days), most first."""
    since = dt.datetime.combine(now.astimezone(dt.timezone.utc).date() - dt.timedelta(days=days),
                                dt.time(0), tzinfo=dt.timezone.utc)
    f = task_runs.where((F.col("job_name") == job_name) & (F.col("result_state") == "FAILED")
                        & (F.col("end_time") >= as_timestamp(since)))
    return f.groupBy("task_key").agg(F.count(F.lit(1)).cast("long").alias("failure_count"),
                                     F.max("end_time").alias("last_failure")).orderBy(
        F.desc("failure_count"), "task_key")


OUTLIER_SENSORS = ["engine_temp_c", "oil_pressure_psi", "avg_tire_pressure_psi", "battery_voltage_v"]


def _with_sensor_outliers(tel: DataFrame, k: float) -> DataFrame:
    """Each reading with a struct ``_<sensor>`` of its vehicle's mean and stddev and whether it is an outlier.

    The statistics are one row per vehicle, built by a partial aggregate; readings
    meet them once, not once per sensor.
    """
    stats = tel.groupBy("vehicle_id").agg(*(f(s).alias(f"_{name}_{s}") for s in OUTLIER_SENSORS
                                            for name, f in (("mean", F.avg), ("stddev", F.stddev_samp))))
    joined = tel.join(stats, "vehicle_id")

    def judged(s: str) -> F.Column:
        mean, stddev = F.col(f"_mean_{s}"), F.col(f"_stddev_{s}")
        out = (stddev > 0) & (F.abs(F.col(s) - mean) > k * stddev)
        return F.struct(mean.alias("mean"), stddev.alias("stddev"), F.coalesce(out, F.lit(False)).alias("out"))

    return joined.select(*(joined[c] for c in tel.columns), *(judged(s).alias(f"_{s}") for s in OUTLIER_SENSORS))


def sensor_outliers(tel: DataFrame, k: float = 3.0) -> DataFrame:
    """Readings more than k sample standard deviations from their vehicle's mean."""
    columns = ["vehicle_id", "event_timestamp", *OUTLIER_SENSORS]
    found = F.filter(F.array(*(F.struct(
        F.lit(s).alias("sensor"), F.col(s).alias("value"), F.col(f"_{s}.mean").alias("mean"),
        F.col(f"_{s}.stddev").alias("stddev"), F.col(f"_{s}.out").alias("out")) for s in OUTLIER_SENSORS)), lambda x: x["out"])
    return (_with_sensor_outliers(tel.select(*columns), k)
            .select("vehicle_id", "event_timestamp", F.inline(found)).drop("out"))


def without_outliers(tel: DataFrame, k: float = 3.0) -> DataFrame:
    """Every reading, with the values that ``sensor_outliers`` lists set to NULL and counted."""
    columns = ["vehicle_id", "event_timestamp", *OUTLIER_SENSORS, "event_date"]
    removed = sum((F.col(f"_{s}.out").cast("int") for s in OUTLIER_SENSORS), F.lit(0))
    return _with_sensor_outliers(tel.select(*columns), k).select(
        "vehicle_id", "event_timestamp", *(F.when(~F.col(f"_{s}.out"), F.col(s)).alias(s) for s in OUTLIER_SENSORS),
        removed.alias("removed_values"), "event_date")


# Reference SQL (DuckDB) over the landed tables, one statement per report.
RAW_GPS_CHECKS_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT vehicle_id) AS unique_vehicles,
  count_if(vehicle_id IS NULL) AS null_vehicle_id, count_if("timestamp" IS NULL) AS null_timestamp,
  count_if(latitude IS NULL OR longitude IS NULL) AS null_coordinates,
  count_if(latitude < -90 OR latitude > 90) AS invalid_latitude,
  count_if(longitude < -180 OR longitude > 180) AS invalid_longitude,
  count_if(speed < 0 OR speed > 200) AS invalid_speed
FROM gps_readings
"""

RAW_TELEMETRY_CHECKS_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT vehicle_id) AS unique_vehicles,
  count_if(vehicle_id IS NULL) AS null_vehicle_id, count_if("timestamp" IS NULL) AS null_timestamp,
  count_if(engine_temp < 0 OR engine_temp > 150) AS invalid_engine_temp,
  count_if(oil_pressure < 0 OR oil_pressure > 100) AS invalid_oil_pressure,
  count_if(battery_voltage < 10 OR battery_voltage > 15) AS invalid_battery,
  count_if(fuel_level < 0 OR fuel_level > 100) AS invalid_fuel
FROM telemetry_readings
"""

RAW_PROFILE_SQL = """
SELECT 'gps' AS feed, count(*) AS rows, count(DISTINCT vehicle_id) AS vehicles, min("timestamp") AS first_timestamp,
  max("timestamp") AS last_timestamp, min(ingestion_date) AS first_ingestion_date,
  max(ingestion_date) AS last_ingestion_date FROM gps_readings
UNION ALL
SELECT 'telemetry', count(*), count(DISTINCT vehicle_id), min("timestamp"), max("timestamp"), min(ingestion_date),
  max(ingestion_date) FROM telemetry_readings
"""

RECENT_RUNS_SQL = """
SELECT run_id, start_time, end_time, state, result_state,
  CAST(floor((epoch(end_time) - epoch(start_time)) / 60) AS BIGINT) AS duration_minutes
FROM job_runs WHERE job_name = 'fleet_daily_refresh'
ORDER BY start_time DESC, run_id DESC LIMIT 10
"""

TASK_FAILURES_SQL = """
SELECT task_key, count(*) AS failure_count, max(end_time) AS last_failure
FROM task_runs
WHERE job_name = 'fleet_daily_refresh' AND result_state = 'FAILED'
  AND end_time >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
GROUP BY task_key ORDER BY failure_count DESC, task_key
"""

# Reports over CTEs named clean_gps and clean_telemetry.
CLEAN_GPS_REPORT_SQL = """
SELECT count(*) AS total_records, count(DISTINCT vehicle_id) AS unique_vehicles,
  round(avg(_data_quality_score), 3) AS avg_quality_score, count_if(is_valid_location) AS valid_locations,
  count_if(speed_anomaly_flag) AS speed_anomalies, min(event_timestamp) AS earliest_event,
  max(event_timestamp) AS latest_event
FROM clean_gps
"""

CLEAN_TELEMETRY_REPORT_SQL = """
SELECT count(*) AS total_records, count(DISTINCT vehicle_id) AS unique_vehicles,
  round(avg(_data_quality_score), 3) AS avg_quality_score, round(avg(overall_health_score), 3) AS avg_health_score,
  count_if(engine_temp_anomaly) AS engine_anomalies, count_if(oil_pressure_anomaly) AS oil_anomalies,
  count_if(tire_pressure_anomaly) AS tire_anomalies, count_if(NOT battery_health_flag) AS battery_issues
FROM clean_telemetry
"""
