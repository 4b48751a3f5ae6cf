"""Jobs of the layered flow: bronze ingestion, silver builds, gold builds.

Each job reads the landed tables of ``data_dir``, writes its table into the
session's lake and returns the written rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.jobs.common import DEFAULT_RUN, Layers, RunParams
from roadlens.operators import features as feat
from roadlens.operators.clustering import interleave_files, share_of_files_read
from roadlens.operators.health import HEALTH_COLUMNS, latest_readings_as_of
from roadlens.operators.kpis import KPI_COLUMNS
from roadlens.operators.gps import CLEAN_GPS_COLUMNS
from roadlens.operators.incremental import ARRIVAL, replace_clean_gps, update_clean_gps, update_clean_telemetry
from roadlens.operators.telemetry import CLEAN_TELEMETRY_COLUMNS, clean_telemetry
from roadlens.operators.trips import trips_to_points
from roadlens.plans import quality
from roadlens.sources.compaction import TARGET_FILE_BYTES, compact_table
from roadlens.sources.lake import Lake, export_csv, fresh_lake, lasting_lake, read_csv_export
from roadlens.sources.raw import stamp_audit
from roadlens.sources.schemas import GPS_READING, TELEMETRY_READING

BRONZE_GPS = ("bronze", "gps_tracking_raw")
BRONZE_TELEMETRY = ("bronze", "vehicle_telemetry_raw")
SILVER_GPS = ("silver", "gps_tracking_clean")
SILVER_TELEMETRY = ("silver", "vehicle_telemetry_clean")
GOLD_KPIS = ("gold", "fleet_performance_kpis")
GOLD_FEATURES = ("gold", "maintenance_prediction_features")
GOLD_HEALTH = ("gold", "vehicle_health_summary")

#: Tables that daily loads fill with small files: partition columns and the order of rows inside a partition.
DAILY_TABLES = {
    BRONZE_GPS: (["ingestion_date"], ["vehicle_id", "timestamp"]),
    BRONZE_TELEMETRY: (["ingestion_date"], ["vehicle_id", "timestamp"]),
    SILVER_TELEMETRY: (["event_date"], ["vehicle_id", "event_timestamp"]),
    GOLD_KPIS: (["report_date"], ["vehicle_id"]),
    GOLD_FEATURES: (["feature_date"], ["vehicle_id"]),
    GOLD_HEALTH: ([], ["vehicle_id"]),
}

GPS_BRONZE_COLUMNS = [f.name for f in GPS_READING.fields] + ["_ingestion_time", "_source_file", "ingestion_date"]
TEL_BRONZE_COLUMNS = [f.name for f in TELEMETRY_READING.fields] + ["_ingestion_time", "_source_file", "ingestion_date"]


# -- bronze ----------------------------------------------------------------

def ingest_bronze(lake: Lake, raw: DataFrame, source: str, table: tuple[str, str], columns: list[str],
                  now: dt.datetime, feed: str, rules: dict[str, Column]) -> DataFrame:
    """Stamp audit columns, append to the bronze table and record the run's checks and profile."""
    rows = stamp_audit(raw, source, now).select(*columns)
    facts = lake.materialize(quality.feed_facts(rows, rules), "load-facts")
    checks, profile = quality.checks_of_facts(facts, rules), quality.profile_of_facts(facts, feed)
    lake.append(rows, *table, partition_by=["ingestion_date"])
    stamp = F.lit(now).cast("timestamp").alias("run_time")
    lake.append(checks.select(stamp, F.lit(table[1]).alias("table_name"), "*"), "bronze", f"_checks_{table[1]}")
    lake.append(profile.select(stamp, "*"), "bronze", f"_profile_{table[1]}")
    return rows


def gps_bronze_ingest(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                      lake: Lake | None = None) -> DataFrame:
    """Load landed GPS under the declared schema and append it to bronze GPS."""
    L = Layers(spark, data_dir, run)
    lake = lake or lasting_lake(spark, data_dir)
    raw = L.raw.gps()
    return ingest_bronze(lake, raw, L.raw.path("gps_readings"), BRONZE_GPS, GPS_BRONZE_COLUMNS, run.now,
                         "gps", quality.gps_rules())


def telemetry_bronze_ingest(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                            lake: Lake | None = None) -> DataFrame:
    """Load landed telemetry under the declared schema and append it to bronze telemetry."""
    L = Layers(spark, data_dir, run)
    lake = lake or lasting_lake(spark, data_dir)
    raw = L.raw.telemetry()
    return ingest_bronze(lake, raw, L.raw.path("telemetry_readings"), BRONZE_TELEMETRY, TEL_BRONZE_COLUMNS,
                         run.now, "telemetry", quality.telemetry_rules())


def trips_to_gps_points(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                        lake: Lake | None = None) -> DataFrame:
    """Turn taxi trips into GPS points, append them to bronze GPS and record a trip profile."""
    L = Layers(spark, data_dir, run)
    lake = lake or lasting_lake(spark, data_dir)
    trips = L.raw.trips()
    points = trips_to_points(trips)
    lake.append(stamp_audit(points.drop("point_type"), L.raw.path("trips"), run.now).select(*GPS_BRONZE_COLUMNS),
                *BRONZE_GPS, partition_by=["ingestion_date"])
    from roadlens.operators.trips import trip_profile
    lake.append(trip_profile(trips).withColumn("run_time", F.lit(run.now).cast("timestamp")),
                "bronze", "_profile_trips")
    return points


# -- silver ----------------------------------------------------------------

def gps_silver_build(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                     lake: Lake | None = None) -> DataFrame:
    """Rebuild the clean GPS table from all raw GPS."""
    lake = lake or fresh_lake(spark)
    lake.replace(Layers(spark, data_dir, run).gps_clean(), *SILVER_GPS, partition_by=["event_date"])
    return lake.read(*SILVER_GPS)


def telemetry_silver_build(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                           lake: Lake | None = None) -> DataFrame:
    """Rebuild the clean telemetry table from all raw telemetry."""
    lake = lake or fresh_lake(spark)
    lake.replace(Layers(spark, data_dir, run).telemetry_clean(), *SILVER_TELEMETRY, partition_by=["event_date"])
    return lake.read(*SILVER_TELEMETRY)


INCREMENTAL_SINCE = dt.date(2024, 1, 20)


def gps_silver_incremental(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                           since: dt.date = INCREMENTAL_SINCE) -> DataFrame:
    """Build clean GPS from rows that arrived before ``since``, then apply the later arrivals."""
    L = Layers(spark, data_dir, run)
    lake = fresh_lake(spark)
    raw = L.raw.gps()
    replace_clean_gps(lake, raw.where(F.col("ingestion_date") < F.lit(since)), run.now)
    update_clean_gps(spark, lake, raw.where(F.col("ingestion_date") >= F.lit(since)), run.now)
    return lake.read(*SILVER_GPS).select(*CLEAN_GPS_COLUMNS)


def telemetry_silver_incremental(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                                 since: dt.date = INCREMENTAL_SINCE) -> DataFrame:
    """Build clean telemetry from rows that arrived before ``since``, then apply the later arrivals."""
    L = Layers(spark, data_dir, run)
    lake = fresh_lake(spark)
    raw = L.raw.telemetry()
    lake.replace(clean_telemetry(raw.where(F.col("ingestion_date") < F.lit(since)), run.now, keep=ARRIVAL),
                 *SILVER_TELEMETRY, partition_by=["event_date"])
    update_clean_telemetry(spark, lake, raw.where(F.col("ingestion_date") >= F.lit(since)), run.now)
    return lake.read(*SILVER_TELEMETRY).select(*CLEAN_TELEMETRY_COLUMNS)


def table_compaction(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Rewrite the clean GPS table into fewer files sorted by vehicle and time, then switch to it."""
    lake = fresh_lake(spark)
    gps = Layers(spark, data_dir, run).gps_clean()
    lake.replace(gps, *SILVER_GPS, partition_by=["event_date"])
    return lake.recluster(*SILVER_GPS, ["event_date"], ["vehicle_id", "event_timestamp"])


def compact_daily_tables(lake: Lake, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Merge the small files of the bronze, clean telemetry and gold tables; one row per table with its rows and files."""
    report = []
    for table, (partition_by, sort_by) in DAILY_TABLES.items():
        before, after = compact_table(lake, *table, partition_by, sort_by, target_file_bytes)
        report.append((table[1], lake.read(*table).count(), before, after))
    return lake.spark.createDataFrame(report, "table_name string, rows long, files_before long, files_after long")


def feed_clustering(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Lay out bronze GPS so that filters on vehicle or time skip files; returns the share of files each still reads."""
    lake, columns = fresh_lake(spark), ["vehicle_id", "timestamp"]
    lake.replace(Layers(spark, data_dir, run).raw.gps(), *BRONZE_GPS)
    rows = interleave_files(lake, *BRONZE_GPS, columns)
    parts = [share_of_files_read(rows, c).select(F.lit(BRONZE_GPS[1]).alias("table_name"), F.lit(c).alias("column"), "*") for c in columns]
    return parts[0].unionByName(parts[1])


# -- gold ------------------------------------------------------------------

def daily_kpis_build(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                     lake: Lake | None = None) -> DataFrame:
    """Build daily KPIs for every date, replacing each report_date partition."""
    lake = lake or fresh_lake(spark)
    lake.replace_partitions(Layers(spark, data_dir, run).kpis(), *GOLD_KPIS, partition_by=["report_date"])
    return lake.read(*GOLD_KPIS).select(*KPI_COLUMNS)


def health_summary_build(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                         lake: Lake | None = None) -> DataFrame:
    """Build and overwrite the vehicle health snapshot."""
    lake = lake or fresh_lake(spark)
    lake.replace(Layers(spark, data_dir, run).health(), *GOLD_HEALTH)
    return lake.read(*GOLD_HEALTH).select(*HEALTH_COLUMNS)


def vehicle_report_export(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Export the health snapshot as one CSV folder with a header; return it read back."""
    lake = lasting_lake(spark, data_dir)
    health = Layers(spark, data_dir, run).health()
    path = lake.path("exports", "vehicle_health_report")
    export_csv(health, path)
    return read_csv_export(spark, path, health.schema)


def service_history(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    L = Layers(spark, data_dir, run)
    h = feat.service_history(L.raw.maintenance(), L.telemetry_clean(), [run.as_of])
    return h.select(*feat.SERVICE_COLUMNS)


def trailing_sensor_features(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    L = Layers(spark, data_dir, run)
    t = feat.trailing_features(L.telemetry_clean(), [run.as_of])
    if t.isEmpty():
        raise ValueError(f"no clean telemetry in the trailing window ending {run.as_of}")
    return t


def failure_risk_scores(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    t = trailing_sensor_features(spark, data_dir, run)
    return feat.with_risk(t).select("feature_date", "vehicle_id", "anomaly_score", "failure_risk_score")


def maintenance_labels(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    scored = failure_risk_scores(spark, data_dir, run)
    return feat.with_label(scored).select("feature_date", "vehicle_id", "failure_risk_score", "risk_cut",
                                          feat.LABEL)


def label_cut_approx(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                     relative_error: float = 0.01) -> DataFrame:
    """Approximate median risk with Spark's quantile sketch (rank error <= relative_error x n)."""
    L = Layers(spark, data_dir, run)
    scored = feat.with_risk(feat.trailing_features(L.telemetry_clean(), [run.as_of]))
    accuracy = int(round(1.0 / relative_error))
    # The sketch runs distributed; only its two scalars come back to the driver.
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.percentile_approx("failure_risk_score", 0.5, accuracy).alias("q")).collect()[0]
    cut = row["q"] if row["q"] is not None else feat.FeatureRules().empty_cut
    pos = scored.agg(F.count_if(F.col("failure_risk_score") > F.lit(cut)).cast("long").alias("positives"))
    return pos.select(F.lit(run.as_of).alias("feature_date"), F.lit(row["n"]).cast("long").alias("n"),
                      F.lit(float(cut)).alias("approx_cut"), "positives")


def engineered_features(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    L = Layers(spark, data_dir, run)
    tel = L.telemetry_clean()
    t = feat.trailing_features(tel, [run.as_of])
    h = feat.service_history(L.raw.maintenance(), tel, [run.as_of])
    d = feat.engineered(feat.with_vehicle_attributes(t, L.raw.vehicles(), h))
    return d.select(*feat.ENGINEERED_COLUMNS)


def prediction_features_build(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                              lake: Lake | None = None) -> DataFrame:
    """Build the feature rows of as_of and replace that feature_date partition."""
    lake = lake or fresh_lake(spark)
    rows = Layers(spark, data_dir, run).features(require_rows=True)
    lake.replace_partitions(rows, *GOLD_FEATURES, partition_by=["feature_date"])
    return lake.read(*GOLD_FEATURES).where(F.col("feature_date") == F.lit(run.as_of)).select(
        *feat.FEATURE_TABLE_COLUMNS)


def feature_history_backfill(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                             lake: Lake | None = None) -> DataFrame:
    """Build feature rows for every date of the span at once, replacing each date."""
    lake = lake or fresh_lake(spark)
    lake.replace_partitions(Layers(spark, data_dir, run).feature_history(), *GOLD_FEATURES,
                            partition_by=["feature_date"])
    return lake.read(*GOLD_FEATURES).select(*feat.FEATURE_TABLE_COLUMNS)


def risk_distribution(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    f = Layers(spark, data_dir, run).features()
    from pyspark.sql import Window
    everything = Window.partitionBy()
    g = f.groupBy("failure_risk_score").agg(F.count(F.lit(1)).alias("vehicles"),
                                            F.sum("failure_risk_score").alias("_s"))
    return g.select("failure_risk_score", F.col("vehicles").cast("long"),
                    F.min("failure_risk_score").over(everything).alias("overall_min"),
                    F.max("failure_risk_score").over(everything).alias("overall_max"),
                    (F.sum("_s").over(everything) / F.sum("vehicles").over(everything)).alias("overall_mean"))


def latest_readings(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                    as_of: dt.date = dt.date(2024, 1, 15)) -> DataFrame:
    """Newest clean reading per vehicle with event_date <= as_of."""
    return latest_readings_as_of(Layers(spark, data_dir, run).telemetry_clean(), as_of)
