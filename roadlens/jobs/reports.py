"""Report, monitoring and dashboard jobs over the gold and snapshot tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.jobs.common import DEFAULT_RUN, RunParams, StoredLayers
from roadlens.jobs.layers import GOLD_HEALTH, GOLD_KPIS
from roadlens.operators import fuel, journeys
from roadlens.operators.deliveries import clean_deliveries, delay_hotspots, merge_current
from roadlens.operators.driving import driving_events as driving_events_op
from roadlens.operators.driving import driver_scorecard as driver_scorecard_op
from roadlens.operators.driving import fleet_utilization as fleet_utilization_op
from roadlens.operators.driving import sensor_trend
from roadlens.operators.maintenance import service_compliance as service_compliance_op
from roadlens.operators.weather import clean_weather, weather_exposure as weather_exposure_op
from roadlens.plans import anomalies, constraints
from roadlens.plans import decisions as D
from roadlens.plans import evaluation as E
from roadlens.plans import quality as Q
from roadlens.plans import reports as R
from roadlens.sources.lake import fresh_lake, name_view

TOP_RISK_DATE = dt.date(2024, 1, 7)
SCHEDULED_JOB = "fleet_daily_refresh"
DETAIL_IDS = ("VEH-0001000", "VEH-0000100")


# -- health snapshot --------------------------------------------------------

def health_overview(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.health_overview(StoredLayers(spark, data_dir, run).health())


def maintenance_priority(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.maintenance_priority(StoredLayers(spark, data_dir, run).health())


def due_for_maintenance(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.due_for_maintenance(StoredLayers(spark, data_dir, run).health())


def _views(spark: SparkSession, data_dir: str, run: RunParams) -> tuple:
    """(Re)create the dashboard views over the stored snapshot and KPI tables."""
    L = StoredLayers(spark, data_dir, run)
    L.health(), L.kpis()
    for table, stored in ((GOLD_HEALTH, "health"), (GOLD_KPIS, "kpis")):
        name_view(spark, *table, L.places[stored])
    return R.create_views(spark, "gold.vehicle_health_summary", "gold.fleet_performance_kpis")


def fleet_health_overview(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """The saved dashboard view of health per status."""
    _views(spark, data_dir, run)
    return spark.table("gold.fleet_health_overview")


def maintenance_priority_list(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """The saved view of vehicles due within fourteen days."""
    _views(spark, data_dir, run)
    return spark.table("gold.maintenance_priority_list")


def daily_fleet_performance(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """The saved view of fleet totals per report date."""
    _views(spark, data_dir, run)
    return spark.table("gold.daily_fleet_performance")


# -- KPI reports -------------------------------------------------------------

def performance_trend(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.performance_trend(StoredLayers(spark, data_dir, run).kpis())


def most_efficient(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.most_efficient(StoredLayers(spark, data_dir, run).kpis(), run.as_of)


def least_efficient(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.least_efficient(StoredLayers(spark, data_dir, run).kpis(), run.as_of)


def anomaly_leaders(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.anomaly_leaders(StoredLayers(spark, data_dir, run).kpis(), run.as_of)


def anomaly_trend(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.anomaly_trend(StoredLayers(spark, data_dir, run).kpis())


def maintenance_cost_estimate(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.maintenance_cost_estimate(StoredLayers(spark, data_dir, run).kpis(), run.as_of)


def operational_summary(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.operational_summary(StoredLayers(spark, data_dir, run).kpis())


def executive_summary(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.executive_summary(StoredLayers(spark, data_dir, run).kpis())


def fleet_kpi_drilldown(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """How do the fleet's figures add up over regions, vehicle models and dates?"""
    L = StoredLayers(spark, data_dir, run)
    return R.kpi_drilldown(L.kpis(), L.raw.vehicles())


def measured_fuel_use(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """How much fuel did every vehicle really use and take in on each day?"""
    L = StoredLayers(spark, data_dir, run)
    return fuel.measured_fuel_use(L.telemetry_clean(), L.kpis(), L.raw.vehicles())


def combined_anomaly_scores(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """Which readings are unusual in the combination of their values?"""
    return anomalies.combined_anomaly_scores(Q.without_outliers(StoredLayers(spark, data_dir, run).telemetry_clean()))


def vehicle_trips(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """Which trips did every vehicle make, and with how many deliveries?"""
    L = StoredLayers(spark, data_dir, run)
    return journeys.vehicle_trips(L.gps_clean(), merge_current(L.raw.deliveries())).select(*journeys.TRIP_COLUMNS)


def top_risk_vehicles(spark, data_dir, run: RunParams = DEFAULT_RUN, date: dt.date = TOP_RISK_DATE):
    """Which ten vehicles had the highest maintenance risk on ``date``?"""
    return R.top_risk(StoredLayers(spark, data_dir, run).kpis(), date)


def sensor_anomaly_leaders(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.sensor_anomaly_leaders(StoredLayers(spark, data_dir, run).telemetry_clean())


# -- feature-table reports ------------------------------------------------------

def flagged_vehicles(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.flagged_vehicles(StoredLayers(spark, data_dir, run).features())


def label_summary(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.label_summary(StoredLayers(spark, data_dir, run).features())


def savings_estimate(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return R.savings_estimate(StoredLayers(spark, data_dir, run).features())


# -- quality and monitoring ---------------------------------------------------

def raw_profile(spark, data_dir, run: RunParams = DEFAULT_RUN):
    L = StoredLayers(spark, data_dir, run)
    return Q.raw_profile(L.raw.gps(), "gps").unionByName(Q.raw_profile(L.raw.telemetry(), "telemetry"))


def raw_gps_checks(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return Q.raw_gps_checks(StoredLayers(spark, data_dir, run).raw.gps())


def raw_telemetry_checks(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return Q.raw_telemetry_checks(StoredLayers(spark, data_dir, run).raw.telemetry())


def clean_gps_report(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return Q.clean_gps_report(StoredLayers(spark, data_dir, run).gps_clean())


def clean_telemetry_report(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return Q.clean_telemetry_report(StoredLayers(spark, data_dir, run).telemetry_clean())


def data_freshness(spark, data_dir, run: RunParams = DEFAULT_RUN):
    L = StoredLayers(spark, data_dir, run)
    return Q.data_freshness(L.gps_clean(), L.telemetry_clean(), L.kpis(), run.now)


def layer_counts(spark, data_dir, run: RunParams = DEFAULT_RUN):
    L = StoredLayers(spark, data_dir, run)
    return Q.layer_counts({
        "gps_tracking_raw": (L.raw.gps(), "ingestion_date"),
        "vehicle_telemetry_raw": (L.raw.telemetry(), "ingestion_date"),
        "gps_tracking_clean": (L.gps_clean(), "event_date"),
        "vehicle_telemetry_clean": (L.telemetry_clean(), "event_date"),
        "maintenance_prediction_features": (L.feature_history(), "feature_date"),
    })


def recent_runs(spark, data_dir, run: RunParams = DEFAULT_RUN, job_name: str = SCHEDULED_JOB):
    return Q.recent_runs(StoredLayers(spark, data_dir, run).raw.job_runs(), job_name)


def task_failures(spark, data_dir, run: RunParams = DEFAULT_RUN, job_name: str = SCHEDULED_JOB):
    return Q.task_failures(StoredLayers(spark, data_dir, run).raw.task_runs(), job_name, run.now)


def constraint_violations(spark, data_dir, run: RunParams = DEFAULT_RUN):
    raw = StoredLayers(spark, data_dir, run).raw
    return constraints.constraint_violations(raw.gps(), raw.telemetry(), raw.deliveries(), raw.maintenance(), raw.vehicles())


def sensor_outliers(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return Q.sensor_outliers(StoredLayers(spark, data_dir, run).telemetry_clean())


def telemetry_outlier_removal(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """Store clean telemetry without extreme sensor values, beside the clean table."""
    lake = fresh_lake(spark)
    rows = Q.without_outliers(StoredLayers(spark, data_dir, run).telemetry_clean())
    lake.replace(rows, "silver", "vehicle_telemetry_filtered", partition_by=["event_date"])
    return lake.read("silver", "vehicle_telemetry_filtered").select(*rows.columns)


# -- behaviour, trends and weather ---------------------------------------------

def driving_events(spark, data_dir, run: RunParams = DEFAULT_RUN):
    L = StoredLayers(spark, data_dir, run)
    return driving_events_op(L.gps_clean(), L.telemetry_clean())


def battery_trend(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return sensor_trend(StoredLayers(spark, data_dir, run).telemetry_clean(), run.as_of, "battery_voltage_v")


def weather_ingest(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """Clean hourly weather, written partitioned by date; returns the stored rows."""
    lake = fresh_lake(spark)
    w = clean_weather(StoredLayers(spark, data_dir, run).raw.weather())
    lake.replace(w.withColumn("report_date", F.to_date("hour")), "silver", "weather_clean",
                 partition_by=["report_date"])
    return lake.read("silver", "weather_clean").drop("report_date")


def weather_exposure(spark, data_dir, run: RunParams = DEFAULT_RUN):
    L = StoredLayers(spark, data_dir, run)
    return weather_exposure_op(L.gps_clean(), clean_weather(L.raw.weather()), run.as_of)


def fleet_utilization(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """Which share of each day did every vehicle spend moving, idling and parked?"""
    L = StoredLayers(spark, data_dir, run)
    return fleet_utilization_op(L.gps_clean(), L.telemetry_clean())


def driver_scorecard(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """How punctual is each driver, and how do they drive?"""
    L = StoredLayers(spark, data_dir, run)
    clean = clean_deliveries(merge_current(L.raw.deliveries()), keep=("actual_pickup_time", "actual_delivery_time"))
    return driver_scorecard_op(clean, L.gps_clean())


def route_delay_hotspots(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """In which regions and at which hours are deliveries latest?"""
    current = merge_current(StoredLayers(spark, data_dir, run).raw.deliveries())
    return delay_hotspots(clean_deliveries(current, keep=("destination_lat", "destination_lon", "scheduled_delivery_time")))


def service_compliance(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """Which active vehicles are past their next service, and when were they inspected?"""
    L = StoredLayers(spark, data_dir, run)
    return service_compliance_op(L.raw.vehicles(), L.raw.maintenance(), L.telemetry_clean(), run.as_of)


def warning_backtest(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """Did unplanned services follow the maintenance warnings of past days?"""
    L = StoredLayers(spark, data_dir, run)
    known = L.feature_history().where(F.col("feature_date") <= F.lit(run.span_end - dt.timedelta(days=7)))
    return E.warning_backtest(known, L.raw.maintenance())


# -- dashboard snapshot ---------------------------------------------------------

def _snap(spark, data_dir, run) -> DataFrame:
    return StoredLayers(spark, data_dir, run).raw.snapshot()


def risk_tiers(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.risk_tiers(_snap(spark, data_dir, run))


def health_bands(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.health_bands(_snap(spark, data_dir, run))


def headline_kpis(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.headline_kpis(_snap(spark, data_dir, run))


def tier_distribution(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.tier_distribution(_snap(spark, data_dir, run))


def risk_histogram(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.risk_histogram(_snap(spark, data_dir, run))


def risk_map_points(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.risk_map_points(_snap(spark, data_dir, run))


def high_risk_alerts(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.high_risk_alerts(_snap(spark, data_dir, run))


def maintenance_backlog(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.maintenance_backlog(_snap(spark, data_dir, run))


def maintenance_schedule(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.maintenance_schedule(_snap(spark, data_dir, run))


def cost_impact(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.cost_impact(_snap(spark, data_dir, run))


def priority_distribution(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.priority_distribution(_snap(spark, data_dir, run))


def vehicle_detail(spark, data_dir, run: RunParams = DEFAULT_RUN, ids=DETAIL_IDS):
    return D.vehicle_detail(_snap(spark, data_dir, run), ids)


def sensor_status(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.sensor_status(_snap(spark, data_dir, run))


def recommend_actions(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.recommend_actions(_snap(spark, data_dir, run))


def what_if_assessment(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.what_if_assessment(_snap(spark, data_dir, run))


def what_if_actions(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.what_if_actions(_snap(spark, data_dir, run))


def parameter_status(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return D.parameter_status(_snap(spark, data_dir, run))


# -- trips ------------------------------------------------------------------------

def trip_profile(spark, data_dir, run: RunParams = DEFAULT_RUN):
    from roadlens.operators.trips import trip_profile as op
    return op(StoredLayers(spark, data_dir, run).raw.trips())


def trips_by_vendor(spark, data_dir, run: RunParams = DEFAULT_RUN):
    from roadlens.operators.trips import trips_by_vendor as op
    return op(StoredLayers(spark, data_dir, run).raw.trips())
