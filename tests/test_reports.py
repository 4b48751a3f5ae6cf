"""Reports and diagnostics with values worked out by hand on small tables made up for the tests."""

import datetime as dt

import pytest

from roadlens.operators.features import LABEL
from roadlens.plans import diagnostics as DG
from roadlens.plans import reports as R

DAY, BEFORE, LONG_AGO = dt.date(2024, 1, 30), dt.date(2024, 1, 29), dt.date(2023, 12, 30)


@pytest.fixture(scope="module")
def kpis(spark):
    return spark.createDataFrame([
        (LONG_AGO, "A", 1000.0, 1.0, 10.0, 1.0, 9, 9, 9, 9, 0.1, 0.9),
        (BEFORE, "A", 100.0, 10.0, 40.0, 10.0, 1, 0, 0, 0, 0.9, 0.2),
        (DAY, "A", 50.0, 10.0, 60.0, 20.0, 0, 1, 0, 2, 0.8, 0.6),
        (DAY, "B", 200.0, 10.0, 20.0, None, 0, 0, 0, 0, 1.0, 0.1),
        (DAY, "C", 0.0, 0.0, None, None, 0, 0, 3, 0, 0.5, 0.6),
    ], "report_date date, vehicle_id string, total_distance_km double, estimated_fuel_consumed_l double, avg_speed_kmh double, "
       "idle_time_pct double, engine_temp_anomalies long, oil_pressure_anomalies long, tire_pressure_anomalies long, "
       "speed_anomalies long, avg_health_score double, maintenance_risk_score double")


def rows(found):
    return [tuple(r) for r in found.collect()]


def test_trends(kpis):
    assert rows(R.performance_trend(kpis))[:2] == [(DAY, 3, 250.0, 83.33, 40.0, 20.0, 20.0, 0.767, 0.433, 4),
                                                   (BEFORE, 1, 100.0, 100.0, 40.0, 10.0, 10.0, 0.9, 0.2, 1)]
    assert rows(R.anomaly_trend(kpis)) == [(DAY, 0, 1, 3, 2, 6), (BEFORE, 1, 0, 0, 0, 1), (LONG_AGO, 9, 9, 9, 9, 36)]
    assert len(rows(R.anomaly_trend(kpis, k=1))) == 1


def test_efficiency_of_the_last_thirty_days(kpis):
    a, b = ("A", 150.0, 20.0, 7.5, 0.85, 2), ("B", 200.0, 10.0, 20.0, 1.0, 0)  # C used no fuel
    assert rows(R.most_efficient(kpis, DAY)) == [(*b, "Top Performer"), (*a, "Top Performer")]
    assert rows(R.least_efficient(kpis, DAY)) == [(*a, "Needs Attention"), (*b, "Needs Attention")]


def test_leaders_and_costs(kpis):
    assert rows(R.anomaly_leaders(kpis, DAY)) == [("A", 1, 1, 0, 2, 4, 0.85, 0.4), ("C", 0, 0, 3, 0, 3, 0.5, 0.6)]
    assert rows(R.maintenance_cost_estimate(kpis, DAY)) == [
        ("A", 0.4, 0.85, 150.0, 6.0), ("B", 0.1, 1.0, 200.0, 2.0), ("C", 0.6, 0.5, 0.0, 0.0)]
    assert [r[0] for r in rows(R.top_risk(kpis, DAY))] == ["A", "C", "B"]


def test_summaries_of_the_latest_day(kpis):
    assert rows(R.operational_summary(kpis)) == [(3, 250.0, 83.33, 20.0, 12.5, 20.0, 40.0, 0.767, 6)]
    assert rows(R.executive_summary(kpis)) == [("Fleet Overview", 3, 250.0, 0.767, 2, 20.0, 6)]


def test_drilldown(spark, kpis):
    vehicles = spark.createDataFrame([("A", "North", "Van"), ("B", "North", None)], "vehicle_id string, depot_region string, vehicle_model string")
    found = rows(R.kpi_drilldown(kpis.where("report_date > '2024-01-01'"), vehicles))
    level = lambda *flags: {r[3:6]: r[6:] for r in found if r[:3] == flags}
    assert level(True, True, True) == {(None, None, None): (3, 4, 350.0, 30.0, 7, pytest.approx(0.8), pytest.approx(0.375))}
    assert {k: v[:3] for k, v in level(False, True, True).items()} == {("North", None, None): (2, 3, 350.0), (None, None, None): (1, 1, 0.0)}
    assert {k: v[:3] for k, v in level(True, False, True).items()} == {(None, "Van", None): (1, 2, 150.0), (None, None, None): (2, 2, 200.0)}
    assert len(level(False, False, False)) == 4
    assert all(sum(v[1] for v in level(a, b, c).values()) == 4 for a in (True, False) for b in (True, False) for c in (True, False))


def test_health_reports(spark):
    health = spark.createDataFrame([
        ("A", "HEALTHY", 0.9, 30), ("B", "WARNING", 0.6, 10), ("C", "WARNING", 0.5, 5), ("D", "CRITICAL", 0.2, 0), ("E", "WARNING", 0.4, 5),
    ], "vehicle_id string, health_status string, overall_health_score double, days_until_maintenance int").selectExpr(
        "*", "90.04D engine_temp_c", "40.0D oil_pressure_psi", "12.345D battery_voltage_v", "1000.4D odometer_km", "false engine_temp_anomaly",
        "false oil_pressure_anomaly", "true tire_pressure_anomaly", "1L engine_anomalies_7d", "0L oil_anomalies_7d")
    assert rows(R.health_overview(health)) == [("CRITICAL", 1, 20.0, 0.2, 0.0), ("WARNING", 3, 60.0, 0.5, 6.7), ("HEALTHY", 1, 20.0, 0.9, 30.0)]
    first = rows(R.maintenance_priority(health))
    assert [r[0] for r in first] == ["D", "E", "C"] and first[0][4:8] == (90.0, 40.0, 12.35, 1000.0)
    assert [r[0] for r in rows(R.due_for_maintenance(health))] == ["D", "C", "E"]


@pytest.fixture(scope="module")
def features(spark):
    return spark.createDataFrame([
        (DAY, "A", 1.0, 5, False, 0.1, 0.0), (DAY, "B", 2.0, 5, False, 0.2, 0.1), (DAY, "B", 3.0, 5, False, 0.3, 0.2), (BEFORE, "C", 4.0, 5, True, 0.9, 0.5),
    ], f"feature_date date, vehicle_id string, x double, same int, {LABEL} boolean, failure_risk_score double, anomaly_score double")


def test_feature_reports(features):
    assert sorted(rows(R.label_summary(features))) == [(False, 3, 0.2, 0.1), (True, 1, 0.9, 0.5)]
    assert rows(R.savings_estimate(features)) == [(4, 1, 3, 2000, 500, 1500, 18000, 75.0)]


def test_diagnostics(features):
    plain = features.drop("failure_risk_score", "anomaly_score")
    assert sorted(rows(DG.class_balance(plain))) == [(0, 3, 0.75, "MODERATE"), (1, 1, 0.25, "MODERATE")]
    assert {r[0]: r[1:] for r in rows(DG.describe_features(plain))} == {
        "x": (4, 2.5, pytest.approx(1.2909944), 1.0, 4.0), "same": (4, 5.0, 0.0, 5.0, 5.0)}
    assert rows(DG.constant_features(plain)) == [("same", 1)]
    assert rows(DG.target_correlations(plain)) == [("x", 4, pytest.approx(0.7745967), 1, "PREDICTIVE"), ("same", 4, None, 2, "PREDICTIVE")]
    assert sorted(rows(DG.duplicate_keys(plain))) == [(BEFORE, 1, 1, 0), (DAY, 3, 2, 1)]
    assert rows(DG.training_readiness(plain))[0][4] == "CONSTANT_FEATURES"
    assert rows(DG.training_readiness(plain.drop("same")))[0][4] == "READY"
    assert rows(DG.training_readiness(plain.where(f"not {LABEL}")))[0][4] == "SINGLE_CLASS"
    assert rows(DG.training_readiness(plain.limit(0)))[0][4] == "EMPTY"
