"""Fuel use worked out by hand, and combined anomaly scores against plain matrix algebra."""

import datetime as dt

import numpy as np
import pytest

from roadlens.operators.fuel import measured_fuel_use
from roadlens.plans.anomalies import combined_anomaly_scores

at = lambda day, hour: dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_fuel_made_up_for_the_test(spark):
    levels = [("A", at(1, 8), 50.0), ("A", at(1, 9), 48.0), ("A", at(1, 10), 49.0), ("A", at(1, 11), 140.0), ("A", at(1, 12), 45.0), ("A", at(2, 7), 55.0),
              ("A", at(2, 8), 64.96), ("A", at(2, 9), 60.0), ("B", at(1, 8), 30.0), ("C", at(1, 8), 30.0), ("C", at(1, 9), 20.0), ("C", at(1, 10), None)]
    telemetry = spark.createDataFrame([(v, t, t.date(), x) for v, t, x in levels], "vehicle_id string, event_timestamp timestamp, event_date date, fuel_level_pct double")
    kpis = spark.createDataFrame([("A", dt.date(2024, 1, 1), 30.0), ("A", dt.date(2024, 1, 2), 5.0)], "vehicle_id string, report_date date, total_distance_km double")
    vehicles = spark.createDataFrame([("A", 200.0), ("B", 100.0), ("C", None)], "vehicle_id string, tank_capacity_l double")
    found = {(r[0], r[1].day): tuple(r[2:]) for r in measured_fuel_use(telemetry, kpis, vehicles).collect()}
    assert found == {
        ("A", 1): (0, 0.0, pytest.approx(10.0), 30.0, pytest.approx(3.0)),
        ("A", 2): (2, pytest.approx(39.92), pytest.approx(9.92), 5.0, pytest.approx(5 / 9.92)),
        ("B", 1): (0, 0.0, 0.0, None, None),
        ("C", 1): (0, None, None, None, None)}


def table(spark, rows):
    return spark.createDataFrame(rows, "vehicle_id string, event_timestamp timestamp, engine_temp_c double, oil_pressure_psi double, "
                                       "avg_tire_pressure_psi double, battery_voltage_v double")


def test_scores_equal_matrix_algebra(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)) + [90, 40, 32, 12]
    vehicles = rng.integers(0, 3, 300)
    values[:, 0] += 10 * vehicles
    rows = [(f"V{v}", at(1, 0) + dt.timedelta(minutes=i), *map(float, x)) for i, (v, x) in enumerate(zip(vehicles, values))]
    apart = values - np.array([values[vehicles == v].mean(axis=0) for v in vehicles])
    scores = np.einsum("ij,jk,ik->i", apart, np.linalg.inv(np.cov(apart.T)), apart)
    found = combined_anomaly_scores(table(spark, [*rows, ("V0", at(2, 0), None, 1.0, 1.0, 1.0)]), threshold=9.0).orderBy("event_timestamp").collect()
    assert [r["anomaly_score"] for r in found] == pytest.approx(scores.tolist())
    assert [r["is_anomaly"] for r in found] == (scores > 9).tolist()
    hot = [(v, t, 1.8 * a + 32, *rest) for v, t, a, *rest in rows]  # in Fahrenheit
    assert [r["anomaly_score"] for r in combined_anomaly_scores(table(spark, hot)).orderBy("event_timestamp").collect()] == pytest.approx(scores.tolist())


def test_no_scores_if_sensors_move_as_one(spark):
    rows = [("V", at(1, i), float(i), 2.0 * i, float(i % 3), 1.0 + i % 5) for i in range(20)]
    assert {tuple(r[-2:]) for r in combined_anomaly_scores(table(spark, rows)).collect()} == {(None, None)}
    assert combined_anomaly_scores(table(spark, rows[:1])).first()["anomaly_score"] is None
    assert combined_anomaly_scores(table(spark, rows).limit(0)).count() == 0
