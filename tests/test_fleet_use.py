"""Fleet use, drivers, services, warnings and outliers, with values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F
from roadlens.operators.driving import driver_scorecard, fleet_utilization
from roadlens.operators.maintenance import service_compliance
from roadlens.plans.evaluation import warning_backtest
from roadlens.plans.quality import sensor_outliers, without_outliers

D = dt.date


def at(clock, day=5):
    h, m, s = (clock + ":00")[:8].split(":")
    return dt.datetime(2024, 1, day, int(h), int(m), int(s), tzinfo=dt.timezone.utc)


def test_utilization_splits_overlaps_gaps_and_midnight(spark):
    gps = spark.createDataFrame([
        ("v", at("10:00"), 30.0), ("v", at("10:10"), 0.0), ("v", at("10:20"), None), ("v", at("10:50"), 20.0),
        ("v", at("23:55"), 50.0), ("v", at("00:05", 6), 0.0), ("w", at("08:00"), 10.0),
    ], "vehicle_id string, event_timestamp timestamp, speed_kmh double")
    tel = spark.createDataFrame([
        ("v", at("10:05"), True), ("v", at("10:15"), True), ("v", at("10:30"), None), ("v", at("10:31"), True),
    ], "vehicle_id string, event_timestamp timestamp, is_idling boolean")
    got = {(r[0], r[1]): [round(x * 1440, 6) for x in r[2:]] for r in fleet_utilization(gps, tel).collect()}
    # Day 5: moving 10:00-10:10 and 23:55-24:00; idling 10:10-10:30; 10:50 and 10:31 hold for no time.
    assert got == {("v", D(2024, 1, 5)): [15, 20, 1405], ("v", D(2024, 1, 6)): [5, 0, 1435], ("w", D(2024, 1, 5)): [0, 0, 1440]}


def test_scorecard_counts_a_point_once_and_links_within_a_trip(spark):
    deliveries = spark.createDataFrame([
        ("d", "v", True, at("10:00"), at("11:00")), ("d", "v", False, at("10:30"), at("12:00")),
        ("d", "v", None, at("15:00"), at("14:00")), ("e", None, None, None, None), (None, "v", True, at("10:00"), at("12:00")),
    ], "driver_id string, vehicle_id string, is_on_time boolean, actual_pickup_time timestamp, actual_delivery_time timestamp")
    gps = spark.createDataFrame([
        ("v", at("09:59:50"), 60.0, None, None, False), ("v", at("10:00:00"), 0.0, 1.0, 10, True),
        ("v", at("10:40:00"), 50.0, 2.0, 2400, False), ("v", at("10:40:02"), 20.0, 4.0, 2, False),
        ("v", at("12:00:00"), 20.0, 8.0, 4798, False), ("v", at("14:30:00"), 20.0, 16.0, 9000, True),
    ], "vehicle_id string, event_timestamp timestamp, speed_kmh double, distance_from_prev_km double, "
       "time_from_prev_sec long, speed_anomaly_flag boolean")
    got = {r[0]: tuple(r)[1:] for r in driver_scorecard(deliveries, gps).collect()}
    assert got == {"d": (3, 0.5, 4, 14.0, 1, 0, 1), "e": (1, None, 0, 0.0, 0, 0, 0)}


def test_compliance_uses_the_latest_noted_service(spark):
    vehicles = spark.createDataFrame([("a", True), ("b", True), ("c", False)], "vehicle_id string, is_active boolean")
    logs = spark.createDataFrame([
        ("a", D(2024, 1, 1), 900.0, "INSPECTION"), ("a", D(2024, 1, 9), 1200.0, "TIRES"), ("a", D(2024, 1, 9), 1100.0, "TIRES"),
        ("a", D(2024, 1, 12), None, "INSPECTION"), ("a", D(2024, 2, 9), 5000.0, "INSPECTION"),
    ], "vehicle_id string, maintenance_date date, next_service_due_km double, service_category string")
    tel = spark.createDataFrame([("a", D(2024, 1, 30), 1150.0), ("a", D(2024, 1, 31), 9999.0)],
                                "vehicle_id string, event_date date, odometer_km double")
    got = {tuple(r) for r in service_compliance(vehicles, logs, tel, D(2024, 1, 30)).collect()}
    assert got == {("a", 1150.0, 1100.0, 50.0, True, D(2024, 1, 12)), ("b", None, None, None, None, None)}


def test_backtest_counts_services_of_the_next_seven_days(spark):
    features = spark.createDataFrame(
        [("a", D(2024, 1, 1), True), ("b", D(2024, 1, 1), True), ("c", D(2024, 1, 1), False), ("a", D(2024, 1, 8), False)],
        "vehicle_id string, feature_date date, will_require_maintenance_7d boolean")
    logs = spark.createDataFrame([
        ("a", D(2024, 1, 8), "EMERGENCY"), ("a", D(2024, 1, 8), "EMERGENCY"), ("b", D(2024, 1, 1), "CORRECTIVE"),
        ("b", D(2024, 1, 9), "CORRECTIVE"), ("b", D(2024, 1, 3), "PREVENTIVE"), ("c", D(2024, 1, 2), "CORRECTIVE"),
    ], "vehicle_id string, maintenance_date date, maintenance_type string")
    got = {tuple(r) for r in warning_backtest(features, logs).collect()}
    assert got == {(D(2024, 1, 1), 3, 2, 2, 1, 0.5, 0.5), (D(2024, 1, 8), 1, 0, 0, 0, None, None)}


def test_outliers_are_removed_once_and_counted(spark):
    rows = [("v", at(f"{h:02d}:00"), 90.0 + h % 2, 40.0, None, 12.5, D(2024, 1, 5)) for h in range(20)]
    rows.append(("v", at("20:00"), 200.0, 40.0, None, 12.5, D(2024, 1, 5)))
    tel = spark.createDataFrame(rows, "vehicle_id string, event_timestamp timestamp, engine_temp_c double, "
                                "oil_pressure_psi double, avg_tire_pressure_psi double, battery_voltage_v double, event_date date")
    assert [(r["sensor"], r["value"]) for r in sensor_outliers(tel).collect()] == [("engine_temp_c", 200.0)]
    kept = without_outliers(tel)
    assert kept.count() == 21 and kept.agg(F.sum("removed_values")).first()[0] == 1
    odd = kept.where("removed_values = 1").first()
    assert (odd["engine_temp_c"], odd["oil_pressure_psi"], odd["battery_voltage_v"]) == (None, 40.0, 12.5)
