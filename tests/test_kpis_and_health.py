"""Daily KPIs and the health snapshot on hand-made clean rows, with values worked out by hand."""

import datetime as dt

import pytest

from roadlens.config import DEFAULT_NOW
from roadlens.operators.health import health_summary
from roadlens.operators.kpis import daily_kpis

DAY = dt.date(2024, 1, 7)
GPS = "event_date date, vehicle_id string, distance_from_prev_km double, speed_kmh double, speed_anomaly_flag boolean"
TELEMETRY = ("event_timestamp timestamp, event_date date, vehicle_id string, engine_temp_c double, oil_pressure_psi double, "
             "avg_tire_pressure_psi double, tire_pressure_variance double, battery_voltage_v double, odometer_km double, "
             "is_idling boolean, engine_temp_anomaly boolean, oil_pressure_anomaly boolean, tire_pressure_anomaly boolean, "
             "overall_health_score double")


def reading(vehicle, day=DAY, hour=8, engine=90.0, oil=40.0, tires=32.0, variance=0.0, battery=12.5, odometer=1000.0,
            idling=False, flags=(False, False, False), health=1.0):
    at = dt.datetime.combine(day, dt.time(hour), dt.timezone.utc)
    return (at, day, vehicle, engine, oil, tires, variance, battery, odometer, idling, *flags, health)


@pytest.fixture(scope="module")
def kpis(spark):
    gps = spark.createDataFrame([
        (DAY, "both", None, 30.0, False),
        (DAY, "both", 1.5, 50.0, True),
        (DAY, "both", 2.5, None, False),
        (DAY, "gps only", None, 20.0, False),
    ], GPS)
    telemetry = spark.createDataFrame([
        reading("both", engine=100.0, variance=2.0, idling=True),
        reading("both", hour=9, engine=112.0, oil=20.0, tires=30.0, variance=10.0, battery=11.5, odometer=1040.0,
                flags=(True, True, None), health=0.25),
        reading("telemetry only", engine=110.0, oil=30.0, variance=5.0, battery=12.0),
    ], TELEMETRY)
    return {r["vehicle_id"]: r for r in daily_kpis(gps, telemetry).collect()}


def test_both_feeds_combine(kpis):
    r = kpis["both"]
    assert (r["total_distance_km"], r["avg_speed_kmh"], r["max_speed_kmh"], r["speed_anomalies"]) == (4.0, 40.0, 50.0, 1)
    assert r["estimated_fuel_consumed_l"] == pytest.approx(0.4)
    assert (r["daily_mileage_km"], r["idle_time_pct"], r["avg_health_score"]) == (40.0, 50.0, 0.625)
    assert (r["avg_engine_temp_c"], r["max_engine_temp_c"]) == (106.0, 112.0)
    assert r["std_engine_temp_c"] == pytest.approx(72 ** 0.5)
    assert (r["avg_oil_pressure_psi"], r["min_oil_pressure_psi"], r["avg_tire_pressure_psi"]) == (30.0, 20.0, 31.0)
    assert (r["avg_tire_pressure_variance"], r["avg_battery_voltage_v"], r["min_battery_voltage_v"]) == (6.0, 12.0, 11.5)
    assert (r["engine_temp_anomalies"], r["oil_pressure_anomalies"], r["tire_pressure_anomalies"]) == (1, 1, 0)
    assert r["maintenance_risk_score"] == 1.0


def test_one_feed_is_enough_for_a_row(kpis):
    assert set(kpis) == {"both", "gps only", "telemetry only"}
    gps, telemetry = kpis["gps only"], kpis["telemetry only"]
    assert (gps["total_distance_km"], gps["daily_mileage_km"], gps["engine_temp_anomalies"]) == (0.0, 0.0, 0)
    assert gps["idle_time_pct"] is None and gps["avg_health_score"] is None and gps["maintenance_risk_score"] == 0.0
    assert (telemetry["total_distance_km"], telemetry["daily_mileage_km"], telemetry["speed_anomalies"]) == (0.0, 0.0, 0)
    assert telemetry["avg_speed_kmh"] is None and telemetry["std_engine_temp_c"] is None


def test_values_at_the_bounds_add_no_risk(kpis):
    assert kpis["telemetry only"]["maintenance_risk_score"] == 0.0


def test_health_snapshot(spark):
    days = lambda n: DAY + dt.timedelta(days=n)
    hot = (True, False, False)
    rows = [
        reading("worn", days(-8), flags=hot),  # before the seven days
        reading("worn", days(-7), flags=hot),
        reading("worn", days(0), flags=(True, True, False)),
        reading("worn", days(1), flags=hot, health=0.79, odometer=1200.0),  # newest, but after the reporting date
        *(reading(f"at {score}", health=score) for score in (0.49, 0.5, 0.6, 0.7, 0.8, 0.85)),
    ]
    out = {r["vehicle_id"]: r for r in
           health_summary(spark.createDataFrame(rows, TELEMETRY), DAY, DEFAULT_NOW).collect()}
    worn = out.pop("worn")
    assert (worn["engine_anomalies_7d"], worn["oil_anomalies_7d"]) == (2, 1)
    assert (worn["odometer_km"], worn["health_status"], worn["days_until_maintenance"]) == (1200.0, "WARNING", 14)
    assert {k: (r["health_status"], r["days_until_maintenance"]) for k, r in out.items()} == {
        "at 0.49": ("CRITICAL", 3), "at 0.5": ("CRITICAL", 7), "at 0.6": ("WARNING", 7),
        "at 0.7": ("WARNING", 14), "at 0.8": ("HEALTHY", 14), "at 0.85": ("HEALTHY", 30)}
