"""Feature layer: label cut, risk ladders, trailing statistics and service history."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from roadlens.jobs.common import Layers
from roadlens.operators import features as feat


def test_label_cut_example(spark):
    rows = [(dt.date(2024, 1, 30), f"V{i}", s) for i, s in enumerate([0.1, 0.2, 0.3, 0.4])]
    df = spark.createDataFrame(rows, "feature_date date, vehicle_id string, failure_risk_score double")
    out = feat.with_label(df).orderBy("vehicle_id").collect()
    assert {r["risk_cut"] for r in out} == {0.2}
    assert [r[feat.LABEL] for r in out] == [False, False, True, True]


def test_all_equal_scores_give_no_positive(spark):
    rows = [(dt.date(2024, 1, 30), f"V{i}", 0.25) for i in range(5)]
    df = spark.createDataFrame(rows, "feature_date date, vehicle_id string, failure_risk_score double")
    assert feat.with_label(df).where(F.col(feat.LABEL)).count() == 0


@pytest.mark.parametrize("engine,oil,var,eng_n,oil_n,expected", [
    (115.0, 25.0, 8.0, 10, 5, 0.8),      # every bound exactly: no top step, but the next one
    (115.1, 24.9, 8.1, 10, 6, 1.0),
    (100.0, 40.0, 3.0, 5, 0, 0.0),
    (None, None, None, 0, 0, 0.0),
])
def test_failure_risk_ladders(spark, engine, oil, var, eng_n, oil_n, expected):
    df = spark.createDataFrame([(engine, oil, var, eng_n, oil_n)],
                               "max_engine_temp_7d double, min_oil_pressure_7d double, "
                               "tire_pressure_variance_7d double, engine_anomalies_7d long, oil_anomalies_7d long")
    got = feat.with_risk(df).first()["failure_risk_score"]
    assert got == pytest.approx(expected, abs=1e-12)


def test_trailing_features_match_direct_statistics(spark, small):
    tel = Layers(spark, small).telemetry_clean().cache()
    as_of = dt.date(2024, 1, 20)
    got = {r["vehicle_id"]: r for r in feat.trailing_features(tel, [as_of]).collect()}
    window = tel.where(F.col("event_date").between(F.lit(as_of - dt.timedelta(days=7)), F.lit(as_of))).collect()
    by_vehicle = {}
    for r in window:
        by_vehicle.setdefault(r["vehicle_id"], []).append(r)
    assert set(got) == set(by_vehicle)
    for vid, rows in by_vehicle.items():
        eng = [r["engine_temp_c"] for r in rows if r["engine_temp_c"] is not None]
        g = got[vid]
        if len(eng) >= 2:
            assert g["std_engine_temp_7d"] == pytest.approx(statistics.stdev(eng), rel=1e-9)
        else:
            assert g["std_engine_temp_7d"] is None
        assert g["avg_engine_temp_7d"] == pytest.approx(statistics.fmean(eng) if eng else None)
        assert g["engine_anomalies_7d"] == sum(1 for r in rows if r["engine_temp_anomaly"])
        odo = [r["odometer_km"] for r in rows if r["odometer_km"] is not None]
        if odo:
            assert g["avg_daily_mileage_30d"] == pytest.approx((max(odo) - min(odo)) / 7)


def test_backfill_equals_single_dates(spark, small):
    L = Layers(spark, small)
    dates = [dt.date(2024, 1, 10), dt.date(2024, 1, 30)]
    tel, veh, mnt = L.telemetry_clean(), L.raw.vehicles(), L.raw.maintenance()
    many = feat.prediction_features(tel, veh, mnt, dates)
    for d in dates:
        one = feat.prediction_features(tel, veh, mnt, [d])
        part = many.where(F.col("feature_date") == F.lit(d))
        assert one.exceptAll(part).count() == 0 and part.exceptAll(one).count() == 0


def test_service_history_brute_force(spark, small):
    L = Layers(spark, small)
    as_of = dt.date(2024, 1, 30)
    got = {r["vehicle_id"]: r for r in feat.service_history(L.raw.maintenance(), L.telemetry_clean(), [as_of]).collect()}
    recs = {}
    for r in L.raw.maintenance().collect():
        if r["maintenance_date"] <= as_of:
            recs.setdefault(r["maintenance_id"], r)
    per_vehicle = {}
    for r in recs.values():
        per_vehicle.setdefault(r["vehicle_id"], []).append(r)
    assert set(got) == set(per_vehicle)
    for vid, rows in per_vehicle.items():
        last = max(r["maintenance_date"] for r in rows)
        g = got[vid]
        assert g["days_since_last_maintenance"] == (as_of - last).days
        assert g["maintenance_frequency_30d"] == sum(1 for r in rows if (as_of - r["maintenance_date"]).days <= 29)
        assert g["maintenance_frequency_90d"] == sum(1 for r in rows if (as_of - r["maintenance_date"]).days <= 89)
        cost = sum(r["total_cost"] for r in rows if r["total_cost"] is not None)
        assert g["cumulative_maintenance_cost_usd"] == pytest.approx(cost)
