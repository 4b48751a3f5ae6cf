"""Dashboard decision rules on hand-made snapshot rows, bounds and NULLs included."""

import pytest

from roadlens.plans import decisions as D
from roadlens.sources.schemas import FLEET_SNAPSHOT


def snap(spark, rows):
    full = [(vid, age, km, eng, oil, bat, days, 40.7, -74.0, cost, 0.5, health)
            for vid, age, km, eng, oil, bat, days, cost, health in rows]
    return spark.createDataFrame(full, FLEET_SNAPSHOT)


def test_what_if_worked_example(spark):
    df = snap(spark, [("V1", 5, 150000, 95.0, 35.0, 12.5, 45, 100, 0.5)])
    r = D.what_if_assessment(df).first()
    assert r["risk_score"] == pytest.approx(0.295)
    assert r["risk_level"] == "Low" and r["flagged"] is False and r["estimated_cost"] is None
    assert r["confidence_pct"] == pytest.approx(80.5)


def test_what_if_null_input_gives_nulls(spark):
    df = snap(spark, [("V1", 5, 150000, None, 35.0, 12.5, 45, 100, 0.5)])
    r = D.what_if_assessment(df).first()
    assert all(r[c] is None for c in ("risk_score", "risk_level", "flagged", "estimated_cost", "confidence_pct"))


def test_tiers_histogram_and_actions(spark):
    df = snap(spark, [
        ("A", 1, 1000, 101.0, 24.0, 11.9, 61, 1000, 0.0),    # risk 1: Critical, last bin, four actions
        ("B", 1, 1000, 90.0, 40.0, 12.6, 10, 500, 0.15),     # exactly 0.15: High
        ("C", 1, 1000, 90.0, 40.0, 12.6, 10, 500, 0.6),      # Low; risk 0.4 not flagged
        ("D", 1, 1000, None, None, None, None, 700, None),   # NULL health: no tier, not flagged
        ("E", 1, 1000, 90.0, 40.0, 12.6, 10, 300, 0.3),      # High, flagged, fallback action
    ])
    tiers = {r["vehicle_id"]: r for r in D.risk_tiers(df).collect()}
    assert tiers["A"]["risk_tier"] == "Critical" and tiers["B"]["risk_tier"] == "High"
    assert tiers["C"]["risk_tier"] == "Low" and tiers["D"]["risk_tier"] is None
    assert tiers["D"]["will_require_maintenance"] == 0
    hist = {r["bin"]: r["vehicles"] for r in D.risk_histogram(df).collect()}
    assert len(hist) == 30 and hist[29] == 1 and sum(hist.values()) == 4
    acts = {(r["vehicle_id"], r["seq"]): r["action"] for r in D.recommend_actions(df).collect()}
    assert [acts[("A", i)] for i in range(1, 5)] == [
        "Check engine cooling system", "Inspect oil pump and oil level",
        "Test battery and charging system", "Perform routine maintenance check"]
    assert acts[("E", 1)] == "Perform general inspection"
    assert ("C", 1) not in acts and ("D", 1) not in acts
    k = D.headline_kpis(df).first()
    assert (k["total_vehicles"], k["flagged_vehicles"]) == (5, 3)
    dist = {r["priority"]: r["vehicles"] for r in D.priority_distribution(df).collect()}
    assert dist == {"Immediate": 1, "Scheduled": 1, "Urgent": 1}
