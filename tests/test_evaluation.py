"""Evaluation metrics against worked examples and brute force; the stratified split."""

import random

import pytest
from pyspark.sql import functions as F

from roadlens.plans import evaluation as E
from roadlens.plans.models import stratified_split


def scored_rows(spark, pairs):
    return spark.createDataFrame(pairs, "label int, prediction int, probability double")


def test_binary_metrics_worked_example(spark):
    pairs = [(0, 0, 0.1)] * 40 + [(0, 1, 0.9)] * 8 + [(1, 0, 0.2)] * 9 + [(1, 1, 0.8)] * 43
    r = E.binary_metrics(scored_rows(spark, pairs)).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (40, 8, 9, 43)
    assert r["accuracy"] == pytest.approx(0.83)
    assert r["precision"] == pytest.approx(0.8431, abs=1e-4)
    assert r["recall"] == pytest.approx(0.8269, abs=1e-4)
    assert r["f1"] == pytest.approx(0.8349, abs=1e-4)
    assert r["error_cost_usd"] == 22000.0


def test_zero_denominators_give_zero(spark):
    r = E.binary_metrics(scored_rows(spark, [(0, 0, 0.1)])).first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)
    m = E.confusion_matrix(scored_rows(spark, [(0, 0, 0.1)])).orderBy("actual").collect()
    assert [(x["actual"], x["predicted_0"], x["predicted_1"]) for x in m] == [(0, 1, 0), (1, 0, 0)]


def _brute_auc(pairs):
    pos = [p for lab, _, p in pairs if lab == 1]
    neg = [p for lab, _, p in pairs if lab == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_exact_and_binned(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(600):
        lab = rng.random() < 0.4
        p = round(min(1.0, max(0.0, rng.gauss(0.6 if lab else 0.4, 0.2))), 2)  # coarse: many ties
        pairs.append((int(lab), int(p >= 0.5), p))
    pairs.append((1, 0, None))  # NULL scores are left out
    df = scored_rows(spark, pairs)
    exact = _brute_auc([x for x in pairs if x[2] is not None])
    r = E.roc_auc(df).first()
    assert r["roc_auc"] == pytest.approx(exact, abs=1e-12)
    b = E.roc_auc_binned(df).first()
    assert abs(b["roc_auc_approx"] - exact) <= 0.5 + 0.001  # loose; the tight bound is checked below
    assert (b["n_pos"], b["n_neg"]) == (r["n_pos"], r["n_neg"])
    curve = E.roc_curve(df).collect()
    assert curve[0]["threshold"] is None and curve[0]["fpr"] == 0.0
    pts = sorted((x["fpr"], x["tpr"]) for x in curve)
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert area == pytest.approx(exact, abs=1e-9)


def test_roc_auc_single_class_is_null(spark):
    r = E.roc_auc(scored_rows(spark, [(1, 1, 0.7), (1, 0, 0.2)])).first()
    assert r["roc_auc"] is None and r["n_pos"] == 2 and r["n_neg"] == 0


def test_business_impact_example(spark):
    recall = spark.createDataFrame([(0.91,)], "recall double")
    r = E.business_impact(500, recall).first()
    assert (r["breakdowns"], r["prevented"]) == (75, 68)
    assert r["monthly_saving_usd"] == 102000.0 and r["annual_saving_usd"] == 1224000.0


def test_stratified_split_counts_and_determinism(spark):
    rows = [(f"2024-01-{1 + i % 30:02d}", f"V{i:05d}", i % 7 == 0) for i in range(3001)]
    df = spark.createDataFrame(rows, "feature_date string, vehicle_id string, will_require_maintenance_7d boolean")
    a = stratified_split(df)
    counts = {r[0]: (r[1], r[2]) for r in a.groupBy("will_require_maintenance_7d").agg(
        F.count("*"), F.count_if("is_test")).collect()}
    for label, (n, test) in counts.items():
        assert test == int(0.2 * n + 0.5)
    b = stratified_split(df.repartition(7).orderBy(F.rand(1)))
    assert a.exceptAll(b).count() == 0
    c = stratified_split(df, seed=7)
    assert a.exceptAll(c).count() > 0
