"""Models are judged on dates after their training data, and on floors for their quality."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.config import LOGISTIC, ModelPreset
from roadlens.jobs.common import StoredLayers
from roadlens.jobs.ml import backtest_models, logistic_maintenance_model
from roadlens.operators.features import LABEL
from roadlens.plans.models import TrainingDataError
from roadlens.sources.lake import Lake, new_run_dir

FOREST = ModelPreset("forest", dict(numTrees=8, maxDepth=5, featureSubsetStrategy="sqrt"))
SPLIT = {"train_until": dt.date(2024, 1, 15), "test_from": dt.date(2024, 1, 23)}


def test_backtest(spark, data_root):
    history = StoredLayers(spark, f"{data_root}/sf0.01").feature_history()
    lake = Lake(spark, new_run_dir(spark, "lake"))
    found = backtest_models(history, lake, {("logistic", "base"): LOGISTIC, ("forest", "small"): FOREST}, **SPLIT).collect()
    sides = [history.where(F.col("feature_date") <= SPLIT["train_until"]), history.where(F.col("feature_date") >= SPLIT["test_from"])]
    for row in found:
        assert (row["train_rows"], row["test_rows"], row["test_positives"]) == (sides[0].count(), sides[1].count(), sides[1].where(LABEL).count())
        precision = row["true_positives"] / (row["true_positives"] + row["false_positives"])
        recall = row["true_positives"] / row["test_positives"]
        assert (row["precision"], row["recall"], row["f1"]) == pytest.approx((precision, recall, 2 * precision * recall / (precision + recall)))
        assert row["roc_auc"] >= 0.7
    assert [r["is_best"] for r in sorted(found, key=lambda r: -r["f1"])] == [True, False]
    assert lake.read("ml", "backtests").where("parameters like '%numTrees%'").count() == 1


def test_backtest_without_both_classes_writes_nothing(spark, small):
    history = StoredLayers(spark, small).feature_history().withColumn(LABEL, F.lit(True))
    lake = Lake(spark, new_run_dir(spark, "lake"))
    for rows in (history, history.limit(0)):
        with pytest.raises(TrainingDataError):
            backtest_models(rows, lake, {("logistic", "base"): LOGISTIC}, **SPLIT)
    assert not lake.exists("ml", "backtests")


def test_logistic_model_reaches_its_floor(spark, data_root):
    scored = logistic_maintenance_model(spark, f"{data_root}/sf0.01").where("is_test")
    hits, errors = scored.agg(F.count_if(F.col(LABEL) & (F.col("prediction") == 1)),
                              F.count_if(F.col(LABEL).cast("int") != F.col("prediction"))).first()
    assert 2 * hits / (2 * hits + errors) >= 0.6
