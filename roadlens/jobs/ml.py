"""Model jobs: split, fit, evaluate, choose, save and score; feature diagnostics.

Training data is the feature history written once to the lake and read back,
so iterative MLlib fits scan stored Parquet instead of re-running the feature
plan on every pass.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.config import BOOSTED_BASE, BOOSTED_TUNED, FOREST_BASE, FOREST_TUNED, LOGISTIC, Costs, ModelPreset
from roadlens.jobs.common import DEFAULT_RUN, RunParams, StoredLayers
from roadlens.operators.features import FEATURE_TABLE_COLUMNS, LABEL
from roadlens.plans import diagnostics as DG
from roadlens.plans import evaluation as E
from roadlens.plans import models as M
from roadlens.sources.lake import Lake, lasting_lake


def training_table(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """The feature history of the run's dates with the seeded split, stored once for the same input files."""
    L = StoredLayers(spark, data_dir, run)
    return L.table("training-rows", L.FEATURE_SOURCES, (run.span_start, run.span_end),
                   lambda: M.stratified_split(L.feature_history()))


def model_rows(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Training table with NULL features as 0 and an int label, ready for fitting."""
    return M.prepare(training_table(spark, data_dir, run))


def stratified_split(spark, data_dir, run: RunParams = DEFAULT_RUN):
    t = training_table(spark, data_dir, run)
    return t.select("feature_date", "vehicle_id", LABEL, "is_test")


def _fit_and_score(spark, data_dir, kind: str, run: RunParams = DEFAULT_RUN, lake: Lake | None = None):
    lake = lake or lasting_lake(spark, data_dir)
    t = model_rows(spark, data_dir, run)
    model = M.fit(t.where(~F.col("is_test")), M.PRESETS[kind])
    M.save_model(model, lake.path("models", kind))
    return model, M.score(model, t)


def _scored_columns(scored: DataFrame) -> DataFrame:
    return scored.select(*M.SCORED_COLUMNS)


def logistic_maintenance_model(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return _scored_columns(_fit_and_score(spark, data_dir, "logistic", run)[1])


def forest_maintenance_model(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return _scored_columns(_fit_and_score(spark, data_dir, "forest", run)[1])


def boosted_maintenance_model(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return _scored_columns(_fit_and_score(spark, data_dir, "boosted", run)[1])


def maintenance_model_training(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Fit all three classifiers on one split, evaluate on test rows, mark and save the best."""
    lake = lasting_lake(spark, data_dir)
    M.check_training_rows(M.prepare(StoredLayers(spark, data_dir, run).feature_history()))  # before anything is stored
    t = model_rows(spark, data_dir, run)
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    scored_tests, importances, params = [], [], []
    for kind in E.MODEL_ORDER:
        model = M.fit(t.where(~F.col("is_test")), M.PRESETS[kind])
        M.save_model(model, lake.path("models", kind))
        s = M.score(model, t.where(F.col("is_test")))
        scored_tests.append(s.select(F.lit(kind).alias("model"), "label", "prediction", "probability"))
        importances += M.feature_importance(model, kind)
        params.append((kind, M.preset_record(M.PRESETS[kind])))
    scored = scored_tests[0].unionByName(scored_tests[1]).unionByName(scored_tests[2])
    scored = lake.materialize(scored, "test-scores")
    result = lake.materialize(E.compare_models(scored), "compare")
    best = result.where("is_best").collect()[0]["model"]
    stamp = F.lit(run_id).alias("run_id")
    lake.append(result.select(stamp, "*"), "ml", "run_metrics")
    lake.append(E.confusion_counts(scored, ["model"]).select(stamp, "*"), "ml", "run_confusion")
    lake.append(M.importance_frame(spark, importances).select(stamp, "*"), "ml", "run_importances")
    lake.append(spark.createDataFrame(params, "model string, params string").select(stamp, "*"), "ml", "run_params")
    M.save_model(M.load_model(lake.path("models", best)), lake.path("models", "best"))
    lake.replace(spark.createDataFrame([(run_id, best, json.dumps({"chosen_by": "f1"}))],
                                       "run_id string, model string, note string"), "ml", "best_model")
    return result


def backtest_models(features: DataFrame, lake: Lake, candidates: dict[tuple[str, str], ModelPreset], train_until: dt.date,
                    test_from: dt.date) -> DataFrame:
    """Train each candidate on past dates and test it on later ones, as it would be used.

    ``candidates`` maps (model, preset name) to a preset; the order settles ties for the best. Dates
    between the two bounds are left out, so no reading is in the trailing window of both sides. Parameters and
    metrics are added to the table ``ml.backtests``; nothing is written if training rows are missing or of one class.
    """
    day, rows = F.col("feature_date"), M.prepare(features)
    train, test = rows.where(day <= F.lit(train_until)), rows.where(day >= F.lit(test_from))
    classes = M.check_training_rows(train)
    scored = []
    for (model, preset), settings in candidates.items():
        result = M.score(M.fit(train, settings), test)
        scored.append(result.select(F.lit(model).alias("model"), F.lit(preset).alias("preset"), "label", "prediction", "probability"))
    scored = lake.materialize(reduce(DataFrame.unionByName, scored), "backtest-scores")
    by = ["model", "preset"]
    areas = E.roc_auc(scored, by).select(*by, "roc_auc")
    order = lake.spark.createDataFrame([(*name, i, M.preset_record(p)) for i, (name, p) in enumerate(candidates.items())],
                                       "model string, preset string, place int, parameters string")
    known = order.join(E.confusion_counts(scored, by), by, "left").fillna(0).join(areas, by, "left")
    best = F.row_number().over(Window.orderBy(F.desc("f1"), "place")) == 1  # one row per candidate
    found = (known.select(*by, "place", "parameters", F.lit(sum(classes.values())).cast("long").alias("train_rows"),
                          (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_rows"),
                          (F.col("fn") + F.col("tp")).alias("test_positives"), F.col("tp").alias("true_positives"),
                          F.col("fp").alias("false_positives"), *E.metric_columns()[1:], "roc_auc")
             .withColumn("is_best", best))
    found = lake.materialize(found, "backtest")
    lake.append(found.select(F.current_timestamp().alias("run_time"), F.lit(train_until).alias("train_until"),
                             F.lit(test_from).alias("test_from"), "*"), "ml", "backtests")
    return found.drop("place", "parameters")


def maintenance_model_backtest(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Which model and preset would have predicted the last week's maintenance best?"""
    candidates = {("logistic", "base"): LOGISTIC, ("forest", "base"): FOREST_BASE, ("forest", "tuned"): FOREST_TUNED,
                  ("boosted", "base"): BOOSTED_BASE, ("boosted", "tuned"): BOOSTED_TUNED}
    return backtest_models(StoredLayers(spark, data_dir, run).feature_history(), lasting_lake(spark, data_dir), candidates,
                           train_until=dt.date(2024, 1, 15), test_from=dt.date(2024, 1, 23))


def feature_importance(spark, data_dir, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Importance of the 26 features in each of the three fitted models, ranked."""
    lake = lasting_lake(spark, data_dir)
    rows = []
    for kind in E.MODEL_ORDER:
        model, _ = _fit_and_score(spark, data_dir, kind, run, lake)
        rows += M.feature_importance(model, kind)
    return M.importance_frame(spark, rows)


def maintenance_batch_scoring(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Score as_of feature rows with the saved best model and store predictions with actions."""
    lake = lasting_lake(spark, data_dir)
    if not lake.exists("ml", "best_model"):
        maintenance_model_training(spark, data_dir, run)
    model = M.load_model(lake.path("models", "best"))
    feats = M.prepare(StoredLayers(spark, data_dir, run).features())
    scored = E.prediction_actions(M.score(model, feats))
    out = scored.select("feature_date", "vehicle_id", "prediction", "probability", "confidence",
                        "total_anomaly_count", "action")
    lake.replace_partitions(out, "gold", "maintenance_predictions", ["feature_date"])
    return lake.read("gold", "maintenance_predictions").where(F.col("feature_date") == F.lit(run.as_of)).select(
        "feature_date", "vehicle_id", "prediction", "probability", "confidence", "total_anomaly_count", "action")


# -- evaluation over the rule stand-in scores ------------------------------

def _stand_in(spark, data_dir, run) -> DataFrame:
    hist = training_table(spark, data_dir, run)
    return E.stand_in_scores(hist.select(*FEATURE_TABLE_COLUMNS))


def binary_metrics(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return E.binary_metrics(_stand_in(spark, data_dir, run))


def confusion_matrix(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return E.confusion_matrix(_stand_in(spark, data_dir, run))


def classification_report(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return E.classification_report(_stand_in(spark, data_dir, run))


def roc_curve(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return E.roc_curve(_stand_in(spark, data_dir, run))


def roc_auc(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return E.roc_auc(_stand_in(spark, data_dir, run))


def roc_auc_binned(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return E.roc_auc_binned(_stand_in(spark, data_dir, run))


def compare_models(spark, data_dir, run: RunParams = DEFAULT_RUN):
    """Rule scorers on the test rows: logistic = failure risk, forest = anomaly score, boosted = their mean."""
    t = training_table(spark, data_dir, run).where(F.col("is_test"))
    scorers = {"logistic": F.col("failure_risk_score"), "forest": F.col("anomaly_score"),
               "boosted": (F.col("failure_risk_score") + F.col("anomaly_score")) / 2}
    parts = [t.select(F.lit(k).alias("model"), F.col(LABEL).cast("int").alias("label"), p.alias("probability"))
             for k, p in scorers.items()]
    s = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn(
        "prediction", F.when(F.col("probability") >= 0.5, 1).otherwise(0))
    return E.compare_models(s)


def business_impact(spark, data_dir, run: RunParams = DEFAULT_RUN, costs: Costs = Costs()):
    feats = StoredLayers(spark, data_dir, run).features()
    recall = E.binary_metrics(_stand_in(spark, data_dir, run)).select("recall")
    return E.business_impact(feats, recall, costs)


def prediction_actions(spark, data_dir, run: RunParams = DEFAULT_RUN):
    s = _stand_in(spark, data_dir, run).where(F.col("feature_date") == F.lit(run.as_of))
    return E.prediction_actions(s).select("feature_date", "vehicle_id", "prediction", "confidence",
                                          "total_anomaly_count", "action")


# -- diagnostics ------------------------------------------------------------

def _history(spark, data_dir, run) -> DataFrame:
    return training_table(spark, data_dir, run).select(*FEATURE_TABLE_COLUMNS)


def class_balance(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return DG.class_balance(_history(spark, data_dir, run))


def describe_features(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return DG.describe_features(_history(spark, data_dir, run))


def constant_features(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return DG.constant_features(_history(spark, data_dir, run))


def target_correlations(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return DG.target_correlations(_history(spark, data_dir, run))


def duplicate_keys(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return DG.duplicate_keys(_history(spark, data_dir, run))


def training_readiness(spark, data_dir, run: RunParams = DEFAULT_RUN):
    return DG.training_readiness(_history(spark, data_dir, run))

