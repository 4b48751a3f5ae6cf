"""Maintenance classifiers on MLlib: split, scale, fit, score, explain, save.

The training data stays distributed end to end: features are assembled into a
vector column, standardised with statistics of the training rows only, and
each classifier is fitted as one ``PipelineModel`` (assembler, scaler,
classifier) that is saved whole, so scoring after a reload uses the same
scaling.
"""

from __future__ import annotations

import json
import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.config import BOOSTED_TUNED, FOREST_TUNED, LOGISTIC, SEED, ModelPreset
from roadlens.operators.features import LABEL, MODEL_FEATURES

log = logging.getLogger(__name__)

KEY = ["feature_date", "vehicle_id"]
SCORED_COLUMNS = ["feature_date", "vehicle_id", LABEL, "is_test", "prediction", "probability"]
HASH_BUCKET_BITS = 16


class TrainingDataError(ValueError):
    """The training rows cannot train a classifier (empty or a single class)."""


def prepare(features: DataFrame, cols=MODEL_FEATURES) -> DataFrame:
    """NULL features become 0 and the label an int ``label`` column."""
    d = features.fillna(0, subset=list(cols))
    return d.withColumn("label", F.col(LABEL).cast("int"))


def stratified_split(df: DataFrame, test_share: float = 0.2, seed: int = SEED,
                     label: str = LABEL, key=KEY) -> DataFrame:
    """Adds ``is_test``: round(test_share x class rows) test rows per class (halves up).

    Rows are ordered inside their class by a seeded hash of the row key, so the
    split depends only on the seed and the keys. To find each class's k-th row
    without sorting the class in one task, hashes are histogrammed on their top
    bits, the bucket holding the k-th row is located from the small histogram,
    and only that one bucket is ranked row by row.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    d = df.withColumns({"_h": h, "_hb": F.shiftright(h, 64 - HASH_BUCKET_BITS)})
    hist = d.groupBy(label, "_hb").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_hb").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumns({"_cum": F.sum("_n").over(w), "_tot": F.sum("_n").over(Window.partitionBy(label))})
    hist = hist.withColumn("_k", F.floor(F.col("_tot") * test_share + 0.5))
    # The boundary bucket of each class: one row per label value.
    cut = hist.where((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))).select(
        label, F.col("_hb").alias("_cut_hb"), (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_need"))
    j = d.join(F.broadcast(cut), label, "left")
    decided = j.where(F.col("_cut_hb").isNull() | (F.col("_hb") != F.col("_cut_hb"))).withColumn(
        "is_test", F.coalesce(F.col("_hb") < F.col("_cut_hb"), F.lit(False)))
    edge = j.where(F.col("_hb") == F.col("_cut_hb"))
    rank = F.row_number().over(Window.partitionBy(label, "_hb").orderBy("_h", *key))
    edge = edge.withColumn("is_test", rank <= F.col("_need"))
    return decided.unionByName(edge).drop("_h", "_hb", "_cut_hb", "_need")


def check_training_rows(train: DataFrame, min_share: float = 0.1) -> dict:
    """Fail on empty or one-class training rows; warn on a small minority class."""
    counts = {int(r["label"]): int(r["n"]) for r in
              train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    if total == 0:
        raise TrainingDataError("no training rows")
    if len(counts) < 2:
        raise TrainingDataError(f"training rows hold a single class: {counts}")
    share = min(counts.values()) / total
    if share < min_share:
        log.warning("minority class share %.3f is below %.2f", share, min_share)
    return counts


def _classifier(preset: ModelPreset, n_train: int, counts: dict):
    p = dict(preset.params)
    if preset.kind == "logistic":
        # L2 penalty of strength 1 / n on standardised features, as in a C = 1 fit.
        return LogisticRegression(featuresCol="scaled", labelCol="label", maxIter=p.get("maxIter", 1000),
                                  regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                                  standardization=False, fitIntercept=True)
    if preset.kind == "forest":
        weighted = p.pop("weighted", False)
        rf = RandomForestClassifier(featuresCol="scaled", labelCol="label", seed=SEED, **p)
        if weighted:
            rf.setWeightCol("weight")
        return rf
    if preset.kind == "boosted":
        return GBTClassifier(featuresCol="scaled", labelCol="label", seed=SEED, **p)
    raise ValueError(preset.kind)


def class_weights(df: DataFrame, counts: dict) -> DataFrame:
    """Rows weighted n / (2 x rows of their class)."""
    n = sum(counts.values())
    w = F.lit(None).cast("double")
    for c, k in counts.items():
        w = F.when(F.col("label") == c, F.lit(n / (2.0 * k))).otherwise(w)
    return df.withColumn("weight", w)


def fit(train: DataFrame, preset: ModelPreset, cols=MODEL_FEATURES) -> PipelineModel:
    """Fit assembler + scaler (training rows only) + classifier as one pipeline."""
    counts = check_training_rows(train)
    n = sum(counts.values())
    stages = [VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="keep"),
              StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
              _classifier(preset, n, counts)]
    data = class_weights(train, counts) if preset.params.get("weighted") else train
    return Pipeline(stages=stages).fit(data)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds probability (of class 1) and prediction = probability >= 0.5."""
    out = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return out.withColumn("probability", p).withColumn(
        "prediction", F.when(F.col("probability") >= 0.5, 1).otherwise(0))


def feature_importance(model: PipelineModel, name: str, cols=MODEL_FEATURES) -> list[tuple]:
    """(model, feature, importance) rows: tree impurity importance or |coefficient|."""
    clf = model.stages[-1]
    if hasattr(clf, "featureImportances"):
        values = clf.featureImportances.toArray().tolist()
    else:
        values = [abs(v) for v in clf.coefficients.toArray().tolist()]
    return [(name, c, float(v)) for c, v in zip(cols, values)]


def importance_frame(spark, rows: list[tuple]) -> DataFrame:
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), "feature"))
    return df.withColumn("rank", rank.cast("int"))


def preset_record(preset: ModelPreset) -> str:
    return json.dumps({"kind": preset.kind, **preset.params}, sort_keys=True)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


PRESETS = {"logistic": LOGISTIC, "forest": FOREST_TUNED, "boosted": BOOSTED_TUNED}


def is_finite(x) -> bool:
    return x is not None and not (isinstance(x, float) and math.isnan(x))
