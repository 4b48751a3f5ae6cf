"""Classifier evaluation over any scored table (label, prediction, probability).

All metrics are DataFrame aggregates, so they work on scored tables of any
size. The exact ROC curve and area need running totals over distinct scores;
those are computed as a distributed prefix sum (cut the distinct scores into
slices, total each slice, offset by the totals of higher slices), so
no single task has to sort every score. ``roc_auc_binned`` is the bounded
approximation for very large inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.config import Costs
from roadlens.functions.numeric import count_true, div, div0

MODEL_ORDER = ["logistic", "forest", "boosted"]


def stand_in_scores(features: DataFrame) -> DataFrame:
    """A rule scorer over the feature table: probability = anomaly + failure risk, capped at 1."""
    p = F.least(F.lit(1.0), F.col("anomaly_score") + F.col("failure_risk_score"))
    return features.select("feature_date", "vehicle_id", "total_anomaly_count",
                           F.col("will_require_maintenance_7d").cast("int").alias("label"),
                           F.when(p >= 0.5, 1).otherwise(0).alias("prediction"), p.alias("probability"))


def confusion_counts(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    lab, pred = F.col("label"), F.col("prediction")
    return scored.groupBy(*by).agg(
        F.count_if((lab == 0) & (pred == 0)).cast("long").alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).cast("long").alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).cast("long").alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).cast("long").alias("tp"))


def metric_columns() -> list[F.Column]:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p = div0(tp, tp + fp)
    rc = div0(tp, tp + fn)
    return [div0(tp + tn, tn + fp + fn + tp).alias("accuracy"), p.alias("precision"),
            rc.alias("recall"), div0(2 * p * rc, p + rc).alias("f1")]


def binary_metrics(scored: DataFrame, costs: Costs = Costs()) -> DataFrame:
    c = confusion_counts(scored)
    return c.select("tn", "fp", "fn", "tp", *metric_columns(),
                    (costs.false_positive_usd * F.col("fp") + costs.false_negative_usd * F.col("fn"))
                    .cast("double").alias("error_cost_usd"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Rows are the actual class (0 and 1 always present), columns the predicted one."""
    c = confusion_counts(scored)
    return c.select(F.inline(F.array(
        F.struct(F.lit(0).alias("actual"), F.col("tn").alias("predicted_0"), F.col("fp").alias("predicted_1")),
        F.struct(F.lit(1).alias("actual"), F.col("fn").alias("predicted_0"), F.col("tp").alias("predicted_1")))))


def classification_report(scored: DataFrame) -> DataFrame:
    c = confusion_counts(scored)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    p0, r0 = div0(tn, tn + fn), div0(tn, tn + fp)
    p1, r1 = div0(tp, tp + fp), div0(tp, tp + fn)
    f0, f1 = div0(2 * p0 * r0, p0 + r0), div0(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, fn + tp
    n = s0 + s1
    rows = [
        ("0", p0, r0, f0, s0), ("1", p1, r1, f1, s1),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        ("weighted avg", div0(p0 * s0 + p1 * s1, n), div0(r0 * s0 + r1 * s1, n), div0(f0 * s0 + f1 * s1, n), n),
    ]
    structs = [F.struct(F.lit(k).alias("label_class"), p.cast("double").alias("precision"),
                        rc.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support")) for k, p, rc, f, s in rows]
    return c.select(F.inline(F.array(*structs)))


def score_counts(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Positives and negatives per distinct probability (NULL probabilities left out)."""
    by = by or []
    return scored.where(F.col("probability").isNotNull()).groupBy(*by, "probability").agg(
        F.count_if(F.col("label") == 1).cast("long").alias("pos"),
        F.count_if(F.col("label") == 0).cast("long").alias("neg"))


def _descending_running_totals(counts: DataFrame, by: list[str]) -> DataFrame:
    """Adds cum_pos and cum_neg: totals over scores >= this one, within ``by``.

    Distinct scores are cut into slices between fixed bounds, fetched once, so a
    score is in the same slice wherever the plan uses it. Slice totals, offset by
    all slices of higher scores, turn per-slice running sums into global ones.
    """
    n_parts = max(1, counts.sparkSession.sparkContext.defaultParallelism)
    bounds = counts.agg(F.percentile_approx("probability", [i / n_parts for i in range(n_parts)])).first()[0] or []
    above = [F.when(F.col("probability") <= b, 1).otherwise(0) for b in sorted(set(bounds))]
    sliced = counts.withColumn("_slice", reduce(lambda a, b: a + b, above, F.lit(0)))
    in_slice = Window.partitionBy(*by, "_slice").orderBy(F.desc("probability")).rowsBetween(
        Window.unboundedPreceding, 0)
    sliced = sliced.withColumns({"_cp": F.sum("pos").over(in_slice), "_cn": F.sum("neg").over(in_slice)})
    totals = sliced.groupBy(*by, "_slice").agg(F.sum("pos").alias("_sp"), F.sum("neg").alias("_sn"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_slice",
                            F.coalesce(F.sum("_sp").over(before), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_sn").over(before), F.lit(0)).alias("_on"))
    j = sliced.join(offsets, [*by, "_slice"])
    return j.withColumns({"cum_pos": F.col("_cp") + F.col("_op"), "cum_neg": F.col("_cn") + F.col("_on")}).drop(
        "_slice", "_cp", "_cn", "_op", "_on")


def roc_curve(scored: DataFrame) -> DataFrame:
    counts = score_counts(scored)
    tot = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    run = _descending_running_totals(counts, [])
    # The class totals are one row, attached to every score by a constant key.
    one = F.lit(1).alias("_one")
    j = run.select("*", one).join(F.broadcast(tot.select("*", one)), "_one").drop("_one")
    pts = j.select(F.col("probability").alias("threshold"),
                   F.try_divide(F.col("cum_neg").cast("double"), F.col("N")).alias("fpr"),
                   F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("tpr"))
    start = scored.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                                F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def _auc_from_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """Mann-Whitney area: per score, negatives x (positives above + half the tied)."""
    run = _descending_running_totals(counts, by)
    term = F.col("neg") * ((F.col("cum_pos") - F.col("pos")) + 0.5 * F.col("pos"))
    g = run.groupBy(*by).agg(F.sum(term).alias("_w"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_w") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return g.select(*by, auc.alias("roc_auc"), F.col("n_pos").cast("long"), F.col("n_neg").cast("long"))


def roc_auc(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve (ties count one half); NULL if a class is absent."""
    by = by or []
    out = _auc_from_counts(score_counts(scored, by), by)
    if by:
        return out
    # Always one row, also for an empty input.
    empty = scored.sparkSession.range(1).select(F.lit(None).cast("double").alias("roc_auc"),
                                                F.lit(0).cast("long").alias("n_pos"),
                                                F.lit(0).cast("long").alias("n_neg"))
    return out.unionByName(empty).agg(F.first("roc_auc", ignorenulls=True).alias("roc_auc"),
                                      F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"))


def roc_auc_binned(scored: DataFrame, bins: int = 10000) -> DataFrame:
    """Approximate area from equal-width score bins; error <= tied-bin pair share."""
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("double")
    binned = scored.where(F.col("probability").isNotNull()).select("label", b.alias("probability"))
    counts = score_counts(binned)
    # At most ``bins`` rows: one task can total them.
    w = Window.orderBy(F.desc("probability")).rowsBetween(Window.unboundedPreceding, 0)
    run = counts.withColumn("cum_pos", F.sum("pos").over(w))
    term = F.col("neg") * ((F.col("cum_pos") - F.col("pos")) + 0.5 * F.col("pos"))
    g = run.agg(F.sum(term).alias("_w"), F.coalesce(F.sum("pos"), F.lit(0)).alias("n_pos"),
                F.coalesce(F.sum("neg"), F.lit(0)).alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_w") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return g.select(auc.alias("roc_auc_approx"), F.col("n_pos").cast("long"), F.col("n_neg").cast("long"))


def compare_models(scored: DataFrame) -> DataFrame:
    """Five test metrics per model; is_best = highest F1, ties to logistic, forest, boosted."""
    c = confusion_counts(scored, ["model"])
    m = c.select("model", *metric_columns())
    auc = roc_auc(scored, ["model"]).select("model", "roc_auc")
    j = m.join(auc, "model", "left")
    order = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in MODEL_ORDER]), F.col("model")),
                       F.lit(len(MODEL_ORDER) + 1))
    best = F.row_number().over(Window.orderBy(F.desc("f1"), order, "model")) == 1
    return j.select("model", "accuracy", "precision", "recall", "f1", "roc_auc", best.alias("is_best"))


def business_impact(vehicles: int | DataFrame, recall_row: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Savings from preventing breakdowns at the chosen model's recall."""
    if isinstance(vehicles, DataFrame):
        base = vehicles.agg(F.count(F.lit(1)).cast("long").alias("vehicles"))
    else:
        base = recall_row.sparkSession.range(1).select(F.lit(vehicles).cast("long").alias("vehicles"))
    # Two one-row tables side by side, through a constant key.
    one = F.lit(1).alias("_one")
    j = base.select("*", one).join(F.broadcast(recall_row.select("recall", one)), "_one").drop("_one")
    b = F.floor(F.col("vehicles") * costs.breakdown_rate).cast("long")
    d = j.withColumn("breakdowns", b)
    d = d.withColumn("prevented", F.floor(F.col("breakdowns") * F.col("recall")).cast("long"))
    without = F.col("breakdowns") * costs.reactive_usd
    with_ = F.col("prevented") * costs.preventive_usd + (F.col("breakdowns") - F.col("prevented")) * costs.reactive_usd
    d = d.withColumns({"cost_without_usd": without.cast("double"), "cost_with_usd": with_.cast("double")})
    d = d.withColumn("monthly_saving_usd", F.col("cost_without_usd") - F.col("cost_with_usd"))
    return d.select(
        "vehicles", "breakdowns", "prevented", "cost_without_usd", "cost_with_usd", "monthly_saving_usd",
        (F.col("monthly_saving_usd") * 12).alias("annual_saving_usd"),
        F.when(F.col("breakdowns") > 0, 100.0 * F.col("monthly_saving_usd") / F.col("cost_without_usd")).alias("saving_pct"),
        F.when(F.col("breakdowns") > 0, F.col("prevented") / F.col("breakdowns")).alias("reduction_rate"))


def prediction_actions(scored: DataFrame) -> DataFrame:
    """Action per scored vehicle from prediction, confidence and recent anomalies."""
    p, prob = F.col("prediction"), F.col("probability")
    conf = F.when(p == 1, prob).otherwise(1 - prob)
    d = scored.withColumn("confidence", conf)
    action = (F.when((p == 1) & (F.col("confidence") > 0.8), "SERVICE_WITHIN_24H")
              .when((p == 1) & (F.col("confidence") > 0.6), "SERVICE_WITHIN_3D")
              .when((p == 0) & (F.col("total_anomaly_count") > 5), "MONITOR")
              .otherwise("NORMAL"))
    return d.withColumn("action", action)


def warning_backtest(features: DataFrame, logs: DataFrame, days: int = 7) -> DataFrame:
    """How many warnings of each feature date were followed by an unplanned service within ``days``.

    Each unplanned service marks the dates it could have been warned of, so the
    records meet the features by plain equality.
    """
    marked = (logs.where(F.col("maintenance_type").isin("CORRECTIVE", "EMERGENCY"))
              .select("vehicle_id", F.explode(F.sequence(F.date_sub("maintenance_date", days),
                                                         F.date_sub("maintenance_date", 1))).alias("feature_date"))
              .distinct().withColumn("_came", F.lit(True)))
    warned, came = F.col("will_require_maintenance_7d").cast("boolean"), F.col("_came")
    counted = features.join(marked, ["vehicle_id", "feature_date"], "left").groupBy("feature_date").agg(
        F.count(F.lit(1)).alias("vehicles"), count_true(warned).alias("warnings"),
        count_true(came).alias("unplanned_services"), count_true(warned & came).alias("hits"))
    return counted.select("*", div("hits", "warnings").alias("precision"), div("hits", "unplanned_services").alias("recall"))
