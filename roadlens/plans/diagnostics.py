"""Feature-table diagnostics: class balance, summaries, constant columns,
correlations with the label, duplicate keys and a training-readiness verdict.

Column summaries are one wide aggregate (five statistics per column) whose
single result row is unpivoted, so the feature table is scanned once and never
multiplied by its column count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from roadlens.operators.features import LABEL


def numeric_features(df: DataFrame, label: str = LABEL) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (DoubleType, IntegerType, LongType)) and f.name != label]


def with_int_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.withColumn("label", F.col(label).cast("int"))


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    g = with_int_label(df, label).groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    everything = Window.partitionBy()
    g = g.withColumns({"share": F.col("rows") / F.sum("rows").over(everything),
                       "_min": F.min("rows").over(everything), "_max": F.max("rows").over(everything),
                       "_classes": F.count(F.lit(1)).over(everything)})
    ratio = F.col("_min") / F.col("_max")
    grade = (F.when(F.col("_classes") < 2, "SINGLE_CLASS").when(ratio < 0.3, "SEVERE")
             .when(ratio < 0.5, "MODERATE").otherwise("BALANCED"))
    return g.select("label", "rows", "share", grade.alias("imbalance"))


def _stats_row(df: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    return df.agg(*aggs)


def describe_features(df: DataFrame, label: str = LABEL) -> DataFrame:
    cols = numeric_features(df, label)
    row = _stats_row(df, cols)
    stack = ", ".join(f"'{c}', c{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
    return row.select(F.expr(f"stack({len(cols)}, {stack}) AS (feature, count, mean, stddev, min, max)")).select(
        "feature", F.col("count").cast("long"), "mean", "stddev", "min", "max")


def constant_features(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Columns whose non-NULL values are all equal, or that have under two of them."""
    d = describe_features(df, label)
    const = (F.col("count") < 2) | (F.col("min") == F.col("max"))
    return d.where(const).select(
        "feature", F.when(F.col("count") == 0, 0).otherwise(1).cast("long").alias("distinct_values"))


def target_correlations(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Pearson r of each feature with the 0/1 label over rows where the feature is set.

    r = cov / (sd_x * sd_y) with try_divide, so a zero variance gives NULL.
    """
    cols = numeric_features(df, label)
    d = with_int_label(df, label)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        y = F.when(x.isNotNull(), F.col("label").cast("double"))
        aggs += [F.count(x).alias(f"n{i}"),
                 F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(f"r{i}")]
    row = d.agg(*aggs)
    stack = ", ".join(f"'{c}', n{i}, r{i}" for i, c in enumerate(cols))
    t = row.select(F.expr(f"stack({len(cols)}, {stack}) AS (feature, pairs, r)"))
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("r"), "feature"))
    best = F.max(F.abs("r")).over(everything)
    verdict = F.when(best.isNull() | (best < 0.1), "NONE").when(best < 0.3, "WEAK").otherwise("PREDICTIVE")
    return t.select("feature", F.col("pairs").cast("long"), "r", rank.cast("int").alias("rank"),
                    verdict.alias("verdict"))


def correlation_report(corr: DataFrame, k: int = 10) -> DataFrame:
    """Top and bottom ``k`` ranks of ``target_correlations``."""
    n = F.max("rank").over(Window.partitionBy())
    return corr.withColumn("_n", n).where((F.col("rank") <= k) | (F.col("rank") > F.col("_n") - k)).drop("_n")


def duplicate_keys(df: DataFrame) -> DataFrame:
    return df.groupBy("feature_date").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("vehicle_id").cast("long").alias("distinct_vehicles")).withColumn(
        "duplicates", F.col("rows") - F.col("distinct_vehicles"))


def training_readiness(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One verdict: EMPTY, SINGLE_CLASS, CONSTANT_FEATURES, NO_PREDICTIVE_FEATURE or READY.

    Every input of the verdict comes from one aggregate over the table.
    """
    cols = numeric_features(df, label)
    d = with_int_label(df, label)
    aggs = [F.count(F.lit(1)).cast("long").alias("rows"),
            F.countDistinct("label").cast("long").alias("classes")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        y = F.when(x.isNotNull(), F.col("label").cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(f"r{i}")]
    row = d.agg(*aggs)
    constant = sum(F.when((F.col(f"n{i}") < 2) | (F.col(f"lo{i}") == F.col(f"hi{i}")), 1).otherwise(0)
                   for i in range(len(cols)))
    max_abs_r = F.greatest(*[F.abs(F.col(f"r{i}")) for i in range(len(cols))]) if len(cols) > 1 \
        else F.abs(F.col("r0"))
    row = row.select("rows", "classes", F.lit(constant).cast("long").alias("constant_count")
                     if isinstance(constant, int) else constant.cast("long").alias("constant_count"),
                     max_abs_r.alias("max_abs_r"))
    v = (F.when(F.col("rows") == 0, "EMPTY").when(F.col("classes") < 2, "SINGLE_CLASS")
         .when(F.col("constant_count") > 0, "CONSTANT_FEATURES")
         .when(F.col("max_abs_r").isNull() | (F.col("max_abs_r") < 0.1), "NO_PREDICTIVE_FEATURE")
         .otherwise("READY"))
    return row.select("rows", "classes", "constant_count", "max_abs_r", v.alias("verdict"))
