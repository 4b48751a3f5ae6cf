"""Cuts of a column into parts of equal row counts, and keys that interleave several columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.sources.lake import new_run_dir


def cut_values(rows: DataFrame, column: str, parts: int) -> list:
    """The ``parts - 1`` values of a column, of any ordered type, that part its rows into equal counts.

    The k-th cut is the smallest value that k of the ``parts`` shares of all rows don't exceed; a frequent
    value is repeated. Distinct values are counted first and summed up in ranges, one per task, so
    no task sees them all. NULLs are left out; without rows there are no cuts.
    """
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, "value-counts")
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    # Stored, as each run of a range partitioning may choose other ranges.
    counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    totals = counts.groupBy("range").agg(F.sum("n").alias("held")).select(
        "range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"), F.sum("held").over(Window.partitionBy()).alias("all"))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    summed = counts.join(totals, "range").select("value", "all", reached.alias("reached"))
    cuts = summed.agg(*(F.min(F.when(F.col("reached") * parts >= F.col("all") * k, F.col("value"))).alias(f"c{k}")
                        for k in range(1, parts))).first()
    return [c for c in cuts if c is not None]


def part_of(column: Column, cuts: list) -> Column:
    """The number of cuts that a value exceeds, 0 for a NULL."""
    return reduce(lambda a, b: a + b, (F.coalesce((column > F.lit(c)).cast("int"), F.lit(0)) for c in cuts), F.lit(0))


def interleaved(coordinates: list[Column], bits: int) -> Column:
    """A key whose bits alternate between the coordinates, the highest first.

    Rows that are close in this key are close in every coordinate, so runs of it cover a narrow
    range of each column.
    """
    width = len(coordinates)
    return reduce(lambda a, b: a + b, (F.shiftright(c, bit).bitwiseAND(1).cast("long") * (1 << bit * width + width - 1 - i)
                                       for i, c in enumerate(coordinates) for bit in range(bits)))
