"""Cuts and interleaved keys against plain sorting."""

import random

from pyspark.sql import functions as F

from roadlens.functions.ranks import cut_values, interleaved, part_of


def test_cuts_equal_sorted_values(spark):
    rng = random.Random(1)
    values = [rng.choice(["common_prefix_" + str(i) for i in range(30)] + ["hot"] * 20) for _ in range(1000)]
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string").repartition(3)
    ordered = sorted(values)
    assert cut_values(rows, "v", 8) == [ordered[-(-len(values) * k // 8) - 1] for k in range(1, 8)]
    assert cut_values(rows.limit(0), "v", 8) == []


def test_parts_of_values(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "v string")
    assert [r[0] for r in rows.select(part_of(F.col("v"), ["a", "b", "b"])).collect()] == [0, 1, 3, 0]
    assert [r[0] for r in rows.select(part_of(F.col("v"), [])).collect()] == [0] * 4


def test_interleaved_bits(spark):
    row = spark.sql("select 5 a, 3 b")  # 101 and 011
    assert row.select(interleaved([F.col("a"), F.col("b")], 3)).first()[0] == 0b100111
