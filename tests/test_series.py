"""The bucketed neighbour lookup must equal a plain per-key window."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlens.functions.series import time_bucket, with_neighbours


def _rows(n=400, seed=7):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        # One hot key with most rows, a NULL key, and sparse keys with long gaps.
        key = rng.choice(["HOT"] * 6 + ["A", "B", None])
        ts = base + dt.timedelta(seconds=rng.randint(0, 5 * 86400))
        rows.append((key, ts, float(i)))
    return rows


def test_prev_and_next_match_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, ts timestamp, v double").dropDuplicates(["k", "ts"])
    plain = Window.partitionBy("k").orderBy("ts")
    expect = df.select("k", "ts", F.lag("v").over(plain).alias("p"), F.lead("v").over(plain).alias("n"))
    for seconds in (60, 3600, 86400):
        b = df.withColumn("_b", time_bucket("ts", seconds))
        got = with_neighbours(b, ["k"], ["ts"], ["v"], "prev", "_b", "p_")
        got = with_neighbours(got, ["k"], ["ts"], ["v"], "next", "_b", "n_")
        got = got.select("k", "ts", F.col("p_v").alias("p"), F.col("n_v").alias("n"))
        assert got.exceptAll(expect).count() == 0
        assert expect.exceptAll(got).count() == 0


def test_boundary_source_picks_tiebreak_copy(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
    t1 = t0 + dt.timedelta(hours=2)
    ingest_old = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    ingest_new = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
    rows = [("V", t0, 1.0, ingest_old), ("V", t0, 2.0, ingest_new), ("V", t1, 3.0, ingest_old)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double, ing timestamp")
    b = df.withColumn("_b", time_bucket("ts", 3600))
    kept = b.withColumn("_r", F.row_number().over(Window.partitionBy("k", "ts").orderBy(F.desc("ing")))).where("_r = 1")
    got = with_neighbours(kept, ["k"], ["ts"], ["v"], "prev", "_b", "p_", boundary_source=b,
                          boundary_order=["ts", "ing"])
    prev_of_t1 = got.where(F.col("ts") == F.lit(t1)).first()["p_v"]
    assert prev_of_t1 == 2.0
