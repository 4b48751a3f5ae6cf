"""Streams must end equal to the batch builds, also across a stop and restart."""

import datetime as dt
import math
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlens.config import DEFAULT_NOW
from roadlens.jobs.common import Layers
from roadlens.operators.gps import clean_gps
from roadlens.sources.lake import fresh_lake
from roadlens.streaming.gps_upsert import run_gps_stream
from roadlens.streaming.telemetry import (alert_stream, alerts_of, hourly_partials, hourly_stream, hourly_view, mark_seen,
                                          new_readings, read_alerts)


def _land(df, folder, parts, first=0):
    """Write arrivals into landing folders, one per arrival window, in arrival order."""
    for i, (lo, hi) in enumerate(parts, start=first):
        chunk = df.where((F.col("ingestion_date") >= F.lit(lo)) & (F.col("ingestion_date") < F.lit(hi)))
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part_{i}")


def test_gps_stream_restart_equals_rebuild(spark, small):
    raw = Layers(spark, small).raw.gps()
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-", dir="/tmp")
    lake = fresh_lake(spark)
    d = dt.date
    _land(raw, landing, [(d(2000, 1, 1), d(2024, 1, 12)), (d(2024, 1, 12), d(2024, 1, 22))])
    # First run, then a stop; more rows land; a restart resumes from the checkpoint.
    run_gps_stream(spark, landing + "/part_*", lake, checkpoint, max_files_per_trigger=1)
    _land(raw, landing, [(d(2024, 1, 22), d(2100, 1, 1))], first=2)
    got = run_gps_stream(spark, landing + "/part_*", lake, checkpoint, max_files_per_trigger=1)
    want = clean_gps(raw, DEFAULT_NOW).drop("_processed_time")
    got = got.drop("_processed_time").select(*want.columns)
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
    assert lake.read("bronze", "gps_tracking_raw").count() == raw.count()


def _first_copies(raw):
    """The earliest-arriving copy of every reading."""
    order = Window.partitionBy("vehicle_id", "timestamp").orderBy(
        "_ingestion_time", "_source_file", *(c for c in raw.columns if c not in ("vehicle_id", "timestamp")))
    return (raw.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
            .withColumn("_r", F.row_number().over(order)).where("_r = 1").drop("_r"))


def _same_values(got, want, keys):
    """Equal rows; averages may differ by the order of addition."""
    rows = [{tuple(r[k] for k in keys): tuple(r) for r in df.collect()} for df in (got, want)]
    assert rows[0].keys() == rows[1].keys() and len(rows[0]) == got.count() > 0
    for key, values in rows[0].items():
        for a, b in zip(values, rows[1][key]):
            assert math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and b is not None else a == b, (key, a, b)


def test_telemetry_streams_equal_batch_over_restarts(spark, small):
    raw = Layers(spark, small).raw.telemetry()
    landing, scratch = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("landing-", "streams-"))
    lake, d = fresh_lake(spark), dt.date
    cuts = [d(2000, 1, 1), d(2024, 1, 10), d(2024, 1, 20), d(2100, 1, 1)]
    for i in range(3):  # each run stops, then more rows land
        _land(raw, landing, [(cuts[i], cuts[i + 1])], first=i)
        hourly_stream(spark, landing + "/part_*", lake, f"{scratch}/hourly", max_files_per_trigger=1).awaitTermination()
        alert_stream(spark, landing + "/part_*", f"{scratch}/sink", f"{scratch}/alerts").awaitTermination()
    first = _first_copies(raw)
    _same_values(hourly_view(lake.read("gold", "hourly_sensor_kpis")), hourly_view(hourly_partials(first)),
                 ["window_start", "vehicle_id"])
    _same_values(read_alerts(spark, f"{scratch}/sink"), alerts_of(first), ["vehicle_id", "event_timestamp"])


def test_repeated_batch_sees_the_same_new_readings(spark, small):
    raw = Layers(spark, small).raw.telemetry()
    seen = tempfile.mkdtemp(prefix="seen-", dir="/tmp") + "/seen"
    early = raw.where(F.col("ingestion_date") < F.lit(dt.date(2024, 1, 15)))
    mark_seen(new_readings(spark, early, 0, seen), 0, seen)
    counts = []
    for _ in range(2):
        fresh = new_readings(spark, raw, 1, seen)
        counts.append(fresh.count())
        mark_seen(fresh, 1, seen)
    assert counts[0] == counts[1] == _first_copies(raw).count() - _first_copies(early).count()
    assert new_readings(spark, raw, 2, seen).count() == 0
