"""Incremental and streaming upserts must equal a full rebuild, also when rerun."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.config import DEFAULT_NOW
from roadlens.jobs.common import Layers
from roadlens.jobs.increments import apply_arrivals, first_build
from roadlens.operators.gps import clean_gps
from roadlens.operators.health import health_summary
from roadlens.operators.incremental import update_clean_gps, update_clean_telemetry
from roadlens.operators.kpis import daily_kpis
from roadlens.operators.telemetry import clean_telemetry
from roadlens.sources.lake import fresh_lake

LATER = dt.datetime(2024, 2, 5, tzinfo=dt.timezone.utc)


def same_rows(a, b, clock="_processed_time"):
    a = a.drop(clock)
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("since", [dt.date(2024, 1, 10), dt.date(2024, 1, 20)])
def test_gps_incremental_equals_rebuild(spark, request, folder, since):
    raw = Layers(spark, request.getfixturevalue(folder)).raw.gps()
    lake = fresh_lake(spark)
    lake.replace(clean_gps(raw.where(F.col("ingestion_date") < F.lit(since)), DEFAULT_NOW),
                 "silver", "gps_tracking_clean", partition_by=["event_date"])
    new = raw.where(F.col("ingestion_date") >= F.lit(since))
    update_clean_gps(spark, lake, new, LATER, bucket_seconds=600)
    full = clean_gps(raw, DEFAULT_NOW)
    assert same_rows(full, lake.read("silver", "gps_tracking_clean"))
    update_clean_gps(spark, lake, new, LATER, bucket_seconds=600)
    assert same_rows(full, lake.read("silver", "gps_tracking_clean"))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_telemetry_incremental_equals_rebuild(spark, request, folder):
    raw = Layers(spark, request.getfixturevalue(folder)).raw.telemetry()
    since = dt.date(2024, 1, 20)
    lake = fresh_lake(spark)
    lake.replace(clean_telemetry(raw.where(F.col("ingestion_date") < F.lit(since)), DEFAULT_NOW),
                 "silver", "vehicle_telemetry_clean", partition_by=["event_date"])
    new = raw.where(F.col("ingestion_date") >= F.lit(since))
    update_clean_telemetry(spark, lake, new, LATER)
    update_clean_telemetry(spark, lake, new, LATER)
    assert same_rows(clean_telemetry(raw, DEFAULT_NOW), lake.read("silver", "vehicle_telemetry_clean"))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_updates_in_any_order_equal_rebuild(spark, request, folder):
    layers = Layers(spark, request.getfixturevalue(folder))
    gps, tel, lake = layers.raw.gps(), layers.raw.telemetry(), fresh_lake(spark)
    day = F.col("ingestion_date")
    cuts = [dt.date(2024, 1, 20), dt.date(2100, 1, 1), dt.date(2024, 1, 10)]
    for low, high in ((cuts[2], cuts[0]), (cuts[0], cuts[1]), (dt.date(2000, 1, 1), cuts[2])):
        part = (day >= F.lit(low)) & (day < F.lit(high))
        update_clean_gps(spark, lake, gps.where(part), LATER)
        update_clean_telemetry(spark, lake, tel.where(part), LATER)
    assert same_rows(clean_gps(gps, DEFAULT_NOW), lake.read("silver", "gps_tracking_clean"))
    assert same_rows(clean_telemetry(tel, DEFAULT_NOW), lake.read("silver", "vehicle_telemetry_clean"))


def test_daily_increments_equal_rebuild_and_repeat(spark, odd):
    raw, lake, day = Layers(spark, odd).raw, fresh_lake(spark), F.col("ingestion_date")
    gps, tel, since = raw.gps(), raw.telemetry(), dt.date(2024, 1, 30)
    first_build(lake, gps.where(day < F.lit(since)), tel.where(day < F.lit(since)), since, DEFAULT_NOW)
    for arrived in (since, since, dt.date(2024, 1, 31), dt.date(2030, 1, 1)):
        changed = apply_arrivals(spark, lake, gps.where(day == F.lit(arrived)), tel.where(day == F.lit(arrived)), arrived, LATER)
        assert bool(changed) == (arrived.year == 2024)
    so_far = day <= F.lit(dt.date(2024, 1, 31))
    clean = clean_telemetry(tel.where(so_far), LATER)
    want = daily_kpis(clean_gps(gps.where(so_far), LATER), clean)
    got = lake.read("gold", "fleet_performance_kpis")
    rounded = lambda df: df.select(*(F.round(c, 6).alias(c) if t == "double" else c for c, t in want.dtypes))
    assert rounded(want).exceptAll(rounded(got)).count() == 0 and want.count() == got.count()
    assert same_rows(health_summary(clean, dt.date(2024, 1, 31), LATER), lake.read("gold", "vehicle_health_summary"), "snapshot_timestamp")
    assert lake.read("bronze", "gps_tracking_raw").count() == gps.where(so_far).count()
    assert lake.read("ops", "task_runs").where("result_state = 'SUCCESS'").count() == 4
