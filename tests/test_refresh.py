"""Tables and the run log outlive a session; later refreshes take only what arrived since."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.jobs import layers
from roadlens.jobs.common import Layers, RunParams
from roadlens.jobs.layers import GOLD_HEALTH, GOLD_KPIS, SILVER_GPS
from roadlens.jobs.refresh import TaskFailed, daily_refresh
from roadlens.jobs.runlog import TASK_RUNS
from roadlens.operators.kpis import KPI_COLUMNS, daily_kpis
from roadlens.sources.lake import Lake, lasting_lake, new_run_dir


@pytest.fixture
def landed(spark, small):
    """Landed tables of which the feeds hold arrivals up to a date."""
    root = new_run_dir(spark, "landed")

    def land(until):
        raw = Layers(spark, small).raw
        for name in ("vehicles", "maintenance_logs"):
            raw.read(name).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        for name in ("gps_readings", "telemetry_readings"):
            raw.read(name).where(F.col("ingestion_date") <= F.lit(until)).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        return root
    return land


def rounded(rows):
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in rows.select(*KPI_COLUMNS).collect())


def test_loads_of_two_sessions_add_up(spark, landed):
    folder = landed(dt.date(2024, 1, 5))
    once = layers.gps_bronze_ingest(spark, folder).count()
    other = spark.newSession()
    layers.gps_bronze_ingest(other, folder)
    assert lasting_lake(spark, folder).read("bronze", "gps_tracking_raw").count() == 2 * once
    assert other.table("bronze.gps_tracking_raw").count() == 2 * once


def test_refresh_resumes_in_another_session_and_adds_the_next_day(spark, landed):
    run = RunParams(as_of=dt.date(2024, 1, 29))
    folder = landed(run.as_of)
    lake, trained = lasting_lake(spark, folder), []
    train = lambda: trained.append(1)
    with pytest.raises(TaskFailed):
        daily_refresh(spark, folder, lake, run, train, fail_at="gold_kpis")
    silver = lake.location(*SILVER_GPS)
    other = spark.newSession()
    again = lasting_lake(other, folder)
    daily_refresh(other, folder, again, run, train)
    assert again.location(*SILVER_GPS) == silver and trained == [1]
    log = again.read(*TASK_RUNS)
    assert log.where("result_state = 'SUCCESS'").count() == 8 and log.where("task_key = 'silver_gps'").count() == 1
    daily_refresh(other, folder, again, run, train)
    assert again.read(*TASK_RUNS).count() == log.count()

    files = {p for p in again.read(*GOLD_KPIS).inputFiles()}
    later = RunParams(as_of=dt.date(2024, 1, 30))
    landed(dt.date(2024, 1, 31))
    daily_refresh(spark, folder, lake, later, train)
    L = Layers(spark, folder, later)
    assert rounded(lake.read(*GOLD_KPIS)) == rounded(daily_kpis(L.gps_clean(), L.telemetry_clean()))
    assert len(files & set(lake.read(*GOLD_KPIS).inputFiles())) > 10  # untouched dates keep their files
    same = lambda rows: sorted(map(str, rows.drop("snapshot_timestamp").collect()))
    assert same(lake.read(*GOLD_HEALTH).select(*L.health().columns)) == same(L.health())


def test_a_stopped_replacement_leaves_the_old_table(spark):
    lake = Lake(spark, new_run_dir(spark, "lake"))
    lake.replace(spark.range(5), "silver", "numbers")
    before = lake.location("silver", "numbers")
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        lake.replace(broken, "silver", "numbers")
    assert lake.location("silver", "numbers") == before and lake.read("silver", "numbers").count() == 5
    assert spark.table("silver.numbers").count() == 5
    lake.replace(lake.read("silver", "numbers").where("id > 2"), "silver", "numbers")  # reads what it replaces
    assert spark.table("silver.numbers").count() == 2 and before in lake.old_versions("silver", "numbers")


def test_columns_of_appended_rows(spark):
    lake = Lake(spark, new_run_dir(spark, "lake"))
    lake.append(spark.sql("select 1 a, date'2024-01-01' d"), "bronze", "grown", ["d"])
    lake.append(spark.sql("select 2 a, 'x' b, date'2024-01-02' d"), "bronze", "grown", ["d"])
    expected = [(1, None), (2, "x")]
    assert sorted((r["a"], r["b"]) for r in lake.read("bronze", "grown").collect()) == expected
    assert sorted((r["a"], r["b"]) for r in spark.table("bronze.grown").collect()) == expected
    with pytest.raises(ValueError, match="column a"):
        lake.append(spark.sql("select 'three' a, date'2024-01-03' d"), "bronze", "grown", ["d"])
    with pytest.raises(ValueError, match="no rows"):
        lake.replace(spark.range(0), "bronze", "empty")
        lake.read("bronze", "empty", require_rows=True)
