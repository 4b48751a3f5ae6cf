"""Reports read stored tables, which follow the landed files and the run dates; clean GPS is shuffled once."""

import dataclasses
import datetime as dt

import pytest

from roadlens.config import DEFAULT_NOW
from roadlens.jobs import reports
from roadlens.jobs.common import DEFAULT_RUN, Layers, StoredLayers
from roadlens.operators.gps import clean_gps


@pytest.fixture
def landed(spark, small, tmp_path):
    """A data folder whose GPS table is a folder that more files can land in."""
    raw = Layers(spark, small).raw
    for name in ("gps_readings", "telemetry_readings"):
        spark.read.parquet(raw.path(name)).write.parquet(str(tmp_path / f"{name}.parquet"))
    return tmp_path


def plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_report_scans_one_date_of_one_table(spark, small, capsys):
    text = plan(reports.top_risk_vehicles(spark, small), capsys)
    assert text.count("FileScan") == 1
    assert "PartitionFilters: [isnotnull(report_date" in text and "2024-01-07" in text


def test_stored_tables_equal_the_lazy_ones(spark, small):
    stored, lazy = StoredLayers(spark, small), Layers(spark, small)
    for name in ("kpis", "health", "gps_clean"):
        a, b = getattr(stored, name)(), getattr(lazy, name)()
        assert sorted(a.columns) == sorted(b.columns)
        keys = [c for c in b.columns if dict(b.dtypes)[c] != "double"]  # sums of doubles depend on row order
        assert a.select(keys).exceptAll(b.select(keys)).isEmpty() and a.count() == b.count()


def test_new_files_give_new_rows(spark, landed):
    L = StoredLayers(spark, str(landed))
    before = L.gps_clean().count()
    assert L.gps_clean().inputFiles() == L.gps_clean().inputFiles()
    raw = L.raw.gps().where("vehicle_id is not null")
    more = raw.withColumns({"vehicle_id": raw.vehicle_id.substr(1, 0)}).select(raw.columns)  # one vehicle more
    more.write.mode("append").parquet(L.raw.path("gps_readings"))
    after = L.gps_clean()
    assert after.count() > before and after.where("vehicle_id = ''").count() == after.count() - before


def test_other_dates_give_another_table(spark, small):
    earlier = dataclasses.replace(DEFAULT_RUN, as_of=dt.date(2024, 1, 10))
    now = StoredLayers(spark, small).health().inputFiles()
    assert set(now).isdisjoint(StoredLayers(spark, small, earlier).health().inputFiles())


def test_clean_gps_shuffles_the_feed_once(spark, small, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(clean_gps(Layers(spark, small).raw.gps(), DEFAULT_NOW), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The feed, the partial bucket summary, the summary by vehicle, and the summary back by bucket.
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("REPARTITION_BY_COL" in line for line in exchanges) == 1
    assert len(exchanges) <= 4
