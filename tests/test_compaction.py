"""Merging small files keeps every row, leaves compact partitions alone and switches at once."""

import re

import pytest
from pyspark.sql import functions as F

from roadlens.sources.compaction import compact_table, loose_partitions
from roadlens.sources.lake import Folder, fresh_lake

TABLE = ("bronze", "readings_in_small_files")


def _rows(df):
    return sorted(map(str, map(tuple, df.select("vehicle", "text", "day").collect())))


@pytest.fixture
def scattered(spark):
    """Three days; the third is in one file already. Rows repeat, and one vehicle sends a third of them."""
    lake = fresh_lake(spark)
    rows = spark.range(6000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("v"), F.col("id") % 97)).alias("vehicle"),
                                    F.sha2((F.col("id") % 4000).cast("string"), 256).alias("text"),
                                    F.expr("date'2024-01-01' + cast(id % 2 as int)").alias("day"))
    lake.replace_as_laid_out(rows.repartition(5), *TABLE, partition_by=["day"])
    lake.append(spark.createDataFrame([("v1", None, None), (None, "x", None)], "vehicle string, text string, day date").coalesce(1),
                *TABLE, partition_by=["day"])
    return lake


def test_small_files_merge_and_a_second_run_changes_nothing(spark, scattered):
    before = _rows(scattered.read(*TABLE))
    assert compact_table(scattered, *TABLE, ["day"], ["vehicle"]) == (11, 3)
    place = scattered.location(*TABLE)
    assert _rows(scattered.read(*TABLE)) == _rows(spark.table(".".join(TABLE))) == before
    assert compact_table(scattered, *TABLE, ["day"], ["vehicle"]) == (3, 3) and scattered.location(*TABLE) == place
    vehicles = [r[0] for r in scattered.read(*TABLE).where("day = '2024-01-01'").select("vehicle").collect()]
    assert vehicles == sorted(vehicles)


def test_partitions_of_one_file_are_sorted_by_different_tasks(spark, scattered):
    before, size = _rows(scattered.read(*TABLE)), scattered.stored_bytes(*TABLE)
    compact_table(scattered, *TABLE, ["day"], ["vehicle"], target_file_bytes=size)
    files = Folder(spark, scattered.location(*TABLE)).data_files()
    assert len(files) == len({re.search(r"part-(\d+)", path)[1] for path in files}) == 2
    assert _rows(scattered.read(*TABLE)) == before


def test_large_partitions_get_several_files(scattered):
    before, size = _rows(scattered.read(*TABLE)), scattered.stored_bytes(*TABLE)
    _, after = compact_table(scattered, *TABLE, ["day"], ["vehicle"], target_file_bytes=size * 2 // 9)
    assert 3 < after < 11 and not loose_partitions(scattered, *TABLE, size * 2 // 9)
    assert _rows(scattered.read(*TABLE)) == before


def test_later_writes_reach_kept_partitions(spark, scattered):
    compact_table(scattered, *TABLE, ["day"], ["vehicle"])
    day, null = "date'2024-01-01'", "cast(null as date)"
    row = lambda text, of: spark.sql(f"SELECT 'v1' vehicle, '{text}' text, {of} day")
    scattered.append(row("late", null), *TABLE, partition_by=["day"])  # a partition kept from the first version
    assert scattered.read(*TABLE).where("day IS NULL").count() == 3
    states = scattered.partition_states(*TABLE)
    scattered.replace_partitions(row("new", null), *TABLE, partition_by=["day"])
    assert [r.text for r in scattered.read(*TABLE).where("day IS NULL").collect()] == ["new"]
    assert scattered.read(*TABLE).count() == spark.table(".".join(TABLE)).count() == 6001
    changed = {p for p, state in scattered.partition_states(*TABLE).items() if states[p] != state}
    assert changed == {"day=__HIVE_DEFAULT_PARTITION__"}
    scattered.replace_partitions(row("only", day), *TABLE, partition_by=["day"])
    assert scattered.read(*TABLE).count() == 3002 and scattered.old_versions(*TABLE)


def test_a_stop_halfway_leaves_the_old_files(scattered, monkeypatch):
    before, place = _rows(scattered.read(*TABLE)), scattered.location(*TABLE)
    monkeypatch.setattr(type(scattered), "KEPT", "missing/\0")  # fails after the rows are written, before the switch
    with pytest.raises(Exception):
        compact_table(scattered, *TABLE, ["day"], ["vehicle"])
    monkeypatch.undo()
    assert scattered.location(*TABLE) == place and _rows(scattered.read(*TABLE)) == before
