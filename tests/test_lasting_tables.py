"""Stored rows stay: loads add to bronze, failed reads fail the job, reruns change nothing."""

import datetime as dt
import random

import pytest

from roadlens.jobs import layers
from roadlens.jobs.common import Layers
from roadlens.operators.incremental import update_clean_gps
from roadlens.plans import evaluation
from roadlens.sources.lake import export_csv, fresh_lake, new_run_dir, read_csv_export

NOW = dt.datetime(2024, 2, 5, tzinfo=dt.timezone.utc)


def test_bronze_loads_add_to_one_table(spark, small):
    lake = fresh_lake(spark)
    once = layers.gps_bronze_ingest(spark, small, lake=lake).count()
    layers.gps_bronze_ingest(spark, small, lake=lake)
    assert spark.table("bronze.gps_tracking_raw").count() == 2 * once
    points = layers.trips_to_gps_points(spark, small, lake=lake).count()
    assert spark.table("bronze.gps_tracking_raw").count() == 2 * once + points


def test_unreadable_table_fails_the_update(spark, small):
    lake = fresh_lake(spark)
    folder = lake.path("silver", "gps_tracking_clean")
    spark.createDataFrame([("not a table",)], "value string").write.text(folder)
    before = spark.read.text(folder).count()
    with pytest.raises(Exception):
        update_clean_gps(spark, lake, Layers(spark, small).raw.gps(), NOW)
    assert spark.read.text(folder).count() == before


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_roc_area_of_many_distinct_scores(spark, reuse):
    rng = random.Random(1)
    rows = [(int(rng.random() < 0.3), rng.random()) for _ in range(20_000)]
    rows = [(label, (score + 0.3 * label) / 1.3) for label, score in rows]
    above, area = 0, 0
    for label, _ in sorted(rows, key=lambda r: -r[1]):
        above += label
        area += above * (1 - label)
    positives = sum(label for label, _ in rows)
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        found = evaluation.roc_auc(spark.createDataFrame(rows, "label int, probability double")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert found["roc_auc"] == pytest.approx(area / positives / (len(rows) - positives), abs=1e-12)


def test_csv_export_keeps_padded_ids(spark):
    rows = spark.createDataFrame([("VEH-1 ",), (" VEH-1",), ("VEH-1",)], "vehicle_id string")
    path = new_run_dir(spark, "csv")
    export_csv(rows, path)
    assert {r[0] for r in read_csv_export(spark, path, rows.schema).collect()} == {"VEH-1 ", " VEH-1", "VEH-1"}
