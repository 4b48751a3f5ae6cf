"""Data rules and arrival checks with counts worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.jobs.common import Layers
from roadlens.jobs.monitoring import stored_facts
from roadlens.plans import quality
from roadlens.plans.constraints import table_violations
from roadlens.sources.lake import Lake, new_run_dir


@pytest.fixture(scope="module")
def vehicles(spark):
    return spark.createDataFrame([("A",), ("B",), ("B",)], "vehicle_id string")


def counts(found):
    return {r["rule"]: (r["violations"], r["rows"]) for r in found.collect()}


def test_rules_of_readings(spark, vehicles):
    rows = spark.createDataFrame([("A", 1, 5), ("A", 1, 500), ("A", 1, None), ("A", 2, 5), ("X", 1, 5), ("X", 3, 900), ("a", 1, 5),
                                  (None, 1, 5), (None, 1, 5), ("B", None, 5), ("B", None, 5)], "vehicle_id string, t int, speed int")
    rules = {"not_null:vehicle_id": F.col("vehicle_id").isNull(), "range:speed": F.col("speed") > 200}
    assert counts(table_violations("x", rows, rules, vehicles, ("vehicle_id", "t"))) == {
        "not_null:vehicle_id": (2, 11), "range:speed": (2, 11), "unique:vehicle_id,t": (2, 11), "foreign_key:vehicle_id": (3, 11)}
    assert set(counts(table_violations("x", rows.limit(0), rules, vehicles, ("vehicle_id", "t"))).values()) == {(0, 0)}


def test_rules_of_records_with_their_own_key(spark, vehicles):
    rows = spark.createDataFrame([("m1", "A"), ("m1", "X"), ("m1", "A"), ("m2", "X"), (None, "B"), (None, "B")], "id string, vehicle_id string")
    assert counts(table_violations("x", rows, {}, vehicles, ("id",))) == {"unique:id": (2, 6), "foreign_key:vehicle_id": (2, 6)}
    assert counts(table_violations("x", rows, {}, vehicles)) == {"foreign_key:vehicle_id": (2, 6)}


def test_stored_facts_read_only_changed_dates(spark, small):
    lake, rules, day = Lake(spark, new_run_dir(spark, "lake")), quality.gps_rules(), F.col("ingestion_date")
    raw, table, last = Layers(spark, small).raw.gps(), ("bronze", "facts_test"), F.lit(dt.date(2024, 1, 20))
    checks = lambda facts: (quality.checks_of_facts(facts, rules).first(), quality.profile_of_facts(facts, "gps").first())
    whole = lambda rows: (quality.raw_gps_checks(rows).first(), quality.raw_profile(rows, "gps").first())
    lake.append(raw.where(day < last), *table, partition_by=["ingestion_date"])
    assert checks(stored_facts(lake, table, rules)) == whole(raw.where(day < last))
    facts = set(lake.read("ops", "facts_test_facts").inputFiles())
    lake.append(raw.where(day == last), *table, partition_by=["ingestion_date"])
    lake.append(raw.where(day == last), *table, partition_by=["ingestion_date"])
    assert checks(stored_facts(lake, table, rules)) == whole(raw.where(day < last).union(raw.where(day == last)).union(raw.where(day == last)))
    after = set(lake.read("ops", "facts_test_facts").inputFiles())
    assert facts < after and len(after - facts) == 1
    stored_facts(lake, table, rules)
    assert set(lake.read("ops", "facts_test_facts").inputFiles()) == after
