"""Quality of the bronze feeds by arrival date, from facts that are stored and kept up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.jobs.common import DEFAULT_RUN, Layers, RunParams
from roadlens.jobs.layers import BRONZE_GPS, BRONZE_TELEMETRY
from roadlens.plans import quality
from roadlens.sources.lake import Lake, fresh_lake

DAY = "ingestion_date"


def stored_facts(lake: Lake, table: tuple[str, str], rules: dict[str, Column]) -> DataFrame:
    """``quality.feed_facts`` of a bronze table partitioned by arrival date.

    Only dates whose files changed since the last call are read; the facts of the others
    are taken from the table ``ops.<name>_facts``.
    """
    store = "ops", f"{table[1]}_facts"
    now = {day.removeprefix(f"{DAY}="): state for day, state in lake.partition_states(*table).items()}
    known = lake.read_if_present(*store)
    before = {} if known is None else {str(r[DAY]): r["files"] for r in known.select(DAY, "files").distinct().collect()}
    changed = [day for day, state in now.items() if before.get(day) != state]
    if changed:
        files = lake.spark.createDataFrame([(day, now[day]) for day in changed], "day string, files string")
        rows = lake.read(*table).where(F.col(DAY).isin(*(F.lit(day).cast("date") for day in changed)))
        facts = quality.feed_facts(rows, rules).join(F.broadcast(files), F.col(DAY).cast("string") == files["day"]).drop("day")
        lake.replace_partitions(facts, *store, partition_by=[DAY])
    return lake.read(*store).where(F.col(DAY).cast("string").isin(list(now))).drop("files")


def arrival_checks(lake: Lake) -> DataFrame:
    """Rows and rule violations of both bronze feeds for each arrival date, one row per rule."""
    parts = []
    for feed, table, rules in (("gps", BRONZE_GPS, quality.gps_rules()), ("telemetry", BRONZE_TELEMETRY, quality.telemetry_rules())):
        counts = quality.checks_of_facts(stored_facts(lake, table, rules), rules, by=(DAY,))
        listed = ", ".join(f"'{rule}', {rule}" for rule in rules)
        parts.append(counts.select(F.lit(feed).alias("feed"), DAY, F.expr(f"stack({len(rules)}, {listed}) AS (rule, violations)"),
                                   F.col("total_rows").alias("rows"), F.col("unique_vehicles").alias("vehicles")))
    return parts[0].unionByName(parts[1])


def arrival_quality(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """How good were the readings that arrived on each date?"""
    lake, raw = fresh_lake(spark), Layers(spark, data_dir, run).raw
    lake.replace(raw.gps(), *BRONZE_GPS, partition_by=[DAY])
    lake.replace(raw.telemetry(), *BRONZE_TELEMETRY, partition_by=[DAY])
    return arrival_checks(lake)
