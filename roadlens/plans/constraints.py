"""Documented data rules of the landed tables, all counted in one pass per table.

Rows are counted by their unique key and vehicle first, then by vehicle, then in total.
Each level sums the counts of the one before, so the rows of a busy vehicle are combined
before they meet, and no rule needs a scan of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.config import DELIVERY_STATUSES, MAINTENANCE_TYPES, SERVICE_CATEGORIES, RawRanges
from roadlens.plans.quality import outside_range


def _sums(names: list[str]) -> list[Column]:
    return [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names]


def table_violations(table: str, rows: DataFrame, rules: dict[str, Column], vehicles: DataFrame,
                     unique: tuple[str, ...] = ()) -> DataFrame:
    """``table_name``, ``rule``, ``violations`` and ``rows`` for each rule of one table.

    ``rules`` maps names to the condition that breaks them; a NULL condition breaks nothing. Two more
    rules are counted: rows beyond the first per ``unique`` key (a key with a NULL is never
    repeated) and vehicle ids that ``vehicles`` lacks.
    """
    names = {rule: f"n{i}" for i, rule in enumerate(rules)}
    keys = list(dict.fromkeys([*unique, "vehicle_id"]))
    counted = rows.groupBy(*keys).agg(
        F.count("*").alias("rows"), *(F.count_if(broken).alias(names[rule]) for rule, broken in rules.items()))

    def with_repeats(level: DataFrame) -> DataFrame:
        names["unique:" + ",".join(unique)] = "repeats"
        whole = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in unique))
        return level.withColumn("repeats", F.when(whole, F.col("rows") - 1).otherwise(0))

    def with_orphans(level: DataFrame) -> DataFrame:
        names["foreign_key:vehicle_id"] = "orphans"
        known = vehicles.select("vehicle_id", F.lit(True).alias("known")).dropDuplicates(["vehicle_id"])
        orphan = F.col("known").isNull() & F.col("vehicle_id").isNotNull()
        return level.join(known, "vehicle_id", "left").withColumn("orphans", F.when(orphan, F.col("rows")).otherwise(0)).drop("known")

    if unique and "vehicle_id" in unique:
        counted = with_repeats(counted)
        counted = with_orphans(counted.groupBy("vehicle_id").agg(*_sums(["rows", *names.values()])))
    else:
        counted = with_orphans(counted)
        if unique:
            counted = with_repeats(counted.groupBy(*unique).agg(*_sums(["rows", *names.values()])))
    listed = ", ".join(f"'{rule}', {name}" for rule, name in names.items())
    return counted.agg(*_sums(["rows", *names.values()])).select(
        F.lit(table).alias("table_name"), F.expr(f"stack({len(names)}, {listed}) AS (rule, violations)"), "rows")


def constraint_violations(gps: DataFrame, tel: DataFrame, deliveries: DataFrame, maintenance: DataFrame,
                          vehicles: DataFrame, ranges: RawRanges = RawRanges(), max_lag_minutes: int = 5) -> DataFrame:
    """Violations of the documented rules per (table, rule); NULL breaks only not_null rules."""
    missing = lambda *columns: {f"not_null:{c}": F.col(c).isNull() for c in columns}
    off_range = lambda *columns: {f"range:{c}": outside_range(c, getattr(ranges, c)) for c in columns}
    unlisted = lambda column, allowed: {f"enum:{column}": ~F.col(column).isin(*allowed)}
    late = {"timeliness:_ingestion_time": F.col("_ingestion_time") > F.col("timestamp") + F.expr(f"INTERVAL {max_lag_minutes} MINUTES")}
    reading = missing("vehicle_id", "timestamp")
    parts = [
        table_violations("gps_readings", gps, {**reading, **off_range("latitude", "longitude", "speed"), **late},
                         vehicles, ("vehicle_id", "timestamp")),
        table_violations("telemetry_readings", tel,
                         {**reading, **off_range("engine_temp", "oil_pressure", "battery_voltage", "fuel_level"), **late},
                         vehicles, ("vehicle_id", "timestamp")),
        table_violations("deliveries", deliveries, {**missing("delivery_id", "vehicle_id", "driver_id"),
                                                    **unlisted("status", DELIVERY_STATUSES)}, vehicles),
        table_violations("maintenance_logs", maintenance,
                         {**missing("maintenance_id", "vehicle_id", "maintenance_date"), **unlisted("maintenance_type", MAINTENANCE_TYPES),
                          **unlisted("service_category", SERVICE_CATEGORIES)}, vehicles, ("maintenance_id",)),
    ]
    return reduce(DataFrame.unionByName, parts)
