"""Daily refresh from newly arrived readings only.

Each run takes the readings that arrived on one date. It rewrites that arrival
date in bronze, the event dates they affect in the clean tables, and the KPIs of
those dates; then it renews the health snapshot. All steps replace what they
write, so a run that stopped is simply started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.jobs.common import DEFAULT_RUN, Layers, RunParams
from roadlens.jobs.layers import (BRONZE_GPS, BRONZE_TELEMETRY, GOLD_HEALTH, GOLD_KPIS, GPS_BRONZE_COLUMNS, SILVER_GPS,
                                  SILVER_TELEMETRY, TEL_BRONZE_COLUMNS)
from roadlens.jobs.runlog import log_task
from roadlens.operators.health import health_summary
from roadlens.operators.incremental import ARRIVAL, replace_clean_gps, update_clean_gps, update_clean_telemetry
from roadlens.operators.kpis import KPI_COLUMNS, daily_kpis
from roadlens.operators.telemetry import clean_telemetry
from roadlens.sources.lake import Lake, fresh_lake

RUN_KEY = "incremental_refresh"


def _store_arrivals(lake: Lake, gps: DataFrame, tel: DataFrame) -> None:
    lake.replace_partitions(gps.select(*GPS_BRONZE_COLUMNS), *BRONZE_GPS, partition_by=["ingestion_date"])
    lake.replace_partitions(tel.select(*TEL_BRONZE_COLUMNS), *BRONZE_TELEMETRY, partition_by=["ingestion_date"])


def first_build(lake: Lake, gps: DataFrame, tel: DataFrame, as_of: dt.date, now: dt.datetime) -> None:
    """Build all tables from the readings that arrived so far."""
    _store_arrivals(lake, gps, tel)
    replace_clean_gps(lake, gps, now)
    lake.replace(clean_telemetry(tel, now, keep=ARRIVAL), *SILVER_TELEMETRY, partition_by=["event_date"])
    clean = lake.read(*SILVER_TELEMETRY)
    lake.replace(daily_kpis(lake.read(*SILVER_GPS), clean), *GOLD_KPIS, partition_by=["report_date"])
    lake.replace(health_summary(clean, as_of, now), *GOLD_HEALTH)


def renew_health(lake: Lake, changed: list[dt.date], as_of: dt.date, now: dt.datetime) -> None:
    """Rebuild the snapshot from the dates that can hold a newest reading or a recent anomaly.

    A vehicle's newest reading is on the date of its last one or on a changed date.
    """
    before = lake.read(*GOLD_HEALTH).select(F.to_date("last_reading_timestamp").alias("d")).distinct().collect()
    recent = {as_of - dt.timedelta(days=n) for n in range(8)}
    dates = sorted({r["d"] for r in before} | recent | set(changed))
    rows = lake.read(*SILVER_TELEMETRY).where(F.col("event_date").isin(dates))
    lake.replace(health_summary(rows, as_of, now), *GOLD_HEALTH)


def apply_arrivals(spark: SparkSession, lake: Lake, gps: DataFrame, tel: DataFrame, arrived: dt.date,
                   now: dt.datetime) -> list[dt.date]:
    """Bring all tables up to date with the readings that arrived on one date; returns the changed dates."""
    start = dt.datetime.now(dt.timezone.utc)
    state = "FAILED"
    try:
        _store_arrivals(lake, gps, tel)
        changed = sorted({*update_clean_gps(spark, lake, gps, now), *update_clean_telemetry(spark, lake, tel, now)})
        if changed:
            clean = (lake.read(*t).where(F.col("event_date").isin(changed)) for t in (SILVER_GPS, SILVER_TELEMETRY))
            lake.replace_partitions(daily_kpis(*clean), *GOLD_KPIS, partition_by=["report_date"])
            renew_health(lake, changed, arrived, now)
        state = "SUCCESS"
        return changed
    finally:
        log_task(lake, arrived, RUN_KEY, start, state)


def incremental_daily_refresh(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN,
                              since: dt.date = dt.date(2024, 1, 29)) -> DataFrame:
    """Build from what arrived before ``since``, then run once per later arrival date; returns the KPI table."""
    raw, lake, day = Layers(spark, data_dir, run).raw, fresh_lake(spark), F.col("ingestion_date")
    gps, tel = raw.gps(), raw.telemetry()
    first_build(lake, gps.where(day < F.lit(since)), tel.where(day < F.lit(since)), since - dt.timedelta(days=1), run.now)
    later = gps.select(day).union(tel.select(day)).where(day >= F.lit(since)).distinct().collect()
    for arrived in sorted(r[0] for r in later):
        apply_arrivals(spark, lake, gps.where(day == F.lit(arrived)), tel.where(day == F.lit(arrived)), arrived, run.now)
    return lake.read(*GOLD_KPIS).select(*KPI_COLUMNS)
