"""The scheduled daily refresh: ingest, clean, aggregate, build features, train.

Tasks run in dependency order; a task starts only after the ones before it
succeeded. Each outcome goes to a task-run log in the lasting lake. A restart for the same
run date and input files, also in another session, skips finished tasks, so a run resumes from
the task that failed. The first run builds all tables; later ones take only the readings
that arrived since, and rewrite only the dates these change. Every task replaces what it
writes, so resuming never appends anything twice. Time limits cancel a task's Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.jobs.common import DEFAULT_RUN, RunParams
from roadlens.jobs.layers import (BRONZE_GPS, BRONZE_TELEMETRY, GOLD_FEATURES, GOLD_HEALTH, GOLD_KPIS,
                                  GPS_BRONZE_COLUMNS, SILVER_GPS, SILVER_TELEMETRY, TEL_BRONZE_COLUMNS)
from roadlens.jobs.increments import renew_health
from roadlens.jobs.runlog import last_successes, log_task
from roadlens.operators.features import prediction_features
from roadlens.operators.incremental import ARRIVAL, replace_clean_gps, update_clean_gps, update_clean_telemetry
from roadlens.operators.health import health_summary
from roadlens.operators.kpis import daily_kpis
from roadlens.operators.telemetry import clean_telemetry
from roadlens.sources.lake import Lake, lasting_lake
from roadlens.sources.raw import RawTables, stamp_audit


INPUTS = ("gps_readings", "telemetry_readings", "vehicles", "maintenance_logs")
DAY = "ingestion_date"


@dataclass(frozen=True)
class Task:
    """``run`` may return what later runs need to know, such as the dates that it changed."""

    key: str
    run: Callable[[], dict | None]
    minutes: int


class TaskFailed(RuntimeError):
    pass


def _run_limited(spark: SparkSession, task: Task, seconds: float) -> dict | None:
    """Run ``task`` in its own Spark job group, cancelled when its time is up."""
    sc = spark.sparkContext
    group = f"refresh-{task.key}-{uuid.uuid4().hex[:8]}"
    timer = threading.Timer(seconds, lambda: sc.cancelJobGroup(group))
    sc.setJobGroup(group, f"daily refresh task {task.key}", interruptOnCancel=True)
    timer.start()
    try:
        return task.run()
    finally:
        timer.cancel()
        sc.setLocalProperty("spark.jobGroup.id", None)


def _newest_arrival(rows: DataFrame) -> str | None:
    newest = rows.agg(F.max(DAY)).first()[0]
    return newest and str(newest)


def refresh_tasks(spark: SparkSession, raw: RawTables, lake: Lake, run: RunParams, train) -> list[Task]:
    def bronze(key, table, frame, columns, source):
        def go():
            """Load the arrival dates since the newest one loaded, which may have grown since."""
            rows = stamp_audit(frame(), source, run.now).select(*columns)
            known = lake.read_if_present(*table)
            since = known and _newest_arrival(known)
            if since:
                rows = rows.where(F.col(DAY) >= F.lit(since).cast("date"))
            lake.replace_partitions(rows, *table, partition_by=[DAY])
        return Task(key, go, 30)

    def silver(key, source, table, build, update):
        def go():
            """Build the clean table, or apply what arrived since the last success."""
            rows = lake.read(*source)
            done = last_successes(lake).get(key, {}).get("result", {})
            newest = _newest_arrival(rows)
            if not (done.get("through") and lake.exists(*table)):
                build(rows)
                return {"through": newest, "dates": None}
            arrived = rows.where(F.col(DAY) >= F.lit(done["through"]).cast("date"))
            return {"through": newest, "dates": [str(d) for d in update(spark, lake, arrived, run.now)]}
        return Task(key, go, 40)

    def changed_dates() -> set[dt.date] | None:
        """Dates that the silver tasks of this run changed, None for all."""
        done = last_successes(lake)
        parts = [done[key]["result"]["dates"] for key in ("silver_gps", "silver_telemetry")]
        return None if None in parts else {dt.date.fromisoformat(d) for part in parts for d in part}

    def kpis():
        clean, dates = [lake.read(*SILVER_GPS), lake.read(*SILVER_TELEMETRY)], changed_dates()
        if dates is not None:
            clean = [rows.where(F.col("event_date").isin(dates)) for rows in clean]
        lake.replace_partitions(daily_kpis(*clean), *GOLD_KPIS, partition_by=["report_date"])

    def features():
        rows = prediction_features(lake.read(*SILVER_TELEMETRY), raw.vehicles(), raw.maintenance(),
                                   [run.as_of], require_rows=True)
        lake.replace_partitions(rows, *GOLD_FEATURES, partition_by=["feature_date"])

    def health():
        dates = changed_dates()
        if dates is None or not lake.exists(*GOLD_HEALTH):
            lake.replace(health_summary(lake.read(*SILVER_TELEMETRY), run.as_of, run.now), *GOLD_HEALTH)
        else:
            renew_health(lake, sorted(dates), run.as_of, run.now)

    def build_telemetry(rows):
        lake.replace(clean_telemetry(rows, run.now, keep=ARRIVAL), *SILVER_TELEMETRY, partition_by=["event_date"])

    return [
        bronze("bronze_gps", BRONZE_GPS, raw.gps, GPS_BRONZE_COLUMNS, raw.path("gps_readings")),
        bronze("bronze_telemetry", BRONZE_TELEMETRY, raw.telemetry, TEL_BRONZE_COLUMNS, raw.path("telemetry_readings")),
        silver("silver_gps", BRONZE_GPS, SILVER_GPS, lambda rows: replace_clean_gps(lake, rows, run.now), update_clean_gps),
        silver("silver_telemetry", BRONZE_TELEMETRY, SILVER_TELEMETRY, build_telemetry, update_clean_telemetry),
        Task("gold_kpis", kpis, 20),
        Task("gold_features", features, 20),
        Task("gold_health", health, 20),
        Task("model_training", train, 10),
    ]


def daily_refresh(spark: SparkSession, data_dir: str, lake: Lake, run: RunParams = DEFAULT_RUN,
                  train: Callable[[], None] | None = None, fail_at: str | None = None,
                  total_minutes: int = 120) -> DataFrame:
    """Run (or resume) the refresh for ``run.as_of``; returns that date's KPI rows.

    ``fail_at`` makes the named task fail, to exercise resuming.
    """
    raw = RawTables(spark, data_dir)
    if train is None:
        from roadlens.jobs.ml import maintenance_model_training

        def train() -> None:
            maintenance_model_training(spark, data_dir, run)
    inputs, ahead = raw.version(*INPUTS), True
    done = last_successes(lake)
    deadline = dt.datetime.now(dt.timezone.utc) + dt.timedelta(minutes=total_minutes)
    for task in refresh_tasks(spark, raw, lake, run, train):
        before = done.get(task.key, {})
        # After the first task that has to run, all later ones run too.
        ahead = ahead and (before.get("run_date"), before.get("inputs")) == (str(run.as_of), inputs)
        if ahead:
            continue
        start = dt.datetime.now(dt.timezone.utc)
        left = (deadline - start).total_seconds()
        if left <= 0:
            log_task(lake, run.as_of, task.key, start, "TIMEDOUT", inputs)
            raise TaskFailed(f"run exceeded {total_minutes} minutes before {task.key}")
        try:
            if fail_at == task.key:
                raise TaskFailed(f"injected failure in {task.key}")
            result = _run_limited(spark, task, min(task.minutes * 60, left))
        except Exception as exc:
            log_task(lake, run.as_of, task.key, start, "FAILED", inputs)
            raise TaskFailed(f"task {task.key} failed: {exc}") from exc
        log_task(lake, run.as_of, task.key, start, "SUCCESS", inputs, result)
    kpis = lake.read(*GOLD_KPIS).where(F.col("report_date") == F.lit(run.as_of))
    return kpis.select("report_date", "vehicle_id", "total_distance_km", "maintenance_risk_score",
                       "avg_health_score")


def daily_refresh_run(spark: SparkSession, data_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """The scheduled entry point for one run date, in the lasting lake."""
    return daily_refresh(spark, data_dir, lasting_lake(spark, data_dir), run)
