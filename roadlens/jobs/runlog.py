"""The log of job and task runs, from which a stopped run resumes."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from roadlens.sources.lake import Lake

TASK_RUNS = ("ops", "task_runs")


def log_task(lake: Lake, run_date: dt.date, key: str, start: dt.datetime, state: str, inputs: str = "",
             result: dict | None = None) -> None:
    """Add the outcome of a task that ends now; ``inputs`` tells which files it saw, ``result`` what it did."""
    end = dt.datetime.now(dt.timezone.utc)
    row = lake.spark.createDataFrame([(str(run_date), key, start, end, state, inputs, json.dumps(result or {}))],
                                     "run_date string, task_key string, start_time timestamp, end_time timestamp, "
                                     "result_state string, inputs string, result string")
    lake.append(row, *TASK_RUNS)


def last_successes(lake: Lake) -> dict[str, dict]:
    """For each task its last success: ``run_date``, ``inputs`` and ``result``. One row per task key."""
    log = lake.read_if_present(*TASK_RUNS)
    if log is None:
        return {}
    last = log.where("result_state = 'SUCCESS'").groupBy("task_key").agg(
        F.max_by(F.struct("run_date", "inputs", "result"), "end_time").alias("run")).select("task_key", "run.*")
    return {r["task_key"]: {"run_date": r["run_date"], "inputs": r["inputs"], "result": json.loads(r["result"] or "{}")}
            for r in last.collect()}
