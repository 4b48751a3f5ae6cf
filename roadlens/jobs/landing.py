"""Load exports of other systems (CSV, JSON) into lasting bronze tables.

The files are parsed as a whole into a staging table first. A malformed record
fails the load there, so the bronze table either gets all rows or none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadlens.sources.lake import Lake
from roadlens.sources.raw import as_timestamp, read_raw
from roadlens.sources.schemas import DELIVERIES, MAINTENANCE_LOGS

BRONZE_MAINTENANCE = ("bronze", "maintenance_logs_raw")
BRONZE_DELIVERIES = ("bronze", "deliveries_raw")

#: Stands for a quoted empty field while reading, as Spark takes both kinds of empty field for NULL.
EMPTY_TEXT = "\ue000empty\ue000"
#: Quotes are doubled inside quotes, an unquoted empty field is NULL, and the header must match the schema.
CSV_EXPORT = {"multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "emptyValue": EMPTY_TEXT, "enforceSchema": False, "lineSep": "\n", "dateFormat": "yyyy-MM-dd",
              "maxCharsPerColumn": -1}


def load_maintenance_csv(spark: SparkSession, folder: str, lake: Lake, now: dt.datetime) -> DataFrame:
    """Append CSV exports of service records to bronze, partitioned by date; returns the appended rows."""
    rows = read_raw(spark, folder, MAINTENANCE_LOGS, "csv", CSV_EXPORT)
    texts = {f.name: F.when(F.col(f.name) == EMPTY_TEXT, "").otherwise(F.col(f.name))
             for f in MAINTENANCE_LOGS.fields if f.dataType == StringType()}
    rows = rows.select("*", as_timestamp(now).alias("_ingestion_time"),
                       F.col("_metadata.file_path").alias("_source_file")).withColumns(texts)
    staged = lake.materialize(rows, "maintenance-csv")
    lake.append(staged, *BRONZE_MAINTENANCE, partition_by=["maintenance_date"])
    return staged


def load_deliveries_json(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    """Append JSON delivery records (one object a line) to bronze, partitioned by the scheduled delivery date.

    Missing fields are NULL. Returns the appended rows.
    """
    staged = lake.materialize(read_raw(spark, folder, DELIVERIES, "json", {"lineSep": "\n"}), "deliveries-json")
    lake.append(staged.withColumn("scheduled_delivery_date", F.to_date("scheduled_delivery_time")),
                *BRONZE_DELIVERIES, partition_by=["scheduled_delivery_date"])
    return staged
