"""Clean service records (silver): parts list, gaps to the previous service,
cost per km, emergency flag and sanitised mechanic notes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.series import with_neighbours
from roadlens.operators.features import distinct_records

CLEAN_MAINTENANCE_COLUMNS = [
    "maintenance_id", "vehicle_id", "maintenance_date", "maintenance_type", "service_category",
    "parts_list", "total_cost", "odometer_reading", "km_since_prev_service", "days_since_prev_service",
    "cost_per_km", "is_emergency", "notes_clean",
]

# Characters kept in notes: Unicode letters and digits, white space and . , - /
NOTE_DROP = r"[^\p{L}\p{Nd}\s\p{Z}.,/\-]"
NOTE_SPACE = r"[\s\p{Z}]+"


def parts_list(col: str = "parts_replaced") -> F.Column:
    """Comma list -> array of trimmed, non-empty items in order; NULL gives []."""
    items = F.split(F.coalesce(F.col(col), F.lit("")), ",")
    trimmed = F.transform(items, lambda x: F.regexp_replace(x, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return F.filter(trimmed, lambda x: x != "")


def clean_notes(col: str = "mechanic_notes") -> F.Column:
    kept = F.regexp_replace(F.col(col), NOTE_DROP, "")
    return F.regexp_replace(F.regexp_replace(kept, NOTE_SPACE, " "), r"^ | $", "")


def clean_maintenance(logs: DataFrame, month_buckets: bool = True) -> DataFrame:
    """One row per maintenance_id with the vehicle's previous service carried in.

    The previous record is found per vehicle in (date, id) order; records are
    bucketed by month so a vehicle with very many records is spread over tasks.
    """
    d = distinct_records(logs)
    bucket = None
    if month_buckets:
        d = d.withColumn("_bucket", (F.year("maintenance_date") * 12 + F.month("maintenance_date")).cast("long"))
        bucket = "_bucket"
    d = with_neighbours(d, ["vehicle_id"], ["maintenance_date", "maintenance_id"],
                        ["maintenance_date", "odometer_reading"], direction="prev", bucket=bucket, prefix="prev_")
    km = F.col("odometer_reading") - F.col("prev_odometer_reading")
    return d.select(
        "maintenance_id", "vehicle_id", "maintenance_date", "maintenance_type", "service_category",
        parts_list().alias("parts_list"), "total_cost", "odometer_reading",
        km.alias("km_since_prev_service"),
        F.datediff("maintenance_date", "prev_maintenance_date").alias("days_since_prev_service"),
        F.when(km > 0, F.col("total_cost") / km).alias("cost_per_km"),
        F.coalesce(F.col("maintenance_type") == "EMERGENCY", F.lit(False)).alias("is_emergency"),
        clean_notes().alias("notes_clean"))


def service_compliance(vehicles: DataFrame, logs: DataFrame, tel: DataFrame, as_of: dt.date) -> DataFrame:
    """For every active vehicle: distance to or past its next service, and its last inspection.

    The service due is the one noted on the latest date that notes any, the
    nearest if that date has several. What isn't known is NULL.
    """
    odometer = (tel.where(F.col("event_date") <= F.lit(as_of)).groupBy("vehicle_id")
                .agg(F.max("odometer_km").alias("odometer_km")))
    due = F.col("next_service_due_km")
    services = logs.where(F.col("maintenance_date") <= F.lit(as_of)).groupBy("vehicle_id").agg(
        F.max_by(due, F.when(due.isNotNull(), F.struct("maintenance_date", -due))).alias("next_service_due_km"),
        F.max(F.when(F.col("service_category") == "INSPECTION", F.col("maintenance_date"))).alias("last_inspection_date"))
    overdue = F.col("odometer_km") - F.col("next_service_due_km")
    return (vehicles.where("is_active").select("vehicle_id")
            .join(odometer, "vehicle_id", "left").join(services, "vehicle_id", "left")
            .select("vehicle_id", "odometer_km", "next_service_due_km", overdue.alias("km_overdue"),
                    (overdue > 0).alias("is_overdue"), "last_inspection_date"))
