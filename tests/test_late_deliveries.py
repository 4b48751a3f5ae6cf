"""Alerts for late deliveries: each rule on made-up records, restarts, and a plain calculation over landed records."""

import datetime as dt

from pyspark.sql import functions as F

from roadlens.jobs.common import Layers
from roadlens.jobs.streams import late_delivery_alerts
from roadlens.sources.lake import new_run_dir
from roadlens.sources.schemas import DECLARED
from roadlens.streaming.late_deliveries import CLOCK, delivery_source, late_delivery_stream, read_late_deliveries


def _at(hour, minute=0):
    return dt.datetime(2024, 1, 5, hour, minute)


def test_alerts_follow_deadlines_over_restarts(spark):
    run = new_run_dir(spark, "late-test")
    spark.createDataFrame([], CLOCK).write.parquet(f"{run}/clock")

    def land(*records):
        """Records as id, vehicle, arrival, scheduled delivery and status."""
        rows = spark.createDataFrame(records, "delivery_id string, vehicle_id string, _ingestion_time timestamp, scheduled_delivery_time timestamp, status string")
        schema = DECLARED["deliveries"]
        rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
                    ).coalesce(1).write.mode("append").parquet(f"{run}/records")

    def alerts():
        late_delivery_stream(delivery_source(spark, f"{run}/records"), spark.readStream.schema(CLOCK).parquet(f"{run}/clock"),
                             f"{run}/alerts", f"{run}/progress", available_now=True).awaitTermination()
        assert spark.read.parquet(f"{run}/alerts").groupBy("delivery_id", "resolved_time").count().where("count > 1").isEmpty()
        return {r.delivery_id: (r.vehicle_id, r.alert_time, r.resolved_time) for r in read_late_deliveries(spark, f"{run}/alerts").collect()}

    land(("silent", "V1", _at(8), _at(10), "SCHEDULED"), ("silent", "V2", _at(8), _at(9), None),  # two at once: greatest values
         ("in time", "V1", _at(8), _at(10), "SCHEDULED"), ("late", "V1", _at(8), _at(9), "SCHEDULED"))
    assert alerts() == {}
    land(("in time", "V1", _at(10, 15), _at(10), " failed"), ("late", "V9", _at(10, 20), _at(23), "IN_PROGRESS"),
         ("born late", "V3", _at(10, 20), _at(7), "SCHEDULED"))
    first = {"silent": ("V2", _at(10, 15), None), "late": ("V1", _at(9, 15), None)}
    assert alerts() == first
    assert alerts() == first
    spark.createDataFrame([(_at(11),)], CLOCK).write.mode("append").parquet(f"{run}/clock")  # only time passes
    assert alerts() == first | {"born late": ("V3", _at(10, 20), None)}
    land(("late", "V1", _at(12), _at(9), "completed "), ("late", "V1", _at(12, 5), _at(9), "completed "), ("in time", "V1", _at(12), _at(10), "FAILED"))
    assert alerts() == first | {"born late": ("V3", _at(10, 20), None), "late": ("V1", _at(9, 15), _at(12))}


def test_deliveries_are_followed_without_a_python_call_for_each(spark, small, capsys):
    run = new_run_dir(spark, "late-test")
    spark.createDataFrame([], CLOCK).write.parquet(f"{run}/clock")
    stream = late_delivery_stream(delivery_source(spark, f"{small}/deliveries.parquet"), spark.readStream.schema(CLOCK).parquet(f"{run}/clock"),
                                  f"{run}/alerts", f"{run}/progress", available_now=True)
    stream.awaitTermination()
    stream.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan


def test_alerts_equal_a_plain_calculation(spark, small):
    records = {}
    for r in Layers(spark, small).raw.deliveries().collect():
        records.setdefault(r.delivery_id, []).append(r)
    expected = set()
    for delivery, rows in records.items():
        arrival = min(r._ingestion_time for r in rows)
        first = [r for r in rows if r._ingestion_time == arrival]
        best = lambda column: max((r[column] for r in first if r[column] is not None), default=None)
        deadline = best("scheduled_delivery_time") + dt.timedelta(minutes=15)
        closed = min((r._ingestion_time for r in rows if (r.status or "").strip(" ").upper() in ("COMPLETED", "FAILED", "CANCELLED")), default=None)
        if closed is None or closed > max(deadline, arrival):
            expected.add((delivery, best("vehicle_id"), best("driver_id"), deadline, max(deadline, arrival), closed))
    found = late_delivery_alerts(spark, small).collect()
    assert expected and len(found) == len(expected) and set(map(tuple, found)) == expected
