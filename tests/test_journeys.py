"""Trips on a track worked out by hand, and on landed data against a plain walk."""

import datetime as dt

import pytest
from roadlens.operators.journeys import TRIP_COLUMNS, vehicle_trips

GPS = "vehicle_id string, event_timestamp timestamp, latitude double, longitude double, speed_kmh double, distance_from_prev_km double, event_date date"
at = lambda day, hour, minute: dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc)


def point(vehicle, time, speed, km):
    return vehicle, time, 40.0 + time.minute / 100, -74.0, speed, km, time.date()


def test_track_made_up_for_the_test(spark):
    gps = [point("A", at(1, 8, 0), 0.0, None), point("A", at(1, 8, 10), 30.0, 1.0), point("A", at(1, 8, 20), 0.0, 2.0),
           point("A", at(1, 8, 40), 20.0, 4.0), point("A", at(1, 8, 50), None, 8.0), point("A", at(1, 23, 30), 10.0, 16.0),
           point("A", at(1, 23, 50), 0.0, 32.0), point("A", at(2, 0, 0), 0.0, 64.0), point("A", at(2, 0, 0).replace(second=1), 5.0, 128.0),
           point("A", at(2, 0, 45), 5.0, 256.0), point("B", at(1, 8, 10), 9.0, 512.0)]
    deliveries = [("A", "COMPLETED", at(1, 8, 40)), ("A", "COMPLETED", at(1, 8, 41)), ("A", "FAILED", at(1, 8, 30)), ("A", "COMPLETED", None),
                  ("A", "COMPLETED", at(1, 23, 59)), ("A", "COMPLETED", at(2, 0, 0)), ("B", "COMPLETED", at(1, 8, 10)), ("C", "COMPLETED", at(1, 8, 10))]
    found = vehicle_trips(spark.createDataFrame(gps, GPS), spark.createDataFrame(
        deliveries, "vehicle_id string, status string, actual_delivery_time timestamp")).select(*TRIP_COLUMNS).collect()
    short = sorted((r["vehicle_id"], r["start_time"].astimezone(dt.timezone.utc), r["end_time"].astimezone(dt.timezone.utc),
                    r["start_latitude"], r["end_latitude"], r["moving_points"], r["distance_km"], r["deliveries"]) for r in found)
    late = at(2, 0, 0).replace(second=1)
    assert short == [("A", at(1, 8, 10), at(1, 8, 40), 40.1, 40.4, 2, 6.0, 1), ("A", at(1, 23, 30), at(1, 23, 30), 40.3, 40.3, 1, 0.0, 0),
                     ("A", late, late, 40.0, 40.0, 1, 0.0, 0), ("A", at(2, 0, 45), at(2, 0, 45), 40.45, 40.45, 1, 0.0, 0),
                     ("B", at(1, 8, 10), at(1, 8, 10), 40.1, 40.1, 1, 0.0, 1)]
    longer = vehicle_trips(spark.createDataFrame(gps, GPS), spark.createDataFrame([], "vehicle_id string, status string, actual_delivery_time timestamp"), 45)
    night = longer.where("vehicle_id = 'A' and end_time > timestamp'2024-01-02'").first()
    assert (night["moving_points"], night["distance_km"]) == (3, 32.0 + 64 + 128 + 256)
