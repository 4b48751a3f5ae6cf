"""Clean GPS and telemetry on hand-made rows: order of steps, flags at their bounds, NULLs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.config import DEFAULT_NOW
from roadlens.operators.gps import clean_gps
from roadlens.operators.telemetry import clean_telemetry
from roadlens.sources.schemas import GPS_RAW, TELEMETRY_RAW

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 5, 23, 59, 0, tzinfo=UTC)


def gps_row(vid, ts, lat, lon, speed=30.0, acc=5.0, ingest=None, src="f1", alt=10.0):
    ingest = ingest or (ts or T0) + dt.timedelta(minutes=1)
    return (vid, ts, lat, lon, speed, 90.0, alt, acc, ingest, src, ingest.date())


def test_gps_segments_dedup_and_flags(spark):
    rows = [
        gps_row("V1", T0, 40.70, -74.00),
        # outside the box: dropped before the previous point is taken
        gps_row("V1", T0 + dt.timedelta(seconds=30), 41.50, -74.00),
        # a re-sent copy arriving later wins the dedup
        gps_row("V1", T0 + dt.timedelta(seconds=60), 40.71, -74.00, alt=11.0),
        gps_row("V1", T0 + dt.timedelta(seconds=60), 40.71, -74.00, alt=99.0,
                ingest=T0 + dt.timedelta(hours=5)),
        # crosses midnight; the segment counts toward the later date
        gps_row("V1", T0 + dt.timedelta(seconds=120), 40.72, -74.00, speed=121.0, acc=None),
        gps_row(None, T0, 40.7, -74.0),
        gps_row("V2", None, 40.7, -74.0),
    ]
    raw = spark.createDataFrame(rows, GPS_RAW)
    out = {r["event_timestamp"]: r for r in clean_gps(raw, DEFAULT_NOW, bucket_seconds=60).collect()}
    assert len(out) == 3
    first = out[T0.replace(tzinfo=None)]
    assert first["distance_from_prev_km"] is None and first["time_from_prev_sec"] is None
    assert first["calculated_speed_kmh"] is None and first["speed_anomaly_flag"] is False
    assert first["location_region"] == "NYC-MANHATTAN" and first["_data_quality_score"] == 1.0
    second = out[(T0 + dt.timedelta(seconds=60)).replace(tzinfo=None)]
    assert second["altitude_m"] == 99.0
    assert second["time_from_prev_sec"] == 60
    assert second["distance_from_prev_km"] == pytest.approx(1.11195, rel=1e-4)
    third = out[(T0 + dt.timedelta(seconds=120)).replace(tzinfo=None)]
    assert third["event_date"] == dt.date(2024, 1, 6)
    assert third["speed_anomaly_flag"] is True
    assert third["_data_quality_score"] == 0.6


def tel_row(vid, ts, engine=90.0, oil=40.0, tires=(32.0, 32.0, 32.0, 32.0), battery=12.5, odo=1000.0,
            rpm=1500.0, throttle=20.0, ingest=None, src="f"):
    ingest = ingest or ts + dt.timedelta(minutes=1)
    return (vid, ts, engine, oil, *tires, 50.0, battery, odo, rpm, throttle, False, ingest, src, ingest.date())


def test_telemetry_flags_at_bounds(spark):
    ts = [T0 + dt.timedelta(seconds=i) for i in range(8)]
    rows = [
        tel_row("V", ts[0], engine=110.0, oil=30.0, battery=12.0),        # all at bounds: healthy
        tel_row("V", ts[1], engine=110.1, oil=29.9, battery=11.99),       # three problems
        tel_row("V", ts[2], engine=None, oil=None, battery=None),         # NULL flags earn no points
        tel_row("V", ts[3], tires=(20.0, 20.0, 20.0, None)),              # NULL tyre: NULL stats
        tel_row("V", ts[4], tires=(28.0, 28.0, 36.0, 36.0)),              # variance 16 > 5
        tel_row("V", ts[5], rpm=999.0, throttle=9.9),                     # idling
        tel_row("V", ts[6], engine=-0.1),                                 # below 0
        tel_row("V", ts[6], engine=50.0, ingest=T0 + dt.timedelta(hours=3)),  # later copy wins
    ]
    out = clean_telemetry(spark.createDataFrame(rows, TELEMETRY_RAW), DEFAULT_NOW).orderBy("event_timestamp").collect()
    assert len(out) == 7
    assert (out[0]["engine_temp_anomaly"], out[0]["oil_pressure_anomaly"], out[0]["battery_health_flag"]) == (False, False, True)
    assert out[0]["overall_health_score"] == 1.0
    assert (out[1]["engine_temp_anomaly"], out[1]["oil_pressure_anomaly"], out[1]["battery_health_flag"]) == (True, True, False)
    assert out[1]["overall_health_score"] == 0.25
    assert out[2]["engine_temp_anomaly"] is None and out[2]["overall_health_score"] == 0.25
    assert out[2]["_data_quality_score"] == 0.4
    assert out[3]["avg_tire_pressure_psi"] is None and out[3]["tire_pressure_anomaly"] is None
    assert out[4]["tire_pressure_variance"] == 16.0 and out[4]["tire_pressure_anomaly"] is True
    assert out[5]["is_idling"] is True
    assert out[6]["engine_temp_c"] == 50.0


def test_silver_builds_match_duckdb_on_odd_tables(spark, odd):
    duckdb = pytest.importorskip("duckdb")
    from roadlens.operators.gps import CLEAN_GPS_SQL
    from roadlens.operators.telemetry import CLEAN_TELEMETRY_SQL
    from roadlens.sources.raw import RawTables
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("gps_readings", "telemetry_readings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    raw = RawTables(spark, odd)
    for sql, built, key in ((CLEAN_GPS_SQL, clean_gps(raw.gps(), DEFAULT_NOW), "distance_from_prev_km"),
                            (CLEAN_TELEMETRY_SQL, clean_telemetry(raw.telemetry(), DEFAULT_NOW), "overall_health_score")):
        expect = con.execute(f"SELECT vehicle_id, event_timestamp, {key} FROM ({sql})").fetchall()
        got = built.select("vehicle_id", "event_timestamp", key).collect()
        norm = lambda rows: sorted((r[0], r[1].replace(tzinfo=None), None if r[2] is None else round(r[2], 9))
                                   for r in rows)
        assert norm(got) == norm(expect)
