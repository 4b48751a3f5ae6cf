"""CSV and JSON exports load completely, or not at all. All records are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest

from roadlens.jobs.landing import load_deliveries_json, load_maintenance_csv
from roadlens.sources.lake import fresh_lake
from roadlens.sources.schemas import MAINTENANCE_LOGS

NOW = dt.datetime(2024, 1, 31, 12, tzinfo=dt.timezone.utc)
HEADER = ",".join(MAINTENANCE_LOGS.names)


def land(text, name):
    folder = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return folder


def test_csv_keeps_every_text_and_appends_again(spark):
    folder = land(f'{HEADER}\nm1, v ,2024-01-02,"",,"a, ""b""\n\nc",1.5,,,0.1,,NULL,"é\r\n",7.0,\n', "a.csv")
    lake = fresh_lake(spark)
    row = load_maintenance_csv(spark, folder, lake, NOW).first()
    assert tuple(row)[:15] == ("m1", " v ", dt.date(2024, 1, 2), "", None, 'a, "b"\n\nc', 1.5, None, None, 0.1, None,
                               "NULL", "é\r\n", 7.0, None)
    assert row["_source_file"].endswith("a.csv")
    load_maintenance_csv(spark, folder, lake, NOW)
    assert lake.read("bronze", "maintenance_logs_raw").count() == 2


@pytest.mark.parametrize("line", ["m1,v,2024-01-02", "m1,v,yesterday" + "," * 12, "m1,v,2024-01-02" + "," * 13,
                                  "m1,v,2024-01-02,,,,much" + "," * 8])
def test_malformed_csv_row_fails_the_load(spark, line):
    lake = fresh_lake(spark)
    good = "m0,v,2024-01-02" + "," * 12
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        load_maintenance_csv(spark, land(f"{HEADER}\n{good}\n{line}\n", "a.csv"), lake, NOW)
    assert not lake.exists("bronze", "maintenance_logs_raw")


def test_json_records(spark):
    folder = land('{"status": "x ", "delivery_id": "d1", "package_count": 3, "scheduled_delivery_time": "2024-01-02T03:04:05.000006Z"}\n'
                  '{"delivery_id": "d1"}\n', "a.json")
    lake = fresh_lake(spark)
    rows = sorted(load_deliveries_json(spark, folder, lake).selectExpr(
        "status", "package_count", "unix_micros(scheduled_delivery_time)").collect(), key=str)
    assert [tuple(r) for r in rows] == [("x ", 3, 1704164645000006), (None, None, None)]
    for bad in ('{"delivery_id": "d2", "package_count": "many"}', '{"delivery_id": "d2"'):
        with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
            load_deliveries_json(spark, land(bad + "\n", "b.json"), lake)
    assert lake.read("bronze", "deliveries_raw").count() == 2
