"""Interleaved files keep their rows and let each filter skip most of them."""

from pyspark.sql import functions as F

from roadlens.jobs.common import Layers
from roadlens.operators.clustering import interleave_files, share_of_files_read
from roadlens.sources.lake import Lake, new_run_dir


def test_each_filter_skips_files(spark, small):
    lake, raw = Lake(spark, new_run_dir(spark, "lake")), Layers(spark, small).raw.gps()
    lake.replace(raw, "bronze", "clustered")
    rows = interleave_files(lake, "bronze", "clustered", ["vehicle_id", "timestamp"], target_file_bytes=lake.stored_bytes("bronze", "clustered") // 16)
    assert rows.schema == raw.schema and rows.exceptAll(raw).count() == raw.exceptAll(rows).count() == 0
    for column in ("vehicle_id", "timestamp"):
        found = share_of_files_read(rows, column).first()
        assert found["files"] >= 12 and found["share_read"] < 0.5
    day = rows.where(F.col("timestamp").between("2024-01-10", "2024-01-11")).select("_metadata.file_path").distinct().count()
    assert day < 9
