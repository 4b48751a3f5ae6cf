"""Compaction: merge the small files that many loads leave in a table's partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from roadlens.sources.lake import Lake

TARGET_FILE_BYTES = 128 * 1024 * 1024


def loose_partitions(lake: Lake, layer: str, name: str, target_file_bytes: int = TARGET_FILE_BYTES) -> dict[str, int]:
    """Partitions with two files that would fit together into the target size, and how many files each should have.

    Files are planned to hold one to two targets, so that any two of them stay above it even if sorting makes them
    smaller. A partition always gets fewer files than it has.
    """
    parts = lake.files(layer, name).groupBy("part").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
                                                        F.sort_array(F.collect_list("bytes")).alias("sizes"))
    loose = parts.where((F.col("files") > 1) & (F.get("sizes", F.lit(0)) + F.get("sizes", F.lit(1)) <= target_file_bytes))
    return {part: max(1, min(size // target_file_bytes, files - 1)) for part, files, size in loose.select("part", "files", "bytes").collect()}


def compact_table(lake: Lake, layer: str, name: str, partition_by: Sequence[str], sort_by: Sequence[str],
                  target_file_bytes: int = TARGET_FILE_BYTES) -> tuple[int, int]:
    """Merge small files of a table without changing a row; returns its numbers of files before and after.

    Afterwards no partition has two files that fit together into the target size, and its rows lie in the order of
    ``sort_by``. Compact partitions are neither read nor moved. Readers see the old files or the new ones, and a stop
    halfway leaves the old ones.
    """
    before = lake.files(layer, name).count()
    # A second pass is needed only if sorted rows take less than half their former room.
    while loose := loose_partitions(lake, layer, name, target_file_bytes):
        lake.rewrite_partitions(layer, name, loose, partition_by, sort_by, target_file_bytes)
    return before, lake.files(layer, name).count()
