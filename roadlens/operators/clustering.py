"""File layout of stored tables: few files, each with a narrow range of several columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.ranks import cut_values, interleaved, part_of
from roadlens.sources.lake import Lake

BITS = 6


def interleave_files(lake: Lake, layer: str, name: str, columns: Sequence[str], partition_by: Sequence[str] = (),
                     target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite a table so that a filter on any one of ``columns`` skips most of its files.

    Each column is cut into 64 parts of equal row counts, and rows are sorted by the interleaved bits of their
    parts. Sorting by the columns in turn would help filters on the first one only. Rows and
    schema stay the same; readers see the old table or the new one.
    """
    rows = lake.read(layer, name)
    parts = [part_of(F.col(c), cut_values(rows, c, 1 << BITS)) for c in columns]
    files = max(1, math.ceil(lake.stored_bytes(layer, name) / target_file_bytes))
    keys = [*partition_by, "_place", *columns]
    laid_out = rows.withColumn("_place", interleaved(parts, BITS)).repartitionByRange(files, *keys).sortWithinPartitions(*keys)
    lake.replace_as_laid_out(laid_out.drop("_place"), layer, name, partition_by)
    return lake.read(layer, name)


def share_of_files_read(rows: DataFrame, column: str) -> DataFrame:
    """``files`` of a table and the mean share of them whose range of ``column`` holds a value that a filter asks for."""
    cuts = cut_values(rows, column, 1 << BITS)
    ranges = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(column).alias("low"), F.max(column).alias("high"))
    spanned = part_of(F.col("high"), cuts) - part_of(F.col("low"), cuts) + 1
    return ranges.agg(F.count("*").alias("files"), F.avg(spanned / (1 << BITS)).alias("share_read"))
