"""Sharding along a Hilbert curve.

Metadata columns are quantised to a small grid, by the share of rows with lower values, and each cell gets its place on a
Hilbert curve, on which neighbours differ in one coordinate by one. Rows in the
order of the curve are cut into runs of equal size. Each run covers a narrow
range of every column, so file statistics prune on any of them. Everything runs
on DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.ranks import cut_values, part_of
from roadlens.llm.staging import staged

BITS = 4
#: Hash values that split the rows of one cell, and those of one large group.
FINE, SPLIT = 4096, 1024


def curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """Digit and next state for each (state, corner) of the ``dims``-dimensional curve.

    A state is an entry corner and a direction. Inside a cell the corners are
    visited in Gray-code order, turned so that they start and end where the
    neighbouring cells need it.
    """
    n, full = dims, (1 << dims) - 1
    left = lambda x, k: (x << k % n | x >> (n - k % n)) & full
    trailing = lambda x: (~x & x + 1).bit_length() - 1
    rank = {w ^ w >> 1: w for w in range(1 << n)}
    digits, states = [], []
    for state in range((1 << n) * n):
        entry, turn = divmod(state, n)
        for corner in range(1 << n):
            w = rank[left(corner ^ entry, n - (turn + 1) % n)]
            start = (w - 1) // 2 * 2 if w else 0
            along = 0 if w == 0 else trailing(w if w % 2 else w - 1) % n
            digits.append(w)
            states.append((entry ^ left(start ^ start >> 1, turn + 1)) * n + (turn + along + 1) % n)
    return digits, states


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Place on the curve of a cell given by integer columns from 0 to ``2**bits - 1``."""
    n = len(coordinates)
    digits, states = (F.array(*map(F.lit, table)) for table in curve_steps(n))
    corners = F.array(*(reduce(lambda a, b: a + b, (F.shiftright(c, bit).bitwiseAND(1) * (1 << j)
                                                    for j, c in enumerate(coordinates)))
                        for bit in range(bits - 1, -1, -1)))

    def step(at: Column, corner: Column) -> Column:
        place = (at["state"] * (1 << n) + corner + 1).cast("int")
        return F.struct((at["index"] * (1 << n) + F.element_at(digits, place)).alias("index"),
                        F.element_at(states, place).alias("state"))

    start = F.struct(F.lit(0).alias("index"), F.lit(0).alias("state"))
    return F.aggregate(corners, start, step)["index"]


def _running(rows: DataFrame, by: list[str], order: str, values: list[str]) -> DataFrame:
    """For each (``by``, ``order``): the totals of ``values`` in what comes before it under ``by``."""
    before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(*by, order).agg(*(F.sum(v).alias(v) for v in values)).select(
        *by, order, *(F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{order}_{v}") for v in values))


def shard_by_curve(docs: DataFrame, shards: int = 24, dimensions: tuple[str, ...] = ("lang", "source"),
                   overhead: int = 8) -> DataFrame:
    """Cut documents into shards of nearly equal bytes along a Hilbert curve.

    Takes ``doc_id``, ``text`` and the string columns in ``dimensions``; text
    length is one more dimension. Other columns are ignored. A row weighs the
    UTF-8 bytes of its text (none for a null) plus ``overhead``. Equal texts stay in one
    shard and take the place of their first cell; only a group above a quarter of a
    shard is split. Returns one row per input row: ``doc_id``, ``size``,
    ``text_crc32``, ``cell`` (place on the curve), ``shard`` and ``slot`` (place
    in the shard). Nulls sort as empty strings; repeated rows keep separate slots;
    an empty table gives an empty result.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    measured = docs.select(
        "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("copy"), *(F.coalesce(c, F.lit("")).alias(f"d{i}") for i, c in enumerate(dimensions)))
    measured = staged(measured.withColumn(f"d{len(dimensions)}", F.col("size")), "shard-sizes")
    total = measured.agg(F.sum("size")).first()[0] or 1
    axes = [f"d{i}" for i in range(len(dimensions) + 1)]
    cells = measured.withColumn("own_cell", hilbert_index([part_of(F.col(a), cut_values(measured, a, 1 << BITS)) for a in axes]))

    groups = cells.groupBy("copy").agg(F.min("own_cell").alias("cell"), F.sum("size").alias("group_size"))
    large = F.col("group_size") * 4 * shards > total
    rows = (cells.join(groups, "copy")
            .withColumn("fine", F.pmod("copy", F.lit(FINE)).cast("int"))
            .withColumn("part", F.when(large, F.pmod(F.xxhash64("doc_id"), F.lit(SPLIT)) + 1).otherwise(0).cast("int"))
            .withColumn("unit", F.when(large, F.xxhash64("doc_id")).otherwise(F.col("copy")))
            .select("doc_id", "size", "text_crc32", "cell", "fine", "part", "unit", F.lit(1).cast("long").alias("n")))
    rows = staged(rows, "shard-order")

    sums = ["size", "n"]
    counts = rows.groupBy("cell", "fine", "part").agg(*(F.sum(v).alias(v) for v in sums))
    starts = (_running(counts, ["cell", "fine"], "part", sums)
              .join(_running(counts, ["cell"], "fine", sums), ["cell", "fine"])
              .join(_running(counts, [], "cell", sums), "cell")
              .select("cell", "fine", "part", *(sum((F.col(f"{k}_{v}") for k in ("cell", "fine")), F.col(f"part_{v}"))
                                                .alias(f"start_{v}") for v in sums)))
    inside = Window.partitionBy("cell", "fine", "part")
    in_order = inside.orderBy("unit", "doc_id", "size")
    up_to_unit = inside.orderBy("unit").rangeBetween(Window.unboundedPreceding, 0)
    middle = (F.col("start_size") + F.sum("size").over(up_to_unit)
              - F.sum("size").over(Window.partitionBy("cell", "fine", "part", "unit")) / 2)
    placed = (rows.join(starts, ["cell", "fine", "part"])
              .withColumn("place", F.col("start_n") + F.row_number().over(in_order) - 1)
              .withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
              .select("doc_id", "size", "text_crc32", "cell", "shard", "place"))
    placed = staged(placed, "shard-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "cell", "shard", (F.col("place") - F.col("first")).alias("slot"))
