"""How corpus filters interact: what each one removes in every order of application.

Documents are counted by the set of filters that they fail, one small cell per
set. A walk through all subsets of filters in Gray-code order switches one filter
at a time; each cell counts its failed filters that are on, and the running total
of survivors changes only by cells whose counter leaves or reaches zero. What a
filter removes at any step of any order is the difference of two survivor totals.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.staging import staged

#: Too short, repetitive, too many capitals, junk marks, copy of an earlier document.
FILTERS = "ABCDE"
CAPITALS = string.ascii_uppercase.encode()
MEASURES = ("documents", "good", "toxic")


@dataclass(frozen=True)
class TextLimits:
    """A text fails filter A under ``min_words``, B under ``min_distinct_percent`` different
    words, C over ``max_capital_percent`` of A-Z among its characters, D with any of ``marks``."""

    min_words: int = 50
    min_distinct_percent: int = 65
    max_capital_percent: int = 5
    marks: bytes = b"#$%&*|"


def text_failures(text: str, limits: TextLimits = TextLimits()) -> int:
    """Filters A to D that a text fails, as bits 0 to 3. Words are parted by ASCII white space."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    return ((len(words) < limits.min_words)
            | (100 * len(set(words)) < limits.min_distinct_percent * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, CAPITALS))) > limits.max_capital_percent * len(text)) << 2
            | (len(data.translate(None, limits.marks)) < len(data)) << 3)


def document_failures(docs: DataFrame, limits: TextLimits = TextLimits()) -> DataFrame:
    """``doc_id``, ``part`` (the source, empty for a null) and ``failed`` (bits of ``FILTERS``) per row.

    A null text counts as empty. Filter E fails if a smaller id has the same text.
    Rows that repeat the smallest id of a text all pass it; a null id passes only
    if no row of its text has an id.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([text_failures(t, limits) for t in texts], pa.int32()),
                 pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest() for t in texts], pa.binary())],
                ["doc_id", "part", "failed", "content"])

    judged = staged(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, failed int, content binary"),
        "filter-failures")
    # The id is part of the join key, so a text with very many copies is spread over all tasks.
    first = judged.groupBy("content").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("content", "of")
    copy = F.when(first["of"].isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return (judged.join(first, (judged["content"] == first["of"]) & judged["doc_id"].eqNullSafe(first["first_id"]), "left")
            .select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed")))


def survivor_states(cells: np.ndarray) -> np.ndarray:
    """Totals that survive each subset of filters.

    ``cells[part, failed, measure]`` are totals by set of failed filters; the
    result has the subset of active filters in place of ``failed``.
    """
    failed = np.arange(cells.shape[1])
    active = np.zeros(len(failed), int)
    states = np.empty_like(cells)
    states[:, 0] = running = cells.sum(axis=1)
    subset = 0
    for step in range(1, len(failed)):
        toggled = step & -step  # neighbouring Gray codes differ in this bit
        subset ^= toggled
        touched = failed & toggled > 0
        if subset & toggled:
            active[touched] += 1
            running = running - cells[:, touched & (active == 1)].sum(axis=1)
        else:
            active[touched] -= 1
            running = running + cells[:, touched & (active == 0)].sum(axis=1)
        states[:, subset] = running
    return states


def _steps(filters: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """All orders and, for each of their steps, the filter and the subsets before and after it."""
    orders = list(permutations(range(len(filters))))
    at = np.array(orders)
    after = np.cumsum(1 << at, axis=1)
    names = ["".join(filters[i] for i in order) for order in orders]
    return names, at.ravel(), (after - (1 << at)).ravel(), after.ravel()


def audit_orders(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Effect of every filter at every step of every order, within each part.

    ``failures`` has ``part``, ``failed`` (one bit per letter of ``filters``) and the
    booleans ``good`` and ``toxic``; nulls count as false. Returns per ``part``,
    ``filter_order`` and ``step`` (from 1) the documents ``kept`` after the step, ``removed`` in it,
    ``redundant`` (failing the filter but gone before), ``unique_fails`` (failing it alone),
    ``good_lost``, ``toxic_lost`` and ``shapley`` (removed by the filter, summed over all
    orders). No rows give no parts.
    """
    names, at, before, after = _steps(filters)
    every, width = (1 << len(filters)) - 1, len(filters)
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *(
        (name, pa.int64()) for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                some = batch.slice(start, 64)
                cells = np.zeros((some.num_rows, every + 1, len(MEASURES)), np.int64)
                for i, part in enumerate(some.column(1).to_pylist()):
                    for cell in part:
                        cells[i, cell["failed"]] = [cell[m] for m in MEASURES]
                states = survivor_states(cells)
                lost = states[:, before] - states[:, after]
                removed = lost[:, :, 0]
                failing = states[:, :1, 0] - states[:, 1 << at, 0]
                alone = states[:, every - (1 << at), 0] - states[:, [every], 0]
                shares = np.stack([removed[:, at == i].sum(axis=1) for i in range(width)], axis=1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(some.column(0).to_pylist(), len(at)), pa.string()),
                    pa.array(np.tile(np.repeat(names, width), some.num_rows), pa.string()),
                    pa.array(np.tile(np.arange(len(at)) % width + 1, some.num_rows), pa.int32()),
                    *(pa.array(x.ravel(), pa.int64()) for x in (
                        states[:, after, 0], removed, failing - removed, alone, lost[:, :, 1], lost[:, :, 2], shares[:, at]))],
                    schema=schema)

    cells = failures.groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("cells"))  # 32 cells at most
    return parts.mapInArrow(rows, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                  "unique_fails long, good_lost long, toxic_lost long, shapley long")


def with_labels(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``good`` and ``toxic`` from the labels of each document; an id labelled twice counts once."""
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return failures.join(known, "doc_id", "left").select("part", "failed", "good", "toxic")
