"""Runs of symbols (bytes or words) that repeat across a corpus.

A window is a run of ``window`` symbols. To find all equal windows without
moving one row for each, every window elects an anchor: its run of ``gram``
symbols with the smallest hash. Equal windows elect the same anchor, and
neighbours mostly share theirs. With each anchor goes a hash of its surroundings,
as far as windows with this anchor reach.

1. Anchors meet by hash. Where the surroundings are equal too, all is known.
2. Anchors that agree in part alone, mostly at the ends of a repeat, send their
   surroundings as text to the shard of their hash.
3. There they are compared with an index (``resolve``), some anchors at a time.

An anchor in very many different surroundings is too much for one index. Where its
texts are read, some of them at a time are compared, which leaves only the earliest
of equal windows. Those windows then meet by a hash of their own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.staging import staged

#: Text bytes whose anchors make up one shard, and anchors that a task holds before it passes them on.
SHARD_BYTES, HELD_ANCHORS = 16 << 20, 1 << 21
GROUP_SYMBOLS = 1 << 19
#: Part of a shard for anchors with more surroundings than are compared at once.
CROWDED = -1
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat, and how a shard compares the surroundings of anchors.

    ``symbols`` reads a text as an array of numbers above 0. A window is repeated
    if its symbols also start in a document with a smaller id or, unless
    ``across_documents``, earlier in the same one. ``resolve`` takes a matrix
    with one row of symbols per anchor (0: outside the text), the document and the
    first place of each row, and this object; it returns row, start and stop of
    the repeated stretches, counted within the row.
    """

    symbols: Callable[[str | None], np.ndarray]
    window: int
    gram: int
    across_documents: bool
    resolve: Callable[[np.ndarray, np.ndarray, np.ndarray, "Repeats"], tuple[np.ndarray, np.ndarray, np.ndarray]]
    symbol_type: str
    #: Surroundings that are compared at once, or twice as many.
    most_rows: int = 1 << 14

    @property
    def before(self) -> int:
        """Symbols in front of an anchor that windows with it can reach."""
        return self.window - self.gram

    @property
    def around(self) -> int:
        return self.before + self.window


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a = (a ^ (a >> np.uint64(31))) * _A + b
    return (a ^ (a >> np.uint64(29))) * _B


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` symbols, built from runs of half the length."""
    part, size, out, done = _join(symbols, symbols), 1, None, 0
    while True:
        if length & size:
            out = part if out is None else _join(out[:len(out) - size], part[done:])
            done += size
        if done == length:
            return out
        part = _join(part[:-size], part[size:])
        size *= 2


def _sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``length`` values."""
    size = 1
    while size * 2 <= length:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[:len(values) - (length - size)], values[length - size:]) if size < length else values


def anchors(texts: list[np.ndarray], spec: Repeats) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, place, hash and hash of the surroundings of each anchor of some texts."""
    gap = np.zeros(spec.window, np.uint64)
    row = np.concatenate([gap, *(x for t in texts for x in (t, gap))])
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(np.append(0, lengths[:-1] + spec.window)) + spec.window
    grams = run_hashes(row, spec.gram)
    width = spec.before + 1
    least = _sliding(grams, width, np.minimum)
    inside = np.zeros(len(least) + 1, np.int32)
    whole = lengths >= spec.window
    np.add.at(inside, starts[whole], 1)
    np.add.at(inside, (starts + lengths - spec.window + 1)[whole], -1)
    least = np.where(np.cumsum(inside)[:-1] > 0, least, np.uint64(0))
    elected = _sliding(np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]), width, np.maximum)
    at = np.flatnonzero((elected == grams) & (grams > 0))
    text = np.searchsorted(starts, at, side="right") - 1
    return text, at - starts[text], grams[at], run_hashes(row, spec.around)[at - spec.before]


def _groups(batches: Iterator[pa.RecordBatch], spec: Repeats) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Document ids and symbols of some texts at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc.as_py())
            texts.append(spec.symbols(text.as_py()))
            size += len(texts[-1])
            if size >= GROUP_SYMBOLS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _anchor_rows(docs: DataFrame, spec: Repeats, shards: int) -> DataFrame:
    """Anchors by shard, many to a row: a column of packed numbers for each property."""
    names = ["gram", "around", "doc", "place"]

    def packed(held: list[tuple]) -> pa.RecordBatch:
        doc, place, gram, around = (np.concatenate(x) for x in zip(*held))
        shard = gram % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order])) + 1
        columns = [(gram // np.uint64(shards)).astype("<u4"), around, doc, place.astype("<i4")]
        cut = [np.split(c[order], cuts) for c in columns]
        cut[2] = [np.diff(c, prepend=0) for c in cut[2]]  # ids follow each other, so steps compress better
        return pa.RecordBatch.from_arrays(
            [pa.array([int(s[0]) for s in np.split(shard[order], cuts)], pa.int32()),
             *(pa.array([p.tobytes() for p in c], pa.binary()) for c in cut)], ["shard", *names])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for ids, texts in _groups(batches, spec):
            text, place, gram, around = anchors(texts, spec)
            if len(text):
                held.append((np.array(ids, np.int64)[text], place, gram, around))
                count += len(text)
            if count >= HELD_ANCHORS:
                yield packed(held)
                held, count = [], 0
        if held:
            yield packed(held)

    return docs.mapInArrow(rows, "shard int, " + ", ".join(f"{n} binary" for n in names))


def _meetings(rows: DataFrame, spec: Repeats) -> DataFrame:
    """Anchors that are repeated with all around them (``known``) or whose surroundings must be compared."""

    def meet(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(b.as_py(), kind) for b in table.column(name)]
        gram, around, place = (np.concatenate(read(n, k)) for n, k in (("gram", "<u4"), ("around", "<u8"), ("place", "<i4")))
        doc = np.concatenate([np.cumsum(d) for d in read("doc", "<i8")])
        order = np.lexsort((place, doc, around, gram))
        gram, around, doc, place = gram[order], around[order], doc[order], place[order]
        new_gram = np.append(True, gram[1:] != gram[:-1])
        new = new_gram | np.append(True, around[1:] != around[:-1])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        known = doc > doc[first]
        if not spec.across_documents:
            known |= (doc == doc[first]) & (place > place[first])
        group = np.cumsum(new_gram) - 1
        several = np.bincount(group, weights=new)[group] > 1
        if spec.across_documents:
            starts = np.flatnonzero(new_gram)
            several &= (np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts))[group]
        told = known | several
        asked = np.bincount(group, weights=told & ~known).astype(np.int64)
        crowded = asked > spec.most_rows
        part = np.where(crowded, CROWDED, np.cumsum(np.where(crowded, 0, asked)) // spec.most_rows)[group]
        return pa.table({"shard": pa.array(np.full(told.sum(), table.column("shard")[0].as_py()), pa.int32()),
                         "part": pa.array(part[told], pa.int32()), "doc_id": doc[told],
                         "place": pa.array(place[told], pa.int32()), "known": known[told]})

    return rows.groupBy("shard").applyInArrow(meet, "shard int, part int, doc_id long, place int, known boolean")


def _to_compare(shard: np.ndarray, part: np.ndarray, doc: np.ndarray, first: np.ndarray,
                symbols: np.ndarray | None = None, stop: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of symbols for a part of a shard, or stretches that are known to be repeated."""
    texts = pa.nulls(len(doc), pa.binary()) if symbols is None else pa.array([s.tobytes() for s in symbols], pa.binary())
    stops = pa.nulls(len(doc), pa.int32()) if stop is None else pa.array(stop, pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(shard, pa.int32()), pa.array(part, pa.int32()), pa.array(doc, pa.int64()), pa.array(first, pa.int32()),
         texts, stops], ["shard", "part", "doc_id", "first", "symbols", "stop"])


def _single_windows(doc: np.ndarray, first: np.ndarray, around: np.ndarray, spec: Repeats,
                    spread: int) -> Iterator[pa.RecordBatch]:
    """Compare some surroundings of crowded anchors; windows that aren't repeated among them go on one by one."""
    row, start, stop = spec.resolve(around, doc, first, spec)
    steps = np.zeros((len(around), spec.before + 2), np.int32)
    np.add.at(steps, (row, start), 1)
    np.add.at(steps, (row, stop - spec.window + 1), -1)
    found = np.cumsum(steps, axis=1)[:, :-1] > 0
    edges = np.diff(found.astype(np.int8), axis=1, prepend=0, append=0)
    (row, start), (_, end) = np.nonzero(edges > 0), np.nonzero(edges < 0)
    if len(row):
        yield _to_compare(np.full(len(row), CROWDED), doc[row] % spread, doc[row], first[row] + start,
                          stop=first[row] + end - 1 + spec.window)
    inside = (around[:, :spec.before + 1] > 0) & (around[:, spec.window - 1:] > 0)
    row, start = np.nonzero(inside & ~found)
    if len(row):
        hashes = run_hashes(around.ravel().astype(np.uint64), spec.window)[row * spec.around + start]
        windows = np.lib.stride_tricks.sliding_window_view(around, spec.window, axis=1)[row, start]
        yield _to_compare(np.full(len(row), CROWDED), (hashes % np.uint64(spread)).astype(np.int64), doc[row],
                          first[row] + start, windows)


def _surroundings(docs: DataFrame, asked: DataFrame, spec: Repeats) -> DataFrame:
    """The symbols around the anchors in ``asked``, by part of a shard; those of crowded anchors as single windows."""
    crowded = asked.where(F.col("part") == CROWDED).count()
    spread = max(1, math.ceil(crowded * (spec.before + 1) / spec.most_rows))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gap = np.zeros(spec.window, np.uint64)
        held, count = [], 0

        def release() -> Iterator[pa.RecordBatch]:
            columns = [np.concatenate(x) for x in zip(*held)]
            for at in range(0, count, spec.most_rows):
                yield from _single_windows(*(c[at:at + spec.most_rows] for c in columns), spec, spread)

        for batch in batches:
            for doc, text, places in zip(*(batch.column(i) for i in range(3))):
                own = np.concatenate([gap, spec.symbols(text.as_py()), gap]).astype(spec.symbol_type)
                shard, part, place = (places.values.field(i).to_numpy() for i in range(3))
                fits = place + 2 * spec.window <= len(own)  # a row that repeats an id may have another text
                shard, part, place = shard[fits], part[fits], place[fits].astype(np.int64)
                around = np.lib.stride_tricks.sliding_window_view(own, spec.around)[place + spec.gram]
                ids, first, apart = np.full(len(place), doc.as_py()), place - spec.before, part == CROWDED
                if not apart.all():
                    yield _to_compare(*(c[~apart] for c in (shard, part, ids, first, around)))
                if apart.any():
                    held.append((ids[apart], first[apart], around[apart]))
                    count += len(held[-1][0])
                if count >= spec.most_rows:
                    yield from release()
                    held, count = [], 0
        if held:
            yield from release()

    wanted = asked.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "part", "place")).alias("places"))
    return (docs.join(wanted, "doc_id").select("doc_id", "text", "places")
            .mapInArrow(rows, "shard int, part int, doc_id long, first int, symbols binary, stop int"))


def _compared(rows: DataFrame, spec: Repeats) -> DataFrame:
    """Repeated stretches that each part of a shard finds in the symbols sent to it, and those sent as known."""

    def compare(table: pa.Table) -> pa.Table:
        known = table.filter(table.column("stop").is_valid())
        table = table.filter(table.column("stop").is_null())
        out = [known.select(["doc_id", "first", "stop"]).rename_columns(["doc_id", "start", "stop"])]
        if len(table):
            matrix = np.frombuffer(b"".join(table.column("symbols").to_pylist()), spec.symbol_type).reshape(len(table), -1)
            doc, first = table.column("doc_id").to_numpy(), table.column("first").to_numpy().astype(np.int64)
            row, start, stop = spec.resolve(matrix, doc, first, spec)
            out.append(pa.table({"doc_id": doc[row], "start": pa.array(first[row] + start, pa.int32()),
                                 "stop": pa.array(first[row] + stop, pa.int32())}))
        return pa.concat_tables(out)

    return rows.groupBy("shard", "part").applyInArrow(compare, "doc_id long, start int, stop int")


def repeated_spans(docs: DataFrame, spec: Repeats) -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` (array of ``start``, ``stop``) of every document.

    Spans cover what repeated windows cover; they may overlap, touch and reach
    beyond the text. A document without any has null, as have rows without an id,
    which take no part. Rows that repeat an id are taken as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    met = staged(_meetings(_anchor_rows(docs.where("doc_id is not null"), spec, shards), spec), "anchors")
    known = met.where("known").select("doc_id", (F.col("place") - spec.before).alias("start"),
                                      (F.col("place") + spec.window).alias("stop"))
    found = _compared(_surroundings(docs, met.where("not known"), spec), spec)
    spans = known.unionByName(found).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans")


def covered(length: int, spans: pa.Scalar) -> np.ndarray:
    """Which of ``length`` symbols lie in a span."""
    steps = np.zeros(length + 1, np.int64)
    if spans.is_valid:
        start, stop = (np.clip(spans.values.field(i).to_numpy(), 0, length) for i in range(2))
        np.add.at(steps, start, 1)
        np.add.at(steps, stop, -1)
    return np.cumsum(steps)[:-1] > 0
