"""Repeated byte strings by an enhanced suffix array.

Suffixes in sorted order, with the length that neighbours have in common, form a
tree of intervals: all suffixes of an interval start with the same string. A scan
with a stack walks the tree. An interval whose strings follow different bytes
can't be extended to the left, so it is a maximal repeat; it lists all places
where its string occurs, not just neighbouring ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm.repeats import Repeats, covered, repeated_spans


def sorted_suffixes(texts: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The enhanced suffix array: place of each suffix in sorted order, and symbols shared with the one before.

    ``texts`` has one text of 8-bit symbols per row, filled up with 0, which is
    never shared. Places are row and start; suffixes below ``min_length`` symbols are left out.
    """
    width = texts.shape[1]
    padded = np.pad(texts, ((0, 0), (0, max(0, width - min_length))))
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)
    row, start = np.nonzero(texts[:, min_length - 1:] * (texts[:, :max(0, width - min_length + 1)] > 0))
    suffixes = suffixes[row, start]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes = suffixes[order]
    shared = np.zeros(len(order), np.int64)
    for at in range(1, len(order), 1 << 16):
        here, above = suffixes[at:at + (1 << 16)], suffixes[at - 1:at + (1 << 16) - 1]
        differs = np.ones((len(here), width + 1), bool)
        differs[:, :-1] = (here != above[:len(here)]) | (here == 0)
        shared[at:at + (1 << 16)] = differs.argmax(axis=1)
    return row[order], start[order], shared


def maximal_repeats(texts: np.ndarray, min_length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length and all places (rows, starts) of every maximal repeat of at least ``min_length`` symbols.

    ``texts`` is as in ``sorted_suffixes``. A repeat is maximal if its places
    differ in the symbol before and in the symbol behind; a text's edge differs
    from everything.
    """
    row, start, shared = sorted_suffixes(texts, min_length)
    left = np.where(start > 0, texts[row, start - 1], 0)
    changes = np.cumsum(np.append(True, (left[1:] != left[:-1]) | (left[1:] == 0))).tolist() if len(row) else []
    deep = np.flatnonzero(shared >= min_length)
    last, stack = -2, []  # (common length, first suffix) of the intervals that are open

    def close(until: int, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        while stack and stack[-1][0] > until:
            length, first = stack.pop()
            if changes[end] != changes[first]:
                yield length, row[first:end + 1], start[first:end + 1]
            if until >= min_length and (not stack or stack[-1][0] < until):
                stack.append((until, first))

    for at, length in zip(deep.tolist(), shared[deep].tolist()):
        if at != last + 1:
            yield from close(0, last)
        yield from close(length, at - 1)
        if not stack or stack[-1][0] < length:
            stack.append((length, at - 1))
        last = at
    yield from close(0, last)


def repeated_in_later_documents(rows: np.ndarray, doc: np.ndarray, first: np.ndarray, spec: Repeats):
    """Stretches of ``rows`` that are in a maximal repeat which a smaller document has too."""
    found = [(np.empty(0, np.int64),) * 3]
    for length, row, start in maximal_repeats(rows, spec.window):
        owners = doc[row]
        later = owners > owners.min()
        found.append((row[later], start[later], start[later] + length))
    return tuple(np.concatenate(x) for x in zip(*found))


def text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes plus one. UTF-8 has no byte above 0xF4, so they still fit 8 bits."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint64) + np.uint64(1)


def drop_repeated_strings(docs: DataFrame, min_bytes: int = 50, gram: int = 24) -> DataFrame:
    """Remove every byte in a string of ``min_bytes`` that also starts in a document with a smaller id.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining bytes. Texts are UTF-8; a null counts as empty. All is
    judged on the input, so the smallest document with a string keeps it. Rows
    that repeat an id are one document, and those without an id stay whole.
    ``gram`` steers the cost, not the result.
    """
    spec = Repeats(text_bytes, min_bytes, gram, True, repeated_in_later_documents, "u1")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, spans in zip(*(batch.column(i) for i in range(3))):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
                gone = covered(len(data), spans)
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": [doc.as_py()], "n_bytes": [len(data)], "n_removed": [int(gone.sum())], "n_spans": [runs],
                     "kept": [data[~gone].tobytes()]}, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.binary())])
    return repeated_spans(docs, spec).mapInArrow(
        rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
