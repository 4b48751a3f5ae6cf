"""Repeated word sequences by a compressed full-text index.

The index holds the symbols that precede the sorted suffixes of a shard, in a
wavelet tree: one bit vector per binary digit of the symbols. It counts how often
a symbol occurs before a place, which is all that backward search needs to find
where a sequence occurs, from its last word to its first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from roadlens.llm.repeats import Repeats, covered, repeated_spans


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by ranks of runs of doubling length."""
    n, length = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    while True:
        behind = np.zeros(n, np.int64)
        behind[:max(0, n - length)] = rank[length:]
        key = rank * (n + 1) + behind
        order = np.argsort(key, kind="stable")
        new = np.append(True, np.diff(key[order]) > 0) if n else np.empty(0, bool)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if new.all():
            return order
        length *= 2


class BitVector:
    """Bits packed into words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones in front of each place."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletTree:
    """Symbols from 0 on, one bit vector per binary digit, the highest first."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        count = int(symbols.max(initial=0)) + 1
        for digit in range(max(1, (count - 1).bit_length()) - 1, -1, -1):
            bits = symbols >> digit & 1
            self.levels.append((digit, BitVector(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.first = self._walk(np.arange(count), np.zeros(count, np.int64))

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> digit & 1, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in front of each place."""
        return self._walk(symbol, at) - self.first[symbol]


class FMIndex:
    """Full-text index of one row of symbols from 0 on."""

    def __init__(self, symbols: np.ndarray):
        self.suffixes = suffix_array(symbols)
        self.tree = WaveletTree(symbols[self.suffixes - 1])
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols)))

    def search(self, sequences: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 sorted suffix that starts with each row of ``sequences``.

        The search of a sequence ends early, with an empty range, once it has fewer
        than ``least`` places left.
        """
        low, high = np.zeros(len(sequences), np.int64), np.zeros(len(sequences), np.int64)
        open_, a, b = np.arange(len(sequences)), low, np.full(len(sequences), len(self.suffixes))
        for column in range(sequences.shape[1] - 1, -1, -1):
            symbol = sequences[open_, column]
            a, b = (self.smaller[symbol] + self.tree.count(symbol, at) for at in (a, b))
            more = b - a >= least
            open_, a, b = open_[more], a[more], b[more]
        low[open_], high[open_] = a, b
        return low, high


def repeated_earlier(rows: np.ndarray, doc: np.ndarray, first: np.ndarray, spec: Repeats):
    """Windows of ``rows`` that also start earlier, by searching each in an index of all rows."""
    width = rows.shape[1] + 1
    words, symbols = np.unique(np.concatenate([rows, np.zeros((len(rows), 1), rows.dtype)], axis=1), return_inverse=True)
    symbols = symbols.reshape(-1, width)
    index = FMIndex(symbols.ravel())
    windows = np.lib.stride_tricks.sliding_window_view(symbols, spec.window, axis=1)
    row, start = np.nonzero((windows > 0).all(axis=2))
    low, high = index.search(windows[row, start], least=2)
    row, start, low, high = (x[high > low] for x in (row, start, low, high))
    place = np.lexsort((np.arange(symbols.size) % width + np.repeat(first, width), np.repeat(doc, width)))
    order = np.empty(symbols.size, np.int64)  # rank of each place by document and position
    moved = np.append(True, np.diff(np.repeat(doc, width)[place]) != 0)
    position = (np.arange(symbols.size) % width + np.repeat(first, width))[place]
    order[place] = np.cumsum(moved | np.append(True, np.diff(position) != 0))
    bounds, which = np.unique(low, return_inverse=True)
    ends = np.zeros(len(bounds), np.int64)
    ends[which] = high
    ranked = np.append(order[index.suffixes], symbols.size + 1)
    earliest = np.minimum.reduceat(ranked, np.stack([bounds, ends], axis=1).ravel())[::2] if len(bounds) else bounds
    repeated = earliest[which] < order[row * width + start]
    return row[repeated], start[repeated], start[repeated] + spec.window


def word_hashes(text: str | None) -> np.ndarray:
    """A number above 0 for each word; words end at ASCII white space alone."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64) | np.uint64(1)


def drop_repeated_passages(docs: DataFrame, min_words: int = 20, gram: int = 12) -> DataFrame:
    """Remove every word in a run of ``min_words`` that also starts earlier in the corpus.

    Earlier is in a document with a smaller id, or further ahead in the same one.
    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by one space. A null text has no words. All is judged on the input, so
    the first occurrence stays. Rows that repeat an id are one document, and those
    without an id stay whole. ``gram`` steers the cost, not the result.
    """
    spec = Repeats(word_hashes, min_words, gram, False, repeated_earlier, "<u8")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, spans in zip(*(batch.column(i) for i in range(3))):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                gone = covered(len(words), spans)
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": [doc.as_py()], "n_words": [len(words)], "n_removed": [int(gone.sum())],
                     "kept": [kept.decode("utf-8", "surrogatepass")]}, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
    return repeated_spans(docs, spec).mapInArrow(rows, "doc_id long, n_words long, n_removed long, kept string")
