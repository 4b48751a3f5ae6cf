"""Exact deduplication with composable polynomial fingerprints.

A text is hashed chunk by chunk. The hash of a chunk is its bytes read as the
digits of a number, modulo a prime; two neighbouring pieces combine by shifting
the left one by the length of the right one. So chunks of a huge text can be
hashed apart, in any order, and put together by arithmetic on three numbers.
Documents whose fingerprints agree are then compared chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.staging import staged

#: Two primes below 2**31: a product of two residues fits a signed 64-bit number.
MODULI = (2147483647, 2147483629)
BASE = 1_000_003
CHUNK_BYTES = 1 << 16


class Fingerprint(NamedTuple):
    """Length in bytes and one residue for each modulus."""

    length: int
    residues: tuple[int, ...]


@lru_cache(maxsize=8)
def _powers(modulus: int, count: int) -> np.ndarray:
    """``BASE`` to the powers ``count - 1`` down to 0."""
    out, value = np.empty(count, np.uint64), 1
    for i in range(count - 1, -1, -1):
        out[i] = value
        value = value * BASE % modulus
    return out


def chunk_fingerprint(chunk: bytes, moduli: tuple[int, ...] = MODULI) -> Fingerprint:
    """Fingerprint of one chunk of at most ``CHUNK_BYTES``."""
    digits = np.frombuffer(chunk, np.uint8).astype(np.uint64)
    return Fingerprint(len(chunk), tuple(
        int(np.dot(digits, _powers(m, CHUNK_BYTES)[CHUNK_BYTES - len(chunk):])) % m for m in moduli))


def combine(left: Fingerprint, right: Fingerprint, moduli: tuple[int, ...] = MODULI) -> Fingerprint:
    """Fingerprint of the text of ``left`` followed by the text of ``right``."""
    return Fingerprint(left.length + right.length, tuple(
        (a * pow(BASE, right.length, m) + b) % m for a, b, m in zip(left.residues, right.residues, moduli)))


def fingerprint(data: bytes, moduli: tuple[int, ...] = MODULI) -> Fingerprint:
    """Fingerprint of a text of any length, from those of its chunks."""
    chunks = (data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES))
    return reduce(lambda a, b: combine(a, b, moduli), (chunk_fingerprint(c, moduli) for c in chunks),
                  Fingerprint(0, (0,) * len(moduli)))


def _folded(text: str | None) -> bytes:
    """UTF-8 of a text with A-Z in lower case (``bytes.lower`` touches no other letter)."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _key(data: bytes, moduli: tuple[int, ...]) -> int:
    """The residues of a fingerprint as the digits of one signed 64-bit number."""
    key = 0
    for residue in fingerprint(data, moduli).residues:
        key = key << 31 | residue
    return key


def text_fingerprints(docs: DataFrame, moduli: tuple[int, ...] = MODULI) -> DataFrame:
    """One row per document: ``doc_id``, ``length``, ``key`` and the SHA-256 of its folded text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_folded(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([_key(t, moduli) for t in texts], pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                ["doc_id", "length", "key", "text_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, length long, key long, text_sha256 string")


def differing_keys(docs: DataFrame, moduli: tuple[int, ...] = MODULI) -> DataFrame:
    """Fingerprints (``length``, ``key``) that texts of different content share.

    Each chunk of every text is compared with the smallest and the largest chunk
    seen at its place under the same fingerprint. Both are running values, so
    copies meet in the task that reads them and a group of any size stays small.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                data = _folded(text.as_py())
                parts = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
                if parts:
                    yield pa.RecordBatch.from_pydict(
                        {"length": [len(data)] * len(parts), "key": [_key(data, moduli)] * len(parts),
                         "place": list(range(len(parts))), "chunk": parts}, schema)

    schema = pa.schema([("length", pa.int64()), ("key", pa.int64()), ("place", pa.int32()), ("chunk", pa.binary())])
    return (docs.select("text").mapInArrow(chunks, "length long, key long, place int, chunk binary")
            .groupBy("length", "key", "place").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
            .where("low <> high").select("length", "key").distinct())


def exact_groups(docs: DataFrame, moduli: tuple[int, ...] = MODULI) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``
    (rows), ``kept`` and ``text_sha256``. A null text counts as empty. Rows that
    repeat the largest id are all kept, as nothing tells them apart; a null id is
    kept only in a group that has no other. An empty table gives an empty result.
    """
    prints = staged(text_fingerprints(docs, moduli), "fingerprints")
    mixed = differing_keys(docs, moduli).withColumn("mixed", F.lit(True))
    classes = (prints.join(mixed, ["length", "key"], "left")
               .withColumn("part", F.when(F.col("mixed"), F.col("text_sha256")).otherwise("")))
    keys = ["length", "key", "part"]
    groups = classes.groupBy(*keys).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return classes.join(groups, keys).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
