"""Byte-pair encoding by dynamic programming over prefixes.

In the encoding of a text each prefix ends in one certain token, whatever
follows. So the encoding needs no merging: for each prefix, of the vocabulary's
tokens that end there, exactly one fits behind the last token of the prefix
before it. Two tokens fit if encoding their joined bytes gives the two again.
Following the stored tokens back from the end emits the ids.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct words whose ids a worker remembers; it forgets all when full.
REMEMBERED = 200_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file, reversed."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder(dict):
    """Encodes and decodes with a byte-level vocabulary file of the tokenizers library.

    As a mapping it gives the ids of one word, and remembers them.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        plain = lambda token: bytes(letters[c] for c in token)
        self.ids = {plain(t): i for t, i in spec["model"]["vocab"].items()}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.ranks = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[self.ids[plain(a)], self.ids[plain(b)]] = rank, self.ids[plain(a + b)]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if self.merged(token) == [i]:  # a token that merging can't reach never ends a prefix
                self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()
        self.fits = lru_cache(maxsize=1 << 19)(self._fits)

    def merged(self, data: bytes) -> list[int]:
        """Ids of a few bytes by merging the best pair again and again."""
        ids = [self.ids[data[i:i + 1]] for i in range(len(data))]
        while len(ids) > 1:
            rank, at = min(((self.ranks[pair][0], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks),
                           default=(None, 0))
            if rank is None:
                break
            ids[at:at + 2] = [self.ranks[ids[at], ids[at + 1]][1]]
        return ids

    def _fits(self, left: int, right: int) -> bool:
        return self.merged(self.tokens[left] + self.tokens[right]) == [left, right]

    def __missing__(self, word: str) -> tuple[int, ...]:
        data = word.encode("utf-8", "surrogatepass").decode("latin-1")
        last: list[tuple[int, int]] = [(0, -1)]  # length and id of the last token of each prefix
        at = 0
        for end, (length, token) in self.automaton.iter(data):
            if end + 1 != at:
                at = end + 1
            elif len(last) > at:
                continue
            before = last[at - length][1]
            if before < 0 or self.fits(before, token):
                last.append((length, token))
        ids, at = [], len(data)
        while at:
            length, token = last[at]
            ids.append(token)
            at -= length
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = out = tuple(reversed(ids))
        return out

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens in it become these tokens."""
        ids: list[int] = []
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in WORDS.findall(part):
                    ids += self[word]
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(name: str) -> Encoder:
    """The encoder of a vocabulary file that the session has sent to its workers."""
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return Encoder(f.read())


def share_vocabulary(docs: DataFrame, path: str) -> str:
    """Send a vocabulary file to all workers; returns the name they find it by."""
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids`` (array of int).

    Takes ``doc_id`` and ``text``; other columns are ignored. A null or empty text
    has no ids. Repeated rows are encoded alike.
    """
    name = share_vocabulary(docs, vocabulary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(name).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([encode(t or "") for t in part.column(1).to_pylist()], pa.list_(pa.int32()))],
                    ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Text of every row of ``doc_id`` and ``ids``: ``doc_id`` and ``text``. Null ids give an empty text."""
    name = share_vocabulary(encoded, vocabulary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(name).decode
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([decode(i or []) for i in batch.column(1).to_pylist()], pa.string())],
                ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        rows, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text in one pass, keeping digests instead of ids and text.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256``; a null text counts as empty.
    """
    name = share_vocabulary(docs, vocabulary)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(name)
        for batch in batches:
            out = []
            for text in batch.column(1):
                ids = own.encode(text.as_py() or "")
                out.append((len(ids), digest(",".join(map(str, ids))), digest(own.decode(ids))))
            counts, hashes, texts = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(hashes, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")
