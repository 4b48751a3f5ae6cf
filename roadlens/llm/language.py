"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. Three letters in a row are
bound into one vector: the first is rotated by two places, the second by one,
and all are multiplied. The vectors of all letter triples of a text add up to its
profile; those of a language's texts add up to its prototype. A text has the
language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
GROUP_TEXTS, GROUP_LETTERS = 128, 1 << 19


@lru_cache(maxsize=1 << 16)
def letter_vector(code: int, dims: int = DIMENSIONS) -> np.ndarray:
    """The random vector of a letter; code 0 stands for all between words."""
    return np.random.default_rng([7, code]).integers(0, 2, dims, dtype=np.int8) * 2 - 1


@lru_cache(maxsize=1 << 16)
def _letter(code: int) -> int:
    """The code point if it is a letter, else 0."""
    return code if chr(code).isalpha() else 0


def triples(text: str) -> np.ndarray:
    """Letter triples of a text, one number each; words are set apart by one 0."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    present = np.flatnonzero(np.bincount(codes))
    table = np.zeros(present[-1] + 1, np.int64)
    table[present] = [_letter(int(c)) for c in present]
    letters = table[codes]
    letters = letters[(letters > 0) | np.append(True, letters[:-1] > 0)]
    return (letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:]) if len(letters) > 2 else letters[:0]


def bound(codes: np.ndarray, dims: int = DIMENSIONS) -> np.ndarray:
    """The bound vector of each triple."""
    parts = []
    for shift, turn in ((42, 2), (21, 1), (0, 0)):
        letters, place = np.unique(codes >> shift & 0x1FFFFF, return_inverse=True)
        parts.append(np.stack([np.roll(letter_vector(int(c), dims), turn) for c in letters])[place])
    return (parts[0] * parts[1] * parts[2]).astype(np.float32)


def profiles(texts: list[np.ndarray], dims: int = DIMENSIONS) -> np.ndarray:
    """One profile per list of triples: the sum of their bound vectors."""
    out = np.zeros((len(texts), dims), np.float32)
    if not sum(map(len, texts)):
        return out
    codes, place = np.unique(np.concatenate(texts), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    for at in range(0, len(codes), 4096):
        here = (place >= at) & (place < at + 4096)
        width = min(4096, len(codes) - at)
        counts = np.bincount(owner[here] * width + place[here] - at, minlength=len(texts) * width)
        out += counts.reshape(len(texts), width).astype(np.float32) @ bound(codes[at:at + width], dims)
    return out


def _in_groups(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Rows (triples first) in groups of few texts and few letters."""
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += len(row[0])
        if len(group) == GROUP_TEXTS or size > GROUP_LETTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def learn_prototypes(labelled: DataFrame, dims: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Prototype of each value of ``lang``, from all rows with a ``lang`` and letters in ``text``.

    Every text adds its profile at length one, so long texts don't drown short
    ones. Tasks return one sum per language; the result has one vector per language.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        rows = ((triples(t or ""), lang) for b in batches
                for t, lang in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for group in _in_groups(rows):
            vectors = profiles([r[0] for r in group], dims)
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            names = np.array([r[1] for r in group], object)
            for lang in set(names):
                total[lang] = total.get(lang, 0) + vectors[names == lang].sum(axis=0, dtype=np.float64)
        if total:
            yield pa.RecordBatch.from_pydict(
                {"lang": list(total), "vector": [v.tolist() for v in total.values()]},
                pa.schema([("lang", pa.string()), ("vector", pa.list_(pa.float64()))]))

    def add(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": block["lang"].iloc[:1], "vector": [np.stack(block["vector"]).sum(axis=0)]})

    schema = "lang string, vector array<double>"
    parts = labelled.where("lang is not null").select("text", "lang").mapInArrow(sums, schema)
    vectors = {r["lang"]: np.array(r["vector"]) for r in parts.groupBy("lang").applyInPandas(add, schema).collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(vectors.items()) if v.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], dims: int = DIMENSIONS) -> DataFrame:
    """Language of every text: ``doc_id``, ``lang_pred`` and ``score``.

    Takes ``doc_id`` and ``text`` alone. The score is the cosine with the chosen
    prototype, 0 at least. A null text and one without a letter get ``und`` and
    score 0, as does every text if no language was learned; equal cosines go to
    the first language by name. Repeated rows are scored alike.
    """
    names = [*prototypes, UNKNOWN]
    matrix = np.stack([*prototypes.values(), np.zeros(dims)]).astype(np.float32)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, scores = [], []
            for group in _in_groups((triples(t or ""),) for t in batch.column(1).to_pylist()):
                vectors = profiles([r[0] for r in group], dims)
                norms = np.linalg.norm(vectors, axis=1)
                cosines = (vectors @ matrix.T) / np.maximum(norms, 1e-9)[:, None]
                best = cosines[:, :-1].argmax(axis=1) if prototypes else np.zeros(len(group), int)
                best[norms == 0] = len(names) - 1
                chosen += [names[i] for i in best]
                scores += np.clip(cosines[np.arange(len(group)), best], 0, 1).astype(float).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chosen, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def held_out(docs: DataFrame, folds: int = 4, fold: int = 2):
    """Condition: the document is in the fold that no prototype learns from."""
    return F.crc32(F.encode(docs["doc_id"].cast("string"), "UTF-8")) % folds == fold
