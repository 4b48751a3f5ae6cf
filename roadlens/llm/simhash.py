"""Near-duplicates by SimHash, linked with the generalised pigeonhole principle.

A fingerprint's 64 bits are dealt into parts, bits that vary together into the
same part. If two fingerprints differ in at most ``t`` bits and the parts have
thresholds that sum to ``t - parts + 1``, then in some part they differ by no
more than its threshold. So each fingerprint looks up, part by part, the others
within that distance, and all bits are counted for what it finds. Parts that
tell fingerprints apart well get high thresholds and the others low ones; dynamic programming
picks them by the number of candidates that each is expected to give.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import smallest_reachable
from roadlens.llm.staging import staged

SEED = 42
BLOCK = 1 << 16
PROBE_COST = 50


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the shingles of a text, A-Z in lower case; 0 without a word.

    A bit is 1 if it is set in more than half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes split at ASCII white space alone
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = np.packbits(counts * 2 > len(starts), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def correlated_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bits into parts of near-equal width, bits that vary together into the same part."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits ** 2).sum(axis=0)) + 1e-9
    together = np.abs(bits.T @ bits) / spread / spread[:, None]
    np.fill_diagonal(together, 0)
    free, out = set(range(64)), []
    for part in range(parts):
        width = 64 // parts + (part < 64 % parts)
        order = sorted(free)
        own = [max(order, key=lambda b: together[b, order].max())]
        free.remove(own[0])
        while len(own) < width:
            own.append(max(sorted(free), key=lambda b: together[b, own].sum()))
            free.remove(own[-1])
        out.append(sorted(own))
    return out


def probes(width: int, radius: int) -> int:
    """Values within ``radius`` bits of one of ``width`` bits."""
    return sum(comb(width, r) for r in range(radius + 1))


def allocate(agreeing: list[float], widths: list[int], rows: int, budget: int) -> tuple[float, list[int]]:
    """Thresholds that sum to ``budget`` at the least expected cost; -1 leaves a part out.

    ``agreeing`` has the share of pairs that agree in each part. A probe costs as
    much as ``PROBE_COST`` comparisons.
    """
    def cost(part: int, radius: int) -> float:
        n = probes(widths[part], radius) if radius >= 0 else 0
        return n * rows * (PROBE_COST + rows * agreeing[part])

    best = {0: (0.0, [])}  # by the sum of threshold + 1 over the parts so far
    for part in range(len(widths)):
        found: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for radius in range(-1, budget + len(widths) - used):
                now = total + cost(part, radius), [*chosen, radius]
                if used + radius + 1 not in found or now < found[used + radius + 1]:
                    found[used + radius + 1] = now
        best = found
    return best[budget + len(widths)]


def plan_probes(sample: np.ndarray, rows: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Bits and threshold of each part, for the number of parts that is expected to cost least.

    The sample only steers the cost: any plan finds every pair.
    """
    plans = []
    for parts in range(1, max_bits + 2):
        dealt = correlated_parts(sample, parts)
        agreeing = []
        for own in dealt:
            mask = np.uint64(sum(1 << b for b in own))
            seen = np.unique(sample & mask, return_counts=True)[1].astype(float)
            measured = (seen * (seen - 1)).sum() / max(1, len(sample) * (len(sample) - 1))
            agreeing.append(max(measured, 2.0 ** -len(own)))
        cost, radii = allocate(agreeing, [len(own) for own in dealt], max(1, rows), max_bits - parts + 1)
        plans.append((cost, [(own, r) for own, r in zip(dealt, radii) if r >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_pairs(values: DataFrame, max_bits: int, sample_rows: int = 20_000) -> DataFrame:
    """Pairs (``a``, ``b``) of ids whose ``bits`` differ in 1 to ``max_bits`` places.

    ``values`` has distinct ``bits`` and an ``id`` for each. Of two values that
    differ within a part, the one whose highest differing bit is set looks up the
    other, so each pair is looked up once. ``sample_rows`` bounds the values that
    are fetched to plan the parts.
    """
    sample = values.select("bits").orderBy(F.xxhash64("bits"), "bits").limit(sample_rows).collect()
    plan = plan_probes(np.array([r["bits"] for r in sample], np.int64).view(np.uint64), values.count(), max_bits)
    flips, masks = [], []
    for part, (own, radius) in enumerate(plan):
        mask = _signed(sum(1 << b for b in own))
        masks.append(F.struct(F.lit(part).alias("part"), F.lit(mask).alias("mask")))
        for r in range(radius + 1):
            flips += [(part, mask, _signed(sum(1 << b for b in chosen)), _signed(1 << max(chosen, default=0)) if chosen else 0)
                      for chosen in combinations(own, r)]
    moves = F.array(*(F.struct(*map(F.lit, flip)) for flip in flips)).cast(
        "array<struct<part: int, mask: bigint, flip: bigint, top: bigint>>")
    looked_up = (values.select("id", "bits", F.inline(moves))
                 .where(F.col("bits").bitwiseAND(F.col("top")) == F.col("top"))
                 .select("part", F.col("bits").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).alias("value"),
                         F.col("bits").alias("bits_a"), F.col("id").alias("a")))
    listed = (values.select("id", "bits", F.explode(F.array(*masks)).alias("m"))
              .select(F.col("m.part").alias("part"), F.col("bits").bitwiseAND(F.col("m.mask")).alias("value"),
                      F.col("bits").alias("bits_b"), F.col("id").alias("b")))
    return (looked_up.join(listed, ["part", "value"])
            .where((F.col("bits_a") != F.col("bits_b"))
                   & (F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= max_bits))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``bits`` and ``component_id``, the smallest id of the
    group. Equal fingerprints meet once in the search, whatever their number.
    Texts without a word, null ones too, have fingerprint 0 and are linked like
    any other. A null id belongs to the group of its fingerprint and names none.
    """
    prints = staged(fingerprints(docs, shingle_words), "simhash")
    values = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "simhash-values")
    found = smallest_reachable(near_pairs(values.where("id is not null"), max_bits))
    groups = (values.join(found, values["id"] == found["node"], "left")
              .select("bits", F.coalesce("smallest", "id").alias("component_id")))
    return prints.join(groups, "bits").select("doc_id", "bits", "component_id")
