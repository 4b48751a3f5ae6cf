"""Mixing sources to target weights with the cube method.

Each source gets a target number of words. All its documents are taken as many
whole times as the target holds, and a balanced sample of them once more. The
cube method draws that sample: inclusion probabilities start at the remaining
fraction and move along directions that leave the expected words and the
expected documents as they are, until they reach 0 or 1. A few documents of a source, of all
sizes, are left out of this; they land together on a choice that nearly closes both totals.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 1000
SEED = 20240107
#: Documents of a source that land together; all their choices are tried.
LANDING = 14


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``source`` and ``weight``: 1, 2, ... ``cycle``, repeating, by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return (sources.select("source").distinct()
            .withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double")))


def source_targets(totals: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Share the words of all sources by weight, none above ``max_repeats`` times its own.

    ``totals`` has ``source``, ``source_size`` and ``n_docs``. What a full source
    can't take goes to the others by weight. Sorted by how soon a source is full,
    the full ones come first, so running totals give the final share of one unit
    of weight. These tables have one row per source, not per document.
    """
    w = weights.select(F.col("source").alias("_source"), "weight")
    rows = totals.join(w, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    limit = F.col("source_size") * max_repeats
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (rows.withColumn("share", share)
            .withColumn("unit", F.max(F.when(F.col("share") * F.col("weight") <= limit, F.col("share"))).over(everything))
            .select("source", "source_size", "n_docs",
                    F.least(limit.cast("double"), F.col("unit") * F.col("weight")).alias("target")))


def flight(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move inclusion chances to 0 or 1, keeping their sum and the expected total size.

    Three open units and two totals leave one free direction; each step follows it
    until a unit closes. At most two units stay open; large ones go first, so that
    these are small.
    """
    out = chances.astype(float).copy()
    waiting = [int(i) for i in np.argsort(sizes, kind="stable") if 0 < out[i] < 1]
    draws = iter(rng.random(len(waiting) + 1))
    active: list[int] = []
    while True:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        size = [float(sizes[i]) for i in active]
        if len(active) == 3 and not size[0] == size[1] == size[2]:
            step = [size[1] - size[2], size[2] - size[0], size[0] - size[1]]
        elif len(active) >= 2 and size[0] == size[1]:
            step = [1.0, -1.0, 0.0][:len(active)]
        else:
            return out
        up = min((1 - out[i]) / s if s > 0 else out[i] / -s for i, s in zip(active, step) if s)
        down = min(out[i] / s if s > 0 else (1 - out[i]) / -s for i, s in zip(active, step) if s)
        move = up if next(draws) * (up + down) < down else -down
        for i, s in zip(active, step):
            value = out[i] + move * s
            out[i] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value
        active = [i for i in active if 0 < out[i] < 1]


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Close the open units so that the error in size is tiny or the smallest, and among such choices that in number."""
    out, left = chances.copy(), np.flatnonzero((chances > 0) & (chances < 1))
    choices = np.arange(1 << len(left))[:, None] >> np.arange(len(left)) & 1
    in_size = np.abs(choices @ sizes[left] - sizes[left] @ chances[left]).round(6)
    in_number = np.abs(choices.sum(axis=1) - chances[left].sum())
    fine = in_size <= max(in_size.min(), sizes.sum() / 2000)
    out[left] = choices[np.flatnonzero(fine)[np.lexsort((in_size[fine], in_number[fine]))[0]]]
    return out


def settle(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Close all units: a few of every size are set aside, the others fly, and what is open then lands."""
    still_open = np.flatnonzero((chances > 0) & (chances < 1))
    by_size = still_open[np.argsort(sizes[still_open], kind="stable")]
    aside = by_size[np.unique(np.linspace(0, len(by_size) - 1, LANDING).round().astype(int))] if len(by_size) else by_size
    flying = np.setdiff1d(np.arange(len(sizes)), aside)
    out = chances.astype(float).copy()
    out[flying] = flight(sizes[flying], out[flying], rng)
    return land(sizes, out)


def balanced_sample(units: DataFrame, seed: int = SEED, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Close the ``chance`` of every unit (``doc_id``, ``source``, ``size``, ``chance``) to 0 or 1.

    Units of a source are dealt into blocks by a hash of their id. Each block keeps
    its totals and leaves two open units at most; those of all blocks are dealt
    again, until one block of each source is left and lands. So a source of any
    size is spread over many tasks.
    """
    def closed(last: bool):
        def run(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values(["doc_id", "size"], kind="stable")
            name = str(block["source"].iloc[0]).encode("utf-8", "surrogatepass")
            rng = np.random.default_rng([seed, zlib.crc32(name), int(block["block"].iloc[0])])
            sizes = block["size"].to_numpy(float)
            return block.assign(chance=(settle if last else flight)(sizes, block["chance"].to_numpy(float), rng))
        return run

    largest = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    columns, done, level = units.columns, [], 0
    while True:
        blocks = math.ceil(largest / block_rows)
        dealt = units.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(max(1, blocks))).cast("int"))
        out = staged(dealt.groupBy("source", "block").applyInPandas(closed(blocks <= 1), dealt.schema)
                     .select(*columns), "mix-flight")
        done.append(out.where("chance = 0 or chance = 1"))
        if blocks <= 1:
            break
        units, largest, level = out.where("chance > 0 and chance < 1"), 2 * blocks, level + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def mix(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3, seed: int = SEED) -> DataFrame:
    """How often each document goes into a mix of sources.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. The mix
    has as many words as all documents, shared between sources by ``weights``
    (``source``, ``weight``; by default 1, 2, 3, repeating in order of names) with
    at most ``max_repeats`` copies of a document. Returns one row per input row:
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``. A null source is a source of its own; a null text has no words. A
    source without words has target 0 and gives no copies. Repeated rows are
    separate units. The same rows give the same mix.
    """
    sized = staged(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = staged(source_targets(totals, cyclic_weights(totals) if weights is None else weights, max_repeats),
                     "mix-targets")
    named = targets.select(F.col("source").alias("_source"), "source_size", "target",
                           F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                           .otherwise(0.0).alias("ratio"))
    units = (sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("whole", F.floor("ratio").cast("int"))
             .withColumn("chance", F.col("ratio") - F.col("whole")).drop("ratio"))
    return balanced_sample(units, seed).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("int")).alias("copies"))
