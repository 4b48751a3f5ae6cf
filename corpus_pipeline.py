"""From raw documents to token ids of a training corpus, in five stages.

Each stage takes the documents that its predecessor kept and returns the rows it
keeps with all their columns; the last returns token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import bpe, exact_dedup, language, mixing, simhash
from roadlens.llm.staging import staged

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``kept``; a null id matches a null id."""
    name = _unused(docs, "kept_id")
    ids = kept.select(F.col("doc_id").alias(name))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids[name]), "left_semi")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter."""
    learned = language.learn_prototypes(docs.where(F.col("lang") != language.UNKNOWN))
    # With no label to learn from, one prototype for any language still sets texts without a letter apart.
    found = language.identify(docs, learned or {"any": np.ones(language.DIMENSIONS)})
    return _keep(docs, found.where(F.col("lang_pred") != language.UNKNOWN))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _keep(docs, exact_dedup.exact_groups(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return _keep(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words.

    Rows that repeat an id are all taken as often as the most taken of them.
    """
    name, copies = _unused(docs, "mixed_id"), _unused(docs, "mixed_copies")
    taken = (mixing.mix(docs).groupBy("doc_id").agg(F.max("copies").alias(copies))
             .where(F.col(copies) > 0).withColumnRenamed("doc_id", name))
    each = F.explode(F.array_repeat(F.lit(0), F.col(copies))).alias(copies)
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken[name]))
            .select(*(docs[c] for c in docs.columns), each).drop(copies))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
