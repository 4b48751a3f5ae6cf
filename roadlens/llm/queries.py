"""The corpus operators over the landed tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (bpe, exact_dedup, extraction, filter_audit, fm_index, language, mixing, personal_data,
                          sharding, simhash, suffix_dedup, topk)
from roadlens.llm.staging import staged


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays?"""
    return exact_dedup.exact_groups(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words does a mix of sources at set weights take from each document?"""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of 24 shards of equal bytes holds each document, and where?"""
    placed = sharding.shard_by_curve(_table(spark, data_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "cell")


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each text in, judged by prototypes learned from three quarters of the rows?"""
    docs = _table(spark, data_dir, "documents")
    prototypes = language.learn_prototypes(docs.where(~language.held_out(docs)))
    found = language.identify(docs, prototypes)
    return found.select("doc_id", language.held_out(found).alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens does each text have, and does decoding give it back?"""
    return bpe.round_trip(_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near-duplicates of each other by their SimHash?"""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is the main text of each web page?"""
    return extraction.extract_pages(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which five vectors match every fiftieth one best?"""
    vectors = staged(topk.usable_vectors(_table(spark, data_dir, "embeddings")), "vectors")
    return topk.top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text without long strings that an earlier document has?"""
    kept = suffix_dedup.drop_repeated_strings(_table(spark, data_dir, "documents"), min_bytes=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text without passages that occur earlier?"""
    kept = fm_index.drop_repeated_passages(_table(spark, data_dir, "documents"), min_words=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does each of five quality filters remove in every order of application, per source?"""
    failures = filter_audit.document_failures(_table(spark, data_dir, "documents"))
    return filter_audit.audit_orders(filter_audit.with_labels(failures, _table(spark, data_dir, "labels")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where in each text are e-mail and IP addresses, card and phone numbers?"""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
