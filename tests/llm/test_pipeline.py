"""Stages of the corpus pipeline on small rows made up for the tests."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_stay_if_no_language_is_known(spark, label):
    texts = ["some words", None, "", "12 !?", "что это", "x"]
    docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 4, 5]
