"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

from corpus_pipeline import keep_known_languages


def test_texts_without_language_labels_are_kept(spark):
    texts = ["Some words", "слова", "12 + 3", "", None]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1]
