"""Language profiles: accuracy on held-out texts and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortstack.llm.language import predicted_language, train_language_model
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
    model = train_language_model(docs.where("doc_id % 4 <> 0"))
    found = docs.where("doc_id % 4 = 0").withColumn("found", predicted_language(docs, model))
    assert found.select(F.avg((F.col("found.lang") == F.col("lang")).cast("double"))).first()[0] > 0.98


def test_odd_texts(spark):
    rows = [("the cat", "en"), ("le chat été", "fr"), (None, "en"), ("x", None), ("12 ?", "fr"), ("", "en")] * 3
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, text string, lang string, score int")
    model = train_language_model(docs)
    found = docs.withColumn("found", predicted_language(docs, model)).orderBy("doc_id").collect()
    assert [r.found.lang for r in found[:3]] == ["en", "fr", "und"] and found[4].found.lang == found[5].found.lang == "und"
    assert all(0 <= r.found.score <= 1 for r in found)
    none = train_language_model(docs.limit(0))
    assert {r.found.lang for r in docs.withColumn("found", predicted_language(docs, none)).collect()} == {"und"}
