"""Prepare a table of documents for training: filter, de-duplicate, clean and pack it.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstack.llm.columns import stored
from cohortstack.llm.contamination import benchmark_hits
from cohortstack.llm.language import UNDETERMINED, has_letter, predicted_language, train_language_model
from cohortstack.llm.near_duplicates import near_duplicate_classes
from cohortstack.llm.packing import pack_documents
from cohortstack.llm.personal_data import masked, personal_data, train_field


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language: null texts and texts without a letter."""
    model = train_language_model(docs)
    if not model.languages:  # no document has a label to learn from
        return docs.where(has_letter())
    found = predicted_language(docs, model)
    return docs.withColumn("_found", found).where(F.col("_found.lang") != UNDETERMINED).drop("_found")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    others = stored(near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id"), "duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark text."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    affected = stored(hits.where(F.size("items") > 0).select("doc_id"), "contaminated")
    return docs.join(affected, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = docs.withColumn("_found", personal_data(docs, train_field(docs)))
    clean = found.withColumn("text", masked("text", "_found.spans")).drop("_found")
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
