"""One query per corpus operator: its production parameters over its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstack.llm.contamination import benchmark_hits, hit_words
from cohortstack.llm.html_text import main_text
from cohortstack.llm.inner_product import top_products, whole_vectors
from cohortstack.llm.language import predicted_language, train_language_model
from cohortstack.llm.licences import licence_scan
from cohortstack.llm.near_duplicates import near_duplicate_classes
from cohortstack.llm.packing import pack_documents
from cohortstack.llm.personal_data import KINDS, personal_data, train_field
from cohortstack.llm.repeated_passages import without_repeats
from cohortstack.llm.source_divergence import source_divergence
from cohortstack.llm.token_counts import token_counts
from cohortstack.session import checkpoint_dir

#: Setting of a session that names a folder in which token counts are kept for later runs.
TOKEN_CACHE = "spark.cohortstack.tokenCounts"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(_table(spark, folder, "documents"), tokenizer)


def detected_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them (by a hash of the id)."""
    documents = _table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = train_language_model(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), predicted_language(documents, model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest whole-number inner product."""
    vectors = whole_vectors(_table(spark, folder, "embeddings"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages of ten words, and the items they come from."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.withColumn("n_hit", hit_words()).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "starts",
        "ends",
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, named by its smallest id."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length in code points."""
    return main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = _table(spark, folder, "documents")
    found = documents.select("doc_id", personal_data(documents, train_field(documents)).alias("found")).select("doc_id", "found.*")

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier passages of 100 bytes, and a digest of what stays."""
    found = without_repeats(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def licence_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes. The score is the largest share of a notice or phrase found."""
    documents = _table(spark, folder, "documents")
    found = documents.select("doc_id", licence_scan(documents).alias("found")).select("doc_id", "found.*")
    named, quoted = F.col("places.label"), F.col("covers.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("covers.share"), F.lit(0.0))).alias("score"),
    )


def counted_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``.

    Counts are taken from and added to the cache that ``spark.cohortstack.tokenCounts``
    names. Without that setting the run starts with an empty cache of its own.
    """
    cache = spark.conf.get(TOKEN_CACHE, None) or f"{checkpoint_dir(spark)}/token-cache-{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(_table(spark, folder, "documents"), tokenizer, cache).withColumn("over_limit", F.col("n_tokens") > limit)


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and each source's most typical words."""
    return source_divergence(_table(spark, folder, "documents"))
