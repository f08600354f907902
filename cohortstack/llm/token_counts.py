"""Token counts of texts, looked up by content and kept for the next run.

A count depends on nothing but the text and the tokenizer. Counts are therefore
stored under the digests of both. A run digests its texts, joins the digests to
the stored counts, encodes one text for each digest that has none, and appends
the new counts. Texts move between tasks only if they have to be encoded.

The cache is a folder of Parquet tables, ``tokenizer=<digest>/run=<id>``. Each
run adds a table of its own, so runs side by side, or one that stops half-way,
can at worst store a count twice.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortstack.llm.columns import by_slices, stored
from cohortstack.llm.tokens import TextTokenizer

_COUNTS = "digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts as the file's own library gives them, without added tokens, truncation or padding.

    ``.model`` files belong to ``sentencepiece``, all others to ``tokenizers``.
    """
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    with open(path, encoding="utf-8") as source:
        file = json.load(source)
    split = file.get("pre_tokenizer") or {}
    if split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and not file.get("normalizer"):
        plain = TextTokenizer(path)
        return lambda texts: [len(plain.ids(text)) for text in texts]
    import tokenizers

    library = tokenizers.Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return lambda texts: [len(library.encode(text, add_special_tokens=False).ids) for text in texts]


def _encoded(tokenizer: str) -> Callable[[pa.Array], pa.Array]:
    counters: list[Callable[[list[str]], list[int]]] = []

    def count(column: pa.Array) -> pa.Array:
        if not counters:  # once in each Python worker
            counters.append(token_counter(tokenizer))
        return by_slices(lambda part: pa.array(counters[0](part.to_pylist()), pa.int64()), column)

    return count


def token_counts(
    documents: DataFrame, tokenizer: str, cache: str, normalise: Callable[[Column], Column] | None = None
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``documents`` (doc_id, text).

    ``cache`` is a folder that all executors reach; it is made if it is missing.
    ``tokenizer`` is a file that every executor finds under this path.
    ``normalise`` is applied to a text before it is digested and encoded, so that
    texts that differ only in what it removes share one count; by default a text
    is taken as it is. ``n_bytes`` is the UTF-8 length of the text itself.

    A null text counts as empty. Repeated rows, null ids and other columns are
    harmless; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = f"{cache}/tokenizer={tokenizer_version(tokenizer)}"
    spark.createDataFrame([], _COUNTS).write.mode("ignore").parquet(f"{folder}/run=0")
    known = spark.read.schema(_COUNTS).parquet(folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = normalise(text) if normalise else text
    texts = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content.alias("content")).withColumn(
        "digest", F.unhex(F.sha2(F.col("content").cast("binary"), 256))
    )
    digests = stored(texts.drop("content"), "digests")
    looked_up = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).join(known, "digest", "left"), "known_counts")

    missing = looked_up.where("n_tokens is null").select(F.col("digest").alias("missing"), F.col("doc_id").alias("holder"))
    first = texts.join(missing, (F.col("digest") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    encoded = first.select("digest", F.arrow_udf(_encoded(tokenizer), "long")("content").alias("n_tokens"))
    added = f"{folder}/run={uuid.uuid4().hex}"
    encoded.dropDuplicates(["digest"]).write.parquet(added)

    counts = looked_up.where("n_tokens is not null").select("digest", "n_tokens").union(spark.read.schema(_COUNTS).parquet(added))
    return digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
