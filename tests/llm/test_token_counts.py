"""Token counts against the tokenizers' own libraries, and what the cache holds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortstack.llm import token_counts as T

TEXTS = ["Hello, world!", "Hello, world!", "hello,  WORLD!", "", None, "été 123\n\n  x", "<|endoftext|> inside", "a b " * 20_000, "你好 \U0001f600"]
SCHEMA = "doc_id long, text string, digest string, n_tokens int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_library(spark, tokenizer_file, tmp_path, name):
    path = os.path.join(os.path.dirname(tokenizer_file), name)
    if name.endswith(".model"):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = [len(library.encode(t or "")) for t in TEXTS]
    else:
        import tokenizers

        library = tokenizers.Tokenizer.from_file(path)
        expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    got = {r.doc_id: r for r in T.token_counts(table(spark, TEXTS), path, str(tmp_path / "cache")).collect()}
    assert [got[i].n_tokens for i in range(len(TEXTS))] == expected
    assert [got[i].n_bytes for i in range(len(TEXTS))] == [len((t or "").encode()) for t in TEXTS]


def test_only_new_texts_are_encoded(spark, tokenizer_file, tmp_path):
    cache = str(tmp_path / "cache")
    kept = lambda: spark.read.parquet(f"{cache}/tokenizer={T.tokenizer_version(tokenizer_file)}")
    first = T.token_counts(table(spark, TEXTS), tokenizer_file, cache).count()
    assert first == len(TEXTS)
    assert kept().count() == len({t or "" for t in TEXTS})
    # Stored counts are used as they are, so altered ones show which texts were looked up.
    again = str(tmp_path / "again")
    kept().select("digest", (F.col("n_tokens") + 1000).alias("n_tokens")).write.parquet(f"{again}/tokenizer={T.tokenizer_version(tokenizer_file)}/run=0")
    got = {r.doc_id: r.n_tokens for r in T.token_counts(table(spark, [*TEXTS[:4], "brand new"]), tokenizer_file, again).collect()}
    assert [n >= 1000 for _, n in sorted(got.items())] == [True] * 4 + [False]
    assert spark.read.parquet(again).count() == kept().count() + 1


def test_repeated_rows_null_ids_and_no_rows(spark, tokenizer_file, tmp_path):
    rows = spark.createDataFrame([(1, "one two")] * 3 + [(None, "three")] * 2 + [(1, "four")], "doc_id long, text string")
    found = T.token_counts(rows, tokenizer_file, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 1), (0, 1), (1, 1), (1, 2), (1, 2), (1, 2)]
    assert T.token_counts(rows.limit(0), tokenizer_file, str(tmp_path)).count() == 0


def test_normalised_texts_share_a_count(spark, tokenizer_file, tmp_path):
    got = T.token_counts(table(spark, ["Some  Text", "some text"]), tokenizer_file, str(tmp_path), lambda t: F.lower(F.regexp_replace(t, " +", " ")))
    assert {(r.n_bytes, r.n_tokens) for r in got.collect()} == {(10, 2), (9, 2)}
    assert spark.read.parquet(str(tmp_path)).count() == 1
