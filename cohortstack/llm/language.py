"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product
of its letters' vectors, each shifted by its place; a text or a language is the
sum of its trigrams' vectors. A text belongs to the language whose vector is
nearest by cosine.

A text's vector is never built: its product with a profile is the sum of its
trigrams' products, which one table lookup gives, and its own length is the
same factor for every language. A text costs one pass, however long it is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortstack.llm.columns import bound_batches, by_slices, slices

UNDETERMINED = "und"


def has_letter(text: str = "text") -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))


#: Letters fall into so many symbols; 0 stands for everything else.
_SYMBOLS = 64
_GRAMS = _SYMBOLS**3


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of every code point: a to z have their own, other letters share the rest."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            small = ord(letter.lower()[0])
            table[point] = small - 96 if 97 <= small <= 122 else 27 + small * 2654435761 % 2**32 % (_SYMBOLS - 27)
    return table


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes of all texts in a row (0: no letter), and where each text begins."""
    texts = [text or "" for text in column.to_pylist()]
    joined = "  ".join(["", *texts, ""])
    symbols = _symbols()[np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")].astype(np.int32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    codes = (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:]
    return codes, np.cumsum(sizes) - sizes


def _vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """The trigrams' vectors: each letter's vector, shifted by its place, multiplied together."""
    letters = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (_SYMBOLS, dimensions))
    first, second, third = codes // _SYMBOLS**2, codes // _SYMBOLS % _SYMBOLS, codes % _SYMBOLS
    return np.roll(letters, 2, 1)[first] * np.roll(letters, 1, 1)[second] * letters[third]


@dataclass
class LanguageModel:
    """Languages in order, and the cosine share that each trigram adds to each of them."""

    languages: list[str]
    table: np.ndarray


def train_language_model(
    documents: DataFrame, text: str = "text", language: str = "lang", per_language: int = 4000, dimensions: int = 4096
) -> LanguageModel:
    """Learn a profile for each non-null value of ``language``.

    About ``per_language`` texts of each language are read, spread over the
    whole table by a hash of the text; the trigram counts that reach the driver
    are bounded by the languages times the trigrams.
    """
    bound_batches(documents)
    known = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    rows = known.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("language"))
    sizes = {row["language"]: row["count"] for row in rows.groupBy("language").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((_GRAMS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, per_language / sizes[name])])
    spread = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(spread < share[F.col("language")])

    def count(batches):
        for batch in batches:
            for a, b in slices(batch.column("text")):
                codes, begin = _grams(batch.column("text").slice(a, b - a))
                names = batch.column("language").slice(a, b - a).to_pylist()
                row = np.repeat([languages.index(name) for name in names], np.diff(np.append(begin, len(codes))))
                both, n = np.unique((row * _GRAMS + codes)[codes > 0], return_counts=True)
                yield pa.record_batch([pa.array(both, pa.int64()), pa.array(n, pa.int64())], ["gram", "n"])

    found = sample.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    grams, counts = found["gram"].to_numpy(), found["n"].to_numpy()
    weights = np.zeros((_GRAMS, len(languages)))
    weights[grams % _GRAMS, grams // _GRAMS] = np.sqrt(counts)  # common trigrams would drown the rest
    used = np.unique(grams % _GRAMS)
    blocks = [used[i : i + 2000] for i in range(0, len(used), 2000)]
    profiles = sum(
        (weights[block].T @ _vectors(block, dimensions) for block in blocks), np.zeros((len(languages), dimensions))
    )
    profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12)
    table = np.zeros((_GRAMS, len(languages)), np.float32)
    for block in blocks:
        table[block] = _vectors(block, dimensions) @ profiles.T / np.sqrt(dimensions)
    return LanguageModel(languages, table)


def predicted_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1: how far the best language leads the next) for whole texts.

    A null text or one without any letter is ``und`` with score 0, and so is
    every text if nothing was learned. Ties go to the first language in order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

    def predict(column: pa.Array) -> pa.Array:
        languages, table = shared.value.languages, shared.value.table
        codes, begin = _grams(column)
        if not len(begin) or not languages:
            near, lettered = np.zeros((len(begin), 1)), np.zeros(len(begin), bool)
        else:
            near = np.stack([np.add.reduceat(table[:, i][codes], begin, dtype=float) for i in range(len(languages))], 1)
            lettered = np.add.reduceat((codes > 0).astype(np.int64), begin) > 0
        best = near.argmax(1)
        ranked = np.sort(np.maximum(near, 0), 1)
        second = ranked[:, -2] if near.shape[1] > 1 else np.zeros(len(best))
        lead = np.where(lettered, 1 - (second + 1e-9) / (ranked[:, -1] + 1e-9), 0.0)
        names = [languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered, strict=True)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(lead, pa.float64())], ["lang", "score"])

    whole = F.arrow_udf(lambda column: by_slices(predict, column), kind)
    return whole(F.col(text).cast("string"))
