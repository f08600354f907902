"""Group spelling variants: words that differ in one letter, and the form they go back to.

A word with one error has one half without any. Words are therefore dealt out by
their halves, so that a word meets all that share its first or its second half.
Each shard of the vocabulary is indexed by the ranks of its suffixes, once for
the words and once for the words read backwards. A search matches the shared half
exactly and then goes on over the other half, where it allows one letter to be
inserted, left out or replaced.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstack.llm.columns import stored

#: Words of one shard, on average; a half that more words share is divided.
SHARD_WORDS = 50_000

#: Words that are searched for at once.
_AT_ONCE = 1 << 13


class SuffixRanks:
    """Index of distinct words; an interval of suffix ranks stands for all places of a string.

    Each word is a ring closed by a delimiter. The suffixes of all words, each up
    to its delimiter, are ranked; equal ones follow the order of their words.
    """

    def __init__(self, words: list[str]):
        letters = np.frombuffer("".join(w + "\0" for w in words).encode("utf-32-le"), np.uint32)
        self.alphabet, flat = np.unique(letters, return_inverse=True)
        self.words, self.size = len(words), len(flat)
        place, ends = np.arange(self.size), np.flatnonzero(flat == 0)
        word = np.searchsorted(ends, place)
        rank, reach, classes = flat.astype(np.int64), 1, len(self.alphabet)
        while True:  # ranks by 1, 2, 4 ... letters
            after = np.minimum(place + reach, ends[word])
            _, rank = np.unique(rank * self.size + rank[after], return_inverse=True)
            if rank.max() + 1 == classes:
                break
            classes, reach = rank.max() + 1, 2 * reach
        first = rank[np.concatenate([[0], ends[:-1] + 1])]
        self.in_order = np.argsort(first)
        before = np.roll(flat, 1)[np.lexsort([first[word], rank])]
        self._keys = np.sort(before * self.size + place)

    def codes(self, letters: np.ndarray) -> np.ndarray:
        """Letters as numbers of the alphabet, -1 for others."""
        at = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == letters, at, -1)

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the strings with one more letter in front."""
        return np.searchsorted(self._keys, code * self.size + low), np.searchsorted(self._keys, code * self.size + high)


def one_error_matches(index: SuffixRanks, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) for all indexed words with one error before the last ``exact`` letters of a query."""
    flat = index.codes(np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32))
    length = np.array([len(q) for q in queries])
    end = np.cumsum(length)
    others = np.arange(1, len(index.alphabet))
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), index.words)
    right = np.arange(len(queries))  # queries that match so far
    wrong = np.zeros((3, 0), np.int64)  # query and interval of those with an error behind them
    found = []
    for done in range(int(length.max(initial=0)) + 1):
        letter = flat[np.maximum(end - 1 - done, 0)] if len(flat) else flat
        open_ = right[exact[right] <= done]
        query, code = np.repeat(open_, len(others)), np.tile(others, len(open_))
        a, b = index.extend(code, low[query], high[query])
        new = (a < b) & ((done == length[query]) | (code != letter[query]))
        inserted = np.stack([query, a, b])[:, new]
        wrong = np.concatenate([wrong, inserted], 1)
        ready = length[wrong[0]] == done
        if ready.any():
            query, a, b = wrong[:, ready]
            a, b = index.extend(np.zeros(len(a), np.int64), a, b)
            found.append(np.stack([query, a])[:, a < b])
        right, wrong, open_ = right[length[right] > done], wrong[:, ~ready], open_[length[open_] > done]
        wrong[1:] = index.extend(letter[wrong[0]], wrong[1], wrong[2])
        replaced = inserted[:, length[inserted[0]] > done]
        left_out = np.stack([open_, low[open_], high[open_]])
        wrong = np.concatenate([wrong[:, wrong[1] < wrong[2]], replaced, left_out], 1)
        low[right], high[right] = index.extend(letter[right], low[right], high[right])
        right = right[low[right] < high[right]]
        if not len(right) and not wrong.size:
            break
    query, at = np.concatenate([np.zeros((2, 0), np.int64), *found], 1)
    return query, index.in_order[at]


def _near_in_shard(key: tuple, shard: pa.Table) -> pa.Table:
    """(word, near, near_n) for the words of a shard that ask, among those that it holds."""
    turned = key[0].as_py() == "start"  # a shared start is the end of the words read backwards
    read = (lambda words: [w[::-1] for w in words]) if turned else list
    held, asking = shard.filter(shard["holds"]), shard.filter(shard["asks"])["word"]
    parts = []
    if len(held) and len(asking):
        index = SuffixRanks(read(held["word"].to_pylist()))
        asking = asking.take(pc.sort_indices(pc.utf8_length(asking)))
        for start in range(0, len(asking), _AT_ONCE):
            words = asking.slice(start, _AT_ONCE)
            length = pc.utf8_length(words).to_numpy()
            query, near = one_error_matches(index, read(words.to_pylist()), length // 2 if turned else length - length // 2)
            near = held.take(pa.array(near))
            parts.append(pa.table({"word": words.take(pa.array(query)), "near": near["word"], "near_n": near["n"]}))
    kind = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
    return pa.concat_tables([part.cast(kind) for part in parts]) if parts else kind.empty_table()


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that are one letter apart; words must be distinct."""
    length = F.char_length("word")

    def halves(side: str, own: str, least: str) -> list:
        # A word meets others of its own length and of one letter more or less; their halves have two lengths.
        own, least = F.expr(own.format("char_length(word)")), F.expr(least.format("char_length(word)"))
        cut = lambda n: F.substring("word", F.lit(1), n) if side == "start" else F.substring("word", length - n + 1, n)
        return [F.struct(F.lit(side).alias("side"), cut(n.cast("int")).alias("half"), (n == own).alias("asks")) for n in (least, least + 1)]

    kinds = halves("start", "{} div 2", "({} - 1) div 2") + halves("end", "({} + 1) div 2", "{} div 2")
    routes = words.select("word", "n", F.inline(F.array(*kinds)))
    sizes = routes.groupBy("side", "half").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > shard_words)
    parts = F.coalesce(F.ceil(F.col("size") / shard_words), F.lit(1))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    routes = routes.join(sizes, ["side", "half"], "left").withColumn("parts", parts).withColumn("own", own)
    every = F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array("own"))
    routes = routes.withColumn("part", F.explode(every)).withColumn("holds", F.col("part") == F.col("own"))
    shard = F.pmod(F.xxhash64("half", "part"), F.lit(1 + 2 * words.count() // shard_words))
    shards = routes.groupBy("side", shard.alias("shard"), "word", "n").agg(F.max("asks").alias("asks"), F.max("holds").alias("holds"))
    return shards.groupBy("side", "shard").applyInArrow(_near_in_shard, "word string, near string, near_n long").distinct()


def word_counts(documents: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) for all runs of Latin letters in ``documents`` (text), only A-Z lower-cased."""
    runs = F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0)))
    counts = documents.select(runs.alias("run")).where(F.char_length("run") >= min_length).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return counts.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(documents: DataFrame, min_length: int = 5, min_count: int = 3, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``documents`` (text).

    Words have at least ``min_length`` letters and ``min_count`` occurrences (n).
    Two words are near if one letter is inserted, left out or replaced. The form
    of a word is its most frequent near word (of several, the first in byte
    order) if that is at least twice as frequent, else null. Its root is where
    forms lead in the end, the word itself if it has none.

    Null and empty texts hold no words; repeated rows count each; an empty table
    gives no rows; other columns are ignored.
    """
    words = stored(word_counts(documents, min_length, min_count), "words")
    best = F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    near = near_words(words, shard_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    near = near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    known = stored(words.join(near, "word", "left"), "near_words")
    formed = F.col("form_n") >= 2 * F.col("n")
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(formed, F.col(c)).alias(c) for c in ("form", "form_n")])

    roots = stored(known.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:  # each step doubles the way that is known; frequencies double on it too, so there are few
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(roots.join(ahead, "root", "left"), "roots")
        roots = step.select("word", F.coalesce("further", "root").alias("root"))
        if not step.where("further is not null").limit(1).count():
            break
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
