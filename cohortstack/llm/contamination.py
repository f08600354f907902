"""Benchmark decontamination with suffix arrays over the training texts.

Tasks cut their documents into shards. Each shard sorts its suffixes by their
next words (a suffix array), leaving out those whose first words begin no
benchmark suffix. Every benchmark suffix is then found by binary search, one
more word at a time, which gives all places where it stands verbatim.

The benchmark's words are broadcast in blocks of bounded size, so a large
benchmark costs more passes, not more memory.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortstack.llm.columns import bound_batches, by_slices, lists, words

#: Characters of benchmark text that are broadcast at once.
BLOCK_CHARS = 32_000_000

_HITS = "struct<n_words: bigint, starts: array<int>, ends: array<int>, items: array<string>>"


class SuffixIndex(NamedTuple):
    """The distinct windows of a benchmark block, as word numbers, with the items that hold each."""

    vocabulary: np.ndarray  # word hashes, sorted; word numbers count from 1
    windows: dict[int, np.ndarray]  # by size: one row of word numbers for each distinct window
    holders: dict[int, tuple[np.ndarray, np.ndarray]]  # by size: item numbers, and bounds per window
    items: list[str]


def index_benchmark(items: list[str], texts: pa.Array, window: int) -> SuffixIndex:
    """Windows of ``window`` consecutive words; an item with fewer words is one window."""
    found = words(texts)
    vocabulary = np.unique(found.hashes)
    numbers = (np.searchsorted(vocabulary, found.hashes) + 1).astype(np.int32)
    rows: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for item, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True)):
        if b > a:
            size = int(min(window, b - a))
            view = np.lib.stride_tricks.sliding_window_view(numbers[a:b], size)
            rows.setdefault(size, []).append((view, np.full(len(view), item)))
    windows, holders = {}, {}
    for size, parts in rows.items():
        every, which = np.unique(np.concatenate([p[0] for p in parts]), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate([p[1] for p in parts])], 1), axis=0)
        windows[size] = every
        holders[size] = (pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(every) + 1)))
    return SuffixIndex(vocabulary, windows, holders, items)


def _places(numbers: np.ndarray, row: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (position, window) where a row of ``wanted`` stands in the shard; texts are kept apart by ``row``."""
    size, high = wanted.shape[1], int(max(numbers.max(), wanted.max())) + 1
    start = np.flatnonzero(numbers[: len(numbers) - size + 1])
    start = start[row[start] == row[start + size - 1]]
    heads = np.unique(wanted[:, 0].astype(np.int64) * high + (wanted[:, 1] if size > 1 else 0))
    start = start[np.isin(numbers[start].astype(np.int64) * high + (numbers[start + 1] if size > 1 else 0), heads)]
    if not len(start):
        return start, start
    start = start[np.lexsort([numbers[start + k] for k in reversed(range(size))])]  # the suffix array
    # Search all windows at once. ``group`` numbers the suffixes' distinct beginnings of k words.
    group, at = np.zeros(len(start), np.int64), np.zeros(len(wanted), np.int64)
    for k in range(size):
        keys = group * high + numbers[start + k]
        sought = np.where(at >= 0, at * high + wanted[:, k], -1)
        place = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
        group = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        at = np.where(keys[place] == sought, group[place], -1)
    there = np.flatnonzero(at >= 0)
    low, end = np.searchsorted(group, at[there]), np.searchsorted(group, at[there], "right")
    each = end - low
    offset = np.repeat(low - np.concatenate([[0], np.cumsum(each)[:-1]]), each)
    return start[offset + np.arange(each.sum())], np.repeat(there, each)


def _hits(column: pa.Array, index: SuffixIndex) -> pa.Array:
    """Per text: its number of words, the hit runs of words, and the items with windows in it."""
    found = words(column)
    rows, total = len(column), len(found.hashes)
    place = np.minimum(np.searchsorted(index.vocabulary, found.hashes), max(0, len(index.vocabulary) - 1))
    numbers = np.zeros(total, np.int32)
    if len(index.vocabulary) and total:
        numbers = np.where(index.vocabulary[place] == found.hashes, place + 1, 0).astype(np.int32)
    change, pairs = np.zeros(total + 1, np.int64), [np.zeros((0, 2), np.int64)]
    for size, wanted in index.windows.items():
        if total < size:
            continue
        position, window = _places(numbers, found.row, wanted)
        np.add.at(change, position, 1)
        np.add.at(change, position + size, -1)
        item, bounds = index.holders[size]
        for doc, w in np.unique(np.stack([found.row[position], window], 1), axis=0).tolist():
            held = item[bounds[w] : bounds[w + 1]]
            pairs.append(np.stack([np.full(len(held), doc), held], 1))
    hit = np.cumsum(change[:-1]) > 0
    first, last = hit.copy(), hit.copy()
    new = np.flatnonzero(np.diff(found.row)) + 1  # runs end with their text
    joined = hit[:-1] & hit[1:]
    joined[new - 1] = False
    first[1:] &= ~joined
    last[:-1] &= ~joined
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    runs = np.searchsorted(starts, found.bounds)
    base = found.bounds[found.row[starts]]
    pair = np.unique(np.concatenate(pairs), axis=0)
    names = pa.array([index.items[i] for i in pair[:, 1]], pa.string())
    item_bounds = pa.array(np.searchsorted(pair[:, 0], np.arange(rows + 1)), pa.int32())
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(found.bounds), pa.int64()),
            lists(starts - base, runs, pa.int32()),
            lists(ends - base, runs, pa.int32()),
            pa.ListArray.from_arrays(item_bounds, names),
        ],
        ["n_words", "starts", "ends", "items"],
    )


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where benchmark texts stand verbatim in documents: one row per row of ``documents``.

    Reads doc_id and text of ``documents``, item_id and text of ``benchmark``;
    doc_id must be unique. Returns doc_id, n_words, starts and ends (runs of hit
    words, from 0, end exclusive), and items (sorted ids, as text, of the items
    with an occurring window). Null and empty texts have no words; an empty
    benchmark hits nothing; rows of equal item_id count as one item.
    """
    bound_batches(documents)
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")
    ).where(F.col("item").isNotNull() & F.col("text").isNotNull())
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    results = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).toArrow()
        index = index_benchmark(block["item"].to_pylist(), block["text"].combine_chunks(), window)
        shared = docs.sparkSession.sparkContext.broadcast(index)
        search = F.arrow_udf(lambda column, shared=shared: by_slices(lambda c: _hits(c, shared.value), column), _HITS)
        results.append(docs.select("doc_id", search("text").alias("hits")).select("doc_id", "hits.*"))
    if blocks == 1:
        return results[0].withColumn("items", F.array_sort(F.array_distinct("items")))
    runs = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("starts", "ends"))))
    merged = F.aggregate(
        F.col("runs"),
        F.expr("cast(array() as array<struct<starts: int, ends: int>>)"),
        lambda done, run: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["ends"] >= run["starts"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["starts"].alias("starts"),
                        F.greatest(F.element_at(done, -1)["ends"], run["ends"]).alias("ends"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(run))),
    )
    return (
        reduce(DataFrame.unionByName, results)
        .groupBy("doc_id")
        .agg(
            F.first("n_words").alias("n_words"),
            runs.alias("runs"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .withColumn("runs", merged)
        .select("doc_id", "n_words", F.col("runs.starts").alias("starts"), F.col("runs.ends").alias("ends"), "items")
    )


def hit_words() -> Column:
    """The number of words within hit runs."""
    return F.aggregate(F.zip_with("starts", "ends", lambda a, b: (b - a).cast("long")), F.lit(0).cast("long"), lambda x, y: x + y)
