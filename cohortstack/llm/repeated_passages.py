"""Remove repeated passages from a corpus by prefix-free parsing.

A passage repeats if it has at least ``length`` bytes and also starts earlier in
the corpus (in an earlier document, or earlier in the same one). To find all of
them without sorting every suffix of the corpus:

1. Trigger strings, chosen by a rolling hash from the text alone, cut each
   document into phrases. A phrase holds all windows of ``length`` bytes around
   one trigger, so equal windows always lie in phrases of equal triggers.
2. Sorting the phrases by trigger, content and place gives the dictionary in
   corpus order. Any phrase after the first of its kind is a repeat as a whole.
3. Only phrases that share a trigger but differ can hide further repeats. They
   are cut into pieces that meet where their middle parts are equal; there the
   windows, the suffixes of the dictionary, are sorted in the same way.

Repetitive text is thus settled phrase by phrase; single windows are looked at
only where repeats begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortstack.llm.columns import lists, perhaps_small, prefix_hash, range_hash, slices, stored, text_bytes

#: Bytes of a trigger.
TRIGGER = 24

#: Pieces that a phrase is cut into when its windows are compared with those of others.
PIECES = 2

_PHRASES = "trigger long, content long, doc_id long, start int, windows int"


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def phrases(column: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of all texts: row, start, number of windows, trigger hash and content hash."""
    data, bounds = text_bytes(column)
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    sums = prefix_hash(data)
    at = np.arange(n - TRIGGER + 1)
    hashes = range_hash(sums, at, at + TRIGGER)
    low = np.uint64((1 << 24) - 1)  # the low bits tell where the trigger stands; the first of equal ones wins
    packed = _smallest(hashes & ~low | at.astype(np.uint64) & low, length - TRIGGER + 1)
    start = np.arange(len(packed))
    trigger = start + ((packed & low).astype(np.int64) - start & int(low))
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(packed)]
    whole = start + length <= bounds[row + 1]
    start, trigger, row = start[whole], trigger[whole], row[whole]
    if not len(start):
        return start, start, start, hashes[:0], hashes[:0]
    new = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (row[1:] != row[:-1])]))
    first, windows = start[new], np.diff(np.append(new, len(start)))
    content = range_hash(sums, first, first + windows - 1 + length)
    return row[new], first - bounds[row[new]], windows, hashes[trigger[new]], content


def _corpus_phrases(docs: DataFrame, length: int) -> DataFrame:
    """Phrases of all documents. ``windows`` is negative for repeats that a task has already seen."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                row, start, windows, trigger, content = phrases(batch.column("text").slice(a, b - a), length)
                doc = batch.column("doc_id").slice(a, b - a).to_numpy(zero_copy_only=False)[row]
                order = np.lexsort([start, doc, content, trigger])
                again = np.zeros(len(row), bool)
                t, c = trigger[order], content[order]
                again[order[1:]] = (t[1:] == t[:-1]) & (c[1:] == c[:-1])
                columns = [trigger.view(np.int64), content.view(np.int64), doc, start, np.where(again, -windows, windows)]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
                yield pa.record_batch(
                    [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                    ["trigger", "content", "doc_id", "start", "windows"],
                )

    return docs.mapInArrow(cut, _PHRASES)


def _pieces(texts: pa.Array, found: pa.Array, length: int) -> pa.Array:
    """The listed phrases, cut in up to ``PIECES`` by where their windows have the trigger.

    ``key`` is a hash of the bytes that all windows with the trigger in these
    places share, so equal windows lie in pieces of equal keys.
    """
    width = -(-(length - TRIGGER + 1) // PIECES)
    columns, sizes, bounds = [], [], [0]
    for i in range(len(texts)):
        data = text_bytes(texts.slice(i, 1))[0]
        sums = prefix_hash(data)
        own = found[i].values
        start, windows = (own.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("start", "windows"))
        # The trigger is the first string with its hash among those in all windows of the phrase.
        low = start + windows - 1
        count = start + length - TRIGGER + 1 - low
        at = _ranges(low, count)
        is_trigger = range_hash(sums, at, at + TRIGGER) == np.repeat(own.field("trigger").to_numpy().view(np.uint64), count)
        hits = np.flatnonzero(is_trigger)
        trigger = at[hits[np.searchsorted(hits, np.cumsum(count) - count)]]
        n = 0
        for k in range(0, length - TRIGGER + 1, width):
            first, last = np.maximum(start, trigger - k - width + 1), np.minimum(low, trigger - k)
            some = first <= last
            first, size, shared = first[some], (last - first)[some] + length, trigger[some] - k
            key = range_hash(sums, shared, shared - width + 1 + length).view(np.int64)
            columns.append((key, first, data[_ranges(first, size)]))
            sizes.append(size)
            n += len(size)
        bounds.append(bounds[-1] + n)
    keys, starts, data = (np.concatenate(x) for x in zip(*columns)) if columns else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint8),)
    ends = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    content = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    values = pa.StructArray.from_arrays([pa.array(keys), pa.array(starts, pa.int32()), content], ["key", "start", "content"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The whole numbers from each start, as many as its count."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def _without(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Each text's bytes outside the given ranges, and the removed runs."""
    kept, runs, run_bounds, sizes = [], [], [0], []
    for i in range(len(texts)):
        data = text_bytes(texts.slice(i, 1))[0]
        change = np.zeros(len(data) + 1, np.int64)
        if starts[i].is_valid:
            np.add.at(change, starts[i].values.to_numpy(), 1)
            np.add.at(change, ends[i].values.to_numpy(), -1)
        gone = np.cumsum(change[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
        kept.append(data[~gone].tobytes())
        runs.append(edges)
        run_bounds.append(run_bounds[-1] + len(edges) // 2)
        sizes.append(len(data))
    flat = np.concatenate(runs).reshape(-1, 2) if runs else np.zeros((0, 2), np.int64)
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes, pa.int64()),
            lists(flat[:, 0], np.array(run_bounds), pa.int32()),
            lists(flat[:, 1], np.array(run_bounds), pa.int32()),
            pa.array(kept, pa.binary()),
        ],
        ["n_bytes", "starts", "ends", "kept"],
    )


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte of ``documents`` (doc_id, text) within a string of ``length`` bytes that also starts earlier.

    Earlier means a smaller doc_id, or the same document at an earlier byte;
    doc_id must be unique. Strings are judged on the input, never across
    documents. Returns doc_id, n_bytes, starts and ends of the removed runs (in
    bytes, end exclusive) and kept, the remaining bytes. Null texts are empty;
    texts shorter than ``length`` stay whole.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = Window.partitionBy("trigger").orderBy("content", "doc_id", "start")
    group = Window.partitionBy("trigger")
    sorted_ = (
        _corpus_phrases(docs, length)
        .withColumn("again", F.coalesce(F.lag("content").over(kind) == F.col("content"), F.lit(False)))
        .withColumn("mixed", F.min("content").over(group) != F.max("content").over(group))
        .where("again or mixed or windows < 0")
        .withColumn("again", F.expr("again or windows < 0"))
        .withColumn("windows", F.abs("windows"))
    )
    found = stored(sorted_.select("trigger", "doc_id", "start", "windows", "again"), "phrases")

    unsure = stored(
        found.where("not again").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "trigger")).alias("found")), "unsure"
    )
    cut_out = F.arrow_udf(lambda texts, own: _pieces(texts, own, length), "array<struct<key: bigint, start: int, content: binary>>")
    pieces = docs.join(perhaps_small(unsure), "doc_id").select("doc_id", F.explode(cut_out("text", "found")).alias("p")).select("doc_id", "p.*")
    # Whole pieces are far smaller than their windows, so only pieces are shuffled; those that met list their windows in place.
    met = pieces.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1")
    places = F.sequence(F.lit(0), F.length("content") - length)
    hashes = F.transform(places, lambda at: F.xxhash64(F.substring("content", at + 1, F.lit(length))))
    windows = met.select("key", "doc_id", "start", F.posexplode(hashes).alias("at", "hash"))
    same = Window.partitionBy("key", "hash").orderBy("doc_id", "start")
    windows = windows.select("key", "hash", "doc_id", (F.col("start") + F.col("at")).alias("start"))
    later = windows.withColumn("n", F.row_number().over(same)).where("n > 1")

    ranges = found.where("again").select("doc_id", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end"))
    ranges = ranges.union(later.select("doc_id", "start", (F.col("start") + length).alias("end")))
    gone = stored(
        ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("r")).select("doc_id", F.col("r.start").alias("starts"), F.col("r.end").alias("ends")),
        "ranges",
    )
    cut = F.arrow_udf(_without, "struct<n_bytes: bigint, starts: array<int>, ends: array<int>, kept: binary>")
    joined = docs.join(perhaps_small(gone), "doc_id", "left")
    return joined.select("doc_id", cut("text", "starts", "ends").alias("c")).select("doc_id", "c.*")
