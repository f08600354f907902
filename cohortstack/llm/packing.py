"""Pack token sequences of fixed size by cutting-stock column generation.

1. Documents are tokenised once and cut into pieces: full sequences, then a
   piece on a coarse grid of lengths, then a tail. Few distinct lengths remain,
   however many documents there are, and no cut leaves a scrap.
2. The histogram of piece lengths is the demand of a cutting-stock problem. A
   linear program over patterns (multisets of lengths that fit one sequence)
   is solved by column generation; a knapsack over the program's prices finds
   each new pattern. Rounded down, the solution leaves a few sequences, which
   are filled one by one.
3. Pieces are ranked within their length, in shards, and the rank leads to a
   pattern, its copy and the place in it. No sequence is ever gathered.

The driver holds the histogram and the patterns only, both bounded by the grid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortstack.llm.columns import bound_batches, slices, stored
from cohortstack.llm.tokens import TextTokenizer

#: Tails are longer than this, grid pieces are multiples of it.
GRID = 64

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_points(tokens: int, size: int, grid: int = GRID) -> list[int]:
    """Bounds of a document's pieces: full sequences, a multiple of ``grid``, a tail of grid to 2 x grid ids."""
    cuts = list(range(0, tokens, size))
    rest = tokens - cuts[-1]
    if rest > 2 * grid and rest % grid and rest < size:
        cuts.append(cuts[-1] + (rest // grid - 1) * grid)
    return [*cuts, tokens]


def tokenised_pieces(
    documents: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, keep_ids: bool = False
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens and, if asked for, ids.

    ``ids`` and the checksum are over little-endian 32-bit ids. ``end_id``
    closes every document; a null text holds nothing else.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        tokens = TextTokenizer(tokenizer)
        for batch in batches:
            for a, b in slices(batch.column("text"), 4 << 20):
                part = batch.slice(a, b - a)
                rows, raw = [], []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    own = np.append(tokens.ids(text or ""), np.uint32(end_id)).astype("<u4")
                    points = cut_points(len(own), size)
                    for a, b in zip(points[:-1], points[1:], strict=True):
                        piece = own[a:b].tobytes()
                        rows.append((doc, a, b - a, crc32(piece), len(own)))
                        if keep_ids:
                            raw.append(piece)
                columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if keep_ids:
                    columns, names = [*columns, pa.array(raw, pa.binary())], [*names, "ids"]
                yield pa.record_batch(columns, names)

    bound_batches(documents)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, _PIECES + (", ids binary" if keep_ids else "")
    )


def _fill(lengths: np.ndarray, prices: np.ndarray, most: np.ndarray | None, size: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths within ``size``, by dynamic programming.

    It holds at most ``most`` of each length; without that limit, lengths that
    others fill at no lower value are passed over.
    """
    best = np.zeros(size + 1)
    steps: list[tuple[int, int, np.ndarray]] = []
    useful = np.flatnonzero((prices > 1e-12) & (True if most is None else most > 0))
    for i in useful[np.argsort(-prices[useful] / lengths[useful], kind="stable")]:
        if most is None and best[lengths[i]] >= prices[i] - 1e-12:
            continue
        left, copies = int(size // lengths[i] if most is None else min(most[i], size // lengths[i])), 1
        while left > 0:  # 1, 2, 4 ... copies at a time reach every count
            copies = min(copies, left)
            weight = copies * int(lengths[i])
            with_it = best[: size + 1 - weight] + copies * prices[i]
            better = with_it > best[weight:] + 1e-12
            np.copyto(best[weight:], with_it, where=better)
            steps.append((int(i), copies, better))
            left, copies = left - copies, 2 * copies
    pattern, room = np.zeros(len(lengths), np.int64), size
    for i, copies, better in reversed(steps):
        weight = copies * int(lengths[i])
        if room >= weight and better[room - weight]:
            pattern[i] += copies
            room -= weight
    return float(best[size]), pattern


def cutting_patterns(demand: dict[int, int], size: int) -> list[tuple[int, dict[int, int]]]:
    """(copies, {length: pieces}) of patterns that hold exactly the demanded pieces, in near the fewest sequences."""
    lengths = np.array(sorted((n for n in demand if demand[n] > 0), reverse=True), np.int64)
    if not len(lengths):
        return []
    wanted = np.array([demand[int(n)] for n in lengths], np.int64)
    basis = np.diag(size // lengths).astype(float)  # at first, each pattern repeats one length
    amounts = wanted / np.diag(basis)
    while True:
        prices = np.linalg.solve(basis.T, np.ones(len(lengths)))
        value, pattern = _fill(lengths, prices, None, size)
        # The program's optimum lies between total / value and total.
        if value <= 1 + 1e-9 or amounts.sum() * (1 - 1 / value) < 0.5:
            break
        change = np.linalg.solve(basis, pattern.astype(float))
        limit = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(np.argmin(limit))
        step = max(0.0, limit[leaves])
        amounts = np.maximum(amounts - step * change, 0)
        amounts[leaves] = step
        basis[:, leaves] = pattern
    copies = np.floor(amounts + 1e-9).astype(np.int64)
    patterns = basis.round().astype(np.int64)
    while ((patterns @ copies) > wanted).any():  # rounding noise
        over = np.flatnonzero((patterns @ copies) > wanted)[0]
        copies[np.argmax(patterns[over] * (copies > 0))] -= 1
    found = [(int(n), patterns[:, j]) for j, n in enumerate(copies) if n]
    rest = wanted - patterns @ copies
    while rest.any():
        _, pattern = _fill(lengths, lengths.astype(float), rest, size)
        again = int((rest[pattern > 0] // pattern[pattern > 0]).min())
        found.append((again, pattern))
        rest = rest - again * pattern
    return [(n, {int(lengths[i]): int(p[i]) for i in np.flatnonzero(p)}) for n, p in found]


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces (doc_id, start and length are read).

    Each sequence holds at most ``size`` ids, offsets follow on without gaps
    from 0. Pieces must be distinct in (doc_id, start).
    """
    spark = pieces.sparkSession
    demand = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots, first_sequence, taken = [], 0, dict.fromkeys(demand, 0)
    for copies, pattern in cutting_patterns(demand, size):
        offset = 0
        for length, each in pattern.items():
            slots.append((length, taken[length], taken[length] + copies * each, first_sequence, each, offset))
            taken[length] += copies * each
            offset += length * each
        first_sequence += copies
    plan = spark.createDataFrame(
        slots, "p_length long, p_from long, p_to long, p_sequence long, p_each long, p_offset long"
    )
    shards = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sharded = pieces.withColumn("p_shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)))
    before = Window.partitionBy("length").orderBy("p_shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        sharded.groupBy("length", "p_shard")
        .agg(F.count(F.lit(1)).alias("p_n"))
        .select("length", "p_shard", F.coalesce(F.sum("p_n").over(before), F.lit(0)).alias("p_before"))
    )
    local = F.row_number().over(Window.partitionBy("length", "p_shard").orderBy("doc_id", "start"))
    ranked = sharded.withColumn("p_local", local - 1).join(counts, ["length", "p_shard"])
    rank = F.col("p_before") + F.col("p_local")
    placed = ranked.withColumn("p_rank", rank).join(
        F.broadcast(plan),  # bounded by the number of lengths, at most about 2 x GRID + size / GRID
        (F.col("length") == F.col("p_length")) & (F.col("p_rank") >= F.col("p_from")) & (F.col("p_rank") < F.col("p_to")),
    )
    place = F.col("p_rank") - F.col("p_from")
    return placed.select(
        *pieces.columns,
        (F.col("p_sequence") + F.floor(place / F.col("p_each"))).cast("long").alias("sequence_id"),
        (F.col("p_offset") + (place % F.col("p_each")) * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and pack them into sequences of at most ``size`` ids.

    One row per piece. Every id lies in exactly one piece; a null or empty text
    is its closing id alone; an empty table gives no pieces; equal texts are
    packed each; other columns are ignored.
    """
    return pack_pieces(stored(tokenised_pieces(documents, tokenizer, size, keep_ids=keep_ids), "pieces"), size)
