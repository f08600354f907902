"""Exact top-k search by inner product with length buckets.

Vectors are ordered by length and cut into buckets. A query with a lower bound
on its k-th best score needs, in each bucket, a cosine of at least that bound
divided by both lengths:

* above 1, the bucket is skipped;
* if high, coordinate pruning: a vector that near must have values close to the
  query's in the query's largest coordinates;
* if low, length pruning: only vectors long enough to reach the bound remain.

Products of the remaining vectors are computed exactly. The lower bounds come
from the longest vectors, which are a bounded set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortstack.llm.columns import stored

#: Vectors in a bucket, and queries in a block.
BUCKET = 4096

#: From this local cosine on, coordinates prune better than lengths.
_COORDINATES_FROM = 0.6

#: Coordinates that are compared with their feasible range.
_FOCUS = 6

_BLOCK = "block long, longest double, n int, ids binary, values binary"


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, v): components floor(scale * x); vectors null or holding null, NaN or infinity are left out."""
    x = F.col("embedding").cast("array<double>")
    good = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & good).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v")
    )


def _blocks(rows: DataFrame) -> DataFrame:
    """Pack rows (vec_id, v), as they come, into blocks of at most BUCKET vectors of equal dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, BUCKET):
                part = batch.slice(a, BUCKET)
                ids = part.column("vec_id").to_numpy(zero_copy_only=False)
                vectors = part.column("v")
                sizes = np.diff(vectors.offsets.to_numpy())
                flat = vectors.flatten().to_numpy(zero_copy_only=False)
                wide = np.zeros((len(ids), max(1, sizes.max())), np.int64)
                wide[np.arange(wide.shape[1]) < sizes[:, None]] = flat
                lengths = np.sqrt((wide.astype(float) ** 2).sum(1))
                order = np.argsort(-lengths, kind="stable")
                yield pa.record_batch(
                    [
                        pa.array([int(ids[0])], pa.int64()),
                        pa.array([float(lengths.max())]),
                        pa.array([len(ids)], pa.int32()),
                        pa.array([ids[order].astype("<i8").tobytes()], pa.binary()),
                        pa.array([wide[order].astype("<i8").tobytes()], pa.binary()),
                    ],
                    ["block", "longest", "n", "ids", "values"],
                )

    return rows.mapInArrow(pack, _BLOCK)


def _unpack(n: int, ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, "<i8"), np.frombuffer(values, "<i8").reshape(n, -1)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; shorter vectors count as padded with zeros."""
    width = min(queries.shape[1], vectors.shape[1])
    a, b = queries[:, :width], vectors[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if largest < 2**53:  # floating point is exact below this, and much faster
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _best(own: int, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best other vectors of one query, ties to the smaller id."""
    other = ids != own
    ids, scores = ids[other], scores[other]
    if len(ids) > k:
        near = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort([ids, -scores])[:k]
    return ids[order], scores[order]


def _search(queries: tuple, vectors: tuple, bounds: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The best of one bucket for every query that may find any of its k best there."""
    (query_ids, q), (ids, v) = queries, vectors
    width = min(q.shape[1], v.shape[1])
    lengths = np.sqrt((v.astype(float) ** 2).sum(1))  # descending
    sizes = np.sqrt((q.astype(float) ** 2).sum(1))
    unit = v[:, :width] / np.maximum(lengths, 1e-12)[:, None]
    reach = sizes * lengths[0] * (1 + 1e-9)
    cosine = np.where(reach > 0, bounds / np.where(reach > 0, reach, 1), np.where(bounds > 0, np.inf, -np.inf))
    plain = np.flatnonzero(cosine < _COORDINATES_FROM)
    if len(plain):
        # The least bound decides how much of the bucket the block needs; the rest is too short.
        need = np.where(bounds[plain] > 0, bounds[plain] / np.maximum(sizes[plain], 1e-12), -np.inf).min() * (1 - 1e-9)
        keep = int(np.searchsorted(-lengths, -need, "right"))
        scores = _products(q[plain], v[:keep])
        for i, row in zip(plain.tolist(), scores, strict=True):
            yield int(query_ids[i]), *_best(query_ids[i], ids[:keep], row, k)
    for i in np.flatnonzero((cosine >= _COORDINATES_FROM) & (cosine <= 1)).tolist():
        near = np.ones(len(ids), bool)
        direction = q[i, :width] / sizes[i]
        for f in np.argsort(-np.abs(direction))[:_FOCUS]:
            middle = direction[f] * cosine[i]
            half = np.sqrt(max(0.0, 1 - cosine[i] ** 2) * max(0.0, 1 - direction[f] ** 2)) + 1e-6
            # Nearer vectors than the bound have a wider reach towards the query's own value.
            low = -1.0 if -direction[f] >= cosine[i] else middle - half
            high = 1.0 if direction[f] >= cosine[i] else middle + half
            near &= (unit[:, f] >= low) & (unit[:, f] <= high)
        if near.any():
            yield int(query_ids[i]), *_best(query_ids[i], ids[near], _products(q[i : i + 1], v[near])[0], k)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product, for each row of ``queries``.

    Both hold vec_id and v (whole numbers, see ``whole_vectors``); a row never
    finds its own id. Returns query_id, rank (from 1), vec_id, score; ties go to
    the smaller vec_id; fewer than k candidates are all returned. Scores must
    fit 64 bits.
    """
    spark = vectors.sparkSession
    length = F.aggregate("v", F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    measured = vectors.select("vec_id", "v", length.alias("length"))
    longest = _blocks(measured.orderBy(F.desc("length"), "vec_id").limit(BUCKET).select("vec_id", "v")).toArrow().to_pylist()
    if not longest:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    seeds = spark.sparkContext.broadcast([_unpack(b["n"], b["ids"], b["values"]) for b in longest])
    buckets = stored(
        _blocks(measured.repartitionByRange(parts, F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id").select("vec_id", "v")),
        "buckets",
    )
    query_blocks = stored(_blocks(queries.select("vec_id", "v").repartition(max(1, parts // 4), "vec_id")), "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                wanted = _unpack(row["q_n"], row["q_ids"], row["q_values"])
                bounds = np.full(len(wanted[0]), -np.inf)
                for ids, values in seeds.value:
                    for i, scores in enumerate(_products(wanted[1], values)):
                        other = scores[ids != wanted[0][i]]
                        if len(other) >= k:
                            bounds[i] = max(bounds[i], np.partition(other, -k)[-k])
                for query, ids, scores in _search(wanted, _unpack(row["n"], row["ids"], row["values"]), bounds, k):
                    yield pa.record_batch(
                        [pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"]
                    )

    # The stated queries meet every bucket, block by block.
    numbers = [row["block"] for row in query_blocks.select("block").collect()]
    pairs = buckets.withColumn("q_block", F.explode(F.lit(numbers).cast("array<bigint>"))).join(
        query_blocks.select(*[F.col(c).alias(f"q_{c}") for c in query_blocks.columns]), "q_block"
    )
    columns = ["n", "ids", "values", "q_n", "q_ids", "q_values"]
    found = pairs.select(*columns).mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
