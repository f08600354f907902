"""Vectorised views of Arrow text columns: bytes, words and rolling hashes.

Every function works on one bounded slice of a batch (see ``slices``), so the
memory of a task depends on the slice size and the longest single text, never
on the number of rows of a partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstack.session import checkpoint_dir

#: Bytes of text handled at once.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and return the reread table."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes of a batch of rows that Spark hands to Python at once; a longer row is a batch of its own.
BATCH_BYTES = 1 << 20


def bound_batches(df: DataFrame) -> None:
    """Bound the batches that Python tasks of this session receive by bytes, unless the session already does.

    By default only the number of rows is bounded, so the memory of a Python
    worker would follow the length of the texts.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if df.sparkSession.conf.get(setting, None) is None:
        df.sparkSession.conf.set(setting, str(BATCH_BYTES))


#: Tables with up to so many rows may be broadcast; larger ones are joined by shuffles.
BROADCAST_ROWS = 500_000


def perhaps_small(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the n + 1 bounds between them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``size`` bytes each; one text is never cut."""
    _, bounds = text_bytes(column)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield start, min(stop, len(column))
        start = stop


def by_slices(function: Callable[[pa.Array], pa.Array], column: pa.Array, size: int = SLICE_BYTES) -> pa.Array:
    """Apply ``function`` to a text column slice by slice and put the results together."""
    parts = [function(column.slice(a, b - a)) for a, b in slices(column, size)]
    return pa.concat_arrays(parts or [function(column)])


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base modulo 2^64, and of its inverse, up to 2^bits."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.ones(1, np.uint64)
        while len(table) < 1 << bits:
            step = np.uint64(pow(base, len(table), 1 << 64))
            table = np.concatenate([table, table * step])
        found.append(table)
    return found[0], found[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(20, int(n).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running sums of byte times power, from which the hash of any range follows (``range_hash``)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in [start, end) that depends on nothing but these bytes."""
    inverse = powers(len(sums))[1]
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[65:91] = _IN_WORD[128:] = True


class Words(NamedTuple):
    """The words of a slice: hash and row of each, and the n + 1 bounds of each row's words."""

    hashes: np.ndarray
    row: np.ndarray
    bounds: np.ndarray


def words(column: pa.Array) -> Words:
    """Split texts into words of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    data, bounds = text_bytes(column)
    rows = len(bounds) - 1
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(rows + 1, np.int64))
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    first, last = np.flatnonzero(start), np.flatnonzero(end) + 1
    per_row = np.searchsorted(first, bounds)
    return Words(
        range_hash(prefix_hash(_LOWER[data]), first, last),
        np.repeat(np.arange(rows), np.diff(per_row)),
        per_row.astype(np.int64),
    )


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and n + 1 bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
