"""Portable pseudo-random numbers keyed by text.

``u(k)`` is the first 32 bits of ``md5(k)`` read as an unsigned integer and
divided by 2^32, so the same key gives the same number in Spark, DuckDB and
Python. Seeds and stage salts are part of the key, so every split stage draws
independent numbers, and membership never depends on partitioning or row order.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(*parts) -> Column:
    """u(concat_ws(':', parts)) as a double in [0, 1)."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    key = F.concat_ws(":", *cols)
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def unit_hash_py(key: str) -> float:
    """The same number computed in Python."""
    return int(hashlib.md5(key.encode()).hexdigest()[:8], 16) / 4294967296.0
