"""Distributed sums of per-row vectors, the reduction step of custom estimators.

Each partition folds its rows into one partial vector per group with NumPy
(Arrow batches in, no per-row Python); partials are cut into fixed-size chunks
and summed by a Spark aggregation keyed by (group, chunk), so no single task
or the driver ever holds more than one chunk per partition. Only the final
sums, whose size is fixed by the model (for example d x d), reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 4096


def feature_matrix(pdf: pd.DataFrame, column: str = "x") -> np.ndarray:
    """Stack an array<double> column of a pandas batch into an (n, d) matrix."""
    if len(pdf) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=float) for v in pdf[column].to_numpy()])


def grouped_sums(
    df: DataFrame,
    size: int,
    partial: Callable[[pd.DataFrame], dict],
    columns: Sequence[str],
) -> dict:
    """Sum ``partial(batch)`` vectors (length ``size``) per group key over the whole frame.

    ``partial`` maps a pandas batch of ``columns`` to {group key (str): vector}.
    Returns {group key: summed numpy vector}.
    """
    nchunks = max(1, -(-size // CHUNK))

    def fold(batches):
        acc: dict = {}
        for pdf in batches:
            for key, vec in partial(pdf).items():
                if key in acc:
                    acc[key] += vec
                else:
                    acc[key] = np.array(vec, dtype=float)
        rows = []
        for key, vec in acc.items():
            for c in range(nchunks):
                rows.append((key, c, vec[c * CHUNK:(c + 1) * CHUNK].tolist()))
        if rows:
            yield pd.DataFrame(rows, columns=["g", "c", "v"])

    parts = df.select(*columns).mapInPandas(fold, "g string, c int, v array<double>")
    zero = F.array_repeat(F.lit(0.0), F.size(F.first("v")))
    summed = parts.groupBy("g", "c").agg(
        F.aggregate(F.collect_list("v"), zero, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b)).alias("v")
    )
    out: dict = {}
    for r in summed.collect():
        out.setdefault(r["g"], {})[r["c"]] = r["v"]
    return {g: np.concatenate([np.asarray(ch[c]) for c in sorted(ch)]) for g, ch in out.items()}
