"""Exact, repeatable sample splits.

Every split ranks rows by the portable hash of (seed, stage, key) and cuts the
ranking at exact sizes. Ranks come from the range-partitioned running totals,
so sizes are exact (unlike ``randomSplit``), membership is independent of
partitioning and row order, and no split moves a table into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstack.functions.hashing import unit_hash
from cohortstack.operators.ordering import group_counts, number_rows

DEFAULT_KEY = ("cohort", "id")


def shuffled_numbers(
    df: DataFrame,
    seed: int,
    stage: str,
    key: Sequence[str] = DEFAULT_KEY,
    partition_by: Sequence[str] = (),
    name: str = "_rank",
) -> DataFrame:
    """A seeded random permutation 1..n (per group) of the rows; ties broken by the key."""
    draw = unit_hash(F.lit(seed), F.lit(stage), *[F.col(k) for k in key])
    with_u = df.withColumn("_u", draw)
    return number_rows(with_u, [F.col("_u"), *[F.col(k) for k in key]], partition_by, name).drop("_u")


def holdout_split(
    df: DataFrame,
    test_size: float = 0.3,
    seed: int = 42,
    per_cohort: bool = False,
    key: Sequence[str] = DEFAULT_KEY,
    stage: str = "holdout",
) -> DataFrame:
    """Unstratified split with exactly ceil(n * test_size) test rows (per cohort if asked)."""
    groups = ["cohort"] if per_cohort else []
    ranked = group_counts(shuffled_numbers(df, seed, stage, key, groups), groups, "_n")
    quota = F.ceil(F.col("_n") * F.lit(float(test_size)))
    role = F.when(F.col("_rank") <= quota, "test").otherwise("train")
    return ranked.withColumn("role", role).drop("_rank", "_n")


def balanced_holdout(
    df: DataFrame,
    fraction: float | None = 0.2,
    seed: int = 2020,
    per_class: int | None = None,
    label: str = "pheno",
    key: Sequence[str] = DEFAULT_KEY,
    stage: str = "balanced",
) -> DataFrame:
    """Test set of exactly q cases and q controls, the rest train.

    q is floor(n * fraction) div 2, or ``per_class``. Raises ValueError when a
    class holds fewer than q rows. Class sizes come from one small aggregate.
    """
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(sizes.values())
    quota = per_class if per_class is not None else int((n * float(fraction)) // 1) // 2
    for cls in (0, 1):
        if sizes.get(cls, 0) < quota:
            raise ValueError(f"class {cls} has {sizes.get(cls, 0)} rows, fewer than the quota {quota}")
    ranked = shuffled_numbers(df, seed, stage, key, [label])
    test = F.col(label).isin(0, 1) & (F.col("_rank") <= F.lit(quota))
    return ranked.withColumn("role", F.when(test, "test").otherwise("train")).drop("_rank")


def kfold_assign(df: DataFrame, k: int = 5, order: Sequence[str] = DEFAULT_KEY) -> DataFrame:
    """Contiguous folds 1..k in ``order``; the first n mod k folds hold one more row."""
    numbered = group_counts(number_rows(df, [F.col(c) for c in order], (), "_rn"), [], "_n")
    size = F.floor(F.col("_n") / k)
    extra = F.col("_n") - size * k
    big = (size + 1) * extra
    rn = F.col("_rn")
    fold = F.when(rn <= big, F.ceil(rn / (size + 1))).otherwise(extra + F.ceil((rn - big) / size))
    return numbered.withColumn("fold", fold.cast("int")).drop("_rn", "_n")


def shard_rows(
    df: DataFrame,
    shards: int = 3,
    seed: int = 928,
    key: Sequence[str] = DEFAULT_KEY,
    stage: str = "shard",
) -> DataFrame:
    """Random disjoint shards 1..k: the first k-1 hold n div k rows, the last the rest."""
    ranked = group_counts(shuffled_numbers(df, seed, stage, key), [], "_n")
    per = F.floor(F.col("_n") / shards)
    shard = F.when(per == 0, F.lit(shards)).otherwise(F.least(F.floor((F.col("_rank") - 1) / per), F.lit(shards - 1)) + 1)
    return ranked.withColumn("shard", shard.cast("int")).drop("_rank", "_n")


def number_in_order(df: DataFrame, order: Sequence[str] = DEFAULT_KEY, name: str = "row_number") -> DataFrame:
    """Gap-free numbering of the whole table in a given order."""
    return number_rows(df, [F.col(c) for c in order], (), name)


def exclude(df: DataFrame, held_out: DataFrame, key: Sequence[str] = DEFAULT_KEY) -> DataFrame:
    """Anti join: rows whose key is not held out."""
    return df.join(held_out.select(*key).distinct(), list(key), "left_anti")
