"""Exact running totals and row numbers without funnelling a table into one partition.

A window with ``orderBy`` but no ``partitionBy`` moves every row into a single
task. Here the table is range-partitioned on (group, order) instead, so a hot
group is spread over many blocks. Each block computes local running sums; the
per-block totals (one row per block and group) give offsets that are joined
back. The block-tagged rows are checkpointed once so that local sums and
offsets are computed from the same physical blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstack.session import cut_lineage


def _as_cols(cols: Sequence) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(c) for c in cols]


def running_totals(
    df: DataFrame,
    order: Sequence,
    sums: Mapping[str, Column],
    partition_by: Sequence[str] = (),
    blocks: int | None = None,
) -> DataFrame:
    """Add, per name in ``sums``, the inclusive running sum of its expression.

    Rows are ordered by ``order`` within each ``partition_by`` group. ``order``
    must be a total order within a group for the totals to be repeatable.
    """
    spark = df.sparkSession
    nblk = blocks or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    parts = list(partition_by)
    order_cols = _as_cols(order)
    vals = {f"_v_{name}": expr for name, expr in sums.items()}
    # Range bounds are sampled from the input and the input is then read again
    # for the checkpoint: keep it cached for that span so it is computed once.
    source = df.withColumns(vals).persist()
    tagged = source.repartitionByRange(nblk, *_as_cols(parts), *order_cols).withColumn("_blk", F.spark_partition_id())
    tagged = cut_lineage(tagged)
    source.unpersist()

    local_w = (
        Window.partitionBy("_blk", *parts)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged.withColumns({f"_c_{n}": F.sum(f"_v_{n}").over(local_w) for n in sums})

    totals = tagged.groupBy("_blk", *parts).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    before_w = Window.partitionBy(*parts).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_blk",
        *[F.col(p).alias(f"_k_{p}") for p in parts],
        *[F.coalesce(F.sum(f"_t_{n}").over(before_w), F.lit(0)).alias(f"_o_{n}") for n in sums],
    )
    cond = [local["_blk"] == offsets["_blk"]] + [local[p].eqNullSafe(offsets[f"_k_{p}"]) for p in parts]
    joined = local.join(offsets, cond, "inner")
    out = joined.withColumns({n: F.col(f"_c_{n}") + F.col(f"_o_{n}") for n in sums})
    drop = ["_blk"] + [f"_k_{p}" for p in parts] + [f"_{x}_{n}" for n in sums for x in "vco"]
    return out.drop(*drop)


def number_rows(
    df: DataFrame,
    order: Sequence,
    partition_by: Sequence[str] = (),
    name: str = "row_number",
) -> DataFrame:
    """Gap-free 1..n per group in ``order`` (a total order), independent of partitioning."""
    out = running_totals(df, order, {name: F.lit(1).cast("long")}, partition_by)
    return out.withColumn(name, F.col(name).cast("long"))


def group_counts(df: DataFrame, partition_by: Sequence[str], name: str = "_n") -> DataFrame:
    """Row count per group, joined back onto every row (a map-side-combined aggregate)."""
    keys = list(partition_by) or ["_all"]
    base = df if partition_by else df.withColumn("_all", F.lit(0))
    counts = base.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    out = base.join(counts, keys, "inner")
    return out if partition_by else out.drop("_all")


def exact_quantiles(
    long_df: DataFrame,
    group_by: Sequence[str],
    value: str,
    probs: Mapping[str, float],
) -> DataFrame:
    """Exact quantiles with linear interpolation at position q(count - 1), per group.

    Null values are ignored. Only the two order statistics around each position
    are kept, so no group is ever collected whole.
    """
    vals = long_df.where(F.col(value).isNotNull()).select(*group_by, value)
    numbered = number_rows(vals, [F.col(value)], group_by, "_rn")
    counted = group_counts(numbered, group_by, "_cnt")
    rn = F.col("_rn")
    wanted = None
    aggs, finals = [], []
    for name, q in probs.items():
        pos = F.lit(float(q)) * (F.col("_cnt") - 1)
        lo, hi = F.floor(pos) + 1, F.ceil(pos) + 1
        hit = (rn == lo) | (rn == hi)
        wanted = hit if wanted is None else (wanted | hit)
        aggs += [
            F.max(F.when(rn == lo, F.col(value))).alias(f"_lo_{name}"),
            F.max(F.when(rn == hi, F.col(value))).alias(f"_hi_{name}"),
            F.max(pos - F.floor(pos)).alias(f"_f_{name}"),
        ]
        lo_v, hi_v = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        finals.append((lo_v + (hi_v - lo_v) * F.col(f"_f_{name}")).alias(name))
    return counted.where(wanted).groupBy(*group_by).agg(*aggs).select(*group_by, *finals)
