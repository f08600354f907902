"""Clinical records keyed by the flattened sample ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstack.operators.cohort import sample_id

CLINICAL_VALUES = ["age", "female", "education", "family_history", "upsit"]


def one_record_per_id(clinical: DataFrame, samples: DataFrame, values: Sequence[str] = CLINICAL_VALUES) -> DataFrame:
    """One row per id: agreeing non-null values kept, disagreeing ones null; match flags.

    ``matched`` means the id equals ``fid_iid`` of some sample; ``ambiguous``
    means two or more distinct (fid, iid) pairs flatten to it.
    """
    agg = clinical.groupBy("id").agg(
        *[F.min(c).alias(f"_lo_{c}") for c in values],
        *[F.max(c).alias(f"_hi_{c}") for c in values],
        F.count(F.lit(1)).cast("long").alias("records"),
    )
    flat = (
        samples.select("fid", "iid").distinct()
        .select(sample_id(F.col("fid"), F.col("iid")).alias("id"))
        .where(F.col("id").isNotNull())
        .groupBy("id").agg(F.count(F.lit(1)).alias("_pairs"))
    )
    j = agg.join(flat, "id", "left")
    return j.select(
        "id",
        *[F.when(F.col(f"_lo_{c}") == F.col(f"_hi_{c}"), F.col(f"_lo_{c}")).cast("int").alias(c) for c in values],
        "records",
        F.col("_pairs").isNotNull().alias("matched"),
        F.coalesce(F.col("_pairs") >= 2, F.lit(False)).alias("ambiguous"),
    )


def attach_columns(df: DataFrame, source: DataFrame, columns: Sequence[str], on: str = "id") -> DataFrame:
    """Left join of chosen columns; repeated right keys multiply rows; no columns returns ``df``."""
    if not columns:
        return df
    return df.join(source.select(on, *columns), on, "left")
