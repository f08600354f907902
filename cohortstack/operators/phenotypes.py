"""Current case-control labels from an append-only phenotype history.

The history may hold exact repeats and later revisions appended out of time
order. The current label of a sample is its latest recorded row; a tie of
different values at the latest time is unknown (-9). Because the result only
depends on the set of distinct rows, merging the same rows again, in any order
or in batches, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_KEY = ["cohort", "fid", "iid"]

# Raw codes of the two label conventions: DISEASE is 0 control / 1 case,
# PHENO_PLINK is 1 control / 2 case; every other value is unknown.
CASE_CODE = {"DISEASE": 1, "PHENO_PLINK": 2}
CONTROL_CODE = {"DISEASE": 0, "PHENO_PLINK": 1}


def case_from_code(label_name: Column, raw: Column) -> Column:
    """1 for a case, 0 for a control, null when the code is unknown under ``label_name``."""
    expr = None
    for name in CASE_CODE:
        is_case = (label_name == name) & (raw == CASE_CODE[name])
        is_control = (label_name == name) & (raw == CONTROL_CODE[name])
        expr = (F.when(is_case, 1) if expr is None else expr.when(is_case, 1)).when(is_control, 0)
    return expr.otherwise(F.lit(None)).cast("int")


def current_phenotypes(history: DataFrame) -> DataFrame:
    """One row per (cohort, fid, iid): the latest label, its time and the number of revisions."""
    distinct = history.select(*SAMPLE_KEY, "label_name", "pheno", "recorded_at").distinct()
    per_time = distinct.groupBy(*SAMPLE_KEY, "recorded_at").agg(
        F.min("label_name").alias("label_name"),
        F.when(F.count_distinct("pheno") > 1, F.lit(-9)).otherwise(F.min("pheno")).alias("pheno"),
    )
    latest = per_time.groupBy(*SAMPLE_KEY).agg(
        F.max_by(F.struct("label_name", "pheno"), F.col("recorded_at")).alias("row"),
        F.max("recorded_at").alias("recorded_at"),
        F.count(F.lit(1)).alias("revisions"),
    )
    return latest.select(
        *SAMPLE_KEY,
        F.col("row.label_name").alias("label_name"),
        F.col("row.pheno").cast("int").alias("pheno"),
        case_from_code(F.col("row.label_name"), F.col("row.pheno")).alias("case"),
        "recorded_at",
        F.col("revisions").cast("long"),
    )


def merge_phenotypes(current_history: DataFrame, updates: DataFrame) -> DataFrame:
    """Union a batch into the stored distinct history; idempotent and order-free."""
    cols = [*SAMPLE_KEY, "label_name", "pheno", "recorded_at"]
    return current_history.select(*cols).unionByName(updates.select(*cols)).distinct()
