"""Wide per-sample dosage tables (one column per variant and allele) back to long calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PEDIGREE = ("fid", "iid", "pat", "mat", "sex", "phenotype")


def read_wide_dosages(wide: DataFrame, pedigree: Sequence[str] = PEDIGREE) -> DataFrame:
    """One row per sample and variant column; the column name splits at its last underscore
    into snp and allele (names may hold colons and are taken verbatim); nulls kept."""
    value_cols = [c for c in wide.columns if c not in set(pedigree)]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("_name"), F.col(f"`{c}`").cast("tinyint").alias("dosage")) for c in value_cols
    ]))
    long = wide.select("fid", "iid", stacked.alias("_s")).select("fid", "iid", "_s._name", "_s.dosage")
    return long.select(
        "fid", "iid",
        F.regexp_extract("_name", r"^(.*)_([^_]*)$", 1).alias("snp"),
        F.regexp_extract("_name", r"^(.*)_([^_]*)$", 2).alias("allele"),
        "dosage",
    )
