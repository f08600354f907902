"""The study tables, read lazily from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

STUDY_TABLES = ("cohorts", "variants", "gwas_stats", "samples", "covariates", "phenotypes", "calls", "clinical")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Study:
    """Lazy handles on the tables of one multi-cohort study."""

    cohorts: DataFrame
    variants: DataFrame
    gwas_stats: DataFrame
    samples: DataFrame
    covariates: DataFrame
    phenotypes: DataFrame
    calls: DataFrame
    clinical: DataFrame

    @staticmethod
    def load(spark: SparkSession, root: str) -> "Study":
        return Study(**{name: read_table(spark, root, name) for name in STUDY_TABLES})
