"""Jobs that build, align, store and prepare ML tables from panel genotypes.

The default panel is every matched variant whose association p-value is at most
1e-5, counting the variant's a1 allele.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstack.operators import calls as K
from cohortstack.operators import gwas as G
from cohortstack.operators import mltable as ML
from cohortstack.operators.cohort import align_columns as align
from cohortstack.operators.cohort import union_by_name
from cohortstack.operators.splits import holdout_split
from cohortstack.plans.genotypes import genotyped_people, study_clean_calls
from cohortstack.plans.prep import labelled_samples
from cohortstack.sources import sinks
from cohortstack.sources.tables import Study

PANEL_P = 1e-5


def default_panel(study: Study, p: float = PANEL_P) -> DataFrame:
    """Matched variants with p <= ``p``: (snp, counted_allele = a1)."""
    h = G.kept(G.harmonize_alleles(study.gwas_stats, study.variants))
    return h.where(F.col("p") <= p).select("snp", F.col("a1").alias("counted_allele")).distinct()


def known_panel(panel: DataFrame) -> DataFrame:
    """The panel, found once and kept. Spark then knows its size and can pick its calls without a shuffle."""
    panel = panel.persist()
    panel.count()
    return panel


@dataclass(frozen=True)
class MLTable:
    """An ML table and the ordered names of its panel columns."""

    df: DataFrame
    panel: tuple[str, ...]

    @property
    def features(self) -> list[str]:
        return ["age", "sex", *[f"pc{i}" for i in range(1, 11)], *self.panel]


def study_ml_table(study: Study, role: str = "discovery", panel: DataFrame | None = None,
                   keep: tuple[str, ...] = ()) -> MLTable:
    """ML table of the cohorts with ``role`` (discovery or external) over a panel; ``keep`` as in ``build_ml_table``."""
    panel = known_panel(default_panel(study) if panel is None else panel)
    clean = study_clean_calls(study, panel)
    cohorts = study.cohorts.where(F.col("role") == role).select("cohort")
    lab = labelled_samples(study).join(cohorts, "cohort", "left_semi")
    wide, names = ML.recode_additive(clean.join(cohorts, "cohort", "left_semi"), panel, study.variants,
                                     genotyped_people(study).join(cohorts, "cohort", "left_semi"))
    return MLTable(ML.build_ml_table(lab, wide, names, keep), tuple(names))


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Call rate and allele frequency of every panel variant in every cohort, before a model travels there."""
    st = Study.load(spark, root)
    panel = known_panel(default_panel(st))
    return K.panel_coverage(study_clean_calls(st, panel), genotyped_people(st), panel, st.cohorts)


def recode_additive(spark: SparkSession, root: str) -> DataFrame:
    """Panel calls of every cohort pivoted to one allele-count column per panel variant."""
    st = Study.load(spark, root)
    panel = known_panel(default_panel(st))
    wide, _ = ML.recode_additive(study_clean_calls(st, panel), panel, st.variants, genotyped_people(st))
    return wide


def build_ml_table(spark: SparkSession, root: str) -> DataFrame:
    """ML table of the discovery cohorts: label, covariates and panel dosages."""
    return study_ml_table(Study.load(spark, root)).df


def align_columns(spark: SparkSession, root: str) -> DataFrame:
    """External-cohort ML table aligned to the discovery table's column list."""
    st = Study.load(spark, root)
    panel = default_panel(st)
    disc = study_ml_table(st, "discovery", panel)
    ext = study_ml_table(st, "external", panel)
    return align(ext.df, ["id", "pheno", *disc.features])


def per_cohort_columns(table: MLTable) -> DataFrame:
    """(cohort, column) of panel columns holding a value in that cohort."""
    return ML.nonnull_columns_by_cohort(table.df, list(table.panel))


def common_columns(spark: SparkSession, root: str) -> DataFrame:
    """Feature columns present in every discovery cohort's own ML table, in name order."""
    st = Study.load(spark, root)
    t = study_ml_table(st)
    cohorts = t.df.select("cohort").distinct()
    n_cohorts = cohorts.agg(F.count(F.lit(1)).alias("k"))
    present = per_cohort_columns(t).groupBy("column").agg(F.count(F.lit(1)).alias("c"))
    shared = present.join(n_cohorts, F.col("c") == F.col("k"), "inner").select(F.col("column").alias("name"))
    covariate_names = [c for c in t.features if c not in set(t.panel)]
    covs = t.df.sparkSession.createDataFrame([(c,) for c in covariate_names], "name string")
    allnames = covs.unionByName(shared)
    from pyspark.sql import Window

    # One row per shared column name: small, so a global ordering is cheap.
    w = Window.orderBy("name")
    return allnames.select("name", F.row_number().over(w).cast("int").alias("position"))


def union_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per-cohort ML tables (only columns with values there) stacked by name, each row once."""
    st = Study.load(spark, root)
    t = study_ml_table(st)
    base = t.df.persist()
    present = {}
    for r in per_cohort_columns(t).collect():
        present.setdefault(r["cohort"], []).append(r["column"])
    cohorts = [r["cohort"] for r in base.select("cohort").distinct().orderBy("cohort").collect()]
    fixed = ["cohort", "id", "pheno", "age", "sex", *[f"pc{i}" for i in range(1, 11)]]
    parts = []
    for c in cohorts:
        cols = [n for n in t.panel if n in set(present.get(c, []))]
        parts.append(base.where(F.col("cohort") == c).select(*fixed, *[F.col(f"`{n}`") for n in cols]))
    if not parts:
        return base.select(*fixed)
    out = union_by_name(parts)
    order = fixed + [n for n in t.panel if n in out.columns]
    return out.select(*[F.col(f"`{n}`") for n in order])


def store_ml_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the discovery ML table as Parquet (atomic swap) and return it read back."""
    df = build_ml_table(spark, root)
    target = path or sinks.scratch_path(spark, "ml_table")
    sinks.write_table_atomic(df, target)
    return spark.read.parquet(target).select(*[F.col(f"`{c}`") for c in df.columns])


def largest_discovery_cohort(study: Study) -> str:
    """The discovery cohort with the most labelled samples (one value to the driver)."""
    disc = study.cohorts.where(F.col("role") == "discovery").select("cohort")
    counts = labelled_samples(study).join(disc, "cohort", "left_semi").groupBy("cohort").count()
    return counts.orderBy(F.col("count").desc(), "cohort").first()["cohort"]


def export_delimited(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Export one cohort's ML table (tab), phenotypes (space) and panel (lines); count what was written."""
    st = Study.load(spark, root)
    folder = folder or sinks.scratch_path(spark, "export")
    cohort = largest_discovery_cohort(st)
    t = study_ml_table(st)
    ml = ML.nan_to_null(t.df.where(F.col("cohort") == cohort))
    lab = labelled_samples(st).where(F.col("cohort") == cohort)
    pheno = lab.join(ml.select("cohort", "id"), ["cohort", "id"], "left_semi").select(
        F.col("fid").alias("FID"), F.col("iid").alias("IID"), F.col("pheno").alias("PHENO")
    )
    panel = spark.createDataFrame([(n.rsplit("_", 1)[0],) for n in t.panel], "snp string")
    sinks.write_delimited(ml, f"{folder}/ml_table", "\t")
    sinks.write_delimited(pheno, f"{folder}/pheno", " ")
    sinks.write_lines(panel, "snp", f"{folder}/panel")
    counts = [
        ("ml_table", spark.read.option("sep", "\t").option("header", "true").csv(f"{folder}/ml_table").count(), len(ml.columns)),
        ("pheno", spark.read.option("sep", " ").option("header", "true").csv(f"{folder}/pheno").count(), 3),
        ("panel", spark.read.text(f"{folder}/panel").count(), 1),
    ]
    return spark.createDataFrame(counts, "kind string, rows bigint, columns int")


class Munged(NamedTuple):
    """A model-ready table, its features in order, and what new rows need to be made alike."""

    df: DataFrame
    features: list[str]
    scaling: ML.Scaling
    panel: list[tuple[str, str]]


def munged(study: Study, test_size: float = 0.3, seed: int = 42) -> Munged:
    """Discovery ML table with train/test roles, median-imputed and z-scored by train statistics."""
    t = study_ml_table(study)
    # Roles are assigned on the table itself: flattened IDs can collide within a
    # cohort, so a join back on (cohort, id) would multiply rows.
    df = holdout_split(t.df, test_size, seed)
    feats = t.features
    scaling = ML.fit_scaling(df.where(F.col("role") == "train"), feats)
    out = scaling.apply(df).select("cohort", "id", "role", "pheno", *[F.col(f"`{c}`") for c in feats])
    return Munged(out, feats, scaling, [tuple(name.rsplit("_", 1)) for name in t.panel])


def munged_table(study: Study, test_size: float = 0.3, seed: int = 42) -> tuple[DataFrame, list[str]]:
    """The table and features of ``munged``."""
    found = munged(study, test_size, seed)
    return found.df, found.features


def munge(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready discovery table: train-fitted median imputation and z-scores on all rows."""
    df, _ = munged_table(Study.load(spark, root))
    return df

