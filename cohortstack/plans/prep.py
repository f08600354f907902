"""Jobs that open cohorts and prepare labelled sample tables.

Each job takes a session and the folder holding the study tables and returns a
lazy DataFrame; nothing is collected on the driver except small class counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstack.operators import cohort as C
from cohortstack.operators import splits as S
from cohortstack.operators.phenotypes import current_phenotypes
from cohortstack.sources.tables import Study

OPEN_COHORT_COLUMNS = ["cohort", "id", "fid", "iid", "pheno", "age", "sex", *C.PC_COLUMNS]


def labelled_samples(study: Study) -> DataFrame:
    """The labelled sample table of every cohort."""
    return C.open_cohort(study.covariates, study.phenotypes, study.cohorts)


def discovery_samples(study: Study) -> DataFrame:
    """Labelled samples of the discovery cohorts only (external cohorts are held out)."""
    disc = study.cohorts.where(F.col("role") == "discovery").select("cohort")
    return labelled_samples(study).join(disc, "cohort", "left_semi")


def upsert_phenotypes(spark: SparkSession, root: str) -> DataFrame:
    """Current label per sample from the phenotype history, latest recorded row winning."""
    return current_phenotypes(Study.load(spark, root).phenotypes)


def open_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Every cohort as a labelled sample table: consistent covariates plus the current label."""
    return labelled_samples(Study.load(spark, root)).select(*OPEN_COHORT_COLUMNS)


def audit_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort counts of samples and of null, repeated and unmatched keys across inputs."""
    st = Study.load(spark, root)
    return C.audit_cohorts(st.samples, st.covariates, st.phenotypes, st.calls, st.cohorts)


def with_sample_id(spark: SparkSession, root: str) -> DataFrame:
    """The sample sheet with ``fid`` and ``iid`` flattened into ``id``."""
    return C.with_sample_id(Study.load(spark, root).samples)


def as_ml_table(spark: SparkSession, root: str, label: str = "family_history") -> DataFrame:
    """The clinical table as an ML table: ``label`` becomes PHENO; rows without it drop."""
    clin = Study.load(spark, root).clinical
    rest = [c for c in clin.columns if c not in ("id", label)]
    return clin.where(F.col(label).isNotNull()).select("id", F.col(label).cast("int").alias("pheno"), *rest)


def drop_unknown_age(spark: SparkSession, root: str) -> DataFrame:
    """Labelled samples without the unknown-age sentinel; null ages pass."""
    df = labelled_samples(Study.load(spark, root))
    return C.drop_unknown_age(df).select("cohort", "id", "pheno", "age", "sex", "pc1")


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled samples with no null, NaN or unknown age in any column."""
    df = labelled_samples(Study.load(spark, root))
    return C.drop_incomplete(df).select("cohort", "id", "pheno", "age", "sex", "pc1", "pc2", "pc10")


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort mapping of sorted distinct raw phenotype codes to 0, 1, ..."""
    return C.encode_labels(current_phenotypes(Study.load(spark, root).phenotypes))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows with an ordered feature array (age, sex, pc1..pc10)."""
    df = C.drop_incomplete(labelled_samples(Study.load(spark, root)))
    return C.assemble_features(df, C.COVARIATE_FEATURES)


def drop_pc_columns(spark: SparkSession, root: str) -> DataFrame:
    """Labelled samples without principal-component columns."""
    return C.drop_prefixed(labelled_samples(Study.load(spark, root)), "pc")


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled samples per cohort and class."""
    return C.class_counts(labelled_samples(Study.load(spark, root)))


def cohort_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Samples shared by each pair of cohorts."""
    return C.cohort_overlap(Study.load(spark, root).samples)


def number_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free row numbers over all labelled samples in (cohort, id) order."""
    df = labelled_samples(Study.load(spark, root)).select("cohort", "id")
    return S.number_in_order(df, ("cohort", "id"), "row_number")


def holdout_split(spark: SparkSession, root: str, test_size: float = 0.3, seed: int = 42, per_cohort: bool = False) -> DataFrame:
    """Discovery samples split into train and test with exactly ceil(n * test_size) test rows."""
    df = discovery_samples(Study.load(spark, root)).select("cohort", "id", "pheno")
    return S.holdout_split(df, test_size, seed, per_cohort)


def balanced_holdout(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 2020) -> DataFrame:
    """Discovery samples with a test set of equal numbers of cases and controls."""
    df = discovery_samples(Study.load(spark, root)).select("cohort", "id", "pheno")
    return S.balanced_holdout(df, fraction, seed)


def kfold_assign(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Contiguous folds of the discovery samples in (cohort, id) order."""
    df = discovery_samples(Study.load(spark, root)).select("cohort", "id", "pheno")
    return S.kfold_assign(df, k)


def shard_cohort(spark: SparkSession, root: str, shards: int = 3, seed: int = 928) -> DataFrame:
    """The training rows of the balanced hold-out divided into random pseudo-cohorts."""
    split = balanced_holdout(spark, root, 0.2, 928)
    train = split.where(F.col("role") == "train").drop("role")
    return S.shard_rows(train, shards, seed)


def exclude_heldout(spark: SparkSession, root: str) -> DataFrame:
    """Labelled samples minus the balanced test set of the discovery cohorts."""
    st = Study.load(spark, root)
    df = labelled_samples(st).select("cohort", "id", "pheno", "age")
    disc = discovery_samples(st).select("cohort", "id", "pheno")
    test = S.balanced_holdout(disc, 0.2, 928).where(F.col("role") == "test")
    return S.exclude(df, test)
