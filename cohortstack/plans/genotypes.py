"""Jobs over genotype calls, variant annotations, association statistics and clinical records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstack.operators import calls as K
from cohortstack.operators import clinical as CL
from cohortstack.operators import gwas as G
from cohortstack.plans.prep import labelled_samples
from cohortstack.sources.tables import Study

PANEL_P = 1e-5


def study_clean_calls(study: Study, panel: DataFrame | None = None) -> DataFrame:
    """Clean calls of the whole study: validated, de-duplicated, conflicts nulled.

    With a ``panel`` (snp) only its variants. They are picked from the raw calls,
    so that no other call is shuffled to find its repeats.
    """
    calls = study.calls if panel is None else K.extract_variants(study.calls, panel)
    return K.clean_calls(calls, study.samples, study.variants)


def genotyped_people(study: Study) -> DataFrame:
    """(cohort, fid, iid) of every enrolment with a clean call, found without de-duplicating the calls."""
    return K.called_people(study.calls, study.samples, study.variants)


def ingest_calls(spark: SparkSession, root: str) -> DataFrame:
    """One clean call per enrolment and variant (rows of unknown samples or variants left out)."""
    return study_clean_calls(Study.load(spark, root))


def keep_samples(spark: SparkSession, root: str) -> DataFrame:
    """Calls of the samples labelled as cases, by (fid, iid) in any cohort."""
    st = Study.load(spark, root)
    cases = labelled_samples(st).where(F.col("pheno") == 1).select("fid", "iid")
    return K.keep_samples(st.calls, cases)


def extract_panel(spark: SparkSession, root: str, p: float = PANEL_P) -> DataFrame:
    """Calls of the variants with association p <= ``p``."""
    st = Study.load(spark, root)
    panel = st.gwas_stats.where(F.col("p") <= p).select("snp")
    return K.extract_variants(st.calls, panel)


def variant_qc_filter(spark: SparkSession, root: str, maf: float = 0.01, chromosomes=None) -> DataFrame:
    """Variants passing the minor-allele-frequency filter over clean calls."""
    st = Study.load(spark, root)
    return K.variant_qc(study_clean_calls(st), st.variants, maf, chromosomes)


def normalize_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Association statistics in one schema with upper-case alleles and no unusable rows."""
    return G.normalize_summary_stats(Study.load(spark, root).gwas_stats)


def harmonize_alleles(spark: SparkSession, root: str) -> DataFrame:
    """Association statistics oriented to each typed variant's counted allele."""
    st = Study.load(spark, root)
    return G.harmonize_alleles(st.gwas_stats, st.variants)


def filter_concordant(spark: SparkSession, root: str, cutoff: float = 1.0) -> DataFrame:
    """Matched variants whose effect and effect/se agree in sign and exceed the cutoff (on effect/se)."""
    st = Study.load(spark, root)
    h = G.kept(G.harmonize_alleles(st.gwas_stats, st.variants))
    eff = h.select("snp", F.col("beta_a1").alias("raw"), (F.col("beta_a1") / F.col("se")).alias("shrunken"))
    return G.filter_concordant(eff, cutoff=cutoff)


def ingest_clinical(spark: SparkSession, root: str) -> DataFrame:
    """One clinical record per sample ID with match and ambiguity flags."""
    st = Study.load(spark, root)
    return CL.one_record_per_id(st.clinical, st.samples)


def attach_clinical(spark: SparkSession, root: str, columns=("female", "upsit")) -> DataFrame:
    """Labelled samples with chosen clinical columns attached by sample ID."""
    st = Study.load(spark, root)
    base = labelled_samples(st).select("cohort", "id", "pheno", "age")
    return CL.attach_columns(base, st.clinical, list(columns))
