"""Write-side jobs: ingestion with quarantine, clinical records with rejects, prepared
tables with a reusable panel, and saved experts. Output folders are arguments.

Reruns are safe: every table, partitioned or not, is written to a staging folder
and swapped in atomically (a rerun leaves one current copy), and a panel already
written is reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstack.operators import calls as K
from cohortstack.operators import clinical as CL
from cohortstack.operators import selection as SEL
from cohortstack.operators import stacking as STK
from cohortstack.plans.stacking import expert_and_meta_rows
from cohortstack.plans.variants import prepared_tables
from cohortstack.sources.sinks import path_exists, write_table_atomic
from cohortstack.sources.tables import Study


def ingest_calls_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write clean calls partitioned by cohort and quarantined rows with their reason."""
    st = Study.load(spark, root)
    clean = K.clean_calls(st.calls, st.samples, st.variants)
    write_table_atomic(clean.sortWithinPartitions("cohort", "snp"), f"{out}/clean", partition_by=["cohort"])
    bad = K.quarantine_reason(st.calls, st.samples, st.variants).where(F.col("reason").isNotNull())
    write_table_atomic(bad, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


def ingest_clinical_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write one clinical record per ID and the IDs matching no sample to a reject table."""
    st = Study.load(spark, root)
    rec = CL.one_record_per_id(st.clinical, st.samples).persist()
    write_table_atomic(rec, f"{out}/clinical")
    write_table_atomic(rec.where(~F.col("matched")).select("id", "records"), f"{out}/rejects")
    return spark.read.parquet(f"{out}/clinical")


def prepare_cohort_job(spark: SparkSession, root: str, out: str, method: str = "PRSICE", seed: int = 42) -> DataFrame:
    """Write train, test and external ML tables and the panel; an existing panel is reused."""
    st = Study.load(spark, root)
    panel_path = f"{out}/panel"
    if path_exists(spark, panel_path):
        df, _, _ = prepared_tables(st, method, seed=seed, panel=spark.read.parquet(panel_path))
    else:
        df, _, panel = prepared_tables(st, method, seed=seed)
        write_table_atomic(panel, panel_path)
    df = df.persist()
    for role in ("train", "test", "external"):
        write_table_atomic(df.where(F.col("role") == role), f"{out}/{role}")
    return df


def save_algorithm_experts(spark: SparkSession, root: str, out: str, seed: int = 42, max_tune: int = 10) -> DataFrame:
    """Fit the single-source experts and save each with its column list (tuned model when kept)."""
    expert_rows, _, feats = expert_and_meta_rows(spark, root, seed)
    experts = STK.fit_algorithm_experts(expert_rows, feats, list(SEL.V2_LEARNERS), seed, max_tune)
    for e in experts:
        e.model.save(f"{out}/{e.name}")
    return spark.createDataFrame([(e.name, e.used, f"{out}/{e.name}") for e in experts], "expert string, used string, path string")
