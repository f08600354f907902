"""Genotype calls: validation, de-duplication, sample and variant filters, allele frequencies.

Calls are the largest table. Every operator here is a semi join or one
aggregation keyed by (cohort, fid, iid, snp); joining on the sample key first
hash-partitions calls so the following aggregation reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstack.operators.phenotypes import SAMPLE_KEY

CALL_KEY = [*SAMPLE_KEY, "snp"]


def quarantine_reason(calls: DataFrame, samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Calls tagged with a reason when they name an unknown sample or variant or a bad dosage."""
    known_samples = samples.select(*SAMPLE_KEY).distinct().withColumn("_sample_ok", F.lit(True))
    known_snps = variants.select("snp").distinct().withColumn("_snp_ok", F.lit(True))
    tagged = calls.join(known_samples, SAMPLE_KEY, "left").join(known_snps, "snp", "left")
    reason = (
        F.when(F.col("_sample_ok").isNull(), "unknown_sample")
        .when(F.col("_snp_ok").isNull(), "unknown_variant")
        .when(F.col("dosage").isNotNull() & ~F.col("dosage").between(0, 2), "dosage_out_of_range")
    )
    return tagged.withColumn("reason", reason).drop("_sample_ok", "_snp_ok").select(*calls.columns, "reason")


def in_range(calls: DataFrame) -> DataFrame:
    """Calls without a dosage or with one from 0 to 2."""
    return calls.where(F.col("dosage").isNull() | F.col("dosage").between(0, 2))


def valid_calls(calls: DataFrame, samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Calls of known samples and variants with a dosage in range, repeats included."""
    return (
        in_range(calls)
        .join(samples.select(*SAMPLE_KEY).distinct(), SAMPLE_KEY, "left_semi")
        .join(variants.select("snp").distinct(), "snp", "left_semi")
    )


def called_people(calls: DataFrame, samples: DataFrame, variants: DataFrame) -> DataFrame:
    """(cohort, fid, iid) of every enrolment with a valid call.

    The calls are reduced to their enrolments before these meet the samples, so
    the largest table is never joined by person.
    """
    typed = in_range(calls).join(variants.select("snp").distinct(), "snp", "left_semi").select(*SAMPLE_KEY).distinct()
    return typed.join(samples.select(*SAMPLE_KEY).distinct(), SAMPLE_KEY, "left_semi")


def clean_calls(calls: DataFrame, samples: DataFrame, variants: DataFrame) -> DataFrame:
    """One clean call per enrolment and variant.

    Rows of unknown samples or variants and out-of-range dosages are left out.
    Repeated loads collapse; a key whose rows disagree (null counts as a value)
    gets a null dosage and ``conflicted``; gc_score is the largest.
    """
    agg = valid_calls(calls, samples, variants).groupBy(*CALL_KEY).agg(
        F.min("dosage").alias("_lo"),
        F.max("dosage").alias("_hi"),
        F.count("dosage").alias("_called"),
        F.count(F.lit(1)).alias("_rows"),
        F.max("gc_score").alias("gc_score"),
    )
    conflicted = F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)) | ((F.col("_called") > 0) & (F.col("_called") < F.col("_rows")))
    return agg.select(
        *CALL_KEY,
        F.when(conflicted, F.lit(None)).otherwise(F.col("_lo")).cast("tinyint").alias("dosage"),
        F.col("gc_score").cast("float"),
        conflicted.alias("conflicted"),
    )


def keep_samples(calls: DataFrame, ids: DataFrame, on: Sequence[str] = ("fid", "iid")) -> DataFrame:
    """Calls of the listed samples (semi join; the list never duplicates rows)."""
    return calls.join(ids.select(*on).distinct(), list(on), "left_semi")


def extract_variants(calls: DataFrame, panel: DataFrame) -> DataFrame:
    """Calls of panel variants only (semi join on snp)."""
    return calls.join(panel.select("snp").distinct(), "snp", "left_semi")


def allele_frequencies(clean: DataFrame) -> DataFrame:
    """Per snp: a1 frequency (mean dosage / 2), minor-allele frequency and non-null calls.

    ``maf_rank`` is the minor-allele frequency in units of 10^-18, rounded down: a
    whole number that is equal for equal fractions, unlike 0.3 and 1 - 0.7.
    """
    agg = clean.groupBy("snp").agg(F.avg("dosage").alias("_mean"), F.count("dosage").alias("called"), F.sum("dosage").alias("_a1"))
    minor = F.least(F.col("_a1"), 2 * F.col("called") - F.col("_a1")).cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)")
    f = F.col("_mean") / 2.0
    return agg.where(F.col("called") > 0).select(
        "snp", f.alias("a1_freq"), F.least(f, 1.0 - f).alias("maf"), F.col("called").cast("long"),
        F.call_function("div", minor, (2 * F.col("called")).cast("decimal(19,0)")).alias("maf_rank"),
    )


def panel_coverage(clean: DataFrame, people: DataFrame, panel: DataFrame, cohorts: DataFrame) -> DataFrame:
    """How well each panel variant is typed in each cohort, and how frequent its a1 is there.

    One row per cohort of ``cohorts`` and variant of ``panel`` (snp,
    counted_allele), also where nobody was typed. ``people`` lists the enrolments
    with a clean call of any variant. ``discovery_freq`` is the frequency over the
    calls of all discovery cohorts. Conflicted calls count as missing.
    """
    role = cohorts.where(F.col("cohort").isNotNull()).groupBy("cohort").agg(F.max(F.col("role").eqNullSafe("discovery")).alias("_discovery"))
    names = [r["cohort"] for r in role.select("cohort").collect()]
    grid = panel.select("snp", "counted_allele").distinct().withColumn("cohort", F.explode(F.lit(names).cast("array<string>")))
    typed = extract_variants(clean, panel).groupBy("cohort", "snp").agg(F.count("dosage").alias("called"), F.sum("dosage").alias("_a1"))
    enrolled = people.select(*SAMPLE_KEY).distinct().groupBy("cohort").agg(F.count(F.lit(1)).alias("enrolments"))
    everywhere = Window.partitionBy("snp")
    found = F.when(F.col("_discovery"), F.col("called")), F.when(F.col("_discovery"), F.col("_a1"))
    rows = grid.join(role, "cohort").join(enrolled, "cohort", "left").join(typed, ["cohort", "snp"], "left")
    rows = rows.fillna(0, ["enrolments", "called"]).withColumns({f"_all{i}": F.sum(c).over(everywhere) for i, c in enumerate(found)})

    def share(part: str, whole: Column) -> Column:
        return F.when(whole > 0, F.col(part) / whole)

    return rows.select(
        "cohort", "snp", "counted_allele", "enrolments", "called", share("called", F.col("enrolments")).alias("call_rate"),
        share("_a1", 2 * F.col("called")).alias("a1_freq"), share("_all1", 2 * F.col("_all0")).alias("discovery_freq"),
    )


def variant_qc(clean: DataFrame, variants: DataFrame, maf: float = 0.01, chromosomes: Sequence[str] | None = None) -> DataFrame:
    """Variants with observed minor-allele frequency >= ``maf`` on the chosen chromosomes."""
    return ranked_variants(clean, variants, maf, chromosomes).drop("maf_rank")


def ranked_variants(clean: DataFrame, variants: DataFrame, maf: float = 0.01, chromosomes: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``variant_qc`` with ``maf_rank``, by which equal frequencies tie."""
    v = variants if chromosomes is None else variants.where(F.col("chrom").isin(list(chromosomes)))
    freqs = allele_frequencies(clean).where(F.col("maf") >= F.lit(float(maf)))
    return v.join(freqs, "snp", "inner").select(
        "snp", "chrom", F.col("pos").cast("long"), "a1", "a2", "a1_freq", "maf", "called", "maf_rank"
    )


def unique_variants(variants: DataFrame) -> DataFrame:
    """Variants whose snp identifier occurs once (reused identifiers are ambiguous)."""
    once = variants.groupBy("snp").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select("snp")
    return variants.join(once, "snp", "left_semi")
