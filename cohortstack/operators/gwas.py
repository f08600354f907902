"""Association statistics: one schema, allele harmonisation and effect filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATS_KEY = ["snp", "effect_allele", "other_allele"]
KEPT_STATUSES = ("same", "swapped", "flipped", "flipped_swapped")


def normalize_summary_stats(stats: DataFrame) -> DataFrame:
    """Upper-case alleles, drop unusable rows, keep one row per (snp, effect, other).

    Unusable: null or out-of-range p, non-positive se, or an allele with a
    character other than A, C, G, T. Among a key's rows the smallest p wins,
    then the smallest se, then the largest n.
    """
    up = stats.withColumns({"effect_allele": F.upper("effect_allele"), "other_allele": F.upper("other_allele")})
    ok = (
        F.col("p").isNotNull()
        & F.col("p").between(0.0, 1.0)
        & (F.col("se") > 0)
        & F.col("effect_allele").rlike("^[ACGT]+$")
        & F.col("other_allele").rlike("^[ACGT]+$")
    )
    rank = F.struct(F.col("p"), F.col("se"), (-F.col("n")).alias("neg_n"), F.col("freq"), F.col("beta"))
    best = up.where(ok).groupBy(*STATS_KEY).agg(F.min_by(F.struct("freq", "beta", "se", "p", "n"), rank).alias("r"))
    return best.select(
        *STATS_KEY,
        F.col("r.freq").alias("freq"),
        F.col("r.beta").alias("beta"),
        F.col("r.se").alias("se"),
        F.col("r.p").alias("p"),
        F.col("r.n").cast("long").alias("n"),
    )


def complement(allele: Column) -> Column:
    """Base-wise complement on the other strand (A<->T, C<->G)."""
    return F.translate(allele, "ACGT", "TGCA")


def harmonize_alleles(stats: DataFrame, variants: DataFrame) -> DataFrame:
    """Orient normalised statistics to each variant's counted allele a1.

    Status is ambiguous for A/T and C/G variants, duplicate_id for identifiers
    used at two positions, then same, swapped, flipped or flipped_swapped by
    allele match, else mismatch; only the four matching statuses keep an effect.
    """
    norm = normalize_summary_stats(stats)
    uses = variants.groupBy("snp").agg(F.count(F.lit(1)).alias("_uses"))
    # A repeated row counts as a further use of its identifier, but gives no further results.
    v = variants.join(uses, "snp").select("snp", "chrom", F.col("pos").cast("long"), "a1", "a2", "_uses").distinct()
    j = norm.join(v, "snp", "inner")
    e, o, a1, a2 = F.col("effect_allele"), F.col("other_allele"), F.col("a1"), F.col("a2")
    pair = F.array_sort(F.array(a1, a2))
    ambiguous = (pair == F.array(F.lit("A"), F.lit("T"))) | (pair == F.array(F.lit("C"), F.lit("G")))
    ce, co = complement(e), complement(o)
    status = (
        F.when(ambiguous, "ambiguous")
        .when(F.col("_uses") > 1, "duplicate_id")
        .when((e == a1) & (o == a2), "same")
        .when((e == a2) & (o == a1), "swapped")
        .when((ce == a1) & (co == a2), "flipped")
        .when((ce == a2) & (co == a1), "flipped_swapped")
        .otherwise("mismatch")
    )
    j = j.withColumn("status", status)
    sign = F.when(F.col("status").isin("same", "flipped"), 1.0).when(F.col("status").isin("swapped", "flipped_swapped"), -1.0)
    freq = F.when(sign == 1.0, F.col("freq")).when(sign == -1.0, 1.0 - F.col("freq"))
    return j.select(
        "snp", "chrom", "pos", "a1", "a2", "status",
        (sign * F.col("beta")).alias("beta_a1"),
        freq.alias("freq_a1"),
        "se", "p",
    )


def kept(harmonized: DataFrame) -> DataFrame:
    """Harmonised rows whose alleles matched."""
    return harmonized.where(F.col("status").isin(*KEPT_STATUSES))


def filter_concordant(effects: DataFrame, raw: str = "raw", shrunken: str = "shrunken", cutoff: float = 1.0) -> DataFrame:
    """Rows whose raw and shrunken effects share a sign and whose shrunken effect exceeds the cutoff."""
    r, s = F.col(raw), F.col(shrunken)
    return effects.where((F.signum(r) == F.signum(s)) & (F.signum(r) != 0) & (F.abs(s) > F.lit(float(cutoff))))
