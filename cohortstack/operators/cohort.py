"""Cohort tables: labelled sample tables, audits, keys, row filters and column alignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortstack.operators.phenotypes import SAMPLE_KEY, case_from_code, current_phenotypes

PC_COLUMNS = [f"pc{i}" for i in range(1, 11)]
COVARIATE_FEATURES = ["age", "sex", *PC_COLUMNS]
AGE_UNKNOWN = -9


def sample_id(fid: Column, iid: Column) -> Column:
    """The flattened sample ID ``fid_iid``; null if either part is null (unlike concat_ws)."""
    return F.concat(fid, F.lit("_"), iid)


def with_sample_id(df: DataFrame, fid: str = "fid", iid: str = "iid", name: str = "id") -> DataFrame:
    """Replace ``fid`` and ``iid`` by the flattened ID, keeping every other column."""
    rest = [c for c in df.columns if c not in (fid, iid)]
    first = rest[: rest.index("cohort") + 1] if "cohort" in rest else []
    tail = [c for c in rest if c not in first]
    return df.select(*first, sample_id(F.col(fid), F.col(iid)).alias(name), *tail)


def consistent_covariates(covariates: DataFrame) -> DataFrame:
    """One row per (cohort, fid, iid): exact repeats collapse; keys with differing rows drop."""
    others = [c for c in covariates.columns if c not in SAMPLE_KEY]
    grouped = covariates.groupBy(*SAMPLE_KEY).agg(
        F.count_distinct(F.struct(*others)).alias("_versions"),
        F.first(F.struct(*others)).alias("_row"),
    )
    return grouped.where(F.col("_versions") == 1).select(*SAMPLE_KEY, "_row.*")


def open_cohort(covariates: DataFrame, phenotypes: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Labelled sample table of every cohort.

    The label comes from the current phenotype when the cohort's label source is
    ``phenotypes``, else from the covariates' ``disease`` column coded by the
    cohort's label convention. Samples whose label is unknown are left out and
    the label column never stays among the covariates.
    """
    cov = consistent_covariates(covariates)
    meta = cohorts.select("cohort", "label_source", F.col("label_name").alias("_label_name"))
    current = current_phenotypes(phenotypes).select(*SAMPLE_KEY, F.col("case").alias("_case"))
    joined = cov.join(meta, "cohort", "inner").join(current, SAMPLE_KEY, "left")
    pheno = (
        F.when(F.col("label_source") == "phenotypes", F.col("_case"))
        .when(F.col("label_source") == "covariates", case_from_code(F.col("_label_name"), F.col("disease")))
        .cast("int")
    )
    return joined.select(
        "cohort",
        sample_id(F.col("fid"), F.col("iid")).alias("id"),
        "fid",
        "iid",
        pheno.alias("pheno"),
        F.col("age").cast("int"),
        F.col("sex").cast("int"),
        *[F.col(c).cast("double") for c in PC_COLUMNS],
    ).where(F.col("pheno").isNotNull())


def drop_unknown_age(df: DataFrame, column: str = "age") -> DataFrame:
    """Drop rows whose age is the unknown sentinel; a null age passes."""
    return df.where(~F.col(column).eqNullSafe(AGE_UNKNOWN))


def drop_incomplete(df: DataFrame, age: str | None = "age") -> DataFrame:
    """Drop whole rows holding a null, a NaN double or the age sentinel; labels stay with rows."""
    cond = F.lit(True)
    for field in df.schema.fields:
        c = F.col(field.name)
        cond = cond & c.isNotNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
    if age is not None and age in df.columns:
        cond = cond & (F.col(age) != AGE_UNKNOWN)
    return df.where(cond)


def drop_prefixed(df: DataFrame, prefix: str = "pc") -> DataFrame:
    """Remove columns whose name starts with ``prefix`` (case ignored), keeping order."""
    return df.select(*[c for c in df.columns if not c.lower().startswith(prefix.lower())])


def encode_labels(current: DataFrame) -> DataFrame:
    """Per cohort, map the sorted distinct raw codes (never -9) to 0, 1, ... with sample counts."""
    counts = (
        current.where(F.col("pheno") != AGE_UNKNOWN)
        .groupBy("cohort", F.col("pheno").alias("raw"))
        .agg(F.count(F.lit(1)).alias("samples"))
    )
    # One row per cohort and distinct code: a tiny table, so the window is cheap.
    from pyspark.sql import Window

    w = Window.partitionBy("cohort").orderBy("raw")
    return counts.select(
        "cohort", F.col("raw").cast("int"), (F.row_number().over(w) - 1).cast("int").alias("code"), "samples"
    )


def assemble_features(df: DataFrame, features: Sequence[str], name: str = "features") -> DataFrame:
    """Key, label and an ordered double array of ``features``; the order is the list given."""
    arr = F.array(*[F.col(c).cast("double") for c in features])
    keep = [c for c in ("cohort", "id", "pheno") if c in df.columns]
    return df.select(*keep, arr.alias(name))


def align_columns(df: DataFrame, target: Sequence[str], fill=0) -> DataFrame:
    """Exactly the target columns in target order; absent ones are ``fill``, extras drop."""
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(fill).alias(c) for c in target])


def common_columns(tables: Sequence[DataFrame], exclude: Sequence[str] = ()) -> list[str]:
    """Sorted names present in every table, minus ``exclude``."""
    common = set(tables[0].columns)
    for t in tables[1:]:
        common &= set(t.columns)
    return sorted(common - set(exclude))


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name, absent columns null; every input row exactly once."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def cohort_overlap(samples: DataFrame) -> DataFrame:
    """Shared (fid, iid) identities per unordered pair of cohorts.

    Identities are first reduced to their distinct cohorts; the self-join then
    pairs cohorts of one identity only, so its size is bounded by the number of
    enrolments per person, never by the cohort size.
    """
    ident = samples.select("fid", "iid", "cohort").distinct()
    a = ident.alias("a")
    b = ident.alias("b")
    pairs = a.join(
        b,
        (F.col("a.fid") == F.col("b.fid")) & (F.col("a.iid") == F.col("b.iid")) & (F.col("a.cohort") < F.col("b.cohort")),
    )
    return pairs.groupBy(F.col("a.cohort").alias("cohort_a"), F.col("b.cohort").alias("cohort_b")).agg(
        F.count(F.lit(1)).alias("shared")
    )


def class_counts(df: DataFrame, by: Sequence[str] = ("cohort",), label: str = "pheno") -> DataFrame:
    """Rows per group and label value."""
    return df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("samples"))


def audit_cohorts(
    samples: DataFrame,
    covariates: DataFrame,
    phenotypes: DataFrame,
    calls: DataFrame,
    cohorts: DataFrame,
) -> DataFrame:
    """Per cohort: samples, repeated covariate rows, revised phenotypes and unmatched keys.

    Every count is an aggregate or a semi/anti join on sample keys; calls are
    reduced to their distinct keys before any join, so the largest table is
    scanned once with map-side de-duplication.
    """
    key = SAMPLE_KEY
    sample_keys = samples.select(*key).distinct()
    cov_keys = covariates.select(*key).distinct()
    call_keys = calls.select(*key).distinct()
    labelled = open_cohort(covariates, phenotypes, cohorts).select(*key)

    def per_cohort(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cohort").agg(F.count(F.lit(1)).alias(name))

    def null_safe_anti(left: DataFrame, right: DataFrame) -> DataFrame:
        cond = [left[k] == right[k] for k in key]
        return left.join(right, cond, "left_anti")

    n_samples = per_cohort(samples.select(*key).where(F.col("fid").isNotNull() & F.col("iid").isNotNull()).distinct(), "samples")
    cov_rows = covariates.groupBy("cohort").agg(F.count(F.lit(1)).alias("_rows"))
    cov_distinct = per_cohort(cov_keys, "_keys")
    repeated = cov_rows.join(cov_distinct, "cohort", "full").select(
        "cohort", (F.coalesce("_rows", F.lit(0)) - F.coalesce("_keys", F.lit(0))).alias("cov_repeated")
    )
    revised = per_cohort(
        phenotypes.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1), "pheno_revised"
    )
    no_cov = per_cohort(null_safe_anti(sample_keys, cov_keys), "no_covariates")
    no_label = per_cohort(null_safe_anti(sample_keys, labelled), "no_label")
    no_calls = per_cohort(null_safe_anti(sample_keys, call_keys), "no_calls")
    orphan = per_cohort(null_safe_anti(call_keys, sample_keys), "orphan_calls")
    flat = samples.select("cohort", "fid", "iid").distinct().withColumn("_id", sample_id(F.col("fid"), F.col("iid")))
    collisions = per_cohort(
        flat.where(F.col("_id").isNotNull()).groupBy("cohort", "_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1),
        "id_collisions",
    )
    out = cohorts.select("cohort")
    parts = [n_samples, repeated, revised, no_cov, no_label, no_calls, orphan, collisions]
    names = ["samples", "cov_repeated", "pheno_revised", "no_covariates", "no_label", "no_calls", "orphan_calls", "id_collisions"]
    for part in parts:
        out = out.join(part, "cohort", "left")
    return out.select("cohort", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
