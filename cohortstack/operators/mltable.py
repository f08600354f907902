"""ML tables: one row per sample, label PHENO, key ID, every other column a feature.

Genotypes stay long until a panel is chosen; only then are panel calls pivoted
into one allele-count column per variant, with the pivot given its value list
so Spark does not have to discover it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortstack.operators.cohort import AGE_UNKNOWN
from cohortstack.operators.ordering import exact_quantiles
from cohortstack.operators.phenotypes import SAMPLE_KEY

KEY_COLUMNS = ("cohort", "id", "pheno", "role")


def panel_columns(panel: DataFrame) -> list[tuple[str, str]]:
    """(snp, column name) of a panel (snp, counted_allele) in ascending snp order.

    A panel is a list of chosen variants, small by construction, so it is
    brought to the driver to name the pivot columns.
    """
    rows = panel.select("snp", "counted_allele").distinct().orderBy("snp").collect()
    return [(r["snp"], f"{r['snp']}_{r['counted_allele']}") for r in rows]


def recode_additive(clean: DataFrame, panel: DataFrame, variants: DataFrame | None = None,
                    samples: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Wide allele counts: one row per (cohort, fid, iid), one tinyint column per panel variant.

    Every sample with a clean call has a row; ``samples`` may name them, which
    spares de-duplicating all calls to find them. Calls count the variant's a1; a
    panel that counts a2 gets 2 - dosage. Absent, missing and conflicted calls
    are null. Returns the frame and its panel column names in order.
    """
    samples = (clean if samples is None else samples).select(*SAMPLE_KEY).distinct()
    cols = panel_columns(panel)
    names = [name for _, name in cols]
    p = panel.select("snp", "counted_allele").distinct()
    if variants is not None:
        p = p.join(variants.select("snp", "a1").dropDuplicates(["snp"]), "snp", "left")
        flip = F.col("a1").isNotNull() & (F.col("counted_allele") != F.col("a1"))
    else:
        flip = F.lit(False)
    # The semi join first lets Catalyst push the panel filter below the call
    # de-duplication aggregate, so only panel calls are ever aggregated.
    calls = clean.join(p.select("snp"), "snp", "left_semi").join(p, "snp", "inner").select(
        *SAMPLE_KEY,
        F.concat(F.col("snp"), F.lit("_"), F.col("counted_allele")).alias("_col"),
        F.when(flip, 2 - F.col("dosage")).otherwise(F.col("dosage")).cast("tinyint").alias("dosage"),
    )
    if not names:
        return samples, []
    wide = calls.groupBy(*SAMPLE_KEY).pivot("_col", names).agg(F.first("dosage"))
    return samples.join(wide, list(SAMPLE_KEY), "left").select(*SAMPLE_KEY, *[F.col(f"`{n}`").cast("tinyint").alias(n) for n in names]), names


def build_ml_table(labelled: DataFrame, wide: DataFrame, panel_names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Inner join of labelled samples and panel dosages on (cohort, fid, iid); ``keep`` names further columns in front."""
    j = labelled.join(wide, list(SAMPLE_KEY), "inner")
    return j.select(
        *keep, "id", "cohort", "pheno", "age", "sex", *[f"pc{i}" for i in range(1, 11)], *[F.col(f"`{n}`") for n in panel_names]
    )


def feature_names(df: DataFrame, exclude: Sequence[str] = KEY_COLUMNS) -> list[str]:
    """Every column but key, label and role, in table order."""
    return [c for c in df.columns if c not in set(exclude)]


def missing_as_null(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Features as doubles with NaN and the unknown-age sentinel turned into null."""
    out = []
    for c in features:
        x = F.col(f"`{c}`").cast("double")
        x = F.when(F.isnan(x), F.lit(None)).otherwise(x)
        if c == "age":
            x = F.when(x == float(AGE_UNKNOWN), F.lit(None)).otherwise(x)
        out.append(x.alias(c))
    rest = [F.col(f"`{c}`") for c in df.columns if c not in set(features)]
    return df.select(*rest, *out)


@dataclass(frozen=True)
class Scaling:
    """Training-fitted per-feature median, mean and deviation (after median imputation)."""

    features: tuple[str, ...]
    median: tuple[float | None, ...]
    mean: tuple[float | None, ...]
    std: tuple[float | None, ...]

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute with the median, then z-score; a zero or undefined deviation gives 0."""
        clean = missing_as_null(df, self.features)
        exprs = []
        for c, m, mu, sd in zip(self.features, self.median, self.mean, self.std):
            x = F.coalesce(F.col(f"`{c}`"), F.lit(m).cast("double"))
            z = F.lit(0.0) if not sd or sd == 0 else (x - F.lit(mu)) / F.lit(sd)
            exprs.append(F.when(x.isNull(), F.lit(None).cast("double")).otherwise(z).alias(c))
        rest = [F.col(f"`{c}`") for c in clean.columns if c not in set(self.features)]
        return clean.select(*rest, *exprs)

    def to_json(self) -> dict:
        return {"features": list(self.features), "median": list(self.median), "mean": list(self.mean), "std": list(self.std)}

    @staticmethod
    def from_json(d: dict) -> "Scaling":
        return Scaling(tuple(d["features"]), tuple(d["median"]), tuple(d["mean"]), tuple(d["std"]))


def fit_scaling(train: DataFrame, features: Sequence[str]) -> Scaling:
    """Fit medians (exact, interpolated) and post-imputation moments on training rows.

    Features are unpivoted to long form; medians come from the distributed exact
    quantile helper and moments from one grouped aggregation. Only one row per
    feature reaches the driver.
    """
    clean = missing_as_null(train, features)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").alias("value")) for c in features
    ]))
    long = clean.select(stack.alias("_f")).select("_f.feature", "_f.value")
    med = exact_quantiles(long, ["feature"], "value", {"median": 0.5})
    moments = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("value").alias("k"),
        F.sum("value").alias("s1"),
        F.sum(F.col("value") * F.col("value")).alias("s2"),
    )
    stats = {r["feature"]: r for r in moments.join(med, "feature", "left").collect()}
    medians, means, stds = [], [], []
    for c in features:
        r = stats.get(c)
        if r is None or r["n"] == 0:
            medians.append(None), means.append(None), stds.append(None)
            continue
        m = r["median"]
        n, k = r["n"], r["k"]
        fill = 0.0 if m is None else m
        s1 = (r["s1"] or 0.0) + (n - k) * fill
        s2 = (r["s2"] or 0.0) + (n - k) * fill * fill
        mu = s1 / n
        var = (s2 - n * mu * mu) / (n - 1) if n > 1 else None
        sd = (max(var, 0.0) ** 0.5) if var is not None else None
        if sd is not None and sd < 1e-12 * max(1.0, abs(mu)):
            sd = 0.0
        medians.append(m), means.append(mu if m is not None else None), stds.append(sd if m is not None else None)
    return Scaling(tuple(features), tuple(medians), tuple(means), tuple(stds))


def nonnull_columns_by_cohort(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(cohort, column) pairs where the column holds at least one non-null value in the cohort."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").isNotNull().alias("present")) for c in columns
    ]))
    long = table.select("cohort", stack.alias("_c")).select("cohort", "_c.column", "_c.present")
    return long.where("present").select("cohort", "column").distinct()


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN doubles as nulls, for text sinks that write missing values as NA."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)
