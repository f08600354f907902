"""Classification metrics as grouped aggregations.

Every function takes a scored table (label 0/1, case probability, optional hard
prediction) plus grouping columns, so one job evaluates every cohort,
algorithm, fold or repeat at once. Rates with a zero denominator are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortstack.operators.ordering import running_totals

CLIP = 1e-15


def predicted_from(prob: Column) -> Column:
    """Hard label: 1 iff the case probability exceeds 0.5 (exactly 0.5 predicts 0)."""
    return F.when(prob > 0.5, 1).otherwise(0).cast("int")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def confusion_metrics(
    scored: DataFrame,
    group_by: Sequence[str] = (),
    label: str = "pheno",
    prob: str = "probability",
    predicted: str | None = None,
) -> DataFrame:
    """tn, fp, fn, tp, accuracy and balanced accuracy (percent), rates, kappa and log loss."""
    y = F.col(label)
    yhat = F.col(predicted) if predicted else predicted_from(F.col(prob))
    p = F.least(F.greatest(F.col(prob).cast("double"), F.lit(CLIP)), F.lit(1.0 - CLIP))
    nll = F.when(y == 1, -F.log(p)).otherwise(-F.log(1.0 - p))
    agg = scored.groupBy(*group_by).agg(
        F.sum(F.when((y == 0) & (yhat == 0), 1).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when((y == 0) & (yhat == 1), 1).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when((y == 1) & (yhat == 0), 1).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when((y == 1) & (yhat == 1), 1).otherwise(0)).cast("long").alias("tp"),
        F.avg(nll).alias("log_loss"),
    )
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    sens = _ratio(tp, tp + fn)
    spec = _ratio(tn, tn + fp)
    present = F.when(tp + fn > 0, 1).otherwise(0) + F.when(tn + fp > 0, 1).otherwise(0)
    bal = (F.coalesce(sens, F.lit(0.0)) + F.coalesce(spec, F.lit(0.0))) / present
    po = _ratio(tp + tn, n)
    pe = ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)).cast("double") / (n.cast("double") * n.cast("double"))
    kappa = F.when(pe != 1.0, (po - pe) / (1.0 - pe))
    return agg.select(
        *group_by, "tn", "fp", "fn", "tp",
        (100.0 * po).alias("accuracy_percent"),
        (100.0 * bal).alias("balanced_accuracy_percent"),
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        _ratio(tp, tp + fp).alias("ppv"),
        _ratio(tn, tn + fn).alias("npv"),
        kappa.alias("kappa"),
        "log_loss",
    )


def _score_steps(scored: DataFrame, group_by: Sequence[str], label: str, score: str) -> DataFrame:
    """Per group and distinct score: cases and controls at it, with running totals in score order."""
    per = scored.groupBy(*group_by, F.col(score).alias("_s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("_neg"),
    )
    return running_totals(per, [F.col("_s")], {"_cpos": F.col("_pos"), "_cneg": F.col("_neg")}, group_by)


def roc_auc(scored: DataFrame, group_by: Sequence[str] = (), label: str = "pheno", score: str = "probability") -> DataFrame:
    """Exact AUC (percent): share of case-control pairs ranked right, ties counting one half."""
    steps = _score_steps(scored, group_by, label, score)
    below = F.col("_cneg") - F.col("_neg")
    agg = steps.groupBy(*group_by).agg(
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos").cast("double") * (below.cast("double") + 0.5 * F.col("_neg"))).alias("_pairs"),
    )
    den = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(
        *group_by,
        F.col("n_pos").cast("long"),
        F.col("n_neg").cast("long"),
        F.when(den > 0, 100.0 * F.col("_pairs") / den).alias("auc_percent"),
    )


def roc_curve(scored: DataFrame, group_by: Sequence[str] = (), label: str = "pheno", score: str = "probability") -> DataFrame:
    """One point per distinct score t: tpr and fpr of the rule score >= t."""
    steps = _score_steps(scored, group_by, label, score)
    keys = list(group_by) or ["_all"]
    base = steps if group_by else steps.withColumn("_all", F.lit(0))
    totals = base.groupBy(*keys).agg(F.sum("_pos").alias("_tp"), F.sum("_neg").alias("_tn"))
    j = base.join(totals, keys)
    tpr = F.when(F.col("_tp") > 0, (F.col("_tp") - F.col("_cpos") + F.col("_pos")) / F.col("_tp"))
    fpr = F.when(F.col("_tn") > 0, (F.col("_tn") - F.col("_cneg") + F.col("_neg")) / F.col("_tn"))
    return j.select(*group_by, F.col("_s").cast("double").alias("threshold"), fpr.cast("double").alias("fpr"), tpr.cast("double").alias("tpr"))


def probability_histogram(scored: DataFrame, label: str = "pheno", prob: str = "probability", bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Counts and densities of the case probability per true class over equal bins of [0, 1]."""
    b = F.least(F.floor(F.col(prob) * bins) + 1, F.lit(bins)).cast("int")
    counts = scored.groupBy(*by, F.col(label).alias(label), b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    per_class = scored.groupBy(*by, label).agg(F.count(F.lit(1)).alias("_class"))
    j = counts.join(per_class, [*by, label])
    return j.select(*by, F.col(label), "bin", "count", (F.col("count") / (F.col("_class") * (1.0 / bins))).alias("density"))
