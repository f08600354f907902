"""Evaluation jobs: metrics, ROC, histograms, statistics and model-choice rules.

These jobs score labelled samples with fixed rules (no model fitting), so the
metric machinery can be checked exactly: the age rule maps age 30..100 to a
case probability, the pc1 rule is a steep logistic in pc1, the sex rule gives
0.6 to men and 0.4 to women, and the constant rule always says 0.5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortstack.operators import metrics as M
from cohortstack.operators import stats as ST
from cohortstack.operators.cohort import AGE_UNKNOWN
from cohortstack.operators.splits import kfold_assign
from cohortstack.plans.prep import discovery_samples, labelled_samples
from cohortstack.sources.tables import Study

# Scorers in list order; the order breaks ties in model choice.
SCORERS = ["age", "pc1", "sex", "constant"]
METRICS = {
    "AUC": "auc_percent",
    "Balanced_Accuracy": "balanced_accuracy_percent",
    "Sensitivity": "sensitivity",
    "Specificity": "specificity",
}


def age_probability(age: Column) -> Column:
    """least(1, greatest(0, (age - 30) / 70)); 0.5 for a null or unknown age."""
    known = age.isNotNull() & (age != AGE_UNKNOWN)
    return F.when(known, F.least(F.lit(1.0), F.greatest(F.lit(0.0), (age - 30) / 70.0))).otherwise(F.lit(0.5))


def scorer_probability(name: str) -> Column:
    if name == "age":
        return age_probability(F.col("age"))
    if name == "pc1":
        return F.when(F.isnan("pc1") | F.col("pc1").isNull(), F.lit(0.5)).otherwise(1.0 / (1.0 + F.exp(-100.0 * F.col("pc1"))))
    if name == "sex":
        return F.when(F.col("sex") == 1, F.lit(0.6)).otherwise(F.lit(0.4))
    if name == "constant":
        return F.lit(0.5)
    raise ValueError(f"unknown scorer {name}")


def age_scored(study: Study) -> DataFrame:
    """Labelled samples with the age rule's probability."""
    return labelled_samples(study).select("cohort", "id", "pheno", age_probability(F.col("age")).alias("probability"))


def scored_by_all(df: DataFrame) -> DataFrame:
    """Every row scored by every rule: (algorithm, position, ... , probability)."""
    stacked = F.array(*[
        F.struct(F.lit(n).alias("algorithm"), F.lit(i + 1).alias("position"), scorer_probability(n).alias("probability"))
        for i, n in enumerate(SCORERS)
    ])
    return df.select("*", F.explode(stacked).alias("_s")).select("*", "_s.*").drop("_s")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, accuracy, balanced accuracy, rates, kappa and log loss per cohort."""
    return M.confusion_metrics(age_scored(Study.load(spark, root)), ["cohort"])


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC per cohort for the age rule."""
    return M.roc_auc(age_scored(Study.load(spark, root)), ["cohort"])


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points per cohort, one per distinct age-rule probability."""
    return M.roc_curve(age_scored(Study.load(spark, root)), ["cohort"])


def probability_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Age-rule probability distribution per true class over all cohorts."""
    return M.probability_histogram(age_scored(Study.load(spark, root)), bins=bins)


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each numeric labelled-sample column."""
    cols = ["pheno", "age", "sex", *[f"pc{i}" for i in range(1, 11)]]
    return ST.describe(labelled_samples(Study.load(spark, root)), cols)


def known_ages(study: Study) -> DataFrame:
    return labelled_samples(study).where(F.col("age").isNotNull() & (F.col("age") != AGE_UNKNOWN))


def mean_confidence_interval(spark: SparkSession, root: str, confidence: float = 0.95) -> DataFrame:
    """Mean known age per cohort with its two-sided t interval."""
    return ST.mean_confidence_interval(known_ages(Study.load(spark, root)), "age", ["cohort"], confidence)


def welch_test(spark: SparkSession, root: str) -> DataFrame:
    """Welch t test of known age, cases against controls, per cohort."""
    return ST.welch_test(known_ages(Study.load(spark, root)), "age", "pheno", ["cohort"])


def competition_log(scored: DataFrame, group_by=()) -> DataFrame:
    """Metric row per scorer (and group): AUC, balanced accuracy, rates."""
    keys = ["algorithm", "position", *group_by]
    conf = M.confusion_metrics(scored, keys)
    auc = M.roc_auc(scored, keys)
    return conf.join(auc, keys, "left")


def pick_best(log: DataFrame, metric_column: str, group_by=()) -> DataFrame:
    """Top row by metric per group; the earlier list position wins ties; null metrics lose."""
    w = Window.partitionBy(*group_by).orderBy(F.col(metric_column).desc_nulls_last(), F.col("position"))
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def best_algorithm(spark: SparkSession, root: str) -> DataFrame:
    """The winning rule per selection metric over all labelled samples."""
    log = competition_log(scored_by_all(labelled_samples(Study.load(spark, root))))
    rows = [
        pick_best(log, col).select(
            F.lit(name).alias("metric"), "algorithm", F.col("position").cast("int"), F.col(col).cast("double").alias("value")
        )
        for name, col in METRICS.items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def fold_log(study: Study, k: int = 5) -> DataFrame:
    folds = kfold_assign(discovery_samples(study), k)
    return competition_log(scored_by_all(folds), ["fold"])


def best_fold(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per rule the fold with the best balanced accuracy, then the single best rule overall."""
    log = fold_log(Study.load(spark, root), k)
    w = Window.partitionBy("algorithm").orderBy(F.col("balanced_accuracy_percent").desc_nulls_last(), F.col("fold"))
    best = log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    # One row per rule: a tiny table, so the global window is cheap.
    overall_w = Window.orderBy(F.col("balanced_accuracy_percent").desc_nulls_last(), F.col("position"))
    ranked = best.withColumn("_o", F.row_number().over(overall_w))
    return ranked.select(
        "algorithm", F.col("fold").cast("int"), "balanced_accuracy_percent", (F.col("_o") == 1).alias("overall")
    )


def repeat_scores(study: Study, k: int = 5) -> DataFrame:
    """Per rule and repeat r: trained (fold r), tuned (other folds, none for the last) and test (all rows)."""
    folds = scored_by_all(kfold_assign(discovery_samples(study), k))
    trained = M.confusion_metrics(folds, ["algorithm", "position", "fold"]).select(
        "algorithm", "position", F.col("fold").alias("iteration"), F.col("balanced_accuracy_percent").alias("trained")
    )
    others = folds.withColumn("iteration", F.explode(F.filter(F.sequence(F.lit(1), F.lit(k - 1)), lambda r: r != F.col("fold"))))
    tuned = M.confusion_metrics(others, ["algorithm", "position", "iteration"]).select(
        "algorithm", "position", "iteration", F.col("balanced_accuracy_percent").alias("tuned")
    )
    test = M.confusion_metrics(folds, ["algorithm", "position"]).select(
        "algorithm", "position", F.col("balanced_accuracy_percent").alias("test")
    )
    return trained.join(tuned, ["algorithm", "position", "iteration"], "left").join(test, ["algorithm", "position"])


def repeat_score(trained: Column, tuned: Column, policy: str = "max") -> Column:
    """Score of a repeat: the larger of tuned and trained (nulls skipped), or the other rules."""
    if policy == "max":
        return F.greatest(tuned, trained)
    if policy == "tuned_unless_100":
        return F.when(tuned.isNull() | (tuned == 100.0), trained).otherwise(tuned)
    if policy == "tuned_if_present":
        return F.coalesce(tuned, trained)
    raise ValueError(f"unknown policy {policy}")


def experiment_report(spark: SparkSession, root: str, policy: str = "max", k: int = 5) -> DataFrame:
    """Mean and 95 % interval of the training-phase and test-phase scores over repeats."""
    reps = repeat_scores(Study.load(spark, root), k)
    long = reps.select(
        "algorithm",
        F.explode(F.array(
            F.struct(F.lit("train").alias("phase"), repeat_score(F.col("trained"), F.col("tuned"), policy).alias("score")),
            F.struct(F.lit("test").alias("phase"), F.col("test").alias("score")),
        )).alias("_p"),
    ).select("algorithm", "_p.phase", "_p.score")
    ci = ST.mean_confidence_interval(long, "score", ["algorithm", "phase"])
    return ci.select("algorithm", "phase", "mean", "lower", "upper")
