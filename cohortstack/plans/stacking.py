"""Stacking jobs and repeated experiments on the munged discovery table.

Every expert and meta-learner is tuned with up to ``max_tune`` settings over five
folds. The repeats of an experiment run at the same time: their many small jobs
share the cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstack.operators import metrics as M
from cohortstack.operators import selection as SEL
from cohortstack.operators import stacking as K
from cohortstack.operators import stats as ST
from cohortstack.operators.cohort import consistent_covariates, sample_id
from cohortstack.operators.mltable import missing_as_null, nonnull_columns_by_cohort, recode_additive
from cohortstack.operators.splits import balanced_holdout, holdout_split, shard_rows
from cohortstack.plans.genotypes import genotyped_people, study_clean_calls
from cohortstack.plans.mltable import known_panel, munged, munged_table, study_ml_table
from cohortstack.sources import sinks
from cohortstack.sources.tables import Study

SEEDS = [928, 741, 703, 806, 785]
EXPERTS = list(SEL.V2_LEARNERS)


def _munged(spark, root):
    df, feats = munged_table(Study.load(spark, root))
    return df.drop("role").persist(), feats


def _split(df: DataFrame, seed: int, test_size: float = 0.3, stage: str = "holdout"):
    s = holdout_split(df, test_size, seed, stage=stage)
    return s.where(F.col("role") == "train").drop("role"), s.where(F.col("role") == "test").drop("role")


def _balanced(df: DataFrame, seed: int, fraction: float = 0.2):
    s = balanced_holdout(df, fraction, seed)
    return s.where(F.col("role") == "test").drop("role").persist(), s.where(F.col("role") == "train").drop("role").persist()


def _test_rows(model_rows: DataFrame) -> DataFrame:
    return M.confusion_metrics(model_rows, ["model"], predicted="predicted")


def stacking_benefit(spark: SparkSession, root: str) -> DataFrame:
    """Does stacking beat its own experts? Logistic and forest experts, logistic meta-learner,
    one untuned repeat, all three scored on the same balanced test set."""
    df, feats = _munged(spark, root)
    test, rest = _balanced(df, 928)
    expert_rows, meta_rows = _split(rest, 741)
    expert_rows = expert_rows.persist()
    entries = SEL.fit_many(expert_rows, feats, ["logistic", "random_forest"], 42)
    experts = [K.Expert(e.algorithm, e.algorithm, e.model, None, None) for e in entries]
    metaset = K.meta_set(meta_rows, experts, feats)
    meta_feats = [f"pred_{e.name}" for e in experts] + list(feats)
    meta = SEL.fit_many(metaset, meta_feats, ["logistic"], 42)[0]
    stack = K.Stack(experts, K.Expert("stack", "logistic", meta.model, None, None), list(feats))
    parts = [e.model.transform(test).select(F.lit(e.name).alias("model"), "pheno", "probability", "predicted") for e in experts]
    parts.append(stack.transform(test).select(F.lit("stack").alias("model"), "pheno", "probability", "predicted"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return _test_rows(rows).select("model", "tn", "fp", "fn", "tp", "balanced_accuracy_percent")


def expert_and_meta_rows(spark, root, seed=42):
    df, feats = munged_table(Study.load(spark, root))
    train = df.where(F.col("role") == "train").drop("role")
    expert_rows, meta_rows = _split(train, seed, stage="experts")
    return expert_rows.persist(), meta_rows.persist(), feats


def fit_algorithm_experts(spark: SparkSession, root: str, seed: int = 42, max_tune: int = 10, experts=tuple(EXPERTS),
                          path: str | None = None) -> DataFrame:
    """One trained and tuned expert per algorithm on the expert part of the training rows;
    each expert is saved with its column list (the tuned model when it was kept)."""
    expert_rows, _, feats = expert_and_meta_rows(spark, root, seed)
    fitted = K.fit_algorithm_experts(expert_rows, feats, list(experts), seed, max_tune)
    folder = path or sinks.scratch_path(spark, "experts")
    for e in fitted:
        e.model.save(f"{folder}/{e.name}")
    return _expert_table(spark, fitted)


def _expert_table(spark, fitted):
    return spark.createDataFrame(
        [(e.name, e.trained_mean, e.tuned_mean, e.used) for e in fitted],
        "expert string, trained_mean double, tuned_mean double, used string",
    )


def single_source_metaset(spark: SparkSession, root: str, seed: int = 42, max_tune: int = 10, experts=tuple(EXPERTS)) -> DataFrame:
    """Expert hard labels beside label and features on the meta part (rows no expert trained on)."""
    expert_rows, meta_rows, feats = expert_and_meta_rows(spark, root, seed)
    fitted = K.fit_algorithm_experts(expert_rows, feats, list(experts), seed, max_tune)
    return K.meta_set(meta_rows, fitted, feats)


def fit_stack(study: Study, seed: int = 42, max_tune: int = 10, algorithms=tuple(EXPERTS)) -> K.Stack:
    """Experts per algorithm and a meta-learner over their meta-set, with all that scoring new people needs."""
    table = munged(study)
    feats = table.features
    expert_rows, meta_rows = _split(table.df.where(F.col("role") == "train").drop("role"), seed, stage="experts")
    fitted = K.fit_algorithm_experts(expert_rows.persist(), feats, list(algorithms), seed, max_tune)
    metaset = K.meta_set(meta_rows.persist(), fitted, feats).persist()
    meta = K.fit_meta(metaset, [f"pred_{e.name}" for e in fitted] + feats, list(algorithms), seed, max_tune)
    return K.Stack(fitted, meta, feats, table.panel, table.scaling)


def fit_meta_expert(spark: SparkSession, root: str, seed: int = 42, max_tune: int = 10, path: str | None = None) -> DataFrame:
    """Level 2 on the single-source meta-set; the whole stack is saved as one model."""
    stack = fit_stack(Study.load(spark, root), seed, max_tune)
    stack.save(path or sinks.scratch_path(spark, "stack"))
    meta = stack.meta
    return spark.createDataFrame(
        [(meta.algorithm, meta.trained_mean, meta.tuned_mean, meta.used)],
        "algorithm string, trained_mean double, tuned_mean double, used string",
    )


def predict_people(study: Study, stack: K.Stack, role: str = "external") -> DataFrame:
    """Predictions for every genotyped person of the cohorts with ``role``, whether or not a label is known.

    One row per (cohort, fid, iid) with covariates and a clean call. Covariate
    rows that differ in the label only count once; people whose other
    covariates contradict each other are left out.
    """
    cohorts = study.cohorts.where(F.col("role") == role).select("cohort")
    key = ["cohort", "fid", "iid"]
    covariates = consistent_covariates(study.covariates.drop("disease").join(cohorts, "cohort", "left_semi"))
    people = covariates.join(genotyped_people(study), key, "left_semi").withColumn("id", sample_id(F.col("fid"), F.col("iid")))
    panel = known_panel(study.cohorts.sparkSession.createDataFrame(stack.panel, "snp string, counted_allele string"))
    calls = study_clean_calls(study, panel).join(cohorts, "cohort", "left_semi")
    wide, _ = recode_additive(calls, panel, study.variants, people)
    return stack.score(people.join(wide, key)).select(*key, "id", "probability", "predicted")


def score_new_cohorts(spark: SparkSession, root: str, stack_path: str | None = None, path: str | None = None,
                      max_tune: int = 10) -> DataFrame:
    """Reopen a saved stack and write its predictions for the people of the external cohorts.

    Without ``stack_path`` a stack is first trained on the discovery cohorts and saved.
    """
    study = Study.load(spark, root)
    if stack_path is None:
        stack_path = sinks.scratch_path(spark, "stack")
        fit_stack(study, max_tune=max_tune).save(stack_path)
    path = path or sinks.scratch_path(spark, "predictions")
    predict_people(study, K.load_stack(spark, stack_path)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _single_source_repeat(df, feats, test, rest, seed, max_tune):
    expert_rows, meta_rows = _split(rest, seed, stage="experts")
    expert_rows = expert_rows.persist()
    experts = K.fit_algorithm_experts(expert_rows, feats, EXPERTS, seed, max_tune)
    metaset = K.meta_set(meta_rows, experts, feats).persist()
    meta_feats = [f"pred_{e.name}" for e in experts] + list(feats)
    meta = K.fit_meta(metaset, meta_feats, EXPERTS, seed, max_tune)
    return K.Stack(experts, meta, list(feats))


def predict_stack(spark: SparkSession, root: str, seed: int = SEEDS[0], max_tune: int = 10) -> DataFrame:
    """Two-level predictions for the balanced test rows: experts, then the meta-learner."""
    df, feats = _munged(spark, root)
    test, rest = _balanced(df, 2020)
    stack = _single_source_repeat(df, feats, test, rest, seed, max_tune)
    return stack.transform(test).select("cohort", "id", "pheno", "probability", "predicted")


def _repeats(spark: SparkSession, one, seeds, schema: str, ledger: str | None, experiment: str) -> DataFrame:
    """Rows of ``one(iteration, seed)`` for every seed.

    Each repeat is written below ``ledger`` when it ends. A run that names the
    ledger of a stopped one goes on after the repeats it finds there, so a ledger
    serves one state of the input tables only.
    """
    ledger = ledger or sinks.scratch_path(spark, "experiments")

    def repeat(it, seed):
        folder = f"{ledger}/{experiment}/repeat-{it}-seed-{seed}"
        return sinks.computed_once(spark, folder, schema, lambda: spark.createDataFrame(one(it, seed), schema).coalesce(1))

    with ThreadPoolExecutor(max_workers=max(1, len(seeds))) as pool:
        return reduce(DataFrame.unionByName, pool.map(repeat, range(1, len(seeds) + 1), seeds))


def _score(model_rows: DataFrame) -> float | None:
    return M.confusion_metrics(model_rows, [], predicted="predicted").first()["balanced_accuracy_percent"]


def baseline_experiment(spark: SparkSession, root: str, seeds=tuple(SEEDS), max_tune: int = 10, ledger: str | None = None,
                        table: tuple | None = None) -> DataFrame:
    """Per algorithm and seed: train (and tune) one learner on the rest, test on the fixed balanced set."""
    df, feats = table or _munged(spark, root)
    test, rest = _balanced(df, 2020)

    def one(it, seed):
        experts = K.fit_algorithm_experts(rest, feats, EXPERTS, seed, max_tune)
        return [(it, e.algorithm, e.trained_mean, e.tuned_mean, _score(e.model.transform(test))) for e in experts]

    schema = "iteration int, algorithm string, trained_mean double, tuned_mean double, test_score double"
    return _repeats(spark, one, seeds, schema, ledger, f"baseline-{max_tune}")


STACK_SCORES = "iteration int, expert string, trained_mean double, tuned_mean double, best_algo string, test_score double"


def _stack_scores(it: int, stack: K.Stack, test: DataFrame) -> list[tuple]:
    """One row per expert and one for the stack: scores from training and on the test rows."""
    parts = [(e.name, e, e.model) for e in stack.experts] + [("stack", stack.meta, stack)]
    return [(it, name, e.trained_mean, e.tuned_mean, e.algorithm, _score(model.transform(test))) for name, e, model in parts]


def single_source_experiment(spark: SparkSession, root: str, seeds=tuple(SEEDS), max_tune: int = 10, ledger: str | None = None,
                             table: tuple | None = None) -> DataFrame:
    """Per seed: 70/30 split of the rest, algorithm experts, meta-learner, balanced test."""
    df, feats = table or _munged(spark, root)
    test, rest = _balanced(df, 2020)

    def one(it, seed):
        return _stack_scores(it, _single_source_repeat(df, feats, test, rest, seed, max_tune), test)

    return _repeats(spark, one, seeds, STACK_SCORES, ledger, f"single-source-{max_tune}")


def group_experts(rows: DataFrame, feats: list[str], group: str, seed: int, max_tune: int,
                  min_rows: int = 10, algorithms=tuple(EXPERTS), raw: DataFrame | None = None,
                  labelled: DataFrame | None = None, keep_meta: bool = True):
    """One expert per group value (cohort or shard), fitted concurrently.

    Each group's rows split 70/30 into expert and meta parts; the expert uses
    the features holding a value in its group (from ``raw`` when given). A group
    needs ``min_rows`` rows in ``labelled`` (by default in ``rows``). Without
    ``keep_meta`` the expert trains on all rows of its group.
    """
    def sizes(df):
        return {r[group]: r["n"] for r in df.groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()}

    own = sizes(rows)
    counts = own if labelled is None else sizes(labelled)
    groups = sorted(g for g in own if counts.get(g, 0) >= min_rows)
    present = None
    if raw is not None:
        present = {}
        for r in nonnull_columns_by_cohort(raw, feats).collect():
            present.setdefault(r["cohort"], set()).add(r["column"])

    def one(g):
        part = rows.where(F.col(group) == g)
        ex, meta = _split(part, seed, stage=f"group:{g}") if keep_meta else (part, None)
        ex = ex.persist()
        gf = [c for c in feats if present is None or c in present.get(g, set())]
        e = K.fit_expert(ex, gf, list(algorithms), seed, max_tune, name=str(g))
        return g, e, meta

    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(one, groups))


def fit_cohort_experts(spark: SparkSession, root: str, seed: int = 42, max_tune: int = 10, path: str | None = None) -> DataFrame:
    """One expert per discovery cohort with at least 10 munged rows, each saved with its columns."""
    st = Study.load(spark, root)
    df, feats = munged_table(st)
    t = study_ml_table(st)
    train = df.where(F.col("role") == "train").drop("role").persist()
    res = group_experts(train, feats, "cohort", seed, max_tune, raw=missing_as_null(t.df, t.features), labelled=df)
    folder = path or sinks.scratch_path(spark, "cohort-experts")
    for g, e, _ in res:
        e.model.save(f"{folder}/{g}")
    return spark.createDataFrame(
        [(g, e.algorithm, len(e.model.features), e.trained_mean, e.tuned_mean) for g, e, _ in res],
        "cohort string, algorithm string, features int, trained_mean double, tuned_mean double",
    )


def _multi_metaset(spark, root, seed, max_tune, private: bool):
    st = Study.load(spark, root)
    df, feats = munged_table(st)
    t = study_ml_table(st)
    train = df.where(F.col("role") == "train").drop("role").persist()
    res = group_experts(train, feats, "cohort", seed, max_tune, raw=missing_as_null(t.df, t.features), labelled=df)
    experts = [e for _, e, _ in res]
    if not res:
        return spark.createDataFrame([], "cohort string, id string, pheno int")
    parts = []
    for g, e, meta in res:
        parts.append(meta)
    metas = parts[0]
    for p in parts[1:]:
        metas = metas.unionByName(p)
    common = sorted(set.intersection(*[set(e.model.features) for e in experts])) if not private else []
    return K.meta_set(metas, experts, common)


def multi_source_metaset(spark: SparkSession, root: str, seed: int = 42, max_tune: int = 10) -> DataFrame:
    """Every cohort expert scores every cohort's meta rows; only features common to all experts pass."""
    return _multi_metaset(spark, root, seed, max_tune, private=False)


def private_metaset(spark: SparkSession, root: str, seed: int = 42, max_tune: int = 10) -> DataFrame:
    """As the multi-source meta-set, but only keys, label and predictions leave a cohort."""
    return _multi_metaset(spark, root, seed, max_tune, private=True)


def multi_source_experiment(spark: SparkSession, root: str, seeds=tuple(SEEDS), max_tune: int = 10, ledger: str | None = None,
                            table: tuple | None = None) -> DataFrame:
    """Three fixed shards as pseudo-cohorts: per seed, shard experts, meta-learner, balanced test."""
    df, feats = table or _munged(spark, root)
    test, rest = _balanced(df, 2020)
    sharded = shard_rows(rest, 3, 928).persist()
    sharded = sharded.withColumn("shard", F.concat(F.lit("shard_"), F.col("shard")))

    def one(it, seed):
        res = group_experts(sharded, feats, "shard", seed, max_tune, min_rows=1)
        experts = [e for _, e, _ in res]
        metaset = K.meta_set(reduce(DataFrame.unionByName, [m for _, _, m in res]).drop("shard"), experts, feats).persist()
        meta_feats = [f"pred_{e.name}" for e in experts] + list(feats)
        meta = K.fit_meta(metaset, meta_feats, EXPERTS, seed, max_tune)
        return _stack_scores(it, K.Stack(experts, meta, list(feats)), test)

    return _repeats(spark, one, seeds, STACK_SCORES, ledger, f"multi-source-{max_tune}")


def compare_stacking_designs(spark: SparkSession, root: str, seeds=tuple(SEEDS), max_tune: int = 10, ledger: str | None = None) -> DataFrame:
    """Which design predicts best on the same held-out people: single learners, single-source or multi-source stacking?

    Every repeat of the three experiments is kept in ``ledger``; see ``_repeats`` for going on after a stop.
    """
    ledger = ledger or sinks.scratch_path(spark, "experiments")
    table = _munged(spark, root)
    single = baseline_experiment(spark, root, seeds, max_tune, ledger, table)
    scores = single.select(F.concat(F.lit("baseline_"), "algorithm").alias("design"), F.col("test_score").alias("score"))
    for design, experiment in (("single_source", single_source_experiment), ("multi_source", multi_source_experiment)):
        stacks = experiment(spark, root, seeds, max_tune, ledger, table).where(F.col("expert") == "stack")
        scores = scores.unionByName(stacks.select(F.lit(design).alias("design"), F.col("test_score").alias("score")))
    return ST.compare_designs(scores, [f"baseline_{name}" for name in EXPERTS])
