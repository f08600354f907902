"""Reference SQL (DuckDB dialect) stating what the evaluation jobs return.

AUC here is the brute-force pair count, an independent statement of what the
Spark job computes with running totals.
"""

from __future__ import annotations

from cohortstack.plans.prep_sql import LABELLED_SAMPLES_CTE, is_nan

AGE_P = "CASE WHEN age IS NOT NULL AND age <> -9 THEN least(1.0, greatest(0.0, (age - 30) / 70.0)) ELSE 0.5 END"
PC1_P = f"CASE WHEN pc1 IS NULL OR {is_nan('pc1')} THEN 0.5 ELSE 1.0 / (1.0 + exp(-100.0 * pc1)) END"
SEX_P = "CASE WHEN sex = 1 THEN 0.6 ELSE 0.4 END"

KFOLD_CTE = """,
kr AS (SELECT *, row_number() OVER (ORDER BY cohort, id) AS rn, count(*) OVER () AS nn FROM discovery),
ks AS (SELECT *, nn // 5 AS sz, nn % 5 AS ex FROM kr),
kfold AS (SELECT * EXCLUDE (rn, nn, sz, ex),
  CAST(CASE WHEN rn <= (sz + 1) * ex THEN ceil(rn / (sz + 1)) ELSE ex + ceil((rn - (sz + 1) * ex) / sz) END AS INTEGER) AS fold
  FROM ks)
"""


def scorers_sql(src: str, extra: str = "") -> str:
    """Rows of ``src`` scored by the four rules: (algorithm, position, y, p, extra...)."""
    e = f", {extra}" if extra else ""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS algorithm, {pos} AS position, pheno AS y, {expr} AS p{e} FROM {src}"
        for pos, (name, expr) in enumerate([("age", AGE_P), ("pc1", PC1_P), ("sex", SEX_P), ("constant", "0.5")], 1)
    )


def confusion_sql(src: str, keys: str) -> str:
    """Confusion counts and derived metrics of a scored source (columns y, p) per ``keys``."""
    clip = "least(greatest(p, 1e-15), 1 - 1e-15)"
    return f"""SELECT {keys}, tn, fp, fn, tp,
  100.0 * (tp + tn) / (tn + fp + fn + tp) AS accuracy_percent,
  100.0 * (coalesce(tp / nullif(tp + fn, 0), 0) + coalesce(tn / nullif(tn + fp, 0), 0))
        / ((tp + fn > 0)::INT + (tn + fp > 0)::INT) AS balanced_accuracy_percent,
  tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
  tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
  CASE WHEN pe <> 1 THEN (po - pe) / (1 - pe) END AS kappa, log_loss
FROM (SELECT *, (tp + tn) / (tn + fp + fn + tp) AS po,
             ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / ((tn + fp + fn + tp)::DOUBLE * (tn + fp + fn + tp)) AS pe
      FROM (SELECT {keys},
              sum(CASE WHEN y = 0 AND p <= 0.5 THEN 1 ELSE 0 END)::BIGINT AS tn,
              sum(CASE WHEN y = 0 AND p > 0.5 THEN 1 ELSE 0 END)::BIGINT AS fp,
              sum(CASE WHEN y = 1 AND p <= 0.5 THEN 1 ELSE 0 END)::BIGINT AS fn,
              sum(CASE WHEN y = 1 AND p > 0.5 THEN 1 ELSE 0 END)::BIGINT AS tp,
              avg(CASE WHEN y = 1 THEN -ln({clip}) ELSE -ln(1 - {clip}) END) AS log_loss
            FROM {src} GROUP BY {keys}))"""


def auc_sql(src: str, keys: list[str]) -> str:
    """Brute-force AUC (percent) over all case-control pairs per ``keys``, with class counts."""
    on = " AND ".join(f"a.{k} = b.{k}" for k in keys)
    ks = ", ".join(keys)
    aks = ", ".join(f"a.{k}" for k in keys)
    return f"""SELECT c.*, pr.auc_percent FROM
  (SELECT {ks}, sum(y)::BIGINT AS n_pos, sum(1 - y)::BIGINT AS n_neg FROM {src} GROUP BY {ks}) c
  LEFT JOIN (SELECT {aks}, 100.0 * avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc_percent
             FROM {src} a JOIN {src} b ON {on} AND a.y = 1 AND b.y = 0 GROUP BY {aks}) pr USING ({ks})"""


AGE_SCORED = f", s AS (SELECT cohort, id, pheno AS y, {AGE_P} AS p FROM labelled)"

CLASSIFICATION_METRICS_SQL = f"WITH {LABELLED_SAMPLES_CTE}{AGE_SCORED} {confusion_sql('s', 'cohort')}"

ROC_AUC_SQL = f"WITH {LABELLED_SAMPLES_CTE}{AGE_SCORED} {auc_sql('s', ['cohort'])}"

ROC_CURVE_SQL = f"""WITH {LABELLED_SAMPLES_CTE}{AGE_SCORED},
t AS (SELECT DISTINCT cohort, p AS threshold FROM s)
SELECT t.cohort, t.threshold,
  sum(CASE WHEN s.y = 0 AND s.p >= t.threshold THEN 1 ELSE 0 END) / nullif(sum(CASE WHEN s.y = 0 THEN 1 ELSE 0 END), 0) AS fpr,
  sum(CASE WHEN s.y = 1 AND s.p >= t.threshold THEN 1 ELSE 0 END) / nullif(sum(CASE WHEN s.y = 1 THEN 1 ELSE 0 END), 0) AS tpr
FROM t JOIN s ON s.cohort = t.cohort GROUP BY t.cohort, t.threshold"""

PROBABILITY_HISTOGRAM_SQL = f"""WITH {LABELLED_SAMPLES_CTE}{AGE_SCORED}
SELECT y AS pheno, CAST(least(floor(p * 10) + 1, 10) AS INTEGER) AS bin, count(*) AS count,
       count(*) / (any_value(cc) * 0.1) AS density
FROM (SELECT *, count(*) OVER (PARTITION BY y) AS cc FROM s) GROUP BY ALL"""

_NUM = ["pheno", "age", "sex", *[f"pc{i}" for i in range(1, 11)]]

DESCRIBE_FEATURES_SQL = f"""WITH {LABELLED_SAMPLES_CTE},
w AS (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUM)} FROM labelled),
long AS (UNPIVOT w ON {", ".join(_NUM)} INTO NAME col VALUE value),
ok AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT {is_nan('value')})
SELECT col AS "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM ok GROUP BY col"""

BEST_ALGORITHM_SQL = f"""WITH {LABELLED_SAMPLES_CTE},
sc AS ({scorers_sql("labelled")}),
cm AS ({confusion_sql("sc", "algorithm, position")}),
au AS ({auc_sql("sc", ["algorithm", "position"])}),
met AS (SELECT cm.algorithm, cm.position, au.auc_percent AS "AUC", cm.balanced_accuracy_percent AS "Balanced_Accuracy",
               cm.sensitivity AS "Sensitivity", cm.specificity AS "Specificity"
        FROM cm JOIN au USING (algorithm, position)),
lng AS (SELECT algorithm, position, 'AUC' AS metric, "AUC" AS value FROM met
        UNION ALL SELECT algorithm, position, 'Balanced_Accuracy', "Balanced_Accuracy" FROM met
        UNION ALL SELECT algorithm, position, 'Sensitivity', "Sensitivity" FROM met
        UNION ALL SELECT algorithm, position, 'Specificity', "Specificity" FROM met)
SELECT metric, algorithm, CAST(position AS INTEGER) AS position, CAST(value AS DOUBLE) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, position) AS rk FROM lng)
WHERE rk = 1"""

BEST_FOLD_SQL = f"""WITH {LABELLED_SAMPLES_CTE}{KFOLD_CTE},
sc AS ({scorers_sql("kfold", "fold")}),
cm AS ({confusion_sql("sc", "algorithm, position, fold")}),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY algorithm ORDER BY balanced_accuracy_percent DESC NULLS LAST, fold) AS rk
                     FROM cm) WHERE rk = 1)
SELECT algorithm, fold, balanced_accuracy_percent,
       row_number() OVER (ORDER BY balanced_accuracy_percent DESC NULLS LAST, position) = 1 AS overall
FROM b"""
