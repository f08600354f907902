"""Reference SQL (DuckDB dialect) stating what the ML-table jobs return."""

from __future__ import annotations

from cohortstack.plans.genotypes_sql import CLEAN_CALLS_CTE, HARMONIZED_CTE
from cohortstack.plans.prep_sql import LABELLED_SAMPLES_CTE, hash_u, is_nan

COVS = ["age", "sex", *[f"pc{i}" for i in range(1, 11)]]

PANEL_CTE = f"""{LABELLED_SAMPLES_CTE}, {CLEAN_CALLS_CTE}, {HARMONIZED_CTE},
panel AS (SELECT DISTINCT snp, a1 AS counted_allele FROM harmonized
          WHERE status IN ('same', 'swapped', 'flipped', 'flipped_swapped') AND p <= 1e-5),
pcalls AS (SELECT c.cohort, c.fid, c.iid, c.snp || '_' || p.counted_allele AS col, c.dosage
           FROM clean c JOIN panel p ON p.snp = c.snp)
"""

WIDE = """(SELECT s.*, w.* EXCLUDE (cohort, fid, iid) FROM (SELECT DISTINCT cohort, fid, iid FROM clean) s
LEFT JOIN (PIVOT (SELECT * FROM pcalls) ON col USING first(dosage) GROUP BY cohort, fid, iid) w USING (cohort, fid, iid))"""

RECODE_ADDITIVE_SQL = f"WITH {PANEL_CTE} SELECT * FROM {WIDE}"

BUILD_ML_TABLE_SQL = f"""WITH {PANEL_CTE}
SELECT l.id, l.cohort, l.pheno, {", ".join(f"l.{c}" for c in COVS)}, w.* EXCLUDE (cohort, fid, iid)
FROM discovery l JOIN {WIDE} w ON w.cohort = l.cohort AND w.fid = l.fid AND w.iid = l.iid"""

PANEL_COVERAGE_SQL = f"""WITH {PANEL_CTE},
sites AS (SELECT cohort, bool_or(role = 'discovery') AS discovery FROM cohorts WHERE cohort IS NOT NULL GROUP BY cohort),
people AS (SELECT cohort, count(*) AS enrolments FROM (SELECT DISTINCT cohort, fid, iid FROM clean) GROUP BY cohort),
typed AS (SELECT s.cohort, s.discovery, p.snp, p.counted_allele, count(c.dosage) AS called, sum(c.dosage) AS a1
          FROM sites s CROSS JOIN panel p LEFT JOIN clean c ON c.cohort = s.cohort AND c.snp = p.snp GROUP BY ALL),
training AS (SELECT snp, sum(a1) / (2.0 * nullif(sum(called), 0)) AS discovery_freq FROM typed WHERE discovery GROUP BY snp)
SELECT t.cohort, t.snp, t.counted_allele, coalesce(e.enrolments, 0) AS enrolments, t.called,
       t.called / nullif(e.enrolments, 0) AS call_rate, t.a1 / (2.0 * nullif(t.called, 0)) AS a1_freq, d.discovery_freq
FROM typed t LEFT JOIN people e USING (cohort) LEFT JOIN training d USING (snp)"""

MUNGE_SQL = f"""WITH {PANEL_CTE},
mlrows AS (SELECT l.* FROM discovery l
           WHERE EXISTS (SELECT 1 FROM clean p WHERE p.cohort = l.cohort AND p.fid = l.fid AND p.iid = l.iid)),
r AS (SELECT *, row_number() OVER (ORDER BY {hash_u("concat_ws(':', '42', 'holdout', cohort, id)")}, cohort, id) AS rk,
             count(*) OVER () AS nn FROM mlrows),
rl AS (SELECT *, CASE WHEN rk <= ceil(nn * 0.3) THEN 'test' ELSE 'train' END AS role FROM r),
lg AS ({" UNION ALL ".join(f"SELECT cohort, id, role, pheno, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM rl" for c in COVS)}
       UNION ALL
       SELECT r.cohort, r.id, r.role, r.pheno, p.snp || '_' || p.counted_allele, CAST(c.dosage AS DOUBLE)
       FROM rl r CROSS JOIN panel p
       LEFT JOIN clean c ON c.cohort = r.cohort AND c.fid = r.fid AND c.iid = r.iid AND c.snp = p.snp),
lm AS (SELECT *, CASE WHEN {is_nan('value')} OR (feature = 'age' AND value = -9) THEN NULL ELSE value END AS x FROM lg),
med AS (SELECT feature, quantile_cont(x, 0.5) AS m FROM lm WHERE role = 'train' GROUP BY feature),
imp AS (SELECT lm.*, coalesce(lm.x, med.m) AS xi FROM lm JOIN med USING (feature)),
mom AS (SELECT feature, avg(xi) AS mu, stddev_samp(xi) AS sd FROM imp WHERE role = 'train' GROUP BY feature)
SELECT cohort, id, role, pheno, feature,
       CASE WHEN xi IS NULL THEN NULL WHEN sd IS NULL OR sd < 1e-12 * greatest(1, abs(mu)) THEN 0.0 ELSE (xi - mu) / sd END AS z
FROM imp JOIN mom USING (feature)"""
