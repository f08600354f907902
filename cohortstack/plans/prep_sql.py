"""Reference SQL (DuckDB dialect) stating what the preparation jobs return.

Each constant is one statement over the study tables registered as views under
their own names; tests run it beside the Spark job and compare the rows.
``u(k)`` is spelled out inline as ('0x' || substr(md5(k), 1, 8))::BIGINT / 2^32.
"""

from __future__ import annotations

PCS = ", ".join(f"c.pc{i}" for i in range(1, 11))

CURRENT_PHENOTYPES_CTE = """
ph AS (SELECT DISTINCT cohort, fid, iid, label_name, pheno, recorded_at FROM phenotypes),
pt AS (
  SELECT cohort, fid, iid, recorded_at, min(label_name) AS label_name,
         CASE WHEN count(DISTINCT pheno) > 1 THEN -9 ELSE min(pheno) END AS pheno
  FROM ph GROUP BY cohort, fid, iid, recorded_at),
cur AS (
  SELECT cohort, fid, iid, arg_max(label_name, recorded_at) AS label_name,
         arg_max(pheno, recorded_at) AS pheno, max(recorded_at) AS recorded_at, count(*) AS revisions
  FROM pt GROUP BY cohort, fid, iid),
curc AS (
  SELECT cohort, fid, iid, label_name, CAST(pheno AS INTEGER) AS pheno,
         CAST(CASE WHEN label_name = 'DISEASE' AND pheno = 1 THEN 1
                   WHEN label_name = 'PHENO_PLINK' AND pheno = 2 THEN 1
                   WHEN label_name = 'DISEASE' AND pheno = 0 THEN 0
                   WHEN label_name = 'PHENO_PLINK' AND pheno = 1 THEN 0 END AS INTEGER) AS "case",
         recorded_at, revisions
  FROM cur)
"""

LABELLED_SAMPLES_CTE = CURRENT_PHENOTYPES_CTE + f""",
cv AS (SELECT DISTINCT * FROM covariates),
cvk AS (SELECT * EXCLUDE (nver) FROM (SELECT *, count(*) OVER (PARTITION BY cohort, fid, iid) AS nver FROM cv) WHERE nver = 1),
lab AS (
  SELECT c.cohort, c.fid || '_' || c.iid AS id, c.fid, c.iid,
         CAST(CASE WHEN h.label_source = 'phenotypes' THEN p."case"
                   WHEN h.label_source = 'covariates' THEN
                     CASE WHEN h.label_name = 'DISEASE' AND c.disease = 1 THEN 1
                          WHEN h.label_name = 'PHENO_PLINK' AND c.disease = 2 THEN 1
                          WHEN h.label_name = 'DISEASE' AND c.disease = 0 THEN 0
                          WHEN h.label_name = 'PHENO_PLINK' AND c.disease = 1 THEN 0 END
              END AS INTEGER) AS pheno,
         c.age, c.sex, {PCS}
  FROM cvk c JOIN cohorts h ON h.cohort = c.cohort
  LEFT JOIN curc p ON p.cohort = c.cohort AND p.fid = c.fid AND p.iid = c.iid),
labelled AS (SELECT * FROM lab WHERE pheno IS NOT NULL),
discovery AS (SELECT * FROM labelled WHERE cohort IN (SELECT cohort FROM cohorts WHERE role = 'discovery'))
"""


def hash_u(key_sql: str) -> str:
    """The portable hash u(k) of a SQL text expression."""
    return f"(('0x' || substr(md5({key_sql}), 1, 8))::BIGINT / 4294967296.0)"


UPSERT_PHENOTYPES_SQL = f"WITH {CURRENT_PHENOTYPES_CTE} SELECT * FROM curc"

OPEN_COHORT_SQL = f"WITH {LABELLED_SAMPLES_CTE} SELECT * FROM labelled"

AUDIT_COHORT_SQL = f"""WITH {LABELLED_SAMPLES_CTE},
sk AS (SELECT DISTINCT cohort, fid, iid FROM samples),
ck AS (SELECT DISTINCT cohort, fid, iid FROM calls),
covk AS (SELECT DISTINCT cohort, fid, iid FROM covariates)
SELECT h.cohort,
  (SELECT count(*) FROM sk WHERE sk.cohort = h.cohort)::BIGINT AS samples,
  ((SELECT count(*) FROM covariates x WHERE x.cohort = h.cohort) - (SELECT count(*) FROM covk WHERE covk.cohort = h.cohort))::BIGINT AS cov_repeated,
  (SELECT count(*) FROM (SELECT cohort, fid, iid FROM (SELECT DISTINCT * FROM phenotypes) GROUP BY ALL HAVING count(*) > 1) r WHERE r.cohort = h.cohort)::BIGINT AS pheno_revised,
  (SELECT count(*) FROM sk WHERE sk.cohort = h.cohort AND NOT EXISTS (SELECT 1 FROM covk WHERE covk.cohort = sk.cohort AND covk.fid = sk.fid AND covk.iid = sk.iid))::BIGINT AS no_covariates,
  (SELECT count(*) FROM sk WHERE sk.cohort = h.cohort AND NOT EXISTS (SELECT 1 FROM labelled l WHERE l.cohort = sk.cohort AND l.fid = sk.fid AND l.iid = sk.iid))::BIGINT AS no_label,
  (SELECT count(*) FROM sk WHERE sk.cohort = h.cohort AND NOT EXISTS (SELECT 1 FROM ck WHERE ck.cohort = sk.cohort AND ck.fid = sk.fid AND ck.iid = sk.iid))::BIGINT AS no_calls,
  (SELECT count(*) FROM ck WHERE ck.cohort = h.cohort AND NOT EXISTS (SELECT 1 FROM sk WHERE sk.cohort = ck.cohort AND sk.fid = ck.fid AND sk.iid = ck.iid))::BIGINT AS orphan_calls,
  (SELECT count(*) FROM (SELECT fid || '_' || iid AS fl FROM sk WHERE sk.cohort = h.cohort AND fid IS NOT NULL AND iid IS NOT NULL GROUP BY fl HAVING count(*) > 1))::BIGINT AS id_collisions
FROM cohorts h"""

WITH_SAMPLE_ID_SQL = """SELECT sample_key, cohort, fid || '_' || iid AS id, pat, mat, sex, fam_pheno FROM samples"""

AS_ML_TABLE_SQL = """SELECT id, CAST(family_history AS INTEGER) AS pheno, age, female, education, upsit
FROM clinical WHERE family_history IS NOT NULL"""

DROP_UNKNOWN_AGE_SQL = f"""WITH {LABELLED_SAMPLES_CTE}
SELECT cohort, id, pheno, age, sex, pc1 FROM labelled WHERE age IS NULL OR age <> -9"""

def is_nan(x: str) -> str:
    """NaN test that also catches NaN payloads DuckDB's isnan misses: neither finite nor infinite."""
    return f"(NOT isfinite({x}) AND NOT isinf({x}))"


_COMPLETE = " AND ".join(
    ["age IS NOT NULL", "sex IS NOT NULL", "age <> -9"]
    + [f"pc{i} IS NOT NULL AND NOT {is_nan(f'pc{i}')}" for i in range(1, 11)]
)

DROP_INCOMPLETE_ROWS_SQL = f"""WITH {LABELLED_SAMPLES_CTE}
SELECT cohort, id, pheno, age, sex, pc1, pc2, pc10 FROM labelled WHERE {_COMPLETE}"""

ENCODE_LABELS_SQL = f"""WITH {CURRENT_PHENOTYPES_CTE},
cnt AS (SELECT cohort, pheno AS raw, count(*) AS samples FROM curc WHERE pheno <> -9 GROUP BY ALL)
SELECT cohort, CAST(raw AS INTEGER) AS raw,
       CAST(row_number() OVER (PARTITION BY cohort ORDER BY raw) - 1 AS INTEGER) AS code, samples
FROM cnt"""

ASSEMBLE_FEATURES_SQL = f"""WITH {LABELLED_SAMPLES_CTE}
SELECT cohort, id, pheno,
       [CAST(age AS DOUBLE), CAST(sex AS DOUBLE), {", ".join(f"pc{i}" for i in range(1, 11))}] AS features
FROM labelled WHERE {_COMPLETE}"""

DROP_PC_COLUMNS_SQL = f"""WITH {LABELLED_SAMPLES_CTE}
SELECT cohort, id, fid, iid, pheno, age, sex FROM labelled"""

CLASS_COUNTS_SQL = f"""WITH {LABELLED_SAMPLES_CTE}
SELECT cohort, pheno, count(*) AS samples FROM labelled GROUP BY ALL"""

COHORT_OVERLAP_SQL = """WITH i AS (SELECT DISTINCT fid, iid, cohort FROM samples)
SELECT a.cohort AS cohort_a, b.cohort AS cohort_b, count(*) AS shared
FROM i a JOIN i b ON a.fid = b.fid AND a.iid = b.iid AND a.cohort < b.cohort GROUP BY ALL"""

NUMBER_ROWS_SQL = f"""WITH {LABELLED_SAMPLES_CTE}
SELECT cohort, id, row_number() OVER (ORDER BY cohort, id) AS row_number FROM labelled"""


def _ranked(src: str, seed: int, stage: str, partition: str = "") -> str:
    over = f"PARTITION BY {partition} " if partition else ""
    u = hash_u(f"concat_ws(':', '{seed}', '{stage}', cohort, id)")
    return f"(SELECT *, row_number() OVER ({over}ORDER BY {u}, cohort, id) AS rk, count(*) OVER ({over.strip() and over}) AS n FROM {src})"


HOLDOUT_SPLIT_SQL = f"""WITH {LABELLED_SAMPLES_CTE}
SELECT cohort, id, pheno, CASE WHEN rk <= ceil(n * 0.3) THEN 'test' ELSE 'train' END AS role
FROM {_ranked("(SELECT cohort, id, pheno FROM discovery)", 42, "holdout")}"""


def balanced_sql(seed: int, fraction: float = 0.2) -> str:
    """Balanced hold-out rows (cohort, id, pheno, role) of the discovery samples."""
    return f"""SELECT cohort, id, pheno,
       CASE WHEN pheno IN (0, 1) AND rk <= (floor(tot * {fraction})::BIGINT // 2) THEN 'test' ELSE 'train' END AS role
FROM (SELECT *, count(*) OVER () AS tot FROM {_ranked("(SELECT cohort, id, pheno FROM discovery)", seed, "balanced", "pheno")})"""


BALANCED_HOLDOUT_SQL = f"WITH {LABELLED_SAMPLES_CTE} {balanced_sql(2020)}"

KFOLD_ASSIGN_SQL = f"""WITH {LABELLED_SAMPLES_CTE},
r AS (SELECT cohort, id, pheno, row_number() OVER (ORDER BY cohort, id) AS rn, count(*) OVER () AS n FROM discovery),
s AS (SELECT *, n // 5 AS sz, n % 5 AS ex FROM r)
SELECT cohort, id, pheno,
       CAST(CASE WHEN rn <= (sz + 1) * ex THEN ceil(rn / (sz + 1)) ELSE ex + ceil((rn - (sz + 1) * ex) / sz) END AS INTEGER) AS fold
FROM s"""

SHARD_COHORT_SQL = f"""WITH {LABELLED_SAMPLES_CTE},
bal AS ({balanced_sql(928)}),
tr AS (SELECT cohort, id, pheno FROM bal WHERE role = 'train')
SELECT cohort, id, pheno, CAST(least((rk - 1) // (n // 3), 2) + 1 AS INTEGER) AS shard
FROM {_ranked("tr", 928, "shard")}"""

EXCLUDE_HELDOUT_SQL = f"""WITH {LABELLED_SAMPLES_CTE},
bal AS ({balanced_sql(928)})
SELECT cohort, id, pheno, age FROM labelled l
WHERE NOT EXISTS (SELECT 1 FROM bal b WHERE b.role = 'test' AND b.cohort = l.cohort AND b.id = l.id)"""
