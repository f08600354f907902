"""Reference SQL (DuckDB dialect) stating what the genotype, statistics and clinical jobs return."""

from __future__ import annotations

from cohortstack.plans.prep_sql import LABELLED_SAMPLES_CTE

CLEAN_CALLS_CTE = """
vcalls AS (
  SELECT * FROM calls c
  WHERE (dosage IS NULL OR dosage BETWEEN 0 AND 2)
    AND EXISTS (SELECT 1 FROM samples s WHERE s.cohort = c.cohort AND s.fid = c.fid AND s.iid = c.iid)
    AND snp IN (SELECT snp FROM variants)),
cagg AS (
  SELECT cohort, fid, iid, snp, min(dosage) AS lo, max(gc_score) AS gc,
         coalesce(min(dosage) <> max(dosage), false) OR (count(dosage) > 0 AND count(dosage) < count(*)) AS conflicted
  FROM vcalls GROUP BY cohort, fid, iid, snp),
clean AS (
  SELECT cohort, fid, iid, snp, CAST(CASE WHEN conflicted THEN NULL ELSE lo END AS TINYINT) AS dosage,
         CAST(gc AS FLOAT) AS gc_score, conflicted
  FROM cagg)
"""

NORMALIZED_STATS_CTE = """
ustats AS (
  SELECT snp, upper(effect_allele) AS effect_allele, upper(other_allele) AS other_allele, freq, beta, se, p, n
  FROM gwas_stats
  WHERE p IS NOT NULL AND p BETWEEN 0 AND 1 AND se > 0
    AND regexp_full_match(upper(effect_allele), '[ACGT]+') AND regexp_full_match(upper(other_allele), '[ACGT]+')),
norm AS (
  SELECT snp, effect_allele, other_allele, freq, beta, se, p, CAST(n AS BIGINT) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY snp, effect_allele, other_allele ORDER BY p, se, n DESC, freq, beta) AS rk
    FROM ustats) WHERE rk = 1)
"""

HARMONIZED_CTE = NORMALIZED_STATS_CTE + """,
uses AS (SELECT snp, count(*) AS uses FROM variants GROUP BY snp),
hj AS (
  SELECT n.*, v.chrom, CAST(v.pos AS BIGINT) AS pos, v.a1, v.a2, u.uses,
         translate(n.effect_allele, 'ACGT', 'TGCA') AS ce, translate(n.other_allele, 'ACGT', 'TGCA') AS co
  FROM norm n JOIN (SELECT DISTINCT snp, chrom, pos, a1, a2 FROM variants) v ON v.snp = n.snp JOIN uses u ON u.snp = n.snp),
hs AS (
  SELECT *, CASE
      WHEN (a1 = 'A' AND a2 = 'T') OR (a1 = 'T' AND a2 = 'A') OR (a1 = 'C' AND a2 = 'G') OR (a1 = 'G' AND a2 = 'C') THEN 'ambiguous'
      WHEN uses > 1 THEN 'duplicate_id'
      WHEN effect_allele = a1 AND other_allele = a2 THEN 'same'
      WHEN effect_allele = a2 AND other_allele = a1 THEN 'swapped'
      WHEN ce = a1 AND co = a2 THEN 'flipped'
      WHEN ce = a2 AND co = a1 THEN 'flipped_swapped'
      ELSE 'mismatch' END AS status
  FROM hj),
harmonized AS (
  SELECT snp, chrom, pos, a1, a2, status,
         CASE WHEN status IN ('same', 'flipped') THEN beta WHEN status IN ('swapped', 'flipped_swapped') THEN -beta END AS beta_a1,
         CASE WHEN status IN ('same', 'flipped') THEN freq WHEN status IN ('swapped', 'flipped_swapped') THEN 1 - freq END AS freq_a1,
         se, p
  FROM hs)
"""

INGEST_CALLS_SQL = f"WITH {CLEAN_CALLS_CTE} SELECT * FROM clean"

KEEP_SAMPLES_SQL = f"""WITH {LABELLED_SAMPLES_CTE}
SELECT * FROM calls WHERE (fid, iid) IN (SELECT fid, iid FROM labelled WHERE pheno = 1)"""

EXTRACT_PANEL_SQL = """SELECT * FROM calls WHERE snp IN (SELECT snp FROM gwas_stats WHERE p <= 1e-5)"""

VARIANT_QC_FILTER_SQL = f"""WITH {CLEAN_CALLS_CTE},
f AS (SELECT snp, avg(dosage) / 2 AS a1_freq, count(dosage) AS called FROM clean GROUP BY snp HAVING count(dosage) > 0)
SELECT v.snp, v.chrom, CAST(v.pos AS BIGINT) AS pos, v.a1, v.a2, f.a1_freq, least(f.a1_freq, 1 - f.a1_freq) AS maf, f.called
FROM variants v JOIN f ON f.snp = v.snp WHERE least(f.a1_freq, 1 - f.a1_freq) >= 0.01"""

NORMALIZE_SUMMARY_STATS_SQL = f"WITH {NORMALIZED_STATS_CTE} SELECT * FROM norm"

HARMONIZE_ALLELES_SQL = f"WITH {HARMONIZED_CTE} SELECT * FROM harmonized"

FILTER_CONCORDANT_SQL = f"""WITH {HARMONIZED_CTE},
k AS (SELECT snp, beta_a1 AS raw, beta_a1 / se AS shrunken FROM harmonized
      WHERE status IN ('same', 'swapped', 'flipped', 'flipped_swapped'))
SELECT * FROM k WHERE sign(raw) = sign(shrunken) AND sign(raw) <> 0 AND abs(shrunken) > 1"""

_CLIN = ["age", "female", "education", "family_history", "upsit"]

INGEST_CLINICAL_SQL = f"""WITH a AS (
  SELECT id, count(*) AS records, {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _CLIN)}
  FROM clinical GROUP BY id),
fl AS (SELECT fid || '_' || iid AS id, count(*) AS pairs FROM (SELECT DISTINCT fid, iid FROM samples)
       WHERE fid IS NOT NULL AND iid IS NOT NULL GROUP BY 1)
SELECT a.id, {", ".join(f"CAST(CASE WHEN lo_{c} = hi_{c} THEN lo_{c} END AS INTEGER) AS {c}" for c in _CLIN)},
       a.records, fl.pairs IS NOT NULL AS matched, coalesce(fl.pairs >= 2, false) AS ambiguous
FROM a LEFT JOIN fl ON fl.id = a.id"""

ATTACH_CLINICAL_SQL = f"""WITH {LABELLED_SAMPLES_CTE}
SELECT l.cohort, l.id, l.pheno, l.age, c.female, c.upsit FROM labelled l LEFT JOIN clinical c ON c.id = l.id"""
