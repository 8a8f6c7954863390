"""Reference SQL for the cohort jobs, written for DuckDB over views named after the tables.

Tests run each statement and compare its rows with the Spark job's result.
"""

# Shared definitions: known samples, normalized cohorts, positives and group labels.
BASE_CTES = r"""
known AS (SELECT DISTINCT sample_id FROM tumor_samples),
cohorts AS (
  SELECT sample_id, MAX(upper(regexp_replace(cohort, '^\s+|\s+$', '', 'g'))) AS cohort
  FROM tumor_samples GROUP BY sample_id),
population AS (SELECT sample_id, cohort FROM cohorts WHERE cohort IS NOT NULL),
pairs AS (
  SELECT m.sample_id, m.gene_id, COUNT(DISTINCT m.call_id) AS n_calls
  FROM mutation_calls m WHERE m.sample_id IN (SELECT sample_id FROM known)
  GROUP BY m.sample_id, m.gene_id),
memb AS (SELECT DISTINCT group_name, gene_id FROM gene_groups),
hits AS (
  SELECT memb.group_name, pairs.sample_id, COUNT(*) AS n
  FROM pairs JOIN memb ON pairs.gene_id = memb.gene_id GROUP BY 1, 2),
labels AS (
  SELECT g.group_name, k.sample_id,
         CAST(CASE WHEN h.n > 0 THEN 1 ELSE 0 END AS INTEGER) AS status,
         CAST(COALESCE(h.n, 0) AS INTEGER) AS n_genes_hit
  FROM (SELECT DISTINCT group_name FROM memb) g CROSS JOIN known k
  LEFT JOIN hits h ON h.group_name = g.group_name AND h.sample_id = k.sample_id)
"""


def with_base(body: str) -> str:
    return "WITH " + BASE_CTES + body


BUILD_TARGET_MATRIX_SQL = with_base(r"""
SELECT p.sample_id, p.gene_id, g.symbol, CAST(p.n_calls AS BIGINT) AS n_calls
FROM pairs p JOIN genes g ON g.gene_id = p.gene_id
""")

GROUP_LABELS_SQL = with_base("SELECT group_name, sample_id, status, n_genes_hit FROM labels")

CLASS_BALANCE_SQL = with_base(r"""
SELECT group_name, status, CAST(COUNT(*) AS BIGINT) AS n,
       COUNT(*) * 1.0 / SUM(COUNT(*)) OVER (PARTITION BY group_name) AS share
FROM labels GROUP BY group_name, status
""")

COHORT_SUMMARY_SQL = with_base(r"""
, c AS (
  SELECT l.group_name, p.cohort, CAST(SUM(l.status) AS BIGINT) AS positives, CAST(COUNT(*) AS BIGINT) AS n
  FROM labels l JOIN population p USING (sample_id) GROUP BY 1, 2)
SELECT group_name, cohort, n - positives AS negatives, positives, positives * 1.0 / n AS proportion,
       CAST(DENSE_RANK() OVER (PARTITION BY group_name ORDER BY positives * 1.0 / n DESC) AS INTEGER) AS rank
FROM c
""")

ELIGIBLE_COHORTS_SQL = with_base(r"""
, c AS (
  SELECT l.group_name, p.cohort, CAST(SUM(l.status) AS BIGINT) AS positives, CAST(COUNT(*) AS BIGINT) AS n
  FROM labels l JOIN population p USING (sample_id) GROUP BY 1, 2)
SELECT group_name, cohort, positives, positives * 1.0 / n AS proportion,
       (positives * 10 >= n AND positives >= 15) AS eligible
FROM c
""")

TARGET_FREQUENCY_SQL = with_base(r"""
, wanted AS (SELECT DISTINCT gene_id FROM gene_groups),
sizes AS (SELECT cohort, COUNT(*) AS size FROM population GROUP BY 1),
pos AS (SELECT p.cohort, q.sample_id, q.gene_id FROM pairs q JOIN population p USING (sample_id)
        WHERE q.gene_id IN (SELECT gene_id FROM wanted)),
per_gene AS (SELECT cohort, gene_id, COUNT(*) AS hits FROM pos GROUP BY 1, 2),
any_gene AS (SELECT cohort, COUNT(DISTINCT sample_id) AS hits FROM pos GROUP BY 1)
SELECT s.cohort, g.symbol AS gene_symbol, COALESCE(pg.hits, 0) * 1.0 / s.size AS frequency
FROM sizes s CROSS JOIN wanted w LEFT JOIN genes g ON g.gene_id = w.gene_id
LEFT JOIN per_gene pg ON pg.cohort = s.cohort AND pg.gene_id = w.gene_id
UNION ALL
SELECT s.cohort, 'TOTAL', COALESCE(a.hits, 0) * 1.0 / s.size FROM sizes s LEFT JOIN any_gene a USING (cohort)
""")

TARGET_COHORT_COUNTS_SQL = with_base(r"""
, sizes AS (SELECT cohort, COUNT(*) AS total FROM population GROUP BY 1),
pos AS (SELECT q.gene_id, p.cohort, COUNT(*) AS positive FROM pairs q JOIN population p USING (sample_id) GROUP BY 1, 2)
SELECT g.gene_id, s.cohort, CAST(s.total AS BIGINT) AS total, CAST(COALESCE(pos.positive, 0) AS BIGINT) AS positive,
       CAST(s.total - COALESCE(pos.positive, 0) AS BIGINT) AS negative
FROM genes g CROSS JOIN sizes s LEFT JOIN pos ON pos.gene_id = g.gene_id AND pos.cohort = s.cohort
""")

BALANCED_COHORTS_SQL = with_base(r"""
, genders AS (SELECT DISTINCT sample_id, lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS gender
              FROM tumor_samples WHERE gender IS NOT NULL),
counts AS (SELECT p.cohort, g.gender, COUNT(*) AS k FROM population p JOIN genders g USING (sample_id) GROUP BY 1, 2),
per AS (SELECT cohort, CAST(SUM(k) AS BIGINT) AS n, MAX(k) AS top FROM counts GROUP BY 1)
SELECT cohort, n, top * 1.0 / n AS majority_share, (top * 1.0 / n > 0.3 AND top * 1.0 / n < 0.7) AS balanced
FROM per
""")

POOL_COHORTS_SQL = with_base(r"""
, wanted AS (SELECT DISTINCT gene_id FROM gene_groups),
cs AS (SELECT DISTINCT cohort FROM population),
pos AS (SELECT q.gene_id, p.cohort, COUNT(*) AS pos FROM pairs q JOIN population p USING (sample_id)
        WHERE q.gene_id IN (SELECT gene_id FROM wanted) GROUP BY 1, 2),
frame AS (SELECT w.gene_id, cs.cohort, COALESCE(pos.pos, 0) AS pos,
                 md5('0:' || CAST(w.gene_id AS VARCHAR) || ':' || cs.cohort) AS o
          FROM wanted w CROSS JOIN cs LEFT JOIN pos ON pos.gene_id = w.gene_id AND pos.cohort = cs.cohort),
ranked AS (SELECT gene_id, cohort, pos,
                  ROW_NUMBER() OVER (PARTITION BY gene_id ORDER BY o, cohort) AS position,
                  SUM(pos) OVER (PARTITION BY gene_id ORDER BY o, cohort ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                  SUM(pos) OVER (PARTITION BY gene_id) AS total
           FROM frame)
SELECT gene_id, cohort, CAST(position AS INTEGER) AS position, CAST(cum AS BIGINT) AS cumulative_positives
FROM ranked WHERE total >= 20 AND cum - pos < 20
""")

TARGETS_BY_SUPPORT_SQL = with_base(r"""
, c AS (SELECT q.gene_id, g.symbol, CAST(COUNT(*) AS BIGINT) AS positives
        FROM pairs q JOIN genes g ON g.gene_id = q.gene_id GROUP BY 1, 2)
SELECT gene_id, symbol, positives, CAST(ROW_NUMBER() OVER (ORDER BY positives DESC, gene_id) AS INTEGER) AS rank
FROM c
""")

GENE_GROUP_UNION_SQL = r"""
WITH g AS (SELECT gene_id, MIN(symbol) AS symbol, list_sort(list(DISTINCT group_name)) AS groups
           FROM gene_groups GROUP BY gene_id)
SELECT gene_id, symbol, groups,
       CAST(ROW_NUMBER() OVER (ORDER BY symbol COLLATE "C", gene_id) AS INTEGER) AS position
FROM g
"""

COMPONENT_BUDGET_SQL = with_base(r"""
, per AS (SELECT group_name, CAST(COUNT(*) AS BIGINT) AS n, CAST(SUM(status) AS BIGINT) AS p FROM labels GROUP BY 1),
mm AS (SELECT *, LEAST(p, n - p) AS m FROM per)
SELECT group_name, n, p,
       CAST(CASE WHEN m > 500 THEN 100 WHEN m > 250 THEN 50 ELSE 30 END AS INTEGER) AS tiered,
       CAST(FLOOR(5.0 * SQRT(m) * POWER(n / 7000.0, 1.0 / 6.0)) AS INTEGER) AS smooth,
       CAST(CASE WHEN n * 0.8 * 2.0 / 3.0 > 350 THEN 350 ELSE FLOOR(0.8 * n - 1) END AS INTEGER) AS cap
FROM mm
""")

CLEAN_SAMPLE_METADATA_SQL = r"""
WITH c AS (
  SELECT DISTINCT sample_id,
         COALESCE(upper(regexp_replace(cohort, '^\s+|\s+$', '', 'g')), 'unknown') AS cohort,
         COALESCE(disease, 'unknown') AS disease, COALESCE(organ, 'unknown') AS organ,
         COALESCE(lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')), 'unknown') AS gender,
         vital_status, age_at_diagnosis, days_to_last_followup, updated_at
  FROM tumor_samples)
SELECT * FROM c QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY updated_at DESC) = 1
"""

FREQUENCY_BINS_SQL = with_base(r"""
, wanted AS (SELECT DISTINCT gene_id FROM gene_groups),
sizes AS (SELECT cohort, COUNT(*) AS size FROM population GROUP BY 1),
per_gene AS (SELECT p.cohort, q.gene_id, COUNT(*) AS hits FROM pairs q JOIN population p USING (sample_id)
             WHERE q.gene_id IN (SELECT gene_id FROM wanted) GROUP BY 1, 2),
f AS (SELECT COALESCE(pg.hits, 0) * 1.0 / s.size AS v FROM sizes s CROSS JOIN wanted w
      LEFT JOIN per_gene pg ON pg.cohort = s.cohort AND pg.gene_id = w.gene_id),
b AS (SELECT MIN(v) AS lo, MAX(v) AS hi FROM f),
binned AS (SELECT CAST(LEAST(FLOOR(10 * (v - lo) / (hi - lo)), 9) AS INTEGER) AS bin, COUNT(*) AS c
           FROM f, b GROUP BY 1)
SELECT CAST(t.bin AS INTEGER) AS bin, lo + (hi - lo) * t.bin / 10.0 AS lower, lo + (hi - lo) * (t.bin + 1) / 10.0 AS upper,
       CAST(COALESCE(binned.c, 0) AS BIGINT) AS count
FROM (SELECT range AS bin FROM range(10)) t CROSS JOIN b LEFT JOIN binned ON binned.bin = t.bin
""")
