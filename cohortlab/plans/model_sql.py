"""Reference SQL for the split and baseline-metric jobs (DuckDB).

Splits order rows by md5('purpose:seed:sample_id') exactly as the Spark jobs do,
so the statements state which rows each job picks, quotas included.
"""

from cohortlab.plans.cohort_sql import BASE_CTES
from cohortlab.plans.io_sql import CURRENT_CTE

_MODEL_CTES = "WITH " + BASE_CTES + "," + CURRENT_CTE + r""",
lab AS (
  SELECT c.sample_id, l.status,
         COALESCE(co.cohort, 'unknown') || '_' || CAST(l.status AS VARCHAR) AS stratum
  FROM cur c JOIN known k USING (sample_id)
  JOIN labels l ON l.sample_id = c.sample_id AND l.group_name = 'suppressors'
  LEFT JOIN cohorts co ON co.sample_id = c.sample_id
  WHERE c.n_missing = 0),
st AS (SELECT stratum, COUNT(*) AS c FROM lab GROUP BY 1),
tot AS (SELECT SUM(c) AS n, (SUM(c) + 9) // 10 AS t FROM st),
q0 AS (SELECT stratum, (t * c) // n AS base, (t * c) % n AS rem FROM st, tot),
q AS (SELECT stratum, base + CASE WHEN ROW_NUMBER() OVER (ORDER BY rem DESC, stratum)
                                   <= (SELECT t FROM tot) - (SELECT SUM(base) FROM q0) THEN 1 ELSE 0 END AS quota
      FROM q0),
split AS (
  SELECT r.sample_id, r.stratum, r.status, CASE WHEN r.pos <= q.quota THEN 'test' ELSE 'train' END AS partition
  FROM (SELECT lab.*, ROW_NUMBER() OVER (PARTITION BY stratum ORDER BY md5('split:0:' || sample_id), sample_id) AS pos
        FROM lab) r JOIN q USING (stratum)),
train AS (SELECT sample_id, status FROM split WHERE partition = 'train')
"""

STRATIFIED_SPLIT_SQL = _MODEL_CTES + "SELECT sample_id, stratum, status, partition FROM split"

STRATIFIED_FOLDS_SQL = _MODEL_CTES + r"""
SELECT sample_id, status,
       CAST((ROW_NUMBER() OVER (PARTITION BY status ORDER BY md5('folds:0:' || sample_id), sample_id) - 1) % 3
            AS INTEGER) AS fold
FROM train
"""

BALANCED_WEIGHTS_SQL = _MODEL_CTES + r"""
SELECT sample_id, status, COUNT(*) OVER () / (2.0 * COUNT(*) OVER (PARTITION BY status)) AS weight FROM train
"""

REPEATED_SPLITS_SQL = _MODEL_CTES + r""",
sc AS (SELECT status, COUNT(*) AS c FROM lab GROUP BY 1),
rt AS (SELECT SUM(c) AS n, (SUM(c) + 9) // 10 AS t FROM sc),
r0 AS (SELECT status, (t * c) // n AS base, (t * c) % n AS rem FROM sc, rt),
rq AS (SELECT status, base + CASE WHEN ROW_NUMBER() OVER (ORDER BY rem DESC, CAST(status AS VARCHAR))
                                   <= (SELECT t FROM rt) - (SELECT SUM(base) FROM r0) THEN 1 ELSE 0 END AS quota
       FROM r0),
rep AS (SELECT CAST(range AS INTEGER) AS repeat FROM range(100)),
ranked AS (SELECT rep.repeat, lab.sample_id, lab.status,
                  ROW_NUMBER() OVER (PARTITION BY rep.repeat, lab.status
                                     ORDER BY md5('repeat:0:' || CAST(rep.repeat AS VARCHAR) || ':' || lab.sample_id),
                                              lab.sample_id) AS pos
           FROM lab CROSS JOIN rep)
SELECT repeat, sample_id, status, CASE WHEN pos <= quota THEN 'test' ELSE 'train' END AS partition
FROM ranked JOIN rq USING (status)
"""

HOLDOUT_SPLIT_SQL = "WITH " + BASE_CTES + "," + CURRENT_CTE + r""",
p AS (SELECT sample_id FROM cur WHERE sample_id IN (SELECT sample_id FROM known)),
r AS (SELECT sample_id, ROW_NUMBER() OVER (ORDER BY md5('holdout:0:' || sample_id), sample_id) AS pos FROM p)
SELECT sample_id, CASE WHEN pos <= (SELECT (COUNT(*) + 9) // 10 FROM p) THEN 'test' ELSE 'train' END AS partition FROM r
"""

STRATIFIED_SAMPLE_SQL = "WITH " + BASE_CTES + r""",
s AS (SELECT sample_id, COALESCE(cohort, 'unknown') AS cohort FROM cohorts),
c AS (SELECT cohort, GREATEST(1, (COUNT(*) + 5) // 10) AS quota FROM s GROUP BY 1),
r AS (SELECT s.*, ROW_NUMBER() OVER (PARTITION BY cohort ORDER BY md5('sample:0:' || sample_id), sample_id) AS pos
      FROM s)
SELECT r.sample_id, r.cohort FROM r JOIN c USING (cohort) WHERE r.pos <= c.quota
"""

_BASELINE_CTES = "WITH " + BASE_CTES + r""",
rows AS (SELECT l.group_name, l.sample_id, l.status, c.n_mutations_log1p AS score
         FROM labels l JOIN sample_covariates c ON c.sample_id = l.sample_id
         WHERE c.n_mutations_log1p IS NOT NULL),
pts AS (SELECT group_name, score AS threshold, SUM(status) AS pos, SUM(1 - status) AS neg FROM rows GROUP BY 1, 2),
cum AS (
  SELECT *, SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
         ROW_NUMBER() OVER (PARTITION BY group_name ORDER BY threshold DESC) AS idx,
         SUM(pos) OVER (PARTITION BY group_name) AS "P", SUM(neg) OVER (PARTITION BY group_name) AS "N",
         COUNT(*) OVER (PARTITION BY group_name) AS last,
         LEAD(pos) OVER (PARTITION BY group_name ORDER BY threshold DESC) AS npos,
         LEAD(neg) OVER (PARTITION BY group_name ORDER BY threshold DESC) AS nneg
  FROM pts WINDOW w AS (PARTITION BY group_name ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING))
"""

ROC_CURVE_SQL = _BASELINE_CTES + r""",
roc AS (
  SELECT group_name, threshold, CASE WHEN "N" > 0 THEN fp * 1.0 / "N" END AS fpr,
         CASE WHEN "P" > 0 THEN tp * 1.0 / "P" END AS tpr
  FROM cum WHERE idx = 1 OR idx = last OR NOT (npos = pos AND nneg = neg) OR npos IS NULL
  UNION ALL
  SELECT DISTINCT group_name, NULL, CASE WHEN "N" > 0 THEN 0.0 END, CASE WHEN "P" > 0 THEN 0.0 END FROM cum)
SELECT group_name, threshold, fpr, tpr FROM roc
"""

AUPRC_SQL = _BASELINE_CTES + r""",
pr AS (SELECT *, tp * 1.0 / (tp + fp) AS prec FROM cum),
pr2 AS (SELECT *, COALESCE(LAG(prec) OVER (PARTITION BY group_name ORDER BY threshold DESC), 1.0) AS pprec FROM pr)
SELECT group_name,
       CASE WHEN MAX("P") > 0 THEN SUM(pos * 1.0 / "P" * (prec + pprec) / 2) END AS auprc_trapezoid,
       CASE WHEN MAX("P") > 0 THEN SUM(pos * 1.0 / "P" * prec) END AS average_precision
FROM pr2 GROUP BY group_name
"""

_CONFUSION_CTES = "WITH " + BASE_CTES + r""",
rows AS (SELECT l.group_name, l.sample_id, l.status, c.n_mutations_log1p AS score
         FROM labels l JOIN sample_covariates c ON c.sample_id = l.sample_id
         WHERE c.n_mutations_log1p IS NOT NULL),
th AS (SELECT group_name, quantile_disc(score, 0.5) AS t FROM rows GROUP BY 1),
cnt AS (SELECT r.group_name,
               SUM(CASE WHEN status = 1 AND score >= t THEN 1 ELSE 0 END) AS tp,
               SUM(CASE WHEN status = 1 AND score < t THEN 1 ELSE 0 END) AS fn,
               SUM(CASE WHEN status = 0 AND score >= t THEN 1 ELSE 0 END) AS fp,
               SUM(CASE WHEN status = 0 AND score < t THEN 1 ELSE 0 END) AS tn
        FROM rows r JOIN th USING (group_name) GROUP BY 1)
"""

CONFUSION_MATRIX_SQL = _CONFUSION_CTES + r"""
SELECT group_name, 1 AS truth, 1 AS predicted, CAST(tp AS BIGINT) AS n FROM cnt
UNION ALL SELECT group_name, 1, 0, CAST(fn AS BIGINT) FROM cnt
UNION ALL SELECT group_name, 0, 1, CAST(fp AS BIGINT) FROM cnt
UNION ALL SELECT group_name, 0, 0, CAST(tn AS BIGINT) FROM cnt
"""

THRESHOLD_METRICS_SQL = _CONFUSION_CTES + r"""
SELECT group_name,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       (tp + tn) * 1.0 / (tp + tn + fp + fn) AS accuracy,
       (CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) END + CASE WHEN tn + fp > 0 THEN tn * 1.0 / (tn + fp) END) / 2
         AS balanced_accuracy,
       CASE WHEN tp + fp > 0 THEN tp * 1.0 / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) END AS recall
FROM cnt
"""

ROC_AT_FPR_SQL = ROC_CURVE_SQL.replace("SELECT group_name, threshold, fpr, tpr FROM roc", r"""
, probes AS (SELECT CAST(unnest([0.01, 0.05, 0.1, 0.2, 0.5]) AS DOUBLE) AS probe),
hit AS (SELECT r.group_name, p.probe, r.fpr, r.tpr FROM roc r JOIN probes p ON r.fpr >= p.probe),
first_hit AS (SELECT group_name, probe, MIN(fpr) AS fpr_at FROM hit GROUP BY 1, 2)
SELECT h.group_name, h.probe, a.fpr_at, MIN(h.tpr) AS tpr_low, MAX(h.tpr) AS tpr_high
FROM hit h JOIN first_hit a ON a.group_name = h.group_name AND a.probe = h.probe AND h.fpr = a.fpr_at
GROUP BY h.group_name, h.probe, a.fpr_at
""")
