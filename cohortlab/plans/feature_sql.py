"""Reference SQL for the feature jobs (DuckDB)."""

from cohortlab.plans.io_sql import CURRENT_CTE, KNOWN_CTE

PROFILES_CTES = "WITH " + KNOWN_CTE + "," + CURRENT_CTE + r""",
prof AS (SELECT * FROM cur WHERE sample_id IN (SELECT sample_id FROM known)),
long AS (SELECT sample_id, CAST(idx - 1 AS INTEGER) AS feature_idx, v
         FROM (SELECT sample_id, generate_subscripts("values", 1) AS idx, unnest("values") AS v FROM prof)
         WHERE v IS NOT NULL)
"""

FEATURE_STATISTICS_SQL = PROFILES_CTES + r""",
med AS (SELECT feature_idx, median(v) AS m, COUNT(v) AS n, AVG(v) AS mean, var_pop(v) AS variance
        FROM long GROUP BY 1),
mad AS (SELECT l.feature_idx, median(abs(l.v - med.m)) / 0.6744897501960817 AS mad
        FROM long l JOIN med USING (feature_idx) GROUP BY 1)
SELECT g.feature_idx, g.gene_id, g.symbol, CAST(COALESCE(med.n, 0) AS BIGINT) AS n, med.mean, med.variance, mad.mad
FROM genes g LEFT JOIN med USING (feature_idx) LEFT JOIN mad USING (feature_idx)
WHERE g.feature_idx IS NOT NULL
"""

STANDARDIZE_FEATURES_SQL = PROFILES_CTES + r""",
st AS (SELECT feature_idx, AVG(v) AS m, sqrt(var_pop(v)) AS s FROM long GROUP BY 1),
pos AS (SELECT sample_id, CAST(generate_subscripts("values", 1) - 1 AS INTEGER) AS feature_idx,
               unnest("values") AS v FROM prof),
z AS (SELECT p.sample_id, p.feature_idx,
             CASE WHEN p.v IS NULL THEN NULL WHEN st.s = 0 THEN 0.0 ELSE (p.v - st.m) / st.s END AS z
      FROM pos p LEFT JOIN st USING (feature_idx))
SELECT sample_id, list(z ORDER BY feature_idx) AS "values" FROM z GROUP BY sample_id
"""

SELECT_TOP_MAD_FEATURES_SQL = PROFILES_CTES + r""",
med AS (SELECT feature_idx, median(v) AS m FROM long GROUP BY 1),
mad AS (SELECT l.feature_idx, median(abs(l.v - med.m)) / 0.6744897501960817 AS mad
        FROM long l JOIN med USING (feature_idx) GROUP BY 1),
f AS (SELECT g.feature_idx, g.gene_id, mad.mad FROM genes g LEFT JOIN mad USING (feature_idx)
      WHERE g.feature_idx IS NOT NULL),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY mad DESC NULLS LAST, feature_idx DESC) AS INTEGER) AS rank FROM f)
SELECT feature_idx, gene_id, mad, rank, rank <= 500 AS selected FROM r
"""

EXPRESSION_LONG_SQL = PROFILES_CTES + r"""
SELECT l.sample_id, g.gene_id, g.symbol, l.v AS value FROM long l JOIN genes g ON g.feature_idx = l.feature_idx
"""

_GROUPED_LONG = r""",
gg AS (SELECT DISTINCT gg.gene_id, g.feature_idx FROM gene_groups gg JOIN genes g ON g.gene_id = gg.gene_id
       WHERE g.feature_idx IS NOT NULL),
gl AS (SELECT l.sample_id, gg.gene_id, l.v FROM long l JOIN gg USING (feature_idx))
"""

FEATURE_CORRELATIONS_SQL = PROFILES_CTES + _GROUPED_LONG + r""",
pr AS (SELECT a.gene_id AS gene_a, b.gene_id AS gene_b, a.v AS x, b.v AS y
       FROM gl a JOIN gl b ON a.sample_id = b.sample_id)
SELECT gene_a, gene_b, CAST(COUNT(*) AS BIGINT) AS n,
       CASE WHEN COUNT(*) < 2 OR var_pop(x) <= 1e-12 OR var_pop(y) <= 1e-12 THEN NULL
            WHEN gene_a = gene_b THEN 1.0 ELSE corr(x, y) END AS r
FROM pr GROUP BY gene_a, gene_b
"""

EXPRESSION_DENSITY_SQL = PROFILES_CTES + _GROUPED_LONG + r""",
pairs AS (SELECT DISTINCT sample_id, gene_id FROM mutation_calls),
st AS (SELECT gl.gene_id, gl.v, CAST(CASE WHEN p.sample_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS status
       FROM gl LEFT JOIN pairs p ON p.sample_id = gl.sample_id AND p.gene_id = gl.gene_id),
grp AS (SELECT gene_id, status, COUNT(v) AS n, stddev_samp(v) AS sd FROM st GROUP BY 1, 2),
rng AS (SELECT gene_id, MIN(v) AS lo, MAX(v) AS hi FROM st GROUP BY 1),
pts AS (SELECT grp.gene_id, grp.status, CAST(p.point AS INTEGER) AS point,
               rng.lo + (rng.hi - rng.lo) * p.point / 100.0 AS x, grp.sd * pow(grp.n, -0.2) AS h
        FROM grp JOIN rng USING (gene_id) CROSS JOIN (SELECT range AS point FROM range(101)) p
        WHERE grp.n >= 2 AND grp.sd > 0)
SELECT pts.gene_id, pts.status, pts.point, pts.x,
       AVG(exp(-((pts.x - st.v) / pts.h) * ((pts.x - st.v) / pts.h) / 2)) / (pts.h * sqrt(2 * pi())) AS density
FROM pts JOIN st ON st.gene_id = pts.gene_id AND st.status = pts.status
GROUP BY pts.gene_id, pts.status, pts.point, pts.x, pts.h
"""
