"""Reference SQL for the ingestion, binding, alignment, export and graph jobs (DuckDB)."""

# Current profile per sample: latest loaded_at, ties to the least values array.
CURRENT_CTE = r"""
cur AS (
  SELECT sample_id, platform, loaded_at, "values",
         CAST(len(list_filter("values", lambda x: x IS NULL)) AS INTEGER) AS n_missing
  FROM expression_profiles
  QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC, "values") = 1)
"""

KNOWN_CTE = "known AS (SELECT DISTINCT sample_id FROM tumor_samples)"

INGEST_EXPRESSION_PROFILES_SQL = "WITH " + KNOWN_CTE + "," + CURRENT_CTE + r"""
SELECT sample_id, platform, loaded_at, "values", n_missing FROM cur
WHERE sample_id IN (SELECT sample_id FROM known)
  AND len("values") = (SELECT COUNT(*) FROM genes WHERE feature_idx IS NOT NULL)
"""

PARSE_CLASSIFIER_REQUESTS_SQL = r"""
WITH req AS (
  SELECT request_id, split_seed,
         COALESCE(list_filter(list_transform(string_split(gene_ids, '-'),
                  lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), []) AS g,
         COALESCE(list_filter(list_transform(string_split(disease_acronyms, '-'),
                  lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> ''), []) AS c
  FROM classifier_requests),
kc AS (SELECT DISTINCT upper(regexp_replace(cohort, '^\s+|\s+$', '', 'g')) AS cohort
       FROM tumor_samples WHERE cohort IS NOT NULL),
gi AS (SELECT request_id, unnest(g) AS item FROM req),
gl AS (SELECT gi.request_id,
              list_sort(list(DISTINCT ge.gene_id) FILTER (WHERE ge.gene_id IS NOT NULL)) AS genes,
              list_sort(list(DISTINCT gi.item) FILTER (WHERE ge.gene_id IS NULL)) AS unknown_genes
       FROM gi LEFT JOIN genes ge ON ge.gene_id = TRY_CAST(gi.item AS BIGINT) GROUP BY gi.request_id),
ci AS (SELECT request_id, unnest(c) AS item FROM req),
cl AS (SELECT ci.request_id,
              list_sort(list(DISTINCT kc.cohort) FILTER (WHERE kc.cohort IS NOT NULL)) AS listed,
              list_sort(list(DISTINCT ci.item) FILTER (WHERE kc.cohort IS NULL)) AS unknown_cohorts
       FROM ci LEFT JOIN kc ON kc.cohort = ci.item GROUP BY ci.request_id),
allc AS (SELECT list_sort(list(cohort)) AS every FROM kc),
o AS (
  SELECT r.request_id, COALESCE(gl.genes, []) AS genes, COALESCE(gl.unknown_genes, []) AS unknown_genes,
         CASE WHEN len(r.c) = 0 THEN allc.every ELSE COALESCE(cl.listed, []) END AS cohorts,
         COALESCE(cl.unknown_cohorts, []) AS unknown_cohorts, r.split_seed
  FROM req r CROSS JOIN allc LEFT JOIN gl USING (request_id) LEFT JOIN cl USING (request_id))
SELECT request_id, genes, unknown_genes, cohorts, unknown_cohorts,
       (len(genes) > 0 AND len(unknown_genes) = 0 AND len(unknown_cohorts) = 0) AS valid, split_seed
FROM o
"""

ALIGN_MODEL_INPUTS_SQL = "WITH " + KNOWN_CTE + "," + CURRENT_CTE + r""",
cov AS (SELECT sample_id, bool_or(n_mutations_log1p IS NOT NULL) AS b FROM sample_covariates GROUP BY 1),
ids AS (SELECT sample_id FROM known UNION SELECT sample_id FROM cur UNION SELECT sample_id FROM cov)
SELECT ids.sample_id, k.sample_id IS NOT NULL AS in_samples, c.sample_id IS NOT NULL AS in_expression,
       v.sample_id IS NOT NULL AS in_covariates,
       COALESCE(k.sample_id IS NOT NULL AND c.n_missing = 0 AND v.b, FALSE) AS usable
FROM ids LEFT JOIN known k USING (sample_id) LEFT JOIN cur c USING (sample_id) LEFT JOIN cov v USING (sample_id)
"""

_ACRONYMS = ["BRX", "LAX", "LSX", "KCX", "KPX", "COX", "RDX", "PRX", "THX", "HNX", "GBX", "LGX", "OVX", "UCX",
             "SKX", "STX", "BLX", "LVX", "PAX", "SAX"]

SELECT_COVARIATES_SQL = (
    "SELECT sample_id, " + ", ".join(f"acronym_{a}" for a in _ACRONYMS) + ", n_mutations_log1p "
    "FROM sample_covariates WHERE greatest(" + ", ".join(f"acronym_{a}" for a in _ACRONYMS) + ") > 0")

_COVARIATE_COLUMNS = [f"acronym_{a}" for a in _ACRONYMS] + ["gender_female", "gender_male", "alive", "dead",
                                                            "n_mutations_log1p"]

EXPORT_RESULT_TSV_SQL = (
    "SELECT sample_id, concat_ws(chr(9), sample_id, "
    + ", ".join(f"COALESCE(format('{{:.5g}}', {c}), '')" for c in _COVARIATE_COLUMNS)
    + ") AS line FROM sample_covariates")

WIDE_MATRIX_ROUNDTRIP_SQL = "WITH " + CURRENT_CTE + r"""
SELECT sample_id, "values", CAST((SELECT MAX(len("values")) FROM cur) AS INTEGER) AS n_features
FROM cur
"""

GRAPH_NEIGHBORS_SQL = r"""
WITH seeds AS (SELECT node_key FROM graph_nodes WHERE list_contains(labels, 'Pathway')),
hop AS (SELECT src AS a, dst AS b FROM graph_edges WHERE rel_type = 'PARTICIPATES_GpPW'
        UNION SELECT dst, src FROM graph_edges WHERE rel_type = 'PARTICIPATES_GpPW')
SELECT s.node_key, n.node_key AS neighbor_key, n.identifier, n.name
FROM seeds s JOIN hop ON hop.a = s.node_key JOIN graph_nodes n ON n.node_key = hop.b
"""

INGEST_MUTATION_CALLS_SQL = r"""
WITH known AS (SELECT DISTINCT sample_id FROM tumor_samples),
calls AS (SELECT * FROM mutation_calls
          WHERE sample_id IN (SELECT sample_id FROM known) AND gene_id IN (SELECT gene_id FROM genes)
          QUALIFY ROW_NUMBER() OVER (PARTITION BY call_id ORDER BY received_at) = 1),
sp AS (SELECT lower(regexp_replace(variant_class, '^\s+|\s+$', '', 'g')) AS k,
              regexp_replace(variant_class, '^\s+|\s+$', '', 'g') AS spelling, COUNT(*) AS n FROM calls GROUP BY 1, 2),
canon AS (SELECT k, spelling FROM sp QUALIFY ROW_NUMBER() OVER (PARTITION BY k ORDER BY n DESC, spelling) = 1)
SELECT c.call_id, c.sample_id, c.gene_id, canon.spelling AS variant_class, c.protein_change, c.vaf, c.caller,
       c.called_at, c.received_at
FROM calls c JOIN canon ON canon.k = lower(regexp_replace(c.variant_class, '^\s+|\s+$', '', 'g'))
"""
