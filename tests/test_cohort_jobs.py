import pytest

from cohortlab.plans import cohort_jobs as J
from cohortlab.plans import cohort_sql as Q
from tests.compare import assert_same_rows
from tests.conftest import duck_views

CASES = [
    (J.build_target_matrix, Q.BUILD_TARGET_MATRIX_SQL),
    (J.group_labels, Q.GROUP_LABELS_SQL),
    (J.class_balance, Q.CLASS_BALANCE_SQL),
    (J.cohort_summary, Q.COHORT_SUMMARY_SQL),
    (J.eligible_cohorts, Q.ELIGIBLE_COHORTS_SQL),
    (J.target_frequency, Q.TARGET_FREQUENCY_SQL),
    (J.target_cohort_counts, Q.TARGET_COHORT_COUNTS_SQL),
    (J.balanced_cohorts, Q.BALANCED_COHORTS_SQL),
    (J.pool_cohorts, Q.POOL_COHORTS_SQL),
    (J.targets_by_support, Q.TARGETS_BY_SUPPORT_SQL),
    (J.gene_group_union, Q.GENE_GROUP_UNION_SQL),
    (J.component_budget, Q.COMPONENT_BUDGET_SQL),
    (J.clean_sample_metadata, Q.CLEAN_SAMPLE_METADATA_SQL),
    (J.frequency_bins, Q.FREQUENCY_BINS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, scale):
    from tests.conftest import data_dir
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_views(folder), sql)
