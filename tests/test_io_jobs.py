import pytest
from tests.conftest import data_dir


def test_unknown_cohort_is_an_error(spark):
    from cohortlab.operators.alignment import select_covariates
    cov = spark.read.parquet(data_dir("sf0.01") + "/sample_covariates.parquet")
    with pytest.raises(ValueError):
        select_covariates(cov, cohorts=["AX"])
    narrowed = select_covariates(cov, cohorts=["brx"])
    assert narrowed.count() == cov.where("acronym_BRX > 0").count()
