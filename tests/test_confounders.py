import numpy as np
import pytest
from cohortlab.plans import cohort_jobs
from cohortlab.plans import feature_jobs as J
from tests.conftest import data_dir

SCHEMA = "scope string, values array<double>, attributes map<string,string>"


def expected_shares(x, values, k):
    """Shares by their definition, from the singular vectors of the standardized rows."""
    sd = x.std(0)
    z = np.where(sd > 1e-9, (x - x.mean(0)) / np.where(sd > 1e-9, sd, 1), 0)
    left, size, _ = np.linalg.svd(z, full_matrices=False)
    rows = [i for i, v in enumerate(values) if v is not None]
    scores = (left * size)[rows][:, :min(k, len(x) - 1, x.shape[1])]
    labels = np.array([values[i] for i in rows])
    between = sum((labels == v).sum() * (scores[labels == v].mean(0) - scores.mean(0)) ** 2 for v in set(labels))
    return len(rows), between / ((scores - scores.mean(0)) ** 2).sum(0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_confounders_of_the_tables(spark, scale):
    folder = data_dir(scale)
    found = {(r["scope"], r["attribute"], r["component"]): r for r in J.component_confounders(spark, folder).collect()}
    ctx = J.Context(spark, folder)
    samples = ctx.complete.select("sample_id", "values").join(ctx.t.tumor_samples.dropDuplicates(["sample_id"]),
                                                              "sample_id").collect()
    clean = lambda v: None if v is None else v.strip().lower()
    allowed = {r["cohort"] for r in cohort_jobs.balanced_cohorts(spark, folder).where("balanced").collect()} | {"BRX"}
    cohorts = [clean(r["cohort"]) for r in samples]
    large = {c for c in allowed if cohorts.count(c.lower()) > 10}
    assert {k[0] for k in found} == ({"ALL"} | large if samples else set())
    for scope, attribute in {k[:2] for k in found}:
        rows = [r for r, c in zip(samples, cohorts) if scope == "ALL" or c == scope.lower()]
        n, expected = expected_shares(np.array([r["values"] for r in rows]), [clean(r[attribute]) for r in rows], 10)
        for k, share in enumerate(expected):
            got = found[scope, attribute, k + 1]
            assert got["n"] == n and got["share"] == pytest.approx(share, abs=1e-5)
