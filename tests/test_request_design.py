import numpy as np
import pytest

from cohortlab.plans import classifier as C


def test_requests_get_scores_from_components_of_their_own_cohorts(spark, monkeypatch):
    monkeypatch.setattr(C, "_REDUCER_VALUES", 1)  # every set of cohorts is sent on its own
    rng = np.random.default_rng(5)
    cohort = np.array(["A", "B", "C"])[np.arange(60) % 3]
    values = rng.normal(size=(60, 5)) * [4, 2, 1, 1, 0] + 3
    age = rng.normal(size=60)
    profiles = spark.createDataFrame([(f"s{i:02d}", str(c), [float(x) for x in v]) for i, (c, v)
                                      in enumerate(zip(cohort, values))], "sample_id string, cohort string, values array<double>")
    covariates = spark.createDataFrame([(f"s{i:02d}", float(a)) for i, a in enumerate(age)], "sample_id string, age double")
    cohorts = {1: ["A", "B"], 2: ["C"], 3: ["A", "B"], 4: ["unknown"]}
    members = spark.createDataFrame(
        [(req, f"s{i:02d}", i % 2, "train", i % 3) for req, cs in cohorts.items() for i in range(60) if cohort[i] in cs],
        "request_id bigint, sample_id string, status int, partition string, fold int")
    rows, n_scores = C.design_rows(members, profiles, covariates, profiles, cohorts, {1: 2, 2: 3, 3: 2}, ["age"])
    assert n_scores == {1: 2, 2: 3, 3: 2}
    found = {(r["group"], r["sample_id"]): r for r in rows.collect()}
    assert len(found) == rows.count() == 40 + 20 + 40
    for req, k in n_scores.items():
        own = np.flatnonzero(np.isin(cohort, cohorts[req]))
        z = values[own] - values[own].mean(axis=0)
        z[:, :4] /= z[:, :4].std(axis=0)
        z[:, 4] = 0
        u, s, _ = np.linalg.svd(z, full_matrices=False)
        x = np.array([found[str(req), f"s{i:02d}"]["x"] for i in own])
        assert np.abs(x[:, :k]) == pytest.approx(np.abs(u[:, :k] * s[:k]), abs=1e-6)
        assert x[:, k] == pytest.approx((age[own] - age[own].mean()) / age[own].std())
        assert [found[str(req), f"s{i:02d}"]["status"] for i in own] == list(own % 2)


def test_cohorts_always_used_together_are_summed_as_one(spark):
    assert C.summed_together([("A", "B"), ("A", "B", "C")]) == {"A": "A", "B": "A", "C": "C"}
    x = np.random.default_rng(1).normal(size=(60, 4))
    profiles = spark.createDataFrame([("ABCD"[i % 4], v.tolist()) for i, v in enumerate(x)],
                                     "cohort string, values array<double>")
    found = {r["key"]: r for r in C.cohort_set_reducers(profiles, {0: (("A", "B"), 2), 1: (("A", "B", "C"), 2)}).collect()}
    at = np.arange(60) % 4
    assert np.allclose(found[0]["mean"], x[at < 2].mean(axis=0)) and np.allclose(found[1]["sd"], x[at < 3].std(axis=0))
