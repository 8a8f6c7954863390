import numpy as np
import pytest

from cohortlab.operators import metrics as MT
from cohortlab.operators import splits as SP
from cohortlab.operators.models import LinearModel
from cohortlab.plans import model_jobs as J
from cohortlab.plans import model_sql as Q
from cohortlab.plans.context import Context
from cohortlab.sources.model_store import load_model, save_model
from cohortlab.streaming.scoring import score_profile_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

CASES = [
    (J.stratified_split, Q.STRATIFIED_SPLIT_SQL),
    (J.stratified_folds, Q.STRATIFIED_FOLDS_SQL),
    (J.balanced_weights, Q.BALANCED_WEIGHTS_SQL),
    (J.repeated_splits, Q.REPEATED_SPLITS_SQL),
    (J.holdout_split, Q.HOLDOUT_SPLIT_SQL),
    (J.stratified_sample, Q.STRATIFIED_SAMPLE_SQL),
    (J.roc_curve, Q.ROC_CURVE_SQL),
    (J.auprc, Q.AUPRC_SQL),
    (J.confusion_matrix, Q.CONFUSION_MATRIX_SQL),
    (J.threshold_metrics, Q.THRESHOLD_METRICS_SQL),
    (J.roc_at_fpr, Q.ROC_AT_FPR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_views(folder), sql, digits=9)


def test_auroc_hand_cases(spark):
    df = spark.createDataFrame([("g", 0, 0.1), ("g", 0, 0.4), ("g", 1, 0.4), ("g", 1, 0.8),
                                ("flat", 0, 0.5), ("flat", 1, 0.5), ("one", 1, 0.3), ("one", 1, 0.9)],
                               "grp string, status int, score double")
    got = {r["grp"]: r["auroc"] for r in MT.auroc(df, ["grp"]).collect()}
    assert got["g"] == pytest.approx(0.875)
    assert got["flat"] == pytest.approx(0.5)
    assert got["one"] is None


def test_quota_rules():
    assert SP.largest_remainder({"a": 1, "b": 1, "c": 1}, 2) == {"a": 1, "b": 1, "c": 0}
    assert SP.ceil_share(109, 0.1) == 11 and SP.ceil_share(110, 0.1) == 11
    w = {1: 2, 0: 8}
    n = sum(w.values())
    assert [n / (2 * w[c]) for c in (0, 1)] == [0.625, 2.5]


def test_splits_do_not_depend_on_partitioning(spark):
    rows = [(f"s{i:04d}", f"C{i % 3}_{int(i % 7 == 0)}", int(i % 7 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "sample_id string, stratum string, status int")
    a = {r["sample_id"]: r["partition"] for r in SP.stratified_split(df.repartition(1)).collect()}
    b = {r["sample_id"]: r["partition"] for r in SP.stratified_split(df.repartition(13)).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == 40


def _kkt_logistic(x, y, w, coef, b0, alpha, l1):
    p = 1 / (1 + np.exp(-(x @ coef + b0)))
    g = (w * (p - y)) @ x / w.sum() + alpha * (1 - l1) * coef
    g0 = (w * (p - y)).sum() / w.sum()
    lam = alpha * l1
    nz = coef != 0
    viol = np.concatenate([np.abs(g[nz] + lam * np.sign(coef[nz])), np.maximum(np.abs(g[~nz]) - lam, 0)])
    return max(viol.max(initial=0), abs(g0))


def test_fit_logistic_is_optimal_for_features_built_from_the_tables(spark):
    folder = data_dir("sf0.01")
    ctx = Context(spark, folder)
    split = {r["sample_id"]: r for r in J.stratified_split(spark, folder).collect()}
    profiles = {r["sample_id"]: r["values"] for r in ctx.complete.collect()}
    covariates = {r["sample_id"]: r for r in ctx.t.sample_covariates.collect()}
    names = [c for c in ctx.t.sample_covariates.columns if c.startswith("acronym_")] + ["n_mutations_log1p"]
    ids = [i for i, r in split.items() if r["partition"] == "train"]
    raw = np.array([[*profiles[i], *(covariates[i][c] if i in covariates else None for c in names)] for i in ids],
                   dtype=float)
    mean, sd = np.nanmean(raw, axis=0), np.nanstd(raw, axis=0)
    x = np.nan_to_num((raw - mean) / np.where(sd > 0, sd, np.inf))
    genes = {r["feature_idx"]: str(r["gene_id"]) for r in ctx.t.genes.collect() if r["feature_idx"] is not None}
    features = [genes.get(k, f"feature_{k}") for k in range(x.shape[1] - len(names))] + names
    weights = {r["feature"]: r["weight"] for r in J.fit_logistic(spark, folder).collect()}
    assert set(weights) == {*features, "intercept"}
    y = np.array([split[i]["status"] for i in ids], dtype=float)
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    assert _kkt_logistic(x, y, w, np.array([weights[f] for f in features]), weights["intercept"], 0.1, 0.15) < 1e-6


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_labelled_sample_is_scored(spark, scale):
    folder = data_dir(scale)
    ctx = Context(spark, folder)
    des = J.design(ctx)
    model = LinearModel(0.5, np.linspace(-1, 1, len(des.names)))
    found = {r["sample_id"]: r for r in score_profile_stream(ctx, des, model).collect()}
    expected = {r["sample_id"]: r for r in J._score_rows(des.rows, model).collect()}
    assert set(found) == set(expected) == {r["sample_id"] for r in J.stratified_split(spark, folder).collect()}
    assert all(found[i]["decision_function"] == pytest.approx(expected[i]["decision_function"]) for i in expected)


def test_one_class_groups_have_an_origin_and_no_precision(spark):
    rows = spark.createDataFrame([("neg", 0, 0.1), ("neg", 0, 0.4), ("pos", 1, 0.3)], "g string, status int, score double")
    points = {(r["g"], r["threshold"]): (r["fpr"], r["tpr"]) for r in MT.roc_curve(rows, ["g"]).collect()}
    assert points["neg", None] == points["pos", None] == (0.0, 0.0)
    assert points["neg", 0.1] == (1.0, None) and points["pos", 0.3] == (None, 1.0)
    areas = {r["g"]: (r["auprc_trapezoid"], r["average_precision"]) for r in MT.auprc(rows, ["g"]).collect()}
    assert areas == {"neg": (None, None), "pos": (1.0, 1.0)}


def test_another_session_loads_the_last_model_of_a_key(spark, tmp_path):
    folder, key = str(tmp_path / "models"), "a key/with: signs %"
    with pytest.raises(KeyError):
        load_model(spark, folder, key)
    for intercept in (1.0, 2.0):
        save_model(spark, folder, key, LinearModel(intercept, np.array([0.1, -1e-300]), {"alpha": 0.1}), ["a", "b"])
    model, names = load_model(spark.newSession(), folder, key)
    assert (model.intercept, model.coef.tolist(), model.params, names) == (2.0, [0.1, -1e-300], {"alpha": 0.1}, ["a", "b"])


def test_lasso_meets_optimality(spark):
    from cohortlab.operators import models as M
    ctx = Context(spark, data_dir("sf0.01"))
    des = J.design(ctx, with_covariates=False)
    rows = des.rows.where("partition = 'train'").collect()
    x = np.array([r["x"] for r in rows])
    y = np.array([r["status"] for r in rows], dtype=float)
    model = M.fit_lasso(spark.createDataFrame([(r["x"], r["status"]) for r in rows], "x array<double>, status int"),
                        0.01)
    r = y - model.intercept - x @ model.coef
    g = -(r @ x) / len(y)
    nz = model.coef != 0
    assert abs(r.mean()) < 1e-6
    assert np.all(np.abs(g[nz] + 0.01 * np.sign(model.coef[nz])) < 1e-5)
    assert np.all(np.abs(g[~nz]) <= 0.01 + 1e-5)


def test_search_and_scores(spark):
    folder = data_dir("sf0.01")
    ctx = Context(spark, folder)
    result, des = J.search(ctx)
    folds = result.fold_scores.collect()
    assert len(folds) == 16 * 3
    best = {r["candidate_id"] for r in folds if r["is_best"]}
    assert len(best) == 1
    means = {}
    for r in folds:
        s, n = means.get(r["candidate_id"], (0.0, 0))
        means[r["candidate_id"]] = (s + (r["score"] or 0) * r["n_test"], n + r["n_test"])
    ranked = sorted(means, key=lambda c: (-means[c][0] / means[c][1], c))
    assert ranked[0] in best
    summary = J.summarize_search(result.fold_scores).collect()
    assert len(summary) == 16 and len({r["edge_status"] for r in summary}) == 1
    scores = J._score_rows(des.rows, result.model).collect()
    top = J.top_negatives(spark.createDataFrame(scores), 10).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    floor = min(r["decision_function"] for r in top)
    outside = [r for r in scores if r["status"] == 0 and r["sample_id"] not in {t["sample_id"] for t in top}]
    assert all(r["decision_function"] <= floor for r in outside)
    by_dec = sorted(scores, key=lambda r: r["decision_function"])
    assert all(a["probability"] <= b["probability"] for a, b in zip(by_dec, by_dec[1:]))


def test_back_projection_hand_case():
    loadings = np.array([[0.6, 0.8], [0.8, -0.6]]).T
    assert np.allclose(J.back_project(loadings, np.array([2.0, 1.0])), [2.0, 1.0])
