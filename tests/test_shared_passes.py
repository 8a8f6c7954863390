import numpy as np
import pytest

from cohortlab.operators import shared_passes as SP
from cohortlab.plans import model_jobs as J
from cohortlab.plans.context import Context
from tests.conftest import data_dir


def test_all_models_are_optimal_after_shared_passes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((240, 6))
    y = (x[:, 0] - 0.5 * x[:, 1] + rng.standard_normal(240) > 0.4).astype(int)
    fold = np.arange(240) % 3
    rows = spark.createDataFrame([(int(f), int(c), v.tolist()) for f, c, v in zip(fold, y, x)],
                                 "fold int, status int, x array<double>").persist()
    models = [SP.FoldModel(f, alpha, l1) for f in range(3) for alpha in (0.001, 0.1) for l1 in (0.0, 0.5, 1.0)]
    passes = []
    sums = SP._sums
    monkeypatch.setattr(SP, "_sums", lambda blocks, points, *rest: passes.append(len(points)) or sums(blocks, points, *rest))
    found = SP.fit_on_folds(rows, models, tol=1e-12)
    assert passes[0] == len(models) and len(passes) < 100
    for model, (b0, *b) in zip(models, found):
        use, b = fold != model.holdout, np.array(b)
        w = np.where(y[use] == 1, 0.5 / y[use].sum(), 0.5 / (1 - y[use]).sum())
        wrong = w * (1 / (1 + np.exp(-(x[use] @ b + b0))) - y[use])
        slope, lasso = wrong @ x[use] + model.alpha * (1 - model.l1_ratio) * b, model.alpha * model.l1_ratio
        assert abs(wrong.sum()) < 1e-5
        assert np.where(b != 0, np.abs(slope + lasso * np.sign(b)), np.maximum(np.abs(slope) - lasso, 0)).max() < 1e-5
    scores = SP.held_out_scores(rows, models, found).collect()
    assert len(scores) == 240 * 6
    assert sorted(r["decision_function"] for r in scores if r["model"] == 7) == pytest.approx(
        sorted(x[fold == 1] @ found[7, 1:] + found[7, 0]))


def test_models_of_one_class_have_no_coefficients(spark):
    rows = spark.createDataFrame([(0, 1, [1.0]), (1, 0, [2.0]), (1, 0, [3.0])], "fold int, status int, x array<double>")
    assert SP.fit_on_folds(rows, [SP.FoldModel(0, 0.1, 0.5), SP.FoldModel(1, 0.1, 0.5)]).tolist() == [[0, 0], [0, 0]]


def test_design_finds_the_current_profiles_once(spark):
    ctx = Context(spark, data_dir("sf0.001"))
    J.design(ctx)
    assert ctx.profiles.storageLevel.useMemory
