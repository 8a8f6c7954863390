import numpy as np
import pytest
from cohortlab.plans import model_jobs as J
from cohortlab.plans.context import Context
from tests.conftest import data_dir


def frame(spark, x, y, w, parts=1):
    return spark.createDataFrame([([float(v) for v in a], int(b), float(c)) for a, b, c in zip(x, y, w)],
                                 "x array<double>, status int, weight double").repartition(parts)


def objective(solution, x, y, w):
    return solution[1:] @ solution[1:] / 2 + w @ np.maximum(1 - (2 * y - 1) * (x @ solution[1:] + solution[0]), 0)


def test_the_registered_model_is_proved_optimal(spark):
    des = J.design(Context(spark, data_dir("sf0.01")), with_covariates=False)
    model = J.M.fit_linear_svm(J._train(des).persist())
    assert model.params["duality_gap"] < 1e-6
