import numpy as np
import pytest
from cohortlab.operators.batch_logistic import ModelSpec, fit_many

SCHEMA = "sample_id string, status int, fold int, values array<double>"


def frame(spark, status, fold, values):
    return spark.createDataFrame([(f"s{k:03d}", int(s), int(f), [float(x) for x in v])
                                  for k, (s, f, v) in enumerate(zip(status, fold, values))], SCHEMA).repartition(4)


def standardized_components(values):
    """By singular values: all scores of the rows, each with variance 1."""
    z = values - values.mean(axis=0)
    z = z[:, z.std(axis=0) > 1e-9] / z.std(axis=0)[z.std(axis=0) > 1e-9]
    u, s, _ = np.linalg.svd(z, full_matrices=False)
    return u[:, s > 1e-6] * np.sqrt(len(z))


def test_large_groups_of_few_features_are_fitted_in_one_task(spark):
    rows = spark.range(25_000).selectExpr("'a' AS group", "CAST(id % 3 AS int) AS fold", "CAST(id % 2 AS int) AS status",
                                          "array(CAST(id % 7 + id % 2 AS double)) AS x")
    fits = fit_many(rows, [ModelSpec(0, "a", -1, 0.1, 0.0, np.array([True]))], max_iter=50)
    assert fits.aurocs[0, "train"][1] == 25_000 and 0.5 < fits.aurocs[0, "train"][0] < 1
