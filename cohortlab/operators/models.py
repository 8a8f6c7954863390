"""Classifier fitting, scoring and search.

Single fits use MLlib estimators, whose optimizers sum gradients over the
partitions in the JVM; only coefficient-sized vectors reach the driver. Fitted
linear models are kept as plain coefficient tables and applied with higher-order
array functions (a dot product inside whole-stage code generation), so scoring
never calls back into Python.

Objectives (weights w normalized by their sum, b the coefficients without the
unpenalized intercept):
* logistic:  sum(w * logloss) / sum(w) + alpha * (l1 * |b|_1 + (1 - l1) / 2 * |b|^2)
* lasso:     sum((y - b0 - x.b)^2) / (2n) + alpha * |b|_1
* linear SVM: 0.5 * |b|^2 + C * sum(w * hinge), by `hinge.fit_hinge`
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import metrics as MT
from cohortlab.operators.hinge import fit_hinge
from cohortlab.operators.shared_passes import FoldModel, fit_on_folds, held_out_scores
from cohortlab.operators.splits import balanced_weights


@dataclass
class LinearModel:
    intercept: float
    coef: np.ndarray
    params: dict = field(default_factory=dict)

    def decision(self, features: str = "x") -> Column:
        """b0 + x . b as a JVM expression over an array<double> column."""
        return linear_decision(F.col(features), self.coef, self.intercept)


def linear_decision(x: Column, coef, intercept: float) -> Column:
    w = F.lit([float(v) for v in coef])
    return F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v) + F.lit(
        float(intercept))


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def _vectors(df: DataFrame, features: str) -> DataFrame:
    return df.withColumn("_features", array_to_vector(F.col(features)))


ROWS_PER_FIT_PARTITION = 20_000


def sized_for_fitting(df: DataFrame, rows_per_partition: int = ROWS_PER_FIT_PARTITION) -> DataFrame:
    """Repartition training rows to about `rows_per_partition` rows per task.

    Iterative optimizers run one job per iteration; a partition count that follows
    the data keeps every task busy on large inputs without paying for empty tasks
    on small ones.
    """
    n = df.count()
    parts = max(1, -(-n // rows_per_partition))
    return df.repartition(parts)


def fit_logistic(df: DataFrame, alpha: float, l1_ratio: float, features: str = "x", label: str = "status",
                 weight: str | None = "weight", max_iter: int = 1000, tol: float = 1e-10) -> LinearModel:
    """Weighted elastic-net logistic regression without feature standardization."""
    lr = LogisticRegression(featuresCol="_features", labelCol=label, regParam=alpha, elasticNetParam=l1_ratio,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
                            family="binomial")
    if weight:
        lr.setWeightCol(weight)
    model = lr.fit(_vectors(df, features).withColumn(label, F.col(label).cast("double")))
    return LinearModel(float(model.intercept), np.asarray(model.coefficients.toArray()),
                       {"alpha": alpha, "l1_ratio": l1_ratio})


def fit_lasso(df: DataFrame, alpha: float, features: str = "x", label: str = "status",
              max_iter: int = 1000, tol: float = 1e-10) -> LinearModel:
    """L1 least squares on the 0/1 label (a ranker; it gives no probability).

    MLlib rescales the label internally, which leaves a pure L1 penalty unchanged,
    so this solves exactly the objective above.
    """
    lr = LinearRegression(featuresCol="_features", labelCol=label, regParam=alpha, elasticNetParam=1.0,
                          standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol, solver="auto")
    model = lr.fit(_vectors(df, features).withColumn(label, F.col(label).cast("double")))
    return LinearModel(float(model.intercept), np.asarray(model.coefficients.toArray()), {"alpha": alpha})


def fit_linear_svm(df: DataFrame, C: float = 1.0, features: str = "x", label: str = "status",
                   weight: str = "weight") -> LinearModel:
    """Class-weighted hinge loss with an L2 penalty on the coefficients (not the intercept)."""
    (intercept, *coef), gap = fit_hinge(df, features, label, weight, C)
    return LinearModel(float(intercept), np.asarray(coef), {"C": C, "duality_gap": gap})


def logistic_grid(alphas: list[float], l1_ratios: list[float]) -> list[dict]:
    """Candidates in search order: alpha outer, l1_ratio inner; candidate_id from 0."""
    return [{"candidate_id": i, "alpha": a, "l1_ratio": l}
            for i, (a, l) in enumerate(itertools.product(alphas, l1_ratios))]


@dataclass
class SearchResult:
    fold_scores: DataFrame
    best: dict
    model: LinearModel


def grid_search_logistic(train: DataFrame, grid: list[dict], fold: str = "fold", features: str = "x",
                         label: str = "status", fold_tol: float = 1e-6, fold_max_iter: int = 300) -> SearchResult:
    """Score every candidate on every fold by AUROC of decision values, then refit the best.

    The training frame is persisted once. All candidates of all folds are fitted in the
    same passes over it (`shared_passes.fit_on_folds`), all held-out rows are scored for all
    candidates in a single pass, and the AUROC of every (candidate, fold) is one grouped
    aggregate. The best candidate has the highest fold-size-weighted mean score, the first
    in candidate order on ties. Fold fits only rank held-out rows, so they stop at
    `fold_tol`; the refitted winner is solved to the default tight tolerance.
    """
    train = sized_for_fitting(train).persist()
    rows = train.select(F.col(fold).cast("int").alias("fold"), F.col(label).cast("int").alias("status"),
                        F.col(features).alias("x"))
    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    models = [FoldModel(f, c["alpha"], c["l1_ratio"]) for c in grid for f in folds]
    scored = held_out_scores(rows, models, fit_on_folds(rows, models, fold_tol, fold_max_iter))
    candidates = F.array(*[F.lit(c["candidate_id"]) for c in grid for _ in folds])
    aucs = MT.auroc(scored.withColumn("candidate_id", candidates[F.col("model")]), ["candidate_id", "fold"],
                    "decision_function", "status")
    params = train.sparkSession.createDataFrame([(c["candidate_id"], float(c["alpha"]), float(c["l1_ratio"]))
                                                 for c in grid], "candidate_id int, alpha double, l1_ratio double")
    fold_scores = aucs.join(F.broadcast(params), "candidate_id").select(
        "candidate_id", "alpha", "l1_ratio", "fold",
        F.col("n").cast("long").alias("n_test"), F.col("auroc").alias("score")).persist()
    summary = {r["candidate_id"]: r["m"] for r in fold_scores.groupBy("candidate_id").agg(
        (F.sum(F.col("score") * F.col("n_test")) / F.sum(F.when(F.col("score").isNotNull(), F.col("n_test"))))
        .alias("m")).collect()}
    best_id = min(summary, key=lambda c: (-(summary[c] if summary[c] is not None else float("-inf")), c))
    best = next(c for c in grid if c["candidate_id"] == best_id)
    model = fit_logistic(balanced_weights(train, label), best["alpha"], best["l1_ratio"], features, label)
    return SearchResult(fold_scores.withColumn("is_best", F.col("candidate_id") == F.lit(best_id)), best, model)
