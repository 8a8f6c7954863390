"""Search over component counts and penalties in which held-out rows influence nothing.

Scaler, components and model of a fold are fitted on the other folds alone. All
candidates of all folds are fitted in the same passes over the rows.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.batch_logistic import ModelSpec, fit_many
from cohortlab.operators.fold_reducers import ALL_FOLDS, TEST_FOLD, fold_reducers, reduced_rows
from cohortlab.plans.classifier import model_aurocs
from cohortlab.plans.context import Context
from cohortlab.plans.model_jobs import SEARCH_ALPHAS, SEARCH_L1_RATIOS, fold_frame, split_frame

COMPONENT_COUNTS = [20, 30, 45, 67, 100, 150, 225, 337, 505, 757, 1135, 1702, 2553, 3829]
#: Passes over the rows, if some candidate doesn't converge before.
MOST_PASSES = 500
TOLERANCE = 1e-5

Candidate = tuple[int, float, float]    # n_components, alpha, l1_ratio


def labelled_folds(ctx: Context) -> DataFrame:
    """(sample_id, status, fold, values) of every labelled sample; test rows have the fold TEST_FOLD."""
    folds = fold_frame(ctx).select("sample_id", "fold")
    return (ctx.complete.select("sample_id", "values").join(split_frame(ctx).select("sample_id", "status"), "sample_id")
            .join(folds, "sample_id", "left").withColumn("fold", F.coalesce("fold", F.lit(TEST_FOLD))))


def fitted_scores(rows: DataFrame, reducers: dict, candidates: list[Candidate], left_out: list[int]) -> dict:
    """(candidate, fold left out) -> {part: (AUROC, rows)}; the parts are "fold<k>", or "train" and "test".

    `rows` are those of `reduced_rows`. A count above the number of components means all of
    them, and candidates that come down to the same model are fitted once.
    """
    specs: dict[tuple, ModelSpec] = {}
    wanted = {}
    for fold in left_out:
        width = reducers[fold].n_components
        for count, alpha, l1_ratio in candidates:
            key = (fold, min(count, width), alpha, l1_ratio)
            specs.setdefault(key, ModelSpec(len(specs), str(fold), fold, alpha, l1_ratio, np.arange(width) < key[1]))
            wanted[(count, alpha, l1_ratio), fold] = specs[key].model_id
    fitted = fit_many(rows, list(specs.values()), max_iter=MOST_PASSES, tol=TOLERANCE)
    found = defaultdict(dict)
    labelled = rows.withColumn("partition", F.when(F.col("fold") == TEST_FOLD, "test").otherwise("train"))
    for (model, part), score in model_aurocs(labelled, list(specs.values()), fitted).items():
        found[model][part] = score
    return {key: found[model] for key, model in wanted.items()}


def search_components(rows: DataFrame, candidates: list[Candidate]) -> DataFrame:
    """Fold scores of each candidate, and the test score of the best, refitted on all training rows.

    `rows` has sample_id, status, fold and values. The best candidate has the highest mean
    score; ties go to the least alpha, then l1_ratio, then count. Scores are null where a
    fold, or what a model learns from, holds one class.
    """
    spark = rows.sparkSession
    rows = rows.persist()
    reducers = fold_reducers(rows)
    reduced = reduced_rows(rows, reducers).persist()
    folds = sorted(f for f in reducers if f != ALL_FOLDS)
    scores = fitted_scores(reduced, reducers, candidates, folds) if folds else {}
    means = {}
    for candidate in candidates:
        by_fold = [scores.get((candidate, f), {}).get(f"fold{f}", (None, 0)) for f in folds]
        known = [(a, n) for a, n in by_fold if a is not None]
        if known:
            means[candidate] = (sum(a * n for a, n in known) / sum(n for _, n in known),
                                float(np.std([a for a, _ in known])))
    best = min(means, key=lambda c: (-means[c][0], c[1], c[2], c[0]), default=None)
    test = None
    if best is not None:
        test = fitted_scores(reduced, reducers, [best], [ALL_FOLDS])[best, ALL_FOLDS].get("test", (None, 0))[0]
    reduced.unpersist()
    rows.unpersist()
    return spark.createDataFrame(
        [(*c, *means.get(c, (None, None)), c == best, test if c == best else None) for c in candidates],
        "n_components int, alpha double, l1_ratio double, mean_score double, std_score double, is_best boolean, "
        "test_auroc double")


def pca_component_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default label's classifier on principal components: 14 counts, 4 penalties, 4 mixtures."""
    candidates = [(k, a, r) for k in COMPONENT_COUNTS for a in SEARCH_ALPHAS for r in SEARCH_L1_RATIOS]
    return search_components(labelled_folds(Context(spark, data_dir)), candidates)
