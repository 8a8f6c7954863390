"""Splits, baseline metrics, model fits, search and explanation jobs.

The single-target jobs label samples by the default gene group and model the
known samples whose current profile has no missing element. Where covariates (the
cohort indicators and the mutation burden) are among the features, all features are
z-scored with the statistics of the training rows; expression alone is z-scored with
those of all current profiles of known samples.
Each job is a function of (spark, data_dir).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import sign_of
from cohortlab.operators import decomposition as D
from cohortlab.operators import metrics as MT
from cohortlab.operators import models as M
from cohortlab.operators import splits as SP
from cohortlab.operators.alignment import BURDEN, acronym_columns
from cohortlab.operators.features import ScalerModel
from cohortlab.operators.joins import broadcast_checked
from cohortlab.operators.ranking import global_row_number
from cohortlab.plans.context import DEFAULT_GROUP, Context
from cohortlab.session import lasting_folder
from cohortlab.sources.model_store import load_model, save_model

SEED = 0
TEST_SIZE = 0.1
N_FOLDS = 3
ROC_PROBES = [0.01, 0.05, 0.1, 0.2, 0.5]
SEARCH_ALPHAS = [10.0 ** x for x in range(-3, 1)]
SEARCH_L1_RATIOS = [0.0, 0.2, 0.8, 1.0]


# ---------------------------------------------------------------- inputs

def labelled_strata(ctx: Context, group: str = DEFAULT_GROUP) -> DataFrame:
    """(sample_id, stratum 'COHORT_status', status) over labelled complete profiles."""
    lab = ctx.complete.select("sample_id").join(ctx.group_status(group), "sample_id")
    return (lab.join(ctx.cohorts, "sample_id", "left")
            .select("sample_id", "status",
                    F.concat_ws("_", F.coalesce("cohort", F.lit("unknown")), F.col("status").cast("string"))
                    .alias("stratum")))


def split_frame(ctx: Context, group: str = DEFAULT_GROUP, seed: int = SEED) -> DataFrame:
    return SP.stratified_split(labelled_strata(ctx, group), "stratum", TEST_SIZE, seed) \
        .select("sample_id", "stratum", "status", "partition")


def fold_frame(ctx: Context, group: str = DEFAULT_GROUP, seed: int = SEED) -> DataFrame:
    train = split_frame(ctx, group, seed).where(F.col("partition") == "train").select("sample_id", "status")
    return SP.stratified_folds(train, N_FOLDS, "status", seed).select("sample_id", "status", "fold")


@dataclass
class Design:
    """Model rows (sample_id, status, partition, x) and the names of the x positions."""
    rows: DataFrame
    names: list[str]
    scaler: ScalerModel
    covariates: list[str]


def feature_names(ctx: Context, width: int) -> list[str]:
    by_idx = {r["feature_idx"]: str(r["gene_id"]) for r in
              ctx.measured_genes.select("feature_idx", "gene_id").collect()}
    return [by_idx.get(i, f"feature_{i}") for i in range(width)]


def add_covariates(rows: DataFrame, cov_table: DataFrame) -> tuple[DataFrame, list[str]]:
    """All rows (with sample_id and partition) with covariate columns, and the names of those.

    A missing mutation burden gets the mean of the training samples, a missing indicator 0.
    """
    covs = acronym_columns(cov_table) + [BURDEN]
    train = rows.where(F.col("partition") == "train").select("sample_id")
    mean = cov_table.join(train, "sample_id", "left_semi").agg(F.avg(BURDEN)).first()[0] or 0.0
    filled = [F.coalesce(F.col(c), F.lit(float(mean) if c == BURDEN else 0.0)).alias(c) for c in covs]
    return rows.join(cov_table.select("sample_id", *covs), "sample_id", "left").select(*rows.columns, *filled), covs


def model_features(scaler: ScalerModel, raw: str = "values") -> Column:
    """Standardized features; a missing value counts as the mean, which is 0."""
    return F.transform(scaler.transform_column(raw), lambda v: F.coalesce(v, F.lit(0.0)))


def with_raw_covariates(profiles: DataFrame, cov_table: DataFrame, covs: list[str]) -> DataFrame:
    """Profiles whose `values` go on with the covariates, null for samples without any."""
    table = cov_table.select("sample_id", F.array(*covs).alias("_covs"))
    missing = F.array(*[F.lit(None).cast("double")] * len(covs))
    return (profiles.join(table, "sample_id", "left")
            .withColumn("values", F.concat("values", F.coalesce("_covs", missing))).drop("_covs"))


def design(ctx: Context, with_covariates: bool = True, group: str = DEFAULT_GROUP) -> Design:
    """Standardized expression (then covariates) for every labelled complete profile."""
    profiles = ctx.complete.select("sample_id", "values")
    if not with_covariates:
        scaler = ScalerModel.fit(ctx.profiles)
        rows = scaler.transform(profiles, output="x").join(split_frame(ctx, group), "sample_id")
        return Design(rows.select("sample_id", "status", "partition", "stratum", "x"),
                      feature_names(ctx, len(scaler.mean)), scaler, [])
    # Split, statistics, folds and rows all need these, so they are found once.
    ctx.profiles.persist()
    labelled_strata(ctx, group).persist()
    covs = acronym_columns(ctx.t.sample_covariates) + [BURDEN]
    raw = with_raw_covariates(profiles, ctx.t.sample_covariates, covs).join(split_frame(ctx, group), "sample_id")
    width = raw.agg(F.max(F.size("values"))).first()[0] or len(covs)
    scaler = ScalerModel.fit(raw.where(F.col("partition") == "train"), width)
    return Design(raw.select("sample_id", "status", "partition", "stratum", model_features(scaler).alias("x")),
                  feature_names(ctx, width - len(covs)) + covs, scaler, covs)


def coefficient_frame(spark: SparkSession, model: M.LinearModel, names: list[str],
                      intercept: bool = True) -> DataFrame:
    rows = [(n, float(w)) for n, w in zip(names, model.coef)]
    if intercept:
        rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, weight double")


# ---------------------------------------------------------------- splits

def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return SP.holdout_split(ctx.profiles.select("sample_id"), TEST_SIZE, SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_frame(Context(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_frame(Context(spark, data_dir))


def repeated_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    lab = labelled_strata(ctx).select("sample_id", "status")
    return SP.repeated_splits(lab, 100, "status", TEST_SIZE, SEED)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    rows = ctx.cohorts.select("sample_id", F.coalesce("cohort", F.lit("unknown")).alias("cohort"))
    return SP.stratified_sample(rows, "cohort", 0.1, SEED).select("sample_id", "cohort")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_frame(Context(spark, data_dir)).where(F.col("partition") == "train")
    return SP.balanced_weights(train.select("sample_id", "status"))


# ---------------------------------------------------------------- baseline ranker

def baseline_rows(ctx: Context) -> DataFrame:
    """(group_name, sample_id, status, score): the mutation burden as a score for every group label."""
    burden = ctx.t.sample_covariates.select("sample_id", F.col(BURDEN).alias("score")).where(F.col("score").isNotNull())
    return ctx.labels.select("group_name", "sample_id", "status").join(burden, "sample_id")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.roc_curve(baseline_rows(Context(spark, data_dir)), ["group_name"])


def auprc(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.auprc(baseline_rows(Context(spark, data_dir)), ["group_name"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = baseline_rows(Context(spark, data_dir))
    return MT.confusion_matrix(rows, ["group_name"], MT.lower_median(rows, ["group_name"]))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.threshold_metrics(confusion_matrix(spark, data_dir), ["group_name"])


def roc_at_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.roc_at_fpr(roc_curve(spark, data_dir), ["group_name"], ROC_PROBES) \
        .select("group_name", "probe", "fpr_at", "tpr_low", "tpr_high")


# ---------------------------------------------------------------- fits

def _train(des: Design) -> DataFrame:
    return M.sized_for_fitting(SP.balanced_weights(des.rows.where(F.col("partition") == "train")))


def fit_logistic_model(ctx: Context, alpha: float = 0.1, l1_ratio: float = 0.15) -> tuple[M.LinearModel, Design]:
    des = design(ctx, with_covariates=True)
    return M.fit_logistic(_train(des).persist(), alpha, l1_ratio), des


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    model, des = fit_logistic_model(Context(spark, data_dir))
    return coefficient_frame(spark, model, des.names)


def fit_lasso_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    des = design(Context(spark, data_dir), with_covariates=False)
    model = M.fit_lasso(M.sized_for_fitting(des.rows.where(F.col("partition") == "train")).persist(), 0.01)
    return coefficient_frame(spark, model, des.names)


def fit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    des = design(Context(spark, data_dir), with_covariates=False)
    model = M.fit_linear_svm(_train(des).persist(), 1.0)
    return coefficient_frame(spark, model, des.names)


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    coefs = fit_logistic(spark, data_dir).where(F.col("feature") != "intercept")
    symbols = ctx.t.genes.select(F.col("gene_id").cast("string").alias("feature"), "symbol")
    named = (coefs.join(broadcast_checked(symbols), "feature", "left")
             .withColumn("abs", F.abs("weight")).withColumn("sign", sign_of(F.col("weight"))))
    return global_row_number(named, [F.desc("abs"), F.asc("feature")], "rank") \
        .select("feature", "symbol", "weight", "abs", "sign", "rank")


# ---------------------------------------------------------------- search

def search(ctx: Context) -> tuple[M.SearchResult, Design]:
    des = design(ctx, with_covariates=True)
    folds = fold_frame(ctx).select("sample_id", "fold")
    train = des.rows.where(F.col("partition") == "train").join(folds, "sample_id")
    grid = M.logistic_grid(SEARCH_ALPHAS, SEARCH_L1_RATIOS)
    return M.grid_search_logistic(train, grid), des


def grid_search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    result, _ = search(Context(spark, data_dir))
    return result.fold_scores.select("candidate_id", "alpha", "l1_ratio", "fold", "n_test", "score", "is_best")


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_search(grid_search_logistic(spark, data_dir))


def summarize_search(fold_scores: DataFrame) -> DataFrame:
    """Weighted mean, population sd and best fold per candidate; best per alpha; grid-edge status."""
    per = fold_scores.groupBy("candidate_id", "alpha").agg(
        (F.sum(F.col("score") * F.col("n_test")) / F.sum(F.when(F.col("score").isNotNull(), F.col("n_test"))))
        .alias("mean_score"),
        F.stddev_pop("score").alias("std_score"), F.max("score").alias("max_fold_score"),
        F.max(F.col("is_best").cast("int")).alias("_best"))
    ranked = per.withColumn("_r", F.row_number().over(
        Window.partitionBy("alpha").orderBy(F.desc_nulls_last("mean_score"), "candidate_id")))
    lo, hi = fold_scores.agg(F.min("alpha"), F.max("alpha")).first()
    best_alpha = per.where(F.col("_best") == 1).select("alpha").first()
    status = "min" if best_alpha is None else (
        "min" if best_alpha[0] == lo else "max" if best_alpha[0] == hi else "OK")
    return ranked.select("candidate_id", "mean_score", "std_score", "max_fold_score",
                         (F.col("_r") == 1).alias("best_for_alpha"), F.lit(status).alias("edge_status"))


def scored_samples(ctx: Context) -> DataFrame:
    """Decision values of the refitted best model for every labelled sample (batch form)."""
    result, des = search(ctx)
    return _score_rows(des.rows, result.model)


def _score_rows(rows: DataFrame, model: M.LinearModel) -> DataFrame:
    dec = model.decision("x")
    return rows.select("sample_id", (F.col("partition") == "test").cast("int").alias("test_set"), "status",
                       dec.alias("decision_function")) \
        .withColumn("probability", M.sigmoid(F.col("decision_function")))


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled sample with the refitted best model over profiles read as a stream."""
    from cohortlab.streaming.scoring import score_profile_stream
    ctx = Context(spark, data_dir)
    result, des = search(ctx)
    return score_profile_stream(ctx, des, result.model)


def cohort_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    scores = scored_samples(ctx)
    return performance_by_cohort(scores, ctx.cohorts)


def performance_by_cohort(scores: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per cohort (null kept) and partition: n, positives and AUROC of the decision values."""
    missing = "\u0000none"
    rows = (scores.join(cohorts, "sample_id", "left")
            .select(F.coalesce("cohort", F.lit(missing)).alias("cohort"),
                    F.when(F.col("test_set") == 1, "test").otherwise("train").alias("partition"),
                    "status", "decision_function"))
    res = MT.auroc(rows, ["cohort", "partition"], "decision_function", "status")
    return res.select(F.when(F.col("cohort") != missing, F.col("cohort")).alias("cohort"), "partition",
                      F.col("n").cast("long"), F.col("positives").cast("long"), "auroc")


def hidden_positives(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    scores = scored_samples(Context(spark, data_dir))
    return top_negatives(scores, k)


def top_negatives(scores: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring status-0 samples (ties by sample_id), ranked 1..k."""
    top = scores.where(F.col("status") == 0).orderBy(F.desc("decision_function"), "sample_id").limit(k)
    return top.select("sample_id", "decision_function", "probability",
                      F.row_number().over(Window.orderBy(F.desc("decision_function"), "sample_id"))
                      .cast("int").alias("rank"))


def back_projected_gene_weights(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Gene weights of a model on PCA scores + covariates: loadings times component weights."""
    from cohortlab.plans.feature_jobs import standardized_complete
    ctx = Context(spark, data_dir)
    data = standardized_complete(ctx).persist()
    pca = D.exact_pca(data, "values", k)
    scores = D.project(data, pca, k)
    rows, covs = add_covariates(scores.join(split_frame(ctx), "sample_id"), ctx.t.sample_covariates)
    rows = rows.withColumn("x", F.concat("scores", F.array(*covs)))
    model = M.fit_logistic(SP.balanced_weights(rows.where(F.col("partition") == "train")).persist(), 0.1, 0.15)
    weights = back_project(pca.components[:, :k], model.coef[:k])
    names = feature_names(ctx, len(weights))
    frame = spark.createDataFrame([(n, float(w)) for n, w in zip(names, weights)], "feature string, weight double")
    genes = ctx.t.genes.select(F.col("gene_id").cast("string").alias("feature"), "gene_id", "symbol", "description")
    return (frame.join(broadcast_checked(genes), "feature", "inner")
            .select("gene_id", "symbol", "description", "weight", F.abs("weight").alias("abs")))


def back_project(loadings: np.ndarray, component_weights: np.ndarray) -> np.ndarray:
    """Per-feature weight = loadings (d x k) times component weights (k), covariates left out."""
    return np.asarray(loadings) @ np.asarray(component_weights)



# ---------------------------------------------------------------- forest, discriminant, store, document

FOREST_GRID = [(20, 3), (20, 6), (50, 3), (50, 6)]


def _forest_rows(ctx: Context):
    from pyspark.ml.functions import array_to_vector
    des = design(ctx, with_covariates=False)
    folds = fold_frame(ctx).select("sample_id", "fold")
    rows = (des.rows.join(folds, "sample_id", "left").withColumn("fold", F.coalesce("fold", F.lit(-1)))
            .withColumn("features", array_to_vector("x")).withColumn("label", F.col("status").cast("double")))
    return M.sized_for_fitting(rows).persist(), des


def _fit_forest(df: DataFrame, trees: int, depth: int):
    from pyspark.ml.classification import RandomForestClassifier
    rf = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5,
                                featureSubsetStrategy="sqrt", seed=0, labelCol="label", featuresCol="features")
    return rf.fit(df)


def _forest_search(ctx: Context):
    from pyspark.ml.functions import vector_to_array
    rows, des = _forest_rows(ctx)
    train = rows.where(F.col("partition") == "train")
    scored = []
    for ci, (trees, depth) in enumerate(FOREST_GRID):
        for f in range(N_FOLDS):
            model = _fit_forest(train.where(F.col("fold") != f), trees, depth)
            pred = model.transform(train.where(F.col("fold") == f))
            scored.append(pred.select(F.lit(ci).alias("candidate_id"), F.lit(f).alias("fold"), "status",
                                      vector_to_array("probability").getItem(1).alias("score")))
    allscored = scored[0]
    for s in scored[1:]:
        allscored = allscored.unionByName(s)
    aucs = MT.auroc(allscored, ["candidate_id", "fold"], "score", "status").collect()
    means = {}
    for r in aucs:
        if r["auroc"] is not None:
            a, n = means.get(r["candidate_id"], (0.0, 0))
            means[r["candidate_id"]] = (a + r["auroc"] * r["n"], n + r["n"])
    best = max(means, key=lambda c: (means[c][0] / means[c][1], -c)) if means else 0
    model = _fit_forest(train, *FOREST_GRID[best])
    return rows, des, aucs, best, model


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted forests (min leaf 5, sqrt features) tuned over trees and depth by fold AUROC."""
    from pyspark.ml.functions import vector_to_array
    rows, des, aucs, best, model = _forest_search(Context(spark, data_dir))
    out = [(r["candidate_id"], FOREST_GRID[r["candidate_id"]][0], FOREST_GRID[r["candidate_id"]][1],
            f"fold{r['fold']}", int(r["n"]), r["auroc"]) for r in aucs]
    pred = model.transform(rows).select("partition", "status", vector_to_array("probability").getItem(1).alias("score"))
    for r in MT.auroc(pred, ["partition"], "score", "status").collect():
        out.append((best, FOREST_GRID[best][0], FOREST_GRID[best][1], r["partition"], int(r["n"]), r["auroc"]))
    return spark.createDataFrame(out, "candidate_id int, trees int, max_depth int, evaluation string, n bigint, "
                                      "auroc double")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named, ranked impurity importances of the tuned forest."""
    ctx = Context(spark, data_dir)
    _rows, des, _aucs, _best, model = _forest_search(ctx)
    imp = model.featureImportances.toArray()
    frame = spark.createDataFrame([(n, float(v)) for n, v in zip(des.names, imp)], "feature string, importance double")
    genes = ctx.t.genes.select(F.col("gene_id").cast("string").alias("feature"), "symbol")
    named = frame.join(broadcast_checked(genes), "feature", "left")
    return global_row_number(named, [F.desc("importance"), F.asc("feature")], "rank")


def discriminant_projection(spark: SparkSession, data_dir: str, k: int = 300) -> DataFrame:
    """Fisher discriminant axis after PCA (k clamped to the data's rank), fitted on training rows.

    Class means and the within-class scatter come from one distributed pass of
    per-class moments of the component scores; the axis is a small solve.
    """
    from cohortlab.plans.classifier import cohort_moments
    from cohortlab.plans.feature_jobs import standardized_complete
    ctx = Context(spark, data_dir)
    data = standardized_complete(ctx).persist()
    n = data.count()
    width = len(data.first()["values"])
    pca = D.exact_pca(data, "values", min(k, n - 1, width))
    k_used = pca.components.shape[1]
    scores = D.project(data, pca, k_used).join(split_frame(ctx), "sample_id")
    train = scores.where(F.col("partition") == "train").select(F.col("status").cast("string").alias("cohort"),
                                                               F.col("scores").alias("values"), "sample_id")
    mom = cohort_moments(train)
    if "0" not in mom or "1" not in mom:
        return spark.createDataFrame([], "sample_id string, partition string, status int, projection double")
    means, scatter = {}, np.zeros((k_used, k_used))
    for c, (cnt, s, ss) in mom.items():
        means[c] = s / cnt
        scatter += ss - cnt * np.outer(means[c], means[c])
    axis = np.linalg.solve(scatter + 1e-8 * np.trace(scatter) / k_used * np.eye(k_used), means["1"] - means["0"])
    axis = axis / np.linalg.norm(axis)
    proj = M.linear_decision(F.col("scores"), axis, 0.0)
    return scores.select("sample_id", "partition", "status", proj.alias("projection"))


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store two fitted models, load them by their keys in another session and score every labelled sample.

    Output: model_key, sample_id, decision_function by the loaded model, and whether the
    fitted one gives the same value.
    """
    ctx = Context(spark, data_dir)
    des = design(ctx, with_covariates=True)
    train, folder = _train(des).persist(), lasting_folder(spark, "models")
    scores = []
    for alpha in (0.1, 1.0):
        key, model = f"{DEFAULT_GROUP}-logistic-{alpha}", M.fit_logistic(train, alpha, 0.15)
        save_model(spark, folder, key, model, des.names)
        loaded, names = load_model(spark.newSession(), folder, key)
        same = (F.lit(names == des.names) & (model.decision("x") == loaded.decision("x")))
        scores.append(des.rows.select(F.lit(key).alias("model_key"), "sample_id",
                                      loaded.decision("x").alias("decision_function"), same.alias("reloaded_matches")))
    return scores[0].unionByName(scores[1])


def result_document(spark: SparkSession, data_dir: str, inline_rows: int = 10_000) -> DataFrame:
    """One nested JSON document per run: dimensions, grid search, model, observations and performance.

    Observations are inlined only up to `inline_rows`; beyond that the document
    carries the path of a Parquet table instead, so no run pushes an unbounded
    list through one row.
    """
    from cohortlab.session import scratch_path
    ctx = Context(spark, data_dir)
    result, des = search(ctx)
    scores = _score_rows(des.rows, result.model).persist()
    dims = scores.agg(F.count("*").alias("n_samples"), F.sum("status").alias("n_positives"),
                      F.sum(1 - F.col("status")).alias("n_negatives"),
                      F.sum(F.col("test_set")).alias("n_test"), F.sum(1 - F.col("test_set")).alias("n_train")).first()
    perf = {r["partition"]: r["auroc"] for r in MT.auroc(
        scores.withColumn("partition", F.when(F.col("test_set") == 1, "test").otherwise("train")),
        ["partition"], "decision_function", "status").collect()}
    grid = [r.asDict() for r in result.fold_scores.orderBy("candidate_id", "fold").collect()]
    n_obs = dims["n_samples"]
    obs_path = None
    observations = []
    if n_obs <= inline_rows:
        observations = [r.asDict() for r in scores.orderBy("sample_id").collect()]
    else:
        obs_path = scratch_path(spark, "observations")
        scores.write.mode("error").parquet(obs_path)
    import json
    doc = {"dimensions": {"n_features": len(des.names), **{k: int(v or 0) for k, v in dims.asDict().items()},
                          "prevalence": (dims["n_positives"] or 0) / n_obs if n_obs else None},
           "grid_search": {"best": result.best, "folds": grid},
           "model": {"parameters": result.model.params, "intercept": result.model.intercept,
                     "coefficients": {"columns": ["feature", "weight"],
                                      "data": [[n, float(w)] for n, w in zip(des.names, result.model.coef)]}},
           "observations": {"columns": ["sample_id", "test_set", "status", "decision_function", "probability"],
                            "data": [[o["sample_id"], o["test_set"], o["status"], o["decision_function"],
                                      o["probability"]] for o in observations], "path": obs_path},
           "performance": {"training": {"auroc": perf.get("train")}, "testing": {"auroc": perf.get("test")}}}
    return spark.createDataFrame([("suppressors", json.dumps(doc, default=float))], "run_id string, document string")
