"""The main query: per classifier request, compare full, expression-only and covariate-only models.

For every valid request (genes and cohorts bound against the catalog), the
samples of its cohorts with usable inputs are labelled 1 when mutated in any
requested gene, split 90/10 stratified on the label with the request's seed, and
dealt into three class-balanced folds. Expression is z-scored and reduced to a
tiered number of principal components; covariates are z-scored. Three feature
sets, twenty penalties and four fits each (three folds and the refit) are
trained together by the batched solver, and the result reports AUROC on the
training rows, in cross-validation (best penalty) and on the test rows.

Scaling and PCA are fitted once per request on all of its samples, not per fold
(label-free work hoisted out of the search). Their statistics come from one pass
that sums per-cohort moments; a request's covariance is the sum over its cohorts,
so profiles are never copied per request for that step.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import hash_order_key, safe_ratio
from cohortlab.operators import decomposition as D
from cohortlab.operators import metrics as MT
from cohortlab.operators.alignment import ACRONYM_PREFIX, BURDEN, acronym_columns, align_inputs, unmatched_samples
from cohortlab.operators.batch_logistic import Fits, ModelSpec, fit_many
from cohortlab.operators.ranking import running_within
from cohortlab.operators.requests import parse_requests, rejected_requests
from cohortlab.operators.splits import ceil_share, largest_remainder
from cohortlab.plans.context import Context
from cohortlab.session import scratch_path
from cohortlab.sources import profiles as PR

ALPHAS = [10.0 ** x for x in range(-10, 10)]
FEATURE_SETS = ("full", "expressions", "covariates")
N_FOLDS = 3
TEST_SIZE = Fraction(1, 10)


def tiered_components(n: int, positives: int) -> int:
    m = min(positives, n - positives)
    return 100 if m > 500 else 50 if m > 250 else 30


def usable_samples(ctx: Context) -> DataFrame:
    """(sample_id, cohort) of the samples that have all inputs and a cohort, kept for further use."""
    return (align_inputs(ctx.known, PR.current_profiles(ctx.t.expression_profiles), ctx.t.sample_covariates)
            .where("usable").select("sample_id")
            .join(ctx.cohorts.where(F.col("cohort").isNotNull()), "sample_id").persist())


def request_members(ctx: Context, requests: DataFrame) -> DataFrame:
    """(request_id, split_seed, sample_id, cohort, status) for the usable samples of each request's cohorts."""
    usable = usable_samples(ctx)
    wanted = requests.select("request_id", "split_seed", F.explode("cohorts").alias("cohort"))
    members = wanted.join(usable, "cohort")
    targets = requests.select("request_id", F.explode("genes").alias("gene_id"))
    hits = (targets.join(ctx.pairs.select("sample_id", "gene_id"), "gene_id")
            .select("request_id", "sample_id").distinct().withColumn("status", F.lit(1)))
    return (members.join(hits, ["request_id", "sample_id"], "left")
            .withColumn("status", F.coalesce("status", F.lit(0)).cast("int")))


def split_requests(members: DataFrame, extra_strata: tuple[str, ...] = ()) -> DataFrame:
    """Adds partition and fold (-1 on test rows): per request a stratified 10% test split, then 3 folds.

    Strata are the label plus `extra_strata` (for example the cohort); quotas follow
    the largest remainder rule within each request.
    """
    spark = members.sparkSession
    keys = ["status", *extra_strata]
    withkey = members.withColumn("_stratum", F.concat_ws("_", *[F.col(c).cast("string") for c in reversed(keys)]))
    counts = {}
    for r in withkey.groupBy("request_id", "_stratum").agg(F.count("*").alias("n")).collect():
        counts.setdefault(r["request_id"], {})[r["_stratum"]] = int(r["n"])
    quota_rows = []
    for req, by_stratum in counts.items():
        q = largest_remainder(by_stratum, ceil_share(sum(by_stratum.values()), TEST_SIZE))
        quota_rows += [(req, k, int(v)) for k, v in q.items()]
    req_type = dict(members.dtypes)["request_id"]
    quotas = spark.createDataFrame(quota_rows, f"request_id {req_type}, _stratum string, _q long")
    ranked = running_within(withkey.withColumn("_h", hash_order_key("split", "split_seed", "sample_id")),
                            ["request_id", "_stratum"], [F.col("_h"), F.col("sample_id")], index="_pos")
    split = (ranked.join(F.broadcast(quotas), ["request_id", "_stratum"], "left")
             .withColumn("partition", F.when(F.col("_pos") <= F.coalesce("_q", F.lit(0)), "test").otherwise("train"))
             .drop("_h", "_pos", "_q", "_stratum"))
    folded = running_within(split.withColumn("_h", hash_order_key("folds", "split_seed", "sample_id")),
                            ["request_id", "partition", "status"], [F.col("_h"), F.col("sample_id")], index="_pos")
    return (folded.withColumn("fold", F.when(F.col("partition") == "train", (F.col("_pos") - 1) % N_FOLDS)
                              .otherwise(-1).cast("int"))
            .drop("_h", "_pos"))


def cohort_moments(profiles: DataFrame) -> dict[str, tuple[int, np.ndarray, np.ndarray]]:
    """Per cohort: n, sum of x and sum of x x^T, gathered on the driver.

    The sums come from one pass over the profiles (group_moment_sums), so a large
    cohort is folded by every task that holds its rows; only the per-cohort d x d
    sums reach the driver.
    """
    rows = profiles.select(F.col("cohort").cast("string").alias("cohort"), "values")
    pdf = D.group_moment_sums(rows, "cohort").toPandas()
    return {c: D.moments_from_blocks(part) for c, part in pdf.groupby("cohort", sort=False)}


def top_components(cov: np.ndarray, k: int, seed: int = 0, oversample: int = 10, iterations: int = 4) -> np.ndarray:
    """Top-k eigenvectors of a symmetric matrix by randomized subspace iteration, sign-fixed."""
    d = cov.shape[0]
    l = min(d, k + oversample)
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((d, l)))
    for _ in range(iterations):
        q, _ = np.linalg.qr(cov @ q)
    w, v = np.linalg.eigh(q.T @ cov @ q)
    comps = q @ v[:, np.argsort(w)[::-1][:k]]
    for j in range(comps.shape[1]):
        i = int(np.argmax(np.abs(comps[:, j])))
        if comps[i, j] < 0:
            comps[:, j] = -comps[:, j]
    return comps


def request_reducers(requests: list, moments: dict, budgets: dict) -> dict:
    """Per request: (mean, sd, components) from the summed moments of its cohorts."""
    out = {}
    for req, cohorts in requests:
        parts = [moments[c] for c in cohorts if c in moments]
        if not parts:
            continue
        n = sum(p[0] for p in parts)
        s = sum(p[1] for p in parts)
        ss = sum(p[2] for p in parts)
        mean = s / n
        cov = ss / n - np.outer(mean, mean)
        sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
        safe = np.where(sd > 0, sd, 1.0)
        corr = cov / np.outer(safe, safe)
        k = max(1, min(budgets.get(req, 30), n - 1, len(mean)))
        out[req] = (mean, sd, top_components(corr, k))
    return out


#: So many tasks compute reducers; each gets the moments of all cohorts.
_REDUCER_TASKS = 4
#: So many numbers of reducers are sent to the tasks at once.
_REDUCER_VALUES = 4_000_000

_REDUCER_SCHEMA = "key int, mean array<double>, sd array<double>, comps array<double>"


def summed_together(sets: list[tuple]) -> dict[str, str]:
    """For each cohort the name of its sum: cohorts that occur in the same sets only have one in common."""
    within: dict[str, set] = {}
    for cohorts in sets:
        for cohort in cohorts:
            within.setdefault(cohort, set()).add(cohorts)
    first: dict[frozenset, str] = {}
    return {cohort: first.setdefault(frozenset(found), cohort) for cohort, found in within.items()}


def cohort_set_reducers(profiles: DataFrame, sets: dict[int, tuple[tuple, int]]) -> DataFrame:
    """(key, mean, sd, comps) for each key's (cohorts, number of components); `comps` has one feature after another.

    One pass over the profiles sums the moments of cohorts; they go from task to task.
    """
    spark = profiles.sparkSession
    part_of = summed_together([cohorts for cohorts, _ in sets.values()])
    wanted = spark.createDataFrame([(i % _REDUCER_TASKS, key, sorted({part_of[c] for c in cohorts}), k)
                                    for i, (key, (cohorts, k)) in enumerate(sets.items())],
                                   "task int, key int, cohorts array<string>, k int")
    parts = F.create_map(*[F.lit(name) for pair in part_of.items() for name in pair])
    moments = D.group_moment_sums(profiles.select(parts[F.col("cohort").cast("string")].alias("cohort"), "values"),
                                  "cohort")
    moments = moments.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(min(_REDUCER_TASKS, len(sets)) - 1))))

    def reducers(asked: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        by_cohort = {c: D.moments_from_blocks(part) for c, part in sums.groupby("cohort", sort=False)}
        found = request_reducers(list(zip(asked["key"], asked["cohorts"])), by_cohort, dict(zip(asked["key"], asked["k"])))
        return pd.DataFrame([(key, mean, sd, comps.ravel()) for key, (mean, sd, comps) in found.items()],
                            columns=["key", "mean", "sd", "comps"])

    return wanted.groupBy("task").cogroup(moments.groupBy("task")).applyInPandas(reducers, _REDUCER_SCHEMA)


def design_rows(members: DataFrame, profiles: DataFrame, covariates: DataFrame, fitted_on: DataFrame,
                cohorts: dict, budgets: dict, cov_names: list[str]) -> tuple[DataFrame, dict]:
    """(group, sample_id, status, partition, fold, x = [PC scores, z-scored covariates]), and each request's scores.

    Scaling and components come from the profiles `fitted_on` of the request's `cohorts`,
    and are shared by requests with equal cohorts and `budgets`. Each profile is read with
    all requests it belongs to, not copied for each.
    """
    spark = members.sparkSession
    sets: dict[tuple, int] = {}
    key_of = {str(req): sets.setdefault((tuple(cs), budgets.get(req, 30)), len(sets)) for req, cs in cohorts.items()}
    if not sets:
        return spark.createDataFrame([], _DESIGN_SCHEMA), {}
    stats = (members.join(covariates, "sample_id").groupBy("request_id")
             .agg(F.array(*[F.avg(c) for c in cov_names]).alias("mean"),
                  F.array(*[F.stddev_pop(c) for c in cov_names]).alias("sd")).collect())
    scales = {str(r["request_id"]): (np.array(r["mean"], dtype=float), np.array(r["sd"], dtype=float)) for r in stats}
    memberships = members.groupBy("sample_id").agg(F.collect_list(F.struct(
        F.col("request_id").cast("string").alias("group"), "status", "partition", "fold")).alias("members"))
    samples = (profiles.select("sample_id", "values")
               .join(covariates.select("sample_id", F.array(*[F.col(c).cast("double") for c in cov_names]).alias("cov")),
                     "sample_id")
               .join(memberships, "sample_id").persist())

    def matrix(column: pa.Array) -> np.ndarray:
        return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)

    def projected(reducers: dict) -> DataFrame:
        own = {g: key for g, key in key_of.items() if key in reducers}
        shared = spark.sparkContext.broadcast((reducers, own, {g: scales[g] for g in own if g in scales}))

        def project(batches):
            reducers, own, scales = shared.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                values, cov = matrix(batch["values"]), matrix(batch["cov"])
                at, every = pc.list_parent_indices(batch["members"]).to_numpy(), pc.list_flatten(batch["members"])
                groups = every.field("group").dictionary_encode()
                code, scores = groups.indices.to_numpy(), {}
                for i, group in enumerate(groups.dictionary.to_pylist()):
                    if group not in scales:
                        continue
                    key = own[group]
                    if key not in scores:
                        mean, sd, comps = reducers[key]
                        scores[key] = np.where(sd > 0, (values - mean) / np.where(sd > 0, sd, 1.0), 0.0) @ comps
                    chosen = np.flatnonzero(code == i)
                    mean, sd = scales[group]
                    scaled = np.where(sd > 0, (cov[at[chosen]] - mean) / np.where(sd > 0, sd, 1.0), 0.0)
                    x = np.hstack([scores[key][at[chosen]], scaled])
                    member = every.take(pa.array(chosen))
                    yield pa.RecordBatch.from_arrays(
                        [member.field("group"), batch["sample_id"].take(pa.array(at[chosen])), member.field("status"),
                         member.field("partition"), member.field("fold"),
                         pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())],
                        names=["group", "sample_id", "status", "partition", "fold", "x"])

        return samples.mapInArrow(project, _DESIGN_SCHEMA)

    parts, waiting, k_of = [], {}, {}
    reducers = cohort_set_reducers(fitted_on, {key: wanted for wanted, key in sets.items()}).persist()
    for r in reducers.repartition(4 * _REDUCER_TASKS, "key").toLocalIterator():
        mean = np.array(r["mean"])
        waiting[r["key"]] = mean, np.array(r["sd"]), np.array(r["comps"]).reshape(len(mean), -1)
        k_of[r["key"]] = waiting[r["key"]][2].shape[1]
        if sum(comps.size for *_, comps in waiting.values()) >= _REDUCER_VALUES:
            parts.append(projected(waiting))
            waiting = {}
    if waiting or not parts:
        parts.append(projected(waiting))
    reducers.unpersist()
    return reduce(DataFrame.unionByName, parts), {req: k_of[key_of[str(req)]] for req in cohorts
                                                  if key_of[str(req)] in k_of}


_DESIGN_SCHEMA = ("group string, sample_id string, status int, partition string, fold int, x array<double>")


def run_requests(ctx: Context, valid: DataFrame, feature_sets=FEATURE_SETS, alphas=ALPHAS,
                 max_iter: int = 60, out_name: str = "classifier") -> DataFrame:
    """Fit and evaluate every request of `valid` (request_id, genes, cohorts, split_seed): AUROC by partition."""
    return fit_requests(ctx, valid, feature_sets, alphas, max_iter, out_name)[0]


def fit_requests(ctx: Context, valid: DataFrame, feature_sets=FEATURE_SETS, alphas=ALPHAS, max_iter: int = 60,
                 out_name: str = "classifier") -> tuple[DataFrame, DataFrame]:
    """The result of run_requests, and the chosen models.

    Models have request_id, feature_set, alpha, intercept and coef: those of the components, then those of the
    request's own cohorts and of the mutation burden, as far as the feature set has them.
    """
    spark = ctx.spark
    ctx.complete.persist()
    labelled = request_members(ctx, valid).persist()
    members = split_requests(labelled).persist()

    counts = {}
    for r in members.groupBy("request_id", "partition").agg(
            F.count("*").alias("n"), F.sum("status").alias("p")).collect():
        counts[(r["request_id"], r["partition"])] = (int(r["n"]), int(r["p"]))
    labelled.unpersist()
    budgets = {}
    for (req, _part), _v in counts.items():
        n = sum(counts.get((req, x), (0, 0))[0] for x in ("train", "test"))
        p = sum(counts.get((req, x), (0, 0))[1] for x in ("train", "test"))
        budgets[req] = tiered_components(n, p)

    profiles = ctx.complete.select("sample_id", "values").join(usable_samples(ctx), "sample_id")
    cohorts_of = {r["request_id"]: r["cohorts"] for r in valid.select("request_id", "cohorts").collect()}
    cov_names = acronym_columns(ctx.t.sample_covariates) + [BURDEN]
    rows, n_scores = design_rows(members, ctx.complete, ctx.t.sample_covariates.select("sample_id", *cov_names),
                                 profiles, cohorts_of, budgets, cov_names)
    rows = rows.persist()

    specs, meta = [], {}
    c = len(cov_names)
    for req, k in n_scores.items():
        own = {BURDEN, *[ACRONYM_PREFIX + cohort for cohort in cohorts_of[req]]}
        covariates = np.array([name in own for name in cov_names])
        masks = {"full": np.concatenate([np.ones(k, bool), covariates]),
                 "expressions": np.concatenate([np.ones(k, bool), np.zeros(c, bool)]),
                 "covariates": np.concatenate([np.zeros(k, bool), covariates])}
        for fs in feature_sets:
            for ai, alpha in enumerate(alphas):
                for holdout in [-1] + list(range(N_FOLDS)):
                    mid = len(specs)
                    specs.append(ModelSpec(mid, str(req), holdout, alpha, 0.0, masks[fs]))
                    meta[mid] = (req, fs, ai, holdout)
    fitted = fit_many(rows, specs, max_iter=max_iter)
    out_dir = scratch_path(spark, out_name)
    found = evaluate(spark, rows, specs, meta, fitted, counts, out_dir, feature_sets)
    for kept in (rows, members, ctx.complete):
        kept.unpersist()
    return found


def classifier_report(spark: SparkSession, data_dir: str, max_iter: int = 60) -> DataFrame:
    """Per valid request and feature set: AUROC by partition, the chosen penalty, and signs of the coefficients.

    Requests that name the same genes, cohorts and seed are fitted once. Without a
    model, as where the training rows have one class, only the key is filled.
    """
    ctx = Context(spark, data_dir)
    valid = parse_requests(ctx.t.classifier_requests, ctx.t.genes, ctx.cohorts).where("valid")
    content = ["genes", "cohorts", "split_seed"]
    distinct = valid.groupBy(*content).agg(F.min("request_id").alias("request_id"))
    aurocs, models = fit_requests(ctx, distinct, max_iter=max_iter, out_name="classifier_report")
    by_partition = aurocs.groupBy("request_id", "feature_set").agg(
        *[F.max(F.when(F.col("partition") == p, F.col("auroc"))).alias(f"{p}_auroc") for p in ("train", "cv", "test")])
    report = by_partition.join(sign_counts(models), ["request_id", "feature_set"])
    keys = (valid.join(distinct.withColumnRenamed("request_id", "_fitted"), content)
            .select("request_id", "_fitted", F.explode(F.array(*map(F.lit, FEATURE_SETS))).alias("feature_set")))
    return (keys.join(report.withColumnRenamed("request_id", "_fitted"), ["_fitted", "feature_set"], "left")
            .select("request_id", "feature_set", "train_auroc", "cv_auroc", "test_auroc", "alpha",
                    "n_negative", "n_zero", "n_positive", "zero_share"))


def mutation_classifier(spark: SparkSession, data_dir: str, max_iter: int = 60) -> DataFrame:
    ctx = Context(spark, data_dir)
    parsed = parse_requests(ctx.t.classifier_requests, ctx.t.genes, ctx.cohorts)
    out = scratch_path(spark, "request_checks")
    rejected_requests(parsed).write.mode("error").parquet(out + "/rejected")
    unmatched_samples(align_inputs(ctx.known, PR.current_profiles(ctx.t.expression_profiles),
                                   ctx.t.sample_covariates)).write.mode("error").parquet(out + "/unmatched")
    valid = parsed.where("valid").select("request_id", "genes", "cohorts", "split_seed")
    return run_requests(ctx, valid, max_iter=max_iter, out_name="mutation_classifier")


def sign_counts(models: DataFrame) -> DataFrame:
    """Per model: its penalty, how many coefficients are negative, zero and positive, and the share of zeros."""
    counted = {"n_negative": lambda c: c < 0, "n_zero": lambda c: c == 0, "n_positive": lambda c: c > 0}
    return (models.select("request_id", "feature_set", "alpha",
                          *[F.size(F.filter("coef", test)).cast("long").alias(name) for name, test in counted.items()],
                          F.size("coef").alias("_all"))
            .withColumn("zero_share", safe_ratio(F.col("n_zero"), F.col("_all"))).drop("_all"))


_DECISION_SCHEMA = T.StructType([T.StructField("model_id", T.IntegerType()), T.StructField("part", T.StringType()),
                                 T.StructField("sample_id", T.StringType()),
                                 T.StructField("status", T.IntegerType()),
                                 T.StructField("decision_function", T.DoubleType())])


def decisions(rows: DataFrame, specs: list[ModelSpec], fitted: dict) -> DataFrame:
    """Decision values of each model on its evaluation rows: held-out fold, or train and test for refits."""
    spark = rows.sparkSession
    by_group: dict[str, list] = {}
    for s in specs:
        if fitted.get(s.model_id) is not None:
            b0, coef = fitted[s.model_id]
            by_group.setdefault(s.group, []).append((s.model_id, s.holdout, b0, coef))
    bc = spark.sparkContext.broadcast(by_group)

    def score(batches):
        models = bc.value
        for pdf in batches:
            outs = []
            for g, part in pdf.groupby("group", sort=False):
                ms = models.get(g)
                if not ms:
                    continue
                x = np.vstack([np.asarray(v, dtype=float) for v in part["x"]])
                for mid, holdout, b0, coef in ms:
                    z = x @ coef + b0
                    if holdout >= 0:
                        sel = part["fold"].to_numpy() == holdout
                        label = np.full(sel.sum(), f"fold{holdout}", dtype=object)
                    else:
                        sel = np.ones(len(part), bool)
                        label = part["partition"].to_numpy()[sel]
                    outs.append(pd.DataFrame({"model_id": np.full(sel.sum(), mid, dtype="int32"), "part": label,
                                              "sample_id": part["sample_id"].to_numpy()[sel],
                                              "status": part["status"].to_numpy()[sel].astype("int32"),
                                              "decision_function": z[sel]}))
            if outs:
                yield pd.concat(outs, ignore_index=True)

    return rows.mapInPandas(score, _DECISION_SCHEMA)


def model_aurocs(rows: DataFrame, specs: list[ModelSpec], fitted: Fits) -> dict[tuple[int, str], tuple]:
    """(AUROC, rows) by (model_id, part), for the parts of `decisions`; those not measured in fitting are here."""
    open_specs = [s for s in specs if fitted.get(s.model_id) is not None
                  and not any((s.model_id, part) in fitted.aurocs for part in (f"fold{s.holdout}", "train"))]
    if not open_specs:
        return fitted.aurocs
    measured = MT.auroc(decisions(rows, open_specs, fitted), ["model_id", "part"], "decision_function", "status")
    return fitted.aurocs | {(r["model_id"], r["part"]): (r["auroc"], r["n"]) for r in measured.collect()}


def evaluate(spark: SparkSession, rows: DataFrame, specs, meta, fitted, counts, out_dir: str,
             feature_sets=FEATURE_SETS) -> tuple[DataFrame, DataFrame]:
    """AUROC of the best candidates by partition, and these candidates' refits."""
    aucs = model_aurocs(rows, specs, fitted)
    # Mean fold AUROC per (request, feature set, alpha), weighted by fold size; best alpha wins, first on ties.
    cv: dict[tuple, list] = {}
    refit: dict[tuple, int] = {}
    for mid, (req, fs, ai, holdout) in meta.items():
        if holdout < 0:
            refit[(req, fs, ai)] = mid
            continue
        a = aucs.get((mid, f"fold{holdout}"))
        if a is not None and a[0] is not None:
            cv.setdefault((req, fs, ai), []).append(a)
    best: dict[tuple, tuple] = {}
    for (req, fs, ai), vals in cv.items():
        mean = sum(a * n for a, n in vals) / sum(n for _, n in vals)
        cur = best.get((req, fs))
        if cur is None or mean > cur[1]:
            best[(req, fs)] = (ai, mean)
    out = []
    reqs = sorted({m[0] for m in meta.values()} | {k[0] for k in counts})
    for req in reqs:
        for fs in feature_sets:
            choice = best.get((req, fs))
            mid = refit.get((req, fs, choice[0])) if choice else None
            for part in ("train", "cv", "test"):
                n, p = counts.get((req, "train" if part == "cv" else part), (0, 0))
                if part == "cv":
                    auc = choice[1] if choice else None
                else:
                    a = aucs.get((mid, part)) if mid is not None else None
                    auc = a[0] if a else None
                out.append((int(req), fs, part, n, p, None if auc is None else float(auc)))
    result = spark.createDataFrame(out, "request_id bigint, feature_set string, partition string, n bigint, "
                                        "positives bigint, auroc double")
    chosen = [mid for (req, fs), (ai, _m) in best.items() for mid in [refit.get((req, fs, ai))] if mid is not None]
    if chosen:
        decisions(rows, [specs[mid] for mid in chosen], fitted).write.mode("error").parquet(out_dir + "/predictions")
        MT.roc_curve(spark.read.parquet(out_dir + "/predictions"), ["model_id", "part"], "decision_function", "status").write.mode("error").parquet(
            out_dir + "/roc_points")
    coef_rows = [(mid, int(meta[mid][0]), meta[mid][1], specs[mid].alpha, float(fitted[mid][0]),
                  [float(v) for v in fitted[mid][1][specs[mid].mask]]) for mid in chosen if fitted.get(mid) is not None]
    models = spark.createDataFrame(coef_rows, "model_id int, request_id bigint, feature_set string, alpha double, "
                                              "intercept double, coef array<double>")
    models.write.mode("error").parquet(out_dir + "/coefficients")
    return result, models
