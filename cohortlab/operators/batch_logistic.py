"""Many class-balanced elastic-net logistic models fitted in the same passes over the data.

A study fits thousands of small models: per request, feature set, penalty and
fold. Fitting them one by one would spend its time scheduling jobs. Here the rows
of a group go to one task, which fits all of the group's models and measures their
AUROC; only models and their scores are returned. A large group's models may be
shared out among several tasks that each get the rows.

A group of more than `rows_per_task` rows stays spread over many tasks instead.
Its models advance together: each iteration is one Spark job in which every Arrow
batch of rows computes gradient partials, and only their sums are returned.

Rows carry a `group` key (for example a request), a `fold` (-1 for rows held out
from fitting altogether) and a feature array `x` whose width is fixed per group.
A model is (group, held-out fold or -1 for "all folds", alpha, l1_ratio, feature
mask). Its rows are the group's rows with fold >= 0 and fold != held-out fold,
weighted n / (2 * class size) over exactly those rows.

The solver is accelerated proximal gradient (Beck and Teboulle, 2009) in a fixed
diagonal metric: 0.25 * lambda_max of the Jacobi-scaled weighted Gram matrix times
the Gram matrix's diagonal majorizes each model's curvature, so steps are per
coordinate and need no line search. It runs to a tolerance or an iteration budget;
studies use it to rank samples, not for exact coefficients (single exact fits use
MLlib).

The same solver fits the squared hinge loss max(0, 1 - y z)^2 with y in {-1, 1}
(an L2 support vector machine); its curvature bound is 2 X^T W X instead of
0.25 X^T W X.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = logging.getLogger(__name__)

CURVATURE = {"logistic": 0.25, "squared_hinge": 2.0}


@dataclass
class ModelSpec:
    model_id: int
    group: str
    holdout: int            # fold left out; -1 fits on every fold >= 0
    alpha: float
    l1_ratio: float
    mask: np.ndarray        # bool, one entry per feature of the group


def _group_models(specs: list[ModelSpec]) -> dict[str, list[ModelSpec]]:
    out: dict[str, list[ModelSpec]] = {}
    for s in specs:
        out.setdefault(s.group, []).append(s)
    return out


def _same_rows_and_features(specs: list[ModelSpec]) -> list[list[ModelSpec]]:
    """Models that differ in their penalty alone, those with most features first."""
    out: dict[tuple, list[ModelSpec]] = {}
    for s in specs:
        out.setdefault((s.holdout, s.mask.tobytes()), []).append(s)
    return sorted(out.values(), key=lambda ms: -int(ms[0].mask.sum()))


def _curvature(gram: np.ndarray, loss: str) -> np.ndarray:
    """Bound on the curvature of each coordinate, from the weighted mean of the rows' [1, x] [1, x]^T."""
    diag = np.maximum(np.diag(gram), 1e-12)
    return CURVATURE[loss] * float(np.linalg.eigvalsh(gram / np.sqrt(np.outer(diag, diag))).max()) * diag


def _slope(z: np.ndarray, y: np.ndarray, loss: str) -> np.ndarray:
    """Derivative of the loss by the decision values `z` (rows x models), which are overwritten."""
    if loss == "squared_hinge":
        sign = 2.0 * y[:, None] - 1.0
        return -2.0 * sign * np.maximum(0.0, 1.0 - sign * z)
    np.clip(z, -35, 35, out=z)
    np.exp(np.negative(z, out=z), out=z)
    z += 1.0
    np.reciprocal(z, out=z)
    z -= y[:, None]
    return z


class _Descent:
    """Models (rows of `coef`, intercept first) that advance together, each until it has converged."""

    def __init__(self, specs: list[ModelSpec], curvature: np.ndarray, keep: np.ndarray):
        self.ridge = np.array([s.alpha * (1 - s.l1_ratio) for s in specs])[:, None]
        self.lasso = np.array([s.alpha * s.l1_ratio for s in specs])[:, None]
        penalty = np.hstack([np.zeros_like(self.ridge), np.repeat(self.ridge, keep.shape[1] - 1, axis=1)])
        self.keep, self.step = keep, np.where(keep, 1.0 / (curvature + penalty + 1e-12), 0.0)
        self.coef, self.prev = np.zeros(keep.shape), np.zeros(keep.shape)
        self.t, self.open = np.ones(len(specs)), np.ones(len(specs), dtype=bool)

    def look(self) -> np.ndarray:
        """Where the open models need their gradients."""
        on = self.open
        t_next = (1 + np.sqrt(1 + 4 * self.t[on] ** 2)) / 2
        ahead = self.coef[on] + ((self.t[on] - 1) / t_next)[:, None] * (self.coef[on] - self.prev[on])
        self.t[on] = t_next
        return ahead

    def advance(self, v: np.ndarray, grad: np.ndarray, tol: float) -> None:
        """One step of the open models from `v`, where their mean loss has the gradient `grad`."""
        on = np.flatnonzero(self.open)
        step = self.step[on]
        grad[:, 1:] += self.ridge[on] * v[:, 1:]
        moved = v - step * grad
        moved[:, 1:] = np.sign(moved[:, 1:]) * np.maximum(np.abs(moved[:, 1:]) - step[:, 1:] * self.lasso[on], 0.0)
        moved = np.where(self.keep[on], moved, 0.0)
        change = np.maximum(np.abs(moved - self.coef[on]), np.abs(moved - v)).max(axis=1)
        # Momentum that points uphill is given up.
        uphill = ((v - moved) * (moved - self.coef[on]) / np.maximum(step, 1e-300)).sum(axis=1) > 0
        self.t[on[uphill]] = 1.0
        self.prev[on], self.coef[on] = self.coef[on], moved
        self.open[on[change <= tol * (1.0 + np.abs(moved).max(axis=1))]] = False


def _class_counts(rows: DataFrame) -> dict[tuple, int]:
    agg = rows.groupBy("group", "fold", "status").agg(F.count("*").alias("n"))
    return {(r["group"], r["fold"], r["status"]): int(r["n"]) for r in agg.collect()}


def _model_weights(spec: ModelSpec, counts: dict, folds: dict) -> tuple[float, float] | None:
    """(weight of negatives, weight of positives), or None for a one-class model."""
    use = [f for f in folds.get(spec.group, []) if f != spec.holdout]
    n0 = sum(counts.get((spec.group, f, 0), 0) for f in use)
    n1 = sum(counts.get((spec.group, f, 1), 0) for f in use)
    if n0 == 0 or n1 == 0:
        return None
    n = n0 + n1
    return n / (2.0 * n0), n / (2.0 * n1)


#: So many partial sums at most meet in one task.
_FANIN = 256


def added_up(partials: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each key, with the sum of the arrays `vals`, added in two levels."""
    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.iloc[:1].assign(vals=[np.sum(np.vstack(pdf["vals"].to_numpy()), axis=0)])

    level = partials.withColumn("_bucket", F.pmod(F.spark_partition_id(), F.lit(_FANIN)))
    level = level.groupBy(*keys, "_bucket").applyInPandas(add, level.schema).drop("_bucket")
    return level.groupBy(*keys).applyInPandas(add, level.schema)


_GRAM_SCHEMA = T.StructType([
    T.StructField("group", T.StringType()), T.StructField("fold", T.IntegerType()),
    T.StructField("status", T.IntegerType()), T.StructField("vals", T.ArrayType(T.DoubleType())),
])


def _curvatures(rows: DataFrame, by_group: dict, weights: dict, loss: str) -> dict[int, np.ndarray]:
    """One pass: the curvature bound of each first model of _same_rows_and_features, by model_id.

    The Gram matrices of a group's folds and classes are added up and used in the tasks.
    """

    def per_batch(batches):
        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            for (g, f, c), part in pdf.groupby(["group", "fold", "status"], sort=False):
                x = np.vstack([np.asarray(v, dtype=float) for v in part["x"]])
                xa = np.hstack([np.ones((x.shape[0], 1)), x])
                gram = xa.T @ xa
                key = (g, int(f), int(c))
                acc[key] = acc[key] + gram if key in acc else gram
        if acc:
            keys = list(acc)
            yield pd.DataFrame({"group": [k[0] for k in keys], "fold": np.array([k[1] for k in keys], dtype="int32"),
                                "status": np.array([k[2] for k in keys], dtype="int32"),
                                "vals": [acc[k].ravel() for k in keys]})

    def bounds(pdf: pd.DataFrame) -> pd.DataFrame:
        width = int(round(np.sqrt(len(pdf["vals"].iloc[0]))))
        ids, found = [], []
        for spec, *_ in _same_rows_and_features(by_group.get(pdf["group"].iloc[0], [])):
            used = pdf[pdf["fold"] != spec.holdout]
            weight = np.where(used["status"] > 0, weights[spec.model_id][1], weights[spec.model_id][0])
            gram = sum(w * np.asarray(v) for w, v in zip(weight, used["vals"])).reshape(width, width)
            keep = np.concatenate([[True], spec.mask])
            ids.append(spec.model_id)
            # The first entry of the Gram matrix is the sum of the weights.
            found.append(_curvature(gram[np.ix_(keep, keep)] / gram[0, 0], loss))
        return pd.DataFrame({"model_id": np.array(ids, dtype="int32"), "vals": found})

    parts = rows.where(F.col("fold") >= 0).select("group", "fold", "status", "x").mapInPandas(per_batch, _GRAM_SCHEMA)
    found = (added_up(parts, ["group", "fold", "status"]).groupBy("group")
             .applyInPandas(bounds, "model_id int, vals array<double>").toPandas())
    return dict(zip(found["model_id"], found["vals"]))


#: So many partial sums at most are returned as they are.
_DIRECT_VALUES = 16_000_000


def _partials(rows: DataFrame, state: dict, loss: str) -> dict[str, np.ndarray]:
    """One pass: per group, the summed gradient partials (models x (1 + width)) of the weighted log loss."""
    spark = rows.sparkSession
    bc = spark.sparkContext.broadcast(state)

    def per_batch(batches):
        st = bc.value
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            for g, part in pdf.groupby("group", sort=False):
                models = st.get(g)
                if models is None:
                    continue
                x = np.vstack([np.asarray(v, dtype=float) for v in part["x"]])
                xa = np.hstack([np.ones((x.shape[0], 1)), x])
                y = part["status"].to_numpy(dtype=float)
                fold = part["fold"].to_numpy()
                use = (fold[:, None] >= 0) & (fold[:, None] != models["holdout"][None, :])
                w = np.where(use, np.where(y[:, None] > 0, models["w1"][None, :], models["w0"][None, :]), 0.0)
                z = xa @ models["coef"].T
                contrib = (w * _slope(z, y, loss)).T @ xa
                acc[g] = acc[g] + contrib if g in acc else contrib
        if acc:
            keys = list(acc)
            yield pd.DataFrame({"group": keys, "vals": [acc[k].ravel() for k in keys]})

    parts = rows.select("group", "fold", "status", "x").mapInPandas(per_batch, _GROUP_SCHEMA)
    values = rows.rdd.getNumPartitions() * sum(models["coef"].size for models in state.values())
    # Shuffled sums stay on disk, and there is a pass for every iteration.
    pdf = (parts if values <= _DIRECT_VALUES else added_up(parts, ["group"])).toPandas()
    bc.unpersist()
    found: dict[str, np.ndarray] = {}
    for g, vals in zip(pdf["group"], pdf["vals"]):
        found[g] = found[g] + vals if g in found else np.asarray(vals, dtype=float)
    return found


_GROUP_SCHEMA = T.StructType([T.StructField("group", T.StringType()),
                              T.StructField("vals", T.ArrayType(T.DoubleType()))])


class Fits(dict):
    """model_id -> (intercept, coefficients), or None for a model with one class.

    `converged` has the ids that are. `aurocs` has (AUROC, rows) by (model_id, part) for the models whose group one
    task held; the parts are "fold<k>" for the fold held out, or "train" and "test".
    """

    def __init__(self, ids):
        super().__init__(dict.fromkeys(ids))
        self.converged: set[int] = set()
        self.aurocs: dict[tuple[int, str], tuple[float | None, int]] = {}


#: A block of rows that stays in a core's cache while its gradients are computed.
_BLOCK_ROWS = 1024


def _fit_in_task(x: np.ndarray, y: np.ndarray, specs: list[ModelSpec], max_iter: int, tol: float,
                 loss: str) -> _Descent:
    """Models without a mask of their own, on exactly these rows; the first column of `x` is 1."""
    weight = np.where(y > 0, len(y) / (2.0 * y.sum()), len(y) / (2.0 * (len(y) - y.sum())))
    gram = np.zeros((x.shape[1], x.shape[1]))
    blocks = [slice(a, a + _BLOCK_ROWS) for a in range(0, len(y), _BLOCK_ROWS)]
    for b in blocks:
        gram += (x[b] * weight[b, None]).T @ x[b]
    models = _Descent(specs, _curvature(gram / weight.sum(), loss), np.ones((len(specs), x.shape[1]), dtype=bool))
    for _ in range(max_iter):
        if not models.open.any():
            break
        v = models.look()
        grad = np.zeros(v.shape)
        for b in blocks:
            grad += (weight[b, None] * _slope(x[b] @ v.T, y[b], loss)).T @ x[b]
        models.advance(v, grad / weight.sum(), tol)
    return models


def ranked_auroc(scores: np.ndarray, y: np.ndarray) -> float | None:
    """Area under the ROC curve with ties counted half; None for one class."""
    positives = int(y.sum())
    if not 0 < positives < len(y):
        return None
    _, place, count = np.unique(scores, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(count) - (count - 1) / 2.0)[place]
    return float((ranks[y > 0].sum() - positives * (positives + 1) / 2.0) / (positives * (len(y) - positives)))


_FIT_SCHEMA = ("model_id int, coef array<double>, converged boolean, parts array<string>, aurocs array<double>, "
               "counts array<bigint>")
_FIT_ARROW = pa.schema({"model_id": pa.int32(), "coef": pa.list_(pa.float64()), "converged": pa.bool_(),
                        "parts": pa.list_(pa.string()), "aurocs": pa.list_(pa.float64()),
                        "counts": pa.list_(pa.int64())})


def _fit_whole_groups(rows: DataFrame, by_group: dict, max_iter: int, tol: float, loss: str, out: Fits) -> None:
    """Fit the models of groups that one task can hold, and add them to `out`."""
    sc = rows.sparkSession.sparkContext
    alike = {g: _same_rows_and_features(ms) for g, ms in by_group.items()}
    shares = min(max(map(len, alike.values())), max(1, 2 * sc.defaultParallelism // len(alike)))
    shared = sc.broadcast(alike)

    def fit(table: pa.Table) -> pa.Table:
        group, share = table["group"][0].as_py(), table["_share"][0].as_py()
        y, fold = table["status"].to_numpy().astype(float), table["fold"].to_numpy()
        x = pc.list_flatten(table["x"]).to_numpy().reshape(len(y), -1)
        del table
        found = []
        for specs in shared.value.get(group, [])[share::shares]:
            holdout, mask = specs[0].holdout, specs[0].mask
            used = (fold >= 0) & (fold != holdout)
            features = np.ones((used.sum(), 1 + mask.sum()))
            features[:, 1:] = x[np.ix_(used, mask)]
            models = _fit_in_task(features, y[used], specs, max_iter, tol, loss)
            del features
            coefs = np.zeros((len(specs), 1 + len(mask)))
            coefs[:, np.concatenate([[True], mask])] = models.coef
            every = x @ coefs[:, 1:].T + coefs[:, 0]
            parts = {f"fold{holdout}": fold == holdout} if holdout >= 0 else {"train": fold >= 0, "test": fold < 0}
            parts = {name: rows for name, rows in parts.items() if rows.any()}
            scores = {name: every[rows] for name, rows in parts.items()}
            for j, spec in enumerate(specs):
                found.append({"model_id": spec.model_id, "coef": coefs[j], "converged": not models.open[j],
                              "parts": list(parts), "counts": [int(rows.sum()) for rows in parts.values()],
                              "aurocs": [ranked_auroc(scores[name][:, j], y[rows]) for name, rows in parts.items()]})
        return pa.Table.from_pylist(found, schema=_FIT_ARROW)

    n_tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * sc.defaultParallelism)
    found = (rows.select("group", "fold", "status", "x", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("_share"))
             .repartition(n_tasks, "group", "_share").groupBy("group", "_share").applyInArrow(fit, _FIT_SCHEMA)).toArrow()
    shared.unpersist()
    for batch in found.to_batches():
        coefs = batch["coef"]
        for i, (mid, converged, parts, aurocs, counts) in enumerate(zip(
                *(batch[c].to_pylist() for c in ("model_id", "converged", "parts", "aurocs", "counts")))):
            coef = coefs[i].values.to_numpy()
            out[mid] = (float(coef[0]), coef[1:])
            out.aurocs.update({(mid, part): (a, n) for part, a, n in zip(parts, aurocs, counts)})
            if converged:
                out.converged.add(mid)


def _fit_divided_groups(rows: DataFrame, by_group: dict, counts: dict, weights: dict, rows_per_task: int,
                        max_iter: int, tol: float, loss: str, out: Fits) -> None:
    """Fit the models of groups that are spread over several tasks, and add them to `out`."""
    sizes: dict[str, int] = {}
    for (g, _f, _c), n in counts.items():
        sizes[g] = sizes.get(g, 0) + n
    salts = F.create_map(*[F.lit(v) for g in by_group for v in (g, -(-sizes[g] // rows_per_task))])
    n_tasks = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    data = (rows.select("group", "fold", "status", "x")
            .withColumn("_salt", F.pmod(F.xxhash64("x"), salts[F.col("group")]))
            .repartition(n_tasks, "group", "_salt").drop("_salt").persist())
    bounds = _curvatures(data, by_group, weights, loss)

    blocks = {}
    for g, ms in by_group.items():
        first = {s.model_id: alike[0].model_id for alike in _same_rows_and_features(ms) for s in alike}
        keep = np.array([np.concatenate([[True], s.mask]) for s in ms])
        curvature = np.zeros(keep.shape)
        for j, s in enumerate(ms):
            curvature[j, keep[j]] = bounds[first[s.model_id]]
        w0, w1 = (np.array([weights[s.model_id][c] for s in ms]) for c in (0, 1))
        wsum = np.array([sum(n * weights[s.model_id][c] for (gg, f, c), n in counts.items()
                             if gg == g and f >= 0 and f != s.holdout) for s in ms])
        blocks[g] = (_Descent(ms, curvature, keep), w0, w1, np.array([s.holdout for s in ms]), wsum)

    for _ in range(max_iter):
        state = {g: {"holdout": holdout[b.open], "w0": w0[b.open], "w1": w1[b.open], "coef": b.look()}
                 for g, (b, w0, w1, holdout, _w) in blocks.items() if b.open.any()}
        if not state:
            break
        grads = _partials(data, state, loss)
        for g, at in state.items():
            b, *_, wsum = blocks[g]
            b.advance(at["coef"], grads[g].reshape(at["coef"].shape) / wsum[b.open, None], tol)
    data.unpersist()
    for g, (b, *_) in blocks.items():
        for j, s in enumerate(by_group[g]):
            out[s.model_id] = (float(b.coef[j, 0]), b.coef[j, 1:].copy())
            if not b.open[j]:
                out.converged.add(s.model_id)


#: So many features, of all rows together, at most are held by one task.
_TASK_VALUES = 16_000_000


def fit_many(rows: DataFrame, specs: list[ModelSpec], max_iter: int = 100, tol: float = 1e-6,
             rows_per_task: int | None = None, loss: str = "logistic") -> Fits:
    """Fit every model, until none of its coefficients changes by more than `tol`, relatively, or for `max_iter` passes.

    `loss` is "logistic" or "squared_hinge".

    `rows` has columns group (string), fold (int), status (int), x (array<double>).
    Groups larger than `rows_per_task` are split over several tasks by a hash salt,
    so one very large group never lands in a single task. By default these are the
    rows whose features take about 128 MB.
    """
    if rows_per_task is None:
        rows_per_task = _TASK_VALUES // max((1 + len(s.mask) for s in specs), default=1)
    counts = _class_counts(rows)
    folds: dict[str, set[int]] = {}
    sizes: dict[str, int] = {}
    for (g, f, _), n in counts.items():
        sizes[g] = sizes.get(g, 0) + n
        if f >= 0:
            folds.setdefault(g, set()).add(f)
    weights = {s.model_id: _model_weights(s, counts, folds) for s in specs}
    live = [s for s in specs if weights[s.model_id] is not None]
    out = Fits(s.model_id for s in specs)
    by_group = _group_models(live)
    divided = {g: ms for g, ms in by_group.items() if sizes[g] > rows_per_task}
    whole = {g: ms for g, ms in by_group.items() if g not in divided}
    if whole:
        _fit_whole_groups(rows.where(F.col("group").isin(list(whole))), whole, max_iter, tol, loss, out)
    if divided:
        _fit_divided_groups(rows.where(F.col("group").isin(list(divided))), divided, counts, weights, rows_per_task,
                            max_iter, tol, loss, out)
    if left := len(live) - len(out.converged):
        LOG.warning("%d of %d models have not converged after %d passes", left, len(live), max_iter)
    return out
