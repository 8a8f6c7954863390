"""Logistic regressions on the same rows, minimized together in shared passes.

A grid search fits every candidate on every fold. One by one, each fit reads all rows
in each of its iterations. Here a pass computes the losses and gradients of all open
models at once, so the rows are read as often as the slowest model needs, not as often
as all models together. Only sums come back; each model takes its next step from them.
"""

from __future__ import annotations

import logging
from collections.abc import Generator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)


@dataclass
class FoldModel:
    """A penalty and the fold that its fit leaves out."""
    holdout: int
    alpha: float
    l1_ratio: float


_BLOCK_ROWS = 512


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(batch["x"]).to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _blocks(rows: DataFrame) -> RDD:
    """`rows` in blocks of (folds, whether positive, features), which pass between Spark and NumPy as bytes.

    Few rows are dealt out over all cores.
    """
    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK_ROWS):
                part = batch.slice(start, _BLOCK_ROWS)
                columns = part["fold"].to_numpy().astype(np.int32), part["status"].to_numpy() == 1, _rows(part)
                yield pa.RecordBatch.from_pydict({name: pa.array([column.tobytes()], pa.binary())
                                                  for name, column in zip(("fold", "positive", "x"), columns)})

    def unpack(block):
        fold = np.frombuffer(block["fold"], np.int32)
        return fold, np.frombuffer(block["positive"], bool), np.frombuffer(block["x"]).reshape(len(fold), -1)

    packed = rows.mapInArrow(pack, "fold binary, positive binary, x binary")
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        packed = packed.repartition(cores)
    return packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def _sums(blocks: RDD, points: np.ndarray, holdouts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Of each model (row of `points`, intercept first): weighted loss and its gradient, summed over its rows.

    `weights` has each model's weight of a negative and of a positive row.
    """
    shared = blocks.context.broadcast((points, holdouts, weights))

    def over_rows(part):
        points, holdouts, weights = shared.value
        total = np.zeros((len(points), 1 + points.shape[1]))
        for fold, positive, x in part:
            weight = np.where(fold[:, None] != holdouts, np.where(positive[:, None], weights[:, 1], weights[:, 0]), 0.0)
            z = x @ points[:, 1:].T + points[:, 0]
            z[positive] *= -1    # now high where the model is wrong
            small = np.exp(-np.abs(z))
            total[:, 0] += (weight * (np.maximum(z, 0) + np.log1p(small))).sum(axis=0)
            slope = weight * np.where(z >= 0, 1.0, small) / (1 + small)
            slope[positive] *= -1
            total[:, 1] += slope.sum(axis=0)
            total[:, 2:] += slope.T @ x
        yield total

    found = blocks.mapPartitions(over_rows).treeReduce(np.add, depth=2 if blocks.getNumPartitions() > 16 else 1)
    shared.unpersist()
    return found


def _quasi_newton(direction: np.ndarray, memory: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """`direction` times the inverse curvature that the remembered (step, change of gradient) pairs imply."""
    shares = []
    for step, change in reversed(memory):
        shares.append(step @ direction / (step @ change))
        direction = direction - shares[-1] * change
    if memory:
        step, change = memory[-1]
        direction = direction * (step @ change) / (change @ change)
    for (step, change), share in zip(memory, reversed(shares)):
        direction = direction + (share - change @ direction / (step @ change)) * step
    return direction


def _descent(width: int, ridge: float, lasso: float, tol: float, remembered: int = 20
             ) -> Generator[np.ndarray, tuple[float, np.ndarray], tuple[np.ndarray, bool]]:
    """Minimize mean loss + lasso * |b|_1 + ridge / 2 * |b|^2 by orthant-wise L-BFGS (Andrew and Gao, 2007).

    Yields points, takes the mean loss and its gradient there, and returns the solution and
    whether it converged: the value is at most `tol` times the first one below the mean of
    the ten before.
    """
    ridge, lasso = (np.append(0.0, np.full(width - 1, penalty)) for penalty in (ridge, lasso))

    def penalized(point, loss, slope):
        return loss + ridge @ point ** 2 / 2 + lasso @ np.abs(point), slope + ridge * point

    now = np.zeros(width)
    value, slope = penalized(now, *(yield now))
    memory: list[tuple[np.ndarray, np.ndarray]] = []
    values = [value]
    while True:
        steepest = -np.where(now != 0, slope + lasso * np.sign(now),
                             np.sign(slope) * np.maximum(np.abs(slope) - lasso, 0))
        if np.abs(steepest).max() <= 1e-12 or len(values) > 10 and np.mean(values[-11:-1]) - value <= tol * values[0]:
            return now, True
        direction = _quasi_newton(steepest, memory)
        direction = np.where((lasso == 0) | (direction * steepest > 0), direction, 0.0)
        side = np.where(now != 0, np.sign(now), np.sign(steepest))
        length = 1.0 if memory else min(1.0, 1 / np.linalg.norm(steepest))
        while True:
            tried = now + length * direction
            tried = np.where((lasso == 0) | (tried * side > 0), tried, 0.0)
            new_value, new_slope = penalized(tried, *(yield tried))
            if new_value <= value - 1e-4 * steepest @ (tried - now) + 1e-14 * abs(value):    # rounding is no rise
                break
            length /= 2
            if length < 1e-10:
                break
        if length < 1e-10:
            if not memory:    # rounding hides any further progress
                return now, False
            memory = []
            continue
        if (tried - now) @ (new_slope - slope) > 1e-14 * np.sum((new_slope - slope) ** 2):
            memory = [*memory, (tried - now, new_slope - slope)][-remembered:]
        now, value, slope = tried, new_value, new_slope
        values.append(value)


def fit_on_folds(rows: DataFrame, models: list[FoldModel], tol: float = 1e-6, passes: int = 300) -> np.ndarray:
    """Coefficients of every model, intercept first, fitted on the rows of all folds but its own.

    `rows` has fold, status (0 or 1) and x; persist it. Classes are balanced among a model's
    rows. Each model minimizes sum(w * logloss) / sum(w) + alpha * (l1_ratio * |b|_1 +
    (1 - l1_ratio) / 2 * |b|^2). Where its rows have one class, its coefficients are 0.
    """
    data = rows.select("fold", "status", "x")
    width = 1 + (data.agg(F.max(F.size("x"))).first()[0] or 0)
    counts = data.groupBy("fold", "status").count().collect()
    classes = np.array([[sum(r["count"] for r in counts if r["status"] == c and r["fold"] != m.holdout) for c in (0, 1)]
                        for m in models], dtype=float)
    weights = 1 / (2 * np.maximum(classes, 1))    # a model's weights add up to 1
    holdouts = np.array([m.holdout for m in models])
    blocks = _blocks(data)
    found = np.zeros((len(models), width))
    going = {i: _descent(width, m.alpha * (1 - m.l1_ratio), m.alpha * m.l1_ratio, tol)
             for i, m in enumerate(models) if classes[i].all()}
    for i, descent in going.items():
        found[i] = next(descent)
    left = 0
    for _ in range(passes):
        if not going:
            break
        at = np.array([*going])
        for i, sums in zip(at, _sums(blocks, found[at], holdouts[at], weights[at])):
            try:
                found[i] = going[i].send((sums[0], sums[1:]))
            except StopIteration as end:
                found[i], converged = end.value
                left += not converged
                del going[i]
    blocks.unpersist()
    if left := left + len(going):
        LOG.warning("%d of %d models have not converged", left, len(models))
    return found


def held_out_scores(rows: DataFrame, models: list[FoldModel], coefficients: np.ndarray) -> DataFrame:
    """(model, fold, status, decision_function): every row's score by each model that left it out."""
    holdouts = np.array([m.holdout for m in models])

    def score(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x, fold, status = _rows(batch), batch["fold"].to_numpy(), batch["status"].to_numpy()
            for held in np.unique(fold):
                own, at = np.flatnonzero(holdouts == held), fold == held
                scores = x[at] @ coefficients[own, 1:].T + coefficients[own, 0]
                yield pa.RecordBatch.from_pydict({
                    "model": np.tile(own, at.sum()).astype(np.int32), "fold": np.full(scores.size, held, np.int32),
                    "status": np.repeat(status[at], len(own)).astype(np.int32), "decision_function": scores.ravel()})

    return rows.select("fold", "status", "x").mapInArrow(
        score, "model int, fold int, status int, decision_function double")
