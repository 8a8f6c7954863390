"""Principal components and projections of array-valued profiles.

* Exact PCA uses MLlib's PCA, whose covariance is summed across partitions in the
  JVM (a tree aggregate); only the d x d covariance reaches the driver, which is
  right up to a few thousand features.
* Randomized PCA (subspace iteration, Halko, Martinsson and Tropp 2011) never
  forms the d x d matrix: each pass sums X^T (X Q) over Arrow batches, and the
  driver holds d x (k + oversampling) numbers. Use it for wide inputs.
* Random projection multiplies each batch by a seeded Gaussian matrix that every
  task regenerates from the seed, so nothing but the seed is shipped.

Components are signed so that each one's largest absolute loading is positive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fix_signs(components: np.ndarray) -> np.ndarray:
    """Flip each column (component) so its largest absolute entry is positive."""
    comps = components.copy()
    for j in range(comps.shape[1]):
        i = int(np.argmax(np.abs(comps[:, j])))
        if comps[i, j] < 0:
            comps[:, j] = -comps[:, j]
    return comps


@dataclass
class PCAResult:
    """Eigenvalues of the centred covariance (divisor n - 1), loadings and the mean."""
    eigenvalues: np.ndarray
    total_variance: float
    components: np.ndarray      # d x k, unit columns
    mean: np.ndarray            # d
    n: int

    def spectrum_rows(self, limit: int | None = None) -> list[tuple]:
        ev = self.eigenvalues if limit is None else self.eigenvalues[:limit]
        cum = np.cumsum(ev)
        total = self.total_variance
        return [(i + 1, float(v), float(v / total), float(c / total)) for i, (v, c) in enumerate(zip(ev, cum))]


def _vector_input(df: DataFrame, values: str) -> DataFrame:
    return df.select(array_to_vector(F.col(values)).alias("_v"))


def exact_pca(df: DataFrame, values: str = "values", k: int | None = None) -> PCAResult:
    """PCA of the rows of an array column via MLlib's distributed covariance."""
    stats = df.select(F.count("*").alias("n")).first()
    n = int(stats["n"])
    d = len(df.select(values).first()[values])
    k_all = min(n - 1, d) if k is None else min(k, n - 1, d)
    vec = _vector_input(df, values)
    model = PCA(k=max(k_all, 1), inputCol="_v", outputCol="_p").fit(vec)
    ratios = np.asarray(model.explainedVariance.toArray())
    comps = np.asarray(model.pc.toArray())
    mean, total = _mean_and_trace(df, values, d)
    eig = ratios * total
    return PCAResult(eig[:k_all], total, fix_signs(comps[:, :k_all]), mean, n)


def _mean_and_trace(df: DataFrame, values: str, d: int) -> tuple[np.ndarray, float]:
    """Column means and the trace of the covariance (sum of sample variances)."""
    long = df.select(F.posexplode(values).alias("j", "x"))
    rows = long.groupBy("j").agg(F.avg("x").alias("m"), F.var_samp("x").alias("v")).collect()
    mean = np.zeros(d)
    trace = 0.0
    for r in rows:
        mean[r["j"]] = r["m"]
        trace += float(r["v"] or 0.0)
    return mean, trace


def project(df: DataFrame, result: PCAResult, k: int, values: str = "values", output: str = "scores") -> DataFrame:
    """Centred scores on the first k components (not whitened), one matrix product per Arrow batch.

    Rows must hold no nulls.
    """
    comps, mean = result.components[:, :k], result.mean

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def scores(rows: pd.Series) -> pd.Series:
        return pd.Series(list((np.vstack(rows.to_numpy()) - mean) @ comps) if len(rows) else [], dtype=object)

    return df.withColumn(output, scores(values))


_GRAM_SCHEMA = T.StructType([T.StructField("row", T.IntegerType()), T.StructField("vals", T.ArrayType(T.DoubleType()))])


def _sum_xtxq(df: DataFrame, values: str, mean: np.ndarray, q: np.ndarray) -> np.ndarray:
    """X_c^T (X_c Q) summed over all rows, with X_c the centred rows; returns d x l."""
    d, l = q.shape

    def partial(batches):
        acc = np.zeros((d, l))
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack([np.asarray(r, dtype=float) for r in pdf[values]]) - mean
            acc += x.T @ (x @ q)
            seen = True
        if seen:
            yield pd.DataFrame({"row": np.arange(d, dtype="int32"), "vals": list(acc)})

    parts = df.select(values).mapInPandas(partial, _GRAM_SCHEMA)
    summed = (parts.select("row", F.posexplode("vals").alias("j", "v"))
              .groupBy("row", "j").agg(F.sum("v").alias("v"))
              .collect())
    out = np.zeros((d, l))
    for r in summed:
        out[r["row"], r["j"]] = r["v"]
    return out


def randomized_pca(df: DataFrame, k: int, values: str = "values", oversample: int = 10,
                   iterations: int = 4, seed: int = 0) -> PCAResult:
    """Top-k PCA by randomized subspace iteration with Rayleigh-Ritz extraction.

    Each pass is one Spark job over the rows; the driver orthonormalizes a
    d x (k + oversample) block between passes.
    """
    d = len(df.select(values).first()[values])
    n = df.count()
    mean, total = _mean_and_trace(df, values, d)
    l = min(k + oversample, d)
    rng = np.random.default_rng(seed)
    q, _ = np.linalg.qr(rng.standard_normal((d, l)))
    for _ in range(iterations):
        z = _sum_xtxq(df, values, mean, q)
        q, _ = np.linalg.qr(z)
    z = _sum_xtxq(df, values, mean, q)
    small = q.T @ z
    small = (small + small.T) / 2
    w, v = np.linalg.eigh(small)
    order = np.argsort(w)[::-1][:k]
    eig = w[order] / (n - 1)
    comps = fix_signs(q @ v[:, order])
    return PCAResult(eig, total, comps, mean, n)


_SUM_FANIN = 32
_BLOCK_VALUES = 1 << 20


def _rows_of_block(d: int) -> int:
    return max(1, _BLOCK_VALUES // max(d, 1))


def _smaller_as_rows(n: int, d: int) -> bool:
    """Whether n rows of d features, once for each block, are smaller than their X^T X."""
    return n * -(-d // _rows_of_block(d)) < d


def _moment_partials(df: DataFrame, group: str, values: str) -> DataFrame:
    """What each partition adds to group_moment_sums; where the column sums `s` are null, `ss` holds n whole rows."""
    partial = T.StructType([df.schema[group], T.StructField("block", T.IntegerType()),
                            T.StructField("n", T.LongType()), T.StructField("s", T.ArrayType(T.DoubleType())),
                            T.StructField("ss", T.ArrayType(T.DoubleType()))])

    def per_partition(batches):
        acc: dict = {}
        waiting: dict = {}
        for pdf in batches:
            for g, part in pdf.groupby(group, sort=False):
                x = np.vstack([np.asarray(v, dtype=float) for v in part[values]])
                if g in waiting:
                    x = np.vstack([waiting.pop(g), x])
                if g not in acc and _smaller_as_rows(*x.shape):
                    waiting[g] = x
                    continue
                cur = acc.setdefault(g, [0, 0.0, 0.0])
                cur[0] += x.shape[0]
                cur[1] = cur[1] + x.sum(axis=0)
                cur[2] = cur[2] + x.T @ x
        for g, (n, s, ss) in acc.items():
            r = _rows_of_block(len(s))
            starts = list(range(0, len(s), r))
            yield pd.DataFrame({group: [g] * len(starts), "block": np.arange(len(starts), dtype=np.int32),
                                "n": np.full(len(starts), n), "s": [s[a:a + r] for a in starts],
                                "ss": [ss[a:a + r].ravel() for a in starts]})
        for g, x in waiting.items():
            blocks = -(-x.shape[1] // _rows_of_block(x.shape[1]))
            yield pd.DataFrame({group: [g] * blocks, "block": np.arange(blocks, dtype=np.int32),
                                "n": np.full(blocks, len(x)), "s": [None] * blocks, "ss": [x.ravel()] * blocks})

    return df.select(group, values).where(F.col(group).isNotNull()).mapInPandas(per_partition, partial)


def group_moment_sums(df: DataFrame, group: str, values: str = "values", fanin: int = _SUM_FANIN) -> DataFrame:
    """Per group: n, column sums and X^T X in row blocks, as (group, block, n, s, ss).

    Block b holds rows b*r .. b*r + r - 1 of X^T X (r rows of d, about a million
    numbers) flattened in `ss`, and the matching column sums in `s`.

    Every input partition folds its own rows into one partial per group it holds, so a
    group with a third of all rows is spread over as many tasks as its rows fill. Where
    a partition has so few rows of a group that they are smaller than their X^T X, the
    rows themselves are passed on, so no more is shuffled than the rows amount to. The
    partials are then summed block by block in two levels (first within buckets of
    input partitions, then across the buckets; with at most `fanin` input partitions
    one level already is enough). Rows must hold no nulls.
    """
    def add(pdf, last=True):
        n, block, s, ss = int(pdf["n"].sum()), int(pdf["block"].iloc[0]), None, None
        unfolded = pdf["s"].isna()
        if unfolded.any():
            x = np.concatenate(pdf.loc[unfolded, "ss"].to_numpy()).reshape(int(pdf.loc[unfolded, "n"].sum()), -1)
            if not last and unfolded.all() and _smaller_as_rows(*x.shape):
                ss = x.ravel()
            else:
                own = x[:, block * _rows_of_block(x.shape[1]):][:, :_rows_of_block(x.shape[1])]
                s, ss = own.sum(axis=0), (own.T @ x).ravel()
        for more_s, more_ss in zip(pdf.loc[~unfolded, "s"], pdf.loc[~unfolded, "ss"]):
            s, ss = (more_s, more_ss) if s is None else (s + more_s, ss + more_ss)
        return pd.DataFrame({group: [pdf[group].iloc[0]], "block": [block], "n": [n], "s": [s], "ss": [ss]})

    partials = _moment_partials(df, group, values)
    partial = partials.schema
    if partials.rdd.getNumPartitions() > fanin:
        partials = (partials.withColumn("_bucket", F.pmod(F.spark_partition_id(), F.lit(fanin)))
                    .groupBy(group, "_bucket", "block").applyInPandas(lambda pdf: add(pdf, last=False), partial))
    return partials.groupBy(group, "block").applyInPandas(lambda pdf: add(pdf), partial)


def moments_from_blocks(pdf: pd.DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, column sums, X^T X) of one group from its rows of group_moment_sums."""
    pdf = pdf.sort_values("block")
    s = np.concatenate([np.asarray(v, dtype=float) for v in pdf["s"]])
    gram = np.concatenate([np.asarray(v, dtype=float) for v in pdf["ss"]]).reshape(len(s), len(s))
    return int(pdf["n"].iloc[0]), s, gram


def covariance_from_moments(n: int, s: np.ndarray, gram: np.ndarray,
                            standardize: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(mean, scale, covariance) of n rows; with `standardize`, of their z-scores, where constant features are 0.

    A constant feature has scale infinity, so that dividing by the scale gives 0.
    """
    mean = s / n
    cov = (gram - n * np.outer(mean, mean)) / n
    cov = (cov + cov.T) / 2
    if not standardize:
        return mean, np.ones(len(mean)), cov
    var = np.diag(cov).copy()
    scale = np.where(var <= 1e-12 * np.maximum(mean ** 2, 1e-300), np.inf, np.sqrt(np.maximum(var, 0.0)))
    return mean, scale, cov / scale[:, None] / scale


def grouped_pca(df: DataFrame, group: str, k: int = 10, values: str = "values", standardize: bool = True,
                min_rows: int | None = None) -> DataFrame:
    """Separate PCA per group: (group, component, ratio, n_samples) for components 1..k.

    With `standardize`, each group is z-scored with its own mean and population
    standard deviation first (constant features become 0), so the spectrum is that
    of the group's correlation matrix. The per-group X^T X comes from
    group_moment_sums; each group's eigen-decomposition then runs in its own task,
    whose input is d x d whatever the group's size. Groups with fewer than
    `min_rows` (default k + 1) rows are left out.
    """
    min_rows = min_rows if min_rows is not None else k + 1
    sums = group_moment_sums(df, group, values)
    key_type = df.schema[group].dataType
    out = T.StructType([T.StructField(group, key_type), T.StructField("component", T.IntegerType()),
                        T.StructField("ratio", T.DoubleType()), T.StructField("n_samples", T.LongType())])

    def spectrum(pdf):
        n, s, gram = moments_from_blocks(pdf)
        if n < min_rows:
            return pd.DataFrame(columns=[f.name for f in out.fields])
        mean, _, cov = covariance_from_moments(n, s, gram, standardize)
        eig = np.clip(np.linalg.eigvalsh(cov)[::-1], 0.0, None)
        total = float(np.trace(cov))
        m = min(k, n - 1, len(mean))
        ratios = [float(e / total) if total > 0 else None for e in eig[:m]]
        return pd.DataFrame({group: [pdf[group].iloc[0]] * m, "component": np.arange(1, m + 1, dtype=np.int32),
                             "ratio": ratios, "n_samples": np.full(m, n, dtype=np.int64)})

    return sums.groupBy(group).applyInPandas(spectrum, out)


def default_projection_size(n: int, eps: float = 0.1) -> int:
    """Johnson-Lindenstrauss size floor(4 ln(n) / (eps^2/2 - eps^3/3))."""
    return int(np.floor(4 * np.log(n) / (eps ** 2 / 2 - eps ** 3 / 3)))


def random_projection(df: DataFrame, k: int, values: str = "values", output: str = "projected",
                      seed: int = 0, keep: tuple[str, ...] = ("sample_id",)) -> DataFrame:
    """Gaussian random projection to k dimensions with entries N(0, 1/k) drawn from `seed`.

    The d x k matrix is regenerated inside each task from the seed (identical on
    every executor), and each Arrow batch is multiplied by it in NumPy.
    """
    d = len(df.select(values).first()[values])
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(output, T.ArrayType(T.DoubleType()))])

    def proj(batches):
        r = np.random.default_rng(seed).normal(0.0, 1.0 / np.sqrt(k), size=(d, k))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack([np.asarray(v, dtype=float) for v in pdf[values]])
            out = pdf[list(keep)].copy()
            out[output] = list(x @ r)
            yield out

    return df.select(*keep, values).mapInPandas(proj, schema)


def vectors_to_arrays(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, vector_to_array(col))
