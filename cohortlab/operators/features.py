"""Per-feature statistics and feature transforms over array-valued profiles.

Profiles keep one `values` array per sample (position = feature_idx). Statistics
are computed on the exploded long form (sample, feature_idx, value), which Spark
aggregates per feature with a partial step before the shuffle; the fitted
statistics are feature-sized and applied back to the arrays with higher-order
array functions, so rows never leave the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import MAD_NORMAL_SCALE
from cohortlab.operators.joins import broadcast_checked
from cohortlab.operators.ranking import global_row_number


def long_values(profiles: DataFrame, keep: tuple[str, ...] = ("sample_id",)) -> DataFrame:
    """(keep..., feature_idx, value) for every non-null array element."""
    return (profiles.select(*keep, F.posexplode("values").alias("feature_idx", "value"))
            .where(F.col("value").isNotNull())
            .withColumn("feature_idx", F.col("feature_idx").cast("int")))


def feature_moments(profiles: DataFrame) -> DataFrame:
    """Per feature: n, mean and population variance of the non-null values."""
    return (long_values(profiles).groupBy("feature_idx")
            .agg(F.count("value").cast("long").alias("n"), F.avg("value").alias("mean"),
                 F.var_pop("value").alias("variance")))


def feature_mad(profiles: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per feature: median and scaled median absolute deviation of the non-null values.

    Exact medians (the default) interpolate between the two middle values of an
    even count. For very long columns `exact=False` uses percentile_approx.
    """
    long = long_values(profiles)

    def med(c):
        return F.median(c) if exact else F.percentile_approx(c, 0.5, accuracy)

    medians = long.groupBy("feature_idx").agg(med("value").alias("median"))
    dev = (long.join(broadcast_checked(medians), "feature_idx")
           .groupBy("feature_idx").agg(med(F.abs(F.col("value") - F.col("median"))).alias("_mad")))
    return (medians.join(dev, "feature_idx")
            .select("feature_idx", "median", (F.col("_mad") / F.lit(MAD_NORMAL_SCALE)).alias("mad")))


def feature_statistics(profiles: DataFrame, genes: DataFrame) -> DataFrame:
    """n, mean, population variance and scaled MAD for every measured gene."""
    stats = feature_moments(profiles).join(feature_mad(profiles), "feature_idx", "full")
    measured = genes.where(F.col("feature_idx").isNotNull()).select("feature_idx", "gene_id", "symbol")
    return (measured.join(stats, "feature_idx", "left")
            .select("feature_idx", "gene_id", "symbol", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    "mean", "variance", "mad"))


class ScalerModel:
    """Per-position mean and population standard deviation, fitted on some rows."""

    def __init__(self, mean: np.ndarray, std: np.ndarray):
        self.mean = mean
        self.std = std

    @classmethod
    def fit(cls, profiles: DataFrame, width: int | None = None) -> "ScalerModel":
        rows = feature_moments(profiles).select("feature_idx", "mean", "variance").collect()
        if width is None:
            width = (max(r["feature_idx"] for r in rows) + 1) if rows else 0
        mean = np.full(width, np.nan)
        std = np.full(width, np.nan)
        for r in rows:
            if r["feature_idx"] < width:
                mean[r["feature_idx"]] = r["mean"]
                std[r["feature_idx"]] = np.sqrt(max(r["variance"], 0.0))
        return cls(mean, std)

    def transform_column(self, values: str = "values"):
        """Column expression: (x - mean) / std per position; constant positions give 0, nulls stay null."""
        mean = F.lit([None if np.isnan(m) else float(m) for m in self.mean])
        std = F.lit([None if np.isnan(s) else float(s) for s in self.std])
        centred = F.zip_with(F.col(values), mean, lambda x, m: x - m)
        return F.zip_with(centred, std, lambda c, s: F.when(s == 0, F.when(c.isNotNull(), F.lit(0.0)))
                          .otherwise(c / s))

    def transform(self, df: DataFrame, values: str = "values", output: str = "values") -> DataFrame:
        return df.withColumn(output, self.transform_column(values))


def standardize(profiles: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Z-score every position with statistics fitted on `fit_on` (default: the same rows)."""
    model = ScalerModel.fit(fit_on if fit_on is not None else profiles)
    return model.transform(profiles)


def top_mad_features(stats: DataFrame, k: int = 500) -> DataFrame:
    """Rank features by scaled MAD (higher feature_idx first on ties); the first k are selected."""
    ranked = global_row_number(stats.select("feature_idx", "gene_id", "mad"),
                               [F.desc_nulls_last("mad"), F.desc("feature_idx")], "rank")
    return ranked.withColumn("selected", F.col("rank") <= k)


def select_positions(values: str, positions: list[int]):
    """Array of the chosen positions, in the given order."""
    return F.array(*[F.col(values).getItem(int(i)) for i in positions])


def expression_long(profiles: DataFrame, genes: DataFrame) -> DataFrame:
    """One row per sample and non-null element, named by the gene at that position."""
    catalog = broadcast_checked(genes.where(F.col("feature_idx").isNotNull()).select("feature_idx", "gene_id", "symbol"))
    return (long_values(profiles).join(catalog, "feature_idx", "inner")
            .select("sample_id", "gene_id", "symbol", "value"))


_CORR_SCHEMA = T.StructType([
    T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
    T.StructField("n", T.DoubleType()), T.StructField("sa", T.DoubleType()), T.StructField("sb", T.DoubleType()),
    T.StructField("saa", T.DoubleType()), T.StructField("sbb", T.DoubleType()), T.StructField("sab", T.DoubleType()),
])


def pairwise_correlations(profiles: DataFrame, positions: list[int], shift: list[float]) -> DataFrame:
    """Pearson r for every ordered pair of positions over rows where both are present.

    Each Arrow batch adds up pair-wise sums (count, sums, squares, cross products)
    in NumPy, masked for missing values and shifted by a per-position offset for
    accuracy; Spark then sums the k x k partials per pair. No pair rows per sample
    are ever produced.
    """
    k = len(positions)
    shift_arr = np.asarray(shift, dtype=float)
    pos_idx = np.arange(k)

    def partial_sums(batches):
        acc = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack([np.asarray(row, dtype=float) for row in pdf["v"]])
            x = x - shift_arr
            m = (~np.isnan(x)).astype(float)
            z = np.nan_to_num(x)
            parts = (m.T @ m, z.T @ m, m.T @ z, (z * z).T @ m, m.T @ (z * z), z.T @ z)
            acc = parts if acc is None else tuple(p + q for p, q in zip(acc, parts))
        if acc is None:
            return
        a, b = np.meshgrid(pos_idx, pos_idx, indexing="ij")
        yield pd.DataFrame({"a": a.ravel().astype("int32"), "b": b.ravel().astype("int32"),
                            "n": acc[0].ravel(), "sa": acc[1].ravel(), "sb": acc[2].ravel(),
                            "saa": acc[3].ravel(), "sbb": acc[4].ravel(), "sab": acc[5].ravel()})

    chosen = profiles.select(select_positions("values", positions).alias("v"))
    sums = (chosen.mapInPandas(partial_sums, _CORR_SCHEMA)
            .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]]))
    cov = F.col("sab") - F.col("sa") * F.col("sb") / F.col("n")
    va = F.col("saa") - F.col("sa") * F.col("sa") / F.col("n")
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / F.col("n")
    tol = F.lit(1e-12) * F.col("n")
    r = F.when((F.col("n") < 2) | (va <= tol) | (vb <= tol), F.lit(None).cast("double")) \
        .when(F.col("a") == F.col("b"), F.lit(1.0)) \
        .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))
    return sums.select("a", "b", F.col("n").cast("long").alias("n"), r.alias("r"))


def kernel_density(values: DataFrame, by: list[str], grid_points: int = 101) -> DataFrame:
    """Gaussian kernel density per group at evenly spaced points of the gene's range.

    `values` has (gene_id, *by, value). Bandwidth is sd * n^(-1/5) with the sample
    sd of the group; the grid runs from the gene's overall minimum to maximum.
    Every value meets every grid point of its group inside one generated row set
    that is aggregated map-side, so only grid-sized partials are shuffled.
    """
    groups = by + ["gene_id"]
    stats = values.groupBy(*groups).agg(F.count("value").alias("n"), F.stddev_samp("value").alias("sd"))
    ranges = values.groupBy("gene_id").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    usable = (stats.where((F.col("n") >= 2) & (F.col("sd") > 0))
              .join(ranges, "gene_id")
              .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    last = grid_points - 1
    points = (usable.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(last))))
              .withColumn("x", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / F.lit(float(last))))
    contrib = (values.join(broadcast_checked(points.select(*groups, "point", "x", "h")), groups)
               .withColumn("u", (F.col("x") - F.col("value")) / F.col("h")))
    dens = (contrib.groupBy(*groups, "point", "x", "h")
            .agg(F.avg(F.exp(-F.col("u") * F.col("u") / 2)).alias("k")))
    return dens.select("gene_id", *by, F.col("point").cast("int"), "x",
                       (F.col("k") / (F.col("h") * F.lit(float(np.sqrt(2 * np.pi))))).alias("density"))
