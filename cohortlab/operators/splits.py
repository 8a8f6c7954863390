"""Reproducible splits, folds and samples.

Rows are ordered by md5('purpose:seed:key') (hex text), which depends only on the
key, never on partitioning or arrival order, and agrees across engines. Quotas are
integer arithmetic: a test set has ceil(test_size * n) rows, shared among strata
by largest remainder with ties to the least stratum key. Positions inside each
stratum come from `running_within`, so a stratum holding most rows still spreads
over many tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import hash_order_key
from cohortlab.operators.ranking import running_within


def _frac(x) -> Fraction:
    return Fraction(str(x)) if not isinstance(x, Fraction) else x


def ceil_share(n: int, share) -> int:
    f = _frac(share) * n
    return -((-f.numerator) // f.denominator)


def round_half_up(x: Fraction) -> int:
    return int((x + Fraction(1, 2)).numerator // (x + Fraction(1, 2)).denominator)


def largest_remainder(counts: dict, total: int) -> dict:
    """Split `total` slots among strata in proportion to their counts (integers only)."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    base = {k: (total * c) // n for k, c in counts.items()}
    rem = {k: (total * c) % n for k, c in counts.items()}
    extra = total - sum(base.values())
    for k in sorted(counts, key=lambda s: (-rem[s], s))[:extra]:
        base[k] += 1
    return base


def _stratum_counts(df: DataFrame, stratum: str) -> dict:
    """Row counts per stratum; the strata table is small (one row per stratum)."""
    return {r[stratum]: int(r["n"]) for r in df.groupBy(stratum).agg(F.count("*").alias("n")).collect()}


def _take_first(df: DataFrame, by: list[str], order_key, quotas: DataFrame, quota_col: str,
                flag: str = "_take") -> DataFrame:
    """Mark the first `quota` rows of each group in the hash order."""
    ranked = running_within(df.withColumn("_h", order_key), by, [F.col("_h")] + [F.col("sample_id")], index="_pos")
    return (ranked.join(F.broadcast(quotas), by, "left")
            .withColumn(flag, F.col("_pos") <= F.coalesce(F.col(quota_col), F.lit(0)))
            .drop("_h", "_pos", quota_col))


def holdout_split(samples: DataFrame, test_size=0.1, seed: int = 0, purpose: str = "holdout") -> DataFrame:
    """(sample_id, partition): exactly ceil(test_size * n) rows are 'test'."""
    spark = samples.sparkSession
    base = samples.select("sample_id").withColumn("_all", F.lit(0))
    n = base.count()
    quotas = spark.createDataFrame([(0, ceil_share(n, test_size))], "_all int, _q long")
    marked = _take_first(base, ["_all"], hash_order_key(purpose, seed, "sample_id"), quotas, "_q")
    return marked.select("sample_id", F.when(F.col("_take"), "test").otherwise("train").alias("partition"))


def stratified_split(df: DataFrame, stratum: str = "stratum", test_size=0.1, seed: int = 0,
                     purpose: str = "split") -> DataFrame:
    """Adds `partition`: ceil(test_size * n) test rows shared by largest remainder across strata."""
    spark = df.sparkSession
    counts = _stratum_counts(df, stratum)
    quotas = largest_remainder(counts, ceil_share(sum(counts.values()), test_size))
    qdf = spark.createDataFrame([(k, int(v)) for k, v in quotas.items()], f"{stratum} string, _q long")
    marked = _take_first(df, [stratum], hash_order_key(purpose, seed, "sample_id"), qdf, "_q")
    return marked.withColumn("partition", F.when(F.col("_take"), "test").otherwise("train")).drop("_take")


def stratified_folds(df: DataFrame, k: int = 3, by: str = "status", seed: int = 0,
                     purpose: str = "folds") -> DataFrame:
    """Adds `fold` in 0..k-1: within each class the hash order is dealt round-robin.

    Fold sizes within a class differ by at most one, the lower folds being larger.
    """
    ranked = running_within(df.withColumn("_h", hash_order_key(purpose, seed, "sample_id")),
                            [by], [F.col("_h"), F.col("sample_id")], index="_pos")
    return ranked.withColumn("fold", ((F.col("_pos") - 1) % k).cast("int")).drop("_h", "_pos")


def repeated_splits(df: DataFrame, repeats: int = 100, by: str = "status", test_size=0.1, seed: int = 0,
                    purpose: str = "repeat") -> DataFrame:
    """One independent stratified split per repeat; (repeat, sample_id, status, partition)."""
    spark = df.sparkSession
    counts = _stratum_counts(df.withColumn("_s", F.col(by).cast("string")), "_s")
    quotas = largest_remainder(counts, ceil_share(sum(counts.values()), test_size))
    qdf = spark.createDataFrame([(r, int(k), int(v)) for r in range(repeats) for k, v in quotas.items()],
                                f"repeat int, {by} int, _q long")
    exploded = df.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    key = F.md5(F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), F.col("repeat").cast("string"), F.col("sample_id")))
    marked = _take_first(exploded, ["repeat", by], key, qdf, "_q")
    return marked.select("repeat", "sample_id", by,
                         F.when(F.col("_take"), "test").otherwise("train").alias("partition"))


def stratified_sample(df: DataFrame, stratum: str, fraction=0.1, seed: int = 0, purpose: str = "sample") -> DataFrame:
    """Per stratum of size c keep round-half-up(fraction * c) rows, at least one."""
    spark = df.sparkSession
    counts = _stratum_counts(df, stratum)
    f = _frac(fraction)
    quotas = {k: max(1, round_half_up(f * c)) for k, c in counts.items()}
    qdf = spark.createDataFrame([(k, int(v)) for k, v in quotas.items()], f"{stratum} string, _q long")
    marked = _take_first(df, [stratum], hash_order_key(purpose, seed, "sample_id"), qdf, "_q")
    return marked.where(F.col("_take")).drop("_take")


def balanced_weights(df: DataFrame, label: str = "status", output: str = "weight") -> DataFrame:
    """weight = n / (2 * rows of the same class), over the rows given.

    The class counts are one row per class, read back and applied as literals.
    """
    counts = {r[label]: int(r["c"]) for r in df.groupBy(label).agg(F.count("*").alias("c")).collect()}
    n = sum(counts.values())
    weight = F.lit(None).cast("double")
    for cls, c in counts.items():
        weight = F.when(F.col(label) == F.lit(cls), F.lit(n / (2.0 * c))).otherwise(weight)
    return df.withColumn(output, weight)
