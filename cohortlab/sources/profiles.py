"""Expression profiles: choosing the current profile of each sample and publishing them.

A sample may be loaded more than once; the current profile is the load with the
latest loaded_at, ties going to the least values array. Null array elements are
missing measurements and are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["sample_id", "platform", "loaded_at", "values", "n_missing"]


def micros_since_epoch(c: str):
    """Microseconds since 1970-01-01 for a timestamp with or without time zone, as bigint."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', CAST({c} AS TIMESTAMP_NTZ))")


def current_profiles(expression_profiles: DataFrame) -> DataFrame:
    """One row per sample: the latest load, with the count of missing elements.

    The reduction is a grouped min over (-loaded_at, values, platform): a hash
    partitioned aggregate on sample_id with a partial step before the shuffle.
    """
    order = F.struct(
        (-micros_since_epoch("loaded_at")).alias("k"),
        F.col("values").alias("values"),
        F.col("platform").alias("platform"),
        F.col("loaded_at").alias("loaded_at"),
    )
    best = expression_profiles.groupBy("sample_id").agg(F.min(order).alias("b"))
    return best.select(
        "sample_id",
        F.col("b.platform").alias("platform"),
        F.col("b.loaded_at").alias("loaded_at"),
        F.col("b.values").alias("values"),
        F.size(F.filter("b.values", lambda x: x.isNull())).cast("int").alias("n_missing"),
    )


def known_current_profiles(expression_profiles: DataFrame, known: DataFrame) -> DataFrame:
    """Current profiles of known samples (a semi join on sample_id)."""
    return current_profiles(expression_profiles).join(known, "sample_id", "left_semi")


def complete_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles without any missing element."""
    return profiles.where(F.col("n_missing") == 0)


def measured_feature_count(genes: DataFrame) -> DataFrame:
    """One-row table with the number of measured genes (non-null feature_idx)."""
    return genes.where(F.col("feature_idx").isNotNull()).agg(F.count("*").cast("int").alias("n_features"))


def validate_profiles(current: DataFrame, known: DataFrame, n_features: int) -> tuple[DataFrame, DataFrame]:
    """Split current profiles into (published, quarantined with a reason).

    Unknown samples are quarantined as 'unknown_sample'; profiles whose array
    length differs from the number of measured genes as 'wrong_length'.
    """
    known_flag = known.select("sample_id").distinct().withColumn("_known", F.lit(True))
    marked = (current.join(known_flag, "sample_id", "left")
              .withColumn("reason",
                          F.when(F.col("_known").isNull(), F.lit("unknown_sample"))
                          .when(F.size("values") != F.lit(n_features), F.lit("wrong_length")))
              .drop("_known"))
    published = marked.where(F.col("reason").isNull()).select(*PROFILE_COLUMNS)
    quarantined = marked.where(F.col("reason").isNotNull())
    return published, quarantined
