"""Sample dimension: known samples, normalized cohorts and the clean metadata table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import normalize_cohort, normalize_gender

UNKNOWN = "unknown"

CLEAN_COLUMNS = ["sample_id", "cohort", "disease", "organ", "gender", "vital_status",
                 "age_at_diagnosis", "days_to_last_followup", "updated_at"]


def known_samples(tumor_samples: DataFrame) -> DataFrame:
    """Distinct sample ids of the sample table (repeated rows are exact copies)."""
    return tumor_samples.select("sample_id").distinct()


def sample_cohorts(tumor_samples: DataFrame) -> DataFrame:
    """One row per known sample with its normalized cohort (null stays null)."""
    return (tumor_samples
            .select("sample_id", normalize_cohort("cohort").alias("cohort"))
            .groupBy("sample_id").agg(F.max("cohort").alias("cohort")))


def cohort_population(tumor_samples: DataFrame) -> DataFrame:
    """Known samples that have a cohort: (sample_id, cohort)."""
    return sample_cohorts(tumor_samples).where(F.col("cohort").isNotNull())


def clean_metadata(tumor_samples: DataFrame) -> DataFrame:
    """Normalize one metadata row per sample; gaps in text fields become 'unknown'.

    Rows of a sample are reduced to the one with the latest updated_at (the
    greatest full row breaks exact ties, so the result is deterministic).
    """
    cleaned = tumor_samples.select(
        "sample_id",
        F.coalesce(normalize_cohort("cohort"), F.lit(UNKNOWN)).alias("cohort"),
        F.coalesce(F.col("disease"), F.lit(UNKNOWN)).alias("disease"),
        F.coalesce(F.col("organ"), F.lit(UNKNOWN)).alias("organ"),
        F.coalesce(normalize_gender("gender"), F.lit(UNKNOWN)).alias("gender"),
        "vital_status", "age_at_diagnosis", "days_to_last_followup", "updated_at",
    )
    return latest_by_key(cleaned, "sample_id", "updated_at")


def latest_by_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keep the row with the greatest `version` per key; ties go to the greatest row.

    A grouped max over a struct is a hash-partitioned aggregate with a map-side
    partial step, so a key with many versions is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_best")
    return (df.groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in [version] + others])
            .select(*df.columns))


def merge_dimension(existing: DataFrame | None, incoming: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert: the union of the current dimension and new rows, latest version winning."""
    if existing is None:
        return latest_by_key(incoming, key, version)
    return latest_by_key(existing.unionByName(incoming), key, version)
