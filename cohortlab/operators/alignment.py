"""Aligning model inputs by sample id and choosing covariate columns."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACRONYM_PREFIX = "acronym_"
BURDEN = "n_mutations_log1p"


def align_inputs(known: DataFrame, profiles: DataFrame, covariates: DataFrame) -> DataFrame:
    """Per sample id seen in any input: presence flags and whether it is usable for modelling.

    `profiles` are current profiles (with n_missing) of all samples, known or not.
    A sample is usable when it is in all three tables, its profile is complete and
    its mutation burden is known. Matching is by key, never by row position.
    """
    s = known.select("sample_id").distinct().withColumn("in_samples", F.lit(True))
    e = profiles.select("sample_id", (F.col("n_missing") == 0).alias("_complete")).withColumn("in_expression", F.lit(True))
    c = (covariates.groupBy("sample_id")
         .agg(F.max(F.col(BURDEN).isNotNull()).alias("_burden"))
         .withColumn("in_covariates", F.lit(True)))
    joined = s.join(e, "sample_id", "full").join(c, "sample_id", "full")
    flags = [F.coalesce(F.col(x), F.lit(False)).alias(x) for x in ("in_samples", "in_expression", "in_covariates")]
    out = joined.select("sample_id", *flags, "_complete", "_burden")
    usable = (F.col("in_samples") & F.col("in_expression") & F.col("in_covariates")
              & F.coalesce("_complete", F.lit(False)) & F.coalesce("_burden", F.lit(False)))
    return out.select("sample_id", "in_samples", "in_expression", "in_covariates", usable.alias("usable"))


def unmatched_samples(aligned: DataFrame) -> DataFrame:
    """Samples missing from at least one input, with the tables they are missing from."""
    missing = F.concat_ws(",",
                          F.when(~F.col("in_samples"), F.lit("samples")),
                          F.when(~F.col("in_expression"), F.lit("expression")),
                          F.when(~F.col("in_covariates"), F.lit("covariates")))
    return (aligned.where(~(F.col("in_samples") & F.col("in_expression") & F.col("in_covariates")))
            .select("sample_id", missing.alias("missing_from")))


def acronym_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(ACRONYM_PREFIX)]


def covariate_families(df: DataFrame, prefixes=(), contains=(), names=()) -> list[str]:
    """Covariate columns chosen by name prefix, substring or exact name, in table order."""
    return [c for c in df.columns if c != "sample_id" and (
        any(c.startswith(p) for p in prefixes) or any(s in c for s in contains) or c in names)]


def select_covariates(covariates: DataFrame, families: list[str] | None = None,
                      cohorts: list[str] | None = None) -> DataFrame:
    """Project covariate columns and keep samples with any chosen cohort indicator above 0.

    Cohorts are matched to the indicator suffix exactly (case-insensitive), never
    by suffix of the acronym; an unknown cohort raises ValueError. With no cohort
    list every indicator counts, so rows with no indicator set are dropped.
    """
    acr = acronym_columns(covariates)
    if families is None:
        families = acr + [BURDEN]
    unknown_cols = [f for f in families if f not in covariates.columns]
    if unknown_cols:
        raise ValueError(f"unknown covariate columns: {unknown_cols}")
    by_suffix = {c[len(ACRONYM_PREFIX):].upper(): c for c in acr}
    if cohorts is None:
        chosen = acr
    else:
        missing = [x for x in cohorts if x.strip().upper() not in by_suffix]
        if missing:
            raise ValueError(f"unknown cohorts: {missing}")
        chosen = [by_suffix[x.strip().upper()] for x in cohorts]
    if not chosen:
        raise ValueError("no cohort indicator chosen")
    keep = F.array_max(F.array(*[F.col(c) for c in chosen])) > 0
    return covariates.where(keep).select("sample_id", *[c for c in covariates.columns if c in families])


def safe_name(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", name)
