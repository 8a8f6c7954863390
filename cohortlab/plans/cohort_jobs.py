"""Jobs over the sample, target and group tables. Each is a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import summaries as SM
from cohortlab.operators import targets as TG
from cohortlab.operators.samples import CLEAN_COLUMNS, clean_metadata, merge_dimension
from cohortlab.plans.context import Context
from cohortlab.session import scratch_path


def clean_sample_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sample dimension, upserted by sample_id (latest updated_at wins) and published."""
    ctx = Context(spark, data_dir)
    path = scratch_path(spark, "sample_dimension")
    merged = merge_dimension(None, clean_metadata(ctx.t.tumor_samples), "sample_id", "updated_at")
    merged.select(*CLEAN_COLUMNS).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def build_target_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives-only (sample, gene) table with symbol and distinct call count, published."""
    ctx = Context(spark, data_dir)
    path = scratch_path(spark, "target_matrix")
    TG.target_matrix(ctx.t.mutation_calls, ctx.known, ctx.t.genes).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).labels


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return SM.class_balance(Context(spark, data_dir).labels)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return SM.cohort_summary(ctx.labels, ctx.population)


def target_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return SM.target_frequency(ctx.population, ctx.pairs, ctx.grouped_gene_ids, ctx.t.genes)


def target_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return SM.target_cohort_counts(ctx.population, ctx.pairs, ctx.t.genes)


def eligible_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return SM.eligible_cohorts(ctx.labels, ctx.population)


def balanced_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SM.balanced_cohorts(Context(spark, data_dir).t.tumor_samples)


def pool_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return SM.pool_cohorts(ctx.population, ctx.pairs, ctx.grouped_gene_ids)


def targets_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return SM.targets_by_support(ctx.pairs, ctx.t.genes)


def gene_group_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return SM.gene_group_union(Context(spark, data_dir).t.gene_groups)


def component_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return SM.component_budget(Context(spark, data_dir).labels)


def frequency_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the cohort-by-gene mutation frequencies of the grouped genes."""
    freq = target_frequency(spark, data_dir).where(F.col("gene_symbol") != "TOTAL")
    return SM.frequency_bins(freq)
