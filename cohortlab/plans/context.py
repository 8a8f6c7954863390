"""Shared derived inputs of the jobs: known samples, cohorts, positives, labels, profiles.

Each accessor is lazy and builds a plan over the tables of one data folder; a job
composes them and Catalyst prunes what it does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import samples as S
from cohortlab.operators import targets as TG
from cohortlab.sources import profiles as PR
from cohortlab.sources.tables import Tables

# The gene group whose label the single-target modelling jobs use.
DEFAULT_GROUP = "suppressors"


class Context:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.t = Tables(spark, data_dir)

    @cached_property
    def known(self) -> DataFrame:
        return S.known_samples(self.t.tumor_samples)

    @cached_property
    def cohorts(self) -> DataFrame:
        """(sample_id, cohort) for known samples, cohort possibly null."""
        return S.sample_cohorts(self.t.tumor_samples)

    @cached_property
    def population(self) -> DataFrame:
        """Known samples with a non-null cohort."""
        return S.cohort_population(self.t.tumor_samples)

    @cached_property
    def pairs(self) -> DataFrame:
        """Positive (sample, gene) pairs of known samples."""
        return TG.known_positive_pairs(self.t.mutation_calls, self.known)

    @cached_property
    def labels(self) -> DataFrame:
        """Group label per group and known sample."""
        return TG.group_labels(self.known, self.pairs, self.t.gene_groups)

    @cached_property
    def profiles(self) -> DataFrame:
        """Current profiles of known samples."""
        return PR.known_current_profiles(self.t.expression_profiles, self.known)

    @cached_property
    def complete(self) -> DataFrame:
        """Current profiles of known samples without missing elements."""
        return PR.complete_profiles(self.profiles)

    @cached_property
    def measured_genes(self) -> DataFrame:
        return self.t.genes.where(F.col("feature_idx").isNotNull())

    @cached_property
    def grouped_gene_ids(self) -> DataFrame:
        return self.t.gene_groups.select("gene_id").distinct()

    def group_status(self, group_name: str = DEFAULT_GROUP) -> DataFrame:
        return TG.group_label(self.labels, group_name)

    def labelled_complete(self, group_name: str = DEFAULT_GROUP) -> DataFrame:
        """(sample_id, status, values) over known samples with a complete current profile."""
        return self.complete.select("sample_id", "values").join(self.group_status(group_name), "sample_id", "inner")
