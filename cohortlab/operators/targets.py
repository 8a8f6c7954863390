"""Targets and labels from mutation calls.

A sample is positive for a gene when any call exists for the pair. Positives are
kept long (sample, gene), never as a wide 0/1 matrix; zeros come from joining the
positives onto the population of samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.joins import broadcast_checked, expand_by


def positive_pairs(mutation_calls: DataFrame) -> DataFrame:
    """Distinct (sample_id, gene_id) pairs with the number of distinct calls.

    The aggregate is keyed by both columns, so a gene mutated in a large share of
    samples is still spread over many tasks; duplicates are folded map-side.
    """
    return (mutation_calls.groupBy("sample_id", "gene_id")
            .agg(F.countDistinct("call_id").alias("n_calls")))


def known_positive_pairs(mutation_calls: DataFrame, known: DataFrame) -> DataFrame:
    return positive_pairs(mutation_calls).join(known, "sample_id", "left_semi")


def target_matrix(mutation_calls: DataFrame, known: DataFrame, genes: DataFrame) -> DataFrame:
    """Positives-only sample by gene table restricted to known samples and catalogued genes."""
    catalog = broadcast_checked(genes.select("gene_id", "symbol"))
    return (known_positive_pairs(mutation_calls, known)
            .join(catalog, "gene_id", "inner")
            .select("sample_id", "gene_id", "symbol", F.col("n_calls").cast("long")))


def group_membership(gene_groups: DataFrame) -> DataFrame:
    """Distinct (group_name, gene_id) pairs; a gene may belong to several groups."""
    return gene_groups.select("group_name", "gene_id").distinct()


def group_labels(known: DataFrame, pairs: DataFrame, gene_groups: DataFrame) -> DataFrame:
    """One row per group and known sample: status (any group gene hit) and genes hit."""
    membership = broadcast_checked(group_membership(gene_groups))
    hits = (pairs.select("sample_id", "gene_id")
            .join(membership, "gene_id", "inner")
            .groupBy("group_name", "sample_id")
            .agg(F.count("*").cast("int").alias("n_genes_hit")))
    frame = expand_by(known.select("sample_id"), membership, "group_name")
    return (frame.join(hits, ["group_name", "sample_id"], "left")
            .select("group_name", "sample_id",
                    F.when(F.col("n_genes_hit") > 0, 1).otherwise(0).cast("int").alias("status"),
                    F.coalesce("n_genes_hit", F.lit(0)).cast("int").alias("n_genes_hit")))


def any_label(population: DataFrame, pairs: DataFrame, gene_ids: DataFrame) -> DataFrame:
    """status 1 when the sample is positive for any of the listed genes, else 0."""
    hit = (pairs.select("sample_id", "gene_id")
           .join(broadcast_checked(gene_ids.select("gene_id").distinct()), "gene_id", "left_semi")
           .select("sample_id").distinct().withColumn("status", F.lit(1)))
    return (population.join(hit, "sample_id", "left")
            .withColumn("status", F.coalesce("status", F.lit(0)).cast("int")))


def group_label(labels: DataFrame, group_name: str) -> DataFrame:
    """(sample_id, status) for one group from the group label table."""
    return labels.where(F.col("group_name") == group_name).select("sample_id", "status")
