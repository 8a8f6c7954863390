"""Loading a text release of mutation matrix, covariates and sample metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.sources import releases as R


@dataclass
class Release:
    """Typed tables of a release. `mutations` has every assayed sample, `genes` every assayed gene."""
    mutations: DataFrame
    genes: DataFrame
    covariates: DataFrame
    samples: DataFrame


def load_release(spark: SparkSession, matrix: str, covariates: str, samples: str, covariate_schema: T.StructType,
                 sample_schema: T.StructType, folder: str) -> Release:
    """Parse the three files into tables in `folder`, or take those of an earlier run if a file is unchanged."""
    def parse_matrix(path: str) -> None:
        R.read_target_matrix(spark, matrix)[0].withColumnRenamed("targets", "mutated_genes").write.parquet(path)

    def parse_genes(path: str) -> None:
        genes = R.read_target_matrix(spark, matrix)[1]
        spark.createDataFrame([(g,) for g in genes], "gene_id long").write.parquet(path)

    def parsed(name: str, source: str, schema: T.StructType) -> DataFrame:
        path = R.kept(spark, [source], f"{folder}/{name}",
                      lambda to: R.read_table_text(spark, source, schema).write.parquet(to))
        return spark.read.schema(schema).parquet(path)

    mutations = R.kept(spark, [matrix], f"{folder}/mutations", parse_matrix)
    genes = R.kept(spark, [matrix], f"{folder}/genes", parse_genes)
    return Release(spark.read.parquet(mutations), spark.read.parquet(genes),
                   parsed("covariates", covariates, covariate_schema), parsed("samples", samples, sample_schema))


def assayed_samples(release: Release) -> DataFrame:
    """Each line of the mutation matrix with its mutated genes, disease, organ and mutation burden."""
    return (release.mutations.join(release.samples.select("sample_id", "disease", "organ"), "sample_id", "left")
            .join(release.covariates.select("sample_id", "n_mutations_log1p"), "sample_id", "left")
            .select("sample_id", F.lit(release.genes.count()).cast("int").alias("n_assayed"), "mutated_genes", "disease",
                    "organ", "n_mutations_log1p"))
