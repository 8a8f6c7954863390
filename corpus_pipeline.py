"""The corpus pipeline: from raw documents to a mix that is ready for tokenization.

Each stage takes the documents that the stage before it kept, with all columns, and
applies its decision to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import decontamination, language_id, mixing, near_duplicates, personal_data
from cohortlab.llm.tables import packed, stored
from cohortlab.session import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognizable language."""
    predicted = language_id.predict_language(packed(docs, "text"), language_id.learn_languages(docs), ["_row"])
    return predicted.where(F.col("lang_pred") != language_id.UNDETERMINED).select("_row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal_data.redact_documents(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its target weight."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table `documents`; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"corpus-stage-{number}")
    return docs
