"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as Parquet to the shared folder and read it back.

    Later steps read the table instead of repeating the work behind it, also after
    executors are lost, and the planner knows its size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as it takes to differ from all columns."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The rows as one struct column `_row`, beside the columns that a step works on.

    Whatever the step adds can't clash with a column of the rows; `select("_row.*")`
    brings them back.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *needed)
