"""Reading the input tables.

Every table is a Parquet dataset named after the table inside a data folder.
Reads are lazy so that Catalyst pushes column pruning and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import table_path

TABLES = (
    "tumor_samples",
    "expression_profiles",
    "mutation_calls",
    "sample_covariates",
    "genes",
    "graph_nodes",
    "graph_edges",
    "gene_groups",
    "classifier_requests",
)


class Tables:
    """Lazy accessor for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.data_dir, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.read(name)
        raise AttributeError(name)


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """A table as a file stream, whether it is stored as a folder of files or as one file.

    The streaming file source watches folders; a table stored as a single file is
    watched through its folder with a file-name filter.
    """
    import os

    import pyarrow.fs as pafs

    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    fs, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    if fs.get_file_info(inner).type == pafs.FileType.Directory:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
