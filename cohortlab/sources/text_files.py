"""Tab-separated text: result tables with five significant digits and wide feature matrices.

Lines are formatted on the executors and written in parallel as part files. A
single-file export concatenates the finished parts in order through a file system
stream (pyarrow.fs), so no table is collected into driver memory.
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import format_sig5

def tsv_line(df: DataFrame):
    """Column expression for one tab-separated line: doubles with 5 significant digits, nulls empty."""
    fields = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            fields.append(format_sig5(F.col(f.name)))
        else:
            fields.append(F.coalesce(F.col(f.name).cast("string"), F.lit("")))
    return F.concat_ws("\t", *fields)


def write_tsv_parts(df: DataFrame, path: str, order_by: list[str]) -> str:
    """Write header + lines as ordered text parts under `path`; returns the header line.

    The header sorts before every row, so the first part starts with it and the
    parts read in name order give the table in `order_by` order.
    """
    header = "\t".join(df.columns)
    spark = df.sparkSession
    rows = df.select(F.lit(1).alias("_k"), *[F.col(c) for c in order_by], tsv_line(df).alias("value"))
    head = spark.createDataFrame([(0, header)], "_k int, value string")
    for c in order_by:
        head = head.withColumn(c, F.lit(None).cast(df.schema[c].dataType))
    (head.unionByName(rows).orderBy("_k", *order_by)
     .select("value").write.mode("error").text(path))
    return header


def merge_parts(folder: str, target: str) -> str:
    """Concatenate the part files of a text folder, in name order, into one file."""
    fs, base = pafs.FileSystem.from_uri(folder)
    _, target_path = pafs.FileSystem.from_uri(target)
    infos = fs.get_file_info(pafs.FileSelector(base))
    parts = sorted(i.path for i in infos if i.type == pafs.FileType.File and i.base_name.startswith("part-"))
    with fs.open_output_stream(target_path) as out:
        for p in parts:
            with fs.open_input_stream(p) as src:
                while True:
                    chunk = src.read(1 << 20)
                    if not chunk:
                        break
                    out.write(chunk)
    return target


def export_tsv(df: DataFrame, folder: str, order_by: list[str], file_name: str = "result.tsv") -> str:
    """Write `df` as one tab-separated file with a header; returns the file path."""
    parts = folder.rstrip("/") + "/parts"
    write_tsv_parts(df, parts, order_by)
    return merge_parts(parts, folder.rstrip("/") + "/" + file_name)


def read_tsv_lines(spark: SparkSession, path: str, key: str = "sample_id") -> DataFrame:
    """Lines of an exported TSV (header dropped) with the first field as `key`."""
    lines = spark.read.text(path)
    out = lines.select(F.split("value", "\t").getItem(0).alias(key), F.col("value").alias("line"))
    return out.where(F.col(key) != F.lit(key))


def write_wide_matrix(profiles: DataFrame, feature_ids: list, path: str,
                      compression: str = "bzip2") -> None:
    """Write profiles as a wide matrix: header 'sample_id' + feature ids, one line per sample.

    Values are written in Spark's shortest round-trip decimal form, nulls as empty
    fields. bzip2 keeps the text splittable for parallel reads.
    """
    spark = profiles.sparkSession
    header = "\t".join(["sample_id"] + [str(x) for x in feature_ids])
    body = profiles.select(
        F.lit(1).alias("_k"), "sample_id",
        F.concat_ws("\t", F.col("sample_id"),
                    F.array_join(F.col("values").cast("array<string>"), "\t", "")).alias("value"))
    head = spark.createDataFrame([(0, None, header)], "_k int, sample_id string, value string")
    (head.unionByName(body).orderBy("_k", "sample_id").select("value")
     .write.mode("error").option("compression", compression).text(path))


def read_wide_matrix(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Parse a wide matrix back: (sample_id, values) and the header's feature ids.

    The header is the line whose first field is 'sample_id'. Every other line is
    split on tabs; empty fields become null. Parsing never goes through the CSV
    reader, which limits the number of columns.
    """
    lines = spark.read.text(path)
    fields = lines.select(F.split("value", "\t").alias("f"))
    is_header = F.col("f").getItem(0) == F.lit("sample_id")
    header_row = fields.where(is_header).first()
    feature_ids = list(header_row["f"][1:]) if header_row else []
    n = len(feature_ids)
    rows = fields.where(~is_header).select(
        F.col("f").getItem(0).alias("sample_id"),
        F.transform(F.slice("f", 2, n), lambda x: F.when(x == "", F.lit(None)).otherwise(x).cast("double")).alias("values"))
    return rows, feature_ids
