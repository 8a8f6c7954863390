"""Text releases: typed tables and sparse 0/1 matrices as tab-separated text, without loss.

A line that begins with # names the columns, and they are found by these names, in
whatever order they come. In text, %, #, tabs and line breaks stand as percent codes
(%25, %23, %09, %0A, %0D), and a null is %N, so that it differs from empty text.
Parsed tables can be kept and are reused while the files that they come from are
unchanged.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CODES = {"%": "%25", "#": "%23", "\t": "%09", "\n": "%0A", "\r": "%0D"}
NULL = "%N"


def _encoded(value: Column) -> Column:
    for character, code in CODES.items():
        value = F.replace(value, F.lit(character), F.lit(code))
    return F.coalesce(value, F.lit(NULL))


def _decoded(value: Column) -> Column:
    value = F.when(value != NULL, value)
    # Each % begins a code, so the order matters only for the % itself, which comes last.
    for character, code in reversed(CODES.items()):
        value = F.replace(value, F.lit(code), F.lit(character))
    return value


def _write_lines(lines: DataFrame, names: list[str], path: str) -> None:
    header = lines.sparkSession.createDataFrame([(names,)], "names array<string>").select(F.concat(
        F.lit("#"), F.array_join(F.transform("names", _encoded), "\t")).alias("value"))
    header.unionByName(lines).write.option("lineSep", "\n").text(path)


def _read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """The data lines as arrays `cells`, and the names of the columns."""
    lines = spark.read.option("lineSep", "\n").text(path)
    is_header = F.col("value").startswith("#")
    names = (lines.where(is_header)
             .select(F.transform(F.split(F.substring("value", 2, 1 << 30), "\t"), _decoded).alias("names")).first())
    if names is None:
        raise ValueError(f"{path} has no line that names its columns")
    width = F.size("cells")
    cells = lines.where(~is_header).select(F.split("value", "\t").alias("cells"))
    whole = F.when(width == len(names["names"]), F.col("cells")).otherwise(
        F.raise_error(F.concat(F.lit(f"{path}: {len(names['names'])} columns are named, a line has "), width)))
    return cells.select(whole.alias("cells")), names["names"]


def write_table_text(table: DataFrame, path: str) -> None:
    """Write a table of numbers, text, booleans, dates and times as lines of text."""
    _write_lines(table.select(F.concat_ws("\t", *[_encoded(F.col(f"`{c}`").cast("string")) for c in table.columns])
                              .alias("value")), table.columns, path)


def read_table_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of `schema`, found by their names; others are left out. A missing column is an error."""
    lines, names = _read_lines(spark, path)
    if missing := [c for c in schema.names if c not in names]:
        raise ValueError(f"{path} has no columns {missing}")
    return lines.select(*[_decoded(F.col("cells")[names.index(f.name)]).cast(f.dataType).alias(f.name) for f in schema])


def write_target_matrix(positives: DataFrame, targets: list[int], path: str) -> None:
    """Write a 0/1 matrix, a line for each row of `positives` (sample_id, targets array<long>), a column for each target.

    Targets that aren't in the list are left out.
    """
    order = np.argsort(targets)
    known = np.array(targets, dtype=np.int64)[order]

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("targets")
            rows = np.repeat(np.arange(len(batch)), found.value_lengths().to_numpy(zero_copy_only=False))
            wanted = found.flatten().to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
            there = known[at] == wanted if len(known) else np.zeros(len(wanted), dtype=bool)
            cells = np.full((len(batch), len(known), 2), np.frombuffer(b"\t0", dtype=np.uint8))
            cells[rows[there], order[at[there]], 1] = ord("1")
            yield pa.RecordBatch.from_arrays(
                [pa.array([name + line.tobytes().decode() for name, line in zip(batch.column("name").to_pylist(), cells)],
                          type=pa.string())], ["value"])

    named = positives.select(_encoded(F.col("sample_id")).alias("name"), "targets")
    _write_lines(named.mapInArrow(lines, "value string"), ["sample_id", *map(str, targets)], path)


def read_target_matrix(spark: SparkSession, path: str) -> tuple[DataFrame, list[int]]:
    """(sample_id, targets): for each line the targets with a 1, ascending; and all targets that have a column.

    Only positives are kept, so that the width of the matrix costs nothing later; with the
    lists of lines and columns, every 0 is known as well.
    """
    lines, names = _read_lines(spark, path)
    key = names.index("sample_id")
    columns = sorted((int(name), k) for k, name in enumerate(names) if k != key)
    places = F.lit([k for _, k in columns]) if columns else F.array().cast("array<int>")
    cell = lambda k: F.element_at("cells", (k + 1).cast("int"))
    positives = F.filter(places, lambda k: F.when(cell(k).isin("0", "1"), cell(k) == "1").otherwise(
        F.raise_error(F.concat(F.lit(f"{path}: neither 0 nor 1: "), cell(k)))))
    return lines.select(_decoded(F.col("cells")[key]).alias("sample_id"), F.transform(
        positives, lambda k: F.element_at(F.lit([int(names[i]) if i != key else 0 for i in range(len(names))]),
                                          (k + 1).cast("int")).cast("long")).alias("targets")), [t for t, _ in columns]


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the names, sizes and times of change of all files below the paths; their content isn't read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select("path", "length", F.unix_micros("modificationTime").alias("changed")))
    return hashlib.sha256("\n".join(sorted(f"{r.path} {r.length} {r.changed}" for r in files.collect())).encode()).hexdigest()


def kept(spark: SparkSession, sources: list[str], folder: str, write: Callable[[str], None]) -> str:
    """Folder of what `write` makes from the source files: one from before if they are unchanged, else a new one.

    `write(path)` has to end with a Spark write to the path itself, whose success marker
    shows that all is there. Runs that write at the same time use folders of their own.
    """
    base = f"{folder.rstrip('/')}/{fingerprint(spark, sources)}"
    pattern = spark._jvm.org.apache.hadoop.fs.Path(base + "-*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    if found:
        return min(status.getPath().getParent().toString() for status in found)
    path = f"{base}-{uuid.uuid4().hex[:12]}"
    write(path)
    return path
