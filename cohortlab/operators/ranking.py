"""Ranking without funnelling rows into one task.

A window with no partition moves every row to a single task. `global_row_number`
instead range-partitions the rows on the ordering, numbers them within each range
partition, and adds the sizes of the preceding partitions (a table with one row
per partition, broadcast back). Every ordering ends in a unique key, so the
numbering is total and deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import cut_lineage


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      num_partitions: int | None = None) -> DataFrame:
    """1-based position of every row under `order`, computed in parallel."""
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries come from sampling, so two evaluations could disagree; the
    # partition id is written down once (a reliable checkpoint) and then reused by
    # both the partition sizes and the numbering.
    ranged = cut_lineage(df.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id()))
    sizes = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_pid", "_offset", "_local"))


def rank_within(df: DataFrame, by: list[str], order: list[Column], name: str = "rank",
                dense: bool = False) -> DataFrame:
    """Per-group rank for groups keyed by `by` (many groups, each bounded)."""
    w = Window.partitionBy(*by).orderBy(*order)
    fn = F.dense_rank() if dense else F.row_number()
    return df.withColumn(name, fn.over(w).cast("int"))


# Largest group that a plain window may sort inside one task.
WINDOW_GROUP_LIMIT = 1_000_000


def running_within(df: DataFrame, by: list[str], order: list[Column], sums: dict[str, str] | None = None,
                   index: str | None = "idx", num_partitions: int | None = None,
                   group_limit: int = WINDOW_GROUP_LIMIT) -> DataFrame:
    """Per-group running totals (and a 1-based position) in `order`, safe for huge groups.

    The size of the largest group is measured first. When every group holds at
    most `group_limit` rows, a window partitioned by the groups does the work
    (each task sorts bounded groups). Otherwise rows are range-partitioned on
    (by, order), so a group holding most of the rows is spread over many tasks:
    each task computes local running totals and the totals of the earlier range
    partitions of the same group (one row per group and partition) are added as
    offsets. `sums` maps an output column to the column being summed; the running
    sum includes the current row.
    """
    spark = df.sparkSession
    sums = sums or {}
    largest = df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    if largest <= group_limit:
        w = Window.partitionBy(*by).orderBy(*order)
        out = df
        if index:
            out = out.withColumn(index, F.row_number().over(w).cast("long"))
        for name, src in sums.items():
            out = out.withColumn(name, F.sum(src).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        return out
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by]
    ranged = cut_lineage(df.repartitionByRange(n_parts, *keys, *order).withColumn("_pid", F.spark_partition_id()))
    part_aggs = [F.count("*").alias("_n")] + [F.sum(src).alias(f"_t_{out}") for out, src in sums.items()]
    totals = ranged.groupBy(*by, "_pid").agg(*part_aggs)
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_pid",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_n"),
                            *[F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}")
                              for out in sums])
    local = Window.partitionBy(*by, "_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged
    if index:
        out = out.withColumn("_l_n", F.row_number().over(Window.partitionBy(*by, "_pid").orderBy(*order)))
    for name, src in sums.items():
        out = out.withColumn(f"_l_{name}", F.sum(src).over(local))
    out = out.join(offsets, by + ["_pid"], "inner")
    if index:
        out = out.withColumn(index, (F.col("_o_n") + F.col("_l_n")).cast("long"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.col(f"_l_{name}"))
    drop = ["_pid", "_o_n", "_l_n"] + [f"_o_{n}" for n in sums] + [f"_l_{n}" for n in sums]
    return out.drop(*[c for c in drop if c in out.columns])
