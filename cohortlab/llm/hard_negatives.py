"""Hard negatives for contrastive training: similar vectors with another label.

Each row stores its angles to a few reference directions. By the triangle
inequality they bound the angle between any two rows, and with the lengths of the
vectors their inner product. Rows are kept in the order of their angles, so that
windows of neighbouring rows have narrow bounds. An anchor is multiplied only with
windows whose bounds reach into the scores that it looks for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.tables import stored
from cohortlab.session import scratch_path, table_path

REFERENCES = 16
WINDOW_ROWS = 512
#: Anchors that one pass over the rows looks for; more anchors take more passes.
PASS_ANCHORS = 1 << 13
#: More than the rounding of an angle between two directions, also of equal ones.
ANGLE_ERROR = 1e-6


class Anchors(NamedTuple):
    """Anchors of one pass. Each looks for up to as many ranges of scores as `low` and `high` have columns."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    low: np.ndarray
    high: np.ndarray


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """id, label and vector with components floor(scale * x), one row per id.

    Rows are left out if their id, label, vector or any component is null, or a component
    is not finite. Of rows with the same id, the least one by label and vector stays.
    """
    x = F.transform("vector", lambda v: v.cast("double"))
    unfit = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (rows.where("id is not null and label is not null and vector is not null").where(~unfit)
            .select(F.col("id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), F.transform(
                x, lambda v: F.floor(v * scale)).alias("vector")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(column), width), dtype=column.type.value_type.to_pandas_dtype())
    found[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return found


def _inner(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products; none of their partial sums is larger than `largest`."""
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 1 << 52 else a @ b.T


def _angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def with_angles(vectors: DataFrame, width: int) -> DataFrame:
    """Rows with their length and their angles to the reference directions, neighbours beside each other.

    The references are the directions of REFERENCES rows, chosen by a hash of the id.
    """
    chosen = vectors.where(F.exists("vector", lambda v: v != 0)).orderBy(F.xxhash64("id")).limit(REFERENCES)
    directions = _matrix(chosen.select("vector").toArrow().column("vector").combine_chunks(), width).astype(float)
    directions /= np.sqrt((directions ** 2).sum(axis=1))[:, None]
    references = vectors.sparkSession.sparkContext.broadcast(directions)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), width).astype(float)
            norms = np.sqrt((rows ** 2).sum(axis=1))
            angles = _angles(rows, norms, references.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(norms), pa.array(list(angles), type=pa.list_(pa.float64()))],
                [*batch.schema.names, "norm", "angles"])

    measured = vectors.mapInArrow(measure, "id long, label long, vector array<long>, norm double, angles array<double>")
    nearest = [F.array_position("angles", F.array_min("angles")), F.array_min("angles"), F.col("id")]
    return measured.repartitionByRange(*nearest).sortWithinPartitions(*nearest)


def score_bounds(anchors: Anchors, norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each anchor's inner products with the rows of a window can't fall below or exceed."""
    near, far = angles.min(axis=0), angles.max(axis=0)
    least = np.maximum(anchors.angles - far, near - anchors.angles).max(axis=1, initial=0)
    most = np.minimum(anchors.angles + far, 2 * np.pi - anchors.angles - near).min(axis=1, initial=np.pi)
    top, bottom = np.cos(np.maximum(least - ANGLE_ERROR, 0)), np.cos(np.minimum(most + ANGLE_ERROR, np.pi))
    margin = 1 + 1e-9 * anchors.norms * norms.max()
    return (anchors.norms * bottom * np.where(bottom >= 0, norms.min(), norms.max()) - margin,
            anchors.norms * top * np.where(top >= 0, norms.max(), norms.min()) + margin)


class Best:
    """The highest scores so far for each range of each anchor."""

    def __init__(self, anchors: Anchors, count: int):
        self.bars = anchors.low.copy()
        self.keys, self.ids, self.scores = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self._count = count

    def add(self, keys: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        keys, ids, scores = (np.concatenate(x) for x in ((self.keys, keys), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, keys))
        keys = keys[order]
        places = np.arange(len(keys)) - np.searchsorted(keys, keys)
        order, keys, places = (x[places < self._count] for x in (order, keys, places))
        self.keys, self.ids, self.scores = keys, ids[order], scores[order]
        full = places == self._count - 1
        self.bars.ravel()[keys[full]] = self.scores[full]


def best_in_ranges(rows: DataFrame, anchors: Anchors, count: int, same_label: bool) -> DataFrame:
    """For each anchor and range of scores, the best rows of each task: anchor, slot, id and score."""
    wanted = rows.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = wanted.value
        best, slots = Best(anchors, count), anchors.low.shape[1]
        for batch in batches:
            vectors = _matrix(batch.column("vector"), anchors.vectors.shape[1])
            angles = _matrix(batch.column("angles"), anchors.angles.shape[1])
            ids, labels, norms = (batch.column(c).to_numpy() for c in ("id", "label", "norm"))
            for start in range(0, len(ids), WINDOW_ROWS):
                here = slice(start, start + WINDOW_ROWS)
                lowest, highest = score_bounds(anchors, norms[here], angles[here])
                reached = (best.bars <= highest[:, None]) & (anchors.high >= lowest[:, None])
                near = np.flatnonzero(reached.any(axis=1))
                scores = _inner(anchors.vectors[near], vectors[here],
                                anchors.norms.max(initial=0) * norms[here].max())
                fits = (((anchors.labels[near, None] == labels[here]) == same_label)
                        & (anchors.ids[near, None] != ids[here]))
                for slot in range(slots):
                    at, row = np.nonzero(fits & (scores >= best.bars[near, slot, None])
                                         & (scores <= anchors.high[near, slot, None]))
                    best.add(near[at] * slots + slot, ids[here][row], scores[at, row])
        yield pa.RecordBatch.from_arrays([pa.array(anchors.ids[best.keys // slots]), pa.array(best.keys % slots),
                                          pa.array(best.ids), pa.array(best.scores)], ["anchor", "slot", "id", "score"])

    found = rows.mapInArrow(scan, "anchor long, slot long, id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives that are clearly less similar than the positive.

    `rows` has id, label and vector. Scores are inner products of the vectors with
    components floor(scale * x); equal scores go by id. An anchor's positives are the best
    other rows of its label. A negative has another label and scores between `low_percent`
    and `high_percent` of the positive's score. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score. See `whole_vectors` for rows that take
    no part; shorter vectors count as filled up with zeros. Every row is searched, in
    passes of about PASS_ANCHORS anchors, which are broadcast.
    """
    spark = rows.sparkSession
    vectors = stored(whole_vectors(rows, scale), "whole-vectors")
    width = vectors.agg(F.max(F.size("vector")).alias("width")).first()["width"] or 0
    measured = stored(with_angles(vectors, width), "vector-angles")
    anchors = measured.where(is_anchor)
    passes = math.ceil(anchors.count() / PASS_ANCHORS) or 1
    n_references = measured.agg(F.max(F.size("angles")).alias("n")).first()["n"] or 0
    path = scratch_path(spark, "hard-negatives")
    for number in range(passes):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow().combine_chunks()
        ids, labels, norms = (part[c].to_numpy() for c in ("id", "label", "norm"))
        lists = [part[c].combine_chunks() for c in ("vector", "angles")]
        limits = np.iinfo(np.int64)
        every = Anchors(ids, labels, _matrix(lists[0], width), norms, _matrix(lists[1], n_references),
                        np.full((len(ids), 1), limits.min), np.full((len(ids), 1), limits.max))
        positives = best_in_ranges(measured, every, n_positives, True).toArrow()
        # A range that holds no score stands for a positive that an anchor doesn't have.
        low, high = np.ones((len(ids), n_positives), dtype=np.int64), np.zeros((len(ids), n_positives), dtype=np.int64)
        order = np.argsort(ids)
        at = order[np.searchsorted(ids, positives["anchor"].to_numpy(), sorter=order)]
        slot, score = positives["rank"].to_numpy() - 1, positives["score"].to_numpy()
        low[at, slot], high[at, slot] = -(-low_percent * score // 100), high_percent * score // 100
        names = spark.createDataFrame(positives.select(["anchor", "rank", "id", "score"]).rename_columns(
            ["anchor_id", "slot", "positive_id", "positive_score"]))
        negatives = best_in_ranges(measured, every._replace(low=low, high=high), n_negatives, False)
        (negatives.select(F.col("anchor").alias("anchor_id"), (F.col("slot") + 1).cast("int").alias("slot"), "rank",
                          F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
         .join(names, ["anchor_id", "slot"])
         .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
         .write.mode("append").parquet(path))
    return spark.read.parquet(path)


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, with each seventh label moved on by one as label noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return mine_hard_negatives(rows, F.col("id") % 50 == 0)
