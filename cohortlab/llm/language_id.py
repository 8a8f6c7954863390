"""Language identification with prediction by partial matching.

For each language a tree of byte contexts of varying length is learned. A text is
coded symbol by symbol: a context that has seen the next symbol gives its share of
the counts; otherwise an escape is paid and the next shorter context is asked. The
language whose frozen counts need the fewest bits for the whole text wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.text_arrays import map_texts
from cohortlab.session import table_path

#: Name for texts without any letter.
UNDETERMINED = "und"
#: Documents that each language's contexts are learned from, at most.
SAMPLE_DOCS = 500
#: Symbols of the longest contexts.
ORDER = 3


class ContextTrees(NamedTuple):
    """Code lengths of every language: `bits[language, node * n_symbols + symbol]`."""
    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; 0 for all that is no letter
    n_symbols: int
    nodes: np.ndarray    # last ORDER symbols -> node of the longest known context
    bits: np.ndarray


def _symbols(sample: bytes) -> tuple[np.ndarray, int]:
    """ASCII letters without case, and each non-ASCII byte of the sample; rare ones share a symbol."""
    table = np.zeros(256, dtype=np.int64)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(1, 27)
    table[0x80:] = 27
    seen = np.bincount(np.frombuffer(sample, dtype=np.uint8), minlength=256)
    known = 0x80 + np.flatnonzero(seen[0x80:] > 0)
    table[known] = np.arange(28, 28 + len(known))
    return table, 28 + len(known)


def _padded(data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols with ORDER breaks before each text, and the places of the text's own symbols."""
    places = np.arange(len(data)) + ORDER * np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    sequence = np.zeros(len(data) + ORDER * (len(offsets) - 1), dtype=np.int64)
    sequence[places] = symbols[data]
    return sequence, places


def _contexts(sequence: np.ndarray, places: np.ndarray, n_symbols: int, order: int = ORDER) -> np.ndarray:
    context = np.zeros(len(places), dtype=np.int64)
    for back in range(order, 0, -1):
        context = context * n_symbols + sequence[places - back]
    return context


def learn_trees(samples: dict[str, list[str]], min_count: int = 2) -> ContextTrees:
    """Count contexts of 0 to ORDER symbols; the longest need `min_count` uses in some language."""
    languages = sorted(samples)
    texts = {k: [t.encode() for t in samples[k]] for k in languages}
    symbols, n = _symbols(b"".join(t for k in languages for t in texts[k]))
    coded = {}
    for name in languages:
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts[name]])]).astype(np.int64)
        coded[name] = _padded(np.frombuffer(b"".join(texts[name]), dtype=np.uint8), offsets, symbols)
    seen = np.unique(np.concatenate([
        found[counts >= min_count] for found, counts in
        (np.unique(_contexts(*coded[k], n), return_counts=True) for k in languages)]))
    shorter = n ** (ORDER - 1)
    # Nodes: all contexts one symbol shorter, then the known ones of full length.
    nodes = np.arange(n ** ORDER) % shorter
    nodes[seen] = shorter + np.arange(len(seen))
    bits = np.empty((len(languages), (shorter + len(seen)) * n), dtype=np.float32)
    for row, name in enumerate(languages):
        sequence, places = coded[name]
        lengths = np.full((1, n), np.log2(n))
        for order in range(ORDER + 1):
            known = np.arange(n ** order) if order < ORDER else seen
            context = _contexts(sequence, places, n, order)
            if order == ORDER:
                inside = nodes[context] >= shorter
                context = nodes[context[inside]] - shorter
                following = sequence[places[inside]]
            else:
                following = sequence[places]
            counts = np.bincount(context * n + following, minlength=len(known) * n).reshape(-1, n)
            total, distinct = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            # An unused context costs nothing and passes the symbol on.
            escape = np.log2(np.maximum(total + distinct, 1) / np.maximum(distinct, 1))
            below = lengths[known % max(1, n ** (order - 1)) if order else known * 0]
            lengths = np.where(counts > 0, np.log2(np.maximum(total + distinct, 1) / np.maximum(counts, 1)),
                               escape + below)
            if order == ORDER - 1:
                bits[row, :shorter * n] = lengths.ravel()
        bits[row, shorter * n:] = lengths.ravel()
    return ContextTrees(languages, symbols, n, nodes.astype(np.int32), bits)


def code_lengths(data: np.ndarray, offsets: np.ndarray, trees: ContextTrees) -> np.ndarray:
    """Bits that each language needs for each whole text."""
    sequence, places = _padded(data, offsets, trees.symbols)
    at = trees.nodes[_contexts(sequence, places, trees.n_symbols)].astype(np.int64) * trees.n_symbols
    at += sequence[places]
    lengths = np.zeros((len(offsets) - 1, len(trees.languages)))
    for k, bits in enumerate(trees.bits):
        sums = np.concatenate([[0], np.cumsum(bits[at], dtype=np.float64)])
        lengths[:, k] = sums[offsets[1:]] - sums[offsets[:-1]]
    return lengths


def _choose(data: np.ndarray, offsets: np.ndarray, trees: ContextTrees) -> list:
    lengths = code_lengths(data, offsets, trees)
    best = lengths.argmin(1)
    odds = np.exp2(np.maximum(lengths.min(1, keepdims=True) - lengths, -1000)).sum(1)
    return [[trees.languages[k] for k in best], 1 / odds]


def learn_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ContextTrees | None:
    """Learn from at most `sample_docs` documents of each `lang`, chosen by a hash of their id.

    Rows with a null id, lang or text are left out; None if no row is left.
    """
    usable = docs.where("doc_id is not null and lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("_place", F.row_number().over(order))
              .where(F.col("_place") <= sample_docs).select("doc_id", "lang").distinct())
    rows = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).collect()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    return learn_trees(samples) if samples else None


def predict_language(docs: DataFrame, trees: ContextTrees | None, keep: list[str] | None = None) -> DataFrame:
    """Add `lang_pred` and `score`, the winner's posterior share when all languages are equally likely.

    Null texts and texts without a letter are `und` with score 0, as are all texts
    when nothing was learned.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if trees is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    found = map_texts(docs.withColumn("_lettered", lettered), lambda d, o: _choose(d, o, shared.value),
                      "lang_pred string, score double", [*kept, "_lettered"])
    return found.select(*kept, F.when(F.col("_lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("_lettered"), F.col("score")).otherwise(0.0).alias("score"))


def fold_of(folds: int) -> Column:
    """A fixed fold for each document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    trees = learn_languages(docs.where(fold_of(3) != 1))
    return (predict_language(docs, trees, ["doc_id"])
            .select("doc_id", F.coalesce(fold_of(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score"))
