"""Removing sentences that earlier documents already contain.

Every run of several consecutive sentences is hashed and joined with all others.
The first run with a hash stays; the sentences of each later one are removed. A run
counts as earlier if its doc_id is smaller, or if it stands earlier in the document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import free_name, stored
from cohortlab.llm.text_arrays import NOT_SPACE, RangeHasher, find_words, map_texts
from cohortlab.session import table_path

_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".!?")] = True


class Sentences(NamedTuple):
    starts: np.ndarray  # first byte of each sentence
    ends: np.ndarray    # byte after each sentence
    docs: np.ndarray    # document of each sentence, ascending
    words: np.ndarray   # words of each sentence


def find_sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    """Sentences of each text.

    A sentence ends after a word that ends in one of . ! ? and at the end of a line.
    """
    words = find_words(data, offsets, NOT_SPACE)
    if not len(words.starts):
        return Sentences(words.starts, words.ends, words.docs, words.starts)
    lines = np.concatenate([[0], np.cumsum(data == 0x0A)])[words.starts]
    last = _STOP[data[words.ends - 1]]
    last[:-1] |= (np.diff(lines) > 0) | (np.diff(words.docs) > 0)
    last[-1] = True
    ends = np.flatnonzero(last)
    starts = np.concatenate([[0], ends[:-1] + 1])
    return Sentences(words.starts[starts], words.ends[ends], words.docs[ends], ends - starts + 1)


def find_runs(sentences: Sentences, length: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last sentence of each run, in order: at least `length` sentences that hold `min_words` words.

    The shortest run that begins at each sentence and the shortest one that ends there. Together they cover
    all sentences of any longer run, its last ones too.
    """
    n = len(sentences.docs)
    if not n:
        return sentences.docs, sentences.docs
    total = np.cumsum(sentences.words)
    before, each = total - sentences.words, np.arange(n)
    last = np.maximum(np.searchsorted(total, before + min_words), each + length - 1)
    first = np.minimum(np.searchsorted(before, total - min_words, side="right") - 1, each - length + 1)
    first, last = np.concatenate([each, first]), np.concatenate([last, each])
    inside = (first >= 0) & (last < n)
    first, last = np.divmod(np.unique(first[inside] * n + last[inside]), n)  # many runs are the shortest both ways
    same = sentences.docs[first] == sentences.docs[last]
    return first[same], last[same]


def _run_hashes(data: np.ndarray, offsets: np.ndarray, length: int, min_words: int) -> list:
    sentences = find_sentences(data, offsets)
    first, last = find_runs(sentences, length, min_words)
    hashes = RangeHasher(data)(sentences.starts[first], sentences.ends[last])
    # A text's runs are found in the same order again, so their places need no list.
    sizes = np.bincount(sentences.docs[first], minlength=len(offsets) - 1)
    runs = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                    pa.array(hashes.view(np.int64)))
    return [np.bincount(sentences.docs, minlength=len(offsets) - 1), runs]


def _without(data: np.ndarray, offsets: np.ndarray, repeated: pa.Array, length: int, min_words: int) -> list:
    """Texts without the sentences of the repeated runs, and how many those are."""
    sentences = find_sentences(data, offsets)
    first, last = find_runs(sentences, length, min_words)
    bounds = np.searchsorted(sentences.docs[first], np.arange(len(offsets)))
    texts, counts = [], []
    for doc, places in enumerate(repeated):
        gone: set[int] = set()
        for run in (int(bounds[doc]) + place for place in places.as_py() or []):
            if run < bounds[doc + 1]:  # rows that repeat a doc_id may have fewer runs
                gone.update(range(first[run], last[run] + 1))
        pieces, at = [], offsets[doc]
        for sentence in sorted(gone):
            pieces.append(data[at:sentences.starts[sentence]].tobytes())
            at = sentences.ends[sentence]
        texts.append(b"".join([*pieces, data[at:offsets[doc + 1]].tobytes()]).decode())
        counts.append(len(gone))
    return [texts, counts]


def remove_repeated_sentences(docs: DataFrame, length: int = 2, min_words: int = 20) -> DataFrame:
    """The documents with `text` cut, and the added counts n_sentences and n_removed.

    A run has at least `length` sentences and `min_words` words, so short phrases that
    many texts use are no repetition; a longer one is removed to its last sentence. Texts
    without such a run, null texts and rows without a doc_id stay as they are. Rows
    that repeat a doc_id count as one document.
    """
    gone, was_null, kept = (free_name(docs, name) for name in ("_removed", "_was_null", "_kept"))
    hashed = stored(map_texts(docs.where("doc_id is not null"), lambda d, o: _run_hashes(d, o, length, min_words),
                             "n_sentences long, runs array<long>", ["doc_id"]), "sentence-runs")
    places = hashed.select("doc_id", F.posexplode("runs").alias("place", "run"))
    here = F.struct("doc_id", "place")
    repeated = (places.groupBy("run").agg(F.min(here).alias("first"), F.max(here).alias("last"))
                .where("first <> last").select("run", "first"))
    removed = (places.join(repeated, "run").where(here != F.col("first"))
               .groupBy("doc_id").agg(F.collect_set("place").alias(gone)))
    columns = [c for c in docs.columns if c not in ("n_sentences", "n_removed")]
    marked = (docs.select(*[F.col(f"`{c}`") for c in columns]).join(removed, "doc_id", "left")
              .withColumn(was_null, F.col("text").isNull()))
    cut = map_texts(marked, lambda d, o, r: _without(d, o, r, length, min_words), f"{kept} string, n_removed long",
                    [c for c in columns if c != "text"] + [was_null], given=[gone])
    counts = hashed.groupBy("doc_id").agg(F.max("n_sentences").alias("n_sentences"))
    text = F.when(~F.col(was_null), F.col(kept))
    return (cut.join(counts, "doc_id", "left")
            .select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in columns],
                    F.coalesce("n_sentences", F.lit(0)).alias("n_sentences"), "n_removed"))


def repeated_sentence_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without runs of sentences that an earlier one has."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeated_sentences(docs).select("doc_id", "n_sentences", "n_removed", "text")
