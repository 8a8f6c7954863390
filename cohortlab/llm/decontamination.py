"""Removing benchmark passages from training text with suffix arrays.

Each shard of the training text gets a suffix array over its words. Every suffix
of the benchmark items is found in it by binary search, which yields the places
where a run of benchmark words occurs word for word and how far it goes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import packed
from cohortlab.llm.text_arrays import (ALPHANUMERIC, CHUNK_BYTES, LOWER, RangeHasher, chunks, covered, find_words,
                                       map_texts)
from cohortlab.session import table_path

SHARD_BYTES = 4 << 20
#: Benchmark text that one pass over the training text looks for; more text takes more passes.
BLOCK_CHARS = 8 << 20
ADDED = ("n_words", "n_hit", "items", "longest_match", "longest_match_at")


class Suffixes(NamedTuple):
    """Benchmark suffixes: their first words start at `starts` in `words`; `lengths` words must match."""
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def _word_hashes(data: np.ndarray, offsets: np.ndarray):
    data = LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    hashes = np.empty(len(words.starts), dtype=np.uint64)
    for low, high in chunks(offsets, CHUNK_BYTES):
        start, end = offsets[low], offsets[high]
        own = slice(*np.searchsorted(words.starts, [start, end]))
        hashes[own] = RangeHasher(data[start:end])(words.starts[own] - start, words.ends[own] - start)
    # The lowest bit is set, so that 0 can stand for the end of a text.
    return words, hashes | np.uint64(1)


def benchmark_suffixes(items: list[tuple[int, str]], window: int) -> Suffixes:
    """Every run of `window` words of the items; a shorter item is one run."""
    texts = [(text or "").encode() for _, text in items]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    words, hashes = _word_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8), offsets)
    ids = np.array([i for i, _ in items], dtype=np.int64)
    left = np.cumsum(words.counts)[words.docs] - np.arange(len(hashes))
    lengths = np.minimum(words.counts[words.docs], window)
    starts = np.flatnonzero(left >= lengths)
    return Suffixes(np.append(hashes, np.zeros(window, dtype=np.uint64)), starts, lengths[starts],
                    ids[words.docs[starts]])


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of the word sequence, sorted by their first `depth` words at least."""
    ranks, step = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while step < depth:
        following = np.zeros_like(ranks)
        following[:-step] = ranks[step:] + 1 if step < len(ranks) else 0
        ranks = np.unique(ranks * (len(ranks) + 1) + following, return_inverse=True)[1].astype(np.int64)
        step *= 2
    return np.argsort(ranks, kind="stable")


def _bound(column_of, low: np.ndarray, high: np.ndarray, value: np.ndarray, right: bool) -> np.ndarray:
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = column_of(middle)
        goes_right = open_ & ((at <= value) if right else (at < value))
        low = np.where(goes_right, middle + 1, low)
        high = np.where(open_ & ~goes_right, middle, high)
    return low


def locate(words: np.ndarray, order: np.ndarray, wanted: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Binary search of all wanted suffixes at once; pairs of (index of the suffix, position in `words`)."""
    active = np.arange(len(wanted.starts))
    low, high = np.zeros(len(active), dtype=np.int64), np.full(len(active), len(order), dtype=np.int64)
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    depth = 0
    while len(active):
        value = wanted.words[wanted.starts[active] + depth]
        last = len(words) - 1

        def column_of(at, depth=depth):
            position = order[np.minimum(at, len(order) - 1)] + depth
            return np.where(position <= last, words[np.minimum(position, last)], np.uint64(0))

        low, high = _bound(column_of, low, high, value, False), _bound(column_of, low, high, value, True)
        depth += 1
        found = low < high
        ended = found & (wanted.lengths[active] == depth)
        done.append((active[ended], low[ended], high[ended]))
        going = found & ~ended
        active, low, high = active[going], low[going], high[going]
    which, low, high = (np.concatenate(x) if done else np.zeros(0, dtype=np.int64) for x in
                        (zip(*done) if done else ((), (), ())))
    sizes = high - low
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(which, sizes), order[np.repeat(low, sizes) + within]


def _matches(data: np.ndarray, offsets: np.ndarray, wanted: Suffixes, window: int) -> list:
    words, hashes = _word_hashes(data, offsets)
    n_docs = len(offsets) - 1
    # One 0 after each text keeps matches inside it.
    places = np.arange(len(hashes)) + words.docs
    sequence = np.zeros(len(hashes) + n_docs, dtype=np.uint64)
    sequence[places] = hashes
    which, at = locate(sequence, suffix_array(sequence, window), wanted)
    hit = covered(at, wanted.lengths[which], len(sequence))
    bounds = np.concatenate([[0], np.cumsum(words.counts)])
    first = bounds[:-1] + np.arange(n_docs)
    docs = np.searchsorted(first, at, side="right") - 1

    longest: list[tuple[int, int]] = [(0, 1)] * n_docs
    items: list[list[int]] = [[] for _ in range(n_docs)]
    ranges: list[list[tuple[int, int]]] = [[] for _ in range(n_docs)]
    if len(at):
        edges = np.diff(hit.astype(np.int8), prepend=0, append=0)
        # Texts are divided by a 0 that is never hit, so no run goes on in the next text.
        for low, high in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
            doc = int(np.searchsorted(first, low, side="right")) - 1
            ranges[doc].append((int(low - first[doc]), int(high - first[doc])))
        # Neighbouring suffixes that match at neighbouring places are one longer match.
        shift = at - wanted.starts[which]
        order = np.lexsort((at, wanted.items[which], shift))
        shift, at, which, docs = shift[order], at[order], which[order], docs[order]
        opens = np.flatnonzero(np.concatenate([[True], (np.diff(shift) != 0) | (np.diff(at) != 1)
                                               | (np.diff(wanted.items[which]) != 0)]))
        lengths = np.diff(np.append(opens, len(at))) - 1 + wanted.lengths[which[opens]]
        for doc, size, start in zip(docs[opens], lengths, at[opens]):
            longest[doc] = max(longest[doc], (int(size), int(first[doc] - start)))
        for doc, item in np.unique(np.stack([docs, wanted.items[which]]), axis=1).T:
            items[doc].append(int(item))
    return [words.counts, [[{"low": a, "high": b} for a, b in r] for r in ranges], items,
            [{"size": a, "before": b} for a, b in longest]]


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[int, str]]]:
    block: list[tuple[int, str]] = []
    size = 0
    for item, text in benchmark.where("item_id is not null and text is not null").select(
            F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= limit:
            yield block
            block, size = [], 0
    yield block


def find_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, keep: list[str] | None = None,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where documents repeat benchmark text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowered. A
    word is hit when it lies in an occurrence of `window` consecutive words of an
    item, or of a whole shorter item. Adds `n_words`, `n_hit`, `items` (ids with a
    hit, ascending), `longest_match` (words; 0 without a hit) and its first word
    `longest_match_at` (-1 without a hit). Null texts have no words; benchmark rows
    without id or text are ignored. Benchmarks beyond `block_chars` characters are
    searched block by block, one pass over the texts each.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ADDED]
    wanted = [docs.sparkSession.sparkContext.broadcast(benchmark_suffixes(block, window))
              for block in _blocks(benchmark, block_chars)]
    result, columns = docs.select(*dict.fromkeys([*kept, "text"])), list(kept)
    for k, block in enumerate(wanted):
        found = (f"_words_{k} long, _ranges_{k} array<struct<low: long, high: long>>, _items_{k} array<long>, "
                 f"_longest_{k} struct<size: long, before: long>")
        carried = columns if k == len(wanted) - 1 else [*dict.fromkeys([*columns, "text"])]
        result = map_texts(result, lambda d, o, b=block: _matches(d, o, b.value, window), found, carried,
                           chunk_bytes=SHARD_BYTES)
        columns += [f"_words_{k}", f"_ranges_{k}", f"_items_{k}", f"_longest_{k}"]
    every = range(len(wanted))
    ranges = F.array_sort(F.concat(*[f"_ranges_{k}" for k in every]))
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
    n_hit = F.aggregate(ranges, zero, lambda so_far, x: F.struct(
        (so_far["total"] + F.greatest(x["high"] - F.greatest(x["low"], so_far["end"]), F.lit(0))).alias("total"),
        F.greatest(x["high"], so_far["end"]).alias("end")), lambda so_far: so_far["total"])
    longest = F.array_max(F.array(*[f"_longest_{k}" for k in every]))
    return result.select(
        *[F.col(f"`{c}`") for c in kept], F.col("_words_0").alias("n_words"), n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.concat(*[f"_items_{k}" for k in every]))).alias("items"),
        longest["size"].alias("longest_match"), (-longest["before"]).alias("longest_match_at"))


def is_contaminated() -> Column:
    """At least one word in twenty repeats benchmark text."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those of which at least a twentieth repeats benchmark text."""
    found = find_overlap(packed(docs, "text"), benchmark, keep=["_row"])
    return found.where(~is_contaminated()).select("_row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_overlap(docs, spark.read.parquet(table_path(data_dir, "benchmark")), keep=["doc_id"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), "longest_match", "longest_match_at")
