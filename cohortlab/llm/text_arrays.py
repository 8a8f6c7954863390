"""Whole texts as NumPy byte arrays: words, hashes of byte ranges and word n-grams.

Jobs that look at every word of a corpus pass Arrow batches to Python and work on
the UTF-8 bytes of many documents at once, so no Python code runs per word.
Documents are handled in chunks of bounded size; only a single document longer
than a chunk is handled alone, whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xD6E8FEB86659FD93)

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps)
    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


@cache
def _chunk_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(CHUNK_BYTES + 1)


class RangeHasher:
    """64-bit hashes of any byte ranges of one array, each in constant time."""

    def __init__(self, data: np.ndarray):
        # Only a text longer than a chunk needs more powers; they are not kept.
        forward, self._back = _chunk_powers() if len(data) <= CHUNK_BYTES else _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * forward[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


class Words(NamedTuple):
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # byte after each word
    docs: np.ndarray    # document of each word, ascending
    counts: np.ndarray  # words of each document


def find_words(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray) -> Words:
    """Maximal runs of word bytes; a run ends where its document ends."""
    inside = word_byte[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    docs = np.searchsorted(offsets, starts, side="right") - 1
    return Words(starts, ends, docs, np.bincount(docs, minlength=len(offsets) - 1))


def ngrams(hashes: np.ndarray, docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words inside one document, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    value = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        value = value * np.uint64(_BASE) + hashes[k:k + n]
    first = np.flatnonzero(docs[:n] == docs[size - 1:])
    return mix(value[first]), first


def covered(starts: np.ndarray, lengths: np.ndarray | int, total: int) -> np.ndarray:
    """Which of `total` positions lie in any of the given ranges."""
    steps = np.bincount(starts, minlength=total + 1).astype(np.int64)
    steps -= np.bincount(starts + lengths, minlength=total + 1)
    return np.cumsum(steps)[:total] > 0


def per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values at each document's positions."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null counts as empty."""
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, content = column.buffers()
    offsets = np.frombuffer(where, dtype=width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(content, dtype=np.uint8) if content is not None else np.zeros(0, dtype=np.uint8)
    return data, offsets


def chunks(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Runs of documents of at most `limit` bytes, or of one longer document."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, high
        low = high


def map_texts(df: DataFrame, compute: Callable[..., list], added: str,
              keep: list[str] | None = None, text: str = "text", chunk_bytes: int = CHUNK_BYTES,
              given: list[str] | None = None) -> DataFrame:
    """Add columns computed from whole texts, many documents at a time.

    `compute(bytes, offsets)` returns one sequence per column of the DDL string
    `added`. `keep` names the columns to return beside them (all, if not given);
    an existing column with the name of an added one is replaced. Columns named in
    `given` are handed to `compute` as well, as Arrow arrays.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    given = given or []
    source = df.select(*[df[f"`{c}`"] for c in kept], df[f"`{text}`"].alias("_text_to_read"),
                       *[df[f"`{c}`"].alias(f"_given_{c}") for c in given])
    schema = StructType([source.schema[c] for c in kept] + list(new))
    types = [to_arrow_type(field.dataType) for field in new]
    names = kept + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = string_buffers(batch.column(len(kept)))
            for low, high in chunks(offsets, chunk_bytes):
                part = offsets[low:high + 1]
                rows = batch.slice(low, high - low)
                results = compute(data[part[0]:part[-1]], part - part[0],
                                  *[rows.column(len(kept) + 1 + i) for i in range(len(given))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(i) for i in range(len(kept))]
                    + [r if isinstance(r, pa.Array) else pa.array(r, type=t) for r, t in zip(results, types)], names)

    return source.mapInArrow(run, schema)
