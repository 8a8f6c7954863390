"""Removing passages that occur earlier in the corpus, byte by byte.

Every byte that lies in a string of `length` bytes which also starts earlier is
removed. Equal strings are found by 64-bit hashes, not by sorting suffixes. To hash
fewer of them, a cover sample is used: positions chosen so that equal strings
of `length` bytes have a chosen position at the same place. (A difference cover
chooses by position. Choosing by content, the smallest hash in reach, has the same
property with a quarter of the positions.)

1. The sample positions are dealt to buckets by the hash of the bytes that follow, and
   grouped there. Where all that surrounds a sample position has occurred before,
   every string around it has, too. This settles long repeats at once.
2. Only where the same bytes have occurred in other surroundings, the single strings
   around them are hashed and grouped, again bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import free_name, stored
from cohortlab.llm.text_arrays import CHUNK_BYTES, RangeHasher, chunks, covered, map_texts, string_buffers
from cohortlab.operators.joins import broadcast_checked
from cohortlab.session import table_path

#: Entries handled together in one task.
BUCKET_ENTRIES = 1 << 20
BROADCAST_IDS = 2_000_000
PIECE = np.uint64((1 << 24) - 1)
FIELDS = ("sample", "string", "doc", "low", "count")
Entries = dict[str, np.ndarray]


def field_types(length: int) -> dict[str, type]:
    """How entries are packed. A run has fewer than `length` strings, so its count takes no more bytes than that needs."""
    return dict(zip(FIELDS, (np.uint64, np.uint64, np.int64, np.uint32, np.min_scalar_type(length))))


def lowest_places(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Where the smallest of the next `reach` hashes stands, from each place on; the first one of equals.

    A place is packed into the low bits of its hash, so long texts are taken in overlapping pieces.
    """
    found, step = [], int(PIECE) + 2 - reach
    for start in range(0, len(hashes) - reach + 1, step):
        piece = hashes[start:start + int(PIECE) + 1]
        lowest, span = (piece & ~PIECE) | np.arange(len(piece), dtype=np.uint64), 1
        while span * 2 <= reach:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        if span < reach:
            lowest = np.minimum(lowest[:len(lowest) - (reach - span)], lowest[reach - span:])
        found.append((lowest & PIECE).astype(np.int64) + start)
    return np.concatenate(found)


def sample_entries(data: np.ndarray, offsets: np.ndarray, length: int) -> Entries:
    """Sample positions, each with the run of strings (`low`, `count`) that have it as their smallest hash.

    `sample` hashes the bytes at the position, `string` all bytes of the run.
    """
    word = max(1, length // 3)
    reach = length - word + 1
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return {"sample": empty.view(np.uint64), "string": empty.view(np.uint64), "doc": empty, "low": empty, "count": empty}
    hasher = RangeHasher(data)
    places = np.arange(len(data) - word + 1)
    hashes = hasher(places, places + word)
    lowest = lowest_places(hashes, reach)
    sizes = np.diff(offsets)
    long = np.flatnonzero(sizes >= length)
    usable = covered(offsets[:-1][long], sizes[long] - length + 1, len(lowest))
    low = np.flatnonzero(usable)
    at = lowest[low]
    opens = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(low) != 1)])[:len(low)])
    count = np.diff(np.append(opens, len(low)))
    low, at = low[opens], at[opens]
    doc = np.searchsorted(offsets, low, side="right") - 1
    return {"sample": hashes[at], "string": hasher(low, low + count + length - 1), "doc": doc,
            "low": low - offsets[doc], "count": count}


def string_entries(data: np.ndarray, offsets: np.ndarray, length: int, runs: pa.Array) -> Entries:
    """An entry for each single string in the given runs (structs of low and count) of each text."""
    docs = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy(zero_copy_only=False))
    runs = runs.flatten()
    first, count = (runs.field(f).to_numpy(zero_copy_only=False).astype(np.int64) for f in ("low", "count"))
    doc = np.repeat(docs, count)
    low = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    inside = low + length <= np.diff(offsets)[doc]  # rows that repeat a doc_id may have shorter texts
    doc, low = doc[inside], low[inside]
    string = RangeHasher(data)(offsets[doc] + low, offsets[doc] + low + length)
    return {"sample": string, "string": string, "doc": doc, "low": low, "count": np.ones(len(low), dtype=np.int64)}


def _later(entries: Entries) -> tuple[Entries, np.ndarray]:
    """Entries sorted by sample, string and place; which ones repeat an earlier string."""
    order = np.lexsort((entries["low"], entries["doc"], entries["string"], entries["sample"]))
    entries = {k: v[order] for k, v in entries.items()}
    if not len(order):
        return entries, np.zeros(0, dtype=bool)
    opens = np.flatnonzero(np.concatenate([[True], np.diff(entries["string"]) != 0]))
    first = np.repeat(opens, np.diff(np.append(opens, len(order))))
    return entries, (entries["doc"] != entries["doc"][first]) | (entries["low"] != entries["low"][first])


def _dealt(docs: DataFrame, buckets: int, find: Callable[..., Entries], given: list[str], length: int) -> DataFrame:
    """Entries of all texts, packed and dealt to buckets by sample.

    What repeats an entry of the same task is settled there and only passed on, to any
    bucket, so a string that a third of all texts share does not fill a bucket.
    """
    def block(parts: list[Entries]) -> pa.RecordBatch:
        entries, later = _later({k: np.concatenate([p[k] for p in parts]) for k in FIELDS})
        bucket = (np.where(later, entries["low"] + entries["doc"], entries["sample"] % np.uint64(buckets))
                  .astype(np.int64) % buckets)
        order = np.lexsort((entries["doc"], later, bucket))
        used, starts = np.unique(bucket[order] * 2 + later[order], return_index=True)
        columns = [pa.array(used // 2), pa.array(used % 2 == 1)]
        for field, kind in field_types(length).items():
            values = np.split(entries[field][order].astype(kind), starts[1:])
            columns.append(pa.array([b"" if settled and field in ("sample", "string") else v.tobytes()
                                     for v, settled in zip(values, used % 2)], pa.binary()))
        return pa.RecordBatch.from_arrays(columns, ["bucket", "settled", *FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = string_buffers(batch.column(1))
            for low, high in chunks(offsets, CHUNK_BYTES):
                part = offsets[low:high + 1]
                entries = find(data[part[0]:part[-1]], part - part[0],
                               *[batch.column(2 + i).slice(low, high - low) for i in range(len(given))])
                entries["doc"] = ids[low:high][entries["doc"]]
                parts.append(entries)
                held += len(entries["doc"])
                if held > BUCKET_ENTRIES:
                    yield block(parts)
                    parts, held = [], 0
        if held:
            yield block(parts)

    schema = "bucket long, settled boolean, " + ", ".join(f"{f} binary" for f in FIELDS)
    return docs.select(F.col("doc_id").cast("long"), "text", *given).mapInArrow(run, schema)


def _judged(table: pa.Table, length: int) -> pa.Table:
    """Runs of strings of one bucket: those that occurred before, and those to be looked at one by one."""
    settled = table.column("settled").to_numpy()
    kinds = field_types(length)

    def read(rows: np.ndarray, fields: tuple[str, ...]) -> Entries:
        part = table.filter(pa.array(rows))
        return {f: np.frombuffer(b"".join(part.column(f).to_pylist()), dtype=kinds[f]) for f in fields}

    entries, later = _later(read(~settled, FIELDS))
    opens = np.flatnonzero(np.concatenate([[True], np.diff(entries["sample"]) != 0])[:len(later)])
    first_uses = np.add.reduceat(~later, opens, dtype=np.int64) if len(opens) else np.zeros(0, dtype=np.int64)
    several = np.repeat(first_uses > 1, np.diff(np.append(opens, len(later))))
    known = read(settled, ("doc", "low", "count"))
    chosen = later | several
    out = {f: np.concatenate([entries[f][chosen], known[f]]).astype(np.int64) for f in ("doc", "low", "count")}
    return pa.table({"doc_id": out["doc"], "low": out["low"], "count": out["count"],
                     "repeated": np.concatenate([later[chosen], np.ones(len(known["doc"]), dtype=bool)])})


def _runs(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct("low", "count")).alias(name))


def _with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The documents that have runs; only their texts are shuffled."""
    ids = runs.select("doc_id")
    return docs.join(broadcast_checked(ids, BROADCAST_IDS), "doc_id", "left_semi").join(runs, "doc_id")


def _cut(data: np.ndarray, offsets: np.ndarray, runs: pa.Array, length: int) -> list:
    """Remaining bytes, removed bytes and removed spans of each text."""
    kept, removed, spans = [], [], []
    for doc, own in enumerate(runs):
        text = data[offsets[doc]:offsets[doc + 1]]
        low = np.array(own.values.field("low"), dtype=np.int64)
        high = np.minimum(low + np.array(own.values.field("count"), dtype=np.int64) + length - 1, len(text))
        inside = low < high
        gone = covered(low[inside], (high - low)[inside], len(text))
        kept.append(text[~gone].tobytes())
        removed.append(int(gone.sum()))
        spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
    return [kept, removed, spans]


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Documents with `kept` (remaining bytes, binary), n_bytes, n_removed and n_spans added.

    A string counts as earlier if it starts in a document with a smaller doc_id, or
    earlier in the same one; strings never cross documents and are judged on the texts
    as given. Null texts are empty. Rows without a doc_id stay whole; rows that repeat
    a doc_id count as one document. Cut bytes may end inside a character.
    """
    usable = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    runs = free_name(docs, "runs")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 3 * size // length // BUCKET_ENTRIES
    judge = "doc_id long, low long, count long, repeated boolean"
    judged = lambda table: _judged(table, length)
    sampled = stored(_dealt(usable, buckets, lambda d, o: sample_entries(d, o, length), [], length)
                     .groupBy("bucket").applyInArrow(judged, judge), "sampled-runs")
    unsure = stored(_runs(sampled.where("not repeated"), "runs"), "unsure-runs")
    strings = unsure.agg(F.sum(F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["count"]))).first()[0] or 0
    single = (_dealt(_with_runs(usable, unsure), 1 + strings // BUCKET_ENTRIES,
                     lambda d, o, r: string_entries(d, o, length, r), ["runs"], length)
              .groupBy("bucket").applyInArrow(judged, judge))
    repeated = stored(_runs(sampled.where("repeated").unionByName(single.where("repeated")), runs), "repeated-runs")
    columns = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    source = docs.select(*[F.col(f"`{c}`") for c in columns])
    cut = map_texts(_with_runs(source, repeated), lambda d, o, r: _cut(d, o, r, length),
                    "kept binary, n_removed long, n_spans long", columns, given=[runs])
    whole = (source.join(broadcast_checked(repeated.select("doc_id"), BROADCAST_IDS), "doc_id", "left_anti")
             .select(*[F.col(f"`{c}`") for c in columns], F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("kept"),
                     F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans")))
    return cut.unionByName(whole).withColumn("n_bytes", (F.octet_length("kept") + F.col("n_removed")).cast("long"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                                 F.sha2(F.col("kept"), 256).alias("kept_sha256"))
