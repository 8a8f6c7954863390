"""Ranked search: the documents that score highest for the words of each query item.

The index is partitioned by term as well as by document. Terms belong to stages,
the rarest first. For each shard of documents, items travel in bundles from stage
to stage and carry the scores that their documents have so far; every stage adds
what its own terms contribute. Documents that can no longer reach the top leave
the bundle on the way, so common words hardly add rows.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.tables import stored
from cohortlab.llm.text_arrays import ALPHANUMERIC, CHUNK_BYTES, LOWER, RangeHasher, Words, find_words, map_texts
from cohortlab.session import table_path

#: A term belongs to the first stage whose share of the documents it doesn't exceed.
STAGE_SHARES = (0.001, 0.01, 0.1, 1.0)
SHARD_DOCS = 1 << 14
BUNDLE_ITEMS = 256
#: Terms are looked up in a bitmap of this many bits before an exact join, whatever the number of items.
FILTER_BITS = 22
#: A term's contribution stays below its weight times this, however often a document repeats it.
MOST = 1_000_000

_TERMS = "n_terms long, terms array<long>, counts array<long>"
_STATE = ("item_id {}, bundle long, shard long, terms array<long>, weights array<long>, stages array<long>, "
          "docs array<long>, scores array<long>")


def _hashes(data: np.ndarray, words: Words) -> np.ndarray:
    found, low = np.empty(len(words.starts), dtype=np.int64), 0
    while low < len(found):
        start = words.starts[low]
        high = max(low + 1, int(np.searchsorted(words.ends, start + CHUNK_BYTES, side="right")))
        hasher = RangeHasher(data[start:words.ends[high - 1]])
        found[low:high] = hasher(words.starts[low:high] - start, words.ends[low:high] - start).view(np.int64)
        low = high
    return found


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values, type=pa.int64()))


def count_terms(docs: DataFrame, keep: list[str], wanted: np.ndarray | None = None) -> DataFrame:
    """Number of terms of each text, and how often it holds each term.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowered, and
    stand as 64-bit hashes. With `wanted`, a bitmap of hash beginnings, only terms with a
    bit are listed; the number of terms counts all.
    """
    bits = None if wanted is None else docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def count(data: np.ndarray, offsets: np.ndarray) -> list:
        data = LOWER[data]
        words = find_words(data, offsets, ALPHANUMERIC)
        hashes, owners = _hashes(data, words), words.docs
        if bits is not None:
            at = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            listed = (bits.value[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1
            hashes, owners = hashes[listed], owners[listed]
        order = np.lexsort((hashes, owners))
        hashes, owners = hashes[order], owners[order]
        first = np.flatnonzero(np.append(True, (np.diff(hashes) != 0) | (np.diff(owners) != 0))[:len(hashes)])
        ends = np.searchsorted(owners[first], np.arange(len(offsets) - 1), side="right")
        return [words.counts, _lists(hashes[first], ends), _lists(np.diff(np.append(first, len(hashes))), ends)]

    return map_texts(docs, count, _TERMS, keep)


def _bitmap(terms: DataFrame) -> np.ndarray:
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    beginnings = terms.select(F.shiftrightunsigned("term", 64 - FILTER_BITS).alias("at")).distinct()
    wanted[beginnings.toArrow().column("at").to_numpy()] = True
    return wanted


def add_stage(bundle: pa.Table, postings: pa.Table, stage: int, top: int) -> pa.Table:
    """Add one stage's contributions to the scores of a bundle's items in one shard of documents."""
    if not postings.num_rows:
        return bundle
    order = np.argsort(postings["term"].to_numpy(), kind="stable")
    terms, docs, impacts = (postings[c].to_numpy()[order] for c in ("term", "doc_id", "impact"))
    carried = bundle["docs"].combine_chunks().flatten().to_numpy()
    known = np.unique(np.concatenate([docs, carried]))
    places = np.searchsorted(known, docs)
    new_docs, new_scores = [], []
    for row in bundle.select(["terms", "weights", "stages", "docs", "scores"]).to_batches():
        for own_terms, weights, stages, old, scores in zip(*[[x.values.to_numpy(zero_copy_only=False) for x in column]
                                                             for column in row.columns]):
            sums = np.zeros(len(known), dtype=np.int64)
            sums[np.searchsorted(known, old)] = scores
            here = stages == stage
            low = np.searchsorted(terms, own_terms[here], side="left")
            high = np.searchsorted(terms, own_terms[here], side="right")
            for weight, start, end in zip(weights[here], low, high):
                np.add.at(sums, places[start:end], weight * impacts[start:end])
            left = int(weights[stages > stage].sum()) * MOST
            found = np.flatnonzero(sums)
            if len(found) > top:
                found = found[sums[found] + left >= np.partition(sums[found], -top)[-top]]
            if not left:  # equal scores go by the document's id, in which order they stand
                found = np.sort(found[np.argsort(-sums[found], kind="stable")[:top]])
            new_docs.append(known[found])
            new_scores.append(sums[found])
    ends = np.cumsum([len(x) for x in new_docs])
    for name, values in (("docs", new_docs), ("scores", new_scores)):
        bundle = bundle.set_column(bundle.column_names.index(name), name, _lists(np.concatenate(values), ends))
    return bundle


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The `top` best documents of each item: item_id, rank, doc_id and score.

    `docs` has doc_id (long) and text, `items` item_id and text. With N documents that
    hold a term, L terms in all of them, and n terms in a document, a term that df
    documents hold weighs floor(1000 ln((2N + 2) / (2 df + 1))). A document that holds it tf
    times gains that weight times 10^9 tf div (1000 tf + 8 (25 + 75 n N div L)), for each
    time that the item repeats the term. Equal scores rank by doc_id. Only scores above 0
    count, so items without text or without a known term have no row. Null texts hold no
    term; documents without id count in N, L and df but have no rank. Rows that share
    a doc_id add up as parts of one document; so do different texts that share an item_id.
    """
    terms = (count_terms(items.select("item_id", "text").distinct(), ["item_id"])
             .select("item_id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
             .groupBy("item_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("repeats")))
    terms = stored(terms, "search-terms")
    index = stored(count_terms(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id"], _bitmap(terms)),
                   "search-index")
    held = index.where("n_terms > 0").agg(F.count("*").alias("n"), F.sum("n_terms").alias("size")).first()
    n_docs, size = held["n"], held["size"] or 1
    frequency = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    stage = sum((F.col("df") > share * n_docs).cast("long") for share in STAGE_SHARES[:-1])
    n_items = terms.select("item_id").distinct().count()
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(math.ceil(n_items / BUNDLE_ITEMS) or 1))
    weighted = stored(terms.join(frequency, "term").select(
        "item_id", bundle.alias("bundle"), "term", (weight * F.col("repeats")).alias("weight"), stage.alias("stage"))
        .where("weight > 0"), "search-weights")

    shards = math.ceil(n_docs / SHARD_DOCS) or 1
    by_term = F.sort_array(F.collect_list(F.struct("term", "weight", "stage")))
    none = F.array().cast("array<long>")
    state = (weighted.groupBy("item_id", "bundle").agg(by_term.alias("t"))
             .select("item_id", "bundle", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"),
                     F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"),
                     F.col("t.stage").alias("stages"), none.alias("docs"), none.alias("scores")))
    postings = (index.where("doc_id is not null")
                .select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"),
                        F.expr(f"25 + (75 * n_terms * {n_docs}L) div {size}L").alias("m"),
                        F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                .select("doc_id", "shard", F.col("t.terms").alias("term"),
                        F.expr("(1000000000L * t.counts) div (1000 * t.counts + 8 * m)").alias("impact")))
    schema = _STATE.format(dict(terms.dtypes)["item_id"])
    for k in range(len(STAGE_SHARES)):
        owned = weighted.where(F.col("stage") == k).select("bundle", "term").distinct()
        here = postings.join(owned, "term").select(F.col("bundle").alias("to_bundle"), F.col("shard").alias("to_shard"),
                                                   "term", "doc_id", "impact")
        state = (state.groupBy("bundle", "shard").cogroup(here.groupBy("to_bundle", "to_shard"))
                 .applyInArrow(partial(add_stage, stage=k, top=top), schema))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (state.select("item_id", F.explode(F.arrays_zip("docs", "scores")).alias("d"))
            .select("item_id", F.col("d.docs").alias("doc_id"), F.col("d.scores").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return rank_documents(spark.read.parquet(table_path(data_dir, "documents")),
                          spark.read.parquet(table_path(data_dir, "benchmark")))
