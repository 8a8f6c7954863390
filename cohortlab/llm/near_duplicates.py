"""Near-duplicate documents: an exact n-gram Jaccard join with a token-group matrix.

A document is the set of its word n-grams. Documents whose sets are equal count as
one. Similar sets are found without comparing all pairs:

1. The hash space is cut into more parts than two similar sets can differ in, so
   they agree in some part. Documents that agree in a part with the same first
   document form a neighbourhood.
2. Most neighbours share only some common phrase. Outlines, which count a set's tokens
   in a few ranges of the hash space, tell them apart without the sets: two sets differ
   in at least as many tokens as their counts do.
3. The documents left in a neighbourhood are partitioned into groups of similar ones.
   The matrix of tokens and groups bounds how many of a document's n-grams a group can
   hold; only groups that hold enough are opened, and their members compared.

Comparisons count whole sets, so no link is lost or invented.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.tables import stored
from cohortlab.llm.text_arrays import (CHUNK_BYTES, LOWER, NOT_SPACE, RangeHasher, chunks, find_words, map_texts, mix,
                                       ngrams, string_buffers)
from cohortlab.operators.joins import broadcast_checked
from cohortlab.session import table_path

#: Signatures handled together in one task.
BUCKET_SIGNATURES = 1 << 20
#: Ids sent to all tasks at most; a longer list is joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Parts for each token in which similar sets may differ: more parts hold fewer tokens but agree more often.
MARGIN = 1.5
#: Ranges of the smallest outline, and of the first comparison of any two.
LEAST_RANGES = 16


def token_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's n-grams; a text of fewer words is one n-gram."""
    data = LOWER[data]
    words = find_words(data, offsets, NOT_SPACE)
    hashes = RangeHasher(data)(words.starts, words.ends)
    grams, first = ngrams(hashes, words.docs, size)
    bounds = np.searchsorted(words.docs[first], np.arange(len(offsets)))
    sets = [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    for length in range(1, size):
        if (words.counts == length).any():
            grams, first = ngrams(hashes, words.docs, length)
            whole = words.counts[words.docs[first]] == length
            for doc, gram in zip(words.docs[first][whole], grams[whole]):
                sets[doc] = mix(np.array([gram + np.uint64(length)], dtype=np.uint64))
    return sets


def set_key(tokens: np.ndarray) -> tuple[int, int | None, int | None]:
    """The size of a set and two hashes of all its tokens; only equal sets have equal keys."""
    if not len(tokens):
        return 0, None, None
    return (len(tokens), int(mix(tokens).sum(dtype=np.uint64).view(np.int64)),
            int(np.bitwise_xor.reduce(mix(tokens + np.uint64(7))).view(np.int64)))


def _set_keys(data: np.ndarray, offsets: np.ndarray, size: int) -> list:
    sets = token_sets(data, offsets, size)
    keys = [set_key(s) for s in sets]
    return [*[[k[i] for k in keys] for i in range(3)], [outline(s) if len(s) else None for s in sets]]


def outline(tokens: np.ndarray) -> bytes:
    """The size of a set, and how many of its tokens (255 at most) lie in each range of the hash space.

    Small sets have a range for every two tokens, which unrelated ones need to differ enough.
    """
    n = len(tokens)
    bits = int(np.ceil(np.log2(max(LEAST_RANGES, min(n / 2, 128), n / 8))))
    counts = np.bincount((tokens >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.int32(n).tobytes() + np.minimum(counts, 255).astype(np.uint8).tobytes()


class Parts:
    """How finely the hash space is cut for sets of each size.

    Of two sets with at least `percent` similarity the smaller one, of n tokens,
    differs from the other in at most n * (100 - percent) / percent tokens.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.least = -(-percent // (100 - percent))  # smaller sets are similar only if equal

    def level(self, n: int) -> int:
        differences = n * (100 - self.percent) // self.percent
        return max(2, int(np.ceil(np.log2(MARGIN * differences + 2))))

    def signatures(self, tokens: np.ndarray) -> np.ndarray:
        """One hash for each part that holds tokens, at each cut that a similar set may use."""
        n = len(tokens)
        if n < self.least:
            return np.zeros(0, dtype=np.uint64)
        smallest = max(self.least, -(-n * self.percent // 100))
        mixed, found = mix(tokens), []
        for level in {self.level(smallest), self.level(n)}:
            starts = np.flatnonzero(np.diff(tokens >> np.uint64(64 - level), prepend=np.uint64(1 << 63)))
            own = np.add.reduceat(mixed, starts) + np.uint64(level)
            # So many of a similar pair's equal parts hold tokens; each side can do without almost half of
            # them, and leaves out its smallest ones, which unrelated texts share most often.
            spare = (1 << level) - int(((1 << level) - 2) / MARGIN) - ((1 << level) - len(starts)) - 1
            if spare > 1:
                own = own[np.argsort(np.diff(np.append(starts, n)), kind="stable")[spare // 2:]]
            elif spare < 0:  # perhaps all equal parts are empty: tokens stand for themselves
                found.append(mixed ^ np.uint64(1 << 40))
            found.append(own)
        return mix(np.concatenate(found))


def _signature_blocks(docs: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Packed (signature, doc_id) pairs, dealt to buckets by signature; equal sets near each other count once."""
    parts = Parts(percent)

    def block(ids: list[np.ndarray], signatures: list[np.ndarray]) -> pa.RecordBatch:
        ids, signatures = np.concatenate(ids), np.concatenate(signatures)
        bucket = (signatures % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        used, starts = np.unique(bucket[order], return_index=True)
        cut = lambda values: [v.tobytes() for v in np.split(values[order], starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array(cut(ids), pa.binary()),
                                           pa.array(cut(signatures), pa.binary())], ["bucket", "ids", "signatures"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, signatures, held, seen = [], [], 0, set()
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = string_buffers(batch.column(1))
            for low, high in chunks(offsets, CHUNK_BYTES):
                part = offsets[low:high + 1]
                for doc_id, tokens in zip(doc_ids[low:high], token_sets(data[part[0]:part[-1]], part - part[0], size)):
                    own = parts.signatures(tokens)
                    if len(own) and (key := set_key(tokens)) not in seen:
                        seen.add(key)
                        ids.append(np.full(len(own), doc_id, dtype=np.int64))
                        signatures.append(own)
                        held += len(own)
                if held > BUCKET_SIGNATURES:
                    yield block(ids, signatures)
                    ids, signatures, held, seen = [], [], 0, set()
        if held:
            yield block(ids, signatures)

    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "bucket long, ids binary, signatures binary")


def _first_of_each(table: pa.Table, buckets: int) -> pa.Table:
    """Pairs of each document and the smallest one that agrees with it in some part, packed and dealt to buckets.

    Other parts show the same pair in other tasks; packed, such repeats cost little.
    """
    ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), dtype=np.int64)
    signatures = np.frombuffer(b"".join(table.column("signatures").to_pylist()), dtype=np.uint64)
    order = np.lexsort((ids, signatures))
    ids, signatures = ids[order], signatures[order]
    starts = np.flatnonzero(np.concatenate([[True], signatures[1:] != signatures[:-1]]))
    first = np.repeat(ids[starts], np.diff(np.append(starts, len(ids))))
    pairs = _distinct(ids[ids != first], first[ids != first])
    bucket = (mix(pairs[0].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, starts = np.unique(bucket[order], return_index=True)
    a, b = ([v.tobytes() for v in np.split(side[order], starts[1:])] if len(used) else [] for side in pairs)
    return pa.table({"bucket": pa.array(used, pa.int64()), "a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def _distinct(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.concatenate([[True], (np.diff(a) != 0) | (np.diff(b) != 0)])[:len(a)]
    return a[new], b[new]


def _unpacked_pairs(table: pa.Table) -> pa.Table:
    """Each pair of a bucket once."""
    a, b = _distinct(*[np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=np.int64) for c in ("a", "b")])
    return pa.table({"a": a, "b": b})


def _packed(tokens: np.ndarray) -> bytes:
    """40 bits of each hash: chance equals two different tokens of two sets less than once in a billion pairs."""
    tokens = np.unique(tokens >> np.uint64(24))
    return (tokens >> np.uint64(8)).astype(np.uint32).tobytes() + tokens.astype(np.uint8).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    n = len(packed) // 5
    high = np.frombuffer(packed, dtype=np.uint32, count=n).astype(np.uint64)
    return (high << np.uint64(8)) | np.frombuffer(packed, dtype=np.uint8, offset=4 * n)


class Links:
    """Sets of positions that are linked, each known by its smallest one."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)


def link_sets(sets: list[np.ndarray], percent: int, group_size: int = 32, piece: int = 1 << 18) -> list[int]:
    """For each of several sorted token sets, the first one that it is linked to by similar pairs.

    Sets with the same smallest tokens stand together and form groups. The matrix of
    tokens and groups tells how many tokens of a set a whole group holds; only a group
    that holds enough is opened, and its members are compared with the set.
    """
    order = sorted(range(len(sets)), key=lambda k: sets[k][:4].tolist())
    sizes = np.array([len(sets[k]) for k in order])
    codes = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)[1]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    links, n_codes = Links(len(sets)), int(codes.max()) + 1
    owner = np.repeat(np.arange(len(order)), sizes)
    for low in range(0, len(order), group_size):
        high = min(low + group_size, len(order))
        inside = codes[bounds[low]:bounds[high]]
        union = np.zeros(n_codes, dtype=bool)
        union[inside] = True
        # Each pair is seen once: from the set that stands later, or both stand in this group.
        held = np.add.reduceat(union[codes[bounds[low]:]], bounds[low:-1] - bounds[low], dtype=np.int64)
        opened = low + np.flatnonzero(100 * held >= percent * sizes[low:])
        members = np.zeros((n_codes, high - low), dtype=np.uint8)
        members[inside, owner[bounds[low]:bounds[high]] - low] = 1
        while len(opened):
            take = max(1, int(np.searchsorted(np.cumsum(sizes[opened]), piece)))
            now, opened = opened[:take], opened[take:]
            rows = members[np.concatenate([codes[bounds[k]:bounds[k + 1]] for k in now])]
            shared = np.add.reduceat(rows, np.concatenate([[0], np.cumsum(sizes[now])[:-1]]), axis=0, dtype=np.int32)
            similar = 100 * shared >= percent * (sizes[now][:, None] + sizes[None, low:high] - shared)
            for x, y in zip(*np.nonzero(similar)):
                links.join(order[now[x]], order[low + y])
    return [links.root(k) for k in range(len(sets))]


def link_outlines(outlines: list[bytes], percent: int, step: int = 64) -> list[int]:
    """For each of several outlines, the first one that it is linked to by pairs whose sets may be similar.

    Similar sets of a and b tokens differ in at most (100 - percent) / (100 + percent) * (a + b) tokens. All
    pairs are compared by a few wide ranges, and those that pass by all ranges of the smaller set.
    """
    sizes = np.array([np.frombuffer(o, dtype=np.int32, count=1)[0] for o in outlines], dtype=np.int64)
    order = np.argsort(sizes, kind="stable")
    sizes, counts = sizes[order], [np.frombuffer(outlines[k], dtype=np.uint8, offset=4) for k in order]
    ranges = np.array([len(c) for c in counts])
    ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")  # larger sets can't be similar

    def folded(rows: np.ndarray, width: int) -> np.ndarray:
        return np.stack([counts[k].reshape(width, -1).sum(axis=1, dtype=np.int32) for k in rows])

    def close(x: np.ndarray, y: np.ndarray, apart: np.ndarray) -> np.ndarray:
        return (100 + percent) * apart <= (100 - percent) * (sizes[x] + sizes[y])

    wide, labels = folded(np.arange(len(order)), LEAST_RANGES), order.copy()
    for width in np.unique(ranges):
        own = np.flatnonzero(ranges == width)
        first, last = own[0], ends[own[-1]]
        narrow = folded(np.arange(first, last), width)
        for low in range(first, own[-1] + 1, step):
            x = np.arange(low, min(low + step, own[-1] + 1))
            y = np.arange(low, ends[x[-1]])
            apart = sum(np.abs(wide[x, k][:, None] - wide[y, k]) for k in range(LEAST_RANGES))
            near = close(x[:, None], y, apart) & (labels[x][:, None] != labels[y])
            for row in np.flatnonzero(near.any(axis=1)):
                others = y[near[row]]
                others = others[labels[others] != labels[x[row]]]
                apart = np.abs(narrow[others - first] - narrow[x[row] - first]).sum(axis=1)
                joined = np.unique(np.append(labels[others[close(x[row], others, apart)]], labels[x[row]]))
                if len(joined) > 1:
                    labels[np.isin(labels, joined)] = joined[0]
    roots = np.empty_like(labels)
    roots[order] = labels
    return roots.tolist()


def _link_neighbourhoods(batches: Iterator[pa.RecordBatch], link: Callable[[list[bytes]], list[int]]
                         ) -> Iterator[pa.RecordBatch]:
    """Links (a, b) inside each run of rows with equal keys."""
    def linked(ids: list[int], packed: list[bytes]) -> pa.RecordBatch:
        root = link(packed)
        pairs = [(ids[k], ids[r]) for k, r in enumerate(root) if k != r]
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    key, ids, packed = None, [], []
    for batch in batches:
        for *row_key, doc_id, content in zip(*[c.to_pylist() for c in batch.columns]):
            if row_key != key:
                if len(ids) > 1:
                    yield linked(ids, packed)
                key, ids, packed = row_key, [], []
            ids.append(doc_id)
            packed.append(content)
    if len(ids) > 1:
        yield linked(ids, packed)


def links_within(first: DataFrame, contents: DataFrame, link: Callable[[list[bytes]], list[int]],
                 block: int = 4096) -> DataFrame:
    """Links (a, b) that join all documents of a neighbourhood which `link` joins by their contents.

    `first` pairs the documents of each neighbourhood with one of them, b; two similar
    documents have a common b, here and in the result. All documents of one b are
    compared together; beyond `block` of them, every pair of blocks is. `contents`
    has a doc_id and one binary column.
    """
    content = next(c for c in contents.columns if c != "doc_id")
    members = first.unionByName(first.select(F.col("b").alias("a"), "b").distinct())
    counts = first.groupBy("b").count().select("b", F.ceil((F.col("count") + 1) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    dealt = (members.join(counts, "b").select("b", F.col("a").alias("doc_id"), F.explode(tasks).alias("task"))
             .join(contents, "doc_id").select("b", "task.low", "task.high", "doc_id", content))
    return (dealt.repartition("b", "low", "high").sortWithinPartitions("b", "low", "high", "doc_id")
            .mapInArrow(lambda batches: _link_neighbourhoods(batches, link), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) for each document.

    Documents link when their sets of `size`-word n-grams (A-Z lowered) have at least
    `percent` percent Jaccard similarity; `component_id` is the smallest doc_id that
    links lead to, itself included. A text with fewer words is one n-gram; null texts
    and texts without words have no n-gram and link with nothing, nor do rows without
    a doc_id. Rows that repeat a doc_id share its component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keys = stored(map_texts(docs, lambda d, o: _set_keys(d, o, size), "n_shingles long, key_1 long, key_2 long, outline binary",
                            ["doc_id"]), "set-keys")
    same = ["n_shingles", "key_1", "key_2"]
    firsts = keys.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_copy"))
    copies = stored(keys.join(firsts, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("first_copy", "doc_id").alias("first_copy")), "copies")

    total = keys.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 + total * 2 * (100 - percent) // percent // BUCKET_SIGNATURES
    blocks = _signature_blocks(docs, size, percent, buckets)
    pairs = stored(blocks.groupBy("bucket").applyInArrow(lambda t: _first_of_each(t, buckets),
                                                         "bucket long, a binary, b binary")
                   .groupBy("bucket").applyInArrow(_unpacked_pairs, "a long, b long"), "candidates")
    # Equal sets are one document from here on.
    moved = copies.where("doc_id <> first_copy").select("doc_id", "first_copy").distinct()
    for side in ("a", "b"):
        pairs = (pairs.join(moved, pairs[side] == moved["doc_id"], "left")
                 .withColumn(side, F.coalesce("first_copy", side)).select("a", "b"))
    pairs = stored(pairs.where("a <> b").distinct(), "neighbours")
    outlines = keys.where("outline is not null").select("doc_id", "outline")
    pairs = stored(links_within(pairs, outlines, lambda found: link_outlines(found, percent)).where("a <> b").distinct(),
                   "likely")

    needed = stored(pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id")))
                    .distinct(), "compared")
    texts = docs.where("text is not null").join(broadcast_checked(needed, BROADCAST_IDS), "doc_id")
    tokens = (map_texts(texts, lambda d, o: [[_packed(s) for s in token_sets(d, o, size)]], "tokens binary", ["doc_id"]))
    components = connected_components(
        links_within(pairs, tokens, lambda found: link_sets([_unpacked(t) for t in found], percent)))
    return (copies.join(components, copies["first_copy"] == components["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_copy").alias("component_id")))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates of another one; the smallest doc_id of each group stays.

    Of rows that repeat a doc_id all or none stay; rows without a doc_id stay.
    """
    groups = near_duplicate_groups(docs, size, percent)
    dropped = stored(groups.where("component_id <> doc_id").select("doc_id").distinct(), "duplicates")
    return docs.join(broadcast_checked(dropped, BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their 4-word n-grams."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")), size=4, percent=85)
