"""Byte-level BPE: texts to token ids and back, with the rank file of an existing tokenizer.

A text is split into pieces, and the bytes of each piece are merged pair by pair:
always the pair with the lowest rank, the leftmost one of equals. Pieces of
similar length are the rows of one padded matrix, and every row makes its next
merge at the same time. Pairs are looked up in a hash table of NumPy arrays, and
each merge takes one column out of the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import packed
from cohortlab.llm.text_arrays import CHUNK_BYTES, map_texts
from cohortlab.session import table_path

#: Pieces that the tokenizer merges separately: English endings, words, numbers, signs, white space. White space is
#: Unicode's, which doesn't hold the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                       rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A piece always ends where white space follows something else, so a long text can be cut there.
CUT = regex.compile(rf"(?<=[^{SPACE}])(?=[{SPACE}])")

#: Pieces of more bytes are merged with a heap: taking a column out of so wide a row for each merge costs too much.
WIDEST = 1024
#: Pieces and token ids that a task remembers before it starts anew.
REMEMBERED = 1 << 20

_NO_TOKEN = np.int64((1 << 31) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class PairTable:
    """Id of the token that two neighbouring tokens merge into, by open addressing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = self._key(left, right)
        bits = int(4 * len(keys) + 4).bit_length()
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, self._key(_NO_TOKEN, _NO_TOKEN), dtype=np.uint64)
        self._merged = np.full(1 << bits, _NO_TOKEN, dtype=np.int64)
        self._free = self._keys[0]
        at, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            open_ = todo[self._keys[at[todo]] == self._free]
            first = open_[np.unique(at[open_], return_index=True)[1]]
            self._keys[at[first]], self._merged[at[first]] = keys[first], merged[first]
            todo = todo[self._keys[at[todo]] != keys[todo]]
            at[todo] = (at[todo] + 1) % len(self._keys)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (np.asarray(left).astype(np.uint64) << np.uint64(32)) | np.asarray(right).astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _ODD) >> self._shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, or `_NO_TOKEN` where two tokens don't merge."""
        keys = self._key(left, right).ravel()
        at = self._slot(keys)
        found = self._merged[at]
        there = self._keys[at]
        found[there != keys] = _NO_TOKEN
        todo = np.flatnonzero((there != keys) & (there != self._free))
        while len(todo):
            at[todo] = (at[todo] + 1) % len(self._keys)
            there = self._keys[at[todo]]
            hit = there == keys[todo]
            found[todo[hit]] = self._merged[at[todo[hit]]]
            todo = todo[~hit & (there != self._free)]
        return found.reshape(np.shape(left))


class Vocabulary:
    """Tokens of a rank file, ready for merging and for turning ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the rank file has no token for the bytes {missing}")
        self.ranks = ranks

    @cached_property
    def single(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    @cached_property
    def pairs(self) -> PairTable:
        found = [(self.ranks[t[:k]], self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                 for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        return PairTable(*np.array(found, dtype=np.int64).reshape(-1, 3).T)

    @cached_property
    def bytes_of(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens' bytes in a row; first byte and length of each id's token, length 0 for ids without one."""
        lengths = np.zeros(max(self.ranks.values()) + 1, dtype=np.int64)
        starts = np.zeros(len(lengths), dtype=np.int64)
        at = 0
        for token, rank in self.ranks.items():
            starts[rank], lengths[rank] = at, len(token)
            at += len(token)
        return np.frombuffer(b"".join(self.ranks), dtype=np.uint8), starts, lengths

    def merge_wide(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, with the pairs in a heap."""
        ids = self.single[np.frombuffer(piece, dtype=np.uint8)]
        heap = [(m, k) for k, m in enumerate(self.pairs(ids[:-1], ids[1:]).tolist()) if m != _NO_TOKEN]
        heapq.heapify(heap)
        tokens, known = ids.tolist(), {}
        before, after = [*range(-1, len(tokens) - 1)], [*range(1, len(tokens) + 1)]

        def merged(a: int, b: int) -> int:
            if (a, b) not in known:
                known[a, b] = int(self.pairs(np.array([a]), np.array([b]))[0])
            return known[a, b]

        while heap:
            rank, k = heapq.heappop(heap)
            follower = after[k]
            if tokens[k] < 0 or follower == len(tokens) or merged(tokens[k], tokens[follower]) != rank:
                continue  # one of the two has been merged meanwhile
            tokens[k], tokens[follower], after[k] = rank, -1, after[follower]
            if after[k] < len(tokens):
                before[after[k]] = k
                if (m := merged(rank, tokens[after[k]])) != _NO_TOKEN:
                    heapq.heappush(heap, (m, k))
            if before[k] >= 0 and (m := merged(tokens[before[k]], rank)) != _NO_TOKEN:
                heapq.heappush(heap, (m, before[k]))
        return np.array([t for t in tokens if t >= 0], dtype=np.int64)

    def merge_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of pieces of similar length, which make their merges side by side."""
        sizes = np.array([len(p) for p in pieces])
        # The last column never holds a token, so each token has a right neighbour, and index -1 is a neighbour as well.
        tokens = np.full((len(pieces), sizes.max() + 1), _NO_TOKEN, dtype=np.int64)
        tokens[np.arange(tokens.shape[1]) < sizes[:, None]] = self.single[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = np.full(tokens.shape, _NO_TOKEN, dtype=np.int64)
        ranks[:, :-1] = self.pairs(tokens[:, :-1], tokens[:, 1:])
        found: list[np.ndarray] = [sizes] * len(pieces)
        which = np.arange(len(pieces))
        while len(which):
            best = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(which)), best]
            ended = rank == _NO_TOKEN
            for k in np.flatnonzero(ended):
                found[which[k]] = tokens[k][tokens[k] != _NO_TOKEN]
            going = ~ended
            which, tokens, ranks, best, rank = which[going], tokens[going], ranks[going], best[going], rank[going]
            if not len(which):
                break
            rows = np.arange(len(which))
            tokens[rows, best] = rank
            kept = np.ones(tokens.shape, dtype=bool)
            kept[rows, best + 1] = False
            tokens = tokens[kept].reshape(len(which), -1)
            ranks = ranks[kept].reshape(len(which), -1)
            ranks[rows, best] = self.pairs(rank, tokens[rows, best + 1])
            ranks[rows, best - 1] = self.pairs(tokens[rows, best - 1], rank)
        return found

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece. A piece that is a token needs no merge."""
        found: list[np.ndarray | None] = [None] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if piece in self.ranks:
                found[k] = np.array([self.ranks[piece]], dtype=np.int64)
            elif len(piece) > WIDEST:
                found[k] = self.merge_wide(piece)
            else:
                buckets.setdefault(len(piece).bit_length(), []).append(k)
        for width, members in buckets.items():
            rows = max(1, CHUNK_BYTES >> width)
            for low in range(0, len(members), rows):
                part = members[low:low + rows]
                for k, ids in zip(part, self.merge_rows([pieces[k] for k in part])):
                    found[k] = ids
        return found


def _cuts(text: str, limit: int) -> Iterator[str]:
    """The text in parts of little more than `limit` characters, cut only between pieces."""
    at = 0
    while len(text) - at > limit and (cut := CUT.search(text, at + limit)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


class Encoder:
    """Encodes many texts in a task; each distinct piece is merged once, until too many are remembered."""

    def __init__(self, vocabulary: Broadcast):
        self._vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids = np.zeros(0, dtype="<u4")
        self._ends = np.zeros(1, dtype=np.int64)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        pieces = [PIECES.findall(text) for text in texts]
        if max(len(self._numbers), len(self._ids)) > REMEMBERED:
            self._forget()
        if new := [p for p in dict.fromkeys(chain.from_iterable(pieces)) if p not in self._numbers]:
            ids = self._vocabulary.value.encode_pieces([p.encode() for p in new])
            self._numbers.update(zip(new, range(len(self._numbers), len(self._numbers) + len(new))))
            self._ids = np.concatenate([self._ids, *ids], dtype="<u4", casting="unsafe")
            self._ends = np.append(self._ends, self._ends[-1] + np.cumsum([len(x) for x in ids]))
        for own in pieces:
            numbers = np.fromiter(map(self._numbers.__getitem__, own), dtype=np.int64, count=len(own))
            starts = self._ends[numbers]
            yield self._ids[ranges(starts, self._ends[numbers + 1] - starts)].tobytes()

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list:
        content = data.tobytes()
        texts = [content[low:high].decode("utf-8", "replace") for low, high in zip(offsets[:-1], offsets[1:])]
        # Only a text that is longer than a chunk, and then comes alone, has more than one part.
        found = (list(self._encode(texts)) if len(texts) != 1 else
                 [b"".join(chain.from_iterable(self._encode([part]) for part in _cuts(texts[0], CHUNK_BYTES)))])
        return [[len(ids) // 4 for ids in found], found]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keep: list[str] | None = None) -> DataFrame:
    """Adds `n_tokens` and `token_ids`: the ids as little-endian unsigned 32-bit integers in a row.

    Special tokens are not recognized: their names are ordinary text. A null or empty text
    has no tokens. `keep` names the columns to return beside them (all, if not given);
    columns with the names of the added ones are replaced. The rank file, whose size the
    tokenizer sets, is broadcast.
    """
    encoder = Encoder(docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks)))
    return map_texts(docs, encoder, "n_tokens long, token_ids binary", keep)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], keep: list[str] | None = None) -> DataFrame:
    """Adds `decoded`: the bytes that `token_ids` stand for. Null ids give no bytes; an unknown id is an error."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def decode(data: np.ndarray, offsets: np.ndarray) -> list:
        content, starts, lengths = vocabulary.value.bytes_of
        ids = np.frombuffer(data.tobytes(), dtype="<u4")
        if len(ids) and (ids.max() >= len(lengths) or not lengths[ids].all()):
            raise ValueError("token ids that the rank file doesn't have")
        ends = np.concatenate([[0], np.cumsum(lengths[ids])])[offsets // 4].astype(np.int32)
        text = content[ranges(starts[ids], lengths[ids])]
        return [pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(text)])]

    return map_texts(encoded, decode, "decoded binary", keep, text="token_ids")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as token ids and back: counts and digests of both directions."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(spark.read.parquet(table_path(data_dir, "documents")), ranks, ["doc_id"])
    digests = encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return (decode_tokens(digests, ranks, ["doc_id", "n_tokens", "ids_sha256"])
            .withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded"))
