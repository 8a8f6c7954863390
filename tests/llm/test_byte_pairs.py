import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from cohortlab.llm import byte_pairs
from tests.llm.rows import documents, texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def encoding(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str | None]:
    # Made up for the test: signs, scripts and runs that a tokenizer may split in different ways.
    rng = random.Random(3)
    alphabet = "aab  \n\t'sdé漢字かな0129٣½_-\u2013\u00A0\u0085\u001c\u2003\u200B\u3000\U0001F600\U0001F469\u200D\U0001F52C"
    mixed = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 200))) for _ in range(200)]
    return [*texts(), *mixed, "<|endoftext|> it's WE'LL", "a" * 5000, "ab" * 1500 + " " * 3000 + "x", "漢" * 2000,
            "the quick brown fox " * 200_000]


def test_tokens_equal_the_library_and_decode_to_the_text(spark, ranks):
    rows = odd_texts()
    known = encoding(ranks)
    encoded = byte_pairs.encode_texts(documents(spark, rows), ranks)
    found = byte_pairs.decode_tokens(encoded, ranks).collect()
    assert len(found) == len(rows) and {"_row", "score", "lang"} <= set(found[0].asDict())
    for row in found:
        text = rows[row["doc_id"]] or ""
        ids = np.frombuffer(bytes(row["token_ids"]), dtype="<u4").tolist()
        assert ids == known.encode_ordinary(text) and row["n_tokens"] == len(ids)
        assert bytes(row["decoded"]) == text.encode()
    assert byte_pairs.decode_tokens(byte_pairs.encode_texts(documents(spark, []), ranks), ranks).count() == 0


def test_every_character_is_split_as_in_the_library(ranks):
    known, vocabulary = encoding(ranks), byte_pairs.Vocabulary(ranks)
    for low in range(0, 0x30000, 0x400):
        text = "".join(f"a{chr(c)} {chr(c)}1" for c in range(low, low + 0x400) if not 0xD800 <= c < 0xE000)
        ids = [i for x in vocabulary.encode_pieces([p.encode() for p in byte_pairs.PIECES.findall(text)]) for i in x]
        assert ids == known.encode_ordinary(text), hex(low)


def test_merges_follow_ranks_that_grow_and_fall(monkeypatch):
    # Ranks in random order, as no training would give them: a merge can open a pair of lower rank.
    rng = random.Random(11)
    tokens = {"".join(rng.choice("abc") for _ in range(rng.randint(2, 6))).encode() for _ in range(80)}
    order = [bytes([b]) for b in range(256)] + rng.sample(sorted(tokens), len(tokens))
    ranks = {token: k for k, token in enumerate(order)}
    known = encoding(ranks)
    words = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 60))) for _ in range(300)]
    expected = [known.encode_ordinary(w) for w in words]
    for widest in (byte_pairs.WIDEST, 0):  # all in matrices, then all with heaps
        monkeypatch.setattr(byte_pairs, "WIDEST", widest)
        found = byte_pairs.Vocabulary(ranks).encode_pieces([w.encode() for w in words])
        assert [x.tolist() for x in found] == expected


def test_rank_files_are_read_line_by_line(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(bytes([b])) + b" %d\n" % b for b in range(256)) + b"\n")
    assert byte_pairs.read_ranks(str(path)) == {bytes([b]): b for b in range(256)}
    with pytest.raises(ValueError):
        byte_pairs.Vocabulary({b"a": 0})
