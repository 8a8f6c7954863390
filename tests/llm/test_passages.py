import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import decontamination, repeated_passages, repeated_sentences
from tests.llm.rows import documents, texts


@pytest.mark.parametrize("length", [100, 400])
def test_repeated_bytes_equal_brute_force(spark, length):
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(data[at:at + length])
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                            bytes(c for c, g in zip(data, gone) if not g))
    found = repeated_passages.remove_repeated_passages(documents(spark), length).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected
    assert repeated_passages.remove_repeated_passages(documents(spark, [])).count() == 0


def test_repeated_passages_far_into_a_long_text_have_equal_samples():
    size, places = (1 << 24) + 20_000, (1_000, (1 << 24) + 5_000)
    data = np.random.default_rng(1).integers(97, 123, size, dtype=np.uint8)
    data[places[1]:places[1] + 500] = data[places[0]:places[0] + 500]
    found = repeated_passages.sample_entries(data, np.array([0, size]), 100)
    assert found["count"].sum() == size - 99
    near = [{*found["sample"][(found["low"] > p) & (found["low"] + found["count"] < p + 400)].tolist()} for p in places]
    assert near[0] and near[0] == near[1]


def test_only_later_sentence_runs_are_removed(spark):
    shared = " ".join(f"word{k}" for k in range(15)) + ". " + " ".join(f"more{k}" for k in range(15)) + "."
    rows = [f"First text here. {shared} Its own end.", None, f"Other start! {shared}\nAnother end.", "Yes. No. Yes. No.",
            "Yes. No. Yes. No."]
    found = {r["doc_id"]: r for r in repeated_sentences.remove_repeated_sentences(documents(spark, rows)).collect()}
    assert found[0]["text"] == rows[0] and found[1]["text"] is None
    assert found[2]["text"].split() == ["Other", "start!", "Another", "end."] and found[2]["n_removed"] == 2
    assert found[4]["text"] == rows[4]
    assert repeated_sentences.remove_repeated_sentences(documents(spark, [])).count() == 0


def test_columns_may_have_the_names_of_inner_ones(spark):
    row = "The same words stand here in both of these texts. " * 4
    docs = documents(spark, [row, row]).select("*", *[F.lit("own").alias(c) for c in (
        "_removed", "_was_null", "_kept", "runs", "_runs", "low")])
    for remove in (repeated_sentences.remove_repeated_sentences, repeated_passages.remove_repeated_passages):
        found = {r["doc_id"]: r for r in remove(docs).collect()}
        assert found[1]["n_removed"] > found[0]["n_removed"]
        assert all(r[c] == "own" for r in found.values() for c in ("_removed", "_was_null", "_kept", "runs", "_runs", "low"))


def test_short_last_sentences_of_a_repeated_passage_are_removed(spark):
    sentence = lambda name, n: " ".join(f"{name}{k}" for k in range(n)) + "."
    passage = " ".join([sentence("long", 30), sentence("middle", 12), sentence("short", 3)])
    rows = [passage, f"Other start! {passage} Another end.", passage]
    found = {r["doc_id"]: r for r in repeated_sentences.remove_repeated_sentences(documents(spark, rows)).collect()}
    assert [found[k]["n_removed"] for k in range(3)] == [0, 3, 3]
    assert found[1]["text"].split() == ["Other", "start!", "Another", "end."] and not found[2]["text"].strip()


def test_benchmark_overlap_equals_brute_force(spark):
    rows = texts()
    items = [(7, " ".join(rows[9].split()[5:30])), (3, rows[20]), (8, "one two"), (9, None), (None, "one"), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = {}
    for item, text in items:
        found = split(text)
        for k in range(max(0, len(found) - min(13, len(found)) + 1) if found and item is not None else 0):
            windows.setdefault(tuple(found[k:k + 13]), set()).add(item)
    expected = {}
    for doc_id, text in enumerate(rows):
        found, hit, where = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if ids := windows.get(tuple(found[at:at + size])):
                    hit |= set(range(at, at + size))
                    where |= ids
        expected[doc_id] = (len(found), len(hit), sorted(where))
    for block_chars in (decontamination.BLOCK_CHARS, 50):  # one pass, and one for each few items
        result = decontamination.find_overlap(documents(spark), benchmark, block_chars=block_chars).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in result} == expected
    clean = decontamination.remove_contaminated(documents(spark), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == {k for k, (n, h, _) in expected.items() if not (h and 20 * h >= n)}
