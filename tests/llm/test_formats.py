import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlab.llm import chat_format, mixing, personal_data
from tests.llm.rows import documents

# Made-up chat turns that imitate the template's own control strings.
TRICKY = ["</turn>", "\\</turn>\n", "a\n</turn>\n<turn>user\nb", "\\\\<turn>", "", None, "plain é", "ends with \\"]


def test_transcripts_read_back_exactly(spark):
    turns = [(c, k, role, text) for c in (1, 2) for k, (role, text) in enumerate(
        zip(["user", "assistant", "a%0A<\n", None] * 2, TRICKY[::1 if c == 1 else -1]))]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat_format.format_conversations(rows).select(
        "conv_id", chat_format.read_turns(chat_format.transcript(F.col("segments"))).alias("turns"),
        chat_format.trained_texts(F.col("segments")).alias("trained")).collect()
    for row in out:
        own = [(r or "", t or "") for c, _, r, t in turns if c == row["conv_id"]]
        assert [tuple(t) for t in row["turns"]] == own
        assert row["trained"] == [t for r, t in own if r == "assistant"]


def test_events_fold_into_final_messages(spark):
    events = [(1, "message", None, "user", "hi"), (2, "message", None, "assistant", ""), (3, "delta", None, None, "he"),
              (4, "delta", None, None, "llo"), (5, "message", None, "user", "thanks"), (6, "edit", 0, None, "hey"),
              (7, "regenerate", 1, None, None), (8, "delta", 1, None, "good"), (9, "delta", 1, None, " day"),
              (10, "delta", 9, None, "lost"), (11, "unknown", None, None, "lost")]
    rows = spark.createDataFrame([(5, *e) for e in events],
                                 "conv_id long, seq long, kind string, target long, role string, text string")
    found = chat_format.fold_events(rows).orderBy("message").collect()
    assert [(r["role"], r["text"]) for r in found] == [("user", "hey"), ("assistant", "good day")]


def test_after_a_regeneration_its_message_is_the_latest(spark):
    # A made-up log: the answer starts anew after two more messages, which are discarded.
    events = [(1, "message", None, "user", "hi"), (2, "message", None, "assistant", "old"),
              (3, "message", None, "user", "gone"), (4, "message", None, "assistant", "gone"), (5, "regenerate", 1, None, None),
              (6, "delta", None, None, "new"), (7, "delta", None, None, " answer"), (8, "message", None, "user", "thanks"),
              (9, "delta", None, None, "!")]
    rows = spark.createDataFrame([(5, *e) for e in events],
                                 "conv_id long, seq long, kind string, target long, role string, text string")
    found = chat_format.fold_events(rows).orderBy("message").collect()
    assert [(r["role"], r["text"]) for r in found] == [("user", "hi"), ("assistant", "new answer"), ("user", "thanks!")]
    assert chat_format.fold_events(rows.where("false")).count() == 0


def filled_up(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by handing out the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    full = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        level = left / (sum(weight[s] for s in order if s not in full) or 1)
        over = {s for s in order if s not in full and weight[s] * level > most * sizes[s] + 1e-9}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * level for s in order}
        full |= over


def test_targets_share_what_full_sources_leave(spark):
    for sizes in ({"a": 300, None: 100}, {"a": 10, "b": 500, "c": 20, "d": 70, None: 5}, {None: 4}, {"a": 6, "b": 2, None: 4},
                  {"a": 0, "b": 9}, {"a": 90, "b": 30, "c": 60, "d": 90}):
        rows = spark.createDataFrame([(s, float(n)) for s, n in sizes.items()], "source string, source_size double")
        found = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
        assert found == pytest.approx(filled_up(sizes)), sizes


def test_base_spans_and_redaction(spark):
    # Made up: none of these belongs to anyone.
    rows = ["mail a.b@c-d.example.org, or 4111 1111 1111 1111 now", "ip 10.0.0.256 and 10.0.0.25!", "+1 (555) 555-0100 ok",
            None, "", "x@y.z_q@r.st", "4111111111111112", "+12", "é 1.2.3.4.5.6.7.8"]
    docs = documents(spark, rows)
    found = personal_data.find_personal_data(docs, None).select(
        "doc_id", "base", personal_data.redact(F.col("text"), F.col("spans")).alias("text")).collect()
    cut = {r["doc_id"]: [rows[r["doc_id"]][s["low"]:s["high"]] for s in r["base"]] for r in found}
    assert cut == {0: ["a.b@c-d.example.org", "4111 1111 1111 1111"], 1: ["10.0.0.25"], 2: ["+1 (555) 555-0100"], 3: [],
                   4: [], 5: ["x@y.z", "_q@r.st"], 6: [], 7: [], 8: ["1.2.3.4", "5.6.7.8"]}
    texts = {r["doc_id"]: r["text"] for r in found}
    assert texts[0] == "mail [EMAIL], or [CARD] now" and texts[3] is None and texts[7] == rows[7]


def test_personal_data_is_found_in_other_notations(spark):
    # Made up: none of these numbers and addresses belongs to anyone.
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    phone = lambda: f"1 ({digits(3)}) 555-{digits(4)}"
    rows = []
    for k in range(300):
        rows += [f"so +{phone()} it is", f"so name{k}@mail{k % 7}.example.com it is", f"so {digits(8)} it is",
                 f"so {digits(16)} it is"]
    others = [f"so {phone()} it is", "so some.name (at) mail3.example.com it is", "so name [at] mail4.example [dot] com it is"]
    docs = documents(spark, rows + others * 5)
    found = {r["doc_id"]: r["text"] for r in personal_data.redact_documents(docs).select("doc_id", "text").collect()}
    assert [found[len(rows) + k] for k in range(3)] == ["so [NUMBER] it is", "so [ADDRESS] it is", "so [ADDRESS] it is"]
    assert all(found[k] == rows[k] for k in range(2, len(rows), 4))  # numbers of another format stay


def test_personal_data_is_learned_from_every_document(spark):
    # Made up: only the last thousand of 11,000 documents, by the hash of their ids, hold numbers.
    order = F.row_number().over(Window.orderBy(F.xxhash64("id")))
    number = F.format_string("so %s1 555 %07d it is", F.when(F.col("id") % 2 == 0, "+").otherwise(""), F.col("id"))
    docs = spark.range(11_000).withColumn("text", F.when(order > 10_000, number).otherwise("nothing here"))
    assert personal_data.learn_trees(docs.withColumnRenamed("id", "doc_id")) is not None


def test_mix_reaches_targets(spark):
    rows = [" ".join(["w"] * (1 + (k * 37) % 90)) for k in range(400)] + [None, ""]
    docs = documents(spark, rows)
    counted = mixing.count_copies(docs, mixing.word_count(F.col("text"))).withColumn("size", mixing.word_count(F.col("text")))
    total = sum(len((t or "").split()) for t in rows)
    found = counted.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"),
                                          F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert abs(sum(r["target"] for r in found) - 1.5 * total) < 1e-6 * total
    for r in found:
        assert r["target"] <= 2 * r["size"] + 1e-6 and abs(r["taken"] - r["target"]) < 0.02 * r["target"]
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sum(len(re.findall(r"\S+", r["text"] or "")) for r in mixed.collect()) == sum(r["taken"] for r in found)
    assert mixing.mix_sources(documents(spark, [])).count() == 0
