"""Held-out accuracy on the given tables, and exact statistics on small texts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import language_id, quality_rules, toxicity
from tests.conftest import data_dir
from tests.llm.rows import documents, texts


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


def test_languages_of_held_out_documents(spark, folder):
    found = language_id.document_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


def test_toxicity_of_held_out_documents(spark, folder):
    found = toxicity.document_toxicity(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").groupBy("toxic", "predicted").count().collect()
    n = Counter({(r["toxic"], r["predicted"]): r["count"] for r in found})
    assert n[1, 1] > 0.75 * (n[1, 0] + n[1, 1]) and n[1, 1] > 0.9 * (n[0, 1] + n[1, 1])


def test_rules_find_labelled_junk(spark, folder):
    found = quality_rules.quality_verdicts(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed").groupBy("quality", "kept").count()
    n = Counter({(r["quality"], r["kept"]): r["count"] for r in found.collect()})
    assert n[0, False] > 0.8 * (n[0, False] + n[0, True]) and n[1, True] > 0.98 * (n[1, False] + n[1, True])


def test_statistics_equal_plain_counts(spark):
    rows = [*texts(), "a b c\na b c\n\n \na b c", "# $ a|b"]
    found = {r["doc_id"]: r for r in quality_rules.text_statistics(documents(spark, rows)).collect()}
    for doc_id, text in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        uses = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + i for k in range(len(words) - 2) if uses[tuple(words[k:k + 3])] > 1 for i in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"], row["n_symbols"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
            len(re.findall(r"[#*$%&|<>]", text or "")))


def test_odd_and_empty_tables(spark):
    docs = documents(spark, [None, "", "123 !", "abc abc"])
    trees = language_id.learn_trees({"en": ["abc abd"], "xx": ["zzz zzy"]})
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_language(docs, trees).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "en"}
    none = documents(spark, [])
    assert language_id.learn_languages(none) is None
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.learn_toxicity(none, labels)
    assert {r["doc_id"]: r["score"] < 0.5 for r in toxicity.score_toxicity(docs, model).collect()} == dict.fromkeys(range(4), True)
    assert quality_rules.learn_from_labels(none, labels) == []
