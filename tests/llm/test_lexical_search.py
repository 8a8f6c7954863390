import math
import re
from collections import Counter

from cohortlab.llm import lexical_search
from tests.llm.rows import documents, texts


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(rows, items, top=10):
    """Every document scored for every item, one by one."""
    counts = [Counter(terms(t)) for t in rows]
    sizes = [sum(c.values()) for c in counts]
    n, size = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for c in counts for t in c)
    found = {}
    for item, text in items:
        scores = []
        for doc, own in enumerate(counts):
            m = 100 - 75 + (75 * sizes[doc] * n) // size
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * ((1_000_000_000 * own[t]) // (1000 * own[t] + 8 * m)) for t in terms(text) if own[t])
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return found


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    # Many equal documents make ties; one word is in all documents but the empty ones.
    rows = [t and t + " Common" for t in texts()] + ["same words here common"] * 30
    items = [(1, rows[9]), (2, "COMMON common words"), (3, None), (4, "unknownterm"), (5, ""), (6, rows[20] + rows[30]),
             (7, "one two same"), (8, "é zz ab " * 3)]
    table = spark.createDataFrame(items + items[:1], "item_id long, text string")
    expected = ranked(rows, items)
    for shard_docs, bundle_items in ((lexical_search.SHARD_DOCS, lexical_search.BUNDLE_ITEMS), (20, 2)):
        monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard_docs)
        monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", bundle_items)
        found = lexical_search.rank_documents(documents(spark, rows), table).collect()
        assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found} == expected
        assert len(found) == len(expected)


def test_no_documents_or_no_items_give_no_ranking(spark):
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert lexical_search.rank_documents(documents(spark, []), items).count() == 0
    assert lexical_search.rank_documents(documents(spark, [None, ""]), items).count() == 0
    assert lexical_search.rank_documents(documents(spark), items.where("false")).count() == 0
