import re

import numpy as np
import pytest

from cohortlab.llm import near_duplicates
from cohortlab.llm.components import connected_components
from tests.llm.rows import documents, texts


def expected(rows, size, percent):
    sets = []
    for text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or ""))
        sets.append({tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set())
    component = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and 100 * len(one & two) >= percent * len(one | two) and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    return {k: (len(sets[k]), component[k]) for k in range(len(rows))}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_groups_equal_brute_force(spark, size, percent):
    found = near_duplicates.near_duplicate_groups(documents(spark), size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected(texts(), size, percent)


def test_texts_that_differ_in_the_last_word_are_one_group(spark):
    template = " ".join(f"word{k}" for k in range(60))
    rows = [f"{template} end{k}" for k in range(400)]
    found = near_duplicates.near_duplicate_groups(documents(spark, rows).coalesce(1), 4, 85).collect()
    assert {r["component_id"] for r in found} == {0}


def test_one_of_each_group_stays(spark):
    docs = documents(spark)
    kept = near_duplicates.keep_one_of_each(docs)
    groups = expected(texts(), 5, 80)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(k for k, (_, c) in groups.items() if k == c)
    assert kept.columns == docs.columns


def test_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0


def test_large_neighbourhoods_are_compared_block_by_block(spark):
    rows = texts()
    sets = [s for s in near_duplicates.token_sets(*_bytes(rows), 4)]
    usable = [k for k, s in enumerate(sets) if len(s)]
    tokens = spark.createDataFrame([(k, bytearray(near_duplicates._packed(sets[k]))) for k in usable],
                                   "doc_id long, tokens binary")
    first = spark.createDataFrame([(k, usable[0]) for k in usable[1:]], "a long, b long")
    links = near_duplicates.links_within(
        first, tokens, lambda found: near_duplicates.link_sets([near_duplicates._unpacked(t) for t in found], 85), block=7)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {k: found.get(k, k) for k in usable} == {k: c for k, (n, c) in expected(rows, 4, 85).items() if n}


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_outlines_lose_no_similar_pair(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for n in [1, 5, 30, 33, 250, 1000, 1030, 3000] * 3:
        base = rng.integers(0, 1 << 64, n, dtype=np.uint64)
        added = rng.integers(0, 1 << 64, n * (100 - percent) // percent, dtype=np.uint64)
        sets += [np.unique(base), np.unique(np.concatenate([base, added]))]
    roots = near_duplicates.link_outlines([near_duplicates.outline(s) for s in sets], percent, step=5)
    for k, one in enumerate(sets):
        for r, two in enumerate(sets):
            shared = len(np.intersect1d(one, two))
            if 100 * shared >= percent * (len(one) + len(two) - shared):
                assert roots[k] == roots[r]
    large = [k for k, s in enumerate(sets) if len(s) >= 250]
    assert percent == 50 or len({roots[k] for k in large}) == len(large) // 2  # unrelated large sets stay apart


def _bytes(rows):
    encoded = [(t or "").encode() for t in rows]
    return (np.frombuffer(b"".join(encoded), dtype=np.uint8),
            np.concatenate([[0], np.cumsum([len(t) for t in encoded])]))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}
