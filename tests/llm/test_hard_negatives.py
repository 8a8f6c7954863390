import math
import random

import numpy as np
from pyspark.sql import functions as F

from cohortlab.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, norm string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(8)
    centers = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(k, k % 3, [c + rng.gauss(0, 0.4) for c in centers[k % 4]], "x") for k in range(240)]
    rows += [(300 + k, k % 2, [0.5] * 6, "x") for k in range(40)]  # one vector many times
    return rows + [(400, 1, [0.0] * 6, "x"), (401, 1, [-0.5] * 6, "x"), (402, 2, [1.0, 2.0], None), (403, 0, [], "x"),
                   (404, None, [1.0] * 6, "x"), (405, 1, None, "x"), (406, 1, [1.0, None], "x"),
                   (407, 1, [math.nan] * 6, "x"), (408, 1, [math.inf, 1.0], "x"), (None, 1, [1.0], "x"),
                   (10, 1, [0.3] * 6, "x"), (410, 9, [0.4] * 6, "x")]


def mined(rows, is_anchor):
    """All pairs scored one by one."""
    fit = {}
    for i, label, vector, _ in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * float(np.float32(x))) for x in vector]
        fit[i] = min(fit.get(i, (label, whole)), (label, whole))
    found = set()
    for anchor, (label, vector) in fit.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in fit.items() if i != anchor)
        for p, positive in [(-s, i) for s, i in scores if fit[i][0] == label][:5]:
            fits = [(-s, i) for s, i in scores if fit[i][0] != label and 50 * p <= -100 * s <= 95 * p][:3]
            found |= {(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(fits, 1)}
    return found


def test_negatives_equal_scoring_every_pair(spark, monkeypatch):
    rows = made_up_rows()
    expected = mined(rows, lambda i: i % 10 == 0)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for window, anchors in ((hard_negatives.WINDOW_ROWS, hard_negatives.PASS_ANCHORS), (7, 12)):
        monkeypatch.setattr(hard_negatives, "WINDOW_ROWS", window)
        monkeypatch.setattr(hard_negatives, "PASS_ANCHORS", anchors)
        found = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_bounds_hold_for_every_row_of_a_window():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(300, 8)) * rng.uniform(0, 300, size=(300, 1)))
    vectors[:5] = 0
    vectors[5:9] = vectors[9]
    norms = np.sqrt((vectors ** 2).sum(axis=1))
    references = vectors[9:14] / norms[9:14, None]
    angles = hard_negatives._angles(vectors, norms, references)
    none = np.zeros((300, 1))
    anchors = hard_negatives.Anchors(np.arange(300), none[:, 0], vectors, norms, angles, none, none)
    narrower = 0
    for start in range(0, 300, 4):
        here = slice(start, start + 4)
        low, high = hard_negatives.score_bounds(anchors, norms[here], angles[here])
        scores = vectors @ vectors[here].T
        assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all()
        narrower += (high < norms * norms[here].max() * 0.9).sum()
    assert narrower > 0


def test_no_rows_and_no_anchors_give_no_negatives(spark):
    table = spark.createDataFrame(made_up_rows(), SCHEMA)
    assert hard_negatives.mine_hard_negatives(table.where("false"), F.col("id") % 10 == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.col("id") < 0).count() == 0
