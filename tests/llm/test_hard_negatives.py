from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from feedloom.llm import hard_negatives as module
from feedloom.llm.hard_negatives import hard_negatives, strassen

SCHEMA = "vec_id long, label int, vector array<double>, rank string, row_tile string"


def exact(rows, positives=5, negatives=10):
    """Every anchor against every row, in whole numbers."""
    whole = {i: (label, [int(np.floor(256 * x)) for x in vector]) for i, label, vector in rows}
    out = []
    for anchor in whole:
        if anchor % 10:
            continue
        label, own = whole[anchor]
        scores = {i: sum(a * b for a, b in zip(own, v)) for i, (_, v) in whole.items()}
        near = sorted((-scores[i], i) for i in whole if i != anchor and whole[i][0] == label)[:positives]
        for score, positive in near:
            inside = [(-scores[i], i) for i in whole if whole[i][0] != label and -30 * score <= 100 * scores[i] <= -90 * score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(sorted(inside)[:negatives], 1)]
    return sorted(out)


def test_products_of_all_shapes_are_exact():
    rng = np.random.default_rng(1)
    for shape in [(1, 1, 1), (17, 33, 70), (64, 64, 64), (40, 3, 90), (100, 51, 19)]:
        a, b = rng.integers(-(2**20), 2**20, shape[:2]), rng.integers(-(2**20), 2**20, shape[1:])
        assert (strassen(a, b) == a @ b).all()


def test_equal_to_comparing_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((4, 20))
    rows = [(i, i % 4, (centres[(i // 7) % 4] + rng.standard_normal(20)).round(1).tolist()) for i in range(400)]
    rows += [(i, 2, rows[i % 8][2]) for i in range(400, 440)]  # equal vectors, so scores tie
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    want = exact(rows)
    assert sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == want
    monkeypatch.setattr(module, "TILE_ROWS", 100)
    monkeypatch.setattr(module, "TILE_ANCHORS", 15)
    assert sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == want


def test_unusable_repeated_and_short_vectors(spark):
    good = [(0, 1, [1.0, 2.0]), (1, 1, [2.0, 2.0]), (2, 0, [1.0, 1.0]), (3, 0, [0.0, 1.5]), (4, 0, [0.0, 0.0]), (10, 0, [1.0, 0.5])]
    nan, inf = float("nan"), float("inf")
    bad = [(5, None, [1.0, 1.0]), (6, 0, None), (7, 0, [1.0, None]), (8, 0, [nan, 1.0]), (9, 1, [1.0, inf]), (None, 1, [1.0, 1.0])]
    frame = spark.createDataFrame([(*r, "x", "y") for r in good + good[:3] + bad], SCHEMA)
    assert sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == exact(good)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    short = spark.createDataFrame([(0, 1, [1.0, 2.0], "", ""), (1, 1, [2.0], "", ""), (2, 0, [0.75], "", "")], SCHEMA)
    assert [tuple(r) for r in hard_negatives(short, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 131072, 49152)]
