from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from feedloom.llm import neighbours
from feedloom.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, vector array<float>"


def exact(rows, k):
    ids = np.array([i for i, _ in rows])
    all_vectors = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    out = {}
    for i, v in zip(ids, all_vectors):
        if i % 20 == 0:
            scores = np.array([float(np.dot(v, x)) for x in all_vectors])
            out[int(i)] = [int(ids[j]) for j in np.lexsort((ids, -scores.round(12))) if ids[j] != i][:k]
    return out


def answers(frame):
    out = {}
    for r in sorted(frame.collect()):
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_random_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((6000, 24)) * rng.uniform(0.5, 1.5, (6000, 1))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    got = answers(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0))
    want = exact(rows, 20)
    assert got.keys() == want.keys() and all(len(g) == 20 for g in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.9


def test_recall_of_clustered_and_of_isolated_queries(spark):
    rng = np.random.default_rng(5)
    centres = np.repeat(rng.standard_normal((160, 32)), 40, axis=0)
    vectors = np.concatenate([centres + 0.1 * rng.standard_normal(centres.shape), rng.standard_normal((1600, 32))])
    rows = [(int(i), v.astype(np.float32).tolist()) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    alone = {i for i, _ in rows[6400:]}
    got, want = answers(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)), exact(rows, 20)
    for group in (want.keys() & alone, want.keys() - alone):
        assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in group]) >= 0.9


def test_equal_vectors_and_unusable_ones(spark):
    rng = np.random.default_rng(4)
    common = [1.0, 0.0, 0.0]
    rows = [(i, common) for i in range(300)] + [(i, rng.standard_normal(3).tolist()) for i in range(300, 340)]
    bad = [(400, None), (420, [0.0] * 3), (440, [1.0, None, 2.0]), (460, [float("nan")] * 3), (480, [1.0, float("inf"), 0.0]), (500, [1.0]), (None, common)]
    frame = spark.createDataFrame(rows + bad + rows[:30], SCHEMA)
    got = answers(nearest_neighbours(frame, F.col("vec_id") % 20 == 0, recall=1.0))
    assert got == exact(rows, 20)


def test_fewer_candidates_than_asked_for_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], SCHEMA)
    assert answers(nearest_neighbours(few, F.col("vec_id") % 20 == 0)) == {0: [1]}
    assert nearest_neighbours(few.where("vec_id = 1"), F.col("vec_id") % 20 == 0).count() == 0
    assert nearest_neighbours(few.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_a_query_goes_to_a_block_once_however_many_buckets_it_visits(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    asked = spark.sparkContext.accumulator(0)
    best = neighbours.best

    def counted(scores, leads, k):
        asked.add(len(scores))
        return best(scores, leads, k)

    monkeypatch.setattr(neighbours, "best", counted)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(6).standard_normal((1000, 8)).astype(np.float32))]
    assert answers(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, recall=1.0)) == exact(rows, 20)
    # 50 queries meet 4 blocks of vectors, and some of them once more for neighbours less similar than assumed.
    assert asked.value <= 2 * 50 * 4
