from __future__ import annotations

import numpy as np

from feedloom.llm import vector_links as module
from feedloom.llm.vector_links import link_vectors

SCHEMA = "vec_id long, vector array<float>, label string, links string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)


def exact(rows, least=0.9):
    """Links and components from comparing all pairs."""
    ids = [i for i, _ in rows]
    vectors = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in zip(*np.nonzero(linked)):
            low = min(label[ids[a]], label[ids[b]])
            changed |= label[ids[a]] != low
            label[ids[a]] = low
    return {i: (int(n), label[i]) for i, n in zip(ids, linked.sum(axis=1))}


def answers(result):
    rows = result.collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    assert len(rows) == len({r.vec_id for r in rows})
    return {r.vec_id: (r.n_links, r.component_id) for r in rows}


def clusters(seed, groups, members, noise, size=48):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((groups, size))
    vectors = np.repeat(centres, members, axis=0) + noise * rng.standard_normal((groups * members, size))
    vectors *= rng.uniform(0.1, 10, (len(vectors), 1))
    return [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors[rng.permutation(len(vectors))])]


def test_links_around_the_least_similarity(spark):
    rows = clusters(1, 300, 8, 0.32)  # cosines lie around 0.9
    got, want = answers(link_vectors(frame(spark, rows))), exact(rows)
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in got)
    assert sum(n for n, _ in got.values()) >= 0.95 * sum(n for n, _ in want.values()) > 1000


def test_near_copies_are_all_found_also_in_blocks(spark, monkeypatch):
    rows = clusters(2, 6, 120, 0.05) + [(1000 + i, v) for i, (_, v) in enumerate(clusters(3, 200, 1, 0))]
    rows += [(2000 + i, rows[0][1]) for i in range(50)]  # equal vectors
    want = exact(rows)
    assert answers(link_vectors(frame(spark, rows))) == want
    monkeypatch.setattr(module, "BLOCK_ROWS", 40)
    assert answers(link_vectors(frame(spark, rows))) == want


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    bad = [(10, None), (11, [0.0, 0.0]), (12, [1.0, None]), (13, [nan, 1.0]), (14, [inf, 1.0]), (15, [])]
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), *bad]
    got = answers(link_vectors(frame(spark, rows)))
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4)} | {i: (0, i) for i, _ in bad}
    assert answers(link_vectors(frame(spark, rows).limit(0))) == {}
