"""Nearest neighbours against a comparison of all vectors."""

from __future__ import annotations

import numpy as np

from careerlake.llm import vantage_points
from careerlake.llm.vantage_points import VantageTree


def _rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 8))
    v = centres[rng.integers(0, 20, 900)] + 0.3 * rng.normal(size=(900, 8))
    v[100:140] = v[100]  # one vector many times
    rows = [(i, x) for i, x in enumerate(v.astype(np.float32).astype(float).tolist())]
    bad = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]
    return rows, [(1000 + 50 * i, b) for i, b in enumerate(bad)]


def test_exact_search(spark):
    rows, bad = _rows()
    vectors = spark.createDataFrame([(*r, 1.0) for r in rows + bad + rows[:3]], "vec_id long, embedding array<float>, score double")
    got = vantage_points.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), shard=300, block=7).collect()
    ids, v = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    want = {}
    for q in range(0, 900, 50):
        cos = np.round(unit @ unit[q], 12)
        want[q] = [int(i) for i in ids[np.lexsort((ids, -cos))] if i != q][:5]
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12
    assert found == want


def test_relaxed_search_keeps_most_neighbours():
    rows, _ = _rows()
    v = np.array([r[1] for r in rows])
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    tree = VantageTree(unit, leaf=16)
    exact = set(zip(*(x.tolist() for x in tree.search(unit[::9], 5))))
    distance = np.linalg.norm(unit[::9, None] - unit[None], axis=2)
    assert {(q, int(p)) for q in range(100) for p in np.argsort(distance[q], kind="stable")[:5] if distance[q, p] < np.sort(distance[q])[4]} <= exact
    relaxed = set(zip(*(x.tolist() for x in tree.search(unit[::9], 5, relaxation=1.5))))
    assert len(relaxed & exact) > 0.9 * len(exact)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in vantage_points.nearest_neighbours(two, two.filter("vec_id = 0")).collect()] == [(0, 1)]
    assert vantage_points.nearest_neighbours(two.limit(0), two).count() == 0
