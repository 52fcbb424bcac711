"""Exact vector search against full comparison, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from martkit.llm import cover_tree, vector_search

SCHEMA = "id long, vector array<float>, asks boolean, cell string"


def brute(rows, k):
    """Ranks by comparing all pairs; ``rows`` are (id, whole-number vector, asks)."""
    out = []
    for q, a, asks in rows:
        scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b, _ in rows if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])] if asks else []
    return sorted(out)


def made_up(n, seed):
    """Clusters, one vector held by a third of the rows, opposite vectors, and zeros."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    points = centres[rng.integers(0, 6, n)] + rng.normal(size=(n, 8)) * 0.2
    points[: n // 3] = points[0]
    points[n // 3: n // 3 + 5] = 0
    points[-5:] = -points[0]
    return [(i, [float(np.float32(x)) for x in p], i % 7 == 0) for i, p in enumerate(points)]


@pytest.mark.parametrize("block,cells", [(4096, 256), (30, 256), (30, 3)])
def test_search_equals_full_comparison(spark, block, cells):
    rows = made_up(400, 1)
    odd = [(1000, None, True), (1001, [float("nan")] * 8, True), (1002, [None] * 8, True), (None, [1.0] * 8, True),
           (1003, [float("inf")] + [0.0] * 7, False)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    settings = vector_search.SearchSettings(k=5, block=block, cells=cells)
    found = vector_search.top_k(frame.withColumn("vector", vector_search.quantised(frame.vector, 1024)), settings)
    whole = [(i, [int(np.floor(1024 * x)) for x in v], asks) for i, v, asks in rows]
    assert sorted(map(tuple, found.collect())) == brute(whole, 5)


def test_search_of_few_rows_and_none(spark):
    frame = spark.createDataFrame([(1, [3, 4], True), (1, [3, 4], True), (2, [5], True), (2, [5], False)],
                                  "id long, vector array<long>, asks boolean")
    assert sorted(map(tuple, vector_search.top_k(frame).collect())) == [(1, 1, 2, 15), (1, 2, 2, 15), (2, 1, 1, 15), (2, 2, 1, 15)]
    assert vector_search.top_k(frame.limit(1)).count() == 0
    assert vector_search.top_k(frame.limit(0)).count() == 0


def test_tree_covers_its_points_and_saves_comparisons(monkeypatch):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(40, 6))[rng.integers(0, 40, 4000)] * 1000 + rng.normal(size=(4000, 6)) * 20).astype(np.int64)
    tree = cover_tree.CoverTree.from_bytes(cover_tree.CoverTree.build(np.arange(4000), points).to_bytes())
    for start, stop, centre, radius, first, many in zip(tree.starts, tree.stops, tree.centres, tree.radii, tree.first, tree.many, strict=True):
        assert np.linalg.norm(tree.points[start:stop] - centre, axis=1).max() <= radius + 1e-3
        assert not many or (tree.starts[first], tree.stops[first + many - 1]) == (start, stop)
    compared = []
    exact = cover_tree.product
    monkeypatch.setattr(cover_tree, "product", lambda a, b: compared.append(len(a) * len(b)) or exact(a, b))
    asking = cover_tree.CoverTree.build(np.arange(400), points[:400])
    row, _, scores = cover_tree.search(asking, tree, 3)
    expected = -np.sort(-np.where(asking.ids[:, None] == np.arange(4000), -2**60, asking.points @ points.T), axis=1)[:, :3]
    assert (scores.reshape(400, 3) == expected).all() and sum(compared) < 400 * 4000 / 2
    huge = points[:50] * 2**17
    assert (cover_tree.product(huge, huge) == huge @ huge.T).all()
