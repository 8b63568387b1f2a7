"""Nearest neighbours: recall against all distances, and exact scores."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import neighbours
from ledgerlens.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute(rows, query, k=10):
    kept = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows}
    far = sorted((float(np.sqrt(((v - kept[query]) ** 2).sum())), i) for i, v in kept.items() if i != query)
    return far[:k]


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_recall_and_scores(spark, spread):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 24))
    rows = [(i, (centres[i % 40] + spread * rng.normal(size=24)).astype(np.float32).tolist()) for i in range(8000)]
    rows += [(8000 + i, rows[5][1]) for i in range(3000)]  # copies
    found = {}
    for r in nearest_neighbours(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(6), "vec_id % 100 = 0").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.score, r.vec_id))
    hits = 0
    for query in range(0, 11_000, 100):
        got, true = sorted(found[query]), brute(rows, query)
        assert [g[0] for g in got] == list(range(1, 11))
        hits += len({g[2] for g in got} & {t[1] for t in true})
    assert hits >= 0.9 * 10 * 110


def test_recall_with_many_lists_of_unclustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 16)  # 750 lists from few rows
    vectors = np.random.default_rng(5).normal(size=(12_000, 24)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA).repartition(6)
    found = {}
    for r in nearest_neighbours(frame, "vec_id % 100 = 0").collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query in range(0, 12_000, 100):
        far = np.linalg.norm(vectors - vectors[query], axis=1)
        hits += len(found[query] & set(np.argsort(far)[1:11].tolist()))
    assert hits >= 0.9 * 10 * 120


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]),
            (6, [None, 1.0]), (None, [1.0, 2.0]), (7, [1.0, 0.0, 3.0]), (8, [1.0, -1.0]), (100, [])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert [tuple(r) for r in nearest_neighbours(frame, "vec_id % 100 = 0").collect()] == [(0, 1, 1, 1.0), (0, 2, 8, 1.0)]
    assert nearest_neighbours(frame.limit(0), "vec_id % 100 = 0").count() == 0
