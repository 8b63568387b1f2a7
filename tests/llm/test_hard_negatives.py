"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import hard_negatives
from ledgerlens.llm.hard_negatives import Asked, Tree, mine, products, tiles

COLUMNS = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, is_anchor, positives=5, negatives=3):
    rows = {(i, tuple(int(np.floor(256.0 * x)) for x in np.array(v, dtype=np.float32).tolist()), label) for i, v, label in rows}
    out = set()
    for anchor, a, label in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near[:negatives], 1)}
    return out


def vectors(count: int, labels: int, seed: int = 1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(labels, 6))
    label = rng.integers(labels, size=count)
    points = np.round(centres[label] + rng.normal(size=(count, 6)), 1)  # coarse, so that scores tie
    points[:count // 3] = points[0]  # a third of the rows are copies of one vector
    return [(i, points[i].tolist(), int(label[i])) for i in range(count)]


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rows = vectors(600, 4)
    found = mine(spark.createDataFrame([(*r, "clash") for r in rows + rows[:20]], COLUMNS), "vec_id % 20 = 0")
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, lambda i: i % 20 == 0)


def test_rows_that_take_no_part(spark):
    sound = [(0, [1.0, 1.0], 1), (1, [1.0, 0.9], 1), (2, [0.9, 0.5], 2), (3, [0.0, 0.0], 2), (4, [9e30, 1.0], 3)]
    odd = [(5, None, 1), (6, [1.0, None], 1), (7, [1.0, float("nan")], 1), (8, [float("inf"), 1.0], 2), (9, [1.0, 1.0], None),
           (None, [1.0, 1.0], 1), (10, [1.0], 2), (11, [], 2)]
    found = mine(spark.createDataFrame([(*r, None) for r in sound + odd], COLUMNS), "vec_id = 0")
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 256 * 256 + 256 * 230, 256 * 230 + 256 * 128)]
    assert mine(spark.createDataFrame([], COLUMNS), "vec_id = 0").count() == 0


@pytest.mark.parametrize("same_label", [True, False])
def test_tree_search_skips_no_row(same_label):
    rng = np.random.default_rng(2)
    ids, labels, points = rng.permutation(500), rng.integers(3, size=500), rng.integers(-9, 9, size=(500, 4))
    asked = Asked(ids[:50], labels[:50], points[:50], rng.integers(-50, 50, size=50), rng.integers(50, 150, size=50), same_label)
    question, found, scores = Tree.pack(ids, labels, points, page=8).search(asked, 6, page=8)
    for q in range(50):
        all_scores = points @ points[q]
        wanted = (all_scores >= asked.low[q]) & (all_scores <= asked.high[q]) & ((labels == labels[q]) == same_label) & (ids != ids[q])
        best = sorted(zip(-all_scores[wanted], ids[wanted]))[:6]
        assert [(-s, i) for s, i in zip(scores[question == q], found[question == q])] == [(s, i) for s, i in best]


def test_tiles_are_compact_and_products_exact():
    points = np.random.default_rng(3).integers(1000, size=(1024, 2))
    order = tiles(points, 16)
    assert sorted(order) == list(range(1024))
    spread = [np.ptp(points[order[i:i + 16]], axis=0).max() for i in range(0, 1024, 16)]
    assert np.mean(spread) < 300
    big = np.array([[1 << 28, (1 << 28) - 1]])
    assert products(big, big)[0, 0] == (1 << 56) + ((1 << 28) - 1) ** 2
