"""Hot spots against a comparison of all outlets, on made-up places."""

from __future__ import annotations

import math
import random

import pytest

from ledgerlens.plans.food import hot_spots


def metres(p, q):
    a, b = math.radians(p[3]), math.radians(q[3])
    h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(q[4] - p[4]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))


def brute_force(rows, within, least):
    near = [[j for j, q in enumerate(rows) if metres(p, q) <= within] for p in rows]
    core = [len(n) >= least for n in near]
    group = {i: i for i in range(len(rows)) if core[i]}
    for _ in rows:
        for i in group:
            group[i] = min(group[j] for j in near[i] if core[j])
    for i, p in enumerate(rows):
        if not core[i] and (around := [j for j in near[i] if core[j]]):
            group[i] = group[min(around, key=lambda j: (metres(p, rows[j]), rows[j][0]))]
    names = {g: min(rows[i][0] for i in group if core[i] and group[i] == g) for g in group.values()}
    sizes = {g: sum(x == g for x in group.values()) for g in names}
    return {(*p[:3], core[i], names.get(group.get(i)), sizes.get(group.get(i))) for i, p in enumerate(rows)}


@pytest.mark.parametrize("lat, lng, spread", [(55.75, 37.6, 0.012), (0.0, 180.0, 0.01), (89.97, 10.0, 0.012)])
def test_same_as_comparing_all_outlets(spark, lat, lng, spread):
    rng = random.Random(5)
    rows = []
    for i in range(170):
        east = lng + rng.gauss(0, spread) * (2000 if lat > 89 else 1)
        rows.append((f"id{rng.randrange(10**6)}", f"n{i}", "a", min(90.0, lat + rng.gauss(0, spread)), east - 360 if east > 180 else east))
    rows += [(f"x{i}", f"x{i}", "a", *rows[i % 3][3:]) for i in range(9)]  # several outlets at one point
    odd = [("o1", "o1", "a", None, 1.0), ("o2", "o2", "a", float("nan"), 1.0), ("o3", "o3", "a", 91.0, 1.0)]
    df = spark.createDataFrame(rows + odd, "id string, name string, address string, lat double, lng double")
    got = [tuple(r) for r in hot_spots(df).collect()]
    want = brute_force(rows, 300, 4)
    assert len(got) == len(rows) and set(got) == want
    assert len({r[4] for r in want}) > 2 and {r[3] for r in want} == {True, False}


def test_no_outlets(spark):
    assert hot_spots(spark.createDataFrame([], "id string, name string, address string, lat double, lng double")).count() == 0
