"""phi_K: range, symmetry, independence, full dependence and a known correlation."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators.association import (
    binned, contingency_cells, pair_chi2, phik_from_chi2, phik_matrix, rank_associations,
)


@pytest.fixture(scope="module")
def matrix(spark):
    rng = np.random.default_rng(3)
    n = 4000
    x = rng.normal(size=n)
    y = 0.6 * x + np.sqrt(1 - 0.36) * rng.normal(size=n)
    noise = rng.integers(0, 4, n)
    rows = [(float(a), float(b), f"c{int(a > 0)}", f"n{c}", None if i % 97 == 0 else "k")
            for i, (a, b, c) in enumerate(zip(x, y, noise))]
    df = spark.createDataFrame(rows, "x double, y double, copy string, noise string, const string")
    m = phik_matrix(df, ["x", "y", "copy", "noise", "const"], ["x", "y"], bins=10)
    return {(r["col_a"], r["col_b"]): r["phik"] for r in m.collect()}


def test_matrix_is_square_symmetric_and_in_range(matrix):
    cols = {a for a, _ in matrix}
    assert len(matrix) == len(cols) ** 2
    for (a, b), v in matrix.items():
        assert matrix[(b, a)] == v
        assert v is None or 0.0 <= v <= 1.0
        if a == b:
            assert v == 1.0


def test_independent_columns_score_near_zero_and_constant_is_null(matrix):
    assert matrix[("x", "noise")] < 0.1
    assert matrix[("x", "const")] is None


def test_recovers_a_known_correlation(matrix):
    assert matrix[("x", "y")] == pytest.approx(0.6, abs=0.06)
    assert matrix[("x", "copy")] > 0.7


def test_solver_edges():
    assert phik_from_chi2(1.0, 100, 3, 3) == 0.0
    assert phik_from_chi2(1000.0, 100, 3, 3) == 1.0
    assert np.isnan(phik_from_chi2(5.0, 100, 1, 3))


def test_rank_associations_orders_and_labels(spark, matrix):
    rows = [(a, b, v) for (a, b), v in matrix.items()]
    m = spark.createDataFrame(rows, "col_a string, col_b string, phik double")
    ranked = rank_associations(m, "x").collect()
    assert ranked[0]["feature"] in ("y", "copy")
    assert [r["phik"] for r in ranked if r["phik"] is not None] == sorted(
        [r["phik"] for r in ranked if r["phik"] is not None], reverse=True)
    assert {r["strength"] for r in ranked} <= {"very weak", "weak", "moderate", "strong",
                                               "very strong", None}


def test_cells_and_chi2_match_a_pandas_crosstab(spark):
    rng = np.random.default_rng(3)
    n = 400
    a = rng.choice(["x", "y", "z", None], n, p=[0.4, 0.3, 0.2, 0.1])
    b = np.where(rng.random(n) < 0.7, np.where(a == "x", "p", "q"), rng.choice(["p", "q"], n))
    b = np.where(rng.random(n) < 0.05, None, b)
    c = np.where(rng.random(n) < 0.1, None, rng.uniform(0, 10, n).round(3))
    rows = [(x, y, None if z is None else float(z)) for x, y, z in zip(a, b, c)]
    df = spark.createDataFrame(rows, "a string, b string, c double")
    bins = 4

    # reference binning: equal width between the extremes, maximum in the last bin
    pdf = pd.DataFrame(rows, columns=["a", "b", "c"])
    lo, hi = pdf["c"].min(), pdf["c"].max()
    width = (hi - lo) / bins
    pdf["c"] = pdf["c"].map(lambda v: None if pd.isna(v)
                            else str(min(max(math.floor((v - lo) / width), 0), bins - 1)))

    codes = binned(df, ["a", "b", "c"], ["c"], bins)
    got = {(r.col_a, r.col_b): r for r in pair_chi2(
        contingency_cells(codes, ["a", "b", "c"])).collect()}
    for x, y in combinations(["a", "b", "c"], 2):
        both = pdf[[x, y]].dropna()
        table = pd.crosstab(both[x], both[y]).to_numpy().astype(float)
        expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
        chi2 = float(((table - expected) ** 2 / expected).sum())
        r = got[(x, y)]
        assert (r.n, r.r, r.k) == (len(both), table.shape[0], table.shape[1])
        assert r.chi2 == pytest.approx(chi2, rel=1e-9)
