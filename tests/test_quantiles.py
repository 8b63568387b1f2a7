"""Exact quantiles, fences, box numbers and histograms against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators.quantiles import box_stats, exact_quantiles, histogram, impute, trim_quantile

PROBS = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]


def _rows():
    rng = np.random.default_rng(7)
    rows = []
    # a big group with many ties, a tiny one, a single-value one, and NULLs
    for v in rng.integers(0, 50, 700):
        rows.append(("big", float(v)))
    for v in (3.5, -1.0, 2.0):
        rows.append(("small", v))
    rows += [("one", 4.0), ("one", 4.0), ("nulls", None), ("small", None), (None, 1.0), (None, 9.0)]
    return rows


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), "g string, v double")


def _expected(rows):
    out = {}
    for g in {r[0] for r in rows}:
        vals = np.array([r[1] for r in rows if r[0] == g and r[1] is not None])
        if len(vals):
            out[g] = (len(vals), list(np.quantile(vals, PROBS)))
    return out


@pytest.mark.parametrize("method", ["local", "distributed"])
def test_grouped_quantiles_match_numpy(frame, method):
    got = exact_quantiles(frame, "v", PROBS, by=["g"], method=method, buckets=8).collect()
    want = _expected(_rows())
    assert {r["g"] for r in got} == set(want)
    for r in got:
        n, qs = want[r["g"]]
        assert r["n"] == n
        assert [r[f"q{i}"] for i in range(len(PROBS))] == pytest.approx(qs)


@pytest.mark.parametrize("method", ["local", "distributed"])
def test_ungrouped_quantiles_and_empty_input(spark, frame, method):
    vals = np.array([r[1] for r in _rows() if r[1] is not None])
    r = exact_quantiles(frame, "v", PROBS, method=method, buckets=4).first()
    assert r["n"] == len(vals)
    assert [r[f"q{i}"] for i in range(len(PROBS))] == pytest.approx(list(np.quantile(vals, PROBS)))
    empty = exact_quantiles(frame.where("v > 1000"), "v", [0.5], method=method).collect()
    assert len(empty) == 1 and empty[0]["n"] == 0 and empty[0]["q0"] is None


def test_distributed_survives_repartitioning(frame):
    a = exact_quantiles(frame, "v", [0.5], by=["g"], method="distributed").collect()
    b = exact_quantiles(frame.repartition(13), "v", [0.5], by=["g"], method="distributed").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_box_stats_match_numpy(frame):
    vals = np.array([r[1] for r in _rows() if r[0] == "big"])
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = vals[(vals >= lo) & (vals <= hi)]
    r = box_stats(frame.where("g = 'big'"), "v").first()
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    assert r["whisker_low"] == inside.min() and r["whisker_high"] == inside.max()
    assert r["outliers"] == int(((vals < lo) | (vals > hi)).sum())


def test_histogram_counts_everything_and_keeps_max_in_last_bin(spark, frame):
    h = histogram(frame, "v", bins=7).collect()
    vals = [r[1] for r in _rows() if r[1] is not None]
    assert [r["bin"] for r in h] == list(range(7))
    assert sum(r["count"] for r in h) == len(vals)
    assert h[-1]["hi"] == max(vals) and h[0]["lo"] == min(vals)
    top = sum(1 for v in vals if v >= h[-1]["lo"])
    assert h[-1]["count"] == top


def test_histogram_of_a_constant_column(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "v double")
    h = histogram(df, "v", bins=3).collect()
    assert [r["count"] for r in h] == [2, 0, 0]


def test_impute_median_and_trim(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (10.0,)], "v double")
    filled = sorted(r["v"] for r in impute(df, {"v": "median"}).collect())
    assert filled == [1.0, 2.0, 2.0, 10.0]
    kept = trim_quantile(df, {"v": 0.5}).collect()
    assert sorted(r["v"] for r in kept) == [1.0, 2.0]
    with_zero = trim_quantile(df, {"v": 0.5}, fill_null={"v": 0.0}).collect()
    assert sorted((r["v"] is None, r["v"]) for r in with_zero) == [(False, 1.0), (True, None)]


@pytest.mark.parametrize("method", ["local", "distributed"])
def test_value_profile_matches_numpy_and_keeps_all_null_groups(spark, frame, method):
    from ledgerlens.operators.quantiles import value_profile

    got = {r["g"]: r for r in value_profile(frame, "v", [0.1, 0.5], by=["g"],
                                            method=method).collect()}
    for g, (n, _) in _expected(_rows()).items():
        vals = np.array([r[1] for r in _rows() if r[0] == g and r[1] is not None])
        r = got[g]
        assert r["count"] == n and r["mean"] == pytest.approx(vals.mean())
        assert (r["min"], r["max"]) == (vals.min(), vals.max())
        assert [r["q0"], r["q1"]] == pytest.approx(list(np.quantile(vals, [0.1, 0.5])))
        if n > 1:
            assert r["stddev"] == pytest.approx(vals.std(ddof=1))
        else:
            assert r["stddev"] is None
    assert got["nulls"]["count"] == 0 and got["nulls"]["mean"] is None
    whole = value_profile(frame.where("v > 1000"), "v", method=method).collect()
    assert len(whole) == 1 and whole[0]["count"] == 0


def test_both_methods_match_numpy_on_random_groups(spark):
    value = st.one_of(st.none(), st.integers(-5, 5).map(float),
                      st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))
    rows_st = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), value),
                       min_size=1, max_size=60)

    @settings(max_examples=12, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(rows=rows_st, p=st.sampled_from([0.0, 0.1, 0.5, 0.9, 1.0]))
    def check(rows, p):
        df = spark.createDataFrame(rows, "g string, v double")
        want = {}
        for g in {r[0] for r in rows}:
            vals = [r[1] for r in rows if r[0] == g and r[1] is not None]
            if vals:
                want[g] = (len(vals), float(np.quantile(np.array(vals), p)))
        for method in ("local", "distributed"):
            got = {r["g"]: (r["n"], r["q0"]) for r in
                   exact_quantiles(df, "v", [p], by=["g"], method=method, buckets=3).collect()}
            assert set(got) == set(want)
            for g, (n, q) in want.items():
                assert got[g][0] == n
                assert got[g][1] == pytest.approx(q, rel=1e-9, abs=1e-6)

    check()
