"""Column helpers, NULL-safe key joins and the share operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    normalize_text, parse_flag, parse_number, round_half_even, round_half_up, text_number,
    weekday_name, weekday_number,
)
from ledgerlens.operators.keys import join_on_keys
from ledgerlens.operators.profile import key_audit, rule_audit
from ledgerlens.operators.shares import metric_table, reach, share


def test_normalize_text_knows_unicode_blanks(spark):
    df = spark.createDataFrame([("  Кафе  «Ёлка»\t\n",), (None,), ("A B",)], "t string")
    got = [r[0] for r in df.select(normalize_text("t")).collect()]
    assert got == ["кафе «ёлка»", None, "a b"]


def test_number_parsing(spark):
    df = spark.createDataFrame([("4.5",), ("NaN",), ("",), ("нет",), (None,), ("12.0",), ("1",),
                                ("12.5",)], "t string")
    rows = df.select(parse_number("t").alias("n"), text_number("t").alias("i"),
                     parse_flag("t").alias("f")).collect()
    assert [r["n"] for r in rows] == [4.5, None, None, None, None, 12.0, 1.0, 12.5]
    assert [r["i"] for r in rows] == [None, None, None, None, None, 12, 1, None]
    assert [r["f"] for r in rows] == [None, None, None, None, None, None, 1, None]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1.015,), (2.675,), (-0.125,), (59.00499999999999,)], "x double")
    r = df.select(round_half_up("x", 2).alias("up"), round_half_even("x", 2).alias("even")).collect()
    assert [x["up"] for x in r] == [1.02, 2.68, -0.13, 59.01]
    # NumPy: 1.015 * 100 is just below 101.5, while 2.675 * 100 is exactly 267.5
    assert [x["even"] for x in r] == [1.01, 2.68, -0.12, 59.0]


def test_weekday_helpers(spark):
    df = spark.createDataFrame([("2024-06-02",), ("2024-06-08",)], "d string").select(
        F.to_date("d").alias("d"))
    r = df.select(weekday_number("d"), weekday_name("d")).collect()
    assert [tuple(x) for x in r] == [(0, "Sunday"), (6, "Saturday")]


def test_join_on_keys_matches_null_to_null(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, x int")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, y int")
    got = sorted((tuple(r) for r in join_on_keys(left, right, ["k"]).collect()), key=str)
    assert got == sorted([("a", 1, 10), (None, 2, 20)], key=str)


def test_key_audit_counts_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    assert key_audit({"t.k": (df, "k")}).first()["duplicates"] == 2


def test_rule_audit_ignores_null_comparisons(spark):
    df = spark.createDataFrame([(5, 3), (None, 3), (1, 2)], "a int, b int")
    assert rule_audit(df, {"a_gt_b": F.col("a") > F.col("b")}).first()["a_gt_b"] == 1


def test_shares_sum_to_100_and_reach_uses_global_distinct(spark):
    g = spark.createDataFrame([("x", 3), ("y", 1), (None, 4)], "k string, n bigint")
    assert sum(r["p"] for r in share(g, {"n": "p"}).collect()) == pytest.approx(100.0)
    ev = spark.createDataFrame([("i1", "u1"), ("i1", "u2"), ("i2", "u1"), ("i2", None)],
                               "item string, actor string")
    r = {x["item"]: x for x in reach(ev, "item", "actor").collect()}
    assert r["i1"]["actors"] == 2 and r["i1"]["actors_pct"] == pytest.approx(100.0)
    assert r["i2"]["events_pct"] == pytest.approx(50.0) and r["i2"]["actors_pct"] == pytest.approx(50.0)


def test_reach_gathers_the_items_in_no_single_task(spark):
    ev = spark.range(100).selectExpr("id % 10 AS item", "id AS actor")
    plan = reach(ev, "item", "actor")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SinglePartition" not in plan


def test_metric_table_reshapes_one_row(spark):
    row = spark.createDataFrame([(1, 2.5)], "a int, b double")
    assert [tuple(r) for r in metric_table(row, ["a", "b"]).collect()] == [("a", 1.0), ("b", 2.5)]
