"""Duplicates, first rows, top groups and segment comparison on hand-built
rows (made up for the tests) with NULL keys, ties and repeated rows."""

from __future__ import annotations

import math
import statistics

from pyspark.sql import functions as F

from ledgerlens.functions.columns import first_non_null
from ledgerlens.operators.dedupe import duplicate_members, first_per_key, surplus_copies
from ledgerlens.operators.segments import compare_segments
from ledgerlens.operators.shares import top_groups

ROWS = [  # (name, address, category, pos)
    ("a", "x", None, 0), ("a", "x", "cafe", 1), ("a", "x", "bar", 2),
    ("b", None, "bar", 3), ("b", None, None, 4),
    (None, None, "cafe", 5), (None, None, "cafe", 6),
    ("c", "y", "pub", 7),
]
SCHEMA = "name string, address string, category string, pos int"


def test_surplus_and_members_treat_null_keys_as_equal(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert surplus_copies(df, ["name", "address"]).first()[0] == 8 - 4
    members = sorted(r.pos for r in duplicate_members(df, ["name", "address"]).collect())
    assert members == [0, 1, 2, 3, 4, 5, 6]
    assert surplus_copies(df.limit(0), ["name"]).first()[0] == 0


def test_first_per_key_and_first_non_null(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    firsts = sorted(r.pos for r in first_per_key(df, ["name", "address"], ["pos"]).collect())
    assert firsts == [0, 3, 5, 7]
    got = {(r.name, r.address): r.first_category for r in df.groupBy("name", "address").agg(
        first_non_null("category", ["pos"]).alias("first_category")).collect()}
    assert got == {("a", "x"): "cafe", ("b", None): "bar", (None, None): "cafe", ("c", "y"): "pub"}


def test_top_groups_breaks_ties_on_the_key(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    top = top_groups(df.where(F.col("category").isNotNull()), ["category"],
                     [F.count("*").alias("n")], [F.col("n").desc(), F.col("category")], 2)
    assert [(r.category, r.n) for r in top.collect()] == [("cafe", 3), ("bar", 2)]


def test_compare_segments_matches_brute_force(spark):
    rows = [  # (group, segment, value)
        ("g1", "in", 1.0), ("g1", "in", 3.0), ("g1", "in", 8.0), ("g1", "out", 2.0),
        ("g1", "out", 4.0), ("g1", "out", None),
        ("g2", "in", 5.0),                      # thin cell: dropped with min_count 2
        ("g2", "out", 1.0), ("g2", "out", 1.0),
        ("g3", "in", 9.0),                      # every cell thin: group absent
        (None, "out", 0.0), (None, "out", 0.0),  # a NULL group is a group
    ]
    df = spark.createDataFrame(rows, "g string, seg string, v double")
    got = {r.g: r for r in compare_segments(df, "seg", "v", ["in", "out"], by=["g"],
                                            min_count=2).collect()}
    assert set(got) == {"g1", "g2", None}
    for g, r in got.items():
        for s in ("in", "out"):
            vals = [v for gg, ss, v in rows if gg == g and ss == s and v is not None]
            if len(vals) < 2:
                assert r[f"{s}_count"] is None and r[f"{s}_mean"] is None
            else:
                assert r[f"{s}_count"] == len(vals)
                assert math.isclose(r[f"{s}_mean"], statistics.fmean(vals))
                assert math.isclose(r[f"{s}_median"], statistics.median(vals))
    assert math.isclose(got["g1"].gap, 4.0 - 3.0)
    assert math.isclose(got["g1"].uplift_pct, 100.0 / 3.0)
    assert got["g2"].gap is None and got[None].uplift_pct is None

    whole = compare_segments(df, "seg", "v", ["in", "out"]).collect()
    assert len(whole) == 1 and whole[0].in_count == 5
    empty = compare_segments(df.limit(0), "seg", "v", ["in", "out"]).collect()
    assert len(empty) == 1 and empty[0].in_mean is None
