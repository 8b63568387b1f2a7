"""SimHash groups against a comparison of all fingerprints."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.llm.simhash import keep_first, links, near_duplicates


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize(("max_bits", "segments", "limit"), [(2, 5, 64), (2, 5, 1), (3, 7, 1), (1, 3, 1), (0, 5, 64)])
def test_same_components_as_all_pairs(spark, max_bits, segments, limit):
    rng = random.Random(max_bits)
    marks = set()
    for _ in range(15):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 12])):
            marks.add(at)
            for _ in range(rng.randrange(4)):
                at ^= 1 << rng.randrange(64)
    marks = sorted(marks)
    firsts = spark.createDataFrame([(m - (1 << 64) if m >> 63 else m, i) for i, m in enumerate(marks)], "fingerprint long, first long")
    found = {r.node: r.component for r in connected_components(links(firsts, max_bits, segments, limit)).collect()}
    near = [(a, b) for a in range(len(marks)) for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= max_bits]
    expected = components(range(len(marks)), near)
    assert {n: found.get(n, n) for n in expected} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    rows = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(5, 5), (None, 3), (100, 101)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 400)}}


def test_fingerprint_follows_its_definition(spark):
    docs = spark.createDataFrame([(1, "One two\tTHREE"), (2, "É one")], "doc_id long, text string")
    spark_hash = {1: "one two three", 2: "É one"}
    found = {r.doc_id: r.fingerprint for r in near_duplicates(docs).collect()}
    for doc, shingle in spark_hash.items():
        value = spark.range(1).select(F.xxhash64(F.lit(shingle))).first()[0] % (1 << 64)
        assert found[doc] == f"{value:016x}"


def test_odd_rows(spark):
    rows = [(5, None, "x"), (3, "", "x"), (9, " \n", "x"), (4, "a b c d", "x"), (4, "a b c d", "x"), (6, "A B c D", "x"), (None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(3, 3), (4, 4), (4, 4), (5, 3), (6, 4), (9, 3)]
    kept = keep_first(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4]
    assert near_duplicates(docs.limit(0)).count() == 0
