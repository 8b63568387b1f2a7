"""Budgets and prefixes of the source mixture on small trees."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerlens.llm.mixing import leaf_budgets, mix

LEVELS = {"domain": "domain", "lang": "lang"}


def test_shortages_go_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("web", "a", 10), ("web", "b", 500), ("books", "a", 40), ("books", "b", 30), ("talk", "a", 900)],
                                   "domain string, lang string, tokens long")
    found = {(r.domain, r.lang): r.allotted for r in leaf_budgets(
        leaves, ["domain", "lang"], {"domain": {"web": 2.0}}, 800.0, 1).collect()}
    # books can only use 70 of its 200; the 130 left go to web and talk as 2 to 1
    assert found[("books", "a")] == 40 and found[("books", "b")] == 30
    assert found[("web", "a")] == 10
    assert found[("web", "b")] == pytest.approx(730 * 2 / 3 - 10)
    assert found[("talk", "a")] == pytest.approx(730 / 3)


def test_prefixes_fill_the_budget_and_are_the_same_on_any_partitioning(spark):
    rows = [(i, "web", "en" if i % 3 else "de", "word " * (1 + i % 7)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, text string")
    first = mix(docs, LEVELS, {"lang": {"en": 1.0, "de": 2.0}}, share=0.6, max_epochs=2).collect()
    again = mix(docs.repartition(7), LEVELS, {"lang": {"en": 1.0, "de": 2.0}}, share=0.6, max_epochs=2).collect()
    assert sorted((r.doc_id, r.epochs) for r in first) == sorted((r.doc_id, r.epochs) for r in again)
    used, total = Counter(), sum(1 + i % 7 for i in range(3000))
    for r in first:
        used[r.lang] += r.epochs * len(r.text.split())
    assert 0 <= 0.4 * total - used["de"] < 7 and 0 <= 0.2 * total - used["en"] < 7
    assert {r.epochs for r in first if r.lang == "de"} == {1, 2}


def test_odd_rows(spark):
    rows = [(1, None, None, "a b c", "x"), (1, None, None, "a b c", "x"), (2, "web", "en", None, "x"), (3, "web", "en", "  ", "x"),
            (None, "web", "en", "d e", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, text string, epochs string")
    found = mix(docs, LEVELS, share=1.0, max_epochs=1).collect()
    assert sorted((r.doc_id or 0, r.epochs) for r in found) == [(0, 1), (1, 1), (1, 1)]
    assert mix(docs.limit(0), LEVELS).count() == 0
