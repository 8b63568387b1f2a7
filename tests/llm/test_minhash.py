"""MinHash near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from ledgerlens.llm import minhash
from ledgerlens.llm.minhash import least_matches, near_duplicates, shingle_set


def brute_force(rows):
    """``(doc_id, n_shingles, component_id, kept)`` from all pairs."""
    sets = {doc: shingle_set(text and text.encode()) for doc, text in rows}
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((doc, len(sets[doc]), find(doc), find(doc) == doc) for doc in sets)


def copies(count: int, edits: int, base: list[str], rng: random.Random) -> list[str]:
    out = []
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(edits + 1)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
        out.append(" ".join(words))
    return out


def corpus(seed: int = 4):
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "one", "ONE ", "two words", "Two\x0bWords", "é É", "É É"]
    for size in (12, 40, 120, 2000):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        texts += copies(12, size // 8, base, rng)
    base = [f"w{rng.randrange(5000)}" for _ in range(100)]
    texts += copies(150, 6, base, rng) + [" ".join(base)] * 20
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equals_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, key string")
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == brute_force(rows)


def test_rounds_before_the_last_change_no_result(spark, monkeypatch):
    monkeypatch.setattr(minhash, "PAIRS_PER_KEY", 0)
    rows = corpus(5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == brute_force(rows)


def test_large_group_of_near_copies_needs_few_comparisons(spark, monkeypatch):
    # made-up copies of one text, a part of them changed so much that they are linked with few others or none
    rng = random.Random(6)
    base = [f"w{rng.randrange(5000)}" for _ in range(150)]
    texts = copies(500, 14, base, rng)
    texts += copies(5, 2, texts[7].split(), rng) + [" ".join(base[:n]) for n in range(100, 150, 5)]
    compared, confirmed = [], minhash._confirmed
    monkeypatch.setattr(minhash, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows)
    assert sum(compared) < 5 * len(rows)


def test_large_group_with_usual_phrases_is_spread_over_tasks(spark, monkeypatch):
    # made-up texts: one passage in all of them, the rest from few phrases, and near copies of some
    rng = random.Random(8)
    passage, phrases = [f"p{i}" for i in range(50)], [[f"w{rng.randrange(300)}" for _ in range(5)] for _ in range(40)]
    texts = [" ".join(sum(rng.sample(phrases, 6), passage)) for _ in range(150)]
    texts += [copy for text in texts[:12] for copy in copies(3, 3, text.split(), rng)]
    plans, materialize = [], minhash.materialize
    monkeypatch.setattr(minhash, "materialize", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or materialize(df))
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows)
    dealt = [re.findall(r"(\w+)#", keys) for keys in re.findall(r"\n\W*Window \[.*\], \[([^\[\]]*)\], \[", "\n".join(plans))]
    assert dealt and all(keys == ["group", "part"] for keys in dealt)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (3, "A b  c")], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == [(1, 2, 1, True), (1, 2, 1, True), (3, 2, 1, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_posterior_bound():
    # chance of similarity 0.8 or more given the matches, by numerical integration
    grid = (np.arange(100_000) + 0.5) / 100_000
    for compared in (40, 200):
        least = least_matches(compared, 80, 1e-3)
        for matches, enough in ((least - 1, False), (least, True)):
            weight = grid ** matches * (1 - grid) ** (compared - matches)
            assert (weight[grid >= 0.8 + 0.2 / 4].sum() / weight.sum() >= 1e-3) == enough
