"""Line de-duplication against a quadratic comparison of all lines."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm.line_dedup import drop_repeated_lines


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def expected(rows, min_words):
    """Brute force: a line goes if any earlier line equals it or is one word away."""
    lines = [(d, i, line.split()) for d, text in sorted(rows, key=lambda r: r[0])
             for i, line in enumerate((text or "").split("\n"))]
    gone = {}
    for at, (d, i, words) in enumerate(lines):
        bound = lambda w: 1 if min(len(w), len(words)) >= min_words else 0
        if words and any(w and edits(w, words) <= bound(w) for _, _, w in lines[:at]):
            gone.setdefault(d, []).append(i)
    return {d: None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone.get(d, []))
            for d, t in rows}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_as_comparing_all_lines(spark, seed):
    rng = random.Random(seed)
    seeds = [[rng.choice("abcdefgh") * 2 for _ in range(rng.choice([1, 3, 4, 5, 6, 9]))] for _ in range(12)]

    def line():
        words = list(rng.choice(seeds))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(words) + 1)
            words[at:at + rng.choice([0, 1])] = rng.choice([[], ["new"], [rng.choice("xyz")]])
        return rng.choice([" ", "  "]).join(words)

    rows = [(i, "\n".join(line() for _ in range(rng.randrange(6)))) for i in range(40)] + [(40, None), (41, ""), (42, "\n\n")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), min_words=4)
    assert {r.doc_id: r.text for r in found.collect()} == expected(rows, 4)


def test_a_template_shared_by_many_lines_keeps_its_first(spark):
    line = "posted by {} on the board of the harbour town this week"
    rows = [(i, f"own words {i}\n" + line.format(f"user{i}")) for i in range(300)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in found.collect() if r.lines_dropped) == list(range(1, 300))


def test_odd_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(20_000))
    rows = [(1, long_line, "x"), (2, long_line.replace("w777 ", ""), "y"), (3, None, None), (None, "lost", "z"),
            (4, "same", "a"), (4, "same", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines_dropped string")
    found = {(r.doc_id, r.text) for r in drop_repeated_lines(docs).collect()}
    assert found == {(1, long_line), (2, ""), (3, None), (None, "lost"), (4, "same")}
    assert drop_repeated_lines(docs.limit(0)).count() == 0
