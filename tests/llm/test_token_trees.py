"""Counts after edits equal an encoding of the whole edited text."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.token_trees import SPLIT, build, default_vocabulary, edit, recount, token_counter, with_trees


@pytest.fixture(scope="module")
def count():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        return token_counter(ranks.read())


PIECES = st.lists(st.sampled_from(["word", " ", "  ", "\n", "'", "'re", "'ll", "r", "e", "12", "é", "!!", " the", "日本", "\t"]), max_size=12).map("".join)


@settings(max_examples=500, deadline=None)
@given(PIECES.map(lambda x: x * 9), st.lists(st.tuples(st.integers(0, 300), st.integers(0, 40), PIECES.map(lambda x: x * 9)), max_size=4))
def test_edits_equal_a_new_count(count, text, edits):
    tree = build(text, count)
    for start, length, new in edits:
        text, _ = edit(text, tree, start, start + length, new, count)
        assert tree.totals() == (len(text), sum(map(count, SPLIT.findall(text))))


def test_an_edit_encodes_only_its_surroundings(count):
    text = "some plain words in a row " * 4000
    _, encoded = edit(text, build(text, count), 50_000, 50_004, "new", count)
    assert encoded < 1000


def test_repeated_appends_stay_cheap(count):
    text = "some plain words in a row " * 1300
    tree = build(text, count)
    for i in range(2000):
        text, encoded = edit(text, tree, len(text), len(text), f" more {i} now", count)
        assert encoded < 1000
    assert tree.totals() == (len(text), sum(map(count, SPLIT.findall(text))))


def test_odd_rows(spark):
    edits = "array<struct<start:int,end:int,text:string>>"
    rows = [(1, None, None, "x"), (2, "", [(0, 5, "two words")], "x"), (2, "", [(0, 5, "two words")], "x"), (None, "one", [None, (None, None, None)], "x"),
            (4, "gone", [(0, 99, None)], "x")]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {edits}, block_chars string")
    found = recount(with_trees(docs, default_vocabulary()), default_vocabulary())
    assert sorted((r.doc_id or 0, r.tokens_before, r.tokens_after) for r in found.collect()) == [
        (0, 1, 1), (1, 0, 0), (2, 0, 2), (2, 0, 2), (4, 1, 0)]
    assert recount(with_trees(docs.limit(0), default_vocabulary()), default_vocabulary()).count() == 0
