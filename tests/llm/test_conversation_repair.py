"""Conversation repair against a search through all edit sequences."""

from __future__ import annotations

import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.llm.conversation_repair import Audits, audit, cheapest_audit, find_faults, repaired_turns, steps


def all_audits(turns: str, most_inserts: int = 3):
    """``(cost, audit)`` of every edit sequence that gives a sound order of roles."""
    def walk(left: str, roles: str, cost: int, edits: str, inserts: int):
        if not left and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, edits
        if inserts:
            for role in "ua":
                yield from walk(left, roles + role, cost + 3, edits + "I", inserts - 1)
        if left:
            turn, rest = left[0], left[1:]
            yield from walk(rest, roles, cost + 4, edits + "D", inserts)
            if turn != "x":
                more = cost + 3 * turn.isupper()
                yield from walk(rest, roles + turn.lower(), more, edits + "K", inserts)
                for role in "ua":
                    yield from walk(rest, roles + role, more + 3, edits + "R", inserts)
    return walk(turns, "", 0, "", most_inserts)


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 3])  # a tiny modulus makes hashes collide
def test_cheapest_audit_equals_exhaustive_search(modulus):
    for size in range(4):
        for turns in map("".join, product("suaUox", repeat=size)):
            assert cheapest_audit(turns, modulus) == min(all_audits(turns)), turns


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("DIKR", max_size=12), min_size=2, max_size=6), st.sampled_from([(1 << 61) - 1, 2, 5]))
def test_audits_compare_like_strings(texts, modulus):
    audits, nodes = Audits(modulus), {"": 0}
    for text in texts:
        for end in range(1, len(text) + 1):
            if text[:end] not in nodes:
                nodes[text[:end]] = audits.add(nodes[text[:end - 1]], text[end - 1])
    for a, b in product(nodes, repeat=2):
        assert audits.text(nodes[a]) == a
        assert audits.less(nodes[a], nodes[b]) == (a < b)


def test_long_conversation_is_repaired():
    turns = "us" * 3000
    cost, edits = cheapest_audit(turns)
    kept = [turns[place - 1] if edit == "K" else role[0] for place, edit, role in steps(turns, edits) if edit != "D"]
    assert cost == 9000 and re.fullmatch("s?(ua)+", "".join(kept))


# made-up chat turns
CHATS = [
    (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "cut off"), (2, 5, "assistant", " \t"),
    (3, None, None, "Who?"), (3, None, "assistant", None),
    (None, 0, "user", "lost"),
    (4, 2, "system", "Be kind."), (4, 2, "system", "Be kind."), (4, 3, "user", "Why?  ")]


def test_faults_audits_and_repaired_turns(spark):
    chats = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string").withColumn("edits", F.lit("clash"))
    faults = find_faults(chats)
    audits = audit(faults)
    got = {r["conv_id"]: tuple(r)[1:8] for r in audits.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 1, 1, 2, 11, "KDKD"),
                   3: (0, 1, 0, 0, 1, 8, "DD"), 4: (0, 0, 1, 0, 1, 7, "KDKI")}
    turns = [tuple(r) for r in repaired_turns(faults, audits).orderBy("conv_id", "turn").collect()]
    assert turns[:4] == [(1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"), (2, 0, "user", "One."), (2, 1, "assistant", "cut off")]
    assert turns[-3:] == [(4, 0, "system", "Be kind."), (4, 1, "user", "Why?  "), (4, 2, "assistant", "")]


def test_no_turns(spark):
    faults = find_faults(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert audit(faults).count() == 0 and repaired_turns(faults, audit(faults)).count() == 0

