"""Personal data: the fixed forms against plain patterns, and the bootstrap on made-up texts."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.pii import base_spans, find_personal_data

PLAIN = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    def valid(kind, found):
        digits = [int(c) for c in found if c in "0123456789"]
        if kind == 1:
            return all(int(p) <= 255 for p in found.split("."))
        if kind == 2:
            total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m.group())]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "_", "%", "1", "25", "4111 1111 1111 1111", "255", "+", "(", ")", " ", "-", "é", "\n", "٣"]),
                max_size=25))
def test_fixed_forms_equal_the_plain_patterns(parts):
    text = "".join(parts)
    assert base_spans(text) == plain(text)


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 100_000, "@a.b" * 50_000])
def test_long_runs_take_no_quadratic_time(text):
    base_spans(text)


def test_context_gives_away_unusual_forms(spark):
    # invented contacts
    rows = [(i, f"you can reach me on +1 555 010 {1000 + i} today") for i in range(12)]
    rows += [(20 + i, f"please write to user{i}@mail.example now") for i in range(12)]
    rows += [(40, "you can reach me on (555) 010-7777 today"), (41, "please write to jo (at) mail dot example now"),
             (42, "the parcel number was 555 010 7777 today"), (43, None), (43, ""), (None, "a@b.c")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    assert by_id[0].spans == "phone:20:35" and by_id[0].n_phone == 1
    assert by_id[40].spans == "phone:20:34" and by_id[40].n_phone == 0 and by_id[40].n_by_context == 1
    assert by_id[41].spans == "email:16:40"
    assert by_id[42].spans == "" and by_id[43].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert by_id[None].base_sha256 == hashlib.sha256(b"email:0:5").hexdigest()
    assert find_personal_data(spark.createDataFrame(rows[:1], "doc_id long, text string").limit(0)).count() == 0
