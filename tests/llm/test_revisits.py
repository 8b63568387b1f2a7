"""Revisits against a search through all earlier captures."""

from __future__ import annotations

import datetime
import random

from ledgerlens.llm.revisits import resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, digest string, outcome string"


def test_latest_earlier_response_of_any_span(spark):
    rng, start = random.Random(1), datetime.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        page, tag = rng.randrange(6), rng.choice("ab")
        url = rng.choice([f"http://www.Site.example/p{page}/", f"https://site.example:443/p{page}?utm_source=x#top"])
        rows.append((i, url, start + datetime.timedelta(minutes=rng.randrange(900)), rng.choice([200, 304, 304, 404]), {"ETag": tag}, None, "x", page))
    found = {r.record_id: (r.response_id, r.outcome) for r in resolve_revisits(
        spark.createDataFrame([r[:7] for r in rows], SCHEMA).repartition(5)).collect()}
    for i, _, at, status, headers, _, _, page in rows:
        if status == 304:
            earlier = [(r[2], r[0], r[4]) for r in rows if r[7] == page and r[3] == 200 and (r[2], r[0]) < (at, i)]
            _, response, old = max(earlier, key=lambda x: x[:2], default=(None, None, None))
            assert found.pop(i) == ((None, "missing") if old is None else (response, "resolved") if old == headers else (None, "changed"))
    assert not found


def test_headers_and_odd_rows(spark):
    at = [datetime.datetime(2024, 1, d) for d in range(1, 5)]
    rows = [(1, "a.example/x?b=1&a=2", at[0], 200, {"ETag": "1", "Server": "old", "Date": "d1"}, "h", "x"),
            (2, "A.example/x?a=2&b=1", at[1], 304, {"etag": "1", "Server": "new", "date": "d2"}, None, "x"),
            (3, "a.example/x?a=2&b=1", at[2], 304, None, None, "x"), (4, None, at[2], 304, None, None, "x"), (5, "a.example", None, 304, None, None, "x"),
            (None, "a.example/x?a=2&b=1", at[3], None, None, None, "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.record_id: r for r in resolve_revisits(frame).collect()}
    assert found[2].headers == {"etag": "1", "server": "old", "date": "d2"} and found[2].digest == "h"
    assert {i: r.outcome for i, r in found.items()} == {2: "resolved", 3: "unchecked", 4: "missing", 5: "missing"}
    assert resolve_revisits(frame.limit(0)).count() == 0


def test_weak_tags_and_names_that_differ_in_case(spark):
    at = [datetime.datetime(2024, 1, d) for d in range(1, 5)]
    rows = [(1, "a.example", at[0], 200, {"ETag": '"1"', "Etag": '"1"', "VARY": "b", "Vary": "a", "vary": None}, None, None),
            (2, "a.example", at[1], 304, {"ETag": 'W/"1"', "DATE": None, "Date": None}, None, None),
            (3, "a.example", at[2], 304, {"ETag": 'W/"2"'}, None, None)]
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[2].outcome == "resolved" and found[2].headers == {"etag": 'W/"1"', "vary": "a, b", "date": None}
    assert found[3].outcome == "changed"
