"""Trade rings against reachability worked out for every pair of players, on made-up purchases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from ledgerlens.plans.game import trade_rings


def brute_force(rows):
    graphs = defaultdict(Counter)
    for _, buyer, item, seller, _, _ in set(rows):
        if None not in (buyer, seller, item) and buyer != seller:
            graphs[item][seller, buyer] += 1
    out = set()
    for item, sales in graphs.items():
        players = {p for pair in sales for p in pair}
        reach = {p: {p} for p in players}
        for _ in players:
            for a, b in sales:
                reach[a] |= reach[b]
        for p in players:
            ring = {q for q in reach[p] if p in reach[q]}
            if len(ring) > 1:
                inside = {pair: n for pair, n in sales.items() if set(pair) <= ring}
                out.add((item, p, min(ring), len(ring), sum(n for (a, _), n in inside.items() if a == p),
                         sum(n for (_, b), n in inside.items() if b == p)))
    return out


def test_rings_equal_mutual_reachability(spark):
    rng, at = random.Random(3), dt.datetime(2024, 1, 1)
    rows = []
    for item, players, sales in ((1, 60, 70), (2, 40, 44), (3, 12, 40), (4, 5, 3)):
        rows += [(len(rows) + i, rng.randrange(players), item, rng.choice([None, *range(players)] + list(range(players))), 1.0, at) for i in range(sales)]
    chain = [(1000 + i, i + 1, 5, i, 1.0, at) for i in range(9)] + [(1100, 4, 5, 6, None, at), (1101, 7, 5, 9, 1.0, at)]  # two rings on one path
    rows += chain + chain[:3] + [(1200, 1, 6, 1, 1.0, at)]
    df = spark.createDataFrame(rows, "transaction_id long, id long, item_code long, seller_id long, amount double, purchased_at timestamp_ntz")
    got = [tuple(r) for r in trade_rings(df).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)
    assert {r[2:4] for r in got if r[0] == 5} == {(4, 3), (7, 3)}
    assert trade_rings(df.limit(0)).count() == 0


def test_rings_take_no_table_through_the_driver(spark):
    at = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(i, (i + 1) % 5, 1, i, 1.0, at) for i in range(5)],
                               "transaction_id long, id long, item_code long, seller_id long, amount double, purchased_at timestamp_ntz")
    rings = trade_rings(df)
    assert rings.count() == 5 and len(rings.collect()) == 5
    assert "Broadcast" not in rings._jdf.queryExecution().executedPlan().toString()
