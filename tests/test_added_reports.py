"""Small hand-built inputs for the skew, copy, floor, chain-gap and late-arrival reports,
checked against brute-force Python over the same rows.  All rows are made
up for the tests; each set includes NULLs, ties and repeated rows."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

from ledgerlens.operators.timeseries import arrival_lag, cohort_activity
from ledgerlens.plans.food import chain_rating_gap
from ledgerlens.plans.game import activity_by_race, hot_buyers, new_players
from ledgerlens.plans.realty import price_by_floor
from ledgerlens.plans.tickets import duplicate_deliveries, late_arrivals, repeat_interval, user_profiles
from ledgerlens.sources.tables import SCHEMAS


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_hot_buyers_ranks_ties_by_key_and_counts_every_row(spark):
    rows = [  # (transaction_id, id, item_code, seller_id, amount)
        (1, 10, 100, None, 5.0), (1, 10, 100, None, 5.0),  # delivered twice
        (2, 10, 101, 7, None), (3, 11, 100, 7, 1.0), (4, 12, 102, None, 0.0),
        (5, 12, 100, None, 2.5), (6, 13, 103, 8, None), (7, 11, 101, None, 4.0),
    ]
    df = spark.createDataFrame(
        rows, "transaction_id bigint, id bigint, item_code bigint, seller_id bigint, amount double")
    got = [r.asDict() for r in hot_buyers(df, k=2).collect()]

    n = len(rows)
    total_amount = sum(r[4] for r in rows if r[4] is not None)
    want = []
    for dim, pos in (("buyer", 1), ("item", 2)):
        counts = Counter(r[pos] for r in rows)
        amounts = defaultdict(list)
        for r in rows:
            if r[4] is not None:
                amounts[r[pos]].append(r[4])
        ranked = sorted(counts, key=lambda key: (-counts[key], key))[:2]
        running = 0
        for i, key in enumerate(ranked, 1):
            running += counts[key]
            amount = sum(amounts[key]) if amounts[key] else None
            want.append((dim, i, key, counts[key], 100.0 * counts[key] / n, amount,
                         None if amount is None else 100.0 * amount / total_amount,
                         100.0 * running / n))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g["dimension"], g["rank"], g["key"], g["purchases"]) == w[:4]
        assert _close(g["purchases_pct"], w[4])
        assert _close(g["amount"], w[5]) and _close(g["amount_pct"], w[6])
        assert _close(g["cumulative_purchases_pct"], w[7])


def test_duplicate_deliveries_treat_nulls_as_equal(spark):
    d1, d2 = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
    ts = dt.datetime(2024, 6, 1, 10, 0)
    base = (1, "u1", d1, ts, 5, "нет", 0, "rub", "mobile", Decimal("10.00"), "op_a", 2,
            Decimal("12.00"))
    rows = [
        base, base, base,                                     # two surplus copies
        (None, None, None, None, None, None, None, "rub", "desktop", None, "op_a", None, None),
        (None, None, None, None, None, None, None, "rub", "desktop", None, "op_a", None, None),
        (2, "u2", d2, ts, 5, None, 6, "kzt", "mobile", Decimal("1.00"), "op_b", 1, None),
        (2, "u2", d2, ts, 5, None, 6, "kzt", "mobile", Decimal("1.01"), "op_b", 1, None),
    ]
    df = spark.createDataFrame(rows, (
        "order_id bigint, user_id string, created_dt_msk date, created_ts_msk timestamp, "
        "event_id bigint, cinema_circuit string, age_limit int, currency_code string, "
        "device_type_canonical string, revenue decimal(18,2), service_name string, "
        "tickets_count int, total decimal(18,2)"))
    got = [tuple(r) for r in duplicate_deliveries(df).collect()]

    per = defaultdict(Counter)
    for r in rows:
        per[(r[2], r[10])][r] += 1
    want = []
    for (day, op), c in per.items():
        total, distinct = sum(c.values()), len(c)
        if total > distinct:
            want.append((day, op, total, distinct, total - distinct,
                         100.0 * (total - distinct) / total, max(c.values())))
    want.sort(key=lambda w: (-w[4], w[0] is None, w[0] or dt.date.min, w[1]))
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert all(_close(g[5], w[5]) and g[6] == w[6] for g, w in zip(got, want))


def test_price_by_floor_positions_and_shares(spark):
    rows = [  # (region, last_price, total_area, floor, floors_total)
        ("core", 100.0, 10.0, 1, 5), ("core", 300.0, 10.0, 5, 5), ("core", 200.0, 10.0, 3, 5),
        ("core", 400.0, 20.0, 1, 1),   # a one-storey building counts as first floor
        ("core", 500.0, 10.0, 4, None),  # unknown height: other
        ("towns", 90.0, 3.0, 2, 2), ("towns", None, 3.0, 2, 9),
    ]
    df = spark.createDataFrame(
        rows, "region string, last_price double, total_area double, floor int, floors_total int")
    got = {(r.region, r.floor_position): r for r in price_by_floor(df).collect()}

    groups = defaultdict(list)
    for region, price, area, floor, top in rows:
        pos = "first" if floor == 1 else "last" if floor == top else "other"
        groups[(region, pos)].append(None if price is None else price / area)
    region_rows = Counter(r[0] for r in rows)
    assert set(got) == set(groups)
    for key, vals in groups.items():
        present = sorted(v for v in vals if v is not None)
        r = got[key]
        assert r.listings == len(vals)
        assert r.share_in_region == round(100.0 * len(vals) / region_rows[key[0]], 2)
        if present:
            mid = (len(present) - 1) / 2
            median = (present[math.floor(mid)] + present[math.ceil(mid)]) / 2
            assert _close(r.avg_price_per_m2, round(sum(present) / len(present), 2))
            assert _close(r.median_price_per_m2, round(median, 2))
        else:
            assert r.avg_price_per_m2 is None and r.median_price_per_m2 is None


def test_chain_rating_gap_needs_both_kinds(spark):
    rows = [  # (category, chain, rating, middle_avg_bill)
        ("кафе", 1, 4.0, 500.0), ("кафе", 1, None, None), ("кафе", 0, 4.5, 700.0),
        ("кафе", None, 1.0, 100.0),      # no chain flag: left out
        ("бар", 1, 4.2, None), ("бар", 0, 4.2, 900.0),
        ("пиццерия", 1, 3.0, 300.0),     # chains only: no comparison
        (None, 0, 5.0, 100.0),           # no category: left out
    ]
    df = spark.createDataFrame(
        rows, "category string, chain int, rating double, middle_avg_bill double")
    got = {r.category: r for r in chain_rating_gap(df).collect()}
    assert set(got) == {"кафе", "бар"}
    cafe, bar = got["кафе"], got["бар"]
    assert (cafe.chain_outlets, cafe.independent_outlets) == (2, 1)
    assert _close(cafe.rating_gap, 4.0 - 4.5) and _close(cafe.bill_gap, 500.0 - 700.0)
    assert _close(bar.rating_gap, 0.0) and bar.chain_bill is None and bar.bill_gap is None
    assert [r.category for r in chain_rating_gap(df).collect()] == ["бар", "кафе"]


def test_arrival_lag_matches_a_sequential_scan_across_chunks_and_files(spark):
    base = dt.datetime(2024, 6, 1)
    hours = {  # made-up arrivals: file -> order timestamps in row order (None: missing)
        "part-0": [0, 5, 3, None, 7, 7, 1, 30, 2, 31],
        "part-1": [29, 40, None, 12, 41, 80, 3],
        "part-2": [None, 81],
    }
    rows = [(f, i, None if h is None else base + dt.timedelta(hours=h))
            for f, hs in hours.items() for i, h in enumerate(hs)]
    df = spark.createDataFrame(rows, "_file string, _row bigint, created_ts_msk timestamp_ntz")

    want, latest = [], None
    for _, _, ts in sorted(rows, key=lambda r: (r[0], r[1])):
        if ts is None:
            continue
        lag = 0.0 if latest is None else max((latest - ts).total_seconds(), 0.0)
        want.append((ts, lag))
        latest = ts if latest is None else max(latest, ts)
    for chunk in (1, 3, 1000):
        got = sorted((r[0], r[1]) for r in arrival_lag(df, "created_ts_msk",
                                                       chunk_rows=chunk).collect())
        assert got == sorted(want)

    days = Counter(math.ceil(lag / 86400) for _, lag in want)
    report = [tuple(r) for r in late_arrivals(df).collect()]
    assert [(r[0], r[1]) for r in report] == sorted(days.items())
    assert _close(report[-1][3], 100.0)


def test_activity_by_race_counts_buyers_once_and_drops_unknown_buyers(spark):
    players = spark.createDataFrame(
        [(1, 1, "RC01"), (2, 0, "RC01"), (3, None, "RC02"), (4, 1, None), (5, 0, "RC02")],
        "id bigint, payer int, race_id string")
    purchases = spark.createDataFrame(  # (buyer id, amount); buyer 9 is not a player
        [(1, 5.0), (1, 5.0), (1, None), (3, 2.0), (4, 1.0), (9, 100.0)],
        "id bigint, amount double")
    got = {r.character_race: r for r in activity_by_race(players, purchases).collect()}
    assert set(got) == {"RC01", "RC02", None}
    rc01, rc02, none = got["RC01"], got["RC02"], got[None]
    assert (rc01.total_players, rc01.buyers, rc01.paying_buyers, rc01.purchases) == (2, 1, 1, 3)
    assert _close(rc01.buyers_pct, 50.0) and _close(rc01.purchases_per_buyer, 3.0)
    assert _close(rc01.total_amount, 10.0)
    assert (rc02.buyers, rc02.paying_buyers, rc02.purchases) == (1, 0, 1)
    assert (none.total_players, none.buyers, none.purchases) == (1, 1, 1)
    order = [r.character_race for r in activity_by_race(players, purchases).collect()]
    assert order == ["RC01", "RC02", None]


def test_cohort_activity_matches_brute_force(spark):
    d = dt.date
    rows = [  # (user, date): made-up activity with repeats, gaps and NULLs
        ("u1", d(2024, 6, 3)), ("u1", d(2024, 6, 20)), ("u1", d(2024, 8, 1)),
        ("u2", d(2024, 7, 9)), ("u2", d(2024, 7, 9)), ("u2", d(2024, 8, 31)),
        ("u3", d(2024, 6, 30)), ("u3", None), (None, d(2024, 6, 1)),
        ("u4", None),
    ]
    df = spark.createDataFrame(rows, "user string, day date")
    got = [tuple(r) for r in cohort_activity(df, "user", "day", count_col="users").collect()]

    months = defaultdict(set)
    for u, day in rows:
        if u is not None and day is not None:
            months[u].add((day.year, day.month))
    cells = Counter()
    for ms in months.values():
        first = min(ms)
        for y, m in ms:
            cells[(d(*first, 1), (y - first[0]) * 12 + m - first[1])] += 1
    want = []
    for (cohort, off), n in sorted(cells.items()):
        size = cells[(cohort, 0)]
        want.append((cohort, off, n, size, 100.0 * n / size))
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert all(_close(g[4], w[4]) for g, w in zip(got, want))


def test_new_players_counts_purchases_inside_the_first_days_only(spark):
    d, t = dt.date, dt.datetime
    players = spark.createDataFrame(  # (id, registered_dt): made-up players
        [(1, d(2024, 1, 10)), (2, d(2024, 1, 20)), (3, d(2024, 1, 31)), (4, d(2024, 2, 1)),
         (5, d(2024, 2, 5))], "id bigint, registered_dt date")
    purchases = spark.createDataFrame([
        (1, t(2024, 1, 10, 23, 59)),                           # registration day: early
        (2, t(2024, 1, 19, 12, 0)), (2, t(2024, 2, 19, 0, 0)),  # day -1 and day 30: not early
        (3, t(2024, 3, 1, 8, 0)), (3, t(2024, 3, 1, 9, 0)),    # day 30 (leap year): not early
        (4, t(2024, 3, 1, 23, 0)),                              # day 29: early
        (9, t(2024, 2, 6, 0, 0)),                               # not a player
        (5, None),
    ], "id bigint, purchased_at timestamp")
    got = [tuple(r) for r in new_players(players, purchases).collect()]
    assert got == [(d(2024, 1, 1), 3, 1, 100.0 / 3), (d(2024, 2, 1), 2, 1, 50.0)]


def test_repeat_interval_uses_distinct_order_days(spark):
    d = dt.date
    rows = [  # (user_id, created_dt_msk, revenue): made-up paid and unpaid orders
        ("hot", d(2024, 6, 1), 5), ("hot", d(2024, 6, 1), 7), ("hot", d(2024, 6, 2), 1),
        ("hot", d(2024, 6, 5), 3), ("hot", d(2024, 6, 5), 3), ("a", d(2024, 6, 1), 2),
        ("a", d(2024, 6, 4), 2), ("a", d(2024, 6, 3), 0),  # unpaid: ignored
        ("b", d(2024, 7, 1), 4), (None, d(2024, 6, 1), 1), ("c", None, 1),
    ]
    df = spark.createDataFrame(rows, "user_id string, created_dt_msk date, revenue int")
    got = [tuple(r) for r in repeat_interval(df).collect()]
    per_user = defaultdict(set)
    for u, day, rev in rows:
        if u is not None and day is not None and rev > 0:
            per_user[u].add(day)
    gaps = Counter()
    for days in per_user.values():
        ordered = sorted(days)
        for x, y in zip(ordered, ordered[1:]):
            gaps[(y - x).days] += 1
    total, running, want = sum(gaps.values()), 0, []
    for k in sorted(gaps):
        running += gaps[k]
        want.append((k, gaps[k], 100.0 * gaps[k] / total, 100.0 * running / total))
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(_close(g[2], w[2]) and _close(g[3], w[3]) for g, w in zip(got, want))


def test_user_profiles_send_order_lines_once_and_keep_odd_rows(spark):
    day = dt.date(2024, 6, 1)
    at = lambda hour: dt.datetime(2024, 6, 1, hour)
    line = lambda order, user, when, event, device, revenue, tickets: (
        order, user, day, when, event, None, None, "rub", device, None if revenue is None else Decimal(revenue), "s", tickets, None)
    orders = spark.createDataFrame([
        line(1, "a", at(9), 7, "web", 5, 1), line(1, "a", at(9), 7, "web", 5, 1),  # delivered twice
        line(1, "a", at(9), 7, "app", 5, 1), line(2, "a", None, 7, "web", 3, None),
        line(None, "b", at(8), 8, "web", 2, None), line(None, "b", at(8), 8, "web", 2, None), line(None, "b", at(7), None, "app", 4, None),
        line(3, "c", None, 7, "web", 1, 2), line(4, "a", at(1), 7, "web", 0, 1), line(5, None, at(1), 7, "web", 9, 1), line(6, "a", at(1), 7, "web", None, 1),
    ], SCHEMAS["ticket_orders"])
    found = user_profiles({
        "ticket_orders": orders, "shows": spark.createDataFrame([(7, "n", None, "play", None, 1, None)], SCHEMAS["shows"]),
        "ticket_cities": spark.createDataFrame([(1, "c", 1)], SCHEMAS["ticket_cities"]), "ticket_regions": spark.createDataFrame([(1, "r")], SCHEMAS["ticket_regions"])})
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", 2, 2, 13, day, day, "app", "play", "r", True), ("b", 0, None, 6, day, day, "app", None, None, False),
        ("c", 1, 2, 1, day, day, "web", "play", "r", False)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*order_id", plan)) == 1
