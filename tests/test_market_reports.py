"""Price model, survival, price moves and audience against independent calculations on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ledgerlens.plans.game import price_moves
from ledgerlens.plans.realty import price_model, survival
from ledgerlens.plans.tickets import audience, audience_error, write_daily_audience

FLAT = "city string, last_price double, total_area double, rooms int, floor int"


def test_price_model_equals_least_squares_with_city_columns(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.uniform(20, 90, 300), rng.integers(0, 5, 300), rng.integers(1, 20, 300)])
    city = rng.integers(3, size=300)
    price = np.exp(10 + city + x @ [0.02, 0.1, -0.01] + rng.normal(0, 0.2, 300))
    rows = [(f"c{c}", float(p), float(a), int(r), int(f)) for c, p, (a, r, f) in zip(city, price, x)]
    odd = [("c0", None, 30.0, 1, 1), ("c1", float("nan"), 30.0, 1, 1), ("c1", 0.0, 30.0, 1, 1), ("c9", 5.0, None, 1, 1)]
    got = {r["term"]: (r["coefficient"], r["std_error"]) for r in price_model(spark.createDataFrame(rows + odd, FLAT)).collect()}
    design = np.column_stack([x, city[:, None] == np.arange(3)])
    fit, residual, *_ = np.linalg.lstsq(design, np.log(price), rcond=None)
    errors = np.sqrt(residual / (300 - 6) * np.diag(np.linalg.inv(design.T @ design)))
    assert list(got) and set(got) == {"total_area", "rooms", "floor", "c0", "c1", "c2"}
    for term, coefficient, error in zip(["total_area", "rooms", "floor", "c0", "c1", "c2"], fit, errors):
        assert got[term] == pytest.approx((coefficient, error), rel=1e-7)


def test_price_model_without_a_unique_fit(spark):
    same = [("a", 100.0, 30.0, 1, f) for f in range(9)]
    assert [tuple(r)[1:] for r in price_model(spark.createDataFrame(same, FLAT)).collect()] == [(None, None)] * 4
    assert price_model(spark.createDataFrame([], FLAT)).count() == 0
    exact = [("a", 1.0, 1.0, 0, 0), ("a", 2.0, 0.0, 1, 0), ("a", 3.0, 0.0, 0, 1), ("a", 4.0, 0.0, 0, 0)]
    got = price_model(spark.createDataFrame(exact, FLAT)).collect()
    assert all(r["std_error"] is None and r["coefficient"] is not None for r in got)


def test_survival_counts_open_listings_for_the_days_they_were_seen(spark):
    day = lambda n: dt.date(2016, 1, 1) + dt.timedelta(n)
    rows = [("core", day(0), 10.0), ("core", day(1), 10.0), ("core", day(0), 2.5), ("core", day(95), None),
            ("core", day(80), None), ("core", day(3), 0.0), ("core", day(3), -1.0), ("towns", day(5), 7.0)]
    pop = spark.createDataFrame(rows, "region string, first_day_exposition date, days_exposition double")
    latest = spark.createDataFrame([(day(100),)], "first_day_exposition date")
    got = sorted(tuple(r) for r in survival(pop, latest).collect())
    assert got == [("core", 2.5, 5, 1, 0.8), ("core", 10.0, 3, 2, pytest.approx(0.8 / 3)), ("towns", 7.0, 1, 1, 0.0)]


def test_price_moves_across_days_and_at_the_same_moment(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    rows = [(1, 5, at(1, 1), 10.0), (1, 5, at(1, 1), 10.0), (2, 5, at(1, 1), 20.0), (3, 5, at(4, 2), 30.0), (4, 5, at(4, 3), 15.0),
            (5, 5, at(4, 3), 0.0), (6, 5, at(4, 4), float("nan")), (7, 6, at(4, 3), 1.0), (8, 5, at(9, 1), None)]
    df = spark.createDataFrame(rows, "transaction_id bigint, item_code bigint, purchased_at timestamp_ntz, amount double")
    got = sorted((r["transaction_id"], r["previous_at"], r["previous_amount"], r["change_pct"]) for r in price_moves(df).collect())
    assert got == [(1, None, None, None), (2, None, None, None), (3, at(1, 1), 15.0, 100.0), (4, at(4, 2), 30.0, -50.0), (7, None, None, None)]


def test_audience_merges_days_within_five_percent(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(f"u{int(u)}", dt.date(2024, 6, 1) + dt.timedelta(int(d))) for u, d in zip(rng.integers(20_000, size=60_000), rng.integers(45, size=60_000))]
    orders = spark.createDataFrame(rows + rows[:50] + [(None, rows[0][1]), ("x", None)], "user_id string, created_dt_msk date")
    got = audience(write_daily_audience(orders, str(tmp_path / "days")))
    found = {(r["period"], r["start"]): r["users"] for r in got.collect()}
    want = {}
    for user, day in rows:
        monday = day - dt.timedelta(day.weekday())
        for key in (("day", day), ("week", monday), ("month", day.replace(day=1)), ("all", min(d for _, d in rows[:2000]))):
            want.setdefault(key, set()).add(user)
    assert found.keys() == want.keys()
    assert all(abs(found[k] / len(want[k]) - 1) <= 0.05 for k in want)
    largest = audience_error(orders, got).first()["largest_error"]
    assert largest == pytest.approx(max(abs(found[k] / len(want[k]) - 1) for k in want))
