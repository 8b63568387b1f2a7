"""Hand-written expectations for odd text, empty tables, bin edges and time zones."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.columns import parse_number
from ledgerlens.operators.profile import null_profile
from ledgerlens.operators.quantiles import exact_quantiles, histogram
from ledgerlens.operators.timeseries import activity_distribution
from ledgerlens.plans import tickets
from ledgerlens.plans.food import hours_pattern, seat_outliers
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming import lateness_for
from ledgerlens.streaming.revenue import daily_region_revenue


def test_only_plain_decimals_are_numbers(spark):
    given = {"12": 12.0, " 4.5 ": 4.5, "-3": -3.0, "1e2": 100.0, ".5": 0.5, "12d": None, "1.5f": None, "Infinity": None, "NaN": None, "": None, None: None}
    rows = spark.createDataFrame([(k,) for k in given], "t string").select("t", parse_number("t").alias("v")).collect()
    assert {r.t: r.v for r in rows} == given


def test_reports_over_empty_tables(spark):
    empty = spark.createDataFrame([], "seats double, user string, event long")
    assert sorted(tuple(r) for r in null_profile(empty).collect()) == [("event", 0, None), ("seats", 0, None), ("user", 0, None)]
    assert [tuple(r) for r in seat_outliers(empty).collect()] == [(None, None, 0, None)]


def test_activity_without_any_event_id(spark):
    rows = spark.createDataFrame([("a", None), ("b", None)], "user string, event long")
    assert [tuple(r) for r in activity_distribution(rows, "user", "event").collect()] == [(0, 2, 0, None)]


def test_a_value_on_an_edge_belongs_to_the_bin_above(spark):
    values = spark.range(56).select(F.col("id").cast("double").alias("v"))
    for r in histogram(values, "v", 50).collect():
        inside = [x for x in range(56) if r.lo <= x and (x < r.hi or r.bin == 49)]
        assert r["count"] == len(inside), r


def test_building_a_quantile_starts_no_job(spark):
    tracker, group = spark.sparkContext.statusTracker(), "building-quantiles"
    spark.sparkContext.setJobGroup(group, group)
    try:
        exact_quantiles(spark.range(100), "id", [0.5])
        assert not tracker.getJobIdsForGroup(group)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_days_do_not_depend_on_the_time_zone(spark):
    orders = spark.createDataFrame([(1, datetime.datetime(2024, 7, 1, 23, 30), 7, 2, Decimal("5.00"))],
                                   "order_id long, created_ts_msk timestamp_ntz, event_id long, tickets_count int, revenue decimal(18,2)")
    lookup = spark.createDataFrame([(7, "north")], "event_id long, region_name string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/Moscow", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r.day for r in daily_region_revenue(orders, lookup).collect()] == [datetime.date(2024, 7, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_the_default_watermark_keeps_every_past_row(spark):
    lags = spark.createDataFrame([(0, 99.95), (40, 100.0)], "lag_days long, cumulative_pct double")
    assert lateness_for(lags) == "41 days"


def test_hours_patterns(spark):
    given = {
        "Ежедневно,\u00a0 круглосуточно": "round the clock", "пн-вс круглосуточно": "daily", "ежедневно, 10:00–22:00": "daily",
        "пн-пт 9:00–18:00; сб,вс 10:00–16:00": "daily", "пн-пт 9:00–18:00 ;сб,вс выходной": "weekdays only",
        "пн,ср,пт 9:00–18:00": "weekdays only", "вт-вс 9:00–18:00": "other", "сб-пн 9:00–18:00": "other",
        "уточняйте по телефону": "unknown", "временно закрыто": "unknown", "пн-пт 9:00–18:00; по звонку": "unknown",
        "пя-пт 9:00–18:00": "unknown", " ": "unknown", "": "unknown", None: "unknown"}
    rows = spark.createDataFrame([(k,) for k in given], "t string").select("t", hours_pattern(F.col("t")).alias("p")).collect()
    assert {r.t: r.p for r in rows} == given


def test_order_mart_quarantines_implausible_lines(spark, tmp_path):
    """Made-up order lines: a sound one delivered twice, three that break rules and one of an unknown show."""
    def line(order, event, revenue, tickets, total):
        return (order, "u", None, None, event, None, None, "rub", "mobile", revenue, "s", tickets, total)

    money = [None if x is None else Decimal(x) for x in (None, 0, 5, 9)]
    orders = [line(1, 1, money[2], 1, money[3]), line(1, 1, money[2], 1, money[3]), line(2, 1, money[3], 0, money[2]),
              line(3, 1, money[1], 2, money[1]), line(4, 1, money[0], 1, money[3]), line(5, 7, money[2], None, money[0])]
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    t = {"ticket_orders": frame("ticket_orders", orders), "shows": frame("shows", [(1, "show", None, " Концерт\u00a0", None, 3, None)]),
         "ticket_cities": frame("ticket_cities", [(3, "city", 4)]), "ticket_regions": frame("ticket_regions", [(4, "region")])}
    clean, broken = tickets.write_order_mart(t, str(tmp_path / "mart"))
    assert sorted((r.order_id, r.event_type, r.region_name) for r in clean.collect()) == [(1, "концерт", "region"), (5, None, None)]
    assert {r.order_id: r.broken_rules for r in broken.collect()} == {
        2: ["revenue_gt_total", "invalid_tickets"], 3: ["free_orders_with_tickets"], 4: ["null_revenue_but_total_exists"]}


def test_the_ticket_study_holds_all_its_reports(spark, sf0001):
    rows = tickets.tickets_study(spark, sf0001).collect()
    assert len({r.report for r in rows}) == 40
    assert [r.row_json for r in rows if r.report == "row_counts"][0]
