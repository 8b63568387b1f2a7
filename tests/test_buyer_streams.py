"""Sessions and lapsed buyers from a feed equal those of the closed table."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from ledgerlens.plans.tickets import audience_error, one_time_buyers, sessions
from ledgerlens.sources.tables import SCHEMAS, read_table
from ledgerlens.streaming import lapsed_buyers, order_stream, user_sessions


def feed_of(spark, orders, folder):
    """The rows in three files, in the order they stand in the table."""
    rows = orders.withColumn("_part", F.floor(F.col("_metadata.row_index") * 3 / orders.count()).cast("int")).cache()
    for i in range(3):
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return f"{folder}/*"


def run(stream, name, mode, folder):
    query = (stream.writeStream.format("memory").queryName(name).outputMode(mode)
             .option("checkpointLocation", str(folder)).trigger(availableNow=True).start())
    query.awaitTermination(400)
    return rows_of(stream.sparkSession.table(name).toPandas())


def order(spark, *rows):
    """Order rows made up for the test: order, user, time, event, revenue."""
    full = [(o, u, None, at, e, None, None, None, None, Decimal(r), None, 1, None) for o, u, at, e, r in rows]
    return spark.createDataFrame(full, SCHEMAS["ticket_orders"])


def test_sessions(spark, sf0001, tmp_path):
    orders = read_table(spark, sf0001, "ticket_orders")
    feed = feed_of(spark, orders, tmp_path / "feed")
    got = run(user_sessions(order_stream(spark, feed, 1)), "sessions", "complete", tmp_path / "ckpt")
    assert_same_rows(got, rows_of(sessions(orders).toPandas()))


def test_a_gap_of_exactly_half_an_hour_opens_a_session(spark, tmp_path):
    start = dt.datetime(2024, 6, 1, 12, 10)
    times = [start, start + dt.timedelta(minutes=30, microseconds=-1), start + dt.timedelta(minutes=60, microseconds=-1)]
    orders = order(spark, *[(i, "u", at, 1, 5) for i, at in enumerate(times)])
    orders.coalesce(1).write.parquet(str(tmp_path / "feed"))
    want = [(r.first_ts, r.last_ts, r.orders) for r in sessions(orders).orderBy("first_ts").collect()]
    assert want == [(times[0], times[1], 2), (times[2], times[2], 1)]
    got = run(user_sessions(order_stream(spark, str(tmp_path / "feed"))), "gap", "complete", tmp_path / "ckpt")
    assert_same_rows(got, rows_of(sessions(orders).toPandas()))


def test_an_order_counts_once_in_each_session_that_it_has_rows_in(spark):
    start = dt.datetime(2024, 6, 1, 12, 10)
    # minutes and orders made up for the test: 1 is in three slots of one session and in a later one, 2 comes twice
    rows = [(0, 1), (25, 1), (25, 2), (25, 2), (50, 1), (51, None), (51, None), (52, 3), (90, 1), (95, 1), (200, None)]
    orders = order(spark, *[(o, "u", start + dt.timedelta(minutes=m), 1, 5) for m, o in rows])
    got = sessions(orders).orderBy("first_ts").collect()
    assert [((r.first_ts - start).seconds // 60, (r.last_ts - start).seconds // 60, r.orders, r.tickets, r.revenue) for r in got] == [
        (0, 52, 3, 6, 30), (90, 95, 1, 2, 10), (200, 200, 0, 1, 5)]


def test_lapsed_buyers(spark, sf0001, tmp_path):
    orders = read_table(spark, sf0001, "ticket_orders")
    feed = feed_of(spark, orders, tmp_path / "feed")
    # one much later order moves the watermark past every user's time, two more let the timers run
    late = dt.datetime(2025, 6, 1)
    for i in range(2):
        order(spark, (i, "last", late + dt.timedelta(days=i), 1, 5)).coalesce(1).write.parquet(f"{tmp_path}/feed/zlast{i}")
    got = run(lapsed_buyers(order_stream(spark, feed, 1)), "lapsed", "append", tmp_path / "ckpt")
    want = one_time_buyers(orders.unionByName(order(spark, (0, "last", late, 1, 5))))
    assert len(got) > 10
    assert_same_rows(got, rows_of(want.toPandas()))


def test_sessions_send_order_lines_once_before_they_count_orders(spark, sf0001):
    found = sessions(read_table(spark, sf0001, "ticket_orders"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*order_id", plan)) == 1


def test_audience_error_is_the_largest_against_exact_counts(spark):
    rng, first = random.Random(5), dt.date(2024, 1, 29)
    rows = [(rng.choice([None, *"abcdefgh"]), rng.choice([None, *(first + dt.timedelta(n) for n in range(0, 40, 3))])) for _ in range(90)]
    users = defaultdict(set)
    for user, day in rows:
        if user and day:
            for key in (("day", day), ("week", day - dt.timedelta(day.weekday())), ("month", day.replace(day=1)), ("all", first)):
                users[key].add(user)
    orders = spark.createDataFrame(rows, "user_id string, created_dt_msk date")
    assert min(day for user, day in rows if user and day) == first
    for wrong in users:
        estimated = spark.createDataFrame([(*key, len(found) * (1.5 if key == wrong else 1.0)) for key, found in users.items()],
                                          "period string, start date, users double")
        error = audience_error(orders, estimated)
        assert error.first()[0] == 0.5
    assert "count(distinct" not in error._jdf.queryExecution().optimizedPlan().toString()
