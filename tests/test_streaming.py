"""The streaming region report equals its batch form over the same rows, and
its watermark delay can be read from the late-arrival profile."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from ledgerlens.plans.tickets import late_arrivals
from ledgerlens.sources.tables import read_table, read_table_in_order
from ledgerlens.streaming import (
    by_region, daily_region_revenue, daily_show_revenue, lateness_for, order_stream, read_daily_region_revenue,
    region_lookup, start_daily_show_revenue,
)


def test_stream_matches_batch(spark, sf0001, tmp_path):
    orders = read_table(spark, sf0001, "ticket_orders").withColumn(
        "_pos", F.col("_metadata.row_index"))
    feed = str(tmp_path / "feed")
    # three files of consecutive rows, in the order the rows arrived, so the
    # stream sees several micro-batches of a roughly time-ordered feed
    n = orders.count()
    for i in range(3):
        part = orders.where((F.col("_pos") >= i * n // 3) & (F.col("_pos") < (i + 1) * n // 3))
        part.drop("_pos").coalesce(1).write.parquet(f"{feed}/part{i}")
    lookup = region_lookup(spark, sf0001)

    stream = daily_show_revenue(order_stream(spark, f"{feed}/*", files_per_batch=1))
    q = (stream.writeStream.format("memory").queryName("daily_revenue").outputMode("complete")
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = by_region(spark.table("daily_revenue"), lookup)

    want = daily_region_revenue(spark.read.parquet(f"{feed}/*"), lookup)
    assert got.count() > 0
    assert_same_rows(rows_of(got.toPandas()), rows_of(want.toPandas()))


def test_whole_row_copies_count_once(spark, sf0001):
    orders = read_table(spark, sf0001, "ticket_orders").where(F.col("revenue") > 0)
    lookup = region_lookup(spark, sf0001)
    doubled = orders.unionByName(orders)
    a = daily_region_revenue(orders, lookup).agg(F.sum("order_rows")).first()[0]
    b = daily_region_revenue(doubled, lookup).agg(F.sum("order_rows")).first()[0]
    assert a == b


def test_closed_days_are_final_and_count_shows_added_later(spark, sf0001, tmp_path):
    feed, out, tables = (str(tmp_path / name) for name in ("feed", "out", "tables"))
    orders = read_table(spark, sf0001, "ticket_orders")
    orders.coalesce(1).write.parquet(feed)
    for name in ("ticket_cities", "ticket_regions"):
        read_table(spark, sf0001, name).write.parquet(f"{tables}/{name}.parquet")
    shows = read_table(spark, sf0001, "shows")
    shows.where("event_id % 2 = 0").write.parquet(f"{tables}/shows.parquet")
    start_daily_show_revenue(spark, feed, out, str(tmp_path / "ckpt"), once=True).awaitTermination(300)
    before = rows_of(read_daily_region_revenue(spark, out, tables).toPandas())

    shows.where("event_id % 2 != 0").write.mode("append").parquet(f"{tables}/shows.parquet")
    got = read_daily_region_revenue(spark, out, tables)
    closed = [r[0] for r in spark.read.parquet(out).select("day").distinct().collect()]
    want = daily_region_revenue(orders, region_lookup(spark, sf0001)).where(F.col("day").isin(closed))
    assert closed and rows_of(got.toPandas()) != before
    assert_same_rows(rows_of(got.toPandas()), rows_of(want.toPandas()))


def test_lateness_is_read_from_the_late_arrival_profile(spark, sf0001):
    profile = late_arrivals(read_table_in_order(spark, sf0001, "ticket_orders"))
    rows = profile.collect()
    days = int(lateness_for(profile, keep_pct=100.0, margin_days=0).split()[0])
    assert days == max(r.lag_days for r in rows)
    assert lateness_for(profile, keep_pct=0.0, margin_days=2) == f"{rows[0].lag_days + 2} days"
    with pytest.raises(ValueError):
        lateness_for(profile.limit(0))
