"""Purchase sessions and lapsed first-time buyers, kept up to date as orders arrive.

Both take the order feed of ``order_stream`` and find what ``plans.tickets``
finds over the closed table (``sessions``, ``one_time_buyers``).  Rows may come
late by up to ``lateness``; a result is given once the watermark has passed it,
and is then final.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.plans.tickets import MONEY_SUM, known_purchases
from ledgerlens.streaming.revenue import LATENESS


def _timed(orders: DataFrame, lateness: str) -> DataFrame:
    """Known purchases with the wall-clock time, read as UTC, as event time."""
    return (known_purchases(orders)
            .withColumn("event_time", F.concat(F.col("created_ts_msk").cast("string"), F.lit("Z")).cast("timestamp"))
            .withWatermark("event_time", lateness))


def user_sessions(orders: DataFrame, gap_minutes: int = 30, lateness: str = LATENESS) -> DataFrame:
    """Purchase sessions of each user; whole-row copies within ``lateness`` count once."""
    # Spark joins a row that comes exactly at the end of a session's gap
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"
    return (_timed(orders, lateness).dropDuplicatesWithinWatermark()
            .groupBy("user_id", F.session_window("event_time", gap))
            .agg(F.min("created_ts_msk").alias("first_ts"), F.max("created_ts_msk").alias("last_ts"),
                 F.size(F.collect_set("order_id")).cast("long").alias("orders"), F.sum("tickets_count").alias("tickets"),
                 F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
            .drop("session_window"))


ROW = ["at", "no_order", "order_id", "no_event", "event_id", "cents"]


def lapsed_buyers(orders: DataFrame, days: int = 30, lateness: str = LATENESS) -> DataFrame:
    """Name users ``days`` after their first paid order if no other order followed.

    A timer per user reports them without a further row of theirs.  The state
    holds the first row and the two earliest orders, then only that the user is
    done, however many rows follow.
    """
    rows = _timed(orders, lateness).select(
        "user_id", "event_time", F.unix_micros("event_time").alias("at"),
        *[x for c in ("order_id", "event_id") for x in (F.col(c).isNull().cast("long").alias(f"no_{c[:5]}"), F.coalesce(c, F.lit(0)).alias(c))],
        (F.col("revenue") * 100).cast("long").alias("cents"))
    found = rows.groupBy("user_id").applyInPandasWithState(
        _watch(days * 86_400_000_000), "user_id string, " + ", ".join(f"{c} long" for c in ROW), "state string",
        "append", GroupStateTimeout.EventTimeTimeout)
    first_ts = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST(at * 0.000001BD AS decimal(18, 6)))")
    return found.select(
        "user_id", F.when(F.col("no_order") == 0, F.col("order_id")).alias("order_id"),
        F.when(F.col("no_event") == 0, F.col("event_id")).alias("event_id"),
        (F.col("cents") * F.expr("0.01BD")).cast("decimal(18,2)").alias("revenue"), first_ts.alias("first_ts"),
        (first_ts + F.make_dt_interval(days=F.lit(days))).alias("due_ts"))


def _watch(wait: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, orders = json.loads(state.get[0]) if state.exists else (None, [])
        done = state.exists and first is None
        for batch in batches:
            if done:
                continue
            rows = batch[ROW].values.tolist()
            first = min(rows + ([first] if first else []))
            earliest = {order: at for order, at in sorted(orders, key=lambda o: -o[1])}
            for at, no_order, order, *_ in rows:
                if not no_order:
                    earliest[order] = min(at, earliest.get(order, at))
            orders = sorted(earliest.items(), key=lambda o: o[1])[:2]
        if done:
            return
        due, now = first[0] + wait, state.getCurrentWatermarkMs()
        if not state.hasTimedOut and due // 1000 >= now:
            state.update((json.dumps([first, orders]),))
            state.setTimeoutTimestamp(max(due // 1000, now + 1))
            return
        state.update((json.dumps([None, []]),))
        if not any(at <= due and (first[1] or order != first[2]) for order, at in orders):
            yield pd.DataFrame([[key[0], *first]], columns=["user_id", *ROW])
    return step
