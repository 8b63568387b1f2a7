"""Calendar trends and user activity: measures by period, running totals,
first appearance, activity distribution and open/close flows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_start, pct, weekday_name, weekday_number
from ledgerlens.operators.shares import with_totals


def period_key(time: str | Column, grain: str) -> list[Column]:
    """Grouping columns for a calendar grain: month, weekday or hour."""
    t = F.col(time) if isinstance(time, str) else time
    if grain == "month":
        return [month_start(t).alias("month")]
    if grain == "weekday":
        return [weekday_number(t).alias("day_number"), weekday_name(t).alias("day_name")]
    if grain == "hour":
        return [F.hour(t).cast("int").alias("hour")]
    raise ValueError(f"unknown grain {grain!r}")


def by_period(df: DataFrame, time: str, grain: str, measures: Sequence[Column],
              running: Mapping[str, str] | None = None) -> DataFrame:
    """Aggregate ``measures`` per calendar period of a non-NULL ``time``.

    Periods without rows are absent.  ``running`` maps measure -> output
    column for a running total in period order; the window runs over the
    grouped periods (few rows), never over raw rows.
    """
    keys = period_key(time, grain)
    out = df.where(F.col(time).isNotNull()).groupBy(*keys).agg(*measures)
    first = _key_name(grain)
    if running:
        w = Window.orderBy(first).rowsBetween(Window.unboundedPreceding, 0)
        for m, name in running.items():
            out = out.withColumn(name, F.sum(m).over(w))
    return out.orderBy(first)


def first_seen(df: DataFrame, entity: str, time: str, grain: str = "month",
               count_col: str = "new_entities") -> DataFrame:
    """Entities counted by the period of their first appearance.

    NULL entities are ignored.  An entity whose every time is NULL has a
    NULL first period and is counted in a NULL row.
    """
    firsts = (df.where(F.col(entity).isNotNull()).groupBy(entity)
              .agg(F.min(time).alias("_first")))
    key = period_key("_first", grain)[0]
    return (firsts.groupBy(key).agg(F.count("*").alias(count_col))
            .orderBy(F.col(_key_name(grain)).asc_nulls_last()))


def _key_name(grain: str) -> str:
    return {"month": "month", "weekday": "day_number", "hour": "hour"}[grain]


def activity_distribution(df: DataFrame, entity: str, event: str,
                          n_col: str = "events_per_entity", entities_col: str = "entities",
                          events_col: str = "events", share_col: str = "share_pct") -> DataFrame:
    """Entities grouped by their number of distinct events.

    Per entity (a NULL entity is one group), n = distinct non-NULL events.
    Per n: entities with that n (the NULL group is not an entity), the sum
    of n, and that sum's share of the sum over all n.  The distinct count
    is a two-level aggregate, so a very active entity is split across tasks.
    """
    per_entity = df.groupBy(entity).agg(F.count_distinct(F.col(event)).alias(n_col))
    per_n = per_entity.groupBy(n_col).agg(
        F.count(F.col(entity)).alias(entities_col),
        F.sum(n_col).alias(events_col))
    out = with_totals(per_n, [events_col])
    return (out.withColumn(share_col, pct(events_col, "_total_" + events_col))
            .drop("_total_" + events_col))


def open_close_flow(df: DataFrame, keys: Sequence[str], start: str, days: str,
                    measures: Sequence[Column] = ()) -> DataFrame:
    """Openings against closings per key and calendar month.

    A row opens in the month of ``start`` and, when ``days`` > 0, closes in
    the month of ``start + days`` (fractional days count).  Returns one row
    per (keys, year, month) with an opening or a closing: ``opened`` and
    ``closed`` counts (0 when absent) and ``measures`` over that month's
    openings (NULL when there are none).
    """
    keys = list(keys)
    opened = (df.groupBy(*keys, F.year(start).alias("year"), F.month(start).alias("month"))
              .agg(F.count("*").alias("opened"), *measures))
    # start is a date at midnight, so adding a fractional day count lands on
    # the date of its whole part
    end = F.date_add(F.col(start), F.floor(F.col(days)).cast("int"))
    closed = (df.where(F.col(days) > 0).select(*keys, end.alias("_end"))
              .groupBy(*keys, F.year("_end").alias("year"), F.month("_end").alias("month"))
              .agg(F.count("*").alias("closed")))
    flow = opened.join(closed, keys + ["year", "month"], "full")
    return (flow.withColumn("opened", F.coalesce(F.col("opened"), F.lit(0)).cast("bigint"))
            .withColumn("closed", F.coalesce(F.col("closed"), F.lit(0)).cast("bigint")))


# Rows per arrival chunk: the largest number of rows one window task holds
# when the running maximum is taken within a chunk.
ARRIVAL_CHUNK_ROWS = 1 << 20


def arrival_lag(df: DataFrame, time: str, order: Sequence[str] = ("_file", "_row"),
                chunk_rows: int = ARRIVAL_CHUNK_ROWS, lag_col: str = "lag_seconds") -> DataFrame:
    """How far each row's ``time`` lies behind the latest earlier arrival.

    Arrival order is ``order``: a file path and a 0-based row index within
    that file (see ``read_table_in_order``).  For every row with a non-NULL
    ``time`` the result carries ``time`` and ``lag_col``: the seconds by
    which ``time`` precedes the greatest ``time`` of all rows that arrived
    before it, or 0 when the row is in time (and for the first row).

    The running maximum is distributed: rows are cut into chunks of
    ``chunk_rows`` consecutive arrivals; each chunk's maximum is one row, a
    prefix maximum over the chunk table (one row per chunk, ordered in one
    task) gives the maximum before each chunk, and the maximum within a
    chunk is a window bounded by ``chunk_rows``.  The join back and the
    window share one shuffle on the chunk key.
    """
    file_col, row_col = order
    t = F.col(time)
    rows = df.where(t.isNotNull()).select(
        F.col(file_col).alias("_f"), F.floor(F.col(row_col) / F.lit(chunk_rows)).alias("_c"),
        F.col(row_col).alias("_r"), t.alias(time))
    chunks = rows.groupBy("_f", "_c").agg(F.max(time).alias("_cmax"))
    before = Window.orderBy("_f", "_c").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_f", "_c", F.max("_cmax").over(before).alias("_before_chunk"))
    within = (Window.partitionBy("_f", "_c").orderBy("_r")
              .rowsBetween(Window.unboundedPreceding, -1))
    prior = F.greatest(F.col("_before_chunk"), F.max(time).over(within))
    lag = F.timestamp_diff("MICROSECOND", t, prior) / F.lit(1_000_000.0)
    return (rows.join(chunks, ["_f", "_c"])
            .select(t, F.coalesce(F.greatest(lag, F.lit(0.0)), F.lit(0.0)).alias(lag_col)))


def cohort_activity(df: DataFrame, entity: str, time: str, count_col: str = "entities",
                    cohort_col: str = "cohort_month", offset_col: str = "month_offset") -> DataFrame:
    """Monthly cohorts: entities active in each month after their first month.

    An entity belongs to the cohort of the calendar month of its first
    non-NULL ``time``; it is active in a month when it has a row in it.  Per
    cohort and month offset (0 is the first month): active entities, the
    cohort's size and the share of the cohort still active.  Rows with a
    NULL entity or time are left out.

    Activity is first reduced to distinct (entity, month) pairs, a partial
    aggregate; the first month per entity joins back on the entity, where
    each side has at most one row per entity and month, so a very active
    entity is no hot key.  Cohort sizes are a window over the grouped
    (cohort, offset) rows, whose number is bounded by the months squared.
    """
    active = (df.where(F.col(entity).isNotNull() & F.col(time).isNotNull())
              .select(entity, month_start(time).alias("_m")).distinct())
    firsts = active.groupBy(entity).agg(F.min("_m").alias(cohort_col))
    offset = F.months_between(F.col("_m"), F.col(cohort_col)).cast("int")
    g = (active.join(firsts, entity)
         .groupBy(cohort_col, offset.alias(offset_col)).agg(F.count("*").alias(count_col)))
    size = F.max(F.when(F.col(offset_col) == 0, F.col(count_col))).over(
        Window.partitionBy(cohort_col))
    return (g.withColumn("cohort_size", size)
            .withColumn("retention_pct", F.lit(100.0) * F.col(count_col) / F.col("cohort_size"))
            .select(cohort_col, offset_col, F.col(count_col).cast("bigint"),
                    F.col("cohort_size").cast("bigint"), "retention_pct")
            .orderBy(cohort_col, offset_col))
