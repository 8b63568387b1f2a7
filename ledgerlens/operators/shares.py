"""Shares, rates, reach, rare groups, top-k and metric tables.

Group shares divide by the sum over the grouped rows.  That total is a
window sum over the already grouped result (one row per group), so the
plan that produced the groups is evaluated once: a separate total
aggregate would be a second copy of that plan which column pruning makes
different, so Spark could not reuse its shuffle and would scan the input
twice.  Without ``within`` the window gathers the group rows -- never the
input rows -- in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import pct
from ledgerlens.session import materialize


def with_totals(grouped: DataFrame, measures: Sequence[str], within: Sequence[str] = (),
                prefix: str = "_total_") -> DataFrame:
    """Attach the sum of each measure over all groups (or within ``within``)."""
    w = Window.partitionBy(*within)
    return grouped.select("*", *[F.sum(m).over(w).alias(prefix + m) for m in measures])


def share(grouped: DataFrame, measures: Mapping[str, str], within: Sequence[str] = ()) -> DataFrame:
    """Add ``100 * measure / total`` columns to an already grouped frame.

    ``measures`` maps measure column -> output share column.  The total is
    the sum over all rows of ``grouped`` (or over rows sharing ``within``).
    NULL when the total is 0 or NULL.
    """
    out = with_totals(grouped, list(measures), within)
    for m, name in measures.items():
        out = out.withColumn(name, pct(F.col(m), F.col("_total_" + m)))
    return out.drop(*["_total_" + m for m in measures])


def flag_rate(df: DataFrame, flag: Column, by: Sequence[str | Column] = (),
              count_col: str = "total", flagged_col: str = "flagged",
              pct_col: str = "pct") -> DataFrame:
    """Rows, flagged rows and their percentage, overall or per group.

    A NULL flag counts in the total but not as flagged.
    """
    return df.groupBy(*by).agg(
        F.count("*").alias(count_col),
        F.count_if(F.coalesce(flag, F.lit(False))).alias(flagged_col),
    ).withColumn(pct_col, pct(F.col(flagged_col), F.col(count_col)))


def reach(df: DataFrame, item: str, actor: str, count_col: str = "events",
          actors_col: str = "actors") -> DataFrame:
    """Per item: events and their share of all events; distinct actors and
    their share of all distinct actors (a global distinct count, not a sum
    of per-item counts).

    One read: a rollup over ``item`` yields the per-item rows and the grand
    total row (told apart from a NULL item by its grouping id) from the same
    aggregate.  The grouped rows are written once, and the total row is
    broadcast back to the items, so no task gathers all of them.
    """
    g = materialize(df.rollup(item).agg(F.count("*").alias(count_col),
                            F.count_distinct(F.col(actor)).alias(actors_col),
                            F.grouping_id().alias("_gid")))
    total = g.where("_gid = 1").select(F.col(count_col).alias("_all_events"), F.col(actors_col).alias("_all_actors"))
    return (g.where("_gid = 0").drop("_gid").crossJoin(F.broadcast(total))
            .withColumn(count_col + "_pct", pct(F.col(count_col), F.col("_all_events")))
            .withColumn(actors_col + "_pct", pct(F.col(actors_col), F.col("_all_actors")))
            .drop("_all_events", "_all_actors"))


def rare_groups(grouped: DataFrame, measure: str, below: float,
                tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """Groups whose measure is under a threshold, smallest first, ties in
    ``tie_break`` order."""
    return grouped.where(F.col(measure) < below).orderBy(F.col(measure).asc(), *tie_break)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (a bounded top-k, merged per task)."""
    return df.orderBy(*order).limit(k)


def top_groups(df: DataFrame, by: Sequence[str | Column], measures: Sequence[Column],
               order: Sequence[Column], k: int) -> DataFrame:
    """The ``k`` first groups by ``order`` with their ``measures``.

    The aggregate is partial before its shuffle and the top-k is merged per
    task, so neither a hot group nor the number of groups gathers in one
    place.  ``order`` should end with the group key so ties are stable.
    """
    return top_k(df.groupBy(*by).agg(*measures), order, k)


def metric_table(row: DataFrame, metrics: Sequence[str], metric_col: str = "metric",
                 value_col: str = "value", value_type: str = "double") -> DataFrame:
    """Reshape a one-row frame of figures into ``(metric, value)`` rows."""
    cells = [F.struct(F.lit(m).alias(metric_col), F.col(m).cast(value_type).alias(value_col))
             for m in metrics]
    return row.select(F.explode(F.array(*cells)).alias("_kv")).select("_kv.*")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
