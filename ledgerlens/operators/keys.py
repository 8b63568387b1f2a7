"""Joins on grouping keys where a NULL key is a group like any other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Join two frames on ``keys`` with NULL equal to NULL.

    Grouped results keep a NULL group (SQL ``GROUP BY`` semantics), so
    attaching per-group figures back must match NULL to NULL; a plain
    equi-join would silently drop that group.  ``<=>`` stays an equi-join
    key for Spark's planner (hash or sort-merge, never a nested loop).
    The result carries the left side's key columns.  With no keys, this is a
    cross join (callers use it for one-row tables).
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right)
    renamed = {k: f"__rk_{k}" for k in keys}
    r = right
    for k, nk in renamed.items():
        r = r.withColumnRenamed(k, nk)
    cond = None
    for k, nk in renamed.items():
        c = F.col(k).eqNullSafe(F.col(nk))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*renamed.values())
