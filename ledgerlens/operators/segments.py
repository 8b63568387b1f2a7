"""A segment against the rest: count, mean and exact median side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.keys import join_on_keys
from ledgerlens.operators.quantiles import exact_quantiles


def compare_segments(df: DataFrame, segment: str | Column, value: str | Column,
                     segments: Sequence[str], by: Sequence[str] = (), min_count: int = 1,
                     method: str = "distributed") -> DataFrame:
    """Count, mean and exact median of ``value`` per segment, one column set
    per segment, optionally within ``by`` groups.

    Rows with a NULL value are ignored.  A (group, segment) cell with fewer
    than ``min_count`` values is left NULL; a group with no cell left is
    absent.  Columns: ``by``, then ``<s>_count``, ``<s>_mean`` and
    ``<s>_median`` for each segment ``s``; with exactly two segments also
    ``gap`` (first mean minus second) and ``uplift_pct`` (the gap as a
    percentage of the second mean).  Without ``by`` there is always one row.

    Cells are one partial aggregate plus the exact median (``method`` as in
    ``exact_quantiles``); turning cells into columns is a second aggregate
    over at most groups x segments rows.
    """
    by = list(by)
    seg = F.col(segment) if isinstance(segment, str) else segment
    val = F.col(value) if isinstance(value, str) else value
    src = (df.select(*by, seg.alias("_seg"), val.cast("double").alias("_v"))
           .where(F.col("_v").isNotNull()))
    keys = by + ["_seg"]
    stats = src.groupBy(*keys).agg(F.count("*").alias("_n"), F.avg("_v").alias("_mean"))
    med = exact_quantiles(src, "_v", [0.5], by=keys, names=["_median"], method=method).drop("n")
    cells = join_on_keys(stats.where(F.col("_n") >= min_count), med, keys, "left")
    aggs = []
    for s in segments:
        hit = F.col("_seg") == s
        aggs += [F.max(F.when(hit, F.col("_n"))).alias(f"{s}_count"),
                 F.max(F.when(hit, F.col("_mean"))).alias(f"{s}_mean"),
                 F.max(F.when(hit, F.col("_median"))).alias(f"{s}_median")]
    out = cells.groupBy(*by).agg(*aggs) if by else cells.agg(*aggs)
    if len(segments) == 2:
        a, b = (F.col(f"{s}_mean") for s in segments)
        out = (out.withColumn("gap", a - b)
               .withColumn("uplift_pct", F.try_divide(F.lit(100.0) * (a - b),
                                                      F.nullif(b, F.lit(0.0)))))
    return out
