"""Run a whole study as one Spark job.

Each report keeps its own plan; the union lets one action evaluate all of
them, and identical sub-plans (the same scan and shuffle) are reused by
Spark's exchange reuse.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.shares import union_all


def as_report_rows(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Stack reports of different shapes as ``(report, row_json)`` rows."""
    parts = [df.select(F.lit(name).alias("report"),
                       F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"))
             for name, df in reports.items()]
    return union_all(parts)
