"""Duplicates: surplus copies, members of repeated key groups, first row per key.

A key combination is compared with NULL equal to NULL, as grouping does.
None of these gathers a key group in one task: counts are partial
aggregates, members are found with a semi join against the repeated keys,
and the first row per key is a ``row_number() = 1`` filter, which Spark
limits to one row per key in every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.keys import join_on_keys


def surplus_copies(df: DataFrame, keys: Sequence[str], name: str = "surplus") -> DataFrame:
    """One row: rows minus distinct ``keys`` combinations (0 on empty input)."""
    return (df.groupBy(*keys).agg(F.count("*").alias("_c"))
            .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias(name)))


def duplicate_members(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose ``keys`` combination occurs more than once."""
    repeated = (df.groupBy(*keys).agg(F.count("*").alias("_c"))
                .where(F.col("_c") > 1).drop("_c"))
    return join_on_keys(df, repeated, keys, "left_semi")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first row of each ``keys`` combination by ``order``.

    ``order`` must make rows unique within a key (an input position does),
    or the pick among ties is arbitrary.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
