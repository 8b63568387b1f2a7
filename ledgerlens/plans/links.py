"""Rows that the joins of the studies lose because their key has no partner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.shares import union_all
from ledgerlens.sources.tables import read_table

#: Every join of the studies as source column and target column.
LINKS = [
    ("ticket_orders.event_id", "shows.event_id"),
    ("shows.city_id", "ticket_cities.city_id"),
    ("ticket_cities.region_id", "ticket_regions.region_id"),
    ("listings.id", "flats.id"),
    ("flats.id", "listings.id"),
    ("flats.city_id", "settlements.city_id"),
    ("game_purchases.id", "players.id"),
    ("game_purchases.seller_id", "players.id"),
    ("outlets.id", "outlet_prices.id"),
    ("outlet_prices.id", "outlets.id"),
    ("outlet_hours.id", "outlets.id"),
]


def lost_rows(source: DataFrame, key: str, target: DataFrame, target_key: str) -> DataFrame:
    """One row: all rows of ``source``, those without a key, and rows and keys that ``target`` lacks.

    Rows are counted per key before the join, so a hot key is one row in it.
    """
    keys = source.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("n"))
    known = target.select(F.col(target_key).alias("key"), F.lit(True).alias("known")).distinct()
    n, lost = F.col("n"), F.col("key").isNotNull() & F.col("known").isNull()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return keys.join(known, "key", "left").agg(
        total(n).alias("rows"), total(F.when(F.col("key").isNull(), n)).alias("null_rows"),
        total(F.when(lost, n)).alias("lost_rows"), F.count_if(lost).alias("lost_keys"))


def links_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and keys that each join of the studies loses."""
    parts = []
    for link in LINKS:
        (source, key), (target, target_key) = (end.split(".") for end in link)
        found = lost_rows(read_table(spark, root, source), key, read_table(spark, root, target), target_key)
        parts.append(found.select(F.lit(link[0]).alias("source"), F.lit(link[1]).alias("target"), "*"))
    return union_all(parts)
