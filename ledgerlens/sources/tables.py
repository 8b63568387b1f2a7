"""Declared schemas of the study tables and a Parquet reader that applies them.

Each table is stored as ``<root>/<name>.parquet`` (a file or a folder of
part files).  Reading with a declared schema keeps column types stable
whatever writer produced the files, and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, L, D, DT, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                      T.DateType(), T.TimestampNTZType())
MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    # game economy
    "players": _schema(("id", L), ("payer", I), ("race_id", S), ("class_id", S),
                       ("loc_id", I), ("registered_dt", DT)),
    "game_purchases": _schema(("transaction_id", L), ("id", L), ("item_code", L),
                              ("seller_id", L), ("amount", D), ("purchased_at", TS)),
    # real estate
    "listings": _schema(("id", L), ("first_day_exposition", DT), ("days_exposition", D),
                        ("last_price", D)),
    "flats": _schema(("id", L), ("city_id", I), ("total_area", D), ("rooms", I),
                     ("ceiling_height", D), ("floors_total", I), ("living_area", D),
                     ("floor", I), ("is_apartment", I), ("open_plan", I),
                     ("kitchen_area", D), ("balcony", I), ("airports_nearest", D),
                     ("parks_around3000", I)),
    "settlements": _schema(("city_id", I), ("city", S), ("settlement_type", S)),
    # job market
    "vacancies": _schema(("id", L), ("name", S), ("area", S), ("employer", S),
                         ("employment", S), ("schedule", S), ("experience", S),
                         ("salary_from", D), ("salary_to", D),
                         ("key_skills_1", S), ("key_skills_2", S), ("key_skills_3", S),
                         ("key_skills_4", S), ("soft_skills_1", S), ("soft_skills_2", S),
                         ("published_at", TS)),
    # ticket sales
    "shows": _schema(("event_id", L), ("event_name_code", S), ("event_type_description", S),
                     ("event_type_main", S), ("organizers", S), ("city_id", I),
                     ("venue_id", L)),
    "ticket_orders": _schema(("order_id", L), ("user_id", S), ("created_dt_msk", DT),
                             ("created_ts_msk", TS), ("event_id", L), ("cinema_circuit", S),
                             ("age_limit", I), ("currency_code", S),
                             ("device_type_canonical", S), ("revenue", MONEY),
                             ("service_name", S), ("tickets_count", I), ("total", MONEY)),
    "ticket_cities": _schema(("city_id", I), ("city_name", S), ("region_id", I)),
    "ticket_regions": _schema(("region_id", I), ("region_name", S)),
    # food service (outlets arrive as CSV text, so every field is a string)
    "outlets": _schema(("id", S), ("name", S), ("category", S), ("address", S),
                       ("district", S), ("hours", S), ("lat", D), ("lng", D),
                       ("rating", S), ("chain", S), ("seats", S)),
    "outlet_prices": _schema(("id", S), ("price", S), ("avg_bill", S),
                             ("middle_avg_bill", D), ("middle_coffee_cup", D)),
    "outlet_hours": _schema(("id", S), ("hours", S)),
}

# Lookup tables whose size does not grow with the data; safe to broadcast.
FIXED_SIZE_TABLES = frozenset({"settlements", "ticket_cities", "ticket_regions"})


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one study table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def read_table_in_order(spark: SparkSession, root: str, name: str,
                        order: tuple[str, str] | list[str] = ("_file", "_row")) -> DataFrame:
    """Read a table with two extra columns that give each row's input position.

    ``order[0]`` is the full path of the file the row came from (a name
    alone can repeat across partition folders) and ``order[1]`` its 0-based
    row index inside that file, both read from Spark's file metadata.  Sorting on them reproduces file order exactly on any number of
    partitions, so "the first row" needs no driver-side numbering and no
    single-partition pass.
    """
    from pyspark.sql import functions as F

    file_col, row_col = order
    df = read_table(spark, root, name)
    return df.select("*", F.col("_metadata.file_path").alias(file_col),
                     F.col("_metadata.row_index").alias(row_col))
