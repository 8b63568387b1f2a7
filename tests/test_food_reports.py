"""Food reports on a few made-up outlets, with results worked out by hand."""

from __future__ import annotations

import pytest

from ledgerlens.plans.food import LOAD_COLUMNS, clean, coerce, duplicate_samples, overview, rating_drilldown

ROWS = [  # id, name, category, address, district, rating, chain, seats
    ("a", "Bean", "кафе", "1 High St", "Центральный район", "4.0", "0", "10"),
    ("b", "Bean", "кафе", "1 High St", "Центральный район", "4.4", "1", "20"),
    ("c", "Bun", "бар", "2 High St", "Северный район", "3.0", "0", "30"),
    ("d", "Bun", "бар", "3 High St", "Северный район", "3.2", "0", "110"),
    ("e", None, "бар", "4 High St", None, "5.0", "1", None),
    ("f", None, "бар", "4 High St", None, None, None, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    outlets = spark.createDataFrame(
        [(i, n, c, a, d, "пн-вс", 55.0, 37.0, r, ch, s, "f", k) for k, (i, n, c, a, d, r, ch, s) in enumerate(ROWS)],
        "id string, name string, category string, address string, district string, hours string, lat double, lng double, "
        "rating string, chain string, seats string, _file string, _row bigint")
    prices = spark.createDataFrame([("a", "low", "100", 100.0, None)],
                                   "id string, price string, avg_bill string, middle_avg_bill double, middle_coffee_cup double")
    return outlets, prices, coerce(outlets, prices)


def test_overview_gives_rows_and_types(tables):
    outlets, prices, raw = tables
    got = {(r["table_name"], r["column_name"]): (r["rows"], r["type"]) for r in overview(outlets.drop("_file", "_row"), prices, raw).collect()}
    assert len(got) == 11 + 5 + len(LOAD_COLUMNS)
    assert got["outlets", "rating"] == (6, "string") and got["outlet_prices", "middle_avg_bill"] == (1, "double")
    assert got["joined", "rating"] == (6, "double") and got["joined", "chain"] == (6, "int") and got["joined", "seats"] == (6, "bigint")


def test_duplicate_samples_go_by_name_then_input_order(tables):
    got = [tuple(r) for r in duplicate_samples(tables[2]).collect()]
    assert got == [("a", "Bean", "1 High St", "кафе"), ("b", "Bean", "1 High St", "кафе"),
                   ("e", None, "4 High St", "бар"), ("f", None, "4 High St", "бар")]


def numbers(rows):
    return [tuple(round(x, 3) if isinstance(x, float) else x for x in r) for r in rows]


def test_drilldown_into_a_given_and_into_the_strongest_attribute(spark, tables):
    cleaned = clean(tables[2])  # the second "Bean" and the last row repeat a name and address
    by_district = numbers(rating_drilldown(cleaned, "district").collect())
    assert by_district == [("district", "central", 1, 4.0, 4.0, 4.0, 4.0, 4.0, 4.0, 0),
                           ("district", "other", 3, 3.733, 3.1, 3.2, 4.1, 3.0, 5.0, 0)]
    by_seats = numbers(rating_drilldown(cleaned, "seats").collect())  # missing seats count as the median, 30
    assert by_seats == [("seats", "10.0-20.0", 1, 4.0, 4.0, 4.0, 4.0, 4.0, 4.0, 0),
                        ("seats", "100.0-110.0", 1, 3.2, 3.2, 3.2, 3.2, 3.2, 3.2, 0),
                        ("seats", "30.0-40.0", 2, 4.0, 3.5, 4.0, 4.5, 3.0, 5.0, 0)]
    drivers = spark.createDataFrame([("price", None), ("category", 0.4), ("chain", 0.9)], "feature string, phik double")
    by_chain = numbers(rating_drilldown(cleaned, drivers=drivers).collect())
    assert by_chain == [("chain", "0", 3, 3.4, 3.1, 3.2, 3.6, 3.0, 4.0, 0), ("chain", "1", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 0)]
    none = drivers.where("phik IS NULL")
    assert numbers(rating_drilldown(cleaned, drivers=none).collect()) == by_district


def test_building_a_drilldown_starts_no_job(spark, tables):
    tracker, group = spark.sparkContext.statusTracker(), "building-drilldown"
    spark.sparkContext.setJobGroup(group, group)
    try:
        rating_drilldown(clean(tables[2]))
        assert not tracker.getJobIdsForGroup(group)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
