"""Real-estate study: how long flat listings stay on the market, and when
they are published and removed.

Both reports share one population:

1. take the 99th percentile of area, rooms and balconies (NULL as 0) over
   **all** flats, before any other filter;
2. keep flats at or below all three limits with area above 0 (NULL rooms
   drop out; studios with 0 rooms stay);
3. keep listings published 2015-2018 in towns of the core city and three
   satellite towns;
4. label the core city as one region and the towns as the other.

Scale notes.  The limits are three exact quantiles of ``flats`` (a one-row
table broadcast back).  ``listings`` and ``flats`` are equally large and
join on their unique ``id`` as a sort-merge join; two thirds of the flats
lie in the core city, which only matters after the join, where every
aggregate is partial.  ``settlements`` has a fixed size and is broadcast.
The year range is a plain date range so the Parquet scan can skip data.
Reports that go over the population more than once write it first, so each
reads ``flats`` twice: for the limits and for the population.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import band, band_order, round_half_up
from ledgerlens.operators.keys import join_on_keys
from ledgerlens.operators.quantiles import exact_quantiles, trim_quantile
from ledgerlens.operators.timeseries import open_close_flow
from ledgerlens.session import materialize
from ledgerlens.sources.tables import read_table

# The core city and the three satellite towns kept in the population, and
# the settlement type of a town (values as they appear in the data).
CORE_CITY = "Невоград"
SATELLITE_TOWNS = ("Борисоградск", "Лесополь", "Заозерск")
TOWN_TYPE = "город"
YEARS = (2015, 2018)
OUTLIER_P = 0.99

# Days-on-market bands (labels as the report prints them); any other value,
# such as a negative or a fraction between bands, gets a NULL band.
def _market_bands() -> list[tuple[str, F.Column]]:
    d = F.col("days_exposition")
    return [
        ("non category", d.isNull() | (d == 0)),
        ("до месяца", d.between(1, 30)),
        ("до трех месяцев", d.between(31, 90)),
        ("до полугода", d.between(91, 180)),
        ("более полугода", d > 180),
    ]


def load(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in ("listings", "flats", "settlements")}


def population(t: dict[str, DataFrame], core: str = CORE_CITY,
               towns: tuple[str, ...] = SATELLITE_TOWNS, town_type: str = TOWN_TYPE,
               years: tuple[int, int] = YEARS, p: float = OUTLIER_P,
               flat_cols: tuple[str, ...] = ()) -> DataFrame:
    """Listings kept by both reports, one row per listing.

    ``flat_cols`` names further columns of ``flats`` to carry along (they
    follow the standard columns), for reports that need more of the flat.
    """
    kept = trim_quantile(t["flats"].select("id", "city_id", "total_area", "rooms", "balcony", *flat_cols),
                         {"total_area": p, "rooms": p, "balcony": p}, t["flats"], fill_null={"balcony": 0})
    kept = kept.where(F.col("total_area") > 0).withColumn("balcony", F.coalesce("balcony", F.lit(0)))
    places = (t["settlements"].where((F.col("settlement_type") == town_type)
                                     & F.col("city").isin(core, *towns))
              .select("city_id", "city"))
    first, last = dt.date(years[0], 1, 1), dt.date(years[1] + 1, 1, 1)
    ads = (t["listings"].where((F.col("first_day_exposition") >= F.lit(first))
                               & (F.col("first_day_exposition") < F.lit(last)))
           .select("id", "first_day_exposition", "days_exposition", "last_price"))
    joined = ads.join(kept, "id").join(F.broadcast(places), "city_id")
    region = F.when(F.col("city") == core, "core").otherwise("towns")
    return joined.select("id", region.alias("region"), "city", "first_day_exposition",
                         "days_exposition", "last_price", "total_area",
                         F.col("rooms").cast("int"), F.col("balcony").cast("int"), *flat_cols)


def _r2(c) -> F.Column:
    return round_half_up(c, 2)


def time_on_market(pop: DataFrame) -> DataFrame:
    """Listings by region and days-on-market band with price and size figures."""
    bands = _market_bands()
    src = (pop.withColumn("band", band(bands))
           .withColumn("price_per_m2", F.try_divide(F.col("last_price"), F.col("total_area"))))
    keys = ["region", "band"]
    g = src.groupBy(*keys).agg(
        F.count("*").alias("listings"), F.avg("price_per_m2").alias("avg_price_per_m2"),
        F.avg("total_area").alias("avg_total_area"), F.avg("rooms").alias("avg_rooms"))
    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).alias("v")) for c in ("price_per_m2", "total_area")]
    med = exact_quantiles(src.select(*keys, F.inline(F.array(*measures))), "v", [0.5],
                          by=[*keys, "measure"], names=["_median"])
    med = med.groupBy(*keys).agg(*[F.max(F.when(F.col("measure") == c, F.col("_median"))).alias(f"median_{c}")
                                   for c in ("price_per_m2", "total_area")])
    out = join_on_keys(g, med, keys, "left").withColumn(
        "_region_rows", F.sum("listings").over(Window.partitionBy("region")))
    res = out.select(
        "region", "band", F.col("listings").cast("bigint"),
        _r2(F.lit(100.0) * F.col("listings") / F.col("_region_rows")).alias("share_in_region"),
        _r2("avg_price_per_m2").alias("avg_price_per_m2"),
        _r2("median_price_per_m2").alias("median_price_per_m2"),
        _r2("avg_total_area").alias("avg_total_area"),
        _r2("median_total_area").alias("median_total_area"),
        _r2("avg_rooms").alias("avg_rooms"))
    order = F.coalesce(band_order(bands, "band"), F.lit(len(bands)))
    return (res.withColumn("_r", F.when(F.col("region") == "core", 0).otherwise(1))
            .withColumn("_b", order).orderBy("_r", "_b").drop("_r", "_b"))


def seasonality(pop: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Publications against removals per region and month."""
    d = F.col("days_exposition")
    flow = open_close_flow(pop, ["region"], "first_day_exposition", "days_exposition", [
        F.avg(F.try_divide(F.col("last_price"), F.col("total_area"))).alias("_price"),
        F.avg("total_area").alias("_area"), F.avg("rooms").alias("_rooms"),
        F.avg(F.when(d > 0, d)).alias("_days")])
    rate = F.when(F.col("opened") > 0,
                  F.lit(100.0) * F.col("closed") / F.col("opened")).otherwise(F.lit(0.0))
    return (flow.where(F.col("year").between(*years))
            .select("region", F.col("year").cast("int"), F.col("month").cast("int"),
                    F.col("opened").alias("published"), F.col("closed").alias("removed"),
                    _r2(rate).alias("removal_pct"), _r2("_price").alias("avg_price_per_m2"),
                    _r2("_area").alias("avg_total_area"), _r2("_rooms").alias("avg_rooms"),
                    _r2("_days").alias("avg_days_to_sell"))
            .orderBy("region", "year", "month"))


# Floor positions in report order: the ground floor, the top floor of the
# building, and every other floor (including a floor whose building height
# is unknown).
FLOOR_POSITIONS = ["first", "last", "other"]


def floor_position() -> F.Column:
    f, top = F.col("floor"), F.col("floors_total")
    return (F.when(f == 1, F.lit("first")).when(f == top, F.lit("last"))
            .otherwise(F.lit("other")))


def price_by_floor(pop: DataFrame) -> DataFrame:
    """Price per square metre by floor position within the trimmed population.

    Per region and position (first floor, top floor, other): listings, their
    share of the region, and mean and exact median price per square metre, to 2
    decimals.  ``pop`` must carry ``floor`` and ``floors_total``.  The median
    is exact; the share divides by a window over the six grouped rows.
    """
    src = pop.select("region", floor_position().alias("floor_position"),
                     F.try_divide(F.col("last_price"), F.col("total_area")).alias("ppm"))
    keys = ["region", "floor_position"]
    g = src.groupBy(*keys).agg(F.count("*").alias("listings"), F.avg("ppm").alias("_mean"))
    med = exact_quantiles(src, "ppm", [0.5], by=keys, names=["_median"]).drop("n")
    out = join_on_keys(g, med, keys, "left")
    out = out.withColumn("_share", F.lit(100.0) * F.col("listings")
                         / F.sum("listings").over(Window.partitionBy("region")))
    pos_order = F.array_position(F.array(*[F.lit(x) for x in FLOOR_POSITIONS]),
                                 F.col("floor_position"))
    return (out.select("region", "floor_position", F.col("listings").cast("bigint"),
                       _r2("_share").alias("share_in_region"),
                       _r2("_mean").alias("avg_price_per_m2"),
                       _r2("_median").alias("median_price_per_m2"))
            .orderBy(F.when(F.col("region") == "core", 0).otherwise(1), pos_order))


def price_trend(pop: DataFrame) -> DataFrame:
    """Price per square metre by region and month of publication.

    Per region, year and month: listings published, and the mean and exact
    median price per square metre of those listings, to 2 decimals; core
    region first, then calendar order.  One grouped aggregate and one exact
    median over the population.
    """
    d = F.col("first_day_exposition")
    src = pop.select("region", F.year(d).cast("int").alias("year"),
                     F.month(d).cast("int").alias("month"),
                     F.try_divide(F.col("last_price"), F.col("total_area")).alias("ppm"))
    keys = ["region", "year", "month"]
    g = src.groupBy(*keys).agg(F.count("*").alias("listings"), F.avg("ppm").alias("_mean"))
    med = exact_quantiles(src, "ppm", [0.5], by=keys, names=["_median"]).drop("n")
    return (join_on_keys(g, med, keys, "left")
            .select(*keys, F.col("listings").cast("bigint"),
                    _r2("_mean").alias("avg_price_per_m2"),
                    _r2("_median").alias("median_price_per_m2"))
            .orderBy(F.when(F.col("region") == "core", 0).otherwise(1), "year", "month"))


# Day limits of the cumulative removal curve (removed within this many days).
REMOVAL_LIMITS = (30, 90, 180)


def removal_speed(pop: DataFrame, limits: tuple[int, ...] = REMOVAL_LIMITS) -> DataFrame:
    """How fast listings sell, per region and publication year.

    Per region and year: listings, listings with a positive days on market
    (the sold ones), and for each limit the percentage of sold listings
    removed within that many days (fractional days count as part of a day),
    to 2 decimals; core region first.  One grouped aggregate of conditional
    counts, partial before its shuffle.
    """
    d = F.col("days_exposition")
    sold = d > 0
    aggs = [F.count("*").alias("listings"), F.count_if(sold).alias("sold")]
    aggs += [F.count_if(sold & (d <= limit)).alias(f"_w{limit}") for limit in limits]
    g = pop.groupBy("region", F.year("first_day_exposition").cast("int").alias("year")).agg(*aggs)
    return (g.select("region", "year", F.col("listings").cast("bigint"),
                     F.col("sold").cast("bigint"),
                     *[_r2(F.try_divide(F.lit(100.0) * F.col(f"_w{limit}"),
                                        F.col("sold").cast("double")))
                       .alias(f"within_{limit}_days_pct") for limit in limits])
            .orderBy(F.when(F.col("region") == "core", 0).otherwise(1), "year"))


def price_by_rooms(pop: DataFrame) -> DataFrame:
    """Price per square metre by room count within the trimmed population.

    Per region and room count (0 is a studio): listings, and the mean and
    exact median price per square metre, to 2 decimals; core region first,
    then rooms ascending.  Room counts are bounded by the population's
    trimming, so the output stays small.
    """
    src = pop.select("region", "rooms",
                     F.try_divide(F.col("last_price"), F.col("total_area")).alias("ppm"))
    keys = ["region", "rooms"]
    g = src.groupBy(*keys).agg(F.count("*").alias("listings"), F.avg("ppm").alias("_mean"))
    med = exact_quantiles(src, "ppm", [0.5], by=keys, names=["_median"]).drop("n")
    return (join_on_keys(g, med, keys, "left")
            .select(*keys, F.col("listings").cast("bigint"),
                    _r2("_mean").alias("avg_price_per_m2"),
                    _r2("_median").alias("median_price_per_m2"))
            .orderBy(F.when(F.col("region") == "core", 0).otherwise(1), "rooms"))


def open_valuation(pop: DataFrame) -> DataFrame:
    """Every listing still on the market against sold ones of its city and room count.

    A listing is open while its days on the market are unknown.  It is compared
    with the exact median price per square metre of all listings that were
    sold after at least part of a day; ``price_ratio`` above 1 means dearer.
    The medians form one row per city and room count, both bounded by the
    population.
    """
    known = lambda c: F.nanvl(c, F.lit(None).cast("double"))
    rows = pop.select("id", "city", "rooms", known("days_exposition").alias("days"),
                      (known("last_price") / F.col("total_area")).alias("price_per_m2"))
    keys = ["city", "rooms"]
    sold = exact_quantiles(rows.where("days > 0"), "price_per_m2", [0.5], by=keys, names=["median_price_per_m2"])
    return rows.where("days IS NULL").join(sold, keys, "left").select(
        "id", "city", "rooms", "price_per_m2", F.coalesce("n", F.lit(0)).cast("bigint").alias("comparables"),
        "median_price_per_m2", F.try_divide("price_per_m2", "median_price_per_m2").alias("price_ratio"))


def survival(pop: DataFrame, listings: DataFrame) -> DataFrame:
    """Share of listings still on the market after each number of days, per region.

    This is the product-limit estimate: a listing that is still open counts as
    at risk for the days it was seen, up to the latest publication in
    ``listings``.  Listings with zero or fewer days are left out.
    """
    days = F.nanvl(F.col("days_exposition"), F.lit(None).cast("double"))
    end = listings.agg(F.max("first_day_exposition").alias("_end"))
    seen = pop.crossJoin(F.broadcast(end)).select(
        "region", days.isNotNull().alias("gone"), F.coalesce(days, F.datediff("_end", "first_day_exposition").cast("double")).alias("days"))
    counts = seen.where(~F.col("gone") | (F.col("days") > 0)).groupBy("region", "days").agg(
        F.count_if("gone").alias("removed"), F.count("*").alias("_left"))
    region = Window.partitionBy("region")
    risk = counts.withColumn("at_risk", F.sum("_left").over(region.orderBy(F.desc("days")))).where("removed > 0")
    kept = F.product(1 - F.col("removed") / F.col("at_risk")).over(region.orderBy("days"))
    return risk.select("region", "days", "at_risk", "removed", kept.alias("still_listed"))


MODEL_TERMS = ("total_area", "rooms", "floor")


def price_model(pop: DataFrame, terms: tuple[str, ...] = MODEL_TERMS) -> DataFrame:
    """Least-squares fit of the logarithm of the price, with a constant per city.

    Returns ``term, coefficient, std_error`` for each of ``terms`` and each city.
    Both figures are NULL if the fit isn't unique; errors are, if there are as
    many listings as terms.  One aggregate gives each city's means and
    cross-products around them; their sums, a single row, are solved for the terms.
    """
    known = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in (*terms, "last_price")]
    rows = pop.select("city", *known).dropna().where("last_price > 0").withColumn("_y", F.log("last_price"))
    names, size = [*terms, "_y"], len(terms)
    products = [F.covar_pop(a, b) for a in names for b in names]
    cities = materialize(rows.groupBy("city").agg(F.count("*").alias("n"), F.array(*map(F.avg, names)).alias("means"), F.array(*products).alias("products")))
    n, count, *sums = cities.agg(F.sum("n"), F.count("*"), *(F.max(F.abs(F.col("means")[i])) for i in range(size)),
                                 *(F.sum(F.col("n") * F.col("products")[i]) for i in range(len(products)))).first()
    result = "term string, coefficient double, std_error double"
    if not count:
        return pop.sparkSession.createDataFrame([], result)
    fit = _solve(np.array(sums[:size]), np.array(sums[size:]).reshape(size + 1, size + 1), n - count - size)
    if fit is None:
        found, constant, error = [(term, None, None) for term in terms], F.lit(None), F.lit(None)
    else:
        slopes, inverse, noise = fit
        errors = [None] * size if noise is None else np.sqrt(noise * np.diag(inverse)).tolist()
        found = list(zip(terms, slopes.tolist(), errors))
        means = [F.col("means")[i] for i in range(size + 1)]
        constant = means[size] - sum(means[i] * float(slopes[i]) for i in range(size))
        at_means = sum(means[i] * means[j] * float(inverse[i, j]) for i in range(size) for j in range(size))
        error = F.lit(None) if noise is None else F.sqrt(F.lit(noise) * (1 / F.col("n") + at_means))
    return pop.sparkSession.createDataFrame(found, result).unionByName(cities.select(
        F.col("city").alias("term"), constant.cast("double").alias("coefficient"), error.cast("double").alias("std_error")))


def _solve(largest: np.ndarray, within: np.ndarray, free: int) -> tuple[np.ndarray, np.ndarray, float | None] | None:
    """Slopes, inverse cross-products and noise (None without free listings); None if the fit isn't unique.

    ``largest`` has each term's largest mean of a city, ``within`` the cross-products of terms and price.
    """
    size = len(largest)
    spread = np.sqrt(np.diag(within)[:size])
    constant = spread <= 1e-9 * largest
    scaled = within[:size, :size] / np.outer(*[np.where(constant, 1, spread)] * 2)
    if constant.any() or np.linalg.eigvalsh(scaled)[0] < 1e-10:
        return None
    inverse = np.linalg.inv(scaled) / np.outer(spread, spread)
    slopes = inverse @ within[:size, size]
    noise = max(0.0, float(within[size, size] - slopes @ within[:size, size])) / free if free > 0 else None
    return slopes, inverse, noise


def study(t: dict[str, DataFrame]) -> DataFrame:
    from ledgerlens.plans.study import as_report_rows

    pop = materialize(population(t))
    return as_report_rows({"time_on_market": time_on_market(pop),
                           "seasonality": seasonality(pop)})


def realty_population(spark: SparkSession, root: str) -> DataFrame:
    return population(load(spark, root))


def realty_time_on_market(spark: SparkSession, root: str) -> DataFrame:
    return time_on_market(materialize(population(load(spark, root))))


def realty_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return seasonality(materialize(population(load(spark, root))))


def realty_price_by_floor(spark: SparkSession, root: str) -> DataFrame:
    return price_by_floor(materialize(population(load(spark, root), flat_cols=("floor", "floors_total"))))


def realty_price_trend(spark: SparkSession, root: str) -> DataFrame:
    return price_trend(materialize(population(load(spark, root))))


def realty_removal_speed(spark: SparkSession, root: str) -> DataFrame:
    return removal_speed(population(load(spark, root)))


def realty_price_by_rooms(spark: SparkSession, root: str) -> DataFrame:
    return price_by_rooms(materialize(population(load(spark, root))))


def realty_open_valuation(spark: SparkSession, root: str) -> DataFrame:
    return open_valuation(materialize(population(load(spark, root))))


def realty_survival(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return survival(population(t), t["listings"])


def realty_price_model(spark: SparkSession, root: str) -> DataFrame:
    return price_model(population(load(spark, root), flat_cols=("floor",)))


def realty_study(spark: SparkSession, root: str) -> DataFrame:
    return study(load(spark, root))
