"""Food-service study: a city's cafes, bars and restaurants.

Inputs are ``outlets`` (one row per listed outlet, exported as text, so
rating, chain flag and seat count arrive as strings; some outlets are listed
twice) and ``outlet_prices`` (price category and average bill per outlet id).

The study loads and joins them, profiles missing values and duplicates,
cleans the text fields, keeps the first listing of every outlet, and then
reports on categories, seats, ratings, chains, prices and the association
between rating and the outlets' other attributes.

"Input order" means the order of the ``outlets`` files: file path, then row
position inside the file.  Both come from Spark's file metadata, so "first"
is exact and needs neither a driver-side index nor a single partition.

Scale notes.  De-duplication keeps the first row per normalised name and
address with ``row_number() = 1``; Spark limits each map task to one row per
key before the shuffle, so a hot key costs one row per task.  Every
per-group median is Spark's exact ``percentile`` aggregate, whose buffer is a
map of distinct value to count: ratings, seat counts and bills have few
distinct values however many outlets there are.  Shares divide by one-row
totals of already grouped results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    contains_ci, first_non_null, normalize_text, parse_flag, parse_number, pct, round_half_even,
    text_number,
)
from ledgerlens.functions.places import EARTH_RADIUS_M, distance_m
from ledgerlens.operators.association import phik_matrix, rank_associations
from ledgerlens.operators.dedupe import duplicate_members, first_per_key, surplus_copies
from ledgerlens.operators.density import density_clusters
from ledgerlens.operators.keys import join_on_keys
from ledgerlens.operators.profile import describe, null_profile, schema_table
from ledgerlens.operators.quantiles import (
    box_stats, histogram, impute, iqr_outliers, value_profile,
)
from ledgerlens.operators.segments import compare_segments
from ledgerlens.operators.shares import share, top_groups
from ledgerlens.session import materialize
from ledgerlens.sources.tables import SCHEMAS, read_table, read_table_in_order
from ledgerlens.sources.text import read_csv_in_order, read_csv_table

# Word that marks the central administrative district in district names.
CENTRAL_MARKER = "центральный"
# Opening-hours phrase for "every day, round the clock".
ROUND_THE_CLOCK = "ежедневно, круглосуточно"
# Days as hours texts abbreviate them from Monday on, "daily" and "day off".
DAYS = ("пн", "вт", "ср", "чт", "пт", "сб", "вс")
EVERY_DAY, DAY_OFF = "ежедневно", "выходной"
# Label given to a missing price category before measuring association ("not stated").
MISSING_PRICE = "не указано"

LOAD_COLUMNS = ["id", "name", "category", "address", "district", "hours", "lat", "lng",
                "rating", "chain", "seats", "price", "avg_bill", "middle_avg_bill",
                "middle_coffee_cup"]
CLEAN_COLUMNS = LOAD_COLUMNS + ["is_24_7"]
ORDER = ["_file", "_row"]

# Attributes compared with rating, and which of them are measured on a scale.
ASSOCIATION_COLUMNS = ["rating", "category", "district", "chain", "seats", "price", "is_24_7"]
INTERVAL_COLUMNS = ["rating", "seats"]


# ---------------------------------------------------------------- load / clean

def coerce(outlets: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join prices on id and turn rating, chain and seats text into numbers.

    Extra columns of ``outlets`` (such as the input-order columns) are kept.
    """
    extra = [c for c in outlets.columns if c not in LOAD_COLUMNS]
    p = prices.select("id", "price", "avg_bill", "middle_avg_bill", "middle_coffee_cup")
    joined = outlets.join(p, "id", "left")
    return joined.select(
        "id", "name", "category", "address", "district", "hours", "lat", "lng",
        parse_number("rating").alias("rating"), parse_flag("chain").alias("chain"),
        text_number("seats", "bigint").alias("seats"),
        "price", "avg_bill", "middle_avg_bill", "middle_coffee_cup", *extra)


def load(spark: SparkSession, root: str) -> DataFrame:
    """The joined, typed frame with its input-order columns ``_file`` and ``_row``."""
    outlets = read_table_in_order(spark, root, "outlets", ORDER)
    return coerce(outlets, read_table(spark, root, "outlet_prices"))


def load_csv(spark: SparkSession, outlets_path: str, prices_path: str) -> DataFrame:
    """The joined, typed frame from the two CSV exports, with input order kept."""
    outlets = read_csv_in_order(spark, outlets_path, SCHEMAS["outlets"], ORDER)
    return coerce(outlets, read_csv_table(spark, prices_path, schema=SCHEMAS["outlet_prices"]))


def csv_import(spark: SparkSession, outlets_path: str, prices_path: str) -> DataFrame:
    """The columns of ``food_load`` from the CSV exports; an empty text is a missing one."""
    raw = load_csv(spark, outlets_path, prices_path)
    text = {f.name for f in raw.schema.fields if f.dataType.typeName() == "string"}
    return raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in LOAD_COLUMNS])


def clean(raw: DataFrame) -> DataFrame:
    """Normalise name, address, category and district; keep the first row of
    each normalised (name, address) pair (NULLs equal); flag outlets open
    round the clock.  Input-order columns are kept for later "first" picks."""
    norm = raw.select(*[normalize_text(c).alias(c) if c in ("name", "address", "category",
                                                              "district") else F.col(c)
                        for c in raw.columns])
    kept = first_per_key(norm, ["name", "address"], ORDER)
    return kept.withColumn("is_24_7", contains_ci("hours", ROUND_THE_CLOCK))


def is_central(district: str | Column = "district") -> Column:
    """True when the district name contains the central-district marker."""
    return contains_ci(district, CENTRAL_MARKER)


def billed(cleaned: DataFrame) -> DataFrame:
    """Outlets with an average bill, labelled ``central`` or ``other``."""
    return (cleaned.where(F.col("middle_avg_bill").isNotNull())
            .withColumn("location", F.when(is_central(), F.lit("central"))
                        .otherwise(F.lit("other"))))


# ------------------------------------------------------------------ profiling

def overview(outlets: DataFrame, prices: DataFrame, raw: DataFrame) -> DataFrame:
    """Row count and column types of both inputs and of the joined frame."""
    return schema_table({"outlets": outlets, "outlet_prices": prices,
                         "joined": raw.select(*LOAD_COLUMNS)})


def missing(raw: DataFrame) -> DataFrame:
    """NULLs per column of the joined frame, with share, highest first."""
    prof = null_profile(raw, LOAD_COLUMNS, count_col="missing", pct_col="_pct")
    pos = F.array_position(F.array(*[F.lit(c) for c in LOAD_COLUMNS]), F.col("column_name"))
    return (prof.select("column_name", F.col("missing").cast("bigint"),
                        round_half_even("_pct", 2).alias("pct"), pos.alias("_pos"))
            .orderBy(F.col("missing").desc(), "_pos").drop("_pos"))


def missing_samples(raw: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` rows (input order) missing each of rating, seats and bill."""
    parts = []
    for c in ("rating", "seats", "middle_avg_bill"):
        parts.append(raw.where(F.col(c).isNull()).orderBy(*ORDER).limit(k).select(
            F.lit(c).alias("missing_column"), "id", "name", "rating", "seats",
            "middle_avg_bill", *ORDER))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.orderBy("missing_column", *ORDER).drop(*ORDER)


def duplicate_counts(raw: DataFrame) -> DataFrame:
    """Surplus whole-row copies and surplus copies by raw name and address."""
    return (surplus_copies(raw, LOAD_COLUMNS, "full_row_duplicates")
            .crossJoin(surplus_copies(raw, ["name", "address"], "name_address_duplicates")))


def duplicate_samples(raw: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` members of raw (name, address) groups that occur more than once."""
    members = duplicate_members(raw, ["name", "address"])
    return (members.select("id", "name", "address", "category", *ORDER)
            .orderBy(F.col("name").asc_nulls_last(), F.col("address").asc_nulls_last(), *ORDER)
            .limit(k).drop(*ORDER))


def always_open(cleaned: DataFrame) -> DataFrame:
    """Outlets open round the clock: count and share of all cleaned outlets."""
    r = cleaned.agg(F.count("*").alias("_n"), F.count_if("is_24_7").alias("always_open"))
    return r.select(F.col("always_open").cast("bigint"),
                    round_half_even(pct("always_open", "_n"), 2).alias("pct"))


def cleaning_summary(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows before and after cleaning and the headline figures of the clean frame."""
    before = raw.agg(F.count("*").alias("rows_before"))
    after = cleaned.agg(F.count("*").alias("rows_after"),
                        F.avg("rating").alias("_mean_rating"),
                        F.percentile(F.col("seats").cast("double"), 0.5).alias("median_seats"),
                        F.count_if("is_24_7").alias("always_open"))
    r = before.crossJoin(after)
    removed = F.col("rows_before") - F.col("rows_after")
    return r.select(
        F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
        removed.cast("bigint").alias("removed"),
        round_half_even(pct(removed, F.col("rows_before")), 2).alias("removed_pct"),
        round_half_even("_mean_rating", 2).alias("mean_rating"),
        F.col("median_seats").cast("double"), F.col("always_open").cast("bigint"),
        round_half_even(pct("always_open", "rows_after"), 2).alias("always_open_pct"))


# --------------------------------------------------------- categories, chains

def categories(cleaned: DataFrame) -> DataFrame:
    """Outlets per non-NULL category with rank 1 for the largest.

    The ranking window runs over the grouped categories, never over outlets.
    """
    counts = (cleaned.where(F.col("category").isNotNull()).groupBy("category")
              .agg(F.count("*").alias("outlets")))
    w = Window.orderBy(F.col("outlets").desc(), F.col("category"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def districts(cleaned: DataFrame) -> DataFrame:
    """Outlets per non-NULL district, most first."""
    return (cleaned.where(F.col("district").isNotNull()).groupBy("district")
            .agg(F.count("*").alias("outlets"))
            .orderBy(F.col("outlets").desc(), "district"))


def central_categories(cleaned: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most common categories among central-district outlets."""
    return (cleaned.where(is_central() & F.col("category").isNotNull())
            .groupBy("category").agg(F.count("*").alias("outlets"))
            .orderBy(F.col("outlets").desc(), "category").limit(k))


def chain_split(cleaned: DataFrame) -> DataFrame:
    """Chain against independent outlets: count and share of flagged rows."""
    counts = (cleaned.where(F.col("chain").isNotNull())
              .groupBy(F.when(F.col("chain") == 1, F.lit("chain"))
                       .otherwise(F.lit("independent")).alias("label"))
              .agg(F.count("*").alias("outlets")))
    s = share(counts, {"outlets": "_pct"})
    return (s.select("label", "outlets", round_half_even("_pct", 2).alias("pct"))
            .orderBy(F.col("outlets").desc(), "label"))


def chain_by_category(cleaned: DataFrame) -> DataFrame:
    """Chain share per category; chains dominate when the rounded share exceeds 50."""
    g = (cleaned.where(F.col("category").isNotNull()).groupBy("category")
         .agg(F.count("*").alias("total"), F.count_if(F.col("chain") == 1).alias("chains")))
    p = round_half_even(pct("chains", "total"), 1)
    return (g.select("category", "total", "chains", p.alias("pct"))
            .withColumn("dominant", F.col("pct") > 50)
            .orderBy(F.col("pct").desc(), "category"))


def district_chain_share(cleaned: DataFrame) -> DataFrame:
    """Chains per district: outlets, chain outlets, their share and the
    district's mean rating; most outlets first.  Outlets without a district
    are left out; a missing chain flag counts as not a chain."""
    g = (cleaned.where(F.col("district").isNotNull()).groupBy("district")
         .agg(F.count("*").alias("outlets"), F.count_if(F.col("chain") == 1).alias("chains"),
              F.avg("rating").alias("mean_rating")))
    return (g.select("district", F.col("outlets").cast("bigint"), F.col("chains").cast("bigint"),
                     pct("chains", "outlets").alias("chain_pct"), "mean_rating")
            .orderBy(F.col("outlets").desc(), "district"))


def chain_rating_gap(cleaned: DataFrame) -> DataFrame:
    """Chain against independent outlets within each category.

    Per category that has both kinds: outlets of each kind, mean rating and
    mean average bill of each, and the chain-minus-independent gaps.  Means
    skip missing values; outlets without a category or chain flag are left
    out.  Largest rating gap first.  One grouped aggregate with conditional
    measures, partial before its shuffle.
    """
    ch, ind = F.col("chain") == 1, F.col("chain") == 0
    rating, bill = F.col("rating"), F.col("middle_avg_bill")
    g = (cleaned.where(F.col("category").isNotNull() & F.col("chain").isNotNull())
         .groupBy("category").agg(
             F.count_if(ch).alias("chain_outlets"), F.count_if(ind).alias("independent_outlets"),
             F.avg(F.when(ch, rating)).alias("chain_rating"),
             F.avg(F.when(ind, rating)).alias("independent_rating"),
             F.avg(F.when(ch, bill)).alias("chain_bill"),
             F.avg(F.when(ind, bill)).alias("independent_bill")))
    return (g.where((F.col("chain_outlets") > 0) & (F.col("independent_outlets") > 0))
            .select("category", F.col("chain_outlets").cast("bigint"),
                    F.col("independent_outlets").cast("bigint"),
                    "chain_rating", "independent_rating",
                    (F.col("chain_rating") - F.col("independent_rating")).alias("rating_gap"),
                    "chain_bill", "independent_bill",
                    (F.col("chain_bill") - F.col("independent_bill")).alias("bill_gap"))
            .orderBy(F.col("rating_gap").desc_nulls_last(), "category"))


def top_chains(cleaned: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest chains by outlets, grouped by normalised name, with the
    first non-NULL category in input order and mean rating and seats."""
    chains = cleaned.where((F.col("chain") == 1) & F.col("name").isNotNull())
    return top_groups(
        chains, ["name"],
        [first_non_null("category", ORDER).alias("first_category"),
         F.count("*").alias("outlets"), F.avg("rating").alias("mean_rating"),
         F.avg(F.col("seats").cast("double")).alias("mean_seats")],
        [F.col("outlets").desc(), F.col("name")], k)


def top_chain_categories(cleaned: DataFrame, k: int = 15) -> DataFrame:
    """Category mix of the ``k`` largest chains."""
    tops = top_chains(cleaned, k)
    counts = (tops.where(F.col("first_category").isNotNull())
              .groupBy(F.col("first_category").alias("category"))
              .agg(F.count("*").alias("chains")))
    s = share(counts, {"chains": "_pct"})
    return (s.select("category", "chains", round_half_even("_pct", 2).alias("pct"))
            .orderBy(F.col("chains").desc(), "category"))


# ---------------------------------------------------------------------- seats

def seat_stats(cleaned: DataFrame) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of non-NULL seats."""
    d = describe(cleaned, "seats", method="local")
    return d.select(F.col("count").cast("bigint"), "mean", "stddev",
                    F.col("min").cast("bigint"), "q1", "median", "q3",
                    F.col("max").cast("bigint"))


def seat_outliers(cleaned: DataFrame, k: float = 1.5) -> DataFrame:
    """Seat fences and the count and share (of all outlets) beyond them."""
    r = iqr_outliers(cleaned, "seats", k=k, method="local").agg(
        F.max("lower").alias("lower"), F.max("upper").alias("upper"), F.count("*").alias("_n"),
        F.count_if("is_outlier").alias("outliers"))
    return r.select("lower", "upper", F.col("outliers").cast("bigint"),
                    round_half_even(pct("outliers", "_n"), 2).alias("pct"))


def seat_histogram(cleaned: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of seats with NULL seats set to the median."""
    filled = impute(cleaned.select("seats"), {"seats": "median"}, method="local")
    return histogram(filled, "seats", bins)


def seat_box(cleaned: DataFrame) -> DataFrame:
    """Box-plot numbers of non-NULL seats."""
    return box_stats(cleaned, "seats", method="local")


def _group_stats(df: DataFrame, by: str, value: str, method: str = "local") -> DataFrame:
    """Per group: mean, continuous median and count of non-NULL ``value``,
    all from one read of ``df``."""
    # ratings and seat counts have few distinct values: one task per group suffices
    return value_profile(df, value, [0.5], by=[by], names=["median"], stddev=False,
                         method=method).select(
        by, "mean", "median", "count")


def seats_by_category(cleaned: DataFrame, k: int = 15) -> DataFrame:
    """Seat median, mean and count per category, the ``k`` largest medians."""
    s = _group_stats(cleaned.where(F.col("category").isNotNull()), "category", "seats")
    return (s.select("category", "median", "mean", "count")
            .orderBy(F.col("median").desc_nulls_last(), "category").limit(k))


# --------------------------------------------------------------------- rating

def rating_by_category(cleaned: DataFrame, k: int = 15) -> DataFrame:
    """Rating mean, median and count per category, the ``k`` largest means."""
    s = _group_stats(cleaned.where(F.col("category").isNotNull()), "category", "rating")
    return s.orderBy(F.col("mean").desc_nulls_last(), "category").limit(k)


def rating_box(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Rating box-plot numbers for the ``k`` categories with most outlets."""
    top = (cleaned.where(F.col("category").isNotNull()).groupBy("category")
           .agg(F.count("*").alias("_c")).orderBy(F.col("_c").desc(), "category").limit(k)
           .select("category"))
    rows = cleaned.join(F.broadcast(top), "category", "left_semi")
    return box_stats(rows, "rating", by=["category"], method="local").orderBy("category")


def rating_spread(cleaned: DataFrame) -> DataFrame:
    """Best and worst category by mean rating and the gap between them."""
    means = (cleaned.where(F.col("category").isNotNull() & F.col("rating").isNotNull())
             .groupBy("category").agg(F.avg("rating").alias("_mean")))
    r = means.agg(F.max_by("category", F.struct("_mean", F.col("category"))).alias("best_category"),
                  F.max("_mean").alias("best_mean"),
                  F.min_by("category", F.struct("_mean", F.col("category")))
                  .alias("worst_category"),
                  F.min("_mean").alias("worst_mean"))
    return r.withColumn("gap", F.col("best_mean") - F.col("worst_mean"))


def rating_tiers(cleaned: DataFrame, high: float = 4.5, low: float = 4.0) -> DataFrame:
    """Categories whose mean rating is at least ``high`` or at most ``low``."""
    s = _group_stats(cleaned.where(F.col("category").isNotNull()), "category", "rating")
    tier = (F.when(F.col("mean") >= high, F.lit("high"))
            .when(F.col("mean") <= low, F.lit("low")))
    return (s.select(tier.alias("tier"), "category", "mean", "median", "count")
            .where(F.col("tier").isNotNull())
            .orderBy("tier", F.col("mean").desc(), "category"))


# ---------------------------------------------------------------- association

def association_frame(cleaned: DataFrame) -> DataFrame:
    """The attributes compared with rating: missing price labelled, missing
    seats set to the median, flags as text."""
    filled = impute(cleaned, {"seats": "median", "price": MISSING_PRICE}, method="local")
    return filled.select(
        "rating", "category", "district", F.col("chain").cast("string").alias("chain"),
        "seats", "price", F.col("is_24_7").cast("string").alias("is_24_7"))


def association_matrix(cleaned: DataFrame, bins: int = 10) -> DataFrame:
    """phi_K for every pair of the compared attributes (49 rows)."""
    return phik_matrix(association_frame(cleaned), ASSOCIATION_COLUMNS, INTERVAL_COLUMNS,
                       bins).orderBy("col_a", "col_b")


def rating_drivers(cleaned: DataFrame, matrix: DataFrame | None = None) -> DataFrame:
    """Attributes ranked by phi_K with rating, with a verbal strength.

    ``matrix`` is a ready ``association_matrix`` to rank; computed when absent.
    """
    m = association_matrix(cleaned) if matrix is None else matrix
    return rank_associations(m, "rating")


def rating_drilldown(cleaned: DataFrame, feature: str | None = None,
                     bins: int = 10, drivers: DataFrame | None = None) -> DataFrame:
    """Rating box-plot numbers per segment of one attribute.

    The attribute defaults to the one most associated with rating, the first of
    ``drivers`` (the ranking, computed when absent).  District is split into
    central and other; seats into equal-width bins; any other attribute by its
    values.  The segments of all attributes are built in one plan and joined
    with the chosen name, so nothing runs before the result is asked for.
    """
    frame = association_frame(cleaned)
    if feature is None:
        ranked = rating_drivers(cleaned) if drivers is None else drivers
        best = ranked.where(F.col("phik").isNotNull()).orderBy(F.desc("phik"), "feature").limit(1)
        chosen = best.agg(F.coalesce(F.max("feature"), F.lit("district")).alias("feature"))
    else:
        chosen = frame.sparkSession.range(1).select(F.lit(feature).alias("feature"))
    ranges = frame.agg(*[f(c).alias(f"_{name}_{c}") for c in INTERVAL_COLUMNS for name, f in (("lo", F.min), ("hi", F.max))])

    def segment(c: str) -> F.Column:
        if c == "district":
            return F.when(is_central(), F.lit("central")).otherwise(F.lit("other"))
        if c not in INTERVAL_COLUMNS:
            return F.col(c).cast("string")
        width = (F.col(f"_hi_{c}") - F.col(f"_lo_{c}")) / F.lit(float(bins))
        idx = F.coalesce(F.floor(F.try_divide(F.col(c) - F.col(f"_lo_{c}"), width)), F.lit(0))
        lo = F.col(f"_lo_{c}") + F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)) * width
        return F.format_string("%.1f-%.1f", lo, lo + width)

    cells = F.array(*[F.struct(F.lit(c).alias("feature"), segment(c).alias("segment")) for c in ASSOCIATION_COLUMNS if c != "rating"])
    rows = (frame.crossJoin(F.broadcast(ranges)).select("rating", F.inline(cells)).where(F.col("segment").isNotNull())
            .join(F.broadcast(chosen), "feature"))
    keys = ["feature", "segment"]
    counts = rows.groupBy(*keys).agg(F.count("rating").alias("count"), F.avg("rating").alias("mean"))
    return (join_on_keys(counts, box_stats(rows, "rating", by=keys, method="local"), keys, "left")
            .select(*keys, "count", "mean", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
            .orderBy("segment"))


# --------------------------------------------------------------------- prices

def bill_coverage(cleaned: DataFrame) -> DataFrame:
    """Outlets with an average bill: all, central and elsewhere."""
    r = billed(cleaned).agg(F.count("*").alias("total"),
                            F.count_if(F.col("location") == "central").alias("central"))
    return r.select(F.col("total").cast("bigint"), F.col("central").cast("bigint"),
                    (F.col("total") - F.col("central")).cast("bigint").alias("other"))


def bill_by_district(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Average-bill mean, median and count per district, the ``k`` largest means."""
    s = _group_stats(billed(cleaned).where(F.col("district").isNotNull()), "district",
                     "middle_avg_bill", method="distributed")
    return s.orderBy(F.col("mean").desc(), "district").limit(k)


def bill_box(cleaned: DataFrame) -> DataFrame:
    """Average-bill box-plot numbers, central against other."""
    return box_stats(billed(cleaned), "middle_avg_bill", by=["location"]).orderBy("location")


def central_premium(cleaned: DataFrame) -> DataFrame:
    """Means and medians of the average bill on both sides, gap and uplift."""
    r = compare_segments(billed(cleaned), "location", "middle_avg_bill",
                         ["central", "other"])
    return r.select("central_mean", "other_mean", "central_median", "other_median", "gap",
                    "uplift_pct")


def bill_cells(cleaned: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per category: mean and median bill in the centre and elsewhere, a side
    left NULL when it has fewer than ``min_rows`` outlets."""
    b = billed(cleaned).where(F.col("category").isNotNull())
    cells = compare_segments(b, "location", "middle_avg_bill", ["central", "other"],
                             by=["category"], min_count=min_rows)
    return cells.select("category", "central_mean", "central_median", "other_mean",
                        "other_median")


def _bill_rank_order() -> list[Column]:
    return [F.coalesce(F.col("central_mean"), F.lit(0.0)).desc(), F.col("category")]


def bill_by_category(cleaned: DataFrame, min_rows: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest central mean bill; a missing side shows 0."""
    cells = bill_cells(cleaned, min_rows)
    zero = F.lit(0.0)
    return (cells.orderBy(*_bill_rank_order()).limit(k)
            .select("category",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in
                      ("central_mean", "central_median", "other_mean", "other_median")]))


def category_price_gap(cleaned: DataFrame, min_rows: int = 10, k: int = 5) -> DataFrame:
    """Central-minus-other mean bill for the first ``k`` bill-table categories,
    skipping those without both sides."""
    cells = bill_cells(cleaned, min_rows).orderBy(*_bill_rank_order()).limit(k)
    return (cells.where(F.col("central_mean").isNotNull() & F.col("other_mean").isNotNull())
            .select("category", "central_mean", "other_mean",
                    (F.col("central_mean") - F.col("other_mean")).alias("gap"))
            .orderBy(F.col("central_mean").desc(), "category"))


# ------------------------------------------------------------ hours and places

def _week_days() -> Column:
    """Map from a day, a range of days or "daily" to a bit for each day, Monday first."""
    spans = {f"{a}-{b}": sum(1 << (i + n) % 7 for n in range((j - i) % 7 + 1))
             for i, a in enumerate(DAYS) for j, b in enumerate(DAYS)}
    spans |= {day: 1 << i for i, day in enumerate(DAYS)} | {EVERY_DAY: 127}
    return F.create_map(*[F.lit(x) for pair in spans.items() for x in pair])


def hours_pattern(hours: Column) -> Column:
    """``round the clock``, ``daily``, ``weekdays only``, ``other`` or ``unknown``.

    The text lists parts such as ``пн-чт 9:00–18:00; сб,вс выходной``, each naming
    days and their times.  An outlet that is open on some days but neither on
    Saturday nor on Sunday works on weekdays only.  Text of another form is unknown.
    """
    text = normalize_text(hours)
    days, times = rf"^({EVERY_DAY}|[а-я]{{2}}[а-я,-]*),? (.+)$", rf"^({DAY_OFF}|круглосуточно|[0-9].*)$"
    week = _week_days()

    def opened(part: Column) -> Column:
        """Bits of the days on which a part says the outlet is open; NULL if it cannot be read."""
        named = F.aggregate(F.split(F.regexp_extract(part, days, 1), ","), F.lit(0),
                            lambda bits, day: bits.bitwiseOR(F.try_element_at(week, day)))
        when = F.regexp_extract(part, days, 2)
        return F.when(when.rlike(times), F.when(when == DAY_OFF, named.bitwiseAND(F.lit(0))).otherwise(named))

    bits = F.aggregate(F.split(text, " ?; ?"), F.lit(0), lambda bits, part: bits.bitwiseOR(opened(part)))
    weekend = bits.bitwiseAND(F.lit(96))
    return (F.when(F.contains(text, F.lit(ROUND_THE_CLOCK)), "round the clock").when(bits == 127, "daily")
            .when((bits > 0) & (weekend == 0), "weekdays only").when(bits.isNotNull(), "other").otherwise("unknown"))


def hours_profile(cleaned: DataFrame, hours: DataFrame) -> DataFrame:
    """Outlets by opening-hours pattern within each category.

    The hours that an outlet's own page gives replace those of the listing.
    """
    pages = hours.select("id", F.col("hours").alias("_page_hours"))
    g = (cleaned.where(F.col("category").isNotNull()).select("id", "category", "hours").join(pages, "id", "left")
         .groupBy("category", hours_pattern(F.coalesce("_page_hours", "hours")).alias("pattern"))
         .agg(F.count("*").alias("outlets")))
    return (share(g, {"outlets": "pct"}, within=["category"])
            .orderBy("category", F.col("outlets").desc(), "pattern"))


def located(cleaned: DataFrame) -> DataFrame:
    """Outlets with a possible place on the globe."""
    return cleaned.where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))


def bill_by_distance(cleaned: DataFrame) -> DataFrame:
    """Average bill per kilometre from the centre, the mean place of the central district's outlets."""
    places = located(cleaned)
    centre = places.where(is_central()).agg(F.avg("lat").alias("_lat"), F.avg("lng").alias("_lng"))
    far = distance_m(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng"))
    bills = (places.where(F.col("middle_avg_bill").isNotNull() & ~F.isnan("middle_avg_bill"))
             .crossJoin(F.broadcast(centre)).where("_lat IS NOT NULL")
             .select(F.floor(far / 1000).cast("int").alias("km"), "middle_avg_bill"))
    found = value_profile(bills, "middle_avg_bill", [0.5], by=["km"], names=["median_bill"], stddev=False)
    return found.select("km", F.col("count").alias("outlets"), F.col("mean").alias("mean_bill"), "median_bill").orderBy("km")


def site_competition(cleaned: DataFrame, within_m: float = 500.0) -> DataFrame:
    """Rivals of the same category within walking distance, per district and category.

    Outlets at one point are counted first.  Points are then filed in cubes with
    edges of ``within_m``, in coordinates from the earth's centre, so that a
    point meets only those of its own and the adjoining cubes, at the poles and
    the date line too.
    """
    spots = located(cleaned).where(F.col("category").isNotNull())
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"_x": F.cos(lat) * F.cos(lng), "_y": F.cos(lat) * F.sin(lng), "_z": F.sin(lat)}
    points = spots.groupBy("category", "lat", "lng").agg(F.count("*").alias("_n")).withColumns(
        {k: F.floor(v * EARTH_RADIUS_M / within_m) for k, v in axes.items()})
    around = points
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    other = points.withColumnsRenamed({"lat": "_lat", "lng": "_lng"})
    near = around.drop("_n").join(other, ["category", *axes]).where(
        distance_m(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng")) <= within_m)
    rivals = near.groupBy("category", "lat", "lng").agg((F.sum("_n") - 1).alias("_rivals"))
    return (spots.where(F.col("district").isNotNull()).groupBy("district", "category", "lat", "lng").agg(F.count("*").alias("_n"))
            .join(rivals, ["category", "lat", "lng"]).groupBy("district", "category").agg(
                F.sum("_n").alias("outlets"), F.try_divide(F.sum(F.col("_n") * F.col("_rivals")), F.sum("_n")).alias("mean_rivals"),
                F.max("_rivals").alias("most_rivals"),
                F.coalesce(F.sum(F.when(F.col("_rivals") == 0, F.col("_n"))), F.lit(0)).cast("bigint").alias("without_rivals"))
            .orderBy(F.col("mean_rivals").desc(), "district", "category"))


def hot_spots(cleaned: DataFrame, within_m: float = 300.0, least: int = 4) -> DataFrame:
    """Where outlets crowd together, whatever district they are in, and which stand apart.

    ``spot`` names a crowd by the smallest id of its core outlets, those with at
    least ``least`` outlets within ``within_m``; outlets without one have NULL.
    """
    spots = materialize(located(cleaned).select("id", "name", "address", "lat", "lng"))
    found = density_clusters(spots, within_m, least)
    return spots.join(found, ["lat", "lng"]).select(
        "id", "name", "address", "is_core", F.col("cluster").alias("spot"), F.col("cluster_rows").alias("spot_outlets"))


# ---------------------------------------------------------------------- study

def study(outlets: DataFrame, prices: DataFrame, raw: DataFrame) -> DataFrame:
    """Every food report stacked as ``(report, row_json)`` rows.

    The cleaned frame and the association matrix feed many reports, so
    each is written once to the checkpoint folder and read from there.
    """
    from ledgerlens.plans.study import as_report_rows

    c = materialize(clean(raw))
    matrix = materialize(association_matrix(c))
    drivers = rating_drivers(c, matrix)
    return as_report_rows({
        "overview": overview(outlets, prices, raw), "missing": missing(raw),
        "missing_samples": missing_samples(raw), "duplicate_counts": duplicate_counts(raw),
        "duplicate_samples": duplicate_samples(raw), "always_open": always_open(c),
        "cleaning_summary": cleaning_summary(raw, c), "categories": categories(c),
        "districts": districts(c), "central_categories": central_categories(c),
        "chain_split": chain_split(c), "chain_by_category": chain_by_category(c),
        "seat_stats": seat_stats(c), "seat_outliers": seat_outliers(c),
        "seat_histogram": seat_histogram(c), "seat_box": seat_box(c),
        "seats_by_category": seats_by_category(c), "rating_by_category": rating_by_category(c),
        "rating_box": rating_box(c), "rating_spread": rating_spread(c),
        "rating_tiers": rating_tiers(c), "association_matrix": matrix,
        "rating_drivers": drivers, "rating_drilldown": rating_drilldown(c, drivers=drivers),
        "top_chains": top_chains(c), "top_chain_categories": top_chain_categories(c),
        "bill_coverage": bill_coverage(c), "bill_by_district": bill_by_district(c),
        "bill_box": bill_box(c), "central_premium": central_premium(c),
        "bill_by_category": bill_by_category(c), "category_price_gap": category_price_gap(c),
    })


# ------------------------------------------------------- (spark, folder) queries

def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean(load(spark, root))


def food_load(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root).select(*LOAD_COLUMNS)


def food_overview(spark: SparkSession, root: str) -> DataFrame:
    return overview(read_table(spark, root, "outlets"), read_table(spark, root, "outlet_prices"),
                    load(spark, root))


def food_missing(spark: SparkSession, root: str) -> DataFrame:
    return missing(load(spark, root))


def food_missing_samples(spark: SparkSession, root: str) -> DataFrame:
    return missing_samples(load(spark, root))


def food_duplicate_counts(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_counts(load(spark, root))


def food_clean(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root).select(*CLEAN_COLUMNS)


def food_duplicate_samples(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_samples(load(spark, root))


def food_always_open(spark: SparkSession, root: str) -> DataFrame:
    return always_open(_clean(spark, root))


def food_cleaning_summary(spark: SparkSession, root: str) -> DataFrame:
    raw = load(spark, root)
    return cleaning_summary(raw, clean(raw))


def food_categories(spark: SparkSession, root: str) -> DataFrame:
    return categories(_clean(spark, root))


def food_districts(spark: SparkSession, root: str) -> DataFrame:
    return districts(_clean(spark, root))


def food_central_categories(spark: SparkSession, root: str) -> DataFrame:
    return central_categories(_clean(spark, root))


def food_chain_split(spark: SparkSession, root: str) -> DataFrame:
    return chain_split(_clean(spark, root))


def food_chain_by_category(spark: SparkSession, root: str) -> DataFrame:
    return chain_by_category(_clean(spark, root))


def food_seat_stats(spark: SparkSession, root: str) -> DataFrame:
    return seat_stats(_clean(spark, root))


def food_seat_outliers(spark: SparkSession, root: str) -> DataFrame:
    return seat_outliers(_clean(spark, root))


def food_seat_histogram(spark: SparkSession, root: str) -> DataFrame:
    return seat_histogram(_clean(spark, root))


def food_seat_box(spark: SparkSession, root: str) -> DataFrame:
    return seat_box(_clean(spark, root))


def food_seats_by_category(spark: SparkSession, root: str) -> DataFrame:
    return seats_by_category(_clean(spark, root))


def food_rating_by_category(spark: SparkSession, root: str) -> DataFrame:
    return rating_by_category(_clean(spark, root))


def food_rating_box(spark: SparkSession, root: str) -> DataFrame:
    return rating_box(_clean(spark, root))


def food_rating_spread(spark: SparkSession, root: str) -> DataFrame:
    return rating_spread(_clean(spark, root))


def food_rating_tiers(spark: SparkSession, root: str) -> DataFrame:
    return rating_tiers(_clean(spark, root))


def food_phik_matrix(spark: SparkSession, root: str) -> DataFrame:
    return association_matrix(_clean(spark, root))


def food_rating_drivers(spark: SparkSession, root: str) -> DataFrame:
    return rating_drivers(_clean(spark, root))


def food_rating_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return rating_drilldown(_clean(spark, root))


def food_district_chain_share(spark: SparkSession, root: str) -> DataFrame:
    return district_chain_share(_clean(spark, root))


def food_chain_rating_gap(spark: SparkSession, root: str) -> DataFrame:
    return chain_rating_gap(_clean(spark, root))


def food_top_chains(spark: SparkSession, root: str) -> DataFrame:
    return top_chains(_clean(spark, root))


def food_top_chain_categories(spark: SparkSession, root: str) -> DataFrame:
    return top_chain_categories(_clean(spark, root))


def food_bill_coverage(spark: SparkSession, root: str) -> DataFrame:
    return bill_coverage(_clean(spark, root))


def food_bill_by_district(spark: SparkSession, root: str) -> DataFrame:
    return bill_by_district(_clean(spark, root))


def food_bill_box(spark: SparkSession, root: str) -> DataFrame:
    return bill_box(_clean(spark, root))


def food_central_premium(spark: SparkSession, root: str) -> DataFrame:
    return central_premium(_clean(spark, root))


def food_bill_by_category(spark: SparkSession, root: str) -> DataFrame:
    return bill_by_category(_clean(spark, root))


def food_category_price_gap(spark: SparkSession, root: str) -> DataFrame:
    return category_price_gap(_clean(spark, root))


def food_hours_profile(spark: SparkSession, root: str) -> DataFrame:
    return hours_profile(_clean(spark, root), read_table(spark, root, "outlet_hours"))


def food_bill_by_distance(spark: SparkSession, root: str) -> DataFrame:
    return bill_by_distance(_clean(spark, root))


def food_site_competition(spark: SparkSession, root: str) -> DataFrame:
    return site_competition(_clean(spark, root))


def food_hot_spots(spark: SparkSession, root: str) -> DataFrame:
    return hot_spots(_clean(spark, root))


def food_study(spark: SparkSession, root: str) -> DataFrame:
    return study(read_table(spark, root, "outlets"), read_table(spark, root, "outlet_prices"),
                 load(spark, root))
