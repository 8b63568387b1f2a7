"""Ticket-sales study: data audit, distributions, outliers and product KPIs.

Inputs are the order lines (``ticket_orders``), the shows they belong to
(``shows``) and two fixed lookup tables (``ticket_cities``,
``ticket_regions``).  Terms used throughout:

* **paid** rows have ``revenue > 0``;
* **rows** is ``COUNT(*)`` (repeated deliveries included) while **orders**
  is the number of distinct non-NULL ``order_id`` values;
* joins are inner, so orders without a known show, city or region drop out;
* revenue is summed as stored, without currency conversion.

Scale notes.  ``shows`` grows with the data, so it is joined without a hint:
Spark broadcasts it while its size stays under the broadcast threshold and
otherwise falls back to a sort-merge join whose hot show (one show holds a
tenth of the orders) adaptive execution splits.  The two lookup tables have
a fixed size and are broadcast explicitly.  Every share divides by a one-row
total of the grouped result.  Distinct counts are exact two-level
aggregates, so a hot show or user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    WHITESPACE_RUN, band, band_order, exact_mean, int_quotient, month_start, pct, ratio, round_half_up,
)
from ledgerlens.operators.dedupe import first_per_key
from ledgerlens.operators.profile import (
    cardinality, date_coverage, frequencies, key_audit, null_counts, row_counts, rule_audit,
)
from ledgerlens.operators.quantiles import exact_quantiles, iqr_outliers
from ledgerlens.operators.shares import metric_table, rare_groups, share, union_all
from ledgerlens.operators.timeseries import (
    activity_distribution, arrival_lag, by_period, cohort_activity, first_seen,
)
from ledgerlens.session import materialize, new_folder
from ledgerlens.sources.tables import read_table, read_table_in_order

MONEY_SUM = "decimal(38,2)"
PCT2 = "decimal(38,2)"

# Revenue bands: label and lower bound; each upper bound (exclusive) is the
# next band's lower bound.
REVENUE_BANDS = [
    ("до 500", None), ("500-1000", 500), ("1000-2000", 1000),
    ("2000-5000", 2000), ("5000-10000", 5000), ("более 10000", 10000),
]


# --------------------------------------------------------------------- inputs

def load(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n)
            for n in ("ticket_orders", "shows", "ticket_cities", "ticket_regions")}


def paid(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("revenue") > 0)


def with_show(orders: DataFrame, shows: DataFrame, *cols: str) -> DataFrame:
    """Orders inner-joined to the listed show columns."""
    return orders.join(shows.select("event_id", *cols), "event_id")


def with_city(orders: DataFrame, shows: DataFrame, cities: DataFrame, *cols: str) -> DataFrame:
    """Orders joined through their show to the (fixed-size) city table."""
    o = with_show(orders, shows, "city_id")
    return o.join(F.broadcast(cities.select("city_id", *cols)), "city_id")


def with_region(orders: DataFrame, shows: DataFrame, cities: DataFrame,
                regions: DataFrame) -> DataFrame:
    """Orders joined through show and city to the region name."""
    o = with_city(orders, shows, cities, "region_id")
    return o.join(F.broadcast(regions.select("region_id", "region_name")), "region_id")


def _orders() -> F.Column:
    return F.count_distinct("order_id").alias("orders_count")


def _rows(weight: str | None) -> F.Column:
    """Number of order rows; ``weight`` names the column that holds it in summed rows."""
    return (F.sum(weight) if weight else F.count("*")).alias("orders_count")


def _revenue() -> F.Column:
    return F.sum("revenue").cast(MONEY_SUM).alias("total_revenue")


def order_kinds(orders: DataFrame) -> DataFrame:
    """Rows (``_n``) and revenue per combination of the attributes with few values each."""
    return orders.groupBy("device_type_canonical", "currency_code", "cinema_circuit", "age_limit", "service_name").agg(
        F.count("*").alias("_n"), F.sum("revenue").alias("revenue"))


def event_type_sales(t: dict[str, DataFrame]) -> DataFrame:
    """Distinct orders, revenue and known cities (``_cities``) per show type."""
    # the cities are a fixed table, so a set of them is small
    known = F.broadcast(t["ticket_cities"].select("city_id", F.col("city_id").alias("_city")))
    sold = with_show(t["ticket_orders"], t["shows"], "event_type_main", "city_id").join(known, "city_id", "left")
    return sold.groupBy("event_type_main").agg(_orders(), _revenue(), F.collect_set("_city").alias("_cities"))


# --------------------------------------------------------------- data audit

def row_count_report(t: dict[str, DataFrame]) -> DataFrame:
    """Row count of each of the four tables."""
    return row_counts({n: t[n] for n in ("ticket_orders", "shows", "ticket_cities",
                                         "ticket_regions")})


def key_audit_report(t: dict[str, DataFrame]) -> DataFrame:
    """Rows minus distinct non-NULL primary-key values per table."""
    return key_audit({
        "ticket_orders.order_id": (t["ticket_orders"], "order_id"),
        "shows.event_id": (t["shows"], "event_id"),
        "ticket_cities.city_id": (t["ticket_cities"], "city_id"),
        "ticket_regions.region_id": (t["ticket_regions"], "region_id"),
    })


def null_audit_report(orders: DataFrame) -> DataFrame:
    """NULL counts of the main order columns, in one scan."""
    row = null_counts(orders, {
        "null_pk": "order_id", "null_fk": "event_id", "null_user": "user_id",
        "null_revenue": "revenue", "null_total": "total", "null_tickets": "tickets_count"})
    return row.select(F.lit("ticket_orders").alias("table_name"),
                      *[F.col(c).cast("bigint") for c in row.columns])


def value_counts(df: DataFrame, col: str, name: str, order: str = "count_desc",
                 keep_null: bool = True, weight: str | None = None) -> DataFrame:
    return frequencies(df, col, name=name, keep_null=keep_null, order=order, weight=weight)


def revenue_stats(orders: DataFrame) -> DataFrame:
    """Profile of non-NULL revenue: counts, extremes, exact quartiles, mean, deviation."""
    r = orders.where(F.col("revenue").isNotNull())
    base = r.agg(
        F.count("*").alias("total_orders"),
        F.count_if(F.col("revenue") == 0).alias("zero_revenue"),
        F.count_if(F.col("revenue") < 0).alias("negative_revenue"),
        F.min("revenue").alias("min_revenue"), F.max("revenue").alias("max_revenue"),
        exact_mean("revenue").alias("avg_revenue"),
        F.stddev_samp(F.col("revenue").cast("double")).alias("stddev"))
    q = exact_quantiles(r, "revenue", [0.25, 0.5, 0.75], names=["q1", "median", "q3"])
    return base.crossJoin(q.drop("n")).select(
        "total_orders", "zero_revenue", "negative_revenue", "min_revenue", "q1", "median",
        "avg_revenue", "q3", "max_revenue", "stddev")


def top_orders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` order rows with the highest non-NULL revenue."""
    cols = ["order_id", "user_id", "event_id", "revenue", "tickets_count", "created_dt_msk"]
    return (orders.where(F.col("revenue").isNotNull()).select(*cols)
            .orderBy(F.col("revenue").desc(), F.col("order_id").asc_nulls_last(),
                     F.col("user_id").asc_nulls_last(), F.col("event_id").asc_nulls_last())
            .limit(k))


def plausibility_rules() -> dict[str, F.Column]:
    """Conditions on revenue, total and tickets that a sound order line never meets."""
    r, tot, tk = F.col("revenue"), F.col("total"), F.col("tickets_count")
    return {
        "revenue_gt_total": r > tot,
        "invalid_tickets": tk <= 0,
        "free_orders_with_tickets": (tot == 0) & (tk > 0),
        "null_revenue_but_total_exists": r.isNull() & tot.isNotNull(),
    }


def rule_audit_report(orders: DataFrame) -> DataFrame:
    """Rows breaking each of the plausibility rules."""
    return rule_audit(orders, plausibility_rules())


def duplicate_deliveries(orders: DataFrame) -> DataFrame:
    """Whole-row copies of order lines per order date and ticket operator.

    A copy is a row equal to another in every column (NULLs equal), the
    trace of a line delivered twice by the feed.  Per (date, operator) with
    at least one copy: rows, distinct rows, surplus copies, their share of
    the rows and the most copies of one line; most copies first.

    Finding copies groups on every column, so the shuffle hashes whole rows
    and spreads a hot show or user evenly; the map-side partial aggregate
    folds copies that meet in one task before the shuffle.  The second
    aggregate sees one row per distinct line and is partial as well.
    """
    lines = orders.groupBy(*orders.columns).agg(F.count("*").alias("_copies"))
    g = lines.groupBy(F.col("created_dt_msk").alias("order_date"), "service_name").agg(
        F.sum("_copies").alias("rows"), F.count("*").alias("distinct_rows"),
        F.max("_copies").alias("max_copies"))
    surplus = F.col("rows") - F.col("distinct_rows")
    return (g.select("order_date", "service_name", F.col("rows").cast("bigint"),
                     F.col("distinct_rows").cast("bigint"),
                     surplus.cast("bigint").alias("surplus_copies"),
                     pct(surplus, "rows").alias("surplus_pct"),
                     F.col("max_copies").cast("bigint"))
            .where(F.col("surplus_copies") > 0)
            .orderBy(F.col("surplus_copies").desc(), F.col("order_date").asc_nulls_last(),
                     F.col("service_name").asc_nulls_last()))


def late_arrivals(orders: DataFrame, order: tuple[str, str] = ("_file", "_row")) -> DataFrame:
    """Order rows by how many days they arrive behind the feed.

    ``orders`` carries its arrival order in the ``order`` columns (file and
    row index).  A row's lag is how far its order timestamp lies behind the
    latest timestamp of all rows that arrived before it, rounded up to whole
    days; rows in time have lag 0 and rows without a timestamp are left out.
    Per lag: rows, their share of timestamped rows, and the cumulative share
    with at most that lag -- the rows an event-time watermark of that many
    days would still accept.
    """
    lagged = arrival_lag(orders, "created_ts_msk", order)
    days = F.ceil(F.col("lag_seconds") / F.lit(86400.0)).cast("int")
    g = lagged.groupBy(days.alias("lag_days")).agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    running = F.sum("rows").over(Window.orderBy("lag_days")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (g.select("lag_days", F.col("rows").cast("bigint"), pct("rows", total).alias("pct"),
                     pct(running, total).alias("cumulative_pct"))
            .orderBy("lag_days"))


def date_coverage_report(orders: DataFrame) -> DataFrame:
    c = date_coverage(orders, "created_dt_msk")
    return c.select(F.col("first_date").alias("first_order_date"),
                    F.col("last_date").alias("last_order_date"),
                    F.col("range_days").cast("int").alias("date_range_days"),
                    F.col("months").cast("bigint").alias("months_count"))


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Rows, revenue, mean revenue and distinct users per month."""
    src = orders.where(F.col("revenue").isNotNull())
    return by_period(src, "created_dt_msk", "month", [
        F.count("*").alias("orders_count"), _revenue(),
        exact_mean("revenue").alias("avg_revenue"),
        F.count_distinct("user_id").alias("unique_users")])


def weekday_mix(orders: DataFrame) -> DataFrame:
    """Rows and mean revenue per weekday, with the share of the week."""
    g = by_period(orders, "created_dt_msk", "weekday", [
        F.count("*").alias("orders_count"), exact_mean("revenue").alias("avg_revenue")])
    s = share(g, {"orders_count": "_pct"})
    return s.select("day_number", "day_name", "orders_count", "avg_revenue",
                    round_half_up("_pct", 2).cast(PCT2).alias("percent_of_week")
                    ).orderBy("day_number")


# ---------------------------------------------------------- distributions

def _mix(grouped: DataFrame, key: str) -> DataFrame:
    s = share(grouped, {"orders_count": "_pct"})
    return s.select(key, "orders_count", "total_revenue",
                    round_half_up("_pct", 2).cast(PCT2).alias("percent_of_total")
                    ).orderBy(F.col("orders_count").desc(), F.col(key).asc_nulls_last())


def mix_by_rows(orders: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """Rows and revenue per value of ``key`` with its share of all rows."""
    g = orders.groupBy(key).agg(_rows(weight), _revenue())
    return _mix(g, key)


def mix_event_type(orders: DataFrame, shows: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    """``sold`` is ``event_type_sales`` of the same tables when the caller has it already."""
    g = sold or (with_show(orders, shows, "event_type_main").groupBy("event_type_main")
                 .agg(_orders(), _revenue()))
    return _mix(g, "event_type_main")


def mix_region(t: dict[str, DataFrame]) -> DataFrame:
    o = with_region(t["ticket_orders"], t["shows"], t["ticket_cities"], t["ticket_regions"])
    return _mix(o.groupBy("region_name").agg(_orders(), _revenue()), "region_name")


def revenue_outliers(orders: DataFrame, k: float = 3.0) -> DataFrame:
    """Paid rows above ``q3 + k * IQR`` of paid revenue, from its distinct values and their counts."""
    values = paid(orders).groupBy("revenue").agg(F.count("*").alias("_n"))
    flagged = iqr_outliers(values, "revenue", k=k, sides="upper", flag="_far", weight="_n")
    rows = F.sum("_n")
    return flagged.agg(
        F.coalesce(rows, F.lit(0)).alias("total_orders"),
        F.try_divide(F.sum(F.col("revenue") * F.col("_n").cast("decimal(18,0)")), rows).cast("double").alias("avg_revenue"),
        F.max("median").alias("median_revenue"), F.min("revenue").alias("min_revenue"), F.max("revenue").alias("max_revenue"),
        F.coalesce(F.sum(F.when(F.col("_far"), F.col("_n"))), F.lit(0)).alias("outliers_count")).withColumn(
        "outliers_pct", pct("outliers_count", "total_orders"))


def currency_shares(orders: DataFrame) -> DataFrame:
    g = paid(orders).groupBy("currency_code").agg(
        F.count("*").alias("orders_count"), _revenue())
    s = share(g, {"orders_count": "orders_percent", "total_revenue": "revenue_percent"})
    return s.select("currency_code", "orders_count", "orders_percent", "total_revenue",
                    "revenue_percent").orderBy(F.col("orders_count").desc(), "currency_code")


def cardinality_report(t: dict[str, DataFrame]) -> DataFrame:
    """Distinct values of the main attributes; one aggregate per table."""
    return union_all([
        cardinality(t["shows"], {"event_types": "event_type_main", "venues": "venue_id"}),
        cardinality(t["ticket_orders"], {"devices": "device_type_canonical",
                                         "currencies": "currency_code",
                                         "operators": "service_name"}),
        cardinality(t["ticket_cities"], {"cities": "city_name"}),
        cardinality(t["ticket_regions"], {"regions": "region_name"}),
    ])


def share_event_type(orders: DataFrame, shows: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    g = sold or (with_show(orders, shows, "event_type_main").groupBy("event_type_main")
                 .agg(_orders()))
    return (share(g.select("event_type_main", "orders_count"), {"orders_count": "percent"})
            .orderBy(F.col("orders_count").desc(), "event_type_main"))


def share_device(orders: DataFrame, weight: str | None = None) -> DataFrame:
    g = orders.groupBy("device_type_canonical").agg(_rows(weight))
    return (share(g, {"orders_count": "percent"})
            .orderBy(F.col("orders_count").desc(), "device_type_canonical"))


def top_cities(t: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """Top city names by distinct orders; the share is taken before the limit."""
    o = with_city(t["ticket_orders"], t["shows"], t["ticket_cities"], "city_name")
    g = o.groupBy("city_name").agg(_orders())
    return (share(g, {"orders_count": "percent"})
            .orderBy(F.col("orders_count").desc(), "city_name").limit(k))


def rare_event_types(orders: DataFrame, shows: DataFrame, below: int = 50, sold: DataFrame | None = None) -> DataFrame:
    g = sold or (with_show(orders, shows, "event_type_main").groupBy("event_type_main")
                 .agg(_orders()))
    return rare_groups(g.select("event_type_main", "orders_count"), "orders_count", below, ["event_type_main"])


def rare_operators(orders: DataFrame, below: int = 10, weight: str | None = None) -> DataFrame:
    g = orders.groupBy("service_name").agg(_rows(weight))
    return rare_groups(g, "orders_count", below, ["service_name"])


def audit_summary(t: dict[str, DataFrame], outlier_k: float = 3.0, rare_rows: int = 10,
                  rare_orders: int = 50, outliers: DataFrame | None = None,
                  kinds: DataFrame | None = None, sold: DataFrame | None = None) -> DataFrame:
    """Nine audit figures as metric/value rows.

    ``outliers`` is the ``revenue_outliers`` report for the same orders and
    ``outlier_k`` when the caller has built it already; passing it lets a
    whole-study job share one plan for it.  So do ``kinds`` (``order_kinds``)
    and ``sold`` (``event_type_sales``).
    """
    orders, shows = t["ticket_orders"], t["shows"]
    kinds = kinds or order_kinds(orders)
    base = kinds.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("all_rows"), F.count_distinct("currency_code").alias("currencies"),
                     F.count_distinct("device_type_canonical").alias("devices"))
    ops = (kinds.groupBy("service_name").agg(F.sum("_n").alias("_n")).where(F.col("_n") < rare_rows)
           .agg(F.count("*").alias("rare_operators")))
    if outliers is None:
        outliers = revenue_outliers(orders, outlier_k)
    out = outliers.select(
        F.col("outliers_count").alias("revenue_outliers"),
        F.col("outliers_pct").alias("outlier_pct"))
    types = shows.agg(F.count_distinct("event_type_main").alias("event_types"))
    sold = sold or event_type_sales(t)
    rtypes = sold.agg(F.size(F.array_distinct(F.flatten(F.collect_list("_cities")))).alias("cities_with_orders"),
                      F.count_if(F.col("orders_count") < rare_orders).alias("rare_event_types"))
    row = base
    for part in (out, types, ops, rtypes):
        row = row.crossJoin(part)
    return metric_table(row, ["all_rows", "revenue_outliers", "outlier_pct", "currencies",
                              "event_types", "devices", "cities_with_orders",
                              "rare_operators", "rare_event_types"])


# ------------------------------------------------------------------- KPIs

def kpis(orders: DataFrame) -> DataFrame:
    """Headline paid figures; the last two are integer quotients."""
    row = paid(orders).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("total_users"),
        F.sum("tickets_count").cast("bigint").alias("total_tickets_sold"),
        _revenue(), exact_mean("revenue").alias("avg_revenue_per_order"))
    return row.select(
        "total_orders", "total_users", "total_tickets_sold", "total_revenue",
        "avg_revenue_per_order",
        ratio("total_revenue", "total_tickets_sold").alias("avg_revenue_per_ticket"),
        int_quotient("total_orders", "total_users").alias("orders_per_user"),
        int_quotient("total_tickets_sold", "total_orders").alias("avg_tickets_per_order"))


def monthly_kpis(orders: DataFrame) -> DataFrame:
    g = by_period(paid(orders), "created_dt_msk", "month", [
        _orders(), F.count_distinct("user_id").alias("unique_users"),
        F.sum("tickets_count").cast("bigint").alias("tickets_sold"), _revenue(),
        exact_mean("revenue").alias("avg_revenue_per_order")],
        running={"total_revenue": "cumulative_revenue"})
    return g.select("month", "orders_count", "unique_users", "tickets_sold", "total_revenue",
                    "avg_revenue_per_order",
                    ratio("total_revenue", "tickets_sold").alias("avg_revenue_per_ticket"),
                    F.col("cumulative_revenue").cast(MONEY_SUM)).orderBy("month")


def _revenue_by(src: DataFrame, key: list[str]) -> DataFrame:
    g = src.groupBy(*key).agg(
        _orders(), F.sum("tickets_count").cast("bigint").alias("tickets_sold"), _revenue(),
        exact_mean("revenue").alias("avg_revenue_per_order"))
    return share(g, {"total_revenue": "revenue_share_percent",
                     "tickets_sold": "tickets_share_percent"})


def revenue_event_type(orders: DataFrame, shows: DataFrame) -> DataFrame:
    s = _revenue_by(with_show(paid(orders), shows, "event_type_main"), ["event_type_main"])
    return s.select("event_type_main", "orders_count", "tickets_sold", "total_revenue",
                    "avg_revenue_per_order", "revenue_share_percent", "tickets_share_percent"
                    ).orderBy(F.col("total_revenue").desc(), "event_type_main")


def revenue_device(orders: DataFrame) -> DataFrame:
    s = _revenue_by(paid(orders), ["device_type_canonical"])
    return s.select("device_type_canonical", "orders_count", "tickets_sold", "total_revenue",
                    "avg_revenue_per_order", "revenue_share_percent", "tickets_share_percent"
                    ).orderBy(F.col("total_revenue").desc(), "device_type_canonical")


def revenue_region(t: dict[str, DataFrame]) -> DataFrame:
    """Paid orders, tickets and revenue per region, with revenue share."""
    o = with_region(paid(t["ticket_orders"]), t["shows"], t["ticket_cities"],
                    t["ticket_regions"])
    g = o.groupBy("region_name").agg(
        _orders(), F.sum("tickets_count").cast("bigint").alias("tickets_sold"), _revenue())
    return (share(g, {"total_revenue": "revenue_share_percent"})
            .orderBy(F.col("total_revenue").desc(), "region_name"))


def top_events(orders: DataFrame, shows: DataFrame, k: int = 10) -> DataFrame:
    o = with_show(paid(orders), shows, "event_name_code", "event_type_main")
    g = o.groupBy("event_name_code", "event_type_main").agg(
        _orders(), F.sum("tickets_count").cast("bigint").alias("tickets_sold"), _revenue(),
        exact_mean("revenue").alias("avg_revenue_per_order"),
        F.min("created_dt_msk").alias("first_order_date"),
        F.max("created_dt_msk").alias("last_order_date"))
    return g.orderBy(F.col("total_revenue").desc(), "event_name_code",
                     "event_type_main").limit(k)


def weekday_kpis(orders: DataFrame) -> DataFrame:
    return by_period(paid(orders), "created_dt_msk", "weekday", [
        _orders(), _revenue(), exact_mean("revenue").alias("avg_revenue_per_order"),
        F.sum("tickets_count").cast("bigint").alias("tickets_sold"),
        F.avg("tickets_count").alias("avg_tickets_per_order")])


def revenue_bands(orders: DataFrame) -> DataFrame:
    """Paid rows in revenue bands with upper bounds exclusive."""
    r = F.col("revenue")
    conds = []
    for i, (label, _) in enumerate(REVENUE_BANDS):
        upper = REVENUE_BANDS[i + 1][1] if i + 1 < len(REVENUE_BANDS) else None
        conds.append((label, r < upper if upper is not None else F.lit(True)))
    src = paid(orders).withColumn("revenue_bucket", band(conds))
    g = src.groupBy("revenue_bucket").agg(
        _orders(), _revenue(), exact_mean("revenue").alias("avg_revenue"),
        F.count_distinct("user_id").alias("unique_users"))
    return (g.withColumn("_o", band_order(conds, "revenue_bucket")).orderBy("_o")
            .drop("_o"))


def engagement(orders: DataFrame, k: int = 20) -> DataFrame:
    """Users by number of distinct paid orders: the ``k`` smallest counts."""
    d = activity_distribution(paid(orders), "user_id", "order_id",
                              n_col="user_orders_count", entities_col="users_count",
                              events_col="total_orders", share_col="orders_share_percent")
    return (d.select(F.col("user_orders_count").cast("bigint"),
                     F.col("users_count").cast("bigint"),
                     F.col("total_orders").cast("bigint"), "orders_share_percent")
            .orderBy("user_orders_count").limit(k))


def new_users(orders: DataFrame) -> DataFrame:
    return first_seen(paid(orders), "user_id", "created_dt_msk", "month",
                      count_col="new_users")


def operator_trend(orders: DataFrame) -> DataFrame:
    """Paid orders and revenue per ticket operator and calendar month, with
    each operator's share of that month's paid revenue; rows without an
    order date are left out.  Calendar order, largest revenue first.

    One partial aggregate on (month, operator); the share divides by a
    window total over the grouped rows of one month, so the window holds
    one row per operator, never the order rows.
    """
    g = (paid(orders).where(F.col("created_dt_msk").isNotNull())
         .groupBy(month_start("created_dt_msk").alias("month"), "service_name")
         .agg(_orders(), _revenue()))
    s = share(g, {"total_revenue": "revenue_share_percent"}, within=["month"])
    return (s.select("month", "service_name", "orders_count", "total_revenue",
                     "revenue_share_percent")
            .orderBy("month", F.col("total_revenue").desc(), F.col("service_name").asc_nulls_last()))


def repeat_interval(orders: DataFrame) -> DataFrame:
    """Days between a user's consecutive paid-order days, as a distribution.

    Each user's paid orders are reduced to the distinct calendar days on
    which they ordered; the interval is the number of days from one such
    day to the next.  Per interval: how often it occurs, its share of all
    intervals and the cumulative share; shortest first.  Users with one
    ordering day contribute nothing; rows without a user or date are left
    out.

    The reduction to (user, day) pairs comes first, so the window that
    looks at a user's previous day holds at most one row per calendar day,
    however many orders the most active user places.
    """
    days = (paid(orders).where(F.col("user_id").isNotNull() & F.col("created_dt_msk").isNotNull())
            .select("user_id", F.col("created_dt_msk").alias("_day")).distinct())
    prev = F.lag("_day").over(Window.partitionBy("user_id").orderBy("_day"))
    gaps = days.select(F.datediff(F.col("_day"), prev).alias("interval_days")).where(
        F.col("interval_days").isNotNull())
    g = gaps.groupBy("interval_days").agg(F.count("*").alias("intervals"))
    total = F.sum("intervals").over(Window.partitionBy())
    running = F.sum("intervals").over(Window.orderBy("interval_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return (g.select(F.col("interval_days").cast("int"), F.col("intervals").cast("bigint"),
                     pct("intervals", total).alias("pct"),
                     pct(running, total).alias("cumulative_pct"))
            .orderBy("interval_days"))


def retention(orders: DataFrame) -> DataFrame:
    """Paying users by month of first paid order, and how many of each such
    cohort pay again in each later month (month offset 0 is the first)."""
    return cohort_activity(paid(orders), "user_id", "created_dt_msk", count_col="users")


def hourly(orders: DataFrame) -> DataFrame:
    return by_period(paid(orders), "created_ts_msk", "hour", [
        _orders(), _revenue(), exact_mean("revenue").alias("avg_revenue"),
        F.sum("tickets_count").cast("bigint").alias("tickets_sold")])


def kpi_summary(orders: DataFrame) -> DataFrame:
    """Eight figures: orders and users over all rows, the rest over paid rows."""
    is_paid = F.col("revenue") > 0
    rev = F.when(is_paid, F.col("revenue"))
    tk = F.when(is_paid, F.col("tickets_count"))
    row = orders.agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("users"),
        F.sum(rev).alias("revenue"), F.sum(tk).alias("tickets"),
        exact_mean(rev).alias("avg_revenue"), F.avg(tk).alias("avg_tickets"),
        F.max(rev).alias("max_revenue"), F.min(rev).alias("min_revenue"))
    return metric_table(row, ["orders", "users", "revenue", "tickets", "avg_revenue",
                              "avg_tickets", "max_revenue", "min_revenue"])


def with_place(rows: DataFrame, t: dict[str, DataFrame], event_col: str = "event_id") -> DataFrame:
    """Attach show name, event type, city and region; rows without a match stay."""
    shows = t["shows"].select(F.col("event_id").alias("_event"), "event_name_code", "event_type_main", "city_id")
    return (rows.join(shows, F.col(event_col) == F.col("_event"), "left")
            .join(F.broadcast(t["ticket_cities"]), "city_id", "left")
            .join(F.broadcast(t["ticket_regions"]), "region_id", "left").drop("_event", "city_id", "region_id"))


def order_mart(t: dict[str, DataFrame]) -> DataFrame:
    """Distinct order lines with their place and ``broken_rules``, the names of the
    plausibility rules that a line breaks.

    Grouping on all columns spreads a hot show or user over all tasks.
    """
    rules = [F.when(rule, F.lit(name)) for name, rule in plausibility_rules().items()]
    lines = t["ticket_orders"].distinct()
    return (with_place(lines, t)
            .withColumn("event_type", F.regexp_replace(F.lower("event_type_main"), f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", ""))
            .select(*lines.columns, "event_name_code", "event_type", "city_name", "region_name",
                    F.array_compact(F.array(*rules)).alias("broken_rules")))


def write_order_mart(t: dict[str, DataFrame], folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the mart under ``folder`` and return its clean and its quarantined lines.

    One pass over the orders writes both, as the partitions
    ``quarantined=false`` and ``quarantined=true`` of one Parquet table.  The
    folder must not exist yet.
    """
    mart = order_mart(t)
    mart.withColumn("quarantined", F.size("broken_rules") > 0).write.partitionBy("quarantined").parquet(folder)
    written = mart.sparkSession.read.schema(f"{mart._jdf.schema().toDDL()}, quarantined boolean").parquet(folder)
    return (written.where("NOT quarantined").drop("broken_rules", "quarantined"),
            written.where("quarantined").drop("quarantined"))


def user_profiles(t: dict[str, DataFrame]) -> DataFrame:
    """One row per paying user: orders, tickets, revenue, first and last day, how
    and where the first order was made, and whether the user came back.

    Order lines are sent once.  A user's orders are then folded into one row before
    the next shuffle, so a hot user costs one row per task; shows are joined to the
    users' first orders only.
    """
    lines = distinct_by_order(paid(t["ticket_orders"]).where(F.col("user_id").isNotNull()))
    place = [x for c in ("created_ts_msk", "order_id", "event_id", "device_type_canonical")
             for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    placed = lines.groupBy("user_id", "order_id", "_unnumbered").agg(
        F.sum("tickets_count").alias("tickets"), F.sum("revenue").alias("revenue"), F.min("created_dt_msk").alias("first_day"),
        F.max("created_dt_msk").alias("last_day"), F.min(F.struct(*place)).alias("_first"))
    users = placed.groupBy("user_id").agg(
        F.count("order_id").alias("orders"), F.sum("tickets").alias("tickets"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.min("_first").alias("_first"))
    users = users.withColumns({"_event_id": F.col("_first.event_id"), "first_device": F.col("_first.device_type_canonical")})
    return with_place(users, t, "_event_id").select(
        "user_id", "orders", "tickets", "revenue", "first_day", "last_day", "first_device",
        F.col("event_type_main").alias("first_event_type"), F.col("region_name").alias("first_region"),
        (F.col("orders") >= 2).alias("returned"))


def return_factors(profiles: DataFrame) -> DataFrame:
    """Returning users by device, event type and region of their first order."""
    factors = [F.struct(F.lit(name).alias("factor"), F.col(f"first_{name}").alias("value"))
               for name in ("device", "event_type", "region")]
    g = profiles.select("returned", F.inline(F.array(*factors))).groupBy("factor", "value").agg(
        F.count("*").alias("users"), F.count_if("returned").alias("returned_users"))
    return (g.withColumn("return_pct", pct("returned_users", "users"))
            .orderBy("factor", F.col("users").desc(), F.col("value").asc_nulls_last()))


#: Log of the number of registers in a stored user sketch; 14 keeps errors near 1 %.
SKETCH_SIZE = 14


def _periods(day: str) -> F.Column:
    """The day itself, its week from Monday, its month and all days, as ``(period, start)``."""
    starts = {"day": F.col(day), "week": F.trunc(day, "week"), "month": F.trunc(day, "month"), "all": F.lit(None).cast("date")}
    return F.inline(F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in starts.items()]))


def write_daily_audience(orders: DataFrame, folder: str) -> DataFrame:
    """Write one sketch of the ordering users per day to a new folder and return the table."""
    known = orders.where("user_id IS NOT NULL AND created_dt_msk IS NOT NULL")
    days = known.groupBy(F.col("created_dt_msk").alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
    days.write.parquet(folder)
    return days.sparkSession.read.schema("day date, users binary").parquet(folder)


def audience(days: DataFrame) -> DataFrame:
    """Estimated users per day, week, month and overall, from daily sketches alone."""
    merged = days.select("day", "users", _periods("day")).groupBy("period", "start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users"), F.min("day").alias("_first"))
    return merged.select("period", F.coalesce("start", "_first").alias("start"), "users")


def audience_error(orders: DataFrame, estimated: DataFrame) -> DataFrame:
    """One row: the largest relative error of ``estimated`` against exact counts.

    A user counts in a period on the first of their days in it, so one pass over
    each user's days gives the users new to every period, day by day.
    """
    days = orders.where("user_id IS NOT NULL AND created_dt_msk IS NOT NULL").select("user_id", F.col("created_dt_msk").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    counts = days.withColumn("_before", before).groupBy("day").agg(
        F.count("*").alias("new_day"), F.count_if(F.col("_before").isNull()).alias("new_all"),
        *(F.count_if(F.col("_before").isNull() | (F.trunc("_before", name) < F.trunc("day", name))).alias(f"new_{name}") for name in ("week", "month")))
    new = F.coalesce(*(F.when(F.col("period") == name, F.col(f"new_{name}")) for name in ("day", "week", "month", "all")))
    exact = (counts.select("*", _periods("day")).groupBy("period", "start").agg(F.sum(new).alias("_exact"), F.min("day").alias("_first"))
             .select("period", F.coalesce("start", "_first").alias("start"), "_exact"))
    return estimated.join(exact, ["period", "start"]).agg(F.max(F.abs(F.col("users") / F.col("_exact") - 1)).alias("largest_error"))


def known_purchases(orders: DataFrame) -> DataFrame:
    """Paid rows whose user and time are known."""
    return paid(orders).where("user_id IS NOT NULL AND created_ts_msk IS NOT NULL")


def distinct_by_order(orders: DataFrame) -> DataFrame:
    """Distinct rows, with all rows of a user's order in one task, in the order of their times.

    Grouping them by ``user_id``, ``order_id`` and ``_unnumbered`` needs no further
    shuffle or sort.  ``_unnumbered`` is the time of rows without an order, and
    spreads those of a hot user.
    """
    order = ["user_id", "order_id", "_unnumbered"]
    dealt = orders.withColumn("_unnumbered", F.when(F.col("order_id").isNull(), F.col("created_ts_msk"))).repartition(*order)
    keys = dict.fromkeys([*order, "created_ts_msk", *orders.columns])
    return first_per_key(dealt, [*keys], ["user_id"])


def sessions(orders: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Purchase sessions: a user's paid rows, each less than ``gap_minutes`` after the one before.

    Rows of one user in the same slot of ``gap_minutes`` always share a session,
    so slots are summed first and only they are put in order: a user with a third
    of all rows costs one ordered row per slot.  An order counts in its first slot
    of a session.  Orders that were in an earlier slot too are summed apart by that
    slot (``before``), as it may belong to the same session.
    ``streaming.user_sessions`` gives the same sessions from a feed.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    # a slot is named by its end
    rows = distinct_by_order(known_purchases(orders)).withColumn("slot", F.window("created_ts_msk", f"{gap_minutes} minutes")["end"])
    before = F.lag("slot").over(Window.partitionBy("user_id", "order_id", "_unnumbered").orderBy("created_ts_msk"))
    rows = rows.withColumn("before", before).withColumn("counts", F.expr("order_id IS NOT NULL AND (before IS NULL OR before < slot)"))
    slots = rows.groupBy("user_id", "slot", F.when(F.col("counts"), F.col("before")).alias("before")).agg(
        F.min("created_ts_msk").alias("start"), F.max("created_ts_msk").alias("end"), F.count_if("counts").alias("orders"),
        F.sum("tickets_count").alias("tickets"), F.sum("revenue").alias("revenue"))
    in_order = Window.partitionBy("user_id").orderBy("start")
    latest = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.when(F.coalesce(F.col("start") >= latest + gap, F.lit(True)), F.col("start"))
    return (slots.withColumn("opened", opened).withColumn("first_ts", F.max("opened").over(in_order)).groupBy("user_id", "first_ts")
            .agg(F.max("end").alias("last_ts"), F.sum(F.expr("IF(before > first_ts, 0, orders)")).alias("orders"),
                 F.sum("tickets").alias("tickets"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")))


def one_time_buyers(orders: DataFrame, days: int = 30) -> DataFrame:
    """Users who placed no other order within ``days`` of their first paid one.

    Users whose time isn't over by the latest row are left out.  Rows are folded
    per order first; of a user's orders only the earliest three matter.
    ``streaming.lapsed_buyers`` names the same users from a feed.
    """
    rows = known_purchases(orders)
    place = [x for c in ("order_id", "event_id") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    firsts = rows.groupBy("user_id", F.col("order_id").alias("_order")).agg(
        F.min(F.struct("created_ts_msk", *place, "revenue")).alias("row"))
    ranked = firsts.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("row"))).where("rank <= 3")
    users = ranked.groupBy("user_id").agg(
        F.min("row").alias("first"), F.min(F.when((F.col("rank") > 1) & F.col("_order").isNotNull(), F.col("row.created_ts_msk"))).alias("next_ts"))
    due = F.col("first.created_ts_msk") + F.make_dt_interval(days=F.lit(days))
    latest = rows.agg(F.max("created_ts_msk").alias("latest"))
    return (users.withColumn("due_ts", due).crossJoin(F.broadcast(latest))
            .where("due_ts <= latest AND (next_ts IS NULL OR next_ts > due_ts)")
            .select("user_id", "first.order_id", "first.event_id", "first.revenue", F.col("first.created_ts_msk").alias("first_ts"), "due_ts"))


def study(t: dict[str, DataFrame]) -> DataFrame:
    """Every report of the study as ``(report, row_number, row_json)`` rows."""
    from ledgerlens.plans.study import as_report_rows

    o, s = t["ticket_orders"], t["shows"]
    outliers = revenue_outliers(o)
    # small summaries that many reports start from, each from one read of the orders
    kinds, sold = materialize(order_kinds(o)), materialize(event_type_sales(t))
    return as_report_rows({
        "row_counts": row_count_report(t), "key_audit": key_audit_report(t),
        "null_audit": null_audit_report(o), "rule_audit": rule_audit_report(o),
        "revenue_stats": revenue_stats(o), "date_coverage": date_coverage_report(o),
        "monthly_trend": monthly_trend(o), "weekday_mix": weekday_mix(o),
        "mix_event_type": mix_event_type(o, s, sold), "mix_region": mix_region(t),
        "revenue_outliers": outliers, "currency_shares": currency_shares(o),
        "cardinality": cardinality_report(t | {"ticket_orders": kinds}), "top_cities": top_cities(t),
        "audit_summary": audit_summary(t, outliers=outliers, kinds=kinds, sold=sold), "kpis": kpis(o), "monthly_kpis": monthly_kpis(o),
        "revenue_region": revenue_region(t), "top_events": top_events(o, s),
        "weekday_kpis": weekday_kpis(o), "revenue_bands": revenue_bands(o),
        "engagement": engagement(o), "new_users": new_users(o), "hourly": hourly(o),
        "kpi_summary": kpi_summary(o),
        "device_values": value_counts(kinds, "device_type_canonical", "device_types", weight="_n"),
        "currency_values": value_counts(kinds, "currency_code", "currencies", weight="_n"),
        "age_values": value_counts(kinds, "age_limit", "age_limits", order="key_asc", keep_null=False, weight="_n"),
        "city_values": value_counts(t["ticket_cities"], "city_name", "cities", order="key_asc"),
        "region_values": value_counts(t["ticket_regions"], "region_name", "regions", order="key_asc"),
        "mix_device": mix_by_rows(kinds, "device_type_canonical", "_n"),
        "mix_currency": mix_by_rows(kinds, "currency_code", "_n"), "mix_cinema": mix_by_rows(kinds, "cinema_circuit", "_n"),
        "top_orders": top_orders(o), "share_event_type": share_event_type(o, s, sold),
        "share_device": share_device(kinds, "_n"), "rare_event_types": rare_event_types(o, s, sold=sold),
        "rare_operators": rare_operators(kinds, weight="_n"), "revenue_event_type": revenue_event_type(o, s),
        "revenue_device": revenue_device(o),
    })


# -------------------------------------------------- queries over a table root

def tickets_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return row_count_report(load(spark, root))


def tickets_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return key_audit_report(load(spark, root))


def tickets_null_audit(spark: SparkSession, root: str) -> DataFrame:
    return null_audit_report(read_table(spark, root, "ticket_orders"))


def tickets_device_values(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(read_table(spark, root, "ticket_orders"), "device_type_canonical",
                        "device_types")


def tickets_currency_values(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(read_table(spark, root, "ticket_orders"), "currency_code",
                        "currencies")


def tickets_age_values(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(read_table(spark, root, "ticket_orders"), "age_limit", "age_limits",
                        order="key_asc", keep_null=False)


def tickets_city_values(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(read_table(spark, root, "ticket_cities"), "city_name", "cities",
                        order="key_asc")


def tickets_region_values(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(read_table(spark, root, "ticket_regions"), "region_name", "regions",
                        order="key_asc")


def tickets_mix_event_type(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return mix_event_type(t["ticket_orders"], t["shows"])


def tickets_mix_device(spark: SparkSession, root: str) -> DataFrame:
    return mix_by_rows(read_table(spark, root, "ticket_orders"), "device_type_canonical")


def tickets_mix_currency(spark: SparkSession, root: str) -> DataFrame:
    return mix_by_rows(read_table(spark, root, "ticket_orders"), "currency_code")


def tickets_mix_region(spark: SparkSession, root: str) -> DataFrame:
    return mix_region(load(spark, root))


def tickets_mix_cinema(spark: SparkSession, root: str) -> DataFrame:
    return mix_by_rows(read_table(spark, root, "ticket_orders"), "cinema_circuit")


def tickets_revenue_stats(spark: SparkSession, root: str) -> DataFrame:
    return revenue_stats(read_table(spark, root, "ticket_orders"))


def tickets_top_orders(spark: SparkSession, root: str) -> DataFrame:
    return top_orders(read_table(spark, root, "ticket_orders"))


def tickets_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    return rule_audit_report(read_table(spark, root, "ticket_orders"))


def tickets_duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_deliveries(read_table(spark, root, "ticket_orders"))


def tickets_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(read_table_in_order(spark, root, "ticket_orders"))


def tickets_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    return date_coverage_report(read_table(spark, root, "ticket_orders"))


def tickets_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trend(read_table(spark, root, "ticket_orders"))


def tickets_weekday_mix(spark: SparkSession, root: str) -> DataFrame:
    return weekday_mix(read_table(spark, root, "ticket_orders"))


def tickets_revenue_outliers(spark: SparkSession, root: str) -> DataFrame:
    return revenue_outliers(read_table(spark, root, "ticket_orders"))


def tickets_currency_shares(spark: SparkSession, root: str) -> DataFrame:
    return currency_shares(read_table(spark, root, "ticket_orders"))


def tickets_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return cardinality_report(load(spark, root))


def tickets_share_event_type(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return share_event_type(t["ticket_orders"], t["shows"])


def tickets_share_device(spark: SparkSession, root: str) -> DataFrame:
    return share_device(read_table(spark, root, "ticket_orders"))


def tickets_top_cities(spark: SparkSession, root: str) -> DataFrame:
    return top_cities(load(spark, root))


def tickets_rare_event_types(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return rare_event_types(t["ticket_orders"], t["shows"])


def tickets_rare_operators(spark: SparkSession, root: str) -> DataFrame:
    return rare_operators(read_table(spark, root, "ticket_orders"))


def tickets_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit_summary(load(spark, root))


def tickets_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis(read_table(spark, root, "ticket_orders"))


def tickets_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    return monthly_kpis(read_table(spark, root, "ticket_orders"))


def tickets_revenue_event_type(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return revenue_event_type(t["ticket_orders"], t["shows"])


def tickets_revenue_device(spark: SparkSession, root: str) -> DataFrame:
    return revenue_device(read_table(spark, root, "ticket_orders"))


def tickets_revenue_region(spark: SparkSession, root: str) -> DataFrame:
    return revenue_region(load(spark, root))


def tickets_top_events(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return top_events(t["ticket_orders"], t["shows"])


def tickets_weekday_kpis(spark: SparkSession, root: str) -> DataFrame:
    return weekday_kpis(read_table(spark, root, "ticket_orders"))


def tickets_revenue_bands(spark: SparkSession, root: str) -> DataFrame:
    return revenue_bands(read_table(spark, root, "ticket_orders"))


def tickets_engagement(spark: SparkSession, root: str) -> DataFrame:
    return engagement(read_table(spark, root, "ticket_orders"))


def tickets_new_users(spark: SparkSession, root: str) -> DataFrame:
    return new_users(read_table(spark, root, "ticket_orders"))


def tickets_operator_trend(spark: SparkSession, root: str) -> DataFrame:
    return operator_trend(read_table(spark, root, "ticket_orders"))


def tickets_repeat_interval(spark: SparkSession, root: str) -> DataFrame:
    return repeat_interval(read_table(spark, root, "ticket_orders"))


def tickets_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention(read_table(spark, root, "ticket_orders"))


def tickets_hourly(spark: SparkSession, root: str) -> DataFrame:
    return hourly(read_table(spark, root, "ticket_orders"))


def tickets_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpi_summary(read_table(spark, root, "ticket_orders"))


def tickets_daily_region_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The streaming daily revenue report evaluated once over the closed table."""
    from ledgerlens.streaming.revenue import daily_region_revenue, region_lookup

    return (daily_region_revenue(read_table(spark, root, "ticket_orders"),
                                 region_lookup(spark, root))
            .orderBy("day", "region_name"))


def tickets_order_mart(spark: SparkSession, root: str) -> DataFrame:
    """The clean lines of an order mart written to a new folder beside the checkpoints."""
    clean, _ = write_order_mart(load(spark, root), new_folder(spark, "order-mart"))
    return clean


def tickets_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return user_profiles(load(spark, root))


def tickets_return_factors(spark: SparkSession, root: str) -> DataFrame:
    return return_factors(user_profiles(load(spark, root)))


def tickets_audience(spark: SparkSession, root: str) -> DataFrame:
    """Users per period from newly stored daily sketches; their largest error is stored beside them."""
    orders, folder = read_table(spark, root, "ticket_orders"), new_folder(spark, "audience")
    found = audience(write_daily_audience(orders, f"{folder}/days"))
    audience_error(orders, found).write.parquet(f"{folder}/error")
    return found


def tickets_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions(read_table(spark, root, "ticket_orders"))


def tickets_one_time_buyers(spark: SparkSession, root: str) -> DataFrame:
    return one_time_buyers(read_table(spark, root, "ticket_orders"))


def tickets_study(spark: SparkSession, root: str) -> DataFrame:
    return study(load(spark, root))
