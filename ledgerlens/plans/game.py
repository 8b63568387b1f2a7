"""Game-economy study: who pays, how much purchases are worth, which items sell.

Inputs are ``players`` (one row per player) and ``game_purchases`` (one row
per in-game purchase; some purchases arrive twice and count each time).
The two tables are never joined.  One item takes almost half of the
purchases and one player about a tenth; every aggregate is partial before
its shuffle and the distinct seller counts are two-level, so neither hot
key lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_start, pct, round_half_up
from ledgerlens.operators.keys import join_on_keys
from ledgerlens.operators.quantiles import median, quartiles
from ledgerlens.operators.rings import strong_components
from ledgerlens.operators.shares import flag_rate, reach, top_groups
from ledgerlens.session import materialize
from ledgerlens.sources.tables import read_table

PCT = "decimal(10,2)"


def players_preview(players: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` players with the smallest id, all columns."""
    return players.orderBy("id").limit(k)


def payer_share(players: DataFrame) -> DataFrame:
    """Players, paying players (payer = 1) and the paying share."""
    r = flag_rate(players, F.col("payer") == 1, count_col="total_players",
                  flagged_col="paying_players", pct_col="_pct")
    return r.select(F.col("total_players").cast("bigint"),
                    F.col("paying_players").cast("bigint"),
                    round_half_up("_pct", 2).cast(PCT).alias("paying_players_percentage"))


def payer_share_by_race(players: DataFrame) -> DataFrame:
    """Paying share within each race (NULL race is its own group)."""
    r = flag_rate(players, F.col("payer") == 1, by=[F.col("race_id").alias("character_race")],
                  count_col="total_players", flagged_col="paying_players", pct_col="_pct")
    return (r.select("character_race", F.col("paying_players").cast("bigint"),
                     F.col("total_players").cast("bigint"),
                     round_half_up("_pct", 2).cast(PCT).alias("paying_players_percentage"))
            .orderBy(F.col("paying_players_percentage").desc(),
                     F.col("character_race").asc_nulls_last()))


def amount_stats(purchases: DataFrame) -> DataFrame:
    """Statistics of purchases that have an amount, zero amounts included."""
    a = F.col("amount")
    return purchases.where(a.isNotNull()).agg(
        F.count("*").alias("total_purchases"), F.count(a).alias("purchases_with_amount"),
        F.sum(a).alias("total_amount"), F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"), round_half_up(F.avg(a), 2).alias("avg_amount"),
        round_half_up(F.stddev_samp(a), 2).alias("stddev_amount"))


def amount_median(purchases: DataFrame) -> DataFrame:
    """Exact median of non-NULL amounts, rounded to 2 decimals."""
    m = median(purchases, "amount", name="_m")
    return m.select(round_half_up("_m", 2).alias("median_amount"))


def item_popularity(purchases: DataFrame, actor: str = "seller_id") -> DataFrame:
    """Per item bought with a positive amount: sales and distinct actors, each
    with its share.  The actor share divides by the distinct actors over all
    such purchases.  The actor is the
    seller by default; pass ``id`` to count buyers."""
    r = reach(purchases.where(F.col("amount") > 0), "item_code", actor,
              count_col="item_sales_count", actors_col="item_unique_buyers")
    return (r.select("item_code", F.col("item_sales_count").cast("bigint"),
                     round_half_up("item_sales_count_pct", 2).cast(PCT).alias("sales_percentage"),
                     F.col("item_unique_buyers").cast("bigint"),
                     round_half_up("item_unique_buyers_pct", 2).cast(PCT)
                     .alias("buyers_percentage"))
            .orderBy(F.col("item_unique_buyers").desc(), F.col("item_sales_count").desc(),
                     "item_code"))


def new_players(players: DataFrame, purchases: DataFrame, days: int = 30) -> DataFrame:
    """Players by month of registration, and how many buy early.

    Per registration month: players, early buyers (players with a purchase
    on their registration day or within the ``days`` - 1 days after it) and
    their share; calendar order.  Purchases are first reduced to distinct
    (buyer, purchase day) pairs, so the hot buyer brings at most one row
    per day to the join with ``players`` on the unique player id.
    """
    buy_days = (purchases.where(F.col("purchased_at").isNotNull())
                .select("id", F.to_date("purchased_at").alias("_day")).distinct())
    reg = players.select("id", F.col("registered_dt").alias("_reg"))
    early = (reg.join(buy_days, "id")
             .where((F.col("_day") >= F.col("_reg"))
                    & (F.col("_day") < F.date_add(F.col("_reg"), days)))
             .select("id").distinct())
    flagged = reg.join(early.withColumn("_early", F.lit(True)), "id", "left")
    g = flagged.groupBy(month_start("_reg").alias("registration_month")).agg(
        F.count("*").alias("players"), F.count("_early").alias("early_buyers"))
    return (g.select("registration_month", F.col("players").cast("bigint"),
                     F.col("early_buyers").cast("bigint"),
                     pct("early_buyers", "players").alias("early_buyer_pct"))
            .orderBy("registration_month"))


def activity_by_race(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase activity of each race: how many of its players buy, and how much.

    Per race (a NULL race is its own group): players, buyers (players with
    at least one purchase), their share of the players, paying buyers,
    purchases, purchases per buyer and the summed amount.  Purchases whose
    buyer is not in ``players`` have no race and are left out; every
    purchase row counts, repeated deliveries included.

    Purchases are first reduced to one row per buyer (a partial aggregate,
    so the hot buyer is one row per task before the shuffle); that table
    joins ``players`` one to one on the unique player id, so the join has
    no hot key.  Most purchases per buyer first.
    """
    per_buyer = purchases.groupBy("id").agg(F.count("*").alias("_n"),
                                            F.sum("amount").alias("_amount"))
    joined = players.select("id", "race_id", "payer").join(per_buyer, "id", "left")
    bought = F.col("_n").isNotNull()
    g = joined.groupBy(F.col("race_id").alias("character_race")).agg(
        F.count("*").alias("total_players"), F.count_if(bought).alias("buyers"),
        F.count_if(bought & (F.col("payer") == 1)).alias("paying_buyers"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("purchases"),
        F.sum("_amount").alias("total_amount"))
    return (g.select("character_race", F.col("total_players").cast("bigint"),
                     F.col("buyers").cast("bigint"),
                     pct("buyers", "total_players").alias("buyers_pct"),
                     F.col("paying_buyers").cast("bigint"), F.col("purchases").cast("bigint"),
                     F.try_divide(F.col("purchases").cast("double"), F.col("buyers").cast("double"))
                     .alias("purchases_per_buyer"),
                     "total_amount")
            .orderBy(F.col("purchases_per_buyer").desc_nulls_last(),
                     F.col("character_race").asc_nulls_last()))


def item_price_spread(purchases: DataFrame, k: int = 5) -> DataFrame:
    """Amount distribution of the ``k`` most-sold items (by purchase rows,
    ties by item code): purchases, purchases with an amount, extremes,
    exact quartiles and interquartile range; most sold first.

    The top items are a k-row table, broadcast to pick their purchases; the
    quartiles are exact and size-checked, and values are counted per
    distinct amount first, so an item holding half of all purchases at
    almost one price is a handful of rows by the time it is ranked.
    """
    top = top_groups(purchases, ["item_code"], [F.count("*").alias("purchases")],
                     [F.col("purchases").desc(), F.col("item_code")], k)
    rows = purchases.join(F.broadcast(top.select("item_code")), "item_code", "left_semi")
    extremes = rows.groupBy("item_code").agg(
        F.count("amount").alias("with_amount"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))
    q = quartiles(rows, "amount", by=["item_code"]).drop("n")
    return (top.join(extremes, "item_code").join(q, "item_code", "left")
            .select("item_code", F.col("purchases").cast("bigint"),
                    F.col("with_amount").cast("bigint"), "min_amount", "q1", "median", "q3",
                    "max_amount", (F.col("q3") - F.col("q1")).alias("iqr"))
            .orderBy(F.col("purchases").desc(), "item_code"))


def hot_buyers(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Skew profile of the economy: the ``k`` buyers and the ``k`` items with
    the most purchases, each with its share of all purchases and of the total
    amount, and the running purchase share down the ranking.

    Every purchase row counts, repeated deliveries included, as in the rest
    of the study.  One read feeds all three aggregates: grouping sets over
    buyer, item and the grand total.  The map-side partial aggregate folds a
    hot buyer or item into one row per task before the shuffle, and each task
    keeps its first ``k`` groups before they are ranked together.
    """
    g = purchases.groupingSets([["id"], ["item_code"], []], "id", "item_code").agg(
        F.count("*").alias("purchases"), F.sum("amount").alias("amount"),
        F.grouping_id().alias("_gid"))
    named = g.select(F.element_at(F.array(F.lit("buyer"), F.lit("item"), F.lit("all")), F.col("_gid").cast("int")).alias("dimension"),
                     F.coalesce("id", "item_code").alias("key"), "purchases", "amount")
    w = Window.partitionBy("dimension").orderBy(F.col("purchases").desc(), F.col("key").asc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    is_total = F.col("dimension") == "all"
    ranked = named.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).withColumns({
        "_all_rows": F.max(F.when(is_total, F.col("purchases"))).over(everything),
        "_all_amount": F.max(F.when(is_total, F.col("amount"))).over(everything)}).where(~is_total)
    return (ranked.select(
        "dimension", F.col("_rank").cast("int").alias("rank"), "key",
        F.col("purchases").cast("bigint"), pct("purchases", "_all_rows").alias("purchases_pct"),
        "amount", pct("amount", "_all_amount").alias("amount_pct"),
        pct(F.sum("purchases").over(running), "_all_rows").alias("cumulative_purchases_pct"))
        .orderBy("dimension", "rank"))


def player_trades(purchases: DataFrame) -> DataFrame:
    """Every player's purchases and sales, trades with itself and trading partners.

    Whole-row copies count once; an unknown amount adds nothing.  Purchases are
    first folded to one row per buyer and seller, then each pair is seen from
    both sides, so the number of rows of a hot player is that of its partners.
    """
    amount = F.coalesce(F.nanvl("amount", F.lit(None).cast("double")), F.lit(0.0))
    pairs = (purchases.distinct().groupBy("id", "seller_id")
             .agg(F.count("*").alias("n"), F.sum(amount).alias("amount")))
    none, nothing = F.lit(0).cast("bigint"), F.lit(0.0)
    sides = pairs.select(F.inline(F.array(*(
        F.struct(F.col(player).alias("player_id"), F.col(other).alias("other"), bought.alias("purchases"),
                 spent.alias("spent"), sold.alias("sales"), earned.alias("earned"))
        for player, other, bought, spent, sold, earned in (
            ("id", "seller_id", F.col("n"), F.col("amount"), none, nothing),
            ("seller_id", "id", none, nothing, F.col("n"), F.col("amount")))))))
    sums = [F.sum(c).alias(c) for c in ("purchases", "spent", "sales", "earned")]
    itself = F.col("player_id") == F.col("other")
    return (sides.where("player_id IS NOT NULL").groupBy("player_id", "other").agg(*sums)
            .groupBy("player_id").agg(
                *sums, F.coalesce(F.sum(F.when(itself, F.col("purchases"))), none).alias("self_trades"),
                F.count_if(~itself).alias("partners")))


def price_moves(purchases: DataFrame) -> DataFrame:
    """Every paid purchase against the latest strictly earlier price of its item.

    The earlier price is the mean of all amounts paid at that moment.  Moments
    are searched day by day, and each day starts with the last moment of the
    item's day before, so an item that sells all the time is spread over its days.
    """
    paid = purchases.where((F.col("amount") > 0) & ~F.isnan("amount")).distinct()
    day = F.to_date("purchased_at").alias("_day")
    moments = paid.groupBy("item_code", "purchased_at").agg(F.avg("amount").alias("_mean")).select(
        "item_code", day, F.struct("purchased_at", "_mean").alias("_moment"))
    days = moments.groupBy("item_code", "_day").agg(F.max("_moment").alias("_last"))
    days = days.select("item_code", "_day", F.lag("_last").over(Window.partitionBy("item_code").orderBy("_day")).alias("_carried"))
    earlier = F.lag("_moment").over(Window.partitionBy("item_code", "_day").orderBy("_moment"))
    found = join_on_keys(moments.withColumn("_earlier", earlier), days, ["item_code", "_day"]).select(
        "item_code", "_moment.purchased_at", F.coalesce("_earlier", "_carried").alias("_previous"))
    return join_on_keys(paid, found, ["item_code", "purchased_at"]).select(
        "transaction_id", "item_code", "purchased_at", "amount", F.col("_previous.purchased_at").alias("previous_at"),
        F.col("_previous._mean").alias("previous_amount"),
        (F.lit(100.0) * (F.col("amount") / F.col("_previous._mean") - 1)).alias("change_pct"))


def trade_rings(purchases: DataFrame) -> DataFrame:
    """Players who can pass an item round in a circle, with their sales inside it.

    A ring is a largest set of players in which sales of the item lead from each
    to every other.  Whole-row copies of a purchase count once.
    """
    sales = materialize(purchases.where("seller_id != id").distinct().groupBy("item_code", "seller_id", "id").agg(F.count("*").alias("_n")))
    rings = strong_components(sales.select(F.col("item_code").alias("graph"), F.col("seller_id").alias("a"), F.col("id").alias("b")))
    rings = rings.select(F.col("graph").alias("item_code"), "node", F.col("component").alias("ring_id"))
    inside = (sales.join(rings.withColumnRenamed("node", "seller_id").hint("merge"), ["item_code", "seller_id"])
              .join(rings.withColumnRenamed("node", "id").hint("merge"), ["item_code", "id", "ring_id"]))
    sides = inside.select("item_code", "ring_id", F.inline(F.array(
        F.struct(F.col("seller_id").alias("player_id"), F.col("_n").alias("sold"), F.lit(0).cast("long").alias("bought")),
        F.struct(F.col("id").alias("player_id"), F.lit(0).cast("long").alias("sold"), F.col("_n").alias("bought")))))
    players = sides.groupBy("item_code", "player_id", "ring_id").agg(F.sum("sold").alias("sold"), F.sum("bought").alias("bought"))
    sizes = rings.groupBy("item_code", "ring_id").agg(F.count("*").alias("players"))
    return players.join(sizes.hint("merge"), ["item_code", "ring_id"]).select("item_code", "player_id", "ring_id", "players", "sold", "bought")


def study(players: DataFrame, purchases: DataFrame) -> DataFrame:
    from ledgerlens.plans.study import as_report_rows

    return as_report_rows({
        "players_preview": players_preview(players), "payer_share": payer_share(players),
        "payer_share_by_race": payer_share_by_race(players),
        "amount_stats": amount_stats(purchases), "amount_median": amount_median(purchases),
        "item_popularity": item_popularity(purchases),
    })


def game_players_preview(spark: SparkSession, root: str) -> DataFrame:
    return players_preview(read_table(spark, root, "players"))


def game_payer_share(spark: SparkSession, root: str) -> DataFrame:
    return payer_share(read_table(spark, root, "players"))


def game_payer_share_by_race(spark: SparkSession, root: str) -> DataFrame:
    return payer_share_by_race(read_table(spark, root, "players"))


def game_amount_stats(spark: SparkSession, root: str) -> DataFrame:
    return amount_stats(read_table(spark, root, "game_purchases"))


def game_amount_median(spark: SparkSession, root: str) -> DataFrame:
    return amount_median(read_table(spark, root, "game_purchases"))


def game_item_popularity(spark: SparkSession, root: str) -> DataFrame:
    return item_popularity(read_table(spark, root, "game_purchases"))


def game_new_players(spark: SparkSession, root: str) -> DataFrame:
    return new_players(read_table(spark, root, "players"),
                       read_table(spark, root, "game_purchases"))


def game_activity_by_race(spark: SparkSession, root: str) -> DataFrame:
    return activity_by_race(read_table(spark, root, "players"),
                            read_table(spark, root, "game_purchases"))


def game_item_price_spread(spark: SparkSession, root: str) -> DataFrame:
    return item_price_spread(read_table(spark, root, "game_purchases"))


def game_hot_buyers(spark: SparkSession, root: str) -> DataFrame:
    return hot_buyers(read_table(spark, root, "game_purchases"))


def game_player_trades(spark: SparkSession, root: str) -> DataFrame:
    return player_trades(read_table(spark, root, "game_purchases"))


def game_price_moves(spark: SparkSession, root: str) -> DataFrame:
    return price_moves(read_table(spark, root, "game_purchases"))


def game_trade_rings(spark: SparkSession, root: str) -> DataFrame:
    return trade_rings(read_table(spark, root, "game_purchases"))


def game_study(spark: SparkSession, root: str) -> DataFrame:
    return study(read_table(spark, root, "players"), read_table(spark, root, "game_purchases"))
