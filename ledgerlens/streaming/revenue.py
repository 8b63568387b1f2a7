"""Paid revenue by region and day, kept up to date as order files arrive.

The batch region report counts distinct orders over a closed table.  A feed
of order files is never closed: rows come roughly in time order, some
arrive late (up to about 40 days behind their neighbours) and some are
delivered twice as whole-row copies.  This module is the incremental form
of that report for such a feed:

* the order folder is read with Structured Streaming and the declared
  schema, a bounded number of files per micro-batch;
* rows without an order timestamp cannot be placed in time and are left
  out; the others carry an event-time watermark of ``lateness``;
* whole-row copies are dropped within the watermark, so the state kept for
  de-duplication is bounded by the lateness, not by the feed's length;
* rows, tickets and revenue of paid rows (revenue > 0) are summed per show
  and calendar day, and each day is written once it is closed;
* the report sums these few figures per region when it is read, with the
  show, city and region tables as they are then.  A show that is added after
  the stream has started, or after its first orders, is counted like any other.

Distinct order counts are not kept: an exact distinct count over an open
stream needs unbounded state, so the streaming report counts order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.tables import SCHEMAS, read_table

# Rows lag their neighbours by up to 40 days; the watermark keeps a margin.
LATENESS = "45 days"


def order_stream(spark: SparkSession, folder: str, files_per_batch: int = 100) -> DataFrame:
    """Order files under ``folder`` as a stream, with the declared schema."""
    return (spark.readStream.schema(SCHEMAS["ticket_orders"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def region_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Show id -> region name, through the city table (static)."""
    shows = read_table(spark, root, "shows").select("event_id", "city_id")
    cities = read_table(spark, root, "ticket_cities").select("city_id", "region_id")
    regions = read_table(spark, root, "ticket_regions").select("region_id", "region_name")
    return (shows.join(F.broadcast(cities), "city_id")
            .join(F.broadcast(regions), "region_id").select("event_id", "region_name"))


def lateness_for(lag_profile: DataFrame, keep_pct: float = 100.0,
                 margin_days: int = 1) -> str:
    """Watermark delay that would have accepted ``keep_pct`` percent of past rows.

    ``lag_profile`` is the late-arrival report over the order history (one
    row per whole day of lag with its cumulative share, see
    ``plans.tickets.late_arrivals``); it has one row per distinct lag, so
    reading its answer on the driver moves one number.  The delay is the
    smallest lag whose cumulative share reaches ``keep_pct``, plus
    ``margin_days``; the default keeps every past row.  Raises when the history has no timestamped rows.
    """
    row = (lag_profile.where(F.col("cumulative_pct") >= F.lit(keep_pct))
           .agg(F.min("lag_days").alias("d")).first())
    if row is None or row["d"] is None:
        raise ValueError("no timestamped rows to measure lateness from")
    return f"{int(row['d']) + margin_days} days"


def daily_show_revenue(orders: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Paid rows, tickets and revenue per show and day of the order timestamp.

    Works on a stream or on a table; on a stream the watermark bounds both
    the de-duplication state and the open day windows.
    """
    # watermarks need an instant; the wall-clock stamp is read as UTC whatever
    # the session's time zone is, so days stay wall-clock days
    timed = (orders.where(F.col("created_ts_msk").isNotNull())
             .withColumn("_event_time", F.concat(F.col("created_ts_msk").cast("string"), F.lit("Z")).cast("timestamp"))
             .withWatermark("_event_time", lateness))
    unique = (timed.dropDuplicatesWithinWatermark() if orders.isStreaming
              else timed.dropDuplicates())
    day = F.window("_event_time", "1 day")
    return (unique.where(F.col("revenue") > 0).groupBy("event_id", day.alias("day"))
            .agg(F.count("*").alias("order_rows"),
                 F.sum("tickets_count").cast("bigint").alias("tickets_sold"),
                 F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"))
            .select("event_id", F.date_from_unix_date(F.floor(F.unix_seconds("day.start") / 86_400).cast("int")).alias("day"),
                    "order_rows", "tickets_sold", "total_revenue"))


def by_region(per_show: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily figures of shows summed per region."""
    return (per_show.join(lookup, "event_id").groupBy("region_name", "day")
            .agg(F.sum("order_rows").alias("order_rows"), F.sum("tickets_sold").alias("tickets_sold"),
                 F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue")))


def daily_region_revenue(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """The region report over a closed order table."""
    return by_region(daily_show_revenue(orders), lookup)


def start_daily_show_revenue(spark: SparkSession, orders_folder: str, sink: str, checkpoint: str,
                             once: bool = False, lateness: str = LATENESS) -> StreamingQuery:
    """Write the daily figures of every show to a Parquet sink in append mode.

    A day is written once the watermark has passed it, so each day appears
    exactly once with its final figures.  ``checkpoint`` must be shared
    storage: it holds the source offsets and the operator state that let a
    restarted query resume without losing or repeating rows.  ``once``
    processes what is there and stops.
    """
    report = daily_show_revenue(order_stream(spark, orders_folder), lateness)
    writer = (report.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_region_revenue(spark: SparkSession, sink: str, tables_root: str) -> DataFrame:
    """The region report over the closed days that the stream has written to ``sink``."""
    return by_region(spark.read.parquet(sink), region_lookup(spark, tables_root))
