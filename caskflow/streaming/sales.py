"""Streaming jobs over arriving sale lines.

* ``costed_sales``: cost each arriving line against a fixed cost lookup (a
  stream-static join) and append it to a file sink; the sink's own log makes
  the output exactly-once across restarts.
* ``daily_store_totals`` / ``weekly_store_sales``: native streaming
  aggregations (state in the checkpoint's state store, no line dropped for
  lateness); each micro-batch's changed totals are logged, and the table is the
  latest total per store and period.
* ``weekly_sales_watermarked``: the same weekly totals from the arrival feed, without
  lines that come in later than a fixed bound.
* ``running_store_kpis``: a store scorecard; each micro-batch logs its per-store
  sums and its distinct (store, brand) and (store, product) pairs, so the exact
  distinct counts and the sums are read from the logs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskflow.functions.numeric import exact_mean, round_half_away, scaled
from caskflow.operators import costing
from caskflow.schemas import SALES, SALES_FEED
from caskflow.streaming.sources import drop_order, read_stream
from caskflow.streaming.state import MicroBatchLog, latest_by_key, summed_by_key



@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, writes and keeps its progress."""

    source: str
    sink: str
    checkpoint: str


def _start(
    df: DataFrame, paths: StreamPaths, name: str, output_mode: str, batch_fn, available_now: bool
) -> StreamingQuery:
    writer = (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(batch_fn)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ------------------------------------------------------------ costed sales
def costed_sales(
    spark: SparkSession, paths: StreamPaths, lookup: DataFrame, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every arriving sale line, costed against ``lookup``, to a Parquet file sink."""
    lines = drop_order(read_stream(spark, paths.source, SALES, max_files_per_trigger))
    costed = costing.costed_sales(lines, lookup)
    writer = (
        costed.writeStream.queryName("streaming_costed_sales")
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_costed_sales(spark: SparkSession, sink: str) -> DataFrame:
    """Committed rows of the costed-sales sink (the sink log hides files of failed batches)."""
    return spark.read.parquet(sink)


# ---------------------------------------------------------- period totals
def _period_totals(lines: DataFrame, period: str) -> DataFrame:
    return lines.groupBy("store", period).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sales_quantity").alias("units"),
        round_half_away(F.sum("sales_dollars"), 2).alias("revenue"),
        (-F.sum(F.when(F.col("sales_quantity") < 0, F.col("sales_quantity")).otherwise(F.lit(0)))).alias(
            "returns_units"
        ),
    )


def _log_into(log: MicroBatchLog):
    def apply(batch: DataFrame, epoch: int) -> None:
        log.write(epoch, batch)

    return apply


DAILY_KEYS = ("store", "sales_date")
WEEKLY_KEYS = ("store", "week_start")


def daily_store_totals(
    spark: SparkSession, paths: StreamPaths, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep per-store daily totals current; every line counts however late it arrives."""
    lines = read_stream(spark, paths.source, SALES, max_files_per_trigger).filter(F.col("sales_date").isNotNull())
    totals = _period_totals(lines, "sales_date")
    return _start(totals, paths, "streaming_daily_store_totals", "update",
                  _log_into(MicroBatchLog(spark, paths.sink)), available_now)


def read_daily_store_totals(spark: SparkSession, sink: str) -> DataFrame | None:
    return latest_by_key(MicroBatchLog(spark, sink).read(), DAILY_KEYS)


def week_start(date_col: str = "sales_date"):
    """The Monday on or before the date."""
    return F.date_sub(F.col(date_col), (F.dayofweek(F.col(date_col)) + 5) % 7)


def _weekly_totals(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(F.col("sales_date").isNotNull())
        .withColumn("week_start", week_start())
        .groupBy("store", "week_start")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("sales_quantity").alias("units"),
            round_half_away(F.sum("sales_dollars"), 2).alias("revenue"),
        )
    )


def weekly_store_sales(
    spark: SparkSession, paths: StreamPaths, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Weekly (Monday to Sunday) totals per store; every line counts however late it arrives."""
    weekly = _weekly_totals(read_stream(spark, paths.source, SALES, max_files_per_trigger))
    return _start(weekly, paths, "streaming_weekly_store_sales", "update",
                  _log_into(MicroBatchLog(spark, paths.sink)), available_now)


def read_weekly_store_sales(spark: SparkSession, sink: str) -> DataFrame | None:
    return latest_by_key(MicroBatchLog(spark, sink).read(), WEEKLY_KEYS)


def weekly_sales_watermarked(
    spark: SparkSession,
    paths: StreamPaths,
    lateness_days: int = 14,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Weekly totals per store from the arrival feed, without lines that came over ``lateness_days`` late.

    Stores report daily, so the newest sale date seen when a line comes in is its day of
    arrival. Lateness is measured against that day, not against what a micro-batch
    happens to hold, so the result does not depend on how the feed is cut into files.
    """
    feed = read_stream(spark, paths.source, SALES_FEED, max_files_per_trigger)
    in_time = feed.filter(F.date_diff(F.to_date("arrived_at"), "sales_date") <= lateness_days)
    return _start(_weekly_totals(in_time), paths, "streaming_weekly_sales_watermarked", "update",
                  _log_into(MicroBatchLog(spark, paths.sink)), available_now)


# ------------------------------------------------------ running store KPIs
SCORECARD_MEASURES = ("transaction_count", "total_units_sold", "revenue_sum", "profit_sum", "margin_cents", "margin_n")


def running_store_kpis(
    spark: SparkSession,
    paths: StreamPaths,
    lookup: DataFrame,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain per-store sums and distinct brand and product pairs, one commit per micro-batch."""
    lines = drop_order(read_stream(spark, paths.source, SALES, max_files_per_trigger))
    sums = MicroBatchLog(spark, f"{paths.sink}/store_sums")
    brands = MicroBatchLog(spark, f"{paths.sink}/store_brands")
    skus = MicroBatchLog(spark, f"{paths.sink}/store_products")

    def apply(batch: DataFrame, epoch: int) -> None:
        costed = costing.costed_sales(batch, lookup).persist(StorageLevel.MEMORY_AND_DISK)
        delta = costed.groupBy("store").agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("sales_quantity").cast("long").alias("total_units_sold"),
            F.sum("sales_dollars").alias("revenue_sum"),
            F.sum("profit_dollars").alias("profit_sum"),
            F.sum(scaled(F.col("margin_pct"), 2)).alias("margin_cents"),
            F.count("margin_pct").alias("margin_n"),
        )
        sums.write(epoch, delta)
        brands.write(epoch, costed.select("store", "brand").filter(F.col("brand").isNotNull()).distinct())
        skus.write(epoch, costed.select("store", "description").filter(F.col("description").isNotNull()).distinct())
        costed.unpersist()

    return _start(lines, paths, "streaming_running_store_kpis", "append", apply, available_now)


def read_store_kpis(spark: SparkSession, sink: str) -> DataFrame:
    """The current scorecard: one row per store (NULL store is a group)."""
    sums = summed_by_key(MicroBatchLog(spark, f"{sink}/store_sums").read(), ("store",), SCORECARD_MEASURES)
    brands = MicroBatchLog(spark, f"{sink}/store_brands").read()
    skus = MicroBatchLog(spark, f"{sink}/store_products").read()
    nb = brands.groupBy("store").agg(F.countDistinct("brand").alias("unique_brands"))
    ns = skus.groupBy("store").agg(F.countDistinct("description").alias("unique_skus"))
    card = sums.join(nb, sums["store"].eqNullSafe(nb["store"]), "left").drop(nb["store"])
    card = card.join(ns, card["store"].eqNullSafe(ns["store"]), "left").drop(ns["store"])
    return card.select(
        "store",
        "transaction_count",
        F.coalesce(F.col("unique_brands"), F.lit(0)).alias("unique_brands"),
        F.coalesce(F.col("unique_skus"), F.lit(0)).alias("unique_skus"),
        "total_units_sold",
        round_half_away(F.col("revenue_sum"), 2).alias("total_revenue"),
        round_half_away(F.col("profit_sum"), 2).alias("total_profit_dollars"),
        exact_mean(F.col("margin_cents"), F.col("margin_n"), 2, 2).alias("avg_margin_pct"),
    )
