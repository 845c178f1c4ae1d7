"""Deliveries of a store's sale lines: lines that come in without a longer pause between them.

Spark's session windows merge deliveries as late lines join them, and keep them in the state
store across restarts. No watermark is set, because no line is too late to count; the state
holds one row per delivery, not the lines. Each micro-batch replaces the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskflow.schemas import SALES_FEED
from caskflow.streaming.sales import StreamPaths, _start
from caskflow.streaming.sources import read_stream
from caskflow.streaming.state import Snapshot

# A line that comes in exactly this long after the one before still belongs to its delivery.
PAUSE_MINUTES = 30
LATE_DAYS = 7
# Stored bytes that one task reads: it sorts its lines in memory, which takes many times as much.
TASK_BYTES = 16 * 1024 * 1024


def delivery_sessions(
    spark: SparkSession,
    paths: StreamPaths,
    pause_minutes: int = PAUSE_MINUTES,
    late_days: int = LATE_DAYS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the table of deliveries per store current; a missing store is a store of its own."""
    # Lines of one task are merged before the shuffle, so a busy store sends deliveries and not lines.
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    session.conf.set("spark.sql.files.maxPartitionBytes", str(TASK_BYTES))
    feed = read_stream(session, paths.source, SALES_FEED, max_files_per_trigger)
    # A session window ends before its gap does, and times are whole microseconds.
    window = F.session_window("arrived_at", f"{int(pause_minutes)} minutes 1 microsecond")
    late = F.date_diff(F.to_date("arrived_at"), "sales_date") >= late_days
    found = feed.groupBy("store", window).agg(
        F.min("arrived_at").alias("started_at"),
        F.max("arrived_at").alias("ended_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(late).alias("late_lines"),
    )
    table = Snapshot(spark, paths.sink)

    def replace(batch: DataFrame, epoch: int) -> None:
        table.write(epoch, batch.drop("session_window"))

    return _start(found, paths, "delivery_sessions", "complete", replace, available_now)


def read_deliveries(spark: SparkSession, sink: str) -> DataFrame:
    return Snapshot(spark, sink).read()


DELIVERY_SESSIONS_SQL = f"""
SELECT store, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS line_count,
       count(*) FILTER (CAST(arrived_at AS DATE) - sales_date >= {LATE_DAYS}) AS late_lines
FROM (SELECT *, sum(CAST(pause AS INT)) OVER (PARTITION BY store ORDER BY arrived_at, arrival_no) AS delivery
      FROM (SELECT *, coalesce(arrived_at - lag(arrived_at) OVER (PARTITION BY store ORDER BY arrived_at, arrival_no)
                               > INTERVAL {PAUSE_MINUTES} MINUTE, true) AS pause FROM sales_feed))
GROUP BY store, delivery"""
