"""Stock levels followed while sale lines come in, with alerts for products that run out or stop selling.

A level is the opening count plus what was received up to that day minus what was sold up to
that moment. Per store and product, a stored state keeps the units sold so far and the last
sale that may still turn out to be the last one. Every micro-batch takes this state, works out
its alerts, appends them to a table, and replaces the state; a batch that is replayed after a
restart finds its alerts recorded and adds none.

Lines are summed per day first; the levels at the start of each day tell on which days an alert is
possible, and only there it is looked for line by line. So the lines of a product that sells all
the time are spread over its days. Lines have to come in by time of arrival from one
micro-batch to the next; within one they may be in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskflow.operators.cleaning import CLEAN_OPENING_STOCK_SQL, CLEAN_PURCHASES_SQL
from caskflow.schemas import PRODUCT, SALES_FEED
from caskflow.streaming.sales import StreamPaths, _start
from caskflow.streaming.sources import read_stream
from caskflow.streaming.state import MicroBatchLog, Snapshot

STOCK_KEY = ("store", *PRODUCT)
UNSOLD_DAYS = 90
# What counts from the start (the opening stock, and sales of earlier batches) is booked on this day.
_BEFORE = dt.datetime(1900, 1, 1)
_STATE = "store int, brand int, description string, size string, sold long, last struct<at: timestamp_ntz, no: long>"


def supplies(opening: DataFrame, clean_purchases: DataFrame, since: dt.date) -> DataFrame:
    """Units that came in per store, product and day: the opening stock, and receipts from ``since`` on."""
    counted = opening.select(*STOCK_KEY, F.lit(_BEFORE.date()).alias("day"), F.col("on_hand").alias("units"))
    received = clean_purchases.filter(F.col("receiving_date") >= since).select(
        *STOCK_KEY, F.col("receiving_date").alias("day"), F.col("quantity").alias("units")
    )
    every = counted.unionByName(received).dropna(subset=list(STOCK_KEY))
    return every.groupBy(*STOCK_KEY, "day").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("supplied"))


def _days(lines: DataFrame, state: DataFrame, supplied: DataFrame) -> DataFrame:
    """What moved each product's level per day, and the last sale of a day with the time of the next one."""
    at_no = F.struct(F.col("arrived_at").alias("at"), F.col("arrival_no").alias("no"))
    units, sale = F.col("units"), F.col("units") > 0
    daily = lines.groupBy(*STOCK_KEY, F.to_date("arrived_at").alias("day")).agg(
        F.sum("units").alias("sold"),
        F.sum(F.greatest(units, F.lit(0))).alias("taken"),
        F.sum(F.greatest(-units, F.lit(0))).alias("returned"),
        F.min(F.when(sale, F.col("arrived_at"))).alias("first_at"),
        F.max(F.when(sale, at_no)).alias("last"),
    )
    waiting = state.filter(F.col("last").isNotNull()).select(
        *STOCK_KEY, F.to_date("last.at").alias("day"), F.col("last.at").alias("first_at"), "last"
    )
    earlier = state.select(*STOCK_KEY, F.lit(_BEFORE.date()).alias("day"), "sold")
    every = daily
    for part in (waiting, earlier, supplied):
        every = every.unionByName(part, allowMissingColumns=True)
    later = Window.partitionBy(*STOCK_KEY).orderBy(F.col("day").desc(), F.col("last").desc())
    following = F.last("first_at", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, -1))
    return every.fillna(0, ["sold", "supplied"]).withColumn("next_at", following)


def _marks(days: DataFrame, now: dt.datetime, unsold_days: int) -> DataFrame:
    """Where an alert is possible, with the level at the start of that day, its receipts included.

    These are the days on which a product can run out, and the moments when a last sale turns unsold.
    """
    by_day = Window.partitionBy(*STOCK_KEY).orderBy(F.unix_date("day"))
    stock = F.sum(F.col("supplied") - F.col("sold"))
    start = stock.over(by_day.rangeBetween(Window.unboundedPreceding, 0)) + F.col("sold")
    sold_then = F.coalesce(F.sum("sold").over(by_day.rangeBetween(unsold_days, unsold_days)), F.lit(0))
    start_then = stock.over(by_day.rangeBetween(Window.unboundedPreceding, unsold_days)) + sold_then
    due = F.col("last.at") + F.make_dt_interval(F.lit(unsold_days))
    levels = days.withColumns({"start": start, "start_then": start_then, "due": due})

    can_run_out = (F.col("start") + F.col("returned") > 0) & (F.col("start") <= F.col("taken"))
    passed = F.col("due") <= F.lit(now.isoformat()).cast("timestamp_ntz")
    unsold = passed & (F.col("next_at").isNull() | (F.col("next_at") > F.col("due")))
    no_line = [F.lit(None).cast("timestamp_ntz").alias("arrived_at"), F.lit(None).cast("long").alias("arrival_no")]
    day = F.struct("day", *no_line, "start", F.lit(False).alias("timer"))
    timer = F.struct(
        F.to_date("due").alias("day"), F.col("due").alias("arrived_at"), F.col("last.no").alias("arrival_no"),
        F.col("start_then").alias("start"), F.lit(True).alias("timer"),
    )
    found = F.array_compact(F.array(F.when(can_run_out, day), F.when(unsold, timer)))
    return levels.select(*STOCK_KEY, F.inline(found)).withColumn("units", F.lit(0).cast("long"))


def follow_batch(
    lines: DataFrame, state: DataFrame, supplied: DataFrame, now: dt.datetime, unsold_days: int = UNSOLD_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Alerts of one micro-batch, and the state after it.

    ``lines`` have the stock key, ``arrival_no``, ``arrived_at`` and ``units``; ``now`` is the
    latest arrival seen, up to which sales can turn out to be unsold.
    """
    marks = _marks(_days(lines, state, supplied), now, unsold_days)
    dated = lines.withColumns({"day": F.to_date("arrived_at"), "timer": F.lit(False)})
    # The mark of a day has no time, so it comes before the lines; days without one can't have an alert.
    within = Window.partitionBy(*STOCK_KEY, "day").orderBy("arrived_at", "timer", "arrival_no")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    followed = dated.unionByName(marks, allowMissingColumns=True).withColumn(
        "level", (F.max("start").over(so_far) - F.sum("units").over(so_far)).cast("long")
    )
    ran_out = ~F.col("timer") & (F.col("level") <= 0) & (F.col("level") + F.col("units") > 0)
    alert = F.when(ran_out, "RAN_OUT").when(F.col("timer") & (F.col("level") > 0), "UNSOLD")
    alerts = followed.select(
        "arrival_no", alert.alias("alert"), *STOCK_KEY, F.col("arrived_at").alias("alerted_at"), "level"
    ).filter(F.col("alert").isNotNull())

    # The newest sale waits on, unless its time has passed.
    at_no = F.struct(F.col("arrived_at").alias("at"), F.col("arrival_no").alias("no"))
    new = lines.select(*STOCK_KEY, F.col("units").alias("sold"), F.when(F.col("units") > 0, at_no).alias("last"))
    after = new.unionByName(state).groupBy(*STOCK_KEY).agg(F.sum("sold").alias("sold"), F.max("last").alias("last"))
    due = F.col("last.at") + F.make_dt_interval(F.lit(unsold_days))
    return alerts, after.withColumn("last", F.when(due > F.lit(now.isoformat()).cast("timestamp_ntz"), F.col("last")))


def stock_alerts(
    spark: SparkSession,
    paths: StreamPaths,
    supplied: DataFrame,
    unsold_days: int = UNSOLD_DAYS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append an alert when a product of a store runs out, or stays unsold for ``unsold_days`` with stock left."""
    feed = read_stream(spark, paths.source, SALES_FEED, max_files_per_trigger)
    alerts, levels = MicroBatchLog(spark, f"{paths.sink}/alerts"), Snapshot(spark, f"{paths.sink}/levels")

    def follow(batch: DataFrame, epoch: int) -> None:
        if epoch <= levels.last():
            return
        state = levels.read(before=epoch)
        state = spark.createDataFrame([], _STATE) if state is None else state
        units = F.coalesce(F.col("sales_quantity"), F.lit(0)).cast("long").alias("units")
        kept = batch.select(*STOCK_KEY, "arrival_no", "arrived_at", units).persist(StorageLevel.MEMORY_AND_DISK)
        now = kept.agg(F.max("arrived_at")).first()[0] or _BEFORE
        found, after = follow_batch(kept.dropna(subset=list(STOCK_KEY)), state, supplied, now, unsold_days)
        alerts.write(epoch, found)
        levels.write(epoch, after)
        kept.unpersist()

    return _start(feed, paths, "streaming_stock_levels", "append", follow, available_now)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return MicroBatchLog(spark, f"{sink}/alerts").read().drop("batch")


_KEYS = ", ".join(STOCK_KEY)


def _same(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} = {b}.{k}" for k in STOCK_KEY)


STREAMING_STOCK_LEVELS_SQL = f"""
WITH f AS (SELECT *, coalesce(sales_quantity, 0) AS q FROM sales_feed
           WHERE store IS NOT NULL AND brand IS NOT NULL AND description IS NOT NULL AND size IS NOT NULL),
     s AS (SELECT {_KEYS}, DATE '1900-01-01' AS day, on_hand AS units FROM ({CLEAN_OPENING_STOCK_SQL}) UNION ALL
           SELECT {_KEYS}, receiving_date, quantity FROM ({CLEAN_PURCHASES_SQL}) WHERE receiving_date >= '2025-01-01'),
     c AS (SELECT *, sum(q) OVER (PARTITION BY {_KEYS} ORDER BY arrived_at, arrival_no) AS sold,
                  min(CASE WHEN q > 0 THEN arrived_at END) OVER (
                      PARTITION BY {_KEYS} ORDER BY arrived_at, arrival_no
                      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_sale,
                  arrived_at + INTERVAL {UNSOLD_DAYS} DAY AS due
           FROM f),
     e AS (SELECT arrival_no, 'RAN_OUT' AS alert, {_KEYS}, arrived_at AS alerted_at, sold, q FROM c
           UNION ALL
           SELECT arrival_no, 'UNSOLD', {_KEYS}, due,
                  (SELECT sum(f.q) FROM f WHERE {_same('f', 'c')} AND f.arrived_at <= c.due), 0
           FROM c WHERE q > 0 AND coalesce(next_sale > due, true) AND due <= (SELECT max(arrived_at) FROM sales_feed)),
     l AS (SELECT e.*, CAST(coalesce((SELECT sum(s.units) FROM s WHERE {_same('s', 'e')}
                                      AND s.day <= CAST(e.alerted_at AS DATE)), 0) - sold AS BIGINT) AS level FROM e)
SELECT arrival_no, alert, {_KEYS}, alerted_at, level FROM l
WHERE CASE alert WHEN 'UNSOLD' THEN level > 0 ELSE level <= 0 AND level + q > 0 END"""
