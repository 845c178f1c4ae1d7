"""Streaming jobs over arriving purchase lines and vendor invoices.

* ``purchase_upsert``: each micro-batch is cleaned like silver purchases and
  merged into the purchases table by order-line key; within a batch the last
  line in stored order wins, and a later batch replaces an earlier one.
* ``invoice_dedupe``: re-sent invoices are dropped. Each micro-batch keeps its
  first copy (stored order) of every key not kept by an earlier micro-batch and
  logs those rows; the kept rows are the seen keys, which never expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskflow.functions.dates import us_date
from caskflow.operators import cleaning
from caskflow.schemas import INVOICE_KEY, INVOICES, PURCHASE_KEY, PURCHASES
from caskflow.streaming.sales import StreamPaths, _start
from caskflow.streaming.sources import drop_order, read_stream, stored_order
from caskflow.streaming.state import BATCH, MicroBatchLog, latest_by_key, null_safe_keys


def _pick(df: DataFrame, keys, ascending: bool) -> DataFrame:
    """One row per key (NULLs equal): first (or last) in stored order."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*stored_order(ascending)))
    return df.withColumn("__pick", rank).filter(F.col("__pick") == 1).drop("__pick")


def clean_purchase_batch(batch: DataFrame) -> DataFrame:
    """Silver purchase rules without the dedupe: parsed dates, branded, positive quantity."""
    parsed = batch.withColumns({c: us_date(c) for c in cleaning.PURCHASE_DATES})
    for _, keep in cleaning.purchase_filters():
        parsed = parsed.filter(keep)
    return parsed


def purchase_upsert(
    spark: SparkSession, paths: StreamPaths, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Merge arriving purchase lines into the purchases table by order-line key."""
    lines = read_stream(spark, paths.source, PURCHASES, max_files_per_trigger)
    log = MicroBatchLog(spark, paths.sink)

    def apply(batch: DataFrame, epoch: int) -> None:
        log.write(epoch, drop_order(_pick(clean_purchase_batch(batch), PURCHASE_KEY, ascending=False)))

    return _start(lines, paths, "streaming_purchase_upsert", "append", apply, available_now)


def read_purchases(spark: SparkSession, sink: str) -> DataFrame | None:
    """The purchases table: for every order-line key, the line from the latest micro-batch."""
    return latest_by_key(MicroBatchLog(spark, sink).read(), PURCHASE_KEY)


def clean_invoice_batch(batch: DataFrame) -> DataFrame:
    parsed = batch.withColumns({"invoice_date": us_date("invoice_date"), "pay_date": us_date("pay_date")})
    return parsed.filter(F.col("po_number").isNotNull())


def invoice_dedupe(
    spark: SparkSession, paths: StreamPaths, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append the first copy of every invoice key to the sink; later copies are dropped."""
    lines = read_stream(spark, paths.source, INVOICES, max_files_per_trigger)
    log = MicroBatchLog(spark, paths.sink)

    def apply(batch: DataFrame, epoch: int) -> None:
        if epoch <= log.last():
            return
        first = _pick(clean_invoice_batch(batch), INVOICE_KEY, ascending=True)
        kept = log.read(before=epoch)
        if kept is not None:
            known = kept.select(*INVOICE_KEY)
            first = first.join(known, null_safe_keys(first, known, INVOICE_KEY), "left_anti")
        log.write(epoch, drop_order(first))

    return _start(lines, paths, "streaming_invoice_dedupe", "append", apply, available_now)


def read_deduped_invoices(spark: SparkSession, sink: str) -> DataFrame | None:
    rows = MicroBatchLog(spark, sink).read()
    return None if rows is None else rows.drop(BATCH)
