"""Vendor invoices matched with received goods while both come in.

The two streams are joined on vendor and order, with a receipt at most ``MATCH_DAYS`` days
before or after the invoice. Both carry a watermark, so Spark's state store drops invoices and
receipts that can't match any more, and an invoice without goods comes out once its days have
passed. Each micro-batch is logged once, also when it is replayed after a restart. Invoices
that still wait for goods are read from the state.

Rows sent again match again and change nothing. Invoices without a readable date match
nothing and pass by the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskflow.functions.dates import us_date
from caskflow.operators.cleaning import CLEAN_PURCHASES_SQL, CLEAN_VENDOR_INVOICES_SQL
from caskflow.schemas import INVOICES, PURCHASES
from caskflow.streaming.sales import StreamPaths, _log_into, _start
from caskflow.streaming.sources import read_stream
from caskflow.streaming.state import MicroBatchLog

MATCH_DAYS = 30
# Days are whole, so rows of the newest day seen may still come in.
WATERMARK = "1 day"

_INVOICE = ("vendor_number", "po_number", "invoice_date")


def match_invoices(
    spark: SparkSession,
    invoices: StreamPaths,
    purchase_source: str,
    days: int = MATCH_DAYS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Log each invoice with the dates on which goods of its order came in, or with none."""
    sent = (
        read_stream(spark, invoices.source, INVOICES, max_files_per_trigger)
        .filter(F.col("po_number").isNotNull())
        .select("vendor_number", "po_number", us_date("invoice_date").alias("invoice_date"))
    )
    goods = (
        read_stream(spark, purchase_source, PURCHASES, max_files_per_trigger)
        .filter(F.col("brand").isNotNull() & (F.col("quantity") > 0))
        .select(
            F.col("vendor_number").alias("vendor"),
            F.col("po_number").alias("order"),
            us_date("receiving_date").alias("received"),
        )
        .filter(F.col("received").isNotNull())
        .withColumn("received_at", F.col("received").cast("timestamp"))
        .withWatermark("received_at", WATERMARK)
    )
    dated = (
        sent.filter(F.col("invoice_date").isNotNull())
        .withColumn("invoiced_at", F.col("invoice_date").cast("timestamp"))
        .withWatermark("invoiced_at", WATERMARK)
    )
    bound = F.expr(f"interval {int(days)} days")
    matched = dated.join(
        goods,
        (F.col("vendor_number") == F.col("vendor"))
        & (F.col("po_number") == F.col("order"))
        & (F.col("received_at") >= F.col("invoiced_at") - bound)
        & (F.col("received_at") <= F.col("invoiced_at") + bound),
        "left_outer",
    )
    undated = sent.filter(F.col("invoice_date").isNull()).withColumn("received", F.lit(None).cast("date"))
    found = matched.select(*_INVOICE, "received").unionByName(undated)
    log = _log_into(MicroBatchLog(spark, invoices.sink))
    return _start(found, invoices, "streaming_invoice_matching", "append", log, available_now)


def read_matches(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per invoice: when its goods first came in, and its status."""
    waiting = spark.read.format("statestore").option("joinSide", "left").load(paths.checkpoint)
    pending = waiting.select(*[f"value.{c}" for c in _INVOICE], F.lit(None).cast("date").alias("received"))
    logged = MicroBatchLog(spark, paths.sink).read().select(*_INVOICE, "received")
    status = (
        F.when(F.col("invoice_date").isNull(), "UNDATED")
        .when(F.col("first_received").isNull(), "NOT_RECEIVED")
        .otherwise("RECEIVED")
    )
    found = logged.unionByName(pending).groupBy(*_INVOICE).agg(F.min("received").alias("first_received"))
    return found.withColumn("status", status)


STREAMING_INVOICE_MATCHING_SQL = f"""
SELECT *, CASE WHEN invoice_date IS NULL THEN 'UNDATED' WHEN first_received IS NULL THEN 'NOT_RECEIVED'
               ELSE 'RECEIVED' END AS status
FROM (SELECT i.vendor_number, i.po_number, i.invoice_date, min(p.receiving_date) AS first_received
      FROM ({CLEAN_VENDOR_INVOICES_SQL}) i
      LEFT JOIN ({CLEAN_PURCHASES_SQL}) p ON i.vendor_number = p.vendor_number AND i.po_number = p.po_number
           AND abs(p.receiving_date - i.invoice_date) <= {MATCH_DAYS}
      GROUP BY ALL)"""
