"""Streams with state of their own: fed in parts with restarts between, they equal SQL over the whole tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caskflow import jobs
from caskflow.functions.dates import us_date
from caskflow.schemas import EXTRACT_SCHEMAS, SALES_FEED
from caskflow.streaming import deliveries, matching, stock
from caskflow.streaming.sales import StreamPaths
from caskflow.streaming.state import MicroBatchLog, Snapshot

from compare import diff_rows
from samples import data_dir, duck


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def con(folder):
    found = duck(folder)
    found.execute(f"CREATE VIEW sales_feed AS SELECT * FROM read_parquet('{folder}/sales_feed.parquet')")
    return found


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def land(table, times, part, target):
    """Add the rows between two bounds to the stream's folder; those without a time come with the first."""
    low, high = times
    inside = (F.col("_at") >= low) & (F.col("_at") < high)
    chosen = table.filter(inside | F.col("_at").isNull() if part == 0 else inside)
    chosen.drop("_at").coalesce(1).write.mode("append").parquet(target)


CUTS = [dt.date(2000, 1, 1), dt.date(2025, 4, 3), dt.date(2025, 9, 20), dt.date(2100, 1, 1)]


def test_matching_in_parts_equals_the_whole(spark, tmp_path):
    folder = data_dir("odd")  # has invoices whose goods never came
    tables = {
        "vendor_invoices": us_date("invoice_date"),
        "purchase_lines": us_date("receiving_date"),
    }
    paths = StreamPaths(str(tmp_path / "vendor_invoices"), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    for part, times in enumerate(zip(CUTS, CUTS[1:])):
        for name, at in tables.items():
            df = spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
            land(df.withColumn("_at", at), times, part, str(tmp_path / name))
            if part == 1:  # the first part is sent again
                land(df.withColumn("_at", at), (CUTS[0], CUTS[1]), 1, str(tmp_path / name))
        matching.match_invoices(spark, paths, str(tmp_path / "purchase_lines")).awaitTermination()
        if part == 1:
            # Invoices whose time has passed without goods are reported, and forgotten.
            reported = MicroBatchLog(spark, paths.sink).read().filter("received is null and invoice_date < '2025-08-01'")
            waiting = spark.read.format("statestore").option("joinSide", "left").load(paths.checkpoint)
            assert reported.count() > 0 and waiting.filter("value.invoice_date < '2025-08-01'").count() == 0
    got = matching.read_matches(spark, paths)
    want = duck(folder).sql(matching.STREAMING_INVOICE_MATCHING_SQL)
    assert got.columns == want.columns and not diff_rows(rows_of(got), want.fetchall(), tie_share=0)
    assert {r.status for r in got.collect()} == {"RECEIVED", "NOT_RECEIVED", "UNDATED"}


def test_deliveries_in_any_order_equal_the_whole(spark, folder, con, tmp_path):
    feed = spark.read.parquet(f"{folder}/sales_feed.parquet")
    paths = StreamPaths(str(tmp_path / "feed"), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    for part in (2, 0, 1):  # later lines come first, and others join them
        feed.filter(F.col("arrival_no") % 3 == part).write.mode("append").parquet(paths.source)
        deliveries.delivery_sessions(spark, paths).awaitTermination()
    want = con.sql(deliveries.DELIVERY_SESSIONS_SQL)
    got = deliveries.read_deliveries(spark, paths.sink)
    assert got.columns == want.columns and not diff_rows(rows_of(got), want.fetchall(), tie_share=0)


def test_a_pause_of_exactly_the_limit_keeps_a_delivery_together(spark, tmp_path):
    start = dt.datetime(2025, 3, 1, 8)
    minutes = [0, 30, 60, 91]
    rows = [(k, start + dt.timedelta(minutes=m), None, 1, "x", "s", 1, 1, 1.0, 1.0, dt.date(2025, 2, 22)) for k, m in enumerate(minutes)]
    spark.createDataFrame(rows, SALES_FEED).write.parquet(str(tmp_path / "feed"))
    paths = StreamPaths(str(tmp_path / "feed"), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    deliveries.delivery_sessions(spark, paths).awaitTermination()
    got = deliveries.read_deliveries(spark, paths.sink).orderBy("started_at").collect()
    assert [(r.store, r.line_count, r.late_lines) for r in got] == [(None, 3, 3), (None, 1, 1)]


def test_stock_alerts_in_parts_equal_the_whole(spark, folder, con, tmp_path):
    chain = jobs.Chain(spark, folder)
    supplied = stock.supplies(chain.opening(), chain.clean_purchases(), dt.date(2025, 1, 1))
    feed = spark.read.parquet(f"{folder}/sales_feed.parquet").withColumn("_at", F.col("arrived_at"))
    paths = StreamPaths(str(tmp_path / "feed"), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    for part, times in enumerate(zip(CUTS, CUTS[1:])):
        land(feed, times, part, paths.source)
        stock.stock_alerts(spark, paths, supplied).awaitTermination()
        before = stock.read_alerts(spark, paths.sink).count()
        stock.stock_alerts(spark, paths, supplied).awaitTermination()  # a restart without new lines
        assert stock.read_alerts(spark, paths.sink).count() == before
    want = con.sql(stock.STREAMING_STOCK_LEVELS_SQL)
    got = stock.read_alerts(spark, paths.sink)
    assert got.columns == want.columns and not diff_rows(rows_of(got), want.fetchall(), tie_share=0)
    assert {r.alert for r in got.collect()} == {"RAN_OUT", "UNSOLD"}


def test_a_snapshot_keeps_the_last_recorded_version(spark, tmp_path):
    table = Snapshot(spark, str(tmp_path / "t"))
    assert table.read() is None
    for batch in range(4):
        assert table.write(batch, spark.range(batch + 1))
    assert not table.write(3, spark.range(9)) and table.read().count() == 4
    # A write that stopped before it was recorded is not seen, and is done again.
    spark.range(50).write.mode("overwrite").parquet(str(tmp_path / "t" / "version=0"))
    assert table.read(before=4).count() == 4
    assert table.write(4, spark.range(5)) and table.read().count() == 5


def test_stock_lines_are_shuffled_once_per_question(spark):
    lines = spark.range(1).selectExpr(
        "1 as store", "2 as brand", "'a' as description", "'1L' as size", "id as arrival_no",
        "timestamp_ntz'2025-01-02 10:00:00' as arrived_at", "3L as units",
    )
    state = spark.createDataFrame([], stock._STATE)
    supplied = lines.selectExpr(*stock.STOCK_KEY, "date'1900-01-01' as day", "3L as supplied")
    alerts, after = stock.follow_batch(lines, state, supplied, dt.datetime(2025, 1, 2, 10))
    assert [(a.alert, a.level) for a in alerts.collect()] == [("RAN_OUT", 0)]

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning")

    # By day, over the days and within the days; and once for the state.
    assert shuffles(alerts) == 3 and shuffles(after) == 1
