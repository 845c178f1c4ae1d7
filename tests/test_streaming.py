"""Streaming jobs: final results equal the batch reports, and restarts lose or repeat nothing."""

from __future__ import annotations

import duckdb
import pytest

from caskflow import jobs
from caskflow.operators import sales_reports
from caskflow.streaming import deliveries
from caskflow.streaming import purchasing as sp
from caskflow.streaming import sales as ss
from caskflow.streaming.sales import StreamPaths
from caskflow.streaming.sources import extract_glob
from caskflow.streaming.state import MicroBatchLog

from compare import diff_rows
from samples import data_dir, duck

SAMPLE = "sf0.001"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SAMPLE)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _paths(tmp_path, folder, name):
    return StreamPaths(extract_glob(folder, name), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))


def test_costed_sales_stream_equals_batch(spark, folder, tmp_path):
    chain = jobs.Chain(spark, folder)
    paths = _paths(tmp_path, folder, "retail_sales")
    ss.costed_sales(spark, paths, chain.lookup()).awaitTermination()
    got = ss.read_costed_sales(spark, paths.sink)
    assert not diff_rows(_rows(got), _rows(chain.costed_sales()))
    # A restart with nothing new adds nothing.
    ss.costed_sales(spark, paths, chain.lookup()).awaitTermination()
    assert ss.read_costed_sales(spark, paths.sink).count() == chain.sales().count()


def test_daily_totals_stream_equals_batch(spark, folder, tmp_path):
    paths = _paths(tmp_path, folder, "retail_sales")
    ss.daily_store_totals(spark, paths).awaitTermination()
    got = ss.read_daily_store_totals(spark, paths.sink)
    want = sales_reports.daily_store_sales(jobs.Chain(spark, folder).sales())
    assert not diff_rows(_rows(got.select(*want.columns)), _rows(want))


def test_running_store_kpis_equal_sales_by_store(spark, folder, tmp_path):
    paths = _paths(tmp_path, folder, "retail_sales")
    ss.running_store_kpis(spark, paths, jobs.Chain(spark, folder).lookup()).awaitTermination()
    got = ss.read_store_kpis(spark, paths.sink)
    want = jobs.sales_by_store(spark, folder)
    assert got.columns == want.columns
    assert not diff_rows(_rows(got), _rows(want))


WEEKLY_SQL = """
SELECT store, CAST(date_trunc('week', sales_date) AS DATE) AS week_start, count(*) AS line_count,
       CAST(sum(sales_quantity) AS BIGINT) AS units,
       CAST(round(CAST(sum(sales_dollars) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS revenue
FROM retail_sales WHERE sales_date IS NOT NULL GROUP BY 1, 2"""


def test_weekly_store_sales_stream(spark, folder, tmp_path):
    paths = _paths(tmp_path, folder, "retail_sales")
    ss.weekly_store_sales(spark, paths).awaitTermination()
    got = ss.read_weekly_store_sales(spark, paths.sink)
    assert not diff_rows(_rows(got), duck(folder).sql(WEEKLY_SQL).fetchall())


def test_purchase_upsert_keeps_last_line_per_key(spark, folder, tmp_path):
    paths = _paths(tmp_path, folder, "purchase_lines")
    sp.purchase_upsert(spark, paths).awaitTermination()
    got = sp.read_purchases(spark, paths.sink)
    d = "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
    sql = f"""
    WITH p AS (SELECT * REPLACE ({d.format(c='po_date')} AS po_date, {d.format(c='receiving_date')} AS receiving_date,
                                 {d.format(c='invoice_date')} AS invoice_date)
               FROM read_parquet('{folder}/purchase_lines.parquet', file_row_number = true)
               WHERE brand IS NOT NULL AND quantity > 0)
    SELECT * EXCLUDE (file_row_number, rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY vendor_number, po_number, brand, description, receiving_date
                                   ORDER BY file_row_number DESC) AS rn FROM p) WHERE rn = 1"""
    want = duckdb.sql(sql)
    assert got.columns == want.columns
    assert not diff_rows(_rows(got), want.fetchall())


def test_invoice_dedupe_keeps_first_copy(spark, folder, tmp_path):
    paths = _paths(tmp_path, folder, "vendor_invoices")
    sp.invoice_dedupe(spark, paths).awaitTermination()
    got = sp.read_deduped_invoices(spark, paths.sink)
    d = "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
    sql = f"""
    WITH p AS (SELECT * REPLACE ({d.format(c='invoice_date')} AS invoice_date, {d.format(c='pay_date')} AS pay_date)
               FROM read_parquet('{folder}/vendor_invoices.parquet', file_row_number = true)
               WHERE po_number IS NOT NULL)
    SELECT * EXCLUDE (file_row_number, rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY vendor_number, po_number, invoice_date
                                   ORDER BY file_row_number) AS rn FROM p) WHERE rn = 1"""
    want = duckdb.sql(sql)
    assert got.columns == want.columns
    assert not diff_rows(_rows(got), want.fetchall())


def test_stream_restart_with_new_files(spark, folder, tmp_path):
    """Lines arrive as three files; the job is stopped after two and restarted for the third."""
    sales = spark.read.parquet(f"{folder}/retail_sales.parquet")
    parts = sales.randomSplit([1.0, 1.0, 1.0], seed=7)
    landing = tmp_path / "landing"
    paths = StreamPaths(str(landing), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(str(landing / f"drop={i}"))
    source = str(landing / "drop=*")
    paths = StreamPaths(source, paths.sink, paths.checkpoint)
    ss.daily_store_totals(spark, paths, max_files_per_trigger=1).awaitTermination()
    parts[2].coalesce(1).write.parquet(str(landing / "drop=2"))
    ss.daily_store_totals(spark, paths, max_files_per_trigger=1).awaitTermination()
    got = ss.read_daily_store_totals(spark, paths.sink)
    want = sales_reports.daily_store_sales(sales)
    assert not diff_rows(_rows(got.select(*want.columns)), _rows(want))


def test_replayed_batch_changes_nothing(spark, tmp_path):
    log = MicroBatchLog(spark, str(tmp_path / "t"))
    rows = spark.createDataFrame([(1, 2)], "k int, v int")
    assert log.write(0, rows)
    assert not log.write(0, rows.unionByName(rows))
    assert log.read().count() == 1
    assert log.write(1, spark.createDataFrame([(1, 5)], "k int, v int"))
    from caskflow.streaming.state import latest_by_key, summed_by_key

    assert [tuple(r) for r in latest_by_key(log.read(), ["k"]).collect()] == [(1, 5)]
    assert [tuple(r) for r in summed_by_key(log.read(), ["k"], ["v"]).collect()] == [(1, 7)]


def test_late_lines_are_dropped_however_the_feed_is_cut(spark, folder, tmp_path):
    feed = spark.read.parquet(f"{folder}/sales_feed.parquet")
    results = []
    for files in (1, 3):
        landing = tmp_path / f"landing{files}"
        feed.repartition(files).write.parquet(str(landing / "drop=0"))
        paths = StreamPaths(str(landing / "drop=*"), str(tmp_path / f"sink{files}"), str(tmp_path / f"checkpoint{files}"))
        ss.weekly_sales_watermarked(spark, paths, lateness_days=14, max_files_per_trigger=1).awaitTermination()
        results.append(_rows(ss.read_weekly_store_sales(spark, paths.sink)))
    assert not diff_rows(*results)
    dated = feed.filter("sales_date is not null")
    in_time = dated.filter("datediff(to_date(arrived_at), sales_date) <= 14").count()
    assert sum(r[2] for r in results[0]) == in_time < dated.count()


def test_tasks_that_merge_deliveries_read_little(spark, folder, tmp_path, monkeypatch):
    limits, read = [], deliveries.read_stream

    def noted(session, *args):
        limits.append(int(session.conf.get("spark.sql.files.maxPartitionBytes").rstrip("b")))
        return read(session, *args)

    monkeypatch.setattr(deliveries, "read_stream", noted)
    paths = StreamPaths(extract_glob(folder, "sales_feed"), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    deliveries.delivery_sessions(spark, paths).awaitTermination()
    assert limits == [deliveries.TASK_BYTES]
