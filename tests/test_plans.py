"""Layer refreshes, resume after a stop, the gold audit, the partitioned export and the incremental mart."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from caskflow import jobs
from caskflow.operators import costing, marts
from caskflow.plans import export, incremental, refresh
from caskflow.schemas import BRONZE_NAMES, GOLD_MARTS
from caskflow.session import job_dir
from caskflow.sources.lake import GOLD, SILVER, Lake

from compare import diff_rows
from samples import data_dir

SAMPLE = "sf0.001"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SAMPLE)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_bronze_ingest_lands_every_row_and_overwrites(spark, folder, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    first = {r["table_name"]: r for r in refresh.bronze_ingest(spark, folder, lake).collect()}
    for name, bronze in BRONZE_NAMES.items():
        src = spark.read.parquet(f"{folder}/{name}.parquet")
        assert first[bronze]["row_count"] == src.count()
        assert first[bronze]["column_count"] == len(src.columns)
    second = {r["table_name"]: r for r in refresh.bronze_ingest(spark, folder, lake).collect()}
    assert first == second


def test_silver_refresh_counts_match_cleaning(spark, folder, tmp_path):
    raw = {n: refresh.read_declared(spark, folder, n) for n in BRONZE_NAMES}
    report = dict(_rows(refresh.silver_refresh(spark, raw, Lake(str(tmp_path / "lake")))))
    assert report["beg_inventory"] == jobs.Chain(spark, folder).opening().count()
    assert report["purchases"] == jobs.Chain(spark, folder).clean_purchases().count()
    assert report["sales"] == raw["retail_sales"].count()
    assert report["purchase_prices"] == jobs.Chain(spark, folder).clean_prices().count()


@pytest.mark.parametrize("shared", ["", "gold_shared"])
def test_a_resumed_lake_shows_its_own_marts(spark, folder, tmp_path, shared):
    """Also where two lakes share one database, the one refreshed last is shown."""
    first, second = (Lake(str(tmp_path / name), gold_database=shared) for name in ("first", "second"))
    refresh.full_refresh(spark, folder, first)
    want = sorted(_rows(first.read_gold(spark, "sales_by_store").select("store", "total_revenue")), key=str)
    refresh.full_refresh(spark, data_dir("odd"), second)
    refresh.resume_refresh(spark, folder, first)
    assert sorted(_rows(first.read_gold(spark, "sales_by_store").select("store", "total_revenue")), key=str) == want
    if not shared:
        assert sorted(_rows(second.read_gold(spark, "sales_by_store").select("store", "total_revenue")), key=str) != want


def test_gold_marts_equal_standalone_reports(spark, folder, tmp_path):
    lake = Lake(str(tmp_path / "lake"), gold_database="gold_test_a")
    raw = {n: refresh.read_declared(spark, folder, n) for n in BRONZE_NAMES}
    refresh.silver_refresh(spark, raw, lake)
    report = {r["table_name"]: r["row_count"] for r in refresh.gold_refresh(spark, lake).collect()}
    assert set(report) == set(GOLD_MARTS)
    for mart in GOLD_MARTS:
        stored = lake.read_gold(spark, mart)
        direct = getattr(jobs, mart)(spark, folder)
        assert stored.columns == direct.columns
        assert not diff_rows(_rows(stored), _rows(direct)), mart
        assert report[mart] == stored.count()


def test_full_refresh_twice_is_identical(spark, folder, tmp_path):
    lake = Lake(str(tmp_path / "lake"), gold_database="gold_test_b")
    first = sorted(_rows(refresh.full_refresh(spark, folder, lake)))
    assert len(first) == 22
    second = sorted(_rows(refresh.full_refresh(spark, folder, lake)))
    assert first == second


def test_resume_rebuilds_partial_table_and_matches_clean_run(spark, folder, tmp_path):
    clean = sorted(_rows(refresh.full_refresh(spark, folder, Lake(str(tmp_path / "clean"), gold_database="gold_c"))))
    lake = Lake(str(tmp_path / "stopped"), gold_database="gold_d")
    refresh.full_refresh(spark, folder, lake)
    # Made-up damage for the test: the purchases table lost its commit marker and a data
    # file, as if the run stopped while writing it.
    target = lake.path(SILVER, "purchases")
    os.remove(os.path.join(target, "_SUCCESS"))
    parts = sorted(glob.glob(os.path.join(target, "part-*")))
    os.remove(parts[0])
    resumed = sorted(_rows(refresh.resume_refresh(spark, folder, lake)))
    assert resumed == clean
    assert lake.read(spark, SILVER, "purchases").count() == dict(
        ((l, t), n) for l, t, n in clean
    )[("silver", "purchases")]


def test_layer_summary_reports_unreadable_mart(spark, folder, tmp_path):
    lake = Lake(str(tmp_path / "lake"), gold_database="gold_test_e")
    raw = {n: refresh.read_declared(spark, folder, n) for n in BRONZE_NAMES}
    refresh.silver_refresh(spark, raw, lake)
    refresh.gold_refresh(spark, lake)
    spark.sql("DROP TABLE gold_test_e.size_analysis")
    rows = {r["table_name"]: r for r in refresh.layer_summary(spark, lake).collect()}
    assert rows["size_analysis"]["status"] == "ERROR" and rows["size_analysis"]["row_count"] is None
    ok = [r for t, r in rows.items() if t not in ("TOTAL", "size_analysis")]
    assert all(r["status"] == "OK" for r in ok)
    assert rows["TOTAL"]["row_count"] == sum(r["row_count"] for r in ok)


def test_partitioned_export_prunes_and_keeps_every_row(spark, folder, tmp_path):
    chain = jobs.Chain(spark, folder)
    path = str(tmp_path / "export")
    export.write_partitioned_sales(chain.costed_sales(), path)
    summary = export.partition_summary(export.read_partitioned_sales(spark, path))
    assert summary.agg(F.sum("row_count")).first()[0] == chain.sales().count()
    march = export.read_partitioned_sales(spark, path).filter("sale_year = 2025 AND sale_month = 3")
    assert "PartitionFilters: [isnotnull(sale_year" in march._jdf.queryExecution().executedPlan().toString()
    direct = chain.costed_sales().filter(F.year("sales_date") == 2025).filter(F.month("sales_date") == 3)
    assert not diff_rows(_rows(march.drop("sale_year", "sale_month")), _rows(direct))
    undated = export.read_partitioned_sales(spark, path).filter("sale_year IS NULL").count()
    assert undated == chain.sales().filter("sales_date IS NULL").count()


def test_incremental_mart_equals_full_rebuild_and_rerun_is_noop(spark, folder, tmp_path):
    chain = jobs.Chain(spark, folder)
    lookup = chain.lookup()
    root = str(tmp_path / "inc")
    got = incremental.incremental_refresh(spark, chain.sales(), lookup, root)
    full = marts.product_profitability(chain.facts())
    assert not diff_rows(_rows(got), _rows(full))
    mart = incremental.IncrementalMart(spark, root)
    year, month = incremental.month_batches(chain.sales())[0]
    again = mart.apply(incremental.batch_id(year, month), incremental.batch_rows(chain.sales(), year, month), lookup)
    assert again is False
    assert not diff_rows(_rows(mart.mart()), _rows(full))


def test_costed_sales_keep_row_count(spark, folder):
    chain = jobs.Chain(spark, folder)
    assert chain.costed_sales().count() == chain.sales().count()
    assert costing.cost_purchases(chain.clean_purchases(), chain.clean_prices()).count() == chain.clean_purchases().count()


def test_jobs_rerun_in_place(spark, folder):
    """A second run of a storing job leaves one set of tables and the same result."""
    first = sorted(map(tuple, jobs.bronze_ingest(spark, folder).collect()))
    root = job_dir(spark, "bronze_ingest", folder)
    assert sorted(map(tuple, jobs.bronze_ingest(spark, folder).collect())) == first
    assert len(glob.glob(f"{root}*")) == 1
    weekly = sorted(map(tuple, jobs.streaming_weekly_store_sales(spark, folder).collect()))
    assert sorted(map(tuple, jobs.streaming_weekly_store_sales(spark, folder).collect())) == weekly


def test_incremental_mart_survives_a_stop_before_publishing(spark, folder, tmp_path, monkeypatch):
    chain = jobs.Chain(spark, folder)
    sales, lookup = chain.sales(), chain.lookup()
    publish = incremental.IncrementalMart.publish
    calls = []

    def stop_once(self, state=None):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        publish(self, state)

    monkeypatch.setattr(incremental.IncrementalMart, "publish", stop_once)
    with pytest.raises(RuntimeError):
        incremental.incremental_refresh(spark, sales, lookup, str(tmp_path / "mart"))
    got = incremental.incremental_refresh(spark, sales, lookup, str(tmp_path / "mart"))
    want = marts.product_profitability(marts.sales_facts(costing.costed_sales(sales, lookup)))
    assert not diff_rows([tuple(r) for r in got.select(want.columns).collect()], [tuple(r) for r in want.collect()])


def test_tables_are_written_by_the_tasks_that_made_their_rows(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    lake.write(spark.range(0, 60, 1, 6), SILVER, "numbers")
    assert len(glob.glob(f"{lake.path(SILVER, 'numbers')}/part-*")) == 6
    lake.publish(spark, spark.range(0, 60, 1, 6), "numbers")
    assert len(glob.glob(f"{lake.path(GOLD, 'numbers')}/part-*")) == 6


def test_incremental_refresh_works_out_costs_once(spark, folder, tmp_path):
    chain = jobs.Chain(spark, folder)
    lookup = chain.lookup().checkpoint()
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(cost):
        worked_out.add(1)
        return cost

    costs = lookup.withColumn("median_cost_per_unit", counted("median_cost_per_unit"))
    incremental.incremental_refresh(spark, chain.sales(), costs, str(tmp_path / "inc"))
    assert worked_out.value == lookup.count()


def test_stored_tables_are_compressed_well(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    lake.write(spark.range(60), SILVER, "numbers")
    lake.publish(spark, spark.range(60), "numbers")
    for layer in (SILVER, GOLD):
        files = glob.glob(f"{lake.path(layer, 'numbers')}/part-*")
        assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_a_refresh_sums_products_and_months_apart(spark):
    # Made-up sales: two products in two stores on every month's first day, and lines that lack a part of the key.
    lines = [(s, b, f"d{b}", "750mL", 1, b, 9.5 * b, 9.5, f"2025-{m:02}-01") for s in (1, 2) for b in (1, 2) for m in range(1, 13)]
    lines += [(None, 1, "d1", "1L", 2, 1, 3.0, 3.0, "2025-01-02"), (1, None, None, None, None, 2, 8.0, 4.0, "2025-02-01")]
    lines += [(2, 2, "d2", "750mL", 1, None, None, None, "2025-02-01"), (2, 2, "d2", "750mL", 1, 1, 5.0, 5.0, None)]
    schema = "store int, brand int, description string, size string, classification int, sales_quantity int, sales_dollars double, sales_price double, day string"
    sales = spark.createDataFrame(lines, schema).withColumn("sales_date", F.to_date("day"))
    costs = spark.createDataFrame([(1, "d1", 12.0), (2, "d2", 4.0)], "brand int, description string, median_cost_per_unit double")
    facts = marts.sales_facts(costing.costed_sales(sales, costs)).cache()
    sums = marts.refresh_sums(facts).cache()
    products = marts.product_sums(sums)
    assert products.count() == 6
    assert not diff_rows(_rows(marts.sales_time_series(marts.month_sums(sums))), _rows(marts.sales_time_series(facts)))
    for mart in ("sales_enriched", "product_profitability", "brand_profitability", "loss_makers", "sales_by_store", "size_analysis", "classification_performance"):
        build = getattr(marts, mart)
        assert _rows(build(facts)) and not diff_rows(_rows(build(products)), _rows(build(facts))), mart


def test_a_report_on_one_sales_mart_needs_no_sums_for_the_others(spark, folder, monkeypatch):
    monkeypatch.setattr(marts, "refresh_sums", None)
    assert jobs.loss_makers_in_stock(spark, folder).columns[:3] == ["brand", "description", "size"]
