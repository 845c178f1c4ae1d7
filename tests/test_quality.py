"""Schema checks and column-name mapping over the extracts and over made-up headers."""

from __future__ import annotations

from caskflow import jobs
from caskflow.functions.names import normalize_name
from caskflow.operators import cleaning, quality
from caskflow.schemas import REQUIRED_COLUMNS

from samples import data_dir


def test_schema_check_all_present(spark):
    rows = jobs.schema_contract_check(spark, data_dir("sf0.001")).collect()
    assert len(rows) == sum(len(c) for c in REQUIRED_COLUMNS.values())
    assert all(r["status"] == "OK" and r["found_type"] for r in rows)
    types = {(r["dataset"], r["column_name"]): r["found_type"] for r in rows}
    assert types[("retail_sales", "sales_date")] == "date"
    assert types[("purchase_lines", "po_number")] == "bigint"


def test_schema_check_reports_missing_and_camel_case(spark):
    # Made-up extract with CamelCase headers and one required column missing.
    df = spark.createDataFrame([(1, "x", 2.0)], "Brand int, Description string, Price double")
    rows = quality.schema_contract_check(spark, {"price_list": df}).collect()
    assert {r["column_name"]: r["status"] for r in rows} == {"brand": "OK", "description": "OK", "price": "OK"}
    short = spark.createDataFrame([(1,)], "VendorNumber int")
    status = {r["column_name"]: r["status"] for r in quality.schema_contract_check(spark, {"vendor_invoices": short}).collect()}
    assert status["vendor_number"] == "OK" and status["po_number"] == "MISSING"


def test_column_name_mapping(spark):
    rows = jobs.column_name_normalization(spark, data_dir("sf0.001")).collect()
    for r in rows:
        assert r["normalized_name"] == normalize_name(r["column_name"])
        assert r["collision"] is False
    made_up = spark.createDataFrame([(1, 2, 3)], "PONumber int, po_number int, onHand int")
    got = {r["column_name"]: r for r in quality.column_name_normalization(spark, {"t": made_up}).collect()}
    assert got["PONumber"]["normalized_name"] == "po_number" and got["PONumber"]["collision"]
    assert got["onHand"]["normalized_name"] == "on_hand" and not got["onHand"]["collision"]


def test_quarantine_gathers_only_lines_that_share_their_key(spark):
    rows = quality.purchase_quarantine(spark.read.parquet(f"{data_dir('sf0.001')}/purchase_lines.parquet"))
    assert "LeftSemi" in rows._jdf.queryExecution().executedPlan().toString()


def test_clean_purchases_shuffle_only_lines_that_share_their_key(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/purchase_lines.parquet")
    plan = cleaning.clean_purchases(raw)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan


def test_the_first_row_of_a_key_is_kept_whether_or_not_the_key_is_shared(spark):
    # Made-up rows: a key of its own, a shared one, and shared ones with missing parts.
    rows = [(1, "a", 5), (2, "b", 7), (2, "b", 6), (None, "c", 2), (None, "c", 1), (3, None, 4), (None, None, 3), (None, None, 3)]
    df = spark.createDataFrame(rows, "k int, t string, v int")
    kept = cleaning.keep_first_of_shared(df, ["k", "t"], cleaning.survivor_order(df.columns)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, "a", 5), (2, "b", 6), (None, "c", 1), (3, None, 4), (None, None, 3)], key=str
    )
