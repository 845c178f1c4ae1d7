"""Column rules, exact rounding, distributed ordering and the size-checked join."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from caskflow.functions.dates import iso_date, us_date
from caskflow.functions.names import normalize_name
from caskflow.functions.numeric import exact_mean, scaled
from caskflow.functions.sizes import size_litres
from caskflow.operators.cleaning import clean_price_list, normalize_columns
from caskflow.operators.graph import connected_components
from caskflow.operators.joins import lookup_join
from caskflow.operators.ordering import global_ranks, ordered_prefix
from caskflow.sources.csv import read_csv


@pytest.mark.parametrize(
    "raw, want",
    [
        ("PONumber", "po_number"),
        ("onHand", "on_hand"),
        ("SalesDate", "sales_date"),
        ("Vendor_Name", "vendor__name"),
        ("_private", "_private"),
        ("sales_dollars", "sales_dollars"),
        (" Price ", "_price"),  # the underscore comes before trimming, as the rule is ordered
        ("InventoryId", "inventory_id"),
        ("Volume2Size", "volume2_size"),
    ],
)
def test_snake_case(raw, want):
    assert normalize_name(raw) == want
    assert normalize_name(normalize_name(raw)) == normalize_name(raw)


def test_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "SalesDate int, sales_date int")
    with pytest.raises(ValueError):
        normalize_columns(df)


@pytest.mark.parametrize(
    "label, litres",
    [
        ("750mL", 0.75), ("1.75L", 1.75), ("1750mL", 1.75), ("1L", 1.0), ("1000mL", 1.0), ("500mL", 0.5),
        ("375mL", 0.375), ("200mL", 0.2), ("100mL", 0.1), ("750mL 3 Pk", 0.75), ("1.5L", 0.75), ("3L", 0.75),
        ("50mL", 0.75), ("Liter", 0.75), ("1500mL", 0.5), ("750ml", 0.75), (None, 0.75), ("", 0.75),
    ],
)
def test_size_rules(spark, label, litres):
    row = spark.createDataFrame([(label,)], "size string").select(size_litres("size")).first()
    assert row[0] == pytest.approx(litres)


def test_strict_dates(spark):
    texts = ["05/03/2025", "1/4/2025", "2025-01-04", "31/12/2025", "", "TBD", "02/30/2025", None, " 05/03/2025"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", us_date("t").alias("us"), iso_date("t").alias("iso")
    ).collect()
    got = {r["t"]: (r["us"], r["iso"]) for r in rows}
    assert got["05/03/2025"] == (dt.date(2025, 5, 3), None)
    assert got["2025-01-04"] == (None, dt.date(2025, 1, 4))
    for t in ["1/4/2025", "31/12/2025", "", "TBD", "02/30/2025", " 05/03/2025"]:
        assert got[t] == (None, None), t


def test_exact_mean_rounds_ties_away_from_zero(spark):
    random.seed(11)
    groups = [[3.12, 3.13], [-3.12, -3.13], [33.33, -25.0], [0.01], [1.0, 1.01, 1.02, 1.03]]
    groups += [[round(random.uniform(-60, 90), 2) for _ in range(random.randint(1, 9))] for _ in range(300)]
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g int, v double")
    got = dict(
        df.groupBy("g").agg(exact_mean(F.sum(scaled(F.col("v"), 2)), F.count("v"), 2, 2).alias("m")).collect()
    )
    for g, vals in enumerate(groups):
        exact = sum(Decimal(str(v)) for v in vals) / len(vals)
        want = float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[g] == pytest.approx(want, abs=1e-9), (vals, got[g], want)


def _ranking_input(spark):
    random.seed(5)
    rows = [(i, random.choice([None, 1.0, 2.0, 2.0, 3.5, -1.0]), random.choice(["a", "b", None])) for i in range(400)]
    return spark.createDataFrame(rows, "k int, m double, s string")


def _plain_window(df, order):
    frame = Window.orderBy(*order)
    return df.select("k", F.row_number().over(frame).alias("r"), F.sum("v").over(frame).alias("c"))


def test_global_ranks_equal_a_plain_window(spark):
    df = _ranking_input(spark).withColumn("v", F.lit(1))
    orders = {"r1": [F.col("m").desc_nulls_last(), F.col("k")], "r2": [F.col("s").asc_nulls_last(), F.col("k").desc()]}
    got = global_ranks(df, orders).collect()
    for name, order in orders.items():
        assert {r["k"]: r[name] for r in got} == {r["k"]: r["r"] for r in _plain_window(df, order).collect()}


def test_running_sums_equal_a_plain_window(spark):
    df = _ranking_input(spark).withColumn("v", F.col("k") * 1.5)
    order = [F.col("m").desc_nulls_last(), F.col("k")]
    got = {r["k"]: r["c"] for r in ordered_prefix(df, order, running_sums={"c": F.col("v")}).collect()}
    want = {r["k"]: r["c"] for r in _plain_window(df, order).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 700).selectExpr("id as a", "id + 1 as b")
    links = links.unionByName(spark.createDataFrame([(900, 900), (901, 902)], "a long, b long"))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{k: 1 for k in range(1, 701)}, 900: 900, 901: 901, 902: 901}


def test_dates_and_numbers_in_other_types(spark):
    df = spark.sql("select date'2025-02-03' as d, '02/03/2025' as t")
    assert tuple(df.select(us_date("d"), us_date("t"), iso_date("d")).first()) == (dt.date(2025, 2, 3),) * 3
    prices = spark.createDataFrame([(1, "Oak", " 4.99 "), (2, "Ale", "n/a")], "brand int, description string, price string")
    assert [r["price"] for r in clean_price_list(prices).collect()] == [4.99]


def test_csv_columns_are_found_by_header(spark, tmp_path):
    # Made-up export: other order, other spelling, an extra column, quotes and commas in a text.
    (tmp_path / "p.csv").write_text('Price,Extra,Description\n4.5,x,"Oak 12"" Cask, Old"\nbad,y,Ale\n')
    schema = StructType([StructField("description", StringType()), StructField("price", DoubleType())])
    rows = [tuple(r) for r in read_csv(spark, str(tmp_path / "p.csv"), schema).collect()]
    assert rows == [('Oak 12" Cask, Old', 4.5), ("Ale", None)]
    with pytest.raises(ValueError, match="brand"):
        read_csv(spark, str(tmp_path / "p.csv"), StructType([StructField("brand", StringType())]))


def test_lookup_join_broadcasts_only_small_sides(spark):
    facts = spark.range(1000).select((F.col("id") % 10).cast("int").alias("key"), F.col("id"))
    lookup = spark.range(10).select(F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("v"))
    small = lookup_join(facts, lookup, ["key"], "left")
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    big = lookup_join(facts, lookup, ["key"], "left", max_broadcast_bytes=0)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, big.collect()))


def test_plans_push_filters_and_prune_columns(spark):
    from caskflow import jobs
    from samples import data_dir

    df = jobs.sales_time_series(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scan = jobs.clean_price_list(spark, data_dir("sf0.001"))
    lines = jobs.Chain(spark, data_dir("sf0.001")).clean_prices()._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(price), IsNotNull(brand), IsNotNull(description), GreaterThan(price,0.0)]" in lines
    assert scan.count() > 0


def test_presentation_order_and_views(spark):
    from caskflow.operators.marts import presented
    from caskflow.sources.lake import register_views

    df = spark.createDataFrame([(1, 5.0), (2, -3.0), (3, None)], "store int, total_revenue double")
    assert [r["store"] for r in presented("sales_by_store", df).collect()] == [1, 2, 3]
    register_views({"store_mart": df})
    assert spark.sql("SELECT count(*) FROM store_mart").first()[0] == 3


def test_pareto_shares_are_rounded_once(spark):
    from caskflow import jobs
    from caskflow.operators.sales_reports import abc_revenue_classes
    from samples import data_dir

    rows = abc_revenue_classes(jobs.Chain(spark, data_dir("sf0.01")).sales()).collect()
    rows.sort(key=lambda r: (-r["revenue"], r["brand"], r["description"], r["size"]))
    cents = [Decimal(str(r["revenue"])) for r in rows]
    total, running = sum(cents), Decimal(0)
    for row, value in zip(rows, cents):
        running += value
        want = (running * 100 / total).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        assert Decimal(str(row["cum_share_pct"])) == want
