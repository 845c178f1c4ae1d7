"""Corrected months, compared deliveries, costs as of a day, goods in transit and period estimates on small rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caskflow import jobs
from caskflow.operators import costing, marts, purchasing, sales_reports, sketches
from caskflow.operators.deliveries import extract_differences
from caskflow.plans.correction import MonthlySales
from caskflow.schemas import SALES

from samples import data_dir

DAY = dt.date(2025, 5, 30)


def sale(day, brand=1, name="Rum", units=1, price=10.0, store=1):
    """One sale line ``day`` days after the end of May; None for an undated one."""
    date = None if day is None else DAY + dt.timedelta(days=day)
    dollars = None if units is None else units * price
    return ("i", store, brand, name, "750mL", units, dollars, price, date, "750", 1, 0.5, 3, "V")


def receipt(ordered, received, brand=1, name="Rum", price=4.0, units=1, vendor=7, dollars=1.005):
    def day(k):
        return None if k is None else DAY + dt.timedelta(days=k)

    return (vendor, brand, name, day(ordered), day(received), price, units, dollars)


def receipts_of(spark, rows):
    columns = "vendor_number int, brand int, description string, po_date date, receiving_date date, "
    return spark.createDataFrame(rows, columns + "purchase_price double, quantity int, dollars double")


@pytest.fixture(scope="module")
def lines(spark):
    rows = [sale(k % 90 - 40, brand=k % 7, units=k % 5 - 1, price=1.0 + k % 11) for k in range(300)]
    return spark.createDataFrame(rows + [sale(None), sale(None), sale(3), sale(3)], SALES)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([(k, "Rum", 3.0) for k in range(5)], "brand int, description string, median_cost_per_unit double")


def files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_a_correction_replaces_one_month_only(spark, lines, lookup, tmp_path):
    store = MonthlySales(spark, str(tmp_path), lookup)
    store.load(lines)
    assert Counter(store.sales().collect()) == Counter(lines.collect())
    before = {t: files(tmp_path / t) for t in ("sales", "product_sums")}
    june = lines.filter("month(sales_date) = 6").distinct()
    store.correct(2025, 6, june)
    for table, old in before.items():
        now = files(tmp_path / table)
        assert {p for p in old if "sale_month=202506" not in p} == {p for p in now if "sale_month=202506" not in p}
        assert all(now[p] == old[p] for p in old if "sale_month=202506" not in p)
    corrected = lines.filter("not coalesce(month(sales_date) = 6, false)").unionByName(june)
    assert Counter(store.sales().collect()) == Counter(corrected.collect())
    rebuilt = marts.product_profitability(marts.sales_facts(costing.costed_sales(corrected, lookup)))
    want = Counter(rebuilt.select(store.mart().columns).collect())
    assert Counter(store.mart().collect()) == want
    store.correct(2025, 6, june)
    assert Counter(store.mart().collect()) == want and store.sales().count() == corrected.count()


@pytest.mark.parametrize("wrong", ["month(sales_date) = 5", "sales_date is null", "false"])
def test_a_correction_of_another_month_is_refused(spark, lines, lookup, tmp_path, wrong):
    store = MonthlySales(spark, str(tmp_path), lookup)
    store.load(lines)
    before = files(tmp_path)
    with pytest.raises(ValueError, match="2025-06"):
        store.correct(2025, 6, lines.filter(wrong))
    assert files(tmp_path) == before


def test_differences_turn_one_delivery_into_the_other(spark, lines):
    new = lines.filter("brand <> 2").distinct().unionByName(lines.filter("brand = 3")).repartition(3)
    found = [tuple(r) for r in extract_differences(lines, new).collect()]
    old, changed = Counter(map(tuple, lines.collect())), Counter(map(tuple, new.collect()))
    assert all(old[r[:-2]] == r[-2] and changed[r[:-2]] == r[-1] for r in found)
    assert {r[:-2] for r in found} == {r for r in old | changed if old[r] != changed[r]} and len(found) == len(set(found))
    assert extract_differences(lines, lines.repartition(5)).count() == 0


def test_sales_take_the_latest_cost_before_them(spark):
    rows = [sale(k, brand=b, name=n) for k in (-9, 0, 1, 2, 5, 40) for b in (1, 2) for n in ("Rum", "rum ", "Gin")]
    rows += [sale(None), sale(5, brand=None), sale(0, units=None), sale(5), sale(5)]
    bought = [receipt(0, 0), receipt(0, 0, price=6.0), receipt(0, 2, price=3.0), receipt(0, 5, price=0.0)]
    bought += [receipt(0, 5, name="rum ", price=9.0), receipt(0, None, price=8.0), receipt(0, 1, brand=None), receipt(0, 30, 2, "Gin", 2.5)]
    sales = spark.createDataFrame(rows, SALES)
    for limit in (None, 0):  # broadcast and shuffled lookups
        got = costing.sales_costed_as_of(sales, receipts_of(spark, bought), limit)
        want = Counter()
        for s in rows:
            date = s[8]
            known = [(r[4], r[5]) for r in bought if date and r[4] and r[4] <= date and r[5] > 0 and r[1:3] == s[2:4] and s[2]]
            day, cost = max(known, default=(None, 0.6 * s[7]))
            want[s[2], s[3], date, s[5], day, cost] += 1
        columns = ("brand", "description", "sales_date", "sales_quantity", "cost_date", "cost_per_unit")
        assert Counter(map(tuple, got.select(*columns).collect())) == want


def test_transit_equals_a_count_day_by_day(spark):
    rows = [receipt(k % 13, k % 13 + k % 9 - 1, units=k, vendor=k % 3) for k in range(80)]
    rows += [receipt(None, 3), receipt(3, None), receipt(0, 400, vendor=9), receipt(1, 4, vendor=9, dollars=None)]
    want = defaultdict(lambda: [0, 0])
    for vendor, _, _, ordered, received, _, units, _ in rows:
        for k in range((received - ordered).days if ordered and received else 0):
            cell = want[vendor, ordered + dt.timedelta(days=k)]
            cell[0] += 1
            cell[1] += units
    got = purchasing.units_in_transit(receipts_of(spark, rows)).collect()
    assert {(r.vendor_number, r.day): [r.lines, r.units] for r in got} == dict(want) and len(got) == len(want)
    assert {r.dollars for r in got if r.vendor_number == 9} == {1.01}


def test_each_subtotal_equals_its_own_grouping(spark, lines, lookup):
    rows = lines.withColumn("brand", F.when(F.col("brand") != 1, F.col("brand")))
    facts = marts.sales_facts(costing.costed_sales(rows, lookup))
    report = marts.profit_subtotals(facts)
    for level, keys in marts.SUBTOTAL_LEVELS.items():
        own = facts.groupBy(*keys).agg(marts.units(), marts.revenue(), marts.profit(), marts.margin())
        got = report.filter(F.col("level") == level)
        assert Counter(got.select(own.columns).collect()) == Counter(own.collect())


def test_trailing_periods_count_days_without_sales(spark):
    rows = [sale(0, units=1), sale(27, units=2), sale(28, units=4), sale(56, units=8), sale(56, units=None), sale(0, store=None)]
    got = sales_reports.trailing_28_day_sales(spark.createDataFrame(rows, SALES)).collect()
    found = {(r.store, (r.sales_date - DAY).days): tuple(r)[2:] for r in got}
    assert found == {
        (1, 0): (1, 10.0, 0.0), (1, 27): (3, 30.0, 0.0), (1, 28): (6, 60.0, 10.0), (1, 56): (8, 80.0, 60.0), (None, 0): (1, 10.0, 0.0)
    }


def test_period_estimates_are_close(spark):
    sales = jobs.Chain(spark, data_dir("sf0.01")).sales().filter("year(sales_date) = 2025")
    months = sales.select("store", F.month("sales_date").alias("m"), F.struct("brand", "description", "size").alias("p"))
    sold, seen = defaultdict(set), Counter()
    for store, month, product in months.collect():
        seen[store, month] += 1
        if None not in tuple(product):
            sold[store, month].add(product)
    errors = []
    for r in sketches.products_sold_in_any_period(sketches.monthly_product_sketches(sales, 2025)).collect():
        span = [(r.store, m) for m in range(r.from_month, r.to_month + 1)]
        exact = len(set().union(*[sold[k] for k in span]))
        assert r.line_count == sum(seen[k] for k in span) > 0
        assert abs(r.approx_products - exact) <= max(2, 0.1 * exact)
        errors.append(abs(r.approx_products - exact) <= max(2, 0.05 * exact))
    assert sum(errors) >= 0.95 * len(errors) > 0
