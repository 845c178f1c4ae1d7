"""A hand-worked example through costing and the marts.

The rows are made up for the test: four products, two vendors, five sales,
with a duplicate purchase, a zero-quantity line, a zero list price, a product
never purchased and a sale without a date.
"""

from __future__ import annotations

import pytest

from caskflow.operators import cleaning, costing, inventory, marts, purchasing
from caskflow.schemas import PRICES, PURCHASES, SALES, STOCK_CLOSE, STOCK_OPEN


@pytest.fixture(scope="module")
def golden(spark):
    prices = spark.createDataFrame(
        [
            (1, "Alpha", 10.0, "750mL", "750", 1, 7.0, 1, "North"),
            (2, "Beta", 20.0, "1.75L", "1750", 1, 15.0, 1, "North"),
            (3, "Gamma", 0.0, "50mL", "50", 2, 4.0, 2, "South"),
        ],
        PRICES,
    )
    purchases = spark.createDataFrame(
        [
            ("1_TOWN_1", 1, 1, "Alpha", "750mL", 1, "North", 100, "01/01/2016", "01/08/2016", None, None, 7.0, 10, 70.0, 1),
            ("1_TOWN_1", 1, 1, "Alpha", "750mL", 1, "North", 100, "01/01/2016", "01/08/2016", None, None, 7.0, 10, 70.0, 1),
            ("1_TOWN_2", 1, 2, "Beta", "1.75L", 1, "North", 100, "01/01/2016", "01/11/2016", None, None, 15.0, 5, 75.0, 1),
            ("1_TOWN_3", 1, 3, "Gamma", "50mL", 2, "South", 200, "02/01/2016", "02/05/2016", None, None, 4.0, 4, 16.0, 2),
            ("1_TOWN_3", 1, 3, "Gamma", "50mL", 2, "South", 201, "02/10/2016", None, None, None, 6.0, 2, 12.0, 2),
            ("1_TOWN_3", 1, 3, "Gamma", "50mL", 2, "South", 202, "02/11/2016", "02/12/2016", None, None, 6.0, 0, 0.0, 2),
        ],
        PURCHASES,
    )
    d = __import__("datetime").date
    sales = spark.createDataFrame(
        [
            ("1_TOWN_1", 1, 1, "Alpha", "750mL", 2, 30.0, 15.0, d(2016, 1, 15), "750", 1, 0.1, 1, "North"),
            ("2_TOWN_1", 2, 1, "Alpha", "750mL", 1, 12.0, 12.0, d(2016, 2, 3), "750", 1, 0.1, 1, "North"),
            ("1_TOWN_2", 1, 2, "Beta", "1.75L", 3, 48.0, 16.0, d(2016, 1, 20), "1750", 1, 0.1, 1, "North"),
            ("2_TOWN_3", 2, 3, "Gamma", "50mL", 1, 0.0, 0.0, d(2016, 2, 10), "50", 2, 0.1, 2, "South"),
            ("1_TOWN_4", 1, 4, "Delta", "375mL", 4, 20.0, 5.0, None, "375", 2, 0.1, 2, "South"),
        ],
        SALES,
    )
    opening = spark.createDataFrame(
        [
            ("1_TOWN_1", 1, "TOWN", 1, "Alpha", "750mL", 10, 10.0, "2016-01-01"),
            ("1_TOWN_2", 1, "TOWN", 2, "Beta", "1.75L", 5, 20.0, "2016-01-01"),
            ("1_TOWN_3", 1, "TOWN", 3, "Gamma", "50mL", 0, 5.0, "2016-01-01"),
        ],
        STOCK_OPEN,
    )
    closing = spark.createDataFrame(
        [
            ("1_TOWN_1", 1, "TOWN", 1, "Alpha", "750mL", 12, 10.0, "2016-12-31"),
            ("1_TOWN_4", 1, "TOWN", 4, "Delta", "375mL", 3, 5.0, "2016-12-31"),
        ],
        STOCK_CLOSE,
    )
    clean_purchases = cleaning.clean_purchases(purchases)
    costed_purchases = costing.cost_purchases(clean_purchases, cleaning.clean_price_list(prices))
    costed = costing.costed_sales(cleaning.clean_sales(sales), costing.cost_lookup(costed_purchases))
    return {
        "costed": costed,
        "facts": marts.sales_facts(costed),
        "costed_purchases": costed_purchases,
        "clean_purchases": clean_purchases,
        "opening": cleaning.clean_opening_stock(opening),
        "closing": cleaning.clean_closing_stock(closing),
    }


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_costed_sales(golden):
    rows = {(r["store"], r["description"]): r for r in golden["costed"].collect()}
    assert (rows[(1, "Alpha")]["cost_per_unit"], rows[(1, "Alpha")]["profit_dollars"], rows[(1, "Alpha")]["margin_pct"]) == (10.0, 10.0, 33.33)
    assert rows[(2, "Alpha")]["margin_pct"] == 16.67
    assert (rows[(1, "Beta")]["profit_dollars"], rows[(1, "Beta")]["margin_pct"]) == (-12.0, -25.0)
    assert (rows[(2, "Gamma")]["cost_per_unit"], rows[(2, "Gamma")]["margin_pct"]) == (4.0, None)
    assert rows[(1, "Delta")]["cost_per_unit"] == pytest.approx(3.0)
    assert (rows[(1, "Delta")]["profit_dollars"], rows[(1, "Delta")]["margin_pct"]) == (8.0, 40.0)


def test_product_profitability(golden):
    got = _by(marts.product_profitability(golden["facts"]), "description")
    want = {
        "Alpha": (3, 42.0, 12.0, 25.0, False, 1, 2),
        "Delta": (4, 20.0, 8.0, 40.0, False, 2, 1),
        "Gamma": (1, 0.0, -4.0, None, True, 3, 4),
        "Beta": (3, 48.0, -12.0, -25.0, True, 4, 3),
    }
    for name, values in want.items():
        r = got[name]
        assert (r["total_units_sold"], r["total_revenue"], r["total_profit_dollars"], r["avg_margin_pct"],
                r["is_loss_maker"], r["rank_by_profit"], r["rank_by_margin"]) == values, name


def test_loss_makers(golden):
    got = _by(marts.loss_makers(golden["facts"]), "description")
    assert set(got) == {"Beta", "Gamma"}
    assert got["Beta"]["recommendation"].startswith("DROP")
    assert got["Gamma"]["recommendation"].startswith("MONITOR")
    assert got["Beta"]["stores_stocking"] == 1


def test_sales_by_store_and_month(golden):
    stores = _by(marts.sales_by_store(golden["facts"]), "store")
    assert tuple(stores[1])[1:] == (3, 3, 3, 9, 98.0, 6.0, 16.11)
    assert tuple(stores[2])[1:] == (2, 2, 2, 2, 12.0, -2.0, 16.67)
    months = _by(marts.sales_time_series(golden["facts"]), "sale_month")
    assert set(months) == {1, 2}
    jan = months[1]
    assert (jan["sale_month_name"], jan["monthly_revenue"], jan["monthly_profit"], jan["avg_margin_pct"]) == (
        "January", 78.0, -2.0, 4.17
    )
    assert (jan["total_units_sold"], jan["active_brands"], jan["active_stores"], jan["transaction_count"]) == (5, 2, 1, 2)


def test_sales_enriched_volume(golden):
    rows = {(r["description"], r["store"]): r["volume"] for r in marts.sales_enriched(golden["facts"]).collect()}
    assert rows == {("Alpha", 1): 1.5, ("Alpha", 2): 0.75, ("Beta", 1): 5.25, ("Gamma", 2): 0.75, ("Delta", 1): 1.5}


def test_inventory_delta(golden):
    got = _by(inventory.inventory_delta(golden["opening"], golden["closing"], golden["clean_purchases"]), "description")
    assert set(got) == {"Alpha", "Beta", "Delta"}
    assert tuple(got["Alpha"])[3:] == ("North", 10, 12, 2, 20.0, "STABLE")
    assert tuple(got["Beta"])[3:] == ("North", 5, 0, -5, -100.0, "DEPLETED")
    assert tuple(got["Delta"])[3:] == ("Unknown", 0, 3, 3, 15.0, "OVERSTOCKED")


def test_vendor_performance(golden):
    got = _by(purchasing.vendor_performance(golden["costed_purchases"]), "vendor_name")
    assert tuple(got["North"])[1:] == (2, 2, 200.0, 15.0, 8.5, 2)
    assert tuple(got["South"])[1:] == (1, 1, 28.0, 5.0, 4.0, 2)


def test_classification_and_size(golden):
    cls = _by(marts.classification_performance(golden["facts"]), "classification")
    assert tuple(cls[1])[1:] == (2, 2, 6, 90.0, 0.0, 8.33)
    assert tuple(cls[2])[1:] == (2, 2, 5, 20.0, 4.0, 40.0)
    sizes = _by(marts.size_analysis(golden["facts"]), "size")
    assert tuple(sizes["750mL"])[1:] == (1, 1, 3, 12.0, 25.0, 13.5)
    assert tuple(sizes["50mL"])[1:] == (1, 1, 1, -4.0, None, 0.0)
