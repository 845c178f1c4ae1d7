"""Sketches, graph components, segments, forecasts and the classifier against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskflow import jobs
from caskflow.operators import costing, graph, sketches

from samples import data_dir

SAMPLE = "odd"


@pytest.fixture(scope="module")
def chain(spark):
    return jobs.Chain(spark, data_dir(SAMPLE))


def test_approx_distinct_within_bounds(chain):
    got = {r["store"]: r for r in sketches.approx_distinct_skus_by_store(chain.sales()).collect()}
    sales = chain.sales()
    exact = {
        r["store"]: (r["n"], r["rows"])
        for r in sales.groupBy("store").agg(
            F.countDistinct("brand", "description", "size").alias("n"), F.count(F.lit(1)).alias("rows")
        ).collect()
    }
    assert set(got) == set(exact)
    within5 = 0
    for store, (n, rows) in exact.items():
        est = got[store]["approx_skus"]
        assert got[store]["exact_rows"] == rows
        if n <= 100:
            assert abs(est - n) <= 2
        if n > 100:
            assert abs(est - n) <= 0.10 * n
        within5 += abs(est - n) <= 0.05 * max(n, 1)
    assert within5 >= 0.95 * len(exact)


def _rank_ok(values, chosen, target_rank, slack):
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == chosen]
    return bool(ranks) and any(abs(r - target_rank) <= slack for r in ranks)


def test_price_quantiles_rank_error(chain):
    got = sketches.approx_price_quantiles(chain.sales()).collect()
    prices = defaultdict(list)
    for r in chain.sales().select("classification", "sales_price").collect():
        if r["sales_price"] is not None:
            prices[r["classification"]].append(r["sales_price"])
    for row in got:
        values = prices[row["classification"]]
        n = len(values)
        assert row["n_prices"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            assert _rank_ok(values, row[col], math.ceil(q * n), max(1, 0.001 * n)), (row, col)


def test_approx_median_cost_rank_error(chain):
    costed = chain.costed_purchases()
    got = costing.approx_cost_lookup(costed).collect()
    groups = defaultdict(list)
    for r in costed.filter(F.col("cost_per_unit") > 0).select("brand", "description", "cost_per_unit").collect():
        groups[(r["brand"], r["description"])].append(r["cost_per_unit"])
    assert len(got) == len(groups)
    for row in got:
        values = groups[(row["brand"], row["description"])]
        n = len(values)
        assert row["n_lines"] == n
        assert _rank_ok(values, row["median_cost_per_unit"], math.ceil(n / 2), max(1, n / 10000))


def test_heavy_hitters_exact(chain):
    rows = chain.sales().select("brand", "description", "size").collect()
    counts = Counter(tuple(r) for r in rows)
    n = len(rows)
    got = {(r["brand"], r["description"], r["size"]): r["est_lines"]
           for r in sketches.heavy_hitter_products(chain.sales()).collect()}
    want = {k: c for k, c in counts.items() if c >= 0.005 * n}
    assert got == want


def test_components_match_union_find(chain):
    purchases = chain.clean_purchases()
    got = {r["vendor_number"]: r for r in graph.vendor_brand_components(purchases).collect()}
    pairs = {(r["vendor_number"], r["brand"]) for r in graph.supply_edges(purchases).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v, b in pairs:
        parent[find(("v", v))] = find(("b", b))
    members = defaultdict(set)
    for v, _ in pairs:
        members[find(("v", v))].add(v)
    brands = defaultdict(set)
    for v, b in pairs:
        brands[find(("v", v))].add(b)
    assert set(got) == {v for v, _ in pairs}
    for v, row in got.items():
        root = find(("v", v))
        assert row["component_id"] == min(members[root])
        assert row["component_vendors"] == len(members[root])
        assert row["component_brands"] == len(brands[root])
