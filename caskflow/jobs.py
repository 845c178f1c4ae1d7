"""Runnable reports: one ``(spark, source_dir) -> DataFrame`` function per report.

``source_dir`` holds the six raw extracts as ``<name>.parquet``. Each function
reads them lazily, chains the cleaning and costing operators, and returns the
report as a DataFrame; nothing is collected. Jobs whose purpose is to store
tables (silver tables, marts, exports, streams) write them into the job's own folder
under the session's lake base (``spark.caskflow.lake.dir``, else the warehouse) and
return what they read back from storage. The folder depends on the job and the source
only, so a rerun replaces its tables, and a stopped stream or mart goes on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caskflow.operators import (
    analytics,
    cleaning,
    costing,
    graph,
    inventory,
    marts,
    purchasing,
    quality,
    sales_reports,
    sketches,
    stock_planning,
)
from caskflow.plans import export, incremental, refresh, stock_clearance
from caskflow.schemas import EXTRACTS
from caskflow.streaming import deliveries, matching
from caskflow.streaming import purchasing as stream_purchasing
from caskflow.streaming import sales as stream_sales
from caskflow.streaming import stock as stream_stock
from caskflow.streaming.sales import StreamPaths
from caskflow.streaming.sources import extract_glob
from caskflow.session import job_dir
from caskflow.sources.extracts import read_extract, read_extracts
from caskflow.sources.lake import SILVER, Lake


# ------------------------------------------------------------ shared chain
class Chain:
    """The cleaning and costing chain over one set of extracts, built lazily."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._raw: dict[str, DataFrame] = {}

    def extract(self, name: str) -> DataFrame:
        """One raw extract, read on first use."""
        if name not in self._raw:
            self._raw[name] = read_extract(self.spark, self.source_dir, name)
        return self._raw[name]

    def clean_purchases(self) -> DataFrame:
        return cleaning.clean_purchases(self.extract("purchase_lines"))

    def clean_prices(self) -> DataFrame:
        return cleaning.clean_price_list(self.extract("price_list"))

    def opening(self) -> DataFrame:
        return cleaning.clean_opening_stock(self.extract("stock_open"))

    def closing(self) -> DataFrame:
        return cleaning.clean_closing_stock(self.extract("stock_close"))

    def invoices(self) -> DataFrame:
        return cleaning.clean_vendor_invoices(self.extract("vendor_invoices"))

    def sales(self) -> DataFrame:
        return cleaning.clean_sales(self.extract("retail_sales"))

    def costed_purchases(self) -> DataFrame:
        return costing.cost_purchases(self.clean_purchases(), self.clean_prices())

    def lookup(self) -> DataFrame:
        return costing.cost_lookup(self.costed_purchases())

    def costed_sales(self) -> DataFrame:
        return costing.costed_sales(self.sales(), self.lookup())

    def facts(self) -> DataFrame:
        return marts.sales_facts(self.costed_sales())

    def cube(self) -> DataFrame:
        """Facts summed first, so that counting distinct values copies groups and not lines."""
        return marts.sales_cube(self.facts())


def _lake(spark: SparkSession, name: str, source_dir: str) -> Lake:
    return Lake(job_dir(spark, name, source_dir))


def _write_silver(spark: SparkSession, source_dir: str, df: DataFrame, job: str, table: str) -> DataFrame:
    lake = _lake(spark, job, source_dir)
    lake.write(df, SILVER, table)
    return lake.read(spark, SILVER, table)


# ------------------------------------------------------------------ silver
def clean_opening_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver opening stock, written as table ``beg_inventory`` and read back."""
    return _write_silver(spark, source_dir, Chain(spark, source_dir).opening(), "clean_opening_stock", "beg_inventory")


def clean_closing_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver closing stock, written as table ``end_inventory`` and read back."""
    return _write_silver(spark, source_dir, Chain(spark, source_dir).closing(), "clean_closing_stock", "end_inventory")


def clean_price_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver price list, written as table ``purchase_prices`` and read back."""
    return _write_silver(spark, source_dir, Chain(spark, source_dir).clean_prices(), "clean_price_list", "purchase_prices")


def clean_vendor_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver invoices, written as table ``invoice_purchases`` and read back."""
    return _write_silver(spark, source_dir, Chain(spark, source_dir).invoices(), "clean_vendor_invoices", "invoice_purchases")


def clean_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver purchase lines before costing."""
    return Chain(spark, source_dir).clean_purchases()


def cost_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Costed silver purchases, written as table ``purchases`` and read back."""
    return _write_silver(spark, source_dir, Chain(spark, source_dir).costed_purchases(), "cost_purchases", "purchases")


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales (renamed only), written as table ``sales`` and read back."""
    return _write_silver(spark, source_dir, Chain(spark, source_dir).sales(), "clean_sales", "sales")


def purchase_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dropped purchase lines with their reason, written to a side table and read back."""
    rows = quality.purchase_quarantine(read_extract(spark, source_dir, "purchase_lines"))
    return _write_silver(spark, source_dir, rows, "purchase_quarantine", "purchase_quarantine")


def purchase_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.purchase_duplicate_keys(read_extract(spark, source_dir, "purchase_lines"))


def column_name_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_name_normalization(spark, read_extracts(spark, source_dir).as_dict())


def schema_contract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.schema_contract_check(spark, read_extracts(spark, source_dir).as_dict())


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_report(read_extracts(spark, source_dir).as_dict())


def date_text_parsing(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_extracts(spark, source_dir)
    return quality.date_text_parsing(raw.purchase_lines, raw.vendor_invoices)


# ----------------------------------------------------------------- costing
def purchase_cost_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return Chain(spark, source_dir).lookup()


def approx_median_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return costing.approx_cost_lookup(Chain(spark, source_dir).costed_purchases())


def costed_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Chain(spark, source_dir).costed_sales()


def size_litres(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.size_litres_table(read_extract(spark, source_dir, "retail_sales"))


# ------------------------------------------------------------------- marts
def sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.sales_enriched(Chain(spark, source_dir).facts())


def product_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.product_profitability(Chain(spark, source_dir).facts())


def brand_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.brand_profitability(Chain(spark, source_dir).facts())


def loss_makers(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.loss_makers(Chain(spark, source_dir).facts())


def sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.sales_by_store(Chain(spark, source_dir).cube())


def sales_time_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.sales_time_series(Chain(spark, source_dir).cube())


def inventory_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return inventory.inventory_delta(c.opening(), c.closing(), c.clean_purchases())


def vendor_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.vendor_performance(Chain(spark, source_dir).costed_purchases())


def size_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.size_analysis(Chain(spark, source_dir).cube())


def classification_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.classification_performance(Chain(spark, source_dir).cube())


# -------------------------------------------------------------- dashboards
def top_products_by_profit(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return marts.top_products_by_profit(Chain(spark, source_dir).facts(), n)


def top_brands_by_profit(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return marts.top_brands_by_profit(Chain(spark, source_dir).facts(), n)


def top_vendors_by_spend(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return purchasing.top_vendors_by_spend(Chain(spark, source_dir).costed_purchases(), n)


def kpi_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.kpi_totals(marts.sales_enriched(Chain(spark, source_dir).facts()))


def kpi_totals_filtered(
    spark: SparkSession, source_dir: str, stores: Sequence[int] = (1,), classification: int = 1
) -> DataFrame:
    enriched = marts.sales_enriched(Chain(spark, source_dir).facts())
    return marts.kpi_totals_filtered(enriched, stores, classification)


# ------------------------------------------------------------------ stock
def inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return inventory.inventory_turnover(c.costed_sales(), c.opening(), c.closing())


def product_primary_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.primary_vendor(Chain(spark, source_dir).clean_purchases())


def store_stock_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return inventory.store_stock_valuation(c.opening(), c.closing())


def store_inventory_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return inventory.store_inventory_delta(c.opening(), c.closing())


def sell_through_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return inventory.sell_through_rate(c.sales(), c.opening(), c.clean_purchases())


def days_of_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return inventory.days_of_supply(c.sales(), c.closing())


def dead_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return inventory.dead_stock(c.sales(), c.closing())


def new_and_dropped_products(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return inventory.new_and_dropped_products(c.opening(), c.closing())


# ---------------------------------------------------------- sales reports
def monthly_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.monthly_store_sales(Chain(spark, source_dir).costed_sales())


def monthly_product_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.monthly_product_profit(Chain(spark, source_dir).costed_sales())


def brand_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.brand_month_over_month(Chain(spark, source_dir).sales())


def store_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.store_revenue_share(Chain(spark, source_dir).sales())


def store_month_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.store_month_rank(Chain(spark, source_dir).sales())


def daily_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.daily_store_sales(Chain(spark, source_dir).sales())


def store_class_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.store_class_mix(Chain(spark, source_dir).sales())


def store_size_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.store_size_mix(Chain(spark, source_dir).sales())


def sales_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.sales_returns(Chain(spark, source_dir).sales())


def excise_tax_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.excise_tax_by_month(Chain(spark, source_dir).sales())


def cost_fallback_report(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return sales_reports.cost_fallback_report(costing.fallback_flagged_sales(c.sales(), c.lookup()))


def store_top_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Each store's best-selling products by revenue."""
    return sales_reports.store_top_products(Chain(spark, source_dir).sales(), n)


def abc_revenue_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.abc_revenue_classes(Chain(spark, source_dir).sales())


# ------------------------------------------------------------- purchasing
def vendor_monthly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.vendor_monthly_spend(Chain(spark, source_dir).costed_purchases())


def vendor_product_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.vendor_product_spend(Chain(spark, source_dir).costed_purchases())


def invoice_purchase_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return purchasing.invoice_purchase_reconciliation(c.invoices(), c.clean_purchases())


def vendor_freight_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.vendor_freight_share(Chain(spark, source_dir).invoices())


def vendor_payment_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.vendor_payment_days(Chain(spark, source_dir).invoices())


def vendor_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_extracts(spark, source_dir)
    return purchasing.vendor_name_variants(raw.purchase_lines, raw.vendor_invoices)


def list_vs_paid_price(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return purchasing.list_vs_paid_price(c.clean_prices(), c.clean_purchases())


def purchased_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return purchasing.purchased_never_sold(c.costed_purchases(), c.sales())


def price_list_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.price_list_conflicts(read_extract(spark, source_dir, "price_list"))


def conformed_product_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return costing.conformed_product_profit(c.sales(), c.costed_purchases())


# ---------------------------------------------------------- stock planning
def sales_velocity_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_planning.sales_velocity_by_store(Chain(spark, source_dir).sales())


def reorder_points(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return stock_planning.reorder_points(c.sales(), c.clean_purchases(), c.closing())


def inventory_shrinkage(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return stock_planning.inventory_shrinkage(c.sales(), c.clean_purchases(), c.opening(), c.closing())


def fifo_stock_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return stock_planning.fifo_stock_valuation(c.clean_purchases(), c.closing())


def sales_costed_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Chain(spark, source_dir)
    return costing.sales_costed_as_of(c.sales(), c.clean_purchases())


def units_in_transit(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.units_in_transit(Chain(spark, source_dir).clean_purchases())


def profit_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.profit_subtotals(Chain(spark, source_dir).facts())


def trailing_28_day_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reports.trailing_28_day_sales(Chain(spark, source_dir).sales())


def products_sold_in_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one summary per store and month of 2025, then answer every range of months from these."""
    lake = _lake(spark, "products_sold_in_any_period", source_dir)
    lake.write(sketches.monthly_product_sketches(Chain(spark, source_dir).sales(), 2025), SILVER, "monthly_products")
    return sketches.products_sold_in_any_period(lake.read(spark, SILVER, "monthly_products"))


# ------------------------------------------------------------ layer plans
def _raw_declared(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: refresh.read_declared(spark, source_dir, name) for name in EXTRACTS}


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the six extracts as bronze tables and report rows and columns stored."""
    return refresh.bronze_ingest(spark, source_dir, _lake(spark, "bronze_ingest", source_dir))


def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the six extracts into silver tables and report rows stored."""
    return refresh.silver_refresh(spark, _raw_declared(spark, source_dir), _lake(spark, "silver_refresh", source_dir))


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver from the extracts, then publish the ten marts and report rows and columns."""
    lake = _lake(spark, "gold_refresh", source_dir)
    refresh.silver_refresh(spark, _raw_declared(spark, source_dir), lake)
    return refresh.gold_refresh(spark, lake)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw extracts through bronze, silver and gold; one row per stored table."""
    return refresh.full_refresh(spark, source_dir, _lake(spark, "full_refresh", source_dir))


def layer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the marts, then audit them: rows and columns per mart and a total."""
    lake = _lake(spark, "layer_summary", source_dir)
    refresh.silver_refresh(spark, _raw_declared(spark, source_dir), lake)
    refresh.gold_refresh(spark, lake)
    return refresh.layer_summary(spark, lake)


def loss_makers_in_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the two marts it needs, then report from them what selling off loss makers will cost."""
    lake = _lake(spark, "loss_makers_in_stock", source_dir)
    refresh.silver_refresh(spark, _raw_declared(spark, source_dir), lake)
    builders, _ = refresh.build_marts(spark, lake, share_sums=False)
    for mart in ("loss_makers", "inventory_delta"):
        lake.publish(spark, builders[mart](), mart)
    return stock_clearance.loss_makers_in_stock(spark, lake)


def partitioned_sales_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Costed sales written partitioned by sale year and month, summarised from the written folder."""
    lake = _lake(spark, "partitioned_sales_export", source_dir)
    path = lake.path("gold", "costed_sales_by_month")
    export.write_partitioned_sales(Chain(spark, source_dir).costed_sales(), path)
    return export.partition_summary(export.read_partitioned_sales(spark, path))


def incremental_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product profitability folded in month by month, read back after the last batch."""
    chain = Chain(spark, source_dir)
    return incremental.incremental_refresh(
        spark, chain.sales(), chain.lookup(), job_dir(spark, "incremental_mart_refresh", source_dir)
    )


# --------------------------------------------------------------- streaming
def _stream_paths(spark: SparkSession, source_dir: str, name: str, job: str) -> StreamPaths:
    run = job_dir(spark, job, source_dir)
    return StreamPaths(extract_glob(source_dir, name), f"{run}/sink", f"{run}/checkpoint")


def _run(query) -> None:
    query.awaitTermination()


def streaming_costed_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sale lines through costing into an append-only sink; return the sink's rows."""
    paths = _stream_paths(spark, source_dir, "retail_sales", "streaming_costed_sales")
    _run(stream_sales.costed_sales(spark, paths, Chain(spark, source_dir).lookup()))
    return stream_sales.read_costed_sales(spark, paths.sink)


def streaming_daily_store_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sale lines into per-store daily totals; return the table after the stream."""
    paths = _stream_paths(spark, source_dir, "retail_sales", "streaming_daily_store_totals")
    _run(stream_sales.daily_store_totals(spark, paths))
    return stream_sales.read_daily_store_totals(spark, paths.sink)


def streaming_weekly_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sale lines into per-store weekly totals, late lines included."""
    paths = _stream_paths(spark, source_dir, "retail_sales", "streaming_weekly_store_sales")
    _run(stream_sales.weekly_store_sales(spark, paths))
    return stream_sales.read_weekly_store_sales(spark, paths.sink)


def streaming_weekly_sales_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the arrival feed into per-store weekly totals, dropping lines beyond the lateness bound."""
    paths = _stream_paths(spark, source_dir, "sales_feed", "streaming_weekly_sales_watermarked")
    _run(stream_sales.weekly_sales_watermarked(spark, paths))
    return stream_sales.read_weekly_store_sales(spark, paths.sink)


def streaming_running_store_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream costed sale lines into a running store scorecard; return it after the stream."""
    paths = _stream_paths(spark, source_dir, "retail_sales", "streaming_running_store_kpis")
    _run(stream_sales.running_store_kpis(spark, paths, Chain(spark, source_dir).lookup()))
    return stream_sales.read_store_kpis(spark, paths.sink)


def streaming_purchase_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream purchase lines into the purchases table by order-line key; return the table."""
    paths = _stream_paths(spark, source_dir, "purchase_lines", "streaming_purchase_upsert")
    _run(stream_purchasing.purchase_upsert(spark, paths))
    return stream_purchasing.read_purchases(spark, paths.sink)


def streaming_invoice_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream vendor invoices, keeping the first copy of each; return the kept rows."""
    paths = _stream_paths(spark, source_dir, "vendor_invoices", "streaming_invoice_dedupe")
    _run(stream_purchasing.invoice_dedupe(spark, paths))
    return stream_purchasing.read_deduped_invoices(spark, paths.sink)


def streaming_invoice_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream invoices and purchase lines, match them within 30 days, and return every invoice's status."""
    paths = _stream_paths(spark, source_dir, "vendor_invoices", "streaming_invoice_matching")
    _run(matching.match_invoices(spark, paths, extract_glob(source_dir, "purchase_lines")))
    return matching.read_matches(spark, paths)


def delivery_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the arrival feed into deliveries separated by pauses; return the table after the stream."""
    paths = _stream_paths(spark, source_dir, "sales_feed", "delivery_sessions")
    _run(deliveries.delivery_sessions(spark, paths))
    return deliveries.read_deliveries(spark, paths.sink)


def streaming_stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the arrival feed against opening stock and receipts of 2025; return the alerts raised."""
    chain = Chain(spark, source_dir)
    supplied = stream_stock.supplies(chain.opening(), chain.clean_purchases(), dt.date(2025, 1, 1))
    paths = _stream_paths(spark, source_dir, "sales_feed", "streaming_stock_levels")
    _run(stream_stock.stock_alerts(spark, paths, supplied))
    return stream_stock.read_alerts(spark, paths.sink)


# -------------------------------------------------------- sketches, graphs
def approx_distinct_skus_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_skus_by_store(Chain(spark, source_dir).sales())


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_price_quantiles(Chain(spark, source_dir).sales())


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.heavy_hitter_products(Chain(spark, source_dir).sales())


def vendor_brand_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.vendor_brand_components(Chain(spark, source_dir).clean_purchases())


# ---------------------------------------------------------------- analytics
def daily_revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_revenue_anomalies(Chain(spark, source_dir).sales())


def brand_price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.brand_price_elasticity(Chain(spark, source_dir).sales())


def store_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.store_revenue_trend(Chain(spark, source_dir).sales())


def monthly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_demand_forecast(Chain(spark, source_dir).sales())


def store_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.store_segments_kmeans(Chain(spark, source_dir).sales())


def loss_maker_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.loss_maker_classifier(Chain(spark, source_dir).costed_sales())
