"""Approximate answers with bounded memory: distinct counts, quantiles and heavy hitters.

* Distinct products per store use HyperLogLog++ (``approx_count_distinct``):
  each task keeps a fixed-size register array per store, whatever the volume.
* Distinct products per store and month are stored as HyperLogLog sketches, which merge
  into an estimate for any range of months without reading the sales again.
* Price quantiles use ``percentile_approx`` (a mergeable quantile summary):
  the returned price is an observed value whose rank error is at most
  ``n / accuracy``.
* Heavy hitters are found by counting lines per product with map-side partial
  counts and keeping products above the share threshold. The counts are exact,
  so they satisfy any error bound; the shuffle carries one partial count per
  product per task, not the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.schemas import PRODUCT

DISTINCT_RSD = 0.01
# Sketches of 2^13 registers (8 KiB) have a standard error of about 1.2%; small counts are exact.
SKETCH_LOG2_REGISTERS = 13
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_distinct_skus_by_store(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (brand, description, size) products per store, and the exact row count."""
    complete = F.col("brand").isNotNull() & F.col("description").isNotNull() & F.col("size").isNotNull()
    product = F.when(complete, F.xxhash64(*[F.col(c) for c in PRODUCT]))
    return sales.groupBy("store").agg(
        F.approx_count_distinct(product, rsd).cast("long").alias("approx_skus"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def monthly_product_sketches(sales: DataFrame, year: int) -> DataFrame:
    """Per store and month of ``year``: a sketch of the distinct products sold, and the number of lines."""
    complete = F.col("brand").isNotNull() & F.col("description").isNotNull() & F.col("size").isNotNull()
    product = F.when(complete, F.xxhash64(*[F.col(c) for c in PRODUCT]))
    return (
        sales.filter(F.year("sales_date") == year)
        .groupBy("store", F.month("sales_date").alias("month"))
        .agg(F.hll_sketch_agg(product, SKETCH_LOG2_REGISTERS).alias("products"), F.count(F.lit(1)).alias("line_count"))
    )


def products_sold_in_any_period(sketches: DataFrame) -> DataFrame:
    """Distinct products and lines per store for every range of months in which it sold anything."""
    from_month = F.explode(F.sequence(F.lit(1), F.col("month"))).alias("from_month")
    to_month = F.explode(F.sequence(F.col("month"), F.lit(12))).alias("to_month")
    ranges = sketches.select("*", from_month).select("*", to_month)
    return ranges.groupBy("store", "from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
        F.sum("line_count").alias("line_count"),
    )


def approx_price_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Selling-price quartiles and 99th percentile per product class, from a quantile sketch."""
    priced = sales.filter(F.col("sales_price").isNotNull())
    agg = priced.groupBy("classification").agg(
        F.percentile_approx("sales_price", list(QUANTILES), accuracy).alias("__q"),
        F.count(F.lit(1)).alias("n_prices"),
    )
    return agg.select(
        "classification",
        *[F.col("__q")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(QUANTILES)],
        "n_prices",
    )


def heavy_hitter_products(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Products holding at least ``min_share`` of all sale lines, with their line counts."""
    # The total line count is one scalar, computed first (a Parquet count reads only footers).
    total = sales.count()
    counts = sales.groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.filter(F.col("est_lines") >= F.lit(min_share * total))
