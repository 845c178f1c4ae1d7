"""Cost attribution: cost purchase lines, derive a unit cost per product, cost every sale.

* ``cost_purchases``: a unit cost per clean purchase line, preferring the list
  price of the clean price list over the price paid.
* ``cost_lookup``: the lower median unit cost per (brand, description), an
  observed cost, not weighted by quantity. ``percentile_disc`` is exact and
  merges partial per-task value counts, so a product with a huge number of
  lines still costs one compact map per task.
* ``costed_sales``: every sale line with its unit cost, profit and margin;
  products with no purchase cost fall back to a share of the selling price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import sqltext as sql
from caskflow.functions.numeric import money, ratio, round_half_away
from caskflow.operators.cleaning import CLEAN_PRICE_LIST_SQL, CLEAN_PURCHASES_SQL
from caskflow.operators.joins import lookup_join
from caskflow.schemas import COST_KEY

FALLBACK_COST_RATIO = 0.60
APPROX_MEDIAN_ACCURACY = 10_000

COSTED_SALES_COLUMNS = (
    "store",
    "brand",
    "description",
    "size",
    "classification",
    "sales_quantity",
    "sales_dollars",
    "sales_price",
    "sales_date",
)


def cost_purchases(
    clean_purchases: DataFrame,
    clean_prices: DataFrame,
    price_column: str = "price",
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Clean purchase lines plus ``cost_per_unit`` and ``total_cost``; row count unchanged.

    ``cost_per_unit = round(coalesce(list price, purchase_price), 4)`` and
    ``total_cost = round(cost_per_unit * quantity, 2)``. The price list is
    unique on (brand, description), so the left join cannot add rows.
    """
    prices = clean_prices.select(*COST_KEY, F.col(price_column).alias("__list_price"))
    joined = lookup_join(clean_purchases, prices, COST_KEY, "left", max_broadcast_bytes)
    cost = round_half_away(F.coalesce(F.col("__list_price"), F.col("purchase_price")), 4)
    out = joined.withColumn("cost_per_unit", cost).withColumn(
        "total_cost", round_half_away(F.col("cost_per_unit") * F.col("quantity"), 2)
    )
    return out.select(*clean_purchases.columns, "cost_per_unit", "total_cost")


def costable_lines(costed_purchases: DataFrame) -> DataFrame:
    """Costed purchase lines that can price a product: a positive unit cost."""
    return costed_purchases.filter(F.col("cost_per_unit") > 0).select(*COST_KEY, "cost_per_unit")


def cost_lookup(costed_purchases: DataFrame) -> DataFrame:
    """Lower median ``cost_per_unit`` per (brand, description): the value at rank ceil(n/2)."""
    return (
        costable_lines(costed_purchases)
        .groupBy(*COST_KEY)
        .agg(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY cost_per_unit)").alias(
                "median_cost_per_unit"
            )
        )
    )


def approx_cost_lookup(
    costed_purchases: DataFrame, accuracy: int = APPROX_MEDIAN_ACCURACY
) -> DataFrame:
    """Approximate median unit cost per (brand, description) with a bounded-memory sketch.

    The result is an observed cost whose rank is within ``n / accuracy`` of the
    lower median; ``n_lines`` is exact.
    """
    return (
        costable_lines(costed_purchases)
        .groupBy(*COST_KEY)
        .agg(
            F.percentile_approx("cost_per_unit", 0.5, accuracy).alias("median_cost_per_unit"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )


def costed_sales(
    sales: DataFrame,
    lookup: DataFrame,
    fallback_ratio: float = FALLBACK_COST_RATIO,
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Every sale line with ``cost_per_unit``, ``profit_dollars`` and ``margin_pct``.

    ``cost_per_unit`` is the product's median purchase cost, else
    ``fallback_ratio * sales_price`` (unrounded). Profit is rounded to cents per
    line; the margin uses the unrounded profit and is NULL on zero or NULL revenue.
    The lookup is unique on its key, so the row count equals the sales'.
    """
    facts = sales.select(*COSTED_SALES_COLUMNS)
    joined = lookup_join(facts, lookup.select(*COST_KEY, "median_cost_per_unit"), COST_KEY, "left", max_broadcast_bytes)
    cost = F.coalesce(F.col("median_cost_per_unit"), F.lit(fallback_ratio) * F.col("sales_price"))
    with_cost = joined.withColumn("cost_per_unit", cost)
    gross = F.col("sales_dollars") - F.col("cost_per_unit") * F.col("sales_quantity")
    return with_cost.select(
        *COSTED_SALES_COLUMNS,
        "cost_per_unit",
        round_half_away(gross, 2).alias("profit_dollars"),
        round_half_away(F.lit(100.0) * ratio(gross, F.col("sales_dollars")), 2).alias("margin_pct"),
    )


def fallback_flagged_sales(sales: DataFrame, lookup: DataFrame, max_broadcast_bytes: int | None = None) -> DataFrame:
    """Sale lines with ``is_fallback``: true when no purchase cost exists for the product."""
    keys = lookup.select(*COST_KEY).withColumn("__costed", F.lit(True))
    joined = lookup_join(sales, keys, COST_KEY, "left", max_broadcast_bytes)
    return joined.withColumn("is_fallback", F.col("__costed").isNull()).drop("__costed")


def conformed_name(description: Column) -> Column:
    """A product name without differences in case or spaces."""
    return F.upper(F.regexp_replace(F.trim(description), " +", " "))


def conformed_product_profit(sales: DataFrame, costed_purchases: DataFrame) -> DataFrame:
    """Profit per product over all its spellings: as reported by spelling, and with one cost for them all."""
    named = costed_purchases.withColumn("description", conformed_name(F.col("description")))
    branded = sales.filter(F.col("brand").isNotNull())
    reported = costed_sales(branded, cost_lookup(costed_purchases)).select(
        "brand", "description", "sales_dollars", F.col("profit_dollars").alias("reported"), F.lit(None).cast("double").alias("restated")
    )
    one_name = branded.withColumn("description", conformed_name(F.col("description")))
    restated = costed_sales(one_name, cost_lookup(named)).select(
        "brand", "description", F.lit(None).cast("double").alias("sales_dollars"), F.lit(None).cast("double").alias("reported"),
        F.col("profit_dollars").alias("restated"),
    )
    lines = reported.withColumn("spelling", F.col("description")).withColumn("line", F.lit(1)).unionByName(
        restated.withColumn("spelling", F.lit(None).cast("string")).withColumn("line", F.lit(0))
    )

    def dollars(column: str) -> Column:
        return F.round(F.sum(money(F.col(column))), 2).cast("double")

    # Counted per spelling first, so the distinct count needs no second copy of the lines.
    per_spelling = lines.groupBy("brand", conformed_name(F.col("description")).alias("product"), "spelling").agg(
        F.sum("line").alias("lines"),
        *[F.sum(money(F.col(c))).alias(c) for c in ("sales_dollars", "reported", "restated")],
    )
    return per_spelling.groupBy("brand", "product").agg(
        F.count("spelling").alias("spellings"),
        F.sum("lines").alias("line_count"),
        dollars("sales_dollars").alias("revenue"),
        dollars("reported").alias("reported_profit"),
        dollars("restated").alias("restated_profit"),
    )


def cost_as_of(receipts: DataFrame, days: DataFrame) -> DataFrame:
    """The price of the latest receipt on or before each (brand, description, ``sales_date``) of ``days``.

    Receipts and days are put in one order per product and the last receipt is carried
    forward. Both are first reduced to one row per product and day, so the rows of a product
    are bounded by the calendar, however often it sells.
    """
    price, received = F.col("purchase_price"), F.col("receiving_date")
    latest = (
        receipts.filter((price > 0) & received.isNotNull() & F.col("description").isNotNull())
        .groupBy(*COST_KEY, received.alias("sales_date"))
        .agg(F.struct(F.max("purchase_price").alias("price"), F.first("receiving_date").alias("cost_date")).alias("receipt"))
    )
    asked = days.select(*COST_KEY, "sales_date").dropna().distinct().withColumn("receipt", F.lit(None))
    # On one day, the receipt comes before the question.
    order = Window.partitionBy(*COST_KEY).orderBy("sales_date", F.col("receipt").isNull())
    carried = latest.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    found = carried.withColumn("receipt", F.last("receipt", ignorenulls=True).over(order))
    return found.filter(F.col("asked") & F.col("receipt").isNotNull()).select(*COST_KEY, "sales_date", "receipt.*")


def sales_costed_as_of(sales: DataFrame, clean_purchases: DataFrame, max_broadcast_bytes: int | None = None) -> DataFrame:
    """Every sale line costed at the latest price paid for its product on or before the day of sale.

    ``cost_date`` is the day of that receipt. Without one, the cost is the usual share of the
    selling price and ``cost_date`` is NULL. Profit and margin follow as in ``costed_sales``.
    """
    facts = sales.select(*COSTED_SALES_COLUMNS)
    costs = cost_as_of(clean_purchases, facts)
    joined = lookup_join(facts, costs, (*COST_KEY, "sales_date"), "left", max_broadcast_bytes)
    with_cost = joined.withColumn(
        "cost_per_unit", F.coalesce(F.col("price"), F.lit(FALLBACK_COST_RATIO) * F.col("sales_price"))
    )
    gross = F.col("sales_dollars") - F.col("cost_per_unit") * F.col("sales_quantity")
    return with_cost.select(
        *COSTED_SALES_COLUMNS,
        "cost_date",
        "cost_per_unit",
        round_half_away(gross, 2).alias("profit_dollars"),
        round_half_away(F.lit(100.0) * ratio(gross, F.col("sales_dollars")), 2).alias("margin_pct"),
    )


# ------------------------------------------------------ SQL restatements
COST_PURCHASES_SQL = f"""
SELECT p.*, {sql.r('coalesce(l.price, p.purchase_price)', 4)} AS cost_per_unit,
       {sql.r(sql.r('coalesce(l.price, p.purchase_price)', 4) + ' * p.quantity', 2)} AS total_cost
FROM ({CLEAN_PURCHASES_SQL}) p
LEFT JOIN ({CLEAN_PRICE_LIST_SQL}) l ON p.brand = l.brand AND p.description = l.description"""

PURCHASE_COST_LOOKUP_SQL = f"""
SELECT brand, description, quantile_disc(cost_per_unit, 0.5) AS median_cost_per_unit
FROM ({COST_PURCHASES_SQL})
WHERE cost_per_unit > 0
GROUP BY brand, description"""

_UNIT_COST = f"coalesce(c.median_cost_per_unit, {FALLBACK_COST_RATIO} * s.sales_price)"
_GROSS = f"(s.sales_dollars - {_UNIT_COST} * s.sales_quantity)"

COSTED_SALES_SQL = f"""
SELECT s.store, s.brand, s.description, s.size, s.classification, s.sales_quantity, s.sales_dollars,
       s.sales_price, s.sales_date, {_UNIT_COST} AS cost_per_unit,
       {sql.r(_GROSS, 2)} AS profit_dollars,
       {sql.pct(_GROSS, 's.sales_dollars')} AS margin_pct
FROM retail_sales s
LEFT JOIN ({PURCHASE_COST_LOOKUP_SQL}) c ON s.brand = c.brand AND s.description = c.description"""

_NAME = "upper(regexp_replace(trim(description), ' +', ' ', 'g'))"
CONFORMED_PRODUCT_PROFIT_SQL = f"""
WITH m AS (SELECT brand, {_NAME} AS product, quantile_disc(cost_per_unit, 0.5) AS cost
           FROM ({COST_PURCHASES_SQL}) WHERE cost_per_unit > 0 GROUP BY ALL),
     a AS (SELECT brand, {_NAME} AS product, count(DISTINCT description) AS spellings, count(*) AS line_count,
                  {sql.r('sum(sales_dollars::DECIMAL(18,4))', 2)}::DOUBLE AS revenue,
                  {sql.r('sum(profit_dollars::DECIMAL(18,4))', 2)}::DOUBLE AS reported_profit
           FROM ({COSTED_SALES_SQL}) WHERE brand IS NOT NULL GROUP BY ALL),
     b AS (SELECT s.brand, s.product,
                  {sql.r("sum((" + sql.r("sales_dollars - coalesce(m.cost, 0.6 * sales_price) * sales_quantity", 2) + ")::DECIMAL(18,4))", 2)}::DOUBLE
                  AS restated_profit
           FROM (SELECT *, {_NAME} AS product FROM retail_sales WHERE brand IS NOT NULL) s
           LEFT JOIN m ON s.brand = m.brand AND s.product = m.product GROUP BY ALL)
SELECT a.*, b.restated_profit FROM a JOIN b ON a.brand = b.brand AND a.product IS NOT DISTINCT FROM b.product"""

_AS_OF_COST = f"coalesce(r.price, {FALLBACK_COST_RATIO} * s.sales_price)"
_AS_OF_GROSS = f"(s.sales_dollars - {_AS_OF_COST} * s.sales_quantity)"
SALES_COSTED_AS_OF_SQL = f"""
SELECT s.store, s.brand, s.description, s.size, s.classification, s.sales_quantity, s.sales_dollars,
       s.sales_price, s.sales_date, r.receiving_date AS cost_date, {_AS_OF_COST} AS cost_per_unit,
       {sql.r(_AS_OF_GROSS, 2)} AS profit_dollars, {sql.pct(_AS_OF_GROSS, 's.sales_dollars')} AS margin_pct
FROM retail_sales s
ASOF LEFT JOIN (SELECT brand, description, receiving_date, max(purchase_price) AS price
                FROM ({CLEAN_PURCHASES_SQL}) WHERE purchase_price > 0 AND receiving_date IS NOT NULL GROUP BY ALL) r
ON s.brand = r.brand AND s.description = r.description AND s.sales_date >= r.receiving_date"""
