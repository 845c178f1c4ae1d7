"""Gold marts over costed sales, and the dashboard lists and totals built on them.

Every sales mart is a grain plus shared measures. The measures are kept
decomposable (sums and counts), so a mart can be computed either straight from
costed sale lines or from a pre-aggregated cube of them: ``sales_facts`` turns
costed lines into one-line facts, ``sales_cube`` sums facts to the finest mart
grain, and every mart function accepts either; exact distinct counts stay exact
because the cube keeps every grain column. A full refresh derives all eight sales
marts from ``refresh_sums``: one pass over the sales that sums products per store
and months apart, as the two together have almost as many groups as there are lines.

Shared measures: units = sum of ``sales_quantity``; revenue and profit = sums
of ``sales_dollars`` and ``profit_dollars`` rounded to cents; margin = the
unweighted mean of the per-line ``margin_pct``, rounded to 2 places. Line
margins are whole hundredths, so the mean is taken on their integer sum and
rounded exactly; a mean sitting on a half hundredth always rounds away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import sqltext as sql
from caskflow.functions.numeric import decimal_mean, exact_mean, money, round_half_away, scaled
from caskflow.functions.sizes import litres_of
from caskflow.operators.costing import COSTED_SALES_SQL
from caskflow.operators.ordering import global_ranks
from caskflow.schemas import PRODUCT, PRODUCT_CLASS

# Finest grain every sales mart can be derived from.
CUBE_GRAIN = ("brand", "description", "size", "classification", "store", "sale_year", "sale_month")
MEASURES = ("units", "revenue", "profit", "margin_cents", "margin_n", "price_sum", "price_n", "lines")

# Loss-maker action labels by rounded margin (the dash is an em dash).
DROP_LABEL = "DROP — Severe loss, consider discontinuing"
REVIEW_LABEL = "REVIEW — Renegotiate cost or reprice"
MONITOR_LABEL = "MONITOR — Minor loss, watch trend"
SEVERE_MARGIN = -10.0


# ------------------------------------------------------------------- facts
def sales_facts(costed: DataFrame) -> DataFrame:
    """One fact per costed sale line: grain columns plus decomposable measures."""
    return costed.select(
        "brand",
        "description",
        "size",
        "classification",
        "store",
        F.year("sales_date").alias("sale_year"),
        F.month("sales_date").alias("sale_month"),
        F.col("sales_quantity").cast("long").alias("units"),
        F.col("sales_dollars").alias("revenue"),
        F.col("profit_dollars").alias("profit"),
        scaled(F.col("margin_pct"), 2).alias("margin_cents"),
        F.col("margin_pct").isNotNull().cast("long").alias("margin_n"),
        money(F.col("sales_price")).alias("price_sum"),
        F.col("sales_price").isNotNull().cast("long").alias("price_n"),
        F.lit(1).cast("long").alias("lines"),
    )


def sales_cube(facts: DataFrame, grain: Sequence[str] = CUBE_GRAIN) -> DataFrame:
    """Facts summed to ``grain``; a valid input for every mart coarser than it."""
    return facts.groupBy(*grain).agg(*[F.sum(m).alias(m) for m in MEASURES])


def refresh_sums(facts: DataFrame) -> DataFrame:
    """Facts summed in one pass per product and store, per brand and month, and per store and month.

    ``product_sums`` and ``month_sums`` give the rows that a mart needs.
    """
    month = ("sale_year", "sale_month")
    sets = [[*PRODUCT_CLASS, "store"], ["brand", *month], ["store", *month]]
    return facts.groupingSets(sets, *CUBE_GRAIN).agg(
        *[F.sum(m).alias(m) for m in MEASURES],
        (F.grouping("sale_month") == 0).alias("of_month"),
        (F.grouping("brand") == 0).alias("of_brand"),
    )


def product_sums(sums: DataFrame) -> DataFrame:
    """Input for every sales mart without months."""
    return sums.filter(~F.col("of_month")).select(*PRODUCT_CLASS, "store", *MEASURES)


def month_sums(sums: DataFrame) -> DataFrame:
    """Input for the monthly mart: brands and stores of each month, with measures on the brands only."""
    measures = [F.when(F.col("of_brand"), F.col(m)).alias(m) for m in MEASURES]
    return sums.filter("of_month").select("brand", "store", "sale_year", "sale_month", *measures)


def units() -> Column:
    return F.sum("units").alias("total_units_sold")


def revenue(name: str = "total_revenue") -> Column:
    return round_half_away(F.sum("revenue"), 2).alias(name)


def profit(name: str = "total_profit_dollars") -> Column:
    return round_half_away(F.sum("profit"), 2).alias(name)


def margin(name: str = "avg_margin_pct") -> Column:
    return exact_mean(F.sum("margin_cents"), F.sum("margin_n"), 2, 2).alias(name)


def lines(name: str = "transaction_count") -> Column:
    return F.sum("lines").alias(name)


def distinct(column: str, name: str) -> Column:
    return F.countDistinct(column).alias(name)


def _by(keys: Sequence[str], measure: str) -> list[Column]:
    """Measure descending with NULLs last, then the keys ascending with NULLs last."""
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]


def _ranked(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    orders = {
        "rank_by_profit": _by(keys, "total_profit_dollars"),
        "rank_by_margin": _by(keys, "avg_margin_pct"),
    }
    return global_ranks(df, orders)


def _loss_flag() -> Column:
    return F.coalesce(F.col("total_profit_dollars") < 0, F.lit(False)).alias("is_loss_maker")


# ------------------------------------------------------------------- marts
def sales_enriched(facts: DataFrame) -> DataFrame:
    """Units, revenue, profit and litres per product and store."""
    keys = (*PRODUCT_CLASS, "store")
    agg = facts.groupBy(*keys).agg(
        F.sum("units").alias("sales_quantity"),
        revenue("sales_dollars"),
        profit("profit_dollars"),
    )
    volume = round_half_away(litres_of(F.col("sales_quantity"), "size"), 2)
    return agg.withColumn("volume", volume)


def product_profitability(facts: DataFrame) -> DataFrame:
    """Per product with units sold: units, revenue, profit, margin, loss flag, two global ranks."""
    agg = (
        facts.groupBy(*PRODUCT_CLASS)
        .agg(units(), revenue(), profit(), margin())
        .filter(F.col("total_units_sold") > 0)
        .withColumn("is_loss_maker", _loss_flag())
    )
    return _ranked(agg, PRODUCT_CLASS)


def brand_profitability(facts: DataFrame) -> DataFrame:
    """Per brand code with units sold: class, product count, measures, loss flag, ranks."""
    agg = (
        facts.groupBy("brand")
        .agg(
            F.min("classification").alias("classification"),
            distinct("description", "sku_count"),
            units(),
            revenue(),
            profit(),
            margin(),
        )
        .filter(F.col("total_units_sold") > 0)
        .withColumn("is_loss_maker", _loss_flag())
    )
    return _ranked(agg, ("brand",))


def recommendation(margin_col: Column) -> Column:
    """Action label for a loss-making product from its rounded margin."""
    return (
        F.when(margin_col < SEVERE_MARGIN, F.lit(DROP_LABEL))
        .when(margin_col < 0, F.lit(REVIEW_LABEL))
        .otherwise(F.lit(MONITOR_LABEL))
    )


def loss_makers(facts: DataFrame) -> DataFrame:
    """Products whose summed profit is negative, with selling stores and an action label."""
    agg = facts.groupBy(*PRODUCT).agg(
        F.min("classification").alias("classification"),
        distinct("store", "stores_stocking"),
        units(),
        revenue(),
        profit(),
        margin(),
    )
    return agg.filter(F.col("total_profit_dollars") < 0).select(
        F.lit("PRODUCT").alias("level"),
        *PRODUCT,
        "classification",
        "stores_stocking",
        "total_units_sold",
        "total_revenue",
        "total_profit_dollars",
        "avg_margin_pct",
        recommendation(F.col("avg_margin_pct")).alias("recommendation"),
    )


def sales_by_store(facts: DataFrame) -> DataFrame:
    """Per store: lines, brand and product variety, units, revenue, profit, margin."""
    return facts.groupBy("store").agg(
        lines(),
        distinct("brand", "unique_brands"),
        distinct("description", "unique_skus"),
        units(),
        revenue(),
        profit(),
        margin(),
    )


def sales_time_series(facts: DataFrame) -> DataFrame:
    """Per calendar month with sales: revenue, profit, margin, units, active brands and stores."""
    dated = facts.filter(F.col("sale_year").isNotNull())
    agg = dated.groupBy("sale_year", "sale_month").agg(
        revenue("monthly_revenue"),
        profit("monthly_profit"),
        margin(),
        units(),
        distinct("brand", "active_brands"),
        distinct("store", "active_stores"),
        lines(),
    )
    month_name = F.date_format(F.make_date("sale_year", "sale_month", F.lit(1)), "MMMM")
    return agg.select(
        "sale_year",
        "sale_month",
        month_name.alias("sale_month_name"),
        "monthly_revenue",
        "monthly_profit",
        "avg_margin_pct",
        "total_units_sold",
        "active_brands",
        "active_stores",
        "transaction_count",
    )


def size_analysis(facts: DataFrame) -> DataFrame:
    """Per size label: products, brands, units, profit, margin and mean selling price."""
    return (
        facts.filter(F.col("size").isNotNull())
        .groupBy("size")
        .agg(
            distinct("description", "unique_skus"),
            distinct("brand", "unique_brands"),
            units(),
            profit(),
            margin(),
            decimal_mean(F.sum("price_sum"), F.sum("price_n"), 2).alias("avg_selling_price"),
        )
    )


def classification_performance(facts: DataFrame) -> DataFrame:
    """Per product class: brands, products, units, revenue, profit and mean line margin."""
    return (
        facts.filter(F.col("classification").isNotNull())
        .groupBy("classification")
        .agg(
            distinct("brand", "unique_brands"),
            distinct("description", "unique_skus"),
            units(),
            revenue(),
            profit(),
            margin("overall_margin_pct"),
        )
    )


# -------------------------------------------------------------- dashboards
def top_n(df: DataFrame, order: Sequence[Column], n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``position``.

    Planned as a distributed top-k (each task keeps its best ``n``), so only
    ``n`` rows per task move; the numbering then runs on at most ``n`` rows.
    """
    best = df.orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)).alias("position")
    return best.select(position, *columns)


def top_products_by_profit(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most profitable products (products with units sold)."""
    agg = (
        facts.groupBy(*PRODUCT_CLASS)
        .agg(units(), revenue(), profit(), margin())
        .filter(F.col("total_units_sold") > 0)
    )
    cols = (*PRODUCT_CLASS, "total_revenue", "total_profit_dollars", "avg_margin_pct")
    return top_n(agg, _by(PRODUCT_CLASS, "total_profit_dollars"), n, cols)


def top_brands_by_profit(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most profitable brand codes (brands with units sold)."""
    agg = (
        facts.groupBy("brand")
        .agg(distinct("description", "sku_count"), units(), revenue(), profit(), margin())
        .filter(F.col("total_units_sold") > 0)
    )
    cols = ("brand", "sku_count", "total_revenue", "total_profit_dollars", "avg_margin_pct")
    return top_n(agg, _by(("brand",), "total_profit_dollars"), n, cols)


def kpi_totals(enriched: DataFrame) -> DataFrame:
    """Headline totals over the product-store mart: revenue, profit, units and litres."""
    return enriched.agg(
        round_half_away(F.sum("sales_dollars"), 2).alias("total_revenue"),
        round_half_away(F.sum("profit_dollars"), 2).alias("total_profit"),
        F.sum("sales_quantity").alias("total_units"),
        round_half_away(F.sum("volume"), 2).alias("total_volume"),
    )


def kpi_totals_filtered(
    enriched: DataFrame, stores: Sequence[int] = (1,), classification: int = 1
) -> DataFrame:
    """Headline totals for the chosen stores and one product class (NULLs never match)."""
    chosen = enriched.filter(
        F.col("store").isin(list(stores)) & (F.col("classification") == F.lit(classification))
    )
    return kpi_totals(chosen)


# Levels of the subtotal report and the columns each groups by.
SUBTOTAL_LEVELS = {
    "TOTAL": (),
    "CLASS": ("classification",),
    "BRAND": ("classification", "brand"),
    "PRODUCT": ("classification", "brand", "description", "size"),
}


def profit_subtotals(facts: DataFrame) -> DataFrame:
    """Units, revenue, profit and margin per product, brand, class and in total, in one table.

    ``level`` tells a subtotal from a group whose own value is missing. Facts are summed per
    product first, so that the grouping sets copy products and not sale lines.
    """
    columns = SUBTOTAL_LEVELS["PRODUCT"]
    sums = sales_cube(facts, columns)
    level = F.lit(None)
    for name, kept in SUBTOTAL_LEVELS.items():
        # One bit per column, set where the level leaves it out.
        left_out = sum(1 << k for k, c in enumerate(reversed(columns)) if c not in kept)
        level = F.when(F.grouping_id() == left_out, name).otherwise(level)
    sets = [[F.col(c) for c in kept] for kept in SUBTOTAL_LEVELS.values()]
    found = sums.groupingSets(sets, *columns).agg(level.alias("level"), units(), revenue(), profit(), margin())
    return found.select(
        "level", *columns, "total_units_sold", "total_revenue", "total_profit_dollars", "avg_margin_pct"
    )


# -------------------------------------------------------------- presenting
# Marts are stored unordered; this is the order a dashboard shows them in.
PRESENTATION_ORDER: dict[str, tuple[tuple[str, bool], ...]] = {
    "loss_makers": (("total_profit_dollars", True),),
    "sales_time_series": (("sale_year", True), ("sale_month", True)),
    "sales_by_store": (("total_revenue", False),),
    "classification_performance": (("total_revenue", False),),
    "vendor_performance": (("total_purchase_spend", False),),
    "size_analysis": (("total_profit_dollars", False),),
    "product_profitability": (("rank_by_profit", True),),
    "brand_profitability": (("rank_by_profit", True),),
    "loss_makers_in_stock": (("loss_ahead", False),),
}


def presented(mart: str, df: DataFrame) -> DataFrame:
    """``df`` sorted for display as mart ``mart`` (ascending when the flag is true), NULLs last."""
    spec = PRESENTATION_ORDER.get(mart, ())
    order = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in spec]
    return df.orderBy(*order) if order else df


# ------------------------------------------------------ SQL restatements
_CS = f"WITH cs AS ({COSTED_SALES_SQL})"
_MARGIN = sql.exact_mean(f"sum({sql.scaled('margin_pct', 2)})", "count(margin_pct)", 2, 2)
_UNITS = "CAST(sum(sales_quantity) AS BIGINT)"
_MEASURES = (
    f"{_UNITS} AS total_units_sold, {sql.r('sum(sales_dollars)', 2)} AS total_revenue, "
    f"{sql.r('sum(profit_dollars)', 2)} AS total_profit_dollars, {_MARGIN} AS avg_margin_pct"
)


def _ranked_sql(base: str, keys: str) -> str:
    key_order = ", ".join(f"{k.strip()} ASC NULLS LAST" for k in keys.split(","))
    return f"""
SELECT *, COALESCE(total_profit_dollars < 0, false) AS is_loss_maker,
       CAST(row_number() OVER (ORDER BY total_profit_dollars DESC NULLS LAST, {key_order}) AS INTEGER) AS rank_by_profit,
       CAST(row_number() OVER (ORDER BY avg_margin_pct DESC NULLS LAST, {key_order}) AS INTEGER) AS rank_by_margin
FROM ({base}) WHERE total_units_sold > 0"""


SALES_ENRICHED_SQL = f"""{_CS}
SELECT brand, description, size, classification, store, {_UNITS} AS sales_quantity,
       {sql.r('sum(sales_dollars)', 2)} AS sales_dollars, {sql.r('sum(profit_dollars)', 2)} AS profit_dollars,
       {sql.r(sql.litres_of(_UNITS, 'size'), 2)} AS volume
FROM cs GROUP BY brand, description, size, classification, store"""

PRODUCT_PROFITABILITY_SQL = f"""{_CS}
SELECT brand, description, size, classification, total_units_sold, total_revenue, total_profit_dollars,
       avg_margin_pct, is_loss_maker, rank_by_profit, rank_by_margin
FROM ({_ranked_sql(f"SELECT brand, description, size, classification, {_MEASURES} FROM cs "
                   "GROUP BY brand, description, size, classification", "brand, description, size, classification")})"""

BRAND_PROFITABILITY_SQL = f"""{_CS}
SELECT brand, classification, sku_count, total_units_sold, total_revenue, total_profit_dollars,
       avg_margin_pct, is_loss_maker, rank_by_profit, rank_by_margin
FROM ({_ranked_sql(f"SELECT brand, min(classification) AS classification, "
                   f"count(DISTINCT description) AS sku_count, {_MEASURES} FROM cs GROUP BY brand", "brand")})"""

LOSS_MAKERS_SQL = f"""{_CS}
SELECT 'PRODUCT' AS level, brand, description, size, classification, stores_stocking, total_units_sold,
       total_revenue, total_profit_dollars, avg_margin_pct,
       CASE WHEN avg_margin_pct < {SEVERE_MARGIN} THEN '{DROP_LABEL}'
            WHEN avg_margin_pct < 0 THEN '{REVIEW_LABEL}'
            ELSE '{MONITOR_LABEL}' END AS recommendation
FROM (SELECT brand, description, size, min(classification) AS classification,
             count(DISTINCT store) AS stores_stocking, {_MEASURES}
      FROM cs GROUP BY brand, description, size)
WHERE total_profit_dollars < 0"""

SALES_BY_STORE_SQL = f"""{_CS}
SELECT store, count(*) AS transaction_count, count(DISTINCT brand) AS unique_brands,
       count(DISTINCT description) AS unique_skus, {_MEASURES}
FROM cs GROUP BY store"""

SALES_TIME_SERIES_SQL = f"""{_CS}
SELECT CAST(year(sales_date) AS INTEGER) AS sale_year, CAST(month(sales_date) AS INTEGER) AS sale_month,
       monthname(min(sales_date)) AS sale_month_name,
       {sql.r('sum(sales_dollars)', 2)} AS monthly_revenue, {sql.r('sum(profit_dollars)', 2)} AS monthly_profit,
       {_MARGIN} AS avg_margin_pct, {_UNITS} AS total_units_sold,
       count(DISTINCT brand) AS active_brands, count(DISTINCT store) AS active_stores,
       count(*) AS transaction_count
FROM cs WHERE sales_date IS NOT NULL GROUP BY 1, 2"""

SIZE_ANALYSIS_SQL = f"""{_CS}
SELECT size, count(DISTINCT description) AS unique_skus, count(DISTINCT brand) AS unique_brands,
       {_UNITS} AS total_units_sold, {sql.r('sum(profit_dollars)', 2)} AS total_profit_dollars,
       {_MARGIN} AS avg_margin_pct, {sql.money_mean('sales_price', 2)} AS avg_selling_price
FROM cs WHERE size IS NOT NULL GROUP BY size"""

CLASSIFICATION_PERFORMANCE_SQL = f"""{_CS}
SELECT classification, count(DISTINCT brand) AS unique_brands, count(DISTINCT description) AS unique_skus,
       {_UNITS} AS total_units_sold, {sql.r('sum(sales_dollars)', 2)} AS total_revenue,
       {sql.r('sum(profit_dollars)', 2)} AS total_profit_dollars, {_MARGIN} AS overall_margin_pct
FROM cs WHERE classification IS NOT NULL GROUP BY classification"""

TOP_PRODUCTS_BY_PROFIT_SQL = f"""
SELECT rank_by_profit AS position, brand, description, size, classification, total_revenue,
       total_profit_dollars, avg_margin_pct
FROM ({PRODUCT_PROFITABILITY_SQL}) WHERE rank_by_profit <= 10"""

TOP_BRANDS_BY_PROFIT_SQL = f"""
SELECT rank_by_profit AS position, brand, sku_count, total_revenue, total_profit_dollars, avg_margin_pct
FROM ({BRAND_PROFITABILITY_SQL}) WHERE rank_by_profit <= 10"""

KPI_TOTALS_SQL = f"""
SELECT {sql.r('sum(sales_dollars)', 2)} AS total_revenue, {sql.r('sum(profit_dollars)', 2)} AS total_profit,
       CAST(sum(sales_quantity) AS BIGINT) AS total_units, {sql.r('sum(volume)', 2)} AS total_volume
FROM ({SALES_ENRICHED_SQL})"""

KPI_TOTALS_FILTERED_SQL = f"""
SELECT {sql.r('sum(sales_dollars)', 2)} AS total_revenue, {sql.r('sum(profit_dollars)', 2)} AS total_profit,
       CAST(sum(sales_quantity) AS BIGINT) AS total_units, {sql.r('sum(volume)', 2)} AS total_volume
FROM ({SALES_ENRICHED_SQL}) WHERE store IN (1) AND classification = 1"""

PROFIT_SUBTOTALS_SQL = f"""{_CS}
SELECT CASE grouping(classification, brand, description, size)
           WHEN 15 THEN 'TOTAL' WHEN 7 THEN 'CLASS' WHEN 3 THEN 'BRAND' ELSE 'PRODUCT' END AS level,
       classification, brand, description, size, {_MEASURES}
FROM cs
GROUP BY GROUPING SETS ((), (classification), (classification, brand), (classification, brand, description, size))"""
