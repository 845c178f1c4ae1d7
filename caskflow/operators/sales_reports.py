"""Sales reports beyond the ten marts: by month, day, store mix, returns, tax and Pareto class.

All of them are one aggregation over sale lines (map-side partial aggregation
keeps hot stores and products cheap), sometimes followed by a window over the
already aggregated rows, partitioned by brand, store or month.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import sqltext as sql
from caskflow.functions.numeric import exact_mean, exact_pct, money, pct, ratio, round_half_away, scaled
from caskflow.operators.costing import COSTED_SALES_SQL, PURCHASE_COST_LOOKUP_SQL
from caskflow.functions.sizes import litres_of, size_litres, size_millilitres
from caskflow.operators.ordering import global_rank, ordered_prefix
from caskflow.schemas import COST_KEY, PRODUCT
from caskflow.session import checkpoint_dir


def _dated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("sales_date").isNotNull())


def _year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"sale_year": F.year("sales_date"), "sale_month": F.month("sales_date")})


def size_litres_table(sales: DataFrame) -> DataFrame:
    """Litres per bottle for every distinct size label sold (NULL included)."""
    return sales.select("size").distinct().withColumn("litres", size_litres("size"))


def monthly_store_sales(costed: DataFrame) -> DataFrame:
    """Lines, units, revenue, profit and margin per store and calendar month."""
    rows = _year_month(_dated(costed))
    return rows.groupBy("store", "sale_year", "sale_month").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("sales_quantity").alias("total_units_sold"),
        round_half_away(F.sum("sales_dollars"), 2).alias("total_revenue"),
        round_half_away(F.sum("profit_dollars"), 2).alias("total_profit_dollars"),
        exact_mean(F.sum(scaled(F.col("margin_pct"), 2)), F.count("margin_pct"), 2, 2).alias("avg_margin_pct"),
    )


def monthly_product_profit(costed: DataFrame) -> DataFrame:
    """Units, revenue, profit and lines per product and calendar month."""
    rows = _year_month(_dated(costed))
    return rows.groupBy(*PRODUCT, "sale_year", "sale_month").agg(
        F.sum("sales_quantity").alias("total_units_sold"),
        round_half_away(F.sum("sales_dollars"), 2).alias("total_revenue"),
        round_half_away(F.sum("profit_dollars"), 2).alias("total_profit_dollars"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def brand_month_over_month(sales: DataFrame) -> DataFrame:
    """Monthly revenue per brand and its change from the brand's previous month with sales."""
    rows = _year_month(_dated(sales).filter(F.col("brand").isNotNull()))
    monthly = rows.groupBy("brand", "sale_year", "sale_month").agg(
        round_half_away(F.sum("sales_dollars"), 2).alias("revenue")
    )
    prev = F.lag("revenue").over(Window.partitionBy("brand").orderBy("sale_year", "sale_month"))
    with_prev = monthly.withColumn("prev_revenue", prev)
    change = F.col("revenue") - F.col("prev_revenue")
    return with_prev.select(
        "brand",
        "sale_year",
        "sale_month",
        "revenue",
        "prev_revenue",
        round_half_away(change, 2).alias("change"),
        pct(change, F.col("prev_revenue")).alias("change_pct"),
    )


def trailing_28_day_sales(sales: DataFrame, days: int = 28) -> DataFrame:
    """Per store and day with sales: the last ``days`` days, and revenue of as many days before them.

    Lines are summed per store and day first. The frames are ranges of dates, so days
    without sales count as days.
    """
    daily = _dated(sales).groupBy("store", "sales_date").agg(
        F.coalesce(F.sum("sales_quantity"), F.lit(0)).alias("units"),
        F.coalesce(F.sum(money(F.col("sales_dollars"))), F.lit(0)).alias("revenue"),
    )
    by_day = Window.partitionBy("store").orderBy(F.unix_date("sales_date"))
    current, previous = by_day.rangeBetween(1 - days, 0), by_day.rangeBetween(1 - 2 * days, -days)
    return daily.select(
        "store",
        "sales_date",
        F.sum("units").over(current).alias("units_28d"),
        F.round(F.sum("revenue").over(current), 2).cast("double").alias("revenue_28d"),
        F.coalesce(F.round(F.sum("revenue").over(previous), 2).cast("double"), F.lit(0.0)).alias("previous_revenue_28d"),
    )


def store_revenue_share(sales: DataFrame) -> DataFrame:
    """Each store's revenue, its share of all revenue and its revenue rank."""
    checkpoint_dir(sales.sparkSession)
    per_store = sales.filter(F.col("store").isNotNull()).groupBy("store").agg(F.sum("sales_dollars").alias("__raw"))
    per_store = per_store.checkpoint(eager=True)
    # The grand total is one scalar; it is computed first and inlined.
    total = per_store.agg(F.sum("__raw")).first()[0]
    shared = per_store.select(
        "store",
        round_half_away(F.col("__raw"), 2).alias("revenue"),
        F.round(F.lit(100.0) * ratio(F.col("__raw"), F.lit(total)), 4).alias("share_pct"),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("store").asc_nulls_last()]
    return global_rank(shared, order, "revenue_rank")


def store_month_rank(sales: DataFrame) -> DataFrame:
    """Stores ranked by revenue within each month; equal revenue shares a rank."""
    rows = _year_month(_dated(sales).filter(F.col("store").isNotNull()))
    monthly = rows.groupBy("sale_year", "sale_month", "store").agg(
        round_half_away(F.sum("sales_dollars"), 2).alias("revenue")
    )
    month = Window.partitionBy("sale_year", "sale_month")
    return monthly.withColumns(
        {
            "month_rank": F.rank().over(month.orderBy(F.col("revenue").desc_nulls_last())),
            "stores_in_month": F.count(F.lit(1)).over(month),
        }
    )


def daily_store_sales(sales: DataFrame) -> DataFrame:
    """Lines, units, revenue and returned units per store and day."""
    return (
        _dated(sales)
        .groupBy("store", "sales_date")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("sales_quantity").alias("units"),
            round_half_away(F.sum("sales_dollars"), 2).alias("revenue"),
            (-F.sum(F.when(F.col("sales_quantity") < 0, F.col("sales_quantity")).otherwise(F.lit(0)))).alias(
                "returns_units"
            ),
        )
    )


def store_class_mix(sales: DataFrame) -> DataFrame:
    """Revenue and units per store and product class, with the class's share of store revenue."""
    rows = sales.filter(F.col("store").isNotNull() & F.col("classification").isNotNull())
    agg = rows.groupBy("store", "classification").agg(
        F.sum("sales_dollars").alias("__raw"), F.sum("sales_quantity").alias("units")
    )
    store_total = F.sum("__raw").over(Window.partitionBy("store"))
    return agg.select(
        "store",
        "classification",
        round_half_away(F.col("__raw"), 2).alias("revenue"),
        "units",
        pct(F.col("__raw"), store_total).alias("share_pct"),
    )


def store_size_mix(sales: DataFrame) -> DataFrame:
    """Units and litres per store and size label, with the size's share of store units."""
    agg = (
        sales.filter(F.col("store").isNotNull())
        .groupBy("store", "size")
        .agg(F.sum("sales_quantity").alias("units"))
    )
    store_units = F.sum("units").over(Window.partitionBy("store"))
    return agg.select(
        "store",
        "size",
        "units",
        round_half_away(litres_of(F.col("units"), "size"), 3).alias("litres"),
        exact_pct(F.col("units"), store_units).alias("unit_share_pct"),
    )


def sales_returns(sales: DataFrame) -> DataFrame:
    """Return lines, units and refunds per store and month, and the share of lines returned."""
    rows = _year_month(_dated(sales))
    is_return = F.col("sales_quantity") < 0
    agg = rows.groupBy("store", "sale_year", "sale_month").agg(
        F.count(F.lit(1)).alias("__all"),
        F.count(F.when(is_return, F.lit(1))).alias("return_lines"),
        F.sum(F.when(is_return, F.col("sales_quantity"))).alias("__qty"),
        F.sum(F.when(is_return, F.col("sales_dollars"))).alias("__dollars"),
    )
    return agg.filter(F.col("return_lines") > 0).select(
        "store",
        "sale_year",
        "sale_month",
        "return_lines",
        (-F.col("__qty")).alias("returned_units"),
        round_half_away(-F.col("__dollars"), 2).alias("refunded"),
        exact_pct(F.col("return_lines"), F.col("__all")).alias("return_rate_pct"),
    )


def excise_tax_by_month(sales: DataFrame) -> DataFrame:
    """Excise tax, litres and lines per month and product class."""
    rows = _year_month(_dated(sales))
    return rows.groupBy("sale_year", "sale_month", "classification").agg(
        round_half_away(F.sum("excise_tax"), 2).alias("tax"),
        round_half_away(F.sum(F.col("sales_quantity").cast("long") * size_millilitres("size")) / F.lit(1000.0), 2).alias("litres"),
        F.count(F.lit(1)).alias("lines"),
    )


def cost_fallback_report(flagged_sales: DataFrame) -> DataFrame:
    """Per class: sale lines, lines costed by the price fallback, their revenue and products."""
    fb = F.col("is_fallback")
    fallback_product = F.when(
        fb & F.col("brand").isNotNull() & F.col("description").isNotNull(),
        F.struct(*[F.col(c) for c in COST_KEY]),
    )
    agg = flagged_sales.groupBy("classification").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.count(F.when(fb, F.lit(1))).alias("fallback_rows"),
        round_half_away(F.sum(F.when(fb, F.col("sales_dollars"))), 2).alias("fallback_revenue"),
        F.countDistinct(fallback_product).alias("fallback_products"),
    )
    return agg.select(
        "classification",
        "sales_rows",
        "fallback_rows",
        "fallback_revenue",
        exact_pct(F.col("fallback_rows"), F.col("sales_rows")).alias("fallback_row_pct"),
        "fallback_products",
    )


def abc_revenue_classes(
    sales: DataFrame,
    a_share: float = 80.0,
    b_share: float = 95.0,
) -> DataFrame:
    """Pareto classes of products by revenue: A up to ``a_share`` %, B up to ``b_share`` %, C the rest."""
    complete = sales.filter(
        F.col("brand").isNotNull() & F.col("description").isNotNull() & F.col("size").isNotNull()
    )
    # Revenue is summed as an exact decimal: products with equal revenue must tie exactly,
    # so the key decides their order whatever order the lines were added in.
    products = (
        complete.groupBy(*PRODUCT).agg(F.sum(money(F.col("sales_dollars"))).alias("__rev")).filter(F.col("__rev") > 0)
    )
    order = [F.col("__rev").desc(), *[F.col(k).asc() for k in PRODUCT]]
    prefixed = ordered_prefix(products, order, running_sums={"__cum": F.col("__rev")})
    total = products.agg(F.sum("__rev")).first()[0] or 0
    before = F.col("__cum") - F.col("__rev")
    # Shares compare exactly: 100 * before < share * total, all in decimals.
    cls = (
        F.when(before * F.lit(100) < F.lit(Decimal(str(a_share))) * F.lit(total), F.lit("A"))
        .when(before * F.lit(100) < F.lit(Decimal(str(b_share))) * F.lit(total), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    # Few enough digits before the point leave over ten places behind it, so rounding happens once.
    share = F.try_divide(F.col("__cum").cast("decimal(18,2)") * F.lit(100), F.lit(total).cast("decimal(18,2)"))
    return prefixed.select(
        *PRODUCT,
        F.round(F.col("__rev"), 2).cast("double").alias("revenue"),
        F.round(share, 4).cast("double").alias("cum_share_pct"),
        cls.alias("abc_class"),
    )


def store_top_products(sales: DataFrame, n: int = 5) -> DataFrame:
    """Each store's ``n`` best-selling products by revenue, ties to the smaller product key.

    A per-store top-k: Spark keeps at most ``n`` rows per store in each task
    before the shuffle (a partial window group limit), so a store holding a large
    share of the lines costs ``n`` rows per task, not its whole product list.
    """
    complete = F.col("brand").isNotNull() & F.col("description").isNotNull() & F.col("size").isNotNull()
    per_product = (
        sales.filter(F.col("store").isNotNull() & complete)
        .groupBy("store", *PRODUCT)
        .agg(F.sum(money(F.col("sales_dollars"))).alias("__raw"), F.sum("sales_quantity").alias("units"))
    )
    order = [F.col("__raw").desc_nulls_last(), *[F.col(k).asc() for k in PRODUCT]]
    position = F.row_number().over(Window.partitionBy("store").orderBy(*order))
    ranked = per_product.withColumn("position", position).filter(F.col("position") <= n)
    return ranked.select(
        "store", "position", *PRODUCT, F.round(F.col("__raw"), 2).cast("double").alias("revenue"), "units"
    )


# ------------------------------------------------------ SQL restatements
_YM = "CAST(year(sales_date) AS INTEGER) AS sale_year, CAST(month(sales_date) AS INTEGER) AS sale_month"

SIZE_LITRES_SQL = f"SELECT DISTINCT size, {sql.size_litres('size')} AS litres FROM retail_sales"

MONTHLY_STORE_SALES_SQL = f"""
SELECT store, {_YM}, count(*) AS transaction_count, CAST(sum(sales_quantity) AS BIGINT) AS total_units_sold,
       {sql.r('sum(sales_dollars)', 2)} AS total_revenue, {sql.r('sum(profit_dollars)', 2)} AS total_profit_dollars,
       {sql.exact_mean(f"sum({sql.scaled('margin_pct', 2)})", "count(margin_pct)", 2, 2)} AS avg_margin_pct
FROM ({COSTED_SALES_SQL}) WHERE sales_date IS NOT NULL GROUP BY 1, 2, 3"""

MONTHLY_PRODUCT_PROFIT_SQL = f"""
SELECT brand, description, size, {_YM}, CAST(sum(sales_quantity) AS BIGINT) AS total_units_sold,
       {sql.r('sum(sales_dollars)', 2)} AS total_revenue, {sql.r('sum(profit_dollars)', 2)} AS total_profit_dollars,
       count(*) AS transaction_count
FROM ({COSTED_SALES_SQL}) WHERE sales_date IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""

BRAND_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT brand, {_YM}, {sql.r('sum(sales_dollars)', 2)} AS revenue FROM retail_sales
           WHERE brand IS NOT NULL AND sales_date IS NOT NULL GROUP BY 1, 2, 3),
     p AS (SELECT *, lag(revenue) OVER (PARTITION BY brand ORDER BY sale_year, sale_month) AS prev_revenue FROM m)
SELECT brand, sale_year, sale_month, revenue, prev_revenue, {sql.r('revenue - prev_revenue', 2)} AS change,
       {sql.pct('revenue - prev_revenue', 'prev_revenue')} AS change_pct
FROM p"""

STORE_REVENUE_SHARE_SQL = f"""
WITH s AS (SELECT store, sum(sales_dollars) AS raw FROM retail_sales WHERE store IS NOT NULL GROUP BY store),
     t AS (SELECT sum(raw) AS total FROM s)
SELECT store, {sql.r('raw', 2)} AS revenue, {sql.pct('raw', 'total', 4)} AS share_pct,
       CAST(row_number() OVER (ORDER BY {sql.r('raw', 2)} DESC NULLS LAST, store) AS INTEGER) AS revenue_rank
FROM s, t"""

STORE_MONTH_RANK_SQL = f"""
WITH m AS (SELECT {_YM}, store, {sql.r('sum(sales_dollars)', 2)} AS revenue FROM retail_sales
           WHERE store IS NOT NULL AND sales_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT sale_year, sale_month, store, revenue,
       CAST(rank() OVER (PARTITION BY sale_year, sale_month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS month_rank,
       count(*) OVER (PARTITION BY sale_year, sale_month) AS stores_in_month
FROM m"""

DAILY_STORE_SALES_SQL = f"""
SELECT store, sales_date, count(*) AS line_count, CAST(sum(sales_quantity) AS BIGINT) AS units,
       {sql.r('sum(sales_dollars)', 2)} AS revenue,
       CAST(coalesce(-sum(sales_quantity) FILTER (WHERE sales_quantity < 0), 0) AS BIGINT) AS returns_units
FROM retail_sales WHERE sales_date IS NOT NULL GROUP BY 1, 2"""

STORE_CLASS_MIX_SQL = f"""
WITH c AS (SELECT store, classification, sum(sales_dollars) AS raw, CAST(sum(sales_quantity) AS BIGINT) AS units
           FROM retail_sales WHERE store IS NOT NULL AND classification IS NOT NULL GROUP BY 1, 2)
SELECT store, classification, {sql.r('raw', 2)} AS revenue, units,
       {sql.pct('raw', 'sum(raw) OVER (PARTITION BY store)')} AS share_pct
FROM c"""

STORE_SIZE_MIX_SQL = f"""
WITH c AS (SELECT store, size, CAST(sum(sales_quantity) AS BIGINT) AS units FROM retail_sales
           WHERE store IS NOT NULL GROUP BY 1, 2)
SELECT store, size, units, {sql.r(sql.litres_of('units', 'size'), 3)} AS litres,
       {sql.exact_pct('units', 'sum(units) OVER (PARTITION BY store)')} AS unit_share_pct
FROM c"""

SALES_RETURNS_SQL = f"""
SELECT store, {_YM}, count(*) FILTER (WHERE sales_quantity < 0) AS return_lines,
       CAST(-sum(sales_quantity) FILTER (WHERE sales_quantity < 0) AS BIGINT) AS returned_units,
       {sql.r('-sum(sales_dollars) FILTER (WHERE sales_quantity < 0)', 2)} AS refunded,
       {sql.exact_pct('count(*) FILTER (WHERE sales_quantity < 0)', 'count(*)')} AS return_rate_pct
FROM retail_sales WHERE sales_date IS NOT NULL GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE sales_quantity < 0) > 0"""

EXCISE_TAX_BY_MONTH_SQL = f"""
SELECT {_YM}, classification, {sql.r('sum(excise_tax)', 2)} AS tax,
       {sql.r(f"sum(CAST(sales_quantity AS BIGINT) * {sql.size_millilitres('size')}) / 1000.0", 2)} AS litres, count(*) AS lines
FROM retail_sales WHERE sales_date IS NOT NULL GROUP BY 1, 2, 3"""

COST_FALLBACK_REPORT_SQL = f"""
WITH f AS (SELECT s.*, c.brand IS NULL AS fb FROM retail_sales s
           LEFT JOIN ({PURCHASE_COST_LOOKUP_SQL}) c ON s.brand = c.brand AND s.description = c.description)
SELECT classification, count(*) AS sales_rows, count(*) FILTER (WHERE fb) AS fallback_rows,
       {sql.r('sum(sales_dollars) FILTER (WHERE fb)', 2)} AS fallback_revenue,
       {sql.exact_pct('count(*) FILTER (WHERE fb)', 'count(*)')} AS fallback_row_pct,
       count(DISTINCT (brand, description)) FILTER (WHERE fb AND brand IS NOT NULL AND description IS NOT NULL)
         AS fallback_products
FROM f GROUP BY classification"""

ABC_REVENUE_CLASSES_SQL = f"""
WITH p AS (SELECT brand, description, size, sum(CAST(sales_dollars AS DECIMAL(20, 6))) AS rev FROM retail_sales
           WHERE brand IS NOT NULL AND description IS NOT NULL AND size IS NOT NULL GROUP BY 1, 2, 3
           HAVING sum(CAST(sales_dollars AS DECIMAL(20, 6))) > 0),
     c AS (SELECT *, sum(rev) OVER (ORDER BY rev DESC, brand, description, size
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                  sum(rev) OVER () AS total FROM p)
SELECT brand, description, size, CAST(round(rev, 2) AS DOUBLE) AS revenue,
       CAST(round(CAST(cum * 100 AS DECIMAL(38, 6)) / total, 4) AS DOUBLE) AS cum_share_pct,
       CASE WHEN (cum - rev) * 100 < 80 * total THEN 'A' WHEN (cum - rev) * 100 < 95 * total THEN 'B' ELSE 'C' END
         AS abc_class
FROM c"""

STORE_TOP_PRODUCTS_SQL = f"""
WITH p AS (SELECT store, brand, description, size, sum(CAST(sales_dollars AS DECIMAL(20, 6))) AS raw,
                  CAST(sum(sales_quantity) AS BIGINT) AS units
           FROM retail_sales
           WHERE store IS NOT NULL AND brand IS NOT NULL AND description IS NOT NULL AND size IS NOT NULL
           GROUP BY 1, 2, 3, 4),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY store ORDER BY raw DESC NULLS LAST, brand, description, size)
                          AS INTEGER) AS position FROM p)
SELECT store, position, brand, description, size, CAST(round(raw, 2) AS DOUBLE) AS revenue, units
FROM r WHERE position <= 5"""

TRAILING_28_DAY_SALES_SQL = f"""
WITH d AS (SELECT store, sales_date, coalesce(sum(sales_quantity), 0) AS units,
                  coalesce(sum(sales_dollars::DECIMAL(20, 6)), 0) AS revenue
           FROM retail_sales WHERE sales_date IS NOT NULL GROUP BY ALL)
SELECT a.store, a.sales_date, CAST(sum(b.units) FILTER (a.sales_date - b.sales_date < 28) AS BIGINT) AS units_28d,
       {sql.r('sum(b.revenue) FILTER (a.sales_date - b.sales_date < 28)', 2)} AS revenue_28d,
       {sql.r('coalesce(sum(b.revenue) FILTER (a.sales_date - b.sales_date >= 28), 0)', 2)} AS previous_revenue_28d
FROM d a JOIN d b ON a.store IS NOT DISTINCT FROM b.store AND a.sales_date - b.sales_date BETWEEN 0 AND 55
GROUP BY a.store, a.sales_date"""
