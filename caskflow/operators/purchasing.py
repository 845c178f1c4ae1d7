"""Vendor and purchasing reports over clean and costed purchase lines and invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import sqltext as sql
from caskflow.functions.numeric import decimal_mean, exact_mean, exact_pct, money, pct, round_half_away, scaled
from caskflow.operators.cleaning import (
    CLEAN_PRICE_LIST_SQL,
    CLEAN_PURCHASES_SQL,
    CLEAN_VENDOR_INVOICES_SQL,
    filtered_purchases,
)
from caskflow.operators.costing import COST_PURCHASES_SQL
from caskflow.operators.marts import top_n
from caskflow.schemas import COST_KEY, PURCHASE_KEY


def _spend():
    return round_half_away(F.sum(F.col("cost_per_unit") * F.col("quantity")), 2)


def vendor_performance(costed_purchases: DataFrame) -> DataFrame:
    """Per vendor name (exact text): brands and products supplied, spend, unit cost, lead time, lines."""
    lead = F.datediff(F.col("receiving_date"), F.col("po_date"))
    return (
        costed_purchases.filter(F.col("vendor_name").isNotNull())
        .groupBy("vendor_name")
        .agg(
            F.countDistinct("brand").alias("brands_supplied"),
            F.countDistinct("description").alias("skus_supplied"),
            _spend().alias("total_purchase_spend"),
            exact_mean(F.sum(scaled(F.col("cost_per_unit"), 4)), F.count("cost_per_unit"), 4, 2).alias(
                "avg_cost_per_unit"
            ),
            exact_mean(F.sum(lead), F.count(lead), 0, 1).alias("avg_lead_time_days"),
            F.count(F.lit(1)).alias("total_po_count"),
        )
    )


def top_vendors_by_spend(costed_purchases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` vendors with the largest purchase spend; ties to the smaller name."""
    mart = vendor_performance(costed_purchases)
    order = [F.col("total_purchase_spend").desc_nulls_last(), F.col("vendor_name").asc_nulls_last()]
    return top_n(mart, order, n, ("vendor_name", "total_purchase_spend", "avg_lead_time_days", "total_po_count"))


def vendor_monthly_spend(costed_purchases: DataFrame) -> DataFrame:
    """Lines, units, spend and distinct orders per vendor and month of receipt."""
    rows = costed_purchases.filter(F.col("receiving_date").isNotNull() & F.col("vendor_number").isNotNull())
    return rows.groupBy(
        "vendor_number",
        F.year("receiving_date").alias("receive_year"),
        F.month("receiving_date").alias("receive_month"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        _spend().alias("spend"),
        F.countDistinct("po_number").alias("orders"),
    )


def vendor_product_spend(costed_purchases: DataFrame) -> DataFrame:
    """Lines, units, spend, mean paid price and first/last receipt per vendor and product."""
    return costed_purchases.groupBy("vendor_number", *COST_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        _spend().alias("spend"),
        decimal_mean(F.sum(money(F.col("purchase_price"))), F.count("purchase_price"), 4).alias("avg_paid_price"),
        F.min("receiving_date").alias("first_received"),
        F.max("receiving_date").alias("last_received"),
    )


def invoice_purchase_reconciliation(clean_invoices: DataFrame, clean_purchases: DataFrame) -> DataFrame:
    """Invoiced against received quantity and dollars per (vendor, order), with a status."""
    keys = ("vendor_number", "po_number")
    inv = clean_invoices.groupBy(*keys).agg(
        F.sum("quantity").alias("invoice_quantity"), F.sum("dollars").alias("inv_raw")
    ).withColumn("__inv", F.lit(True))
    rec = clean_purchases.groupBy(*keys).agg(
        F.sum("quantity").alias("line_quantity"), F.sum("dollars").alias("line_raw")
    ).withColumn("__rec", F.lit(True))
    lhs = inv.select(*[F.col(k).alias(f"__l_{k}") for k in keys], "invoice_quantity", "inv_raw", "__inv")
    rhs = rec.select(*[F.col(k).alias(f"__r_{k}") for k in keys], "line_quantity", "line_raw", "__rec")
    cond = (F.col("__l_vendor_number") == F.col("__r_vendor_number")) & (
        F.col("__l_po_number") == F.col("__r_po_number")
    )
    joined = lhs.join(rhs, cond, "full")
    qty_equal = F.coalesce(F.col("invoice_quantity") == F.col("line_quantity"), F.lit(False))
    gap = F.abs(round_half_away(F.col("inv_raw"), 2) - round_half_away(F.col("line_raw"), 2))
    dollars_close = F.coalesce(gap <= F.lit(0.01 + 1e-6), F.lit(False))
    status = (
        F.when(F.col("__rec").isNull(), F.lit("NO_LINES"))
        .when(F.col("__inv").isNull(), F.lit("NO_INVOICE"))
        .when(qty_equal & dollars_close, F.lit("MATCH"))
        .otherwise(F.lit("MISMATCH"))
    )
    return joined.select(
        *[F.coalesce(F.col(f"__l_{k}"), F.col(f"__r_{k}")).alias(k) for k in keys],
        "invoice_quantity",
        round_half_away(F.col("inv_raw"), 2).alias("invoice_dollars"),
        "line_quantity",
        round_half_away(F.col("line_raw"), 2).alias("line_dollars"),
        status.alias("status"),
    )


def vendor_freight_share(clean_invoices: DataFrame) -> DataFrame:
    """Invoices, dollars and freight per vendor, with freight as a share of dollars."""
    agg = clean_invoices.groupBy("vendor_number").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("dollars").alias("__d"),
        F.sum("freight").alias("__f"),
    )
    return agg.select(
        "vendor_number",
        "invoice_count",
        round_half_away(F.col("__d"), 2).alias("total_dollars"),
        round_half_away(F.col("__f"), 2).alias("total_freight"),
        pct(F.col("__f"), F.col("__d")).alias("freight_pct"),
    )


def vendor_payment_days(clean_invoices: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Days from invoice to payment per vendor: mean, maximum and share paid late."""
    days = F.datediff(F.col("pay_date"), F.col("invoice_date"))
    paid = clean_invoices.filter(F.col("invoice_date").isNotNull() & F.col("pay_date").isNotNull())
    agg = paid.groupBy("vendor_number").agg(
        F.count(F.lit(1)).alias("paid_invoices"),
        exact_mean(F.sum(days), F.count(days), 0, 1).alias("avg_days_to_pay"),
        F.max(days).alias("max_days_to_pay"),
        F.sum((days > late_after_days).cast("long")).alias("__late"),
    )
    return agg.select(
        "vendor_number",
        "paid_invoices",
        "avg_days_to_pay",
        "max_days_to_pay",
        exact_pct(F.col("__late"), F.col("paid_invoices")).alias("late_share_pct"),
    )


def vendor_name_variants(purchase_lines: DataFrame, vendor_invoices: DataFrame) -> DataFrame:
    """Vendor numbers recorded under two or more exact name spellings."""
    pairs = purchase_lines.select("vendor_number", "vendor_name").unionByName(
        vendor_invoices.select("vendor_number", "vendor_name")
    )
    pairs = pairs.filter(F.col("vendor_number").isNotNull() & F.col("vendor_name").isNotNull())
    # Reduce to distinct spellings with their line counts before collecting names,
    # so a vendor with millions of lines still carries only its few spellings.
    spellings = pairs.groupBy("vendor_number", "vendor_name").agg(F.count(F.lit(1)).alias("__lines"))
    agg = spellings.groupBy("vendor_number").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.countDistinct(F.upper(F.trim(F.col("vendor_name")))).alias("trimmed_upper_count"),
        F.array_sort(F.collect_list("vendor_name")).alias("names"),
        F.sum("__lines").alias("lines"),
    )
    return agg.filter(F.col("name_count") >= 2)


def list_vs_paid_price(clean_prices: DataFrame, clean_purchases: DataFrame) -> DataFrame:
    """Per listed product that was purchased: list price against the mean price paid."""
    paid = clean_purchases.groupBy(*COST_KEY).agg(
        F.avg("purchase_price").alias("__avg"),
        decimal_mean(F.sum(money(F.col("purchase_price"))), F.count("purchase_price"), 4).alias("__avg_rounded"),
        F.count(F.lit(1)).alias("lines"),
    )
    joined = clean_prices.select(*COST_KEY, F.col("price").alias("list_price")).join(paid, list(COST_KEY), "inner")
    return joined.select(
        *COST_KEY,
        "list_price",
        F.col("__avg_rounded").alias("avg_paid"),
        "lines",
        pct(F.col("list_price") - F.col("__avg"), F.col("__avg")).alias("gap_pct"),
    )


def purchased_never_sold(costed_purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Products bought that no store sold (same brand and exact description)."""
    bought = costed_purchases.filter(F.col("brand").isNotNull() & F.col("description").isNotNull())
    sold = sales.select(*COST_KEY).filter(F.col("brand").isNotNull() & F.col("description").isNotNull())
    unsold = bought.join(sold.distinct(), list(COST_KEY), "left_anti")
    return unsold.groupBy(*COST_KEY).agg(
        F.sum("quantity").alias("units_received"),
        _spend().alias("spend"),
        F.countDistinct("vendor_number").alias("vendors"),
    )


def price_list_conflicts(price_list: DataFrame) -> DataFrame:
    """Price-list keys listed with two or more different positive prices."""
    rows = price_list.filter(
        F.col("brand").isNotNull() & F.col("description").isNotNull() & (F.col("price") > 0)
    )
    agg = rows.groupBy(*COST_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return agg.filter(F.col("distinct_prices") >= 2).withColumn(
        "spread_pct", pct(F.col("max_price") - F.col("min_price"), F.col("min_price"))
    )


def purchase_duplicate_keys(purchase_lines: DataFrame) -> DataFrame:
    """Order-line keys held by more than one filtered purchase line, before deduplication."""
    rows = filtered_purchases(purchase_lines)
    raw_cols = [c for c in rows.columns if c.startswith("__raw_")]
    input_cols = [f"__raw_{c}" if f"__raw_{c}" in raw_cols else c for c in purchase_lines.columns]
    whole = F.struct(*[F.col(c) for c in input_cols])
    # Distinct whole input rows per key: a struct of every input column, NULLs equal.
    agg = rows.groupBy(*PURCHASE_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("quantity").alias("distinct_quantities"),
        F.count_distinct(whole).alias("__distinct_rows"),
    )
    return agg.filter(F.col("row_count") > 1).select(
        *PURCHASE_KEY,
        "row_count",
        "distinct_quantities",
        (F.col("row_count") - F.col("__distinct_rows")).alias("exact_repeats"),
    )


def vendor_brand_pairs(clean_purchases: DataFrame) -> DataFrame:
    """Distinct (vendor_number, brand) supply pairs."""
    return (
        clean_purchases.filter(F.col("vendor_number").isNotNull() & F.col("brand").isNotNull())
        .select("vendor_number", "brand")
        .distinct()
    )


def units_in_transit(clean_purchases: DataFrame) -> DataFrame:
    """Lines, units and money ordered but not yet received, per vendor and day with any.

    A line is on its way from its order date to the day before its receipt. Each line only
    counts up on the first and down on the last of these days; running sums over the days
    with a change give the level, which then holds until the next change. So the work grows
    with lines and days, not with lines times days.
    """
    sent = clean_purchases.filter(F.col("po_date") < F.col("receiving_date"))
    days = F.array(
        F.struct(F.col("po_date").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("receiving_date").alias("day"), F.lit(-1).alias("sign")),
    )
    changes = (
        sent.select("vendor_number", "quantity", money(F.coalesce("dollars", F.lit(0.0))).alias("amount"), F.inline(days))
        .groupBy("vendor_number", "day")
        .agg(
            F.sum("sign").alias("lines"),
            F.sum(F.col("sign") * F.col("quantity")).alias("units"),
            F.sum(F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount"))).alias("dollars"),
        )
    )
    order = Window.partitionBy("vendor_number").orderBy("day")
    levels = changes.select(
        "vendor_number",
        "day",
        F.date_sub(F.lead("day").over(order), 1).alias("until"),
        *[F.sum(c).over(order).alias(c) for c in ("lines", "units", "dollars")],
    )
    return levels.filter(F.col("lines") > 0).select(
        "vendor_number",
        F.explode(F.sequence("day", "until")).alias("day"),
        "lines",
        "units",
        F.round("dollars", 2).cast("double").alias("dollars"),
    )


# ------------------------------------------------------ SQL restatements
_CP = f"({COST_PURCHASES_SQL})"
_SPEND = sql.r("sum(cost_per_unit * quantity)", 2)

VENDOR_PERFORMANCE_SQL = f"""
SELECT vendor_name, count(DISTINCT brand) AS brands_supplied, count(DISTINCT description) AS skus_supplied,
       {_SPEND} AS total_purchase_spend,
       {sql.exact_mean(f"sum({sql.scaled('cost_per_unit', 4)})", "count(cost_per_unit)", 4, 2)} AS avg_cost_per_unit,
       {sql.exact_mean("sum(receiving_date - po_date)", "count(receiving_date - po_date)", 0, 1)} AS avg_lead_time_days,
       count(*) AS total_po_count
FROM {_CP} WHERE vendor_name IS NOT NULL GROUP BY vendor_name"""

TOP_VENDORS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_purchase_spend DESC NULLS LAST, vendor_name ASC) AS INTEGER) AS position,
       vendor_name, total_purchase_spend, avg_lead_time_days, total_po_count
FROM ({VENDOR_PERFORMANCE_SQL})
QUALIFY position <= 10"""

VENDOR_MONTHLY_SPEND_SQL = f"""
SELECT vendor_number, CAST(year(receiving_date) AS INTEGER) AS receive_year,
       CAST(month(receiving_date) AS INTEGER) AS receive_month, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, {_SPEND} AS spend, count(DISTINCT po_number) AS orders
FROM {_CP} WHERE receiving_date IS NOT NULL AND vendor_number IS NOT NULL GROUP BY 1, 2, 3"""

VENDOR_PRODUCT_SPEND_SQL = f"""
SELECT vendor_number, brand, description, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       {_SPEND} AS spend, {sql.money_mean('purchase_price', 4)} AS avg_paid_price,
       min(receiving_date) AS first_received, max(receiving_date) AS last_received
FROM {_CP} GROUP BY 1, 2, 3"""

INVOICE_PURCHASE_RECONCILIATION_SQL = f"""
WITH i AS (SELECT vendor_number, po_number, CAST(sum(quantity) AS BIGINT) AS q, {sql.r('sum(dollars)', 2)} AS d
           FROM ({CLEAN_VENDOR_INVOICES_SQL}) GROUP BY 1, 2),
     l AS (SELECT vendor_number, po_number, CAST(sum(quantity) AS BIGINT) AS q, {sql.r('sum(dollars)', 2)} AS d
           FROM ({CLEAN_PURCHASES_SQL}) GROUP BY 1, 2)
SELECT coalesce(i.vendor_number, l.vendor_number) AS vendor_number, coalesce(i.po_number, l.po_number) AS po_number,
       i.q AS invoice_quantity, i.d AS invoice_dollars, l.q AS line_quantity, l.d AS line_dollars,
       CASE WHEN l_present IS NULL THEN 'NO_LINES'
            WHEN i_present IS NULL THEN 'NO_INVOICE'
            WHEN i.q = l.q AND abs(i.d - l.d) <= 0.010001 THEN 'MATCH'
            ELSE 'MISMATCH' END AS status
FROM (SELECT *, true AS i_present FROM i) i
FULL JOIN (SELECT *, true AS l_present FROM l) l
  ON i.vendor_number = l.vendor_number AND i.po_number = l.po_number"""

VENDOR_FREIGHT_SHARE_SQL = f"""
SELECT vendor_number, count(*) AS invoice_count, {sql.r('sum(dollars)', 2)} AS total_dollars,
       {sql.r('sum(freight)', 2)} AS total_freight, {sql.pct('sum(freight)', 'sum(dollars)')} AS freight_pct
FROM ({CLEAN_VENDOR_INVOICES_SQL}) GROUP BY vendor_number"""

VENDOR_PAYMENT_DAYS_SQL = f"""
SELECT vendor_number, count(*) AS paid_invoices,
       {sql.exact_mean("sum(pay_date - invoice_date)", "count(*)", 0, 1)} AS avg_days_to_pay,
       CAST(max(pay_date - invoice_date) AS INTEGER) AS max_days_to_pay,
       {sql.exact_pct('count(*) FILTER (WHERE pay_date - invoice_date > 30)', 'count(*)')} AS late_share_pct
FROM ({CLEAN_VENDOR_INVOICES_SQL}) WHERE invoice_date IS NOT NULL AND pay_date IS NOT NULL GROUP BY vendor_number"""

VENDOR_NAME_VARIANTS_SQL = """
WITH p AS (SELECT vendor_number, vendor_name FROM purchase_lines
           UNION ALL SELECT vendor_number, vendor_name FROM vendor_invoices)
SELECT vendor_number, count(DISTINCT vendor_name) AS name_count,
       count(DISTINCT upper(trim(vendor_name))) AS trimmed_upper_count,
       list_sort(list(DISTINCT vendor_name)) AS names, count(*) AS lines
FROM p WHERE vendor_number IS NOT NULL AND vendor_name IS NOT NULL
GROUP BY vendor_number HAVING count(DISTINCT vendor_name) >= 2"""

LIST_VS_PAID_PRICE_SQL = f"""
WITH p AS (SELECT brand, description, avg(purchase_price) AS a, {sql.money_mean('purchase_price', 4)} AS ar,
                  count(*) AS lines
           FROM ({CLEAN_PURCHASES_SQL}) GROUP BY 1, 2)
SELECT l.brand, l.description, l.price AS list_price, p.ar AS avg_paid, p.lines,
       {sql.pct('l.price - p.a', 'p.a')} AS gap_pct
FROM ({CLEAN_PRICE_LIST_SQL}) l JOIN p ON l.brand = p.brand AND l.description = p.description"""

PURCHASED_NEVER_SOLD_SQL = f"""
SELECT brand, description, CAST(sum(quantity) AS BIGINT) AS units_received, {_SPEND} AS spend,
       count(DISTINCT vendor_number) AS vendors
FROM {_CP} p
WHERE brand IS NOT NULL AND description IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM retail_sales s WHERE s.brand = p.brand AND s.description = p.description)
GROUP BY 1, 2"""

PRICE_LIST_CONFLICTS_SQL = f"""
SELECT brand, description, count(*) AS rows, count(DISTINCT price) AS distinct_prices, min(price) AS min_price,
       max(price) AS max_price, {sql.pct('max(price) - min(price)', 'min(price)')} AS spread_pct
FROM price_list WHERE brand IS NOT NULL AND description IS NOT NULL AND price > 0
GROUP BY 1, 2 HAVING count(DISTINCT price) >= 2"""

PURCHASE_DUPLICATE_KEYS_SQL = f"""
WITH f AS (SELECT *, {sql.us_date('receiving_date')} AS rd FROM purchase_lines WHERE brand IS NOT NULL AND quantity > 0)
SELECT vendor_number, po_number, brand, description, rd AS receiving_date, row_count, distinct_quantities,
       row_count - distinct_rows AS exact_repeats
FROM (SELECT vendor_number, po_number, brand, description, rd, count(*) AS row_count,
             count(DISTINCT quantity) AS distinct_quantities,
             count(DISTINCT (inventory_id, store, brand, description, size, vendor_number, vendor_name, po_number,
                             po_date, receiving_date, invoice_date, pay_date, purchase_price, quantity, dollars,
                             classification)) AS distinct_rows
      FROM f GROUP BY vendor_number, po_number, brand, description, rd)
WHERE row_count > 1"""

UNITS_IN_TRANSIT_SQL = f"""
SELECT vendor_number, CAST(day AS DATE) AS day, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       {sql.r('sum(coalesce(dollars, 0)::DECIMAL(20, 6))', 2)} AS dollars
FROM (SELECT *, unnest(generate_series(po_date, receiving_date - 1, INTERVAL 1 DAY)) AS day
      FROM ({CLEAN_PURCHASES_SQL}) WHERE po_date < receiving_date)
GROUP BY ALL"""
