"""Stock movement between the opening and closing snapshots.

Snapshots are reduced to one row per product (or store and product) before they
are paired, so the outer joins only ever see aggregated rows. Keys compare with
plain equality: a NULL in any key column never matches, so such a product
shows up as separate opening-only and closing-only rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.functions import sqltext as sql
from caskflow.functions.numeric import exact_pct, ratio, round_half_away
from caskflow.operators.cleaning import CLEAN_CLOSING_STOCK_SQL, CLEAN_OPENING_STOCK_SQL, CLEAN_PURCHASES_SQL
from caskflow.operators.costing import COSTED_SALES_SQL
from caskflow.schemas import COST_KEY, PRODUCT

OVERSTOCK_RATIO = 1.2
STORE_PRODUCT = ("store", *PRODUCT)


def stock_status(beg: Column, end: Column, overstock_ratio: float = OVERSTOCK_RATIO) -> Column:
    """DEPLETED when stock ran out, OVERSTOCKED when it grew past the ratio, else STABLE."""
    return (
        F.when((end == 0) & (beg > 0), F.lit("DEPLETED"))
        .when(end > F.lit(overstock_ratio) * beg, F.lit("OVERSTOCKED"))
        .otherwise(F.lit("STABLE"))
    )


def _pair(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on equal keys (NULL never matches), keys coalesced; other columns kept."""
    lk = [f"__l_{k}" for k in keys]
    rk = [f"__r_{k}" for k in keys]
    lhs = left.select(*[F.col(k).alias(a) for k, a in zip(keys, lk)], *[c for c in left.columns if c not in keys])
    rhs = right.select(*[F.col(k).alias(a) for k, a in zip(keys, rk)], *[c for c in right.columns if c not in keys])
    cond = None
    for a, b in zip(lk, rk):
        eq = F.col(a) == F.col(b)
        cond = eq if cond is None else cond & eq
    joined = lhs.join(rhs, cond, "full")
    hidden = set(lk) | set(rk)
    return joined.select(
        *[F.coalesce(F.col(a), F.col(b)).alias(k) for k, a, b in zip(keys, lk, rk)],
        *[c for c in joined.columns if c not in hidden],
    )


def primary_vendor(clean_purchases: DataFrame) -> DataFrame:
    """One vendor name per (brand, description): the smallest by code point, and how many there are."""
    return (
        clean_purchases.filter(F.col("vendor_name").isNotNull())
        .groupBy(*COST_KEY)
        .agg(F.min("vendor_name").alias("vendor_name"), F.countDistinct("vendor_name").alias("vendor_count"))
    )


def inventory_delta(
    opening: DataFrame,
    closing: DataFrame,
    clean_purchases: DataFrame,
    overstock_ratio: float = OVERSTOCK_RATIO,
) -> DataFrame:
    """Opening against closing stock per product, with value change, vendor and stock status."""

    def snapshot(df: DataFrame, qty: str, price: str) -> DataFrame:
        return (
            df.filter(F.col("on_hand").isNotNull())
            .groupBy(*PRODUCT)
            .agg(F.sum("on_hand").alias(qty), F.avg("price").alias(price))
        )

    paired = _pair(snapshot(opening, "beg_qty", "beg_price"), snapshot(closing, "end_qty", "end_price"), PRODUCT)
    vendors = primary_vendor(clean_purchases).select(*COST_KEY, F.col("vendor_name").alias("__vendor"))
    labelled = paired.join(vendors, list(COST_KEY), "left")
    beg = F.coalesce(F.col("beg_qty"), F.lit(0))
    end = F.coalesce(F.col("end_qty"), F.lit(0))
    value_change = end * F.coalesce(F.col("end_price"), F.lit(0.0)) - beg * F.coalesce(
        F.col("beg_price"), F.lit(0.0)
    )
    out = labelled.select(
        *PRODUCT,
        F.coalesce(F.col("__vendor"), F.lit("Unknown")).alias("vendor_name"),
        beg.alias("beg_on_hand"),
        end.alias("end_on_hand"),
        (end - beg).alias("inventory_change"),
        round_half_away(value_change, 2).alias("inventory_value_change"),
    )
    return out.filter((F.col("beg_on_hand") > 0) | (F.col("end_on_hand") > 0)).withColumn(
        "stock_status", stock_status(F.col("beg_on_hand"), F.col("end_on_hand"), overstock_ratio)
    )


def _complete(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def store_inventory_delta(
    opening: DataFrame, closing: DataFrame, overstock_ratio: float = OVERSTOCK_RATIO
) -> DataFrame:
    """Opening against closing units per store and product, with the stock status rule."""

    def snapshot(df: DataFrame, qty: str) -> DataFrame:
        return (
            _complete(df.filter(F.col("on_hand").isNotNull()), STORE_PRODUCT)
            .groupBy(*STORE_PRODUCT)
            .agg(F.sum("on_hand").alias(qty))
        )

    paired = _pair(snapshot(opening, "beg_qty"), snapshot(closing, "end_qty"), STORE_PRODUCT)
    beg = F.coalesce(F.col("beg_qty"), F.lit(0))
    end = F.coalesce(F.col("end_qty"), F.lit(0))
    out = paired.select(
        *STORE_PRODUCT,
        beg.alias("beg_on_hand"),
        end.alias("end_on_hand"),
        (end - beg).alias("inventory_change"),
    ).filter((F.col("beg_on_hand") > 0) | (F.col("end_on_hand") > 0))
    return out.withColumn("stock_status", stock_status(F.col("beg_on_hand"), F.col("end_on_hand"), overstock_ratio))


def store_stock_valuation(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Opening and closing product rows, units and value per store."""

    def snapshot(df: DataFrame, tag: str) -> DataFrame:
        return (
            df.filter(F.col("on_hand").isNotNull())
            .groupBy("store")
            .agg(
                F.count(F.lit(1)).alias(f"{tag}_products"),
                F.sum("on_hand").alias(f"{tag}_units"),
                F.sum(F.col("on_hand") * F.col("price")).alias(f"{tag}_raw_value"),
            )
        )

    paired = _pair(snapshot(opening, "open"), snapshot(closing, "close"), ("store",))
    valued = paired.select(
        "store",
        F.coalesce(F.col("open_products"), F.lit(0)).cast("long").alias("open_products"),
        F.coalesce(F.col("close_products"), F.lit(0)).cast("long").alias("close_products"),
        "open_units",
        "close_units",
        round_half_away(F.col("open_raw_value"), 2).alias("open_value"),
        round_half_away(F.col("close_raw_value"), 2).alias("close_value"),
    )
    change = F.coalesce(F.col("close_value"), F.lit(0.0)) - F.coalesce(F.col("open_value"), F.lit(0.0))
    return valued.withColumn("value_change", round_half_away(change, 2))


def inventory_turnover(costed: DataFrame, opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Per product: cost of goods sold over the mean of opening and closing stock value."""
    cogs = (
        _complete(costed, PRODUCT)
        .groupBy(*PRODUCT)
        .agg(F.sum(F.col("cost_per_unit") * F.col("sales_quantity")).alias("cogs_raw"))
    )

    def value(df: DataFrame, name: str) -> DataFrame:
        return (
            _complete(df.filter(F.col("on_hand").isNotNull()), PRODUCT)
            .groupBy(*PRODUCT)
            .agg(F.sum(F.col("on_hand") * F.col("price")).alias(name))
        )

    stock = _pair(value(opening, "open_raw"), value(closing, "close_raw"), PRODUCT)
    both = _pair(cogs, stock, PRODUCT)
    valued = both.select(
        *PRODUCT,
        round_half_away(F.coalesce(F.col("cogs_raw"), F.lit(0.0)), 2).alias("cogs"),
        round_half_away(F.coalesce(F.col("open_raw"), F.lit(0.0)), 2).alias("opening_value"),
        round_half_away(F.coalesce(F.col("close_raw"), F.lit(0.0)), 2).alias("closing_value"),
    )
    mean_stock = (F.col("opening_value") + F.col("closing_value")) / F.lit(2.0)
    return valued.withColumn("turnover", round_half_away(ratio(F.col("cogs"), mean_stock), 2))


def sell_through_rate(sales: DataFrame, opening: DataFrame, clean_purchases: DataFrame) -> DataFrame:
    """Per product: units sold as a share of opening stock plus units received."""
    sold = _complete(sales, PRODUCT).groupBy(*PRODUCT).agg(F.sum("sales_quantity").alias("s"))
    opened = (
        _complete(opening.filter(F.col("on_hand").isNotNull()), PRODUCT)
        .groupBy(*PRODUCT)
        .agg(F.sum("on_hand").alias("o"))
    )
    received = _complete(clean_purchases, PRODUCT).groupBy(*PRODUCT).agg(F.sum("quantity").alias("r"))
    merged = _pair(_pair(sold, opened, PRODUCT), received, PRODUCT)
    s = F.coalesce(F.col("s"), F.lit(0)).cast("long")
    o = F.coalesce(F.col("o"), F.lit(0)).cast("long")
    r = F.coalesce(F.col("r"), F.lit(0)).cast("long")
    out = merged.select(
        *PRODUCT, s.alias("units_sold"), o.alias("opening_units"), r.alias("units_received"), (o + r).alias("available")
    )
    rate = F.when(F.col("available") > 0, exact_pct(F.col("units_sold"), F.col("available")))
    return out.withColumn("sell_through_pct", rate)


def days_of_supply(sales: DataFrame, closing: DataFrame) -> DataFrame:
    """Per store and product in stock at year end: days the stock lasts at the mean daily sales rate."""
    end = (
        _complete(closing.filter(F.col("on_hand").isNotNull()), STORE_PRODUCT)
        .groupBy(*STORE_PRODUCT)
        .agg(F.sum("on_hand").alias("end_on_hand"))
        .filter(F.col("end_on_hand") > 0)
    )
    dated = sales.filter(F.col("sales_date").isNotNull())
    sold = _complete(dated, STORE_PRODUCT).groupBy(*STORE_PRODUCT).agg(F.sum("sales_quantity").alias("units_sold"))
    # The number of selling days is one scalar; it is computed first and inlined.
    days = dated.agg(F.countDistinct("sales_date")).first()[0] or 0
    joined = end.join(sold, list(STORE_PRODUCT), "left")
    rate = ratio(F.col("units_sold"), F.lit(days))
    supply = F.when(F.col("units_sold") > 0, round_half_away(ratio(F.col("end_on_hand"), rate), 1))
    return joined.select(*STORE_PRODUCT, "end_on_hand", F.col("units_sold").cast("long").alias("units_sold"), supply.alias("days_of_supply"))


def dead_stock(sales: DataFrame, closing: DataFrame) -> DataFrame:
    """Year-end stock of products a store never sold during the year."""
    stocked = _complete(closing.filter(F.col("on_hand") > 0), STORE_PRODUCT)
    # One row per product sold: a product with very many lines would otherwise fill one task.
    sold = _complete(sales.filter(F.col("sales_quantity") > 0), STORE_PRODUCT).select(*STORE_PRODUCT).distinct()
    unsold = stocked.join(sold, list(STORE_PRODUCT), "left_anti")
    return unsold.groupBy(*STORE_PRODUCT).agg(
        F.sum("on_hand").alias("end_on_hand"),
        round_half_away(F.sum(F.col("on_hand") * F.col("price")), 2).alias("stock_value"),
    )


def new_and_dropped_products(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Per store, products counted only at year end (NEW) or only at the start (DROPPED)."""

    def snapshot(df: DataFrame, qty: str) -> DataFrame:
        return (
            _complete(df.filter(F.col("on_hand") > 0), STORE_PRODUCT)
            .groupBy(*STORE_PRODUCT)
            .agg(F.sum("on_hand").alias(qty))
        )

    paired = _pair(snapshot(opening, "o"), snapshot(closing, "c"), STORE_PRODUCT)
    one_sided = paired.filter(F.col("o").isNull() | F.col("c").isNull())
    return one_sided.select(
        *STORE_PRODUCT,
        F.when(F.col("o").isNull(), F.lit("NEW")).otherwise(F.lit("DROPPED")).alias("change"),
        F.coalesce(F.col("c"), F.col("o")).alias("on_hand"),
    )


# ------------------------------------------------------ SQL restatements
_OPEN = f"({CLEAN_OPENING_STOCK_SQL})"
_CLOSE = f"({CLEAN_CLOSING_STOCK_SQL})"
_STATUS = (
    "CASE WHEN end_on_hand = 0 AND beg_on_hand > 0 THEN 'DEPLETED' "
    f"WHEN end_on_hand > {OVERSTOCK_RATIO} * beg_on_hand THEN 'OVERSTOCKED' ELSE 'STABLE' END"
)

PRODUCT_PRIMARY_VENDOR_SQL = f"""
SELECT brand, description, min(vendor_name) AS vendor_name, count(DISTINCT vendor_name) AS vendor_count
FROM ({CLEAN_PURCHASES_SQL}) WHERE vendor_name IS NOT NULL GROUP BY brand, description"""

INVENTORY_DELTA_SQL = f"""
WITH o AS (SELECT brand, description, size, sum(on_hand) AS q, avg(price) AS p
           FROM {_OPEN} WHERE on_hand IS NOT NULL GROUP BY 1, 2, 3),
     c AS (SELECT brand, description, size, sum(on_hand) AS q, avg(price) AS p
           FROM {_CLOSE} WHERE on_hand IS NOT NULL GROUP BY 1, 2, 3),
     v AS (SELECT brand, description, min(vendor_name) AS vendor_name
           FROM ({CLEAN_PURCHASES_SQL}) WHERE vendor_name IS NOT NULL GROUP BY 1, 2),
     j AS (SELECT coalesce(o.brand, c.brand) AS brand, coalesce(o.description, c.description) AS description,
                  coalesce(o.size, c.size) AS size, CAST(coalesce(o.q, 0) AS BIGINT) AS beg_on_hand,
                  CAST(coalesce(c.q, 0) AS BIGINT) AS end_on_hand, coalesce(o.p, 0) AS bp, coalesce(c.p, 0) AS ep
           FROM o FULL JOIN c ON o.brand = c.brand AND o.description = c.description AND o.size = c.size)
SELECT j.brand, j.description, j.size, coalesce(v.vendor_name, 'Unknown') AS vendor_name, beg_on_hand, end_on_hand,
       end_on_hand - beg_on_hand AS inventory_change, {sql.r('end_on_hand * ep - beg_on_hand * bp', 2)} AS inventory_value_change,
       {_STATUS} AS stock_status
FROM j LEFT JOIN v ON j.brand = v.brand AND j.description = v.description
WHERE beg_on_hand > 0 OR end_on_hand > 0"""

STORE_INVENTORY_DELTA_SQL = f"""
WITH o AS (SELECT store, brand, description, size, sum(on_hand) AS q FROM {_OPEN}
           WHERE on_hand IS NOT NULL AND store IS NOT NULL AND brand IS NOT NULL AND description IS NOT NULL
             AND size IS NOT NULL GROUP BY 1, 2, 3, 4),
     c AS (SELECT store, brand, description, size, sum(on_hand) AS q FROM {_CLOSE}
           WHERE on_hand IS NOT NULL AND store IS NOT NULL AND brand IS NOT NULL AND description IS NOT NULL
             AND size IS NOT NULL GROUP BY 1, 2, 3, 4),
     j AS (SELECT coalesce(o.store, c.store) AS store, coalesce(o.brand, c.brand) AS brand,
                  coalesce(o.description, c.description) AS description, coalesce(o.size, c.size) AS size,
                  CAST(coalesce(o.q, 0) AS BIGINT) AS beg_on_hand, CAST(coalesce(c.q, 0) AS BIGINT) AS end_on_hand
           FROM o FULL JOIN c USING (store, brand, description, size))
SELECT store, brand, description, size, beg_on_hand, end_on_hand, end_on_hand - beg_on_hand AS inventory_change,
       {_STATUS} AS stock_status
FROM j WHERE beg_on_hand > 0 OR end_on_hand > 0"""

STORE_STOCK_VALUATION_SQL = f"""
WITH o AS (SELECT store, count(*) AS n, sum(on_hand) AS u, sum(on_hand * price) AS v
           FROM {_OPEN} WHERE on_hand IS NOT NULL GROUP BY store),
     c AS (SELECT store, count(*) AS n, sum(on_hand) AS u, sum(on_hand * price) AS v
           FROM {_CLOSE} WHERE on_hand IS NOT NULL GROUP BY store)
SELECT coalesce(o.store, c.store) AS store, coalesce(o.n, 0) AS open_products, coalesce(c.n, 0) AS close_products,
       CAST(o.u AS BIGINT) AS open_units, CAST(c.u AS BIGINT) AS close_units,
       {sql.r('o.v', 2)} AS open_value, {sql.r('c.v', 2)} AS close_value,
       {sql.r(f"coalesce({sql.r('c.v', 2)}, 0) - coalesce({sql.r('o.v', 2)}, 0)", 2)} AS value_change
FROM o FULL JOIN c ON o.store = c.store"""

INVENTORY_TURNOVER_SQL = f"""
WITH s AS (SELECT brand, description, size, sum(cost_per_unit * sales_quantity) AS cogs
           FROM ({COSTED_SALES_SQL}) WHERE brand IS NOT NULL AND description IS NOT NULL AND size IS NOT NULL
           GROUP BY 1, 2, 3),
     o AS (SELECT brand, description, size, sum(on_hand * price) AS v FROM {_OPEN}
           WHERE on_hand IS NOT NULL AND brand IS NOT NULL AND description IS NOT NULL AND size IS NOT NULL
           GROUP BY 1, 2, 3),
     c AS (SELECT brand, description, size, sum(on_hand * price) AS v FROM {_CLOSE}
           WHERE on_hand IS NOT NULL AND brand IS NOT NULL AND description IS NOT NULL AND size IS NOT NULL
           GROUP BY 1, 2, 3),
     k AS (SELECT brand, description, size FROM s UNION SELECT brand, description, size FROM o
           UNION SELECT brand, description, size FROM c),
     m AS (SELECT k.brand, k.description, k.size, {sql.r('coalesce(s.cogs, 0)', 2)} AS cogs,
                  {sql.r('coalesce(o.v, 0)', 2)} AS opening_value, {sql.r('coalesce(c.v, 0)', 2)} AS closing_value
           FROM k LEFT JOIN s USING (brand, description, size) LEFT JOIN o USING (brand, description, size)
           LEFT JOIN c USING (brand, description, size))
SELECT *, CASE WHEN (opening_value + closing_value) / 2 <> 0
               THEN {sql.r('cogs / ((opening_value + closing_value) / 2)', 2)} END AS turnover
FROM m"""

SELL_THROUGH_RATE_SQL = f"""
WITH s AS (SELECT brand, description, size, sum(sales_quantity) AS q FROM retail_sales
           WHERE brand IS NOT NULL AND description IS NOT NULL AND size IS NOT NULL GROUP BY 1, 2, 3),
     o AS (SELECT brand, description, size, sum(on_hand) AS q FROM {_OPEN}
           WHERE on_hand IS NOT NULL AND brand IS NOT NULL AND description IS NOT NULL AND size IS NOT NULL
           GROUP BY 1, 2, 3),
     p AS (SELECT brand, description, size, sum(quantity) AS q FROM ({CLEAN_PURCHASES_SQL})
           WHERE brand IS NOT NULL AND description IS NOT NULL AND size IS NOT NULL GROUP BY 1, 2, 3),
     k AS (SELECT brand, description, size FROM s UNION SELECT brand, description, size FROM o
           UNION SELECT brand, description, size FROM p),
     m AS (SELECT k.brand, k.description, k.size, CAST(coalesce(s.q, 0) AS BIGINT) AS units_sold,
                  CAST(coalesce(o.q, 0) AS BIGINT) AS opening_units, CAST(coalesce(p.q, 0) AS BIGINT) AS units_received
           FROM k LEFT JOIN s USING (brand, description, size) LEFT JOIN o USING (brand, description, size)
           LEFT JOIN p USING (brand, description, size))
SELECT *, opening_units + units_received AS available,
       CASE WHEN opening_units + units_received > 0
            THEN {sql.exact_pct('units_sold', 'opening_units + units_received')} END AS sell_through_pct
FROM m"""

DAYS_OF_SUPPLY_SQL = f"""
WITH e AS (SELECT store, brand, description, size, sum(on_hand) AS end_on_hand FROM {_CLOSE}
           WHERE on_hand IS NOT NULL AND store IS NOT NULL AND brand IS NOT NULL AND description IS NOT NULL
             AND size IS NOT NULL GROUP BY 1, 2, 3, 4),
     s AS (SELECT store, brand, description, size, sum(sales_quantity) AS units_sold FROM retail_sales
           WHERE sales_date IS NOT NULL GROUP BY 1, 2, 3, 4),
     d AS (SELECT count(DISTINCT sales_date) AS days FROM retail_sales WHERE sales_date IS NOT NULL)
SELECT e.store, e.brand, e.description, e.size, CAST(e.end_on_hand AS BIGINT) AS end_on_hand,
       CAST(s.units_sold AS BIGINT) AS units_sold,
       CASE WHEN s.units_sold > 0 THEN {sql.r('e.end_on_hand / (s.units_sold / d.days)', 1)} END AS days_of_supply
FROM e LEFT JOIN s USING (store, brand, description, size), d
WHERE e.end_on_hand > 0"""

DEAD_STOCK_SQL = f"""
SELECT c.store, c.brand, c.description, c.size, CAST(sum(c.on_hand) AS BIGINT) AS end_on_hand,
       {sql.r('sum(c.on_hand * c.price)', 2)} AS stock_value
FROM {_CLOSE} c
WHERE c.on_hand > 0 AND c.store IS NOT NULL AND c.brand IS NOT NULL AND c.description IS NOT NULL
  AND c.size IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM retail_sales s WHERE s.store = c.store AND s.brand = c.brand
                  AND s.description = c.description AND s.size = c.size AND s.sales_quantity > 0)
GROUP BY 1, 2, 3, 4"""

NEW_AND_DROPPED_PRODUCTS_SQL = f"""
WITH o AS (SELECT store, brand, description, size, sum(on_hand) AS q FROM {_OPEN}
           WHERE on_hand > 0 AND store IS NOT NULL AND brand IS NOT NULL AND description IS NOT NULL
             AND size IS NOT NULL GROUP BY 1, 2, 3, 4),
     c AS (SELECT store, brand, description, size, sum(on_hand) AS q FROM {_CLOSE}
           WHERE on_hand > 0 AND store IS NOT NULL AND brand IS NOT NULL AND description IS NOT NULL
             AND size IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT coalesce(o.store, c.store) AS store, coalesce(o.brand, c.brand) AS brand,
       coalesce(o.description, c.description) AS description, coalesce(o.size, c.size) AS size,
       CASE WHEN o.q IS NULL THEN 'NEW' ELSE 'DROPPED' END AS change, CAST(coalesce(c.q, o.q) AS BIGINT) AS on_hand
FROM o FULL JOIN c USING (store, brand, description, size)
WHERE o.q IS NULL OR c.q IS NULL"""
