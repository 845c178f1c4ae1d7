"""Stock planning: how fast products sell, when to reorder them, what is missing, and what the stock cost.

Products compare by exact text; rows with a null in a key column are left out. Each
source is summed per key before it is joined, so a product or store with very many
lines costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions.numeric import ratio
from caskflow.operators.cleaning import CLEAN_CLOSING_STOCK_SQL, CLEAN_OPENING_STOCK_SQL, CLEAN_PURCHASES_SQL
from caskflow.operators.inventory import STORE_PRODUCT
from caskflow.schemas import COST_KEY, PRODUCT

YEAR_START, YEAR_END = "2025-01-01", "2025-12-31"
_PRICE = "decimal(18,4)"


def _units(df: DataFrame, keys: tuple[str, ...], quantity: str, out: str) -> DataFrame:
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.sum(F.coalesce(quantity, F.lit(0))).alias(out))


def sales_velocity_by_store(sales: DataFrame) -> DataFrame:
    """Units sold per selling day of the store, per store and product.

    A selling day is a date on which the store sold anything; returns subtract units.
    """
    dated = sales.filter("store is not null and sales_date is not null")
    days = (
        dated.filter("sales_quantity > 0").select("store", "sales_date").distinct()
        .groupBy("store").agg(F.count(F.lit(1)).alias("selling_days"))
    )
    sold = _units(dated, STORE_PRODUCT, "sales_quantity", "units_sold").join(days, "store", "left")
    return sold.select(
        *STORE_PRODUCT,
        "units_sold",
        F.coalesce("selling_days", F.lit(0)).alias("selling_days"),
        ratio(F.col("units_sold"), F.col("selling_days")).alias("units_per_day"),
    )


def reorder_points(sales: DataFrame, clean_purchases: DataFrame, closing: DataFrame) -> DataFrame:
    """Products a store should reorder, as the stock left will not outlast the usual delivery time."""
    stock = _units(closing.filter("on_hand is not null"), STORE_PRODUCT, "on_hand", "on_hand")
    pace = sales_velocity_by_store(sales).filter("units_sold > 0").select(*STORE_PRODUCT, "units_per_day")
    lead = clean_purchases.groupBy(*COST_KEY).agg(
        F.avg(F.date_diff("receiving_date", "po_date")).alias("lead_time_days")
    )
    point = F.col("units_per_day") * F.col("lead_time_days")
    return (
        stock.join(pace, list(STORE_PRODUCT))
        .join(lead, list(COST_KEY), "left")
        .select(
            *STORE_PRODUCT,
            "on_hand",
            "units_per_day",
            "lead_time_days",
            point.alias("reorder_point"),
            (F.col("on_hand") <= point).alias("reorder_now"),
        )
    )


def inventory_shrinkage(
    sales: DataFrame, clean_purchases: DataFrame, opening: DataFrame, closing: DataFrame
) -> DataFrame:
    """Units that should be in stock at year end against units counted, per store and product."""
    in_year = F.coalesce(F.col("receiving_date").between(YEAR_START, YEAR_END), F.lit(True))
    sources = {
        "opening_units": (opening, "on_hand"),
        "received_units": (clean_purchases.filter(in_year), "quantity"),
        "sold_units": (sales, "sales_quantity"),
        "counted_units": (closing, "on_hand"),
    }
    parts = None
    for name, (df, quantity) in sources.items():
        part = _units(df, STORE_PRODUCT, quantity, "units").select(
            *STORE_PRODUCT, *[(F.col("units") if other == name else F.lit(0)).cast("long").alias(other) for other in sources]
        )
        parts = part if parts is None else parts.unionByName(part)
    totals = parts.groupBy(*STORE_PRODUCT).agg(*[F.sum(name).alias(name) for name in sources])
    expected = F.col("opening_units") + F.col("received_units") - F.col("sold_units")
    return totals.select(
        *STORE_PRODUCT,
        "opening_units",
        "received_units",
        "sold_units",
        expected.alias("expected_units"),
        "counted_units",
        (expected - F.col("counted_units")).alias("missing_units"),
    )


def fifo_stock_valuation(clean_purchases: DataFrame, closing: DataFrame) -> DataFrame:
    """Year-end stock valued at the prices of the units received last, as the oldest are sold first."""
    stock = _units(closing.filter("on_hand > 0"), PRODUCT, "on_hand", "end_units")
    usable = clean_purchases.filter(F.col("purchase_price").isNotNull() & (F.col("receiving_date") <= YEAR_END))
    # Receipts of one day at one price are one step, which bounds the steps of a product.
    receipts = usable.groupBy(*PRODUCT, "receiving_date", "purchase_price").agg(F.sum("quantity").alias("units"))
    newest = Window.partitionBy(*PRODUCT).orderBy(F.desc("receiving_date"), F.desc("purchase_price"))
    earlier = F.coalesce(F.sum("units").over(newest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = F.greatest(F.lit(0), F.least(F.col("units"), F.col("end_units") - F.col("before")))
    used = receipts.withColumn("before", earlier).join(stock, list(PRODUCT)).withColumn("taken", taken).filter("taken > 0")
    value = used.groupBy(*PRODUCT).agg(
        F.sum("taken").alias("covered_units"),
        F.sum(F.col("taken") * F.col("purchase_price").cast(_PRICE)).alias("value"),
        F.min("receiving_date").alias("oldest_receipt"),
    )
    covered = F.coalesce("covered_units", F.lit(0))
    return stock.join(value, list(PRODUCT), "left").select(
        *PRODUCT,
        "end_units",
        covered.alias("covered_units"),
        (F.col("end_units") - covered).alias("uncovered_units"),
        F.coalesce(F.round("value", 2).cast("double"), F.lit(0.0)).alias("fifo_value"),
        "oldest_receipt",
    )


# ------------------------------------------------------ SQL restatements
_SP = "store, brand, description, size"
_KEYED = "store IS NOT NULL AND brand IS NOT NULL AND description IS NOT NULL AND size IS NOT NULL"

SALES_VELOCITY_BY_STORE_SQL = f"""
WITH d AS (SELECT store, count(DISTINCT sales_date) AS n FROM retail_sales WHERE sales_quantity > 0 GROUP BY store),
     s AS (SELECT {_SP}, sum(coalesce(sales_quantity, 0))::BIGINT AS units_sold
           FROM retail_sales WHERE sales_date IS NOT NULL AND {_KEYED} GROUP BY ALL)
SELECT {_SP}, units_sold, coalesce(n, 0) AS selling_days, units_sold / nullif(n, 0)::DOUBLE AS units_per_day
FROM s LEFT JOIN d USING (store)"""

REORDER_POINTS_SQL = f"""
WITH v AS ({SALES_VELOCITY_BY_STORE_SQL}),
     c AS (SELECT {_SP}, sum(on_hand)::BIGINT AS on_hand FROM ({CLEAN_CLOSING_STOCK_SQL})
           WHERE on_hand IS NOT NULL AND {_KEYED} GROUP BY ALL),
     l AS (SELECT brand, description, avg(receiving_date - po_date) AS lead_time_days
           FROM ({CLEAN_PURCHASES_SQL}) GROUP BY ALL)
SELECT {_SP}, on_hand, units_per_day, lead_time_days, units_per_day * lead_time_days AS reorder_point,
       on_hand <= units_per_day * lead_time_days AS reorder_now
FROM c JOIN v USING ({_SP}) LEFT JOIN l USING (brand, description) WHERE units_sold > 0"""

INVENTORY_SHRINKAGE_SQL = f"""
WITH u AS (SELECT {_SP}, on_hand AS o, 0 AS r, 0 AS s, 0 AS c FROM ({CLEAN_OPENING_STOCK_SQL})
           UNION ALL SELECT {_SP}, 0, quantity, 0, 0 FROM ({CLEAN_PURCHASES_SQL})
                     WHERE coalesce(receiving_date BETWEEN '{YEAR_START}' AND '{YEAR_END}', true)
           UNION ALL SELECT {_SP}, 0, 0, sales_quantity, 0 FROM retail_sales
           UNION ALL SELECT {_SP}, 0, 0, 0, on_hand FROM ({CLEAN_CLOSING_STOCK_SQL})),
     t AS (SELECT {_SP}, coalesce(sum(o), 0)::BIGINT AS o, coalesce(sum(r), 0)::BIGINT AS r,
                  coalesce(sum(s), 0)::BIGINT AS s, coalesce(sum(c), 0)::BIGINT AS c
           FROM u WHERE {_KEYED} GROUP BY {_SP})
SELECT {_SP}, o AS opening_units, r AS received_units, s AS sold_units, o + r - s AS expected_units,
       c AS counted_units, o + r - s - c AS missing_units FROM t"""

FIFO_STOCK_VALUATION_SQL = f"""
WITH e AS (SELECT brand, description, size, sum(on_hand)::BIGINT AS end_units FROM ({CLEAN_CLOSING_STOCK_SQL})
           WHERE on_hand > 0 AND brand IS NOT NULL AND description IS NOT NULL AND size IS NOT NULL GROUP BY ALL),
     p AS (SELECT brand, description, size, receiving_date, purchase_price, quantity,
                  sum(quantity) OVER (PARTITION BY brand, description, size
                                      ORDER BY receiving_date DESC, purchase_price DESC, po_number, vendor_number, quantity
                                      ROWS UNBOUNDED PRECEDING) - quantity AS earlier
           FROM ({CLEAN_PURCHASES_SQL}) WHERE purchase_price IS NOT NULL AND receiving_date <= '{YEAR_END}'),
     t AS (SELECT e.*, receiving_date, purchase_price, greatest(0, least(quantity, end_units - earlier)) AS taken
           FROM e JOIN p USING (brand, description, size)),
     v AS (SELECT brand, description, size, sum(taken)::BIGINT AS covered,
                  sum(taken * purchase_price::DECIMAL(18,4)) AS value, min(receiving_date) AS oldest
           FROM t WHERE taken > 0 GROUP BY ALL)
SELECT brand, description, size, end_units, coalesce(covered, 0) AS covered_units,
       end_units - coalesce(covered, 0) AS uncovered_units, coalesce(round(value, 2), 0)::DOUBLE AS fifo_value,
       oldest AS oldest_receipt
FROM e LEFT JOIN v USING (brand, description, size)"""
