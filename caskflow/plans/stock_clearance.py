"""Loss-making products that are still on the shelves, asked of the published marts in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskflow.functions import sqltext as sql
from caskflow.operators.inventory import INVENTORY_DELTA_SQL
from caskflow.operators.marts import LOSS_MAKERS_SQL, presented
from caskflow.sources.lake import Lake, register_views

REPORT = """
SELECT l.brand, l.description, l.size, i.vendor_name, i.end_on_hand, l.total_units_sold, l.total_profit_dollars,
       CASE WHEN l.total_units_sold > 0
            THEN round(i.end_on_hand * -l.total_profit_dollars / l.total_units_sold, 2) END AS loss_ahead,
       l.recommendation
FROM loss_makers l
JOIN inventory_delta i ON l.brand = i.brand AND l.description = i.description AND l.size = i.size
WHERE i.end_on_hand > 0"""


def loss_makers_in_stock(spark: SparkSession, lake: Lake) -> DataFrame:
    """What the stock left of each loss maker will cost if it sells like the units before, worst first.

    Reads the marts ``loss_makers`` and ``inventory_delta`` from the lake's catalog database.
    """
    register_views({mart: lake.read_gold(spark, mart) for mart in ("loss_makers", "inventory_delta")})
    return presented("loss_makers_in_stock", spark.sql(REPORT))


LOSS_MAKERS_IN_STOCK_SQL = f"""
SELECT l.brand, l.description, l.size, i.vendor_name, i.end_on_hand, l.total_units_sold, l.total_profit_dollars,
       CASE WHEN l.total_units_sold > 0
            THEN {sql.r('i.end_on_hand * -l.total_profit_dollars / l.total_units_sold', 2)} END AS loss_ahead,
       l.recommendation
FROM ({LOSS_MAKERS_SQL}) l JOIN ({INVENTORY_DELTA_SQL}) i USING (brand, description, size)
WHERE i.end_on_hand > 0"""
