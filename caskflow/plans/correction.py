"""Published sales whose months can be replaced one at a time.

Sale lines are stored in a table partitioned by month of sale, and next to it the sums per
product of each month. A corrected extract replaces the partitions of its month in both
tables (dynamic partition overwrite), so no other month is read, costed or written again.
The product profitability mart is then republished from the sums.

Each step can be repeated: after a stop, loading the same correction again gives the same
tables. Lines without a sale date lie in a partition of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.operators import costing, marts
from caskflow.plans.incremental import STATE_MEASURES
from caskflow.schemas import PRODUCT_CLASS

MONTH = "sale_month"


def _month(date: str) -> Column:
    """Year and month as one number, such as 202506."""
    return F.year(date) * 100 + F.month(date)


class MonthlySales:
    """Sale lines by month, their sums per product, and the mart published from these."""

    def __init__(self, spark: SparkSession, root: str, lookup: DataFrame):
        self.spark, self.root, self.lookup = spark, root.rstrip("/"), lookup

    def _replace(self, df: DataFrame, table: str, how: str) -> None:
        """Overwrite the whole table (``static``) or only the months that ``df`` holds (``dynamic``)."""
        writer = df.hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH)
        writer.option("partitionOverwriteMode", how).parquet(f"{self.root}/{table}")

    def _store(self, sales: DataFrame, how: str) -> None:
        self._replace(sales.withColumn(MONTH, _month("sales_date")), "sales", how)
        facts = marts.sales_facts(costing.costed_sales(sales, self.lookup))
        dated = facts.withColumn(MONTH, F.col("sale_year") * 100 + F.col("sale_month"))
        sums = dated.groupBy(MONTH, *PRODUCT_CLASS).agg(*[F.sum(m).alias(m) for m in STATE_MEASURES])
        self._replace(sums, "product_sums", how)
        mart = marts.product_profitability(self.spark.read.parquet(f"{self.root}/product_sums"))
        mart.hint("rebalance").write.mode("overwrite").parquet(f"{self.root}/product_profitability")

    def load(self, sales: DataFrame) -> None:
        """Replace everything by ``sales`` and publish the mart."""
        self._store(sales, "static")

    def correct(self, year: int, month: int, extract: DataFrame) -> None:
        """Put ``extract`` in place of all stored lines of one month, and republish the mart.

        An extract that is empty or holds lines of other months is refused before anything
        changes: it is more likely to be a broken delivery than a month without sales.
        """
        first = dt.date(year, month, 1)
        inside = F.coalesce(F.trunc("sales_date", "month") == F.lit(first), F.lit(False))
        seen = extract.agg(F.count_if(inside).alias("inside"), F.count_if(~inside).alias("outside")).first()
        if not seen["inside"] or seen["outside"]:
            raise ValueError(f"correction of {first:%Y-%m}: {seen['inside']} lines of it, {seen['outside']} others")
        self._store(extract, "dynamic")

    def sales(self) -> DataFrame:
        """All stored sale lines."""
        return self.spark.read.parquet(f"{self.root}/sales").drop(MONTH)

    def mart(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/product_profitability")
