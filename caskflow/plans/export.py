"""Costed sales exported to a folder partitioned by year and month of sale.

Later jobs that filter on ``sale_year`` / ``sale_month`` read only the matching
folders (partition pruning). The write clusters rows by the partition columns
with a ``rebalance`` hint, so adaptive execution splits a month that holds a
large share of all sales into several files instead of one huge task.
Lines without a sale date land in the partition whose two values are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.functions.numeric import round_half_away

PARTITIONS = ("sale_year", "sale_month")


def write_partitioned_sales(costed: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Overwrite ``path`` with ``costed`` partitioned by sale year and month."""
    dated = costed.withColumns({"sale_year": F.year("sales_date"), "sale_month": F.month("sales_date")})
    (
        dated.hint("rebalance", *PARTITIONS)
        .write.format(fmt)
        .mode("overwrite")
        .partitionBy(*PARTITIONS)
        .save(path)
    )
    return path


def read_partitioned_sales(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def partition_summary(exported: DataFrame) -> DataFrame:
    """One row per stored partition: its row count and revenue."""
    return exported.groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("row_count"),
        round_half_away(F.sum("sales_dollars"), 2).alias("revenue"),
    ).select(
        F.col("sale_year").cast("int").alias("sale_year"),
        F.col("sale_month").cast("int").alias("sale_month"),
        "row_count",
        "revenue",
    )
