"""Reading the six raw retail extracts.

Extracts are stored as ``<folder>/<name>.parquet``. Reads are lazy, so Spark
prunes columns and pushes filters into the Parquet scan of whatever query uses
them; nothing here scans data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caskflow.schemas import EXTRACTS


def extract_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one extract (``retail_sales``, ``purchase_lines``, ...) from ``folder``."""
    return spark.read.parquet(extract_path(folder, name))


@dataclass(frozen=True)
class Extracts:
    """The six raw extracts of one load, as lazy DataFrames."""

    retail_sales: DataFrame
    purchase_lines: DataFrame
    price_list: DataFrame
    stock_open: DataFrame
    stock_close: DataFrame
    vendor_invoices: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in EXTRACTS}


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    """Lazily read all six extracts from ``folder``."""
    return Extracts(**{name: read_extract(spark, folder, name) for name in EXTRACTS})
