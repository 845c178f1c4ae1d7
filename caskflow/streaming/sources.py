"""Streaming reads of extracts, with their stored row order.

A stream source is a folder (or glob) where extract files land. Each row also
carries its file name and position in that file, which is the stored order of
the rows; jobs that keep the first or last copy of a key use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ORDER_FILE = "__source_file"
ORDER_ROW = "__source_row"


def extract_glob(folder: str, name: str) -> str:
    """A glob that matches exactly ``<folder>/<name>.parquet`` (a stream source needs a folder base)."""
    return f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream the files at ``path`` with a declared schema, adding their stored order columns."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(path)
    return df.select(
        "*",
        F.col("_metadata.file_name").alias(ORDER_FILE),
        F.col("_metadata.row_index").alias(ORDER_ROW),
    )


def stored_order(ascending: bool = True) -> list:
    cols = [F.col(ORDER_FILE), F.col(ORDER_ROW)]
    return [c.asc() if ascending else c.desc() for c in cols]


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(ORDER_FILE, ORDER_ROW)
