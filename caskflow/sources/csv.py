"""Headed comma-separated exports.

Exports are read with a declared schema: no inference pass over the file, and
the column types do not depend on what the first rows happen to hold. A field
that cannot be read as its declared type becomes NULL and the line is kept
(``PERMISSIVE`` mode), so no raw line is dropped at the door. Text is kept
exactly, surrounding spaces included: trailing spaces tell vendor spellings apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from caskflow.functions.names import normalize_name


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    sep: str = ",",
    quote: str = '"',
    escape: str = '"',
    multi_line: bool = False,
) -> DataFrame:
    """Read headed CSV text at ``path`` (file, folder or glob) with a declared schema.

    Columns are found by their header, in any order and in any spelling that snake-cases
    to the declared name; a declared column without a header is an error, and further
    columns are left out.

    ``multi_line`` allows quoted fields with line breaks, at the cost of reading
    each file in one task; leave it off for large exports.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", escape)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
    )
    declared = {f.name: f.dataType for f in schema}
    # Without type inference this reads the first line only.
    headers = [normalize_name(c) for c in reader.csv(path).columns]
    missing = sorted(set(declared) - set(headers))
    if missing:
        raise ValueError(f"{path} has no column for {missing}")
    present = StructType([StructField(h, declared.get(h, StringType())) for h in headers])
    return reader.schema(present).csv(path).select(*declared)
