"""Two deliveries of one extract compared as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that ``new`` adds, drops or repeats more or less often than ``old``.

    Rows are equal if all columns are, NULLs included. ``old_copies`` and ``new_copies`` say
    how often each delivery holds a row, 0 for never. Copies are counted in the tasks that
    read them, so both deliveries take one shuffle together and a row with many copies costs
    no more than others. Both need the same columns, in any order.
    """
    counted = old.withColumns({"_old": F.lit(1), "_new": F.lit(0)}).unionByName(
        new.withColumns({"_old": F.lit(0), "_new": F.lit(1)})
    )
    copies = counted.groupBy(*old.columns).agg(F.sum("_old").alias("old_copies"), F.sum("_new").alias("new_copies"))
    return copies.filter(F.col("old_copies") != F.col("new_copies"))
