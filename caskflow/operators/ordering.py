"""Global row numbers and running totals without a single-task sort.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one task.
Here rows are range partitioned on the ordering, numbered within each range, and
shifted by the row counts (and running sums) of the ranges before it. Only one row per
range reaches the driver. The ranges are materialised with a reliable checkpoint, so
every later use sees the same split.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StructField, StructType

from caskflow.session import checkpoint_dir

_RANGE = "_range_id"


def _as(dtype: DataType, value):
    """A Python value of the given Spark numeric type."""
    if isinstance(dtype, DecimalType):
        return Decimal(value)
    if isinstance(dtype, (LongType, IntegerType)):
        return int(value)
    return float(value)


def ordered_prefix(
    df: DataFrame,
    order: Sequence[Column],
    row_number: str | None = None,
    running_sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Add a 1-based ``row_number`` and inclusive running sums in the total order ``order``.

    ``order`` must be a total order (break ties on a key) for the result to be
    deterministic. ``running_sums`` maps an output column to the value summed.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn(_RANGE, F.spark_partition_id()).checkpoint(eager=True)
    running_sums = running_sums or {}
    sums = {f"_s{i}": value for i, value in enumerate(running_sums.values())}
    # Offsets keep the type of each running sum (an exact decimal stays exact).
    types = {k: ranged.select(F.sum(v)).schema[0].dataType for k, v in sums.items()}
    per_range = (
        ranged.groupBy(_RANGE)
        .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(k) for k, v in sums.items()])
        .collect()
    )
    offsets, rows_before, sums_before = [], 0, dict.fromkeys(sums, 0)
    for r in sorted(per_range, key=lambda r: r[_RANGE]):
        offsets.append((r[_RANGE], rows_before, *[_as(types[k], sums_before[k]) for k in sums]))
        rows_before += r["_n"]
        for k in sums:
            sums_before[k] += r[k] or 0
    schema = StructType(
        [StructField(_RANGE, IntegerType()), StructField("_rows_before", LongType())]
        + [StructField(f"{k}_before", types[k]) for k in sums]
    )
    offsets_df = df.sparkSession.createDataFrame(offsets, schema)

    frame = Window.partitionBy(_RANGE).orderBy(*order)
    cumulative = frame.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets_df), _RANGE, "left")
    if row_number:
        out = out.withColumn(row_number, (F.row_number().over(frame) + F.col("_rows_before")).cast("int"))
    for (name, value), key in zip(running_sums.items(), sums):
        out = out.withColumn(name, F.sum(value).over(cumulative) + F.col(f"{key}_before"))
    return out.drop(_RANGE, "_rows_before", *[f"{k}_before" for k in sums])


def global_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number rows 1..n in the total order ``order`` (a permutation, no ties)."""
    return ordered_prefix(df, order, row_number=name)


def global_ranks(df: DataFrame, orders: dict[str, Sequence[Column]]) -> DataFrame:
    """Several independent global row numbers (output column -> total order)."""
    for name, order in orders.items():
        df = global_rank(df, order, name)
    return df
