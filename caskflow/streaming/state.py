"""Tables fed by micro-batches, safe to replay and cheap to append to.

``MicroBatchLog`` keeps one folder per micro-batch (``batch=<id>``) and the id of the
last one recorded; batches arrive in order. Writing batch ``k`` overwrites its own
folder and then records ``k``; a replayed batch (after a restart) finds ``k`` recorded
and writes nothing, and one that stopped before recording simply rewrites its folder.
Readers only see recorded batches. A write costs the size of the batch, never of the
table or of the batches before.

Tables are read from the log: the latest row per key (upserts, running totals
emitted in update mode) or the sum of per-batch deltas (additive measures).
With a table format that supports MERGE, the same reads become MERGE statements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch"


class MicroBatchLog:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root.rstrip("/"), fmt

    def last(self) -> int:
        """The latest recorded micro-batch, or -1."""
        try:
            row = self.spark.read.format(self.fmt).load(f"{self.root}/_commits/slot=*").agg(F.max(BATCH)).first()
        except AnalysisException:
            return -1
        return -1 if row[0] is None else int(row[0])

    def write(self, batch: int, rows: DataFrame) -> bool:
        """Store ``rows`` as micro-batch ``batch``; False if that batch was already recorded."""
        if batch <= self.last():
            return False
        rows.write.format(self.fmt).mode("overwrite").save(f"{self.root}/{BATCH}={batch}")
        # Two slots take turns, so a stop while one is written leaves the other.
        entry = self.spark.createDataFrame([(int(batch),)], f"{BATCH} long").coalesce(1)
        entry.write.format(self.fmt).mode("overwrite").save(f"{self.root}/_commits/slot={batch % 2}")
        return True

    def read(self, before: int | None = None) -> DataFrame | None:
        """All recorded rows with their ``batch`` id (only batches earlier than ``before`` if given)."""
        last = self.last() if before is None else min(self.last(), before - 1)
        if last < 0:
            return None
        return self.spark.read.format(self.fmt).load(self.root).filter(F.col(BATCH) <= last)


class Snapshot(MicroBatchLog):
    """A whole table rewritten by every micro-batch, of which only the last two versions are kept.

    Batches come one after the other, so each writes the slot that its predecessor did not, and
    then records itself. A replayed batch that was recorded writes nothing.
    """

    def write(self, batch: int, rows: DataFrame) -> bool:
        """Replace the table as of micro-batch ``batch``; False if that batch was already recorded."""
        if batch <= self.last():
            return False
        rows.write.format(self.fmt).mode("overwrite").save(f"{self.root}/version={batch % 2}")
        entry = self.spark.createDataFrame([(int(batch),)], f"{BATCH} long").coalesce(1)
        entry.write.format(self.fmt).mode("overwrite").save(f"{self.root}/_commits/slot={batch % 2}")
        return True

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table as the last recorded micro-batch left it; None before the first.

        ``before`` can only ask for the version that the next batch builds on.
        """
        last = self.last()
        if before is not None and last != before - 1:
            raise ValueError(f"micro-batch {before} doesn't follow {last}")
        return None if last < 0 else self.spark.read.format(self.fmt).load(f"{self.root}/version={last % 2}")


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        eq = left[k].eqNullSafe(right[k])
        cond = eq if cond is None else cond & eq
    return cond


def latest_by_key(log: DataFrame | None, keys: Sequence[str]) -> DataFrame | None:
    """The row of the latest batch for every key (NULLs equal)."""
    if log is None:
        return None
    pick = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(BATCH).desc()))
    return log.withColumn("__pick", pick).filter(F.col("__pick") == 1).drop("__pick", BATCH)


def summed_by_key(log: DataFrame | None, keys: Sequence[str], measures: Sequence[str]) -> DataFrame | None:
    """Per key (NULLs form a group), the sum of every batch's deltas."""
    if log is None:
        return None
    return log.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
