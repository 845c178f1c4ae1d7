"""Product profitability maintained month by month instead of rebuilt from scratch.

Sales arrive in batches (a calendar month of sale dates; undated lines last).
Each batch is costed, summed per product into decomposable measures and merged
into a versioned state table of running sums; the mart is then republished from
the state, with ranks recomputed over all products. A log of applied batches
makes a rerun of a batch a no-op. The log records a batch last, after its state and
the mart are written, so a job that stops before simply redoes the batch from the
previous version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from caskflow.operators import costing, marts
from caskflow.schemas import PRODUCT_CLASS
from caskflow.session import checkpoint_dir

STATE_MEASURES = ("units", "revenue", "profit", "margin_cents", "margin_n")
NULL_BATCH = "undated"


def batch_id(year: int | None, month: int | None) -> str:
    return NULL_BATCH if year is None else f"{year:04d}-{month:02d}"


def month_batches(sales: DataFrame) -> list[tuple[int | None, int | None]]:
    """The (year, month) batches present, in order, undated last (one row per month reaches the driver)."""
    months = (
        sales.select(F.year("sales_date").alias("y"), F.month("sales_date").alias("m"))
        .distinct()
        .collect()
    )
    dated = sorted((r["y"], r["m"]) for r in months if r["y"] is not None)
    undated = [(None, None)] if any(r["y"] is None for r in months) else []
    return dated + undated


def batch_rows(sales: DataFrame, year: int | None, month: int | None) -> DataFrame:
    if year is None:
        return sales.filter(F.col("sales_date").isNull())
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return sales.filter((F.col("sales_date") >= start) & (F.col("sales_date") < F.add_months(start, 1)))


class IncrementalMart:
    """State, log and published mart of an incrementally maintained product profitability mart."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root.rstrip("/"), fmt

    @property
    def log_path(self) -> str:
        return f"{self.root}/state/applied_batches"

    @property
    def mart_path(self) -> str:
        return f"{self.root}/gold/product_profitability"

    def state_path(self, version: int) -> str:
        return f"{self.root}/state/product_sums/v{version:05d}"

    def applied(self) -> dict[str, int]:
        """Applied batch id -> state version written for it."""
        try:
            rows = self.spark.read.format(self.fmt).load(self.log_path).collect()
        except AnalysisException:
            return {}
        return {r["batch_id"]: int(r["version"]) for r in rows}

    def current_state(self) -> DataFrame | None:
        log = self.applied()
        if not log:
            return None
        return self.spark.read.format(self.fmt).load(self.state_path(max(log.values())))

    def apply(self, batch: str, sales: DataFrame, lookup: DataFrame) -> bool:
        """Merge one batch of sales; False when the batch was already applied."""
        log = self.applied()
        if batch in log:
            return False
        version = max(log.values(), default=0) + 1
        costed = costing.costed_sales(sales, lookup)
        sums = marts.sales_cube(marts.sales_facts(costed), PRODUCT_CLASS).select(*PRODUCT_CLASS, *STATE_MEASURES)
        previous = (
            self.spark.read.format(self.fmt).load(self.state_path(max(log.values()))) if log else None
        )
        merged = sums if previous is None else previous.unionByName(sums)
        state = merged.groupBy(*PRODUCT_CLASS).agg(*[F.sum(m).alias(m) for m in STATE_MEASURES])
        state.write.format(self.fmt).mode("overwrite").save(self.state_path(version))
        self.publish(self.spark.read.format(self.fmt).load(self.state_path(version)))
        entry = self.spark.createDataFrame([(batch, version)], "batch_id string, version int")
        entry.coalesce(1).write.format(self.fmt).mode("append").save(self.log_path)
        return True

    def publish(self, state: DataFrame | None = None) -> None:
        """Republish the mart from ``state`` (default: the latest applied state), ranks recomputed."""
        state = self.current_state() if state is None else state
        if state is None:
            return
        mart = marts.product_profitability(state)
        mart.write.format(self.fmt).mode("overwrite").save(self.mart_path)

    def mart(self) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.mart_path)


def incremental_refresh(spark: SparkSession, sales: DataFrame, lookup: DataFrame, root: str) -> DataFrame:
    """Apply every month of ``sales`` in order (undated last) and return the published mart."""
    mart = IncrementalMart(spark, root)
    # Every batch uses the same costs, so they are worked out once.
    checkpoint_dir(spark)
    lookup = lookup.checkpoint(eager=True)
    for year, month in month_batches(sales):
        mart.apply(batch_id(year, month), batch_rows(sales, year, month), lookup)
    return mart.mart()

