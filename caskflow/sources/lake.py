"""The lake layout: bronze, silver and gold tables under one root folder.

Bronze and silver tables are path-addressed folders ``<root>/<layer>/<table>``.
Gold marts are catalog tables in a database whose files also live under the root.
Unless a name is given, each lake has a database of its own, so two lakes never
publish over each other. Every write is a full overwrite, so rerunning a step
replaces its table instead of appending to it.

Rows are written by the tasks that made them: adaptive execution has sized those from
the data, so another shuffle would only move every row once more. A table partitioned
by columns is gathered by them first, else each task would add a file to every folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
# A quarter smaller than Spark's default, and no slower to write.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Lake:
    """Where a pipeline's tables live and how they are written."""

    root: str
    fmt: str = "parquet"
    gold_database: str = ""

    def __post_init__(self) -> None:
        if not self.gold_database:
            own = hashlib.sha256(self.root.rstrip("/").encode()).hexdigest()[:12]
            object.__setattr__(self, "gold_database", f"{GOLD}_{own}")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    # ------------------------------------------------------------------ writes
    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Overwrite ``layer/table`` with ``df``; data and schema are replaced."""
        target = self.path(layer, table)
        out = df.hint("rebalance", *partition_by) if partition_by else df
        writer = out.write.format(self.fmt).mode("overwrite").option("overwriteSchema", "true")
        writer = writer.option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        return target

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.format(self.fmt).load(self.path(layer, table))

    def exists(self, spark: SparkSession, layer: str, table: str) -> bool:
        try:
            _ = self.read(spark, layer, table).schema
        except AnalysisException:
            return False
        return True

    # -------------------------------------------------------------------- gold
    def ensure_gold_database(self, spark: SparkSession) -> str:
        """Create the gold database if missing, with its files under the lake root."""
        location = f"{self.root.rstrip('/')}/{GOLD}/_database"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.gold_database}` LOCATION '{location}'"
        )
        return self.gold_database

    def gold_table(self, table: str) -> str:
        return f"`{self.gold_database}`.`{table}`"

    def publish(self, spark: SparkSession, df: DataFrame, table: str) -> str:
        """Overwrite gold catalog table ``table`` (schema replaced) and return its name."""
        self.ensure_gold_database(spark)
        name = self.gold_table(table)
        (
            df.write.format(self.fmt)
            .mode("overwrite")
            .option("path", self.path(GOLD, table))
            .option("compression", COMPRESSION)
            .saveAsTable(name)
        )
        return name

    def attach(self, spark: SparkSession, table: str) -> str:
        """Make catalog table ``table`` show this lake's stored files, without writing them again."""
        self.ensure_gold_database(spark)
        name, path = self.gold_table(table), self.path(GOLD, table)
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=path, source=self.fmt)
        return name

    def read_gold(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(self.gold_table(table))


def count_rows(df: DataFrame) -> int:
    """Row count through a single aggregate (no rows reach the driver)."""
    return int(df.agg(F.count(F.lit(1))).first()[0])


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Expose DataFrames to ``spark.sql`` as temporary views under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)
