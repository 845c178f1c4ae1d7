"""Layer refreshes: raw extracts -> bronze -> silver -> gold, linked only through storage.

* ``bronze_ingest`` lands each extract unchanged (declared schema, every row).
* ``silver_refresh`` cleans the bronze tables into the six silver tables; the
  purchase costing reads the price list back from silver, after it is written.
* ``gold_refresh`` costs every sale once, sums the costed lines to the grains of
  the marts (cut from their lineage with a reliable checkpoint), and publishes
  the ten marts as catalog tables.
* ``full_refresh`` runs the three in order. Each stored table gets a manifest
  with a fingerprint of its inputs. With ``reuse=True`` (a resumed run), a
  table is kept only when its write committed (Spark's ``_SUCCESS`` marker) and
  its manifest fingerprint equals the current one; anything else, including a
  partly written table, is rebuilt from its inputs with a full overwrite.

Every write replaces its table, so rerunning never appends.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from caskflow.operators import cleaning, costing, inventory, marts, purchasing
from caskflow.schemas import BRONZE_NAMES, EXTRACT_SCHEMAS, GOLD_MARTS
from caskflow.session import checkpoint_dir
from caskflow.sources.csv import read_csv
from caskflow.sources.extracts import extract_path
from caskflow.sources.lake import BRONZE, GOLD, SILVER, Lake, count_rows

REPORT_SCHEMA = "layer string, table_name string, row_count bigint"
PARALLEL_JOBS_CONF = "spark.caskflow.refresh.parallelJobs"


def in_parallel(spark: SparkSession, steps: Sequence[Callable[[], None]]) -> None:
    """Run independent table builds as concurrent Spark jobs (errors are re-raised).

    Each table of a layer is a separate, often small, job; submitting them
    together lets the scheduler fill the cluster instead of idling between jobs.
    """
    workers = int(spark.conf.get(PARALLEL_JOBS_CONF, None) or 4)
    if workers <= 1 or len(steps) <= 1:
        for step in steps:
            step()
        return
    with ThreadPoolExecutor(max_workers=min(workers, len(steps))) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


# ---------------------------------------------------------------- manifests
def _manifest_path(lake: Lake, layer: str, table: str) -> str:
    return f"{lake.root.rstrip('/')}/_manifests/{layer}/{table}"


def _write_manifest(spark: SparkSession, lake: Lake, layer: str, table: str, fingerprint: str, rows: int) -> None:
    record = [(layer, table, fingerprint, int(rows))]
    (
        spark.createDataFrame(record, "layer string, table_name string, fingerprint string, row_count bigint")
        .coalesce(1)
        .write.mode("overwrite")
        .json(_manifest_path(lake, layer, table))
    )


def _read_manifest(spark: SparkSession, lake: Lake, layer: str, table: str) -> dict | None:
    try:
        row = spark.read.json(_manifest_path(lake, layer, table)).first()
    except AnalysisException:
        return None
    return row.asDict() if row else None


def _committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished: the committer's ``_SUCCESS`` marker exists."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").schema
    except AnalysisException:
        return False
    return True


def fingerprint(*parts: object) -> str:
    return hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()


class Stage:
    """Writes tables of one layer, skipping complete ones on a resumed run."""

    def __init__(self, spark: SparkSession, lake: Lake, layer: str, reuse: bool, track: bool = True):
        self.spark, self.lake, self.layer, self.reuse, self.track = spark, lake, layer, reuse, track
        self.rows: dict[str, int] = {}
        self.prints: dict[str, str] = {}

    def _reusable(self, table: str, path: str, print_: str) -> int | None:
        if not self.reuse or not _committed(self.spark, path):
            return None
        manifest = _read_manifest(self.spark, self.lake, self.layer, table)
        if manifest and manifest.get("fingerprint") == print_:
            return int(manifest["row_count"])
        return None

    def reusable_table(self, table: str, print_: str) -> bool:
        return self._reusable(table, self.lake.path(self.layer, table), print_) is not None

    def path_table(self, table: str, print_: str, build: Callable[[], DataFrame]) -> None:
        """Store ``build()`` as path table ``layer/table`` unless an equal complete copy exists."""
        path = self.lake.path(self.layer, table)
        rows = self._reusable(table, path, print_)
        if rows is None:
            self.lake.write(build(), self.layer, table)
            rows = count_rows(self.lake.read(self.spark, self.layer, table))
            if self.track:
                _write_manifest(self.spark, self.lake, self.layer, table, print_, rows)
        self.rows[table], self.prints[table] = rows, print_

    def catalog_table(self, table: str, print_: str, build: Callable[[], DataFrame]) -> None:
        """Publish ``build()`` as catalog table ``gold.table`` unless an equal complete copy exists."""
        path = self.lake.path(self.layer, table)
        rows = self._reusable(table, path, print_)
        if rows is not None:
            # The files are complete; the catalog may point elsewhere if another lake shares the database.
            self.lake.attach(self.spark, table)
        else:
            self.lake.publish(self.spark, build(), table)
            rows = count_rows(self.lake.read_gold(self.spark, table))
            if self.track:
                _write_manifest(self.spark, self.lake, self.layer, table, print_, rows)
        self.rows[table], self.prints[table] = rows, print_

    def report(self, order: Sequence[str] | None = None) -> list[tuple]:
        tables = list(order) if order else list(self.rows)
        return [(self.layer, t, self.rows[t]) for t in tables]


# ------------------------------------------------------------------- bronze
def read_declared(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """An extract read with its declared schema: ``<name>.parquet``, or ``<name>.csv`` where there is none."""
    try:
        return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(extract_path(source_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_csv(spark, f"{source_dir.rstrip('/')}/{name}.csv", EXTRACT_SCHEMAS[name])


def _source_print(df: DataFrame, name: str) -> str:
    # Rows, schema, and path, size and time of change of every input file; no data column is read.
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = df.select(file.alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    state = files.agg(F.sum(F.xxhash64("file", "n").cast("decimal(20,0)")), F.sum("n")).first()
    return fingerprint(name, df.schema.json(), *map(str, state))


def bronze_stage(spark: SparkSession, source_dir: str, lake: Lake, reuse: bool = False) -> Stage:
    stage = Stage(spark, lake, BRONZE, reuse)

    def land(name: str, bronze: str) -> Callable[[], None]:
        def step() -> None:
            df = read_declared(spark, source_dir, name)
            stage.path_table(bronze, _source_print(df, name), lambda: df)

        return step

    in_parallel(spark, [land(name, bronze) for name, bronze in BRONZE_NAMES.items()])
    stage.rows = {b: stage.rows[b] for b in BRONZE_NAMES.values()}
    return stage


def bronze_ingest(spark: SparkSession, source_dir: str, lake: Lake) -> DataFrame:
    """Land the six extracts as bronze tables; one row per table with rows and columns stored."""
    stage = bronze_stage(spark, source_dir, lake)
    rows = []
    for table, n in stage.rows.items():
        rows.append((table, n, len(lake.read(spark, BRONZE, table).columns)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def read_bronze(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Bronze tables keyed by extract name."""
    return {name: lake.read(spark, BRONZE, bronze) for name, bronze in BRONZE_NAMES.items()}


# ------------------------------------------------------------------- silver
def silver_stage(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    lake: Lake,
    upstream: Mapping[str, str],
    reuse: bool = False,
    track: bool = True,
) -> Stage:
    """Clean ``raw`` (extract name -> DataFrame) into the six silver tables."""
    stage = Stage(spark, lake, SILVER, reuse, track)

    def up(*names: str) -> str:
        return fingerprint(*[upstream.get(n, n) for n in names])

    first = {
        "beg_inventory": (up("stock_open"), lambda: cleaning.clean_opening_stock(raw["stock_open"])),
        "end_inventory": (up("stock_close"), lambda: cleaning.clean_closing_stock(raw["stock_close"])),
        "purchase_prices": (up("price_list"), lambda: cleaning.clean_price_list(raw["price_list"])),
        "invoice_purchases": (up("vendor_invoices"), lambda: cleaning.clean_vendor_invoices(raw["vendor_invoices"])),
        "sales": (up("retail_sales"), lambda: cleaning.clean_sales(raw["retail_sales"])),
    }
    in_parallel(
        spark,
        [lambda t=t, p=p, b=b: stage.path_table(t, p, b) for t, (p, b) in first.items()],
    )
    # Costing reads the price list back from silver, after it has been written.
    stage.path_table(
        "purchases",
        fingerprint(up("purchase_lines"), stage.prints["purchase_prices"]),
        lambda: costing.cost_purchases(
            cleaning.clean_purchases(raw["purchase_lines"]), lake.read(spark, SILVER, "purchase_prices")
        ),
    )
    order = ("beg_inventory", "end_inventory", "purchase_prices", "invoice_purchases", "purchases", "sales")
    stage.rows = {t: stage.rows[t] for t in order}
    return stage


def silver_refresh(spark: SparkSession, raw: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Write the six silver tables from ``raw`` extracts; one row per table with rows stored."""
    stage = silver_stage(spark, raw, lake, {}, track=False)
    return spark.createDataFrame(list(stage.rows.items()), "table_name string, row_count bigint")


# --------------------------------------------------------------------- gold
def build_marts(
    spark: SparkSession, lake: Lake, share_sums: bool = True
) -> tuple[dict[str, Callable[[], DataFrame]], Callable[[], None]]:
    """The ten marts as builders over the silver tables, and a step that costs and sums the sales once.

    Without ``share_sums`` each sales mart sums the costed lines itself, which moves less if only one is built.
    """
    silver = {t: lake.read(spark, SILVER, t) for t in ("sales", "purchases", "beg_inventory", "end_inventory")}
    state: dict[str, DataFrame] = {}

    def facts() -> DataFrame:
        return marts.sales_facts(costing.costed_sales(silver["sales"], costing.cost_lookup(silver["purchases"])))

    def sums() -> DataFrame:
        if "sums" not in state:
            checkpoint_dir(spark)
            state["sums"] = marts.refresh_sums(facts()).checkpoint(eager=True)
        return state["sums"]

    def products() -> DataFrame:
        return marts.product_sums(sums()) if share_sums else facts()

    def months() -> DataFrame:
        return marts.month_sums(sums()) if share_sums else facts()

    builders = {
        "sales_enriched": lambda: marts.sales_enriched(products()),
        "product_profitability": lambda: marts.product_profitability(products()),
        "brand_profitability": lambda: marts.brand_profitability(products()),
        "loss_makers": lambda: marts.loss_makers(products()),
        "sales_by_store": lambda: marts.sales_by_store(products()),
        "sales_time_series": lambda: marts.sales_time_series(months()),
        "inventory_delta": lambda: inventory.inventory_delta(
            silver["beg_inventory"], silver["end_inventory"], silver["purchases"]
        ),
        "vendor_performance": lambda: purchasing.vendor_performance(silver["purchases"]),
        "size_analysis": lambda: marts.size_analysis(products()),
        "classification_performance": lambda: marts.classification_performance(products()),
    }

    def prepare() -> None:
        if share_sums:
            sums()

    return builders, prepare


def gold_stage(
    spark: SparkSession, lake: Lake, upstream: Mapping[str, str], reuse: bool = False, track: bool = True
) -> Stage:
    stage = Stage(spark, lake, GOLD, reuse, track)
    print_ = fingerprint(sorted(upstream.items()))
    builders, prepare = build_marts(spark, lake)
    lake.ensure_gold_database(spark)
    prints = {table: fingerprint(print_, table) for table in GOLD_MARTS}
    if not all(stage.reusable_table(t, prints[t]) for t in GOLD_MARTS):
        prepare()
    in_parallel(
        spark,
        [lambda t=t: stage.catalog_table(t, prints[t], builders[t]) for t in GOLD_MARTS],
    )
    stage.rows = {t: stage.rows[t] for t in GOLD_MARTS}
    return stage


def gold_refresh(spark: SparkSession, lake: Lake) -> DataFrame:
    """Publish the ten marts from the silver tables in ``lake``; rows and columns per mart."""
    stage = gold_stage(spark, lake, {}, track=False)
    rows = [(t, n, len(lake.read_gold(spark, t).columns)) for t, n in stage.rows.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


# --------------------------------------------------------------------- full
def full_refresh(spark: SparkSession, source_dir: str, lake: Lake, reuse: bool = False) -> DataFrame:
    """Raw extracts -> bronze -> silver -> gold; one row per stored table (22).

    With ``reuse=True`` this resumes a stopped run: complete tables whose inputs
    are unchanged are kept, everything else is rebuilt.
    """
    bronze = bronze_stage(spark, source_dir, lake, reuse)
    upstream_b = {name: bronze.prints[b] for name, b in BRONZE_NAMES.items()}
    silver = silver_stage(spark, read_bronze(spark, lake), lake, upstream_b, reuse)
    gold = gold_stage(spark, lake, silver.prints, reuse)
    rows = bronze.report() + silver.report() + gold.report()
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def resume_refresh(spark: SparkSession, source_dir: str, lake: Lake) -> DataFrame:
    """Finish a refresh that stopped part way; the result equals an uninterrupted run."""
    return full_refresh(spark, source_dir, lake, reuse=True)


# ------------------------------------------------------------------- audit
def layer_summary(spark: SparkSession, lake: Lake, tables: tuple[str, ...] = GOLD_MARTS) -> DataFrame:
    """Rows and columns per published mart, plus a TOTAL row; unreadable marts are reported, not fatal."""
    rows = []
    total = 0
    for table in tables:
        try:
            df = lake.read_gold(spark, table)
            n = int(df.agg(F.count(F.lit(1))).first()[0])
            rows.append((table, n, len(df.columns), "OK"))
            total += n
        except Exception:  # an unreadable mart is part of the audit result
            rows.append((table, None, None, "ERROR"))
    rows.append(("TOTAL", total, None, "OK"))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int, status string")
