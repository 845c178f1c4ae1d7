"""Data-quality reports: schema checks, column-name mapping, date readability,
per-rule row accounting and a quarantine of every dropped purchase line.

The accounting reuses the cleaning rules themselves (same filters, same
survivor choice), so a report can never disagree with what silver keeps.
Each report is one pass with conditional counts, not one job per rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caskflow.functions import sqltext as sql
from caskflow.functions.dates import iso_date, us_date
from caskflow.operators import cleaning
from caskflow.operators.joins import lookup_join
from caskflow.schemas import INVOICE_KEY, PRICE_KEY, PURCHASE_KEY, REQUIRED_COLUMNS, STOCK_KEY


def column_name_normalization(spark: SparkSession, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per extract column: stored name, snake-case name and whether it collides."""
    rows = [
        (table, column, normalized, clash)
        for table, df in extracts.items()
        for column, normalized, clash in cleaning.name_mapping(df.columns)
    ]
    schema = "table_name string, column_name string, normalized_name string, collision boolean"
    return spark.createDataFrame(rows, schema)


def schema_contract_check(spark: SparkSession, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Each required column per extract, after snake-casing: its Spark type, or MISSING."""
    rows = []
    for dataset, required in REQUIRED_COLUMNS.items():
        if dataset not in extracts:
            continue
        found = {
            cleaning.normalize_name(f.name): f.dataType.simpleString() for f in extracts[dataset].schema.fields
        }
        for column in required:
            dtype = found.get(column)
            rows.append((dataset, column, dtype, "OK" if dtype else "MISSING"))
    schema = StructType(
        [StructField(n, StringType(), True) for n in ("dataset", "column_name", "found_type", "status")]
    )
    return spark.createDataFrame(rows, schema)


# Date columns read by each extract's cleaning, with their accepted layout.
DATE_COLUMNS: dict[str, dict[str, object]] = {
    "purchase_lines": {"po_date": us_date, "receiving_date": us_date, "invoice_date": us_date},
    "vendor_invoices": {"invoice_date": us_date, "pay_date": us_date},
    "stock_open": {"start_date": iso_date},
    "stock_close": {"end_date": iso_date},
}


def date_text_parsing(purchase_lines: DataFrame, vendor_invoices: DataFrame) -> DataFrame:
    """Every distinct purchase or invoice date text, how often it occurs and how it reads."""
    texts = None
    for df, cols in (
        (purchase_lines, ("po_date", "receiving_date", "invoice_date", "pay_date")),
        (vendor_invoices, ("invoice_date", "po_date", "pay_date")),
    ):
        # One row per (row, date column) via a stack, then the NULLs dropped.
        stacked = df.select(
            F.explode(F.array(*[F.col(c) for c in cols])).alias("date_text")
        ).filter(F.col("date_text").isNotNull())
        texts = stacked if texts is None else texts.unionByName(stacked)
    counted = texts.groupBy("date_text").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.withColumn("parsed_date", us_date("date_text"))


def _bad_dates(df: DataFrame, parsers: Mapping[str, object]) -> F.Column:
    """True when a non-NULL date text (blank included) does not parse."""
    cond = F.lit(False)
    for column, parse in parsers.items():
        cond = cond | (F.col(column).isNotNull() & parse(column).isNull())
    return cond


def _accounting(
    df: DataFrame,
    dataset: str,
    required: F.Column,
    positive: F.Column,
    bad_dates: F.Column,
    keys: tuple[str, ...] | None,
) -> DataFrame:
    """rows_in, missing_required, not_positive, bad_dates, duplicates_dropped, rows_out for one extract."""
    staged = df.withColumns(
        {
            "__bad_date": bad_dates,
            "__stage": F.when(~F.coalesce(required, F.lit(False)), F.lit(1))
            .when(~F.coalesce(positive, F.lit(False)), F.lit(2))
            .otherwise(F.lit(3)),
        }
    )
    counts = staged.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(F.col("__stage") == 1, F.lit(1))).alias("missing_required"),
        F.count(F.when(F.col("__stage") == 2, F.lit(1))).alias("not_positive"),
        F.count(F.when(F.col("__bad_date"), F.lit(1))).alias("bad_dates"),
        F.count(F.when(F.col("__stage") == 3, F.lit(1))).alias("__passed"),
    )
    if keys is None:
        out_rows = counts.select("*", F.col("__passed").alias("rows_out"))
    else:
        # Rows out = distinct keys among rows that passed the filters.
        passed = staged.filter(F.col("__stage") == 3).select(*keys).distinct()
        out_rows = _attach(counts, passed.agg(F.count(F.lit(1)).alias("rows_out")))
    return out_rows.select(
        F.lit(dataset).alias("dataset"),
        "rows_in",
        "missing_required",
        "not_positive",
        "bad_dates",
        (F.col("__passed") - F.col("rows_out")).alias("duplicates_dropped"),
        "rows_out",
    )


def _attach(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side."""
    tag = F.lit(0).alias("__one")
    return left.select("*", tag).join(right.select("*", tag), "__one").drop("__one")


def quality_report(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Per extract: rows in, rows each cleaning rule removes, unreadable dates, duplicates, rows out."""
    e = {name: cleaning.normalize_columns(df) for name, df in extracts.items()}
    col = F.col
    reports = []
    if "retail_sales" in e:
        reports.append(_accounting(e["retail_sales"], "retail_sales", F.lit(True), F.lit(True), F.lit(False), None))
    if "purchase_lines" in e:
        df = e["purchase_lines"].withColumn("__receiving", us_date("receiving_date"))
        keys = tuple("__receiving" if k == "receiving_date" else k for k in PURCHASE_KEY)
        reports.append(
            _accounting(
                df, "purchase_lines", col("brand").isNotNull(), col("quantity") > 0,
                _bad_dates(df, DATE_COLUMNS["purchase_lines"]), keys,
            )
        )
    if "price_list" in e:
        df = e["price_list"]
        reports.append(
            _accounting(
                df, "price_list", col("brand").isNotNull() & col("description").isNotNull(), col("price") > 0,
                F.lit(False), PRICE_KEY,
            )
        )
    for name in ("stock_open", "stock_close"):
        if name in e:
            df = e[name]
            reports.append(
                _accounting(
                    df, name, col("inventory_id").isNotNull() & col("brand").isNotNull(), col("price") > 0,
                    _bad_dates(df, DATE_COLUMNS[name]), STOCK_KEY,
                )
            )
    if "vendor_invoices" in e:
        df = e["vendor_invoices"].withColumn("__invoice", us_date("invoice_date"))
        keys = tuple("__invoice" if k == "invoice_date" else k for k in INVOICE_KEY)
        reports.append(
            _accounting(
                df, "vendor_invoices", col("po_number").isNotNull(), F.lit(True),
                _bad_dates(df, DATE_COLUMNS["vendor_invoices"]), keys,
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def purchase_quarantine(purchase_lines: DataFrame, key: tuple[str, ...] = PURCHASE_KEY) -> DataFrame:
    """Every purchase line that silver cleaning drops, unchanged, with the reason it was dropped."""
    raw = cleaning.normalize_columns(purchase_lines)
    columns = raw.columns
    reason = None
    for label, keep in cleaning.purchase_filters():
        fail = ~F.coalesce(keep, F.lit(False))
        reason = F.when(fail, F.lit(label)) if reason is None else reason.when(fail, F.lit(label))
    parsed = cleaning.parse_purchase_dates(raw).withColumn("__reason", reason)
    hidden = [f"__raw_{c}" if f"__raw_{c}" in parsed.columns else c for c in columns]
    unchanged = [F.col(h).alias(c) for h, c in zip(hidden, columns)]
    unusable = parsed.filter("__reason is not null").select(*unchanged, F.col("__reason").alias("reason"))
    # A line that has its key to itself stays. Only hashes of the keys are shuffled to find the others;
    # keys that merely share a hash are told apart below.
    usable = parsed.filter("__reason is null").drop("__reason").withColumn("__hash", F.xxhash64(*key))
    shared = usable.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select("__hash")
    repeated = lookup_join(usable, shared, ["__hash"], "left_semi").drop("__hash")
    # Equal lines are counted first, so a key with very many of them costs a few rows.
    lines = repeated.groupBy(*repeated.columns).agg(F.count(F.lit(1)).alias("__n"))
    place = F.struct(*[x for i, c in enumerate(hidden) for x in (F.isnull(c).alias(f"n{i}"), F.col(c).alias(f"v{i}"))])
    placed = lines.withColumn("__place", place)
    first = placed.groupBy(*[F.col(k).alias(f"__key_{k}") for k in key]).agg(F.min("__place").alias("__first"))
    same_key = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in key]
    survives = F.col("__place").eqNullSafe(F.col("__first"))
    duplicates = (
        placed.join(first, same_key)
        .withColumn("__dropped", F.col("__n") - survives.cast("int"))
        .filter("__dropped > 0")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__dropped").cast("int"))))
    )
    return unusable.unionByName(duplicates.select(*unchanged, F.lit("DUPLICATE").alias("reason")))


# ------------------------------------------------------ SQL restatements
DATE_TEXT_PARSING_SQL = f"""
WITH t AS (SELECT unnest([po_date, receiving_date, invoice_date, pay_date]) AS date_text FROM purchase_lines
           UNION ALL SELECT unnest([invoice_date, po_date, pay_date]) FROM vendor_invoices)
SELECT date_text, count(*) AS occurrences, {sql.us_date('date_text')} AS parsed_date
FROM t WHERE date_text IS NOT NULL GROUP BY date_text"""

_PURCHASE_INPUT = (
    "inventory_id, store, brand, description, size, vendor_number, vendor_name, po_number, po_date, receiving_date, "
    "invoice_date, pay_date, purchase_price, quantity, dollars, classification"
)

PURCHASE_QUARANTINE_SQL = f"""
WITH s AS (SELECT *, CASE WHEN brand IS NULL THEN 'NULL_BRAND'
                          WHEN quantity IS NULL OR quantity <= 0 THEN 'QUANTITY_NOT_POSITIVE' END AS reason
           FROM purchase_lines),
     d AS (SELECT *, row_number() OVER (PARTITION BY vendor_number, po_number, brand, description,
                                                     {sql.us_date('receiving_date')}
                                        ORDER BY {sql.order_by(_PURCHASE_INPUT.split(', '))}) AS rn
           FROM s WHERE reason IS NULL)
SELECT {_PURCHASE_INPUT}, reason FROM s WHERE reason IS NOT NULL
UNION ALL
SELECT {_PURCHASE_INPUT}, 'DUPLICATE' FROM d WHERE rn > 1"""


def _bad_sql(parsers: dict[str, str]) -> str:
    return " OR ".join(f"({c} IS NOT NULL AND {p} IS NULL)" for c, p in parsers.items()) or "false"


QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        "SELECT 'retail_sales' AS dataset, count(*) AS rows_in, 0 AS missing_required, 0 AS not_positive, "
        "0 AS bad_dates, 0 AS duplicates_dropped, count(*) AS rows_out FROM retail_sales",
        f"""SELECT * FROM (WITH x AS (SELECT *, CASE WHEN brand IS NULL THEN 1 WHEN NOT coalesce(quantity > 0, false)
                                    THEN 2 ELSE 3 END AS st,
                                    {_bad_sql({c: sql.us_date(c) for c in ('po_date', 'receiving_date', 'invoice_date')})} AS bad,
                                    {sql.us_date('receiving_date')} AS rd FROM purchase_lines)
    SELECT 'purchase_lines' AS dataset, count(*) AS rows_in, count(*) FILTER (WHERE st = 1) AS missing_required,
           count(*) FILTER (WHERE st = 2) AS not_positive, count(*) FILTER (WHERE bad) AS bad_dates,
           count(*) FILTER (WHERE st = 3)
             - (SELECT count(*) FROM (SELECT DISTINCT vendor_number, po_number, brand, description, rd FROM x WHERE st = 3))
             AS duplicates_dropped,
           (SELECT count(*) FROM (SELECT DISTINCT vendor_number, po_number, brand, description, rd FROM x WHERE st = 3))
             AS rows_out
    FROM x)""",
        f"""SELECT * FROM (WITH x AS (SELECT *, CASE WHEN brand IS NULL OR description IS NULL THEN 1
                                    WHEN NOT coalesce(price > 0, false) THEN 2 ELSE 3 END AS st FROM price_list)
    SELECT 'price_list' AS dataset, count(*) AS rows_in, count(*) FILTER (WHERE st = 1) AS missing_required,
           count(*) FILTER (WHERE st = 2) AS not_positive, 0 AS bad_dates,
           count(*) FILTER (WHERE st = 3)
             - (SELECT count(*) FROM (SELECT DISTINCT brand, description FROM x WHERE st = 3)) AS duplicates_dropped,
           (SELECT count(*) FROM (SELECT DISTINCT brand, description FROM x WHERE st = 3)) AS rows_out
    FROM x)""",
        *[
            f"""SELECT * FROM (WITH x AS (SELECT *, CASE WHEN inventory_id IS NULL OR brand IS NULL THEN 1
                                    WHEN NOT coalesce(price > 0, false) THEN 2 ELSE 3 END AS st,
                                    {_bad_sql({d: sql.iso_date(d)})} AS bad FROM {t})
    SELECT '{t}' AS dataset, count(*) AS rows_in, count(*) FILTER (WHERE st = 1) AS missing_required,
           count(*) FILTER (WHERE st = 2) AS not_positive, count(*) FILTER (WHERE bad) AS bad_dates,
           count(*) FILTER (WHERE st = 3)
             - (SELECT count(*) FROM (SELECT DISTINCT inventory_id FROM x WHERE st = 3)) AS duplicates_dropped,
           (SELECT count(*) FROM (SELECT DISTINCT inventory_id FROM x WHERE st = 3)) AS rows_out
    FROM x)"""
            for t, d in (("stock_open", "start_date"), ("stock_close", "end_date"))
        ],
        f"""SELECT * FROM (WITH x AS (SELECT *, CASE WHEN po_number IS NULL THEN 1 ELSE 3 END AS st,
                                    {_bad_sql({c: sql.us_date(c) for c in ('invoice_date', 'pay_date')})} AS bad,
                                    {sql.us_date('invoice_date')} AS idt FROM vendor_invoices)
    SELECT 'vendor_invoices' AS dataset, count(*) AS rows_in, count(*) FILTER (WHERE st = 1) AS missing_required,
           0 AS not_positive, count(*) FILTER (WHERE bad) AS bad_dates,
           count(*) FILTER (WHERE st = 3)
             - (SELECT count(*) FROM (SELECT DISTINCT vendor_number, po_number, idt FROM x WHERE st = 3))
             AS duplicates_dropped,
           (SELECT count(*) FROM (SELECT DISTINCT vendor_number, po_number, idt FROM x WHERE st = 3)) AS rows_out
    FROM x)""",
    ]
)
