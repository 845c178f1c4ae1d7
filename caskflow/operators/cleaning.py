"""Silver cleaning: rename, type, filter and deduplicate each extract.

Every step is a narrow projection or filter, except the key deduplication,
which is one shuffle on the key. The survivor of a key group is chosen
deterministically: the row that sorts first on its input columns in table
order, ascending, NULLs last. Because the choice is a filtered row number,
Spark keeps only the best row per key in each map task before the shuffle
(a partial window group limit), so a key holding a third of all rows costs one
row per task, not a third of the data in one task. Purchase lines are many and seldom
share a key, so only those that do are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from caskflow.functions import sqltext as sql
from caskflow.functions.dates import iso_date, us_date
from caskflow.functions.names import normalize_name
from caskflow.functions.numeric import round_half_away
from caskflow.operators.joins import split_by_lookup
from caskflow.schemas import EXTRACT_SCHEMAS, INVOICE_KEY, PRICE_KEY, PURCHASE_KEY, STOCK_KEY

_RAW = "__raw_"


# --------------------------------------------------------------------- names
def name_mapping(columns: Sequence[str]) -> list[tuple[str, str, bool]]:
    """(column, snake-case name, collides with another column's name) per column."""
    normalized = [normalize_name(c) for c in columns]
    counts: dict[str, int] = {}
    for n in normalized:
        counts[n] = counts.get(n, 0) + 1
    return [(c, n, counts[n] > 1) for c, n in zip(columns, normalized)]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case in one projection; raise on a collision."""
    mapping = name_mapping(df.columns)
    clashes = sorted({n for _, n, clash in mapping if clash})
    if clashes:
        raise ValueError(f"columns collide after snake-casing: {clashes}")
    if all(c == n for c, n, _ in mapping):
        return df
    return df.toDF(*[n for _, n, _ in mapping])


def typed(raw: DataFrame, extract: str) -> DataFrame:
    """``raw`` under snake-case names, with text in the extract's number columns read as numbers.

    Text that is no number becomes NULL. Columns that have their type already are left alone.
    """
    df = normalize_columns(raw)
    declared = {f.name: f.dataType for f in EXTRACT_SCHEMAS[extract] if isinstance(f.dataType, NumericType)}
    text = [f.name for f in df.schema if f.name in declared and isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.trim(c).try_cast(declared[c]) for c in text}) if text else df


# -------------------------------------------------------------------- dedupe
def survivor_order(columns: Sequence[str]) -> list[Column]:
    """Input columns in table order, ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` group (NULL keys are equal): the first row in ``order``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("__pick", rank).filter(F.col("__pick") == 1).drop("__pick")


def keep_first_of_shared(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``keep_first`` for a large table with few repeated keys: rows that have their key to themselves stay in place.

    Only hashes of the keys are shuffled to find the others. Keys that merely share a hash are
    told apart by ``keep_first``.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*keys))
    shared = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select("__hash")
    repeated, alone = (part.drop("__hash") for part in split_by_lookup(hashed, shared, ["__hash"]))
    return alone.unionByName(keep_first(repeated, keys, order))


def _with_parsed(df: DataFrame, parsers: dict[str, Column]) -> DataFrame:
    """Keep the raw text of each parsed column under a hidden name and parse in place."""
    staged = df.withColumns({f"{_RAW}{c}": F.col(c) for c in parsers})
    return staged.withColumns(parsers)


def _raw_order(columns: Sequence[str], parsed: Sequence[str]) -> list[Column]:
    return survivor_order([f"{_RAW}{c}" if c in parsed else c for c in columns])


def _drop_raw(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(_RAW)])


# --------------------------------------------------------------------- stock
def clean_stock(raw: DataFrame, date_column: str) -> DataFrame:
    """Silver stock snapshot: parse the date, value the stock, drop unusable rows, one row per id.

    ``total_cost = round(on_hand * price, 2)``; rows need ``inventory_id``, ``brand``
    and a positive ``price`` (NULL or negative ``on_hand`` stays);
    ``inventory_value`` repeats ``total_cost``.
    """
    df = typed(raw, "stock_open")
    columns = df.columns
    parsed = _with_parsed(df, {date_column: iso_date(date_column)}).withColumn(
        "total_cost", round_half_away(F.col("on_hand") * F.col("price"), 2)
    )
    kept = parsed.filter(
        F.col("inventory_id").isNotNull() & F.col("brand").isNotNull() & (F.col("price") > 0)
    )
    unique = keep_first(kept, STOCK_KEY, _raw_order(columns, [date_column]))
    return _drop_raw(unique).withColumn("inventory_value", F.col("total_cost"))


def clean_opening_stock(raw: DataFrame) -> DataFrame:
    """Silver ``beg_inventory`` from the opening snapshot."""
    return clean_stock(raw, "start_date")


def clean_closing_stock(raw: DataFrame) -> DataFrame:
    """Silver ``end_inventory`` from the closing snapshot."""
    return clean_stock(raw, "end_date")


# ---------------------------------------------------------------- price list
def price_list_candidates(raw: DataFrame) -> DataFrame:
    """Price-list rows that can carry a list price: brand, description and a positive price."""
    df = typed(raw, "price_list")
    return df.filter(
        F.col("brand").isNotNull() & F.col("description").isNotNull() & (F.col("price") > 0)
    )


def clean_price_list(raw: DataFrame) -> DataFrame:
    """Silver ``purchase_prices``: one positive list price per (brand, description)."""
    df = price_list_candidates(raw)
    return keep_first(df, PRICE_KEY, survivor_order(df.columns))


# ------------------------------------------------------------------ invoices
def clean_vendor_invoices(raw: DataFrame) -> DataFrame:
    """Silver ``invoice_purchases``: typed dates, an order number, one row per invoice key."""
    df = typed(raw, "vendor_invoices")
    columns = df.columns
    parsers = {"invoice_date": us_date("invoice_date"), "pay_date": us_date("pay_date")}
    parsed = _with_parsed(df, parsers).filter(F.col("po_number").isNotNull())
    unique = keep_first(parsed, INVOICE_KEY, _raw_order(columns, list(parsers)))
    return _drop_raw(unique)


# ----------------------------------------------------------------- purchases
PURCHASE_DATES = ("po_date", "receiving_date", "invoice_date")


def parse_purchase_dates(raw: DataFrame) -> DataFrame:
    """Purchase lines with the order, receipt and invoice dates parsed (raw text kept hidden)."""
    df = typed(raw, "purchase_lines")
    return _with_parsed(df, {c: us_date(c) for c in PURCHASE_DATES})


def purchase_filters() -> tuple[tuple[str, Column], ...]:
    """The purchase cleaning rules in order: (reason a row fails, condition to keep it)."""
    return (
        ("NULL_BRAND", F.col("brand").isNotNull()),
        ("QUANTITY_NOT_POSITIVE", F.coalesce(F.col("quantity") > 0, F.lit(False))),
    )


def filtered_purchases(raw: DataFrame) -> DataFrame:
    """Purchase lines after date parsing and the row filters, before deduplication."""
    df = parse_purchase_dates(raw)
    for _, keep in purchase_filters():
        df = df.filter(keep)
    return df


def clean_purchases(raw: DataFrame, key: Sequence[str] = PURCHASE_KEY) -> DataFrame:
    """Silver purchases: parsed dates, branded lines with positive quantity, one row per key.

    The default key leaves out size and quantity, so distinct lines of one order
    and receipt day can merge; pass ``key`` to widen it.
    """
    columns = normalize_columns(raw).columns
    df = filtered_purchases(raw)
    unique = keep_first_of_shared(df, key, _raw_order(columns, PURCHASE_DATES))
    return _drop_raw(unique)


# --------------------------------------------------------------------- sales
def clean_sales(raw: DataFrame) -> DataFrame:
    """Silver sales: the extract under snake-case names with its declared number types; no row is dropped."""
    return typed(raw, "retail_sales")


# ------------------------------------------------------ SQL restatements
_PRICE_COLS = ("brand", "description", "price", "size", "volume", "classification", "purchase_price",
               "vendor_number", "vendor_name")
_PURCHASE_COLS = ("inventory_id", "store", "brand", "description", "size", "vendor_number", "vendor_name",
                  "po_number", "po_date", "receiving_date", "invoice_date", "pay_date", "purchase_price",
                  "quantity", "dollars", "classification")
_INVOICE_COLS = ("vendor_number", "vendor_name", "invoice_date", "po_number", "po_date", "pay_date", "quantity",
                 "dollars", "freight", "approval")


def _stock_cols(date_column: str) -> tuple[str, ...]:
    return ("inventory_id", "store", "city", "brand", "description", "size", "on_hand", "price", date_column)


def _clean_stock_sql(table: str, date_column: str) -> str:
    cols = _stock_cols(date_column)
    head = ", ".join(c for c in cols if c != date_column)
    return f"""
SELECT {head}, {sql.iso_date(date_column)} AS {date_column},
       {sql.r('on_hand * price', 2)} AS total_cost, {sql.r('on_hand * price', 2)} AS inventory_value
FROM (SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY {sql.order_by(cols)}) AS __rn
      FROM {table}
      WHERE inventory_id IS NOT NULL AND brand IS NOT NULL AND price > 0)
WHERE __rn = 1"""


CLEAN_OPENING_STOCK_SQL = _clean_stock_sql("stock_open", "start_date")
CLEAN_CLOSING_STOCK_SQL = _clean_stock_sql("stock_close", "end_date")

CLEAN_PRICE_LIST_SQL = f"""
SELECT {', '.join(_PRICE_COLS)}
FROM (SELECT *, row_number() OVER (PARTITION BY brand, description ORDER BY {sql.order_by(_PRICE_COLS)}) AS __rn
      FROM price_list
      WHERE brand IS NOT NULL AND description IS NOT NULL AND price > 0)
WHERE __rn = 1"""

CLEAN_VENDOR_INVOICES_SQL = f"""
SELECT vendor_number, vendor_name, {sql.us_date('invoice_date')} AS invoice_date, po_number, po_date,
       {sql.us_date('pay_date')} AS pay_date, quantity, dollars, freight, approval
FROM (SELECT *, row_number() OVER (PARTITION BY vendor_number, po_number, {sql.us_date('invoice_date')}
                                   ORDER BY {sql.order_by(_INVOICE_COLS)}) AS __rn
      FROM vendor_invoices
      WHERE po_number IS NOT NULL)
WHERE __rn = 1"""

CLEAN_PURCHASES_SQL = f"""
SELECT inventory_id, store, brand, description, size, vendor_number, vendor_name, po_number,
       {sql.us_date('po_date')} AS po_date, {sql.us_date('receiving_date')} AS receiving_date,
       {sql.us_date('invoice_date')} AS invoice_date, pay_date, purchase_price, quantity, dollars, classification
FROM (SELECT *, row_number() OVER (PARTITION BY vendor_number, po_number, brand, description,
                                                {sql.us_date('receiving_date')}
                                   ORDER BY {sql.order_by(_PURCHASE_COLS)}) AS __rn
      FROM purchase_lines
      WHERE brand IS NOT NULL AND quantity > 0)
WHERE __rn = 1"""

CLEAN_SALES_SQL = "SELECT * FROM retail_sales"
