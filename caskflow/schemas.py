"""Dataset contracts: declared schemas, required columns, keys and layer names.

Each raw extract has a declared ``StructType`` (used for CSV reads, so no schema
inference pass is needed), the columns its cleaning step requires, and its
deduplication key. Extra columns are allowed and passed through.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALES = _schema(
    ("inventory_id", StringType()),
    ("store", IntegerType()),
    ("brand", IntegerType()),
    ("description", StringType()),
    ("size", StringType()),
    ("sales_quantity", IntegerType()),
    ("sales_dollars", DoubleType()),
    ("sales_price", DoubleType()),
    ("sales_date", DateType()),
    ("volume", StringType()),
    ("classification", IntegerType()),
    ("excise_tax", DoubleType()),
    ("vendor_no", IntegerType()),
    ("vendor_name", StringType()),
)

PURCHASES = _schema(
    ("inventory_id", StringType()),
    ("store", IntegerType()),
    ("brand", IntegerType()),
    ("description", StringType()),
    ("size", StringType()),
    ("vendor_number", IntegerType()),
    ("vendor_name", StringType()),
    ("po_number", LongType()),
    ("po_date", StringType()),
    ("receiving_date", StringType()),
    ("invoice_date", StringType()),
    ("pay_date", StringType()),
    ("purchase_price", DoubleType()),
    ("quantity", IntegerType()),
    ("dollars", DoubleType()),
    ("classification", IntegerType()),
)

PRICES = _schema(
    ("brand", IntegerType()),
    ("description", StringType()),
    ("price", DoubleType()),
    ("size", StringType()),
    ("volume", StringType()),
    ("classification", IntegerType()),
    ("purchase_price", DoubleType()),
    ("vendor_number", IntegerType()),
    ("vendor_name", StringType()),
)


def _stock(date_column: str) -> StructType:
    return _schema(
        ("inventory_id", StringType()),
        ("store", IntegerType()),
        ("city", StringType()),
        ("brand", IntegerType()),
        ("description", StringType()),
        ("size", StringType()),
        ("on_hand", IntegerType()),
        ("price", DoubleType()),
        (date_column, StringType()),
    )


STOCK_OPEN = _stock("start_date")
STOCK_CLOSE = _stock("end_date")

INVOICES = _schema(
    ("vendor_number", IntegerType()),
    ("vendor_name", StringType()),
    ("invoice_date", StringType()),
    ("po_number", LongType()),
    ("po_date", StringType()),
    ("pay_date", StringType()),
    ("quantity", IntegerType()),
    ("dollars", DoubleType()),
    ("freight", DoubleType()),
    ("approval", StringType()),
)

# Extract name -> declared schema.
# Sale lines in the order in which they reached the head office.
SALES_FEED = _schema(
    ("arrival_no", LongType()),
    ("arrived_at", TimestampNTZType()),
    ("store", IntegerType()),
    ("brand", IntegerType()),
    ("description", StringType()),
    ("size", StringType()),
    ("classification", IntegerType()),
    ("sales_quantity", IntegerType()),
    ("sales_dollars", DoubleType()),
    ("sales_price", DoubleType()),
    ("sales_date", DateType()),
)

EXTRACT_SCHEMAS: dict[str, StructType] = {
    "retail_sales": SALES,
    "purchase_lines": PURCHASES,
    "price_list": PRICES,
    "stock_open": STOCK_OPEN,
    "stock_close": STOCK_CLOSE,
    "vendor_invoices": INVOICES,
}
EXTRACTS: tuple[str, ...] = tuple(EXTRACT_SCHEMAS)

# Extract name -> bronze table name.
BRONZE_NAMES: dict[str, str] = {
    "retail_sales": "sales",
    "purchase_lines": "purchases",
    "price_list": "prices",
    "stock_open": "begin_inventory",
    "stock_close": "end_inventory",
    "vendor_invoices": "invoices",
}

# Extract name -> silver table name.
SILVER_NAMES: dict[str, str] = {
    "stock_open": "beg_inventory",
    "stock_close": "end_inventory",
    "price_list": "purchase_prices",
    "vendor_invoices": "invoice_purchases",
    "purchase_lines": "purchases",
    "retail_sales": "sales",
}

# Columns each cleaning step needs, after snake-casing.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "retail_sales": (
        "store", "brand", "description", "size", "classification",
        "sales_quantity", "sales_dollars", "sales_price", "sales_date",
    ),
    "purchase_lines": (
        "vendor_number", "vendor_name", "po_number", "brand", "description", "quantity",
        "purchase_price", "dollars", "po_date", "receiving_date", "invoice_date",
    ),
    "price_list": ("brand", "description", "price"),
    "stock_open": ("inventory_id", "brand", "description", "size", "on_hand", "price", "start_date"),
    "stock_close": ("inventory_id", "brand", "description", "size", "on_hand", "price", "end_date"),
    "vendor_invoices": (
        "vendor_number", "po_number", "quantity", "dollars", "freight", "invoice_date", "pay_date",
    ),
}

# Deduplication keys of the silver tables.
PURCHASE_KEY: tuple[str, ...] = ("vendor_number", "po_number", "brand", "description", "receiving_date")
INVOICE_KEY: tuple[str, ...] = ("vendor_number", "po_number", "invoice_date")
PRICE_KEY: tuple[str, ...] = ("brand", "description")
STOCK_KEY: tuple[str, ...] = ("inventory_id",)

# Product grains.
PRODUCT: tuple[str, ...] = ("brand", "description", "size")
PRODUCT_CLASS: tuple[str, ...] = ("brand", "description", "size", "classification")
COST_KEY: tuple[str, ...] = ("brand", "description")

# The ten published gold marts, in publishing order.
GOLD_MARTS: tuple[str, ...] = (
    "sales_enriched",
    "product_profitability",
    "brand_profitability",
    "loss_makers",
    "sales_by_store",
    "sales_time_series",
    "inventory_delta",
    "vendor_performance",
    "size_analysis",
    "classification_performance",
)
