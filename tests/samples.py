"""The sample extracts that tests run over, as folders and as DuckDB views."""

from __future__ import annotations

import os

import duckdb

TABLES = ("retail_sales", "purchase_lines", "price_list", "stock_open", "stock_close", "vendor_invoices")


def data_dir(name: str) -> str:
    """A sample folder (``sf0.001``, ``sf0.01``, ``odd`` ...) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
