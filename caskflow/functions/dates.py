"""Strict parsing of date text.

The extracts carry dates as text in several layouts. Only one layout per column
is accepted; anything else (other layouts, blanks, ``TBD``, impossible dates such
as 02/30) becomes NULL instead of failing the job. The regular-expression guard
keeps the accepted layout exact (two-digit month and day, four-digit year, no
surrounding spaces) whatever leniency the datetime parser has. A column that holds
dates already passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE_PATTERN = "MM/dd/yyyy"
US_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
ISO_DATE_PATTERN = "yyyy-MM-dd"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _strict(text: Column, shape: str, pattern: str) -> Column:
    parsed = F.when(text.cast("string").rlike(shape), F.try_to_date(text.cast("string"), pattern))
    return F.when(F.typeof(text) == "date", text.try_cast("date")).otherwise(parsed)


def us_date(text: Column | str) -> Column:
    """Date from text that is exactly ``MM/dd/yyyy`` and names a real day, else NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return _strict(col, US_DATE_SHAPE, US_DATE_PATTERN)


def iso_date(text: Column | str) -> Column:
    """Date from text that is exactly ``yyyy-MM-dd`` and names a real day, else NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return _strict(col, ISO_DATE_SHAPE, ISO_DATE_PATTERN)
