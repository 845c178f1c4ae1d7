"""Bottle size labels to litres.

Labels are free text (``750mL``, ``1.75L``, ``750mL 3 Pk``, ``Liter``). The rules
are tried in order on the upper-cased label and the first rule with a matching
substring wins; a label that matches nothing, or a NULL label, counts as a
standard 750 mL bottle. Pack counts are ignored on purpose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered (substrings of the upper-cased label, millilitres) rules and the default.
SIZE_RULES: tuple[tuple[tuple[str, ...], int], ...] = (
    (("1.75L", "1750"), 1750),
    (("1L", "1000"), 1000),
    (("750",), 750),
    (("500",), 500),
    (("375",), 375),
    (("200",), 200),
    (("100",), 100),
)
DEFAULT_MILLILITRES = 750


def size_millilitres(
    size: Column | str,
    rules: Sequence[tuple[Sequence[str], int]] = SIZE_RULES,
    default: int = DEFAULT_MILLILITRES,
) -> Column:
    """Whole millilitres per bottle for a size label column, by the ordered substring rules.

    Volumes are summed in whole millilitres and turned into litres once, so
    totals are exact and rounding them to cents-like places never depends on
    the order of a floating-point sum.
    """
    label = F.upper(F.col(size) if isinstance(size, str) else size)
    expr = None
    for needles, ml in rules:
        cond = None
        for needle in needles:
            hit = label.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(ml)) if expr is None else expr.when(cond, F.lit(ml))
    if expr is None:
        return F.lit(default)
    # A NULL label makes every test NULL, so it falls through to the default.
    return expr.otherwise(F.lit(default))


def size_litres(size: Column | str) -> Column:
    """Litres per bottle for a size label column."""
    return size_millilitres(size) / F.lit(1000.0)


def litres_of(units: Column, size: Column | str) -> Column:
    """Exact litres for ``units`` bottles of a size label: whole millilitres, then litres."""
    return (units.cast("long") * size_millilitres(size)) / F.lit(1000.0)
