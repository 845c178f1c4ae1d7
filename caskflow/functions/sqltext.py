"""Plain-SQL text for the same rules, used to restate reports in standard SQL.

The reports carry SQL restatements written for DuckDB over the raw extracts,
registered as views under their own names. They are independent checks of the
DataFrame code: same rules, different engine. These helpers spell the shared
rules (strict date layouts, half-away rounding, size rules, survivor order).
"""

from __future__ import annotations

from collections.abc import Sequence

from caskflow.functions.sizes import DEFAULT_MILLILITRES, SIZE_RULES


def r(expr: str, scale: int) -> str:
    """Round half away from zero on the decimal value of ``expr``, as double."""
    return f"CAST(round(CAST(({expr}) AS DECIMAL(38, 9)), {scale}) AS DOUBLE)"


def us_date(col: str) -> str:
    """Date from text exactly MM/dd/yyyy naming a real day, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END"
    )


def iso_date(col: str) -> str:
    """Date from text exactly yyyy-MM-dd naming a real day, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


def order_by(columns: Sequence[str]) -> str:
    """Columns ascending with NULLs last, in the given order."""
    return ", ".join(f"{c} ASC NULLS LAST" for c in columns)


def size_millilitres(col: str) -> str:
    """Whole millilitres per bottle by the ordered size-label rules."""
    whens = []
    for needles, ml in SIZE_RULES:
        cond = " OR ".join(f"contains(upper({col}), '{n}')" for n in needles)
        whens.append(f"WHEN {cond} THEN {ml}")
    return f"(CASE {' '.join(whens)} ELSE {DEFAULT_MILLILITRES} END)"


def size_litres(col: str) -> str:
    """Litres per bottle by the ordered size-label rules."""
    return f"({size_millilitres(col)} / 1000.0)"


def litres_of(units: str, col: str) -> str:
    """Exact litres for ``units`` bottles: whole millilitres summed first."""
    return f"(CAST({units} AS BIGINT) * {size_millilitres(col)} / 1000.0)"


def pct(num: str, den: str, scale: int = 2) -> str:
    """100 * num / den rounded; NULL when den is 0 or NULL."""
    return f"CASE WHEN ({den}) <> 0 THEN {r(f'100.0 * (({num}) / ({den}))', scale)} END"


def exact_mean(units_sum: str, count: str, value_places: int, out_places: int) -> str:
    """Mean of whole 10^-value_places units, rounded half away from zero with integer division."""
    if out_places >= value_places:
        num, den = f"(({units_sum}) * {10 ** (out_places - value_places)})", f"({count})"
    else:
        num, den = f"({units_sum})", f"(({count}) * {10 ** (value_places - out_places)})"
    return (
        f"CASE WHEN {den} > 0 THEN CAST(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})) AS DOUBLE)"
        f" / {10.0 ** out_places} END"
    )


def scaled(col: str, places: int) -> str:
    """A value with at most ``places`` decimals as whole 10^-places units."""
    return f"CAST(round({col} * {10 ** places}) AS BIGINT)"


def money_mean(col: str, places: int, count: str | None = None) -> str:
    """Exact mean of a money column (scaled to whole millionths), rounded half away from zero."""
    return exact_mean(f"sum({scaled(col, 6)})", count or f"count({col})", 6, places)


def exact_pct(num: str, den: str, places: int = 2) -> str:
    """100 * num / den for whole-number counts, rounded half away from zero with integer division."""
    n = f"(CAST({num} AS BIGINT) * {100 * 10 ** places})"
    d = f"CAST({den} AS BIGINT)"
    return (
        f"CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE)"
        f" / {10.0 ** places} END"
    )
