"""Rounding and guarded division.

Money is held as double, as in the extracts. Spark's ``round`` rounds half away
from zero on the shortest decimal form of the double, which is what the reports
publish. Sums of cent values stay exact to far below a cent, so rounding a sum
gives the cent that exact arithmetic gives; only values within about 1e-9 of a
half cent can land on either neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value: Column, scale: int) -> Column:
    """Round to ``scale`` decimal places, halves away from zero."""
    return F.round(value, scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded to ``scale``; NULL on a 0 or NULL denominator."""
    return F.round(F.lit(100.0) * ratio(numerator, denominator), scale)


def scaled(value: Column, places: int) -> Column:
    """A value known to have at most ``places`` decimals, as a whole number of 10^-places units."""
    return F.round(value * F.lit(10.0**places)).cast("long")


def exact_mean(units_sum: Column, count: Column, value_places: int, out_places: int) -> Column:
    """Mean of values held as whole 10^-value_places units, rounded half away from zero.

    ``units_sum`` is the exact (integer) sum of the scaled values and ``count``
    how many there are. The rounding is done on integers, so a mean that sits
    exactly on a half unit (3.125 for two margins of 3.12 and 3.13) always goes
    away from zero, whatever order the values were added in. NULL when
    ``count`` is 0 or NULL. Exact while |sum| * 10^out_places stays below 2^52.
    """
    if out_places >= value_places:
        num = units_sum * F.lit(10 ** (out_places - value_places))
        den = count
    else:
        num = units_sum
        den = count * F.lit(10 ** (value_places - out_places))
    half_up = F.floor(F.try_divide((F.abs(num) * 2 + den).cast("double"), (den * 2).cast("double")))
    return F.when(den > 0, F.signum(num) * half_up / F.lit(10.0**out_places))


# Exact decimal form of a money value held as double (its shortest decimal digits).
MONEY_DECIMAL = "decimal(20,6)"


def money(value: Column) -> Column:
    """A double money value as an exact decimal, so sums do not depend on order."""
    return value.cast(MONEY_DECIMAL)


def decimal_mean(total: Column, count: Column, places: int) -> Column:
    """``total / count`` (a decimal sum and a count) rounded half away from zero, as double.

    The casts leave room for 19 places in the division, far below the rounding
    place, whatever sums ``total`` went through. NULL when ``count`` is 0.
    """
    mean = F.try_divide(total.cast("decimal(22,6)"), count.cast("decimal(12,0)"))
    return F.round(mean, places).cast("double")


def exact_pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``100 * numerator / denominator`` for whole-number counts, rounded half away from zero exactly.

    NULL when the denominator is 0 or NULL. Both operands must be integers.
    """
    num = numerator.cast("long") * F.lit(100 * 10**places)
    den = denominator.cast("long")
    half_up = F.floor(
        F.try_divide((F.abs(num) * 2 + F.abs(den)).cast("double"), (F.abs(den) * 2).cast("double"))
    )
    return F.when(den != 0, F.signum(num) * F.signum(den) * half_up / F.lit(10.0**places))
