"""Column-level helpers shared by all operators."""

from caskflow.functions.dates import iso_date, us_date
from caskflow.functions.names import normalize_name
from caskflow.functions.numeric import exact_mean, pct, ratio, round_half_away, scaled
from caskflow.functions.sizes import SIZE_RULES, litres_of, size_litres, size_millilitres

__all__ = [
    "SIZE_RULES",
    "exact_mean",
    "iso_date",
    "litres_of",
    "normalize_name",
    "pct",
    "ratio",
    "round_half_away",
    "scaled",
    "size_litres",
    "size_millilitres",
    "us_date",
]
