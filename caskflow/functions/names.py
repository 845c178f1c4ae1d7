"""Snake-casing of extract column headers.

Source headers come in CamelCase (``PONumber``, ``onHand``, ``SalesDate``). Silver
tables use snake case. Names that start with an underscore are left alone, and
an existing underscore is kept, so ``Vendor_Name`` becomes ``vendor__name``.
"""

from __future__ import annotations

import re

# An uppercase letter that starts an Upper-then-lower run, not at the start.
_BEFORE_CAPITALISED_WORD = re.compile(r"(?<=.)(?=[A-Z][a-z])", re.DOTALL)
# An uppercase letter right after a lowercase letter or a digit.
_AFTER_LOWER_OR_DIGIT = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def normalize_name(name: str) -> str:
    """Return the snake-case silver name of a source column header."""
    if name.startswith("_"):
        return name
    spaced = _BEFORE_CAPITALISED_WORD.sub("_", name)
    spaced = _AFTER_LOWER_OR_DIGIT.sub("_", spaced)
    return spaced.lower().strip()
