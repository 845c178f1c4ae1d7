"""Multiset comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 6):.6f}"))
        else:
            out.append((0, str(v)))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)) * 1e-6) + 1e-9
    return a == b


def _last_digit_flip(a, b) -> bool:
    """Values rounded to the same place that differ by one unit of that place.

    Two engines can round an exact half-unit tie to different neighbours,
    because their doubles for the tie land on either side of it.
    """
    if not (isinstance(a, float) and isinstance(b, float)):
        return False
    for places in (1, 2, 3, 4):
        unit = 10.0**-places
        if abs(round(a, places) - a) < 1e-9 and abs(round(b, places) - b) < 1e-9:
            return abs(abs(a - b) - unit) < 1e-9
    return False


def diff_rows(
    got: Iterable[Sequence],
    want: Iterable[Sequence],
    tol: float = 1e-6,
    limit: int = 5,
    tie_share: float = 0.01,
) -> list[str]:
    """Differences between two row multisets (empty when they match).

    Rows whose only differences are last-digit flips of rounded values are
    tolerated up to ``tie_share`` of the rows (at least two rows).
    """
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    ties = 0
    for a, b in zip(g, w):
        if len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b)):
            continue
        if len(a) == len(b) and all(_close(x, y, tol) or _last_digit_flip(x, y) for x, y in zip(a, b)):
            ties += 1
            continue
        problems.append(f"got {a}\n   want {b}")
        if len(problems) >= limit:
            break
    if ties > max(2, tie_share * len(w)):
        problems.append(f"{ties} rows differ by a rounding tie; more than allowed")
    return problems
