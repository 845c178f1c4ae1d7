"""Joining a large fact table to a lookup table.

A lookup (cost per product, list price per product) is usually small next to
the facts it labels, and broadcasting it avoids shuffling the facts. Its size is
not known before it is built, though: it grows with the product catalogue. So
the lookup is materialised once, its size measured with one aggregate, and it
is broadcast only below a byte limit; above it the join falls back to a shuffle
join, with adaptive execution splitting skewed keys. The materialised copy is a
reliable checkpoint, which Spark's cleaner removes once nothing refers to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caskflow.session import checkpoint_dir

BROADCAST_LIMIT_CONF = "spark.caskflow.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Bytes per non-string value, plus row overhead, for the size estimate.
_FIXED_WIDTH = 8
_ROW_OVERHEAD = 16


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_LIMIT_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_BYTES


def measured_bytes(df: DataFrame) -> tuple[int, int]:
    """Row count and estimated in-memory bytes of ``df``, in one aggregate job."""
    width = F.lit(_ROW_OVERHEAD)
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            width = width + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        else:
            width = width + F.lit(_FIXED_WIDTH)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on equal ``on`` columns (NULL keys never match).

    The lookup is materialised and measured; it is broadcast only when its measured
    size is within ``max_broadcast_bytes`` (default from the session setting
    ``spark.caskflow.broadcast.maxBytes``, else 64 MiB). Otherwise both sides are
    shuffled on the keys.
    """
    return facts.join(_materialised(facts, lookup, max_broadcast_bytes), list(on), how)


def split_by_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], max_broadcast_bytes: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """``facts`` with and without a match in ``lookup``, which is materialised once as in ``lookup_join``."""
    right = _materialised(facts, lookup, max_broadcast_bytes)
    return facts.join(right, list(on), "left_semi"), facts.join(right, list(on), "left_anti")


def _materialised(facts: DataFrame, lookup: DataFrame, max_broadcast_bytes: int | None) -> DataFrame:
    limit = broadcast_limit(facts) if max_broadcast_bytes is None else max_broadcast_bytes
    checkpoint_dir(facts.sparkSession)
    kept = lookup.checkpoint(eager=True)
    _, size = measured_bytes(kept)
    return F.broadcast(kept) if size <= limit else kept
