"""Joins with a side whose size is measured before it is broadcast.

A broadcast join leaves the large side where it is, but the broadcast table
is copied to every executor, so it must be small. These helpers count the
small side (and the bytes of its text columns) in one cheap aggregate and
broadcast it only when the estimate is within a bound; beyond the bound the
join is left to a shuffle join, which adaptive execution can still split
when one key is very frequent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def broadcast_limit(df: DataFrame, max_bytes: int | None) -> int:
    """The bound to use: ``max_bytes`` if given; none if the session turns broadcast joins off."""
    if max_bytes is not None:
        return max_bytes
    if str(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")).strip() == "-1":
        return -1
    return DEFAULT_BROADCAST_BYTES


def measured_bytes(small: DataFrame, row_bytes: int, text_columns: Sequence[str] = ()) -> int:
    """An upper estimate of ``small`` in memory: rows times ``row_bytes`` plus its text."""
    sizes = small.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.length(c)).alias(f"chars_{i}") for i, c in enumerate(text_columns)],
    ).first()
    chars = sum(sizes[f"chars_{i}"] or 0 for i in range(len(text_columns)))
    return sizes["rows"] * row_bytes + 4 * chars


def broadcast_if_small(
    small: DataFrame,
    row_bytes: int,
    text_columns: Sequence[str] = (),
    max_bytes: int | None = None,
) -> DataFrame:
    """``small`` with a broadcast hint when its measured size is within the bound."""
    limit = broadcast_limit(small, max_bytes)
    if limit < 0:
        return small
    return F.broadcast(small) if measured_bytes(small, row_bytes, text_columns) <= limit else small
