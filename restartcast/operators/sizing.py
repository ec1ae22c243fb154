"""Size-checked broadcasting.

A side is broadcast only after counting it: below the row limit the join is a
broadcast hash join with no shuffle of the large side; above it the plain
DataFrame is returned and Spark plans a shuffle join, which adaptive execution
may still split for skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold and still be broadcast (a few narrow columns per row).
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``."""
    if max_rows <= 0:
        return df
    return F.broadcast(df) if df.count() <= max_rows else df
