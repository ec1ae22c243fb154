"""Validation folds over training events.

Both fold schemes cut an ordered list of n rows into k consecutive blocks;
the first ``n mod k`` blocks get one extra row.  The contiguous scheme orders
rows by (unit_id, reading_date, line_no); the shuffled scheme orders them by a
seeded 64-bit hash of (source, line_no), so the assignment depends only on the
seed and the row key, not on partitioning or input order.

Global positions come from range partitioning (sampled bounds balance the
partitions even when one unit holds most rows), a per-partition count and a
running offset over the partitions, never from a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restartcast.session import reliable_checkpoint

# Rows per range partition when numbering rows globally.
ROWS_PER_RANGE = 1 << 20


def global_positions(df: DataFrame, order: Sequence[str | Column], pos_col: str = "_gpos") -> DataFrame:
    """0-based position of each row in the total order ``order`` (which must be unique)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = df.count()
    parts = max(1, -(-n // ROWS_PER_RANGE))
    ranged = df.repartitionByRange(parts, *order_cols).withColumn("_pid", F.spark_partition_id())
    # Pin the range assignment so both uses below (and any recomputation) see the same partitions.
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    w = Window.partitionBy("_pid").orderBy(*order_cols)
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(pos_col, F.col("_off") + F.row_number().over(w) - 1)
    return out.drop("_pid", "_off")


def fold_of(pos: Column, n: int, k: int) -> Column:
    """Fold of a 0-based position when n rows are cut into k blocks, larger blocks first."""
    q, m = divmod(n, k)
    big = (q + 1) * m
    if q == 0:
        return pos.cast("int")
    return F.when(pos < big, F.floor(pos / (q + 1))).otherwise(F.lit(m) + F.floor((pos - big) / q)).cast("int")


def kfold_contiguous(df: DataFrame, k: int = 5, order: Sequence[str] = ("unit_id", "reading_date", "line_no", "source")) -> DataFrame:
    """Add ``fold``: k consecutive blocks in (unit_id, reading_date, line_no) order."""
    n = df.count()
    ranked = global_positions(df, list(order))
    return ranked.withColumn("fold", fold_of(F.col("_gpos"), n, k)).drop("_gpos")


def shuffle_key(seed: int, keys: Sequence[str] = ("source", "line_no")) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in keys])


def kfold_shuffled(df: DataFrame, k: int = 5, seed: int = 156, keys: Sequence[str] = ("source", "line_no")) -> DataFrame:
    """Add ``fold``: balanced folds in the order of a seeded hash of the row key."""
    n = df.count()
    d = df.withColumn("_h", shuffle_key(seed, keys))
    ranked = global_positions(d, ["_h", *keys])
    return ranked.withColumn("fold", fold_of(F.col("_gpos"), n, k)).drop("_gpos", "_h")
