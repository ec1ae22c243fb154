"""Exact per-entity positions and lags that stay balanced under skew.

A plain ``Window.partitionBy(entity)`` sends an entity's whole history to one
task.  That is right for entities of up to ``chunk_rows`` rows, and then no
other shuffle of the rows is needed.  An entity holding a third of all rows
would stall the job, so the ordered rows of larger ones are cut into bounded
pieces:

1. *Blocks.*  The block key is the order key with its last (unique, integral)
   column divided by ``block_rows``, so a block never holds more than
   ``block_rows`` rows.  A grouped count gives each block's size (map-side
   partial aggregation), and a running sum over the blocks of one entity gives
   each block's start position.  That window sees one row per block, so it is
   bounded by the entity's number of blocks, not its rows.
2. *Chunks.*  Blocks are grouped into chunks of about ``chunk_rows`` rows by
   their start position.  The last blocks of a chunk that hold the final
   ``halo`` positions are copied into the next chunk, so every row finds its
   ``halo`` predecessors inside its own chunk.
3. One window partitioned by (entity, chunk) and ordered by the order key
   yields the 1-based position (chunk base + row number) and all lags; the
   copied halo rows are then dropped.

Every window partition is bounded by ``chunk_rows + block_rows + halo`` rows,
positions are exact, and the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restartcast.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

DEFAULT_BLOCK_ROWS = 1 << 16
DEFAULT_CHUNK_ROWS = 1 << 20


def _block_map(rows: DataFrame, blk: list[str], halo: int, chunk_rows: int) -> DataFrame:
    """Start position and chunk of every block, and once more for blocks that the next chunk looks back at (``_halo``)."""
    entity, *within = blk
    w_blocks = Window.partitionBy(entity).orderBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*blk)
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_start", F.coalesce(F.sum("_cnt").over(w_blocks), F.lit(0)).cast("long"))
        .withColumn("_chunk", F.floor(F.col("_start") / F.lit(chunk_rows)).cast("long"))
    )
    block_map = starts.select(*blk, "_start", "_chunk", F.lit(False).alias("_halo"))
    if halo == 0:
        return block_map
    w_chunks = Window.partitionBy(entity).orderBy("_chunk")
    following = (
        starts.groupBy(entity, "_chunk")
        .agg(F.min("_start").alias("_first"))
        .select(entity, "_chunk", F.lead("_chunk").over(w_chunks).alias("_next_chunk"), F.lead("_first").over(w_chunks).alias("_next_first"))
        .where(F.col("_next_chunk").isNotNull())
    )
    copies = (
        starts.join(following, [entity, "_chunk"])
        .where(F.col("_start") + F.col("_cnt") > F.col("_next_first") - F.lit(halo))
        .select(*blk, "_start", F.col("_next_chunk").alias("_chunk"), F.lit(True).alias("_halo"))
    )
    return block_map.unionByName(copies)


def positions_and_lags(
    df: DataFrame,
    entity: str,
    order: Sequence[str],
    lags: Mapping[str, tuple[Column, int]] | None = None,
    pos_col: str = "pos",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``pos_col`` and raw lag columns ``{name}_lag{k}`` for k = 1..depth.

    ``order`` lists the columns that order one entity's rows; the last one must
    be integral and unique within the others (a line number).  ``lags`` maps a
    name to (value expression, depth).  A lag is the value at position
    ``pos - k`` of the same entity, NULL when that row does not exist; nothing
    is filled.
    """
    lags = dict(lags or {})
    halo = max([d for _, d in lags.values()], default=0)
    if block_rows + halo > chunk_rows:
        raise ValueError("chunk_rows must be at least block_rows + the largest lag depth")
    *prefix, last = list(order)
    blk = [entity, *prefix, "_blk"]

    base = df.withColumn("_blk", F.floor(F.col(last) / F.lit(block_rows)).cast("long"))
    for name, (expr, _) in lags.items():
        base = base.withColumn(f"_v_{name}", expr)

    # At most one entity for each chunk_rows rows is heavy, so this side stays small.
    heavy = df.groupBy(entity).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > chunk_rows).select(entity)
    if heavy.isEmpty():
        rows = base.withColumns({"_start": F.lit(0), "_chunk": F.lit(0), "_halo": F.lit(False)})
    else:
        blocks = _block_map(base.join(F.broadcast(heavy), entity, "left_semi"), blk, halo, chunk_rows)
        whole = {"_start": F.coalesce("_start", F.lit(0)), "_chunk": F.coalesce("_chunk", F.lit(0)), "_halo": F.coalesce("_halo", F.lit(False))}
        rows = base.join(broadcast_if_small(blocks, broadcast_rows), blk, "left").withColumns(whole)
    w = Window.partitionBy(entity, "_chunk").orderBy(*order)
    cols = [
        (F.first("_start").over(w) + F.row_number().over(w)).cast("int").alias(pos_col),
    ]
    for name, (_, depth) in lags.items():
        for k in range(1, depth + 1):
            cols.append(F.lag(f"_v_{name}", k).over(w).alias(f"{name}_lag{k}"))
    out = rows.select(*df.columns, "_halo", *cols).where(~F.col("_halo")).drop("_halo")
    return out
