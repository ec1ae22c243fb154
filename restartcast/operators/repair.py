"""Restart-marker repair of the training panel.

Each correction (unit_id, date_from, date_to) says the restart marker of a
unit sits on the wrong day: rows of that unit dated date_from lose the marker
(var16 = 0, kind left as it is) and rows dated date_to get it (var16 = 1,
var27 = 6).  Repeated corrections count once; a day that is the date_to of one
correction and the date_from of another keeps the marker.  Corrections that
match no row change nothing, and the row count never changes.

All corrections become one patch per (unit, day) and are applied by a single
left join, broadcast when the patch table is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restartcast.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from restartcast.schema import DATE, ENTITY, EVENT_KIND, FLAG, KIND


def marker_patches(fixes: DataFrame) -> DataFrame:
    """One row per (unit_id, reading_date) touched by a correction; ``patch_to`` is 1 if the day gains the marker."""
    fx = fixes.select(ENTITY, "date_from", "date_to").dropDuplicates()
    ends = fx.select(ENTITY, F.col("date_from").alias(DATE), F.lit(0).alias("patch_to")).unionByName(
        fx.select(ENTITY, F.col("date_to").alias(DATE), F.lit(1).alias("patch_to"))
    )
    return ends.groupBy(ENTITY, DATE).agg(F.max("patch_to").alias("patch_to"))


def repair_markers(
    train: DataFrame,
    fixes: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    flag_changes: bool = False,
) -> DataFrame:
    """Apply the corrections to a training panel; columns and row count are unchanged.

    With ``flag_changes`` a boolean column ``repaired`` tells whether the row's
    var16 or var27 changed.
    """
    patch = broadcast_if_small(marker_patches(fixes), broadcast_rows).alias("p")
    t = train.alias("t")
    joined = t.join(patch, (F.col(f"t.{ENTITY}") == F.col(f"p.{ENTITY}")) & (F.col(f"t.{DATE}") == F.col(f"p.{DATE}")), "left")
    to = F.col("p.patch_to")
    new_flag = F.when(to == 1, F.lit(1)).when(to == 0, F.lit(0)).otherwise(F.col(f"t.{FLAG}"))
    new_kind = F.when(to == 1, F.lit(EVENT_KIND)).otherwise(F.col(f"t.{KIND}"))
    out = []
    for c in train.columns:
        if c == FLAG:
            out.append(new_flag.cast("int").alias(FLAG))
        elif c == KIND:
            out.append(new_kind.cast("int").alias(KIND))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    if flag_changes:
        changed = ~new_flag.eqNullSafe(F.col(f"t.{FLAG}")) | ~new_kind.eqNullSafe(F.col(f"t.{KIND}"))
        out.append(changed.alias("repaired"))
    return joined.select(*out)
