"""Audits of the raw inputs and of the feature job.

All checks are grouped aggregates or joins against small, size-checked sides;
none of them changes or removes a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restartcast.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from restartcast.schema import DATE, DOMAINS, DOUBLE_COLUMNS, ENTITY, EVENT_KIND, FLAG, KIND, SEQ, TARGET

DEFAULT_LINE_BLOCK = 1 << 16


def _unpivot(one_row: DataFrame, table: str, entries: list[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row aggregate into (table_name, column_name, check, n_bad) rows."""
    structs = [
        F.struct(F.lit(col).alias("column_name"), F.lit(check).alias("check"), F.col(alias).cast("bigint").alias("n_bad"))
        for col, check, alias in entries
    ]
    return one_row.select(F.explode(F.array(*structs)).alias("e")).select(
        F.lit(table).alias("table_name"), "e.column_name", "e.check", "e.n_bad"
    )


def count_repeats(df: DataFrame, ignore: list[str]) -> DataFrame:
    """One-row DataFrame ``n``: rows beyond the first of each group of identical rows.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; partial
    aggregation collapses hot groups before the shuffle.
    """
    cols = [c for c in df.columns if c not in ignore]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    return groups.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint").alias("n"))


def panel_checks(raw: DataFrame, table: str) -> DataFrame:
    """Null, NaN, out-of-domain and repeat counts of one raw panel (NaN not yet turned into NULL)."""
    aggs, entries = [], []
    for c in raw.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"null__{c}"))
        entries.append((c, "null", f"null__{c}"))
        if c in DOUBLE_COLUMNS:
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"nan__{c}"))
            entries.append((c, "nan", f"nan__{c}"))
    for c, lo, hi in DOMAINS:
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col(c) < lo)
        if hi is not None:
            bad = bad | (F.col(c) > hi)
        aggs.append(F.count(F.when(F.col(c).isNotNull() & bad, 1)).alias(f"dom__{c}"))
        entries.append((c, "out_of_domain", f"dom__{c}"))
    counts = _unpivot(raw.agg(*aggs), table, entries)
    repeats = count_repeats(raw, [SEQ]).select(
        F.lit(table).alias("table_name"), F.lit("*").alias("column_name"), F.lit("repeat").alias("check"), F.col("n").alias("n_bad")
    )
    return counts.unionByName(repeats)


def fixes_checks(fixes: DataFrame, train: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Null, repeat and unmatched counts of the correction list against the training panel."""
    entries = [(c, "null", f"null__{c}") for c in fixes.columns]
    nulls = _unpivot(fixes.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null__{c}") for c in fixes.columns]), "marker_fixes", entries)
    repeats = count_repeats(fixes, []).select(
        F.lit("marker_fixes").alias("table_name"), F.lit("*").alias("column_name"), F.lit("repeat").alias("check"), F.col("n").alias("n_bad")
    )
    keys = [ENTITY, "date_from", "date_to"]
    fx = fixes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    fx_small = broadcast_if_small(fx, broadcast_rows)
    days = train.select(ENTITY, DATE)

    def hits(date_col: str, flag: str) -> DataFrame:
        j = days.join(fx_small, (days[ENTITY] == fx_small[ENTITY]) & (days[DATE] == fx_small[date_col]))
        return j.select(*[fx_small[k] for k in keys]).distinct().withColumn(flag, F.lit(1))

    matched = fx.join(hits("date_from", "_f"), keys, "left").join(hits("date_to", "_t"), keys, "left")
    unmatched = matched.agg(
        F.coalesce(F.sum(F.when(F.col("_f").isNull() | F.col("_t").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_bad")
    ).select(F.lit("marker_fixes").alias("table_name"), F.lit("*").alias("column_name"), F.lit("unmatched").alias("check"), "n_bad")
    return nulls.unionByName(repeats).unionByName(unmatched)


def next_positive_day(rows: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe row (unit_id, reading_date, line_no): the day of the first later row with target > 0.

    "Later" follows (reading_date, line_no).  The search runs on a per-(unit,
    day) table, so its window holds one row per day of a unit, never the
    unit's rows.
    """
    pos_days = rows.where(F.col(TARGET) > 0).groupBy(ENTITY, DATE).agg(F.max(SEQ).alias("_max_line"))
    probe_days = probes.select(ENTITY, DATE).distinct()
    days = pos_days.join(probe_days, [ENTITY, DATE], "full")
    w = Window.partitionBy(ENTITY).orderBy(DATE).rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn("_next_day", F.min(F.when(F.col("_max_line").isNotNull(), F.col(DATE))).over(w))
    j = probes.join(days, [ENTITY, DATE], "left")
    same_day = F.col("_max_line").isNotNull() & (F.col("_max_line") > F.col(SEQ))
    return j.withColumn("next_positive_date", F.when(same_day, F.col(DATE)).otherwise(F.col("_next_day"))).drop(
        "_max_line", "_next_day"
    )


def suspect_markers(train: DataFrame, fixes: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Kind-6 markers on zero-output days, the next working day, and whether a fix lists the day."""
    suspects = train.where((F.col(FLAG) == 1) & (F.col(KIND) == EVENT_KIND) & (F.col(TARGET) == 0)).select(SEQ, ENTITY, DATE)
    found = next_positive_day(train.select(ENTITY, DATE, SEQ, TARGET), suspects)
    listed = broadcast_if_small(
        fixes.select(ENTITY, F.col("date_from").alias(DATE)).distinct().withColumn("_listed", F.lit(True)), broadcast_rows
    )
    return found.join(listed, [ENTITY, DATE], "left").select(
        SEQ, ENTITY, DATE, "next_positive_date", F.coalesce("_listed", F.lit(False)).alias("listed")
    )


def late_flags(panel: DataFrame, line_block: int = DEFAULT_LINE_BLOCK) -> DataFrame:
    """Add ``late``: some row of the same unit with a smaller line_no has a later reading_date.

    The running maximum of reading_date in line_no order is computed in two
    bounded levels: per line block (a grouped max, then a running max over one
    row per block) and within a block (a window over at most ``line_block``
    rows).
    """
    d = panel.withColumn("_lb", F.floor(F.col(SEQ) / F.lit(line_block)).cast("long"))
    blocks = d.groupBy(ENTITY, "_lb").agg(F.max(DATE).alias("_bmax"))
    wb = Window.partitionBy(ENTITY).orderBy("_lb").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prev_blocks", F.max("_bmax").over(wb)).drop("_bmax")
    wr = Window.partitionBy(ENTITY, "_lb").orderBy(SEQ).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_prev_in_block", F.max(DATE).over(wr))
    d = d.join(blocks, [ENTITY, "_lb"], "left")
    prev = F.greatest(F.col("_prev_blocks"), F.col("_prev_in_block"))
    return d.withColumn("late", F.coalesce(prev > F.col(DATE), F.lit(False))).drop("_lb", "_prev_blocks", "_prev_in_block")
