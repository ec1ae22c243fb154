"""The kept, numbered history of each unit and its lag features.

Stopped days are removed before any lag is taken: a row is kept when
``target > 0`` or it carries a restart marker (``var16 = 1``), so placeholder
restarts (target 0) stay.  Within a unit, kept rows are ordered by
reading_date, then source ('train' first), then line_no; ``pos`` is the 1-based
position in that order and "previous row" always means ``pos - 1``.

Lags are raw (``name_lagk``, NULL when the row does not exist or its value is
NULL) and padded (lag k falls back to padded lag k - 1).  Row statistics are
taken over padded lags 1..10, never the row itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restartcast.functions.columns import (
    log1p_guarded,
    padded,
    row_max,
    row_mean_var,
    row_median,
    row_min,
    safe_div,
)
from restartcast.operators.sequence import DEFAULT_BLOCK_ROWS, DEFAULT_CHUNK_ROWS, positions_and_lags
from restartcast.operators.sizing import DEFAULT_BROADCAST_ROWS
from restartcast.schema import DATE, ENTITY, FLAG, SCORE, SEQ, SIGNAL, TARGET, TRAIN

SRC_RANK = "_src_rank"
HISTORY_ORDER = [DATE, SRC_RANK, SEQ]

# Depth of the lags the feature job takes of each signal.
LAG_DEPTHS = {"var1": 10, "log_var1": 10, "target": 5, "log_target": 15}
# Row statistics use padded lags 1..STAT_DEPTH.
STAT_DEPTH = 10


def is_kept(flag: str = FLAG, target: str = TARGET) -> Column:
    """A working day or a restart marker; a NULL target is not > 0."""
    return (F.col(target) > 0) | (F.col(flag) == 1)


def drop_downtime(panel: DataFrame) -> DataFrame:
    """Rows of working days and restart markers, columns unchanged."""
    return panel.where(is_kept())


def signal_expressions() -> dict[str, Column]:
    """The four lagged signals: var1, ln(1 + var1), target and ln(1 + target)."""
    return {
        "var1": F.col(SIGNAL),
        "log_var1": log1p_guarded(SIGNAL),
        "target": F.col(TARGET),
        "log_target": log1p_guarded(TARGET),
    }


def number_history(
    kept: DataFrame,
    depths: Mapping[str, int] | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    extra: Mapping[str, tuple[Column, int]] | None = None,
) -> DataFrame:
    """Kept rows with ``pos`` and the raw lags requested in ``depths`` (signal -> depth).

    ``extra`` adds lags of other expressions: name -> (expression, depth).
    """
    exprs = signal_expressions()
    lag_specs = {name: (exprs[name], d) for name, d in (depths or {}).items() if d > 0}
    lag_specs.update(dict(extra or {}))
    ranked = kept.withColumn(SRC_RANK, F.when(F.col("source") == TRAIN, 0).when(F.col("source") == SCORE, 1).otherwise(2))
    out = positions_and_lags(
        ranked,
        ENTITY,
        HISTORY_ORDER,
        lag_specs,
        block_rows=block_rows,
        chunk_rows=chunk_rows,
        broadcast_rows=broadcast_rows,
    )
    return out.drop(SRC_RANK)


def raw_lags(name: str, depth: int) -> list[Column]:
    return [F.col(f"{name}_lag{k}") for k in range(1, depth + 1)]


def padded_lags(name: str, depth: int) -> list[Column]:
    """Padded lags 1..depth of a signal from its raw lags, named ``{name}_{k}``."""
    return [c.alias(f"{name}_{k}") for k, c in enumerate(padded(raw_lags(name, depth)), start=1)]


def with_padded(df: DataFrame, depths: Mapping[str, int]) -> DataFrame:
    """Add padded lag columns ``{name}_{k}`` so later statistics read columns, not nested expressions."""
    return df.select("*", *[c for name, d in depths.items() for c in padded_lags(name, d)])


def padded_cols(name: str, depth: int = STAT_DEPTH) -> list[Column]:
    """References to already materialised padded lag columns 1..depth."""
    return [F.col(f"{name}_{k}") for k in range(1, depth + 1)]


def lag_extrema(name: str) -> list[Column]:
    cols = padded_cols(name)
    return [row_min(cols).alias(f"{name}_min"), row_max(cols).alias(f"{name}_max")]


def lag_median(name: str) -> Column:
    return row_median(padded_cols(name)).alias(f"{name}_median")


def lag_moments(df: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """Mean, sample variance and deviation of padded lags 1..10, in staged projections.

    Each stage reads the previous stage's columns, which keeps the generated
    code small (the variance refers to the mean ten times).
    """
    means = df.select(
        *keep,
        *[c for n in names for c in padded_cols(n)],
        *[row_mean_var(padded_cols(n))[0].alias(f"{n}_mean") for n in names],
    )
    var_cols = []
    for n in names:
        mean = F.col(f"{n}_mean")
        sq = None
        cnt = None
        for c in padded_cols(n):
            term = F.coalesce((c - mean) * (c - mean), F.lit(0.0))
            one = F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0))
            sq = term if sq is None else sq + term
            cnt = one if cnt is None else cnt + one
        var_cols.append(F.when(cnt > 1, sq / (cnt - 1)).alias(f"{n}_var"))
    variances = means.select(*keep, *[F.col(f"{n}_mean") for n in names], *var_cols)
    out = []
    for n in names:
        out += [F.col(f"{n}_mean"), F.col(f"{n}_var"), F.sqrt(F.col(f"{n}_var")).alias(f"{n}_std")]
    return variances.select(*keep, *out)


def ratio_columns() -> list[Column]:
    """Needs padded var1 and log_var1 columns."""
    v1, lv1 = F.col(SIGNAL), log1p_guarded(SIGNAL)
    v1_min = row_min(padded_cols("var1"))
    lv1_min = row_min(padded_cols("log_var1"))
    return [
        safe_div(v1, F.col("var1_1")).alias("var1_over_1"),
        safe_div(v1, v1_min).alias("var1_over_min"),
        safe_div(lv1, F.col("log_var1_1")).alias("log_var1_over_1"),
        safe_div(lv1, lv1_min).alias("log_var1_over_min"),
    ]


def diff_columns() -> list[Column]:
    """Needs padded var1 and log_var1 columns."""
    v1, lv1 = F.col(SIGNAL), log1p_guarded(SIGNAL)
    return [
        (v1 - F.col("var1_1")).alias("var1_minus_1"),
        (v1 - row_min(padded_cols("var1"))).alias("var1_minus_min"),
        (lv1 - row_min(padded_cols("log_var1"))).alias("log_var1_minus_min"),
    ]
