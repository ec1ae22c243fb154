"""Restart events and the date split.

An event is a kept row with a kind-6 restart marker (var16 = 1, var27 = 6)
whose previous kept row has a target: the points the forecast is about.  The
condition is applied after the history is numbered, so non-event rows still
serve as history and a placeholder restart can precede a later event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restartcast.schema import DATE, DEFAULT_CUTOFF, EVENT_KIND, FLAG, KIND, TARGET


def is_event(prev_target: str = "target_lag1", kind: int = EVENT_KIND) -> Column:
    return (F.col(FLAG) == 1) & (F.col(KIND) == kind) & F.col(prev_target).isNotNull()


def select_events(history: DataFrame, prev_target: str = "target_lag1", kind: int = EVENT_KIND) -> DataFrame:
    """Kept rows that are restarts of ``kind`` with some earlier working history."""
    return history.where(is_event(prev_target, kind))


def split_column(cutoff: str = DEFAULT_CUTOFF) -> Column:
    """'train' before the cutoff day, 'test' on or after it, whatever the source."""
    return F.when(F.col(DATE) < F.to_date(F.lit(cutoff)), F.lit("train")).otherwise(F.lit("test"))


def time_split(events: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return events.withColumn("split", split_column(cutoff))


def unlabelled(events: DataFrame) -> DataFrame:
    """Events whose output is still unknown: a target of exactly 0 (NULL excluded)."""
    return events.where(F.col(TARGET) == 0)
