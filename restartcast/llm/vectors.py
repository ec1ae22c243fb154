"""Helpers for tables of vectors: which take part, and how queries meet blocks of rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries are the rows whose id is a multiple of this.
EVERY = 100


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    return np.stack(column.to_numpy()).astype(float)


def best_of_each(query: np.ndarray, order: tuple[np.ndarray, ...], k: int) -> np.ndarray:
    """Indices of the first ``k`` entries of each query in the given order (most important key first)."""
    at = np.lexsort((*order[::-1], query))
    first = np.concatenate(([True], np.diff(query[at]) != 0)) if len(at) else np.zeros(0, bool)
    place = np.arange(len(at)) - np.flatnonzero(first)[np.cumsum(first) - 1] if len(at) else at
    return at[place < k]


def ranked(found: DataFrame, best_first: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best of ``found``, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(best_first, "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
