"""Scalar and row-wise column expressions.

All helpers return ``pyspark.sql.Column`` objects made of built-in functions, so
they stay inside whole-stage code generation.  Missing values are SQL NULL
only: guarded functions return NULL where the plain maths would give an
infinite or NaN value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, zero and error codes included, is kept."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def finite(x: Column) -> Column:
    """NULL for infinite or NaN values."""
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(INF)), x)


def log1p_guarded(c: str | Column) -> Column:
    """ln(1 + x), NULL when x is NULL or x <= -1 (so the code -999 gives NULL)."""
    x = _col(c).cast("double")
    return F.when(x > -1.0, finite(F.log1p(x)))


def expm1(c: str | Column) -> Column:
    """exp(x) - 1, the inverse of ``log1p_guarded``; NULL stays NULL."""
    return finite(F.expm1(_col(c)))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when either side is NULL, the divisor is 0 or the result is not finite."""
    num, den = _col(a), _col(b)
    return F.when(den != 0.0, finite(num / den))


def padded(raw: Sequence[Column]) -> list[Column]:
    """Padded lags from raw lags 1..K.

    Lag 1 is never filled.  Lag k (k >= 2) is the raw lag k when it is not NULL,
    else padded lag k - 1.  Written flat as ``coalesce(raw_k, ..., raw_1)`` so the
    expression depth stays linear.
    """
    out = [raw[0]]
    for k in range(2, len(raw) + 1):
        out.append(F.coalesce(*[raw[j] for j in range(k - 1, -1, -1)]))
    return out


def row_min(cols: Sequence[Column]) -> Column:
    """Smallest non-NULL value across the columns; NULL when all are NULL."""
    return F.least(*cols)


def row_max(cols: Sequence[Column]) -> Column:
    """Largest non-NULL value across the columns; NULL when all are NULL."""
    return F.greatest(*cols)


def _count(cols: Sequence[Column]) -> Column:
    total = None
    for c in cols:
        term = F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total


def _sum(cols: Sequence[Column]) -> Column:
    total = None
    for c in cols:
        term = F.coalesce(c, F.lit(0.0))
        total = term if total is None else total + term
    return total


def row_mean_var(cols: Sequence[Column]) -> tuple[Column, Column, Column]:
    """Mean, sample variance (divisor n - 1) and standard deviation across columns.

    NULL values are skipped.  The mean is NULL when no value is present; the
    variance and deviation are NULL for fewer than two values.  Two passes (mean,
    then squared deviations) keep the variance exact for repeated values.
    """
    n = _count(cols)
    mean = F.when(n > 0, _sum(cols) / n)
    sq = None
    for c in cols:
        term = F.coalesce((c - mean) * (c - mean), F.lit(0.0))
        sq = term if sq is None else sq + term
    var = F.when(n > 1, sq / (n - 1))
    return mean, var, F.sqrt(var)


def row_median(cols: Sequence[Column]) -> Column:
    """Exact median across columns, NULLs skipped; mean of the middle two for an even count."""
    arr = F.array_sort(F.array_compact(F.array(*cols)))
    n = F.size(arr)
    lo = F.get(arr, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(arr, F.floor(n / 2).cast("int"))
    return F.when(n > 0, (lo + hi) / 2.0)


def month_flag_columns(date_col: str | Column, prefix: str = "month") -> list[Column]:
    """Twelve 0/1 indicator columns of the calendar month, whatever months occur."""
    m = F.month(_col(date_col))
    return [F.when(m == k, 1).otherwise(0).cast("int").alias(f"{prefix}_{k}") for k in range(1, 13)]
