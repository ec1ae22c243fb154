"""Column expressions built from Spark's built-in functions (all JVM-side)."""

from restartcast.functions.columns import (
    log1p_guarded,
    expm1,
    safe_div,
    month_flag_columns,
    padded,
    row_min,
    row_max,
    row_mean_var,
    row_median,
    nan_to_null,
)

__all__ = [
    "log1p_guarded",
    "expm1",
    "safe_div",
    "month_flag_columns",
    "padded",
    "row_min",
    "row_max",
    "row_mean_var",
    "row_median",
    "nan_to_null",
]
