"""Robust scaling: (x - median) / IQR per feature, fitted on training rows only.

``fit_robust_scalers`` uses exact percentiles (linear interpolation between
order statistics) and groups by a training-set id, so the scalers of all
cross-validation training sets come from one job.  A zero IQR is
replaced by 1 so constant-ish columns such as rare month flags survive.
``fit_approx_robust_scaler`` uses ``percentile_approx`` for training sets too
large for exact percentiles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restartcast.operators.percentiles import exact_percentiles


@dataclass
class RobustScaler:
    center: np.ndarray
    scale: np.ndarray

    def transform(self, X: np.ndarray) -> np.ndarray:
        return (X - self.center) / self.scale


def _element(i: int):
    return F.col("features")[i]


def fit_robust_scalers(df: DataFrame, d: int, group: str | None = None) -> dict:
    """Exact scalers per group value (or under key None), from a ``features`` array column."""
    key = group or "_all"
    rows = df.select(key, "features") if group else df.select(F.lit(0).alias(key), "features")
    found: dict = {}
    for r in exact_percentiles(rows, key, "features", d, [0.25, 0.5, 0.75]).collect():
        found.setdefault(r[key] if group else None, np.full((d, 3), np.nan))[r["place"]] = r["q"]
    if not group:
        found.setdefault(None, np.full((d, 3), np.nan))
    out = {}
    for name, qs in found.items():
        iqr = qs[:, 2] - qs[:, 0]
        scale = np.where((iqr == 0) | np.isnan(iqr), 1.0, iqr)
        out[name] = RobustScaler(np.nan_to_num(qs[:, 1]), scale)
    return out


def fit_approx_robust_scaler(df: DataFrame, d: int, accuracy: int = 10000) -> tuple[RobustScaler, np.ndarray, np.ndarray]:
    """Scaler from approximate quartiles: rank error at most n / accuracy."""
    aggs = [
        F.percentile_approx(_element(i), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias(f"q{i}")
        for i in range(d)
    ]
    r = df.agg(*aggs).collect()[0]
    qs = np.array([r[f"q{i}"] for i in range(d)], dtype=float)
    iqr = qs[:, 2] - qs[:, 0]
    scale = np.where(iqr == 0, 1.0, iqr)
    return RobustScaler(qs[:, 1], scale), qs[:, 0], qs[:, 2]
