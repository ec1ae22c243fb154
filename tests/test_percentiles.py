"""Exact percentiles against numpy, with ties, nulls, skewed group sizes and an empty table."""

from __future__ import annotations

import numpy as np
import pytest

from restartcast.operators.percentiles import exact_percentiles

FRACTIONS = [0.25, 0.5, 0.75]


@pytest.mark.parametrize("few", [0, 10_000])
def test_equal_to_numpy(spark, few):
    rng = np.random.default_rng(5)
    sizes = {"large": 6001, "other": 2500}
    data = {g: np.stack([rng.normal(size=n), rng.integers(0, 4, n), np.full(n, 7.0), rng.exponential(size=n).round(2)], axis=1) for g, n in sizes.items()}
    rows = [(g, [float(v) for v in r]) for g, x in data.items() for r in x] + [("large", [None] * 4), ("other", None)]
    df = spark.createDataFrame(rows, "g string, v array<double>").repartition(5)
    got = {(r["g"], r["place"]): r["q"] for r in exact_percentiles(df, "g", "v", 4, FRACTIONS, few=few).collect()}
    assert len(got) == 8
    for (g, place), q in got.items():
        assert q == pytest.approx(np.quantile(data[g][:, place], FRACTIONS), rel=1e-12)


def test_few_values_and_none(spark):
    df = spark.createDataFrame([(0, [1.0]), (0, [2.0]), (0, [4.0]), (0, [8.0]), (1, [3.0])], "g int, v array<double>")
    got = {r["g"]: r["q"] for r in exact_percentiles(df, "g", "v", 1, FRACTIONS).collect()}
    assert got == {0: [1.75, 3.0, 5.0], 1: [3.0, 3.0, 3.0]}
    assert exact_percentiles(df.limit(0), "g", "v", 1, FRACTIONS).count() == 0
