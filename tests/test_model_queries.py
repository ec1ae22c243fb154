"""Model queries over the smallest tables, against direct fits and their own laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from restartcast.ml import ensembles as E
from restartcast.ml.models import KernelRidge
from restartcast.plans import model_jobs as MJ


def test_grid_search_cell_equals_direct_fit(spark, tiny):
    grid = MJ.kernel_ridge_grid_search(spark, tiny).toPandas()
    assert len(grid) == 23 * 22
    assert grid["is_best"].sum() == 1
    c, alpha = 300.0, 2000.0
    got = grid[(grid.coef0 == c) & (grid.alpha == alpha)]["mean_r2"].iloc[0]

    model = KernelRidge(alpha=alpha, coef0=c, scaled=True, name="k")
    folds = MJ.contiguous_folds(spark, tiny).withColumn("sets", E.cv_sets("fold", MJ.K))
    fits = E.fit_groups(folds, list(range(MJ.K)), [model])
    pred = E.predict_groups(fits, [model], folds.withColumn("group", F.col("fold"))).toPandas()
    r2 = []
    for f, part in pred.groupby("fold"):
        y, p = part["label"].to_numpy(), part["k"].to_numpy()
        r2.append(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert got == pytest.approx(np.mean(r2), rel=1e-6, abs=1e-8)
    best = grid[grid.is_best].iloc[0]
    assert best["mean_r2"] == grid["mean_r2"].max()
