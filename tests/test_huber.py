"""Huber regression reaches the minimum of its objective, also far from the start and with outlying labels."""

from __future__ import annotations

import numpy as np
import pytest

from restartcast.ml import gram
from restartcast.ml.models import Huber


def _fit(spark, X, y, alpha=0.05):
    rows = spark.createDataFrame([(0, x.tolist(), float(t)) for x, t in zip(X, y)], "group int, features array<double>, label double")
    return Huber(alpha=alpha, scaled=False).fit(rows, [0], X.shape[1]).models[0][1]


def _gradient(X, y, beta, alpha=0.05):
    psi = np.clip(y - beta[0] - X @ beta[1:], -0.1, 0.1)
    return np.concatenate([[-psi.mean()], -X.T @ psi / len(y) + alpha * beta[1:]])


@pytest.mark.parametrize("level", [0.0, 5.0, 400.0])
def test_gradient_vanishes(spark, level):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(200, 4))
    X[:, 3] = 0
    y = level + X @ np.array([1.0, -0.5, 0.2, 0]) + rng.normal(scale=0.3, size=200)
    beta = _fit(spark, X, y)
    assert np.abs(_gradient(X, y, beta)).max() < 1e-8
    assert abs(beta[0] - level) < 0.3


def test_outliers_move_it_less_than_least_squares(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(200, 3))
    y = 5 + X @ np.array([1.0, -0.5, 0.2]) + rng.normal(scale=0.2, size=200)
    raised = y.copy()
    raised[:4] += 5
    squares = lambda t: np.linalg.lstsq(np.column_stack((np.ones(200), X)), t, rcond=None)[0]
    moved = np.abs(_fit(spark, X, raised) - _fit(spark, X, y)).max()
    assert moved < np.abs(squares(raised) - squares(y)).max()


def test_unfinished_fit_raises(spark):
    X, y = np.arange(20.0).reshape(-1, 1), np.arange(20.0) ** 2
    rows = spark.createDataFrame([(0, x.tolist(), float(t)) for x, t in zip(X, y)], "group int, features array<double>, label double")
    with pytest.raises(RuntimeError, match="converge"):
        gram.fit_huber_grouped(rows, "group", {0: gram.linear_design(None, 1)}, 1, 0.05, max_iter=1)
