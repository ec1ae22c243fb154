"""Lasso and elastic net on moments, with features that depend on each other and few rows."""

from __future__ import annotations

import numpy as np
import pytest

from restartcast.ml import gram


def _moments(n: int, seed: int):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 12))
    X[:, 4] = X[:, 3]
    X[:, 5] = X[:, :3].sum(axis=1)
    X[:, 6:10] = np.eye(4)[rng.integers(0, 4, n)]
    X[:, 10] = 0
    y = 2 * X[:, 0] - X[:, 3] + rng.normal(size=n)
    design = np.column_stack([np.ones(n), X])
    return X, y, design.T @ design, design.T @ y


@pytest.mark.parametrize("n", [2, 5, 12, 80])
@pytest.mark.parametrize("ratio", [1.0, 0.99])
def test_no_step_from_the_fit_lowers_its_loss(n, ratio):
    for seed in range(5):
        X, y, G, b = _moments(n, seed)
        loss = lambda v: ((y - v[0] - X @ v[1:]) ** 2).mean() / 2 + 0.01 * (ratio * np.abs(v[1:]).sum() + (1 - ratio) / 2 * (v[1:] ** 2).sum())
        fit = gram.solve_elastic_net(G, b, n, 0.01, ratio)
        steps = np.random.default_rng(seed).normal(size=(300, 13)) * 10.0 ** -np.arange(1, 4).repeat(100)[:, None]
        steps = np.vstack([steps, 1e-3 * np.eye(13), -1e-3 * np.eye(13)])
        assert min(loss(fit + s) for s in steps) >= loss(fit) - 1e-12


def test_variables_of_very_different_spread():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        X = rng.normal(size=(76, 20)) ** 3
        X[:, 0] = 300 * X[:, 1] ** 2
        X[:, 2] = np.sqrt(X[:, 0]) + 1e-3 * X[:, 3]
        y = X[:, 4] + 0.1 * X[:, 2] + rng.normal(size=76)
        design = np.column_stack([np.ones(76), X])
        fit = gram.solve_elastic_net(design.T @ design, design.T @ y, 76, 0.0005, 1.0)
        slope = X.T @ (y - design @ fit) / 76
        assert np.abs(slope).max() <= 0.0005 * 1.0001


def test_a_fit_that_does_not_converge_raises(monkeypatch):
    monkeypatch.setattr(gram, "_active_set_search", lambda H, c, l1: (np.full(len(c), 50.0), False))
    _, _, G, b = _moments(80, 0)
    with pytest.raises(RuntimeError, match="did not converge"):
        gram.solve_elastic_net(G, b, 80, 0.01, 0.99, max_sweeps=0)
