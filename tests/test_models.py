"""Model building blocks against brute-force NumPy versions on small rows built here."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from restartcast.ml.folds import kfold_contiguous, kfold_shuffled
from restartcast.ml.models import ElasticNet, KernelRidge, Lasso
from restartcast.ml.scaling import fit_robust_scalers


def _rows(spark, X, y, groups=None):
    groups = groups if groups is not None else [0] * len(y)
    data = [(int(g), [float(v) for v in x], float(t)) for g, x, t in zip(groups, X, y)]
    return spark.createDataFrame(data, "group int, features array<double>, label double")


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(7)
    X = rng.normal(size=(60, 4))
    X[5] = X[4]  # a repeated row
    X[:, 3] = np.round(X[:, 3])  # a column with ties
    y = 1.5 + X @ np.array([0.8, -0.5, 0.0, 0.3]) + rng.normal(scale=0.1, size=60)
    return X, y


def test_robust_scaler_matches_numpy_percentiles(spark, sample):
    X, y = sample
    sc = fit_robust_scalers(_rows(spark, X, y), 4, group="group")[0]
    q1, med, q3 = np.percentile(X, [25, 50, 75], axis=0)
    assert np.allclose(sc.center, med)
    iqr = np.where(q3 - q1 == 0, 1.0, q3 - q1)
    assert np.allclose(sc.scale, iqr)


def test_kernel_ridge_equals_dual_solution(spark, sample):
    X, y = sample
    d, alpha, c = 4, 3.0, 2.5
    fitted = KernelRidge(alpha=alpha, coef0=c).fit(_rows(spark, X, y), [0], d)
    K = (X @ X.T / d + c) ** 2
    dual = np.linalg.solve(K + alpha * np.eye(len(y)), y)
    Xt = X[:7] + 0.3
    want = ((Xt @ X.T / d + c) ** 2) @ dual
    design, w = fitted.models[0]
    assert np.allclose(design(Xt) @ w, want, rtol=1e-6, atol=1e-8)


@pytest.mark.parametrize("model", [Lasso(alpha=0.01, scaled=False), ElasticNet(alpha=0.02, l1_ratio=0.5, scaled=False)])
def test_penalised_linear_meets_optimality_conditions(spark, sample, model):
    X, y = sample
    fitted = model.fit(_rows(spark, X, y), [0], 4)
    _, w = fitted.models[0]
    b, coef = w[0], w[1:]
    r = y - b - X @ coef
    n = len(y)
    assert abs(r.mean()) < 1e-7
    grad = -X.T @ r / n + model.alpha * (1 - model.l1_ratio) * coef
    l1 = model.alpha * model.l1_ratio
    for g, c in zip(grad, coef):
        if abs(c) > 1e-10:
            assert g == pytest.approx(-l1 * np.sign(c), abs=1e-6)
        else:
            assert abs(g) <= l1 + 1e-6


def test_groups_fit_independently(spark, sample):
    X, y = sample
    both = _rows(spark, np.vstack([X, X[:30]]), np.concatenate([y, y[:30]]), [0] * 60 + [1] * 30)
    fitted = KernelRidge(alpha=1.0).fit(both, [0, 1], 4)
    alone = KernelRidge(alpha=1.0).fit(_rows(spark, X[:30], y[:30]), [0], 4)
    assert np.allclose(fitted.models[1][1], alone.models[0][1])


def test_contiguous_folds_are_ordered_blocks(spark):
    rows = [(i % 7, i, "train", f"2016-01-{1 + i % 28:02d}") for i in range(53)]
    df = spark.createDataFrame(rows, "unit_id int, line_no int, source string, reading_date string")
    got = kfold_contiguous(df, 5).toPandas().sort_values(["unit_id", "reading_date", "line_no", "source"])
    sizes = got["fold"].value_counts().sort_index().tolist()
    assert sizes == [11, 11, 11, 10, 10]
    assert got["fold"].is_monotonic_increasing


def test_shuffled_folds_are_balanced_and_seeded(spark):
    df = spark.createDataFrame([("train", i) for i in range(103)], "source string, line_no int")
    a = kfold_shuffled(df, 5, seed=3).toPandas().sort_values("line_no")
    b = kfold_shuffled(df, 5, seed=3).toPandas().sort_values("line_no")
    assert sorted(a["fold"].value_counts().tolist()) == [20, 20, 21, 21, 21]
    assert a["fold"].tolist() == b["fold"].tolist()
    assert a["fold"].tolist() != sorted(a["fold"].tolist())


def test_driver_receives_weights_not_moments(spark, monkeypatch):
    received = []
    collect = RDD.collect

    def watched(rdd):
        found = collect(rdd)
        received.append(len(pickle.dumps(found)))
        return found

    monkeypatch.setattr(RDD, "collect", watched)
    X = np.random.default_rng(5).normal(size=(60, 20))
    rows = spark.createDataFrame([(0, x.tolist(), float(x[0])) for x in X], "group int, features array<double>, label double").repartition(6)
    weights = KernelRidge().fit(rows, [0], 20).models[0][1]
    assert len(weights) == 231
    assert received and max(received) < 4 * 8 * 231
