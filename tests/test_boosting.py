"""Boosted trees: each model sees its own rows alone, and both ways of growing give the same trees."""

from __future__ import annotations

import pickle
from dataclasses import replace

import numpy as np
from pyspark import RDD

from restartcast.ml.boosting import BoostParams, boost, predict_raw, tree_arrays

PARAMS = BoostParams(n_trees=12, learning_rate=0.3, feature_fraction=1.0)


def _rows(spark, X, y, held):
    data = [(i, x.tolist(), float(t), [not h, True], [bool(h), False]) for i, (x, t, h) in enumerate(zip(X, y, held))]
    return spark.createDataFrame(data, "id long, features array<double>, label double, member array<boolean>, valid array<boolean>")


def _sample():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(120, 3)).round(1)
    return X, np.where(X[:, 0] > 0, 2.0, 0.0) + X[:, 1], np.arange(120) % 4 == 0


def test_trees_fit_and_ignore_held_out_rows(spark):
    X, y, held = _sample()
    fit = boost(_rows(spark, X, y, held), ["id"], 2, PARAMS, d=3, valid="valid")
    assert fit.train_l2[-1][0] < 0.2 * y.var()
    changed = X.copy()
    changed[held] = 100 + changed[held] * 7
    other = boost(_rows(spark, changed, y, held), ["id"], 2, PARAMS, d=3, valid="valid")
    assert other.trees[0] == fit.trees[0]
    assert other.trees[1] != fit.trees[1]


def test_trees_do_not_depend_on_how_rows_are_spread(spark):
    X, y, held = _sample()
    rows = _rows(spark, X, y, held)
    params = replace(PARAMS, n_trees=5, checkpoint_every=2, early_stopping_rounds=2)
    one = boost(rows, ["id"], 2, params, d=3, valid="valid")
    for model_rows in (60, 1000):
        many = boost(rows, ["id"], 2, replace(params, rows_per_task=50, model_rows_per_task=model_rows), d=3, valid="valid")
        assert many.trees == one.trees
        assert list(many.init) == list(one.init)
        assert list(many.best_round) == list(one.best_round)
        assert np.array_equal(np.array(many.valid_l2), np.array(one.valid_l2), equal_nan=True)


def test_first_split_is_the_best_of_all(spark):
    X, y, held = _sample()
    fit = boost(_rows(spark, X, y, held), ["id"], 2, replace(PARAMS, n_trees=1, num_leaves=2, bagging_fraction=1.0), d=3)
    errors = {}
    for j in range(3):
        for cut in np.unique(X[:, j])[:-1]:
            sides = y[X[:, j] <= cut], y[X[:, j] > cut]
            if min(map(len, sides)) >= PARAMS.min_data_in_leaf:
                errors[j, cut] = sum(((s - s.mean()) ** 2).sum() for s in sides)
    feature, at = fit.trees[1][0][:2]
    assert np.isclose(errors[feature, fit.thresholds[1][feature][at]], min(errors.values()))


def test_a_model_without_rows_has_no_trees(spark):
    rows = spark.createDataFrame([(i, [float(i % 7)], float(i % 7), [True, False]) for i in range(40)], "id long, features array<double>, label double, member array<boolean>")
    for most in (100, 10):
        fit = boost(rows, ["id"], 2, replace(PARAMS, n_trees=2, rows_per_task=most), d=1)
        assert [len(t) for t in fit.trees] == [2, 0]
        assert fit.init[1] == 0


def test_histograms_stay_with_the_tasks(spark, monkeypatch):
    received = []
    collect = RDD.collect

    def watched(rdd):
        found = collect(rdd)
        received.append(len(pickle.dumps(found)))
        return found

    monkeypatch.setattr(RDD, "collect", watched)
    X, y, held = _sample()
    fit = boost(_rows(spark, X, y, held), ["id"], 2, replace(PARAMS, n_trees=2, rows_per_task=50, model_rows_per_task=60), d=3, valid="valid")
    assert len(fit.trees[0]) == 2
    assert received and max(received) < 2000  # one model's histogram of a feature has 4,080 bytes
