"""Averaging, stacking and the whole forecast over the smallest tables, with few trees: what must hold between their results."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from restartcast.ml.boosting import BoostParams
from restartcast.plans import model_jobs, panel_jobs

BASE = ["lasso", "elastic_net", "kernel_ridge", "huber", "boosted_trees"]
ROW = ["source", "line_no"]


@pytest.fixture(scope="module", autouse=True)
def few_trees():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(model_jobs, "boost_params", lambda: BoostParams(n_trees=30, learning_rate=0.1))
        patch.setattr(model_jobs, "_MEMO", {})
        yield


def test_average_is_the_mean_of_the_base_models(spark, tiny):
    got = model_jobs.average_ensemble(spark, tiny).toPandas()
    assert len(got) == model_jobs.complete_rows(spark, tiny).count()
    assert np.allclose(got["prediction"], got[BASE].mean(axis=1))


def test_held_out_predictions_cover_each_training_event_once(spark, tiny):
    got = model_jobs.oof_predictions(spark, tiny).toPandas()
    folds = model_jobs.kfold_shuffled_query(spark, tiny).toPandas()[[*ROW, "fold"]]
    assert sorted(got["model"].unique()) == sorted(BASE)
    assert not got.duplicated(["model", *ROW]).any()
    joined = got.merge(folds, on=[*ROW, "fold"])
    assert len(joined) == len(got) == len(BASE) * len(folds)
    assert np.isfinite(got["prediction"]).all()


def test_stack_is_a_kernel_ridge_on_held_out_predictions(spark, tiny):
    """The stack's predictions equal the dual solution on the inputs that the other queries show."""
    names = model_jobs.E.META_ORDER
    label = model_jobs.training_rows(spark, tiny).select(*ROW, "label").toPandas()
    held = model_jobs.oof_predictions(spark, tiny).toPandas().pivot(index=ROW, columns="model", values="prediction").reset_index().merge(label, on=ROW)
    inputs = model_jobs.stack_meta_features(spark, tiny).toPandas().pivot(index=ROW, columns="model", values="meta_feature").reset_index()
    got = model_jobs.stacked_ensemble(spark, tiny).toPandas().merge(inputs, on=ROW)
    x, z = held[names].to_numpy(), got[names].to_numpy()
    weights = np.linalg.solve((x @ x.T / len(names) + 2.5) ** 2 + 0.1 * np.eye(len(x)), held["label"])
    assert np.allclose((z @ x.T / len(names) + 2.5) ** 2 @ weights, got["prediction"], rtol=1e-5, atol=1e-5)


def test_forecast_writes_every_test_event_again_on_a_rerun(spark, tiny, tmp_path):
    out = str(tmp_path / "forecast")
    for _ in range(2):
        got = model_jobs.restart_output_forecast(spark, tiny, out).toPandas()
    tests = panel_jobs.time_split(spark, tiny).where(F.col("split") == "test").toPandas()
    assert sorted(got.iloc[:, 0]) == sorted(tests["unit_id"])
    report = json.loads(spark.read.text(f"{out}/report").first()[0])
    assert set(report["cv_mape"]) == {*BASE, "averaged", "stacked"}
    board = model_jobs.model_leaderboard(spark, tiny).toPandas()
    assert list(board.sort_values("rank")["mape"]) == sorted(report["cv_mape"].values())
    own = {name: query(spark, tiny).first()["mape"] for name, query in {"lasso": model_jobs.cv_mape, "huber": model_jobs.huber_cv_mape, "boosted_trees": model_jobs.boosted_trees_cv_mape}.items()}
    assert own == pytest.approx({name: report["cv_mape"][name] for name in own})
