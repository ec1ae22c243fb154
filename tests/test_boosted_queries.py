"""What must hold between the queries on boosted trees, with few trees."""

from __future__ import annotations

import os

import numpy as np
import pytest

from restartcast.ml.boosting import BoostParams
from restartcast.plans import model_jobs
from restartcast.schema import FEATURES


@pytest.fixture(scope="module", autouse=True)
def few_trees():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(model_jobs, "boost_params", lambda: BoostParams(n_trees=30, learning_rate=0.2))
        patch.setattr(model_jobs, "EARLY_MAX_TREES", 60)
        patch.setattr(model_jobs, "EARLY_PATIENCE", 5)
        patch.setattr(model_jobs, "_MEMO", {})
        yield


@pytest.fixture
def folder(tiny):
    return os.path.join(os.path.dirname(tiny), "sf0.01")


def test_importance_ranks_every_feature_by_its_splits(spark, folder):
    got = model_jobs.importance_ranking(spark, folder).toPandas()
    assert sorted(got["feature"]) == sorted(FEATURES)
    want = got.sort_values(["split", "feature"], ascending=[False, True])
    assert list(want["rank"]) == list(range(1, 43))
    assert 0 < got["split"].sum() <= 60
    assert got["gain"].sum() == pytest.approx(100) and (got.loc[got["split"] == 0, "gain"] == 0).all()


def test_each_fold_stops_after_its_smallest_held_out_error(spark, folder):
    best = model_jobs.boost_early_stopping(spark, folder).toPandas().set_index("fold")
    curve = model_jobs.learning_curve(spark, folder).toPandas()
    assert sorted(best.index) == list(range(5))
    for fold, own in curve.groupby("fold"):
        valid = own[own["split"] == "valid"].sort_values("round")
        assert list(valid["round"]) == list(range(1, len(own) // 2 + 1))
        at = best.loc[fold, "best_round"]
        assert valid["l2"].min() == best.loc[fold, "valid_l2"] == valid["l2"].iloc[at - 1]
        assert len(valid) == min(60, at + 5)
    assert np.isfinite(best[["valid_mape", "all_mape"]]).all(axis=None)
