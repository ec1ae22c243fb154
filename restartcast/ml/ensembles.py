"""Fitting base models on many training sets, cross-validation, averaging and stacking.

A *training-set plan* gives every training row an array ``sets`` of the group
ids whose training set contains it.  Gram-based models see the rows exploded
by ``sets``; boosting sees one membership flag per group.  One call fits every
group of every base model, so all folds of a validation (or of a stack)
share their passes over the data.

Prediction with group g's model for a row is ``predict(model, rows, group)``
where ``group`` is a column naming g; rows needing several groups' models are
exploded by group first and grouped back by key afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restartcast.ml.boosting import BoostParams, boost, boost_predict
from restartcast.ml.models import D, ElasticNet, Huber, KernelRidge, Lasso, Model

KEYS = ["source", "line_no"]


class BoostedTrees:
    """Histogram gradient boosting wrapper with the same fit/predict shape as the Gram models."""

    def __init__(self, params: BoostParams | None = None, name: str = "boosted_trees"):
        self.params = params or BoostParams()
        self.name = name


def base_models(boost_params: BoostParams | None = None) -> list:
    """The five base models in stacking order: lasso, elastic net, kernel ridge, boosted trees, Huber."""
    return [
        Lasso(alpha=0.0005),
        ElasticNet(alpha=0.0005, l1_ratio=0.99),
        KernelRidge(alpha=60.0, coef0=2.5),
        BoostedTrees(boost_params),
        Huber(alpha=0.05, epsilon=0.1),
    ]


@dataclass
class FitSet:
    """Fitted models of every group for each base model."""

    fitted: dict
    groups: list[int]

    def predict(self, name: str, model, rows: DataFrame, group_col: str = "group") -> Column:
        f = self.fitted[name]
        if isinstance(model, BoostedTrees):
            return boost_predict(f, group_col, model_map={g: i for i, g in enumerate(self.groups)})
        return model.predict(f, rows, group_col, D)


def fit_groups(train: DataFrame, groups: list[int], models: list, d: int = D) -> FitSet:
    """Fit each model once per group; ``train`` has ``sets``, ``features``, ``label`` and the keys."""
    fitted = {}
    exploded = train.select(*KEYS, F.explode("sets").alias("group"), "features", "label").where(
        F.col("group").isin(groups)
    )
    for m in models:
        if isinstance(m, BoostedTrees):
            member = F.array(*[F.array_contains("sets", g) for g in groups])
            rows = train.select(*KEYS, "features", "label", member.alias("member"))
            fitted[m.name] = boost(rows, KEYS, len(groups), m.params, d=d)
        else:
            fitted[m.name] = m.fit(exploded, groups, d)
    return FitSet(fitted, groups)


def predict_groups(fits: FitSet, models: list, rows: DataFrame, group_col: str = "group") -> DataFrame:
    """Add one prediction column per model, using the model of the group in ``group_col``.

    A model may predict by a column (``predict``) or, like estimators of
    ``pyspark.ml``, by a whole table (``add_predictions``).
    """
    out = rows
    for m in models:
        if hasattr(m, "add_predictions"):
            out = m.add_predictions(fits.fitted[m.name], out, group_col)
        else:
            out = out.withColumn(m.name, fits.predict(m.name, m, out, group_col))
    return out


def cv_sets(fold_col: str, k: int) -> Column:
    """Training sets of a k-fold validation: every fold's id but the row's own."""
    return F.filter(F.array(*[F.lit(i) for i in range(k)]), lambda g: g != F.col(fold_col))


def mean_of(cols: list[str]) -> Column:
    total = None
    for c in cols:
        total = F.col(c) if total is None else total + F.col(c)
    return total / F.lit(float(len(cols)))


# Meta model of the stack: kernel ridge on the five out-of-fold predictions.
META_ORDER = ["lasso", "elastic_net", "kernel_ridge", "boosted_trees", "huber"]


def meta_model() -> KernelRidge:
    return KernelRidge(alpha=0.1, coef0=2.5, name="meta")
