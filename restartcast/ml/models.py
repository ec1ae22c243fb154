"""The regression models, each fitted on many training sets at once.

A *training set* is a group id; a row may belong to several (for
cross-validation a row belongs to every training set but its own fold's).
``fit`` takes rows already expanded to ``(group, features, label)`` and fits
one model per group from a single distributed pass (or one pass per solver
iteration); ``predict`` returns a column evaluating, for each row, the model
of the group named in a column.  All models work on ``label = ln(1 + target)``.

- ``Lasso`` / ``ElasticNet``: robust scaling refitted per group, then the
  exact penalised least squares on the scaled moments.
- ``KernelRidge``: degree-2 polynomial kernel, solved in primal form.
- ``Huber``: robust scaling, L2-penalised Huber loss by Newton passes.
- ``BoostedTrees``: histogram gradient boosting (``ml.boosting``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame

from restartcast.ml import gram
from restartcast.ml.scaling import fit_robust_scalers

D = 42


@dataclass
class Fitted:
    """Per-group fitted parameters: group -> (design, weights)."""

    models: dict
    extra: dict = field(default_factory=dict)


class Model:
    name = "model"
    scaled = False

    def design(self, scaler, d):
        raise NotImplementedError

    def _scalers(self, rows: DataFrame, d: int) -> dict:
        if not self.scaled:
            return {}
        return fit_robust_scalers(rows, d, group="group")

    def fit(self, rows: DataFrame, groups: list[int], d: int = D) -> Fitted:
        raise NotImplementedError

    def predict(self, fitted: Fitted, df: DataFrame, group_col: str, d: int = D) -> Column:
        return gram.design_predict(df, group_col, fitted.models, d)


class ElasticNet(Model):
    """``RSS/(2n) + alpha*rho*|w|_1 + alpha*(1-rho)*|w|^2/2`` on robust-scaled features."""

    scaled = True

    def __init__(self, alpha: float = 0.0005, l1_ratio: float = 0.99, name: str = "elastic_net", scaled: bool = True):
        self.alpha, self.l1_ratio, self.name, self.scaled = alpha, l1_ratio, name, scaled

    def fit(self, rows, groups, d=D):
        scalers = self._scalers(rows, d)
        designs = {g: gram.linear_design(scalers.get(g), d) for g in groups}
        moments = gram.grouped_moments(rows, "group", designs, d)
        out = {}
        for g in groups:
            if g not in moments:
                continue
            G, b, _, n = moments[g]
            out[g] = (designs[g], gram.solve_elastic_net(G, b, n, self.alpha, self.l1_ratio))
        return Fitted(out, {"scalers": scalers})


class Lasso(ElasticNet):
    def __init__(self, alpha: float = 0.0005, name: str = "lasso", scaled: bool = True):
        super().__init__(alpha, 1.0, name, scaled)


class KernelRidge(Model):
    """Kernel ridge with ``k(x, v) = (x.v / d + coef0)^2``, no intercept."""

    def __init__(self, alpha: float = 60.0, coef0: float = 2.5, scaled: bool = False, name: str = "kernel_ridge"):
        self.alpha, self.coef0, self.scaled, self.name = alpha, coef0, scaled, name

    def fit(self, rows, groups, d=D):
        scalers = self._scalers(rows, d)
        designs = {g: gram.poly_design(scalers.get(g), d, self.coef0) for g in groups}
        alpha = self.alpha
        weights = gram.grouped_moments(rows, "group", designs, d, solve=lambda G, b, yy, n: gram.solve_ridge(G, b, alpha))
        out = {g: (designs[g], weights[g]) for g in groups if g in weights}
        return Fitted(out, {"scalers": scalers})


class Huber(Model):
    """``mean(H(y - b - w.z)) + alpha |w|^2 / 2`` with threshold ``epsilon``, on robust-scaled features."""

    scaled = True

    def __init__(self, alpha: float = 0.05, epsilon: float = 0.1, name: str = "huber", scaled: bool = True):
        self.alpha, self.epsilon, self.name, self.scaled = alpha, epsilon, name, scaled

    def fit(self, rows, groups, d=D):
        scalers = self._scalers(rows, d)
        designs = {g: gram.linear_design(scalers.get(g), d) for g in groups}
        present = {r["group"] for r in rows.select("group").distinct().collect()}
        designs = {g: v for g, v in designs.items() if g in present}
        betas = gram.fit_huber_grouped(rows, "group", designs, d, self.alpha, self.epsilon)
        return Fitted({g: (designs[g], betas[g]) for g in designs}, {"scalers": scalers})


def coefficient_rows(fitted: Fitted, group: int, names: list[str]) -> list[tuple[str, float]]:
    """``(term, coefficient)`` rows of a fitted linear model: the intercept, then one per feature."""
    _, w = fitted.models[group]
    return [("intercept", float(w[0]))] + [(n, float(v)) for n, v in zip(names, w[1:])]

