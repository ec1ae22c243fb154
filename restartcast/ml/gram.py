"""Distributed moment matrices and the solvers that run on them.

Linear, kernel and Huber models only need sums over rows: the Gram matrix of
a design matrix, its product with the label, and (for Huber) the same sums
weighted by the residuals.  Each Spark task turns its Arrow batches into
NumPy arrays and adds up partial sums per training set.  Tasks also combine
these partials, training set by training set, and solve the large systems:
the driver gets one result for each training set, however many tasks there are.

Design maps:

- ``linear_design``: ``[1, z]`` with z the robust-scaled features.
- ``poly_design``: the exact finite feature map of the degree-2 polynomial
  kernel ``k(x, v) = (g x.v + c)^2``: ``[c, sqrt(2gc) x_i, g x_i^2,
  sqrt(2) g x_i x_j (i < j)]``, so ``phi(x).phi(v) = k(x, v)`` and kernel
  ridge is solved in primal form, ``(P'P + alpha I) w = P'y``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restartcast.ml.scaling import RobustScaler

Design = Callable[[np.ndarray], np.ndarray]


class linear_design:
    """``[1, (x - center) / scale]``."""

    def __init__(self, scaler: RobustScaler | None, d: int):
        self.scaler, self.d = scaler, d
        self.width = d + 1

    def __call__(self, X: np.ndarray) -> np.ndarray:
        Z = self.scaler.transform(X) if self.scaler is not None else X
        return np.hstack([np.ones((X.shape[0], 1)), Z])


class poly_design:
    """Explicit feature map of ``(x.v / d + c)^2`` on optionally scaled inputs."""

    def __init__(self, scaler: RobustScaler | None, d: int, coef0: float, gamma: float | None = None):
        self.scaler, self.d, self.c = scaler, d, float(coef0)
        self.g = 1.0 / d if gamma is None else float(gamma)
        self.iu, self.ju = np.triu_indices(d, 1)
        self.width = 1 + 2 * d + len(self.iu)

    def __call__(self, X: np.ndarray) -> np.ndarray:
        Z = self.scaler.transform(X) if self.scaler is not None else X
        n = Z.shape[0]
        g, c = self.g, self.c
        return np.hstack(
            [
                np.full((n, 1), c),
                np.sqrt(2.0 * g * c) * Z if c >= 0 else np.zeros_like(Z),
                g * Z * Z,
                np.sqrt(2.0) * g * Z[:, self.iu] * Z[:, self.ju],
            ]
        )


def _matrix(batch: pa.RecordBatch, name: str, d: int) -> np.ndarray:
    col = batch.column(batch.schema.get_field_index(name))
    values = col.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(col), d)


def _vector(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)


_PARTIAL_SCHEMA = T.StructType([T.StructField("group", T.IntegerType()), T.StructField("data", T.BinaryType())])


def _sums(partials: DataFrame, groups: int, finish: Callable[[int, np.ndarray], object]) -> dict:
    """``finish(group, sum)`` of every group, computed by up to ``groups`` tasks."""
    tasks = max(1, min(groups, partials.sparkSession.sparkContext.defaultParallelism))
    parts = partials.rdd.map(lambda r: (r[0], np.frombuffer(r[1])))
    return parts.reduceByKey(np.add, tasks).map(lambda item: (item[0], finish(*item))).collectAsMap()


#: Rows that are mapped to a design at once; the polynomial map makes 946 numbers of each.
DESIGN_ROWS = 2048


def _slices(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[at : at + DESIGN_ROWS] for at in range(0, len(rows), DESIGN_ROWS)]


# Budget for the moment matrices one task returns in a pass.
MOMENT_BYTES = 32 << 20


def grouped_moments(
    df: DataFrame,
    group_col: str,
    designs: Mapping[int, Design],
    d: int,
    features: str = "features",
    label: str = "label",
    solve: Callable = lambda *moments: moments,
) -> dict:
    """Per training set g: ``solve(P'P, P'y, y'y, n)`` for the design ``designs[g]``, by default the moments themselves.

    Tasks call ``solve``, so wide moments need not reach the driver.

    Groups are taken in chunks whose moment matrices fit ``MOMENT_BYTES`` per
    task result, so wide designs (the polynomial map has 946 columns) over
    many training sets never build one oversized result; each chunk is one
    pass over the rows of its groups.
    """
    designs = dict(designs)
    widest = max((dz.width for dz in designs.values()), default=1)
    per_pass = max(1, MOMENT_BYTES // (8 * (widest * widest + widest + 2)))
    keys = sorted(designs)
    if len(keys) > per_pass:
        out: dict = {}
        for start in range(0, len(keys), per_pass):
            chunk = keys[start : start + per_pass]
            sub = df.where(F.col(group_col).isin(chunk))
            out.update(grouped_moments(sub, group_col, {k: designs[k] for k in chunk}, d, features, label, solve))
        return out

    def partial(batches):
        acc: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            X = _matrix(batch, features, d)
            y = _vector(batch, label).astype(float)
            grp = _vector(batch, group_col).astype(int)
            for g in np.unique(grp).tolist():
                for own in _slices(np.flatnonzero(grp == g)):
                    P, yy = designs[g](X[own]), y[own]
                    vec = np.concatenate([(P.T @ P).ravel(), P.T @ yy, [yy @ yy, float(len(own))]])
                    acc[g] = acc[g] + vec if g in acc else vec
        if acc:
            yield pa.RecordBatch.from_pydict(
                {"group": list(acc.keys()), "data": [v.tobytes() for v in acc.values()]},
                schema=pa.schema([("group", pa.int32()), ("data", pa.binary())]),
            )

    def solved(g: int, v: np.ndarray):
        p = designs[g].width
        return solve(v[: p * p].reshape(p, p), v[p * p : -2], float(v[-2]), float(v[-1]))

    return _sums(df.select(group_col, features, label).mapInArrow(partial, _PARTIAL_SCHEMA), len(designs), solved)


def solve_ridge(G: np.ndarray, b: np.ndarray, alpha: float) -> np.ndarray:
    """Solve ``(G + alpha I) w = b`` after equilibrating by the diagonal."""
    A = G + alpha * np.eye(G.shape[0])
    s = np.sqrt(np.clip(np.diag(A), 1e-300, None))
    As = A / s[:, None] / s[None, :]
    try:
        L = np.linalg.cholesky(As)
        z = np.linalg.solve(L.T, np.linalg.solve(L, b / s))
    except np.linalg.LinAlgError:
        z = np.linalg.lstsq(As, b / s, rcond=None)[0]
    return z / s


def _active_set_search(H: np.ndarray, c: np.ndarray, l1: np.ndarray) -> tuple[np.ndarray, bool]:
    """Minimise ``w'Hw/2 - c'w + l1'|w|``, with a penalty for each variable; True when the optimality conditions hold at the point returned.

    The variable with the steepest slope joins the active ones.  With signs
    held, their minimum is a linear solve; on the way there the best point is
    kept among the end and the places where a variable turns zero.
    """
    w = np.zeros(len(c))
    slack = 1e-9 * max(l1.max(initial=0.0), 1e-12 * np.abs(c).max(initial=0.0))
    value = lambda v: 0.5 * ((v @ H) * v).sum(axis=-1) - v @ c + np.abs(v) @ l1
    for _ in range(100 * len(c)):
        slope = c - H @ w
        signs = np.sign(w)
        if np.all(np.abs(slope - l1 * signs)[signs != 0] <= slack):
            rest = np.where(signs == 0, np.abs(slope) - l1, -np.inf)
            j = int(rest.argmax())
            if rest[j] <= slack:
                return w, True
            signs[j] = np.sign(slope[j])
        at = np.flatnonzero(signs)
        active, goal = H[np.ix_(at, at)], c[at] - (l1 * signs)[at]
        end = np.zeros_like(w)
        end[at] = np.linalg.lstsq(active, goal, rcond=1e-12)[0]
        left = goal - active @ end[at]
        falling = left * w[at] < 0
        if np.abs(left).max() > 100 * slack and falling.any():
            # Dependent variables have no minimum with these signs: the value falls until one of them turns zero.
            end = w.copy()
            end[at] += left * 2 * np.abs(w[at][falling] / left[falling]).min()
        crossing = np.flatnonzero(w * end < 0)
        steps = w[crossing] / (w[crossing] - end[crossing])
        points = np.vstack([end, w + steps[:, None] * (end - w)])
        points[np.arange(1, len(points)), crossing] = 0.0
        best = points[value(points).argmin()]
        if np.array_equal(best, w):
            break
        w = best
    return w, False


def solve_elastic_net(G: np.ndarray, b: np.ndarray, n: float, alpha: float, l1_ratio: float, tol: float = 1e-10, max_sweeps: int = 20000) -> np.ndarray:
    """Minimise ``RSS/(2n) + alpha*rho*|w|_1 + alpha*(1-rho)*|w|^2/2`` with a free intercept.

    ``G`` and ``b`` are moments of the design ``[1, z]``.  An active-set search
    on the centred covariance ends at the exact minimum.  Where rounding keeps
    it from that, coordinate descent goes on from its point, with exact solves
    on the support.  Returns ``[intercept, w]``; raises RuntimeError if that
    doesn't meet the conditions of a minimum either.
    """
    mu = G[0, 1:] / n
    ybar = b[0] / n
    C = G[1:, 1:] / n - np.outer(mu, mu)
    c = b[1:] / n - mu * ybar
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    p = C.shape[0]
    w = np.zeros(p)
    denom = np.diag(C) + l2
    if l1 == 0:
        w = np.linalg.lstsq(C + l2 * np.eye(p), c, rcond=None)[0]
        return np.concatenate([[ybar - mu @ w], w])

    def sweep_until(w, t):
        for _ in range(max_sweeps):
            delta = 0.0
            for j in range(p):
                if denom[j] <= 0:
                    continue
                rho = c[j] - C[j] @ w + C[j, j] * w[j]
                new = np.sign(rho) * max(abs(rho) - l1, 0.0) / denom[j]
                delta = max(delta, abs(new - w[j]))
                w[j] = new
            if delta < t * (1.0 + np.abs(w).max()):
                break
        return w

    def refine(w):
        """Exact solve on the support with fixed signs; True when the optimality conditions hold."""
        for _ in range(50):
            active = np.abs(w) > 0
            if not active.any():
                return w, bool(np.all(np.abs(c) <= l1 * (1 + 1e-9)))
            A = np.where(active)[0]
            s = np.sign(w[A])
            M = C[np.ix_(A, A)] + l2 * np.eye(len(A))
            try:
                wa = np.linalg.solve(M, c[A] - l1 * s)
            except np.linalg.LinAlgError:
                return w, False
            if np.any(np.sign(wa) != s):
                return w, False
            cand = np.zeros(p)
            cand[A] = wa
            grad = c - C @ cand - l2 * cand
            inactive = ~active
            if np.all(np.abs(grad[inactive]) <= l1 * (1 + 1e-9)):
                return cand, True
            j = np.where(inactive)[0][np.argmax(np.abs(grad[inactive]))]
            w = cand
            w[j] = 1e-300 * np.sign(grad[j])
        return w, False

    # A loose descent usually finds the support; the exact solve then finishes.
    # Only when it cannot be verified does the descent continue to ``tol``.
    H = C + l2 * np.eye(p)
    w, found = _active_set_search(H, c, np.full(p, l1))
    if not found:
        # Variables of very different spread lose digits, so they are brought to the same one.
        spread = np.sqrt(np.where(denom > 0, denom, 1.0))
        scaled, found = _active_set_search(H / np.outer(spread, spread), c / spread, l1 / spread)
        w = scaled / spread
    for t in () if found else (max(tol, 1e-6), tol):
        w = sweep_until(w, t)
        cand, ok = refine(w.copy())
        if ok:
            w = cand
            break
    slope = c - C @ w - l2 * w
    off = np.where(w == 0, np.abs(slope) - l1, np.abs(slope - l1 * np.sign(w))).max()
    if not off <= 1e-4 * l1:
        raise RuntimeError(f"the penalised fit did not converge: a slope is off by {off:.3g}, against a penalty of {l1:.3g}")
    intercept = ybar - mu @ w
    return np.concatenate([[intercept], w])


#: Parts of a Newton step that are tried beside the reweighted least-squares step.
_STEPS = (1.0, 0.5, 0.125)


def fit_huber_grouped(
    df: DataFrame,
    group_col: str,
    designs: Mapping[int, Design],
    d: int,
    alpha: float,
    delta: float = 0.1,
    max_iter: int = 200,
    tol: float = 1e-10,
    features: str = "features",
    label: str = "label",
) -> dict[int, np.ndarray]:
    """Minimise ``mean(H_delta(y - P beta)) + alpha |w|^2 / 2`` per training set (intercept free).

    Reweighted least squares, with weight ``min(1, delta / |r|)`` for residual
    r, lowers the objective from any start; near the minimum Newton's method
    on the piecewise quadratic objective ends it exactly.  Each pass over the
    rows evaluates the points to try of all training sets; tasks also find the
    next ones from each, and the driver keeps the best of each set.  A set is done when its gradient is below ``tol``.

    Raises RuntimeError when a gradient is still above 1e-7 after ``max_iter`` passes.
    """
    designs = dict(designs)
    trials = {g: [np.zeros(design.width)] for g, design in designs.items()}
    beta: dict[int, np.ndarray] = {}
    objective = {g: np.inf for g in designs}
    slope = {g: 0.0 for g in designs}
    cols = df.select(group_col, features, label)
    for _ in range(max_iter):

        def partial(batches, trials=dict(trials)):
            acc: dict[tuple[int, int], np.ndarray] = {}
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                X = _matrix(batch, features, d)
                y = _vector(batch, label).astype(float)
                grp = _vector(batch, group_col).astype(int)
                for g in np.unique(grp).tolist():
                    if g not in trials:
                        continue
                    m = grp == g
                    P = designs[g](X[m])
                    for k, b in enumerate(trials[g]):
                        r = y[m] - P @ b
                        size = np.abs(r)
                        near = P[size <= delta]
                        loss = np.where(size <= delta, 0.5 * r * r, delta * size - 0.5 * delta * delta).sum()
                        weighted = (P * np.minimum(1, delta / np.maximum(size, delta))[:, None]).T @ P
                        pull = -(P.T @ np.clip(r, -delta, delta))
                        vec = np.concatenate([(near.T @ near).ravel(), weighted.ravel(), pull, [loss, float(m.sum())]])
                        acc[g, k] = acc[g, k] + vec if (g, k) in acc else vec
            if acc:
                yield pa.RecordBatch.from_pydict(
                    {"group": [g * 64 + k for g, k in acc], "data": [v.tobytes() for v in acc.values()]},
                    schema=pa.schema([("group", pa.int32()), ("data", pa.binary())]),
                )

        def evaluated(key: int, v: np.ndarray, trials=dict(trials)) -> tuple[float, float, list[np.ndarray]]:
            """Objective and largest slope at a point, and the points to try from there."""
            b = trials[key // 64][key % 64]
            width = len(b)
            ridge = np.full(width, alpha)
            ridge[0] = 0.0
            gradient = v[2 * width * width : -2] / v[-1] + ridge * b
            value = v[-2] / v[-1] + 0.5 * np.sum(ridge * b * b)
            if not np.isfinite(v).all():
                return float(value), np.inf, []
            newton, weighted = (v[i * width * width : (i + 1) * width * width].reshape(width, width) / v[-1] + np.diag(ridge) for i in (0, 1))
            toward = np.linalg.lstsq(newton, gradient, rcond=None)[0]
            after = [b - np.linalg.lstsq(weighted, gradient, rcond=None)[0], *(b - t * toward for t in _STEPS)]
            return float(value), float(np.abs(gradient).max()), after

        found = _sums(cols.mapInArrow(partial, _PARTIAL_SCHEMA), len(trials), evaluated)
        for g in list(trials):
            moved = False
            for k, b in enumerate(trials[g]):
                if g * 64 + k not in found:
                    beta.setdefault(g, b)
                    continue
                value, steepest, after = found[g * 64 + k]
                # At the minimum objectives differ by rounding only; then the smaller gradient decides.
                level = abs(value - objective[g]) <= 1e-13 * (1 + abs(value))
                if value < objective[g] and not level or level and steepest < slope[g]:
                    objective[g], slope[g], beta[g], moved = value, steepest, b, True
                    best = after
            if not moved or slope[g] <= tol:
                del trials[g]
            else:
                trials[g] = best
        if not trials:
            break
    if open_ := {g: s for g, s in slope.items() if s > 1e-7}:
        raise RuntimeError(f"Huber regression did not converge; largest gradient by training set: {open_}")
    return beta


def design_predict(df: DataFrame, group_col: str, models: Mapping[int, tuple[Design, np.ndarray]], d: int, features: str = "features") -> Column:
    """Column with ``design_g(x) . w_g`` for the model g named in ``group_col`` (NULL when absent)."""
    models = dict(models)

    @F.pandas_udf("double")
    def predict(feats: pd.Series, grp: pd.Series) -> pd.Series:
        out = np.full(len(feats), np.nan)
        if len(feats) == 0:
            return pd.Series(out)
        ok = feats.notna().to_numpy() & grp.notna().to_numpy()
        idx = np.where(ok)[0]
        if len(idx):
            X = np.vstack([np.asarray(v, dtype=float) for v in feats.iloc[idx]])
            g = grp.iloc[idx].astype(int).to_numpy()
            for key in np.unique(g):
                if int(key) not in models:
                    continue
                design, w = models[int(key)]
                for own in _slices(np.flatnonzero(g == key)):
                    out[idx[own]] = design(X[own]) @ w
        return pd.Series(out)

    return F.nanvl(predict(F.col(features), F.col(group_col)), F.lit(None).cast("double"))
