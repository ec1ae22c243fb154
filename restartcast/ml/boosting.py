"""Histogram gradient boosting of regression trees with two or three leaves.

Squared loss, starting from the label mean.  A tree splits its rows where that
lowers the squared error most, with at least ``min_data_in_leaf`` rows a side,
and then splits the better of the two halves.  Rows are sampled every
``bagging_freq`` trees by a seeded hash of their key; each tree sees a seeded
random subset of features.

The models of a cross-validation or stack grow together.  Every tree takes two
passes: gradient histograms of all models are added up, then those of the rows
left of each model's first split.  Tasks also choose the splits, so that the
driver receives splits and errors, but no histograms.  Up to ``rows_per_task`` rows, one task adds
them up for each model; beyond, the rows are spread, all tasks add up the
histograms of all models in the same passes, and predictions are checkpointed
to the shared folder every ``checkpoint_every`` rounds, so that a lost executor
repeats only what came after.  Both ways run the same steps on the same cut
values, and gradients are rounded so that their sums are exact in any order:
the trees don't depend on how the rows are spread.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restartcast.session import checkpoint_dir, reliable_checkpoint

_MASK64 = np.uint64(0xFFFFFFFFFFFFFFFF)


@dataclass
class BoostParams:
    n_trees: int = 1000
    learning_rate: float = 0.01
    num_leaves: int = 3
    min_data_in_leaf: int = 6
    max_bin: int = 255
    bagging_fraction: float = 0.8
    bagging_freq: int = 5
    feature_fraction: float = 0.2319
    seed: int = 0
    early_stopping_rounds: int | None = None
    checkpoint_every: int = 25
    rows_per_task: int = 200_000
    bin_sample_rows: int = 200_000  # about so many rows, drawn by a hash of their keys, set the cut values
    model_rows_per_task: int = 2_000_000  # rows times models in a task once rows are spread


@dataclass
class BoostResult:
    """Fitted trees of M models and their training curves."""

    init: np.ndarray
    thresholds: list  # per model: cut values of each feature, from its own training rows
    trees: list  # per model: list of (j1, b1, side, j2, b2, v0, v1, v2, gain1, gain2)
    train_l2: list = field(default_factory=list)  # per round: array[M]
    valid_l2: list = field(default_factory=list)
    best_round: np.ndarray | None = None

    def n_rounds(self, m: int) -> int:
        return len(self.trees[m])

    def used_trees(self, m: int) -> list:
        if self.best_round is None:
            return self.trees[m]
        return self.trees[m][: int(self.best_round[m])]

    def importance(self, m: int, d: int) -> tuple[np.ndarray, np.ndarray]:
        """Split counts and summed split gains per feature over the used trees."""
        splits = np.zeros(d, dtype=np.int64)
        gains = np.zeros(d)
        for t in self.used_trees(m):
            j1, _, side, j2, _, _, _, _, g1, g2 = t
            if j1 >= 0:
                splits[j1] += 1
                gains[j1] += g1
            if side >= 0:
                splits[j2] += 1
                gains[j2] += g2
        return splits, gains


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK64
    x = ((x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK64
    x = ((x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK64
    return x ^ (x >> np.uint64(31))


def in_bag(bagkey: np.ndarray, bag_id: int, seed: int, fraction: float) -> np.ndarray:
    if fraction >= 1.0:
        return np.ones(len(bagkey), dtype=bool)
    salt = _mix(np.array([np.uint64(bag_id) * np.uint64(1_000_003) + np.uint64(seed)], dtype=np.uint64))[0]
    u = (_mix(bagkey.astype(np.uint64) ^ salt) >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return u < fraction


def feature_subset(d: int, fraction: float, seed: int, round_no: int) -> np.ndarray:
    k = max(1, min(d, int(round(fraction * d))))
    if k >= d:
        return np.arange(d)
    return np.sort(np.random.default_rng([seed, round_no]).choice(d, k, replace=False))


def _tree_values(bins: np.ndarray, tree) -> np.ndarray:
    j1, b1, side, j2, b2, v0, v1, v2 = tree[:8]
    n = bins.shape[0]
    if j1 < 0:
        return np.full(n, v0)
    left = bins[:, j1] <= b1
    if side < 0:
        return np.where(left, v0, v1)
    second = bins[:, j2] <= b2
    if side == 0:
        return np.where(left, np.where(second, v0, v1), v2)
    return np.where(left, v0, np.where(second, v1, v2))


def _list_matrix(batch: pa.RecordBatch, name: str, width: int, dtype) -> np.ndarray:
    col = batch.column(batch.schema.get_field_index(name))
    return col.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(col), width)


def _best_split(hist_g: np.ndarray, hist_c: np.ndarray, feats: np.ndarray, min_leaf: int):
    """Best (gain, feature, bin) over histograms [S, B]; None when no valid split."""
    G = hist_g.sum(axis=1, keepdims=True)
    C = hist_c.sum(axis=1, keepdims=True)
    gl = np.cumsum(hist_g, axis=1)[:, :-1]
    cl = np.cumsum(hist_c, axis=1)[:, :-1]
    gr = G - gl
    cr = C - cl
    ok = (cl >= min_leaf) & (cr >= min_leaf)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(ok, gl * gl / cl + gr * gr / cr - G * G / C, -np.inf)
    if not np.isfinite(gain).any():
        return None
    s, b = np.unravel_index(int(np.argmax(gain)), gain.shape)
    best = gain[s, b]
    if not best > 1e-15:
        return None
    return float(best), int(feats[s]), int(b), float(gl[s, b]), float(cl[s, b]), float(gr[s, b]), float(cr[s, b])


def _cut_values(X: np.ndarray, own: np.ndarray, max_bin: int) -> list[np.ndarray]:
    """Per feature, the distinct values that part the rows ``own`` into up to ``max_bin`` bins of about equal size."""
    probs = np.arange(1, max_bin) / max_bin
    return [np.unique(np.quantile(x[own], probs, method="inverted_cdf")) for x in X.T]


def _bins_of(X: np.ndarray, thresholds: list[np.ndarray]) -> np.ndarray:
    out = np.empty(X.shape, dtype=np.uint8 if max(map(len, thresholds)) < 256 else np.int32)
    for j, th in enumerate(thresholds):
        out[:, j] = np.searchsorted(th, X[:, j], side="left")
    return out


def _unit(largest: float, n: int) -> float:
    """A power of two: ``n`` multiples of it, each up to ``largest``, add up exactly in doubles."""
    return 2.0 ** (np.ceil(np.log2(max(largest, 1e-100) * max(n, 1))) - 52)


@dataclass
class _Block:
    """Rows with what each of M models knows of them."""

    bins: list  # per model: bin of each row and feature
    y: np.ndarray
    key: np.ndarray
    member: np.ndarray  # [rows, M]: trains the model
    held: np.ndarray  # [rows, M]: its error is tracked
    scores: np.ndarray  # [rows, M]: prediction so far

    def after(self, rounds: list[list]) -> _Block:
        """The same rows once the trees of further rounds are added."""
        if not rounds:
            return self
        scores = self.scores.copy()
        for trees in rounds:
            for m, tree in enumerate(trees):
                if tree is not None:
                    scores[:, m] += _tree_values(self.bins[m], tree)
        return replace(self, scores=scores)


class _RowsHere:
    """All rows in the memory of this process."""

    fold_every = 1

    def __init__(self, block: _Block):
        self.block = block

    def first(self, sums: Callable, decide: Callable) -> dict:
        self.whole = sums(self.block)
        return {m: decide(m, own) for m, own in self.whole.items()}

    def second(self, sums: Callable, decide: Callable) -> dict:
        return {m: decide(m, self.whole[m], left) for m, left in sums(self.block).items()}

    def fold(self, rounds: list[list]) -> None:
        self.block = self.block.after(rounds)


class _RowsSpread:
    """Rows in blocks over the tasks of a cluster, which add up the histograms of each model and decide by them."""

    def __init__(self, blocks, fold_every: int, n_models: int):
        self.fold_every = fold_every
        self.tasks = min(n_models, blocks.context.defaultParallelism)
        self._keep(blocks)

    def _keep(self, blocks) -> None:
        self.blocks = blocks.cache()
        self.blocks.checkpoint()
        self.blocks.count()

    def _by_model(self, sums: Callable):
        return self.blocks.flatMap(lambda block: sums(block).items()).reduceByKey(np.add, self.tasks)

    def first(self, sums: Callable, decide: Callable) -> dict:
        self.whole = self._by_model(sums)
        return self.whole.map(lambda item: (item[0], decide(*item))).collectAsMap()

    def second(self, sums: Callable, decide: Callable) -> dict:
        both = self.whole.join(self._by_model(sums), self.tasks)
        return both.map(lambda item: (item[0], decide(item[0], *item[1]))).collectAsMap()

    def fold(self, rounds: list[list]) -> None:
        old = self.blocks
        self._keep(old.map(lambda block: block.after(rounds)))
        old.unpersist()


def _histograms(block: _Block, units: np.ndarray, round_no: int, feats: np.ndarray, roots: dict | None, active: np.ndarray, p: BoostParams) -> dict[int, np.ndarray]:
    """Per model: gradient sums and row counts by feature and bin, then squared errors and counts of both roles.

    With ``roots``, only models that have one and their rows left of it count, and errors are left out.
    """
    S, B = len(feats), p.max_bin
    found = {}
    bag = in_bag(block.key, round_no // p.bagging_freq if p.bagging_freq > 0 else 0, p.seed, p.bagging_fraction)
    has_y = ~np.isnan(block.y)
    for m in np.flatnonzero(active).tolist():
        if roots is not None and m not in roots:
            continue
        bins, gradient = block.bins[m], block.scores[:, m] - block.y
        rows = block.member[:, m] & bag
        if roots is not None:
            feature, cut = roots[m]
            rows = rows & (bins[:, feature] <= cut)
        g = np.rint(gradient[rows] / units[m, 0]) * units[m, 0]
        out = found[m] = np.zeros(2 * S * B + 4)
        for s, j in enumerate(feats):
            own = bins[rows, j]
            out[s * B : (s + 1) * B] = np.bincount(own, weights=g, minlength=B)
            out[(S + s) * B : (S + s + 1) * B] = np.bincount(own, minlength=B)
        if roots is None:
            for at, role in ((-4, block.member), (-2, block.held)):
                r = gradient[role[:, m] & has_y]
                out[at : at + 2 or None] = (np.rint(r * r / units[m, 1]) * units[m, 1]).sum(), len(r)
    return found


def _root(hist: np.ndarray, feats: np.ndarray, p: BoostParams) -> tuple[np.ndarray, tuple | None]:
    """Errors and counts of both roles, and the best first split by a model's histograms."""
    sums, counts = hist[:-4].reshape(2, len(feats), p.max_bin)
    return hist[-4:].copy(), _best_split(sums, counts, feats, p.min_data_in_leaf)


def _tree(best: tuple, whole: np.ndarray, left: np.ndarray, feats: np.ndarray, p: BoostParams) -> tuple:
    """A model's tree from its first split and the histograms of all its rows and of those left of the split."""
    lr, shape = p.learning_rate, (2, len(feats), p.max_bin)
    g1, j1, b1, gl, cl, gr, cr = best
    (hg, hc), (lg, lc) = whole[:-4].reshape(shape), left[:-4].reshape(shape)
    below = _best_split(lg, lc, feats, p.min_data_in_leaf) if p.num_leaves >= 3 else None
    above = _best_split(hg - lg, hc - lc, feats, p.min_data_in_leaf) if p.num_leaves >= 3 else None
    if below is not None and (above is None or below[0] >= above[0]):
        g2, j2, b2, a, ca, b_, cb = below
        return (j1, b1, 0, j2, b2, -lr * a / ca, -lr * b_ / cb, -lr * gr / cr, g1, g2)
    if above is not None:
        g2, j2, b2, a, ca, b_, cb = above
        return (j1, b1, 1, j2, b2, -lr * gl / cl, -lr * a / ca, -lr * b_ / cb, g1, g2)
    return (j1, b1, -1, -1, 0, -lr * gl / cl, -lr * gr / cr, 0.0, g1, 0.0)


#: A tree that splits no rows.
_STUMP = (-1, 0, -1, -1, 0, 0.0, 0.0, 0.0, 0.0, 0.0)


class _Grower:
    """Trees and error curves of all models."""

    def __init__(self, M: int, p: BoostParams, has_valid: bool):
        self.M, self.p, self.has_valid = M, p, has_valid
        self.trees: list[list] = [[] for _ in range(M)]
        self.active = np.ones(M, dtype=bool)
        self.best_l2 = np.full(M, np.inf)
        self.best_round = np.zeros(M, dtype=int)
        self.since_best = np.zeros(M, dtype=int)
        self.train_l2: list = []
        self.valid_l2: list = []

    def record(self, round_no: int, errors: dict[int, np.ndarray]) -> None:
        met = np.array([errors.get(m, np.zeros(4)) for m in range(self.M)])
        with np.errstate(divide="ignore", invalid="ignore"):
            tl2 = np.where(met[:, 1] > 0, met[:, 0] / met[:, 1], np.nan)
            vl2 = np.where(met[:, 3] > 0, met[:, 2] / met[:, 3], np.nan)
        if round_no == 0:
            return
        self.train_l2.append(tl2)
        self.valid_l2.append(vl2)
        for m in range(self.M):
            if not self.active[m]:
                continue
            score = vl2[m] if self.has_valid else tl2[m]
            if score < self.best_l2[m]:
                self.best_l2[m], self.best_round[m], self.since_best[m] = score, round_no, 0
            else:
                self.since_best[m] += 1
            if self.p.early_stopping_rounds is not None and self.has_valid and self.since_best[m] >= self.p.early_stopping_rounds:
                self.active[m] = False

    def add(self, trees: dict[int, tuple]) -> list:
        new = [trees.get(m, _STUMP) if self.active[m] else None for m in range(self.M)]
        for own, tree in zip(self.trees, new):
            if tree is not None:
                own.append(tree)
        return new


def _grow(rows: _RowsHere | _RowsSpread, units: np.ndarray, trained: np.ndarray, d: int, p: BoostParams, has_valid: bool) -> _Grower:
    """All rounds of the models in ``trained``, whose histograms ``rows`` adds up wherever the rows are."""
    grower = _Grower(len(units), p, has_valid)
    grower.active &= trained
    pending: list[list] = []

    def sums(round_no: int, feats: np.ndarray, roots: dict | None) -> Callable:
        late, active = list(pending), grower.active.copy()
        return lambda block: _histograms(block.after(late), units, round_no, feats, roots, active, p)

    for round_no in range(p.n_trees + 1):
        feats = feature_subset(d, p.feature_fraction, p.seed, round_no)
        found = rows.first(sums(round_no, feats, None), lambda m, whole, feats=feats: _root(whole, feats, p))
        grower.record(round_no, {m: errors for m, (errors, _) in found.items()})
        if round_no == p.n_trees or not grower.active.any():
            return grower
        best = {m: split for m, (_, split) in found.items() if split and grower.active[m]}
        left = sums(round_no, feats, {m: split[1:3] for m, split in best.items()})
        trees = rows.second(left, lambda m, *both, feats=feats, best=best: _tree(best[m], *both, feats, p)) if best else {}
        pending.append(grower.add(trees))
        if len(pending) == rows.fold_every:
            rows.fold(pending)
            pending = []


def _start(block: _Block, units: np.ndarray) -> np.ndarray:
    """Per model, the sum of its training labels."""
    return np.array([(np.rint(block.y[own] / u) * u).sum() for own, u in zip(block.member.T, units[:, 0])])


def _by_model(rows: DataFrame) -> DataFrame:
    """A row for each model that trains on it or tracks its error."""
    own = rows.select("features", "label", "key", F.posexplode(F.arrays_zip("member", "held")).alias("model", "role"))
    return own.select("model", "features", "label", "key", "role.member", "role.held").where("member OR held")


def _matrix(values: pa.ChunkedArray, d: int) -> np.ndarray:
    """Lists of ``d`` numbers as rows, without an object for each list."""
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in values.chunks]).astype(float, copy=False).reshape(-1, d)


def _grow_each(rows: DataFrame, units: np.ndarray, counts: np.ndarray, d: int, p: BoostParams, has_valid: bool) -> dict[int, tuple]:
    """Every model in a task of its own, for rows that fit any task."""

    def grow(table: pa.Table) -> pa.Table:
        m = table["model"][0].as_py()
        y, key, member, held = (table[c].to_numpy() for c in ("label", "key", "member", "held"))
        fits = []
        if member.any():
            X = _matrix(table["features"], d)
            cuts = _cut_values(X, member, p.max_bin)
            block = _Block([_bins_of(X, cuts)], y.astype(float), key.view(np.uint64), member[:, None], held[:, None], np.zeros((len(y), 1)))
            del X
            init = _start(block, units[[m]]) / counts[m]
            grower = _grow(_RowsHere(replace(block, scores=block.scores + init)), units[[m]], np.array([True]), d, p, has_valid)
            fits = [pickle.dumps((float(init[0]), cuts, grower))]
        return pa.table({"model": pa.array([m] * len(fits), pa.int32()), "fit": pa.array(fits, pa.binary())})

    fits = _by_model(rows).repartition(len(units), "model").groupBy("model").applyInArrow(grow, "model int, fit binary").collect()
    return {r["model"]: pickle.loads(r["fit"]) for r in fits}


def _sampled_cuts(rows: DataFrame, n_rows: int, d: int, p: BoostParams) -> dict[int, list[np.ndarray]]:
    """Cut values of each model from about ``bin_sample_rows`` rows, or from all if they are no more."""
    share = p.bin_sample_rows / n_rows
    sample = rows if share >= 1 else rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def cut(table: pa.Table) -> pa.Table:
        cuts = _cut_values(_matrix(table["features"], d), np.s_[:], p.max_bin)
        return pa.table({"model": table["model"][:1], "cuts": pa.array([pickle.dumps(cuts)], pa.binary())})

    own = _by_model(sample).where("member").select("model", "features")
    return {r["model"]: pickle.loads(r["cuts"]) for r in own.groupBy("model").applyInArrow(cut, "model int, cuts binary").collect()}


def _grow_together(rows: DataFrame, n_rows: int, units: np.ndarray, counts: np.ndarray, d: int, p: BoostParams, has_valid: bool) -> tuple:
    """All models in shared passes over rows that are spread over the cluster."""
    M = len(units)
    cuts = _sampled_cuts(rows, n_rows, d, p)
    trained = np.array([m in cuts for m in range(M)])
    thresholds = [cuts.get(m, [np.empty(0)] * d) for m in range(M)]

    def pack(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            X = _list_matrix(batch, "features", d, float)
            y, key = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "key"))
            roles = [_list_matrix(batch, c, M, bool) for c in ("member", "held")]
            block = _Block([_bins_of(X, t) for t in thresholds], y.astype(float), key.astype(np.int64).view(np.uint64), *roles, np.zeros((len(y), M)))
            yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block)], pa.binary())})

    checkpoint_dir(rows.sparkSession)
    tasks = -(-n_rows * M // p.model_rows_per_task)
    packed = reliable_checkpoint(rows.repartition(tasks).mapInArrow(pack, "block binary"))
    blocks = packed.rdd.map(lambda r: pickle.loads(r["block"]))
    init = blocks.map(lambda block: _start(block, units)).treeReduce(np.add) / np.maximum(counts, 1)
    spread = _RowsSpread(blocks.map(lambda block: replace(block, scores=block.scores + init)), p.checkpoint_every, M)
    grower = _grow(spread, units, trained, d, p, has_valid)
    spread.blocks.unpersist()
    return init, thresholds, grower


def _joined(fits: dict[int, tuple], n_models: int) -> BoostResult:
    """One result from models fitted alone; curves of models that stopped earlier end in NaN."""
    rounds = max((len(g.train_l2) for _, _, g in fits.values()), default=0)
    result = BoostResult(init=np.zeros(n_models), thresholds=[[] for _ in range(n_models)], trees=[[] for _ in range(n_models)], best_round=np.zeros(n_models, int))
    result.train_l2, result.valid_l2 = (list(np.full((rounds, n_models), np.nan)) for _ in range(2))
    for m, (init, thresholds, grower) in fits.items():
        result.init[m], result.thresholds[m], result.trees[m] = init, thresholds, grower.trees[0]
        result.best_round[m] = grower.best_round[0] if grower.has_valid else len(grower.trees[0])
        for curve, own in ((result.train_l2, grower.train_l2), (result.valid_l2, grower.valid_l2)):
            for r, value in enumerate(own):
                curve[r][m] = value[0]
    return result


def boost(
    rows: DataFrame,
    keys: list[str],
    n_models: int,
    params: BoostParams,
    d: int = 42,
    features: str = "features",
    label: str = "label",
    member: str = "member",
    valid: str | None = None,
) -> BoostResult:
    """Fit ``n_models`` boosted models; ``member[m]`` marks model m's training rows.

    ``valid[m]`` (optional) marks rows whose squared error is tracked per round
    for early stopping and learning curves.  A model depends on its own
    training rows alone, and on the tracked ones for when to stop.  A model
    without training rows predicts 0.
    """
    rows = rows.select(
        F.col(features).alias("features"), F.col(label).cast("double").alias("label"), F.xxhash64(*keys).alias("key"),
        F.col(member).alias("member"), (F.col(valid) if valid else F.array_repeat(F.lit(False), n_models)).alias("held"),
    )
    own = [F.when(F.col("member")[m], F.abs("label")) for m in range(n_models)]
    n_rows, *stats = rows.agg(F.count(F.lit(1)), *[F.count(x) for x in own], *[F.max(x) for x in own]).first()
    counts, largest = np.array(stats[:n_models]), [v or 0.0 for v in stats[n_models:]]
    # Room for errors of four times the largest label, and for their squares.
    units = np.array([(_unit(4 * v, n), _unit(16 * v * v, n)) for v, n in zip(largest, counts)])
    if n_rows <= params.rows_per_task:
        return _joined(_grow_each(rows, units, counts, d, params, valid is not None), n_models)
    init, thresholds, grower = _grow_together(rows, n_rows, units, counts, d, params, valid is not None)
    best = grower.best_round if valid else np.array([len(t) for t in grower.trees])
    return BoostResult(init, thresholds, grower.trees, grower.train_l2, grower.valid_l2, best)


def tree_arrays(result: BoostResult, m: int):
    """The used trees of model m as arrays over raw feature thresholds."""
    ts = result.used_trees(m)
    if not ts:
        return None
    th = result.thresholds[m]

    def cut(j, b):
        if j < 0:
            return np.inf
        t = th[j]
        return t[b] if b < len(t) else np.inf

    j1 = np.array([t[0] for t in ts])
    c1 = np.array([cut(t[0], t[1]) for t in ts])
    side = np.array([t[2] for t in ts])
    j2 = np.array([max(t[3], 0) for t in ts])
    c2 = np.array([cut(t[3], t[4]) for t in ts])
    vals = np.array([[t[5], t[6], t[7]] for t in ts])
    return j1, c1, side, j2, c2, vals


def predict_raw(X: np.ndarray, init: float, arrays) -> np.ndarray:
    """Evaluate init + sum of trees on raw features (rows in sub-batches)."""
    out = np.full(X.shape[0], init, dtype=float)
    if arrays is None:
        return out
    j1, c1, side, j2, c2, vals = arrays
    nz = j1 >= 0
    for start in range(0, X.shape[0], 2048):
        Xs = X[start : start + 2048]
        left = Xs[:, np.maximum(j1, 0)] <= c1
        second = Xs[:, j2] <= c2
        v0, v1, v2 = vals[:, 0], vals[:, 1], vals[:, 2]
        one = np.where(left, v0, v1)
        s0 = np.where(left, np.where(second, v0, v1), v2)
        s1 = np.where(left, v0, np.where(second, v1, v2))
        val = np.where(side < 0, one, np.where(side == 0, s0, s1))
        val = np.where(nz, val, v0)
        out[start : start + 2048] += val.sum(axis=1)
    return out


def boost_predict(result: BoostResult, group_col: str, features: str = "features", model_map: dict | None = None) -> Column:
    """Column predicting with model ``model_map[group]`` (identity when None) of ``result``."""
    M = len(result.trees)
    arrays = {m: tree_arrays(result, m) for m in range(M)}
    init = result.init
    mm = dict(model_map) if model_map else {m: m for m in range(M)}

    @F.pandas_udf("double")
    def predict(feats: pd.Series, grp: pd.Series) -> pd.Series:
        out = np.full(len(feats), np.nan)
        ok = feats.notna().to_numpy() & grp.notna().to_numpy()
        idx = np.where(ok)[0]
        if len(idx):
            X = np.vstack([np.asarray(v, dtype=float) for v in feats.iloc[idx]])
            g = grp.iloc[idx].astype(int).to_numpy()
            for key in np.unique(g):
                if int(key) not in mm:
                    continue
                m = mm[int(key)]
                sel = g == key
                out[idx[sel]] = predict_raw(X[sel], float(init[m]), arrays[m])
        return pd.Series(out)

    return F.nanvl(predict(F.col(features), F.col(group_col)), F.lit(None).cast("double"))
