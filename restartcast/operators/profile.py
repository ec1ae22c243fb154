"""Distribution profiles as tables: correlations, histograms, density curves and grids.

Every profile is one or two passes over the rows with map-side reduction:

- ``pairwise_correlation``: each task turns its Arrow batches into pair-masked
  moment matrices (counts, sums, squares, cross products, minima, maxima) with
  NumPy; the matrices are tree-reduced, so only c x c arrays reach the driver.
- ``histogram`` and ``grid_counts``: per-variant or per-axis scalars (count,
  extremes, quartiles) from one aggregate, then a grouped count of bin ids,
  which Spark pre-aggregates before the shuffle.
- ``kde``: each task evaluates the Gaussian kernel of its values at the grid
  points and emits one partial sum per grid point; a grouped sum adds them.

No step gathers rows of a column into one task or the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restartcast.operators.percentiles import exact_percentiles
from restartcast.session import reliable_checkpoint

_PART = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("data", T.BinaryType())])
_PA_PART = pa.schema([("part", pa.int32()), ("data", pa.binary())])


def _batch_matrix(batch: pa.RecordBatch, cols: Sequence[str]) -> np.ndarray:
    out = np.empty((batch.num_rows, len(cols)))
    for j, c in enumerate(cols):
        arr = batch.column(batch.schema.get_field_index(c)).cast(pa.float64())
        out[:, j] = arr.to_numpy(zero_copy_only=False)
    return out


def _pair_moments(cols: list[str], shift: np.ndarray):
    c = len(cols)

    def partial(batches):
        n = np.zeros((c, c))
        s = np.zeros((c, c))
        ss = np.zeros((c, c))
        sab = np.zeros((c, c))
        lo = np.full((c, c), np.inf)
        hi = np.full((c, c), -np.inf)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            X = _batch_matrix(batch, cols) - shift
            M = ~np.isnan(X)
            Mf = M.astype(float)
            X0 = np.where(M, X, 0.0)
            n += Mf.T @ Mf
            s += X0.T @ Mf  # s[a, b]: sum of a over rows where b is present too
            ss += (X0 * X0).T @ Mf
            sab += X0.T @ X0
            for b in range(c):
                rows = M[:, b]
                if rows.any():
                    sub = np.where(M[rows], X[rows], np.nan)
                    with np.errstate(all="ignore"):
                        lo[:, b] = np.fmin(lo[:, b], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                        hi[:, b] = np.fmax(hi[:, b], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))
        sums = np.concatenate([n.ravel(), s.ravel(), ss.ravel(), sab.ravel()])
        ext = np.concatenate([lo.ravel(), -hi.ravel()])
        yield pa.RecordBatch.from_pydict({"part": [0, 1], "data": [sums.tobytes(), ext.tobytes()]}, schema=_PA_PART)

    return partial


def _reduce_parts(partials: DataFrame, add_all: bool = False):
    """Tree-reduce partial arrays by part id: part 0 (or every part with ``add_all``) adds,
    part 1 otherwise takes the element-wise minimum."""

    def merge(k, x, y):
        return x + y if (add_all or k == 0) else np.minimum(x, y)

    def seq(acc, row):
        v = np.frombuffer(bytes(row[1]), dtype=np.float64)
        k = int(row[0])
        acc[k] = merge(k, acc[k], v) if k in acc else v.copy()
        return acc

    def comb(a, b):
        for k, v in b.items():
            a[k] = merge(k, a[k], v) if k in a else v
        return a

    return partials.rdd.map(lambda r: (r[0], r[1])).treeAggregate({}, seq, comb, depth=2)


def pairwise_correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over pairwise-complete rows.

    Returns ``col_a, col_b, n_pairs, r`` (len(cols)^2 rows).  ``r`` is NULL when
    fewer than 2 rows have both values or either column is constant on them;
    the diagonal is exactly 1 otherwise.  Values are shifted by each column's
    mean before the moments are formed, which keeps the one-pass sums accurate.
    """
    cols = list(cols)
    c = len(cols)
    data = df.select(*[F.col(x).cast("double").alias(x) for x in cols])
    means = data.agg(*[F.avg(x).alias(x) for x in cols]).collect()[0]
    shift = np.array([0.0 if means[x] is None else float(means[x]) for x in cols])
    parts = _reduce_parts(data.mapInArrow(_pair_moments(cols, shift), _PART))
    sums = parts.get(0, np.zeros(4 * c * c))
    ext = parts.get(1, np.concatenate([np.full(c * c, np.inf), np.full(c * c, np.inf)]))
    n, s, ss, sab = (sums[i * c * c : (i + 1) * c * c].reshape(c, c) for i in range(4))
    lo = ext[: c * c].reshape(c, c)
    hi = -ext[c * c :].reshape(c, c)
    rows = []
    for a in range(c):
        for b in range(c):
            cnt = n[a, b]
            r = None
            constant = lo[a, b] >= hi[a, b] or lo[b, a] >= hi[b, a]
            if cnt >= 2 and not constant:
                if a == b:
                    r = 1.0
                else:
                    cov = sab[a, b] - s[a, b] * s[b, a] / cnt
                    va = ss[a, b] - s[a, b] ** 2 / cnt
                    vb = ss[b, a] - s[b, a] ** 2 / cnt
                    if va > 0 and vb > 0:
                        r = float(min(1.0, max(-1.0, cov / math.sqrt(va * vb))))
            rows.append((cols[a], cols[b], int(cnt), r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, n_pairs bigint, r double")


def equal_width_bin(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin 1..bins of ``x`` on equal-width bins over [lo, hi]; the maximum joins the last bin."""
    if not hi > lo:
        return F.lit(1)
    width = (hi - lo) / bins
    return F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")


def histogram(df: DataFrame, variant: str, value: str, max_bins: int = 50) -> DataFrame:
    """Freedman-Diaconis histogram per variant: ``variant, bin, lo, hi, n, density``.

    ``b = min(max_bins, ceil((max - min) / (2 IQR N^(-1/3))))``, or ``ceil(sqrt(N))``
    when the IQR is 0, at least 1.  Empty bins are listed with ``n = 0``.
    """
    v = df.select(F.col(variant).alias("variant"), F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = v.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.min("x").alias("mn"),
        F.max("x").alias("mx"),
    )
    quartiles = exact_percentiles(v.select("variant", F.array("x").alias("values")), "variant", "values", 1, [0.25, 0.75])
    stats = stats.join(quartiles.select("variant", "q"), "variant")
    iqr = F.col("q")[1] - F.col("q")[0]
    fd = F.ceil((F.col("mx") - F.col("mn")) / (F.lit(2.0) * iqr * F.pow(F.col("n_total").cast("double"), F.lit(-1.0 / 3.0))))
    b = F.greatest(F.when(iqr > 0, F.least(F.lit(max_bins), fd)).otherwise(F.ceil(F.sqrt(F.col("n_total")))), F.lit(1))
    stats = stats.withColumn("b", b.cast("int")).withColumn("w", (F.col("mx") - F.col("mn")) / F.col("b"))
    binned = (
        v.join(F.broadcast(stats.select("variant", "mn", "w", "b")), "variant")
        .withColumn(
            "bin",
            F.when(F.col("w") > 0, F.least(F.floor((F.col("x") - F.col("mn")) / F.col("w")) + 1, F.col("b"))).otherwise(1).cast("int"),
        )
        .groupBy("variant", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = stats.select("variant", "n_total", "mn", "w", F.explode(F.sequence(F.lit(1), F.col("b"))).alias("bin"))
    lo = F.col("mn") + (F.col("bin") - 1) * F.col("w")
    hi = F.col("mn") + F.col("bin") * F.col("w")
    return (
        grid.join(binned, ["variant", "bin"], "left")
        .select("variant", F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"), "n_total", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .withColumn("density", F.try_divide(F.col("n").cast("double"), F.col("n_total") * (F.col("hi") - F.col("lo"))))
        .select("variant", "bin", "lo", "hi", "n", "density")
    )


def kde(df: DataFrame, variant: str, value: str, points: int = 200) -> DataFrame:
    """Gaussian density per variant on ``points`` grid points: ``variant, point, x, density``.

    Bandwidth ``h = 1.06 s N^(-1/5)`` (Silverman's rule, ``s`` the sample
    deviation); the grid runs from ``min - 3h`` to ``max + 3h``.  A variant
    whose bandwidth is 0 or NULL has no rows.
    """
    v = df.select(F.col(variant).alias("variant"), F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = v.groupBy("variant").agg(
        F.count(F.lit(1)).alias("N"), F.stddev_samp("x").alias("s"), F.min("x").alias("mn"), F.max("x").alias("mx")
    ).collect()
    grids: dict[str, tuple[np.ndarray, float, int]] = {}
    for r in stats:
        if r["s"] is None or not r["s"] > 0:
            continue
        h = 1.06 * r["s"] * r["N"] ** (-0.2)
        grids[r["variant"]] = (np.linspace(r["mn"] - 3 * h, r["mx"] + 3 * h, points), h, r["N"])
    spark = df.sparkSession
    schema = "variant string, point int, x double, density double"
    if not grids:
        return spark.createDataFrame([], schema)
    names = sorted(grids)

    def partial(batches):
        acc = {k: np.zeros(points) for k in names}
        for batch in batches:
            var = batch.column(0).to_numpy(zero_copy_only=False)
            x = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            for k in names:
                vals = x[var == k]
                if len(vals) == 0:
                    continue
                xs, h, _ = grids[k]
                for start in range(0, len(vals), 4096):
                    z = (xs[None, :] - vals[start : start + 4096, None]) / h
                    acc[k] += np.exp(-0.5 * z * z).sum(axis=0)
        yield pa.RecordBatch.from_pydict(
            {"part": list(range(len(names))), "data": [acc[k].tobytes() for k in names]}, schema=_PA_PART
        )

    sums = _reduce_parts(v.where(F.col("variant").isin(names)).mapInArrow(partial, _PART), add_all=True)
    rows = []
    for i, k in enumerate(names):
        xs, h, n = grids[k]
        tot = sums.get(i, np.zeros(points))
        dens = tot / (n * h * math.sqrt(2 * math.pi))
        rows += [(k, p + 1, float(xs[p]), float(dens[p])) for p in range(points)]
    return spark.createDataFrame(rows, schema)


def grid_counts(df: DataFrame, a: str, b: str, bins: int) -> DataFrame:
    """Joint counts of ``a`` and ``b`` on equal-width bins per axis: ``bin_a, bin_b, n`` for non-empty cells."""
    rows = df.select(F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    r = rows.agg(F.min("a"), F.max("a"), F.min("b"), F.max("b")).collect()[0]
    if r[0] is None:
        return df.sparkSession.createDataFrame([], "bin_a int, bin_b int, n bigint")
    return (
        rows.select(equal_width_bin(F.col("a"), r[0], r[1], bins).alias("bin_a"), equal_width_bin(F.col("b"), r[2], r[3], bins).alias("bin_b"))
        .groupBy("bin_a", "bin_b")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distribution_distance(values: DataFrame, parts: int = 100) -> DataFrame:
    """How far apart two samples of each column lie: ``name``, ``n_old``, ``n_new``, ``distance``, ``n_outside``.

    ``values`` has ``name``, ``x`` (NULLs are left out) and ``is_new``.
    ``distance`` is the largest difference between the shares of old and new
    values up to any number; ``n_outside`` counts new values beyond all old ones.
    Either is NULL where a sample it needs is empty.

    Equal values are counted together.  The distinct values of a column are
    cut into about ``parts`` ranges, so running sums need no task with all of them.
    """
    counts = values.where("x IS NOT NULL").groupBy("name", "x").agg(F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))
    counts = reliable_checkpoint(counts)
    cuts = counts.groupBy("name").agg(F.percentile_approx("x", F.array(*[F.lit(k / parts) for k in range(1, parts)]), 100 * parts).alias("cuts"))
    placed = counts.join(F.broadcast(cuts), "name").select("name", "x", "old", "new", F.size(F.filter("cuts", lambda c: c < F.col("x"))).alias("part"))

    has_old = F.when(F.col("old") > 0, F.col("x"))
    sums = placed.groupBy("name", "part").agg(F.sum("old").alias("old"), F.sum("new").alias("new"), F.min(has_old).alias("low"), F.max(has_old).alias("high"))
    column, earlier = Window.partitionBy("name"), Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "name", "part", F.min("low").over(column).alias("low"), F.max("high").over(column).alias("high"),
        *[F.sum(c).over(column).alias(f"n_{c}") for c in ("old", "new")],
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("old", "new")],
    )
    within = Window.partitionBy("name", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda c: F.try_divide(F.col(f"{c}_before") + F.sum(c).over(within), F.col(f"n_{c}"))
    outside = F.when((F.col("x") < F.col("low")) | (F.col("x") > F.col("high")), F.col("new")).when(F.col("n_old") > 0, 0)
    gaps = placed.join(F.broadcast(sums), ["name", "part"]).select("name", "n_old", "n_new", F.abs(share("old") - share("new")).alias("gap"), outside.alias("outside"))
    return gaps.groupBy("name", "n_old", "n_new").agg(F.max("gap").alias("distance"), F.sum("outside").alias("n_outside"))
