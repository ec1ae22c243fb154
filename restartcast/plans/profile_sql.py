"""Reference SQL (DuckDB dialect) for the profile queries, over the same three tables."""

from __future__ import annotations

from restartcast.plans.panel_sql import FEATURE_CTES, _log, _with
from restartcast.schema import FEATURES

_CORR_COLS = ["target", *FEATURES]
_NAMES = "[" + ", ".join(f"'{c}'" for c in _CORR_COLS) + "]"
_VALUES = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in _CORR_COLS) + "]"

_CORR_CTES = FEATURE_CTES + f""",
t AS (SELECT row_number() OVER () AS rid, * FROM feat WHERE split = 'train'),
lng AS (SELECT rid, unnest({_NAMES}) AS col, unnest({_VALUES}) AS v FROM t),
names AS (SELECT unnest({_NAMES}) AS col),
pairs AS (SELECT x.col AS col_a, y.col AS col_b, x.v AS a, y.v AS b
          FROM lng x JOIN lng y ON x.rid = y.rid WHERE x.v IS NOT NULL AND y.v IS NOT NULL),
st AS (SELECT col_a, col_b, count(*) AS n, corr(a, b) AS r0,
              min(a) AS mna, max(a) AS mxa, min(b) AS mnb, max(b) AS mxb FROM pairs GROUP BY col_a, col_b),
cm AS (SELECT n1.col AS col_a, n2.col AS col_b, CAST(coalesce(st.n, 0) AS BIGINT) AS n_pairs,
              CASE WHEN st.n >= 2 AND st.mna < st.mxa AND st.mnb < st.mxb
                   THEN CASE WHEN n1.col = n2.col THEN 1.0 ELSE greatest(-1.0, least(1.0, st.r0)) END END AS r
       FROM names n1 CROSS JOIN names n2 LEFT JOIN st ON st.col_a = n1.col AND st.col_b = n2.col)"""

CORRELATION_MATRIX_SQL = _with("SELECT col_a, col_b, n_pairs, r FROM cm", _CORR_CTES)

TOP_CORRELATED_SQL = _with(
    """SELECT CAST(ra.rk AS INTEGER) AS rank_a, cm.col_a, cm.col_b, cm.r FROM cm
JOIN (SELECT col_b AS col, row_number() OVER (ORDER BY r DESC NULLS LAST, col_b) AS rk FROM cm WHERE col_a = 'target') ra
  ON ra.col = cm.col_a AND ra.rk <= 20
JOIN (SELECT col_b AS col, row_number() OVER (ORDER BY r DESC NULLS LAST, col_b) AS rk FROM cm WHERE col_a = 'target') rb
  ON rb.col = cm.col_b AND rb.rk <= 20""",
    _CORR_CTES,
)

_VAR22_CTES = FEATURE_CTES + f""",
v AS (SELECT * FROM (
        SELECT 'raw' AS variant, CAST(var22 AS DOUBLE) AS x FROM events WHERE split = 'train'
        UNION ALL SELECT 'log1p' AS variant, {_log('var22')} AS x FROM events WHERE split = 'train') WHERE x IS NOT NULL)"""

HISTOGRAM_PROFILE_SQL = _with(
    """SELECT variant, CAST(bin AS INTEGER) AS bin, lo, hi, CAST(coalesce(cnt, 0) AS BIGINT) AS n,
       CASE WHEN hi - lo > 0 THEN coalesce(cnt, 0) / (N * (hi - lo)) END AS density
FROM (
  SELECT s.variant, g.bin, s.mn + (g.bin - 1) * s.w AS lo, s.mn + g.bin * s.w AS hi, s.N, c.cnt
  FROM s, LATERAL (SELECT unnest(range(1, s.b + 1)) AS bin) g
  LEFT JOIN (SELECT v.variant, CASE WHEN s.w > 0 THEN least(floor((x - s.mn) / s.w) + 1, s.b) ELSE 1 END AS bin, count(*) AS cnt
             FROM v JOIN s USING (variant) GROUP BY ALL) c ON c.variant = s.variant AND c.bin = g.bin)""",
    _VAR22_CTES
    + """,
q AS (SELECT variant, count(*) AS N, min(x) AS mn, max(x) AS mx,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v GROUP BY variant),
s AS (SELECT *, (mx - mn) / b AS w FROM (
        SELECT *, CAST(greatest(CASE WHEN iqr > 0 THEN least(50, ceil((mx - mn) / (2 * iqr * pow(N, -1.0 / 3))))
                                     ELSE ceil(sqrt(N)) END, 1) AS INTEGER) AS b FROM q))""",
)

KDE_CURVE_SQL = _with(
    """SELECT g.variant, CAST(g.point AS INTEGER) AS point, g.x,
       avg(exp(-0.5 * ((g.x - v.x) / g.h) * ((g.x - v.x) / g.h))) / (g.h * sqrt(2 * pi())) AS density
FROM (SELECT k.variant, k.h, p.point, (k.mn - 3 * k.h) + (p.point - 1) * ((k.mx + 3 * k.h) - (k.mn - 3 * k.h)) / 199 AS x
      FROM k, LATERAL (SELECT unnest(range(1, 201)) AS point) p) g
JOIN v ON v.variant = g.variant
GROUP BY g.variant, g.point, g.x, g.h""",
    _VAR22_CTES
    + """,
k AS (SELECT variant, min(x) AS mn, max(x) AS mx, 1.06 * stddev_samp(x) * pow(count(*), -0.2) AS h
      FROM v GROUP BY variant HAVING stddev_samp(x) > 0)""",
)


def _grid(src: str, a: str, b: str, bins: int) -> str:
    def binned(col: str, lo: str, hi: str) -> str:
        return f"CASE WHEN {hi} > {lo} THEN CAST(least(floor(({col} - {lo}) / (({hi} - {lo}) / {bins})) + 1, {bins}) AS INTEGER) ELSE 1 END"

    return f"""SELECT {binned('a', 'mna', 'mxa')} AS bin_a, {binned('b', 'mnb', 'mxb')} AS bin_b, count(*) AS n
FROM (SELECT CAST({a} AS DOUBLE) AS a, CAST({b} AS DOUBLE) AS b FROM {src} WHERE {a} IS NOT NULL AND {b} IS NOT NULL) r,
     (SELECT min(CAST({a} AS DOUBLE)) AS mna, max(CAST({a} AS DOUBLE)) AS mxa, min(CAST({b} AS DOUBLE)) AS mnb,
             max(CAST({b} AS DOUBLE)) AS mxb FROM {src} WHERE {a} IS NOT NULL AND {b} IS NOT NULL) m
GROUP BY 1, 2"""


PAIR_DENSITY_SQL = _with(_grid("kept", "var7", "target", 50))

_TL = "(SELECT target, target_lag1 AS target_1 FROM events WHERE split = 'train' AND target IS NOT NULL AND target_lag1 IS NOT NULL)"
TARGET_LAG_PAIR_DENSITY_SQL = _with(
    "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, bin_a, bin_b, n FROM ({_grid(_TL, a, b, 20)})"
        for a, b in (("target", "target_1"), ("target_1", "target"), ("target", "target"), ("target_1", "target_1"))
    )
)

FEATURE_DRIFT_SQL = _with(
    f"""SELECT n.feature, coalesce(n_train, 0) AS n_train, coalesce(n_test, 0) AS n_test, distance, n_outside
FROM (SELECT unnest({[*FEATURES]}) AS feature) n LEFT JOIN (
  SELECT feature, any_value(n_train) AS n_train, any_value(n_test) AS n_test,
         max(abs(up_train / nullif(n_train, 0) - up_test / nullif(n_test, 0))) AS distance,
         CASE WHEN any_value(n_train) > 0 THEN count(*) FILTER (split = 'test' AND (v < low OR v > high)) END AS n_outside
  FROM (SELECT feature, split, v, count(*) FILTER (split = 'train') OVER a AS n_train, count(*) FILTER (split = 'test') OVER a AS n_test,
               count(*) FILTER (split = 'train') OVER u AS up_train, count(*) FILTER (split = 'test') OVER u AS up_test,
               min(v) FILTER (split = 'train') OVER a AS low, max(v) FILTER (split = 'train') OVER a AS high
        FROM (SELECT split, unnest({[*FEATURES]}) AS feature, unnest([{', '.join(f'CAST({c} AS DOUBLE)' for c in FEATURES)}]) AS v FROM feat) WHERE v IS NOT NULL
        WINDOW a AS (PARTITION BY feature), u AS (PARTITION BY feature ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
  GROUP BY feature) d ON d.feature = n.feature""",
    FEATURE_CTES,
)
