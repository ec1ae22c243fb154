"""Reference SQL (DuckDB dialect) for the panel, history and event queries.

Each constant states in plain SQL what the matching Spark query in
``panel_jobs`` returns, over views named ``unit_readings``,
``scoring_readings`` and ``marker_fixes``.  They use ordinary per-unit windows,
which is fine for a single-process check; the Spark queries compute the same
rows with the skew-safe chunked windows.  Tests compare the two.
"""

from __future__ import annotations

from restartcast.schema import DOUBLE_COLUMNS, FEATURES, PANEL_COLUMNS

_SRC = "CASE WHEN source = 'train' THEN 0 ELSE 1 END"


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in DOUBLE_COLUMNS else c


_CLEAN = ", ".join(_clean(c) for c in PANEL_COLUMNS)
_ALL = ", ".join(PANEL_COLUMNS)


def _rep_col(c: str) -> str:
    if c == "var16":
        return "CASE WHEN p.is_to = 1 THEN 1 WHEN p.is_to = 0 THEN 0 ELSE t.var16 END AS var16"
    if c == "var27":
        return "CASE WHEN p.is_to = 1 THEN 6 ELSE t.var27 END AS var27"
    return f"t.{c}"


_REP = ", ".join(_rep_col(c) for c in PANEL_COLUMNS)


def _log(x: str) -> str:
    return f"CASE WHEN CAST({x} AS DOUBLE) > -1 THEN ln(1 + CAST({x} AS DOUBLE)) END"


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) <> 0 AND NOT isinf(({a}) / ({b})) THEN ({a}) / ({b}) END"


def _pad(name: str, k: int) -> str:
    return "coalesce(" + ", ".join(f"{name}_lag{j}" for j in range(k, 0, -1)) + ")"


def _pads(name: str, depth: int) -> list[str]:
    return [_pad(name, k) for k in range(1, depth + 1)]


def _list(name: str) -> str:
    return "[" + ", ".join(_pads(name, 10)) + "]"


_DEPTHS = {"var1": 10, "log_var1": 10, "target": 5, "log_target": 15}
_LAGS = ", ".join(
    f"lag({name}, {k}) OVER w AS {name}_lag{k}" for name, d in _DEPTHS.items() for k in range(1, d + 1)
)

# Shared CTEs: typed panels, repaired training panel, combined panel, kept and
# numbered history, lagged history.
BASE_CTES = f"""
tr AS (SELECT 'train' AS source, {_CLEAN} FROM unit_readings),
sc AS (SELECT 'score' AS source, {_CLEAN} FROM scoring_readings),
fx AS (SELECT DISTINCT unit_id, date_from, date_to FROM marker_fixes),
patch AS (
  SELECT unit_id, d AS reading_date, max(is_to) AS is_to FROM (
    SELECT unit_id, date_from AS d, 0 AS is_to FROM fx
    UNION ALL SELECT unit_id, date_to AS d, 1 AS is_to FROM fx) GROUP BY unit_id, d),
rep AS (SELECT t.source, {_REP} FROM tr t LEFT JOIN patch p
        ON t.unit_id = p.unit_id AND t.reading_date = p.reading_date),
panel AS (SELECT source, {_ALL} FROM rep UNION ALL SELECT source, {_ALL} FROM sc),
kept AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY unit_id ORDER BY reading_date, {_SRC}, line_no) AS INTEGER) AS pos
  FROM panel WHERE target > 0 OR var16 = 1),
sig AS (SELECT *, {_log('var1')} AS log_var1, {_log('target')} AS log_target FROM kept),
lagged AS (SELECT *, {_LAGS} FROM sig WINDOW w AS (PARTITION BY unit_id ORDER BY pos)),
events AS (
  SELECT *, CASE WHEN reading_date < DATE '2017-01-01' THEN 'train' ELSE 'test' END AS split
  FROM lagged WHERE var16 = 1 AND var27 = 6 AND target_lag1 IS NOT NULL)
"""

_KEYS = "source, line_no, unit_id, reading_date"


def _with(body: str, ctes: str = BASE_CTES) -> str:
    return f"WITH {ctes}\n{body}"


PANEL_INGEST_SQL = _with(f"SELECT source, {_ALL} FROM tr UNION ALL SELECT source, {_ALL} FROM sc")
MARKER_REPAIR_SQL = _with(f"SELECT {_ALL} FROM rep")
PANEL_UNION_SQL = _with(f"SELECT source, {_ALL} FROM panel")
DROP_DOWNTIME_SQL = _with(f"SELECT source, {_ALL}, pos FROM kept")
SELECT_EVENTS_SQL = _with(f"SELECT {_KEYS}, target, target_lag1 AS target_1 FROM events")
UNLABELLED_EVENTS_SQL = _with(f"SELECT {_KEYS} FROM events WHERE target = 0")
TIME_SPLIT_SQL = _with(f"SELECT {_KEYS}, split FROM events")
ENTITY_LAG_SQL = _with(
    f"SELECT {_KEYS}, " + ", ".join(f"target_lag{k} AS raw_target_{k}" for k in (1, 2, 3)) + " FROM lagged"
)


def _padded_sql(name: str, depth: int) -> str:
    cols = ", ".join(f"{p} AS {name}_{k}" for k, p in enumerate(_pads(name, depth), start=1))
    return _with(f"SELECT {_KEYS}, {cols} FROM lagged")


PADDED_LAGS_VAR1_SQL = _padded_sql("var1", 10)
PADDED_LAGS_LOG_VAR1_SQL = _padded_sql("log_var1", 10)
PADDED_LAGS_TARGET_SQL = _padded_sql("target", 5)
PADDED_LAGS_LOG_TARGET_SQL = _padded_sql("log_target", 15)

_SIGNALS = ("var1", "log_var1", "log_target")
LAG_EXTREMA_SQL = _with(
    f"SELECT {_KEYS}, "
    + ", ".join(f"list_min({_list(s)}) AS {s}_min, list_max({_list(s)}) AS {s}_max" for s in _SIGNALS)
    + " FROM lagged"
)
LAG_MEDIAN_SQL = _with(
    f"SELECT {_KEYS}, " + ", ".join(f"list_median({_list(s)}) AS {s}_median" for s in _SIGNALS) + " FROM lagged"
)
LAG_MOMENTS_SQL = _with(
    f"SELECT {_KEYS}, "
    + ", ".join(
        f"list_avg({_list(s)}) AS {s}_mean, list_var_samp({_list(s)}) AS {s}_var, "
        f"list_stddev_samp({_list(s)}) AS {s}_std"
        for s in _SIGNALS
    )
    + " FROM lagged"
)
RATIO_FEATURES_SQL = _with(
    f"SELECT {_KEYS}, "
    f"{_div('var1', 'var1_lag1')} AS var1_over_1, "
    f"{_div('var1', 'list_min(' + _list('var1') + ')')} AS var1_over_min, "
    f"{_div('log_var1', 'log_var1_lag1')} AS log_var1_over_1, "
    f"{_div('log_var1', 'list_min(' + _list('log_var1') + ')')} AS log_var1_over_min FROM lagged"
)
DIFF_FEATURES_SQL = _with(
    f"SELECT {_KEYS}, var1 - var1_lag1 AS var1_minus_1, "
    f"var1 - list_min({_list('var1')}) AS var1_minus_min, "
    f"log_var1 - list_min({_list('log_var1')}) AS log_var1_minus_min FROM lagged"
)
_LOGGED = ["var1", "var2", "var3", "var4", "var5", "var6", "var7", "var8", "var9", "var15", "var20", "var22", "var23", "target"]
LOG1P_COLUMNS_SQL = _with(f"SELECT {_KEYS}, " + ", ".join(f"{_log(c)} AS log_{c}" for c in _LOGGED) + " FROM kept")
MONTH_FLAGS_SQL = _with(
    f"SELECT {_KEYS}, CAST(month(reading_date) AS INTEGER) AS month, "
    + ", ".join(f"CAST(month(reading_date) = {m} AS INTEGER) AS month_{m}" for m in range(1, 13))
    + " FROM kept"
)

_FEATURE_EXPR = {
    "var1": "var1",
    **{f"var1_{k}": _pad("var1", k) for k in range(1, 6)},
    "var1_min": f"list_min({_list('var1')})",
    **{f"log_target_{k}": _pad("log_target", k) for k in range(1, 16)},
    "log_target_min": f"list_min({_list('log_target')})",
    "log_target_median": f"list_median({_list('log_target')})",
    "var2": "var2",
    "var3": "var3",
    "log_var20": _log("var20"),
    **{f"month_{m}": f"CAST(month(reading_date) = {m} AS INTEGER)" for m in range(1, 13)},
    "var1_over_1": _div("var1", "var1_lag1"),
    "var1_over_min": _div("var1", f"list_min({_list('var1')})"),
    "log_var1_over_1": _div("log_var1", "log_var1_lag1"),
}
FEATURE_CTES = BASE_CTES + ",\nfeat AS (SELECT " + _KEYS + ", split, " + ", ".join(
    f"{_FEATURE_EXPR[f]} AS {f}" for f in FEATURES
) + ", log_target AS log_label, target FROM events)"

EVENT_FEATURE_BUILD_SQL = _with(f"SELECT {_KEYS}, split, {', '.join(FEATURES)}, log_label FROM feat", FEATURE_CTES)
EXPM1_RESTORE_SQL = _with(
    f"SELECT {_KEYS}, target, log_label, exp(log_label) - 1 AS restored FROM feat", FEATURE_CTES
)
_COMPLETE = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)
FEATURE_MATRIX_SQL = _with(
    f"SELECT {_KEYS}, split, [{', '.join(f'CAST({f} AS DOUBLE)' for f in FEATURES)}] AS features, "
    "CASE WHEN split = 'train' THEN log_label END AS label, "
    f"({_COMPLETE}) AND (split = 'test' OR log_label IS NOT NULL) AS complete FROM feat",
    FEATURE_CTES,
)

MAPE_METRIC_SQL = _with(
    """SELECT 100 * avg(CASE WHEN target <> 0 AND target_lag1 IS NOT NULL
                          THEN abs(target - target_lag1) / abs(target) END) AS mape,
       count(*) FILTER (WHERE target IS NOT NULL AND target <> 0 AND target_lag1 IS NOT NULL) AS n_used,
       count(*) FILTER (WHERE target = 0) AS n_zero,
       count(*) FILTER (WHERE target IS NULL OR (target <> 0 AND target_lag1 IS NULL)) AS n_null
FROM events WHERE split = 'train'"""
)

FEATURE_NULL_PROFILE_SQL = _with(
    "SELECT s.split, c.column_name, count(f.split) AS n_events, "
    "coalesce(sum(CASE WHEN f.split IS NULL THEN 0 "
    + " ".join(f"WHEN c.column_name = '{f}' THEN CAST({f} IS NULL AS INTEGER)" for f in [*FEATURES, "log_label"])
    + " END), 0) AS n_null "
    "FROM (VALUES ('train'), ('test')) s(split) "
    "CROSS JOIN (VALUES " + ", ".join(f"('{f}')" for f in [*FEATURES, "log_label"]) + ") c(column_name) "
    "LEFT JOIN feat f ON f.split = s.split GROUP BY s.split, c.column_name",
    FEATURE_CTES,
)
