"""Reference SQL (DuckDB dialect) for the queries on stops and restarts, over the same three tables."""

from __future__ import annotations

from restartcast.plans.panel_sql import BASE_CTES, _with

_STOP_CTES = BASE_CTES + """,
dy AS (SELECT unit_id, reading_date AS d, avg(target) FILTER (target > 0) AS output,
              coalesce(bool_or(target > 0 OR (source = 'score' AND var16 = 1 AND var27 = 6 AND target = 0)), false) AS working,
              count(target) > 0 AS known
       FROM panel GROUP BY ALL),
st AS (SELECT x.unit_id, x.d, (SELECT max(w.d) FROM dy w WHERE w.unit_id = x.unit_id AND w.working AND w.d < x.d) AS last_work
       FROM dy x WHERE known AND NOT working),
sp AS (SELECT unit_id, last_work, min(d) AS first_day, max(d) AS last_day FROM st GROUP BY ALL),
kn AS (SELECT st.unit_id, st.last_work, var27, count(*) AS n FROM st JOIN panel p ON p.unit_id = st.unit_id AND p.reading_date = st.d
       WHERE var27 IS NOT NULL GROUP BY ALL),
kd AS (SELECT unit_id, last_work, var27 AS kind FROM kn QUALIFY row_number() OVER (PARTITION BY unit_id, last_work ORDER BY n DESC, var27) = 1),
lo AS (SELECT sp.*, (SELECT arg_max(output, d) FROM dy WHERE dy.unit_id = sp.unit_id AND d < first_day AND output IS NOT NULL) AS output_before,
              (SELECT arg_min(output, d) FROM dy WHERE dy.unit_id = sp.unit_id AND d > last_day AND output IS NOT NULL) AS output_after FROM sp)"""

DOWNTIME_LOSS_SQL = _with(
    """SELECT lo.unit_id, first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS n_days, kind, output_before, output_after,
       (last_day - first_day + 1) * output_before AS lost_output
FROM lo LEFT JOIN kd ON kd.unit_id = lo.unit_id AND kd.last_work IS NOT DISTINCT FROM lo.last_work""",
    _STOP_CTES,
)

_RECOVERY_CTES = BASE_CTES + """,
dy AS (SELECT unit_id, reading_date AS d, avg(target) AS output FROM panel WHERE target > 0 GROUP BY ALL),
rs AS (SELECT DISTINCT unit_id, reading_date AS since, var27 AS kind FROM panel WHERE var16 = 1),
rb AS (SELECT rs.*, (SELECT arg_max(output, d) FROM dy WHERE dy.unit_id = rs.unit_id AND d < since) AS baseline,
              (SELECT min(n.since) FROM rs n WHERE n.unit_id = rs.unit_id AND n.since > rs.since) AS next_restart FROM rs)"""

RECOVERY_CURVE_SQL = _with(
    """SELECT kind, CAST(d - since AS INTEGER) AS day, count(*) AS n_restarts, median(output / baseline) AS median_ratio
FROM rb JOIN dy ON dy.unit_id = rb.unit_id AND d BETWEEN since AND since + 30 AND (next_restart IS NULL OR d < next_restart)
WHERE baseline IS NOT NULL AND kind IS NOT NULL GROUP BY ALL""",
    _RECOVERY_CTES,
)
