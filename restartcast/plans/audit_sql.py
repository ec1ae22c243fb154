"""Reference SQL (DuckDB) for the audit queries in ``audit_jobs``."""

from __future__ import annotations

from restartcast.plans.panel_sql import BASE_CTES, FEATURE_CTES
from restartcast.schema import DOMAINS, DOUBLE_COLUMNS, FEATURES, PANEL_COLUMNS


def _checks(table: str) -> str:
    parts = []
    for c in PANEL_COLUMNS:
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'null' AS \"check\", count(*) FILTER (WHERE {c} IS NULL) AS n_bad FROM {table}")
        if c in DOUBLE_COLUMNS:
            parts.append(f"SELECT '{table}', '{c}', 'nan', count(*) FILTER (WHERE isnan({c})) FROM {table}")
    for c, lo, hi in DOMAINS:
        cond = " OR ".join(x for x in ([f"{c} < {lo}"] if lo is not None else []) + ([f"{c} > {hi}"] if hi is not None else []))
        parts.append(f"SELECT '{table}', '{c}', 'out_of_domain', count(*) FILTER (WHERE {c} IS NOT NULL AND ({cond})) FROM {table}")
    others = ", ".join(c for c in PANEL_COLUMNS if c != "line_no")
    parts.append(
        f"SELECT '{table}', '*', 'repeat', coalesce(sum(k - 1), 0) FROM (SELECT count(*) AS k FROM {table} GROUP BY {others})"
    )
    return "\nUNION ALL ".join(parts)


PANEL_VALIDATION_SQL = (
    "SELECT table_name, column_name, \"check\", CAST(n_bad AS BIGINT) AS n_bad FROM (\n"
    + _checks("unit_readings")
    + "\nUNION ALL "
    + _checks("scoring_readings")
    + "\nUNION ALL "
    + "\nUNION ALL ".join(
        f"SELECT 'marker_fixes', '{c}', 'null', count(*) FILTER (WHERE {c} IS NULL) FROM marker_fixes"
        for c in ("date_from", "date_to", "unit_id")
    )
    + "\nUNION ALL SELECT 'marker_fixes', '*', 'repeat', coalesce(sum(k - 1), 0) FROM "
    "(SELECT count(*) AS k FROM marker_fixes GROUP BY unit_id, date_from, date_to)"
    "\nUNION ALL SELECT 'marker_fixes', '*', 'unmatched', count(*) FROM marker_fixes f WHERE "
    "NOT EXISTS (SELECT 1 FROM unit_readings u WHERE u.unit_id = f.unit_id AND u.reading_date = f.date_from) OR "
    "NOT EXISTS (SELECT 1 FROM unit_readings u WHERE u.unit_id = f.unit_id AND u.reading_date = f.date_to)"
    ")"
)

SUSPECT_MARKERS_SQL = """
WITH t AS (SELECT line_no, unit_id, reading_date, CASE WHEN isnan(target) THEN NULL ELSE target END AS target,
                  var16, var27 FROM unit_readings)
SELECT s.line_no, s.unit_id, s.reading_date,
       (SELECT min(p.reading_date) FROM t p WHERE p.unit_id = s.unit_id AND p.target > 0
          AND (p.reading_date > s.reading_date OR (p.reading_date = s.reading_date AND p.line_no > s.line_no)))
         AS next_positive_date,
       EXISTS (SELECT 1 FROM marker_fixes f WHERE f.unit_id = s.unit_id AND f.date_from = s.reading_date) AS listed
FROM t s WHERE s.var16 = 1 AND s.var27 = 6 AND s.target = 0
"""

STAGE_ROW_COUNTS_SQL = (
    "WITH "
    + BASE_CTES
    + """,
changed AS (SELECT count(*) AS n FROM tr t JOIN rep r ON t.line_no = r.line_no
            WHERE t.var16 IS DISTINCT FROM r.var16 OR t.var27 IS DISTINCT FROM r.var27)
SELECT stage, CAST(n AS BIGINT) AS n FROM (
  SELECT 'train_read' AS stage, (SELECT count(*) FROM unit_readings) AS n
  UNION ALL SELECT 'score_read', (SELECT count(*) FROM scoring_readings)
  UNION ALL SELECT 'fixes_distinct', (SELECT count(*) FROM fx)
  UNION ALL SELECT 'rows_repaired', (SELECT n FROM changed)
  UNION ALL SELECT 'kept', (SELECT count(*) FROM kept)
  UNION ALL SELECT 'events', (SELECT count(*) FROM events)
  UNION ALL SELECT 'train_events', (SELECT count(*) FROM events WHERE split = 'train')
  UNION ALL SELECT 'test_events', (SELECT count(*) FROM events WHERE split = 'test')
  UNION ALL SELECT 'unlabelled', (SELECT count(*) FROM events WHERE target = 0))"""
)

# The unrepaired variant of the shared CTEs: the repair step passes rows through.
_UNREPAIRED_CTES = BASE_CTES.replace(
    "rep AS (SELECT t.source,", "rep0 AS (SELECT t.source,"
).replace("panel AS (SELECT source,", "rep AS (SELECT * FROM tr),\npanel AS (SELECT source,")

REPAIR_EVENT_DIFF_SQL = (
    "WITH a AS (WITH "
    + BASE_CTES
    + " SELECT source, line_no, unit_id, reading_date FROM events), b AS (WITH "
    + _UNREPAIRED_CTES
    + """ SELECT source, line_no, unit_id, reading_date FROM events)
SELECT coalesce(a.source, b.source) AS source, coalesce(a.line_no, b.line_no) AS line_no,
       coalesce(a.unit_id, b.unit_id) AS unit_id, coalesce(a.reading_date, b.reading_date) AS reading_date,
       a.source IS NOT NULL AS in_repaired
FROM a FULL OUTER JOIN b ON a.source = b.source AND a.line_no = b.line_no
WHERE a.source IS NULL OR b.source IS NULL"""
)

_PH = "CASE WHEN source = 'score' AND var16 = 1 AND var27 = 6 AND target = 0 THEN 1 ELSE 0 END"
PLACEHOLDER_IN_HISTORY_SQL = (
    "WITH "
    + BASE_CTES
    + f""",
ph AS (SELECT *, {_PH} AS is_ph FROM kept),
hist AS (SELECT *, {', '.join(f'lag(is_ph, {k}) OVER w AS ph{k}' for k in range(1, 16))}
         FROM ph WINDOW w AS (PARTITION BY unit_id ORDER BY pos))
SELECT e.source, e.line_no, e.unit_id, e.reading_date,
       CAST({' + '.join(f'coalesce(h.ph{k}, 0)' for k in range(1, 16))} AS INTEGER) AS n_placeholders,
       CAST(least({', '.join(f'CASE WHEN h.ph{k} = 1 THEN {k} END' for k in range(1, 16))}) AS INTEGER) AS first_lag
FROM events e JOIN hist h ON e.source = h.source AND e.line_no = h.line_no
WHERE e.split = 'test' AND ({' + '.join(f'coalesce(h.ph{k}, 0)' for k in range(1, 16))}) > 0"""
)


def _late_filtered(ctes: str) -> str:
    return ctes.replace(
        "FROM unit_readings)",
        "FROM unit_readings u WHERE NOT EXISTS (SELECT 1 FROM unit_readings v WHERE v.unit_id = u.unit_id "
        "AND v.line_no < u.line_no AND v.reading_date > u.reading_date))",
    ).replace(
        "FROM scoring_readings)",
        "FROM scoring_readings u WHERE NOT EXISTS (SELECT 1 FROM scoring_readings v WHERE v.unit_id = u.unit_id "
        "AND v.line_no < u.line_no AND v.reading_date > u.reading_date))",
    )


def _same(c: str) -> str:
    return (
        f"((a.{c} IS NULL AND b.{c} IS NULL) OR (a.{c} IS NOT NULL AND b.{c} IS NOT NULL AND "
        f"abs(a.{c} - b.{c}) <= 1e-9 * greatest(abs(a.{c}), abs(b.{c}))))"
    )


LATE_READING_RECOMPUTE_SQL = (
    "WITH fa AS (WITH "
    + FEATURE_CTES
    + " SELECT * FROM feat), fb AS (WITH "
    + _late_filtered(FEATURE_CTES)
    + " SELECT * FROM feat), cmp AS (SELECT a.source, a.line_no, a.unit_id, a.reading_date, b.source IS NULL AS missing, "
    + "CASE WHEN b.source IS NULL THEN 42 ELSE "
    + " + ".join(f"CASE WHEN {_same(c)} THEN 0 ELSE 1 END" for c in FEATURES)
    + " END AS n_changed FROM fa a LEFT JOIN fb b ON a.source = b.source AND a.line_no = b.line_no) "
    "SELECT source, line_no, unit_id, reading_date, CAST(n_changed AS INTEGER) AS n_changed, missing FROM cmp WHERE n_changed > 0"
)
