"""Each panel, history, event, audit and profile query equals its reference SQL in DuckDB.

Both the smallest tables and the odd tables (nulls, repeated rows and keys)
are compared, row for row, with NULL equal to NULL and floats to 1e-6.
"""

from __future__ import annotations

import pytest

from restartcast.plans import audit_jobs, audit_sql, outage_jobs, outage_sql, panel_jobs, panel_sql, profile_jobs, profile_sql
from restartcast.testing import compare_frames, duckdb_frame


def _cases():
    out = []
    for sql_mod, job_mod in ((panel_sql, panel_jobs), (audit_sql, audit_jobs), (outage_sql, outage_jobs), (profile_sql, profile_jobs)):
        for const in sorted(vars(sql_mod)):
            if const.endswith("_SQL") and const.isupper():
                name = const[: -len("_SQL")].lower()
                out.append(pytest.param(getattr(job_mod, name), getattr(sql_mod, const), id=name))
    return out


CASES = _cases()


def test_every_sql_has_a_query():
    assert len(CASES) >= 25


@pytest.mark.parametrize("query, sql", CASES)
def test_tiny_tables(spark, tiny, query, sql):
    got = query(spark, tiny).toPandas()
    want = duckdb_frame(sql, tiny)
    assert compare_frames(got, want, rel=1e-6, abs_=1e-9) == []


@pytest.mark.parametrize("query, sql", CASES)
def test_odd_tables(spark, odd, query, sql):
    got = query(spark, odd).toPandas()
    want = duckdb_frame(sql, odd)
    assert compare_frames(got, want, rel=1e-6, abs_=1e-9) == []
