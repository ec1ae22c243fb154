"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

import pandas as pd


def duckdb_frame(sql: str, folder: str, tables: Sequence[str] = ("unit_readings", "scoring_readings", "marker_fixes")) -> pd.DataFrame:
    """Run reference SQL in DuckDB with each table registered as a view of its Parquet file."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b)
        )
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, keys: Sequence[str] | None = None, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between two results as messages; empty when they agree.

    Rows are matched after sorting by ``keys`` (all columns when not given);
    floats agree within the tolerances and NULL equals NULL.
    """
    problems: list[str] = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    g = [tuple(_norm(v) for v in row) for row in got.itertuples(index=False)]
    w = [tuple(_norm(v) for v in row) for row in want.itertuples(index=False)]
    cols = list(got.columns)
    idx = [cols.index(k) for k in (keys or cols)]

    def sort_key(r):
        return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in (r[i] for i in idx))

    g.sort(key=sort_key)
    w.sort(key=sort_key)
    for n, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(cols, a, b):
            if not _close(x, y, rel, abs_):
                problems.append(f"row {n} column {c}: {x!r} vs {y!r}")
                if len(problems) > 10:
                    return problems
    return problems
