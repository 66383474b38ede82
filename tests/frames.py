"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ("quotes_numeric", "quotes_text", "fx_daily", "index_catalog", "panels")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_frames_match(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    key: list[str] | None = None,
    rel: float = 1e-9,
    abs_tol: float = 1e-9,
) -> None:
    """Same columns, same row count and values equal within tolerance.

    With ``key`` the rows are matched by key; without it both sides are sorted
    by every column.
    """
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = key or list(actual.columns)
    a = actual.sort_values(cols, na_position="first").reset_index(drop=True)
    e = expected.sort_values(cols, na_position="first").reset_index(drop=True)
    bad = []
    for c in actual.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if not _close(x, y, rel, abs_tol):
                bad.append((c, i, x, y, a.iloc[i][cols].tolist()))
                if len(bad) > 10:
                    break
    assert not bad, bad[:10]
