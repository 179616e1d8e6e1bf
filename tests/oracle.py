"""Run reference SQL in DuckDB over the input tables and compare results."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_query(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, rtol, atol) for x, y in zip(a, b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= atol + rtol * max(abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, keys: list[str],
                     rtol: float = 1e-7, atol: float = 1e-9, columns: list[str] | None = None):
    """Same key set, and every column equal (numbers within tolerance)."""
    columns = columns or list(got.columns)
    assert set(columns) <= set(want.columns), (columns, list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = {tuple(_norm(r[k]) for k in keys): r for _, r in got.iterrows()}
    w = {tuple(_norm(r[k]) for k in keys): r for _, r in want.iterrows()}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(w), (sorted(set(g) - set(w), key=str)[:5], sorted(set(w) - set(g), key=str)[:5])
    bad = []
    for key, row in g.items():
        for c in columns:
            a, b = _norm(row[c]), _norm(w[key][c])
            if not _close(a, b, rtol, atol):
                bad.append((key, c, a, b))
    assert not bad, bad[:10]
