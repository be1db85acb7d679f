"""Comparing a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["fixtures", "feed_lines", "feed_names", "drops", "drop_rows"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
        v = v.tz_convert("UTC").tz_localize(None)
    if isinstance(v, pd.Timestamp):
        return v.isoformat()[:10] if v.hour == 0 and v.minute == 0 else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


def _records(df: pd.DataFrame, cols: list[str]) -> list[list]:
    return [[_norm(v) for v in row] for row in df[cols].astype(object).itertuples(index=False)]


def _order(row: list, idx: list[int]):
    return tuple((row[i] is None, str(row[i])) for i in idx)


def frames_differ(got: pd.DataFrame, want: pd.DataFrame, key: list[str],
                  rel: float = 1e-9, tol: float = 1e-12) -> str | None:
    """None when equal (floats within tolerance), else a short description."""
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return f"columns missing from the SQL result: {missing}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    idx = [cols.index(k) for k in key]
    g = sorted(_records(got, cols), key=lambda r: _order(r, idx))
    w = sorted(_records(want, cols), key=lambda r: _order(r, idx))
    for ra, rb in zip(g, w):
        for c, a, b in zip(cols, ra, rb):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    if a is not b:
                        return f"{c}: {a!r} vs {b!r} at {[ra[i] for i in idx]}"
                elif not math.isclose(a, b, rel_tol=rel, abs_tol=tol):
                    return f"{c}: {a!r} vs {b!r} at {[ra[i] for i in idx]}"
            elif a != b:
                return f"{c}: {a!r} vs {b!r} at {[ra[i] for i in idx]}"
    return None
