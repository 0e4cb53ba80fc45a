"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    """A comparable plain value: structs to tuples, arrays to tuples, NaN/NaT to None."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v.replace(tzinfo=None)) if v.tzinfo is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    def k(x):
        if x is None:
            return (0, "")
        if isinstance(x, (int, float)):
            return (1, round(float(x), 6))
        return (2, str(x))

    return tuple(k(x) for x in row)


def rows(df: pd.DataFrame, columns, key=None):
    out = [tuple(_norm(v) for v in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]
    order = [list(columns).index(c) for c in (key or columns)]
    return sorted(out, key=lambda r: _sort_key([r[i] for i in order] + list(r)))


def assert_same(spark_df, expected: pd.DataFrame, key=None, columns=None):
    got = spark_df.toPandas()
    columns = list(columns or got.columns)
    assert list(expected.columns) == list(got.columns) or set(columns) <= set(expected.columns), (
        f"columns {list(got.columns)} vs expected {list(expected.columns)}"
    )
    a = rows(got, columns, key)
    b = rows(expected, columns, key)
    assert len(a) == len(b), f"row count {len(a)} != expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{len(bad)} of {len(a)} rows differ, first: {bad[:2]}"


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as printed by ``explain``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
