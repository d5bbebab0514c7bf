"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _instant(v):
    """Timestamps and dates as integer microseconds since the epoch (UTC)."""
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).value // 1000
    if isinstance(v, datetime.datetime):
        return _instant(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).value // 1000
    return v


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").astype(object).where(s.notna(), None)
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.round(digits).astype(object).where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("Int64").astype(object).where(s.notna(), None)
        else:
            out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v).astype(object)
            out[c] = out[c].map(lambda v: None if (v is None or (isinstance(v, float) and np.isnan(v))) else v)
            out[c] = out[c].map(_instant)
    return out


def to_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same(spark_df, base_dir: str, sql: str, digits: int = 6) -> None:
    """The Spark DataFrame and the SQL result hold the same rows (as multisets)."""
    got = _normalise(to_pandas(spark_df), digits)
    want = _normalise(duck(base_dir, sql), digits)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    key = lambda frame: sorted(map(lambda t: tuple("\0" if v is None else str(v) for v in t),
                                   frame.itertuples(index=False)))
    g, w = key(got), key(want)
    assert len(g) == len(w), (len(g), len(w))
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, diff[:5]
