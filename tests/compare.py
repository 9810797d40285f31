"""Compare a Spark result with the result of its reference SQL in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "flat_ads",
    "house_ads",
    "projects",
    "amenity_weights",
    "ad_fixes",
    "project_lookups",
    "valuation_requests",
]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keyed = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_float_dtype(s):
            keyed[c] = s.round(6).fillna(-1e300)
        elif pd.api.types.is_numeric_dtype(s):
            keyed[c] = s.astype("float64").fillna(-1e300)
        else:
            keyed[c] = s.map(lambda v: "\x00" if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return keyed


def assert_same(spark_df: pd.DataFrame, ref_df: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9) -> None:
    """Same columns, same row count and equal rows up to float tolerance, in any order."""
    assert list(spark_df.columns) == list(ref_df.columns), (list(spark_df.columns), list(ref_df.columns))
    assert len(spark_df) == len(ref_df), (len(spark_df), len(ref_df))
    a, b = _normalise(spark_df), _normalise(ref_df)
    cols = list(a.columns)
    a = a.iloc[np.lexsort([_sort_key(a)[c].values for c in reversed(cols)])].reset_index(drop=True)
    b = b.iloc[np.lexsort([_sort_key(b)[c].values for c in reversed(cols)])].reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            xv, yv = x.astype("float64").values, y.astype("float64").values
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rel, atol=abs_tol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {xv[bad[:3]]} vs {yv[bad[:3]]}"
        else:
            xs = [None if _missing(v) else v for v in x]
            ys = [None if _missing(v) else v for v in y]
            bad = [i for i, (u, v) in enumerate(zip(xs, ys)) if not _eq(u, v)]
            assert not bad, f"column {c}: {len(bad)} rows differ, first {[(xs[i], ys[i]) for i in bad[:3]]}"


def _missing(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _eq(u, v) -> bool:
    if u is None or v is None:
        return u is None and v is None
    if isinstance(u, (datetime.date, pd.Timestamp)) and isinstance(v, (datetime.date, pd.Timestamp)):
        a, b = pd.Timestamp(u), pd.Timestamp(v)
        a = a.tz_convert(None) if a.tzinfo is not None else a
        b = b.tz_convert(None) if b.tzinfo is not None else b
        return a == b
    if isinstance(u, (float, int, np.floating, np.integer)) and isinstance(v, (float, int, np.floating, np.integer)):
        return math.isclose(float(u), float(v), rel_tol=1e-6, abs_tol=1e-9)
    if hasattr(u, "to_pydatetime"):
        u = u.to_pydatetime()
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(u, "tzinfo") and getattr(u, "tzinfo", None) is not None:
        u = u.replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return u == v
