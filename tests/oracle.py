"""Run a query and its DuckDB SQL over the same Parquet tables and compare the rows."""

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def _norm(df):
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
        elif s.dtype == object:
            df[c] = s.map(lambda v: float(v) if hasattr(v, "as_tuple") else
                          (tuple(v) if isinstance(v, (list, np.ndarray)) else v))
    return df.sort_values(list(df.columns), key=lambda s: s.astype(str)).reset_index(drop=True)


def _same(a, b, tol):
    if isinstance(a, tuple) or isinstance(b, tuple):
        return a is not None and b is not None and len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    fa = isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating))
    if a is None or b is None or (fa and (pd.isna(a) or pd.isna(b))):
        return pd.isna(a) and pd.isna(b)
    if fa:
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return str(a) == str(b)


def assert_matches(spark_df, con, sql, tol=1e-9):
    got = _norm(spark_df.toPandas())
    want = _norm(con.execute(sql).df()[list(got.columns)])
    assert len(got) == len(want), (len(got), len(want))
    for c in got.columns:
        bad = [i for i, (x, y) in enumerate(zip(got[c], want[c])) if not _same(x, y, tol)]
        assert not bad, (c, got.iloc[bad[0]].to_dict(), want.iloc[bad[0]].to_dict())
