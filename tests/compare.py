"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "store_orders", "customers", "order_items", "order_payments", "order_reviews",
    "products", "sellers", "geolocation", "category_names",
)


def duck(input_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{input_dir}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object and s.map(lambda v: isinstance(v, decimal.Decimal)).any():
            out[c] = s.map(lambda v: None if v is None else float(v)).astype(float)
        elif s.dtype == object and s.map(lambda v: isinstance(v, (list, np.ndarray))).any():
            out[c] = s.map(lambda v: None if v is None else tuple(v))
        elif str(s.dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same(spark_df, sql: str, input_dir: str, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same multiset of rows, same column names; doubles equal within tolerance."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duck(input_dir).execute(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    keys = list(got.columns)
    got = got.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    want = want.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        a, b = got[c], want[c]
        if pd.api.types.is_numeric_dtype(a) or pd.api.types.is_numeric_dtype(b):
            x = pd.to_numeric(a, errors="coerce").astype(float).to_numpy()
            y = pd.to_numeric(b, errors="coerce").astype(float).to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol) | (np.isnan(x) & np.isnan(y))
        else:
            ok = (a.isna() & b.isna()) | (a.astype(str) == b.astype(str))
            ok = ok.to_numpy()
        assert ok.all(), f"column {c}: {int((~ok).sum())} mismatches, e.g. {list(zip(a[~ok][:3], b[~ok][:3]))}"
