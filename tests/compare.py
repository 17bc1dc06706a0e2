"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

TABLES = ["gpu_samples", "log_lines", "sensor_messages", "metric_points", "log_files",
          "ingest_ledger", "sensor_catalog"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s) and any(hasattr(v, "isoformat") for v in s if v is not None):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _is_null(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _key(v):
    if _is_null(v):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6g}")
    return (1, str(v))


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9,
                loose: dict[str, float] | None = None) -> None:
    got = _norm(spark_df.toPandas())
    exp = _norm(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    cols = list(got.columns)
    rows_g = sorted((tuple(r) for r in got.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    rows_e = sorted((tuple(r) for r in exp.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    loose = loose or {}
    for rg, re_ in zip(rows_g, rows_e):
        for c, a, b in zip(cols, rg, re_):
            a_null, b_null = _is_null(a), _is_null(b)
            if a_null or b_null:
                assert a_null and b_null, (c, a, b, rg, re_)
            elif isinstance(a, float) or isinstance(b, float):
                tol = loose.get(c, abs_tol)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=tol), (c, a, b, rg, re_)
            else:
                assert a == b, (c, a, b, rg, re_)
