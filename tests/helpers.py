"""Helpers for comparing Spark results with DuckDB over the same Parquet tables."""

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import Row

TABLES = ("locations", "current_responses", "forecast_responses", "forecast_history", "current_raw", "reading_series")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns=None):
    columns = list(columns or df.columns)
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def same_rows(left, right, rel=1e-9, abs_tol=1e-9, ordered=False):
    """True when two lists of tuples hold the same rows (floats within tolerance)."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = left if ordered else sorted(left, key=_key)
    b = right if ordered else sorted(right, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"row {i} widths differ"
        for u, v in zip(x, y):
            if u is None and v is None:
                continue
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i}: {x} vs {y}"
            elif hasattr(u, "date") and hasattr(v, "date") and pd.Timestamp(u) == pd.Timestamp(v):
                continue
            elif u != v:
                return False, f"row {i}: {x} vs {y}"
    return True, ""


def spark_rows(df, columns=None):
    pdf = df.toPandas()
    return rows_of(pdf, columns)


def assert_same(spark_df, duck_df, ordered=False, rel=1e-9, abs_tol=1e-9):
    cols = spark_df.columns
    assert list(duck_df.columns) == cols, f"columns {list(duck_df.columns)} vs {cols}"
    ok, msg = same_rows(spark_rows(spark_df, cols), rows_of(duck_df, cols), rel=rel, abs_tol=abs_tol, ordered=ordered)
    assert ok, msg
