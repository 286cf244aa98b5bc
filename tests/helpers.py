"""Comparison helpers for tests: Spark results against DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duck(folder: str, sql: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False):
        out.append(tuple(_norm(v if not (isinstance(v, float) and math.isnan(v)) and v is not pd.NaT else None)
                         for v in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    cols = spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(expected, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9) or (math.isinf(a) and a == b), (g, w)
            else:
                assert a == b, (g, w)
