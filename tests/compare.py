"""Comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_datetime64()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).to_datetime64()
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    pdf = pd.DataFrame([r.asDict() for r in df.collect()], columns=cols)
    return cols, rows_of(pdf, cols)


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    cols, got = spark_rows(df)
    ref = con.execute(sql).df()
    assert list(ref.columns) == cols, (list(ref.columns), cols)
    want = rows_of(ref, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
