"""Run reference SQL in DuckDB over the Parquet tables and compare it with a DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["staged_sales", "landing_files", "wh_store", "wh_supplier"]


def run_sql(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v)) if v != v.to_integral_value() or abs(v) < 1e15 else int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v) if not isinstance(v, (int, float)) or v is None
                 else (False, "n", v) for v in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, sql: str):
    cols, expected = run_sql(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = rows_of(df)
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want)
    assert sorted(got, key=_key) == sorted(want, key=_key)
