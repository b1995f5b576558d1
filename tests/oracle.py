"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{f}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _canon(v.item())
    if v is pd.NaT:
        return None
    return v


def _sort_key(r: tuple) -> tuple:
    out = []
    for x in r:
        if isinstance(x, float):
            x = float(f"{x:.6g}")
        out.append((x is None, str(type(x)), x if x is not None else 0))
    return tuple(out)


def canonical_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_canon(x) for x in rec))
    return sorted(rows, key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)
    return list(df.columns), canonical_rows(pdf)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    pdf = pd.DataFrame(rel.fetchall(), columns=cols)
    return cols, canonical_rows(pdf)


def assert_same(df, con, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    o_cols, o_rows = sql_rows(con, sql)
    assert s_cols == o_cols, (s_cols, o_cols)
    assert len(s_rows) == len(o_rows), (len(s_rows), len(o_rows))
    for a, b in zip(s_rows, o_rows):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), (a, b)
