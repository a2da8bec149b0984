"""Comparison of Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["report_lines", "landing_objects", "stores", "products", "markets", "calendar_days"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        lst = v.tolist()
        return tuple(_norm(x) for x in lst) if isinstance(lst, list) else _norm(lst)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    recs = [tuple(_norm(x) for x in r) for r in df.collect()]
    return cols, recs


def _key(t):
    return tuple((x is None, str(type(x)), str(x)) for x in t)


def assert_same_rows(df, expected: pd.DataFrame, rel_tol: float = 1e-9) -> None:
    cols, got = spark_rows(df)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    exp = rows_of(expected, cols)
    date_cols = [i for i, f in enumerate(df.schema.fields) if f.dataType.typeName() == "date"]
    if date_cols:
        exp = [tuple(v.date() if i in date_cols and isinstance(v, dt.datetime) else v
                     for i, v in enumerate(r)) for r in exp]
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    got_s, exp_s = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got_s, exp_s):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (c, g, e)
            else:
                assert a == b, (c, g, e)
