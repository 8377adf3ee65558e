"""Shared helpers: run DuckDB SQL over a data folder and compare row sets."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 63:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(records):
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def sql_rows(data_dir: str, sql: str):
    cur = duck(data_dir).execute(sql)
    return [d[0] for d in cur.description], rows(cur.fetchall())


def assert_same(df, data_dir: str, sql: str):
    cols, expected = sql_rows(data_dir, sql)
    got = rows(tuple(r) for r in df.collect())
    assert df.columns == cols
    assert got == expected
