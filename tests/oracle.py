"""Run a DuckDB query over a data folder and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from importlib import resources

import duckdb


def sql_text(filename: str, package: str = "regtidy.plans") -> str:
    return resources.files(package).joinpath(filename).read_text(encoding="utf-8")


def duck_rows(sql: str, data_dir: str, tables: list[str] | None = None):
    con = duckdb.connect()
    names = tables or [f[: -len(".parquet")] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        # Struct values in field order (DuckDB structs arrive as dicts, Spark structs as Rows).
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, tables: list[str] | None = None):
    cols, rows = duck_rows(sql, data_dir, tables)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = Counter(spark_rows(df))
    want = Counter(tuple(norm(x) for x in r) for r in rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
