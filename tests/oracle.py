"""Compare a Spark result with DuckDB over the same landed tables."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(root, f)}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(round(v, 6))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    a = rows(spark_df.collect())
    b = rows(con.execute(sql).fetchall())
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        only_a = [r for r in a if r not in set(b)][:5]
        only_b = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"spark only: {only_a}\nduckdb only: {only_b}")
