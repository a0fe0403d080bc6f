"""Comparing a Spark query with its reference SQL run by DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def compare(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    names, expected = rows_of_sql(con, sql)
    if list(spark_df.columns) != names:
        return f"columns differ: {spark_df.columns} vs {names}"
    got = rows_of_spark(spark_df)
    if ordered:
        return None if got == expected else "order or values differ"
    a, b = collections.Counter(got), collections.Counter(expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return f"{len(got)} vs {len(expected)} rows; spark only {only_spark}; sql only {only_sql}"
