"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["ticket_rows", "api_bodies", "block_points", "place_lookup",
          "translation_memory", "district_codes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def sql_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, con, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    gb, eb = bag(got), bag(expected)
    if gb != eb:
        extra = list((gb - eb).items())[:5]
        missing = list((eb - gb).items())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(expected)}\n"
                             f"only in Spark: {extra}\nonly in SQL: {missing}")
