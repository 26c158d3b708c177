"""Result comparison between Spark DataFrames and DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

INPUTS = ("catalog_movies", "user_ratings", "lookup_responses", "rating_deliveries")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False, label: str = ""):
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        duck_rows = sorted(duck_rows, key=_key)
    assert len(spark_rows) == len(duck_rows), f"{label}: {len(spark_rows)} rows vs {len(duck_rows)} expected"
    for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
        assert a == b, f"{label}: row {i} differs:\n spark {a}\n duckdb {b}"
