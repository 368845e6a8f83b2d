"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb

TABLES = ("holiday_events", "holiday_loads", "place_names")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, data_dir: str, sql: str) -> None:
    cols, expected = duck(data_dir, sql)
    got = df.collect()
    assert df.columns == cols
    a, b = bag(got), bag(expected)
    assert a == b, f"extra {list((a - b).items())[:3]} missing {list((b - a).items())[:3]}"
