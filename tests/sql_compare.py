"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connection(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(table_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted(((_norm(k), _norm(v)) for k, v in value.items()), key=repr))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    out = []
    for row in con.sql(sql).fetchall():
        vals = []
        for v in row:
            if isinstance(v, list) and v and isinstance(v[0], dict) and set(v[0]) == {"key", "value"}:
                v = {e["key"]: e["value"] for e in v}
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def _sort_key(row):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def _same(a, e) -> bool:
    if isinstance(a, float) and isinstance(e, (float, int)) and not isinstance(e, bool):
        if math.isnan(a):
            return isinstance(e, float) and math.isnan(e)
        return math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(e, tuple):
        return len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e))
    return a == e


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert _same(a, e), f"row {a!r} != expected {e!r}"


def assert_matches_sql(df, table_dir: str, sql: str, ordered: bool = False):
    con = duck_connection(table_dir)
    assert_same_rows(spark_rows(df), duck_rows(con, sql), ordered=ordered)
