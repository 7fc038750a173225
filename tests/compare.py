"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("trip_records", "trip_lines", "taxi_zones")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(value):
    if isinstance(value, dict):
        return tuple(sorted((_norm(k), _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        if value and all(isinstance(x, tuple) and len(x) == 2 for x in value) and isinstance(value, list):
            return tuple(sorted((_norm(k), _norm(v)) for k, v in value))
        return tuple(_norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (1, round(value, 6))
    if isinstance(value, (dt.datetime, dt.date)):
        return (1, value.isoformat())
    if isinstance(value, tuple):
        return (1, tuple(_key(v) for v in value))
    return (1, value)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], context: str = "") -> None:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: tuple(_key(v) for v in r))
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: tuple(_key(v) for v in r))
    assert len(left) == len(right), f"{context}: {len(left)} rows vs {len(right)} expected"
    for i, (a, b) in enumerate(zip(left, right)):
        assert _same(a, b), f"{context}: row {i} differs:\n  got      {a}\n  expected {b}"
