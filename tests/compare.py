"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from billshift.sources.schemas import ALL_SCHEMAS


def duck(source: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table under ``source``."""
    con = duckdb.connect()
    for name in ALL_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", str(v)) for v in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_result, duck_result, ordered: bool = False, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    a, b = list(spark_result), list(duck_result)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if a == b:
        return None
    if len(a) != len(b):
        head = f"{len(a)} Spark rows, {len(b)} DuckDB rows"
    else:
        head = f"{len(a)} rows each"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    if not only_a and not only_b:
        first = next(i for i, (x, y) in enumerate(zip(a, b)) if x != y)
        return f"{head}; same rows, order differs at {first}: {a[first]} vs {b[first]}"
    return f"{head}; only Spark: {only_a}; only DuckDB: {only_b}"
