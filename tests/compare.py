"""Compare a Spark result with rows from DuckDB or a brute-force model."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["statuses", "topic_messages", "push_requests", "result_messages", "viewport_requests"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(v, digits: int = 6):
    """A hashable, comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def diff(got: Counter, want: Counter, limit: int = 5) -> str:
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return f"got {sum(got.values())} rows, want {sum(want.values())}; extra {extra}; missing {missing}"


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def same_rows(got: Counter, want: Counter, tol: float = 1e-6) -> bool:
    """Equal multisets of rows, floats compared with a relative tolerance."""
    extra, missing = list((got - want).elements()), list((want - got).elements())
    if len(extra) != len(missing):
        return False
    for row in extra:
        match = next((i for i, m in enumerate(missing) if _close(row, m, tol)), None)
        if match is None:
            return False
        missing.pop(match)
    return True
