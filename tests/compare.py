"""Result comparison between Spark DataFrames and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FLEET_TABLES = ["gps_pings", "zone_catalog", "day_labels", "route_stops", "ping_uploads"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FLEET_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True), digits)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def spark_rows(df, digits: int = 6):
    return [tuple(_norm(v, digits) for v in row) for row in df.collect()]


def duck_rows(con, sql: str, digits: int = 6):
    return [tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def diff(left, right, ordered: bool = False, limit: int = 5, tol: float = 1e-6):
    """Rows only in ``left`` and only in ``right``, as multisets (or sequences).

    Exact matches are removed first; the rest are paired when every value is
    equal or, for floats, within ``tol``.
    """
    if ordered:
        if len(left) == len(right) and all(_close(a, b, tol) for a, b in zip(left, right)):
            return [], []
        return left[:limit], right[:limit]
    from collections import Counter

    a, b = Counter(left), Counter(right)
    rest_a = sorted((a - b).elements(), key=_key)
    rest_b = sorted((b - a).elements(), key=_key)
    unmatched = []
    for row in rest_a:
        for i, other in enumerate(rest_b):
            if _close(row, other, tol):
                del rest_b[i]
                break
        else:
            unmatched.append(row)
    return unmatched[:limit], rest_b[:limit]
