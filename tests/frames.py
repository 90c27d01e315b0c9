"""Helpers to compare query results from Spark and DuckDB as plain rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

APP_TABLES = [
    "profiles", "auth_users", "trips", "gas_expenses", "maintenance_expenses", "custom_expenses",
    "trip_expenses", "global_destinations", "upgrade_intent_log", "query_log",
]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in APP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, [tuple(normalize(v) for v in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalize(v) for v in row) for row in df.collect()]


def normalize(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def same_value(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare(expected: list[tuple], actual: list[tuple]) -> list[str]:
    """Differences between two row multisets (order ignored), as readable lines."""
    problems = []
    if len(expected) != len(actual):
        problems.append(f"row count {len(actual)} != expected {len(expected)}")
    exp = sorted(expected, key=_sort_key)
    act = sorted(actual, key=_sort_key)
    for i, (e, a) in enumerate(zip(exp, act)):
        if len(e) != len(a) or not all(same_value(x, y) for x, y in zip(e, a)):
            problems.append(f"row {i}: expected {e} got {a}")
            if len(problems) > 5:
                break
    return problems
