"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = (
    "condition_events",
    "unit_bookings",
    "quantity_reports",
    "measurements",
    "work_orders",
    "order_assignments",
    "stations",
    "line_stations",
    "machine_conditions",
    "failure_types",
    "failure_groups",
    "routing_steps",
)


def duckdb_with_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bool, int, str, dt.date)):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", "" if x is None else repr(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return fa == fb or abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when equal)."""
    if len(left) != len(right):
        return [f"row counts differ: {len(left)} vs {len(right)}"]

    def sort_key(r):
        return tuple((x is None, round(x, 6) if isinstance(x, float) else x if x is not None else 0) for x in r)

    try:
        ls, rs = sorted(left, key=sort_key), sorted(right, key=sort_key)
    except TypeError:
        ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    out = []
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            out.append(f"spark {a} != duckdb {b}")
            if len(out) >= limit:
                break
    return out
