"""Row comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["order_lines", "trips", "couriers", "ratings", "products", "recipes", "components", "prices",
          "component_costs", "delivery_quotes"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__ if not isinstance(v, (int, float, Decimal)) else "n",
                  round(float(v), 6) if isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)
                  else str(v)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets, ignoring order; empty when they agree."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
        gs, ws = set(map(str, g)), set(map(str, w))
        problems += [f"only spark: {r}" for r in list(gs - ws)[:limit]]
        problems += [f"only sql:   {r}" for r in list(ws - gs)[:limit]]
        return problems
    for a, b in zip(g, w):
        if not _same(a, b):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) >= limit:
                break
    return problems
