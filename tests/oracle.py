"""Compare a Spark DataFrame with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

RAW = ["api_requests", "users", "model_catalog", "endpoints", "calendar_days", "risk_weights", "scenarios"]


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("l", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _sort_key(row):
    return tuple((x is None, repr(x if not isinstance(x, tuple) else x[1]) if x is not None else "") for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a == b:
        return True
    if a is None or b is None:
        return False
    if a[0] == "f" or b[0] == "f":
        x, y = float(a[1]), float(b[1])
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(x, y, rel, abs_tol) for x, y in zip(a[1], b[1]))
    return False


def assert_matches(df, base_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Assert equal column names and equal row multisets (floats within tolerance)."""
    cols, expected = duck_rows(base_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(v) if v is not None else None for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) if v is not None else None for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(g, e)), (g, e)
