"""Row-set comparison with a tolerance for floating-point values."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(sql: str, data_dir: str, tables=("demand_forecasting", "inventory_monitoring", "pricing_optimization")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(_norm(float(v)) if type(v).__name__ == "Decimal" else _norm(v) for v in r) for r in con.execute(sql).fetchall()]


def mismatches(actual: list[tuple], expected: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets, matched after sorting; empty when equal."""
    if len(actual) != len(expected):
        return [f"row counts differ: {len(actual)} vs {len(expected)}"]
    out = []
    for a, e in zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)):
        if len(a) != len(e) or not all(_close(x, y) for x, y in zip(a, e)):
            out.append(f"{a} != {e}")
            if len(out) >= limit:
                break
    return out
