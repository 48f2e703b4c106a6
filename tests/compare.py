"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ["order_lines_raw", "landing_files", "stock_report_raw", "expense_sheet_raw", "warehouse_rates_raw"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def _key(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def same_rows(a: Counter, b: Counter, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    """Equal multisets, floats compared with a tolerance."""
    if a == b:
        return True
    if sum(a.values()) != sum(b.values()):
        return False
    by_key_a, by_key_b = {}, {}
    for rows, dest in ((a, by_key_a), (b, by_key_b)):
        for row, n in rows.items():
            dest.setdefault(_key(row), []).extend([row] * n)
    if by_key_a.keys() != by_key_b.keys():
        return False
    for k, ra in by_key_a.items():
        rb = by_key_b[k]
        if len(ra) != len(rb):
            return False
        for x, y in zip(sorted(ra, key=str), sorted(rb, key=str)):
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    if not math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol):
                        return False
                elif u != v:
                    return False
    return True


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {only_a}\nduckdb-only {only_b}"
