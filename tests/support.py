"""Helpers for tests: DuckDB runs of the expected-result SQL and order-free comparison."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "tickline" / "plans" / "sql"
TABLES = ["alert_rules", "quote_polls", "series_responses", "broker_messages", "raw_quotes",
          "raw_alerts"]


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6) + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, limit: int = 5) -> None:
    """Multiset equality of two row lists, floats compared to six decimals."""
    a, e = normalized(actual), normalized(expected)
    missing, extra = e - a, a - e
    if missing or extra:
        raise AssertionError(
            f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows\n"
            f"missing: {list(missing)[:limit]}\nextra: {list(extra)[:limit]}")
