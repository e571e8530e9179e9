"""Helpers to compare a job's rows with rows computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "symbol_lists", "quote_responses", "company_info", "dividend_series", "dividend_refreshes",
    "stock", "stock_quotes", "stock_indicators", "stock_dividends",
)


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _same_but_for_rounding(a: Counter, b: Counter) -> bool:
    """Whether the rows differ only in floats that lie a last digit apart, on the two sides of a rounding border."""
    if a.total() != b.total():
        return False
    pairs = zip(sorted(a.elements(), key=str), sorted(b.elements(), key=str))
    return all(
        x == y or isinstance(x, float) and isinstance(y, float) and abs(x - y) < 1.5e-6
        for row, other in pairs for x, y in zip(row, other))


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalise(spark_df.collect())
    want = normalise(expected)
    missing = want - got
    extra = got - want
    assert _same_but_for_rounding(missing, extra), (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
