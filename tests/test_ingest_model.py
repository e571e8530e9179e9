"""The loaders against a plain-Python, row-by-row model of the loading rules,
on the sf0.01 tables and on the tables with nulls, repeats and odd keys."""

import json
import math
import unicodedata
import zoneinfo

import pytest

from tests.compare import data_dir
from tickerlake.plans.ingest import new_dividends, new_quotes, new_symbols
from tickerlake.plans.staging import STOCK_QUOTES
from tickerlake.session import load

SAO_PAULO = zoneinfo.ZoneInfo("America/Sao_Paulo")


def key(s):
    s = unicodedata.normalize("NFD", s.rstrip(" "))
    return "".join(c for c in s if not unicodedata.combining(c)).upper()


def truthy(v):
    return bool(v) if not isinstance(v, float) or not math.isnan(v) else True


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def accepted(row, array_key):
    if row["error"] is not None or row["body"] is None:
        return None
    try:
        doc = json.loads(row["body"])
    except ValueError:
        return None
    if not isinstance(doc, dict) or doc.get("error") is not None:
        return None
    arr = doc.get(array_key)
    return arr if isinstance(arr, list) else None


def valid_quote(item):
    if not isinstance(item, dict):
        return False
    known = {c.name: c for c in STOCK_QUOTES.payload_columns}
    if any(k not in known for k in item):
        return False
    sym = item.get("symbol")
    if not isinstance(sym, str) or len(sym) > 10:
        return False
    for name, col in known.items():
        v = item.get(name)
        if v is None:
            continue
        if col.type == "string":
            if not isinstance(v, str) or len(v) > col.max_length:
                return False
        elif not is_number(v) or not math.isfinite(v):
            return False
    return True


def unique_rows(df):
    seen, out = set(), []
    for r in sorted(df.collect(), key=lambda r: r["seq"]):
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def model_quotes(responses, stored):
    taken = {(key(r["symbol"]), r["regularMarketTime"]) for r in stored.collect()
             if r["regularMarketTime"] is not None}
    out = []
    for r in unique_rows(responses):
        items = accepted(r, "results")
        for pos, item in enumerate(items or []):
            if isinstance(item, dict) and truthy(item.get("error")):
                continue
            if not valid_quote(item):
                continue
            t = item.get("regularMarketTime")
            if t is None:
                out.append((r["seq"], pos))
                continue
            k = (key(item["symbol"]), t)
            if k not in taken:
                taken.add(k)
                out.append((r["seq"], pos))
    return out


def model_symbols(responses, stock):
    taken = {key(r["symbol"]) for r in stock.collect()}
    out = []
    for r in unique_rows(responses):
        for pos, s in enumerate(accepted(r, "stocks") or []):
            if isinstance(s, str) and s.endswith("F"):
                continue
            if not isinstance(s, str) or len(s) > 10:
                continue
            if key(s) not in taken:
                taken.add(key(s))
                out.append((r["seq"], pos))
    return out


def model_dividends(series, stored):
    taken = {(key(r["symbol"]), r["paymentDate"]) for r in stored.collect() if r["paymentDate"] is not None}
    out = []
    for r in unique_rows(series):
        if r["error"] is not None or r["paid_at"] is None or r["amounts"] is None:
            continue
        for pos, (t, a) in enumerate(zip(r["paid_at"], r["amounts"])):
            if len(r["ticker"]) > 10 or t is None or (a is not None and not math.isfinite(a)):
                continue
            day = t.replace(tzinfo=zoneinfo.ZoneInfo("UTC")).astimezone(SAO_PAULO).strftime("%Y-%m-%d")
            k = (key(r["ticker"]), day)
            if k not in taken:
                taken.add(k)
                out.append((r["seq"], pos))
    return out


def _check_ids(rows, start):
    ordered = sorted(rows, key=lambda r: (r["seq"], r["pos"]))
    assert [r["id"] for r in ordered] == list(range(start + 1, start + 1 + len(ordered)))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quotes_match_model(spark, which):
    folder = str(data_dir() / which)
    responses, stored = load(spark, folder, "quote_responses"), load(spark, folder, "stock_quotes")
    rows = new_quotes(responses, stored).rows.collect()
    assert sorted((r["seq"], r["pos"]) for r in rows) == sorted(model_quotes(responses, stored))
    _check_ids(rows, max(r["id"] for r in stored.collect()))


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_symbols_match_model(spark, which):
    folder = str(data_dir() / which)
    responses, stock = load(spark, folder, "symbol_lists"), load(spark, folder, "stock")
    rows = new_symbols(responses, stock).rows.collect()
    assert sorted((r["seq"], r["pos"]) for r in rows) == sorted(model_symbols(responses, stock))
    _check_ids(rows, max(r["id"] for r in stock.collect()))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_dividends_match_model(spark, which):
    folder = str(data_dir() / which)
    series, stored = load(spark, folder, "dividend_series"), load(spark, folder, "stock_dividends")
    rows = new_dividends(series, stored).rows.collect()
    assert sorted((r["seq"], r["pos"]) for r in rows) == sorted(model_dividends(series, stored))
    _check_ids(rows, max(r["id"] for r in stored.collect()))
