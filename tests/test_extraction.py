"""A live extraction against a provider that is a plain function."""

import datetime as dt
import json

from tickerlake.plans.extraction import Extraction, http_provider
from tickerlake.plans.ingest import REJECTS, StagingStore

ENDPOINTS = {"symbol_lists": "l/", "quote_responses": "q/", "company_info": "c/", "dividend_series": "d/"}
HISTORY = {
    "symbol_lists": "seq long, page int, run_date date, fetched_at timestamp, status int, body string, error string",
    "quote_responses": "seq long, request_symbol string, run_date date, fetched_at timestamp, status int, body string, error string",
    "company_info": "seq long, ticker string, run_date date, fetched_at timestamp, body string, error string",
    "dividend_series": "seq long, ticker string, run_date date, fetched_at timestamp, paid_at array<timestamp>, "
                       "amounts array<double>, error string",
}


def _provider(url):
    """Made up for the test: two listed symbols, one of which has no quote and no company document."""
    kind, key = url.split("/")
    if kind == "l":
        return 200, json.dumps({"stocks": ["AAAA3", "BBBB4", "AAAA3F"]})
    if key.startswith("BBBB4"):
        if kind == "q":
            raise ConnectionError("refused")
        return (404, "not found") if kind == "c" else (200, json.dumps({"dates": [], "amounts": []}))
    return 200, json.dumps({
        "q": {"results": [{"symbol": key, "regularMarketTime": "2025-07-01T12:00:00Z"}]},
        "c": {"sector": "Energy"},
        "d": {"dates": ["2025-01-10T12:00:00Z", "2025-02-10T12:00:00Z"], "amounts": [1.0, 0.5]},
    }[kind])


def test_listings_decide_what_is_requested_next(spark, tmp_path):
    history = {name: spark.createDataFrame([], schema) for name, schema in HISTORY.items()}
    stored = [(7, "OLD3", dt.date(2025, 1, 1), None, None, None, "refused")]
    history["quote_responses"] = spark.createDataFrame(stored, HISTORY["quote_responses"])
    store = StagingStore(spark, str(tmp_path / "staging"), database="test_extraction")

    def run(provider):
        extraction = Extraction(store, str(tmp_path / "responses"), history, provider, "one", dt.date(2025, 7, 1))
        return sorted(tuple(r) for r in extraction.run(spark.createDataFrame([(1,), (1,)], "page int")).collect())

    expected = [
        ("company_info", 1, "AAAA3.SA", False, 1), ("company_info", 2, "BBBB4.SA", True, 0),
        ("dividend_series", 1, "AAAA3.SA", False, 2), ("dividend_series", 2, "BBBB4.SA", False, 0),
        ("quote_responses", 8, "AAAA3", False, 1), ("quote_responses", 9, "BBBB4", True, 0),
        ("symbol_lists", 1, "1", False, 2),
    ]
    assert run(http_provider(ENDPOINTS, _provider)) == expected
    assert store.read(REJECTS).count() == 2 and store.read("stock_indicators").first().sector == "Energy"
    # Started again, the run has its answers and asks nobody.
    assert run(None) == expected
