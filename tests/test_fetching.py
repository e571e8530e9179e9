"""Fetched responses go straight to the loaders."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tickerlake.operators.loading import max_value
from tickerlake.plans.ingest import StagingStore, new_quotes, run_extraction
from tickerlake.plans.staging import STOCK_QUOTES
from tickerlake.sources.http import api_fetch


def _provider(url):
    """Made up for the test: one quote for each request, with a key that isn't declared."""
    day, symbol = url.split("/")
    return 200, json.dumps({"results": [{"symbol": symbol, "regularMarketTime": day, "newKey": 1}]})


def test_two_fetches_in_one_store_lose_no_item(spark):
    keys = spark.createDataFrame([("AAAA3",), ("BBBB4",), ("CCCC5",)], "symbol string")
    days = [dt.date(2024, 4, 1), dt.date(2024, 4, 2)]
    first = api_fetch(keys, "symbol", F.concat(F.lit("2024-04-01/"), "symbol"), _provider, run_date=days[0])
    second = api_fetch(keys, "symbol", F.concat(F.lit("2024-04-02/"), "symbol"), _provider,
                       after=max_value(first, "seq"), run_date=days[1])
    responses = first.unionByName(second)
    assert sorted(r.seq for r in responses.collect()) == [1, 2, 3, 4, 5, 6]
    stored = spark.createDataFrame([], STOCK_QUOTES.schema())
    step = new_quotes(responses, stored, on_unknown="ignore")
    assert {(r.symbol, r.run_date) for r in step.rows.collect()} == {
        (s, d) for s in ("AAAA3", "BBBB4", "CCCC5") for d in days}
    assert step.rejects.count() == 0
    step.release()
    strict = new_quotes(responses, stored)
    assert strict.rows.count() == 0
    assert {r.reason for r in strict.rejects.collect()} == {"unknown key: newKey"}
    strict.release()


def test_a_completed_step_is_not_computed_again(spark, tmp_path):
    store = StagingStore(spark, str(tmp_path / "staging"))
    keys = spark.createDataFrame([("AAAA3",)], "symbol string")
    responses = {"quote_responses": api_fetch(keys, "symbol", F.concat(F.lit("2024-04-01/"), "symbol"), _provider)}
    report = run_extraction(store, responses, "one", ("stock_quotes",)).collect()
    assert [tuple(r) for r in report] == [("stock_quotes", "ok", 1, 0, 0)]
    # Without responses a step that had to be computed would fail.
    assert run_extraction(store, {}, "one", ("stock_quotes",)).collect() == report
