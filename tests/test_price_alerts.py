"""Price alerts: the same ones wherever micro-batches end, also after a stop between the two writes of a batch."""

import datetime as dt
import json

import pytest

from tickerlake.session import new_workspace
from tickerlake.sources.tables import CatalogTable
from tickerlake.streaming.alerts import PriceAlerts

# Quotes invented for the test: minute and price by symbol, in order of arrival.
QUOTES = [("ABCD3", 1, 100.0), ("abcd3 ", 2, 104.9), ("WXYZ4", 1, 10.0), ("ABCD3", 3, 105.0), ("ABCD3", 2, 200.0),
          ("ABCD3", 3, 300.0), ("ABCD3", 4, 0.0), ("ABCD3", 5, 99.75), ("WXYZ4", 2, 9.6), ("ABCD3", 6, 99.0), ("WXYZ4", 3, 9.5)]
WANTED = [(3, "ABCD3", 105.0, 100.0), (7, "ABCD3", 99.75, 105.0), (10, "WXYZ4", 9.5, 10.0)]


def responses(spark, first, last):
    rows = [(seq, symbol, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 16), 200, json.dumps({"results": [{
        "symbol": symbol, "regularMarketPrice": price, "regularMarketTime": f"2024-01-02T15:{minute:02}:00.000Z"}]}), None)
        for seq, (symbol, minute, price) in enumerate(QUOTES)][first:last]
    return spark.createDataFrame(
        rows, "seq long, request_symbol string, run_date date, fetched_at timestamp, status int, body string, error string")


def handler(spark, name):
    root = new_workspace(spark, name)
    return PriceAlerts(spark, f"{root}/alerts", CatalogTable(spark, f"alerts_test.{name}", f"{root}/bases"))


def found(alerts):
    return sorted((r.seq, r.symbol, r.price, r.base_price) for r in alerts.read().collect())


@pytest.mark.parametrize("ends", [[11], [4, 5, 11]])
def test_alerts_do_not_depend_on_where_batches_end(spark, ends):
    alerts = handler(spark, f"ends_{len(ends)}")
    for k, (first, last) in enumerate(zip([0, *ends], ends)):
        alerts(responses(spark, first, last), k)
    assert found(alerts) == WANTED


def test_a_replayed_batch_gives_no_alert_twice(spark, monkeypatch):
    alerts = handler(spark, "replayed")
    alerts(responses(spark, 0, 3), 0)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(CatalogTable, "replace", stop)
        with pytest.raises(RuntimeError):
            alerts(responses(spark, 3, 11), 1)
    alerts(responses(spark, 3, 11), 1)
    alerts(responses(spark, 3, 11), 1)
    assert found(alerts) == WANTED
