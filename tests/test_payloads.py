"""Response, item and value checks on small hand-built responses.

All bodies below are made up for the tests."""

import datetime as dt
import json

from tickerlake.plans import payloads
from tickerlake.plans.ingest import new_dividends, new_quotes, new_symbols
from tickerlake.plans.monitoring import run_report
from tickerlake.sources import fs

QUOTE_SCHEMA = "seq long, request_symbol string, run_date date, fetched_at timestamp, status int, body string, " \
               "error string"
DAY = dt.date(2024, 1, 2)
AT = dt.datetime(2024, 1, 2, 12, 0)


def quotes_frame(spark, bodies):
    rows = [(i + 1, "X", DAY, AT, 200, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def empty_quotes(spark):
    from tickerlake.plans.staging import STOCK_QUOTES

    return spark.createDataFrame([], STOCK_QUOTES.schema())


def item(**kw):
    return kw


def body(*items, **top):
    return json.dumps(dict(top, results=list(items)))


def test_response_failures_are_rejected_at_response_stage(spark):
    df = quotes_frame(spark, [
        body(item(symbol="A"), error=False),
        "<html><body>503</body></html>",
        json.dumps({"message": "bad tickers"}),
        json.dumps({"error": True, "message": "slow down"}),
        None,
        json.dumps([1, 2]),
    ])
    rej = payloads.quote_candidates(df)[1].orderBy("seq").collect()
    assert [(r.seq, r.pos, r.stage) for r in rej] == [(i, None, "response") for i in range(1, 7)]
    assert [r.reason for r in rej] == ["error flag set", "body is not JSON", "results array missing",
                                       "error flag set", "no body", "body is not a JSON object"]


def test_item_checks_each_give_their_own_reason(spark):
    df = quotes_frame(spark, [body(
        item(symbol="AAAA3", error=True, message="not found"),
        item(symbol="BBBB4", error=False),
        item(symbol="ABCDEFGH.SA"),
        item(symbol=None),
        item(symbol="CCCC3", regularMarketPrice="x"),
        item(symbol="DDDD3", bogus=1),
        item(symbol="EEEE3", regularMarketPrice="HUGE"),
        item(symbol="FFFF3", longName="n" * 101),
        "not an object",
        item(symbol="GGGG3", regularMarketPrice=10, regularMarketTime="2024-01-02T20:00:00.000Z"),
    ).replace('"HUGE"', "1e400")])
    good, rej = payloads.quote_candidates(df)
    by_pos = {r.pos: (r.stage, r.reason) for r in rej.collect()}
    assert by_pos == {
        0: ("item", "item error flag set"),
        1: ("validate", "unknown key: error"),
        2: ("validate", "symbol longer than 10"),
        3: ("validate", "missing symbol"),
        4: ("validate", "regularMarketPrice is not a number"),
        5: ("validate", "unknown key: bogus"),
        6: ("validate", "regularMarketPrice is not finite"),
        7: ("validate", "longName longer than 100"),
        8: ("validate", "item is not a JSON object"),
    }
    assert [r.symbol for r in good.collect()] == ["GGGG3"]


def test_rows_kept_during_a_load_leave_out_the_parsed_items(spark):
    step = new_quotes(quotes_frame(spark, [body(item(symbol="A"))]), empty_quotes(spark))
    (kept,) = step.cached
    assert "symbol" in kept.columns and "variant" not in kept.schema.simpleString()
    step.release()


def test_rejected_item_never_claims_its_key(spark):
    t = "2024-01-02T20:00:00.000Z"
    df = quotes_frame(spark, [
        body(item(symbol="AAAA3", regularMarketTime=t, regularMarketPrice="bad")),
        body(item(symbol="AAAA3", regularMarketTime=t, regularMarketPrice=5)),
    ])
    rows = new_quotes(df, empty_quotes(spark)).rows.collect()
    assert [(r.seq, r.regularMarketPrice) for r in rows] == [(2, 5.0)]


def test_case_variant_of_a_key_is_a_duplicate(spark):
    t = "2024-01-02T20:00:00.000Z"
    df = quotes_frame(spark, [body(item(symbol="aaaa3", regularMarketTime=t)),
                              body(item(symbol="AAAA3", regularMarketTime=t))])
    assert [r.symbol for r in new_quotes(df, empty_quotes(spark)).rows.collect()] == ["aaaa3"]


def test_listing_skips_fractional_lots_and_keeps_lower_case_f(spark):
    rows = [(1, 0, DAY, AT, 200, json.dumps({"stocks": ["AAAA3F", "AAAA3f", None, 7, "ABCDEFGHIJK", " BBBB4"]}),
             None)]
    df = spark.createDataFrame(rows, "seq long, page int, run_date date, fetched_at timestamp, status int, "
                                     "body string, error string")
    stock = spark.createDataFrame([(1, "aaaa3F")], "id long, symbol string")
    got = new_symbols(df, stock).rows.collect()
    assert [(r.pos, r.symbol, r.id) for r in got] == [(5, " BBBB4", 2)]
    rej = {r.pos: r.reason for r in payloads.listing_candidates(df)[1].collect()}
    assert rej == {2: "element is null", 3: "element is not text", 4: "symbol longer than 10"}


def test_dividend_series_pairs_to_the_shorter_array(spark):
    t = [dt.datetime(2024, 3, 1, 2, 0), dt.datetime(2024, 6, 1, 12, 0), dt.datetime(2024, 9, 1, 12, 0)]
    rows = [
        (1, "AAAA3.SA", DAY, AT, t, [0.5, 0.25], None),
        (2, "BBBB4.SA", DAY, AT, [], [], None),
        (3, "CCCC3.SA", DAY, AT, t[:1], [float("nan")], None),
        (4, "DDDD3.SA", DAY, AT, None, None, "timeout"),
    ]
    df = spark.createDataFrame(rows, "seq long, ticker string, run_date date, fetched_at timestamp, "
                                     "paid_at array<timestamp>, amounts array<double>, error string")
    stored = spark.createDataFrame([], "id long, symbol string, paymentDate string, amount double")
    got = [(r.seq, r.pos, r.paymentDate, r.amount) for r in new_dividends(df, stored).rows.orderBy("seq", "pos").collect()]
    # 02:00 UTC on 1 March is still 29 February in Sao Paulo.
    assert got == [(1, 0, "2024-02-29", 0.5), (1, 1, "2024-06-01", 0.25)]
    rej = {(r.seq, r.stage, r.reason) for r in payloads.dividend_payments(df)[1].collect()}
    assert rej == {(3, "validate", "amount is not finite"), (4, "response", "transport error")}


def test_employee_counts_must_be_32_bit_integers(spark):
    # Made-up company documents.
    docs = ['{"fullTimeEmployees": 3500000000}', '{"fullTimeEmployees": 12.5}', '{"fullTimeEmployees": 120}',
            '{"fullTimeEmployees": 120.0}', '{"dividendYield": "Infinity"}', '{"dividendYield": 0}', '{"city": "x"}']
    rows = [(i + 1, "AAAA3.SA", DAY, AT, d, None) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "seq long, ticker string, run_date date, fetched_at timestamp, body string, "
                                     "error string")
    good, bad = payloads.indicator_documents(df)
    assert sorted(r.seq for r in good.collect()) == [3, 4, 6]
    assert {r.seq: r.reason for r in bad.collect()} == {
        1: "fullTimeEmployees is not a 32-bit integer",
        2: "fullTimeEmployees is not a 32-bit integer",
        5: "dividendYield is not a number",
    }


def test_a_body_is_one_json_object(spark):
    from pyspark.sql import functions as F

    from tickerlake.plans.payloads import _response_checks

    good = ['{"results": []}', '\n\t{"results": []} ']
    bad = ['{"results": []} x', '{"results": []}{"results": []}', '{"results": []}, {"a": 1}', "[1]", "", "<html>"]
    rows = [(b, None) for b in good + bad]
    df = spark.createDataFrame(rows, "body string, error string")
    got = {r[0]: r[1] for r in _response_checks(df, "results", True).select("body", F.col("__reason")).collect()}
    assert [b for b, reason in got.items() if reason is None] == good


def test_fields_of_a_quote_share_their_checks(spark, capsys):
    # With an expression for each field the generated code outgrows what the JVM compiles.
    name = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(name)
    spark.conf.set(name, "10000")
    try:
        payloads.classified_quotes(quotes_frame(spark, [body(item(symbol="A"))])).explain()
    finally:
        spark.conf.set(name, before)
    assert 0 < capsys.readouterr().out.count("SchemaOfVariant") < 2 * len(payloads.QUOTE_KEYS)


def test_quick_and_exact_checks_agree_on_numbers(spark):
    # Numbers in scientific notation go through the exact checks, others don't.
    df = quotes_frame(spark, [body(
        item(symbol="AAAA3", regularMarketPrice=12.5), item(symbol="AAAA3", regularMarketPrice="NUMBER"), item(symbol="AAAA3"),
    ).replace('"NUMBER"', "125e-1")])
    got = payloads.quote_candidates(df)[0].orderBy("pos").collect()
    assert [r.regularMarketPrice for r in got] == [12.5, 12.5, None]


def test_rows_kept_during_a_load_are_read_in_pieces_and_deleted_afterwards(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "1k")
    try:
        step = new_quotes(quotes_frame(spark, [body(item(symbol=f"A{i}")) for i in range(50)]).coalesce(1), empty_quotes(spark))
        (kept,) = step.cached
        assert kept.count() == 50 and kept.rdd.getNumPartitions() > 1
        folder = kept.inputFiles()[0].rpartition("/")[0]
        assert fs.exists(spark, folder)
        step.release()
        assert not fs.exists(spark, folder)
        assert step.rows.count() == 50
    finally:
        spark.conf.set(name, before)


def test_run_report_parses_the_responses_once(spark, monkeypatch):
    parsed, parse = [], payloads.parse_json_text
    monkeypatch.setattr(payloads, "parse_json_text", lambda c: parsed.append(c) or parse(c))
    df = quotes_frame(spark, [body(item(symbol="A"), item(symbol="B", error=True), item(symbol=None)), "<html>", body()])
    got = run_report(df.unionByName(df), empty_quotes(spark)).collect()
    assert [tuple(r) for r in got] == [(DAY, 3, 1, 3, 1, 1, 1)]
    assert len(parsed) == 1
