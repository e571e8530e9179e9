"""Each job with a fully determined result equals its DuckDB statement."""

import pytest

from tests.compare import assert_same_rows
from tickerlake.plans import analytics, history, ingest, layers, monitoring, performance, pipeline

CASES = [
    (layers.run_gold_stock, layers.GOLD_STOCK_SQL),
    (layers.run_gold_quotes, layers.GOLD_QUOTES_SQL),
    (layers.run_gold_indicators, layers.GOLD_INDICATORS_SQL),
    (layers.run_gold_dividends, layers.GOLD_DIVIDENDS_SQL),
    (layers.run_silver_quotes, layers.SILVER_QUOTES_SQL),
    (layers.run_silver_indicators, layers.SILVER_INDICATORS_SQL),
    (layers.run_silver_dividends, layers.SILVER_DIVIDENDS_SQL),
    (layers.bronze_quotes_table, layers.BRONZE_QUOTES_SQL),
    (analytics.run_daily_close, analytics.DAILY_CLOSE_SQL),
    (analytics.run_top_movers, analytics.TOP_MOVERS_SQL),
    (analytics.run_quote_asof, analytics.QUOTE_ASOF_SQL),
    (analytics.run_dividend_price_yield, analytics.DIVIDEND_PRICE_YIELD_SQL),
    (analytics.run_dividends_per_year, analytics.DIVIDENDS_PER_YEAR_SQL),
    (analytics.run_sector_summary, analytics.SECTOR_SUMMARY_SQL),
    (analytics.run_quote_freshness, analytics.QUOTE_FRESHNESS_SQL),
    (analytics.run_quote_sanity, analytics.QUOTE_SANITY_SQL),
    (analytics.run_case_variant_symbols, analytics.CASE_VARIANT_SYMBOLS_SQL),
    (analytics.run_orphan_quotes, analytics.ORPHAN_QUOTES_SQL),
    (analytics.run_symbols_without_quotes, analytics.SYMBOLS_WITHOUT_QUOTES_SQL),
    (analytics.run_order_by, analytics.ORDER_BY_SQL),
    (analytics.run_batch_keys, analytics.BATCH_KEYS_SQL),
    (analytics.run_filter_expr, analytics.FILTER_EXPR_SQL),
    (analytics.run_request_url, analytics.REQUEST_URL_SQL),
    (analytics.run_stale_symbols, analytics.STALE_SYMBOLS_SQL),
    (performance.run_monthly_returns, performance.MONTHLY_RETURNS_SQL),
    (performance.run_market_overview, performance.MARKET_OVERVIEW_SQL),
    (performance.run_sector_performance, performance.SECTOR_PERFORMANCE_SQL),
    (performance.run_quote_gaps, performance.QUOTE_GAPS_SQL),
    (performance.run_price_history, performance.PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, which):
    from tests.compare import data_dir

    folder = str(data_dir() / which)
    assert_same_rows(job(spark, folder), folder, sql)


JSON_CASES = [
    (monitoring.run_extract_quotes, monitoring.EXTRACT_QUOTES_SQL),
    (monitoring.run_unknown_payload_keys, monitoring.UNKNOWN_PAYLOAD_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", JSON_CASES, ids=[c[0].__name__ for c in JSON_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_payload_job_matches_sql_with_another_json_parser(spark, job, sql, which):
    from tests.compare import data_dir

    folder = str(data_dir() / which)
    assert_same_rows(job(spark, folder), folder, sql)


LOAD_CASES = [
    (ingest.run_ingest_quotes, ingest.INGEST_QUOTES_SQL),
    (ingest.run_ingest_dividends, ingest.INGEST_DIVIDENDS_SQL),
    (ingest.run_ingest_symbols, ingest.INGEST_SYMBOLS_SQL),
    (ingest.run_ingest_indicators, ingest.INGEST_INDICATORS_SQL),
    (ingest.run_quote_replay, ingest.QUOTE_REPLAY_SQL),
    (monitoring.run_duplicate_quotes, monitoring.DUPLICATE_QUOTES_SQL),
    (monitoring.run_late_quotes, monitoring.LATE_QUOTES_SQL),
    (monitoring.run_listing_changes, monitoring.LISTING_CHANGES_SQL),
    (monitoring.run_reject_summary, monitoring.REJECT_SUMMARY_SQL),
    (monitoring.run_run_report, monitoring.RUN_REPORT_SQL),
    (monitoring.run_indicator_drift, monitoring.INDICATOR_DRIFT_SQL),
    (ingest.run_incremental_runs, ingest.INCREMENTAL_RUNS_SQL),
    (ingest.run_ingest_rejects, ingest.INGEST_REJECTS_SQL),
    (history.run_indicator_history, history.INDICATOR_HISTORY_SQL),
    (history.run_dividend_consistency, history.DIVIDEND_CONSISTENCY_SQL),
    (history.run_dividend_corrections, history.DIVIDEND_CORRECTIONS_SQL),
    (history.run_quote_recovery, history.QUOTE_RECOVERY_SQL),
    (monitoring.run_request_latency, monitoring.REQUEST_LATENCY_SQL),
    (pipeline.run_elt, pipeline.ELT_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", LOAD_CASES, ids=[c[0].__name__ for c in LOAD_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_load_matches_sql_with_another_json_parser(spark, job, sql, which):
    from tests.compare import data_dir

    folder = str(data_dir() / which)
    assert_same_rows(job(spark, folder), folder, sql)
