"""Estimates stay near the exact values of small tables."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickerlake.plans import analytics, pipeline


def test_distinct_symbols_are_within_five_percent(spark):
    days = {dt.date(2024, 4, 1): 1, dt.date(2024, 4, 2): 40, dt.date(2024, 4, 3): 5000}
    rows = [(day, f"S{i}") for day, count in days.items() for i in range(count) for _ in range(2)]
    found = analytics.approx_distinct_symbols(spark.createDataFrame(rows, "run_date date, request_symbol string"))
    estimates = {r.run_date: r.estimate for r in found.collect()}
    assert estimates.keys() == days.keys()
    assert all(abs(estimates[day] - count) <= 0.05 * count for day, count in days.items())


def test_price_quantiles_are_prices_of_nearly_the_exact_rank(spark):
    prices = {"AAAA3": [float(i * 37 % 1009) for i in range(1009)], "BBBB4": [5.0, None, 5.0], "CCCC5": [None]}
    rows = [(symbol, price) for symbol, values in prices.items() for price in values]
    found = analytics.approx_price_quantiles(spark.createDataFrame(rows, "symbol string, regularMarketPrice double"))
    found = {r.symbol: r for r in found.collect()}
    assert found.keys() == {"AAAA3", "BBBB4"}
    for symbol, row in found.items():
        known = sorted(p for p in prices[symbol] if p is not None)
        assert row.n == len(known)
        for share, value in ((0.5, row.p50), (0.95, row.p95)):
            ranks = [i for i, p in enumerate(known, 1) if p == value]
            assert ranks and min(abs(r - math.ceil(share * row.n)) for r in ranks) <= max(1, row.n / 100)


def test_top_requested_counts_copies_of_a_response_once(spark):
    rows = spark.range(1000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") < 20, "AAAA3").when(F.col("id") < 25, "BBBB4").otherwise(F.concat(F.lit("S"), F.col("id") % 10))
        .alias("request_symbol"))
    copies = rows.where("request_symbol = 'BBBB4'")
    found = analytics.top_requested(rows.union(copies).union(copies))
    estimates = {r.request_symbol: r.estimate for r in found.collect()}
    assert estimates["AAAA3"] == 20 and "BBBB4" not in estimates and len(estimates) == 11


def test_scan_and_cleaned_tables_match_sql(spark, odd):
    assert_same_rows(pipeline.run_parquet_scan(spark, odd), odd, pipeline.PARQUET_SCAN_SQL)
    assert_same_rows(pipeline.run_clean_tables(spark, odd), odd, pipeline.CLEAN_TABLES_SQL)
