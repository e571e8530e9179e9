"""Market analytics and data-quality reports over the staging tables.

All per-key selections are aggregations of ``max(struct(...))`` (combined
map-side, so a symbol holding a large share of the quotes is reduced before
the shuffle); rankings use ``row_number() <= k`` windows, which Spark turns
into a per-partition top-k before the exchange.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions import add_suffix, local_date, match_key, parse_date, parse_instant, percent_encode
from tickerlake.functions import strip_suffix
from tickerlake.operators.asof import asof_last
from tickerlake.operators.loading import number_rows
from tickerlake.operators.relational import filter_expr, latest_row
from tickerlake.session import load


# -- daily closes and movers ---------------------------------------------------
def closing_quotes(quotes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Last quote of each symbol (exact text) on each local trading date, with its
    ``close_time``, ``columns`` and id; ties on time go to the lowest id."""
    q = quotes.select("id", "symbol", *columns, parse_instant("regularMarketTime").alias("close_time"))
    q = q.where(F.col("close_time").isNotNull()).withColumn("trade_date", local_date("close_time"))
    return latest_row(q, ["symbol", "trade_date"], [F.col("close_time"), -F.col("id")], ["close_time", *columns, "id"])


def daily_close(quotes: DataFrame) -> DataFrame:
    """Each symbol's closing price and change on each local trading date."""
    return closing_quotes(quotes, ["regularMarketPrice", "regularMarketChangePercent"]).select(
        "symbol", "trade_date", "close_time", F.col("regularMarketPrice").alias("close"),
        F.col("regularMarketChangePercent").alias("change_percent"), "id",
    )


def top_movers(quotes: DataFrame, k: int = 10) -> DataFrame:
    """Per trading date, the ``k`` closing quotes with the largest percent
    change (ties by symbol, code-point order)."""
    closes = daily_close(quotes).where(F.col("change_percent").isNotNull())
    w = Window.partitionBy("trade_date").orderBy(F.col("change_percent").desc(), F.col("symbol").asc())
    ranked = closes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("trade_date", F.col("rank").cast("int"), "symbol", "change_percent")


# -- as-of lookups ----------------------------------------------------------------
def quote_asof(stock: DataFrame, quotes: DataFrame, instant: _dt.datetime) -> DataFrame:
    """Each symbol's latest quote at or before ``instant`` (ties: lowest id)."""
    q = quotes.select(
        "id", "symbol", "regularMarketPrice", parse_instant("regularMarketTime").alias("time")
    ).where(F.col("time") <= F.lit(instant))
    best = latest_row(q, ["symbol"], [F.col("time"), -F.col("id")], ["time", "regularMarketPrice", "id"])
    return stock.select("symbol").join(best, on="symbol", how="left").select(
        "symbol", "time", F.col("regularMarketPrice").alias("price"), "id"
    )


def dividend_price_yield(dividends: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each dated dividend with its symbol's last price up to the end of the
    payment date (market zone) and the payment's ratio to that price."""
    d = dividends.select(
        "id", "symbol", "amount", parse_date("paymentDate").alias("paymentDate"),
    ).where(F.col("paymentDate").isNotNull()).withColumn("base", strip_suffix("symbol"))
    closes = daily_close(quotes).select(
        F.col("symbol").alias("base"), F.col("trade_date").alias("paymentDate"),
        F.col("close").alias("price"),
    )
    priced = asof_last(d, closes, by="base", key="paymentDate", payload=["price"])
    ratio = F.when(F.col("price") != 0, F.col("amount") / F.col("price"))
    return priced.select("id", "symbol", "paymentDate", "price", ratio.alias("ratio"))


# -- per-symbol summaries -------------------------------------------------------
def dividends_per_year(dividends: DataFrame) -> DataFrame:
    d = dividends.select("symbol", "amount", parse_date("paymentDate").alias("d")).where(F.col("d").isNotNull())
    return d.groupBy("symbol", F.year("d").alias("year")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total")
    )


def sector_summary(indicators: DataFrame) -> DataFrame:
    return indicators.groupBy("sector").agg(
        F.count(F.lit(1)).alias("tickers"), F.count("dy").alias("with_dy"), F.avg("dy").alias("mean_dy")
    )


def quote_freshness(stock: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per symbol: quote count, dated count and the span of quote times."""
    q = quotes.select("symbol", parse_instant("regularMarketTime").alias("t"))
    per = q.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("quotes"), F.count("t").alias("dated"),
        F.min("t").alias("first_time"), F.max("t").alias("last_time"),
    )
    joined = stock.select("symbol").join(per, on="symbol", how="left")
    return joined.select(
        "symbol", F.coalesce("quotes", F.lit(0)).alias("quotes"), F.coalesce("dated", F.lit(0)).alias("dated"),
        "first_time", "last_time",
    )


def quote_sanity(quotes: DataFrame) -> DataFrame:
    """One row per quote and fired consistency rule."""
    low, high, price = F.col("regularMarketDayLow"), F.col("regularMarketDayHigh"), F.col("regularMarketPrice")
    rules = F.array(
        F.when(low > high, F.lit("low_above_high")),
        F.when((price < low) | (price > high), F.lit("price_outside")),
    )
    fired = quotes.select("id", "symbol", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
    return fired


# -- symbol matching checks -----------------------------------------------------------
def _quote_symbols(quotes: DataFrame) -> DataFrame:
    q = quotes.select("symbol", parse_instant("regularMarketTime").alias("t"))
    return q.groupBy("symbol").agg(F.count(F.lit(1)).alias("quotes"), F.max("t").alias("last_time"))


def case_variant_symbols(stock: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quote symbols that match a stock symbol only under the key collation."""
    qs = _quote_symbols(quotes).select("symbol", "quotes")
    not_exact = qs.join(stock.select("symbol"), on="symbol", how="left_anti")
    s = stock.select(match_key("symbol").alias("__k"), "id", F.col("symbol").alias("stock_symbol"))
    matched = not_exact.withColumn("__k", match_key("symbol")).join(s, on="__k", how="inner")
    best = matched.groupBy(F.col("symbol").alias("quote_symbol"), "quotes").agg(
        F.min(F.struct("id", "stock_symbol")).alias("__s")
    )
    return best.select("quote_symbol", F.col("__s.stock_symbol").alias("stock_symbol"), "quotes")


def orphan_quotes(stock: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quote symbols no stock symbol matches, even under the key collation."""
    qs = _quote_symbols(quotes).withColumn("__k", match_key("symbol"))
    keys = stock.select(match_key("symbol").alias("__k"))
    return qs.join(keys, on="__k", how="left_anti").select("symbol", "quotes", "last_time")


def symbols_without_quotes(stock: DataFrame, quotes: DataFrame) -> DataFrame:
    """Stock rows with no quote of exactly the same symbol text; ``variant``
    tells whether a quote matches under the key collation."""
    qsym = quotes.select("symbol").distinct()
    missing = stock.select("id", "symbol").join(qsym, on="symbol", how="left_anti")
    variants = qsym.select(match_key("symbol").alias("__k")).distinct().withColumn("__v", F.lit(True))
    flagged = missing.withColumn("__k", match_key("symbol")).join(variants, on="__k", how="left")
    return flagged.select("id", "symbol", F.coalesce("__v", F.lit(False)).alias("variant"))


def stale_symbols(stock: DataFrame, quotes: DataFrame, lag: int = 5) -> DataFrame:
    """Staged symbols whose latest quote is ``lag`` or more trading dates
    behind the latest trading date of all quotes, or that have no dated
    quote at all: symbols the extraction stopped refreshing.

    Trading dates are the local dates on which any quote exists. Per-symbol
    latest dates come from an aggregation; dates are ranked on a table with
    one row per trading date (bounded by the calendar), so no symbol-by-date
    product is formed."""
    q = quotes.select("symbol", local_date(parse_instant("regularMarketTime")).alias("d")).where(
        F.col("d").isNotNull())
    last = q.groupBy("symbol").agg(F.max("d").alias("last_date"))
    # One row per trading date; the window below is bounded by the calendar.
    days = q.select("d").distinct().withColumn("rank", F.row_number().over(Window.orderBy("d")))
    newest = days.agg(F.max("rank").alias("r")).first()["r"] or 0
    ranked = last.join(days.withColumnRenamed("d", "last_date"), on="last_date", how="left")
    joined = stock.select("id", "symbol").join(ranked, on="symbol", how="left")
    behind = F.when(F.col("rank").isNotNull(), F.lit(newest) - F.col("rank"))
    return joined.select("id", "symbol", "last_date", behind.cast("int").alias("days_behind")).where(
        F.col("days_behind").isNull() | (F.col("days_behind") >= lag))


# -- ordering, batching, request building ------------------------------------------
def quotes_in_time_order(quotes: DataFrame) -> DataFrame:
    """Quotes oldest first (undated first, ties by id) with a 1-based position."""
    q = quotes.select("id", "symbol", "regularMarketTime", parse_instant("regularMarketTime").alias("__t"))
    return number_rows(q, ["__t", "id"], "pos").select("id", "symbol", "regularMarketTime", "pos")


def ticker_batches(stock: DataFrame, size: int = 200) -> DataFrame:
    """Tickers (symbol plus exchange suffix) in id order, joined by spaces
    into request strings of at most ``size`` tickers."""
    t = number_rows(stock.select("id", add_suffix("symbol").alias("ticker")), ["id"], "__pos")
    t = t.withColumn("batch", F.floor((F.col("__pos") - 1) / size).cast("long"))
    grouped = t.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("__pos", "ticker"))).alias("__t"))
    return grouped.select(
        "batch",
        F.array_join(F.transform("__t", lambda x: x["ticker"]), " ").alias("tickers"),
        F.size("__t").cast("int").alias("n"),
    )


def request_urls(stock: DataFrame, endpoint: str) -> DataFrame:
    """The quote request URL of each symbol: endpoint plus the encoded symbol.
    Tokens are added by the transport at request time and never stored."""
    return stock.select("id", "symbol", F.concat(F.lit(endpoint), percent_encode("symbol")).alias("url"))


def falling_quotes(quotes: DataFrame, threshold: float = -5.0) -> DataFrame:
    """Quotes whose percent change is at or below ``threshold``."""
    kept = filter_expr(quotes, F.col("regularMarketChangePercent") <= F.lit(threshold))
    return kept.select("id", "symbol", "regularMarketChangePercent", "regularMarketTime")


# -- approximate statistics ---------------------------------------------------------
def approx_distinct_symbols(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct requested symbols per run date."""
    return responses.groupBy("run_date").agg(
        F.approx_count_distinct("request_symbol", rsd).cast("double").alias("estimate")
    )


def approx_price_quantiles(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of price per symbol from mergeable
    quantile sketches (rank error at most n / accuracy)."""
    agg = quotes.groupBy("symbol").agg(
        F.count("regularMarketPrice").alias("n"),
        F.percentile_approx("regularMarketPrice", [0.5, 0.95], accuracy).alias("__q"),
    ).where(F.col("n") > 0)
    return agg.select("symbol", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))


def top_requested(responses: DataFrame, share: float = 0.01) -> DataFrame:
    """Requested symbols holding at least ``share`` of the distinct requests.

    Counts are exact: copies of a request (same ``seq``) collapse in a
    map-side-combined aggregation on (symbol, seq), then per symbol. Only
    the grand total passes through the driver."""
    per = responses.select("request_symbol", "seq").distinct().groupBy("request_symbol").agg(
        F.count(F.lit(1)).alias("__n")
    )
    total = per.agg(F.sum("__n").alias("t")).first()["t"] or 0
    return per.where(F.col("__n") >= F.lit(share * total)).select(
        "request_symbol", F.col("__n").cast("double").alias("estimate")
    )


# -- runners over the staging exports in ``folder`` ---------------------------------
ASOF_INSTANT = _dt.datetime(2024, 6, 28, 20, 0, 0, tzinfo=_dt.timezone.utc)
QUOTE_ENDPOINT = "https://quotes.invalid/api/quote/"


def run_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    return daily_close(load(spark, folder, "stock_quotes"))


def run_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    return top_movers(load(spark, folder, "stock_quotes"))


def run_quote_asof(spark: SparkSession, folder: str) -> DataFrame:
    return quote_asof(load(spark, folder, "stock"), load(spark, folder, "stock_quotes"), ASOF_INSTANT)


def run_dividend_price_yield(spark: SparkSession, folder: str) -> DataFrame:
    return dividend_price_yield(load(spark, folder, "stock_dividends"), load(spark, folder, "stock_quotes"))


def run_dividends_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return dividends_per_year(load(spark, folder, "stock_dividends"))


def run_sector_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sector_summary(load(spark, folder, "stock_indicators"))


def run_quote_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return quote_freshness(load(spark, folder, "stock"), load(spark, folder, "stock_quotes"))


def run_quote_sanity(spark: SparkSession, folder: str) -> DataFrame:
    return quote_sanity(load(spark, folder, "stock_quotes"))


def run_case_variant_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return case_variant_symbols(load(spark, folder, "stock"), load(spark, folder, "stock_quotes"))


def run_orphan_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_quotes(load(spark, folder, "stock"), load(spark, folder, "stock_quotes"))


def run_symbols_without_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return symbols_without_quotes(load(spark, folder, "stock"), load(spark, folder, "stock_quotes"))


def run_stale_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return stale_symbols(load(spark, folder, "stock"), load(spark, folder, "stock_quotes"))


def run_order_by(spark: SparkSession, folder: str) -> DataFrame:
    return quotes_in_time_order(load(spark, folder, "stock_quotes"))


def run_batch_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ticker_batches(load(spark, folder, "stock"))


def run_request_url(spark: SparkSession, folder: str) -> DataFrame:
    return request_urls(load(spark, folder, "stock"), QUOTE_ENDPOINT)


def run_filter_expr(spark: SparkSession, folder: str) -> DataFrame:
    return falling_quotes(load(spark, folder, "stock_quotes"))


def run_approx_distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_symbols(load(spark, folder, "quote_responses"))


def run_approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles(load(spark, folder, "stock_quotes"))


def run_approx_top_requested(spark: SparkSession, folder: str) -> DataFrame:
    return top_requested(load(spark, folder, "quote_responses"))


# -- reference SQL (DuckDB) ------------------------------------------------------------
_DAILY_CLOSE_CTE = """
daily AS (
  SELECT symbol, CAST(timezone('America/Sao_Paulo', t) AS DATE) AS trade_date, t AS close_time,
         regularMarketPrice AS close, regularMarketChangePercent AS change_percent, id
  FROM (SELECT *, TRY_CAST(regularMarketTime AS TIMESTAMPTZ) AS t FROM stock_quotes)
  WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(timezone('America/Sao_Paulo', t) AS DATE)
                             ORDER BY t DESC, id ASC) = 1)
"""

DAILY_CLOSE_SQL = "WITH " + _DAILY_CLOSE_CTE + " SELECT * FROM daily"

TOP_MOVERS_SQL = "WITH " + _DAILY_CLOSE_CTE + """
SELECT trade_date, CAST(rank AS INTEGER) AS rank, symbol, change_percent FROM (
  SELECT trade_date, symbol, change_percent,
         row_number() OVER (PARTITION BY trade_date ORDER BY change_percent DESC, symbol ASC) AS rank
  FROM daily WHERE change_percent IS NOT NULL) WHERE rank <= 10
"""

QUOTE_ASOF_SQL = """
WITH q AS (SELECT id, symbol, regularMarketPrice AS price, TRY_CAST(regularMarketTime AS TIMESTAMPTZ) AS time
           FROM stock_quotes),
best AS (SELECT * FROM q WHERE time <= TIMESTAMPTZ '2024-06-28 20:00:00+00'
         QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, id ASC) = 1)
SELECT s.symbol, b.time, b.price, b.id FROM stock s LEFT JOIN best b ON b.symbol = s.symbol
"""

DIVIDEND_PRICE_YIELD_SQL = """
WITH d AS (
  SELECT id, symbol, amount, substring(symbol, 1, greatest(length(symbol) - 3, 0)) AS base,
         CASE WHEN regexp_full_match(paymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(paymentDate AS DATE) END AS pd
  FROM stock_dividends),
q AS (SELECT id AS qid, symbol, regularMarketPrice AS price, TRY_CAST(regularMarketTime AS TIMESTAMPTZ) AS t
      FROM stock_quotes),
m AS (
  SELECT d.id, q.price
  FROM d JOIN q ON q.symbol = d.base AND q.t IS NOT NULL
              AND CAST(timezone('America/Sao_Paulo', q.t) AS DATE) <= d.pd
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY q.t DESC, q.qid ASC) = 1)
SELECT d.id, d.symbol, d.pd AS paymentDate, m.price,
       CASE WHEN m.price <> 0 THEN d.amount / m.price END AS ratio
FROM d LEFT JOIN m ON m.id = d.id
WHERE d.pd IS NOT NULL
"""

DIVIDENDS_PER_YEAR_SQL = """
SELECT symbol, CAST(year(d) AS INTEGER) AS year, count(*) AS payments, sum(amount) AS total
FROM (SELECT symbol, amount,
             CASE WHEN regexp_full_match(paymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(paymentDate AS DATE) END AS d FROM stock_dividends)
WHERE d IS NOT NULL GROUP BY ALL
"""

SECTOR_SUMMARY_SQL = """
SELECT sector, count(*) AS tickers, count(dy) AS with_dy, avg(dy) AS mean_dy FROM stock_indicators GROUP BY sector
"""

QUOTE_FRESHNESS_SQL = """
WITH q AS (SELECT symbol, count(*) AS quotes, count(t) AS dated, min(t) AS first_time, max(t) AS last_time
           FROM (SELECT symbol, TRY_CAST(regularMarketTime AS TIMESTAMPTZ) AS t FROM stock_quotes) GROUP BY symbol)
SELECT s.symbol, coalesce(q.quotes, 0) AS quotes, coalesce(q.dated, 0) AS dated, q.first_time, q.last_time
FROM stock s LEFT JOIN q ON q.symbol = s.symbol
"""

QUOTE_SANITY_SQL = """
SELECT id, symbol, 'low_above_high' AS rule FROM stock_quotes WHERE regularMarketDayLow > regularMarketDayHigh
UNION ALL
SELECT id, symbol, 'price_outside' AS rule FROM stock_quotes
WHERE regularMarketPrice < regularMarketDayLow OR regularMarketPrice > regularMarketDayHigh
"""

_KEY = "upper(strip_accents(rtrim({0}, ' ')))"

CASE_VARIANT_SYMBOLS_SQL = """
WITH qs AS (SELECT symbol, count(*) AS quotes FROM stock_quotes GROUP BY symbol
            HAVING symbol NOT IN (SELECT symbol FROM stock)),
m AS (SELECT qs.symbol AS quote_symbol, s.symbol AS stock_symbol, qs.quotes, s.id
      FROM qs JOIN stock s ON {qk} = {sk})
SELECT quote_symbol, stock_symbol, quotes FROM m
QUALIFY row_number() OVER (PARTITION BY quote_symbol ORDER BY id) = 1
""".format(qk=_KEY.format("qs.symbol"), sk=_KEY.format("s.symbol"))

ORPHAN_QUOTES_SQL = """
SELECT symbol, count(*) AS quotes, max(TRY_CAST(regularMarketTime AS TIMESTAMPTZ)) AS last_time
FROM stock_quotes q
WHERE NOT EXISTS (SELECT 1 FROM stock s WHERE {sk} = {qk})
GROUP BY symbol
""".format(qk=_KEY.format("q.symbol"), sk=_KEY.format("s.symbol"))

SYMBOLS_WITHOUT_QUOTES_SQL = """
SELECT s.id, s.symbol,
       EXISTS (SELECT 1 FROM stock_quotes q WHERE {qk} = {sk}) AS variant
FROM stock s
WHERE NOT EXISTS (SELECT 1 FROM stock_quotes q WHERE q.symbol = s.symbol)
""".format(qk=_KEY.format("q.symbol"), sk=_KEY.format("s.symbol"))

ORDER_BY_SQL = """
SELECT id, symbol, regularMarketTime,
       row_number() OVER (ORDER BY TRY_CAST(regularMarketTime AS TIMESTAMPTZ) ASC NULLS FIRST, id ASC) AS pos
FROM stock_quotes
"""

BATCH_KEYS_SQL = """
WITH t AS (SELECT symbol || '.SA' AS ticker, row_number() OVER (ORDER BY id) - 1 AS p FROM stock)
SELECT CAST(p // 200 AS BIGINT) AS batch, string_agg(ticker, ' ' ORDER BY p) AS tickers,
       CAST(count(*) AS INTEGER) AS n
FROM t GROUP BY p // 200
"""

FILTER_EXPR_SQL = """
SELECT id, symbol, regularMarketChangePercent, regularMarketTime FROM stock_quotes
WHERE regularMarketChangePercent <= -5
"""

REQUEST_URL_SQL = f"""
SELECT id, symbol, '{QUOTE_ENDPOINT}' || url_encode(symbol) AS url FROM stock
"""

STALE_SYMBOLS_SQL = """
WITH q AS (SELECT symbol, CAST(timezone('America/Sao_Paulo', TRY_CAST(regularMarketTime AS TIMESTAMPTZ)) AS DATE) AS d
           FROM stock_quotes),
days AS (SELECT d, row_number() OVER (ORDER BY d) AS rank FROM (SELECT DISTINCT d FROM q WHERE d IS NOT NULL)),
last AS (SELECT symbol, max(d) AS last_date FROM q WHERE d IS NOT NULL GROUP BY symbol),
r AS (SELECT s.id, s.symbol, l.last_date,
             CAST((SELECT max(rank) FROM days) - dd.rank AS INTEGER) AS days_behind
      FROM stock s LEFT JOIN last l ON l.symbol = s.symbol LEFT JOIN days dd ON dd.d = l.last_date)
SELECT * FROM r WHERE days_behind IS NULL OR days_behind >= 5
"""
