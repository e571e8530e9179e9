"""Tables behind dashboards and charts: returns with dividends, market overview, sectors, quote gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions import local_date, parse_date, parse_instant, strip_suffix
from tickerlake.operators.asof import asof_last
from tickerlake.operators.relational import latest_row
from tickerlake.plans.analytics import DAILY_CLOSE_SQL, closing_quotes, daily_close
from tickerlake.session import load

_A_YEAR = -12
#: Days of a calendar in which every month has 31: there the same date of the year before is always as far away.
_MONTH = 31
_YEAR = 12 * _MONTH


def _payments(dividends: DataFrame) -> DataFrame:
    """Dividends per symbol (ticker without suffix) and payment date; unusable dates and NULL amounts are left out."""
    paid = dividends.select(strip_suffix("symbol").alias("symbol"), parse_date("paymentDate").alias("paid"), "amount")
    return paid.where("paid is not null and amount is not null").groupBy("symbol", "paid").agg(F.sum("amount").alias("amount"))


def _of_symbol(indicators: DataFrame, *columns: str) -> DataFrame:
    """Indicators by symbol (ticker without suffix); of several tickers the one with the lowest id."""
    named = indicators.select(strip_suffix("symbol").alias("symbol"), "id", *columns)
    return latest_row(named, ["symbol"], [-F.col("id")], columns)


def monthly_returns(quotes: DataFrame, dividends: DataFrame) -> DataFrame:
    """Each symbol's last close of a month, the dividends since its close before that, and the growth of both together.

    A payment belongs to the first monthly close on or after its date. It is looked up, not compared with every
    month: payments and closes are merged in order of date. A symbol's first month has no growth."""
    closes = daily_close(quotes).where("close is not null").withColumn("month", F.trunc("trade_date", "month").cast("date"))
    months = latest_row(closes, ["symbol", "month"], [F.col("trade_date")], ["trade_date", "close"])
    months = months.withColumnRenamed("trade_date", "close_date")

    def backwards(date: str) -> Column:
        return -F.unix_date(date)

    next_close = asof_last(
        _payments(dividends).withColumn("__back", backwards("paid")),
        months.select("symbol", "close_date", backwards("close_date").alias("__back")), "symbol", "__back", ["close_date"])
    paid = next_close.groupBy("symbol", "close_date").agg(F.sum("amount").alias("dividends"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("month"))
    later = F.lag("month").over(Window.partitionBy("symbol").orderBy("month")).isNotNull()
    joined = months.withColumns({"before": before, "later": later}).join(paid, ["symbol", "close_date"], "left")
    joined = joined.withColumn("dividends", F.when(F.col("later"), F.coalesce("dividends", F.lit(0.0))))
    growth = F.when(F.col("before") != 0, (F.col("close") + F.col("dividends")) / F.col("before"))
    return joined.select("symbol", "month", "close_date", "close", "dividends", growth.alias("growth"))


def market_overview(stock: DataFrame, quotes: DataFrame, indicators: DataFrame, dividends: DataFrame) -> DataFrame:
    """Each staged symbol's latest price, sector and provider yield, and the dividends of the twelve months up to its
    latest quote. Every symbol has its own twelve months, so payments meet one row per symbol."""
    dated = quotes.select("id", "symbol", parse_instant("regularMarketTime").alias("time"), F.col("regularMarketPrice").alias("price"))
    latest = latest_row(dated.where("time is not null"), ["symbol"], [F.col("time"), -F.col("id")], ["time", "price"])
    latest = latest.withColumn("day", local_date("time"))
    recent = _payments(dividends).join(latest.select("symbol", "day"), "symbol").where(
        (F.col("paid") > F.add_months("day", _A_YEAR)) & (F.col("paid") <= F.col("day")))
    recent = recent.groupBy("symbol").agg(F.sum("amount").alias("recent"))
    joined = stock.select("id", "symbol").join(latest, "symbol", "left").join(recent, "symbol", "left").join(
        _of_symbol(indicators, "sector", "dy"), "symbol", "left")
    joined = joined.withColumn("dividends_12m", F.when(F.col("time").isNotNull(), F.coalesce("recent", F.lit(0.0))))
    ratio = F.when(F.col("price") != 0, F.col("dividends_12m") / F.col("price"))
    return joined.select("id", "symbol", "time", "price", "sector", "dy", "dividends_12m", ratio.alias("yield_12m"))


def sector_performance(quotes: DataFrame, indicators: DataFrame) -> DataFrame:
    """Each sector's daily change in percent, weighted by market value; quotes of unknown sectors form a group."""
    closes = closing_quotes(quotes, ["regularMarketChangePercent", "marketCap"]).where(
        "regularMarketChangePercent is not null and marketCap > 0")
    weighted = F.sum(F.col("regularMarketChangePercent") * F.col("marketCap")) / F.sum("marketCap")
    return closes.join(_of_symbol(indicators, "sector"), "symbol", "left").groupBy("trade_date", "sector").agg(
        F.count(F.lit(1)).alias("symbols"), F.sum("marketCap").alias("market_cap"), weighted.alias("change_percent"))


def quote_gaps(quotes: DataFrame) -> DataFrame:
    """Trading dates between a symbol's first and last quote on which it has none.

    Trading dates are numbered, and a gap shows where a symbol's next number isn't the following one. Only gaps are expanded,
    so rows arise for what is missing and for nothing else."""
    days = quotes.select("symbol", local_date(parse_instant("regularMarketTime")).alias("trade_date"))
    days = days.where("trade_date is not null").distinct()
    # One row per trading date: bounded by the calendar, so one task can number them.
    calendar = days.select("trade_date").distinct().withColumn("number", F.row_number().over(Window.orderBy("trade_date")))
    own = Window.partitionBy("symbol").orderBy("number")
    seen = days.join(calendar, "trade_date").withColumns({
        "last_date": F.lag("trade_date").over(own), "last_number": F.lag("number").over(own)})
    gaps = seen.where(F.col("number") > F.col("last_number") + 1).select(
        "symbol", "last_date", F.explode(F.sequence(F.col("last_number") + 1, F.col("number") - 1)).alias("number"))
    return gaps.join(calendar, "number").select("symbol", "trade_date", "last_date")


def price_history(quotes: DataFrame, dividends: DataFrame) -> DataFrame:
    """Each symbol's daily closes for a price chart, with the dividends paid since the close before.

    ``adjusted_close`` takes later dividends out of earlier prices: from one row to the next it grows as an investment does
    whose dividends are put back. It is the close times one factor for each later row, and rows without dividends have the
    factor 1. Closes and amounts that aren't finite and above 0 are left out. Windows hold a symbol's trading dates."""
    def usable(column: str) -> Column:
        return (F.col(column) > 0) & (F.col(column) < float("inf"))

    closes = daily_close(quotes).where(usable("close")).select("symbol", "trade_date", "close")
    payments = _payments(dividends.where(usable("amount"))).withColumn("__back", -F.unix_date("paid"))
    dates = closes.select("symbol", "trade_date", (-F.unix_date("trade_date")).alias("__back"))
    paid = asof_last(payments, dates, "symbol", "__back", ["trade_date"]).groupBy("symbol", "trade_date").agg(
        F.sum("amount").alias("paid"))
    own = Window.partitionBy("symbol")
    by_date, from_last = own.orderBy("trade_date"), own.orderBy(F.desc("trade_date"))
    rows = closes.join(paid, ["symbol", "trade_date"], "left").withColumn(
        "dividends", F.when(F.lag("trade_date").over(by_date).isNull(), 0.0).otherwise(F.coalesce("paid", F.lit(0.0))))
    rows = rows.withColumn("factor", F.col("close") / (F.col("close") + F.col("dividends")))
    later = F.product("factor").over(from_last.rowsBetween(Window.unboundedPreceding, -1))
    day = F.year("trade_date") * _YEAR + F.month("trade_date") * _MONTH + F.day("trade_date")
    past_year = own.orderBy(day).rangeBetween(1 - _YEAR, 0)
    return rows.select(
        "symbol", "trade_date", "close", "dividends",
        (F.col("close") * F.coalesce(later, F.lit(1.0))).alias("adjusted_close"),
        F.avg("close").over(by_date.rowsBetween(-199, 0)).alias("average_200"),
        F.max("close").over(past_year).alias("high_52w"), F.min("close").over(past_year).alias("low_52w"))


# -- runners over the staging exports in ``folder`` ---------------------------------------
def run_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return price_history(load(spark, folder, "stock_quotes"), load(spark, folder, "stock_dividends"))


def run_monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_returns(load(spark, folder, "stock_quotes"), load(spark, folder, "stock_dividends"))


def run_market_overview(spark: SparkSession, folder: str) -> DataFrame:
    return market_overview(*(load(spark, folder, t) for t in ("stock", "stock_quotes", "stock_indicators", "stock_dividends")))


def run_sector_performance(spark: SparkSession, folder: str) -> DataFrame:
    return sector_performance(load(spark, folder, "stock_quotes"), load(spark, folder, "stock_indicators"))


def run_quote_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quote_gaps(load(spark, folder, "stock_quotes"))


# -- reference SQL (DuckDB) -----------------------------------------------------------------
_BASE = "substring(symbol, 1, greatest(length(symbol) - 3, 0))"
_PAID = f"""paid AS (
  SELECT {_BASE} AS symbol, TRY_CAST(paymentDate AS DATE) AS paid, amount FROM stock_dividends
  WHERE regexp_full_match(paymentDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND amount IS NOT NULL)"""
_LOCAL_DATE = "CAST(timezone('America/Sao_Paulo', {}) AS DATE)"

MONTHLY_RETURNS_SQL = f"""
WITH {_PAID}, closes AS ({DAILY_CLOSE_SQL}),
m AS (SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month, max(trade_date) AS close_date,
             arg_max(close, trade_date) AS close
      FROM closes WHERE close IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(close_date) OVER w AS since, lag(close) OVER w AS before FROM m WINDOW w AS (PARTITION BY symbol ORDER BY month)),
d AS (SELECT p.*, CASE WHEN since IS NOT NULL THEN coalesce((
        SELECT sum(amount) FROM paid WHERE paid.symbol = p.symbol AND paid > since AND paid <= close_date), 0) END AS dividends
      FROM p)
SELECT symbol, month, close_date, close, dividends,
       CASE WHEN before <> 0 THEN (close + dividends) / before END AS growth
FROM d
"""

MARKET_OVERVIEW_SQL = f"""
WITH {_PAID},
q AS (SELECT symbol, TRY_CAST(regularMarketTime AS TIMESTAMPTZ) AS time, regularMarketPrice AS price, id FROM stock_quotes),
l AS (SELECT *, {_LOCAL_DATE.format('time')} AS day FROM q WHERE time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, id) = 1),
i AS (SELECT {_BASE} AS base, sector, dy FROM stock_indicators
      QUALIFY row_number() OVER (PARTITION BY base ORDER BY id) = 1),
o AS (SELECT s.id, s.symbol, l.time, l.price, i.sector, i.dy, CASE WHEN l.time IS NOT NULL THEN coalesce((
        SELECT sum(amount) FROM paid WHERE paid.symbol = s.symbol AND paid > l.day - INTERVAL 1 YEAR AND paid <= l.day), 0)
        END AS dividends_12m
      FROM stock s LEFT JOIN l ON l.symbol = s.symbol LEFT JOIN i ON i.base = s.symbol)
SELECT *, CASE WHEN price <> 0 THEN dividends_12m / price END AS yield_12m FROM o
"""

SECTOR_PERFORMANCE_SQL = f"""
WITH closes AS ({DAILY_CLOSE_SQL}),
i AS (SELECT {_BASE} AS base, sector FROM stock_indicators
      QUALIFY row_number() OVER (PARTITION BY base ORDER BY id) = 1)
SELECT trade_date, sector, count(*) AS symbols, sum(marketCap) AS market_cap,
       sum(regularMarketChangePercent * marketCap) / sum(marketCap) AS change_percent
FROM closes JOIN stock_quotes USING (id) LEFT JOIN i ON base = closes.symbol
WHERE regularMarketChangePercent IS NOT NULL AND marketCap > 0 GROUP BY ALL
"""

QUOTE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT symbol, {_LOCAL_DATE.format('TRY_CAST(regularMarketTime AS TIMESTAMPTZ)')} AS day
           FROM stock_quotes WHERE TRY_CAST(regularMarketTime AS TIMESTAMPTZ) IS NOT NULL),
spans AS (SELECT symbol, min(day) AS first, max(day) AS last FROM d GROUP BY symbol)
SELECT s.symbol, t.day AS trade_date, (SELECT max(day) FROM d WHERE d.symbol = s.symbol AND d.day < t.day) AS last_date
FROM spans s JOIN (SELECT DISTINCT day FROM d) t ON t.day > first AND t.day < last
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.symbol = s.symbol AND d.day = t.day)
"""

PRICE_HISTORY_SQL = f"""
WITH {_PAID}, closes AS ({DAILY_CLOSE_SQL}),
c AS (SELECT symbol, trade_date, close, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS before
      FROM closes WHERE close > 0 AND isfinite(close)),
d AS (SELECT *, coalesce((SELECT sum(amount) FROM paid WHERE paid.symbol = c.symbol AND amount > 0 AND isfinite(amount)
                          AND paid > before AND paid <= trade_date), 0) AS dividends FROM c)
SELECT symbol, trade_date, close, dividends,
       close * coalesce((SELECT product(l.close / (l.close + l.dividends)) FROM d l
                         WHERE l.symbol = d.symbol AND l.trade_date > d.trade_date), 1) AS adjusted_close,
       avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 199 PRECEDING) AS average_200,
       (SELECT max(y.close) FROM d y WHERE y.symbol = d.symbol AND y.trade_date <= d.trade_date
                                       AND y.trade_date > d.trade_date - INTERVAL 1 YEAR) AS high_52w,
       (SELECT min(y.close) FROM d y WHERE y.symbol = d.symbol AND y.trade_date <= d.trade_date
                                       AND y.trade_date > d.trade_date - INTERVAL 1 YEAR) AS low_52w
FROM d
"""
