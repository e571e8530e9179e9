"""Bronze, silver and gold tables of the market-data lake.

Each builder is a pure function from DataFrames to a DataFrame; writing is a
separate step. Output column names keep the published spelling
(``symbol_wihtout_sa``, ``employes``, ``recomendation``, ``stocks_quotes``),
since downstream readers depend on them.

Plans are Catalyst-friendly: the symbol table joins the quote history with
no forced broadcast (Spark broadcasts it when its size is known to be small,
and adaptive execution splits a skewed symbol otherwise), the latest quote
per symbol is found among the few distinct names and logos that quotes have,
and every projection prunes the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import parse_date, parse_instant, strip_suffix
from tickerlake.operators.relational import distinct_rows, max_per_key, prepend_column, project
from tickerlake.plans.staging import INDICATOR_COLUMNS, STAGING_TABLES
from tickerlake.session import load, new_workspace
from tickerlake.sources.tables import CatalogTable, write_once

SUFFIXLESS = "symbol_wihtout_sa"

GOLD_QUOTE_COLUMNS = (
    "symbol", "regularMarketPrice", "regularMarketDayHigh", "regularMarketDayLow", "regularMarketVolume",
    "marketCap", "regularMarketOpen", "regularMarketChange", "regularMarketChangePercent", "regularMarketTime",
)


# -- bronze -----------------------------------------------------------------
def bronze(name: str, staged: DataFrame) -> DataFrame:
    """A staging table with every row and column, instants and dates typed."""
    decl = STAGING_TABLES[name]
    out = []
    for c in staged.columns:
        if c in decl.time_columns:
            out.append(parse_instant(c).alias(c))
        elif c in decl.date_columns:
            out.append(parse_date(c).alias(c))
        else:
            out.append(F.col(c))
    return staged.select(*out)


# -- silver -----------------------------------------------------------------
def silver_quotes(stock: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quotes of known symbols (exact symbol text), eight renamed columns."""
    q = quotes.select(
        "symbol", "longName", "shortName", "currency", "marketCap", "regularMarketPrice",
        "regularMarketVolume", "regularMarketTime",
    )
    joined = stock.select("symbol").join(q, on="symbol", how="inner")
    return project(
        joined,
        [
            "symbol", ("longName", "name"), "shortName", "currency", "marketCap",
            ("regularMarketPrice", "price"), ("regularMarketVolume", "volume"), ("regularMarketTime", "time"),
        ],
    )


def silver_with_suffixless(table: DataFrame) -> DataFrame:
    """Every row with a leading column: the symbol without its last three
    characters (the exchange suffix)."""
    return prepend_column(table, SUFFIXLESS, strip_suffix("symbol"))


# -- gold -------------------------------------------------------------------
def gold_stock(stock: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each symbol with names and logo of its latest and of its undated
    quotes; a symbol without quotes gives one row of NULLs. Not unique on
    symbol: identical rows are merged, distinct ones all kept.

    Quotes are grouped by what is returned before anything is joined, so the
    joins see a few rows per symbol, however long its history is."""
    named = quotes.groupBy("symbol", "shortName", "longName", "logourl").agg(
        F.max("regularMarketTime").alias("time"), F.max(F.col("regularMarketTime").isNull()).alias("undated"))
    latest = named.join(max_per_key(named, ["symbol"], "time", "latest"), on="symbol")
    latest = latest.where("undated or time = latest")
    joined = stock.select("symbol").join(latest, on="symbol", how="left")
    return distinct_rows(joined.select("symbol", "shortName", "longName", "logourl"))


def gold_quotes(quotes: DataFrame) -> DataFrame:
    """Ten columns of every quote, including those of unknown symbols."""
    return quotes.select(*GOLD_QUOTE_COLUMNS)


def gold_indicators(silver: DataFrame) -> DataFrame:
    return silver.select("symbol", SUFFIXLESS, *INDICATOR_COLUMNS)


def gold_dividends(silver: DataFrame) -> DataFrame:
    return silver.select("symbol", SUFFIXLESS, "paymentDate", "amount")


def silver_dividends(bronze_dividends: DataFrame) -> DataFrame:
    return silver_with_suffixless(bronze_dividends.select("id", "symbol", "paymentDate", "amount"))


# -- runners: read the staging exports in ``folder``, build, write ----------
def _staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return bronze(name, load(spark, folder, name))


def _write_and_publish(spark: SparkSession, df: DataFrame, job: str, layer: str, table: str,
                       catalog_name: str | None) -> DataFrame:
    folder = f"{new_workspace(spark, job)}/{layer}/{table}"
    if catalog_name:
        return CatalogTable(spark, catalog_name, folder).replace(df)
    write_once(df, folder)
    return spark.read.parquet(folder)


def run_gold_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Build the latest-quote symbol table and publish it as ``gold.stock``."""
    df = gold_stock(_staged(spark, folder, "stock"), _staged(spark, folder, "stock_quotes"))
    return _write_and_publish(spark, df, "gold_stock", "gold", "stock", "gold.stock")


def run_gold_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ten columns of every quote as ``gold.stock_quotes``."""
    df = gold_quotes(_staged(spark, folder, "stock_quotes"))
    return _write_and_publish(spark, df, "gold_quotes", "gold", "stock_quotes", "gold.stock_quotes")


def run_gold_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the indicators without their surrogate id as ``gold.stock_indicators``."""
    df = gold_indicators(silver_with_suffixless(_staged(spark, folder, "stock_indicators")))
    return _write_and_publish(spark, df, "gold_indicators", "gold", "stock_indicators", "gold.stock_indicators")


def run_gold_dividends(spark: SparkSession, folder: str) -> DataFrame:
    """Publish dividends with typed payment dates as ``gold.stock_dividends``."""
    df = gold_dividends(silver_dividends(_staged(spark, folder, "stock_dividends")))
    return _write_and_publish(spark, df, "gold_dividends", "gold", "stock_dividends", "gold.stock_dividends")


def run_silver_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver ``stocks_quotes`` table: quotes of known symbols."""
    df = silver_quotes(_staged(spark, folder, "stock"), _staged(spark, folder, "stock_quotes"))
    return _write_and_publish(spark, df, "silver_quotes", "silver", "stocks_quotes", None)


def run_silver_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver indicator table with its suffix-less symbol column."""
    df = silver_with_suffixless(_staged(spark, folder, "stock_indicators"))
    return _write_and_publish(spark, df, "silver_indicators", "silver", "stock_indicators", None)


def run_silver_dividends(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver dividend table with its suffix-less symbol column."""
    df = silver_dividends(_staged(spark, folder, "stock_dividends"))
    return _write_and_publish(spark, df, "silver_dividends", "silver", "stock_dividends", None)


def bronze_quotes_table(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze quote table: every staged quote with typed instants."""
    return _staged(spark, folder, "stock_quotes")


# -- reference SQL (DuckDB) for the layer tables -------------------------------
def gold_stock_sql(quotes: str = "stock_quotes", stock: str = "stock", prefix: str = "") -> str:
    """The gold symbol table over the relations ``quotes`` and ``stock``; ``prefix``
    holds extra CTEs (ending with a comma) that they may name."""
    return f"""
WITH {prefix} q AS (
  SELECT symbol, shortName, longName, logourl, TRY_CAST(regularMarketTime AS TIMESTAMPTZ) AS t
  FROM {quotes}),
m AS (SELECT symbol, max(t) AS mt FROM q GROUP BY symbol),
kept AS (SELECT q.* FROM q JOIN m USING (symbol) WHERE q.t IS NULL OR q.t = m.mt)
SELECT DISTINCT s.symbol, k.shortName, k.longName, k.logourl
FROM {stock} s LEFT JOIN kept k ON k.symbol = s.symbol
"""


GOLD_STOCK_SQL = gold_stock_sql()

SILVER_QUOTES_SQL = """
SELECT s.symbol, q.longName AS name, q.shortName, q.currency, q.marketCap,
       q.regularMarketPrice AS price, q.regularMarketVolume AS volume,
       TRY_CAST(q.regularMarketTime AS TIMESTAMPTZ) AS time
FROM stock s JOIN stock_quotes q ON q.symbol = s.symbol
"""

SILVER_INDICATORS_SQL = """
SELECT substring(symbol, 1, greatest(length(symbol) - 3, 0)) AS symbol_wihtout_sa, *
FROM stock_indicators
"""

SILVER_DIVIDENDS_SQL = """
SELECT substring(symbol, 1, greatest(length(symbol) - 3, 0)) AS symbol_wihtout_sa, id, symbol,
       CASE WHEN regexp_full_match(paymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(paymentDate AS DATE) END AS paymentDate,
       amount
FROM stock_dividends
"""

GOLD_QUOTES_SQL = """
SELECT symbol, regularMarketPrice, regularMarketDayHigh, regularMarketDayLow, regularMarketVolume,
       marketCap, regularMarketOpen, regularMarketChange, regularMarketChangePercent,
       TRY_CAST(regularMarketTime AS TIMESTAMPTZ) AS regularMarketTime
FROM stock_quotes
"""

GOLD_INDICATORS_SQL = """
SELECT symbol, substring(symbol, 1, greatest(length(symbol) - 3, 0)) AS symbol_wihtout_sa,
       website, country, industry, sector, employes, dy, pegRatio, recomendation, ebitda, debt, earningsGrowth
FROM stock_indicators
"""

GOLD_DIVIDENDS_SQL = """
SELECT symbol, substring(symbol, 1, greatest(length(symbol) - 3, 0)) AS symbol_wihtout_sa,
       CASE WHEN regexp_full_match(paymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(paymentDate AS DATE) END AS paymentDate,
       amount
FROM stock_dividends
"""

BRONZE_QUOTES_SQL = """
SELECT * REPLACE (TRY_CAST(regularMarketTime AS TIMESTAMPTZ) AS regularMarketTime,
                  TRY_CAST(updatedAt AS TIMESTAMPTZ) AS updatedAt)
FROM stock_quotes
"""
