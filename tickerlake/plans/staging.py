"""Declarations of the four staging tables of the market-data lake.

A declaration lists each column with its Spark type and, for text, the
maximum length the staging table accepts. It also names the unique key that
first-wins loading enforces. Ingest jobs validate payloads against these
declarations and create missing tables from them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    max_length: int | None = None


@dataclass(frozen=True)
class TableDecl:
    name: str
    columns: tuple[Column, ...]
    unique_key: tuple[str, ...]
    required: tuple[str, ...] = ("id", "symbol")
    time_columns: tuple[str, ...] = field(default=())
    date_columns: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def payload_columns(self) -> tuple[Column, ...]:
        """Columns a payload may fill: all but the surrogate ``id``."""
        return tuple(c for c in self.columns if c.name != "id")

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _SPARK_TYPES[c.type], True) for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)


def _cols(*spec) -> tuple[Column, ...]:
    return tuple(Column(*s) for s in spec)


# Symbol table: one row per listed symbol; VARCHAR(10) symbol.
STOCK = TableDecl(
    "stock",
    _cols(("id", "bigint"), ("symbol", "string", 10)),
    unique_key=("symbol",),
)

# Quote table; the lengths are those of the VARCHAR columns of the staging
# declaration, and every FLOAT column is held as a double.
STOCK_QUOTES = TableDecl(
    "stock_quotes",
    _cols(
        ("id", "bigint"),
        ("symbol", "string", 10),
        ("shortName", "string", 100),
        ("longName", "string", 100),
        ("currency", "string", 10),
        ("regularMarketPrice", "double"),
        ("regularMarketDayHigh", "double"),
        ("regularMarketDayLow", "double"),
        ("regularMarketDayRange", "string", 50),
        ("regularMarketChange", "double"),
        ("regularMarketChangePercent", "double"),
        ("regularMarketTime", "string", 50),
        ("marketCap", "double"),
        ("regularMarketVolume", "double"),
        ("regularMarketPreviousClose", "double"),
        ("regularMarketOpen", "double"),
        ("averageDailyVolume10Day", "double"),
        ("averageDailyVolume3Month", "double"),
        ("fiftyTwoWeekLowChange", "double"),
        ("fiftyTwoWeekLowChangePercent", "double"),
        ("fiftyTwoWeekRange", "string", 50),
        ("fiftyTwoWeekHighChange", "double"),
        ("fiftyTwoWeekHighChangePercent", "double"),
        ("fiftyTwoWeekLow", "double"),
        ("fiftyTwoWeekHigh", "double"),
        ("twoHundredDayAverage", "double"),
        ("twoHundredDayAverageChange", "double"),
        ("twoHundredDayAverageChangePercent", "double"),
        ("priceEarnings", "double"),
        ("earningsPerShare", "double"),
        ("logourl", "string", 250),
        ("updatedAt", "string", 50),
    ),
    unique_key=("symbol", "regularMarketTime"),
    time_columns=("regularMarketTime", "updatedAt"),
)

# Company indicators, keyed by provider ticker (symbol plus ".SA").
# The column names keep the staging table's spelling.
STOCK_INDICATORS = TableDecl(
    "stock_indicators",
    _cols(
        ("id", "bigint"),
        ("symbol", "string", 10),
        ("website", "string", 100),
        ("country", "string", 100),
        ("industry", "string", 100),
        ("sector", "string", 100),
        ("employes", "int"),
        ("dy", "double"),
        ("pegRatio", "double"),
        ("recomendation", "string", 30),
        ("ebitda", "double"),
        ("debt", "double"),
        ("earningsGrowth", "double"),
    ),
    unique_key=("symbol",),
)

# Dividend payments, keyed by ticker and payment date (YYYY-MM-DD text).
STOCK_DIVIDENDS = TableDecl(
    "stock_dividends",
    _cols(("id", "bigint"), ("symbol", "string", 10), ("paymentDate", "string", 50), ("amount", "double")),
    unique_key=("symbol", "paymentDate"),
    date_columns=("paymentDate",),
)

STAGING_TABLES: dict[str, TableDecl] = {t.name: t for t in (STOCK, STOCK_QUOTES, STOCK_INDICATORS, STOCK_DIVIDENDS)}

# Provider document keys and the indicator column each one fills, in the
# indicator table's column order.
INDICATOR_FIELDS: tuple[tuple[str, str], ...] = (
    ("website", "website"),
    ("country", "country"),
    ("industry", "industry"),
    ("sector", "sector"),
    ("fullTimeEmployees", "employes"),
    ("dividendYield", "dy"),
    ("pegRatio", "pegRatio"),
    ("recommendationKey", "recomendation"),
    ("ebitda", "ebitda"),
    ("totalDebt", "debt"),
    ("earningsGrowth", "earningsGrowth"),
)

INDICATOR_COLUMNS: tuple[str, ...] = tuple(c for _, c in INDICATOR_FIELDS)
