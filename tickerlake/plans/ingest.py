"""Loading stored provider responses into the staging tables.

Each loader computes, from the responses and the current staging table,
the rows to append (first arrival wins per unique key, compared under the
key collation; keys with a NULL part never collide) and the rejects. New
ids continue above the table's greatest id in (seq, pos) order, numbered
without gathering rows in one partition. Loading is a separate step: a
load's rows appear in the staging table whole, under the load's name,
so a stopped run can be rerun under the same run id and finishes exactly
as an uninterrupted run would.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions import match_key
from tickerlake.operators.loading import drop_copies, first_wins, key_winners, max_value, number_rows, with_keys_of
from tickerlake.plans import payloads
from tickerlake.plans.staging import (
    INDICATOR_COLUMNS,
    INDICATOR_FIELDS,
    STAGING_TABLES,
    STOCK_INDICATORS,
    STOCK_QUOTES,
)
from tickerlake.session import cut_lineage, load, new_workspace, set_aside
from tickerlake.sources import fs
from tickerlake.sources.tables import LOAD, CatalogTable, load_path, read_loads, write_once

log = logging.getLogger(__name__)

QUOTE_KEYS = payloads.QUOTE_KEYS
REJECTS = "ingest_rejects"
RESPONSE_STORES = ("symbol_lists", "quote_responses", "company_info", "dividend_series")
SOURCE_OF = {
    "stock": "symbol_lists",
    "stock_quotes": "quote_responses",
    "stock_indicators": "company_info",
    "stock_dividends": "dividend_series",
}
REJECT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("pos", T.IntegerType()), T.StructField("stage", T.StringType()),
    T.StructField("key", T.StringType()), T.StructField("reason", T.StringType()),
])


REJECT_KEY = ["source", "seq", "pos", "stage"]


def _once(rejects: DataFrame) -> DataFrame:
    """Rejects of replayed copies of a response count once."""
    return drop_copies(rejects, REJECT_KEY)


@dataclass
class Step:
    """Rows a loader would write (with ``seq`` and ``pos``) and its rejects.

    ``cached`` holds frames stored while both outputs are written (parsed
    payloads are shared by the two); ``release`` deletes them. ``rows`` can
    still be read then, ``rejects`` can't."""

    rows: DataFrame
    rejects: DataFrame
    cached: tuple[DataFrame, ...] = ()
    release: Callable[[], None] = lambda: None


# -- loaders ---------------------------------------------------------------------
def _run_date(order: tuple[str, ...]) -> tuple[str, ...]:
    """Rows keep the run date of their response (unless it leads the order)."""
    return () if "run_date" in order else ("run_date",)


def new_symbols(responses: DataFrame, stock: DataFrame, order: tuple[str, ...] = ("seq", "pos")) -> Step:
    """Listed symbols to append: skips fractional lots, first occurrence wins."""
    good, bad = payloads.listing_candidates(responses)
    rejects = payloads.listing_response_rejects(responses).unionByName(bad)
    cand = good.withColumn("__k", match_key("symbol"))
    stored = stock.select(match_key("symbol").alias("__k"))
    won = first_wins(cand, ["__k"], list(order), with_keys_of(stored, cand, ["__k"])).drop("__k")
    rows = number_rows(won, list(order), "id", max_value(stock, "id"))
    return Step(rows.select(*order, "id", "symbol", *_run_date(order)), _once(rejects))


def new_quotes(responses: DataFrame, quotes: DataFrame, order: tuple[str, ...] = ("seq", "pos"),
               on_unknown: str = "reject") -> Step:
    """Valid quote items whose (symbol, time text) key is new. With
    ``on_unknown="ignore"`` keys the provider has added don't reject an item;
    with ``"recover"`` only items that have such keys are taken."""
    # A file may hold all its rows in one block, which a single task would have to parse.
    spread = responses.hint("rebalance", F.col("seq"))
    classified, release = set_aside(payloads.classified_quotes(spread, on_unknown), "classified_quotes")
    good, rejects = payloads.quote_candidates(responses, classified)
    cand = good.withColumn("__k", match_key("symbol")).withColumn("__t", F.col("regularMarketTime"))
    stored = quotes.select(match_key("symbol").alias("__k"), F.col("regularMarketTime").alias("__t"))
    won = first_wins(cand, ["__k", "__t"], list(order), with_keys_of(stored, cand, ["__k", "__t"])).drop("__k", "__t")
    rows = number_rows(won, list(order), "id", max_value(quotes, "id"))
    return Step(rows.select(*order, "id", *QUOTE_KEYS, *_run_date(order)), _once(rejects), (classified,), release)


def quote_key_winners(responses: DataFrame, quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid dated items keyed, winner per key) for duplicate reports."""
    good = cut_lineage(payloads.quote_candidates(responses)[0])
    cand = good.withColumn("__k", match_key("symbol")).withColumn("__t", F.col("regularMarketTime"))
    stored = quotes.select("id", match_key("symbol").alias("__k"), F.col("regularMarketTime").alias("__t"))
    winners = key_winners(cand, ["__k", "__t"], ["seq", "pos"], stored, stored_payload=["id"])
    return cand.where(F.col("__t").isNotNull()), winners


def new_indicators(info: DataFrame) -> Step:
    """The indicator table rebuilt from the latest refresh run: one row per
    ticker (lowest seq wins), ids from 1 in seq order."""
    latest = info.where(F.col("run_date") == F.lit(payloads.latest_run(info)))
    good, rejects = payloads.indicator_documents(latest)
    cand = good.drop("run_date").withColumn("__k", match_key("ticker"))
    won = first_wins(cand, ["__k"], ["seq"]).drop("__k")
    rows = number_rows(won, ["seq"], "id", 0)
    return Step(rows.select("seq", "id", F.col("ticker").alias("symbol"), *INDICATOR_COLUMNS), _once(rejects))


def new_dividends(series: DataFrame, dividends: DataFrame, order: tuple[str, ...] = ("seq", "pos")) -> Step:
    """Payments whose (ticker, local payment date) key is new."""
    good, rejects = payloads.dividend_payments(series)
    cand = good.withColumn("__k", match_key("symbol")).withColumn("__d", F.col("paymentDate"))
    stored = dividends.select(match_key("symbol").alias("__k"), F.col("paymentDate").alias("__d"))
    won = first_wins(cand, ["__k", "__d"], list(order), with_keys_of(stored, cand, ["__k", "__d"])).drop("__k", "__d")
    rows = number_rows(won, list(order), "id", max_value(dividends, "id"))
    return Step(rows.select(*order, "id", "symbol", "paymentDate", "amount", *_run_date(order)), _once(rejects))


# -- the staging store ------------------------------------------------------------------
class StagingStore:
    """The four staging tables and the rejects table under one root.

    Symbols, quotes, dividends and rejects grow by one load after another. Loaded rows keep the ``seq`` and ``pos`` they
    came from. The indicator table is replaced, under the name ``<database>.stock_indicators``. ``exports``, if given,
    holds the tables' contents from before the first load as ``<exports>/<table>.parquet``; they are read where they are.
    """

    def __init__(self, spark: SparkSession, root: str, exports: str | None = None, database: str = "staging"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.exports = exports
        self.indicators = CatalogTable(spark, f"{database}.{STOCK_INDICATORS.name}", self.path(STOCK_INDICATORS.name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ensure_tables(self) -> None:
        """Create each missing staging table, empty, from its declaration."""
        for decl in STAGING_TABLES.values():
            if self.exports is None and decl.name == STOCK_INDICATORS.name and not self.indicators.exists():
                self.indicators.replace(self.spark.createDataFrame([], _INDICATOR_ROWS), "created")
            elif self.exports is None and not fs.exists(self.spark, self.path(decl.name)):
                self.add(decl.name, self.spark.createDataFrame([], decl.schema()), "created")

    def loads(self, name: str) -> DataFrame:
        """Rows that loads have added, with ``seq``, ``pos`` and the name of the load."""
        decl = STAGING_TABLES.get(name)
        schema = T.StructType([*_ARRIVAL, *decl.schema()]) if decl else REJECT_SCHEMA
        return read_loads(self.spark, self.path(name), schema)

    def read(self, name: str) -> DataFrame:
        """A staging table's current contents."""
        if name not in STAGING_TABLES:
            return self.loads(name).drop(LOAD)
        decl = STAGING_TABLES[name]
        before = None if self.exports is None else load(self.spark, self.exports, name).select(*decl.names)
        if name == STOCK_INDICATORS.name:
            return self.indicators.read().select(*decl.names) if self.indicators.exists() or before is None else before
        added = self.loads(name).select(*decl.names)
        return added if before is None else before.unionByName(added)

    def has(self, name: str, load_name: str) -> bool:
        return fs.exists(self.spark, load_path(self.path(name), load_name))

    def add(self, name: str, rows: DataFrame, load_name: str) -> None:
        """Add ``rows`` to a growing table as one load, unless it is there already."""
        write_once(rows, load_path(self.path(name), load_name))


_ARRIVAL = (T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()))
_INDICATOR_ROWS = T.StructType([_ARRIVAL[0], *STOCK_INDICATORS.schema()])

LOADERS: dict[str, Callable[[DataFrame, DataFrame], "Step"]] = {
    "stock": new_symbols,
    "stock_quotes": new_quotes,
    "stock_indicators": lambda info, _: new_indicators(info),
    "stock_dividends": new_dividends,
}


def load_table(store: StagingStore, name: str, responses: Callable[[], DataFrame], load_name: str) -> None:
    """Load responses into the staging table ``name``: the rejects first, then the rows.

    A load whose rows are there is complete and not computed again. One that was stopped earlier has
    left no rows, so computing it again gives the same rows and ids."""
    replaced = name == STOCK_INDICATORS.name
    if store.indicators.version() == load_name if replaced else store.has(name, load_name):
        return
    step = LOADERS[name](responses(), store.read(name))
    try:
        store.add(REJECTS, step.rejects, f"{load_name}-{SOURCE_OF[name]}")
        if replaced:
            store.indicators.replace(step.rows.select(*_INDICATOR_ROWS.names), load_name)
        else:
            store.add(name, step.rows, load_name)
    finally:
        step.release()


def run_extraction(
    store: StagingStore,
    responses: dict[str, DataFrame],
    run_id: str,
    tables: tuple[str, ...] = ("stock", "stock_quotes", "stock_indicators", "stock_dividends"),
) -> DataFrame:
    """One extraction run: ensure the staging tables exist, then load
    symbols, quotes, indicators and dividends in that order. A failing table
    does not stop the others. Rerunning with the same ``run_id`` after a
    stop completes the run without appending anything twice.

    Returns the run report: table_name, status, rejected, written, total.
    """
    store.ensure_tables()
    report = []
    for name in tables:
        try:
            load_table(store, name, lambda: responses[SOURCE_OF[name]], run_id)
            total = store.read(name).count()
            written = total if name == STOCK_INDICATORS.name else _load_rows(store, name, run_id)
            report.append((name, "ok", _load_rows(store, REJECTS, f"{run_id}-{SOURCE_OF[name]}"), written, total))
        except Exception:
            log.exception("loading %s failed; the run goes on with the next table", name)
            report.append((name, "failed", None, None, None))
    schema = "table_name string, status string, rejected bigint, written bigint, total bigint"
    return store.spark.createDataFrame(report, schema)


def _load_rows(store: StagingStore, name: str, load_name: str) -> int:
    return store.loads(name).where(F.col(LOAD) == load_name).count()


def _responses(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: load(spark, folder, name) for name in RESPONSE_STORES}


# -- runners over the tables in ``folder`` ---------------------------------------------
def _fresh_store(spark: SparkSession, folder: str, job: str) -> StagingStore:
    return StagingStore(spark, new_workspace(spark, job) + "/staging", folder)


def _load_one(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load one table's responses and return the rows it was given."""
    store, name = _fresh_store(spark, folder, f"ingest_{table}"), f"run-{uuid.uuid4().hex[:8]}"
    load_table(store, table, lambda: load(spark, folder, SOURCE_OF[table]), name)
    return store.read(table) if table == STOCK_INDICATORS.name else store.loads(table).drop(LOAD)


def run_ingest_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Append new listed symbols to the staging symbol table."""
    return _load_one(spark, folder, "stock")


def run_ingest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Append new (symbol, time) quotes from the stored quote responses."""
    return _load_one(spark, folder, "stock_quotes")


def run_ingest_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the staging indicator table from the latest refresh run."""
    return _load_one(spark, folder, "stock_indicators")


def run_ingest_dividends(spark: SparkSession, folder: str) -> DataFrame:
    """Append new (ticker, payment date) dividend rows."""
    return _load_one(spark, folder, "stock_dividends")


def run_ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every reject of the four response stores."""
    r = _responses(spark, folder)
    rejects = payloads.all_rejects(r["symbol_lists"], r["quote_responses"], r["company_info"], r["dividend_series"])
    store = _fresh_store(spark, folder, "ingest_rejects")
    store.add(REJECTS, rejects, "all")
    return store.read(REJECTS)


def run_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """One whole extraction run over the stored responses; the run report."""
    store = _fresh_store(spark, folder, "ingest_run")
    return run_extraction(store, _responses(spark, folder), f"run-{uuid.uuid4().hex[:8]}")


def run_quote_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load the quote responses twice; what the second load appends."""
    store = _fresh_store(spark, folder, "quote_replay")
    for name in ("first", "second"):
        load_table(store, "stock_quotes", lambda: load(spark, folder, "quote_responses"), name)
    return store.loads("stock_quotes").where(F.col(LOAD) == "second").select("seq", "pos", "symbol")


def replay_by_run_date(store: StagingStore, responses: dict[str, DataFrame], run_id: str) -> DataFrame:
    """Replay extraction run date by run date in one distributed pass.

    Loading each run date's responses against the state the previous dates
    left equals first-wins over all responses ordered by (run_date, seq,
    pos), since the append-only tables only grow. So the appended rows are computed and
    written once, in a folder for each run date. Then, date by date, every table gets its
    rows of that date, before any table gets the next date's. Indicators are rebuilt from each
    refresh run's documents and replace the table on its date.

    Returns per run date the rows appended to symbols, quotes and dividends
    and the size of the indicator table afterwards (NULL before the first
    refresh)."""
    spark = store.spark
    store.ensure_tables()
    written = f"{store.root}/_{run_id}-{uuid.uuid4().hex[:8]}"
    counts: dict[str, dict] = {}
    for name in ("stock", "stock_quotes", "stock_dividends"):
        source = SOURCE_OF[name]
        step = LOADERS[name](responses[source], store.read(name), order=("run_date", "seq", "pos"))
        store.add(REJECTS, step.rejects, f"{run_id}-{source}")
        counts[name] = _write_by_run_date(step.rows, f"{written}/{name}")
        step.release()
    good, bad = payloads.indicator_documents(responses["company_info"])
    store.add(REJECTS, _once(bad), f"{run_id}-company_info")
    keyed = good.withColumn("__k", match_key("ticker"))
    first = first_wins(keyed, ["run_date", "__k"], ["seq"]).drop("__k")
    # Per refresh date at most one document per ticker: windows bounded by the ticker count.
    per_date = Window.partitionBy("run_date").orderBy("seq")
    indicators = first.select(
        "run_date", "seq", F.row_number().over(per_date).cast("long").alias("id"), F.col("ticker").alias("symbol"),
        *INDICATOR_COLUMNS)
    counts["stock_indicators"] = _write_by_run_date(indicators, f"{written}/stock_indicators")
    # One row per run date reaches the driver: bounded by the calendar.
    dates = {name: {r["run_date"] for r in responses[name].select("run_date").distinct().collect()}
             for name in RESPONSE_STORES}
    report, size = [], None
    for day in sorted(set().union(*dates.values())):
        load_name = f"{run_id}-{day.isoformat()}"
        for name, days in counts.items():
            rows = f"{written}/{name}/run_date={day.isoformat()}"
            if name == "stock_indicators" and day in dates["company_info"]:
                size = days.get(day, 0)
                if size:
                    fs.move(spark, rows, f"{store.path(name)}/{load_name}")
                    store.indicators.switch(load_name, _INDICATOR_ROWS)
                else:
                    store.indicators.replace(spark.createDataFrame([], _INDICATOR_ROWS), load_name)
            elif name != "stock_indicators" and day in days:
                fs.move(spark, rows, load_path(store.path(name), load_name))
        report.append((day, *[counts[name].get(day, 0) for name in ("stock", "stock_quotes", "stock_dividends")], size))
    return spark.createDataFrame(
        report, "run_date date, symbols bigint, quotes bigint, dividends bigint, indicators bigint")


def _write_by_run_date(rows: DataFrame, path: str) -> dict:
    """Write ``rows`` in a folder for each run date; the number of rows of each."""
    rows.write.partitionBy("run_date").parquet(path)
    back = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return {r["run_date"]: r["n"] for r in back.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()}


def run_incremental_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay extraction run date by run date; per run date, rows appended
    and the indicator table size after it."""
    store = _fresh_store(spark, folder, "incremental_runs")
    return replay_by_run_date(store, _responses(spark, folder), f"run-{uuid.uuid4().hex[:8]}")


# -- reference SQL (DuckDB, with its own JSON parser) ------------------------------------
def key_sql(col: str) -> str:
    return f"upper(strip_accents(rtrim({col}, ' ')))"


def quote_checks_sql(unknown_keys: bool = False) -> str:
    """DuckDB condition for a valid quote ``item``; with ``unknown_keys`` it may have keys that aren't declared."""
    known = ", ".join(f"'{k}'" for k in QUOTE_KEYS)
    checks = [
        "json_type(item) = 'OBJECT'",
        "true" if unknown_keys else f"len(list_filter(json_keys(item), lambda k: NOT list_contains([{known}], k))) = 0",
        "json_type(item, '$.symbol') = 'VARCHAR'",
        "length(json_extract_string(item, '$.symbol')) <= 10",
    ]
    for c in STOCK_QUOTES.payload_columns:
        if c.name == "symbol":
            continue
        t = f"coalesce(json_type(item, '$.{c.name}'), 'NULL')"
        if c.type == "string":
            checks.append(f"{t} IN ('VARCHAR', 'NULL')")
            checks.append(f"coalesce(length(json_extract_string(item, '$.{c.name}')), 0) <= {c.max_length}")
        else:
            checks.append(f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')")
            checks.append(f"({t} <> 'DOUBLE' OR isfinite(TRY_CAST(json_extract(item, '$.{c.name}') AS DOUBLE)))")
    return "\n    AND ".join(checks)


def quote_values_sql() -> str:
    out = []
    for c in STOCK_QUOTES.payload_columns:
        if c.type == "string":
            out.append(f"CASE WHEN json_type(item, '$.{c.name}') = 'VARCHAR' "
                       f"THEN json_extract_string(item, '$.{c.name}') END AS {c.name}")
        else:
            out.append(f"CASE WHEN json_type(item, '$.{c.name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                       f"THEN json_extract(item, '$.{c.name}')::DOUBLE END AS {c.name}")
    return ",\n       ".join(out)


_TRUTHY_ERROR_SQL = """coalesce(CASE json_type(item, '$.error')
  WHEN 'BOOLEAN' THEN json_extract(item, '$.error')::BOOLEAN
  WHEN 'VARCHAR' THEN length(json_extract_string(item, '$.error')) > 0
  WHEN 'ARRAY' THEN json_array_length(item, '$.error') > 0
  WHEN 'OBJECT' THEN len(json_keys(item, '$.error')) > 0
  WHEN 'BIGINT' THEN json_extract(item, '$.error')::DOUBLE <> 0
  WHEN 'UBIGINT' THEN json_extract(item, '$.error')::DOUBLE <> 0
  WHEN 'DOUBLE' THEN json_extract(item, '$.error')::DOUBLE <> 0
  ELSE false END, false)"""

def quote_items_cte() -> str:
    """DuckDB CTEs ``r`` (one row per seq), ``ok`` (accepted responses),
    ``items`` (their elements with a ``failed`` flag and a ``valid`` flag)
    and ``valid`` (typed valid items)."""
    return f"""
r AS (SELECT DISTINCT ON (seq) * FROM quote_responses),
ok AS (
  SELECT seq, run_date, body::JSON AS j FROM r
  WHERE error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND coalesce(json_type(body::JSON, '$.error'), 'NULL') = 'NULL'
    AND json_type(body::JSON, '$.results') = 'ARRAY'),
raw_items AS (
  SELECT seq, run_date, CAST(p AS INTEGER) AS pos, json_extract(j, '$.results[' || p || ']') AS item
  FROM ok, range(CAST(json_array_length(j, '$.results') AS BIGINT)) t(p)),
items AS (
  SELECT *, json_type(item) = 'OBJECT' AND {_TRUTHY_ERROR_SQL} AS failed,
         coalesce({quote_checks_sql()}, false) AS is_valid
  FROM raw_items),
valid AS (
  SELECT seq, pos, run_date, {quote_values_sql()}
  FROM items WHERE NOT failed AND is_valid)"""


def quote_appended_cte(order: str = "seq, pos") -> str:
    """``quote_items_cte`` plus ``appended``: valid items a first-wins load
    in ``order`` appends (with their run date)."""
    return f"""{quote_items_cte()},
stored AS (SELECT {key_sql('symbol')} AS k, regularMarketTime AS t FROM stock_quotes
           WHERE regularMarketTime IS NOT NULL),
dated AS (
  SELECT * FROM valid v
  WHERE regularMarketTime IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.k = {key_sql('v.symbol')} AND s.t = v.regularMarketTime)
  QUALIFY row_number() OVER (PARTITION BY {key_sql('symbol')}, regularMarketTime ORDER BY {order}) = 1),
appended AS (SELECT * FROM dated UNION ALL SELECT * FROM valid WHERE regularMarketTime IS NULL)"""


INGEST_QUOTES_SQL = f"""
WITH {quote_appended_cte()}
SELECT seq, pos, (SELECT max(id) FROM stock_quotes) + row_number() OVER (ORDER BY seq, pos) AS id,
       * EXCLUDE (seq, pos, run_date)
FROM appended
"""

QUOTE_REPLAY_SQL = f"""
WITH {quote_items_cte()}
SELECT seq, pos, symbol FROM valid WHERE regularMarketTime IS NULL
"""

INGEST_DIVIDENDS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM dividend_series
           WHERE error IS NULL AND paid_at IS NOT NULL AND amounts IS NOT NULL),
p AS (SELECT seq, ticker, CAST(i - 1 AS INTEGER) AS pos, paid_at[i] AS t, amounts[i] AS a
      FROM r, range(1, least(len(paid_at), len(amounts)) + 1) q(i)),
valid AS (
  SELECT seq, pos, ticker AS symbol, strftime(timezone('America/Sao_Paulo', t), '%Y-%m-%d') AS paymentDate,
         a AS amount
  FROM p WHERE length(ticker) <= 10 AND t IS NOT NULL AND (a IS NULL OR isfinite(a))),
stored AS (SELECT {key_sql('symbol')} AS k, paymentDate AS d FROM stock_dividends WHERE paymentDate IS NOT NULL),
firsts AS (
  SELECT * FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.k = {key_sql('v.symbol')} AND s.d = v.paymentDate)
  QUALIFY row_number() OVER (PARTITION BY {key_sql('symbol')}, paymentDate ORDER BY seq, pos) = 1)
SELECT seq, pos, (SELECT max(id) FROM stock_dividends) + row_number() OVER (ORDER BY seq, pos) AS id,
       symbol, paymentDate, amount
FROM firsts
"""

INGEST_SYMBOLS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM symbol_lists),
ok AS (
  SELECT seq, body::JSON AS j FROM r
  WHERE error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND coalesce(json_type(body::JSON, '$.error'), 'NULL') = 'NULL'
    AND json_type(body::JSON, '$.stocks') = 'ARRAY'),
elems AS (
  SELECT seq, CAST(p AS INTEGER) AS pos, json_extract(j, '$.stocks[' || p || ']') AS e
  FROM ok, range(CAST(json_array_length(j, '$.stocks') AS BIGINT)) t(p)),
valid AS (
  SELECT seq, pos, json_extract_string(e, '$') AS symbol FROM elems
  WHERE json_type(e) = 'VARCHAR' AND NOT suffix(json_extract_string(e, '$'), 'F')
    AND length(json_extract_string(e, '$')) <= 10),
firsts AS (
  SELECT * FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM stock s WHERE {key_sql('s.symbol')} = {key_sql('v.symbol')})
  QUALIFY row_number() OVER (PARTITION BY {key_sql('symbol')} ORDER BY seq, pos) = 1)
SELECT seq, pos, (SELECT max(id) FROM stock) + row_number() OVER (ORDER BY seq, pos) AS id, symbol
FROM firsts
"""


def company_docs_cte(latest_only: bool = True) -> str:
    """DuckDB CTEs ``cr`` (one row per seq, latest run), ``cok`` (accepted
    documents), ``cdoc`` (those with at least one indicator) with a
    ``doc_valid`` flag."""
    present = " OR ".join(f"coalesce(json_type(j, '$.{src}'), 'NULL') <> 'NULL'" for src, _ in INDICATOR_FIELDS)
    checks = ["length(ticker) <= 10"]
    for src, dst in INDICATOR_FIELDS:
        c = STOCK_INDICATORS.column(dst)
        t = f"coalesce(json_type(j, '$.{src}'), 'NULL')"
        num = f"TRY_CAST(json_extract(j, '$.{src}') AS DOUBLE)"
        if c.type == "string":
            checks.append(f"{t} IN ('VARCHAR', 'NULL')")
            checks.append(f"coalesce(length(json_extract_string(j, '$.{src}')), 0) <= {c.max_length}")
        else:
            checks.append(f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')")
            checks.append(f"({t} = 'NULL' OR isfinite({num}))")
            if c.type == "int":
                checks.append(f"({t} = 'NULL' OR ({num} = floor({num}) AND {num} BETWEEN -2147483648 AND 2147483647))")
    where = "WHERE run_date = (SELECT max(run_date) FROM company_info)" if latest_only else ""
    return f"""
cr AS (SELECT DISTINCT ON (seq) * FROM company_info {where}),
cok AS (SELECT seq, ticker, run_date, body::JSON AS j FROM cr
        WHERE error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
cdoc AS (SELECT *, coalesce({" AND ".join(checks)}, false) AS doc_valid FROM cok WHERE {present})"""


def indicator_values_sql() -> str:
    out = []
    for src, dst in INDICATOR_FIELDS:
        c = STOCK_INDICATORS.column(dst)
        if c.type == "string":
            out.append(f"CASE WHEN json_type(j, '$.{src}') = 'VARCHAR' THEN json_extract_string(j, '$.{src}') END "
                       f"AS {dst}")
        else:
            cast = "INTEGER" if c.type == "int" else "DOUBLE"
            out.append(f"CASE WHEN json_type(j, '$.{src}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                       f"THEN CAST(json_extract(j, '$.{src}')::DOUBLE AS {cast}) END AS {dst}")
    return ",\n       ".join(out)


INGEST_INDICATORS_SQL = f"""
WITH {company_docs_cte()},
firsts AS (SELECT * FROM cdoc WHERE doc_valid
           QUALIFY row_number() OVER (PARTITION BY {key_sql('ticker')} ORDER BY seq) = 1)
SELECT row_number() OVER (ORDER BY seq) AS id, ticker AS symbol, {indicator_values_sql()}
FROM firsts
"""


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql.strip()}))"


_SYMBOL_REJECTS_SQL = """
WITH sr AS (SELECT DISTINCT ON (seq) * FROM symbol_lists),
sok AS (SELECT seq, body::JSON AS j FROM sr
        WHERE error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
          AND coalesce(json_type(body::JSON, '$.error'), 'NULL') = 'NULL'
          AND json_type(body::JSON, '$.stocks') = 'ARRAY'),
sel AS (SELECT seq, json_extract(j, '$.stocks[' || p || ']') AS e
        FROM sok, range(CAST(json_array_length(j, '$.stocks') AS BIGINT)) t(p))
SELECT seq FROM sr WHERE seq NOT IN (SELECT seq FROM sok)
UNION ALL
SELECT seq FROM sel
WHERE NOT coalesce(json_type(e) = 'VARCHAR' AND suffix(json_extract_string(e, '$'), 'F'), false)
  AND NOT coalesce(json_type(e) = 'VARCHAR' AND length(json_extract_string(e, '$')) <= 10, false)
"""

_QUOTE_REJECTS_SQL = f"""
WITH {quote_items_cte()}
SELECT seq FROM r WHERE seq NOT IN (SELECT seq FROM ok)
UNION ALL SELECT seq FROM items WHERE failed OR NOT is_valid
"""

_INDICATOR_REJECTS_SQL = f"""
WITH {company_docs_cte()}
SELECT seq FROM cr WHERE seq NOT IN (SELECT seq FROM cok)
UNION ALL SELECT seq FROM cdoc WHERE NOT doc_valid
"""

_DIVIDEND_REJECTS_SQL = """
WITH dr AS (SELECT DISTINCT ON (seq) * FROM dividend_series)
SELECT seq FROM dr WHERE error IS NOT NULL OR paid_at IS NULL OR amounts IS NULL
UNION ALL
SELECT seq FROM dr, range(1, least(len(paid_at), len(amounts)) + 1) q(i)
WHERE error IS NULL AND paid_at IS NOT NULL AND amounts IS NOT NULL
  AND (length(ticker) > 10 OR paid_at[i] IS NULL OR NOT coalesce(isfinite(amounts[i]), true))
"""

INGEST_RUN_SQL = f"""
SELECT 'stock' AS table_name, 'ok' AS status, {_count(_SYMBOL_REJECTS_SQL)} AS rejected,
       {_count(INGEST_SYMBOLS_SQL)} AS written, (SELECT count(*) FROM stock) + {_count(INGEST_SYMBOLS_SQL)} AS total
UNION ALL
SELECT 'stock_quotes', 'ok', {_count(_QUOTE_REJECTS_SQL)}, {_count(INGEST_QUOTES_SQL)},
       (SELECT count(*) FROM stock_quotes) + {_count(INGEST_QUOTES_SQL)}
UNION ALL
SELECT 'stock_indicators', 'ok', {_count(_INDICATOR_REJECTS_SQL)}, {_count(INGEST_INDICATORS_SQL)},
       {_count(INGEST_INDICATORS_SQL)}
UNION ALL
SELECT 'stock_dividends', 'ok', {_count(_DIVIDEND_REJECTS_SQL)}, {_count(INGEST_DIVIDENDS_SQL)},
       (SELECT count(*) FROM stock_dividends) + {_count(INGEST_DIVIDENDS_SQL)}
"""


INCREMENTAL_RUNS_SQL = f"""
WITH {quote_appended_cte("run_date, seq, pos")},
sr AS (SELECT DISTINCT ON (seq) * FROM symbol_lists),
sok AS (SELECT seq, run_date, body::JSON AS j FROM sr
        WHERE error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
          AND coalesce(json_type(body::JSON, '$.error'), 'NULL') = 'NULL'
          AND json_type(body::JSON, '$.stocks') = 'ARRAY'),
sel AS (SELECT seq, run_date, CAST(p AS INTEGER) AS pos, json_extract(j, '$.stocks[' || p || ']') AS e
        FROM sok, range(CAST(json_array_length(j, '$.stocks') AS BIGINT)) t(p)),
svalid AS (SELECT seq, run_date, pos, json_extract_string(e, '$') AS symbol FROM sel
           WHERE json_type(e) = 'VARCHAR' AND NOT suffix(json_extract_string(e, '$'), 'F')
             AND length(json_extract_string(e, '$')) <= 10),
sfirst AS (SELECT * FROM svalid v
           WHERE NOT EXISTS (SELECT 1 FROM stock s WHERE {key_sql('s.symbol')} = {key_sql('v.symbol')})
           QUALIFY row_number() OVER (PARTITION BY {key_sql('symbol')} ORDER BY run_date, seq, pos) = 1),
dr AS (SELECT DISTINCT ON (seq) * FROM dividend_series
       WHERE error IS NULL AND paid_at IS NOT NULL AND amounts IS NOT NULL),
dp AS (SELECT seq, run_date, ticker, CAST(i - 1 AS INTEGER) AS pos, paid_at[i] AS t, amounts[i] AS a
       FROM dr, range(1, least(len(paid_at), len(amounts)) + 1) q(i)),
dvalid AS (SELECT seq, run_date, pos, ticker AS symbol,
                  strftime(timezone('America/Sao_Paulo', t), '%Y-%m-%d') AS paymentDate
           FROM dp WHERE length(ticker) <= 10 AND t IS NOT NULL AND (a IS NULL OR isfinite(a))),
dfirst AS (SELECT * FROM dvalid v
           WHERE NOT EXISTS (SELECT 1 FROM stock_dividends s WHERE s.paymentDate IS NOT NULL
                             AND {key_sql('s.symbol')} = {key_sql('v.symbol')} AND s.paymentDate = v.paymentDate)
           QUALIFY row_number() OVER (PARTITION BY {key_sql('symbol')}, paymentDate ORDER BY run_date, seq, pos) = 1),
{company_docs_cte(latest_only=False)},
refresh AS (SELECT d.run_date, count(DISTINCT {key_sql('c.ticker')}) AS n
            FROM (SELECT DISTINCT run_date FROM company_info) d
            LEFT JOIN cdoc c ON c.run_date = d.run_date AND c.doc_valid GROUP BY d.run_date),
dates AS (SELECT run_date FROM symbol_lists UNION SELECT run_date FROM quote_responses
          UNION SELECT run_date FROM company_info UNION SELECT run_date FROM dividend_series),
s AS (SELECT run_date, count(*) AS n FROM sfirst GROUP BY run_date),
q AS (SELECT run_date, count(*) AS n FROM appended GROUP BY run_date),
v AS (SELECT run_date, count(*) AS n FROM dfirst GROUP BY run_date)
SELECT d.run_date, coalesce(s.n, 0) AS symbols, coalesce(q.n, 0) AS quotes, coalesce(v.n, 0) AS dividends,
       (SELECT f.n FROM refresh f WHERE f.run_date <= d.run_date ORDER BY f.run_date DESC LIMIT 1) AS indicators
FROM dates d LEFT JOIN s USING (run_date) LEFT JOIN q USING (run_date) LEFT JOIN v USING (run_date)
"""


def _field_reason_sql(obj: str, key: str, label: str, type_name: str, max_length: int | None) -> str:
    t = f"coalesce(json_type({obj}, '$.{key}'), 'NULL')"
    num = f"TRY_CAST(json_extract({obj}, '$.{key}') AS DOUBLE)"
    if type_name == "string":
        whens = [f"WHEN {t} NOT IN ('VARCHAR', 'NULL') THEN '{label} is not text'"]
        if max_length is not None:
            whens.append(f"WHEN {t} = 'VARCHAR' AND length(json_extract_string({obj}, '$.{key}')) > {max_length} "
                         f"THEN '{label} longer than {max_length}'")
    else:
        whens = [f"WHEN {t} NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN '{label} is not a number'",
                 f"WHEN {t} <> 'NULL' AND NOT isfinite({num}) THEN '{label} is not finite'"]
        if type_name == "int":
            whens.append(f"WHEN {t} <> 'NULL' AND ({num} <> floor({num}) OR {num} NOT BETWEEN -2147483648 AND "
                         f"2147483647) THEN '{label} is not a 32-bit integer'")
    return "CASE " + " ".join(whens) + " END"


def _response_reason_sql(array_key: str | None, error_key: bool) -> str:
    whens = ["WHEN error IS NOT NULL THEN 'transport error'", "WHEN body IS NULL THEN 'no body'",
             "WHEN NOT json_valid(body) THEN 'body is not JSON'",
             "WHEN json_type(body::JSON) <> 'OBJECT' THEN 'body is not a JSON object'"]
    if error_key:
        whens.append("WHEN coalesce(json_type(body::JSON, '$.error'), 'NULL') <> 'NULL' THEN 'error flag set'")
    if array_key:
        whens.append(f"WHEN coalesce(json_type(body::JSON, '$.{array_key}'), 'NULL') <> 'ARRAY' "
                     f"THEN '{array_key} array missing'")
    return "CASE " + " ".join(whens) + " END"


def _ingest_rejects_sql() -> str:
    known = ", ".join(f"'{k}'" for k in QUOTE_KEYS)
    item_fields = [_field_reason_sql("item", c.name, c.name, c.type, c.max_length)
                   for c in STOCK_QUOTES.payload_columns if c.name != "symbol"]
    item_reason = f"""coalesce(
      CASE WHEN json_type(item) <> 'OBJECT' THEN 'item is not a JSON object' END,
      CASE WHEN len(list_filter(json_keys(item), lambda k: NOT list_contains([{known}], k))) > 0
           THEN 'unknown key: ' || array_to_string(list_sort(list_filter(json_keys(item),
                lambda k: NOT list_contains([{known}], k))), ', ') END,
      CASE WHEN coalesce(json_type(item, '$.symbol'), 'NULL') = 'NULL' THEN 'missing symbol'
           WHEN json_type(item, '$.symbol') <> 'VARCHAR' THEN 'symbol is not text'
           WHEN length(json_extract_string(item, '$.symbol')) > 10 THEN 'symbol longer than 10' END,
      {", ".join(item_fields)})"""
    doc_fields = [_field_reason_sql("j", src, src, STOCK_INDICATORS.column(dst).type,
                                    STOCK_INDICATORS.column(dst).max_length) for src, dst in INDICATOR_FIELDS]
    present = " OR ".join(f"coalesce(json_type(j, '$.{src}'), 'NULL') <> 'NULL'" for src, _ in INDICATOR_FIELDS)
    return f"""
WITH qr AS (SELECT DISTINCT ON (seq) * FROM quote_responses),
q_resp AS (SELECT seq, request_symbol AS key, {_response_reason_sql('results', True)} AS reason FROM qr),
q_items AS (
  SELECT seq, key, CAST(p AS INTEGER) AS pos, json_extract(body::JSON, '$.results[' || p || ']') AS item
  FROM (SELECT q.seq, q.key, r.body FROM q_resp q JOIN qr r USING (seq) WHERE q.reason IS NULL),
       range(CAST(json_array_length(body::JSON, '$.results') AS BIGINT)) t(p)),
q_item_rej AS (
  SELECT seq, pos, key,
         CASE WHEN json_type(item) = 'OBJECT' AND {_TRUTHY_ERROR_SQL} THEN 'item' ELSE 'validate' END AS stage,
         CASE WHEN json_type(item) = 'OBJECT' AND {_TRUTHY_ERROR_SQL} THEN 'item error flag set'
              ELSE {item_reason} END AS reason
  FROM q_items),
sr AS (SELECT DISTINCT ON (seq) * FROM symbol_lists),
s_resp AS (SELECT seq, {_response_reason_sql('stocks', True)} AS reason FROM sr),
s_elems AS (
  SELECT seq, CAST(p AS INTEGER) AS pos, json_extract(body::JSON, '$.stocks[' || p || ']') AS e
  FROM (SELECT s.seq, r.body FROM s_resp s JOIN sr r USING (seq) WHERE s.reason IS NULL),
       range(CAST(json_array_length(body::JSON, '$.stocks') AS BIGINT)) t(p)),
s_rej AS (
  SELECT seq, pos, CASE WHEN json_type(e) = 'NULL' THEN 'element is null'
                        WHEN json_type(e) <> 'VARCHAR' THEN 'element is not text'
                        WHEN length(json_extract_string(e, '$')) > 10 THEN 'symbol longer than 10' END AS reason
  FROM s_elems
  WHERE NOT coalesce(json_type(e) = 'VARCHAR' AND suffix(json_extract_string(e, '$'), 'F'), false)),
cr AS (SELECT DISTINCT ON (seq) * FROM company_info WHERE run_date = (SELECT max(run_date) FROM company_info)),
c_resp AS (SELECT seq, ticker AS key, {_response_reason_sql(None, False)} AS reason FROM cr),
c_docs AS (SELECT c.seq, c.key, r.body::JSON AS j FROM c_resp c JOIN cr r USING (seq) WHERE c.reason IS NULL),
c_rej AS (SELECT seq, key, coalesce(CASE WHEN length(key) > 10 THEN 'ticker longer than 10' END,
                                    {", ".join(doc_fields)}) AS reason
          FROM c_docs WHERE {present}),
dr AS (SELECT DISTINCT ON (seq) * FROM dividend_series),
d_resp AS (SELECT seq, ticker AS key, CASE WHEN error IS NOT NULL THEN 'transport error'
                                          WHEN paid_at IS NULL OR amounts IS NULL THEN 'series missing' END AS reason
           FROM dr),
d_pay AS (SELECT seq, ticker AS key, CAST(i - 1 AS INTEGER) AS pos,
                 CASE WHEN length(ticker) > 10 THEN 'ticker longer than 10'
                      WHEN paid_at[i] IS NULL THEN 'missing payment time'
                      WHEN NOT isfinite(amounts[i]) THEN 'amount is not finite' END AS reason
          FROM dr, range(1, least(len(paid_at), len(amounts)) + 1) q(i)
          WHERE error IS NULL AND paid_at IS NOT NULL AND amounts IS NOT NULL)
SELECT 'symbol_lists' AS source, seq, CAST(NULL AS INTEGER) AS pos, 'response' AS stage,
       CAST(NULL AS VARCHAR) AS key, reason FROM s_resp WHERE reason IS NOT NULL
UNION ALL SELECT 'symbol_lists', seq, pos, 'validate', NULL, reason FROM s_rej WHERE reason IS NOT NULL
UNION ALL SELECT 'quote_responses', seq, NULL, 'response', key, reason FROM q_resp WHERE reason IS NOT NULL
UNION ALL SELECT 'quote_responses', seq, pos, stage, key, reason FROM q_item_rej WHERE reason IS NOT NULL
UNION ALL SELECT 'company_info', seq, NULL, 'response', key, reason FROM c_resp WHERE reason IS NOT NULL
UNION ALL SELECT 'company_info', seq, NULL, 'validate', key, reason FROM c_rej WHERE reason IS NOT NULL
UNION ALL SELECT 'dividend_series', seq, NULL, 'response', key, reason FROM d_resp WHERE reason IS NOT NULL
UNION ALL SELECT 'dividend_series', seq, pos, 'validate', key, reason FROM d_pay WHERE reason IS NOT NULL
"""


INGEST_REJECTS_SQL = _ingest_rejects_sql()
