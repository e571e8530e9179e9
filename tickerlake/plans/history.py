"""What refreshes overwrite or never deliver: indicator history, revised dividends, quotes with unknown fields.

Each distinct ``run_date`` of a response store is a refresh run. Windows here hold a ticker's runs, or a payment's: as
many rows as there are runs, however large the store is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions import local_date_text, match_key, parse_date
from tickerlake.operators.loading import first_wins, max_value, number_rows
from tickerlake.plans import payloads
from tickerlake.plans.ingest import (
    StagingStore, company_docs_cte, indicator_values_sql, key_sql, load_table, new_quotes, quote_appended_cte,
    quote_checks_sql, quote_values_sql,
)
from tickerlake.plans.staging import INDICATOR_COLUMNS
from tickerlake.session import cut_lineage, load, new_workspace
from tickerlake.sources.tables import LOAD, CatalogTable, write_once


def indicator_history(info: DataFrame) -> DataFrame:
    """One row per ticker and period in which its eleven indicators stayed the same.

    ``valid_from`` is the period's first run, ``valid_to`` the run that ended it, by other values or by leaving the
    ticker out; NULL if none did. The rows valid on a day are the indicator table as it was then."""
    documents = payloads.indicator_documents(info)[0].withColumn("__k", match_key("ticker"))
    tables = first_wins(documents, ["run_date", "__k"], ["seq"])
    by_run = Window.orderBy("run_date")  # one row per run: bounded by the calendar
    runs = info.select("run_date").distinct().withColumns({
        "number": F.row_number().over(by_run), "next_run": F.lead("run_date").over(by_run)})
    own = Window.partitionBy("__k").orderBy("number")
    values = F.struct(*INDICATOR_COLUMNS)
    same = (F.lag("number").over(own) == F.col("number") - 1) & F.lag(values).over(own).eqNullSafe(values)
    periods = tables.join(runs, "run_date").withColumn("begins", (~F.coalesce(same, F.lit(False))).cast("int"))
    periods = periods.withColumn("period", F.sum("begins").over(own))
    rows = periods.groupBy("__k", "period").agg(
        F.min_by(F.struct("ticker", "run_date", *INDICATOR_COLUMNS), "number").alias("first"),
        F.max_by("next_run", "number").alias("valid_to"))
    return rows.select(F.col("first.ticker").alias("symbol"), F.col("first.run_date").alias("valid_from"), "valid_to",
                       *[F.col(f"first.{c}").alias(c) for c in INDICATOR_COLUMNS])


def run_payments(*stores: DataFrame) -> DataFrame:
    """The payments each refresh run reports, one per ticker and date, the first arrival winning.

    ``stores`` are parts of one store, in order of arrival. Columns: run_date, symbol, paymentDate, amount and ``__k``,
    the ticker as it is compared."""
    parts = [payloads.dividend_payments(series)[0].withColumn("part", F.lit(k)) for k, series in enumerate(stores)]
    payments = parts[0]
    for part in parts[1:]:
        payments = payments.unionByName(part)
    keyed = payments.withColumn("__k", match_key("symbol"))
    return first_wins(keyed, ["run_date", "__k", "paymentDate"], ["part", "seq", "pos"]).drop("part", "seq", "pos")


def dividend_consistency(*stores: DataFrame) -> DataFrame:
    """Payments whose amount differs from that in the latest earlier run that reports the same ticker and date."""
    own = Window.partitionBy("__k", "paymentDate").orderBy("run_date")
    compared = run_payments(*stores).withColumns({
        "previous_run": F.lag("run_date").over(own), "previous_amount": F.lag("amount").over(own)})
    return compared.where(F.col("previous_run").isNotNull() & ~F.col("amount").eqNullSafe(F.col("previous_amount"))).select(
        "symbol", "paymentDate", "run_date", "amount", "previous_run", "previous_amount")


def dividend_changes(staged: DataFrame, *stores: DataFrame) -> DataFrame:
    """What has to change in the staged dividends for them to say what the provider says now.

    A ticker's latest run with any payment counts. Amounts that differ are ``revised``, payments without a staged row
    ``added``, with new ids, and staged ones dated before the run that it no longer reports ``withdrawn``. A payment
    reported with an unusable amount isn't withdrawn. Staged rows without a readable date never change.
    Columns: id, symbol, paymentDate, change, old_amount, new_amount."""
    newest = F.max("run_date").over(Window.partitionBy("__k"))
    payments = run_payments(*stores).withColumn("newest", newest).where("run_date = newest")
    payments = cut_lineage(payments.select("__k", "run_date", "paymentDate", F.struct("symbol", "amount").alias("paid")))
    runs = payments.select("__k", "run_date").distinct()
    facts = payments.select("__k", "paymentDate", "paid")
    for series in stores:
        dates = series.select(match_key("ticker").alias("__k"), "run_date", F.explode("paid_at").alias("at"))
        reported = dates.join(runs, ["__k", "run_date"], "left_semi").where("at is not null")
        facts = facts.unionByName(reported.select("__k", local_date_text("at").alias("paymentDate")), allowMissingColumns=True)
    facts = facts.groupBy("__k", "paymentDate").agg(F.max("paid").alias("paid"), F.lit(True).alias("reported"))

    rows = staged.where(parse_date("paymentDate").isNotNull()).select(
        match_key("symbol").alias("__k"), "paymentDate", "id", "symbol", F.col("amount").alias("old_amount"))
    joined = rows.join(facts, ["__k", "paymentDate"], "full").join(runs, "__k", "left")
    change = (F.when(F.col("id").isNull() & F.col("paid").isNotNull(), "added")
              .when(F.col("paid").isNotNull() & ~F.col("old_amount").eqNullSafe(F.col("paid.amount")), "revised")
              .when(F.col("reported").isNull() & (parse_date("paymentDate") < F.col("run_date")), "withdrawn"))
    changes = cut_lineage(joined.withColumn("change", change).where("change is not null").select(
        "id", F.coalesce("symbol", "paid.symbol").alias("symbol"), "paymentDate", "change", "old_amount",
        F.col("paid.amount").alias("new_amount")))
    added = number_rows(changes.where("change = 'added'").drop("id"), ["symbol", "paymentDate"], "id", max_value(staged, "id"))
    return changes.where("change <> 'added'").unionByName(added)


def apply_dividend_changes(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """The staged dividends after ``changes``; rows that stay keep their id."""
    old = changes.where("change <> 'added'").select("id", "change", "new_amount")
    kept = staged.join(old, "id", "left").where("change is null or change <> 'withdrawn'")
    kept = kept.withColumn("amount", F.when(F.col("change").isNotNull(), F.col("new_amount")).otherwise(F.col("amount")))
    added = changes.where("change = 'added'").withColumn("amount", F.col("new_amount"))
    return kept.select(*staged.columns).unionByName(added.select(*staged.columns))


def correct_dividends(table: CatalogTable, log: str, staged: DataFrame, stores: list[DataFrame], name: str) -> DataFrame:
    """Replace ``table`` by the corrected dividends and return the changes, kept in the folder ``<log>/<name>``.

    The changes are written first and the table is made from them, so a run that was stopped ends the same way when it is
    started again under its ``name``."""
    spark, path = staged.sparkSession, f"{log}/{name}"
    write_once(dividend_changes(staged, *stores), path)
    changes = spark.read.parquet(path)
    if table.version() != name:
        table.replace(apply_dividend_changes(staged, changes), name)
    return changes


def recover_quotes(store: StagingStore, responses: DataFrame, load_name: str) -> DataFrame:
    """Append quote items that were rejected for fields the provider has added, without those fields.

    To be used on a staging table into which ``responses`` have been loaded strictly. Returns the appended rows."""
    if not store.has("stock_quotes", load_name):
        step = new_quotes(responses, store.read("stock_quotes"), on_unknown="recover")
        store.add("stock_quotes", step.rows, load_name)
        step.release()
    return store.loads("stock_quotes").where(F.col(LOAD) == load_name).drop(LOAD)


# -- runners over the tables in ``folder`` --------------------------------------------------
def run_indicator_history(spark: SparkSession, folder: str) -> DataFrame:
    return indicator_history(load(spark, folder, "company_info"))


def run_dividend_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return dividend_consistency(load(spark, folder, "dividend_series"), load(spark, folder, "dividend_refreshes"))


def run_dividend_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the staged dividends by both parts of the response store and return the log of changes."""
    root = new_workspace(spark, "dividend_corrections")
    stores = [load(spark, folder, "dividend_series"), load(spark, folder, "dividend_refreshes")]
    changes = correct_dividends(CatalogTable(spark, "staging.stock_dividends", f"{root}/stock_dividends"), f"{root}/changes",
                                load(spark, folder, "stock_dividends"), stores, uuid.uuid4().hex[:8])
    return changes.drop("id")


def run_quote_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Load the quote responses strictly, then recover what only new fields kept out."""
    store = StagingStore(spark, new_workspace(spark, "quote_recovery") + "/staging", folder)
    run = uuid.uuid4().hex[:8]
    load_table(store, "stock_quotes", lambda: load(spark, folder, "quote_responses"), f"strict-{run}")
    return recover_quotes(store, load(spark, folder, "quote_responses"), f"recovered-{run}")


# -- reference SQL (DuckDB) -----------------------------------------------------------------
_SAME = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in INDICATOR_COLUMNS)
INDICATOR_HISTORY_SQL = f"""
WITH {company_docs_cte(latest_only=False)},
t AS (SELECT {key_sql('ticker')} AS k, ticker AS symbol, run_date, {indicator_values_sql()} FROM cdoc WHERE doc_valid
      QUALIFY row_number() OVER (PARTITION BY run_date, {key_sql('ticker')} ORDER BY seq) = 1),
runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS before FROM (SELECT DISTINCT run_date FROM company_info))
SELECT symbol, a.run_date AS valid_from, (
         SELECT min(r.run_date) FROM runs r WHERE r.run_date > a.run_date
           AND NOT EXISTS (SELECT 1 FROM t b WHERE b.k = a.k AND b.run_date = r.run_date AND {_SAME})) AS valid_to,
       {", ".join(INDICATOR_COLUMNS)}
FROM t a JOIN runs USING (run_date)
WHERE NOT EXISTS (SELECT 1 FROM t b WHERE b.k = a.k AND b.run_date = before AND {_SAME})
"""

_RUN_PAYMENTS = f"""s AS (SELECT DISTINCT ON (seq) 0 AS part, * FROM dividend_series
           UNION ALL SELECT DISTINCT ON (seq) 1 AS part, * FROM dividend_refreshes),
r AS (SELECT * FROM s WHERE error IS NULL AND paid_at IS NOT NULL AND amounts IS NOT NULL),
p AS (SELECT part, seq, i, run_date, ticker AS symbol, {key_sql('ticker')} AS k, amounts[i] AS amount,
             strftime(timezone('America/Sao_Paulo', paid_at[i]), '%Y-%m-%d') AS paymentDate
      FROM r, range(1, least(len(paid_at), len(amounts)) + 1) q(i)
      WHERE length(ticker) <= 10 AND paid_at[i] IS NOT NULL AND (amounts[i] IS NULL OR isfinite(amounts[i]))
      QUALIFY row_number() OVER (PARTITION BY run_date, k, paymentDate ORDER BY part, seq, i) = 1)"""

DIVIDEND_CONSISTENCY_SQL = f"""
WITH {_RUN_PAYMENTS}
SELECT a.symbol, a.paymentDate, a.run_date, a.amount, b.run_date AS previous_run, b.amount AS previous_amount
FROM p a JOIN p b ON b.k = a.k AND b.paymentDate = a.paymentDate AND b.run_date = (
  SELECT max(c.run_date) FROM p c WHERE c.k = a.k AND c.paymentDate = a.paymentDate AND c.run_date < a.run_date)
WHERE a.amount IS DISTINCT FROM b.amount
"""

DIVIDEND_CORRECTIONS_SQL = f"""
WITH {_RUN_PAYMENTS},
runs AS (SELECT k, max(run_date) AS run_date FROM p GROUP BY k),
c AS (SELECT p.* FROM p JOIN runs USING (k, run_date)),
reported AS (SELECT {key_sql('ticker')} AS k, run_date, strftime(timezone('America/Sao_Paulo', unnest(paid_at)), '%Y-%m-%d') AS d FROM s),
t AS (SELECT *, {key_sql('symbol')} AS k, TRY_CAST(paymentDate AS DATE) AS day FROM stock_dividends
      WHERE regexp_full_match(paymentDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(paymentDate AS DATE) IS NOT NULL)
SELECT t.symbol, t.paymentDate, 'revised' AS change, t.amount AS old_amount, c.amount AS new_amount
FROM t JOIN c ON c.k = t.k AND c.paymentDate = t.paymentDate WHERE c.amount IS DISTINCT FROM t.amount
UNION ALL
SELECT symbol, paymentDate, 'added', NULL, amount FROM c
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.k = c.k AND t.paymentDate = c.paymentDate)
UNION ALL
SELECT symbol, paymentDate, 'withdrawn', amount, NULL FROM t JOIN runs USING (k)
WHERE day < runs.run_date
  AND NOT EXISTS (SELECT 1 FROM reported r WHERE r.k = t.k AND r.run_date = runs.run_date AND r.d = t.paymentDate)
"""

QUOTE_RECOVERY_SQL = f"""
WITH {quote_appended_cte()},
staged AS (SELECT k, t FROM stored UNION ALL
           SELECT {key_sql('symbol')}, regularMarketTime FROM appended WHERE regularMarketTime IS NOT NULL),
rest AS (SELECT seq, pos, {quote_values_sql()} FROM items
         WHERE NOT failed AND NOT is_valid AND {quote_checks_sql(unknown_keys=True)}),
recovered AS (
  SELECT * FROM rest
  WHERE regularMarketTime IS NULL OR NOT EXISTS (
    SELECT 1 FROM staged s WHERE s.k = {key_sql('rest.symbol')} AND s.t = rest.regularMarketTime)
  QUALIFY regularMarketTime IS NULL
       OR row_number() OVER (PARTITION BY {key_sql('symbol')}, regularMarketTime ORDER BY seq, pos) = 1)
SELECT seq, pos, (SELECT max(id) FROM stock_quotes) + (SELECT count(*) FROM appended) + row_number() OVER (ORDER BY seq, pos) AS id,
       * EXCLUDE (seq, pos)
FROM recovered
"""
