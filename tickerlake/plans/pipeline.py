"""The layer build: four bronze, three silver and four gold tables.

``medallion_run`` builds the eleven tables in dependency order on one
session. A table that fails is reported ``failed``; tables depending on it
are ``skipped`` and keep their old contents; the rest still run. Every table
is replaced whole (readers never see a partial table). Its version is
named after the run. A run started again with the same id
after a stop builds only what is missing and reports the same rows as one
clean run; a new id builds everything anew.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerlake.plans import ingest, layers
from tickerlake.plans.ingest import RESPONSE_STORES, StagingStore, run_extraction
from tickerlake.plans.staging import STAGING_TABLES
from tickerlake.session import load, new_workspace
from tickerlake.sources.files import csv_scan, csv_sink, parquet_scan, parquet_sink
from tickerlake.sources.tables import CatalogTable

log = logging.getLogger(__name__)

STAGING = ("stock", "stock_quotes", "stock_indicators", "stock_dividends")
REPORT_SCHEMA = "layer string, table_name string, status string, row_count bigint"


@dataclass(frozen=True)
class LayerTable:
    layer: str
    name: str
    inputs: tuple[str, ...]  # "staging/x" or "<layer>/<table>"
    build: Callable[..., DataFrame]


def _bronze(name: str) -> LayerTable:
    return LayerTable("bronze", name, (f"staging/{name}",), lambda s: layers.bronze(name, s))


# The eleven tables in build order, with the tables each one reads.
LAYER_TABLES: tuple[LayerTable, ...] = (
    _bronze("stock"),
    _bronze("stock_quotes"),
    _bronze("stock_indicators"),
    _bronze("stock_dividends"),
    LayerTable("silver", "stocks_quotes", ("bronze/stock", "bronze/stock_quotes"), layers.silver_quotes),
    LayerTable("silver", "stock_indicators", ("bronze/stock_indicators",), layers.silver_with_suffixless),
    LayerTable("silver", "stock_dividends", ("bronze/stock_dividends",), layers.silver_dividends),
    LayerTable("gold", "stock", ("bronze/stock", "bronze/stock_quotes"), layers.gold_stock),
    LayerTable("gold", "stock_quotes", ("bronze/stock_quotes",), layers.gold_quotes),
    LayerTable("gold", "stock_indicators", ("silver/stock_indicators",), layers.gold_indicators),
    LayerTable("gold", "stock_dividends", ("silver/stock_dividends",), layers.gold_dividends),
)


class Lakehouse:
    """Layer tables under ``root``, known in the catalog as ``bronze.*``, ``silver.*`` and ``gold.*``.

    ``table_format`` is any format that Spark can write and its catalog can name, such as ``parquet``, ``orc`` or
    ``delta``. ``prefix`` goes before the database names, for a second lake in the same catalog."""

    def __init__(self, spark: SparkSession, root: str, table_format: str = "parquet", prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.format = table_format
        self.prefix = prefix

    def table(self, layer: str, name: str) -> CatalogTable:
        return CatalogTable(self.spark, f"{self.prefix}{layer}.{name}", f"{self.root}/{layer}/{name}", self.format)


def _build_one(
    lake: Lakehouse, staging: dict[str, DataFrame], t: LayerTable, run_id: str
) -> tuple[str, int | None]:
    """Build one layer table, unless this run has built it before it was stopped."""
    key = f"{t.layer}/{t.name}"
    try:
        target = lake.table(t.layer, t.name)
        if target.version() == run_id:
            return "ok", target.read().count()
        inputs = [staging[name] if layer == "staging" else lake.table(layer, name).read()
                  for layer, name in (d.split("/") for d in t.inputs)]
        return "ok", target.replace(t.build(*inputs), run_id).count()
    except Exception:
        log.exception("building %s failed; its dependants are skipped", key)
        return "failed", None


def medallion_run(
    lake: Lakehouse,
    staging: dict[str, DataFrame],
    tables: tuple[str, ...] | None = None,
    parallelism: int = 4,
    run_id: str | None = None,
) -> DataFrame:
    """Build the layer tables (all, or those named ``layer/table``) and
    return the report: layer, table_name, status, row_count.

    To go on with a run that was stopped, pass the same ``run_id`` again.

    Tables whose inputs are ready are built concurrently (up to
    ``parallelism`` Spark jobs at a time), wave by wave along the
    dependencies; a table whose input is missing, failed or was skipped is skipped."""
    run_id = run_id or uuid.uuid4().hex
    wanted = [t for t in LAYER_TABLES if tables is None or f"{t.layer}/{t.name}" in tables]
    status: dict[str, tuple[str, int | None]] = {}
    pending = list(wanted)

    def dep_state(d: str) -> str:
        if d.startswith("staging/"):
            return "ok" if d.removeprefix("staging/") in staging else "missing"
        if d in status:
            return status[d][0]
        if any(f"{t.layer}/{t.name}" == d for t in pending):
            return "pending"
        return "ok" if lake.table(*d.split("/")).exists() else "missing"

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        while pending:
            wave, blocked = [], []
            for t in pending:
                deps = [dep_state(d) for d in t.inputs]
                if any(s in ("failed", "skipped", "missing") for s in deps):
                    status[f"{t.layer}/{t.name}"] = ("skipped", None)
                elif any(s == "pending" for s in deps):
                    blocked.append(t)
                else:
                    wave.append(t)
            if not wave and blocked == pending:
                break
            futures = {f"{t.layer}/{t.name}": pool.submit(_build_one, lake, staging, t, run_id) for t in wave}
            for key, fut in futures.items():
                status[key] = fut.result()
            pending = blocked
    for t in pending:
        status[f"{t.layer}/{t.name}"] = ("skipped", None)
    report = [(t.layer, t.name, *status[f"{t.layer}/{t.name}"]) for t in wanted]
    return lake.spark.createDataFrame(report, REPORT_SCHEMA)


def land(spark: SparkSession, table: DataFrame, path: str) -> int:
    """Write a staging table to a new folder of landing CSV files; the number of rows."""
    csv_sink(table, path, "errorifexists")
    return table.count()


def elt_run(store: StagingStore, responses: dict[str, DataFrame], lake: Lakehouse, landing: str,
            run_id: str | None = None) -> DataFrame:
    """The whole way from stored responses to published tables: load them into staging, write each staging table
    to CSV files under ``landing``, and build the layers from those files, read with the declared types.

    What fails is reported, and only what depends on it is skipped. Returns the report: layer (``staging``,
    ``landing``, ``bronze``, ``silver`` or ``gold``), table_name, status and row_count."""
    run_id = run_id or uuid.uuid4().hex
    loaded = run_extraction(store, responses, run_id).collect()
    report = [("staging", r.table_name, r.status, r.total) for r in loaded]
    landed = {}
    for r in loaded:
        path = f"{landing.rstrip('/')}/{run_id}/{r.table_name}"
        if r.status != "ok":
            report.append(("landing", r.table_name, "skipped", None))
            continue
        try:
            report.append(("landing", r.table_name, "ok", land(store.spark, store.read(r.table_name), path)))
            landed[r.table_name] = csv_scan(store.spark, path, STAGING_TABLES[r.table_name].schema())
        except Exception:
            log.exception("writing %s to landing files failed; its dependants are skipped", r.table_name)
            report.append(("landing", r.table_name, "failed", None))
    layers_report = medallion_run(lake, landed, run_id=run_id)
    return store.spark.createDataFrame(report, REPORT_SCHEMA).unionByName(layers_report)


def bronze_load(lake: Lakehouse, staging: dict[str, DataFrame]) -> DataFrame:
    """Load the four staging tables into bronze; one row per table with
    table_name, status and row_count."""
    report = medallion_run(lake, staging, tuple(f"bronze/{n}" for n in STAGING))
    return report.select("table_name", "status", "row_count")


def layer_reconcile(lake: Lakehouse, staging: dict[str, DataFrame]) -> DataFrame:
    """Rows of each staged table in its bronze, silver and gold tables, and
    whether bronze holds exactly the staged ids."""
    silver_of = {"stock_quotes": "stocks_quotes", "stock_indicators": "stock_indicators",
                 "stock_dividends": "stock_dividends"}
    out = []
    for name in STAGING:
        bronze = lake.table("bronze", name)
        staged_ids = staging[name].select("id")
        bronze_ids = bronze.read().select("id")
        keys_equal = (staged_ids.exceptAll(bronze_ids).limit(1).count() == 0
                      and bronze_ids.exceptAll(staged_ids).limit(1).count() == 0)
        silver = lake.table("silver", silver_of[name]) if name in silver_of else None
        gold = lake.table("gold", name)
        out.append((
            name, staging[name].count(), bronze.read().count(),
            silver.read().count() if silver and silver.exists() else None,
            gold.read().count() if gold.exists() else None, keys_equal,
        ))
    schema = "table_name string, staged bigint, bronze bigint, silver bigint, gold bigint, keys_equal boolean"
    return lake.spark.createDataFrame(out, schema)


def export_landing(spark: SparkSession, staging: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each staging table to its own CSV folder (with header), read it
    back with the declared types and check the rows are the same multiset."""
    out = []
    for name in STAGING:
        path = f"{root.rstrip('/')}/{name}"
        df = staging[name]
        csv_sink(df, path)
        back = csv_scan(spark, path, STAGING_TABLES[name].schema())
        same = df.exceptAll(back).limit(1).count() == 0 and back.exceptAll(df).limit(1).count() == 0
        out.append((name, back.count(), same))
    return spark.createDataFrame(out, "table_name string, row_count bigint, same boolean")


def inferred_landing_types(spark: SparkSession, root: str) -> DataFrame:
    """Column types that inference gives each landing CSV table, beside the
    declared ones: shows where inferred loads would drift."""
    rows = []
    for name in STAGING:
        inferred = csv_scan(spark, f"{root.rstrip('/')}/{name}").schema
        declared = {f.name: f.dataType.simpleString() for f in STAGING_TABLES[name].schema().fields}
        for f in inferred.fields:
            rows.append((name, f.name, f.dataType.simpleString(), declared.get(f.name)))
    return spark.createDataFrame(rows, "table_name string, column_name string, inferred_type string, "
                                       "declared_type string")


def clean_tables(staging: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace the cleaned columnar copies of the symbol table (symbol only)
    and of the quote table (eight columns); returns the cleaned quotes."""
    quotes = f"{root.rstrip('/')}/stock_quotes"
    parquet_sink(staging["stock"].select("symbol"), f"{root.rstrip('/')}/stock")
    parquet_sink(staging["stock_quotes"].select(
        "symbol", "longName", "shortName", "currency", "marketCap", "regularMarketPrice", "regularMarketVolume",
        "regularMarketTime",
    ), quotes)
    return parquet_scan(staging["stock_quotes"].sparkSession, quotes)


def sql_transform(spark: SparkSession, sql_text: str, inputs: dict[str, DataFrame], target: CatalogTable) -> DataFrame:
    """Run a caller's SQL over named inputs (referenced as ``{name}``) and
    replace ``target`` with the result. Inputs are bound for this statement
    only, so nothing needs unbinding and no session name is shadowed."""
    return target.replace(spark.sql(sql_text, **inputs))


# -- runners over the staging exports in ``folder`` ------------------------------------
def _staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: load(spark, folder, name) for name in STAGING}


def run_medallion(spark: SparkSession, folder: str) -> DataFrame:
    """Build all eleven layer tables; the run report."""
    return medallion_run(Lakehouse(spark, new_workspace(spark, "medallion_run")), _staging(spark, folder))


def run_elt(spark: SparkSession, folder: str) -> DataFrame:
    """Responses to staging, landing files and layers; the published gold symbol table."""
    root = new_workspace(spark, "elt_run")
    lake = Lakehouse(spark, f"{root}/lake")
    responses = {name: load(spark, folder, name) for name in RESPONSE_STORES}
    report = elt_run(StagingStore(spark, f"{root}/staging", folder), responses, lake, f"{root}/landing")
    for row in report.collect():
        log.info("%s %s: %s, %s rows", *row)
    return lake.table("gold", "stock").read()


def run_bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_load(Lakehouse(spark, new_workspace(spark, "bronze_load")), _staging(spark, folder))


def run_layer_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lakehouse(spark, new_workspace(spark, "layer_reconcile"))
    staging = _staging(spark, folder)
    medallion_run(lake, staging).collect()
    return layer_reconcile(lake, staging)


def run_export_landing(spark: SparkSession, folder: str) -> DataFrame:
    return export_landing(spark, _staging(spark, folder), new_workspace(spark, "export_landing") + "/landing")


def run_csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    root = new_workspace(spark, "csv_scan_inferred") + "/landing"
    staging = _staging(spark, folder)
    for name in STAGING:
        csv_sink(staging[name], f"{root}/{name}")
    return inferred_landing_types(spark, root)


def run_clean_tables(spark: SparkSession, folder: str) -> DataFrame:
    return clean_tables(_staging(spark, folder), new_workspace(spark, "clean_tables") + "/clean")


# Caller SQL used by the ``sql_transform`` job: quotes per staged symbol.
QUOTES_PER_SYMBOL_SQL = """
SELECT s.symbol, count(q.id) AS quotes, max(try_to_timestamp(q.regularMarketTime)) AS last_time
FROM {stock} s LEFT JOIN {stock_quotes} q ON q.symbol = s.symbol
GROUP BY s.symbol
"""


# The same computation in DuckDB SQL, as a reference for the job's result.
QUOTES_PER_SYMBOL_REFERENCE_SQL = """
SELECT s.symbol, count(q.id) AS quotes, max(TRY_CAST(q.regularMarketTime AS TIMESTAMPTZ)) AS last_time
FROM stock s LEFT JOIN stock_quotes q ON q.symbol = s.symbol
GROUP BY s.symbol
"""


def run_sql_transform(spark: SparkSession, folder: str) -> DataFrame:
    target = CatalogTable(spark, "gold.quotes_per_symbol", new_workspace(spark, "sql_transform") + "/gold/quotes_per_symbol")
    return sql_transform(spark, QUOTES_PER_SYMBOL_SQL, _staging(spark, folder), target)


def run_parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    return parquet_scan(spark, f"{folder.rstrip('/')}/stock_dividends.parquet")


PARQUET_SCAN_SQL = "SELECT * FROM stock_dividends"
CLEAN_TABLES_SQL = """
SELECT symbol, longName, shortName, currency, marketCap, regularMarketPrice, regularMarketVolume, regularMarketTime
FROM stock_quotes
"""


def _rows(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql.strip()}))"


# Reference SQL (DuckDB): the gold symbol table over the staging tables after the responses are loaded.
ELT_RUN_SQL = layers.gold_stock_sql("all_quotes", "all_stock", f"""{ingest.quote_appended_cte()},
all_quotes AS (SELECT symbol, shortName, longName, logourl, regularMarketTime FROM stock_quotes
               UNION ALL
               SELECT symbol, shortName, longName, logourl, regularMarketTime FROM appended),
all_stock AS (SELECT symbol FROM stock UNION ALL SELECT symbol FROM ({ingest.INGEST_SYMBOLS_SQL})),""")

# Reference SQL (DuckDB): rows each layer table holds after a clean build.
MEDALLION_RUN_SQL = f"""
SELECT * FROM (VALUES
  ('bronze', 'stock', 'ok', (SELECT count(*) FROM stock)),
  ('bronze', 'stock_quotes', 'ok', (SELECT count(*) FROM stock_quotes)),
  ('bronze', 'stock_indicators', 'ok', (SELECT count(*) FROM stock_indicators)),
  ('bronze', 'stock_dividends', 'ok', (SELECT count(*) FROM stock_dividends)),
  ('silver', 'stocks_quotes', 'ok', {_rows(layers.SILVER_QUOTES_SQL)}),
  ('silver', 'stock_indicators', 'ok', (SELECT count(*) FROM stock_indicators)),
  ('silver', 'stock_dividends', 'ok', (SELECT count(*) FROM stock_dividends)),
  ('gold', 'stock', 'ok', {_rows(layers.GOLD_STOCK_SQL)}),
  ('gold', 'stock_quotes', 'ok', (SELECT count(*) FROM stock_quotes)),
  ('gold', 'stock_indicators', 'ok', (SELECT count(*) FROM stock_indicators)),
  ('gold', 'stock_dividends', 'ok', (SELECT count(*) FROM stock_dividends))
) t(layer, table_name, status, row_count)
"""

BRONZE_LOAD_SQL = """
SELECT table_name, status, row_count FROM (VALUES
  ('stock', 'ok', (SELECT count(*) FROM stock)),
  ('stock_quotes', 'ok', (SELECT count(*) FROM stock_quotes)),
  ('stock_indicators', 'ok', (SELECT count(*) FROM stock_indicators)),
  ('stock_dividends', 'ok', (SELECT count(*) FROM stock_dividends))
) t(table_name, status, row_count)
"""

LAYER_RECONCILE_SQL = f"""
SELECT * FROM (VALUES
  ('stock', (SELECT count(*) FROM stock), (SELECT count(*) FROM stock), CAST(NULL AS BIGINT),
   {_rows(layers.GOLD_STOCK_SQL)}, true),
  ('stock_quotes', (SELECT count(*) FROM stock_quotes), (SELECT count(*) FROM stock_quotes),
   {_rows(layers.SILVER_QUOTES_SQL)}, (SELECT count(*) FROM stock_quotes), true),
  ('stock_indicators', (SELECT count(*) FROM stock_indicators), (SELECT count(*) FROM stock_indicators),
   (SELECT count(*) FROM stock_indicators), (SELECT count(*) FROM stock_indicators), true),
  ('stock_dividends', (SELECT count(*) FROM stock_dividends), (SELECT count(*) FROM stock_dividends),
   (SELECT count(*) FROM stock_dividends), (SELECT count(*) FROM stock_dividends), true)
) t(table_name, staged, bronze, silver, gold, keys_equal)
"""

EXPORT_LANDING_SQL = """
SELECT * FROM (VALUES
  ('stock', (SELECT count(*) FROM stock), true),
  ('stock_quotes', (SELECT count(*) FROM stock_quotes), true),
  ('stock_indicators', (SELECT count(*) FROM stock_indicators), true),
  ('stock_dividends', (SELECT count(*) FROM stock_dividends), true)
) t(table_name, row_count, same)
"""
