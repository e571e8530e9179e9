"""A live extraction: request, store, load.

Requests are made in two phases, since the listings say what else to ask for. First the
listing pages are requested, stored and loaded into the symbol table. Then quotes, company documents and
dividends are requested for every staged symbol. All answers, transport errors included, are stored
before any of them is loaded, so a run that stops can go on without asking again, and a
faulty load can be repeated from what was received.

A provider is a function ``(store name, requests)``. ``requests`` has the columns ``seq`` and ``key``; the result has
them too, and the columns of that store that hold an answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import add_suffix, percent_encode
from tickerlake.operators.loading import max_value, number_rows
from tickerlake.plans.ingest import REJECTS, SOURCE_OF, StagingStore, load_table
from tickerlake.sources import fs, http
from tickerlake.sources.tables import LOAD, load_path, read_loads, write_once

Provider = Callable[[str, DataFrame], DataFrame]

#: For each response store the column that holds the request's key, and those that hold the answer.
ANSWERS = {
    "symbol_lists": ("page", "fetched_at", "status", "body", "error"),
    "quote_responses": ("request_symbol", "fetched_at", "status", "body", "error"),
    "company_info": ("ticker", "fetched_at", "body", "error"),
    "dividend_series": ("ticker", "fetched_at", "paid_at", "amounts", "error"),
}
_KEYS = {"quote_responses": "symbol", "company_info": "ticker", "dividend_series": "ticker"}


def http_provider(endpoints: Mapping[str, str], transport: http.Transport, concurrency: int = 8) -> Provider:
    """A provider that asks ``endpoint + key`` for each request, several at a time.

    Dividends are expected as ``{"dates": [...], "amounts": [...]}`` with ISO-8601 instants. A company or dividend
    answer with a status other than 200 counts as an error, as those stores keep no status."""
    def ask(source: str, requests: DataFrame) -> DataFrame:
        url = F.concat(F.lit(endpoints[source]), percent_encode("key"))
        answers = http.request(requests, url, transport, concurrency)
        if "status" in ANSWERS[source]:
            return answers
        refused = F.when(F.col("status") != 200, F.concat(F.lit("status "), "status"))
        answers = answers.withColumn("error", F.coalesce("error", refused))
        if source == "company_info":
            return answers.withColumn("body", F.when(F.col("error").isNull(), F.col("body")))
        series = F.from_json("body", "dates array<string>, amounts array<double>")
        answers = answers.withColumn("series", F.when(F.col("error").isNull(), series))
        return answers.withColumns({
            "paid_at": F.transform("series.dates", lambda day: F.try_to_timestamp(day)), "amounts": F.col("series.amounts")})

    return ask


class Extraction:
    """One extraction run: its requests, the stored answers and what became of them.

    ``history`` holds the responses stored so far; the run continues their ``seq``. Its own lie under ``root``. A run
    started again with the same ``run_id`` uses the answers it has."""

    def __init__(self, store: StagingStore, root: str, history: Mapping[str, DataFrame], provider: Provider,
                 run_id: str, run_date: dt.date):
        self.store = store
        self.root = root.rstrip("/")
        self.history = history
        self.provider = provider
        self.run_id = run_id
        self.run_date = run_date

    def responses(self, source: str) -> DataFrame:
        """The answers that this run has stored."""
        stored = read_loads(self.store.spark, f"{self.root}/{source}", self.history[source].schema)
        return stored.where(F.col(LOAD) == self.run_id).drop(LOAD)

    def fetch(self, source: str, keys: DataFrame, order: str) -> None:
        """Request every ``key`` and store the answers, with ``seq`` in the order of the column ``order``."""
        path = load_path(f"{self.root}/{source}", self.run_id)
        if fs.exists(self.store.spark, path):
            return
        before = self.history[source]
        requests = number_rows(keys.select("key", order), [order], "seq", max_value(before, "seq")).select("seq", "key")
        key, *answer = ANSWERS[source]
        answers = self.provider(source, requests).select(
            "seq", F.col("key").cast(before.schema[key].dataType).alias(key), F.lit(self.run_date).alias("run_date"),
            *[F.col(c).cast(before.schema[c].dataType).alias(c) for c in answer])
        write_once(answers, path)

    def load(self, table: str) -> None:
        load_table(self.store, table, lambda: self.responses(SOURCE_OF[table]), self.run_id)

    def run(self, pages: DataFrame) -> DataFrame:
        """Fetch and load everything; ``pages`` lists the listing pages in its column ``page``. The report: see ``report``."""
        self.store.ensure_tables()
        self.fetch("symbol_lists", pages.select("page", F.col("page").cast("string").alias("key")).distinct(), "page")
        self.load("stock")
        symbols = self.store.read("stock").select("id", "symbol", add_suffix("symbol").alias("ticker"))
        for source, key in _KEYS.items():
            self.fetch(source, symbols.select("id", F.col(key).alias("key")), "id")
        for table in ("stock_quotes", "stock_indicators", "stock_dividends"):
            self.load(table)
        return self.report()

    def report(self) -> DataFrame:
        """A row for each request: source, seq, key, whether its response was rejected as a whole, and the number of
        staging rows that came from it."""
        rejects = self.store.loads(REJECTS).where(F.col(LOAD).startswith(f"{self.run_id}-") & (F.col("stage") == "response"))
        out = None
        for table, source in SOURCE_OF.items():
            rows = self.store.indicators.read() if table == "stock_indicators" else self.store.loads(table).where(
                F.col(LOAD) == self.run_id)
            failed = rejects.where(F.col("source") == source).select("seq", F.lit(True).alias("failed")).distinct()
            written = rows.groupBy("seq").agg(F.count(F.lit(1)).alias("written"))
            part = self.responses(source).join(failed, "seq", "left").join(written, "seq", "left").select(
                F.lit(source).alias("source"), "seq", F.col(ANSWERS[source][0]).cast("string").alias("key"),
                F.coalesce("failed", F.lit(False)).alias("failed"), F.coalesce("written", F.lit(0)).alias("written"))
            out = part if out is None else out.unionByName(part)
        return out
