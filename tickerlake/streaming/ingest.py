"""Structured Streaming jobs over the provider response stores.

Responses are read as a stream in arrival order. Copies of a ``seq`` count
once across micro-batches (streaming ``dropDuplicates`` keeps the seen
``seq`` values in the state store; use the RocksDB provider at scale). Each
micro-batch goes through ``foreachBatch`` to the same loaders as the batch
jobs, against the staging table plus all earlier batches, so batch
boundaries never change which rows are appended.

Exactly-once output after a restart: a batch's rejects and rows are loads of the staging tables,
named after the batch, and a load appears whole or not at all. A batch replayed after a stop finds
its rows there and skips them, or finds none and computes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.plans import layers, payloads
from tickerlake.plans.ingest import REJECTS, StagingStore, load_table
from tickerlake.sources.tables import LOAD, CatalogTable


def batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def consume(batch: DataFrame) -> DataFrame:
    """Persist and fully read a micro-batch. Stateful operators before the
    sink commit their state only when every partition is read, including
    when a replayed batch turns out to be written already."""
    batch = batch.persist()
    batch.count()
    return batch


class MicroBatchLoader:
    """``foreachBatch`` handler appending one staging table's new rows."""

    def __init__(self, store: StagingStore, table: str, after_batch: Callable[[DataFrame, int], None] | None = None):
        self.store = store
        self.table = table
        self.after_batch = after_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = consume(batch)
        try:
            load_table(self.store, self.table, lambda: batch, batch_name(batch_id))
            if self.after_batch is not None:
                rows = self.store.loads(self.table).where(F.col(LOAD) == batch_name(batch_id))
                self.after_batch(rows, batch_id)
        finally:
            batch.unpersist()

    def appended(self) -> DataFrame:
        """Every row the stream appended so far."""
        return self.store.loads(self.table).where(F.col(LOAD).startswith("batch-")).drop(LOAD)


class LatestQuoteView:
    """Keeps the latest-quote symbol table current after each batch.

    Only symbols that received quotes are recomputed: their stock rows and
    staged quotes (a semi-join on the touched symbols) go through the gold
    rule, and the result replaces their rows in the published view.
    """

    def __init__(self, store: StagingStore, view: CatalogTable):
        self.store = store
        self.view = view

    def _stock(self) -> DataFrame:
        return layers.bronze("stock", self.store.read("stock"))

    def _quotes(self) -> DataFrame:
        return layers.bronze("stock_quotes", self.store.read("stock_quotes"))

    def initialise(self) -> None:
        if not self.view.exists():
            self.view.replace(layers.gold_stock(self._stock(), self._quotes()))

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        touched = rows.select("symbol").distinct()
        stock = self._stock().join(touched, on="symbol", how="left_semi")
        quotes = self._quotes().join(touched, on="symbol", how="left_semi")
        fresh = layers.gold_stock(stock, quotes)
        kept = self.view.read().join(touched, on="symbol", how="left_anti")
        self.view.replace(kept.unionByName(fresh), batch_name(batch_id))

    def read(self) -> DataFrame:
        return self.view.read()


def start_loader(stream: DataFrame, loader: MicroBatchLoader, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Run ``loader`` over ``stream`` (copies of a seq dropped across batches)."""
    writer = stream.dropDuplicates(["seq"]).writeStream.foreachBatch(loader).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- reject counts and daily counts --------------------------------------------------
def _rejects_of(source: str, batch: DataFrame) -> DataFrame:
    if source == "symbol_lists":
        return payloads.listing_response_rejects(batch).unionByName(payloads.listing_candidates(batch)[1])
    if source == "quote_responses":
        return payloads.quote_candidates(batch)[1]
    if source == "company_info":
        return payloads.indicator_documents(batch)[1]
    return payloads.dividend_payments(batch)[1]


class RejectWriter:
    """``foreachBatch`` handler writing one store's rejects as they are found."""

    def __init__(self, store: StagingStore, source: str):
        self.store = store
        self.source = source

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = consume(batch)
        try:
            self.store.add(REJECTS, _rejects_of(self.source, batch), f"{batch_name(batch_id)}-{self.source}")
        finally:
            batch.unpersist()


def start_reject_stream(stream: DataFrame, store: StagingStore, source: str, checkpoint: str) -> StreamingQuery:
    return (stream.dropDuplicates(["seq"]).writeStream.foreachBatch(RejectWriter(store, source))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def reject_counts(store: StagingStore) -> DataFrame:
    return store.read(REJECTS).groupBy("source", "stage").agg(F.count(F.lit(1)).alias("rejects"))


def daily_counts_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per requested symbol and run date, distinct
    responses and items of accepted responses. No watermark: a late row is
    never dropped, so the state holds every seen seq."""
    checked = payloads.quote_response_checks(stream.dropDuplicates(["seq"]))
    return checked.groupBy("request_symbol", "run_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.when(F.col("__reason").isNull(), F.size("__arr")).otherwise(F.lit(0))).cast("long").alias("items"),
    )


class ReplaceWith:
    """``foreachBatch`` handler replacing a table with a complete result."""

    def __init__(self, table: CatalogTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = consume(batch)
        try:
            self.table.replace(batch, batch_name(batch_id))
        finally:
            batch.unpersist()


def start_daily_counts(stream: DataFrame, table: CatalogTable, checkpoint: str) -> StreamingQuery:
    return (daily_counts_stream(stream).writeStream.outputMode("complete").foreachBatch(ReplaceWith(table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def response_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files landing in ``folder``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
