"""Price alerts while quotes stream in: a symbol's price has moved by five percent since its last alert.

A symbol's quotes are taken in order of arrival, and each depends on the base price that those before it have left. That is
one step after another within a symbol, and symbols are independent. What a symbol leaves to the next micro-batch is one
row, its latest time and base price, which goes before the next batch's quotes like a quote of its own. So it makes no
difference where a batch ends.

A batch's alerts are written first, as a load named after the batch, then the bases, as a version with the same name. A batch
that is replayed after a stop begins from the bases of the batch before it, or finds its own and does nothing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerlake.functions import match_key, parse_instant
from tickerlake.plans import payloads
from tickerlake.session import cut_lineage
from tickerlake.sources.tables import LOAD, CatalogTable, load_path, read_loads, write_once
from tickerlake.streaming.ingest import batch_name, consume

THRESHOLD = 0.05

#: An alert, or with ``seq`` NULL what a symbol leaves to the next batch: its latest time, and its base as ``price``.
_STEPS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("symbol", T.StringType()),
    T.StructField("time", T.TimestampType()), T.StructField("price", T.DoubleType()),
    T.StructField("base_price", T.DoubleType()), T.StructField("change", T.DoubleType()),
])


def priced_quotes(responses: DataFrame) -> DataFrame:
    """Valid quote items with a readable time and a price above 0: seq, pos, symbol, time, price."""
    items = payloads.quote_candidates(responses)[0]
    priced = items.select("seq", "pos", "symbol", parse_instant("regularMarketTime").alias("time"),
                          F.col("regularMarketPrice").alias("price"))
    return priced.where("time is not null and price > 0")


def price_steps(quotes: DataFrame, bases: DataFrame | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """The alerts that ``quotes`` give after ``bases``, and each symbol's new base in a row without ``seq``.

    Quotes not later than all before them are passed over; Spark does that before Python follows the base price."""
    if bases is not None:
        quotes = bases.unionByName(quotes)
    so_far = Window.partitionBy(match_key("symbol")).orderBy(F.asc_nulls_first("seq"), "pos").rowsBetween(
        Window.unboundedPreceding, -1)
    latest = F.max("time").over(so_far)
    taken = quotes.withColumn("latest", latest).where("latest is null or time > latest").drop("latest")

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["seq", "pos"], na_position="first", ignore_index=True)
        base, alerts = rows["price"][0], []
        for i, price in enumerate(rows["price"].tolist()):
            change = (price - base) / base
            if change >= threshold or change <= -threshold:
                alerts.append((i, base, change))
                base = price
        out = rows.iloc[[i for i, _, _ in alerts]].assign(
            base_price=[b for _, b, _ in alerts], change=[c for _, _, c in alerts])
        left = rows.iloc[[-1]].assign(seq=None, pos=None, price=base, base_price=None, change=None)
        return pd.DataFrame([*out.itertuples(index=False), *left.itertuples(index=False)], columns=_STEPS.names)

    return taken.groupBy(match_key("symbol")).applyInPandas(follow, _STEPS)


class PriceAlerts:
    """``foreachBatch`` handler appending each micro-batch's alerts to the folder ``alerts``; ``bases`` holds the state."""

    def __init__(self, spark: SparkSession, alerts: str, bases: CatalogTable):
        self.spark = spark
        self.alerts = alerts
        self.bases = bases

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        batch = consume(batch)
        try:
            if self.bases.version() == name:
                return
            steps = cut_lineage(price_steps(priced_quotes(batch), self.bases.read() if self.bases.exists() else None))
            write_once(steps.where("seq is not null"), load_path(self.alerts, name))
            self.bases.replace(steps.where("seq is null").select("seq", "pos", "symbol", "time", "price"), name)
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        """All alerts so far."""
        return read_loads(self.spark, self.alerts, _STEPS).drop(LOAD)


def start_price_alerts(stream: DataFrame, alerts: PriceAlerts, checkpoint: str) -> StreamingQuery:
    """Follow ``stream``, whose files arrive in order of ``seq``; copies of a ``seq`` count once."""
    return (stream.dropDuplicates(["seq"]).writeStream.foreachBatch(alerts)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
