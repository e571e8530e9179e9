"""Exact de-duplication of texts against a state that never forgets.

Documents arrive on a stream as digests of their normalised texts. The keyed
state, on disk in RocksDB and without expiry, holds for each digest the number of
copies, the id of the best document so far and the file its text lies in. A second
arrival of a digest is a hit; the full texts of hits are compared afterwards, so
that two texts with one digest are not taken for copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import stored, working_folder
from tickerlake.session import load

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: State on disk; its many small stores don't reserve space ahead.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: str) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def track(arrivals: DataFrame, state: str) -> DataFrame:
    """Take in all that has arrived on a stream and return the state.

    ``arrivals`` is a streaming table of digest, doc_id, points and locator. The state in the
    folder ``state`` is continued if there is one. Returned: digest, group_size and
    ``best``, the document with the most code points, then the smallest id.
    """
    spark = arrivals.sparkSession
    best = F.struct("points", (-F.col("doc_id")).alias("minus_id"), "locator")
    groups = arrivals.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.max(best).alias("best"))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        groups.writeStream.format("noop").outputMode("update").trigger(availableNow=True).option(
            "checkpointLocation", state).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    held = spark.read.format("statestore").load(state)
    return held.select("key.digest", F.col("value.count").alias("group_size"), F.col("value.max").alias("best"))


def find_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256,
    state: str | None = None,
) -> DataFrame:
    """A row for each row of ``docs``: doc_id, keep_id, group_size, kept and digest.

    Texts are equal when they are without white space; null counts as empty. Of equal texts
    the one with the most code points stays, then the smallest doc_id, one without a
    doc_id last. Rows that repeat the doc_id which stays are kept with it. ``doc_id``
    must be an integer column. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    arrived = stored(docs.select(
        F.col(doc_id).alias("doc_id"), digest(normalised(text)).alias("digest"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("points"), F.input_file_name().alias("locator")), "arrivals")
    stream = spark.readStream.schema(arrived.schema).parquet(arrived.inputFiles()[0].rpartition("/")[0])
    groups = stored(track(stream, state or f"{working_folder(spark, 'copies')}/state"), "groups")
    copies = arrived.join(groups, "digest").select(
        "doc_id", "digest", "group_size", (-F.col("best.minus_id")).alias("keep_id"))
    hits = copies.where("group_size > 1").select(F.col("doc_id").alias("hit"), F.col("digest").alias("hit_digest"))
    contents = docs.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("content")).join(
        hits.distinct(), F.expr("doc_id <=> hit")).where(digest(F.col("content")) == F.col("hit_digest"))
    differing = stored(contents.groupBy("hit_digest").agg(
        F.min("content").alias("least"), F.max("content").alias("most")).where("least <> most")
        .select(F.col("hit_digest").alias("digest")), "differing")
    if not differing.isEmpty():  # different texts with one digest: group these by the texts themselves
        copies = copies.join(differing, "digest", "left_anti").unionByName(_by_content(docs, differing, doc_id, text, digest))
    return copies.select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "digest")


def _by_content(docs: DataFrame, digests: DataFrame, doc_id: str, text: str, digest: Callable) -> DataFrame:
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), normalised(text).alias("content"), digest(normalised(text)).alias("digest"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("points")).join(digests, "digest")
    groups = rows.groupBy("content").agg(F.count(F.lit(1)).alias("group_size"), F.max(
        F.struct("points", (-F.col("doc_id")).alias("minus_id"))).alias("best"))
    return rows.join(groups, "content").select(
        "doc_id", "digest", "group_size", (-F.col("best.minus_id")).alias("keep_id"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the copies that ``find_copies`` doesn't keep; rows without a doc_id stay."""
    dropped = find_copies(docs, doc_id, text).where("not kept").select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, F.col(doc_id) == F.col("__dropped"), "left_anti")


def run_find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of one another but for white space, and which of them stays."""
    return find_copies(load(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")
