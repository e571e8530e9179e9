"""Token ids in ORC files, in ascending order of documents.

ORC stores a stripe's integers run-length encoded and keeps an index of rows and a
Bloom filter of document ids for it. A reader can take single stripes in
parallel and skip those that can't hold a document it looks for.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.frames import map_rows, texts
from tickerlake.llm.tokens import shared_tokenizer, word_encoder
from tickerlake.session import load, new_workspace

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.compress": "ZSTD",
}


def write_tokens(
    docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None
) -> None:
    """Encode every whole text, null as empty, and write the ids to ORC files at ``path``.

    Columns: ``doc_id``, ``part`` (number of the file in order), ``before`` (ids before the
    document in its part) and ``ids``. Rows without a doc_id come first; rows that
    share one are in the order of their texts' hashes.
    """
    definition = shared_tokenizer(docs.sparkSession, tokenizer)
    rows = texts(docs, F.col(doc_id).alias("doc_id"), text=text)
    order = ["doc_id", F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def encode(batches):
        encoder, part, before = word_encoder(definition.value), TaskContext.get().partitionId(), 0
        for b in batches:
            ids = list(encoder.encode(b["text"]))
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield (b["doc_id"], np.full(len(ids), part), before + ends[:-1],
                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values))
            before += int(ends[-1])

    kind = docs.schema[doc_id].dataType.simpleString()
    encoded = map_rows(rows, encode, f"doc_id {kind}, part int, before long, ids array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)``; start: the number of ids of all documents before."""
    stored = spark.read.orc(path)
    ends = stored.groupBy("part").agg(F.max(F.col("before") + F.size("ids")).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    # One row a file.
    return stored.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of the rows of ``read_tokens``."""
    def rows(batches):
        for b in batches:
            values, ends = b["ids"].values.to_numpy(), b["ids"].offsets.to_numpy()
            yield (b["doc_id"], b["start"], np.diff(ends),
                   [zlib.crc32(values[i:j].astype("<u4").tobytes()) for i, j in zip(ends[:-1], ends[1:])])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return map_rows(tokens, rows, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def run_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, read the files back and digest them."""
    path = f"{new_workspace(spark, 'tokens')}/ids"
    write_tokens(load(spark, folder, "documents"), path)
    return token_digests(read_tokens(spark, path))
