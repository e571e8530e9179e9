"""Packing of documents into training sequences of a fixed length.

A document that is longer than a sequence fills whole sequences first. What is
left of the documents is dealt into groups, and each group is divided among as
few sequences as can hold it by Karmarkar-Karp differencing: partial divisions are
merged so that the fullest sequences of one meet the emptiest of the other. The
sums come out nearly equal, so each sequence is nearly full.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import map_rows, stored, texts
from tickerlake.llm.tokens import shared_tokenizer, word_encoder
from tickerlake.session import load

CAPACITY = 4096
#: Pieces that are divided among sequences at a time, on average.
GROUP_PIECES = 1024


def balance(sizes: list[int], count: int) -> list[tuple[int, list[int]]]:
    """Divide items among ``count`` windows: ``(sum, items)`` of each that isn't empty."""
    held = {i: [i] for i in range(len(sizes))}
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, key, most = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        if len(other) > len(most):
            most, other = other, most
        both = max(0, len(most) + len(other) - count)
        merged = []  # the fullest of the other meet empty windows first, then the emptiest
        for (low, i), (high, j) in zip(most[:both], reversed(other[:both])):
            if len(held[i]) < len(held[j]):
                i, j = j, i
            held[i] += held.pop(j)
            merged.append((low + high, i))
        windows = sorted(merged + most[both:] + other[both:])
        spread = windows[-1][0] - (windows[0][0] if len(windows) == count else 0)
        heapq.heappush(heap, (-spread, key, windows))
    return [(size, held[i]) for size, i in heap[0][2]] if heap else []


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items of each window; the number of windows rises while one exceeds ``capacity``."""
    count = -(-sum(sizes) // capacity)
    while True:
        windows = balance(sizes, count)
        excess = max((size for size, _ in windows), default=0) - capacity
        if excess <= 0:
            return [items for _, items in windows]
        count += max(1, excess * count // (2 * capacity))


def cut_documents(
    docs: DataFrame, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text",
    tokenizer: str | None = None,
) -> DataFrame:
    """Token ids of every text, null as empty, in pieces of at most ``capacity``.

    Columns: doc_id, start (ids of the document before the piece), length,
    ids_crc32 and doc_tokens. Each document ends with its end id, so an empty one has one.
    """
    definition = shared_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches):
        encoder = word_encoder(definition.value)
        for b in batches:
            rows = []
            for key, ids in zip(b["doc_id"], encoder.encode(b["text"])):
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((key, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            if rows:
                yield zip(*rows)

    kind = docs.schema[doc_id].dataType.simpleString()
    return map_rows(texts(docs, F.col(doc_id).alias("doc_id"), text=text), cut,
                    f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place in the sequence, to a stored table of pieces.

    ``length`` must be between 1 and ``capacity``. An empty table gives an empty result.
    """
    columns = pieces.columns
    numbered = pieces.withColumn("number", F.monotonically_increasing_id())
    full = numbered.where(F.col("length") == capacity).select(
        *columns, (2 * F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = numbered.where(F.col("length") < capacity)
    groups = -(-rest.count() // GROUP_PIECES) or 1
    rest = rest.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups)))

    def divide(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        lengths = group["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for k, items in enumerate(pack(lengths, capacity)):
            sequence[items] = 2 * ((group["group"][0].as_py() << 24) + k) + 1
            offset[items] = np.cumsum([0, *(lengths[i] for i in items[:-1])])
        return group.select(columns).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))

    return full.union(rest.groupBy("group").applyInArrow(divide, full.schema))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 token ids."""
    return pack_documents(load(spark, folder, "documents"))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, **columns: str) -> DataFrame:
    """Cut and pack ``docs``: a row for each piece, see ``cut_documents`` and ``pack_pieces``."""
    return pack_pieces(stored(cut_documents(docs, capacity, **columns), "pieces"), capacity)
