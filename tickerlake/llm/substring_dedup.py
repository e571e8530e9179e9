"""Removal of passages that an earlier document already has.

A window is a run of consecutive words. Most windows of a corpus occur once, and a
count-min sketch tells which: every task counts, in a few hashed cells, the
documents of its partition, the tasks' counts are merged, and a window whose cells
don't all reach two can't be repeated. Cells are shared, so a count may be too high but
never too low; only windows estimated repeated are grouped exactly, and none is lost.

Windows that overlap share most of their words. They are counted by the run of a few words
with the smallest hash inside them, which equal windows have in common; neighbouring windows
mostly have the same one, so far fewer have to be counted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.frames import map_rows, texts
from tickerlake.llm.words import mix, runs, word_hashes
from tickerlake.session import load

#: Words of the run that stands for a window in the sketch.
ANCHOR_WORDS = 5
#: The sketch has two rows of 2**SKETCH_BITS cells, merged in slices. A cell takes one bit where it is used.
SKETCH_BITS = 27
_SLICE_BITS = 22
_FLUSH = 2_000_000
_LAST = 2**63 - 1


def anchors(words: np.ndarray, length: int) -> np.ndarray:
    """For each window, the smallest hash of a run of ANCHOR_WORDS words inside it."""
    size = min(ANCHOR_WORDS, length)
    least, span = runs(words, size), 1
    while span < length - size + 1:
        step = min(span, length - size + 1 - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    return least


def _cells(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each key in both rows; the second row's are numbered after the first's."""
    mask = np.uint64((1 << bits) - 1)
    return [keys & mask, ((keys >> np.uint64(64 - bits)) & mask) + np.uint64(1 << bits)]


def repeated_cells(rows: DataFrame, length: int, bits: int = SKETCH_BITS) -> np.ndarray:
    """The merged sketch, a bit for each cell that counts two documents or more.

    Its size is fixed: ``2**bits / 4`` bytes. In a corpus too large for it more windows
    than necessary are grouped; raise ``bits`` if executors have the memory.
    """
    slice_bits = min(_SLICE_BITS, bits)

    def parts(keys):
        for cells in _cells(np.concatenate(keys), bits):
            cells, counts = np.unique(cells, return_counts=True)
            part = cells >> np.uint64(slice_bits)
            within = (cells & np.uint64((1 << slice_bits) - 1)).astype(np.uint32)
            cuts = np.flatnonzero(np.diff(part)) + 1
            for number, all_cells, many in zip(part[np.append(0, cuts)], np.split(within, cuts), np.split(counts > 1, cuts)):
                yield [int(number)], [all_cells.tobytes()], [all_cells[many].tobytes()]

    def count(batches):
        keys, held = [], 0
        for b in batches:
            for words in word_hashes(b["text"]):
                found = np.unique(anchors(words, length))
                keys.append(found)
                held += len(found)
                if held > _FLUSH:
                    yield from parts(keys)
                    keys, held = [], 0
        if held:
            yield from parts(keys)

    def merge(batches):
        counts: dict[int, np.ndarray] = {}
        for b in batches:
            for number, once, twice in zip(b["slice"], b["once"], b["twice"]):
                cells = counts.setdefault(number, np.zeros(1 << slice_bits, dtype=np.uint8))
                at = np.frombuffer(once, dtype=np.uint32)
                cells[at] = np.minimum(cells[at] + 1, 2)
                cells[np.frombuffer(twice, dtype=np.uint32)] = 2
        for number, cells in counts.items():
            yield [number], [np.packbits(cells == 2, bitorder="little").tobytes()]

    sketches = map_rows(rows.select("text"), count, "slice int, once binary, twice binary")
    merged = map_rows(sketches.repartition("slice"), merge, "slice int, cells binary")
    table = np.zeros((2 << (bits - slice_bits), (1 << slice_bits) // 8), dtype=np.uint8)
    for row in merged.collect():
        table[row["slice"]] = np.frombuffer(row["cells"], dtype=np.uint8)
    return table.reshape(-1)


def _spans(at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Word spans covered by the windows that start at the sorted places ``at``."""
    cuts = np.flatnonzero(np.diff(at) > length)
    return at[np.append(0, cuts + 1)], at[np.append(cuts, len(at) - 1)] + length


def candidate_windows(rows: DataFrame, sketch: np.ndarray, length: int) -> DataFrame:
    """Windows estimated repeated: ``window`` (hash), ``doc``, ``mark`` and ``start``.

    Of equal windows in one batch only those of the smallest document are left to
    compare. The others are certain to be repeats; they come as spans, with a ``stop``, and a
    hash of their own.
    """
    shared = rows.sparkSession.sparkContext.broadcast(sketch)
    bits = int(np.log2(len(sketch) * 4))

    def find(batches):
        cells = shared.value
        for b in batches:
            docs = np.array(b["doc"], dtype=np.int64)
            marks = np.array(b["mark"], dtype=np.int64)
            found, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for k, words in enumerate(word_hashes(b["text"])):
                keys = anchors(words, length)
                if not len(keys):
                    continue
                repeated = np.ones(len(keys), dtype=bool)
                for cell in _cells(keys, bits):
                    repeated &= (cells[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at = np.flatnonzero(repeated)
                if len(at):
                    found.append(runs(words, length)[at])
                    owners.append(np.full(len(at), k))
                    places.append(at)
            windows, owner, at = map(np.concatenate, (found, owners, places))
            if not len(windows):
                continue
            order = np.lexsort((docs[owner], windows))
            first = np.diff(windows[order], prepend=~windows[order[:1]]) != 0
            least = docs[owner[order]][first][np.cumsum(first) - 1]
            later = np.zeros(len(windows), dtype=bool)
            later[order] = docs[owner[order]] > least
            kept = ~later
            yield (windows[kept].view(np.int64), docs[owner[kept]], marks[owner[kept]], at[kept], [None] * int(kept.sum()))
            owner, at = owner[later], at[later]
            for group in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(owner)) + 1):
                if len(group):
                    starts, stops = _spans(at[group], length)
                    k, n = owner[group[0]], len(starts)
                    own = mix(starts.astype(np.uint64) ^ np.uint64(int(docs[k]) << 20 & _LAST)).view(np.int64)
                    yield own, np.full(n, docs[k]), np.full(n, marks[k]), starts, stops

    return map_rows(rows, find, "window long, doc long, mark long, start int, stop int")


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """``(doc, mark, spans)``: words covered by windows that a document of smaller number has too."""
    windows = candidate_windows(rows, repeated_cells(rows, length), length)
    first = F.min("doc").over(Window.partitionBy("window"))  # one document a batch has rows here
    spans = windows.withColumn("first", first).where("stop is not null or doc > first").withColumn(
        "stop", F.coalesce("stop", F.col("start") + length))
    return spans.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 13
) -> DataFrame:
    """``(doc_id, mark, n_words, n_removed, kept)``, a row for each row of ``docs``; mark is its text's hash.

    Words are runs of anything but ASCII white space. A word goes if it is covered by a window
    of ``length`` words that also starts in a document with a smaller doc_id; ``kept`` has the
    other words, joined by a space. Windows are judged on the input, not on what is left.
    Documents without a doc_id count as last, and don't take words from each other. Null and
    blank texts have no words. ``doc_id`` must be an integer column.
    """
    rows = texts(docs, F.col(doc_id).alias("doc_id"), *_identity(doc_id, text), text=text)
    spans = repeated_spans(rows.select("doc", "mark", "text"), length)
    found = rows.join(spans, ["doc", "mark"], "left").select(
        "doc_id", "mark", "text", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))

    def cut(batches):
        for b in batches:
            counts, removed, kept = [], [], []
            starts, stops = b["starts"].to_pylist(), b["stops"].to_pylist()
            for value, begin, end in zip(b["text"], starts, stops):
                words = (value or b"").split()
                counts.append(len(words))
                words = _outside(words, begin, end)
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield b["doc_id"], b["mark"], counts, removed, kept

    kind = docs.schema[doc_id].dataType.simpleString()
    return map_rows(found, cut, f"doc_id {kind}, mark long, n_words long, n_removed long, kept string")


def _identity(doc_id: str, text: str) -> tuple[Column, Column]:
    """``doc``, by which documents are ordered, and ``mark``, a hash that tells those without a doc_id apart."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)).alias("doc"), F.xxhash64(text).alias("mark")


def _outside(words: list[bytes], starts: Sequence[int] | None, stops: Sequence[int] | None) -> list[bytes]:
    """The words that no span covers."""
    if starts is None:
        return words
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, stops, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def _cut(text: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    return pd.Series([None if value is None else b" ".join(_outside(value.encode().split(), begin, end)).decode()
                      for value, begin, end in zip(text, starts, stops)], dtype=object)


def cut_repeats(docs: DataFrame, length: int = 13, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_chars`` brought up to date.

    Texts without repeats stay as they are; documents of which nothing is left are dropped.
    Each document meets its repeated spans once, with all its columns.
    """
    spans = repeated_spans(texts(docs, *_identity(doc_id, "text")), length).select(
        F.col("doc").alias("__doc"), F.col("mark").alias("__mark"), F.col("spans").alias("__spans"))
    number, mark = _identity(doc_id, "text")
    found = docs.join(spans, (number == F.col("__doc")) & (mark == F.col("__mark")), "left")
    cut = F.pandas_udf(_cut, "string").asNondeterministic()  # or the filter below would cut each text again
    found = found.withColumn("__kept", cut(
        F.when(F.col("__spans").isNotNull(), F.col("text")), F.col("__spans.start"), F.col("__spans.stop")))
    values = {"text": F.coalesce("__kept", "text")}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.when(F.col("__kept").isNull(), F.col("n_chars")).otherwise(F.length("__kept"))
    return found.where("__kept is null or __kept <> ''").select(
        *[values[c].cast(docs.schema[c].dataType).alias(c) if c in values else F.col(c) for c in docs.columns])


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    return remove_repeats(load(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
