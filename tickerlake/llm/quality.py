"""Text quality by a vote of the nearest labelled documents.

A document is described by how often pairs of neighbouring characters occur, weighted by rarity,
and reduced to the leading directions of a labelled sample (latent semantic analysis). Its cosine
with every labelled document is computed; the nearest vote with their labels, weighted by similarity.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import map_rows, texts
from tickerlake.llm.sampling import labelled_sample, remainder
from tickerlake.session import load

#: Labelled documents that are broadcast and compared with, about; see ``labelled_sample``.
SAMPLE = 3000
DIRECTIONS = 48
NEIGHBOURS = 15
THRESHOLD = 0.3
_KINDS = 64
_BLOCK = 512
_REPEAT_WEIGHT = 40


def _kinds() -> np.ndarray:
    """One of 64 kinds for each byte: letters and marks of ASCII apart, other bytes together."""
    kinds = np.full(256, 63, dtype=np.uint16)
    kinds[:128] = 62
    for first, text in ((0, b"abcdefghijklmnopqrstuvwxyz"), (29, b" \n.,;:!?'\"-()|#$%&*/\\<>[]{}=+_@~^")):
        kinds[list(text)] = np.minimum(np.arange(first, first + len(text)), 61)
    kinds[list(range(ord("A"), ord("Z") + 1))] = 26
    kinds[list(range(ord("0"), ord("9") + 1))] = 27
    return kinds


_KIND = _kinds()


def pair_counts(values: list[bytes | None]) -> np.ndarray:
    """Damped frequencies of the pairs of neighbouring characters of each whole text.

    The last column, a pair that doesn't occur, has the share of words that repeat the one before.
    """
    counts = np.zeros((len(values), _KINDS * _KINDS), dtype=np.float32)
    for row, value in zip(counts, values):
        if value and len(value) > 1:
            kinds = _KIND[np.frombuffer(value, dtype=np.uint8)]
            row += np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=len(row)) * (1000 / len(value))
    counts = np.log1p(counts)
    for row, value in zip(counts, values):
        words = (value or b"").split()
        row[-1] = _REPEAT_WEIGHT * sum(map(eq, words, words[1:])) / max(1, len(words))
    return counts


@dataclass
class NeighbourVote:
    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, seed: int = 7) -> NeighbourVote:
        """``counts`` has a row of ``pair_counts`` for each label."""
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = counts * weights
        start = np.random.default_rng(seed).normal(size=(weighted.shape[1], DIRECTIONS)).astype(np.float32)
        for _ in range(5):  # power iterations towards the leading right singular vectors
            start, _ = np.linalg.qr(weighted.T @ (weighted @ start))
        model = cls(weights, start, np.zeros((0, DIRECTIONS), np.float32), labels.astype(np.float32))
        model.vectors = model.project(counts)
        return model

    def project(self, counts: np.ndarray) -> np.ndarray:
        vectors = (counts * self.weights) @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, values: list[bytes | None]) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, by similarity; 0 without characters."""
        cosines = self.project(pair_counts(values)) @ self.vectors.T
        near = np.argpartition(-cosines, min(NEIGHBOURS, cosines.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(np.float64) ** 4
        return (votes * self.labels[near]).sum(axis=1) / np.maximum(votes.sum(axis=1), 1e-12)


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> NeighbourVote | None:
    """Fit on a bounded sample of the documents that have a ``quality`` label; None if there are none.

    Texts are described where they lie; at most ``2 * SAMPLE`` descriptions reach the driver, also if ids repeat.
    """
    sample = labelled_sample(labels.where("quality is not null").select("doc_id", "quality"), SAMPLE)
    named = texts(docs, F.col(doc_id).alias("doc_id"), text=text).where(F.length("text") > 1)
    chosen = named.join(F.broadcast(sample), "doc_id").select("text", "quality")

    def describe(batches):
        for b in batches:
            for at in range(0, len(b["text"]), _BLOCK):
                counts = pair_counts(b["text"][at:at + _BLOCK])
                yield [zlib.compress(row.tobytes(), 1) for row in counts], b["quality"][at:at + _BLOCK]

    rows = map_rows(chosen, describe, "counts binary, quality int").limit(2 * SAMPLE).collect()
    if not rows:
        return None
    counts = np.stack([np.frombuffer(zlib.decompress(r["counts"]), np.float32) for r in rows])
    return NeighbourVote.fit(counts, np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, model: NeighbourVote | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score, predicted)``: how likely label 1 is, and 1 from a score of THRESHOLD on.

    Null texts and those of less than two bytes score 0, and so do all without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for b in batches:
            for at in range(0, len(b["text"]), _BLOCK):
                part = b["text"][at:at + _BLOCK]
                scores = np.clip(shared.value.score(part), 0, 1) if shared.value else np.zeros(len(part))
                yield b["doc_id"][at:at + _BLOCK], scores, (scores >= THRESHOLD).astype(np.int32)

    kind = docs.schema[doc_id].dataType.simpleString()
    return map_rows(texts(docs, F.col(doc_id).alias("doc_id"), text=text), score,
                    f"doc_id {kind}, score double, predicted int")


def drop_poor(docs: DataFrame, labels: DataFrame, row: str = "doc_id") -> DataFrame:
    """``docs`` without those predicted to be of poor quality; rows without a value in ``row`` stay.

    ``row`` is the column that tells rows apart; labels are found by doc_id.
    If no document has a label, nothing can be predicted and all documents stay.
    """
    model = learn_quality(docs, labels)
    if model is None:
        return docs
    poor = score_quality(docs, model, row).where("predicted = 0")
    return docs.join(poor.select(F.col("doc_id").alias("__poor")), F.col(row) == F.col("__poor"), "left_anti")


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from four fifths of the labels."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    found = score_quality(docs, learn_quality(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
