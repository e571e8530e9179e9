"""SentencePiece segmentations that vary from place to place, by merge dropout.

Neighbouring pieces are merged in the order of their scores, which an agenda keeps. Each merge
that comes up is skipped with a given probability. A keyed hash of the text and of the merge's
place in it decides, so words are cut in ever new ways, the same ones whenever the job runs
again, and every way decodes to the same text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from hashlib import blake2b
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import map_rows, texts
from tickerlake.session import load

DROPOUT = 0.1
SEED = 17
_SPACE = "▁"
_WORDS_AT_ONCE = 1 << 14
#: Longer words rarely come again, so their segmentations aren't remembered.
_REMEMBERED_LENGTH = 24
_NEVER = float("inf")


def _neighbours(text: str) -> np.ndarray:
    """A 20-bit hash of each pair of neighbouring characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)) >> np.uint32(12)


class PieceEncoder:
    """Segments texts with the pieces and scores of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes, dropout: float, seed: int):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        self._text = [b""] * pieces.get_piece_size()
        self._ids, self._order, self._bytes = {}, {}, [b""] * 256
        for i in range(len(self._text)):
            name, number = pieces.id_to_piece(i), i.to_bytes(2, "little")
            if pieces.is_byte(i):
                value = int(name[3:5], 16)
                self._text[i], self._bytes[value] = bytes([value]), number
            elif not (pieces.is_control(i) or pieces.is_unknown(i)):
                piece = name.replace(_SPACE, " ")
                self._text[i], self._ids[piece], self._order[piece] = piece.encode(), number, -pieces.get_score(i)
        # Characters that aren't neighbours in any piece are never merged, so texts can be cut between them.
        self._joined = np.zeros(1 << 20, bool)
        for piece in self._ids:
            self._joined[_neighbours(piece)] = True
        self._skipped_below = int(dropout * 2**53)
        self._key = seed.to_bytes(8, "little", signed=True)
        self._remembered = lru_cache(maxsize=1 << 18)(self._merge)

    def _skips(self, first: int, count: int) -> bytes:
        """1 for each merge to skip, else 0, by a hash of its number (the finaliser of SplitMix64)."""
        x = (np.arange(count, dtype=np.uint64) + np.uint64(first)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) >> np.uint64(11) < self._skipped_below).tobytes()

    def _merge(self, word: str, skips: bytes) -> tuple[bytes, int]:
        """The ids of a short word, and how many merges came up; ``skips`` tells of the first ones whether to skip them."""
        order, parts, told, came_up = self._order.get, list(word), len(skips), 0
        agenda = [order(pair, _NEVER) for pair in map(add, word, word[1:])]
        while agenda and (best := min(agenda)) < _NEVER:
            at = agenda.index(best)
            came_up += 1
            if came_up <= told and skips[came_up - 1]:
                agenda[at] = _NEVER
                continue
            parts[at] += parts.pop(at + 1)
            del agenda[at]
            if at:
                agenda[at - 1] = order(parts[at - 1] + parts[at], _NEVER)
            if at < len(agenda):
                agenda[at] = order(parts[at] + parts[at + 1], _NEVER)
        return self._numbers(parts), came_up

    def _merge_long(self, word: str, skips: bytes) -> bytes:
        """The ids of a word of any length, by the same rules; the agenda is a heap."""
        order, size, came_up = self._order, len(word), 0
        end, start = list(range(1, size + 1)), list(range(-1, size))  # of the piece that starts or ends at a place
        agenda = [(order[word[i:i + 2]], i, i + 1, i + 2) for i in range(size - 1) if word[i:i + 2] in order]
        heapify(agenda)
        while agenda:
            _, left, middle, right = heappop(agenda)
            if end[left] != middle or end[middle] != right:
                continue  # one of the two pieces has become part of another
            came_up += 1
            if skips[came_up - 1]:
                continue
            end[left], end[middle], start[right] = right, 0, left
            if left and (piece := word[start[left]:right]) in order:
                heappush(agenda, (order[piece], start[left], left, right))
            if right < size and (piece := word[left:end[right]]) in order:
                heappush(agenda, (order[piece], left, right, end[right]))
        return self._numbers([word[i:stop] for i, stop in enumerate(end) if stop])

    def _numbers(self, pieces: list[str]) -> bytes:
        ids = self._ids
        return b"".join([ids[p] if p in ids else b"".join([self._bytes[b] for b in p.encode()]) for p in pieces])

    def encode(self, text: str, key: int) -> bytes:
        """Ids of a text as little-endian 16-bit integers; ``key`` and the seed choose the skipped merges."""
        if not text:
            return b""
        place = int.from_bytes(blake2b(key.to_bytes(8, "little"), digest_size=8, key=self._key).digest(), "little")
        cuts = [0, *(np.flatnonzero(~self._joined[_neighbours(text)]) + 1).tolist(), len(text)]
        found, remembered = [], self._remembered
        for at in range(0, len(cuts) - 1, _WORDS_AT_ONCE):
            ends = cuts[at:at + _WORDS_AT_ONCE + 1]
            # A merge brings up two others at most, so each character has three draws.
            skips = self._skips((place + 3 * ends[0]) % 2**64, 3 * (ends[-1] - ends[0]))
            for start, end in pairwise(ends):
                word, first = text[start:end], 3 * (start - ends[0])
                if end - start > _REMEMBERED_LENGTH:
                    found.append(self._merge_long(word, skips[first:first + 3 * len(word)]))
                    continue
                ids, came_up = remembered(word, b"")
                known = first
                while came_up and (skip := skips.find(1, known, first + came_up)) >= 0:
                    known = skip + 1
                    ids, came_up = remembered(word, skips[first:known])
                found.append(ids)
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of any segmentation, in UTF-8."""
        return b"".join(map(self._text.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def piece_encoder(model: bytes, dropout: float, seed: int) -> PieceEncoder:
    """One encoder for each model, rate and seed in a Python process."""
    return PieceEncoder(model, dropout, seed)


def shared_model(spark: SparkSession, path: str | None = None):
    """The model file, by default piece_bpe_32k.model in TOKENIZER_DIR, as a broadcast."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _digest(text: bytes) -> int:
    return int.from_bytes(blake2b(text, digest_size=8).digest(), "little")


def encode_pieces(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", model: str | None = None,
    dropout: float = DROPOUT, seed: int = SEED,
) -> DataFrame:
    """``(doc_id, ids)`` of every whole text; null counts as empty and has no ids.

    A text's segmentation depends on its content, the seed and the rate alone, so repeated rows are cut
    alike. With rate 0 it is the model's own, without the space that the model may put before a text.
    An empty table gives an empty result.
    """
    shared = shared_model(docs.sparkSession, model)

    def encode(batches):
        encoder = piece_encoder(shared.value, dropout, seed)
        for b in batches:
            for at in range(0, len(b["text"]), 500):
                ids = [encoder.encode(t.decode(), _digest(t)) if t else b"" for t in b["text"][at:at + 500]]
                ends = np.cumsum([0, *(len(i) // 2 for i in ids)])
                values = np.frombuffer(b"".join(ids), dtype="<u2").astype(np.int32)
                yield b["doc_id"][at:at + 500], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    kind = docs.schema[doc_id].dataType.simpleString()
    return map_rows(texts(docs, F.col(doc_id).alias("doc_id"), text=text), encode, f"doc_id {kind}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, text)`` of the rows of ``encode_pieces``."""
    shared = shared_model(encoded.sparkSession, model)

    def decode(batches):
        encoder = piece_encoder(shared.value, 0.0, 0)
        for b in batches:
            values, ends = b["ids"].values.to_numpy(), b["ids"].offsets.to_numpy()
            for at in range(0, len(b["doc_id"]), 500):
                cuts = ends[at:at + 501]
                yield (b["doc_id"][at:at + 500], np.diff(cuts),
                       [encoder.decode(values[i:j]).decode() for i, j in zip(cuts[:-1], cuts[1:])])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_rows(encoded, decode, f"doc_id {kind}, n_tokens long, text string")


def run_encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with merge dropout and decode them: sizes and a digest of the decoded text."""
    decoded = decode_pieces(encode_pieces(load(spark, folder, "documents")))
    return decoded.select("doc_id", "n_tokens", F.length("text").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))
