"""Hashes of words and of runs of words, computed for many texts at once.

A word is a maximal run of bytes other than ``[\\x20\\x09-\\x0D]``. The bytes of
many texts are hashed in one pass of array arithmetic: each byte is weighted
by a power of an odd constant, and a word's hash is the difference of two
running totals, divided by the power at its start. No Python object is made
per word, but for long ones: such sums are alike for some long words that only swap
two letters in a pattern, so these get a digest instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 18
#: Words of more bytes than this are hashed by a digest.
LONG_WORD = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(_SPACES)] = True
_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, ``length`` or more."""
    global _powers
    if _powers is None or len(_powers[0]) < length:
        size = max(length, 2 * CHUNK_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if length > 4 * CHUNK_BYTES:  # one very long text: don't keep its tables
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def word_hashes(texts: Sequence[bytes | None], fold_case: bool = False) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order.

    ``None`` and texts without words give an empty array. With ``fold_case``
    the letters A-Z count as a-z.
    """
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last] or b"") < CHUNK_BYTES):
            size += len(texts[last] or b"") + 1
            last += 1
        yield from _chunk_hashes([t or b"" for t in texts[first:last]], fold_case)
        first = last


def _chunk_hashes(texts: list[bytes], fold_case: bool) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[data]))
    starts, stops = edges[0::2] + 1, edges[1::2]
    power, inverse = _power_tables(len(data))
    totals = np.cumsum(_CODES[fold_case][data] * power[:len(data)], dtype=np.uint64)
    hashes = mix((totals[stops] - totals[starts - 1]) * inverse[starts])
    for at in np.flatnonzero(stops - starts >= LONG_WORD):
        word = data[starts[at]:stops[at] + 1].tobytes()
        digest = hashlib.blake2b(word.lower() if fold_case else word, digest_size=8).digest()
        hashes[at] = int.from_bytes(digest, "little")
    ends = np.cumsum([len(t) + 1 for t in texts])
    before = 0
    for upto in np.searchsorted(starts, ends, side="right"):
        yield hashes[before:upto]
        before = upto


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words; empty if there are fewer."""
    count = len(words) - length + 1
    if count < 1:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(count, length, dtype=np.uint64)
    for at in range(length):
        total = total * _STEP + words[at:at + count]
    return mix(total)
