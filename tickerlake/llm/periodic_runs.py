"""Passages of a text that repeat themselves: ``a b c a b c a b c ...``.

A run is a stretch of words that equals itself shifted by its period, and that no neighbouring word extends.
A run of three periods covers two neighbouring places of a grid as wide as its period, wherever it lies. So for
every period only the places of its grid are looked at, which makes n log n in all: a few words there
tell whether a run is possible, and then two longest common extensions, one to each side, give its ends.

Common extensions are looked up. Of all suffixes only those at the places of a difference cover are
sorted. Any two places reach such places together after a few words, which are compared one by one;
the rest is the smallest entry of a range in the list of neighbours' common prefixes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import map_rows, texts
from tickerlake.llm.words import runs, word_hashes

#: Places 0, 1 and 3 of every seven: each distance modulo seven occurs between two of them.
COVER_STEP, COVER = 7, (0, 1, 3)
#: Equal words that a place of the grid must show before extensions are looked up.
_FIRST_WORDS = 4
#: Grids of texts of up to so many words are kept.
_GRID_WORDS = 1 << 15

_covered = np.isin(np.arange(2 * COVER_STEP) % COVER_STEP, COVER)
#: Words from two places, given modulo seven, to the next pair of places in the cover.
_TO_COVER = np.array([[int(np.argmax(_covered[a:a + COVER_STEP] & _covered[b:b + COVER_STEP]))
                       for b in range(COVER_STEP)] for a in range(COVER_STEP)])


class Extensions:
    """Common prefixes of the suffixes of ``words``."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        codes = np.unique(words, return_inverse=True)[1] + 1
        self.codes = np.append(codes, np.zeros(3 * COVER_STEP, dtype=codes.dtype))  # no word equals the end
        places = np.flatnonzero(np.isin(np.arange(n + 1) % COVER_STEP, COVER))
        number = np.full(n + 1, -1)
        number[places] = np.arange(len(places))
        blocks = np.stack([self.codes[places + k] for k in range(COVER_STEP)], axis=1)
        ranks = [np.unique(blocks, axis=0, return_inverse=True)[1].reshape(-1)]
        while ranks[-1].max() < len(places) - 1:  # double the words that are in order
            ahead = self._ahead(number, places, COVER_STEP << (len(ranks) - 1), ranks[-1])
            ranks.append(np.unique(ranks[-1] * (len(places) + 1) + ahead, return_inverse=True)[1])
        self.order = np.full(n + 1, -1)
        self.order[places] = ranks[-1]
        by_rank = places[np.argsort(ranks[-1])]
        self.least = [self._neighbours(number, by_rank[:-1], by_rank[1:], ranks)]
        while 2 << (len(self.least) - 1) <= len(places) - 1:
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _ahead(number: np.ndarray, places: np.ndarray, words: int, ranks: np.ndarray) -> np.ndarray:
        """One more than the rank of the suffix ``words`` further on, and 0 past the end."""
        inside = places + words < len(number)
        return np.where(inside, ranks[number[np.where(inside, places + words, places)]] + 1, 0)

    def _neighbours(self, number: np.ndarray, a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        shared = np.zeros(len(a), dtype=np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            left, right = (self._ahead(number, x + shared, 0, ranks[level]) for x in (a, b))
            shared += np.where((left == right) & (left > 0), COVER_STEP << level, 0)
        return shared + self._compare(a + shared, b + shared, np.full(len(a), COVER_STEP))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, up to ``most``, which is at most ``COVER_STEP``."""
        shared, going = np.zeros(len(a), dtype=np.int64), np.ones(len(a), dtype=bool)
        for _ in range(COVER_STEP):
            going &= (shared < most) & (self.codes[a + shared] == self.codes[b + shared])
            shared += going
        return shared

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from ``a`` and from ``b`` on; the places must differ."""
        to_cover = _TO_COVER[a % COVER_STEP, b % COVER_STEP]
        shared = self._compare(a, b, to_cover)
        far = np.flatnonzero((shared == to_cover) & (np.maximum(a, b) + to_cover < len(self.order)))
        ranks = np.sort(np.stack([self.order[x[far] + to_cover[far]] for x in (a, b)]), axis=0)
        level = np.frexp(ranks[1] - ranks[0])[1] - 1
        for k in np.unique(level):
            at = level == k
            low, high = ranks[:, at]
            shared[far[at]] += np.minimum(self.least[k][low], self.least[k][high - (1 << k)])
        return shared


@lru_cache
def _grid(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring places of the grids of all periods up to a third of ``size``, and the periods, by second place."""
    periods = np.arange(1, size // 3 + 1)
    steps = (size - 1) // periods
    period = np.repeat(periods, steps)
    second = period * (np.arange(len(period)) - np.repeat(np.cumsum(steps) - steps, steps) + 1)
    order = np.argsort(second, kind="stable")
    return (second - period)[order], second[order], period[order]


def _grid_hits(words: np.ndarray, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where the grid of the period shows equal words a period apart."""
    grams, longest = runs(words, _FIRST_WORDS), len(words) // repeats
    if len(words) <= _GRID_WORDS:
        first, second, period = _grid(1 << (len(words) - 1).bit_length())
        some = np.searchsorted(second, len(grams))
        hits = np.flatnonzero(grams[first[:some]] == grams[second[:some]])
        hits = hits[period[hits] <= longest]
        return first[hits], period[hits]
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for width in range(1, longest + 1):  # a list of all places would be too large
        row = grams[::width]
        hits = np.flatnonzero(row[1:] == row[:-1])
        places.append(hits * width)
        periods.append(np.full(len(hits), width))
    return np.concatenate(places), np.concatenate(periods)


def runs_of(words: np.ndarray, least: int = 24, repeats: int = 3) -> np.ndarray:
    """Rows of start, length and smallest period of all runs in ``words``, by start, then period.

    A run has at least ``least`` words and ``repeats`` periods. ``least`` must be 12 or more, ``repeats`` 3 or more.
    """
    if len(words) < least:
        return np.zeros((0, 3), np.int64)
    at, period = _grid_hits(words, repeats)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    n = len(words)
    start = at - Extensions(words[::-1]).common(n - at, n - at - period)
    stop = at + period + Extensions(words).common(at, at + period)
    long = stop - start >= np.maximum(least, repeats * period)
    found = np.stack([start, stop - start, period], axis=1)[long]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.ones(len(found), dtype=bool)  # multiples of a period give the same stretch
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 24, repeats: int = 3) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)``, a row for each row of ``docs``, repeated ones too.

    Words are runs of anything but ASCII white space, numbered from 0. ``runs`` lists start, length and period of
    each run by start, then period; ``collapsed`` is the text without what a run repeats: all words of a run after its
    first period go, the others are joined by a space. Null and blank texts have no
    words, no runs and an empty ``collapsed``. An empty table gives an empty result.
    """
    def find(batches):
        for b in batches:
            counts, found, kept = [], [], []
            for value, words in zip(b["text"], word_hashes(b["text"])):
                rows = runs_of(words, least, repeats)
                left = (value or b"").split()
                counts.append(len(left))
                if len(rows):
                    depth = np.zeros(len(left) + 1, dtype=np.int64)
                    np.add.at(depth, rows[:, 0] + rows[:, 2], 1)
                    np.add.at(depth, rows[:, 0] + rows[:, 1], -1)
                    left = [left[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                found.append([dict(zip(("start", "length", "period"), row)) for row in rows.tolist()])
                kept.append(b" ".join(left).decode())
            yield b["doc_id"], counts, found, kept

    kind = docs.schema[doc_id].dataType.simpleString()
    return map_rows(texts(docs, F.col(doc_id).alias("doc_id"), text=text), find,
                    f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def describe_runs(found: DataFrame) -> DataFrame:
    """Digests of the result of ``find_runs``, and its most repeated run: the one with the greatest
    ratio of length to period, then the smallest start and period. Its columns are null where there is no run."""
    most = F.expr("array_max(transform(runs, r -> struct(r.length / r.period as ratio, -r.start as start, "
                  "-r.period as period, r.length as length)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.select("doc_id", "runs", "collapsed", most.alias("most"), listed.alias("listed")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"), (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
