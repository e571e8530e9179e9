"""Allow and block lists of URL patterns, matched by one bit-parallel automaton.

Every pattern is a chain of states, one for each of its letters, and all chains lie side by
side in a few machine words. Reading one byte of a URL moves all of them at once: the states are
shifted by one, and a mask keeps those whose letter it is. A wildcard is a state that a byte
doesn't leave. Array operations do this for many URLs together, so the work for a URL
doesn't depend on how many patterns fit it.

A pattern covers the whole of host and path. ``*`` stands for any run of characters but ``/``, ``**`` for any run.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import map_rows
from tickerlake.session import load

_URLS_AT_ONCE = 4096


@dataclass(frozen=True)
class Rule:
    """A verdict on the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def patterns(self) -> tuple[str, str]:
        return f"{self.name}**", f"*.{self.name}**"


#: Rules by site and section of the crawl.
SITE_RULES = (
    Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)
#: Hosts blocked where no rule fits: advertising, link farms, betting, pill shops and adult sites.
JUNK_HOSTS = (
    "ads-*", "*.ads-*", "*spam*", "*casino*", "*-bets.*", "*-pills.*", "adult-*", "*.adult-*",
)


class Patterns:
    """The masks of all ``patterns``; a text's pattern is the first that covers it."""

    def __init__(self, patterns: Sequence[str]):
        letters, begins, ends, near, far = [], [], [], [], []
        for pattern in patterns:
            begins.append(len(letters))
            letters.append(-1)  # the state before the first letter
            for run, piece in enumerate(pattern.encode().split(b"*")):
                if run:  # a star after this state; two in a row leave an empty piece between them
                    (far if near and near[-1] == len(letters) - 1 else near).append(len(letters) - 1)
                letters.extend(piece)
            ends.append(len(letters) - 1)
        self.words = -(-len(letters) // 64)
        self.begin = self._mask(begins)
        self.ends = np.array(ends, dtype=np.int64)
        codes = np.array(letters, dtype=np.int64)
        self.letter = np.stack([self._mask(np.flatnonzero(codes == byte)) for byte in range(256)])
        self.stay = np.tile(self._mask(near + far), (256, 1))
        self.stay[ord("/")] = self._mask(far)

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        mask, bits = np.zeros(self.words, dtype=np.uint64), np.asarray(bits, dtype=np.int64)
        np.bitwise_or.at(mask, bits >> 6, np.uint64(1) << (bits & 63).astype(np.uint64))
        return mask

    def first(self, texts: Sequence[bytes]) -> np.ndarray:
        """For each text the number of the first pattern that covers it, or -1."""
        found = np.full(len(texts), -1)
        if not len(self.ends):
            return found
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")  # texts that end sooner come last
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        for at in range(0, len(texts), _URLS_AT_ONCE):
            some = order[at:at + _URLS_AT_ONCE]
            states = self._read(data, starts[at:at + _URLS_AT_ONCE], lengths[some])
            covered = states[:, self.ends >> 6] >> (self.ends & 63).astype(np.uint64) & np.uint64(1)
            found[some] = np.where(covered.any(axis=1), covered.argmax(axis=1), -1)
        return found

    def _read(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        states = np.tile(self.begin, (len(starts), 1))
        left = len(starts)
        for step in range(int(lengths[0]) if left else 0):
            while lengths[left - 1] <= step:
                left -= 1
            byte, now = data[starts[:left] + step], states[:left]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:left] = moved & self.letter[byte] | now & self.stay[byte]
        return states


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host, in lower case, and its path without query and fragment; empty if there is no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES, junk: Sequence[str] = JUNK_HOSTS,
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, a row for each row of ``pages``, repeated ones too.

    The longest rule that fits decides; of equally long ones, the first. Without one, ``rule`` is null, and pages of
    hosts that fit a pattern of ``junk`` are blocked, others allowed. A null url, or one
    without ``://``, has an empty host and path, which no rule fits. An empty table gives an empty result.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    patterns = [p for rule in ranked for p in rule.patterns] + [f"{host}**" for host in junk]
    names = [rule.name for rule in ranked for _ in rule.patterns] + [None] * len(junk)
    verdicts = [rule.verdict for rule in ranked for _ in rule.patterns] + ["block"] * len(junk)

    def judge(batches):
        automaton = Patterns(patterns)
        for b in batches:
            found = automaton.first([(h + p).encode() for h, p in zip(b["host"], b["path"])])
            yield (b["page_id"], b["host"], b["path"], [names[k] if k >= 0 else None for k in found],
                   [verdicts[k] if k >= 0 else "allow" for k in found])

    host, path = host_and_path(F.col(url))
    kind = pages.schema[page_id].dataType.simpleString()
    return map_rows(pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path")), judge,
                    f"page_id {kind}, host string, path string, rule string, verdict string")


def run_judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(load(spark, folder, "pages"))
