"""Run detection, conversation repair and URL rules on small tables built here, against plain versions of their rules."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import re

import numpy as np
import pytest

from tickerlake.llm import conversation_repair, periodic_runs, url_filter


# -- periodic runs ---------------------------------------------------------------------------
def _plain_runs(words, least=24, repeats=3):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)]
        at = 0
        for same, group in itertools.groupby(equal):
            size = len(list(group))
            if same and size + period >= max(least, repeats * period):
                found.setdefault((at, size + period), period)
            at += size
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_by_comparing_all_words():
    random = np.random.default_rng(3)
    for case in range(400):
        words = random.integers(0, 2 + case % 60, random.integers(0, 150)).astype(np.uint64)
        if case % 2 and len(words):
            start = int(random.integers(0, len(words)))
            words[start:] = np.resize(words[start:start + 1 + (len(words) - start) // 4], len(words) - start)
        assert [tuple(r) for r in periodic_runs.runs_of(words).tolist()] == _plain_runs(words.tolist())


def test_runs_in_texts_beyond_the_kept_grids(monkeypatch):
    words = np.resize(np.arange(900, dtype=np.uint64), 4000)
    expected = periodic_runs.runs_of(words).tolist()
    monkeypatch.setattr(periodic_runs, "_GRID_WORDS", 100)
    assert periodic_runs.runs_of(words).tolist() == expected == [[0, 4000, 900]]


def test_common_extensions():
    words = np.array([1, 2, 1, 2, 1, 2, 1, 3] * 6, dtype=np.uint64)
    pairs = [(a, b) for a in range(len(words)) for b in range(len(words) + 1) if a != b]
    a, b = np.array(pairs).T
    plain = [next((k for k in range(len(words)) if max(x, y) + k >= len(words) or words[x + k] != words[y + k]), 0) for x, y in pairs]
    assert periodic_runs.Extensions(words).common(a, b).tolist() == plain


def test_texts_without_their_repeats(spark):
    # Invented texts: a phrase said eight times over, blanks, a null and rows that occur twice.
    rows = [(1, "so " + "round and round " * 8 + "it goes", 9), (2, None, 9), (3, " \t", 9), (None, "one two", 9), (3, " \t", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = periodic_runs.find_runs(docs)
    got = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    assert got == [(0, 2, [], "one two"), (1, 27, [(1, 24, 3)], "so round and round it goes"), (2, 0, [], ""), (3, 0, [], ""),
                   (3, 0, [], "")]
    described = {r.doc_id: r for r in periodic_runs.describe_runs(found).collect()}
    assert tuple(described[1])[1:6] == (1, 1, 24, 3, 8000) and tuple(described[2])[1:6] == (0, None, None, None, None)
    assert described[1].runs_sha256 == hashlib.sha256(b"1,24,3\n").hexdigest()
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


# -- conversations -----------------------------------------------------------------------------
def _faults(rows):
    seen, faults = set(), []
    for role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _cheapest(rows):
    """Cost, edits and repaired rows by trying edits in order of cost, then of the alphabet."""
    after, names = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    faults, heap = _faults(rows), [(0, "", 0, "", ())]
    while heap:
        cost, edits, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, list(out)
        role = names[after[last]]
        if not edits.endswith("II"):
            heapq.heappush(heap, (cost + 3, edits + "I", at, role[0], (*out, (role, ""))))
        if at < len(rows):
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, out))
            if faults[at] not in ("blank", "duplicate"):
                own, text = rows[at]
                extra = cost + 3 * (faults[at] == "truncated")
                heapq.heappush(heap, (extra + 3, edits + "R", at + 1, role[0], (*out, (role, text))))
                if own[:1] == after[last] or own[:1] == "s" and not last:
                    heapq.heappush(heap, (extra, edits + "K", at + 1, own[:1], (*out, (own, text))))


@pytest.mark.parametrize("block_bits", [1, 12])
def test_conversations_are_repaired_at_the_least_cost(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversation_repair, "_BLOCK_BITS", block_bits)
    random = np.random.default_rng(5)
    # Made-up chat turns, some with broken structure; one conversation has no id.
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", None], ["Yes.", "No!", "and then", " ", None, "Why?", "Go on."]
    talks = {c or None: [(roles[random.integers(7)], texts[random.integers(7)]) for _ in range(random.integers(1, 7))] for c in range(25)}
    table = [(c, t or None, r, x, 0) for c, talk in talks.items() for t, (r, x) in enumerate(talk)]
    summary, repaired = conversation_repair.repair_conversations(
        spark.createDataFrame(table, "conv_id long, turn long, role string, text string, block int"))
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.block, r.place)):
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.sha256 for r in conversation_repair.text_digests(repaired).collect()}
    got = {r.conv_id: r for r in summary.collect()}
    assert len(got) == len(talks)
    for conv, talk in talks.items():
        rows = [(" " if r is None else r, " " if x is None else x) for r, x in talk]
        cost, edits, out = _cheapest(rows)
        faults, initials = _faults(rows), [r[0] for r, _ in rows]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert tuple(got[conv]) == (conv, 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits)
        assert lines.get(conv, []) == out
        assert digests.get(conv) == (hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest() if out else None)


def test_copies_of_a_row_and_missing_turns(spark):
    # Made-up chat turns: one row three times at the same turn, and a gap in the turns.
    rows = [(1, 2, "user", "Hm?")] * 3 + [(1, 6, "assistant", "Well.")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    summary, repaired = conversation_repair.repair_conversations(talks)
    assert [tuple(r) for r in summary.collect()] == [(1, 3, 0, 2, 0, 2, 8, "KDDK")]
    assert sorted((r.role, r.text) for r in repaired.collect()) == [("assistant", "Well."), ("user", "Hm?")]
    assert [df.count() for df in conversation_repair.repair_conversations(talks.limit(0))] == [0, 0]


def test_common_pairs_become_rules():
    symbols = np.array([1, 2, 1, 2, -1, 3, 3, 3, 3, 3, -1, 1, 2, -1])
    rules, left = conversation_repair.pair_rules(symbols, 9)

    def spell(symbol):
        return [symbol] if symbol < 9 else [x for part in rules[symbol - 9] for x in spell(part)]

    assert [x for s in left for x in spell(int(s))] == symbols.tolist()
    assert len(left) == 9


# -- URLs ------------------------------------------------------------------------------------
def test_patterns_match_like_regular_expressions():
    random = np.random.default_rng(1)
    patterns = [re.sub(r"\*{3,}", "**", "".join(random.choice(list("ab/*."), random.integers(0, 9)))) for _ in range(60)]
    texts = ["".join(random.choice(list("ab/."), random.integers(0, 12))) for _ in range(5000)]
    plain = [re.compile(re.escape(p).replace(r"\*\*", ".*").replace(r"\*", "[^/]*")) for p in patterns]
    expected = [next((k for k, p in enumerate(plain) if p.fullmatch(t)), -1) for t in texts]
    assert url_filter.Patterns(patterns).first([t.encode() for t in texts]).tolist() == expected


def test_the_longest_rule_decides(spark):
    cases = [
        ("http://Example.ORG/es/1?x#y", "example.org", "/es/1", "example.org/es/", "block"),
        ("http://www.example.org/en/12", "www.example.org", "/en/12", "example.org/en/1", "block"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://a.com/x/b.org/", "a.com", "/x/b.org/", None, "allow"),
        ("http://a.org?b", "a.org", "", None, "allow"),
        ("http://a.com/de/?http://b.org/", "a.com", "/de/", "com/de/", "block"),
        ("https://x.casino-y.net/ÄÖ", "x.casino-y.net", "/ÄÖ", None, "block"),
        ("no scheme.org/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("http://org/" + "a" * 20000, "org", "/" + "a" * 20000, "org/", "allow"),
    ]
    pages = spark.createDataFrame([(k, c[0], "x") for k, c in enumerate(cases)], "page_id int, url string, host string")
    judged = url_filter.judge_urls(pages.union(pages))
    assert sorted(judged.collect()) == sorted([(k, *c[1:]) for k, c in enumerate(cases)] * 2)
    assert url_filter.judge_urls(pages, rules=(), junk=()).where("verdict = 'allow'").count() == len(cases)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
