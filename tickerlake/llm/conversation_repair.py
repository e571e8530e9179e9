"""The cheapest edits that give conversations a regular structure.

A regular conversation is empty, or an optional system row followed by pairs of user and assistant. Rows can be
kept (K), given the other role (R), deleted (D) or put in with an empty text (I). Blank rows and
copies of earlier ones have to go, and a row whose text breaks off costs extra unless it does.

What a stretch of rows costs depends on its rows' roles and faults alone, and on the role before and after it. That is a small
matrix, and the matrix of two stretches is the min-plus product of theirs. Conversations resemble each other,
so their rows are written as symbols, and the commonest pair of neighbours is replaced by a new symbol again and again. Every such rule
has its matrix worked out once, for all conversations of a block. Entries hold the edits as a tree of shared halves.

Blocks are slices of all rows in order, of bounded size, so a long conversation is spread over many tasks; its parts' matrices are
multiplied at the end. Texts stay out of all this and join the edits afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import map_rows, stored

KEEP, RESTORE, DELETE, CUT_OFF = 0, 3, 4, 3
#: Rows of a block: 2 to this power, copies of a row at the same turn counted once.
_BLOCK_BITS = 12
_SPACE = " \t\n\v\f\r"

# States: nothing yet, after a system row, after a user row, after an assistant row.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_STATES = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_LEGAL = ("su", "ua", "au")

Rope = str | tuple  # letters, or two ropes
Matrix = list[list[tuple[int, Rope] | None]]  # cheapest edits from state to state


# -- matrices ------------------------------------------------------------------------------
def _letters(rope: Rope) -> Iterator[str]:
    left = [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            yield from part
        else:
            left += (part[1], part[0])


def _precedes(a: Rope, b: Rope) -> bool:
    """Whether ``a`` comes before ``b``. Equally dear edits of the same rows never start with each other."""
    while isinstance(a, tuple) and isinstance(b, tuple) and a[0] is b[0]:
        a, b = a[1], b[1]
    return next((x < y for x, y in zip(_letters(a), _letters(b)) if x != y), False)


def _product(a: Matrix, b: Matrix) -> Matrix:
    out: Matrix = []
    for row in a:
        best: list = [None] * 4
        for first, then in zip(row, b):
            if first is None:
                continue
            for state, second in enumerate(then):
                if second is None:
                    continue
                cost, old = first[0] + second[0], best[state]
                if old is None or cost < old[0]:
                    best[state] = cost, (first[1], second[1])
                elif cost == old[0] and _precedes((first[1], second[1]), old[1]):
                    best[state] = cost, (first[1], second[1])
        out.append(best)
    return out


def _insertions() -> Matrix:
    """Any number of rows put in; more than two come back to an earlier state."""
    matrix: Matrix = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for count in range(3):
            matrix[start][state] = matrix[start][state] or (count * RESTORE, "I" * count)
            state = _NEXT[state]
    return matrix


def _one_row(who: str, fault: str) -> Matrix:
    matrix: Matrix = [[None] * 4 for _ in range(4)]
    for state in range(4):
        matrix[state][state] = DELETE, "D"
        if fault != "gone":
            extra = CUT_OFF if fault == "truncated" else 0
            matrix[state][_NEXT[state]] = RESTORE + extra, "R"
            kept = _STATES.get(who)
            if kept == _NEXT[state] or kept == _SYSTEM and state == _START:
                matrix[state][kept] = KEEP + extra, "K"
    return _product(_INSERT, matrix)


_INSERT = _insertions()
#: What a row can be, as far as its edits go, and the matrix of each: rows put in before it, then its own edit.
_KINDS = [("", "gone"), *((who, fault) for who in "sua-" for fault in ("", "truncated"))]
_KIND_MATRICES = [_one_row(*kind) for kind in _KINDS]


def pair_rules(symbols: np.ndarray, kinds: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Replace the commonest pair of neighbours by a new symbol until no pair occurs twice.

    Negative symbols separate sequences. Returns the pair behind each new symbol, from ``kinds`` on, and what is left.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        first = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
        pairs = symbols[first] << 32 | symbols[first + 1]
        values, counts = np.unique(pairs, return_counts=True)
        if not len(values) or counts.max() < 2:
            break
        pair = values[counts.argmax()]
        at = first[pairs == pair]
        a, b = int(pair >> 32), int(pair & 0xFFFFFFFF)
        if a == b:  # of overlapping pairs take every other one
            run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = kinds + len(rules)
        symbols = np.delete(symbols, at + 1)
        rules.append((a, b))
    return rules, symbols


def matrices(sequences: list[np.ndarray]) -> list[Matrix]:
    """The matrix of each sequence of row kinds; none may be empty."""
    rules, left = pair_rules(np.concatenate([np.append(s, -1) for s in sequences]), len(_KINDS))
    known = list(_KIND_MATRICES)
    for a, b in rules:
        known.append(_product(known[a], known[b]))
    out = []
    for part in np.split(left, np.flatnonzero(left < 0) + 1)[:-1]:
        total = known[part[0]]
        for symbol in part[1:-1]:
            total = _product(total, known[symbol])
        out.append(total)
    return out


def _cheapest(matrix: Matrix) -> tuple[int, str]:
    """Cost and edits from an empty conversation to a regular one."""
    ends = _product(matrix, _INSERT)[_START]
    best = ends[_ASSISTANT]
    if ends[_START] is not None and (ends[_START][0] < best[0] or ends[_START][0] == best[0] and _precedes(
            ends[_START][1], best[1])):
        best = ends[_START]
    return best[0], "".join(_letters(best[1]))


# -- rows ----------------------------------------------------------------------------------
def _rows(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """All rows, with ``same``, a digest that copies within a conversation share; null roles and texts are one space."""
    rows = conversations.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).isNotNull().alias("dated"),
        F.coalesce(F.col(turn).cast("long"), F.lit(0)).alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    name = F.coalesce(F.concat(F.lit("+"), F.col("conv_id").cast("string")), F.lit("-"))
    return rows.withColumn("same", F.unhex(F.md5(F.concat_ws("\0", name, F.length("role"), "role", "text"))))


def judge_rows(rows: DataFrame) -> DataFrame:
    """Rows without their texts, with ``fault``; ``copies`` counts equal ones at the same turn, which only the first
    of has the fault: the others are duplicates."""
    end = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    who = F.substring("role", 1, 1)
    notes = rows.groupBy(
        "conv_id", "dated", "turn", "same", F.when(who.isin(*_STATES), who).otherwise("-").alias("who"),
        fault.alias("fault")).agg(F.count("*").alias("copies"))
    first = notes.groupBy("same").agg(F.min(F.struct("dated", "turn")).alias("first"))
    again = (F.col("first") != F.struct("dated", "turn")) & (F.col("fault") != "blank")
    return notes.join(first, "same").withColumn("fault", F.when(again, "duplicate").otherwise(F.col("fault"))).drop("first")


_PART = ("conv_id {kind}, block long, state int, edits string, cost long, illegal long, who string, copies array<long>, "
         "dated array<boolean>, turn array<long>, same array<binary>, costs array<long>, audits array<string>")


def plan_edits(notes: DataFrame) -> DataFrame:
    """The edits of every conversation, in parts: rows in order, the state before them and a letter for each edit."""
    order = ["conv_id", "dated", "turn", "same"]
    placed = stored(notes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()), "rows_in_order").withColumn("block", F.shiftright("at", _BLOCK_BITS))
    schema = _PART.format(kind=notes.schema["conv_id"].dataType.simpleString())
    parts = stored(placed.groupBy("block").applyInArrow(_solve_block, schema), "parts")
    joined = parts.where("costs is not null").groupBy("conv_id").applyInArrow(_join_parts, schema)
    return parts.where("costs is null").union(joined).drop("costs", "audits")


def _illegal(who: str) -> int:
    return sum(a + b not in _LEGAL for a, b in zip(who, who[1:]))


def _solve_block(block: pa.Table) -> pa.Table:
    """A row for each conversation of the block. The first and last may go on in other blocks: they keep their matrix."""
    block = block.sort_by("at")
    columns = {name: block[name].to_pylist() for name in ("conv_id", "who", "fault", "copies", "dated", "turn", "same")}
    names = columns["conv_id"]
    cuts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
    number = {kind: k for k, kind in enumerate(_KINDS)}
    sequences = []
    for a, b in zip(cuts, cuts[1:]):
        kinds = []
        for who, fault, copies in zip(columns["who"][a:b], columns["fault"][a:b], columns["copies"][a:b]):
            kinds.append(number.get((who, fault), 0))
            kinds.extend([0] * (copies - 1))
        sequences.append(np.array(kinds, dtype=np.int64))
    out = []
    for k, (a, b, matrix) in enumerate(zip(cuts, cuts[1:], matrices(sequences))):
        who = "".join(w * n for w, n in zip(columns["who"][a:b], columns["copies"][a:b]))
        row = {"conv_id": names[a], "block": block["block"][0].as_py(), "state": _START, "illegal": _illegal(who), "who": who}
        row |= {name: columns[name][a:b] for name in ("copies", "dated", "turn", "same")}
        if k in (0, len(cuts) - 2):
            entries = [entry for line in matrix for entry in line]
            row |= {"costs": [e and e[0] for e in entries], "audits": [e and "".join(_letters(e[1])) for e in entries]}
        else:
            row["cost"], row["edits"] = _cheapest(matrix)
        out.append(row)
    return pa.Table.from_pylist(out, _part_schema(block))


def _part_schema(table: pa.Table) -> pa.Schema:
    many = {"copies": pa.int64(), "dated": pa.bool_(), "turn": pa.int64(), "same": pa.binary(), "costs": pa.int64(),
            "audits": pa.string()}
    return pa.schema([
        ("conv_id", table.schema.field("conv_id").type), ("block", pa.int64()), ("state", pa.int32()), ("edits", pa.string()),
        ("cost", pa.int64()), ("illegal", pa.int64()), ("who", pa.string()), *((n, pa.list_(t)) for n, t in many.items())])


def _join_parts(parts: pa.Table) -> pa.Table:
    """Solve one conversation from the matrices of its parts, and give each part its share of the edits."""
    rows = parts.sort_by("block").to_pylist()
    total = None
    for row in rows:
        entries = [None if c is None else (c, a) for c, a in zip(row["costs"], row["audits"])]
        matrix = [entries[k:k + 4] for k in range(0, 16, 4)]
        total = matrix if total is None else _product(total, matrix)
    cost, edits = _cheapest(total)
    at, state = 0, _START
    for k, row in enumerate(rows):
        row["state"], begin, left = state, at, len(row["who"])
        while left or k == len(rows) - 1 and at < len(edits):
            letter = edits[at]
            state = _after(state, letter, row["who"][len(row["who"]) - left] if letter != "I" else "")
            left -= letter != "I"
            at += 1
        row["edits"], row["cost"] = edits[begin:at], 0 if k else cost
        if k:
            row["illegal"] += _illegal(rows[k - 1]["who"][-1] + row["who"][0])
        row["costs"] = row["audits"] = None
    return pa.Table.from_pylist(rows, _part_schema(parts))


def _after(state: int, letter: str, who: str) -> int:
    return state if letter == "D" else _STATES[who] if letter == "K" else _NEXT[state]


# -- results -------------------------------------------------------------------------------
def summarise(notes: DataFrame, plan: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``, a row for each conversation."""
    def rows(fault: str):
        return F.when(F.col("fault") == fault, F.col("copies") if fault == "blank" else F.lit(1)).otherwise(0)

    spare = F.when(F.col("fault") == "blank", 0).otherwise(F.col("copies") - 1)
    turns = notes.groupBy("conv_id", "dated", "turn").agg(
        F.sum(rows("blank")).alias("blank"), F.sum(rows("duplicate") + spare).alias("duplicate"),
        F.sum(rows("truncated")).alias("truncated"))
    dated = F.when(F.col("dated"), F.col("turn"))
    faults = turns.groupBy("conv_id").agg(
        F.coalesce(F.max(dated) - F.min(dated) + 1 - F.count(dated), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    edits = plan.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_sort(F.collect_list(F.struct("block", "edits"))).alias("parts"))
    edits = edits.select(F.col("conv_id").alias("__conv"), "illegal", "cost", F.array_join("parts.edits", "").alias("audit"))
    return faults.join(edits, F.col("conv_id").eqNullSafe(F.col("__conv"))).drop("__conv")


def apply_edits(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations: ``(conv_id, block, place, role, text)``, in the order of block and place."""
    def edit(batches):
        for b in batches:
            found = []
            for conv, block, state, edits, who, *lists in zip(*(
                    b[c] if isinstance(b[c], list) else b[c].to_pylist()
                    for c in ("conv_id", "block", "state", "edits", "who", "copies", "dated", "turn", "same"))):
                sources = (source for copies, *source in zip(*lists) for source in [source] * copies)
                at = 0
                for place, letter in enumerate(edits):
                    source = (None, None, None) if letter == "I" else next(sources)
                    state = _after(state, letter, who[at] if letter != "I" else "")
                    at += letter != "I"
                    if letter != "D":
                        found.append((conv, block, place, None if letter == "K" else _ROLES[state], *source))
            if found:
                yield zip(*found)

    kind = rows.schema["conv_id"].dataType.simpleString()
    lines = map_rows(plan, edit, f"conv_id {kind}, block long, place long, new_role string, dated boolean, turn long, same binary")
    keys = ["same", "dated", "turn"]
    found = rows.groupBy(*keys).agg(F.first("role").alias("role"), F.first("text").alias("text"))
    kept = lines.where("same is not null").join(found, keys)
    made = lines.where("same is null").withColumns({"role": F.lit(None).cast("string"), "text": F.lit("")})
    columns = ["conv_id", "block", "place", F.coalesce("new_role", "role").alias("role"), "text"]
    return kept.select(*columns).union(made.select(*columns))


def text_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's lines ``role:text``, joined by line feeds.

    A digest has to read a conversation from start to end; it is read as a stream, never held as a whole.
    """
    def digest(batches):
        current, state = None, None
        for b in batches:
            done = []
            for conv, role, text in zip(b["conv_id"], b["role"], b["text"]):
                if state is None or conv != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            if done:
                yield zip(*done)
        if state is not None:
            yield [current], [state.hexdigest()]

    kind = repaired.schema["conv_id"].dataType.simpleString()
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
    return map_rows(ordered.select("conv_id", "role", "text"), digest, f"conv_id {kind}, sha256 string")


def repair_conversations(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest edits of each conversation, see ``summarise``, and its repaired rows, see ``apply_edits``.

    Rows are taken by turn, null turns first, and those of one turn by a digest of role and text. A row's first
    fault counts: blank, duplicate (role and text seen earlier in the conversation), or truncated (its last character but white
    space is none of ``.!?``). Null roles and texts count as one space, and rows
    without a conv_id as one conversation. Of equally cheap edits the alphabetically first are taken. Empty tables
    give empty results. ``conversations`` is read twice.
    """
    rows = _rows(conversations, conv_id, turn, role, text)
    notes = stored(judge_rows(rows), "judged_rows")
    plan = stored(plan_edits(notes), "edits")
    return summarise(notes, plan), apply_edits(rows, plan)
