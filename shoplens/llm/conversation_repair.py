"""Repairing conversations so that they can be trained on.

A sound conversation has an optional system turn and then pairs of a user turn and an assistant
turn. Turns that break this order are kept, given another role, deleted, or filled in by empty
turns, whichever costs least over the whole conversation; blank and repeated turns always go.

The cheapest edits are found by depth-first branch and bound over an explicit stack. A bound for
every suffix says what its turns cost at least, so a prefix that cannot end within the best known
cost is cut; a table per turn and last role cuts prefixes that come later and cost no less. Edits
are tried in alphabetical order, so the first complete answer at the least cost is also the first
in alphabetical order.

Conversations are dealt over tasks by id and stream through them: each arrives twice in order,
first as a few bytes per turn, from which its edits are found, then with its text. No
conversation's text is ever held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
FAULTS = ("blank", "duplicate", "truncated")
ROWS_AT_ONCE = 2000

# What the last turn was, and for each the role that must follow and the state it leads to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (USER, USER, ASSISTANT, USER)
COMPLETE = (NOTHING, ASSISTANT)


def _kept_state(state: int, initial: str) -> int | None:
    """State after keeping a turn whose role begins with ``initial``; None where it may not stand."""
    if initial == NEXT_ROLE[state][0]:
        return NEXT_STATE[state]
    return SYSTEM if initial == "s" and state == NOTHING else None


def _choices(state: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of every way to deal with a turn, in alphabetical order."""
    yield DELETE, COSTS[DELETE], state
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        kept = _kept_state(state, initial)
        if kept is not None:
            yield KEEP, COSTS[KEEP] + extra, kept
        yield REROLE, COSTS[REROLE] + extra, NEXT_STATE[state]


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs by state when up to two turns may be filled in first."""
    for _ in range(2):
        costs = [min(cost, COSTS[INSERT] + costs[NEXT_STATE[state]]) for state, cost in enumerate(costs)]
    return costs


def _suffix_bounds(turns: list[tuple[str, str | None]]) -> tuple[np.ndarray, int]:
    """What the turns from each one on cost at least, whatever came before, and the least cost of all."""
    bounds = np.zeros(len(turns) + 1, np.int64)
    costs = _with_inserts([0 if state in COMPLETE else 1 << 40 for state in range(4)])
    known: dict[tuple, list[int]] = {}
    for i in range(len(turns) - 1, -1, -1):
        low = min(costs)
        key = *turns[i], *(c - low for c in costs)
        if key not in known:
            known[key] = _with_inserts([min(cost + key[2 + after] for _, cost, after in _choices(state, *turns[i])) for state in range(4)])
        costs = [low + c for c in known[key]]
        bounds[i] = min(costs)
    return bounds, costs[NOTHING]


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """(cost, edits) that make a conversation sound; of equal costs the first in the alphabet.

    ``turns`` holds the first letter of each turn's role and its fault, if any.
    """
    bounds, limit = _suffix_bounds(turns)
    reached: dict[tuple[int, int], int] = {}
    edits: list[str] = []
    stack = [(0, NOTHING, 0, 0, "")]
    while stack:
        turn, state, cost, depth, edit = stack.pop()
        if reached.get((turn, state), limit + 1) <= cost:
            continue
        reached[turn, state] = cost
        edits[max(depth - 1, 0):] = edit
        if turn == len(turns) and state in COMPLETE:
            return cost, "".join(edits)  # nothing can cost less than the limit
        steps = [(INSERT, turn, COSTS[INSERT], NEXT_STATE[state])]
        if turn < len(turns):
            steps += [(e, turn + 1, c, after) for e, c, after in _choices(state, *turns[turn])]
        for e, at, more, after in sorted(steps, reverse=True):
            if cost + more + bounds[at] <= limit:
                stack.append((at, after, cost + more, depth + 1, e))
    raise AssertionError("a conversation can always be emptied")


def apply_edits(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str | None, str | None]]:
    """(edit, role, text) in order; deleted turns have neither role nor text."""
    turns, state = iter(turns), NOTHING
    for edit in edits:
        role, text = (None, "") if edit == INSERT else next(turns)
        if edit == DELETE:
            yield edit, None, None
            continue
        if edit == KEEP:
            state = _kept_state(state, role[:1])
        else:
            role, state = NEXT_ROLE[state], NEXT_STATE[state]
        yield edit, role, text


def _dealt(conversations: DataFrame) -> DataFrame:
    """Every turn twice, dealt by conversation and in order: first without, then with its text.

    Turns with the same number are ordered by role and a hash of the text.
    """
    given = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                 F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id").withColumn("mark", F.xxhash64("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), FAULTS[0]).when(F.row_number().over(same) > 1, FAULTS[1])
             .when(~F.col("text").rlike(f"[.!?][{SPACE}]*\\z"), FAULTS[2]))
    return (given.withColumn("fault", fault).withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn("text", F.when(F.col("with_text"), F.col("text")))
            .sortWithinPartitions("conv_id", "with_text", F.asc_nulls_first("turn"), "role", "mark")
            .select("conv_id", "with_text", "turn", "role", "fault", "text"))


def _stream(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, turn numbers, [(role initial, fault)], iterator over (role, text)) one by one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conversation, both in groupby(rows, itemgetter(0)):
        for with_text, part in groupby(both, itemgetter(1)):
            if with_text:
                yield conversation, numbers, turns, ((row[3], row[5]) for row in part)
            else:
                numbers, turns = [], []
                for _, _, number, role, fault, _ in part:
                    numbers.append(number)
                    turns.append((role[:1], fault))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the repaired turns of every conversation in order.

    Deleted turns keep a row with edit ``D`` and NULL as role and text; filled-in turns have the
    edit ``I`` and an empty text. ``conversations`` needs conv_id (a 64-bit integer), turn, role and
    text; other columns are left out. A NULL role or text counts as one space, and rows with NULL
    as conv_id form one conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conversation, place, *done) for conversation, _, turns, texts in _stream(batches)
                         for place, done in enumerate(apply_edits(cheapest_edits(turns)[1], texts))), schema)

    return _dealt(conversations).mapInArrow(repaired, "conv_id long, place long, edit string, role string, text string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost, edits and digest of its repair.

    ``gaps`` counts the turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault; ``illegal`` counts neighbours
    whose roles may not follow each other. ``audit`` has a letter per edit (K keep, R other role,
    D delete, I fill in). ``repaired_sha256`` is the hash of the repaired turns, written as
    ``role:text`` and joined by line breaks. Input as for ``repair_conversations``.
    """
    names = ("gaps", *FAULTS, "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in names], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def reports(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, numbers, turns, texts in _stream(batches):
            known = {n for n in numbers if n is not None}
            gaps = max(known) - min(known) + 1 - len(known) if known else 0
            faults = [fault for _, fault in turns]
            illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
            cost, audit = cheapest_edits(turns)
            digest, between = hashlib.sha256(), b""
            for edit, role, text in apply_edits(audit, texts):
                if edit != DELETE:
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            yield conversation, gaps, *map(faults.count, FAULTS), illegal, cost, audit, digest.hexdigest()

    return _dealt(conversations).mapInArrow(
        lambda batches: _batches(reports(batches), schema),
        f"conv_id long, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string")
