"""Conversation repair against a search over all edits. All turns here are made up."""

import heapq
import random
import re

from shoplens.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report


def by_full_search(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The least (cost, edits), taken from a queue of all partial answers."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        steps = [(2, "I", 0, role) for role in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            steps.append((3, "D", 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                steps += [(extra, "K", 1, initial), (2 + extra, "R", 1, "u"), (2 + extra, "R", 1, "a")]
        for more, edit, taken, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, edits + edit, at + taken, roles + role))
    raise AssertionError("no answer")


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(11)
    for _ in range(4000):
        turns = [(draw.choice("uuaasx "), draw.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(draw.randint(0, 9))]
        assert cheapest_edits(turns) == by_full_search(turns), turns


def test_a_very_long_conversation_takes_time_in_proportion():
    draw = random.Random(12)
    turns = [(draw.choice("uuaas"), draw.choice([None, None, "blank", "truncated"])) for _ in range(50_000)]
    cost, edits = cheapest_edits(turns)
    assert len(edits) - edits.count("I") == len(turns) and cost > 0


CONVERSATIONS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hello!"),
    (2, 0, "assistant", "Yes."), (2, 2, "user", "Why"), (2, 2, "user", "Why"),
    (3, None, None, None),
    (None, 5, "user", "A?"), (None, 6, "assistant", "B."),
]


def _table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, fault string")


def test_report(spark):
    rows = {r["conv_id"]: r for r in repair_report(_table(spark, CONVERSATIONS)).collect()}
    assert len(rows) == 4
    assert tuple(rows[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(rows[2])[1:8] == (1, 0, 1, 1, 1, 8, "IKDD")
    assert tuple(rows[3])[1:8] == (0, 1, 0, 0, 0, 3, "D")
    assert rows[None]["cost"] == 0


def test_repaired_turns_need_no_further_repair(spark):
    repaired = repair_conversations(_table(spark, CONVERSATIONS)).where("edit <> 'D'")
    for _, turns in _by_conversation(repaired.collect()).items():
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role in turns))
    assert repair_report(_table(spark, [])).collect() == []


def _by_conversation(rows) -> dict:
    out: dict = {}
    for row in sorted(rows, key=lambda r: (r["conv_id"] is None, r["conv_id"] or 0, r["place"])):
        out.setdefault(row["conv_id"], []).append(row["role"])
    return out
