"""Secrets in text, found by one automaton that follows all rules at once.

A rule is a head and a tail: what introduces a secret (``token = "``) and the characters of the
secret itself. The heads' regular expressions and the tails are compiled into one deterministic
automaton by subset construction, which is then minimised and laid out as transition arrays.
Scanning a text costs one array look-up per byte, however many rules there are.

Per rule, matches are taken from the left and do not overlap. The automaton tells where a match
ends; its start is found by running the rule backwards from there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from operator import getitem

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\[(?:\\.|[^\]\\])*\]|.", re.DOTALL)
START = -1
END_OF_TEXT = b"\0"  # no rule's tail may hold it


@dataclass(frozen=True)
class SecretRule:
    """``head`` followed by characters of the class ``tail``, as many as there are.

    Matches with fewer than ``tail_at_least`` of these, or shorter than ``at_least`` in all, are
    no secrets, though the text they cover is used up. ``head`` may hold ASCII characters,
    classes, groups, ``|``, ``?``, ``*`` and ``+``.
    """

    kind: str
    head: str
    tail: str
    tail_at_least: int = 1
    at_least: int = 1
    any_case: bool = False


# Assignments to telling names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6, any_case=True),
    SecretRule("access", "AKIA", "[A-Z0-9]", at_least=20),
    SecretRule("hex", "", "[0-9a-f]", 24),
)
# Forms that well-known services give their tokens, and private keys in text form.
RULES = BASE_RULES + (
    SecretRule("github", "gh[pousr]_", "[A-Za-z0-9]", at_least=40),
    SecretRule("slack", "xox[abprs]-", "[A-Za-z0-9-]", at_least=20),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", at_least=40),
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY----", "-"),
)


def _bytes_of(token: str, any_case: bool) -> frozenset[int]:
    matches = re.compile(token, re.DOTALL | (re.IGNORECASE if any_case else 0)).fullmatch
    return frozenset(b for b in range(128) if matches(chr(b)))


class Pattern:
    """A regular expression as an automaton with one state per character place.

    ``follow[p]`` holds the places that may come after place ``p``; ``START`` is the state before
    the first character.
    """

    def __init__(self, regex: str, any_case: bool = False):
        self.places: list[frozenset[int]] = []
        self.follow: dict[int, set[int]] = {START: set()}
        self._any_case = any_case
        self._left = TOKEN.findall(regex)[::-1]
        empty, self.follow[START], self.last = self._choice()
        if self._left:
            raise ValueError(f"unbalanced parentheses in {regex!r}")
        if empty:
            self.last = self.last | {START}

    def _choice(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = self._sequence()
        while self._left and self._left[-1] == "|":
            self._left.pop()
            other = self._sequence()
            empty, first, last = empty or other[0], first | other[1], last | other[2]
        return empty, first, last

    def _sequence(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = True, set(), set()
        while self._left and self._left[-1] not in "|)":
            e, f, l = self._repeated()
            for place in last:
                self.follow[place] |= f
            first = first | f if empty else first
            last = last | l if e else l
            empty = empty and e
        return empty, first, last

    def _repeated(self) -> tuple[bool, set[int], set[int]]:
        token = self._left.pop()
        if token == "(":
            empty, first, last = self._choice()
            if not self._left or self._left.pop() != ")":
                raise ValueError("unbalanced parentheses")
        else:
            place = len(self.places)
            self.places.append(_bytes_of(token, self._any_case))
            self.follow[place] = set()
            empty, first, last = False, {place}, {place}
        sign = self._left.pop() if self._left and self._left[-1] in "?*+" else ""
        if sign and sign in "*+":
            for place in last:
                self.follow[place] |= first
        return empty or sign in ("?", "*"), first, last

    def step(self, states: frozenset[int], byte: int) -> frozenset[int]:
        return frozenset(q for p in states for q in self.follow[p] if byte in self.places[q])


class _RuleStates:
    """How far a rule has come: a number of tail characters, or the open heads, oldest first."""

    def __init__(self, rule: SecretRule):
        self.need = rule.tail_at_least
        self.has_head = bool(rule.head)
        self.head = Pattern(rule.head, rule.any_case)
        self.tail = _bytes_of(rule.tail, rule.any_case)
        self.whole = Pattern(f"({rule.head}){rule.tail}+" if rule.head else f"{rule.tail}+", rule.any_case)
        self.before: dict[int, set[int]] = {p: set() for p in range(START, len(self.whole.places))}
        for p, followers in self.whole.follow.items():
            for q in followers:
                self.before[q].add(p)
        self._back: dict[tuple[frozenset[int], int], frozenset[int]] = {}

    def step(self, state, byte: int):
        """(next state, how the match that ended here went: None, False for too short, True)."""
        ended = None
        if isinstance(state, int):
            if byte in self.tail:
                return min(state + 1, self.need), None
            ended = True if state >= self.need else False if self.has_head else None
            state = ()
        open_heads, seen = [], set()
        for places in (*state, frozenset({START})):
            if byte in self.tail and places & self.head.last:
                if open_heads:
                    raise ValueError("a secret may begin inside the head of an earlier one")
                return 1, ended
            moved = self.head.step(places, byte) - seen
            if moved:
                open_heads.append(moved)
                seen |= moved
        return tuple(open_heads), ended

    def start_of(self, data: bytes, end: int, free: int) -> int:
        """Start of the longest match that ends at ``end`` and begins at ``free`` or later."""
        states, start = frozenset(self.whole.last), end
        for at in range(end - 1, free - 1, -1):
            key = states, data[at]
            if key not in self._back:
                self._back[key] = frozenset(q for p in states if p != START and data[at] in self.whole.places[p] for q in self.before[p])
            states = self._back[key]
            if START in states:
                start = at
            if not states:
                break
        return start


class SecretScanner:
    """The minimised automaton of a set of rules, as nested transition arrays."""

    def __init__(self, rules: tuple[SecretRule, ...]):
        self.rules = rules
        self.parts = [_RuleStates(rule) for rule in rules]
        if any(END_OF_TEXT[0] in part.tail for part in self.parts):
            raise ValueError("a tail must not hold the character that ends a text")
        self.start = self._rows(*self._subsets())

    def _subsets(self) -> tuple[np.ndarray, np.ndarray, list]:
        """Next state by state and kind of byte, the kind of each byte, and each state's ended matches."""
        classes = [c for part in self.parts for c in (part.tail, *part.head.places)]
        kinds: dict[tuple, int] = {}
        kind_of = np.array([kinds.setdefault(tuple(b in c for c in classes), len(kinds)) for b in range(256)])
        samples = [int(np.flatnonzero(kind_of == k)[0]) for k in range(len(kinds))]
        first = ((),) * len(self.parts), ()
        numbers, todo, table = {first: 0}, [first], []
        steps = [{} for _ in self.parts]
        for states, _ in todo:  # grows while it is read
            row = []
            for byte in samples:
                moves = []
                for part, known, state in zip(self.parts, steps, states):
                    if (state, byte) not in known:
                        known[state, byte] = part.step(state, byte)
                    moves.append(known[state, byte])
                after = tuple(m[0] for m in moves), tuple((i, m[1]) for i, m in enumerate(moves) if m[1] is not None)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                row.append(numbers[after])
            table.append(row)
        return np.array(table), kind_of, [ended for _, ended in todo]

    @staticmethod
    def _rows(table: np.ndarray, kind_of: np.ndarray, ended: list) -> list:
        """Merges states that no text can tell apart; each row holds the next row for every byte
        and, last, the matches that ended on the way into it."""
        reports = {e: i for i, e in enumerate(dict.fromkeys(ended))}
        group = np.array([reports[e] for e in ended])
        while True:
            _, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
            if finer.max() == group.max():
                break
            group = finer
        rows = [[] for _ in range(group.max() + 1)]
        for state in np.unique(group, return_index=True)[1].tolist():
            rows[group[state]] += [rows[g] for g in group[table[state]][kind_of].tolist()] + [ended[state]]
        return rows[group[0]]

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(start, rule number, end) of every secret, in characters, by start and rule."""
        data = text.encode("utf-8")
        rows = accumulate(data + END_OF_TEXT, getitem, initial=self.start)
        found, free = [], [0] * len(self.rules)
        for end, row in enumerate(rows, -1):
            if row[256]:
                for rule, long_enough in row[256]:
                    if long_enough:
                        start = self.parts[rule].start_of(data, end, free[rule])
                        if end - start >= self.rules[rule].at_least:
                            found.append((start, rule, end))
                    free[rule] = end
        if len(data) == len(text) or not found:
            return iter(sorted(found))
        places, at, characters = {}, 0, 0
        for place in sorted({p for start, _, end in found for p in (start, end)}):
            characters += len(data[at:place].decode("utf-8"))
            places[place], at = characters, place
        return iter(sorted((places[start], rule, places[end]) for start, rule, end in found))


@lru_cache(maxsize=4)
def _scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) in characters, end exclusive.

    Ordered by start, then by the order of the rules. NULL and empty texts have none. One row per
    input row; an existing column ``secrets`` is replaced.
    """

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        scanner = _scanner(rules)
        return texts.map(lambda text: [
            {"kind": rules[rule].kind, "start": start, "end": end} for start, rule, end in scanner.spans(text or "")])

    return docs.withColumn("secrets", scan(text_col))
