"""Periodic runs of words: stretches that repeat one pattern at least four times.

Every run of period q that is long enough covers several neighbouring points of the grid
0, q, 2q, ..., so the grids of all periods, n log n points together, meet every run. Where
neighbouring grid points hold equal words, the run's ends follow from how far the text agrees
with itself q words later. That question, the longest common extension of two places, is
answered by an index over a difference cover: of every 16 places only 7 are sampled, yet any two
places reach samples after the same few words. Only suffixes at samples are sorted; the extension
of two samples is a range minimum over the sorted order, kept in a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CYCLE = 16
# Any difference modulo 16 occurs between two of these places.
COVER = np.array([0, 1, 2, 3, 4, 8, 12])
MIN_WORDS = 6
MIN_REPEATS = 4
PLACES_AT_ONCE = 1 << 16
GRID_WORDS = 1 << 15


def _shifts() -> np.ndarray:
    """For two places modulo the cycle, after how many words both are samples."""
    sampled = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
    return np.array([[next(s for s in range(CYCLE) if sampled[a + s] and sampled[b + s]) for b in range(CYCLE)] for a in range(CYCLE)])


SHIFTS = _shifts()


class CommonExtensions:
    """How many words agree from two places of a text on."""

    def __init__(self, words: np.ndarray):
        """``words`` holds a number from 0 on for each word."""
        self.size = len(words)
        self.words = np.concatenate([words.astype(np.int64), np.full(2 * CYCLE, -1)])
        places = np.arange(self.size)
        self.samples = places[np.isin(places % CYCLE, COVER)]
        self.rank_of = np.full(self.size + 2 * CYCLE, -1)
        levels = self._sort()
        order = np.argsort(levels[-1][1])
        self.rank_of[self.samples[order]] = np.arange(len(order))
        self.minima = [self._neighbours(levels, self.samples[order])]
        while 2 << len(self.minima) - 1 <= len(self.minima[0]):
            half, last = 1 << len(self.minima) - 1, self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _sort(self) -> list[tuple[int, np.ndarray]]:
        """(length, ranks of the samples by their first so many words), until all ranks differ."""
        count, width = len(self.samples), int(self.words.max()) + 2
        ranks = np.zeros(count, np.int64)
        for step in range(CYCLE):
            ranks = np.unique(ranks * width + self.words[self.samples + step] + 1, return_inverse=True)[1]
        levels = [(CYCLE, ranks)]
        number = np.full(self.size, -1)
        number[self.samples] = np.arange(count)
        while ranks.max() + 1 < count:
            length = levels[-1][0]
            later = self.samples + length
            follower = np.where(later < self.size, ranks[number[np.minimum(later, self.size - 1)]], -1)
            ranks = np.unique(ranks * (count + 1) + follower + 1, return_inverse=True)[1]
            levels.append((2 * length, ranks))
        self._number = number
        return levels

    def _neighbours(self, levels: list[tuple[int, np.ndarray]], ordered: np.ndarray) -> np.ndarray:
        """Common extension of each sample with the next in sorted order."""
        one, other = ordered[:-1], ordered[1:]
        common = np.zeros(len(one), np.int64)
        for length, ranks in reversed(levels):
            a, b = one + common, other + common
            inside = np.maximum(a, b) < self.size
            a, b = np.where(inside, a, 0), np.where(inside, b, 0)
            common += length * (inside & (ranks[self._number[a]] == ranks[self._number[b]]))
        return common + self._near(one + common, other + common)

    def _near(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Agreeing words from two places on, compared one by one up to a full cycle."""
        common, open_ = np.zeros(len(one), np.int64), np.arange(len(one))
        for step in range(CYCLE):
            a, b = one[open_] + step, other[open_] + step
            open_ = open_[(np.maximum(a, b) < self.size) & (self.words[np.minimum(a, self.size)] == self.words[np.minimum(b, self.size)])]
            if not len(open_):
                break
            common[open_] += 1
        return common

    def of(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Agreeing words from each place in ``one`` and its different place in ``other`` on."""
        if len(one) > PLACES_AT_ONCE:
            cuts = range(PLACES_AT_ONCE, len(one), PLACES_AT_ONCE)
            return np.concatenate([self.of(a, b) for a, b in zip(np.split(one, cuts), np.split(other, cuts))])
        common = self._near(one, other)
        shift = SHIFTS[one % CYCLE, other % CYCLE]
        a, b = self.rank_of[one + shift], self.rank_of[other + shift]
        far = np.flatnonzero((common >= shift) & (a >= 0) & (b >= 0))
        if len(far):
            low, high = np.minimum(a, b)[far], np.maximum(a, b)[far]
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                at = level == k
                common[far[at]] = shift[far[at]] + np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k))])
        return common


@lru_cache(maxsize=1)
def _grid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grid points of all periods, the period of each, and the last of the four places in a row
    that begin there; ordered by that place, so that a text's own grid is the first part."""
    periods = np.arange(1, GRID_WORDS // 3 + 1)
    counts = (GRID_WORDS - 3 * periods - 1) // periods + 1
    period = np.repeat(periods, counts)
    point = (np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)) * period
    order = np.argsort(point + 3 * period, kind="stable")
    return point[order], period[order], (point + 3 * period)[order]


def _grid_hits(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(period, grid points) where four grid points in a row hold equal words, by period."""
    if len(words) <= GRID_WORDS:
        point, period, last = _grid()
        count = np.searchsorted(last, len(words))
        hits = np.flatnonzero(words[point[:count]] == words[last[:count]])
        for step in (1, 2):
            hits = hits[words[point[hits]] == words[point[hits] + step * period[hits]]]
        for found in np.unique(period[hits]).tolist():
            yield found, np.sort(point[hits[period[hits] == found]])
        return
    for found in range(1, len(words) // MIN_REPEATS + 1):
        grid = words[::found]
        same = grid[1:] == grid[:-1]
        if b"\1\1\1" in same.tobytes():
            yield found, np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * found


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period; ``words`` as numbers from 0 on.

    A run is a stretch of smallest period q that no neighbouring word extends, with at least
    ``MIN_REPEATS`` periods and ``MIN_WORDS`` words.
    """
    runs, index = [], None
    reach = np.zeros(len(words), np.int64)  # for each word, how far the runs that hold it go
    for period, at in _grid_hits(words):
        index = index or CommonExtensions(words)
        # A known run that covers this much has a period that divides this one.
        at = at[reach[at] <= at + 3 * period]
        common = index.of(at, at + period)
        at, common = at[common > 2 * period], common[common > 2 * period]
        before = np.maximum(at - period, 0)
        first = (at == 0) | (index.of(before, at + (at == 0)) < period)
        at, end = at[first], at[first] + period + common[first]
        low, high = np.maximum(at - period + 1, 0), at.copy()
        while (low < high).any():
            middle = (low + high) // 2
            inside = index.of(middle, middle + period) >= at - middle
            low, high = np.where(inside, low, middle + 1), np.where(inside, middle, high)
        for start, stop in zip(high.tolist(), end.tolist()):
            if stop - start >= max(MIN_WORDS, MIN_REPEATS * period):
                runs.append((start, stop - start, period))
                np.maximum(reach[start:stop], stop, out=reach[start:stop])
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _numbered(words: list[bytes]) -> np.ndarray:
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        depth = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            depth[start + period] += 1
            depth[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
    return b" ".join(words)


def _strongest(runs: list[tuple[int, int, int]]) -> int | None:
    """Place of the run with most repeats; of equals the first."""
    return max(range(len(runs)), key=lambda i: (Fraction(runs[i][1], runs[i][2]), -i), default=None)


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs``, ``strongest`` and ``collapsed``.

    ``runs`` holds (start, length, period) of every periodic run in words, ordered by start and
    period; ``strongest`` is the one with most repeats (NULL without runs). ``collapsed`` is the
    text with one period left of each run, words joined by single spaces. Words are the stretches
    between ASCII white space; NULL and empty texts have none. One row per input row; existing
    columns of these names are replaced. A text is handled whole within its task.
    """
    run_type = "struct<start:long,length:long,period:long>"

    @F.pandas_udf(f"runs array<{run_type}>, strongest {run_type}, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = text.encode("utf-8").split() if text else []
            runs = find_runs(_numbered(words))
            named = [dict(zip(("start", "length", "period"), run)) for run in runs]
            best = _strongest(runs)
            out.append((named, None if best is None else named[best], _collapse(words, runs).decode("utf-8")))
        return pd.DataFrame(out, columns=["runs", "strongest", "collapsed"])

    found = docs.withColumn("_runs_found", search(text_col))
    return found.select(*[f"`{c}`" for c in docs.columns if c not in ("runs", "strongest", "collapsed")], "_runs_found.*")
