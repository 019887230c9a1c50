"""Periodic runs against a direct search over all periods."""

import random

import numpy as np

from shoplens.llm import periodic_runs
from shoplens.llm.periodic_runs import CommonExtensions, collapse_runs, find_runs


def by_search(words: list[int]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def texts(draw: random.Random, count: int, longest: int, largest_period: int):
    for _ in range(count):
        size, letters = draw.randint(0, longest), draw.choice([1, 2, 3, 5])
        words = [draw.randrange(letters) for _ in range(size)]
        if size > 10 and draw.random() < 0.7:
            at, period = draw.randrange(size // 2), draw.randint(1, largest_period)
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
            if draw.random() < 0.5:
                words[draw.randrange(size)] = 9
        yield words


def test_equals_a_direct_search():
    draw = random.Random(7)
    for words in [*texts(draw, 3000, 60, 9), *texts(draw, 60, 900, 150)]:
        assert find_runs(np.array(words, np.int64)) == by_search(words), words


def test_texts_longer_than_the_shared_grid(monkeypatch):
    monkeypatch.setattr(periodic_runs, "GRID_WORDS", 0)
    for words in texts(random.Random(8), 500, 80, 12):
        assert find_runs(np.array(words, np.int64)) == by_search(words), words


def test_common_extensions():
    draw = random.Random(9)
    for words in texts(draw, 200, 200, 40):
        if len(words) < 2:
            continue
        index, size = CommonExtensions(np.array(words)), len(words)
        one = np.array([draw.randrange(size) for _ in range(50)])
        other = (one + np.array([draw.randint(1, size - 1) for _ in one])) % size
        expected = [next((k for k in range(size) if max(a, b) + k >= size or words[a + k] != words[b + k]), size) for a, b in zip(one, other)]
        assert index.of(one, other).tolist() == expected


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, " a b " * 4, 0), (3, " a b " * 4, 0), (4, "x y " * 6, 0)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert [r["collapsed"] for r in found] == ["", "", "a b", "a b", "x y"]
    assert found[0]["strongest"] is None and tuple(found[2]["strongest"]) == (0, 8, 2) and tuple(found[4]["runs"][0]) == (0, 6, 1)
    assert collapse_runs(spark.createDataFrame([], "text string")).collect() == []
