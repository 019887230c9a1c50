"""Encoding texts unit by unit: units that a tokenizer never merges across are looked up once."""

from __future__ import annotations

from collections.abc import Callable


class UnitCache(dict):
    """Results of ``make(unit)`` by unit, filled on first use.

    Holds at most ``limit`` units of up to ``LONGEST`` characters and starts afresh beyond that, so
    memory stays bounded whatever the texts hold; results do not depend on the limits.
    """

    LONGEST = 100

    def __init__(self, make: Callable, limit: int = 500_000):
        super().__init__()
        self._make = make
        self._limit = limit

    def __missing__(self, unit):
        value = self._make(unit)
        if len(unit) <= self.LONGEST:
            if len(self) >= self._limit:
                self.clear()
            self[unit] = value
        return value
