"""Exact decimal arithmetic for money, averages and ratios.

Spark widens decimal sums to precision 38, and a quotient of two such values keeps only
six decimals, which can round a half the wrong way. These helpers cast the operands to
narrow decimals first so the quotient keeps 14 or more decimals, then round half away
from zero (``round``, not ``bround``). A zero or NULL denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"
AVERAGE_TYPE = "decimal(24,6)"


def money(col: Column | str) -> Column:
    """A money value as decimal(20,2)."""
    return F.col(col).cast(MONEY_TYPE) if isinstance(col, str) else col.cast(MONEY_TYPE)


def money_sum(col: Column | str) -> Column:
    """Sum of money values as decimal(20,2); NULL when every input is NULL."""
    return F.sum(col).cast(MONEY_TYPE)


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(numerator: Column | str, denominator: Column | str, places: int = 2,
          scale_numerator: int = 1, result_type: str | None = None) -> Column:
    """round(numerator * scale_numerator / denominator, places), half away from zero.

    The numerator is multiplied before dividing, so percentages are exact. NULL when the
    denominator is 0 or NULL.
    """
    num = _as_col(numerator).cast("decimal(30,8)")
    if scale_numerator != 1:
        num = (num * F.lit(scale_numerator)).cast("decimal(32,8)")
    den = _as_col(denominator).cast("decimal(20,2)")
    out = F.round(F.try_divide(num, F.nullif(den, F.lit(0).cast("decimal(20,2)"))), places)
    target = result_type or (MONEY_TYPE if places <= 2 else f"decimal({20 + places},{places})")
    return out.cast(target)


def average(total: Column | str, count: Column | str) -> Column:
    """total / count rounded to 6 places as decimal(24,6); NULL on a zero count."""
    return ratio(total, count, places=6, result_type=AVERAGE_TYPE)
