"""Text helpers for writing exact DuckDB SQL over the raw tables.

The modules keep a DuckDB statement next to several models: an independent statement
of what the model returns, used by the tests. DuckDB divides decimals in floating point,
so these helpers divide scaled integers instead and round halves away from zero.
"""

from __future__ import annotations


def half_away_div(n: str, d: str) -> str:
    """round(n / d) to an integer, halves away from zero; NULL when d is 0 or NULL.

    ``n`` and ``d`` are integer expressions (cast to HUGEINT here)."""
    n_ = f"CAST(({n}) AS HUGEINT)"
    d_ = f"CAST(({d}) AS HUGEINT)"
    return (f"(CASE WHEN {d_} = 0 THEN NULL ELSE "
            f"sign({n_}) * sign({d_}) * ((2 * abs({n_}) + abs({d_})) // (2 * abs({d_}))) END)")


def scaled(n: str, places: int, out: str) -> str:
    """An integer count of units 10^-places as a decimal of type ``out``."""
    if places == 0:
        return f"CAST(({n}) AS {out})"
    unit = "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST(({n}) AS DECIMAL(32,0)) * CAST({unit} AS DECIMAL({places + 1},{places})) AS {out})"


def cents(money_expr: str) -> str:
    """A decimal money value with two places as an integer number of cents."""
    return f"CAST(({money_expr}) * 100 AS HUGEINT)"


def money_ratio(num_cents: str, den: str, places: int = 2, den_scale: int = 0,
                out: str = "DECIMAL(20,2)") -> str:
    """(num_cents / 100) / (den / 10^den_scale) rounded to ``places``.

    ``num_cents`` is an integer count of cents; ``den`` an integer count of
    10^-den_scale units."""
    k = 10 ** (places + den_scale)
    return scaled(half_away_div(f"({num_cents}) * {k}", f"({den}) * 100"), places, out)


def average_sql(total_cents: str, count: str) -> str:
    """total / count to six places as DECIMAL(24,6), for a money total in cents."""
    return money_ratio(total_cents, count, places=6, out="DECIMAL(24,6)")
