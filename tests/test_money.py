"""Money ratios and averages round exactly, halves away from zero."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.money import average, ratio

amounts = st.integers(min_value=-10**15, max_value=10**15).map(lambda c: Decimal(c).scaleb(-2))
counts = st.integers(min_value=0, max_value=10**9)


def exact(n: Decimal, d: Decimal, places: int, scale: int = 1):
    if d == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 60
        return (n * scale / d).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(amounts, counts), min_size=50, max_size=200))
def test_ratio_and_average_are_exact(spark, pairs):
    # exact ties of the kind 201.00 / 200 -> 1.005 are added to every batch
    pairs = pairs + [(Decimal("201.00"), 200), (Decimal("-201.00"), 200), (Decimal("1.00"), 8), (Decimal("0.00"), 0)]
    df = spark.createDataFrame([(n, c) for n, c in pairs], "n decimal(20,2), c bigint")
    rows = df.select("n", "c", ratio("n", "c").alias("r2"), average("n", "c").alias("r6"),
                     ratio("c", F.col("n"), places=2, scale_numerator=100).alias("pct")).collect()
    for r in rows:
        assert r["r2"] == exact(r["n"], Decimal(r["c"]), 2)
        assert r["r6"] == exact(r["n"], Decimal(r["c"]), 6)
        expected_pct = exact(Decimal(r["c"]), r["n"], 2, 100)
        if expected_pct is not None and abs(expected_pct) >= Decimal("1e18"):
            continue
        assert r["pct"] == expected_pct
