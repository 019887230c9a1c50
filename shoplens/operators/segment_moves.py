"""Moves of customers between RFM segments from one month start to the next.

A customer's segment only changes when they order or when enough days have passed since, so their
history is a short list of stretches in one segment. A stretch counts as one move at its first
month start and as a stay at all later ones; stays are counted by adding one where they begin,
taking one where they end, and summing over the months. No row per customer and month is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.marts import SEGMENT_OTHER, SEGMENT_RULES, segment_label

NEW = "new"
SEGMENTS = [*dict.fromkeys([label for _, _, label in SEGMENT_RULES] + [SEGMENT_OTHER])]
NO_END = 1_000_000


def _next_month(day: Column) -> Column:
    return F.add_months(F.trunc(day, "month"), 1)


def segment_stretches(orders: DataFrame) -> DataFrame:
    """(customer_id, customer_segment, first, last): month starts at which a customer is in a segment."""
    days = orders.groupBy("customer_id", F.to_date("order_date").alias("day")).agg(F.count("*").alias("orders"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    end = orders.agg(_next_month(F.max("order_date").cast("date")).alias("end"))
    known = days.select("customer_id", "day", F.sum("orders").over(by_day).alias("frequency"), F.lead("day").over(by_day).alias("next_day"))
    # Days since the last order at which the label may change, with the end of each such stretch.
    limits = sorted({days for days, _, _ in SEGMENT_RULES})
    steps = [F.struct(F.lit(low + 1).alias("low"), F.lit(high).alias("recency_days")) for low, high in zip([0, *limits], [*limits, NO_END])]
    stretches = known.select("customer_id", "day", "frequency", "next_day", F.inline(F.array(*steps)))
    first = F.add_months(F.trunc(F.date_add("day", F.col("low") - 1), "month"), 1)
    last = F.trunc(F.least(F.when(F.col("recency_days") < NO_END, F.date_add("day", F.col("recency_days"))), "next_day", "end"), "month")
    return (stretches.join(F.broadcast(end)).select("customer_id", segment_label().alias("customer_segment"), first.alias("first"), last.alias("last"))
            .where("first <= last"))


def rfm_segment_moves(orders: DataFrame) -> DataFrame:
    """(snapshot_date, from_segment, to_segment, customers) for every month start after the first
    order up to the month after the last one."""
    stretches = segment_stretches(orders)
    before = F.coalesce(F.lag("customer_segment").over(Window.partitionBy("customer_id").orderBy("first")), F.lit(NEW))
    moves = (stretches.select(F.col("first").alias("snapshot_date"), before.alias("from_segment"), F.col("customer_segment").alias("to_segment"))
             .groupBy("snapshot_date", "from_segment", "to_segment").agg(F.count("*").alias("customers")))
    ends = stretches.where("first < last").select("customer_segment", F.inline(F.array(
        F.struct(_next_month(F.col("first")).alias("snapshot_date"), F.lit(1).alias("change")),
        F.struct(_next_month(F.col("last")).alias("snapshot_date"), F.lit(-1).alias("change")))))
    months = orders.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).where("a IS NOT NULL").select(F.explode(F.sequence(
        _next_month(F.col("a").cast("date")), _next_month(F.col("b").cast("date")), F.expr("INTERVAL 1 MONTH"))).alias("snapshot_date"))
    every = months.select("snapshot_date", F.explode(F.array(*map(F.lit, SEGMENTS))).alias("customer_segment"), F.lit(0).alias("change"))
    # One row per month and segment from here on.
    changes = ends.unionByName(every).groupBy("customer_segment", "snapshot_date").agg(F.sum("change").alias("change"))
    stays = changes.select("snapshot_date", F.col("customer_segment").alias("from_segment"), F.col("customer_segment").alias("to_segment"),
                           F.sum("change").over(Window.partitionBy("customer_segment").orderBy("snapshot_date")).alias("customers"))
    return (moves.unionByName(stays).groupBy("snapshot_date", "from_segment", "to_segment").agg(F.sum("customers").alias("customers"))
            .where("customers > 0"))


# DuckDB statement that labels every customer at every month start, used by the tests.
RFM_SEGMENT_MOVES_SQL = """
WITH s AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(order_date)) + INTERVAL 1 MONTH,
                                              date_trunc('month', MAX(order_date)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS d FROM shop_orders),
x AS (SELECT d, customer_id, COUNT(*) AS n, date_diff('day', CAST(MAX(order_date) AS DATE), d) AS r
      FROM s JOIN shop_orders ON order_date < d GROUP BY 1, 2),
l AS (SELECT d, customer_id, CASE WHEN r <= 30 AND n >= 5 THEN 'Frequency Recent Customer' WHEN r <= 90 AND n >= 2 THEN 'Repeat Customer'
                                  WHEN r <= 90 THEN 'Needs Attention' ELSE 'other' END AS seg FROM x)
SELECT a.d AS snapshot_date, COALESCE(b.seg, 'new') AS from_segment, a.seg AS to_segment, CAST(COUNT(*) AS BIGINT) AS customers
FROM l a LEFT JOIN l b ON a.customer_id = b.customer_id AND b.d = CAST(a.d - INTERVAL 1 MONTH AS DATE) GROUP BY 1, 2, 3
"""
