"""Orders without a successful payment in time, flagged while orders and payments stream in.

An order is due two hours after it was placed. The stream's clock is the latest order or payment
time seen. Orders that are not yet due wait in a table kept by the hour they fall due, so a
micro-batch opens only the hours that its clock has passed, however many orders wait. It judges
those orders, and any order already due that the batch itself brings or pays.

Rows may arrive in any order: a payment that turns up after its order was flagged updates the
flag, or withdraws it when the payment was in time after all. Only changes are written, each
once: a batch repeated after a restart finds its changes in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.store import PART, PartedTable, newest
from shoplens.streaming.common import run_stream, table_stream
from shoplens.streaming.orders_stream import ORDER_RANGE

MINUTES_TO_PAY = 120
COLUMNS = ["order_id", "customer_id", "order_date", "status", "due_at", "paid_at"]
HOUR = "yyyy-MM-dd-HH"


def counting_payments(payments: DataFrame) -> DataFrame:
    return payments.where("status = 'successful' AND paid_at IS NOT NULL").select("order_id", "paid_at")


def first_payments(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(F.min("paid_at").alias("paid_at"))


def judged(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with their first counting payment and whether they are overdue once due."""
    late = F.col("paid_at").isNull() | (F.col("paid_at") > F.col("due_at"))
    return orders.join(first_payments(payments), "order_id", "left").select(*COLUMNS, late.alias("overdue"))


class OverdueStream:
    def __init__(self, spark: SparkSession, root: str, files_per_part: int = 20, order_range: int = ORDER_RANGE):
        def table(name: str, part, merge) -> PartedTable:
            return PartedTable(spark, f"{root.rstrip('/')}/{name}", part, merge, files_per_part)

        self.range = F.floor(F.col("order_id") / F.lit(order_range)).cast("bigint")
        one_each = lambda rows: rows.dropDuplicates(["order_id"])
        self.orders = table("orders", self.range, one_each)
        self.payments = table("payments", self.range, first_payments)
        self.waiting = table("waiting", F.date_format("due_at", HOUR), one_each)
        self.flags = table("flags", self.range, newest(["order_id"], "_batch"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.flags.last_batch() >= batch_id:
            return
        batch = batch.cache()
        before = self.waiting.note()
        latest = batch.agg(F.max(F.coalesce("order_date", "paid_at"))).first()[0]
        clock = max(filter(None, (latest and latest.isoformat(), before)), default="")
        due = F.lit(clock or None).cast("timestamp_ntz") > F.col("due_at")
        orders = batch.where("kind = 'order'").withColumn("due_at", F.col("order_date") + F.expr(f"INTERVAL {MINUTES_TO_PAY} MINUTES"))
        orders = orders.select(*COLUMNS[:-1])
        self.orders.write(orders, batch_id)
        self.payments.write(first_payments(batch.where("kind = 'payment'")), batch_id)

        # Hours up to the clock's own are opened; orders of that hour that are not due yet go on waiting.
        hours = [p for p in self.waiting.parts() if p <= f"{PART}={_hour(clock)}"] if clock else []
        opened = (self.waiting.read(hours) if hours else orders.limit(0)).cache()
        paid = batch.where("kind = 'payment'").select("order_id").distinct()
        candidates = opened.where(due).select("order_id").union(orders.where(due).select("order_id")).union(paid).distinct().cache()
        parts = [f"{PART}={r[0]}" for r in candidates.select(self.range).distinct().collect()]
        now = judged(self.orders.read(parts).where(due).join(candidates, "order_id", "left_semi"), self.payments.read(parts))
        known = self.flags.read(parts)
        if known is None:
            changes = now.where("overdue")
        else:
            old = known.select("order_id", F.col("paid_at").alias("_paid_at"), F.col("overdue").alias("_overdue"))
            changed = (F.coalesce("_overdue", F.lit(False)) != F.col("overdue")) | (F.col("overdue") & ~F.col("paid_at").eqNullSafe(F.col("_paid_at")))
            changes = now.join(old, "order_id", "left").where(changed).drop("_paid_at", "_overdue")
        self.flags.write(changes.withColumn("_batch", F.lit(batch_id)), batch_id)
        self.waiting.write(opened.unionByName(orders).where(~due | due.isNull()), batch_id, note=clock, drop=hours)
        for used in (opened, candidates, batch):
            used.unpersist()

    def flagged(self) -> DataFrame | None:
        """Orders overdue by the stream's clock; None before the first batch."""
        flags = self.flags.read()
        return None if flags is None else flags.where("overdue").select(*COLUMNS)

    def final(self) -> DataFrame:
        """Overdue orders when no more rows will come: those still waiting are judged too."""
        waiting = self.waiting.read()
        rest = judged(waiting, self.payments.read()).where("overdue").select(*COLUMNS)
        return self.flagged().unionByName(rest)


def _hour(clock: str) -> str:
    return dt.datetime.fromisoformat(clock).strftime("%Y-%m-%d-%H")


def run_overdue_stream(spark: SparkSession, location: str, work_root: str, max_files_per_trigger: int | None = None,
                       **options) -> OverdueStream:
    """Process every order and payment file present under ``location`` and stop."""
    job = OverdueStream(spark, f"{work_root}/state", **options)
    orders = table_stream(spark, location, "shop_orders", SCHEMAS["shop_orders"], max_files_per_trigger)
    payments = counting_payments(table_stream(spark, location, "payments", SCHEMAS["payments"], max_files_per_trigger))
    events = orders.withColumn("kind", F.lit("order")).unionByName(payments.withColumn("kind", F.lit("payment")), allowMissingColumns=True)
    run_stream(events, job.handle, f"{work_root}/checkpoint")
    return job


# DuckDB statement of the final state over the whole tables, used by the tests.
PAYMENT_OVERDUE_SQL = f"""
WITH p AS (SELECT order_id, MIN(paid_at) AS paid_at FROM payments WHERE status = 'successful' AND paid_at IS NOT NULL GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.order_date + INTERVAL {MINUTES_TO_PAY} MINUTE AS due_at, p.paid_at
FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN p USING (order_id)
WHERE p.paid_at IS NULL OR p.paid_at > o.order_date + INTERVAL {MINUTES_TO_PAY} MINUTE
"""
