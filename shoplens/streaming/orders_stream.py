"""Incremental order facts, daily revenue and hourly orders from streams of orders and lines.

Orders and order lines arrive as two file streams, unioned into one envelope stream so
a single micro-batch sees both kinds. A line may arrive before or long after its order,
and a line may be delivered twice at any time. Each micro-batch:

1. adds its orders and lines to the stored ones, which are kept by range of order ids;
2. recomputes the facts of the touched orders from the stored rows of their ranges, with the
   same model code as the batch facts, and adds them to the facts, kept by month;
3. recomputes the daily or hourly rows of the days and hours those orders fall in, reading only
   the months that hold them.

Every table is a ``PartedTable``: a batch changes only the id ranges and months it touches, and
only those are ever compacted. Values never depend on arrival order, late rows update their own
day, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import month_start
from shoplens.functions.money import money_sum
from shoplens.operators import marts as M
from shoplens.operators.marts import FACTS_CTES_SQL
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.store import PartedTable, newest
from shoplens.streaming.common import run_stream, table_stream

ORDER_COLUMNS = SCHEMAS["shop_orders"].fieldNames()
LINE_COLUMNS = SCHEMAS["order_items"].fieldNames()
FACT_COLUMNS = ["order_id", "customer_id", "order_date", "status", "order_total_ngn", "total_items",
                "distinct_products"]
DAILY_COLUMNS = ["order_date", "total_orders", "unique_customers", "order_value_ngn", "average_order_value_ngn",
                 "total_items"]
HOURLY_COLUMNS = ["window_start", "orders", "order_value_ngn", "buyers"]
# Stored orders and lines are kept by order_id // ORDER_RANGE.
ORDER_RANGE = 1_000_000
ROWS_PER_TASK = 1_000_000


def envelope(orders: DataFrame, lines: DataFrame) -> DataFrame:
    o = orders.select(F.lit("order").alias("kind"), "order_id", "customer_id", "order_date", "status",
                      F.lit(None).cast("bigint").alias("order_item_id"), F.lit(None).cast("bigint").alias("product_id"),
                      F.lit(None).cast("int").alias("quantity"), F.lit(None).cast("decimal(10,2)").alias("unit_price"))
    line = lines.select(F.lit("line").alias("kind"), "order_id", F.lit(None).cast("bigint").alias("customer_id"),
                        F.lit(None).cast("timestamp_ntz").alias("order_date"), F.lit(None).cast("string").alias("status"),
                        "order_item_id", "product_id", "quantity", "unit_price")
    return o.unionByName(line)


def hourly_orders(facts: DataFrame) -> DataFrame:
    """Orders, value and distinct buyers per clock hour [h, h + 1 hour) of order_date."""
    return (facts.groupBy(F.date_trunc("hour", "order_date").cast("timestamp_ntz").alias("window_start"))
            .agg(F.count("*").alias("orders"), money_sum("order_total_ngn").alias("order_value_ngn"),
                 F.count_distinct("customer_id").alias("buyers")))


class OrderFactsStream:
    """State and results of the incremental order facts.

    ``reports`` names the reports kept beside the facts: "daily", "hourly" or both. A month of
    many facts is written by several tasks, ``rows_per_task`` each.
    """

    def __init__(self, spark: SparkSession, root: str, files_per_part: int = 20, order_range: int = ORDER_RANGE,
                 rows_per_task: int = ROWS_PER_TASK, reports: tuple[str, ...] = ("daily", "hourly")):
        def table(name: str, part, merge) -> PartedTable:
            return PartedTable(spark, f"{root.rstrip('/')}/{name}", part, merge, files_per_part)

        ids = F.floor(F.col("order_id") / F.lit(order_range)).cast("bigint")
        self.spark, self.rows_per_task, self.reports = spark, rows_per_task, reports
        self.orders = table("orders", ids, lambda rows: rows.dropDuplicates(["order_id"]))
        self.lines = table("lines", ids, lambda rows: rows.distinct())
        self.fact_rows = table("facts", month_start("order_date"), newest(["order_id"], "_batch"))
        self.daily_rows = table("daily", month_start("order_date"), newest(["order_date"], "_batch"))
        self.hourly_rows = table("hourly", month_start("window_start"), newest(["window_start"], "_batch"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        ranges = {*self.orders.write(batch.where("kind = 'order'").select(*ORDER_COLUMNS), batch_id),
                  *self.lines.write(batch.where("kind = 'line'").select(*LINE_COLUMNS), batch_id)}
        touched = batch.select("order_id").distinct()
        orders = self.orders.read(ranges).join(touched, "order_id", "left_semi")
        lines = self.lines.read(ranges).join(touched, "order_id", "left_semi")
        facts = M.order_facts(orders, lines).withColumn("_batch", F.lit(batch_id)).cache()
        tasks = facts.count() // self.rows_per_task + 1
        months = self.fact_rows.write(facts.repartitionByRange(tasks, month_start("order_date"), "order_id"), batch_id)
        if self.reports:
            changed = facts.select(F.to_date("order_date").alias("_day")).distinct()
            current = self.fact_rows.read(months)
            days = current.join(changed, F.to_date(current["order_date"]) == changed["_day"], "left_semi")
            for name, table, report in (("daily", self.daily_rows, M.daily_revenue), ("hourly", self.hourly_rows, hourly_orders)):
                if name in self.reports:
                    table.write(report(days).withColumn("_batch", F.lit(batch_id)), batch_id)
        facts.unpersist()
        batch.unpersist()

    def facts(self) -> DataFrame:
        found = self.fact_rows.read()
        if found is None:
            found = M.order_facts(*[self.spark.createDataFrame([], SCHEMAS[t]) for t in ("shop_orders", "order_items")])
        return found.select(*FACT_COLUMNS)

    def daily(self) -> DataFrame:
        found = self.daily_rows.read()
        return (M.daily_revenue(self.facts()) if found is None else found).select(*DAILY_COLUMNS)

    def hourly(self) -> DataFrame:
        found = self.hourly_rows.read()
        return (hourly_orders(self.facts()) if found is None else found).select(*HOURLY_COLUMNS)


def run_orders_stream(spark: SparkSession, location: str, work_root: str,
                      max_files_per_trigger: int | None = None, **options) -> OrderFactsStream:
    """Process every order and line file present under ``location`` and stop.

    ``options`` are those of ``OrderFactsStream``."""
    job = OrderFactsStream(spark, f"{work_root}/state", **options)
    orders = table_stream(spark, location, "shop_orders", SCHEMAS["shop_orders"], max_files_per_trigger)
    lines = table_stream(spark, location, "order_items", SCHEMAS["order_items"], max_files_per_trigger)
    run_stream(envelope(orders, lines), job.handle, f"{work_root}/checkpoint")
    return job


# DuckDB statement of the hourly rows over the whole tables, used by the tests.
HOURLY_ORDERS_SQL = f"""
WITH {FACTS_CTES_SQL}
SELECT date_trunc('hour', order_date) AS window_start, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(order_total_ngn) AS DECIMAL(20,2)) AS order_value_ngn,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS buyers
FROM facts GROUP BY 1
"""
