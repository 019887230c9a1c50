"""Continuous ingestion of ad-spend sheet payloads into the spend table.

Payloads may arrive in any grouping and order, yet the row that wins a key must be the
one a single batch run would pick: the last by (received_at, payload_id, row position).
The spend table therefore keeps, next to each row, the order key of the sheet row it
came from (``_order``), and of each key the row with the greatest order key counts. Rows
of the initial table carry the lowest key, so any sheet row replaces them.

The table is kept by month of the spend date: a micro-batch adds its valid rows to the months
they fall in and leaves all others alone. Its rejected rows and payloads go to a folder of
their own, and a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import month_start
from shoplens.operators import spend as S
from shoplens.plans.ingest import judged_records
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.store import PartedTable, newest
from shoplens.streaming.common import read_batches, run_stream, table_stream, write_batch


def lowest_order():
    """The order key of rows that came from the initial table: below every sheet row."""
    return F.struct(F.lit(dt.datetime(1, 1, 1)).cast("timestamp").alias("received_at"),
                    F.lit(-1).cast("bigint").alias("payload_id"), F.lit(-1).cast("int").alias("row_pos"))


class SpendStream:
    """Batch 0 of the table is the initial spend table, batch n + 1 the micro-batch n."""

    def __init__(self, spark: SparkSession, table_root: str, initial: DataFrame):
        self.spark, self.root = spark, table_root
        self.table = PartedTable(spark, table_root, month_start("spend_date"), newest(list(S.KEY), "_order"))
        if self.table.last_batch() < 0:
            self.table.write(initial.select(*S.SPEND_COLUMNS).withColumn("_order", lowest_order()), 0)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        _, judged, rejected = judged_records(batch)
        judged = judged.cache()
        write_batch(S.quarantined(judged), f"{self.root}_quarantine", batch_id)
        write_batch(rejected, f"{self.root}_rejected", batch_id)
        now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
        valid = S.coerced(judged, extra=("received_at",)).withColumn("loaded_at", now).withColumn("_order", S.batch_order())
        winners = self.table.merge(valid.select(*S.SPEND_COLUMNS, "_order"))
        self.table.write(winners, batch_id + 1)
        judged.unpersist()

    def result(self) -> DataFrame:
        return self.table.read().select(*S.SPEND_COLUMNS)

    def quarantine(self) -> DataFrame | None:
        return read_batches(self.spark, f"{self.root}_quarantine")

    def rejected_payloads(self) -> DataFrame | None:
        return read_batches(self.spark, f"{self.root}_rejected")


def run_spend_stream(spark: SparkSession, location: str, work_root: str, initial: DataFrame,
                     max_files_per_trigger: int | None = None) -> SpendStream:
    """Process every sheet payload file present under ``location`` and stop."""
    job = SpendStream(spark, f"{work_root}/spend", initial)
    stream = table_stream(spark, location, "sheet_payloads", SCHEMAS["sheet_payloads"], max_files_per_trigger)
    run_stream(stream, job.handle, f"{work_root}/checkpoint")
    return job
