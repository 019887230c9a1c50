"""Continuous append of FX observations as their payloads land.

Each micro-batch judges its payloads, drops those whose payload id is already in the
table (so a replayed batch appends nothing twice), numbers the new rows above the
current maximum id and appends them as one committed batch folder that also records
the payload id of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import fx as fx_ops
from shoplens.plans.ingest import AppendTable
from shoplens.sources.fx import extract_rates
from shoplens.sources.schemas import SCHEMAS
from shoplens.streaming.common import run_stream, table_stream


class FxStream:
    def __init__(self, spark: SparkSession, table_root: str, existing: DataFrame | None, quote: str = "NGN"):
        self.table = AppendTable(spark, table_root, existing)
        self.quote = quote
        self.rejected_root = f"{table_root}_rejected"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        extracted = extract_rates(batch, self.quote).cache()
        done = self.table.appended()
        valid = extracted.where("valid")
        if done is not None:
            valid = valid.join(done.select("payload_id"), "payload_id", "left_anti")
        if not valid.isEmpty():
            rows = fx_ops.apply_defaults(fx_ops.valid_observations(valid), fx_ops.next_id(self.table.read()),
                                         keep=("payload_id",))
            self.table.append(rows)
        (extracted.where("NOT valid").select("payload_id", "reject_reason")
         .write.mode("overwrite").parquet(f"{self.rejected_root}/batch={batch_id:09d}"))
        extracted.unpersist()

    def result(self) -> DataFrame:
        return self.table.read()

    def rejected(self) -> DataFrame | None:
        """Rejected payloads with their reasons, over every processed micro-batch."""
        from shoplens.sources import store
        names = [n for n in store.list_names(self.table.spark, self.rejected_root) if n.startswith("batch=")]
        if not names:
            return None
        paths = [f"{self.rejected_root}/{n}" for n in names]
        return self.table.spark.read.option("basePath", self.rejected_root).parquet(*paths).drop("batch")


def run_fx_stream(spark: SparkSession, location: str, work_root: str, existing: DataFrame | None,
                  max_files_per_trigger: int | None = None) -> FxStream:
    job = FxStream(spark, f"{work_root}/rates", existing)
    stream = table_stream(spark, location, "fx_payloads", SCHEMAS["fx_payloads"], max_files_per_trigger)
    run_stream(stream, job.handle, f"{work_root}/checkpoint")
    return job
