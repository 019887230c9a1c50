"""Shared pieces of the streaming jobs.

Every stream is a Structured Streaming query whose sink is ``foreachBatch``. A micro-
batch writes its results into folders named by its batch id with overwrite, so a batch
replayed after a failure rewrites the same folders instead of adding to them; together
with the query's checkpoint (offsets and commits) each input row is applied once.
State that outlives a micro-batch lives in those folders on shared storage, never in
driver memory.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.sources import store


def table_stream(spark: SparkSession, location: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of table ``name`` under ``location``.

    The glob matches a single-file table as well as a folder of files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{location.rstrip('/')}/{name}.parquet*")


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, processing_time: str | None = None):
    """Start ``stream`` into ``handler`` with its checkpoint; with ``available_now`` the
    query processes everything present and stops (the job form); otherwise it keeps
    running on the given processing-time trigger."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def batch_folders(spark: SparkSession, root: str) -> list[str]:
    """Committed per-batch folders under ``root`` in batch order."""
    names = [n for n in store.list_names(spark, root) if n.startswith("batch=")]
    return [f"{root}/{n}" for n in names if store.exists(spark, f"{root}/{n}/{store.MARKER}")]


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``root`` and mark them committed."""
    path = f"{root}/batch={batch_id:09d}"
    df.write.mode("overwrite").parquet(path)
    store.write_marker(df.sparkSession, path, df.schema.json())


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """One scan over the rows of all committed batches; None before the first.

    The schema comes from the commit marker, so a batch without rows reads as an empty part."""
    paths = batch_folders(spark, root)
    if not paths:
        return None
    schema = T.StructType.fromJson(json.loads(store.read_marker(spark, paths[-1])))
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)
