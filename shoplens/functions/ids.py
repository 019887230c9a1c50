"""Dense, gap-free ids in a given order without a single-task global sort.

Rows are range-partitioned on the order key and sorted within each partition; a small
table of per-partition row counts is turned into offsets with a prefix sum, and each
row's id is its partition's offset plus its position inside the partition. The sorted
rows are checkpointed first so that the counts and the ids read the same partitions,
even after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def dense_ids(df: DataFrame, order: list[Column | str], id_col: str, start: Column | int = 1,
              partitions: int | None = None) -> DataFrame:
    """``df`` with ``id_col`` = start, start + 1, ... following ``order`` (a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_pos", F.monotonically_increasing_id()
                               - F.shiftleft(F.spark_partition_id().cast("bigint"), PARTITION_BITS)))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    counts = sorted_rows.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (sorted_rows.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (start_col + F.coalesce("_offset", F.lit(0)) + F.col("_pos")).cast("bigint"))
            .drop("_part", "_pos", "_offset"))
