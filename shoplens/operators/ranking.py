"""Top-k per group that stays parallel when one group is huge.

A plain ``row_number() over (partition by group)`` sorts each group in one task, so a
group holding a third of the rows becomes a third of the work in one task. Here rows are
first ranked inside (group, bucket) partitions, where the bucket is a hash of the row's
tie-break key; each bucket keeps its own top k, and only those k x buckets candidates per
group reach the final ranking (10,240 rows for a top ten), whatever the group's size.
The result equals the plain ranking exactly: a row in the global top k is in the top k
of its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, tie_key: str,
                    rank_col: str = "rank", buckets: int = 1024) -> DataFrame:
    """Rows with rank <= k within each ``group`` value, ranked by ``order``.

    ``order`` must be a total order (end it with a unique key) so the ranking is exact.
    NULL groups form their own group.
    """
    bucket = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(buckets))
    local = Window.partitionBy(F.col(group), F.col("_bucket")).orderBy(*order)
    candidates = (df.withColumn("_bucket", bucket)
                  .withColumn("_local_rank", F.row_number().over(local))
                  .where(F.col("_local_rank") <= k)
                  .drop("_bucket", "_local_rank"))
    final = Window.partitionBy(F.col(group)).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))
