"""Stored orders, lines and payments brought up to date by the rows in which a newer export differs.

The tables are stored by the month of the order. Months without a difference keep their files, so a
run writes as much as has changed, not the history.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.store import PART, PartedTable

SYNCED_TABLES = ("shop_orders", "order_items", "payments")
MONTH = "order_month"


def stored_table(spark: SparkSession, root: str, table: str) -> PartedTable:
    """A synchronised table under ``root``; its rows carry the month of their order besides."""
    return PartedTable(spark, f"{root}/{table}", F.col(MONTH), lambda rows: rows)


def _dealt(rows: DataFrame, key: str) -> DataFrame:
    """Rows dealt by a key over all shuffle partitions, which adaptive execution then leaves apart: ids
    take so few bytes when compressed that it would merge too many rows for a task's memory."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def _with_months(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with the month of the order as a number like 202611, 0 where it is not known."""
    number = (F.year("order_date") * 100 + F.month("order_date")).cast("int")
    orders = tables["shop_orders"].withColumn(MONTH, F.coalesce(number, F.lit(0)))
    months = orders.groupBy("order_id").agg(F.max(MONTH).alias(MONTH))
    parts = {t: _dealt(tables[t], "order_id").join(months, "order_id", "left").select(*tables[t].columns, F.coalesce(MONTH, F.lit(0)).alias(MONTH))
             for t in SYNCED_TABLES[1:]}
    return {"shop_orders": orders} | parts


def differences(stored: DataFrame, export: DataFrame, key: str) -> DataFrame:
    """(row_id, change, months) for every key whose rows differ or belong to another month now.

    ``change`` is insert, delete or update, and NULL where only the month of the order is another;
    ``months`` lists the months to write. Rows are equal if all columns are, NULL being equal to
    NULL, and equal rows count once."""
    columns = [c for c in export.columns if c != MONTH]
    none = F.lit(None).cast("int")
    both = stored.select(*columns, F.col(MONTH).alias("old"), none.alias("new")).unionByName(
        export.select(*columns, none.alias("old"), F.col(MONTH).alias("new")))
    rows = _dealt(both, key).groupBy(*columns).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    moved = ~F.col("old").eqNullSafe(F.col("new"))
    by_key = rows.groupBy(F.col(key).alias("row_id")).agg(
        F.count("old").alias("n_old"), F.count("new").alias("n_new"), F.max(F.col("old").isNull() | F.col("new").isNull()).alias("differs"),
        F.collect_set(F.when(moved, F.col("old"))).alias("left"), F.collect_set(F.when(moved, F.col("new"))).alias("entered"))
    change = F.when(F.col("n_old") == 0, "insert").when(F.col("n_new") == 0, "delete").otherwise("update")
    return (by_key.select("row_id", F.when(F.col("differs"), change).alias("change"), F.array_union("left", "entered").alias("months"))
            .where(F.size("months") > 0))


def sync_tables(spark: SparkSession, exports: dict[str, DataFrame], root: str) -> DataFrame:
    """Make the tables stored under ``root`` equal to ``exports``, which hold all three tables.

    Returns (table_name, row_id, change) for every row that was inserted, updated or deleted. The
    first run stores everything; a run that was stopped can simply be repeated."""
    found = []
    folder = f"{root}/changes/{uuid4().hex}"
    for table, export in _with_months(exports).items():
        target = stored_table(spark, root, table)
        current = target.read()
        # Kept as a table, as the stored rows it is derived from are about to be replaced.
        differences(export.where("false") if current is None else current, export, SCHEMAS[table].fieldNames()[0]).write.parquet(f"{folder}/{table}")
        changes = spark.read.parquet(f"{folder}/{table}")
        months = [r["month"] for r in changes.select(F.explode("months").alias("month")).distinct().collect()]
        if months:
            # A month's rows come together, so that it is stored in few files.
            target.write(export.where(F.col(MONTH).isin(months)).distinct().hint("rebalance", MONTH), target.last_batch() + 1, drop=[f"{PART}={m}" for m in months])
        found.append(changes.where("change IS NOT NULL").select(F.lit(table).alias("table_name"), "row_id", "change"))
    return reduce(DataFrame.unionByName, found)
