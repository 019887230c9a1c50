"""Stored tables follow newer exports, and only the months that changed are written."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from shoplens.plans.sync import MONTH, SYNCED_TABLES, stored_table, sync_tables
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.store import read_marker


def tables(spark, orders, items, payments):
    return {t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in zip(SYNCED_TABLES, (orders, items, payments))}


def files(spark, root, table):
    batch = stored_table(spark, root, table).last_batch()
    return json.loads(read_marker(spark, f"{root}/{table}/manifests/{batch:012d}"))["parts"]


def test_stored_tables_follow_the_export(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    march, april, may = (dt.datetime(2026, m, 5) for m in (3, 4, 5))
    # made-up rows; line 5 is delivered twice and line 6 belongs to no known order
    orders = [(1, 1, march, "paid"), (2, 1, april, None), (3, 2, april, "paid"), (4, 2, may, "paid")]
    items = [(i, i, 1, 1, D("2.00")) for i in (1, 2, 3, 4)] + [(5, 1, 1, 1, D("2.00"))] * 2 + [(6, 99, 1, 1, D("2.00"))]
    payments = [(i, i, "card", D("2.00"), "pending", None) for i in (1, 2, 3)]
    first = sync_tables(spark, tables(spark, orders, items, payments), root)
    assert {r["change"] for r in first.collect()} == {"insert"} and first.count() == 4 + 6 + 3
    before = {t: files(spark, root, t) for t in SYNCED_TABLES}

    # order 2 gets a status, order 3 goes, order 4 moves to April with its line, payment 2 is paid
    newer = tables(spark, [orders[0], (2, 1, april, "paid"), (4, 2, april, "paid")], [r for r in items if r[0] != 3][::-1],
                   [payments[0], (2, 2, "card", D("2.00"), "successful", april), (7, 1, "ussd", D("1.00"), "failed", None)])
    changes = sync_tables(spark, newer, root)
    assert sorted(map(tuple, changes.collect())) == [
        ("order_items", 3, "delete"), ("payments", 2, "update"), ("payments", 3, "delete"), ("payments", 7, "insert"),
        ("shop_orders", 2, "update"), ("shop_orders", 3, "delete"), ("shop_orders", 4, "update")]
    for table in SYNCED_TABLES:
        stored = stored_table(spark, root, table).read()
        assert sorted(map(str, stored.drop(MONTH).collect())) == sorted(map(str, newer[table].distinct().collect()))
    after = {t: files(spark, root, t) for t in SYNCED_TABLES}
    assert after["shop_orders"]["_part=202603"] == before["shop_orders"]["_part=202603"]
    assert after["order_items"]["_part=0"] == before["order_items"]["_part=0"]
    assert set(after["order_items"]) == {"_part=0", "_part=202603", "_part=202604"}

    assert sync_tables(spark, newer, root).isEmpty()
    assert {t: files(spark, root, t) for t in SYNCED_TABLES} == after


def test_rows_are_compared_in_all_tasks(spark):
    """However well ids compress, a task compares its share of the rows only."""
    from shoplens.plans.sync import differences
    stored = spark.createDataFrame([(i, "paid", 202611) for i in range(40)], "order_id long, status string, order_month int")
    export = stored.withColumn("status", F.lit("pending"))
    found = differences(stored, export, "order_id")
    assert found.count() == 40
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
