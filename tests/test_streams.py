"""Streaming jobs fed the tables as many small files in shuffled order, compared with the
batch jobs on the same rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from duck_tables import assert_same_rows, duck_views
from shoplens.operators import marts as M
from shoplens.plans import ingest as I
from shoplens.sources import store
from shoplens.sources.tables import read_source
from shoplens.streaming.fx_stream import run_fx_stream
from shoplens.streaming.orders_stream import HOURLY_ORDERS_SQL, run_orders_stream
from shoplens.streaming.overdue_stream import PAYMENT_OVERDUE_SQL, OverdueStream, run_overdue_stream
from shoplens.streaming.spend_stream import run_spend_stream


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def split_into_files(df, folder: str, name: str, pieces: int, seed: int) -> None:
    """Write ``df`` as ``pieces`` files whose order hides the rows' time order."""
    (df.withColumn("_piece", F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(pieces)))
     .repartition(pieces, "_piece").drop("_piece")
     .write.parquet(f"{folder}/{name}.parquet"))


def test_order_streams_equal_batch_results(spark, sf_small):
    src = scratch()
    orders = read_source(spark, sf_small, "shop_orders")
    lines = read_source(spark, sf_small, "order_items")
    split_into_files(orders, src, "shop_orders", 4, 1)
    split_into_files(lines.unionByName(lines.limit(50)), src, "order_items", 5, 2)  # extra repeated lines
    job = run_orders_stream(spark, src, scratch(), max_files_per_trigger=1)
    con = duck_views(sf_small)
    assert_same_rows(job.facts(), con, M.ORDER_FACTS_SQL)
    assert_same_rows(job.daily(), con, M.DAILY_REVENUE_SQL)
    assert_same_rows(job.hourly(), con, HOURLY_ORDERS_SQL)


def test_spend_stream_equals_batch_ingest_whatever_the_arrival_order(spark, sf_small):
    src = scratch()
    payloads = read_source(spark, sf_small, "sheet_payloads")
    split_into_files(payloads, src, "sheet_payloads", 3, 5)
    initial = read_source(spark, sf_small, "marketing_spend")
    job_root = scratch()
    job = run_spend_stream(spark, src, job_root, initial, max_files_per_trigger=1)
    batch = I.marketing_sheet_ingest(spark, sf_small)
    cols = ["campaign_id", "spend_date", "campaign_name", "channel", "amount_ngn", "clicks", "conversions"]
    got, expected = job.result().select(cols), batch.select(cols)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    untouched = job.result().join(initial, ["campaign_id", "spend_date", "loaded_at"], "left_semi")
    assert untouched.count() > 0
    quarantine = job.quarantine()
    expected_rejects = I.spend_quarantine_report(spark, sf_small)
    assert quarantine.exceptAll(expected_rejects).count() == 0
    assert expected_rejects.exceptAll(quarantine).count() == 0
    # a restart on the same checkpoint with no new files changes nothing
    again = run_spend_stream(spark, src, job_root, initial, max_files_per_trigger=1)
    assert again.result().exceptAll(job.result()).count() == 0
    assert again.result().count() == job.result().count()


def test_fx_stream_equals_batch_ingest(spark, sf_small):
    src = scratch()
    payloads = read_source(spark, sf_small, "fx_payloads")
    split_into_files(payloads, src, "fx_payloads", 3, 9)
    existing = read_source(spark, sf_small, "exchange_rates")
    work = scratch()
    job = run_fx_stream(spark, src, work, existing, max_files_per_trigger=1)
    # a restart on the same checkpoint with no new files appends nothing
    run_fx_stream(spark, src, work, existing, max_files_per_trigger=1)
    batch = I.fx_rate_ingest(spark, sf_small)
    got = job.result()
    assert got.drop("id").exceptAll(batch.drop("id")).count() == 0
    assert batch.drop("id").exceptAll(got.drop("id")).count() == 0
    assert got.select("id").distinct().count() == got.count()
    rejected = {r["payload_id"] for r in job.rejected().collect()}
    expected = {r["payload_id"] for r in I.fx_extract_report(spark, sf_small).where("NOT valid").collect()}
    assert rejected == expected


def test_order_streams_with_compaction_equal_batch_results(spark, sf_small):
    src = scratch()
    orders = read_source(spark, sf_small, "shop_orders")
    lines = read_source(spark, sf_small, "order_items")
    split_into_files(orders, src, "shop_orders", 3, 11)
    split_into_files(lines, src, "order_items", 4, 12)
    work = scratch()
    job = run_orders_stream(spark, src, work, max_files_per_trigger=1, files_per_part=1, order_range=300, rows_per_task=20)
    written = [sum(n.startswith("part-") for n in names) for path, _, names in os.walk(f"{work}/state/facts/files") if "_part=" in path]
    assert max(written) > 1  # several tasks share a busy month
    assert any(name.endswith("-merged") for name in os.listdir(f"{work}/state/facts/files"))
    con = duck_views(sf_small)
    assert_same_rows(job.facts(), con, M.ORDER_FACTS_SQL)
    assert_same_rows(job.daily(), con, M.DAILY_REVENUE_SQL)
    assert_same_rows(job.hourly(), con, HOURLY_ORDERS_SQL)


def test_a_batch_leaves_the_months_it_does_not_touch_alone(spark):
    table = store.PartedTable(spark, scratch(), F.trunc("day", "month"), store.newest(["day"], "seq"), files_per_part=2)

    def rows(*given):
        return spark.createDataFrame(given, "day string, seq int").withColumn("day", F.col("day").cast("date"))

    assert table.read() is None
    assert len(table.write(rows(("2026-01-01", 0), ("2026-02-01", 0), ("2026-03-01", 0)), 0)) == 3
    for batch in (1, 2, 3):
        assert table.write(rows(("2026-02-01", batch)), batch, note=f"n{batch}") == ["_part=2026-02-01"]
    live = table._manifest()["parts"]
    assert live["_part=2026-01-01"] == live["_part=2026-03-01"] == ["000000000000"]
    assert table.note() == "n3" and len(live["_part=2026-02-01"]) <= 2
    assert sorted(r["seq"] for r in table.read().collect()) == [0, 0, 3]
    # A batch that is repeated changes nothing.
    assert table.write(rows(("2026-01-01", 9)), 3) == ["_part=2026-02-01"]
    assert [r["seq"] for r in table.read(["_part=2026-01-01"]).collect()] == [0]


def test_overdue_orders_whatever_the_arrival_order(spark, sf_small):
    src, work = scratch(), scratch()
    orders, payments = read_source(spark, sf_small, "shop_orders"), read_source(spark, sf_small, "payments")
    split_into_files(orders.unionByName(orders.limit(20)), src, "shop_orders", 3, 21)
    split_into_files(payments, src, "payments", 4, 22)
    job = run_overdue_stream(spark, src, work, max_files_per_trigger=1, files_per_part=1, order_range=500)
    assert_same_rows(job.final(), duck_views(sf_small), PAYMENT_OVERDUE_SQL)
    batches = job.flags.last_batch()
    again = run_overdue_stream(spark, src, work, max_files_per_trigger=1, files_per_part=1, order_range=500)
    assert again.flags.last_batch() == batches


def test_overdue_orders_are_flagged_as_time_passes(spark):
    job = OverdueStream(spark, scratch())
    schema = "kind string, order_id long, customer_id long, order_date timestamp_ntz, status string, paid_at timestamp_ntz"

    def batch(number, *events):
        rows = [(kind, key, 1 if kind == "order" else None, at if kind == "order" else None, "paid", at if kind == "payment" else None)
                for kind, key, hour in events for at in [dt.datetime(2026, 5, 1, *hour)]]
        job.handle(spark.createDataFrame(rows, schema), number)
        return sorted((r["order_id"], r["paid_at"] and r["paid_at"].hour) for r in job.flagged().collect())

    assert batch(0, ("order", 1, (8,)), ("order", 2, (8, 30)), ("order", 3, (9,))) == []
    assert batch(1, ("payment", 2, (10,))) == []  # order 1 is due at this very minute
    assert batch(2, ("order", 4, (10, 20))) == [(1, None)]
    assert batch(3, ("payment", 1, (11, 30)), ("order", 4, (10, 20))) == [(1, 11), (3, None)]
    assert batch(4, ("payment", 3, (9, 5))) == [(1, 11)]  # it was in time but arrived late
    changes = job.flags._rows(job.flags._manifest()["schema"], [f"{f}/{p}" for p, fs in job.flags._manifest()["parts"].items() for f in fs])
    job.handle(spark.createDataFrame([], schema), 4)
    assert changes.count() == 4
    assert {r["order_id"] for r in job.final().collect()} == {1, 4}
