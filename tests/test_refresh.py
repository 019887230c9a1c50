"""CSV round trips, all-or-nothing table replacement and mart publishing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from duck_tables import assert_same_rows, duck_views
from shoplens.plans import refresh as R
from shoplens.sources import store
from shoplens.sources.csv import read_csv, write_csv
from shoplens.sources.schemas import SCHEMAS, SHOP_TABLES
from shoplens.sources.tables import SchemaMismatch, read_source


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_values(spark):
    # made-up rows for the test: a comma, a quote, padding, Unicode and NULLs
    rows = [(1, ' Ngozi "Ada", Jr ', None, "Lagos ", None, dt.date(2025, 1, 1)),
            (2, "Émeka Ọkàfọ̀r", "", "  Abuja", "FCT", dt.date(2025, 2, 28))]
    customers = spark.createDataFrame(rows, SCHEMAS["customers"])
    path = scratch() + "/customers"
    assert write_csv(customers, path)
    back = {r["customer_id"]: tuple(r) for r in read_csv(spark, path, "customers").collect()}
    assert back[1] == rows[0]
    assert back[2] == (2, "Émeka Ọkàfọ̀r", None, "  Abuja", "FCT", dt.date(2025, 2, 28))
    payments = spark.createDataFrame(
        [(1, 1, "card", D("10.50"), "successful", dt.datetime(2026, 1, 1, 10, 0, 0, 123456)),
         (2, 1, "ussd", D("0.00"), "pending", None)], SCHEMAS["payments"])
    ppath = scratch() + "/payments"
    write_csv(payments, ppath)
    assert sorted(read_csv(spark, ppath, "payments").collect()) == sorted(payments.collect())


def test_empty_export_writes_nothing(spark):
    path = scratch() + "/none"
    assert not write_csv(spark.createDataFrame([], SCHEMAS["customers"]), path)
    assert not os.path.exists(path)


def test_bad_csv_line_fails_the_whole_load(spark):
    folder = scratch()
    # a made-up export whose second data line is deliberately corrupt
    with open(f"{folder}/p.csv", "w") as fh:
        fh.write("payment_id,order_id,method,amount,status,paid_at\n1,1,card,1.00,successful,\nx,1,card,1.00,failed,\n")
    with pytest.raises(Exception):
        read_csv(spark, folder, "payments").collect()


def test_csv_queries_match_duckdb(spark, sf_small):
    con = duck_views(sf_small)
    assert_same_rows(R.csv_export(spark, sf_small), con, R.CSV_EXPORT_SQL)


def test_read_source_rejects_other_types(spark):
    folder = scratch()
    spark.createDataFrame([(1, "x")], "order_item_id string, order_id string").write.parquet(
        f"{folder}/order_items.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, folder, "order_items")


def _clean_tables(spark):
    # made-up shop rows for the test that satisfy every table rule
    customers = spark.createDataFrame([(1, "Ada", "a@example.com", "Lagos", "Lagos", dt.date(2025, 1, 1))],
                                      SCHEMAS["customers"])
    products = spark.createDataFrame([(10, "Kettle - Mini", "Home", D("25.50"), 3)], SCHEMAS["products"])
    orders = spark.createDataFrame([(100, 1, dt.datetime(2026, 1, 1), "paid")], SCHEMAS["shop_orders"])
    items = spark.createDataFrame([(1000, 100, 10, 2, D("25.50"))], SCHEMAS["order_items"])
    payments = spark.createDataFrame([(5, 100, "card", D("51.00"), "successful", dt.datetime(2026, 1, 1, 0, 5))],
                                     SCHEMAS["payments"])
    return {"customers": customers, "products": products, "shop_orders": orders,
            "order_items": items, "payments": payments}


def test_replace_tables_all_or_nothing(spark):
    root = scratch() + "/published"
    clean = _clean_tables(spark)
    first = {r["table_name"]: r for r in R.replace_tables(spark, clean, root).collect()}
    assert all(r["replaced"] and r["violations"] == 0 for r in first.values())
    version = store.VersionedTable(spark, root).current_version()
    dirty = dict(clean)
    dirty["order_items"] = spark.createDataFrame([(1000, 100, 99, 0, D("1.00"))], SCHEMAS["order_items"])
    second = {r["table_name"]: r for r in R.replace_tables(spark, dirty, root).collect()}
    assert not any(r["replaced"] for r in second.values())
    assert second["order_items"]["violations"] == 2 and second["customers"]["violations"] == 0
    assert store.VersionedTable(spark, root).current_version() == version
    assert R.published_table(spark, root, "order_items").first()["product_id"] == 10


def test_bulk_load_from_exports(spark):
    folder = scratch()
    paths = R.export_tables(_clean_tables(spark), f"{folder}/exports")
    out = {r["table_name"]: r for r in R.bulk_load(spark, paths, f"{folder}/published").collect()}
    assert set(out) == set(SHOP_TABLES)
    assert all(r["replaced"] and r["rows_read"] == 1 for r in out.values())


def test_bulk_load_parses_every_column_before_judging(spark):
    folder = scratch()
    tables = _clean_tables(spark)
    # made-up rows: a quantity that breaks a rule, and a payment time that is deliberately no time
    tables["order_items"] = spark.createDataFrame([(1000, 100, 10, 0, D("25.50"))], SCHEMAS["order_items"])
    paths = R.export_tables(tables, f"{folder}/exports")
    os.mkdir(f"{folder}/payments")
    with open(f"{folder}/payments/p.csv", "w") as fh:
        fh.write("payment_id,order_id,method,amount,status,paid_at\n5,100,card,51.00,successful,NOT-A-TIME\n")
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        R.bulk_load(spark, paths | {"payments": f"{folder}/payments"}, f"{folder}/published")
    assert store.VersionedTable(spark, f"{folder}/published").current_version() is None


def test_publish_replaces_and_daily_refresh_counts(spark, sf_small):
    root = scratch() + "/marts"
    raw = R.stage_all(spark, sf_small)
    counts = {r["mart_name"]: r["row_count"] for r in R.publish(spark, R.build_marts(raw, "2027-01-01"), root).collect()}
    again = {r["mart_name"]: r["row_count"] for r in R.publish(spark, R.build_marts(raw, "2027-01-01"), root).collect()}
    assert counts == again and set(counts) == set(R.MART_NAMES)
    assert counts["order_facts"] == raw["shop_orders"].count()
    assert spark.table("customer_360").count() == raw["customers"].count()
    daily, tests = R.daily_refresh(spark, raw, scratch() + "/daily", "2027-01-01")
    assert {r["mart_name"]: r["row_count"] for r in daily.collect()} == counts
    assert tests.where(~F.col("passed")).count() == 0 and tests.count() == 4


@pytest.mark.parametrize("run,sql", [(R.full_refresh, R.FULL_REFRESH_SQL), (R.publish_marts, R.PUBLISHED_MART_COUNTS_SQL),
                                     (R.daily_mart_refresh, R.PUBLISHED_MART_COUNTS_SQL)],
                         ids=["full_refresh", "publish_marts", "daily_mart_refresh"])
def test_refresh_jobs_match_duckdb(spark, sf_small, run, sql):
    assert_same_rows(run(spark, sf_small), duck_views(sf_small), sql)


def test_partitioned_jdbc_read_needs_bounds(spark):
    # made-up connection settings for the test; no connection is opened
    with pytest.raises(ValueError):
        from shoplens.sources.tables import read_source_jdbc
        read_source_jdbc(spark, "jdbc:postgresql://db.invalid/shop", "shop_orders", {"user": "reader"},
                         partition_column="order_id")
