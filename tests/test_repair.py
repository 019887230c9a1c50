"""Repaired and merged shop tables: laws that must hold, and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from shoplens.operators import quality as Q
from shoplens.operators.repair import merge_customers
from shoplens.plans import refresh
from shoplens.plans.repair import PARENTS_FIRST, repair_tables, repaired_table, set_aside_rows
from shoplens.sources.schemas import SCHEMAS, SHOP_TABLES
from shoplens.sources.tables import read_tables


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_repaired_tables_pass_every_rule_and_need_no_second_repair(spark, sf_small):
    root = scratch()
    given = read_tables(spark, sf_small, *SHOP_TABLES)
    changes = repair_tables(spark, given, root)
    assert changes.where("action = 'set_aside'").count() > 0
    mended = {t: repaired_table(spark, root, t) for t in PARENTS_FIRST}
    assert Q.table_rule_counts(mended).where("failures > 0").collect() == []
    assert repair_tables(spark, mended, scratch()).count() == 0
    assert all(r["replaced"] for r in refresh.replace_tables(spark, mended, scratch()).collect())
    for table in PARENTS_FIRST:
        assert mended[table].count() + set_aside_rows(spark, root, table).count() == given[table].distinct().count()


def test_set_aside_rows_take_those_that_refer_to_them_along(spark):
    # made-up rows: customer 2 has no name, so its order, lines and payments go too
    now, day = dt.datetime(2026, 1, 1), dt.date(2026, 1, 1)
    rows = {
        "customers": [(1, "A", "x@example.com", None, None, day), (2, None, "x@example.com", None, None, day), (3, "C", "x@example.com", None, None, day)],
        "products": [(1, "P", "c", D("1.00"), None)],
        "shop_orders": [(1, 1, now, " Paid"), (2, 2, now, "paid"), (3, 9, now, "paid")],
        "order_items": [(1, 1, 1, 1, D("1.00")), (2, 2, 1, 1, D("1.00")), (3, 1, 1, 0, D("1.00")), (1, 1, 1, 1, D("1.00"))],
        "payments": [(1, 1, "Bank transfer", D("1.00"), "successful", now), (2, 3, "card", D("1.00"), "failed", None)],
    }
    root = scratch()
    changes = repair_tables(spark, {t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()}, root)
    assert sorted(tuple(r) for r in changes.collect()) == [
        ("customers", 2, "set_aside"), ("customers", 3, "repaired"), ("order_items", 2, "set_aside"), ("order_items", 3, "set_aside"),
        ("payments", 1, "repaired"), ("payments", 2, "set_aside"), ("products", 1, "repaired"), ("shop_orders", 1, "repaired"),
        ("shop_orders", 2, "set_aside"), ("shop_orders", 3, "set_aside")]
    assert {r["order_item_id"]: r["reason"] for r in set_aside_rows(spark, root, "order_items").collect()} == {
        2: "order_id refers to a missing or set-aside row", 3: "quantity is out of range"}
    assert set_aside_rows(spark, root, "customers").first()["email"] == "x@example.com"


def test_merging_merged_customers_changes_nothing(spark, sf_small):
    tables = read_tables(spark, sf_small, "customers", "shop_orders")
    customers, orders = merge_customers(tables["customers"], tables["shop_orders"])
    again, same_orders = merge_customers(customers.drop("records"), orders)
    assert again.where("records > 1").count() == 0
    assert again.drop("records").exceptAll(customers.drop("records")).count() == 0
    assert same_orders.exceptAll(orders).count() == 0 and orders.count() == tables["shop_orders"].count()


def test_marts_open_by_name_in_another_session(spark, sf_small):
    root = scratch()
    counts = refresh.publish(spark, refresh.marts_from_snapshot(spark, refresh.stage_all(spark, sf_small), root, "2027-01-01"), root)
    other = spark.newSession()
    assert sorted(refresh.open_marts(other, root)) == sorted(refresh.MART_NAMES)
    assert {r["mart_name"]: r["row_count"] for r in counts.collect()} == {n: other.table(n).count() for n in refresh.MART_NAMES}


def test_a_failed_model_test_leaves_the_old_release(spark, sf_small):
    root = scratch()
    staged = refresh.stage_all(spark, sf_small)
    refresh.daily_refresh(spark, staged, root, "2027-01-01")
    line = staged["order_items"].limit(1)
    broken = staged["order_items"].unionByName(line.selectExpr("order_item_id", "order_id", "product_id", "quantity + 1 AS quantity", "unit_price"))
    counts, tests = refresh.daily_refresh(spark, staged | {"order_items": broken}, root, "2027-01-01")
    assert counts.count() == 0
    assert {r["rule_id"]: r["failures"] for r in tests.where("NOT passed").collect()} == {"unique:items_enriched.order_item_id": 1}
    assert spark.newSession().read.parquet(f"{root}/v000001/order_facts").count() > 0 and len(refresh.open_marts(spark, root)) == 7
