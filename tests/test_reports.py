"""Quality checks and analytic reports against their DuckDB statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from shoplens.operators import analytics as AO
from shoplens.operators import quality as QO
from shoplens.operators import repair
from shoplens.plans import quality as Q
from shoplens.sources.schemas import SCHEMAS


def test_quality_report_counts_agree_with_checks(spark, sf_small):
    report = {r["rule_id"]: r for r in Q.quality_report(spark, sf_small).collect()}
    assert all(r["passed"] == (r["failures"] == 0) for r in report.values())
    nulls = Q.check_not_null(spark, sf_small).groupBy("table_name", "column_name").count().collect()
    for r in nulls:
        assert report[f"not_null:{r['table_name']}.{r['column_name']}"]["failures"] == r["count"]
    ranges = Q.check_range(spark, sf_small).groupBy("table_name", "column_name").count().collect()
    for r in ranges:
        assert report[f"range:{r['table_name']}.{r['column_name']}"]["failures"] == r["count"]
    fks = Q.check_foreign_key(spark, sf_small).groupBy("relationship").count().collect()
    for r in fks:
        assert report[f"foreign_key:{r['relationship']}"]["failures"] == r["count"]
    uniq = (Q.check_unique(spark, sf_small).groupBy("table_name", "key_columns")
            .agg(F.sum(F.col("occurrences") - 1).alias("n")).collect())
    for r in uniq:
        assert report[f"unique:{r['table_name']}.{r['key_columns']}"]["failures"] == r["n"]
    for model_rule in ("not_null:items_enriched.order_item_id", "unique:items_enriched.order_item_id",
                       "not_null:order_totals.order_id", "unique:order_totals.order_id"):
        assert report[model_rule]["failures"] == 0


def test_checks_find_planted_violations(spark):
    # made-up rows for the test with planted violations
    customers = spark.createDataFrame([
        (1, "x" * 121, None, "Lagos", "Lagos", dt.date(2025, 1, 1)),
        (2, "Ok Name", None, None, None, dt.date(2025, 1, 1)),
        (3, "Dup One", "a@example.com", None, None, dt.date(2025, 1, 1)),
        (4, "Dup Two", "a@example.com", None, None, dt.date(2025, 1, 1)),
        (5, "Empty One", "", None, None, dt.date(2025, 1, 1)),
        (6, "Empty Two", "", None, None, dt.date(2025, 1, 1)),
    ], SCHEMAS["customers"])
    orders = spark.createDataFrame([
        (1, 1, dt.datetime(2026, 1, 1), "Paid"), (2, 99, dt.datetime(2026, 1, 1), None),
    ], SCHEMAS["shop_orders"])
    items = spark.createDataFrame([(1, 1, 99, 0, D("0.00")), (2, 1, 10, 1, D("-1.00"))], SCHEMAS["order_items"])
    products = spark.createDataFrame([(10, "P", "C", D("1.00"), 1)], SCHEMAS["products"])
    tables = {"customers": customers, "shop_orders": orders, "order_items": items, "products": products}
    uniq = {(r["table_name"], r["key_value"]): r["occurrences"] for r in QO.unique_violations(tables).collect()}
    assert uniq == {("customers", "a@example.com"): 2, ("customers", ""): 2}
    fk = sorted((r["relationship"], r["missing_value"]) for r in QO.foreign_key_violations(tables).collect())
    assert fk == [("order_items.product_id", 99), ("shop_orders.customer_id", 99)]
    acc = [(r["row_id"], r["value"]) for r in QO.accepted_values_violations(tables).collect()]
    assert acc == [(1, "Paid")]
    rng = sorted((r["row_id"], r["column_name"]) for r in QO.range_violations(tables).collect())
    assert rng == [(1, "quantity"), (2, "unit_price")]
    lengths = [(r["row_key"], r["length"]) for r in QO.type_bound_violations(tables).collect()]
    assert lengths == [("1", 121)]
    nn = [(r["table_name"], r["column_name"], r["row_key"]) for r in QO.not_null_violations(tables).collect()]
    assert nn == [("shop_orders", "status", "2")]


def test_rate_days_and_matches_are_utc_in_any_session_zone(spark):
    # made-up rates around midnight UTC, and orders just before and after the second one
    rates = spark.sql("""SELECT id, 'USD' AS base_currency, 'NGN' AS quote_currency, CAST(rate AS DECIMAL(14,6)) AS rate,
                                timestamp_seconds(at) AS fetched_at
                         FROM VALUES (1, 1500, 1767225540), (2, 1600, 1767225660), (3, 1700, 1767312000) AS t(id, rate, at)""")
    facts = spark.sql("""SELECT order_id, CAST(at AS TIMESTAMP_NTZ) AS order_date, CAST(3000 AS DECIMAL(20,2)) AS order_total_ngn
                         FROM VALUES (1, '2026-01-01 00:00:30'), (2, '2026-01-01 00:01:00'), (3, '2026-01-05 12:00:00'),
                                     (4, '2025-12-01 00:00:00') AS t(order_id, at)""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = {str(r["rate_date"]): r["observations"] for r in AO.fx_daily_ohlc(rates).collect()}
        used = {r["order_id"]: r["usd_rate"] and int(r["usd_rate"]) for r in AO.orders_in_usd(facts, rates).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == {"2025-12-31": 1, "2026-01-01": 1, "2026-01-02": 1}
    assert used == {1: 1500, 2: 1600, 3: 1700, 4: None}


def test_quality_report_covers_every_declared_rule(spark, sf_small):
    found = {r["rule_id"] for r in Q.quality_report(spark, sf_small).select("rule_id").collect()}
    assert {r for r in found if r.startswith("precision:")} == {
        "precision:products.price", "precision:payments.amount", "precision:marketing_spend.amount_ngn", "precision:exchange_rates.rate"}
    assert {r for r in found if r.startswith(("unique:", "foreign_key:", "accepted_values:", "range:"))} == {
        "unique:customers.customer_id", "unique:customers.email", "unique:products.product_id", "unique:shop_orders.order_id",
        "unique:order_items.order_item_id", "unique:payments.payment_id", "unique:marketing_spend.campaign_id,spend_date", "unique:exchange_rates.id",
        "unique:items_enriched.order_item_id", "unique:order_totals.order_id",
        "foreign_key:shop_orders.customer_id", "foreign_key:order_items.order_id", "foreign_key:order_items.product_id", "foreign_key:payments.order_id",
        "accepted_values:shop_orders.status", "accepted_values:payments.method", "accepted_values:payments.status",
        "range:products.price", "range:products.stock_qty", "range:order_items.quantity", "range:order_items.unit_price", "range:payments.amount"}
    assert len(found) == 77


def test_references_are_dealt_over_all_tasks(spark, sf_small):
    """However well ids compress, a task sorts its share of the rows only."""
    violations = QO.foreign_key_violations(Q.raw_tables(spark, sf_small))
    assert violations.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_repair_deals_lines_once_for_copies_and_orders(spark, sf_small):
    tables = Q.raw_tables(spark, sf_small)
    plan = repair.repaired("order_items", tables["order_items"], tables)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan and "hashpartitioning(order_item_id" not in plan
