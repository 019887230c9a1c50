"""Marts against their DuckDB statements, and a hand-worked shop with edge cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from duck_tables import assert_same_rows, duck_views
from shoplens.operators import marts as M
from shoplens.operators.staging import stage_marketing_spend
from shoplens.plans import marts as P
from shoplens.sources.schemas import SCHEMAS

CASES = [
    (P.items_enriched, M.ITEMS_ENRICHED_SQL),
    (P.order_totals, M.ORDER_TOTALS_SQL),
    (P.order_facts, M.ORDER_FACTS_SQL),
    (P.customer_360, M.CUSTOMER_360_SQL),
    (P.product_performance, M.PRODUCT_PERFORMANCE_SQL),
    (P.daily_revenue, M.DAILY_REVENUE_SQL),
    (P.daily_revenue_by_timestamp, M.DAILY_REVENUE_BY_TIMESTAMP_SQL),
    (P.monthly_growth, M.MONTHLY_GROWTH_SQL),
    (P.rfm_segments, M.RFM_SEGMENTS_SQL),
    (P.marketing_performance, M.MARKETING_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_marts_match_duckdb(spark, sf_medium, run, sql):
    assert_same_rows(run(spark, sf_medium), duck_views(sf_medium), sql)


@pytest.mark.parametrize("run,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_marts_match_duckdb_on_odd_rows(spark, run, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row table set next to the scale folders")
    assert_same_rows(run(spark, odd), duck_views(odd), sql)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def golden(spark):
    # made-up shop for the test: invented names, e-mails and orders
    customers = spark.createDataFrame([
        (1, "Ada Obi", "ada@example.com", "Lagos", "Lagos", dt.date(2025, 1, 1)),
        (2, "Bola Ade", None, "Ibadan", "Oyo", dt.date(2025, 1, 2)),
        (3, "Chidi Eze", None, "Enugu", "Enugu", dt.date(2025, 1, 3)),
        (4, "Dayo Ola", "dayo@example.com", "Abuja", "FCT", dt.date(2025, 1, 4)),
        (5, "Efe Uche", "efe@example.com", "Warri", "Delta", dt.date(2025, 1, 5)),
    ], SCHEMAS["customers"])
    products = spark.createDataFrame([
        (10, "Phone - Pro", "Phones", D("100.00"), 5),
        (20, "Kettle - Mini", "Home", D("25.50"), 7),
        (30, "Mat - Yoga", "Sports", D("10.00"), 1),
    ], SCHEMAS["products"])
    orders = spark.createDataFrame([
        (1, 1, ts("2025-12-10 09:00:00"), "pending"),
        (2, 1, ts("2026-01-15 08:00:00"), "delivered"),
        (3, 1, ts("2026-01-15 20:30:00"), "cancelled"),
        (4, 2, ts("2026-01-15 21:00:00"), "paid"),
        (5, 4, ts("2026-03-31 23:59:59"), "shipped"),
        (6, 2, ts("2026-04-01 00:00:00"), "delivered"),
        (7, 1, ts("2026-04-20 10:00:00"), "delivered"),
        (8, 1, ts("2026-05-31 12:00:00"), "paid"),
        (9, 3, ts("2026-05-31 13:00:00"), "paid"),
    ], SCHEMAS["shop_orders"])
    items = spark.createDataFrame([
        (1, 2, 10, 2, D("100.00")), (2, 2, 20, 1, D("25.50")),
        (3, 3, 10, 1, D("90.00")),
        (4, 4, 20, 2, D("25.50")), (5, 4, 20, 1, D("20.00")),
        (6, 5, 10, 1, D("100.00")),
        (7, 6, 20, 4, D("25.50")),
        (8, 7, 10, 1, D("100.00")),
        (9, 8, 10, 3, D("100.00")),
        (10, 9, 20, 1, D("25.50")),
        (10, 9, 20, 1, D("25.50")),  # the same line delivered twice
    ], SCHEMAS["order_items"])
    return customers, products, orders, items


def rows_by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_order_facts_golden(golden):
    _, _, orders, items = golden
    facts = rows_by_key(M.order_facts(orders, items), "order_id")
    expected = {1: (D("0.00"), 0, 0), 2: (D("225.50"), 3, 2), 3: (D("90.00"), 1, 1),
                4: (D("71.00"), 3, 1), 5: (D("100.00"), 1, 1), 6: (D("102.00"), 4, 1),
                7: (D("100.00"), 1, 1), 8: (D("300.00"), 3, 1), 9: (D("25.50"), 1, 1)}
    for oid, (total, units, distinct) in expected.items():
        row = facts[oid]
        assert (row["order_total_ngn"], row["total_items"], row["distinct_products"]) == (total, units, distinct)


def test_customer_360_and_rfm_golden(golden):
    customers, _, orders, items = golden
    facts = M.order_facts(orders, items)
    c360 = rows_by_key(M.customer_360(customers, facts), "customer_id")
    assert c360[1]["total_orders"] == 5 and c360[1]["lifetime_value_ngn"] == D("715.50")
    assert c360[1]["average_order_value_ngn"] == D("143.100000")
    assert c360[2]["average_order_value_ngn"] == D("86.500000")
    assert c360[5]["total_orders"] == 0 and c360[5]["lifetime_value_ngn"] == D("0.00")
    assert c360[5]["average_order_value_ngn"] == D("0.000000")
    assert c360[5]["first_order_date"] is None and c360[5]["last_order_date"] is None
    rfm = rows_by_key(M.rfm_segments(facts, as_of="2026-06-30"), "customer_id")
    assert 5 not in rfm
    assert [rfm[c]["recency_days"] for c in (1, 2, 3, 4)] == [30, 90, 30, 91]
    assert [rfm[c]["customer_segment"] for c in (1, 2, 3, 4)] == [
        "Frequency Recent Customer", "Repeat Customer", "Needs Attention", "other"]


def test_product_performance_golden(golden):
    _, products, _, items = golden
    perf = rows_by_key(M.product_performance(products, items), "product_id")
    assert (perf[10]["unit_sold"], perf[10]["number_of_orders"], perf[10]["sales_value_ngn"]) == (8, 5, D("790.00"))
    assert (perf[20]["unit_sold"], perf[20]["number_of_orders"], perf[20]["sales_value_ngn"]) == (9, 4, D("224.00"))
    assert (perf[30]["unit_sold"], perf[30]["number_of_orders"], perf[30]["sales_value_ngn"]) == (0, 0, D("0.00"))


def test_daily_and_monthly_golden(golden):
    _, _, orders, items = golden
    facts = M.order_facts(orders, items)
    daily = rows_by_key(M.daily_revenue(facts), "order_date")
    jan = daily[dt.date(2026, 1, 15)]
    assert (jan["total_orders"], jan["unique_customers"], jan["order_value_ngn"]) == (3, 2, D("386.50"))
    assert jan["average_order_value_ngn"] == D("128.833333") and jan["total_items"] == 7
    assert M.daily_revenue(facts, grain="timestamp").count() == 9
    monthly = rows_by_key(M.monthly_growth(facts), "month")
    assert monthly[dt.date(2025, 12, 1)]["previous_month_revenue_ngn"] is None
    assert monthly[dt.date(2026, 1, 1)]["revenue_growth_pct"] is None  # previous month is 0.00
    assert monthly[dt.date(2026, 3, 1)]["previous_month_revenue_ngn"] == D("386.50")
    assert monthly[dt.date(2026, 3, 1)]["revenue_growth_pct"] == D("-74.13")
    assert monthly[dt.date(2026, 4, 1)]["revenue_growth_pct"] == D("102.00")
    assert monthly[dt.date(2026, 5, 1)]["revenue_growth_pct"] == D("61.14")


def test_marketing_performance_golden(spark):
    loaded = dt.datetime(2026, 7, 3)
    spend = spark.createDataFrame([
        ("A", "Alpha", "Search", dt.date(2026, 7, 1), D("100.50"), 100, 1, loaded),
        ("A", "Alpha", "Search", dt.date(2026, 7, 2), D("100.50"), 100, 2, loaded),
        ("B", "Beta", "Social", dt.date(2026, 7, 1), D("50.00"), 0, 0, loaded),
        ("C", "Gamma", "Video", dt.date(2026, 7, 1), D("30.00"), None, None, loaded),
        ("C", "Gamma v2", "Video", dt.date(2026, 7, 2), D("10.00"), 3, None, loaded),
    ], SCHEMAS["marketing_spend"])
    out = rows_by_key(M.marketing_performance(stage_marketing_spend(spend)), "campaign_name")
    alpha = out["Alpha"]
    assert (alpha["total_clicks"], alpha["total_conversions"], alpha["total_spend_ngn"]) == (200, 3, D("201.00"))
    assert (alpha["cost_per_click"], alpha["cost_per_conversion"], alpha["conversion_rate_pct"]) == (
        D("1.01"), D("67.00"), D("1.50"))
    assert out["Beta"]["cost_per_click"] is None and out["Beta"]["conversion_rate_pct"] is None
    assert out["Gamma"]["total_clicks"] is None and out["Gamma"]["total_spend_ngn"] == D("30.00")
    assert out["Gamma v2"]["cost_per_click"] == D("3.33")
