"""Plan shape and cross-model invariants.

Every report's physical plan must stay on the JVM (no Python UDF evaluation) and must
not pair rows without a key (no cartesian product or nested-loop join). Revenue must
agree across the models, and row counts must follow their source tables.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from shoplens.operators import marts as M
from shoplens.operators import spend as S
from shoplens.plans import analytics, marts, models, quality
from shoplens.plans.ingest import judged_records
from shoplens.sources.tables import read_source

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

REPORTS = [
    marts.items_enriched, marts.order_facts, marts.customer_360, marts.product_performance,
    marts.daily_revenue, marts.daily_revenue_by_timestamp, marts.monthly_growth, marts.rfm_segments,
    marts.marketing_performance, quality.check_not_null, quality.check_unique, quality.check_foreign_key,
    quality.check_accepted_values, quality.check_range, quality.check_type_bounds, quality.quality_report,
    quality.duplicate_customer_emails, quality.payment_reconciliation, quality.revenue_consistency,
    analytics.channel_performance, analytics.rfm_segment_summary, analytics.top_products_per_category,
    analytics.top_customers_per_state, analytics.campaign_name_history, analytics.latest_payment_per_order,
    analytics.price_capture_drift, analytics.repeat_purchase_intervals, analytics.spend_anomalies,
    analytics.new_vs_returning_daily, analytics.order_status_monthly, analytics.payment_method_mix,
    analytics.rolling_7day_revenue, analytics.category_monthly_pivot, analytics.revenue_cube,
    analytics.cohort_retention, analytics.marketing_roas_daily, analytics.fx_daily_ohlc,
    analytics.orders_in_usd, analytics.orders_before_signup, analytics.monthly_revenue_usd,
    models.order_value_quantiles, models.approx_daily_customers, models.approx_top_products,
    models.payment_delay_quantiles, models.spend_conversion_regression,
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("run", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_plan_has_no_python_or_keyless_pairing(spark, sf_small, run):
    plan = physical_plan(run(spark, sf_small))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_line_aggregates_pre_aggregate_before_every_shuffle(spark, sf_small):
    """Each exchange over order lines sits directly on a partial aggregate, so copies and
    hot keys are reduced map-side before they are shuffled."""
    for run in (marts.order_totals, marts.product_performance):
        lines = [ln.strip(" :+-") for ln in physical_plan(run(spark, sf_small)).splitlines()]
        exchanges = [i for i, ln in enumerate(lines) if ln.startswith("Exchange hashpartitioning")]
        assert exchanges
        for i in exchanges:
            assert lines[i + 1].startswith("HashAggregate"), "\n".join(lines)


def test_revenue_agrees_across_models(spark, sf_small):
    totals = {r["view_name"]: r["total_ngn"] for r in quality.revenue_consistency(spark, sf_small).collect()}
    assert totals["order_facts"] == totals["daily_revenue"] == totals["monthly_growth"] == totals["rfm_segments"]
    assert totals["items_enriched"] == totals["order_totals"]
    items = read_source(spark, sf_small, "order_items").distinct()
    orders = read_source(spark, sf_small, "shop_orders")
    products = read_source(spark, sf_small, "products")
    customers = read_source(spark, sf_small, "customers")
    value = F.sum(F.col("quantity") * F.col("unit_price"))
    unknown_orders = items.join(orders, "order_id", "left_anti").agg(value).first()[0] or 0
    assert totals["items_enriched"] - unknown_orders == totals["order_facts"]
    unknown_products = items.join(products, "product_id", "left_anti").agg(value).first()[0] or 0
    assert totals["items_enriched"] - unknown_products == totals["product_performance"]
    facts = M.order_facts(orders, read_source(spark, sf_small, "order_items"))
    unknown_customers = facts.join(customers, "customer_id", "left_anti").agg(F.sum("order_total_ngn")).first()[0] or 0
    assert totals["order_facts"] - unknown_customers == totals["customer_360"]


def test_row_counts_follow_sources(spark, sf_small):
    assert marts.order_facts(spark, sf_small).count() == read_source(spark, sf_small, "shop_orders").count()
    assert marts.customer_360(spark, sf_small).count() == read_source(spark, sf_small, "customers").count()
    assert marts.product_performance(spark, sf_small).count() == read_source(spark, sf_small, "products").count()


def test_upsert_is_idempotent(spark, sf_small):
    target = read_source(spark, sf_small, "marketing_spend")
    _, judged, _ = judged_records(read_source(spark, sf_small, "sheet_payloads"))
    batch = S.coerced(judged, extra=("received_at",))
    now = F.lit(dt.datetime(2027, 1, 1)).cast("timestamp")
    once = S.upsert(target, batch, now)
    twice = S.upsert(once, batch, now)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
