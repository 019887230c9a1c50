"""Runnable analytic reports over a folder of raw tables: each takes (spark, location)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import analytics as A
from shoplens.operators import marts as M
from shoplens.operators import sales, segment_moves
from shoplens.operators.recommend import recommend_products
from shoplens.operators.staging import stage_order_items, stage_payments
from shoplens.plans.marts import REPORT_AS_OF
from shoplens.sources.tables import read_source


def _facts(spark: SparkSession, location: str) -> DataFrame:
    return M.order_facts(read_source(spark, location, "shop_orders"),
                         read_source(spark, location, "order_items"))


def channel_performance(spark: SparkSession, location: str) -> DataFrame:
    """Spend, clicks, conversions and unit costs per channel and month."""
    return A.channel_performance(read_source(spark, location, "marketing_spend"))


def rfm_segment_summary(spark: SparkSession, location: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Size, value, mean frequency and mean recency of each RFM segment."""
    return A.rfm_segment_summary(M.rfm_segments(_facts(spark, location), as_of))


def top_products_per_category(spark: SparkSession, location: str) -> DataFrame:
    """The five best-selling products by sales value in each category."""
    return A.top_products_per_category(M.product_performance(
        read_source(spark, location, "products"), read_source(spark, location, "order_items")))


def top_customers_per_state(spark: SparkSession, location: str) -> DataFrame:
    """The ten customers with the highest lifetime value in each state."""
    return A.top_customers_per_state(M.customer_360(read_source(spark, location, "customers"),
                                                    _facts(spark, location)))


def campaign_name_history(spark: SparkSession, location: str) -> DataFrame:
    """Validity intervals of each campaign's names and channels."""
    return A.campaign_name_history(read_source(spark, location, "marketing_spend"))


def latest_payment_per_order(spark: SparkSession, location: str) -> DataFrame:
    """The latest payment attempt of each order with its number of attempts."""
    return A.latest_payment_per_order(stage_payments(read_source(spark, location, "payments")))


def price_capture_drift(spark: SparkSession, location: str) -> DataFrame:
    """How far captured line prices depart from the catalogue price, per product."""
    return A.price_capture_drift(stage_order_items(read_source(spark, location, "order_items")),
                                 read_source(spark, location, "products"))


def repeat_purchase_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Gaps between consecutive orders of each customer, summarised."""
    return A.repeat_purchase_intervals(read_source(spark, location, "shop_orders"))


def spend_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Campaign days whose spend is three or more deviations from the campaign mean."""
    return A.spend_anomalies(read_source(spark, location, "marketing_spend"))


def new_vs_returning_daily(spark: SparkSession, location: str) -> DataFrame:
    """Per day, first-time and returning buyers."""
    return A.new_vs_returning_daily(read_source(spark, location, "shop_orders"))


def order_status_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Orders and value by month and status, with each status's share."""
    return A.order_status_monthly(_facts(spark, location))


def payment_method_mix(spark: SparkSession, location: str) -> DataFrame:
    """Payment rows, amounts and orders by month, method and status."""
    return A.payment_method_mix(stage_payments(read_source(spark, location, "payments")))


def rolling_7day_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Daily revenue with trailing seven-calendar-day sum and average."""
    return A.rolling_7day_revenue(M.daily_revenue(_facts(spark, location)))


def category_monthly_pivot(spark: SparkSession, location: str) -> DataFrame:
    """Sales value per month with one column per catalogue category."""
    products = read_source(spark, location, "products")
    return A.category_monthly_pivot(M.items_enriched(read_source(spark, location, "order_items"), products),
                                    read_source(spark, location, "shop_orders"), products)


def revenue_cube(spark: SparkSession, location: str) -> DataFrame:
    """Revenue over year, month and state with subtotals and a grand total."""
    return A.revenue_cube(_facts(spark, location), read_source(spark, location, "customers"))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Monthly retention of customers by the month of their first order."""
    return A.cohort_retention(read_source(spark, location, "shop_orders"))


def marketing_roas_daily(spark: SparkSession, location: str) -> DataFrame:
    """Daily order value against daily ad spend."""
    return A.marketing_roas_daily(M.daily_revenue(_facts(spark, location)),
                                  read_source(spark, location, "marketing_spend"))


def fx_daily_ohlc(spark: SparkSession, location: str) -> DataFrame:
    """Daily open, high, low and close of each stored currency pair."""
    return A.fx_daily_ohlc(read_source(spark, location, "exchange_rates"))


def orders_in_usd(spark: SparkSession, location: str) -> DataFrame:
    """Each order's total in US dollars at the latest USD/NGN rate at or before it."""
    return A.orders_in_usd(_facts(spark, location), read_source(spark, location, "exchange_rates"))


def orders_before_signup(spark: SparkSession, location: str) -> DataFrame:
    """Orders dated before their customer's signup date."""
    return A.orders_before_signup(read_source(spark, location, "shop_orders"),
                                  read_source(spark, location, "customers"))


def monthly_revenue_usd(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue in naira and in US dollars at as-of rates."""
    return A.monthly_revenue_usd(orders_in_usd(spark, location))


def refunds_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Refunds per month of the refund, full and partial."""
    return A.refunds_monthly(stage_payments(read_source(spark, location, "payments")))


def campaign_skipped_days(spark: SparkSession, location: str) -> DataFrame:
    """Calendar days without spend inside each campaign's active span."""
    return A.campaign_skipped_days(read_source(spark, location, "marketing_spend"))


def product_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """Up to five products per customer that go with what they bought."""
    return recommend_products(*[read_source(spark, location, t) for t in ("products", "shop_orders", "order_items")])


def rfm_segment_moves(spark: SparkSession, location: str) -> DataFrame:
    """How many customers moved between segments from one month start to the next."""
    return segment_moves.rfm_segment_moves(read_source(spark, location, "shop_orders"))


def refund_rate_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Share of delivered orders that were refunded, per month of the order."""
    return sales.refund_rate_monthly(_facts(spark, location), read_source(spark, location, "payments"))


def monthly_revenue_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Each month's change in revenue from new, returning, growing, shrinking and lost customers."""
    return sales.monthly_revenue_bridge(_facts(spark, location))


def stock_reorder(spark: SparkSession, location: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """How long each product's stock lasts and how many units to reorder."""
    return sales.stock_reorder(*[read_source(spark, location, t) for t in ("products", "shop_orders", "order_items")], as_of)
