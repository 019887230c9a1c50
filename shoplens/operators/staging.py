"""Staging views: the raw tables with their model column lists.

Staging renames and drops columns but never filters, casts, trims or fills. Order lines
and payments are keyed by their ids, and a row that is delivered twice is an exact copy,
so those two views count each distinct row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_ITEM_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "unit_price")
PAYMENT_COLUMNS = ("payment_id", "order_id", "method", "amount", "status", "paid_at")


def stage_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "full_name", "email", "city", "state", "signup_date")


def stage_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "category", "price", "stock_qty")


def stage_orders(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "customer_id", "order_date", "status")


def stage_order_items(order_items: DataFrame) -> DataFrame:
    """Distinct order lines.

    ``distinct`` removes copies map-side before its shuffle (a line delivered many times
    costs one row per task) and spreads the lines of one order over all tasks by hashing
    every column, so neither a hot order nor a hot copy lands whole in one task. Later
    per-order and per-product aggregates pre-aggregate before their own shuffles."""
    return order_items.select(*ORDER_ITEM_COLUMNS).distinct()


def stage_payments(payments: DataFrame) -> DataFrame:
    """Distinct payment rows, several per order allowed (copies removed map-side)."""
    return payments.select(*PAYMENT_COLUMNS).distinct()


def stage_marketing_spend(spend: DataFrame) -> DataFrame:
    return spend.select(
        "campaign_id", "campaign_name", "channel", "spend_date", "clicks", "conversions",
        F.col("amount_ngn").alias("marketing_spend_ngn"))


def stage_exchange_rates(rates: DataFrame) -> DataFrame:
    return rates.select("id", "base_currency", "quote_currency", "rate", "fetched_at", "source")
