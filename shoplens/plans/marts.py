"""Runnable reports over a folder of raw tables: each takes (spark, location).

``location`` is a folder holding one Parquet file (or folder) per raw table, named as
the table. Each function reads what it needs and returns the lazy result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import marts, staging
from shoplens.sources.tables import read_source

# Reference date of the RFM-based reports when none is given.
REPORT_AS_OF = "2027-01-01"


def source_scan(spark: SparkSession, location: str, name: str = "order_items") -> DataFrame:
    """A raw table exactly as stored, with its declared column order and types."""
    return read_source(spark, location, name)


def stage_customers(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of customers: the six profile columns exactly as stored."""
    return staging.stage_customers(read_source(spark, location, "customers"))


def stage_products(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of the catalogue exactly as stored."""
    return staging.stage_products(read_source(spark, location, "products"))


def stage_orders(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of orders exactly as stored (status not cleaned)."""
    return staging.stage_orders(read_source(spark, location, "shop_orders"))


def stage_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of order lines with each line delivered twice counted once."""
    return staging.stage_order_items(read_source(spark, location, "order_items"))


def stage_payments(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of payments with exact repeated rows counted once."""
    return staging.stage_payments(read_source(spark, location, "payments"))


def stage_marketing_spend(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of ad spend: amount renamed to marketing_spend_ngn, load time dropped."""
    return staging.stage_marketing_spend(read_source(spark, location, "marketing_spend"))


def stage_exchange_rates(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of exchange-rate observations exactly as stored."""
    return staging.stage_exchange_rates(read_source(spark, location, "exchange_rates"))


def items_enriched(spark: SparkSession, location: str) -> DataFrame:
    """Each distinct order line with its product name and line total at the captured price."""
    return marts.items_enriched(read_source(spark, location, "order_items"),
                                read_source(spark, location, "products"))


def order_totals(spark: SparkSession, location: str) -> DataFrame:
    """Value, units and distinct products per order that has lines."""
    return marts.order_totals(read_source(spark, location, "order_items"))


def order_facts(spark: SparkSession, location: str) -> DataFrame:
    """One row per order with customer, time, status and zero-filled line totals."""
    return marts.order_facts(read_source(spark, location, "shop_orders"),
                             read_source(spark, location, "order_items"))


def customer_360(spark: SparkSession, location: str) -> DataFrame:
    """Every customer's profile with order count, lifetime value, average value and first/last order."""
    return marts.customer_360(read_source(spark, location, "customers"),
                              order_facts(spark, location))


def product_performance(spark: SparkSession, location: str) -> DataFrame:
    """Units, distinct orders and sales value for every catalogue product."""
    return marts.product_performance(read_source(spark, location, "products"),
                                     read_source(spark, location, "order_items"))


def daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Orders, buyers, value, average value and units per calendar day."""
    return marts.daily_revenue(order_facts(spark, location), grain="day")


def daily_revenue_by_timestamp(spark: SparkSession, location: str) -> DataFrame:
    """The daily measures grouped by the full order timestamp."""
    return marts.daily_revenue(order_facts(spark, location), grain="timestamp")


def monthly_growth(spark: SparkSession, location: str) -> DataFrame:
    """Monthly orders and revenue with growth against the previous month that has orders."""
    return marts.monthly_growth(order_facts(spark, location))


def rfm_segments(spark: SparkSession, location: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Recency, frequency, monetary value and segment label per ordering customer."""
    return marts.rfm_segments(order_facts(spark, location), as_of=as_of)


def marketing_performance(spark: SparkSession, location: str) -> DataFrame:
    """Campaign totals and unit costs per (campaign id, name, channel) as stored."""
    return marts.marketing_performance(
        staging.stage_marketing_spend(read_source(spark, location, "marketing_spend")))
