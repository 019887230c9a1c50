"""Runnable forms of the streaming jobs: each streams the tables under a folder to the
end (an available-now trigger) and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import new_run_folder
from shoplens.sources.tables import read_source
from shoplens.streaming.fx_stream import run_fx_stream
from shoplens.streaming.orders_stream import run_orders_stream
from shoplens.streaming.overdue_stream import run_overdue_stream
from shoplens.streaming.spend_stream import run_spend_stream


def marketing_spend_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the sheet payloads into the spend table; returns the final table."""
    work = new_run_folder(spark, "marketing_spend_stream")
    return run_spend_stream(spark, location, work, read_source(spark, location, "marketing_spend")).result()


def fx_rate_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the FX payloads into the rate table; returns the final table."""
    work = new_run_folder(spark, "fx_rate_stream")
    return run_fx_stream(spark, location, work, read_source(spark, location, "exchange_rates")).result()


def order_facts_incremental(spark: SparkSession, location: str) -> DataFrame:
    """Stream orders and lines into incrementally maintained order facts."""
    return run_orders_stream(spark, location, new_run_folder(spark, "order_facts_incremental"), reports=()).facts()


def daily_revenue_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream orders and lines into daily revenue that late rows keep up to date."""
    return run_orders_stream(spark, location, new_run_folder(spark, "daily_revenue_stream"), reports=("daily",)).daily()


def hourly_orders_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream orders and lines into per-hour orders, value and buyers."""
    return run_orders_stream(spark, location, new_run_folder(spark, "hourly_orders_stream"), reports=("hourly",)).hourly()


def payment_overdue_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream orders and payments; returns the orders not paid in time, with when they were paid after all."""
    return run_overdue_stream(spark, location, new_run_folder(spark, "payment_overdue_stream")).final()
