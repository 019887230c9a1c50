"""Runnable forms of the approximate summaries, basket mining, identity grouping,
models and generators: each takes (spark, location)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets as B
from shoplens.operators import generate as G
from shoplens.operators import identity as ID
from shoplens.operators import marts as M
from shoplens.operators import models as ML
from shoplens.operators import sketches as SK
from shoplens.operators.staging import stage_order_items, stage_payments
from shoplens.sources.tables import read_source

FREQUENT_SET_MIN_ORDERS = 50
PAIR_MIN_ORDERS = 20
GENERATOR_SEED = 42


def _facts(spark: SparkSession, location: str) -> DataFrame:
    return M.order_facts(read_source(spark, location, "shop_orders"), read_source(spark, location, "order_items"))


def _lines(spark: SparkSession, location: str) -> DataFrame:
    return stage_order_items(read_source(spark, location, "order_items"))


def order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month."""
    return SK.order_value_quantiles(_facts(spark, location))


def approx_daily_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct buyers per day from HLL sketches."""
    return SK.approx_daily_customers(read_source(spark, location, "shop_orders"))


def approx_top_products(spark: SparkSession, location: str) -> DataFrame:
    """The 20 products on the most distinct order lines."""
    return SK.top_products_by_lines(_lines(spark, location))


def payment_delay_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate minutes from order to successful payment, per method."""
    return SK.payment_delay_quantiles(stage_payments(read_source(spark, location, "payments")),
                                      read_source(spark, location, "shop_orders"))


def spend_conversion_regression(spark: SparkSession, location: str) -> DataFrame:
    """Per channel, least-squares fit of daily conversions on daily spend."""
    return SK.spend_conversion_regression(read_source(spark, location, "marketing_spend"))


def frequent_itemsets(spark: SparkSession, location: str, min_orders: int = FREQUENT_SET_MIN_ORDERS) -> DataFrame:
    """Product sets bought together in at least a minimum number of orders."""
    return B.frequent_sets(B.baskets(_lines(spark, location)), min_orders)


def product_pair_affinity(spark: SparkSession, location: str, min_orders: int = PAIR_MIN_ORDERS) -> DataFrame:
    """Support, confidence and lift of product pairs sharing enough orders."""
    return B.pair_affinity(B.baskets(_lines(spark, location)), min_orders)


def customer_identity_components(spark: SparkSession, location: str) -> DataFrame:
    """Customer records linked by shared e-mail or name and signup, transitively."""
    return ID.identity_components(read_source(spark, location, "customers"))


def _day_after_last_order(spark: SparkSession, location: str):
    """The reference date of the models: the day after the latest order (one column scan)."""
    return ML.day_after_latest(read_source(spark, location, "shop_orders"))


def customer_kmeans_segments(spark: SparkSession, location: str) -> DataFrame:
    """K-means behaviour segments of ordering customers from RFM features."""
    return ML.kmeans_segments(_facts(spark, location), as_of=_day_after_last_order(spark, location))


def churn_model(spark: SparkSession, location: str) -> DataFrame:
    """Each customer's probability of no order in the next 90 days."""
    return ML.churn_scores(_facts(spark, location), read_source(spark, location, "customers"),
                           as_of=_day_after_last_order(spark, location))


def product_demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Weekly units per product for the next eight weeks."""
    return ML.demand_forecast(_lines(spark, location), read_source(spark, location, "shop_orders"),
                              read_source(spark, location, "products"))


def generate_order_items(spark: SparkSession, location: str, seed: int = GENERATOR_SEED) -> DataFrame:
    """Generated order lines for the given orders and catalogue (seeded, dense ids)."""
    return G.generate_order_items(read_source(spark, location, "shop_orders"),
                                  read_source(spark, location, "products"), seed)


def derive_payments(spark: SparkSession, location: str, seed: int = GENERATOR_SEED) -> DataFrame:
    """One derived payment per order for the sum of its lines (seeded, dense ids)."""
    return G.derive_payments(read_source(spark, location, "shop_orders"), _lines(spark, location), seed)
