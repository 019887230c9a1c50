"""Runnable quality checks and reconciliations over a folder of raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.money import MONEY_TYPE, money_sum
from shoplens.operators import marts as mart_ops
from shoplens.operators import quality as q
from shoplens.operators.staging import stage_payments
from shoplens.plans.marts import REPORT_AS_OF
from shoplens.sources.schemas import RAW_TABLES
from shoplens.sources.tables import read_source, read_tables


def raw_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return read_tables(spark, location, *RAW_TABLES)


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """NULLs in required columns, one row per stored row and column."""
    return q.not_null_violations(raw_tables(spark, location))


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Repeated values of declared keys with their number of occurrences."""
    return q.unique_violations(raw_tables(spark, location))


def check_foreign_key(spark: SparkSession, location: str) -> DataFrame:
    """Child rows whose reference has no parent, across the four relationships."""
    return q.foreign_key_violations(raw_tables(spark, location))


def check_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    """Order statuses, payment methods and payment statuses outside their sets."""
    return q.accepted_values_violations(raw_tables(spark, location))


def check_range(spark: SparkSession, location: str) -> DataFrame:
    """Negative prices, stock, unit prices and amounts, and non-positive quantities."""
    return q.range_violations(raw_tables(spark, location))


def check_type_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Strings longer than their declared length and numbers that overflow."""
    return q.type_bound_violations(raw_tables(spark, location))


def report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every table rule and the four model tests, one row per rule with its count."""
    items = tables["order_items"]
    counts = q.table_rule_counts(tables).unionByName(
        q.model_test_counts(mart_ops.items_enriched(items, tables["products"]),
                            mart_ops.order_totals(items)))
    return q.with_passed(counts)


def quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Failure count of every table rule and the four model tests, zeros included."""
    return report(raw_tables(spark, location))


def duplicate_customer_emails(spark: SparkSession, location: str) -> DataFrame:
    """Customers sharing an e-mail once case and surrounding spaces are ignored."""
    return q.duplicate_emails(read_source(spark, location, "customers"))


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Each order's line total against what was successfully paid and refunded."""
    facts = mart_ops.order_facts(read_source(spark, location, "shop_orders"),
                                 read_source(spark, location, "order_items"))
    pays = (stage_payments(read_source(spark, location, "payments"))
            .groupBy("order_id")
            .agg(money_sum(F.when(F.col("status") == "successful", F.col("amount"))).alias("successful_ngn"),
                 money_sum(F.when(F.col("status") == "refunded", F.col("amount"))).alias("refunded_ngn"),
                 F.count("*").alias("payment_rows")))
    zero = F.lit(0).cast(MONEY_TYPE)
    return (facts.select("order_id", "status", "order_total_ngn")
            .join(pays, "order_id", "left")
            .select("order_id", "status", "order_total_ngn",
                    F.coalesce("successful_ngn", zero).alias("successful_ngn"),
                    F.coalesce("refunded_ngn", zero).alias("refunded_ngn"),
                    F.coalesce("payment_rows", F.lit(0).cast("bigint")).alias("payment_rows"))
            .withColumn("difference_ngn", (F.col("successful_ngn") - F.col("order_total_ngn")).cast(MONEY_TYPE))
            .withColumn("matched", F.col("difference_ngn") == 0))


def revenue_consistency(spark: SparkSession, location: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Total revenue of each model view, for reconciling the views against each other."""
    customers = read_source(spark, location, "customers")
    products = read_source(spark, location, "products")
    orders = read_source(spark, location, "shop_orders")
    items = read_source(spark, location, "order_items")
    facts = mart_ops.order_facts(orders, items)
    views = [
        ("items_enriched", mart_ops.items_enriched(items, products), "item_total_ngn"),
        ("order_totals", mart_ops.order_totals(items), "order_total_ngn"),
        ("order_facts", facts, "order_total_ngn"),
        ("customer_360", mart_ops.customer_360(customers, facts), "lifetime_value_ngn"),
        ("product_performance", mart_ops.product_performance(products, items), "sales_value_ngn"),
        ("daily_revenue", mart_ops.daily_revenue(facts), "order_value_ngn"),
        ("monthly_growth", mart_ops.monthly_growth(facts), "revenue_ngn"),
        ("rfm_segments", mart_ops.rfm_segments(facts, as_of), "monetary_value_ngn"),
    ]
    frames = [df.agg(F.coalesce(money_sum(col), F.lit(0).cast(MONEY_TYPE)).alias("total_ngn"))
              .select(F.lit(name).alias("view_name"), "total_ngn") for name, df, col in views]
    return reduce(lambda a, b: a.unionByName(b), frames)


# DuckDB statements of the reconciliations, used by the tests.
PAYMENT_RECONCILIATION_SQL = f"""
WITH {mart_ops.FACTS_CTES_SQL},
p AS (SELECT order_id,
             SUM(CASE WHEN status = 'successful' THEN amount END) AS s,
             SUM(CASE WHEN status = 'refunded' THEN amount END) AS r,
             COUNT(*) AS n
      FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id)
SELECT f.order_id, f.status, f.order_total_ngn,
       CAST(COALESCE(p.s, 0) AS DECIMAL(20,2)) AS successful_ngn,
       CAST(COALESCE(p.r, 0) AS DECIMAL(20,2)) AS refunded_ngn,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS payment_rows,
       CAST(COALESCE(p.s, 0) - f.order_total_ngn AS DECIMAL(20,2)) AS difference_ngn,
       COALESCE(p.s, 0) - f.order_total_ngn = 0 AS matched
FROM facts f LEFT JOIN p ON f.order_id = p.order_id
"""

REVENUE_CONSISTENCY_SQL = f"""
WITH {mart_ops.FACTS_CTES_SQL}
SELECT 'items_enriched' AS view_name, CAST(COALESCE(SUM(item_total_ngn), 0) AS DECIMAL(20,2)) AS total_ngn FROM items
UNION ALL SELECT 'order_totals', CAST(COALESCE(SUM(order_total_ngn), 0) AS DECIMAL(20,2)) FROM totals
UNION ALL SELECT 'order_facts', CAST(COALESCE(SUM(order_total_ngn), 0) AS DECIMAL(20,2)) FROM facts
UNION ALL SELECT 'customer_360', CAST(COALESCE(SUM(order_total_ngn), 0) AS DECIMAL(20,2))
  FROM facts WHERE customer_id IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'product_performance', CAST(COALESCE(SUM(item_total_ngn), 0) AS DECIMAL(20,2))
  FROM items WHERE product_id IN (SELECT product_id FROM products)
UNION ALL SELECT 'daily_revenue', CAST(COALESCE(SUM(order_total_ngn), 0) AS DECIMAL(20,2)) FROM facts
UNION ALL SELECT 'monthly_growth', CAST(COALESCE(SUM(order_total_ngn), 0) AS DECIMAL(20,2)) FROM facts
UNION ALL SELECT 'rfm_segments', CAST(COALESCE(SUM(order_total_ngn), 0) AS DECIMAL(20,2)) FROM facts
"""
