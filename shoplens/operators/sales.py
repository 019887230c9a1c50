"""Monthly sales reports beyond growth, and what to reorder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_start
from shoplens.functions.duckdb_sql import half_away_div, money_ratio, scaled
from shoplens.functions.money import MONEY_TYPE, money, money_sum, ratio
from shoplens.operators.marts import FACTS_CTES_SQL
from shoplens.operators.staging import stage_order_items, stage_payments

STOCK_DAYS = 28
BRIDGE = ("new_ngn", "returning_ngn", "grown_ngn", "shrunk_ngn", "lost_ngn")


def refund_rate_monthly(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of delivered orders with a refund, by month of the order, whenever the refund was made."""
    refunds = stage_payments(payments).where("status = 'refunded'").groupBy("order_id").agg(money_sum("amount").alias("refunded"))
    delivered = facts.where("status = 'delivered'").select("order_id", "order_date", "order_total_ngn")
    return (delivered.join(refunds, "order_id", "left").groupBy(month_start("order_date").alias("month"))
            .agg(F.count("*").alias("delivered_orders"), F.count("refunded").alias("refunded_orders"),
                 money_sum("order_total_ngn").alias("delivered_value_ngn"), F.coalesce(money_sum("refunded"), money(F.lit(0))).alias("refunded_ngn"))
            .select("month", "delivered_orders", "refunded_orders",
                    ratio("refunded_orders", "delivered_orders", scale_numerator=100).alias("refund_rate_pct"), "delivered_value_ngn", "refunded_ngn"))


def monthly_revenue_bridge(facts: DataFrame) -> DataFrame:
    """Each month's change in revenue by kind of customer; "previous" is the last month with orders."""
    spent = facts.groupBy("customer_id", month_start("order_date").alias("month")).agg(money_sum("order_total_ngn").alias("value"))
    # One row per month, so one task numbers them.
    months = facts.select(month_start("order_date").alias("month")).distinct().select("month", F.row_number().over(Window.orderBy("month")).alias("at"))
    own = Window.partitionBy("customer_id").orderBy("at")
    seen = spent.join(months, "month").select(
        "at", "value", F.lag("at").over(own).alias("before"), F.lag("value").over(own).alias("old"), F.lead("at").over(own).alias("after"))
    change, stayed = F.col("value") - F.col("old"), F.col("before") == F.col("at") - 1
    kinds = {"new_ngn": F.when(F.col("before").isNull(), F.col("value")), "returning_ngn": F.when(F.col("before") < F.col("at") - 1, F.col("value")),
             "grown_ngn": F.when(stayed & (change > 0), change), "shrunk_ngn": F.when(stayed & (change < 0), change)}
    here = seen.select("at", *[money(v).alias(k) for k, v in kinds.items()])
    gone = seen.where("after IS NULL OR after > at + 1").select((F.col("at") + 1).alias("at"), money(-F.col("value")).alias("lost_ngn"))
    sums = here.unionByName(gone, allowMissingColumns=True).groupBy("at").agg(
        *[F.coalesce(money_sum(k), F.lit(0).cast(MONEY_TYPE)).alias(k) for k in BRIDGE])
    return months.join(sums, "at").select("month", *BRIDGE)


def stock_reorder(products: DataFrame, orders: DataFrame, order_items: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per product: stock, units sold in the four weeks before ``as_of``, days the stock lasts at
    that rate, and the units missing to sell as much again."""
    end = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    start = dt.datetime.combine(end - dt.timedelta(days=STOCK_DAYS), dt.time())
    recent = orders.where((F.col("order_date") >= F.lit(start).cast("timestamp_ntz"))
                          & (F.col("order_date") < F.lit(dt.datetime.combine(end, dt.time())).cast("timestamp_ntz"))).select("order_id")
    sold = (stage_order_items(order_items).join(recent, "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("units_28d")))
    stock = F.greatest(F.coalesce("stock_qty", F.lit(0)), F.lit(0))
    return (products.join(sold, "product_id", "left")
            .select("product_id", stock.alias("stock_qty"), F.coalesce("units_28d", F.lit(0).cast("bigint")).alias("units_28d"))
            .select("*", F.when(F.col("units_28d") > 0, ratio("stock_qty", "units_28d", 1, STOCK_DAYS, "decimal(20,1)")).alias("days_of_cover"),
                    F.greatest(F.col("units_28d") - F.col("stock_qty"), F.lit(0).cast("bigint")).alias("reorder_units")))


# DuckDB statements of these reports, used by the tests.
REFUND_RATE_MONTHLY_SQL = f"""
WITH {FACTS_CTES_SQL},
r AS (SELECT order_id, SUM(amount) AS a FROM (SELECT DISTINCT * FROM payments) WHERE status = 'refunded' GROUP BY 1)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS delivered_orders, CAST(COUNT(a) AS BIGINT) AS refunded_orders,
       {money_ratio('COUNT(a) * 10000', 'COUNT(*)')} AS refund_rate_pct, CAST(SUM(order_total_ngn) AS DECIMAL(20,2)) AS delivered_value_ngn,
       CAST(COALESCE(SUM(a), 0) AS DECIMAL(20,2)) AS refunded_ngn
FROM facts LEFT JOIN r USING (order_id) WHERE status = 'delivered' GROUP BY 1
"""

MONTHLY_REVENUE_BRIDGE_SQL = f"""
WITH {FACTS_CTES_SQL},
v AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, SUM(order_total_ngn) AS v FROM facts GROUP BY 1, 2),
ms AS (SELECT m, lag(m) OVER (ORDER BY m) AS pm FROM (SELECT DISTINCT m FROM v)),
f AS (SELECT customer_id, MIN(m) AS fm FROM v GROUP BY 1),
g AS (SELECT ms.m, f.fm, a.v AS now, b.v AS old FROM ms JOIN f ON f.fm <= ms.m LEFT JOIN v a ON a.customer_id = f.customer_id AND a.m = ms.m
      LEFT JOIN v b ON b.customer_id = f.customer_id AND b.m = ms.pm WHERE a.v IS NOT NULL OR b.v IS NOT NULL)
SELECT m AS month, CAST(COALESCE(SUM(now) FILTER (WHERE fm = m), 0) AS DECIMAL(20,2)) AS new_ngn,
       CAST(COALESCE(SUM(now) FILTER (WHERE fm < m AND old IS NULL), 0) AS DECIMAL(20,2)) AS returning_ngn,
       CAST(COALESCE(SUM(now - old) FILTER (WHERE now > old), 0) AS DECIMAL(20,2)) AS grown_ngn,
       CAST(COALESCE(SUM(now - old) FILTER (WHERE now < old), 0) AS DECIMAL(20,2)) AS shrunk_ngn,
       CAST(COALESCE(-SUM(old) FILTER (WHERE now IS NULL), 0) AS DECIMAL(20,2)) AS lost_ngn
FROM g GROUP BY 1
"""

STOCK_REORDER_SQL = f"""
WITH s AS (SELECT product_id, SUM(quantity) AS u FROM (SELECT DISTINCT * FROM order_items) JOIN shop_orders USING (order_id)
           WHERE order_date >= '2026-12-04' AND order_date < '2027-01-01' GROUP BY 1),
p AS (SELECT product_id, greatest(COALESCE(stock_qty, 0), 0) AS q, CAST(COALESCE(u, 0) AS BIGINT) AS u FROM products LEFT JOIN s USING (product_id))
SELECT product_id, CAST(q AS INTEGER) AS stock_qty, u AS units_28d,
       CASE WHEN u > 0 THEN {scaled(half_away_div('q * 280', 'u'), 1, 'DECIMAL(20,1)')} END AS days_of_cover,
       greatest(u - q, 0) AS reorder_units FROM p
"""
