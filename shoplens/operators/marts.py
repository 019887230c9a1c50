"""Intermediate models and reporting marts of the shop.

Lineage (each arrow is a plain function call, so a mart is one lazy plan):

    order_items ─┬─ items_enriched ─┬─ order_totals ─┐
    products ────┘                  │    orders ─────┴─ order_facts ─┬─ customer_360 (+ customers)
                                    └─ product_performance          ├─ daily_revenue
    marketing_spend ── marketing_performance                        ├─ monthly_growth
                                                                    └─ rfm_segments

Business rules kept on purpose: orders of every status (cancelled and pending too) count
as revenue; an order without lines counts with zero value; "previous month" is the
previous month that has orders; the RFM label ignores monetary value.

Aggregation happens before each join (lines per order, orders per customer, lines per
product), so the joins see one row per key on the aggregated side and partial
aggregation absorbs hot keys such as a reseller customer or a best-selling product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import as_of_date, month_start
from shoplens.functions.duckdb_sql import average_sql, cents, half_away_div, money_ratio, scaled
from shoplens.functions.money import AVERAGE_TYPE, MONEY_TYPE, average, money, money_sum, ratio
from shoplens.operators.staging import stage_order_items

SEGMENT_RULES = (
    # (max recency days, min frequency, label); the first matching rule wins.
    (30, 5, "Frequency Recent Customer"),
    (90, 2, "Repeat Customer"),
    (90, None, "Needs Attention"),
)
SEGMENT_OTHER = "other"


def line_totals(order_items: DataFrame) -> DataFrame:
    """Distinct order lines with item_total_ngn = quantity x captured unit price."""
    return stage_order_items(order_items).withColumn(
        "item_total_ngn", money(F.col("quantity") * F.col("unit_price")))


def items_enriched(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct order line with its product name and line total.

    A line of a product missing from the catalogue keeps a NULL name. The catalogue is
    small and keyed, so Catalyst broadcasts it under the broadcast size threshold; above
    it the join is a sort-merge join, with adaptive skew splitting for hot products.
    """
    names = products.select("product_id", "product_name")
    return (line_totals(order_items)
            .join(names, "product_id", "left")
            .select("order_item_id", "order_id", "product_id", "product_name", "quantity",
                    "unit_price", "item_total_ngn"))


def order_totals(order_items: DataFrame) -> DataFrame:
    """Value, units and distinct products per order that has lines.

    Computed from the line totals directly: the product-name join of items_enriched adds
    no rows (product_id is the catalogue key) and no column used here.
    """
    return (line_totals(order_items)
            .groupBy("order_id")
            .agg(money_sum("item_total_ngn").alias("order_total_ngn"),
                 F.sum("quantity").cast("bigint").alias("total_items"),
                 F.count_distinct("product_id").alias("distinct_products")))


def order_facts(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per order with zero-filled line totals; lines of unknown orders drop out."""
    totals = order_totals(order_items)
    return (orders.select("order_id", "customer_id", "order_date", "status")
            .join(totals, "order_id", "left")
            .select("order_id", "customer_id", "order_date", "status",
                    F.coalesce("order_total_ngn", F.lit(0).cast(MONEY_TYPE)).alias("order_total_ngn"),
                    F.coalesce("total_items", F.lit(0).cast("bigint")).alias("total_items"),
                    F.coalesce("distinct_products", F.lit(0).cast("bigint")).alias("distinct_products")))


def customer_metrics(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("customer_id")
            .agg(F.count("*").alias("total_orders"),
                 money_sum("order_total_ngn").alias("lifetime_value_ngn"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def customer_360(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Every customer's profile with order count, lifetime value, average and dates."""
    metrics = customer_metrics(facts)
    return (customers.select("customer_id", "full_name", "email", "city", "state", "signup_date")
            .join(metrics, "customer_id", "left")
            .select("customer_id", "full_name", "email", "city", "state", "signup_date",
                    F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
                    F.coalesce("lifetime_value_ngn", F.lit(0).cast(MONEY_TYPE)).alias("lifetime_value_ngn"),
                    F.coalesce(average("lifetime_value_ngn", "total_orders"),
                               F.lit(0).cast(AVERAGE_TYPE)).alias("average_order_value_ngn"),
                    "first_order_date", "last_order_date"))


def product_performance(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units, distinct orders and sales value for every catalogue product."""
    sales = (line_totals(order_items)
             .groupBy("product_id")
             .agg(F.sum("quantity").cast("bigint").alias("unit_sold"),
                  F.count_distinct("order_id").alias("number_of_orders"),
                  money_sum("item_total_ngn").alias("sales_value_ngn")))
    return (products.select("product_id", "product_name", "category", "price", "stock_qty")
            .join(sales, "product_id", "left")
            .select("product_id", "product_name", "category", "price", "stock_qty",
                    F.coalesce("unit_sold", F.lit(0).cast("bigint")).alias("unit_sold"),
                    F.coalesce("number_of_orders", F.lit(0).cast("bigint")).alias("number_of_orders"),
                    F.coalesce("sales_value_ngn", F.lit(0).cast(MONEY_TYPE)).alias("sales_value_ngn")))


def daily_revenue(facts: DataFrame, grain: str = "day") -> DataFrame:
    """Orders, distinct buyers, value, average value and units per calendar day.

    ``grain="timestamp"`` groups by the full order timestamp instead, the literal form
    of the daily mart.
    """
    if grain == "day":
        key = F.to_date("order_date").alias("order_date")
    elif grain == "timestamp":
        key = F.col("order_date")
    else:
        raise ValueError(f"grain must be 'day' or 'timestamp', not {grain!r}")
    return (facts.groupBy(key)
            .agg(F.count("*").alias("total_orders"),
                 F.count_distinct("customer_id").alias("unique_customers"),
                 money_sum("order_total_ngn").alias("order_value_ngn"),
                 F.sum("total_items").cast("bigint").alias("total_items"))
            .select("order_date", "total_orders", "unique_customers", "order_value_ngn",
                    average("order_value_ngn", "total_orders").alias("average_order_value_ngn"),
                    "total_items"))


def monthly_growth(facts: DataFrame) -> DataFrame:
    """Monthly orders and revenue with growth against the previous month that has orders.

    The lag window has no partition key, but it runs after aggregation over one row per
    month, so its single task sees a handful of rows whatever the data size.
    """
    monthly = (facts.groupBy(month_start("order_date").alias("month"))
               .agg(F.count("*").alias("total_orders"),
                    money_sum("order_total_ngn").alias("revenue_ngn")))
    prev = F.lag("revenue_ngn").over(Window.orderBy("month"))
    return (monthly
            .withColumn("previous_month_revenue_ngn", prev)
            .withColumn("revenue_growth_pct",
                        ratio(F.col("revenue_ngn") - F.col("previous_month_revenue_ngn"),
                              "previous_month_revenue_ngn", places=2, scale_numerator=100))
            .select("month", "total_orders", "revenue_ngn", "previous_month_revenue_ngn",
                    "revenue_growth_pct"))


def segment_label(recency: str = "recency_days", frequency: str = "frequency"):
    expr = None
    for max_days, min_freq, label in SEGMENT_RULES:
        cond = F.col(recency) <= max_days
        if min_freq is not None:
            cond = cond & (F.col(frequency) >= min_freq)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(SEGMENT_OTHER)


def rfm_segments(facts: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per ordering customer, with a segment label."""
    return (facts.groupBy("customer_id")
            .agg(F.max("order_date").alias("last_order_date"),
                 F.count("*").alias("frequency"),
                 money_sum("order_total_ngn").alias("monetary_value_ngn"))
            .withColumn("recency_days",
                        F.datediff(as_of_date(as_of), F.to_date("last_order_date")).cast("int"))
            .withColumn("customer_segment", segment_label())
            .select("customer_id", "last_order_date", "recency_days", "frequency",
                    "monetary_value_ngn", "customer_segment"))


def spend_totals(spend: DataFrame, *keys) -> DataFrame:
    """Sums and unit costs of ad spend over ``keys``.

    Sums of clicks and conversions ignore NULLs and stay NULL when all are NULL; spend
    counts every row. Ratios are ratios of the sums.
    """
    amount = "marketing_spend_ngn" if "marketing_spend_ngn" in spend.columns else "amount_ngn"
    return (spend.groupBy(*keys)
            .agg(F.sum("clicks").cast("bigint").alias("total_clicks"),
                 F.sum("conversions").cast("bigint").alias("total_conversions"),
                 money_sum(amount).alias("total_spend_ngn"))
            .withColumn("cost_per_click", ratio("total_spend_ngn", "total_clicks"))
            .withColumn("cost_per_conversion", ratio("total_spend_ngn", "total_conversions"))
            .withColumn("conversion_rate_pct",
                        ratio("total_conversions", "total_clicks", scale_numerator=100)))


def marketing_performance(staged_spend: DataFrame) -> DataFrame:
    """Campaign totals per (campaign_id, campaign_name, channel) as stored."""
    return spend_totals(staged_spend, "campaign_id", "campaign_name", "channel").select(
        "campaign_id", "campaign_name", "channel", "total_clicks", "total_conversions",
        "total_spend_ngn", "cost_per_click", "cost_per_conversion", "conversion_rate_pct")


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same models over the raw tables, used by the tests as an
# independent statement of each model's result. Ratios divide scaled integers so that
# halves round away from zero exactly as the Spark models do.
# ---------------------------------------------------------------------------------------

FACTS_CTES_SQL = """
lines AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price FROM order_items),
items AS (SELECT *, CAST(quantity * unit_price AS DECIMAL(20,2)) AS item_total_ngn FROM lines),
totals AS (
  SELECT order_id, CAST(SUM(item_total_ngn) AS DECIMAL(20,2)) AS order_total_ngn,
         CAST(SUM(quantity) AS BIGINT) AS total_items,
         CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_products
  FROM items GROUP BY order_id),
facts AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.status,
         CAST(COALESCE(t.order_total_ngn, 0) AS DECIMAL(20,2)) AS order_total_ngn,
         CAST(COALESCE(t.total_items, 0) AS BIGINT) AS total_items,
         CAST(COALESCE(t.distinct_products, 0) AS BIGINT) AS distinct_products
  FROM shop_orders o LEFT JOIN totals t ON o.order_id = t.order_id)
"""

ITEMS_ENRICHED_SQL = f"""
WITH {FACTS_CTES_SQL}
SELECT i.order_item_id, i.order_id, i.product_id, p.product_name, i.quantity, i.unit_price,
       i.item_total_ngn
FROM items i LEFT JOIN products p ON i.product_id = p.product_id
"""

ORDER_TOTALS_SQL = f"WITH {FACTS_CTES_SQL} SELECT * FROM totals"

ORDER_FACTS_SQL = f"WITH {FACTS_CTES_SQL} SELECT * FROM facts"

CUSTOMER_360_SQL = f"""
WITH {FACTS_CTES_SQL},
m AS (SELECT customer_id, COUNT(*) AS n, SUM(order_total_ngn) AS v,
             MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
      FROM facts GROUP BY customer_id)
SELECT c.customer_id, c.full_name, c.email, c.city, c.state, c.signup_date,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(m.v, 0) AS DECIMAL(20,2)) AS lifetime_value_ngn,
       CAST(COALESCE({average_sql(cents('m.v'), 'm.n')}, 0) AS DECIMAL(24,6)) AS average_order_value_ngn,
       m.first_order_date, m.last_order_date
FROM customers c LEFT JOIN m ON c.customer_id = m.customer_id
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH {FACTS_CTES_SQL},
s AS (SELECT product_id, SUM(quantity) AS u, COUNT(DISTINCT order_id) AS n,
             SUM(item_total_ngn) AS v FROM items GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.price, p.stock_qty,
       CAST(COALESCE(s.u, 0) AS BIGINT) AS unit_sold,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS number_of_orders,
       CAST(COALESCE(s.v, 0) AS DECIMAL(20,2)) AS sales_value_ngn
FROM products p LEFT JOIN s ON p.product_id = s.product_id
"""


def _daily_sql(key: str) -> str:
    return f"""
WITH {FACTS_CTES_SQL},
d AS (SELECT {key} AS order_date, COUNT(*) AS total_orders,
             COUNT(DISTINCT customer_id) AS unique_customers,
             CAST(SUM(order_total_ngn) AS DECIMAL(20,2)) AS order_value_ngn,
             SUM(total_items) AS total_items
      FROM facts GROUP BY 1)
SELECT order_date, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(unique_customers AS BIGINT) AS unique_customers, order_value_ngn,
       {average_sql(cents('order_value_ngn'), 'total_orders')} AS average_order_value_ngn,
       CAST(total_items AS BIGINT) AS total_items
FROM d
"""


DAILY_REVENUE_SQL = _daily_sql("CAST(order_date AS DATE)")
DAILY_REVENUE_BY_TIMESTAMP_SQL = _daily_sql("order_date")

MONTHLY_GROWTH_SQL = f"""
WITH {FACTS_CTES_SQL},
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
             CAST(COUNT(*) AS BIGINT) AS total_orders,
             CAST(SUM(order_total_ngn) AS DECIMAL(20,2)) AS revenue_ngn
      FROM facts GROUP BY 1),
g AS (SELECT *, LAG(revenue_ngn) OVER (ORDER BY month) AS previous_month_revenue_ngn FROM m)
SELECT month, total_orders, revenue_ngn, previous_month_revenue_ngn,
       {scaled(half_away_div(f"({cents('revenue_ngn')} - {cents('previous_month_revenue_ngn')}) * 10000",
                             cents('previous_month_revenue_ngn')), 2, 'DECIMAL(20,2)')} AS revenue_growth_pct
FROM g
"""


def rfm_segments_sql(as_of: str = "2027-01-01") -> str:
    return f"""
WITH {FACTS_CTES_SQL},
r AS (SELECT customer_id, MAX(order_date) AS last_order_date,
             CAST(DATE '{as_of}' - CAST(MAX(order_date) AS DATE) AS INTEGER) AS recency_days,
             CAST(COUNT(*) AS BIGINT) AS frequency,
             CAST(SUM(order_total_ngn) AS DECIMAL(20,2)) AS monetary_value_ngn
      FROM facts GROUP BY customer_id)
SELECT *, CASE WHEN recency_days <= 30 AND frequency >= 5 THEN 'Frequency Recent Customer'
               WHEN recency_days <= 90 AND frequency >= 2 THEN 'Repeat Customer'
               WHEN recency_days <= 90 THEN 'Needs Attention'
               ELSE 'other' END AS customer_segment
FROM r
"""


RFM_SEGMENTS_SQL = rfm_segments_sql()


def spend_totals_sql(keys: str, source: str = "marketing_spend", extra: str = "") -> str:
    return f"""
WITH t AS (SELECT {keys}, {extra}
             CAST(SUM(clicks) AS BIGINT) AS total_clicks,
             CAST(SUM(conversions) AS BIGINT) AS total_conversions,
             CAST(SUM(amount_ngn) AS DECIMAL(20,2)) AS total_spend_ngn
           FROM {source} GROUP BY ALL)
SELECT *,
       {money_ratio(cents('total_spend_ngn'), 'total_clicks')} AS cost_per_click,
       {money_ratio(cents('total_spend_ngn'), 'total_conversions')} AS cost_per_conversion,
       {scaled(half_away_div('total_conversions * 10000', 'total_clicks'), 2, 'DECIMAL(20,2)')}
         AS conversion_rate_pct
FROM t
"""


MARKETING_PERFORMANCE_SQL = spend_totals_sql("campaign_id, campaign_name, channel")
