"""Analytic reports built on the order facts, the catalogue, payments, spend and FX rates.

All of them aggregate before they join, so joins see one row per key on at least one
side, and every window runs either over a bounded series (days, months, a campaign's
days) or over groups split so that no single task holds a hot key's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import hour_number, month_start, utc_wall_time
from shoplens.functions.money import AVERAGE_TYPE, MONEY_TYPE, average, money_sum, ratio
from shoplens.functions.duckdb_sql import average_sql, cents, half_away_div, scaled
from shoplens.operators.marts import FACTS_CTES_SQL, rfm_segments_sql, spend_totals, spend_totals_sql
from shoplens.operators.ranking import top_k_per_group

# Catalogue categories reported as their own column, keyed by lower-cased trimmed name.
CATEGORY_COLUMNS = (
    ("phones & tablets", "phones_tablets_ngn"),
    ("computing", "computing_ngn"),
    ("fashion", "fashion_ngn"),
    ("home & kitchen", "home_kitchen_ngn"),
    ("beauty", "beauty_ngn"),
    ("groceries", "groceries_ngn"),
    ("baby & kids", "baby_kids_ngn"),
    ("sports", "sports_ngn"),
)
OTHER_CATEGORY_COLUMN = "other_ngn"


def channel_performance(spend: DataFrame) -> DataFrame:
    """Spend, clicks, conversions and unit costs per channel (as stored) and month."""
    monthly = spend.withColumn("month", month_start("spend_date"))
    totals = spend_totals(monthly, "channel", "month")
    campaigns = monthly.groupBy("channel", "month").agg(F.count_distinct("campaign_id").alias("campaigns"))
    return (totals.join(campaigns, ["channel", "month"])
            .select("channel", "month", "campaigns", "total_clicks", "total_conversions",
                    "total_spend_ngn", "cost_per_click", "cost_per_conversion", "conversion_rate_pct"))


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Size, value, mean frequency and mean recency of each segment."""
    return (rfm.groupBy("customer_segment")
            .agg(F.count("*").alias("customers"),
                 money_sum("monetary_value_ngn").alias("monetary_value_ngn"),
                 F.sum("frequency").alias("_f"), F.sum("recency_days").alias("_r"))
            .select("customer_segment", "customers", "monetary_value_ngn",
                    ratio("_f", "customers", places=6, result_type=AVERAGE_TYPE).alias("average_frequency"),
                    ratio("_r", "customers", places=6, result_type=AVERAGE_TYPE).alias("average_recency_days")))


def top_products_per_category(performance: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k_per_group(performance, "category",
                             [F.col("sales_value_ngn").desc(), F.col("product_id").asc()], k, "product_id")
    return ranked.select("category", "rank", "product_id", "product_name", "sales_value_ngn", "unit_sold")


def top_customers_per_state(c360: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(c360, "state",
                             [F.col("lifetime_value_ngn").desc(), F.col("customer_id").asc()], k, "customer_id")
    return ranked.select("state", "rank", "customer_id", "full_name", "total_orders", "lifetime_value_ngn")


def campaign_name_history(spend: DataFrame) -> DataFrame:
    """Validity intervals of each campaign's (name, channel), gaps-and-islands style.

    A campaign has at most one row per day, so each window partition is bounded by the
    number of days in the data, not by the table size."""
    by_day = Window.partitionBy("campaign_id").orderBy("spend_date")
    marked = (spend.select("campaign_id", "campaign_name", "channel", "spend_date")
              .withColumn("_prev_name", F.lag("campaign_name").over(by_day))
              .withColumn("_prev_channel", F.lag("channel").over(by_day))
              .withColumn("_start", F.when(
                  F.col("_prev_name").isNull() & F.col("_prev_channel").isNull()
                  & (F.row_number().over(by_day) == 1), 1)
                  .when(~F.col("campaign_name").eqNullSafe(F.col("_prev_name"))
                        | ~F.col("channel").eqNullSafe(F.col("_prev_channel")), 1)
                  .otherwise(0))
              .withColumn("version", F.sum("_start").over(
                  by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")))
    runs = (marked.groupBy("campaign_id", "version")
            .agg(F.first("campaign_name").alias("campaign_name"), F.first("channel").alias("channel"),
                 F.min("spend_date").alias("valid_from"), F.max("spend_date").alias("valid_to"),
                 F.count("*").alias("days")))
    last = Window.partitionBy("campaign_id")
    return (runs.withColumn("is_current", F.col("version") == F.max("version").over(last))
            .select("campaign_id", "version", "campaign_name", "channel", "valid_from", "valid_to",
                    "days", "is_current"))


def latest_payment_per_order(payments: DataFrame) -> DataFrame:
    """The payment with the greatest id per order, with the number of attempts.

    A grouped ``max`` over a struct led by payment_id picks the row, so the work is a
    partial-then-final hash aggregate with no per-order sort."""
    latest = F.max(F.struct("payment_id", "method", "amount", "status", "paid_at"))
    return (payments.groupBy("order_id")
            .agg(latest.alias("p"), F.count("*").alias("attempts"))
            .select("order_id", "p.payment_id", "p.method", "p.amount", "p.status", "p.paid_at", "attempts"))


def price_capture_drift(lines: DataFrame, products: DataFrame) -> DataFrame:
    """How far captured line prices depart from the catalogue price, per product."""
    stats = (lines.join(products.select("product_id", F.col("price").alias("list_price")), "product_id")
             .groupBy("product_id", "list_price")
             .agg(F.count("*").alias("lines"),
                  F.count_if(F.col("unit_price") < F.col("list_price")).alias("discounted_lines"),
                  F.min("unit_price").alias("min_unit_price"), F.max("unit_price").alias("max_unit_price"),
                  F.sum("unit_price").alias("_sum")))
    avg_price = average("_sum", "lines")
    return stats.select(
        "product_id", "list_price", "lines", "discounted_lines", "min_unit_price", "max_unit_price",
        avg_price.alias("avg_unit_price"),
        ratio(F.col("list_price") - avg_price, "list_price", places=2,
              scale_numerator=100).alias("avg_discount_pct"))


def repeat_purchase_intervals(orders: DataFrame) -> DataFrame:
    """Gaps between consecutive orders of each customer, summarised per customer.

    Orders are sorted inside (customer, clock hour) partitions, and only the first and
    last order of each (customer, hour) take part in a second, per-customer window whose
    size is bounded by the hours in the data (under 9,000 a year). A customer with a
    third of all orders therefore never lands in one task. The mean gap telescopes to
    (last - first) / gaps.
    """
    o = orders.select("customer_id", "order_id", "order_date",
                      F.date_trunc("hour", "order_date").alias("_bucket"))
    in_bucket = Window.partitionBy("customer_id", "_bucket").orderBy("order_date", "order_id")
    bucket_gaps = (o.withColumn("_gap", F.timestamp_diff("SECOND", F.lag("order_date").over(in_bucket),
                                                         F.col("order_date")))
                   .groupBy("customer_id", "_bucket")
                   .agg(F.count("*").alias("_n"), F.min("_gap").alias("_min"), F.max("_gap").alias("_max"),
                        F.min("order_date").alias("_first"), F.max("order_date").alias("_last")))
    across = Window.partitionBy("customer_id").orderBy("_bucket")
    cross = bucket_gaps.withColumn(
        "_cross", F.timestamp_diff("SECOND", F.lag("_last").over(across), F.col("_first")))
    per_customer = (cross.groupBy("customer_id")
                    .agg(F.sum("_n").alias("orders"),
                         F.least(F.min("_min"), F.min("_cross")).alias("min_gap_seconds"),
                         F.greatest(F.max("_max"), F.max("_cross")).alias("max_gap_seconds"),
                         F.min("_first").alias("_first"), F.max("_last").alias("_last"))
                    .where(F.col("orders") >= 2))
    span = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_last"))
    return per_customer.select(
        "customer_id", F.col("orders").cast("bigint").alias("orders"),
        (F.col("orders") - 1).cast("bigint").alias("gaps"),
        F.col("min_gap_seconds").cast("bigint").alias("min_gap_seconds"),
        F.col("max_gap_seconds").cast("bigint").alias("max_gap_seconds"),
        F.round(span.cast("decimal(20,0)") / ((F.col("orders") - 1) * 86_400_000_000).cast("decimal(20,0)"), 6)
        .cast(AVERAGE_TYPE).alias("avg_gap_days"))


def spend_anomalies(spend: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Campaign days whose spend lies ``threshold`` population deviations from the mean."""
    amount = F.col("amount_ngn").cast("double")
    stats = (spend.groupBy("campaign_id")
             .agg(F.avg(amount).alias("campaign_mean"), F.stddev_pop(amount).alias("campaign_stddev"),
                  F.count("*").alias("_n"))
             .where((F.col("_n") >= 2) & (F.col("campaign_stddev") > 0)))
    return (spend.select("campaign_id", "spend_date", "amount_ngn")
            .join(stats, "campaign_id")
            .withColumn("z_score", (F.col("amount_ngn").cast("double") - F.col("campaign_mean"))
                        / F.col("campaign_stddev"))
            .where(F.abs("z_score") >= threshold)
            .select("campaign_id", "spend_date", "amount_ngn", "campaign_mean", "campaign_stddev", "z_score"))


def new_vs_returning_daily(orders: DataFrame) -> DataFrame:
    """Per day: orders, buyers, first-time buyers and returning buyers."""
    firsts = (orders.groupBy("customer_id")
              .agg(F.min(F.struct("order_date", "order_id")).alias("_first"))
              .select(F.to_date("_first.order_date").alias("order_date"))
              .groupBy("order_date").agg(F.count("*").alias("new_buyers")))
    daily = (orders.groupBy(F.to_date("order_date").alias("order_date"))
             .agg(F.count("*").alias("orders"), F.count_distinct("customer_id").alias("buyers")))
    return (daily.join(firsts, "order_date", "left")
            .select("order_date", "orders", "buyers",
                    F.coalesce("new_buyers", F.lit(0)).cast("bigint").alias("new_buyers"),
                    (F.col("buyers") - F.coalesce("new_buyers", F.lit(0))).cast("bigint").alias("returning_buyers")))


def order_status_monthly(facts: DataFrame) -> DataFrame:
    """Orders and value by month and status as stored, with each status's share."""
    grouped = (facts.groupBy(month_start("order_date").alias("month"), "status")
               .agg(F.count("*").alias("orders"), money_sum("order_total_ngn").alias("order_value_ngn")))
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return grouped.select("month", "status", "orders", "order_value_ngn",
                          ratio("orders", month_total, places=2, scale_numerator=100).alias("share_pct"))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    return (payments.groupBy(month_start("paid_at").alias("month"), "method", "status")
            .agg(F.count("*").alias("payments"), money_sum("amount").alias("amount_ngn"),
                 F.count_distinct("order_id").alias("orders")))


def rolling_7day_revenue(daily: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day revenue and orders; missing days count as zero.

    The window is ordered by day number with a range frame, so absent days simply fall
    out of the frame. It has no partition key but runs over one row per day."""
    day_no = F.datediff(F.col("order_date"), F.lit("1970-01-01").cast("date"))
    frame = Window.orderBy("_day_no").rangeBetween(-6, 0)
    return (daily.select("order_date", "order_value_ngn", "total_orders", day_no.alias("_day_no"))
            .withColumn("revenue_7d_ngn", F.sum("order_value_ngn").over(frame).cast(MONEY_TYPE))
            .withColumn("orders_7d", F.sum("total_orders").over(frame).cast("bigint"))
            .select("order_date", "order_value_ngn", "revenue_7d_ngn", "orders_7d",
                    ratio("revenue_7d_ngn", F.lit(7), places=6, result_type=AVERAGE_TYPE)
                    .alias("avg_daily_revenue_7d_ngn")))


def category_monthly_pivot(enriched: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales value per month with one column per catalogue category."""
    norm = F.lower(F.trim(F.col("category")))
    column = reduce(lambda acc, kv: acc.when(norm == kv[0], kv[1]),
                    CATEGORY_COLUMNS[1:],
                    F.when(norm == CATEGORY_COLUMNS[0][0], CATEGORY_COLUMNS[0][1])
                    ).otherwise(OTHER_CATEGORY_COLUMN)
    lines = (enriched.select("order_id", "product_id", "item_total_ngn")
             .join(products.select("product_id", column.alias("_col")), "product_id")
             .join(orders.select("order_id", month_start("order_date").alias("month")), "order_id"))
    names = [c for _, c in CATEGORY_COLUMNS] + [OTHER_CATEGORY_COLUMN]
    pivoted = lines.groupBy("month").pivot("_col", names).agg(money_sum("item_total_ngn"))
    return pivoted.select("month", *[F.coalesce(F.col(n), F.lit(0).cast(MONEY_TYPE)).alias(n) for n in names])


def revenue_cube(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue over (year, month, state) with subtotals and a grand total."""
    base = (facts.select("customer_id", "order_total_ngn", F.year("order_date").alias("year"),
                         F.month("order_date").alias("month"))
            .join(customers.select("customer_id", "state"), "customer_id", "left"))
    levels = {0: "year_month_state", 1: "year_month", 3: "year", 6: "state", 7: "total"}
    level = reduce(lambda acc, kv: acc.when(F.col("_gid") == kv[0], kv[1]),
                   list(levels.items())[1:], F.when(F.col("_gid") == 0, levels[0]))
    cube = (base.groupingSets([["year", "month", "state"], ["year", "month"], ["year"], ["state"], []],
                              "year", "month", "state")
            .agg(F.grouping_id().alias("_gid"), F.count("*").alias("orders"),
                 money_sum("order_total_ngn").alias("revenue_ngn")))
    return cube.select(level.alias("grouping_level"), F.col("year").cast("int").alias("year"),
                       F.col("month").cast("int").alias("month"), "state", "orders", "revenue_ngn")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active in each later month.

    Orders are reduced to distinct (customer, month) pairs first, so a customer with very
    many orders contributes one row per active month to the join and the counts."""
    active = orders.select("customer_id", month_start("order_date").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    counts = (active.join(cohorts, "customer_id")
              .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "months_since").agg(F.count("*").alias("active_customers")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    ratio("active_customers", "cohort_size", places=2, scale_numerator=100).alias("retention_pct")))


def marketing_roas_daily(daily: DataFrame, spend: DataFrame) -> DataFrame:
    """Daily order value against daily ad spend (return on ad spend)."""
    spend_daily = (spend.groupBy(F.col("spend_date").alias("day"))
                   .agg(money_sum("amount_ngn").alias("spend_ngn"),
                        F.sum("conversions").cast("bigint").alias("conversions")))
    orders_daily = daily.select(F.col("order_date").alias("day"), "order_value_ngn")
    zero = F.lit(0).cast(MONEY_TYPE)
    joined = orders_daily.join(spend_daily, "day", "full_outer")
    return joined.select(
        "day", F.coalesce("order_value_ngn", zero).alias("order_value_ngn"),
        F.coalesce("spend_ngn", zero).alias("spend_ngn"),
        F.coalesce("conversions", F.lit(0).cast("bigint")).alias("conversions"),
        ratio(F.coalesce("order_value_ngn", zero), F.coalesce("spend_ngn", zero), places=4,
              result_type="decimal(24,4)").alias("roas"))


def fx_daily_ohlc(rates: DataFrame) -> DataFrame:
    """Daily open, high, low and close per stored currency pair (UTC days)."""
    order_key = F.struct("fetched_at", "id")
    return (rates.groupBy("base_currency", "quote_currency", F.to_date(utc_wall_time("fetched_at")).alias("rate_date"))
            .agg(F.min_by("rate", order_key).alias("open_rate"), F.max("rate").alias("high_rate"),
                 F.min("rate").alias("low_rate"), F.max_by("rate", order_key).alias("close_rate"),
                 F.count("*").alias("observations")))


def rate_intervals(rates: DataFrame, base: str = "USD", quote: str = "NGN") -> DataFrame:
    """Validity intervals [valid_from, valid_to) of each rate of one pair, in UTC wall time.

    Among rows fetched at the same instant the greatest id wins. The next instant is
    found inside each day by a window partitioned by day; the last rate of a day takes
    the first instant of the next day that has rates, from a window over one row per
    day. No window ever holds all of a pair's observations in one task."""
    pair = (rates.where((F.col("base_currency") == base) & (F.col("quote_currency") == quote))
            .select(utc_wall_time("fetched_at").alias("valid_from"), "fetched_at", "id", "rate"))
    per_instant = (pair.groupBy("valid_from")
                   .agg(F.max_by(F.struct("fetched_at", "rate"), "id").alias("r"))
                   .select("valid_from", "r.fetched_at", "r.rate", F.to_date("valid_from").alias("_day")))
    in_day = per_instant.withColumn("_next", F.lead("valid_from").over(
        Window.partitionBy("_day").orderBy("valid_from")))
    day_starts = per_instant.groupBy("_day").agg(F.min("valid_from").alias("_first"))
    next_day = day_starts.select("_day", F.lead("_first").over(Window.orderBy("_day")).alias("_next_day_first"))
    return (in_day.join(next_day, "_day")
            .select("valid_from", "fetched_at", "rate",
                    F.coalesce("_next", "_next_day_first").alias("valid_to")))


def as_of_rates(facts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Attach to each order the interval whose [valid_from, valid_to) holds its time.

    The range condition is turned into an equi-join: every interval is listed once per
    clock hour it overlaps, so an order only meets the few intervals of its own hour.
    The expanded list grows with rates plus hours, not with orders."""
    hours = intervals.where(F.col("valid_to").isNotNull()).select(
        "*", F.explode(F.sequence(hour_number("valid_from"), hour_number("valid_to"))).alias("_hour"))
    keyed = facts.withColumn("_hour", hour_number("order_date"))
    matched = (keyed.join(hours, (keyed["_hour"] == hours["_hour"])
                          & (keyed["order_date"] >= hours["valid_from"])
                          & (keyed["order_date"] < hours["valid_to"]), "left")
               .select(keyed["*"], hours["fetched_at"].alias("_f1"), hours["rate"].alias("_r1")))
    # The open-ended interval (the latest rate) is one row: its three values are read as
    # scalars, so orders after it need no join at all.
    # Times travel as text or epoch microseconds so no time zone is applied on the way.
    last = intervals.where(F.col("valid_to").isNull()).select(
        F.col("valid_from").cast("string").alias("start"),
        F.unix_micros("fetched_at").alias("fetched"), "rate").first()
    if last is None:
        f2, r2 = F.lit(None).cast("timestamp"), F.lit(None).cast("decimal(14,6)")
    else:
        after = F.col("order_date") >= F.lit(last["start"]).cast("timestamp_ntz")
        f2 = F.when(after, F.timestamp_micros(F.lit(last["fetched"])))
        r2 = F.when(after, F.lit(last["rate"]).cast("decimal(14,6)"))
    return matched.select(
        *[c for c in keyed.columns if c != "_hour"],
        F.coalesce("_f1", f2).alias("rate_fetched_at"), F.coalesce("_r1", r2).alias("usd_rate"))


def orders_in_usd(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Each order's naira total in US dollars at the latest USD/NGN rate at or before it."""
    joined = as_of_rates(facts.select("order_id", "order_date", "order_total_ngn"), rate_intervals(rates))
    usd = F.round(F.try_divide(F.col("order_total_ngn").cast("decimal(20,2)"),
                               F.col("usd_rate").cast("decimal(14,6)")), 2).cast(MONEY_TYPE)
    return joined.select("order_id", "order_date", "order_total_ngn", "rate_fetched_at", "usd_rate",
                         usd.alias("order_total_usd"))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the reports, used by the tests.
# ---------------------------------------------------------------------------------------


def _pct_sql(n: str, d: str) -> str:
    """n * 100 / d to two places for integer n and d."""
    return scaled(half_away_div(f"({n}) * 10000", d), 2, "DECIMAL(20,2)")


def _avg_int_sql(total: str, count: str) -> str:
    """total / count to six places for integers."""
    return scaled(half_away_div(f"({total}) * 1000000", count), 6, "DECIMAL(24,6)")


CHANNEL_PERFORMANCE_SQL = f"""
WITH s AS (SELECT *, CAST(date_trunc('month', spend_date) AS DATE) AS month FROM marketing_spend),
x AS ({spend_totals_sql('channel, month', 's', 'CAST(COUNT(DISTINCT campaign_id) AS BIGINT) AS campaigns,')})
SELECT channel, month, campaigns, total_clicks, total_conversions, total_spend_ngn, cost_per_click,
       cost_per_conversion, conversion_rate_pct FROM x
"""

RFM_SEGMENT_SUMMARY_SQL = f"""
WITH r AS ({rfm_segments_sql()})
SELECT customer_segment, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(monetary_value_ngn) AS DECIMAL(20,2)) AS monetary_value_ngn,
       {_avg_int_sql('SUM(frequency)', 'COUNT(*)')} AS average_frequency,
       {_avg_int_sql('SUM(recency_days)', 'COUNT(*)')} AS average_recency_days
FROM r GROUP BY customer_segment
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {FACTS_CTES_SQL},
s AS (SELECT product_id, SUM(quantity) AS u, SUM(item_total_ngn) AS v FROM items GROUP BY product_id),
p AS (SELECT p.category, p.product_id, p.product_name,
             CAST(COALESCE(s.v, 0) AS DECIMAL(20,2)) AS sales_value_ngn,
             CAST(COALESCE(s.u, 0) AS BIGINT) AS unit_sold
      FROM products p LEFT JOIN s ON p.product_id = s.product_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY sales_value_ngn DESC, product_id)
                     AS INTEGER) AS rank FROM p)
SELECT category, rank, product_id, product_name, sales_value_ngn, unit_sold FROM r WHERE rank <= 5
"""

TOP_CUSTOMERS_PER_STATE_SQL = f"""
WITH {FACTS_CTES_SQL},
m AS (SELECT customer_id, COUNT(*) AS n, SUM(order_total_ngn) AS v FROM facts GROUP BY customer_id),
c AS (SELECT c.state, c.customer_id, c.full_name, CAST(COALESCE(m.n, 0) AS BIGINT) AS total_orders,
             CAST(COALESCE(m.v, 0) AS DECIMAL(20,2)) AS lifetime_value_ngn
      FROM customers c LEFT JOIN m ON c.customer_id = m.customer_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY lifetime_value_ngn DESC, customer_id)
                     AS INTEGER) AS rank FROM c)
SELECT state, rank, customer_id, full_name, total_orders, lifetime_value_ngn FROM r WHERE rank <= 10
"""

CAMPAIGN_NAME_HISTORY_SQL = """
WITH m AS (SELECT *, CASE WHEN LAG(campaign_name) OVER w IS NOT DISTINCT FROM campaign_name
                           AND LAG(channel) OVER w IS NOT DISTINCT FROM channel
                           AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS s
           FROM marketing_spend WINDOW w AS (PARTITION BY campaign_id ORDER BY spend_date)),
v AS (SELECT *, CAST(SUM(s) OVER (PARTITION BY campaign_id ORDER BY spend_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version FROM m),
g AS (SELECT campaign_id, version, any_value(campaign_name) AS campaign_name, any_value(channel) AS channel,
             MIN(spend_date) AS valid_from, MAX(spend_date) AS valid_to, CAST(COUNT(*) AS BIGINT) AS days
      FROM v GROUP BY campaign_id, version)
SELECT *, version = MAX(version) OVER (PARTITION BY campaign_id) AS is_current FROM g
"""

LATEST_PAYMENT_PER_ORDER_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_id DESC) AS rn,
             COUNT(*) OVER (PARTITION BY order_id) AS attempts FROM p)
SELECT order_id, payment_id, method, amount, status, paid_at, CAST(attempts AS BIGINT) AS attempts
FROM r WHERE rn = 1
"""

PRICE_CAPTURE_DRIFT_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT l.product_id, p.price AS list_price, COUNT(*) AS lines,
             COUNT(*) FILTER (WHERE l.unit_price < p.price) AS discounted_lines,
             MIN(l.unit_price) AS min_unit_price, MAX(l.unit_price) AS max_unit_price,
             SUM(l.unit_price) AS total
      FROM l JOIN products p ON l.product_id = p.product_id GROUP BY l.product_id, p.price),
a AS (SELECT *, {average_sql(cents('total'), 'lines')} AS avg_unit_price FROM s)
SELECT product_id, list_price, CAST(lines AS BIGINT) AS lines, CAST(discounted_lines AS BIGINT) AS discounted_lines,
       min_unit_price, max_unit_price, avg_unit_price,
       {scaled(half_away_div("CAST((list_price - avg_unit_price) * 1000000 AS HUGEINT)", cents('list_price')),
               2, 'DECIMAL(20,2)')} AS avg_discount_pct
FROM a
"""

REPEAT_PURCHASE_INTERVALS_SQL = f"""
WITH g AS (SELECT customer_id, order_date,
                  epoch(order_date) - epoch(LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)) AS gap
           FROM shop_orders),
s AS (SELECT customer_id, COUNT(*) AS orders, MIN(gap) AS mn, MAX(gap) AS mx,
             epoch(MAX(order_date)) - epoch(MIN(order_date)) AS span FROM g GROUP BY customer_id HAVING COUNT(*) >= 2)
SELECT customer_id, CAST(orders AS BIGINT) AS orders, CAST(orders - 1 AS BIGINT) AS gaps,
       CAST(mn AS BIGINT) AS min_gap_seconds, CAST(mx AS BIGINT) AS max_gap_seconds,
       {scaled(half_away_div('CAST(span AS HUGEINT) * 1000000', '(orders - 1) * 86400'), 6, 'DECIMAL(24,6)')} AS avg_gap_days
FROM s
"""

SPEND_ANOMALIES_SQL = """
WITH s AS (SELECT campaign_id, AVG(CAST(amount_ngn AS DOUBLE)) AS m, STDDEV_POP(CAST(amount_ngn AS DOUBLE)) AS sd,
                  COUNT(*) AS n FROM marketing_spend GROUP BY campaign_id),
z AS (SELECT x.campaign_id, x.spend_date, x.amount_ngn, s.m AS campaign_mean, s.sd AS campaign_stddev,
             (CAST(x.amount_ngn AS DOUBLE) - s.m) / s.sd AS z_score
      FROM marketing_spend x JOIN s ON x.campaign_id = s.campaign_id WHERE s.n >= 2 AND s.sd > 0)
SELECT * FROM z WHERE abs(z_score) >= 3
"""

NEW_VS_RETURNING_DAILY_SQL = """
WITH f AS (SELECT customer_id, CAST(arg_min(order_date, (order_date, order_id)) AS DATE) AS d
           FROM shop_orders GROUP BY customer_id),
n AS (SELECT d, COUNT(*) AS k FROM f GROUP BY d),
x AS (SELECT CAST(order_date AS DATE) AS d, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS buyers
      FROM shop_orders GROUP BY 1)
SELECT x.d AS order_date, CAST(orders AS BIGINT) AS orders, CAST(buyers AS BIGINT) AS buyers,
       CAST(COALESCE(k, 0) AS BIGINT) AS new_buyers, CAST(buyers - COALESCE(k, 0) AS BIGINT) AS returning_buyers
FROM x LEFT JOIN n ON x.d = n.d
"""

ORDER_STATUS_MONTHLY_SQL = f"""
WITH {FACTS_CTES_SQL},
g AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status, COUNT(*) AS orders,
             CAST(SUM(order_total_ngn) AS DECIMAL(20,2)) AS order_value_ngn FROM facts GROUP BY 1, 2)
SELECT month, status, CAST(orders AS BIGINT) AS orders, order_value_ngn,
       {_pct_sql('orders', 'SUM(orders) OVER (PARTITION BY month)')} AS share_pct
FROM g
"""

PAYMENT_METHOD_MIX_SQL = """
SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, method, status, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS amount_ngn, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM (SELECT DISTINCT * FROM payments) GROUP BY 1, 2, 3
"""

ROLLING_7DAY_REVENUE_SQL = f"""
WITH {FACTS_CTES_SQL},
d AS (SELECT CAST(order_date AS DATE) AS order_date, CAST(SUM(order_total_ngn) AS DECIMAL(20,2)) AS v,
             COUNT(*) AS n FROM facts GROUP BY 1),
r AS (SELECT a.order_date, a.v AS order_value_ngn, CAST(SUM(b.v) AS DECIMAL(20,2)) AS revenue_7d_ngn,
             CAST(SUM(b.n) AS BIGINT) AS orders_7d
      FROM d a JOIN d b ON b.order_date BETWEEN a.order_date - 6 AND a.order_date GROUP BY 1, 2)
SELECT *, {average_sql(cents('revenue_7d_ngn'), '7')} AS avg_daily_revenue_7d_ngn FROM r
"""

CATEGORY_MONTHLY_PIVOT_SQL = f"""
WITH {FACTS_CTES_SQL},
x AS (SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, lower(trim(p.category)) AS c, i.item_total_ngn AS v
      FROM items i JOIN products p ON i.product_id = p.product_id JOIN shop_orders o ON i.order_id = o.order_id)
SELECT month,
{",".join(f"  CAST(COALESCE(SUM(v) FILTER (WHERE c = '{k}'), 0) AS DECIMAL(20,2)) AS {col}" for k, col in CATEGORY_COLUMNS)},
  CAST(COALESCE(SUM(v) FILTER (WHERE c NOT IN ({", ".join(repr(k) for k, _ in CATEGORY_COLUMNS)})), 0) AS DECIMAL(20,2)) AS other_ngn
FROM x GROUP BY month
"""

REVENUE_CUBE_SQL = f"""
WITH {FACTS_CTES_SQL},
b AS (SELECT CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month,
             c.state, f.order_total_ngn FROM facts f LEFT JOIN customers c ON f.customer_id = c.customer_id)
SELECT 'year_month_state' AS grouping_level, year, month, state, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(order_total_ngn) AS DECIMAL(20,2)) AS revenue_ngn FROM b GROUP BY year, month, state
UNION ALL SELECT 'year_month', year, month, NULL, COUNT(*), SUM(order_total_ngn) FROM b GROUP BY year, month
UNION ALL SELECT 'year', year, NULL, NULL, COUNT(*), SUM(order_total_ngn) FROM b GROUP BY year
UNION ALL SELECT 'state', NULL, NULL, state, COUNT(*), SUM(order_total_ngn) FROM b GROUP BY state
UNION ALL SELECT 'total', NULL, NULL, NULL, COUNT(*), SUM(order_total_ngn) FROM b
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM shop_orders),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month),
k AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
             COUNT(*) AS active FROM a JOIN c ON a.customer_id = c.customer_id GROUP BY 1, 2)
SELECT k.cohort_month, months_since, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active AS BIGINT) AS active_customers, {_pct_sql('active', 'cohort_size')} AS retention_pct
FROM k JOIN s ON k.cohort_month = s.cohort_month
"""

MARKETING_ROAS_DAILY_SQL = f"""
WITH {FACTS_CTES_SQL},
o AS (SELECT CAST(order_date AS DATE) AS day, SUM(order_total_ngn) AS v FROM facts GROUP BY 1),
s AS (SELECT spend_date AS day, SUM(amount_ngn) AS sp, SUM(conversions) AS cv FROM marketing_spend GROUP BY 1),
j AS (SELECT COALESCE(o.day, s.day) AS day, CAST(COALESCE(o.v, 0) AS DECIMAL(20,2)) AS order_value_ngn,
             CAST(COALESCE(s.sp, 0) AS DECIMAL(20,2)) AS spend_ngn, CAST(COALESCE(s.cv, 0) AS BIGINT) AS conversions
      FROM o FULL OUTER JOIN s ON o.day = s.day)
SELECT *, {scaled(half_away_div(f"{cents('order_value_ngn')} * 10000", cents('spend_ngn')), 4, 'DECIMAL(24,4)')} AS roas
FROM j
"""

FX_DAILY_OHLC_SQL = """
SELECT base_currency, quote_currency, CAST(fetched_at AS DATE) AS rate_date,
       arg_min(rate, (fetched_at, id)) AS open_rate, MAX(rate) AS high_rate, MIN(rate) AS low_rate,
       arg_max(rate, (fetched_at, id)) AS close_rate, CAST(COUNT(*) AS BIGINT) AS observations
FROM exchange_rates GROUP BY 1, 2, 3
"""

ORDERS_IN_USD_SQL = f"""
WITH {FACTS_CTES_SQL},
r AS (SELECT CAST(fetched_at AS TIMESTAMP) AS t, fetched_at, id, rate FROM exchange_rates
      WHERE base_currency = 'USD' AND quote_currency = 'NGN'),
j AS (SELECT f.order_id, f.order_date, f.order_total_ngn,
             arg_max(r.fetched_at, (r.t, r.id)) AS rate_fetched_at, arg_max(r.rate, (r.t, r.id)) AS usd_rate
      FROM facts f LEFT JOIN r ON r.t <= f.order_date GROUP BY 1, 2, 3)
SELECT *, {scaled(half_away_div(f"{cents('order_total_ngn')} * 1000000", 'CAST(usd_rate * 1000000 AS HUGEINT)'), 2, 'DECIMAL(20,2)')}
       AS order_total_usd FROM j
"""


def orders_before_signup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose calendar date precedes their customer's signup date, with the gap in days.

    Signup dates come from a separate system and can lag the first order; this lists the
    affected orders so profile ages and cohort reports can be read with care."""
    return (orders.select("order_id", "customer_id", "order_date")
            .join(customers.select("customer_id", "signup_date"), "customer_id")
            .where(F.to_date("order_date") < F.col("signup_date"))
            .select("order_id", "customer_id", "order_date", "signup_date",
                    F.datediff("signup_date", F.to_date("order_date")).alias("days_before_signup")))


def monthly_revenue_usd(usd_orders: DataFrame) -> DataFrame:
    """Monthly revenue in naira and in US dollars at each order's as-of USD/NGN rate.

    Orders placed before the first stored rate have no dollar value; they are counted
    in ``orders_without_rate`` so the dollar total is never silently partial."""
    return (usd_orders.groupBy(month_start("order_date").alias("month"))
            .agg(F.count("*").alias("orders"), money_sum("order_total_ngn").alias("revenue_ngn"),
                 money_sum("order_total_usd").alias("revenue_usd"),
                 F.count_if(F.col("usd_rate").isNull()).alias("orders_without_rate")))


ORDERS_BEFORE_SIGNUP_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, c.signup_date,
       CAST(c.signup_date - CAST(o.order_date AS DATE) AS INTEGER) AS days_before_signup
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE CAST(o.order_date AS DATE) < c.signup_date
"""

MONTHLY_REVENUE_USD_SQL = f"""
WITH u AS ({ORDERS_IN_USD_SQL})
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(order_total_ngn) AS DECIMAL(20,2)) AS revenue_ngn,
       CAST(SUM(order_total_usd) AS DECIMAL(20,2)) AS revenue_usd,
       CAST(COUNT(*) FILTER (WHERE usd_rate IS NULL) AS BIGINT) AS orders_without_rate
FROM u GROUP BY 1
"""


def refunds_monthly(payments: DataFrame) -> DataFrame:
    """Refund rows per month of the refund, split into full and partial refunds.

    A refund is full when it equals what the order had successfully paid. Successful sums
    are one row per order after a grouped sum, so the join never fans out."""
    paid = (payments.where(F.col("status") == "successful").groupBy("order_id")
            .agg(money_sum("amount").alias("_paid")))
    refunds = payments.where(F.col("status") == "refunded").join(paid, "order_id", "left")
    return (refunds.groupBy(month_start("paid_at").alias("month"))
            .agg(F.count("*").alias("refunds"), money_sum("amount").alias("refunded_ngn"),
                 F.count_distinct("order_id").alias("refunded_orders"),
                 F.count_if(F.col("amount") == F.col("_paid")).alias("full_refunds"),
                 F.count_if(F.col("_paid").isNull() | (F.col("amount") != F.col("_paid"))).alias("other_refunds")))


def campaign_skipped_days(spend: DataFrame) -> DataFrame:
    """Per campaign, the calendar days between its first and last spend date with no row."""
    return (spend.groupBy("campaign_id")
            .agg(F.min("spend_date").alias("first_date"), F.max("spend_date").alias("last_date"),
                 F.count_distinct("spend_date").alias("days_with_spend"))
            .withColumn("skipped_days", (F.datediff("last_date", "first_date") + 1 - F.col("days_with_spend"))
                        .cast("bigint")))


REFUNDS_MONTHLY_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
paid AS (SELECT order_id, SUM(amount) AS paid FROM p WHERE status = 'successful' GROUP BY order_id),
r AS (SELECT p.*, paid.paid FROM p LEFT JOIN paid ON p.order_id = paid.order_id WHERE p.status = 'refunded')
SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS refunds,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS refunded_ngn, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS refunded_orders,
       CAST(COUNT(*) FILTER (WHERE amount = paid) AS BIGINT) AS full_refunds,
       CAST(COUNT(*) FILTER (WHERE paid IS NULL OR amount <> paid) AS BIGINT) AS other_refunds
FROM r GROUP BY 1
"""

CAMPAIGN_SKIPPED_DAYS_SQL = """
SELECT campaign_id, MIN(spend_date) AS first_date, MAX(spend_date) AS last_date,
       CAST(COUNT(DISTINCT spend_date) AS BIGINT) AS days_with_spend,
       CAST(MAX(spend_date) - MIN(spend_date) + 1 - COUNT(DISTINCT spend_date) AS BIGINT) AS skipped_days
FROM marketing_spend GROUP BY campaign_id
"""
