"""Reproducible generation of shop tables as distributed jobs.

Every random choice is a hash of (seed, a tag, the row's key), never ``rand()``, so the
same inputs and seed give the same rows whatever the partitioning. Distinct products per
order are drawn with Floyd's sampling algorithm (Bentley and Floyd, CACM 1987) inside
``aggregate(sequence(...))``: k draws give k distinct catalogue positions without
enumerating orders x products. Ids are dense (1..N) via ``dense_ids``.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ids import dense_ids
from shoplens.sources.schemas import PAYMENT_METHODS

MAX_LINES_PER_ORDER = 5
MAX_QUANTITY = 4


def draw(seed: int, tag: str, *keys: Column | str) -> Column:
    """A non-negative 63-bit hash draw for (seed, tag, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.abs(F.xxhash64(F.lit(seed), F.lit(tag), *cols) % F.lit(2 ** 62))


def uniform_int(seed: int, tag: str, low: int, high: int, *keys) -> Column:
    """An integer uniform in [low, high]."""
    return (F.lit(low) + F.pmod(draw(seed, tag, *keys), F.lit(high - low + 1))).cast("int")


def catalogue_positions(products: DataFrame) -> DataFrame:
    """Products numbered 1..n by product_id (dense), with their list price."""
    return dense_ids(products.select("product_id", "price"), [F.col("product_id")], "position").select(
        "position", "product_id", "price")


def generate_order_items(orders: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """One to five distinct products per order, quantities one to four, at list price."""
    catalogue = catalogue_positions(products)
    n = catalogue.count()
    if n == 0:
        return orders.sparkSession.createDataFrame(
            [], "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2)")
    k = F.least(uniform_int(seed, "lines", 1, MAX_LINES_PER_ORDER, "order_id"), F.lit(n))

    def floyd(acc, j):
        t = (F.lit(1) + F.pmod(draw(seed, "pick", F.col("order_id"), j), j.cast("bigint"))).cast("bigint")
        return F.when(F.array_contains(acc, t), F.concat(acc, F.array(j.cast("bigint")))).otherwise(
            F.concat(acc, F.array(t)))

    picks = orders.select("order_id", k.alias("_k")).select(
        "order_id",
        F.aggregate(F.sequence(F.lit(n) - F.col("_k") + 1, F.lit(n)).cast("array<bigint>"),
                    F.array().cast("array<bigint>"), floyd).alias("_positions"))
    lines = picks.select("order_id", F.posexplode("_positions").alias("_slot", "position"))
    priced = (lines.join(catalogue, "position")
              .select("order_id", "_slot", "product_id",
                      uniform_int(seed, "qty", 1, MAX_QUANTITY, "order_id", "_slot").alias("quantity"),
                      F.col("price").cast("decimal(10,2)").alias("unit_price")))
    with_ids = dense_ids(priced, [F.col("order_id"), F.col("_slot")], "order_item_id")
    return with_ids.select("order_item_id", "order_id", "product_id", "quantity", "unit_price")


SUCCESS_STATUSES = ("paid", "shipped", "delivered")


def derive_payments(orders: DataFrame, lines: DataFrame, seed: int = 42) -> DataFrame:
    """One payment per order for the sum of its lines (0.00 without lines).

    Paid, shipped and delivered orders get a successful payment 2 to 120 minutes after
    the order; the others a pending or failed one with no payment time. ``refunded`` is
    never produced."""
    totals = (lines.groupBy("order_id")
              .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("_amount")))
    methods = F.array(*[F.lit(m) for m in PAYMENT_METHODS])
    paid = F.col("status").isin(*SUCCESS_STATUSES)
    minutes = uniform_int(seed, "delay", 2, 120, "order_id")
    base = (orders.select("order_id", "order_date", "status").join(totals, "order_id", "left")
            .select("order_id",
                    F.element_at(methods, uniform_int(seed, "method", 1, len(PAYMENT_METHODS), "order_id")).alias("method"),
                    F.coalesce("_amount", F.lit(0)).cast("decimal(10,2)").alias("amount"),
                    F.when(paid, "successful").when(uniform_int(seed, "unpaid", 0, 1, "order_id") == 0, "pending")
                    .otherwise("failed").alias("status"),
                    F.when(paid, F.col("order_date") + F.make_dt_interval(mins=minutes)).alias("paid_at")))
    with_ids = dense_ids(base, [F.col("order_id")], "payment_id")
    return with_ids.select("payment_id", "order_id", "method", "amount", "status", "paid_at")
