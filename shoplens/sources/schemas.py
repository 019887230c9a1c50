"""Declared schemas and table rules of the raw shop, spend and FX tables.

The rules here are data, not code: the quality checks, the loaders and the CSV
readers all work from them, so adding a column or a rule is a one-line change.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHOP_TABLES = ("customers", "products", "shop_orders", "order_items", "payments")
RAW_TABLES = SHOP_TABLES + ("marketing_spend", "exchange_rates")
LANDED_TABLES = ("sheet_payloads", "fx_payloads")

SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("stock_qty", T.IntegerType()),
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]),
    "order_items": T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
    ]),
    "payments": T.StructType([
        T.StructField("payment_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("method", T.StringType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("paid_at", T.TimestampNTZType()),
    ]),
    "marketing_spend": T.StructType([
        T.StructField("campaign_id", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("spend_date", T.DateType()),
        T.StructField("amount_ngn", T.DecimalType(12, 2)),
        T.StructField("clicks", T.IntegerType()),
        T.StructField("conversions", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "exchange_rates": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("quote_currency", T.StringType()),
        T.StructField("rate", T.DecimalType(14, 6)),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]),
    "sheet_payloads": T.StructType([
        T.StructField("payload_id", T.LongType()),
        T.StructField("sheet_id", T.StringType()),
        T.StructField("cell_range", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "fx_payloads": T.StructType([
        T.StructField("payload_id", T.LongType()),
        T.StructField("base", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
}

# Columns declared NOT NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "full_name", "signup_date"),
    "products": ("product_id", "product_name", "category", "price", "stock_qty"),
    "shop_orders": ("order_id", "customer_id", "order_date", "status"),
    "order_items": ("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    "payments": ("payment_id", "order_id", "method", "amount", "status"),
    "marketing_spend": ("campaign_id", "campaign_name", "channel", "spend_date",
                        "amount_ngn", "loaded_at"),
    "exchange_rates": ("id", "base_currency", "quote_currency", "rate", "fetched_at", "source"),
}

# Columns that identify a row in reports (the first column, or the composite key).
ROW_KEY: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_item_id",),
    "payments": ("payment_id",),
    "marketing_spend": ("campaign_id", "spend_date"),
    "exchange_rates": ("id",),
}

# Keys declared unique: (table, columns).
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("customers", ("customer_id",)),
    ("customers", ("email",)),
    ("products", ("product_id",)),
    ("shop_orders", ("order_id",)),
    ("order_items", ("order_item_id",)),
    ("payments", ("payment_id",)),
    ("marketing_spend", ("campaign_id", "spend_date")),
    ("exchange_rates", ("id",)),
)

# Declared references: (child table, column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
)

# Allowed values of the enumerated text columns.
ORDER_STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("card", "bank_transfer", "ussd", "cash_on_delivery")
PAYMENT_STATUSES = ("pending", "successful", "failed", "refunded")
ACCEPTED_VALUES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("shop_orders", "status", ORDER_STATUSES),
    ("payments", "method", PAYMENT_METHODS),
    ("payments", "status", PAYMENT_STATUSES),
)

# Range rules: (table, column, SQL condition that a valid non-NULL value satisfies).
RANGE_RULES: tuple[tuple[str, str, str], ...] = (
    ("products", "price", "price >= 0"),
    ("products", "stock_qty", "stock_qty >= 0"),
    ("order_items", "quantity", "quantity > 0"),
    ("order_items", "unit_price", "unit_price >= 0"),
    ("payments", "amount", "amount >= 0"),
)

# Declared maximum lengths of text columns, in characters.
MAX_LENGTHS: dict[str, tuple[tuple[str, int], ...]] = {
    "customers": (("full_name", 120), ("email", 150), ("city", 80), ("state", 80)),
    "products": (("product_name", 150), ("category", 80)),
    "shop_orders": (("status", 20),),
    "payments": (("method", 30), ("status", 20)),
    "marketing_spend": (("campaign_id", 20), ("campaign_name", 150), ("channel", 50)),
    "exchange_rates": (("base_currency", 3), ("quote_currency", 3), ("source", 60)),
}

# Tables whose numeric columns are checked against their declared precision.
BOUNDED_TABLES = ("customers", "products", "shop_orders", "payments", "marketing_spend",
                  "exchange_rates")

# Label stored with every exchange-rate observation taken from the rates provider.
FX_SOURCE_LABEL = "exchangerate-api.com"

# The seven spend fields a sheet row carries, in their usual column order.
SPEND_FIELDS = ("campaign_id", "campaign_name", "channel", "spend_date", "amount_ngn",
                "clicks", "conversions")

MONEY = T.DecimalType(20, 2)
AVERAGE = T.DecimalType(24, 6)
