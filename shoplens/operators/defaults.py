"""Column defaults applied on insert, as the tables declare them.

A default fills a column the insert omits; a column present in the input keeps its
values, NULLs included. Columns omitted without a default become NULL of their declared
type. Serial ids are dense and follow a given order (see ``shoplens.functions.ids``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ids import dense_ids
from shoplens.sources.schemas import FX_SOURCE_LABEL, SCHEMAS

SERIAL_COLUMNS = {"exchange_rates": "id", "customers": "customer_id", "products": "product_id",
                  "shop_orders": "order_id", "order_items": "order_item_id", "payments": "payment_id"}


def _constant_defaults(table: str, now: Column) -> dict[str, Column]:
    return {
        "products": {"stock_qty": F.lit(0)},
        "marketing_spend": {"loaded_at": now},
        "exchange_rates": {"fetched_at": now, "source": F.lit(FX_SOURCE_LABEL)},
    }.get(table, {})


def apply_table_defaults(df: DataFrame, table: str, now: dt.datetime | None = None,
                         start_id: int | None = None, order: list[Column | str] | None = None) -> DataFrame:
    """``df`` as rows of ``table``: omitted columns take their declared default.

    ``now`` is the load time (default: the current time); ``start_id`` and ``order`` give
    the first serial id and the order ids follow when the serial column is omitted."""
    now_col = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    schema = SCHEMAS[table]
    out = df
    serial = SERIAL_COLUMNS.get(table)
    if serial and serial not in df.columns:
        if start_id is None or not order:
            raise ValueError(f"{table}.{serial} is omitted: give start_id and an order for the serial ids")
        out = dense_ids(out, list(order), serial, start_id)
    defaults = _constant_defaults(table, now_col)
    cols = []
    for field in schema.fields:
        if field.name in out.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return out.select(*cols)
