"""Defaults and append of new exchange-rate observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ids import dense_ids
from shoplens.sources.schemas import FX_SOURCE_LABEL, SCHEMAS

RATE_COLUMNS = tuple(SCHEMAS["exchange_rates"].fieldNames())


def next_id(existing: DataFrame | None) -> int:
    """1 + the largest id of the existing observations (1 for a new table).

    A single scalar aggregate; the rows themselves never leave the executors."""
    if existing is None:
        return 1
    top = existing.agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1


def apply_defaults(observations: DataFrame, start_id: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fill the columns an insert omits: a serial id and the source label.

    Ids run start_id, start_id + 1, ... in order of received_at, then payload_id, with
    no gaps. A column already present in the input (NULL included) is kept as given."""
    with_ids = dense_ids(observations, [F.col("received_at"), F.col("payload_id")], "id", start_id)
    source = F.col("source") if "source" in observations.columns else F.lit(FX_SOURCE_LABEL)
    return with_ids.select("id", "base_currency", "quote_currency", "rate", "fetched_at",
                           source.alias("source"), *keep)


def valid_observations(extracted: DataFrame) -> DataFrame:
    return extracted.where("valid").select("payload_id", "received_at", "base_currency",
                                           "quote_currency", "rate", "fetched_at")


# DuckDB statements of the new rows and of the table after the append, used by the tests.
def _new_rows_sql() -> str:
    from shoplens.sources.fx import fx_extract_sql
    return f"""
e AS ({fx_extract_sql()}),
v AS (SELECT e.*, f.received_at FROM e JOIN fx_payloads f USING (payload_id) WHERE valid),
new_rows AS (SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM exchange_rates)
                         + row_number() OVER (ORDER BY received_at, payload_id) AS BIGINT) AS id,
                    base_currency, quote_currency, rate, fetched_at, '{FX_SOURCE_LABEL}' AS source FROM v)"""


APPLY_DEFAULTS_SQL = f"WITH {_new_rows_sql()} SELECT * FROM new_rows"

FX_APPEND_SQL = f"WITH {_new_rows_sql()} SELECT * FROM exchange_rates UNION ALL SELECT * FROM new_rows"
