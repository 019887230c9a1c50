"""Landed ad-spend sheet payloads: JSON grids bound to their header row.

A payload is the JSON body of one sheet fetch: ``{"range", "majorDimension", "values":
[[header...], [row...], ...]}``. Each payload is parsed once, its header positions are
resolved once, and only then are its rows exploded, so the work per payload is linear
in its cells and payloads spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import json_document
from shoplens.sources.schemas import SPEND_FIELDS

GRID_SCHEMA = T.StructType([T.StructField("values", T.ArrayType(T.ArrayType(T.StringType())))])


def _last_position(header: Column, name: str) -> Column:
    """1-based position of the last header cell equal to ``name``; NULL when absent."""
    from_end = F.array_position(F.reverse(header), F.lit(name))
    return F.when(from_end > 0, F.size(header) - from_end + 1)


def parse_grids(payloads: DataFrame) -> DataFrame:
    """One row per payload with its grid and, for an unusable payload, why.

    Columns: payload_id, received_at, grid (array<array<string>>), payload_error."""
    parsed = payloads.select("payload_id", "received_at", json_document(F.col("payload"), GRID_SCHEMA).alias("_doc"))
    grid = F.col("_doc.values")
    error = (F.when(F.col("_doc").isNull(), "payload is not valid JSON")
             .when(grid.isNull(), "payload has no values array")
             .when(F.size(grid) == 0, "payload values array is empty"))
    return parsed.select("payload_id", "received_at", grid.alias("grid"), error.alias("payload_error"))


def rejected_payloads(grids: DataFrame) -> DataFrame:
    """Payloads rejected as a whole: payload_id and reason."""
    return grids.where(F.col("payload_error").isNotNull()).select(
        "payload_id", F.col("payload_error").alias("reason"))


def grid_records(grids: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """One record per data row of every usable grid, fields bound by header position.

    A field is the cell at the last header position of its name; NULL when the header
    lacks the name or the row is too short. Extra cells and unknown names are ignored,
    and cells are kept exactly as written."""
    ok = grids.where(F.col("payload_error").isNull())
    header = F.element_at("grid", 1)
    with_pos = ok.select("payload_id", "received_at", "grid",
                         *[_last_position(header, f).alias(f"_pos_{f}") for f in SPEND_FIELDS])
    rows = with_pos.select(
        "payload_id", "received_at", *[f"_pos_{f}" for f in SPEND_FIELDS],
        F.posexplode(F.slice("grid", 2, F.greatest(F.size("grid") - 1, F.lit(0)))).alias("_pos", "_row"))
    fields = [F.when(F.col(f"_pos_{f}") <= F.size("_row"),
                     F.element_at("_row", F.col(f"_pos_{f}").cast("int"))).alias(f)
              for f in SPEND_FIELDS]
    cols = ["payload_id", (F.col("_pos") + 1).cast("int").alias("row_pos")] + fields
    if keep_received_at:
        cols.insert(1, "received_at")
    return rows.select(*cols)


def grid_to_records(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected payloads) of a set of landed sheet payloads."""
    grids = parse_grids(payloads)
    return grid_records(grids), rejected_payloads(grids)


def _sql_field(name: str) -> str:
    pos = f"list_position(list_reverse(hdr), '{name}')"
    idx = f"(len(hdr) - {pos} + 1)"
    return f"CASE WHEN {pos} IS NOT NULL AND {idx} <= len(r) THEN r[{idx}] END AS {name}"


# DuckDB statement of the records of the usable sheet payloads, used by the tests.
SHEET_RECORDS_CTE_SQL = f"""
p AS (SELECT payload_id, received_at,
             CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract(payload, '$.values') AS VARCHAR[][]) END AS v
      FROM sheet_payloads),
x AS (SELECT payload_id, received_at, v, v[1] AS hdr, unnest(generate_series(2, len(v))) AS i
      FROM p WHERE v IS NOT NULL AND len(v) > 0),
records AS (SELECT payload_id, received_at, CAST(i - 1 AS INTEGER) AS row_pos,
                   {", ".join(_sql_field(f) for f in SPEND_FIELDS)}
            FROM (SELECT *, v[i] AS r FROM x))
"""

GRID_TO_RECORDS_SQL = f"""
WITH {SHEET_RECORDS_CTE_SQL}
SELECT payload_id, row_pos, {", ".join(SPEND_FIELDS)} FROM records
"""
