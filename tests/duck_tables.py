"""DuckDB views over the test tables, and row-by-row comparison with Spark results."""

from __future__ import annotations

import decimal

import duckdb

from shoplens.sources.schemas import LANDED_TABLES, RAW_TABLES


def duck_views(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES + LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = normalized(df.collect())
    expected = normalized(con.execute(sql).fetchall())
    assert len(got) == len(expected)
    mismatches = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not mismatches, mismatches[:5]
