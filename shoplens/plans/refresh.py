"""Publishing jobs: replacing the shop tables, loading CSV exports and the daily marts.

Published tables live in versioned folders (see ``shoplens.sources.store``): a release
is written beside the current one and switched to with a single marker, so readers
never see an empty, partial or mixed set of tables, and a failed run changes nothing.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import marts as M
from shoplens.operators import quality as Q
from shoplens.operators.staging import (stage_customers, stage_exchange_rates, stage_marketing_spend,
                                        stage_orders, stage_payments, stage_products)
from shoplens.sources import store
from shoplens.sources.csv import read_csv, write_csv
from shoplens.sources.schemas import SHOP_TABLES
from shoplens.sources.tables import read_source

log = logging.getLogger(__name__)

# Parents before children: a reader resolving references never meets a child first.
REPLACE_ORDER = ("customers", "products", "shop_orders", "order_items", "payments")
MART_NAMES = ("order_facts", "customer_360", "product_performance", "daily_revenue", "monthly_growth",
              "rfm_segments", "marketing_performance")


def table_violations(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Sum of the table-rule failures of each table (one small result row per rule)."""
    counts = Q.table_rule_counts(tables).groupBy("table_name").agg(F.sum("failures").alias("n"))
    found = {r["table_name"]: int(r["n"]) for r in counts.collect()}
    return {t: found.get(t, 0) for t in tables}


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame], published_root: str,
                   count_column: str = "row_count") -> DataFrame:
    """Validate the new versions of the five shop tables and publish them all or none.

    Returns one row per table: table_name, row count, violations and replaced."""
    missing = [t for t in SHOP_TABLES if t not in tables]
    if missing:
        raise ValueError(f"missing tables: {missing}")
    shop = {t: tables[t] for t in REPLACE_ORDER}
    violations = table_violations(shop)
    rows = {t: int(df.count()) for t, df in shop.items()}
    replace = all(v == 0 for v in violations.values())
    if replace:
        store.VersionedTable(spark, published_root).commit(shop, note="shop tables")
    return spark.createDataFrame(
        [(t, rows[t], violations[t], replace) for t in REPLACE_ORDER],
        f"table_name string, {count_column} bigint, violations bigint, replaced boolean")


def published_table(spark: SparkSession, published_root: str, name: str) -> DataFrame | None:
    return store.VersionedTable(spark, published_root).read(name)


def export_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as a CSV export under ``folder``; returns the paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_csv(df, path)
        paths[name] = path
    return paths


def bulk_load(spark: SparkSession, csv_paths: dict[str, str], published_root: str) -> DataFrame:
    """Load the five shop tables from CSV exports and replace the published set only when
    every table rule passes. Any line that does not parse fails the whole load.

    Each export is first copied to Parquet, which parses every field once, before any rule
    is judged."""
    loading = f"{published_root.rstrip('/')}/_loading/{uuid.uuid4().hex}"
    loaded = {}
    for t in SHOP_TABLES:
        read_csv(spark, csv_paths[t], t).write.parquet(f"{loading}/{t}")
        loaded[t] = spark.read.parquet(f"{loading}/{t}")
    return replace_tables(spark, loaded, published_root, count_column="rows_read")


# ---------------------------------------------------------------------------- marts

def build_marts(raw: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """The seven reporting marts over one set of raw tables (one snapshot)."""
    facts = M.order_facts(stage_orders(raw["shop_orders"]), raw["order_items"])
    return {
        "order_facts": facts,
        "customer_360": M.customer_360(stage_customers(raw["customers"]), facts),
        "product_performance": M.product_performance(stage_products(raw["products"]), raw["order_items"]),
        "daily_revenue": M.daily_revenue(facts),
        "monthly_growth": M.monthly_growth(facts),
        "rfm_segments": M.rfm_segments(facts, as_of),
        "marketing_performance": M.marketing_performance(stage_marketing_spend(raw["marketing_spend"])),
    }


def open_marts(spark: SparkSession, root: str) -> list[str]:
    """Register every mart of the current release under its name, in any session that can read
    ``root``; returns the names. Nothing is registered before the first release."""
    table = store.VersionedTable(spark, root)
    version = table.current_version()
    names = json.loads(table.note(version)) if version else []
    for name in names:
        table.read(name, version).createOrReplaceTempView(name)
    return names


def publish(spark: SparkSession, marts: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish the marts as one new release and register each under its name.

    All marts are written into the next version folder and switched to with one commit
    marker, so readers see the previous release or the new one, never a mix. Publishing
    again writes another version: it replaces, never appends. The marker lists the marts, so
    that ``open_marts`` finds them from any session. Returns each mart's row count as read back
    from the published copy."""
    table = store.VersionedTable(spark, root)
    current = table.current_version()
    version = 1 if current is None else current + 1
    base = table.path(version)
    for name, df in marts.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    store.write_marker(spark, base, json.dumps(list(marts)))
    counts = [(name, spark.table(name).count()) for name in open_marts(spark, root)]
    return spark.createDataFrame(counts, "mart_name string, row_count bigint")


def model_tests(raw: dict[str, DataFrame]) -> DataFrame:
    items = raw["order_items"]
    return Q.with_passed(Q.model_test_counts(M.items_enriched(items, raw["products"]), M.order_totals(items)))


def marts_from_snapshot(spark: SparkSession, staged: dict[str, DataFrame], root: str, as_of) -> dict[str, DataFrame]:
    """The seven marts, with the order facts written once under ``root`` and the four
    marts derived from them reading that copy, so the facts are computed once per run."""
    marts = build_marts(staged, as_of)
    version = store.VersionedTable(spark, root).current_version() or 0
    facts_path = f"{root.rstrip('/')}/_facts_snapshot/{version + 1:06d}"
    marts["order_facts"].write.mode("overwrite").parquet(facts_path)
    facts = spark.read.parquet(facts_path)
    marts.update({
        "order_facts": facts,
        "customer_360": M.customer_360(stage_customers(staged["customers"]), facts),
        "daily_revenue": M.daily_revenue(facts),
        "monthly_growth": M.monthly_growth(facts),
        "rfm_segments": M.rfm_segments(facts, as_of),
    })
    return marts


def daily_refresh(spark: SparkSession, raw: dict[str, DataFrame], root: str, as_of) -> tuple[DataFrame, DataFrame]:
    """Stage the raw tables, run the model tests, and publish the seven marts from one
    snapshot, or nothing when a test fails. Returns (published counts, test results); the test
    results are logged and kept below ``root``, whatever they are.

    Every mart is built from the same DataFrames, whose file listings are fixed when they
    are created, so all marts see one snapshot of the raw tables."""
    staged = {
        "customers": stage_customers(raw["customers"]), "products": stage_products(raw["products"]),
        "shop_orders": stage_orders(raw["shop_orders"]), "order_items": raw["order_items"],
        "payments": stage_payments(raw["payments"]), "marketing_spend": raw["marketing_spend"],
        "exchange_rates": stage_exchange_rates(raw["exchange_rates"]),
    }
    results = f"{root.rstrip('/')}/_model_tests/{uuid.uuid4().hex}"
    model_tests(staged).write.parquet(results)
    tests = spark.read.parquet(results)
    outcome = {r["rule_id"]: r["failures"] for r in tests.collect()}
    log.info("model tests, failures by rule: %s", outcome)
    if any(outcome.values()):
        empty = spark.createDataFrame([], "mart_name string, row_count bigint")
        return empty, tests
    return publish(spark, marts_from_snapshot(spark, staged, root, as_of), root), tests


def stage_all(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    from shoplens.sources.schemas import RAW_TABLES
    return {t: read_source(spark, location, t) for t in RAW_TABLES}


# ------------------------------------------------------- runnable forms over a folder

def _run_folder(spark: SparkSession, job: str) -> str:
    from shoplens.session import new_run_folder
    return new_run_folder(spark, job)


def full_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Offer the given shop tables as new versions of the published set."""
    tables = {t: read_source(spark, location, t) for t in SHOP_TABLES}
    return replace_tables(spark, tables, _run_folder(spark, "full_refresh"))


def csv_export(spark: SparkSession, location: str, table: str = "customers") -> DataFrame:
    """Export a shop table as CSV and read the files back as a load would."""
    path = f"{_run_folder(spark, 'csv_export')}/{table}"
    if not write_csv(read_source(spark, location, table), path):
        from shoplens.sources.schemas import SCHEMAS
        return spark.createDataFrame([], SCHEMAS[table])
    return read_csv(spark, path, table)


def publish_marts(spark: SparkSession, location: str, as_of: str = "2027-01-01") -> DataFrame:
    """Publish the seven marts as one release; one row per mart with its published row count."""
    root = _run_folder(spark, "publish_marts")
    return publish(spark, marts_from_snapshot(spark, stage_all(spark, location), root, as_of), root)


def daily_mart_refresh(spark: SparkSession, location: str, as_of: str = "2027-01-01") -> DataFrame:
    """The daily run: stage, test, and publish the seven marts from one snapshot."""
    counts, _ = daily_refresh(spark, stage_all(spark, location), _run_folder(spark, "daily_mart_refresh"), as_of)
    return counts


# What the customers export reads back as: the table, with empty strings read as NULL.
CSV_EXPORT_SQL = """
SELECT customer_id, NULLIF(full_name, '') AS full_name, NULLIF(email, '') AS email,
       NULLIF(city, '') AS city, NULLIF(state, '') AS state, signup_date
FROM customers
"""


def replace_outcome_sql(count_column: str = "row_count", sources: str = "") -> str:
    """DuckDB statement of the replacement outcome of the five shop tables; ``sources``
    may redefine the tables as CTEs (for example, as read back from CSV)."""
    from shoplens.operators.quality import table_rules_sql
    counts = " UNION ALL ".join(f"SELECT '{t}' AS table_name, COUNT(*) AS n FROM {t}" for t in REPLACE_ORDER)
    prefix = f"{sources}," if sources else ""
    return f"""
WITH {prefix}
rules AS ({table_rules_sql(REPLACE_ORDER)}),
v AS (SELECT table_name, SUM(failures) AS violations FROM rules GROUP BY table_name),
c AS ({counts})
SELECT c.table_name, CAST(c.n AS BIGINT) AS {count_column}, CAST(COALESCE(v.violations, 0) AS BIGINT) AS violations,
       (SELECT SUM(violations) FROM v) = 0 AS replaced
FROM c LEFT JOIN v ON c.table_name = v.table_name
"""


FULL_REFRESH_SQL = replace_outcome_sql()


def _mart_counts_sql() -> str:
    from shoplens.operators import marts as mart_sql
    statements = {"order_facts": mart_sql.ORDER_FACTS_SQL, "customer_360": mart_sql.CUSTOMER_360_SQL,
                  "product_performance": mart_sql.PRODUCT_PERFORMANCE_SQL,
                  "daily_revenue": mart_sql.DAILY_REVENUE_SQL, "monthly_growth": mart_sql.MONTHLY_GROWTH_SQL,
                  "rfm_segments": mart_sql.RFM_SEGMENTS_SQL,
                  "marketing_performance": mart_sql.MARKETING_PERFORMANCE_SQL}
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS mart_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql})"
                                for name, sql in statements.items())


# DuckDB statement of the published mart sizes, used by the tests.
PUBLISHED_MART_COUNTS_SQL = _mart_counts_sql()
