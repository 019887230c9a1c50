"""Jobs that write mended versions of the shop tables, published all at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.money import MONEY_TYPE
from shoplens.operators import marts as M
from shoplens.operators import repair as R
from shoplens.session import new_run_folder
from shoplens.sources import store
from shoplens.sources.schemas import SCHEMAS, SHOP_TABLES
from shoplens.sources.tables import read_tables

PARENTS_FIRST = ("customers", "products", "shop_orders", "order_items", "payments")


def _judged_rows(spark: SparkSession, root: str, table: str, version: int) -> DataFrame:
    schema = T.StructType([*SCHEMAS[table].fields, T.StructField("reason", T.StringType()), T.StructField("action", T.StringType())])
    return spark.read.schema(schema).parquet(f"{store.VersionedTable(spark, root).path(version)}/{table}")


def repaired_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A shop table as last repaired under ``root``."""
    version = store.VersionedTable(spark, root).current_version()
    return _judged_rows(spark, root, table, version).where("action <> 'set_aside'").select(*SCHEMAS[table].fieldNames())


def set_aside_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows that the last repair set aside, as they were given, with ``reason``."""
    version = store.VersionedTable(spark, root).current_version()
    return _judged_rows(spark, root, table, version).where("action = 'set_aside'").drop("action")


def repair_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the five repaired shop tables under ``root`` and switch readers when all are there.

    Rows are stored by what was done with them, so that readers of a table never open those set
    aside. Returns (table_name, row_id, action) for every row changed or set aside."""
    target = store.VersionedTable(spark, root)
    version = (target.current_version() or 0) + 1
    kept: dict[str, DataFrame] = {}
    for table in PARENTS_FIRST:
        judged = R.repaired(table, tables[table], kept)
        (judged.withColumn("action", F.coalesce("action", F.lit("kept"))).write.mode("overwrite").partitionBy("action")
         .parquet(f"{target.path(version)}/{table}"))
        kept[table] = _judged_rows(spark, root, table, version).where("action <> 'set_aside'")
    store.write_marker(spark, target.path(version), "repaired shop tables")
    changes = [_judged_rows(spark, root, t, version).where("action <> 'kept'").select(
        F.lit(t).alias("table_name"), F.col(SCHEMAS[t].fieldNames()[0]).alias("row_id"), "action") for t in PARENTS_FIRST]
    return reduce(DataFrame.unionByName, changes)


def shop_data_repair(spark: SparkSession, location: str) -> DataFrame:
    """Repair the shop tables; returns the rows that were changed or set aside."""
    return repair_tables(spark, read_tables(spark, location, *SHOP_TABLES), new_run_folder(spark, "shop_data_repair"))


def customer_merge(spark: SparkSession, location: str) -> DataFrame:
    """Merge customers who share an e-mail address and move their orders; one row per person with
    the number and value of all their orders."""
    tables = read_tables(spark, location, "customers", "shop_orders", "order_items")
    customers, orders = R.merge_customers(tables["customers"], tables["shop_orders"])
    merged = store.VersionedTable(spark, new_run_folder(spark, "customer_merge"))
    merged.commit({"customers": customers, "shop_orders": orders}, note="merged customers")
    metrics = M.customer_metrics(M.order_facts(merged.read("shop_orders"), tables["order_items"]))
    return merged.read("customers").join(metrics.select("customer_id", "total_orders", "lifetime_value_ngn"), "customer_id", "left").select(
        "customer_id", "full_name", "email", "city", "state", "signup_date", "records", F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce("lifetime_value_ngn", F.lit(0).cast(MONEY_TYPE)).alias("lifetime_value_ngn"))


# DuckDB statement of the merged customers, used by the tests.
def _first_filled(column: str) -> str:
    return (f"COALESCE(arg_min({column}, customer_id) FILTER (WHERE regexp_replace({column}, '\\s', '', 'g') <> ''), "
            f"first({column} ORDER BY customer_id)) AS {column}")


CUSTOMER_MERGE_SQL = f"""
WITH {M.FACTS_CTES_SQL},
k AS (SELECT *, NULLIF(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS e FROM customers),
p AS (SELECT *, COALESCE('@' || e, CAST(customer_id AS VARCHAR)) AS person FROM k),
o AS (SELECT person, COUNT(*) AS n, SUM(order_total_ngn) AS v FROM facts JOIN p USING (customer_id) GROUP BY 1),
g AS (SELECT person, MIN(customer_id) AS customer_id, {_first_filled('full_name')}, MIN(e) AS email, {_first_filled('city')}, {_first_filled('state')},
             MIN(signup_date) AS signup_date, COUNT(*) AS records FROM p GROUP BY 1)
SELECT customer_id, full_name, email, city, state, signup_date, records, CAST(COALESCE(n, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(v, 0) AS DECIMAL(20,2)) AS lifetime_value_ngn
FROM g LEFT JOIN o USING (person)
"""
