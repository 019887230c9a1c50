"""Repairing the shop tables so that a full refresh can load them.

Harmless faults are mended in place: spelling of enumerated values, missing stock, empty or shared
e-mail addresses. Rows that still break a declared rule are set aside with the reason, and so is
every row that refers to a missing or set-aside one, parents first, through all levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import strip
from shoplens.operators import quality as Q
from shoplens.sources.schemas import ACCEPTED_VALUES, FOREIGN_KEYS, SCHEMAS


def _spelled(value: Column) -> Column:
    """An enumerated value without outer white space, in lower case, with "_" for inner spaces."""
    return F.translate(F.lower(strip(value)), " ", "_")


def _repairs(table: str) -> dict[str, Column]:
    """New values by column; ``_own_email`` says whether a customer keeps a shared address."""
    repairs = {c: _spelled(F.col(c)) for t, c, _ in ACCEPTED_VALUES if t == table}
    if table == "products":
        repairs["stock_qty"] = F.coalesce("stock_qty", F.lit(0))
    if table == "customers":
        repairs["email"] = F.when((F.col("email") != "") & F.col("_own_email"), F.col("email"))
    return repairs


def _broken_rule(table: str, df: DataFrame) -> Column:
    """The first declared rule that a row breaks, as text; NULL for none."""
    checks = {"is missing": Q.not_null_rules(table), "has a value that is not allowed": Q.accepted_rules(table),
              "is out of range": Q.range_rules(table), "is too long": Q.length_rules(table),
              "does not fit its precision": Q.precision_rules(table, df)}
    return F.coalesce(*[F.when(broken, F.lit(f"{column} {fault}")) for fault, rules in checks.items() for column, broken, _ in rules])


def repaired(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of a shop table with ``action`` and ``reason``.

    ``action`` is NULL for rows that were right, "repaired" for rows that are now, and "set_aside"
    for the others, which keep their given values. ``parents`` holds the repaired tables that
    this one refers to."""
    columns = SCHEMAS[table].fieldNames()
    given = rows.select(*columns)
    if "order_id" in columns[1:]:
        # Dealt once for both the copies and the orders they refer to.
        given = given.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "order_id")
    given = given.distinct()
    if table == "customers":
        # Matched on the id, of which there is one per customer, however many share an address.
        owners = given.where("email IS NOT NULL").groupBy("email").agg(F.min("customer_id").alias("_owner")).select("_owner")
        given = given.join(owners, given["customer_id"] == owners["_owner"], "left").withColumn("_own_email", F.col("_owner").isNotNull())
    new = _repairs(table)
    both = given.select(F.struct(*columns).alias("_given"), *[new.get(c, F.col(c)).alias(c) for c in columns])
    judged = both.withColumn("reason", _broken_rule(table, both))
    for child, column, parent, key in FOREIGN_KEYS:
        if child == table:
            known = parents[parent].select(F.col(key).alias("_known")).distinct()
            lost = F.when(F.col("_known").isNull(), F.lit(f"{column} refers to a missing or set-aside row"))
            judged = (judged.join(known, judged[column] == known["_known"], "left").withColumn("reason", F.coalesce("reason", lost)).drop("_known"))
    changed = ~F.struct(*columns).eqNullSafe(F.col("_given"))
    action = F.when(F.col("reason").isNotNull(), "set_aside").when(changed, "repaired")
    return judged.withColumn("action", action).select(
        *[F.when(F.col("reason").isNotNull(), F.col(f"_given.{c}")).otherwise(F.col(c)).alias(c) for c in columns], "action", "reason")


def merge_customers(customers: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customers, orders) with customers who share an e-mail address merged into the lowest id.

    Addresses are compared without case and outer spaces. Name, city and state come from the lowest
    id that has them, the signup date is the earliest; ``records`` counts the merged rows. Orders
    of merged customers move to the remaining id, all others stay as they are."""
    email = F.nullif(F.lower(strip(F.col("email"))), F.lit(""))
    keyed = customers.withColumn("_email", email).withColumn("_person", F.coalesce(F.concat(F.lit("@"), "_email"), F.col("customer_id").cast("string")))

    def first_filled(column: str) -> Column:
        filled = F.when(strip(F.col(column)) != "", F.col("customer_id"))
        return F.coalesce(F.min_by(column, filled), F.min_by(column, "customer_id")).alias(column)

    merged = keyed.groupBy("_person").agg(
        F.min("customer_id").alias("customer_id"), first_filled("full_name"), F.first("_email").alias("email"), first_filled("city"),
        first_filled("state"), F.min("signup_date").alias("signup_date"), F.count("*").alias("records"))
    # Only customers who lose their id matter for the orders.
    shared = merged.where("records > 1").select("_person", F.col("customer_id").alias("_new_id"))
    moved = keyed.join(shared, "_person").where("customer_id <> _new_id").select(F.col("customer_id").alias("_old_id"), "_new_id")
    moved_orders = (orders.join(moved, orders["customer_id"] == moved["_old_id"], "left")
                    .withColumn("customer_id", F.coalesce("_new_id", "customer_id")).select(*orders.columns))
    return merged.drop("_person"), moved_orders


# DuckDB statement of the changed and set-aside rows, used by the tests.
def _repair_sql() -> str:
    def spelled(c: str) -> str:
        return f"replace(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), ' ', '_')"

    new = {"shop_orders": {"status": spelled("status")}, "payments": {"method": spelled("method"), "status": spelled("status")},
           "products": {"stock_qty": "COALESCE(stock_qty, 0)"}, "order_items": {},
           "customers": {"email": "CASE WHEN email <> '' AND customer_id = MIN(customer_id) OVER (PARTITION BY email) THEN email END"}}
    from shoplens.sources.schemas import MAX_LENGTHS, RANGE_RULES, REQUIRED
    ctes, outputs = [], []
    for table in ("customers", "products", "shop_orders", "order_items", "payments"):
        columns = SCHEMAS[table].fieldNames()
        bad = ([f"{c} IS NULL" for c in REQUIRED[table]] + [f"{c} NOT IN {values}" for t, c, values in ACCEPTED_VALUES if t == table]
               + [f"NOT ({rule})" for t, _, rule in RANGE_RULES if t == table] + [f"length({c}) > {n}" for c, n in MAX_LENGTHS.get(table, ())]
               + [f"{c} NOT IN (SELECT {key} FROM {parent}_r WHERE NOT bad)" for t, c, parent, key in FOREIGN_KEYS if t == table])
        values = ", ".join(f"{new[table].get(c, c)} AS {c}" for c in columns)
        old = ", ".join(f"{c} AS old_{c}" for c in columns)
        ctes.append(f"{table}_n AS (SELECT {values}, {old} FROM (SELECT DISTINCT * FROM {table})),\n"
                    f"{table}_r AS (SELECT *, COALESCE({' OR '.join(f'COALESCE({b}, false)' for b in bad)}, false) AS bad, "
                    f"{' OR '.join(f'{c} IS DISTINCT FROM old_{c}' for c in columns)} AS changed FROM {table}_n)")
        outputs.append(f"SELECT '{table}' AS table_name, old_{columns[0]} AS row_id, CASE WHEN bad THEN 'set_aside' ELSE 'repaired' END AS action "
                       f"FROM {table}_r WHERE bad OR changed")
    return f"WITH {', '.join(ctes)}\n" + "\nUNION ALL\n".join(outputs)


SHOP_DATA_REPAIR_SQL = _repair_sql()
