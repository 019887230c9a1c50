"""Customer records that probably belong to one person, grouped transitively.

Two customers are linked when they share a normalised e-mail, or a normalised name and
the same signup date. Rather than emitting every pair inside a shared group, each member is
linked to the group's first customer, and the links' connected components are the persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.graph import connected_components
from shoplens.functions.text import strip


def identity_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, group_key) for every linking attribute a customer has."""
    email = F.lower(strip(F.col("email")))
    name = F.lower(F.regexp_replace(strip(F.col("full_name")), r"\s+", " "))
    by_email = customers.select("customer_id", F.concat(F.lit("e:"), email).alias("group_key")).where(
        email.isNotNull() & (email != ""))
    by_name = customers.select(
        "customer_id", F.concat(F.lit("n:"), name, F.lit("|"), F.col("signup_date").cast("string")).alias("group_key")
    ).where(name.isNotNull() & F.col("signup_date").isNotNull())
    return by_email.unionByName(by_name).distinct()


def component_ids(memberships: DataFrame) -> DataFrame:
    """customer_id -> component_id (smallest customer_id reachable through shared groups)."""
    first = memberships.groupBy("group_key").agg(F.min("customer_id").alias("_first"))
    roots = connected_components(memberships.join(first, "group_key"), "customer_id", "_first")
    members = memberships.select("customer_id").distinct()
    return members.join(roots, members["customer_id"] == roots["node"], "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("component_id"))


def identity_components(customers: DataFrame) -> DataFrame:
    """Customers in a component of two or more, with the component id and size."""
    comps = component_ids(identity_keys(customers))
    sizes = comps.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return (comps.join(sizes, "component_id").where(F.col("component_size") >= 2)
            .select("customer_id", "component_id", "component_size"))


# DuckDB statement of the components by recursive reachability, used by the tests.
CUSTOMER_IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE keys AS (
  SELECT customer_id, 'e:' || lower(trim(email)) AS group_key FROM customers
  WHERE email IS NOT NULL AND lower(trim(email)) <> ''
  UNION
  SELECT customer_id, 'n:' || lower(regexp_replace(trim(full_name), '\\s+', ' ', 'g')) || '|' || CAST(signup_date AS VARCHAR)
  FROM customers WHERE full_name IS NOT NULL AND signup_date IS NOT NULL),
edges AS (SELECT a.customer_id AS src, b.customer_id AS dst FROM keys a JOIN keys b ON a.group_key = b.group_key),
reach(src, dst) AS (SELECT src, dst FROM edges
                    UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS customer_id, MIN(dst) AS component_id, CAST(COUNT(DISTINCT dst) AS BIGINT) AS component_size
FROM reach GROUP BY src HAVING COUNT(DISTINCT dst) >= 2
"""
