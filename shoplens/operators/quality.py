"""Data-quality checks driven by the declared table rules.

Each check returns its violations as a DataFrame, one row per failing stored row (exact
repeats repeat). Row rules of one table (not-null, accepted values, range, length) are
evaluated in a single scan of that table: the failing rules of a row are collected in an
array and exploded, so adding rules adds no passes over the data. ``quality_report``
turns every rule into a failure count, zeros included, with one aggregation per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import strip
from shoplens.sources.schemas import (ACCEPTED_VALUES, BOUNDED_TABLES, FOREIGN_KEYS, MAX_LENGTHS, RANGE_RULES,
                                      REQUIRED, ROW_KEY, SCHEMAS, UNIQUE_KEYS)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(col: Column, dtype: T.DataType) -> Column:
    """A key value as text: dates as yyyy-MM-dd, numbers and text as written."""
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def row_key(df: DataFrame, table: str) -> Column:
    """The row's key as text; composite keys are joined by "|"."""
    types = {f.name: f.dataType for f in SCHEMAS[table].fields}
    parts = [key_text(F.col(c), types[c]) for c in ROW_KEY[table]]
    return parts[0] if len(parts) == 1 else F.concat(*[p for part in parts for p in (part, F.lit("|"))][:-1])


def _exploded(df: DataFrame, table: str, rules: list[tuple[str, Column, Column]],
              ident: Column, ident_name: str, extra_name: str | None = None) -> DataFrame:
    """One row per (stored row, failing rule).

    ``rules`` holds (column name, failure condition, extra value). The conditions are
    evaluated once per row; only failing rules survive the array filter."""
    items = F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("column_name"),
                              extra.alias("extra") if extra is not None else F.lit(None).alias("extra")))
        for name, cond, extra in rules])
    out = (df.select(ident.alias(ident_name), F.explode(F.filter(items, lambda x: x.isNotNull())).alias("v"))
           .select(F.lit(table).alias("table_name"), F.col("v.column_name").alias("column_name"),
                   ident_name, F.col("v.extra").alias(extra_name or "extra")))
    return out if extra_name else out.drop("extra")


# ---------------------------------------------------------------- row rules


def not_null_rules(table: str) -> list[tuple[str, Column, None]]:
    return [(c, F.col(c).isNull(), None) for c in REQUIRED.get(table, ())]


def accepted_rules(table: str) -> list[tuple[str, Column, Column]]:
    return [(c, F.col(c).isNotNull() & ~F.col(c).isin(*values), F.col(c))
            for t, c, values in ACCEPTED_VALUES if t == table]


def range_rules(table: str) -> list[tuple[str, Column, None]]:
    return [(c, F.col(c).isNotNull() & ~F.expr(cond), None) for t, c, cond in RANGE_RULES if t == table]


def length_rules(table: str) -> list[tuple[str, Column, Column]]:
    return [(c, F.char_length(F.col(c)) > n, F.char_length(F.col(c)).cast("int"))
            for c, n in MAX_LENGTHS.get(table, ())]


def precision_rules(table: str, df: DataFrame) -> list[tuple[str, Column, Column]]:
    """Numeric values that do not fit their declared precision and scale."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    rules = []
    for field in SCHEMAS[table].fields:
        if isinstance(field.dataType, (T.DecimalType, T.IntegerType, T.LongType)) and field.name in stored:
            c = F.col(field.name)
            rules.append((field.name, c.isNotNull() & c.try_cast(field.dataType).isNull(),
                          F.lit(None).cast("int")))
    return rules


def amount_columns(table: str) -> list[str]:
    """Decimal columns whose declared precision the report covers."""
    return [f.name for f in SCHEMAS[table].fields if table in BOUNDED_TABLES and isinstance(f.dataType, T.DecimalType)]


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [_exploded(df, t, not_null_rules(t), row_key(df, t), "row_key")
              for t, df in tables.items() if not_null_rules(t)]
    return _union(frames)


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table, cols in UNIQUE_KEYS:
        if table not in tables:
            continue
        df = tables[table]
        types = {f.name: f.dataType for f in df.schema.fields}
        parts = [key_text(F.col(c), types[c]) for c in cols]
        value = parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
        frames.append(df.select(*cols).dropna(subset=list(cols))
                      .groupBy(*cols).count().filter(F.col("count") > 1)
                      .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                              value.alias("key_value"), F.col("count").alias("occurrences")))
    return _union(frames)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (left anti joins).

    Both sides are dealt over all shuffle partitions. Ids take so few bytes when compressed that
    adaptive execution would merge tens of millions of rows into one task, to be sorted there."""
    frames = []
    for child, col, parent, key in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        first = SCHEMAS[child].fieldNames()[0]
        parents = tables[parent].select(F.col(key).alias(col)).where(F.col(col).isNotNull())
        parts = int(parents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        frames.append(tables[child].select(first, col).where(F.col(col).isNotNull()).repartition(parts, col)
                      .join(parents.repartition(parts, col), col, "left_anti")
                      .select(F.lit(f"{child}.{col}").alias("relationship"),
                              F.col(first).cast("bigint").alias("child_id"),
                              F.col(col).cast("bigint").alias("missing_value")))
    return _union(frames)


def accepted_values_violations(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table in dict.fromkeys(t for t, _, _ in ACCEPTED_VALUES):
        if table in tables:
            df = tables[table]
            first = SCHEMAS[table].fieldNames()[0]
            frames.append(_exploded(df, table, accepted_rules(table), F.col(first).cast("bigint"),
                                    "row_id", "value"))
    return _union(frames)


def range_violations(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table in dict.fromkeys(t for t, _, _ in RANGE_RULES):
        if table in tables:
            first = SCHEMAS[table].fieldNames()[0]
            frames.append(_exploded(tables[table], table, range_rules(table),
                                    F.col(first).cast("bigint"), "row_id"))
    return _union(frames)


def type_bound_violations(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table in BOUNDED_TABLES:
        if table in tables:
            df = tables[table]
            rules = length_rules(table) + precision_rules(table, df)
            frames.append(_exploded(df, table, rules, row_key(df, table), "row_key", "length"))
    return _union(frames).select("table_name", "column_name", "row_key",
                                 F.col("length").cast("int").alias("length"))


# ---------------------------------------------------------------- report

TABLE_RULE_TABLES = ("customers", "products", "shop_orders", "order_items", "payments",
                     "marketing_spend", "exchange_rates")


def _row_rule_counts(df: DataFrame, table: str) -> DataFrame | None:
    """Failure counts of every row rule of one table, in one aggregation, as rows."""
    rules = ([(f"not_null:{table}.{c}", cond) for c, cond, _ in not_null_rules(table)]
             + [(f"accepted_values:{table}.{c}", cond) for c, cond, _ in accepted_rules(table)]
             + [(f"range:{table}.{c}", cond) for c, cond, _ in range_rules(table)]
             + [(f"length:{table}.{c}", cond) for c, cond, _ in length_rules(table)]
             + [(f"precision:{table}.{c}", cond) for c, cond, _ in precision_rules(table, df) if c in amount_columns(table)])
    if not rules:
        return None
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(rule_id).alias("rule_id"), F.col(f"r{i}").alias("failures"))
        for i, (rule_id, _) in enumerate(rules)]))
    return counts.select(stacked.alias("r")).select(
        "r.rule_id", F.lit(table).alias("table_name"), F.col("r.failures").cast("bigint").alias("failures"))


def _unique_count(df: DataFrame, table: str, cols: tuple[str, ...], check: str = "unique") -> DataFrame:
    repeats = (df.select(*cols).dropna(subset=list(cols)).groupBy(*cols).count()
               .where(F.col("count") > 1)
               .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("failures")))
    return repeats.select(F.lit(f"{check}:{table}.{','.join(cols)}").alias("rule_id"),
                          F.lit(table).alias("table_name"), "failures")


def _not_null_count(df: DataFrame, table: str, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).cast("bigint").alias("failures")).select(
        F.lit(f"not_null:{table}.{col}").alias("rule_id"), F.lit(table).alias("table_name"), "failures")


def table_rule_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Failure count of every table rule (rule_id, table_name, failures), zeros included."""
    frames = [f for t in TABLE_RULE_TABLES if t in tables
              for f in [_row_rule_counts(tables[t], t)] if f is not None]
    frames += [_unique_count(tables[t], t, cols) for t, cols in UNIQUE_KEYS if t in tables]
    for child, col, parent, key in FOREIGN_KEYS:
        if child in tables and parent in tables:
            parents = tables[parent].select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
            missing = (tables[child].select(col).where(F.col(col).isNotNull())
                       .join(parents, col, "left_anti")
                       .agg(F.count("*").cast("bigint").alias("failures")))
            frames.append(missing.select(F.lit(f"foreign_key:{child}.{col}").alias("rule_id"),
                                         F.lit(child).alias("table_name"), "failures"))
    return _union(frames)


def model_test_counts(enriched: DataFrame, totals: DataFrame) -> DataFrame:
    """The four model tests: not_null and unique on the two intermediate model keys."""
    return _union([
        _not_null_count(enriched, "items_enriched", "order_item_id"),
        _unique_count(enriched, "items_enriched", ("order_item_id",)),
        _not_null_count(totals, "order_totals", "order_id"),
        _unique_count(totals, "order_totals", ("order_id",)),
    ])


def with_passed(counts: DataFrame) -> DataFrame:
    return counts.select("rule_id", "table_name", "failures",
                         (F.col("failures") == 0).alias("passed"))


# ---------------------------------------------------------------- further checks


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Groups of customers sharing an e-mail once case and surrounding spaces are ignored.

    The id list of a group is built by the aggregation, so its size is the group's size:
    bounded by how many customers share one address."""
    norm = F.lower(strip(F.col("email")))
    return (customers.select("customer_id", norm.alias("email_norm"))
            .where(F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
            .groupBy("email_norm")
            .agg(F.count("*").alias("customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("customers") >= 2))


# ---------------------------------------------------------------- DuckDB statements


def _sql_key(table: str) -> str:
    types = {f.name: f.dataType for f in SCHEMAS[table].fields}
    parts = [f"strftime({c}, '%Y-%m-%d')" if isinstance(types[c], T.DateType) else f"CAST({c} AS VARCHAR)"
             for c in ROW_KEY[table]]
    return parts[0] if len(parts) == 1 else " || '|' || ".join(parts)


def _sql_first(table: str) -> str:
    return SCHEMAS[table].fieldNames()[0]


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_key(t)} AS row_key FROM {t} WHERE {c} IS NULL"
    for t in TABLE_RULE_TABLES for c in REQUIRED.get(t, ()))


def _sql_unique(t: str, cols: tuple[str, ...]) -> str:
    types = {f.name: f.dataType for f in SCHEMAS[t].fields}
    parts = [f"strftime({c}, '%Y-%m-%d')" if isinstance(types[c], T.DateType) else f"CAST({c} AS VARCHAR)"
             for c in cols]
    value = " || '|' || ".join(parts)
    nonnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, {value} AS key_value, "
            f"CAST(COUNT(*) AS BIGINT) AS occurrences FROM {t} WHERE {nonnull} "
            f"GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1")


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(_sql_unique(t, cols) for t, cols in UNIQUE_KEYS)

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS relationship, CAST({_sql_first(c)} AS BIGINT) AS child_id, "
    f"CAST({col} AS BIGINT) AS missing_value FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {p} WHERE {key} IS NOT NULL)"
    for c, col, p, key in FOREIGN_KEYS)

CHECK_ACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({_sql_first(t)} AS BIGINT) AS row_id, "
    f"{c} AS value FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in values)})"
    for t, c, values in ACCEPTED_VALUES)

CHECK_RANGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({_sql_first(t)} AS BIGINT) AS row_id "
    f"FROM {t} WHERE {c} IS NOT NULL AND NOT ({cond})"
    for t, c, cond in RANGE_RULES)

CHECK_TYPE_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_key(t)} AS row_key, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > {n}"
    for t, rules in MAX_LENGTHS.items() for c, n in rules)

DUPLICATE_CUSTOMER_EMAILS_SQL = """
SELECT lower(trim(email)) AS email_norm, CAST(COUNT(*) AS BIGINT) AS customers,
       list_sort(list(customer_id)) AS customer_ids
FROM customers
WHERE email IS NOT NULL AND lower(trim(email)) <> ''
GROUP BY 1 HAVING COUNT(*) >= 2
"""


def _sql_rule_rows(tables: tuple[str, ...]) -> list[str]:
    rows = []
    for t in tables:
        conds = ([(f"not_null:{t}.{c}", f"{c} IS NULL") for c in REQUIRED.get(t, ())]
                 + [(f"accepted_values:{t}.{c}", f"{c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vs)})")
                    for tt, c, vs in ACCEPTED_VALUES if tt == t]
                 + [(f"range:{t}.{c}", f"{c} IS NOT NULL AND NOT ({cond})") for tt, c, cond in RANGE_RULES if tt == t]
                 + [(f"length:{t}.{c}", f"length({c}) > {n}") for c, n in MAX_LENGTHS.get(t, ())]
                 + [(f"precision:{t}.{c}", f"{c} IS NOT NULL AND TRY_CAST({c} AS {SCHEMAS[t][c].dataType.simpleString()}) IS NULL")
                    for c in amount_columns(t)])
        rows += [f"SELECT '{rid}' AS rule_id, '{t}' AS table_name, COUNT(*) FILTER (WHERE {cond}) AS failures FROM {t}"
                 for rid, cond in conds]
    for t, cols in UNIQUE_KEYS:
        if t in tables:
            nonnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            rows.append(f"SELECT 'unique:{t}.{','.join(cols)}', '{t}', COALESCE(SUM(n - 1), 0) FROM "
                        f"(SELECT COUNT(*) AS n FROM {t} WHERE {nonnull} GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1)")
    for child, col, parent, key in FOREIGN_KEYS:
        if child in tables and parent in tables:
            rows.append(f"SELECT 'foreign_key:{child}.{col}', '{child}', COUNT(*) FROM {child} WHERE {col} IS NOT NULL "
                        f"AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)")
    return rows


def table_rules_sql(tables: tuple[str, ...] = TABLE_RULE_TABLES) -> str:
    """DuckDB statement of every table rule's failure count over ``tables``."""
    return "\nUNION ALL\n".join(_sql_rule_rows(tables))


# DuckDB statement of the quality report, used by the tests: table rules plus the four
# model tests on the distinct order lines and the per-order totals.
QUALITY_REPORT_SQL = f"""
WITH r AS ({table_rules_sql()}
UNION ALL SELECT 'not_null:items_enriched.order_item_id', 'items_enriched',
                 COUNT(*) FILTER (WHERE order_item_id IS NULL) FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'unique:items_enriched.order_item_id', 'items_enriched', COALESCE(SUM(n - 1), 0)
          FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM order_items) WHERE order_item_id IS NOT NULL
                GROUP BY order_item_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'not_null:order_totals.order_id', 'order_totals', 0
UNION ALL SELECT 'unique:order_totals.order_id', 'order_totals', 0)
SELECT rule_id, table_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""
