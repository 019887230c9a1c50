"""Reading raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` with its declared column order, or raise if a column is missing or
    has another type. Nullability is not compared: Parquet writers differ on it."""
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return df.select(*declared.fieldNames())


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Every row of raw table ``name`` under ``location`` exactly as stored.

    Parquet keeps column pruning and filter pushdown: later projections and predicates
    of the models reach the scan.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name}")
    return check_schema(spark.read.parquet(table_path(location, name)), name)


def read_tables(spark: SparkSession, location: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_source(spark, location, n) for n in names}


def read_source_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                     partition_column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Raw table ``name`` from a live database over JDBC, cast to the declared types.

    With ``partition_column`` (a numeric key such as the table's id) and its bounds, the
    read is split into ``num_partitions`` range queries that executors run in parallel;
    without them the whole table comes through one connection. Not exercised by the
    tests: no database is available to them."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    loaded = reader.load()
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in loaded.columns]
    if missing:
        raise SchemaMismatch(f"{name}: columns {missing} are missing")
    # Database column types differ by engine (INTEGER keys, NUMERIC amounts); casting to the
    # declared types widens them, and a value that does not fit fails the read.
    return loaded.select(*[loaded[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
