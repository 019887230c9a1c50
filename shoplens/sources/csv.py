"""CSV interchange of the shop tables.

Exports keep every value untouched: no trimming of surrounding spaces, full Unicode,
RFC 4180 quoting, dates as yyyy-MM-dd and timestamps with all six fraction digits. NULL
is written as an empty field, so an empty string reads back as NULL; everything else
reads back equal. Loads bind fields to the declared schema by position (the header line
is skipped, not matched) and fail as a whole on the first line that does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.schemas import SCHEMAS, SPEND_FIELDS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
RECORDS_PER_FILE = 1_000_000

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT + "XXX",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> bool:
    """Write ``df`` as a folder of UTF-8 CSV files, one header per file and of limited length, so
    that they load in parallel.

    An empty input writes no data file; returns whether anything was written."""
    if df.isEmpty():
        return False
    df.write.mode("overwrite").options(**CSV_OPTIONS, quoteAll="false", maxRecordsPerFile=str(RECORDS_PER_FILE)).csv(path)
    return True


def read_csv(spark: SparkSession, path: str, table: str, line_breaks: bool = True) -> DataFrame:
    """Load a CSV export of ``table`` with its declared types, failing on any bad line.

    A file whose fields may hold line breaks is read by one task. Without them
    (``line_breaks=False``) large files are split over tasks."""
    return (spark.read.schema(SCHEMAS[table])
            .options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema="true", multiLine=str(line_breaks).lower())
            .csv(path))


def read_spend_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files with the spend fields, as text, with ``file_name`` and ``record``.

    Files are read in parallel. ``record`` grows within a file, so ordering by both columns gives
    the records in the order of the files' names. Empty fields are NULL, white space is kept."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in SPEND_FIELDS])
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, enforceSchema="false", multiLine="true").csv(path)
    return rows.select(F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("record"),
                       *[F.nullif(F.col(f), F.lit("")).alias(f) for f in SPEND_FIELDS])
