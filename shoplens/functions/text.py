"""Text helpers that Spark's built-in functions do not cover."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def strip(text: Column) -> Column:
    """``text`` without spaces, tabs and line breaks at either end."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def json_document(text: Column, schema: T.StructType) -> Column:
    """``text`` as one JSON document of the given schema; NULL unless all of it is one.

    A parser stops after the first document and overlooks what follows. In an array, with an empty
    document after it, anything else makes the whole invalid or changes the number of documents.
    A repeated key is no fault."""
    documents = F.from_json(F.concat(F.lit("["), text, F.lit(", {}]")), T.ArrayType(schema))
    return F.when(F.size(documents) == 2, documents[0])
