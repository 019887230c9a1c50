"""Hand-worked cases of payload validity. The payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import json_document, strip


def test_json_validity(spark):
    cases = [('{"a": 1}', True), ('{"a": 1} more', False), ('{"a": 1, "a": 2}', True), ('{"a"', False), ("", False), (None, False),
             ('{"a": "' + "x" * 19_000_000 + '"}', True), ('{"a": 1}, {"a": 2}', False), ('{"a": 1}]', False)]
    schema = T.StructType([T.StructField("a", T.StringType())])
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    assert {r["i"]: r["ok"] for r in rows.select("i", json_document(F.col("t"), schema).isNotNull().alias("ok")).collect()} == {
        i: ok for i, (_, ok) in enumerate(cases)}


def test_strip_removes_all_white_space_at_the_ends(spark):
    row = spark.createDataFrame([("\t a b \n",)], "t string").select(strip(F.col("t")).alias("t")).first()
    assert row["t"] == "a b"
