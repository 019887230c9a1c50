"""Connected components of long chains and large groups."""

from __future__ import annotations

from shoplens.functions.graph import connected_components


def test_a_chain_of_thousands_and_a_star_resolve(spark):
    chain = [(i, i + 1) for i in range(3000)]
    star = [(5000, 9000 + i) for i in range(500)]
    links = spark.createDataFrame([*chain, *star, (7, None), (8, 8)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links, "a", "b").collect()}
    assert roots == {i: 0 for i in range(1, 3001)} | {9000 + i: 5000 for i in range(500)}


def test_rounds_build_no_tables_in_the_driver(spark):
    """A broadcast table of any size is an error here, as many rounds would fill the driver with them."""
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(1000 + i, 1000) for i in range(1, 50)], "a long, b long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        roots = {r["node"]: r["root"] for r in connected_components(links, "a", "b").collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert roots == {i: 0 for i in range(1, 101)} | {1000 + i: 1000 for i in range(1, 50)}
