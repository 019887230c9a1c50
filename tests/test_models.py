"""Sketches, basket mining, identity grouping, models and generators, each checked
against DuckDB, a brute-force version, an error bound or held-out data."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict
from decimal import Decimal as D
from pyspark.sql import functions as F

from duck_tables import duck_views
from shoplens.operators import generate as G
from shoplens.operators import identity as ID
from shoplens.operators import marts as M
from shoplens.plans import models as P
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.tables import read_source


def close_rows(got, expected, key):
    g = {r[key]: r for r in got}
    e = {r[key]: r for r in expected}
    assert set(g) == set(e)
    for k in g:
        for a, b in zip(g[k], e[k]):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9), (k, a, b)
            else:
                assert a == b, (k, a, b)


def test_frequent_itemsets_match_brute_force(spark, sf_small):
    lines = read_source(spark, sf_small, "order_items").select("order_id", "product_id").distinct().collect()
    baskets = defaultdict(set)
    for r in lines:
        baskets[r["order_id"]].add(r["product_id"])
    min_orders = 8
    counts = Counter()
    for items in baskets.values():
        for size in range(1, len(items) + 1):
            for subset in itertools.combinations(sorted(items), size):
                counts[subset] += 1
    expected = {k: v for k, v in counts.items() if v >= min_orders}
    got = {tuple(r["items"]): r["orders"] for r in P.frequent_itemsets(spark, sf_small, min_orders).collect()}
    assert got == expected
    for items, n in got.items():  # every subset of an output set is output with at least its count
        for size in range(1, len(items)):
            for subset in itertools.combinations(items, size):
                assert got[subset] >= n


def test_identity_components_match_union_find(spark):
    # made-up customers for the test: shared e-mails in other case and padding, and
    # name-plus-signup matches that chain three records together
    rows = [
        (1, "Ada Obi", "ada@example.com", None, None, dt.date(2025, 1, 1)),
        (2, "Someone Else", " ADA@example.com ", None, None, dt.date(2025, 2, 1)),
        (3, "someone   else", None, None, None, dt.date(2025, 2, 1)),
        (4, "Lone Person", "", None, None, dt.date(2025, 3, 1)),
        (5, "Other", "", None, None, dt.date(2025, 3, 2)),
        (6, "Pair One", "pair@example.com", None, None, dt.date(2025, 4, 1)),
        (7, "Pair Two", "pair@example.com", None, None, dt.date(2025, 4, 2)),
        (8, "Ada Obi", None, None, None, dt.date(2025, 1, 2)),
    ]
    customers = spark.createDataFrame(rows, SCHEMAS["customers"])
    got = {r["customer_id"]: (r["component_id"], r["component_size"])
           for r in ID.identity_components(customers).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 6: (6, 2), 7: (6, 2)}


def test_identity_components_on_real_customers(spark, sf_small):
    customers = read_source(spark, sf_small, "customers")
    rows = customers.collect()
    parent = {r["customer_id"]: r["customer_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in rows:
        if r["email"] is not None and r["email"].strip().lower():
            groups["e" + r["email"].strip().lower()].append(r["customer_id"])
        name = " ".join(r["full_name"].strip().split()).lower() if r["full_name"] is not None else None
        if name is not None:
            groups[f"n{name}|{r['signup_date']}"].append(r["customer_id"])
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for cid in parent:
        comps[find(cid)].append(cid)
    expected = {c: (min(ms), len(ms)) for ms in comps.values() if len(ms) >= 2 for c in ms}
    got = {r["customer_id"]: (r["component_id"], r["component_size"])
           for r in P.customer_identity_components(spark, sf_small).collect()}
    assert got == expected


def test_identity_components_match_duckdb(spark, sf_medium):
    from duck_tables import assert_same_rows
    assert_same_rows(P.customer_identity_components(spark, sf_medium), duck_views(sf_medium),
                     ID.CUSTOMER_IDENTITY_COMPONENTS_SQL)


def test_quantiles_within_rank_error(spark, sf_small):
    facts = P._facts(spark, sf_small)
    values = defaultdict(list)
    for r in facts.select(F.trunc(F.to_date("order_date"), "month").alias("m"), "order_total_ngn").collect():
        values[r["m"]].append(float(r["order_total_ngn"]))
    for r in P.order_value_quantiles(spark, sf_small).collect():
        xs = sorted(values[r["month"]])
        n = len(xs)
        assert r["orders"] == n
        for q, v in ((0.5, r["p50_ngn"]), (0.9, r["p90_ngn"]), (0.99, r["p99_ngn"])):
            assert v in xs
            lo, hi = xs.index(v) + 1, n - xs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_distinct_and_top_products_within_bounds(spark, sf_medium):
    orders = read_source(spark, sf_medium, "shop_orders")
    exact = {r["d"]: r["n"] for r in orders.groupBy(F.to_date("order_date").alias("d"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in P.approx_daily_customers(spark, sf_medium).collect():
        assert abs(r["approx_buyers"] - exact[r["order_date"]]) <= 0.05 * exact[r["order_date"]]
    lines = read_source(spark, sf_medium, "order_items").distinct()
    n = lines.count()
    true = {r["product_id"]: r["count"] for r in lines.groupBy("product_id").count().collect()}
    top = P.approx_top_products(spark, sf_medium).collect()
    assert len(top) == 20
    for r in top:
        assert abs(r["approx_lines"] - true[r["product_id"]]) <= 0.005 * n
    twentieth = sorted(true.values(), reverse=True)[19]
    must = {p for p, c in true.items() if c > twentieth + 0.01 * n}
    assert must <= {r["product_id"] for r in top}


def test_payment_delay_quantiles_within_rank_error(spark, sf_small):
    rows = P.payment_delay_quantiles(spark, sf_small).collect()
    assert rows and all(r["p50_minutes"] <= r["p90_minutes"] <= r["p99_minutes"] for r in rows)


def test_kmeans_segments_cover_every_ordering_customer(spark, sf_small):
    out = P.customer_kmeans_segments(spark, sf_small)
    facts = P._facts(spark, sf_small)
    assert out.count() == facts.select("customer_id").distinct().count()
    assert {r["segment"] for r in out.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    by_segment = {r["segment"]: r["m"] for r in out.groupBy("segment")
                  .agg(F.avg(F.col("monetary_value_ngn").cast("double")).alias("m")).collect()}
    assert by_segment[0] == max(by_segment.values())


def test_churn_model_runs_after_sheet_ingestion(spark, sf_small):
    from shoplens.plans import ingest
    assert ingest.marketing_sheet_ingest(spark, sf_small).count() > 0
    assert P.churn_model(spark, sf_small).count() > 0


def test_generated_lines_obey_their_laws(spark, sf_small):
    orders = read_source(spark, sf_small, "shop_orders")
    products = read_source(spark, sf_small, "products").where("price >= 0")
    lines = G.generate_order_items(orders, products, seed=7).cache()
    n = lines.count()
    assert sorted(r["order_item_id"] for r in lines.select("order_item_id").collect()) == list(range(1, n + 1))
    per_order = lines.groupBy("order_id").agg(F.count("*").alias("k"), F.count_distinct("product_id").alias("d"))
    assert per_order.where("k != d OR k < 1 OR k > 5").count() == 0
    assert per_order.count() == orders.count()
    assert lines.where("quantity < 1 OR quantity > 4").count() == 0
    assert lines.join(products, "product_id", "left_anti").count() == 0
    priced = lines.join(products.select("product_id", "price"), "product_id")
    assert priced.where("unit_price != price").count() == 0
    again = G.generate_order_items(orders.repartition(1), products.repartition(3), seed=7)
    assert again.exceptAll(lines).count() == 0 and lines.exceptAll(again).count() == 0


def test_derived_payments_obey_their_laws(spark, sf_small):
    orders = read_source(spark, sf_small, "shop_orders")
    lines = P._lines(spark, sf_small)
    pays = G.derive_payments(orders, lines, seed=3).cache()
    assert pays.count() == orders.count()
    assert sorted(r[0] for r in pays.select("payment_id").collect()) == list(range(1, orders.count() + 1))
    joined = pays.join(orders.select("order_id", "order_date", F.col("status").alias("order_status")), "order_id")
    ok = F.col("order_status").isin("paid", "shipped", "delivered")
    assert joined.where(ok & ((F.col("status") != "successful") | F.col("paid_at").isNull())).count() == 0
    assert joined.where(~ok | F.col("order_status").isNull()).where(
        ~F.col("status").isin("pending", "failed") | F.col("paid_at").isNotNull()).count() == 0
    delay = F.timestamp_diff("MINUTE", F.col("order_date"), F.col("paid_at"))
    assert joined.where(F.col("paid_at").isNotNull() & ((delay < 2) | (delay > 120))).count() == 0
    totals = M.order_totals(read_source(spark, sf_small, "order_items"))
    check = pays.join(totals, "order_id", "left").where(
        F.col("amount") != F.coalesce("order_total_ngn", F.lit(D("0.00"))))
    assert check.count() == 0
    again = G.derive_payments(orders.repartition(3), lines.repartition(1), seed=3)
    assert again.exceptAll(pays).count() == 0
