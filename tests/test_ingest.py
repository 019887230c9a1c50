"""Sheet and FX ingestion: hand-built payloads with edge cases, a plain-Python version of
the sheet rules over real payloads, and stop-and-resume runs."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from shoplens.operators import spend as S
from shoplens.plans import ingest as I
from shoplens.sources import store
from shoplens.sources.schemas import SCHEMAS, SPEND_FIELDS
from shoplens.sources.sheets import grid_to_records, parse_grids
from shoplens.sources.tables import read_source

HEADER = list(SPEND_FIELDS)
T0 = dt.datetime(2026, 7, 5, 12, 0, 0)


def sheet(spark, payloads):
    """payloads: list of (payload_id, received_at, body) where body is a dict or raw text."""
    rows = [(pid, "sheet-A", "Sheet1!A1:G", ts, body if isinstance(body, str) else json.dumps(body))
            for pid, ts, body in payloads]
    return spark.createDataFrame(rows, SCHEMAS["sheet_payloads"])


def row(cid="A", name="Alpha", channel="Search", date="2026-07-01", amount="100.50", clicks="10", conv="1"):
    return [cid, name, channel, date, amount, clicks, conv]


def test_grid_binding_edge_cases(spark):
    # made-up sheet payloads for the test, some deliberately broken or cut off
    payloads = sheet(spark, [
        (1, T0, {"values": [HEADER]}),                       # header only: no rows, no error
        (2, T0, {"range": "x"}),                             # no values
        (3, T0, {"values": []}),                             # empty values
        (4, T0, '{"values": [["campaign_id"'),               # cut off
        (5, T0, {"values": [HEADER, row()[:5], row() + ["extra"]]}),
        (6, T0, {"values": [HEADER + ["clicks"], row() + ["77"]]}),  # repeated name: last wins
        (7, T0, {"values": [["conversions", "campaign_id"], ["3", "B"]]}),
    ])
    records, rejected = grid_to_records(payloads)
    assert sorted(r["payload_id"] for r in rejected.collect()) == [2, 3, 4]
    got = {(r["payload_id"], r["row_pos"]): r.asDict() for r in records.collect()}
    assert set(got) == {(5, 1), (5, 2), (6, 1), (7, 1)}
    assert got[(5, 1)]["clicks"] is None and got[(5, 1)]["conversions"] is None
    assert got[(5, 2)]["conversions"] == "1"
    assert got[(6, 1)]["clicks"] == "77"
    assert got[(7, 1)]["campaign_id"] == "B" and got[(7, 1)]["conversions"] == "3"
    assert got[(7, 1)]["amount_ngn"] is None


def test_coerce_and_quarantine_rules(spark):
    rows = [
        row(clicks="0"), row(date="2026-07-02", clicks=""), row(date="2026-07-03", amount="-5"),
        row(date="2026-07-04", amount=" 300.005 ", clicks=" 12 "),
        row(date="2026-07-05", amount=""), row(date="2026-07-06", amount="1,200"),
        row(date="2026-07-07", amount="NaN"), row(date="2026-07-08", clicks="1.5"),
        row(date="2026-02-30"), row(date="2026/07/01"), row(cid="C" * 21),
        row(date="2026-07-09", amount="12345678901"), row(date="2026-07-10", conv="99999999999"),
        row(name=None), row(date="2026-07-11", clicks=" "),
    ]
    records, _ = grid_to_records(sheet(spark, [(1, T0, {"values": [HEADER] + rows})]))
    judged = S.judge(records)
    good = {r["row_pos"]: r for r in S.coerced(judged).collect()}
    bad = {r["row_pos"]: r["reject_reason"] for r in S.quarantined(judged).collect()}
    assert set(good) | set(bad) == set(range(1, len(rows) + 1)) and not set(good) & set(bad)
    assert sorted(good) == [1, 2, 3, 4]
    assert good[1]["clicks"] == 0 and good[2]["clicks"] is None
    assert good[3]["amount_ngn"] == Decimal("-5.00")
    assert good[4]["amount_ngn"] == Decimal("300.01") and good[4]["clicks"] == 12
    assert "spend_date" in bad[9] and "spend_date" in bad[10] and "campaign_id" in bad[11]
    assert "conversions" in bad[13] and "campaign_name" in bad[14] and "clicks" in bad[15]


def test_upsert_last_valid_row_wins(spark):
    # made-up campaigns and sheet rows for the test
    loaded = dt.datetime(2026, 1, 1)
    target = spark.createDataFrame([
        ("A", "Alpha", "Search", dt.date(2026, 7, 1), Decimal("1.00"), 5, 1, loaded),
        ("Z", "Zeta", "Video", dt.date(2026, 7, 1), Decimal("2.00"), 6, 2, loaded),
    ], SCHEMAS["marketing_spend"])
    payloads = sheet(spark, [
        (1, T0, {"values": [HEADER, row(amount="10.00"), row(date="2026-07-02", amount="20.00")]}),
        (2, T0 + dt.timedelta(hours=1), {"values": [HEADER, row(amount="11.00", clicks=""),
                                                    row(date="2026-07-02", amount="bad")]}),
    ])
    grids = parse_grids(payloads)
    from shoplens.sources.sheets import grid_records
    judged = S.judge(grid_records(grids, keep_received_at=True))
    now = dt.datetime(2026, 7, 6)
    out = {(r["campaign_id"], r["spend_date"]): r for r in
           S.upsert(target, S.coerced(judged, extra=("received_at",)), F.lit(now).cast("timestamp")).collect()}
    assert len(out) == 3
    a1 = out[("A", dt.date(2026, 7, 1))]
    assert a1["amount_ngn"] == Decimal("11.00") and a1["clicks"] is None and a1["loaded_at"] == now
    assert out[("A", dt.date(2026, 7, 2))]["amount_ngn"] == Decimal("20.00")
    assert out[("Z", dt.date(2026, 7, 1))]["loaded_at"] == loaded
    audit = {r["payload_id"]: r for r in S.load_audit(judged, target, grids).collect()}
    assert (audit[1]["rows_loaded"], audit[1]["new_keys"], audit[1]["updates"]) == (2, 1, 1)
    assert (audit[2]["rows_rejected"], audit[2]["new_keys"], audit[2]["updates"]) == (1, 0, 1)


def fx(spark, rows):
    return spark.createDataFrame([(pid, base, ts, body if isinstance(body, str) else json.dumps(body))
                                  for pid, base, ts, body in rows], SCHEMAS["fx_payloads"])


def test_fx_same_observation_twice_gives_two_rows(spark):
    body = {"result": "success", "time_last_update_utc": "Fri, 02 Oct 2026 00:02:31 +0000", "rates": {"NGN": 1500}}
    payloads = fx(spark, [(1, "USD", T0, body), (2, "USD", T0 + dt.timedelta(seconds=1), body)])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rates"
    table = I.ingest_fx(spark, payloads, root, None).table.collect()
    assert sorted(r["id"] for r in table) == [1, 2]
    assert {r["source"] for r in table} == {"exchangerate-api.com"}


# ----------------------------------------------------------- plain-Python sheet rules

def _python_records(payload_text):
    try:
        doc = json.loads(payload_text)
    except ValueError:
        return None
    values = doc.get("values") if isinstance(doc, dict) else None
    if not values:
        return None
    header = values[0]
    pos = {name: i for i, name in enumerate(header)}
    out = []
    for n, cells in enumerate(values[1:], start=1):
        out.append((n, {f: (cells[pos[f]] if f in pos and pos[f] < len(cells) else None) for f in SPEND_FIELDS}))
    return out


def _python_judge(rec):
    for f in ("campaign_id", "campaign_name", "channel", "spend_date", "amount_ngn"):
        if rec[f] is None:
            return None
    if len(rec["campaign_id"]) > 20 or len(rec["campaign_name"]) > 150 or len(rec["channel"]) > 50:
        return None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", rec["spend_date"]):
        return None
    try:
        day = dt.date.fromisoformat(rec["spend_date"])
    except ValueError:
        return None
    text = rec["amount_ngn"].strip()
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", text):
        return None
    try:
        amount = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(amount) >= Decimal("1e10"):
        return None
    counts = []
    for f in ("clicks", "conversions"):
        v = rec[f]
        if v is None or v == "":
            counts.append(None)
            continue
        if not re.fullmatch(r"[+-]?\d+", v.strip()) or not -2**31 <= int(v.strip()) < 2**31:
            return None
        counts.append(int(v.strip()))
    return (rec["campaign_id"], rec["campaign_name"], rec["channel"], day, amount, *counts)


def test_sheet_rules_match_plain_python(spark, sf_small):
    payloads = read_source(spark, sf_small, "sheet_payloads")
    expected_good, expected_bad_payloads = set(), set()
    for r in payloads.collect():
        recs = _python_records(r["payload"])
        if recs is None:
            expected_bad_payloads.add(r["payload_id"])
            continue
        for n, rec in recs:
            typed = _python_judge(rec)
            if typed is not None:
                expected_good.add((r["payload_id"], n, *typed))
    records, rejected = grid_to_records(payloads)
    got_good = {tuple(x) for x in S.spend_coerce(records).collect()}
    assert {x["payload_id"] for x in rejected.collect()} == expected_bad_payloads
    assert got_good == expected_good


# ----------------------------------------------------------- stop and resume

def test_sheet_ingest_resumes_after_a_crash(spark, sf_small):
    payloads = read_source(spark, sf_small, "sheet_payloads")
    initial = read_source(spark, sf_small, "marketing_spend")
    now = dt.datetime(2027, 1, 1)
    once = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/spend"
    I.ingest_sheets(spark, payloads, once, initial, now)
    expected = I.spend_table(spark, once, initial)
    resumed = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/spend"
    I.ingest_sheets(spark, payloads, resumed, initial, now, period="month", max_batches=1)
    table = store.VersionedTable(spark, resumed)
    # a crash after writing the next version's data but before its marker
    table.read("data").write.parquet(f"{table.path(table.current_version() + 1)}/data")
    runs = 0
    while I.ingest_sheets(spark, payloads, resumed, initial, now, period="month", max_batches=2).batches:
        runs += 1
    assert runs >= 1
    got = I.spend_table(spark, resumed, initial)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert I.loaded_count(spark, resumed) == I.loaded_count(spark, once)
    assert I.ingest_sheets(spark, payloads, resumed, initial, now).batches == 0


def test_fx_ingest_resumes_without_double_append(spark, sf_small):
    payloads = read_source(spark, sf_small, "fx_payloads")
    existing = read_source(spark, sf_small, "exchange_rates")
    once = I.ingest_fx(spark, payloads, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/r", existing).table
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/r"
    while I.ingest_fx(spark, payloads, root, existing, period="month", max_batches=1).batches:
        pass
    got = I.AppendTable(spark, root, existing).read()
    assert got.drop("id").exceptAll(once.drop("id")).count() == 0
    assert once.drop("id").exceptAll(got.drop("id")).count() == 0
    assert got.select("id").distinct().count() == got.count()
    old_max = existing.agg(F.max("id")).first()[0]
    assert got.where(F.col("id") > old_max).count() == once.count() - existing.count()


SQL_CASES = [
    (I.grid_to_records_report, "shoplens.sources.sheets", "GRID_TO_RECORDS_SQL"),
    (I.spend_coerce_report, "shoplens.operators.spend", "SPEND_COERCE_SQL"),
    (I.spend_quarantine_report, "shoplens.operators.spend", "SPEND_QUARANTINE_SQL"),
    (I.spend_upsert_report, "shoplens.operators.spend", "SPEND_UPSERT_SQL"),
    (I.marketing_sheet_ingest, "shoplens.operators.spend", "SPEND_UPSERT_SQL"),
    (I.marketing_ingest_restart, "shoplens.operators.spend", "SPEND_UPSERT_SQL"),
    (I.apply_defaults_report, "shoplens.operators.fx", "APPLY_DEFAULTS_SQL"),
    (I.fx_rate_ingest, "shoplens.operators.fx", "FX_APPEND_SQL"),
    (I.fx_ingest_restart, "shoplens.operators.fx", "FX_APPEND_SQL"),
    (I.spend_load_audit_report, "shoplens.operators.spend", "SPEND_LOAD_AUDIT_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,module,constant", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_ingestion_matches_duckdb(spark, run, module, constant, folder):
    import importlib
    import os
    from duck_tables import assert_same_rows, duck_views
    location = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(location):
        pytest.skip("no such table folder")
    sql = getattr(importlib.import_module(module), constant)
    assert_same_rows(run(spark, location), duck_views(location), sql)


def test_table_defaults_fill_only_omitted_columns(spark):
    from shoplens.operators.defaults import apply_table_defaults
    products = spark.createDataFrame([(1, "Mat - Yoga", "Sports", Decimal("10.00"))],
                                     "product_id bigint, product_name string, category string, price decimal(10,2)")
    assert apply_table_defaults(products, "products").first()["stock_qty"] == 0
    explicit = spark.createDataFrame([(1, "Mat - Yoga", "Sports", Decimal("10.00"), None)], SCHEMAS["products"])
    assert apply_table_defaults(explicit, "products").first()["stock_qty"] is None
    now = dt.datetime(2026, 7, 6, 8, 0)
    spend = spark.createDataFrame([("A", "Alpha", "Search", dt.date(2026, 7, 1), Decimal("1.00"), None, None)],
                                  "campaign_id string, campaign_name string, channel string, spend_date date, "
                                  "amount_ngn decimal(12,2), clicks int, conversions int")
    assert apply_table_defaults(spend, "marketing_spend", now=now).first()["loaded_at"] == now
    rates = spark.createDataFrame([("USD", "NGN", Decimal("1500.000000"), dt.datetime(2026, 1, 2)),
                                   ("USD", "NGN", Decimal("1501.000000"), dt.datetime(2026, 1, 1))],
                                  "base_currency string, quote_currency string, rate decimal(14,6), t timestamp")
    out = apply_table_defaults(rates.withColumnRenamed("t", "fetched_at"), "exchange_rates",
                               start_id=7, order=["fetched_at"]).orderBy("id").collect()
    assert [(r["id"], r["rate"], r["source"]) for r in out] == [
        (7, Decimal("1501.000000"), "exchangerate-api.com"), (8, Decimal("1500.000000"), "exchangerate-api.com")]
    with pytest.raises(ValueError):
        apply_table_defaults(rates, "exchange_rates")


def test_spend_files_apply_in_the_order_of_their_names(spark):
    # made-up spend files
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = "campaign_id,campaign_name,channel,spend_date,amount_ngn,clicks,conversions\n"
    files = {"a.csv": 'C1,"First, quoted",Search,2026-01-01,10.00,1,\nC1,Second,Search,2026-01-01,20.00,2,1\nC2, kept ,Search,2026-01-01,5,,\n',
             "b.csv": 'C1,"Third\nline",Search,2026-01-01,30.00,,\nC1,,Search,2026-01-01,40.00,1,1\nC3,Bad,Search,2026-02-30,1,1,1\n'}
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
            out.write(header + text)
    initial = spark.createDataFrame([("C9", "Old", "Search", dt.date(2025, 1, 1), Decimal("1.00"), 1, 1, dt.datetime(2025, 1, 2))], SCHEMAS["marketing_spend"])
    root, now = tempfile.mkdtemp(prefix="run-", dir="/tmp"), dt.datetime(2027, 1, 1)
    run = I.ingest_spend_files(spark, folder, root, initial, now)
    rows = {r["campaign_id"]: r for r in run.table.collect()}
    assert (rows["C1"]["campaign_name"], rows["C1"]["amount_ngn"], rows["C1"]["clicks"]) == ("Third\nline", Decimal("30.00"), None)
    assert rows["C2"]["campaign_name"] == " kept " and rows["C9"]["loaded_at"] == dt.datetime(2025, 1, 2) and len(rows) == 3
    assert run.loaded_rows == 4
    assert sorted((r["file_name"], r["reject_reason"]) for r in run.quarantine.collect()) == [
        ("b.csv", "campaign_name is missing"), ("b.csv", "spend_date is not a real yyyy-MM-dd date")]
    again = I.ingest_spend_files(spark, folder, root, initial, now)
    assert again.table.exceptAll(run.table).count() == 0 and again.table.count() == 3
