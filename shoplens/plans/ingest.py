"""Ingestion jobs: landed sheet payloads into the spend table, FX payloads into rates.

Both jobs process payloads in arrival order (received_at, then payload_id) in batches
and record their progress in the table itself, so a job stopped at any point resumes
from the first payload not yet applied and applies every payload exactly once:

* The spend table is a versioned table. Each batch writes a complete new version (the
  upserted table, the batch's quarantine, its rejected payloads and its counts) and
  commits it with a marker holding the last payload applied. A crash before the marker
  leaves nothing visible; the retry rewrites that version.
* The rate table is append-only. Each batch appends its new rows, carrying the payload
  id they came from, as one committed batch folder. Done payloads are exactly those in
  committed batches, so a stop between writing and recording cannot double-append.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import fx as fx_ops
from shoplens.operators import spend as spend_ops
from shoplens.sources import store
from shoplens.sources.csv import read_spend_csv
from shoplens.sources.fx import extract_rates
from shoplens.sources.sheets import grid_records, parse_grids, rejected_payloads

log = logging.getLogger(__name__)
SPEND_COLUMNS = spend_ops.SPEND_COLUMNS
RATE_COLUMNS = fx_ops.RATE_COLUMNS


def _order_after(last: str | None) -> F.Column:
    """Payloads strictly after the recorded (received_at, payload_id) position, kept as
    "<received_at in microseconds since the epoch>|<payload_id>"."""
    if not last:
        return F.lit(True)
    micros, pid = (int(x) for x in last.split("|"))
    ts = F.unix_micros("received_at")
    return (ts > micros) | ((ts == micros) & (F.col("payload_id") > pid))


def _next_batch(pending: DataFrame, period: str | None):
    """The next batch of pending payloads and its last position, from one aggregate.

    Returns (filter of the batch's payloads, position text) or None when nothing is
    pending. With ``period`` (day, week, month, quarter, year) the batch is the earliest
    period still pending, otherwise every pending payload."""
    key = F.date_trunc(period, "received_at") if period else F.lit(0)
    last = F.max(F.struct(F.unix_micros("received_at").alias("t"), "payload_id"))
    first = (pending.groupBy(key.alias("_period")).agg(last.alias("_last"))
             .orderBy("_period").limit(1).collect())
    if not first:
        return None
    row = first[0]
    window = (F.date_trunc(period, "received_at") == F.lit(row["_period"])) if period else F.lit(True)
    return window, f"{row['_last']['t']}|{row['_last']['payload_id']}"


@dataclass
class SpendRun:
    table: DataFrame
    quarantine: DataFrame
    rejected_payloads: DataFrame | None
    loaded_rows: int
    batches: int


def judged_records(payloads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(grids, judged records, rejected payloads) of a set of sheet payloads."""
    grids = parse_grids(payloads)
    judged = spend_ops.judge(grid_records(grids, keep_received_at=True))
    return grids, judged, rejected_payloads(grids)


def _counted(judged: DataFrame) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Judged records that count themselves while they are written, and the counts as a table."""
    counts = Observation("spend_batch")
    observed = judged.observe(counts, F.count_if(F.col("reject_reason").isNull()).alias("loaded_rows"),
                              F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"))

    def stats() -> DataFrame:
        found = tuple(int(counts.get[c]) for c in ("loaded_rows", "rejected_rows"))
        log.info("spend records loaded: %d, rejected: %d", *found)
        return judged.sparkSession.createDataFrame([found], "loaded_rows bigint, rejected_rows bigint")

    return observed, stats


def ingest_spend_files(spark: SparkSession, path: str, table_root: str, initial: DataFrame, now: dt.datetime) -> SpendRun:
    """Load CSV files with the spend fields into the versioned spend table at ``table_root``.

    Records apply in the order of the files' names and, within a file, of its lines; of each
    campaign day the last valid one counts. Rejected records are kept with their file's name and
    the reason. Loading the same files again with the same ``now`` gives the same table."""
    table = store.VersionedTable(spark, table_root)
    place = ("file_name", "record")
    judged = spend_ops.judge(read_spend_csv(spark, path)).persist(StorageLevel.MEMORY_AND_DISK)
    observed, stats = _counted(judged)
    valid = spend_ops.coerced(judged, place=place)
    new_table = spend_ops.upsert(spend_table(spark, table_root, initial), valid, F.lit(now).cast("timestamp"), F.struct(*place))
    rejected = observed.where("reject_reason IS NOT NULL")
    table.commit({"data": new_table, "quarantine": rejected, "stats": stats}, note=path)
    judged.unpersist()
    return SpendRun(table=spend_table(spark, table_root, initial), quarantine=table.read("quarantine"), rejected_payloads=None,
                    loaded_rows=table.read("stats").first()["loaded_rows"], batches=1)


def ingest_sheets(spark: SparkSession, payloads: DataFrame, table_root: str, initial: DataFrame,
                  now: dt.datetime, period: str | None = None, max_batches: int | None = None) -> SpendRun:
    """Apply landed sheet payloads to the versioned spend table at ``table_root``.

    ``initial`` is the spend table to start from when ``table_root`` holds no version
    yet. ``period`` splits the work into batches by received time; ``max_batches`` stops
    the run early (a later run resumes). Every touched key gets loaded_at = ``now``."""
    table = store.VersionedTable(spark, table_root)
    batches = 0
    loaded = 0
    while max_batches is None or batches < max_batches:
        current = table.read("data")
        target = initial.select(*SPEND_COLUMNS) if current is None else current
        pending = payloads.where(_order_after(table.note()))
        nxt = _next_batch(pending, period)
        if nxt is None:
            break
        window, position = nxt
        batch_payloads = pending.where(window).cache()
        grids, judged, rejected = judged_records(batch_payloads)
        judged = judged.cache()
        valid = spend_ops.coerced(judged, extra=("received_at",))
        new_table = spend_ops.upsert(target, valid, F.lit(now).cast("timestamp"))
        observed, stats = _counted(judged)
        table.commit({"data": new_table, "quarantine": spend_ops.quarantined(observed),
                      "rejected_payloads": rejected, "stats": stats}, note=position)
        loaded += stats().first()["loaded_rows"]
        judged.unpersist()
        batch_payloads.unpersist()
        batches += 1
    return SpendRun(table=spend_table(spark, table_root, initial), quarantine=_all_parts(table, "quarantine"),
                    rejected_payloads=_all_parts(table, "rejected_payloads"), loaded_rows=loaded,
                    batches=batches)


def _all_parts(table: store.VersionedTable, part: str) -> DataFrame | None:
    paths = [f"{table.path(v)}/{part}" for v in table.versions()]
    return table.spark.read.parquet(*paths) if paths else None


def spend_table(spark: SparkSession, table_root: str, initial: DataFrame) -> DataFrame:
    current = store.VersionedTable(spark, table_root).read("data")
    return (initial if current is None else current).select(*SPEND_COLUMNS)


def loaded_count(spark: SparkSession, table_root: str) -> int:
    """Valid rows applied over every committed batch, repeats included."""
    stats = _all_parts(store.VersionedTable(spark, table_root), "stats")
    return 0 if stats is None else int(stats.agg(F.sum("loaded_rows")).first()[0] or 0)


# ---------------------------------------------------------------------------------- FX


class AppendTable:
    """An append-only table: an optional base snapshot plus committed batch folders."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def batches(self) -> list[str]:
        return [f"{self.root}/{n}" for n in store.list_names(self.spark, self.root)
                if n.startswith("batch=") and store.exists(self.spark, f"{self.root}/{n}/{store.MARKER}")]

    def appended(self) -> DataFrame | None:
        paths = self.batches()
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        parts = []
        if self.base is not None:
            parts.append(self.base.select(*RATE_COLUMNS))
        added = self.appended()
        if added is not None:
            parts.append(added.select(*RATE_COLUMNS))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, rows: DataFrame) -> None:
        """Write ``rows`` as one new batch folder, committed by its marker; never touches
        existing files."""
        n = len(store.list_names(self.spark, self.root)) + 1
        path = f"{self.root}/batch={n:06d}"
        while store.exists(self.spark, path):
            n += 1
            path = f"{self.root}/batch={n:06d}"
        rows.write.mode("overwrite").parquet(path)
        store.write_marker(self.spark, path)


@dataclass
class FxRun:
    table: DataFrame
    rejected: DataFrame
    batches: int


def ingest_fx(spark: SparkSession, payloads: DataFrame, table_root: str, existing: DataFrame | None,
              quote: str = "NGN", period: str | None = None, max_batches: int | None = None) -> FxRun:
    """Append one rate row per valid FX payload to the table at ``table_root``.

    ``existing`` is the table's base snapshot (None when the table is new). New ids are
    above every stored id and ascend in (received_at, payload_id) order. Every run writes
    its rejected payloads with their reasons to a folder of its own beside the table."""
    table = AppendTable(spark, table_root, existing)
    extracted_all = extract_rates(payloads, quote).persist(StorageLevel.MEMORY_AND_DISK)
    batches = 0
    while max_batches is None or batches < max_batches:
        added = table.appended()
        done = added.select("payload_id") if added is not None else None
        pending = extracted_all if done is None else extracted_all.join(done, "payload_id", "left_anti")
        pending = pending.where("valid")
        nxt = _next_batch(pending, period)
        if nxt is None:
            break
        batch = pending.where(nxt[0])
        rows = fx_ops.apply_defaults(fx_ops.valid_observations(batch), fx_ops.next_id(table.read()),
                                     keep=("payload_id",))
        table.append(rows)
        batches += 1
    report = f"{table.root}/rejected_payloads/{uuid.uuid4().hex}"
    extracted_all.where(~F.col("valid")).select("payload_id", "reject_reason").write.parquet(report)
    extracted_all.unpersist()
    return FxRun(table=table.read(), rejected=spark.read.parquet(report), batches=batches)


# ------------------------------------------------------- runnable forms over a folder

def _payloads(spark: SparkSession, location: str, name: str) -> DataFrame:
    from shoplens.sources.tables import read_source
    return read_source(spark, location, name)


def latest_arrival(payloads: DataFrame) -> dt.datetime:
    """The load time used by the runnable forms: when the last payload landed."""
    return payloads.agg(F.max("received_at")).first()[0]


def grid_to_records_report(spark: SparkSession, location: str) -> DataFrame:
    """Records of every usable sheet payload, fields bound to the header by position.

    Payloads rejected as a whole are written beside, with the reason, and logged."""
    grids = parse_grids(_payloads(spark, location, "sheet_payloads"))
    path = f"{_run_folder(spark, 'grid_to_records')}/rejected_payloads"
    rejected_payloads(grids).write.parquet(path)
    for row in spark.read.parquet(path).groupBy("reason").count().collect():
        log.warning("sheet payloads rejected: %d, as the %s", row["count"], row["reason"])
    return grid_records(grids)


def rejected_sheet_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Sheet payloads rejected as a whole, with the reason."""
    return rejected_payloads(parse_grids(_payloads(spark, location, "sheet_payloads")))


def spend_coerce_report(spark: SparkSession, location: str) -> DataFrame:
    """Typed spend rows of the valid sheet records."""
    _, judged, _ = judged_records(_payloads(spark, location, "sheet_payloads"))
    return spend_ops.coerced(judged)


def spend_quarantine_report(spark: SparkSession, location: str) -> DataFrame:
    """Sheet records that cannot become spend rows, with the first failed rule.

    The run's numbers of loaded and rejected records are stored beside them and logged."""
    _, judged, _ = judged_records(_payloads(spark, location, "sheet_payloads"))
    observed, stats = _counted(judged)
    run = store.VersionedTable(spark, _run_folder(spark, "spend_quarantine"))
    run.commit({"quarantine": spend_ops.quarantined(observed), "stats": stats})
    return run.read("quarantine")


def spend_upsert_report(spark: SparkSession, location: str) -> DataFrame:
    """The spend table after upserting every valid sheet row in one batch."""
    from shoplens.sources.tables import read_source
    payloads = _payloads(spark, location, "sheet_payloads")
    _, judged, _ = judged_records(payloads)
    batch = spend_ops.coerced(judged, extra=("received_at",))
    now = latest_arrival(payloads)
    return spend_ops.upsert(read_source(spark, location, "marketing_spend"), batch, F.lit(now).cast("timestamp"))


def spend_load_audit_report(spark: SparkSession, location: str) -> DataFrame:
    """Per sheet payload: rows read, rejected, loaded, new keys and updates."""
    from shoplens.sources.tables import read_source
    grids, judged, _ = judged_records(_payloads(spark, location, "sheet_payloads"))
    return spend_ops.load_audit(judged, read_source(spark, location, "marketing_spend"), grids)


def spend_revision_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each campaign day's spend figures and when it was known."""
    _, judged, _ = judged_records(_payloads(spark, location, "sheet_payloads"))
    return spend_ops.revision_history(spend_ops.coerced(judged, extra=("received_at",)))


def fx_extract_report(spark: SparkSession, location: str) -> DataFrame:
    """Each FX payload judged: the naira rate, the provider's time, or why it is rejected."""
    return extract_rates(_payloads(spark, location, "fx_payloads")).drop("received_at")


def apply_defaults_report(spark: SparkSession, location: str) -> DataFrame:
    """New exchange-rate rows with serial ids above the stored maximum and the source label."""
    from shoplens.sources.tables import read_source
    extracted = extract_rates(_payloads(spark, location, "fx_payloads"))
    start = fx_ops.next_id(read_source(spark, location, "exchange_rates"))
    return fx_ops.apply_defaults(fx_ops.valid_observations(extracted), start)


def _run_folder(spark: SparkSession, job: str) -> str:
    from shoplens.session import new_run_folder
    return new_run_folder(spark, job)


def marketing_sheet_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Apply every landed sheet payload in one run; returns the new spend table."""
    from shoplens.sources.tables import read_source
    payloads = _payloads(spark, location, "sheet_payloads")
    run = ingest_sheets(spark, payloads, _run_folder(spark, "marketing_sheet_ingest"),
                        read_source(spark, location, "marketing_spend"), latest_arrival(payloads))
    return run.table


def marketing_ingest_restart(spark: SparkSession, location: str, period: str = "quarter",
                             batches_per_run: int = 3) -> DataFrame:
    """Ingest in quarterly batches, stopping after a few batches and starting again until
    nothing is left; the result equals one uninterrupted run."""
    from shoplens.sources.tables import read_source
    payloads = _payloads(spark, location, "sheet_payloads")
    root = _run_folder(spark, "marketing_ingest_restart")
    initial = read_source(spark, location, "marketing_spend")
    now = latest_arrival(payloads)
    while ingest_sheets(spark, payloads, root, initial, now, period=period,
                        max_batches=batches_per_run).batches:
        pass
    return spend_table(spark, root, initial)


def fx_rate_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Append one observation per valid FX payload; returns the whole rate table."""
    from shoplens.sources.tables import read_source
    run = ingest_fx(spark, _payloads(spark, location, "fx_payloads"), _run_folder(spark, "fx_rate_ingest"),
                    read_source(spark, location, "exchange_rates"))
    return run.table


def fx_append_report(spark: SparkSession, location: str) -> DataFrame:
    """The rate table after appending the observations of the valid FX payloads."""
    return fx_rate_ingest(spark, location)


def fx_ingest_restart(spark: SparkSession, location: str, period: str = "quarter",
                      batches_per_run: int = 3) -> DataFrame:
    """FX ingestion in quarterly batches, stopped and restarted until done; appends each payload once."""
    from shoplens.sources.tables import read_source
    payloads = _payloads(spark, location, "fx_payloads")
    root = _run_folder(spark, "fx_ingest_restart")
    existing = read_source(spark, location, "exchange_rates")
    while ingest_fx(spark, payloads, root, existing, period=period, max_batches=batches_per_run).batches:
        pass
    return AppendTable(spark, root, existing).read()
