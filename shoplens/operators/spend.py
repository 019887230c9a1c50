"""Typing, quarantine and keyed upsert of ad-spend records.

Each record is judged by one chain of rules, so every record is either coerced or
rejected, never both, and the first failed rule names the reason. The upsert is set
based: the winning batch row per key is picked with a grouped ``max_by`` (a partial
then final hash aggregate, safe for a key that repeats in every payload), keys absent
from the batch pass through an anti join, and the two parts are unioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.schemas import SCHEMAS

SPEND_COLUMNS = tuple(SCHEMAS["marketing_spend"].fieldNames())
KEY = ("campaign_id", "spend_date")
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"
MAX_TEXT = (("campaign_id", 20), ("campaign_name", 150), ("channel", 50))
REQUIRED_FIELDS = ("campaign_id", "campaign_name", "channel", "spend_date", "amount_ngn")


def _strip(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, newlines)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _integer_digits(text: Column) -> Column:
    integer_part = F.regexp_replace(F.regexp_extract(text, r"^[+-]?(\d+)", 1), r"^0+", "")
    return F.length(integer_part)


def _whole_number(text: Column) -> Column:
    return F.when(text == "", F.lit(None).cast("int")).otherwise(_strip(text).try_cast("int"))


def _bad_count(text: Column) -> Column:
    """A non-empty count that is not a whole number within int range."""
    stripped = _strip(text)
    return (text.isNotNull() & (text != "")
            & (~stripped.rlike(INTEGER_PATTERN) | stripped.try_cast("int").isNull()))


def reject_reason() -> Column:
    """The first rule a spend record fails, or NULL for a valid record."""
    amount = _strip(F.col("amount_ngn"))
    rounded = F.round(amount.try_cast("decimal(38,18)"), 2)
    chain = None
    for field in REQUIRED_FIELDS:
        cond, reason = F.col(field).isNull(), f"{field} is missing"
        chain = F.when(cond, reason) if chain is None else chain.when(cond, reason)
    for field, limit in MAX_TEXT:
        chain = chain.when(F.char_length(field) > limit, f"{field} is longer than {limit} characters")
    date_text = F.col("spend_date")
    chain = (chain
             .when(~date_text.rlike(DATE_PATTERN) | F.try_to_date(date_text, "yyyy-MM-dd").isNull(),
                   "spend_date is not a real yyyy-MM-dd date")
             .when(F.col("amount_ngn") == "", "amount_ngn is empty")
             .when(~amount.rlike(DECIMAL_PATTERN), "amount_ngn is not a plain decimal number")
             .when((_integer_digits(amount) >= 11) | rounded.isNull()
                   | rounded.try_cast("decimal(12,2)").isNull(),
                   "amount_ngn has 11 or more integer digits")
             .when(_bad_count(F.col("clicks")), "clicks is not a whole number")
             .when(_bad_count(F.col("conversions")), "conversions is not a whole number"))
    return chain


def judge(records: DataFrame) -> DataFrame:
    """Records with their reject_reason (NULL when valid)."""
    return records.withColumn("reject_reason", reject_reason())


def coerced(judged: DataFrame, extra: tuple[str, ...] = (), place: tuple[str, ...] = ("payload_id", "row_pos")) -> DataFrame:
    """Typed spend rows of the valid records; ``place`` names the columns that say where a record stood."""
    amount = F.round(_strip(F.col("amount_ngn")).try_cast("decimal(38,18)"), 2).cast("decimal(12,2)")
    return judged.where(F.col("reject_reason").isNull()).select(
        *place, *extra, "campaign_id", "campaign_name", "channel",
        F.to_date("spend_date", "yyyy-MM-dd").alias("spend_date"), amount.alias("amount_ngn"),
        _whole_number(F.col("clicks")).alias("clicks"),
        _whole_number(F.col("conversions")).alias("conversions"))


def quarantined(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reject_reason").isNotNull()).select("payload_id", "row_pos", "reject_reason")


def spend_coerce(records: DataFrame) -> DataFrame:
    return coerced(judge(records))


def spend_quarantine(records: DataFrame) -> DataFrame:
    return quarantined(judge(records))


def batch_order() -> Column:
    """Order in which batch rows apply: received_at, then payload_id, then row position."""
    return F.struct("received_at", "payload_id", "row_pos")


def batch_winners(batch: DataFrame, order: Column | None = None) -> DataFrame:
    """The last batch row of each key, with the order key it won with (``_order``)."""
    order = batch_order() if order is None else order
    values = F.struct("campaign_name", "channel", "amount_ngn", "clicks", "conversions")
    return (batch.groupBy(*KEY)
            .agg(F.max_by(values, order).alias("_v"), F.max(order).alias("_order"))
            .select(*KEY, "_v.*", "_order"))


def upsert(target: DataFrame, batch: DataFrame, now: Column, order: Column | None = None) -> DataFrame:
    """Insert or overwrite rows on (campaign_id, spend_date); the last batch row wins.

    Every non-key field of a winning row replaces the target's, NULLs included, and its
    loaded_at becomes ``now``. Keys absent from the batch keep their row unchanged.
    Applying the same batch twice with the same ``now`` gives the same table. ``order`` says which
    batch row is last, by default that of sheet payloads."""
    winners = batch_winners(batch, order).withColumn("loaded_at", now)
    kept = (target.select(*SPEND_COLUMNS).join(winners.select(*KEY), list(KEY), "left_anti")
            .select(*SPEND_COLUMNS))
    return kept.unionByName(winners.select(*SPEND_COLUMNS))


def revision_history(valid: DataFrame) -> DataFrame:
    """Every version of each campaign day's figures and when it was known.

    ``valid`` holds coerced rows with received_at. Of the rows received at one time the last
    counts; rows that repeat the figures before them continue their version."""
    figures = ["campaign_name", "channel", "amount_ngn", "clicks", "conversions"]
    received = (valid.groupBy(*KEY, "received_at").agg(F.max_by(F.struct(*figures), F.struct("payload_id", "row_pos")).alias("_v")))
    by_time = Window.partitionBy(*KEY).orderBy("received_at")
    starts = (received.withColumn("_old", F.lag("_v").over(by_time))
              .where(F.col("_old").isNull() | ~F.col("_v").eqNullSafe(F.col("_old"))))
    return starts.select(*KEY, F.row_number().over(by_time).cast("int").alias("version"), "_v.*", F.col("received_at").alias("known_from"),
                         F.lead("received_at").over(by_time).alias("known_to"))


def load_audit(judged: DataFrame, target: DataFrame, grids: DataFrame) -> DataFrame:
    """Per payload: rows read, rejected, loaded, new keys and updates.

    A new key is a valid row whose key is neither in the target nor in any earlier valid
    row; the earliest valid row of each key is found with a grouped ``min`` of its order
    key, so no per-key sort is needed."""
    valid = judged.where(F.col("reject_reason").isNull()).select(
        "payload_id", "received_at", "row_pos", "campaign_id",
        F.to_date("spend_date", "yyyy-MM-dd").alias("spend_date"))
    first = (valid.groupBy(*KEY).agg(F.min(batch_order()).alias("_first"))
             .join(target.select(*KEY).distinct(), list(KEY), "left_anti")
             .select(F.col("_first.payload_id").alias("payload_id"))
             .groupBy("payload_id").agg(F.count("*").alias("new_keys")))
    counts = judged.groupBy("payload_id").agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("rows_loaded"))
    zero = F.lit(0).cast("bigint")
    return (grids.select("payload_id", F.col("payload_error").isNull().alias("payload_ok"))
            .join(counts, "payload_id", "left").join(first, "payload_id", "left")
            .select("payload_id", "payload_ok",
                    F.coalesce("rows_read", zero).alias("rows_read"),
                    F.coalesce("rows_rejected", zero).alias("rows_rejected"),
                    F.coalesce("rows_loaded", zero).alias("rows_loaded"),
                    F.coalesce("new_keys", zero).alias("new_keys"),
                    (F.coalesce("rows_loaded", zero) - F.coalesce("new_keys", zero)).alias("updates")))


# ---------------------------------------------------------------- DuckDB statements
# Independent statements of the rules above over the landed payloads, used by the tests.

def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _sql_bad_count(x: str) -> str:
    s = _sql_strip(x)
    return (f"({x} IS NOT NULL AND {x} <> '' AND (NOT regexp_full_match({s}, '[+-]?[0-9]+') "
            f"OR TRY_CAST({s} AS INTEGER) IS NULL))")


def _sql_reason() -> str:
    amount = _sql_strip("amount_ngn")
    rounded = f"round(TRY_CAST({amount} AS DECIMAL(38,18)), 2)"
    digits = f"length(ltrim(regexp_extract({amount}, '^[+-]?([0-9]+)', 1), '0'))"
    parts = [f"WHEN {f} IS NULL THEN '{f} is missing'" for f in REQUIRED_FIELDS]
    parts += [f"WHEN length({f}) > {n} THEN '{f} is longer than {n} characters'" for f, n in MAX_TEXT]
    parts += [
        "WHEN NOT regexp_full_match(spend_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(spend_date AS DATE) IS NULL "
        "THEN 'spend_date is not a real yyyy-MM-dd date'",
        "WHEN amount_ngn = '' THEN 'amount_ngn is empty'",
        f"WHEN NOT regexp_full_match({amount}, '[+-]?[0-9]+([.][0-9]+)?') THEN 'amount_ngn is not a plain decimal number'",
        f"WHEN {digits} >= 11 OR {rounded} IS NULL OR TRY_CAST({rounded} AS DECIMAL(12,2)) IS NULL "
        "THEN 'amount_ngn has 11 or more integer digits'",
        f"WHEN {_sql_bad_count('clicks')} THEN 'clicks is not a whole number'",
        f"WHEN {_sql_bad_count('conversions')} THEN 'conversions is not a whole number'",
    ]
    return "CASE " + " ".join(parts) + " END"


def _sql_count(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} = '' THEN NULL ELSE TRY_CAST({_sql_strip(x)} AS INTEGER) END"


def judged_sql_ctes() -> str:
    from shoplens.sources.sheets import SHEET_RECORDS_CTE_SQL
    amount = f"CAST(round(TRY_CAST({_sql_strip('amount_ngn')} AS DECIMAL(38,18)), 2) AS DECIMAL(12,2))"
    return f"""{SHEET_RECORDS_CTE_SQL},
judged AS (SELECT *, {_sql_reason()} AS reject_reason FROM records),
valid AS (SELECT payload_id, row_pos, received_at, campaign_id, campaign_name, channel,
                 CAST(spend_date AS DATE) AS spend_date, {amount} AS amount_ngn,
                 {_sql_count('clicks')} AS clicks, {_sql_count('conversions')} AS conversions
          FROM judged WHERE reject_reason IS NULL)"""


SPEND_COERCE_SQL = f"""
WITH {judged_sql_ctes()}
SELECT payload_id, row_pos, campaign_id, campaign_name, channel, spend_date, amount_ngn, clicks, conversions
FROM valid
"""

SPEND_QUARANTINE_SQL = f"""
WITH {judged_sql_ctes()}
SELECT payload_id, row_pos, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""

# The spend table after upserting every valid row, stamped with the latest arrival.
SPEND_UPSERT_SQL = f"""
WITH {judged_sql_ctes()},
w AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY campaign_id, spend_date
                                                       ORDER BY received_at DESC, payload_id DESC, row_pos DESC) = 1),
now_ AS (SELECT MAX(received_at) AS now FROM sheet_payloads)
SELECT m.* FROM marketing_spend m
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.campaign_id = m.campaign_id AND w.spend_date = m.spend_date)
UNION ALL
SELECT w.campaign_id, w.campaign_name, w.channel, w.spend_date, w.amount_ngn, w.clicks, w.conversions, now_.now
FROM w, now_
"""

# DuckDB statement of the per-payload load audit, used by the tests.
SPEND_LOAD_AUDIT_SQL = f"""
WITH {judged_sql_ctes()},
first_rows AS (SELECT campaign_id, spend_date, arg_min(payload_id, (received_at, payload_id, row_pos)) AS pid
               FROM valid GROUP BY campaign_id, spend_date),
new_keys AS (SELECT pid AS payload_id, COUNT(*) AS n FROM first_rows f
             WHERE NOT EXISTS (SELECT 1 FROM marketing_spend m
                               WHERE m.campaign_id = f.campaign_id AND m.spend_date = f.spend_date)
             GROUP BY pid),
counts AS (SELECT payload_id, COUNT(*) AS rows_read,
                  COUNT(*) FILTER (WHERE reject_reason IS NOT NULL) AS rows_rejected,
                  COUNT(*) FILTER (WHERE reject_reason IS NULL) AS rows_loaded
           FROM judged GROUP BY payload_id)
SELECT p.payload_id, (p.v IS NOT NULL AND len(p.v) > 0) AS payload_ok,
       CAST(COALESCE(c.rows_read, 0) AS BIGINT) AS rows_read,
       CAST(COALESCE(c.rows_rejected, 0) AS BIGINT) AS rows_rejected,
       CAST(COALESCE(c.rows_loaded, 0) AS BIGINT) AS rows_loaded,
       CAST(COALESCE(n.n, 0) AS BIGINT) AS new_keys,
       CAST(COALESCE(c.rows_loaded, 0) - COALESCE(n.n, 0) AS BIGINT) AS updates
FROM p LEFT JOIN counts c ON p.payload_id = c.payload_id LEFT JOIN new_keys n ON p.payload_id = n.payload_id
"""

# DuckDB statement of the versions of each campaign day's figures, used by the tests.
SPEND_REVISION_HISTORY_SQL = f"""
WITH {judged_sql_ctes()},
r AS (SELECT *, row(campaign_name, channel, amount_ngn, clicks, conversions) AS v FROM valid
      QUALIFY row_number() OVER (PARTITION BY campaign_id, spend_date, received_at ORDER BY payload_id DESC, row_pos DESC) = 1),
c AS (SELECT * FROM r WINDOW w AS (PARTITION BY campaign_id, spend_date ORDER BY received_at)
      QUALIFY lag(payload_id) OVER w IS NULL OR v IS DISTINCT FROM lag(v) OVER w)
SELECT campaign_id, spend_date, CAST(row_number() OVER w AS INTEGER) AS version, campaign_name, channel, amount_ngn, clicks, conversions,
       received_at AS known_from, lead(received_at) OVER w AS known_to
FROM c WINDOW w AS (PARTITION BY campaign_id, spend_date ORDER BY received_at)
"""
