"""Calendar helpers shared by the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or wall-clock timestamp, as a DATE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def utc_wall_time(instant: str) -> Column:
    """Wall-clock time in UTC of a column of instants, whatever the session's time zone."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def hour_number(wall_time: str) -> Column:
    """Hours from the start of 1970 to the clock hour of a column of wall-clock times."""
    return F.datediff(F.to_date(wall_time), F.lit("1970-01-01").cast("date")) * 24 + F.hour(wall_time)


def as_of_date(as_of: str | dt.date | None) -> Column:
    """The reference date of a report: a fixed date when given, else today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)
