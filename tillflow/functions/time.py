"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever ``spark.sql.session.timeZone`` is."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_trunc("week", d).cast("date")
