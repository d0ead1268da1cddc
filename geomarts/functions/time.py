"""Time expressions. Event times are UTC wall-clock values (timestamp_ntz).

Keeping them as timestamp_ntz and converting with ``convert_timezone`` makes
every result independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time() -> Column:
    """Event time as the user profile and zone activity read it: datetime, else message_ts."""
    return F.coalesce(F.col("datetime"), F.col("message_ts"))


def message_time() -> Column:
    """Event time as the recommendation job reads it: message_ts, else datetime."""
    return F.coalesce(F.col("message_ts"), F.col("datetime"))


def local_time(utc_ts: Column | str, timezone: Column | str) -> Column:
    """Wall-clock time in a per-row IANA zone, daylight saving included."""
    ts = F.col(utc_ts) if isinstance(utc_ts, str) else utc_ts
    tz = F.col(timezone) if isinstance(timezone, str) else timezone
    return F.convert_timezone(F.lit("UTC"), tz, ts)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def week_start(d: Column | str) -> Column:
    """Monday on or before a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "week")


def stay_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end; a one-day stay lasts 0 days."""
    return F.datediff(F.col(end) if isinstance(end, str) else end,
                      F.col(start) if isinstance(start, str) else start)
