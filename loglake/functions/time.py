"""Zone-less time helpers.

Event times are wall-clock TIMESTAMP_NTZ values.  Hour buckets are built with
``make_timestamp_ntz`` so they never depend on the session time zone
(``date_trunc`` returns a zoned TIMESTAMP and shifts across DST changes).
Arrival stamps (``created_at``) are instants; comparing them with an event hour
reads the hour as UTC.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

FMT = "%Y-%m-%d %H:%M:%S"


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from 'yyyy-MM-dd HH:mm:ss' text."""
    return F.lit(text).cast("timestamp_ntz")


def parse_bound(text: str) -> datetime:
    """Parse an interval bound given as 'yyyy-MM-dd[ HH:mm:ss]'."""
    text = text.strip()
    return datetime.strptime(text, FMT) if len(text) > 10 else datetime.strptime(text, "%Y-%m-%d")


def fmt(ts: datetime) -> str:
    return ts.strftime(FMT)


def is_on_hour(ts: datetime) -> bool:
    return ts.minute == 0 and ts.second == 0 and ts.microsecond == 0


def hours_between(start: str, end: str) -> int:
    """Number of whole hours in [start, end)."""
    delta = parse_bound(end) - parse_bound(start)
    return int(delta.total_seconds() // 3600)


def hour_floor(c: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to its hour, independent of the session zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def hour_instant_utc(c: Column | str) -> Column:
    """The hour of a TIMESTAMP_NTZ read as a UTC instant (TIMESTAMP)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ltz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0), F.lit("UTC")
    )


def date_of(c: Column | str) -> Column:
    """Calendar date of a TIMESTAMP_NTZ."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(c)


def hour_index(c: Column | str, origin: str) -> Column:
    """Whole hours from ``origin`` to the hour of ``c`` (both zone-less)."""
    c = F.col(c) if isinstance(c, str) else c
    origin_ts = ntz(origin)
    days = F.datediff(F.to_date(c), F.to_date(origin_ts))
    return (days * 24 + F.hour(c) - F.hour(origin_ts)).cast("bigint")


def hour_at(origin: str, index: Column) -> Column:
    """The zone-less hour ``index`` hours after ``origin``."""
    return ntz(origin) + F.make_dt_interval(F.lit(0), index.cast("int"), F.lit(0), F.lit(0))


def seconds_of(c: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less time, fractions cut off."""
    c = F.col(c) if isinstance(c, str) else c
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def whole_seconds(interval: Column) -> Column:
    """An interval of days to seconds as a whole number of seconds, rounded down."""
    return F.floor(interval.cast("interval second").cast("decimal(24,6)")).cast("bigint")
