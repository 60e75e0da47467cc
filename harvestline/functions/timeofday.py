"""Calendar-day and time-of-day expressions on zone-less timestamps.

Readings carry wall-clock ``timestamp_ntz`` values. A reading belongs to
the calendar date of its time, and its time of day is kept as whole
microseconds since that midnight so that means are exact integers and do
not depend on partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return _col(ts).cast("date")


def day_start(d: Column | str) -> Column:
    """Midnight starting a date, as ``timestamp_ntz``."""
    return _col(d).cast("timestamp_ntz")


def time_of_day_us(ts: Column | str) -> Column:
    """Microseconds between the day's midnight and the timestamp."""
    ts = _col(ts)
    return F.timestamp_diff("MICROSECOND", day_start(day_of(ts)), ts)


def _ntz_literal(value: _dt.date | _dt.datetime | str) -> Column:
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
        if len(text) == 10:
            text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def _as_date(value: _dt.date | str) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def within_days(ts: Column | str, first_day, last_day) -> Column:
    """Whole days: ``first_day 00:00 <= ts < last_day + 1 day``.

    The bounds are literals, so the predicate reaches the Parquet scan.
    """
    ts = _col(ts)
    start = _ntz_literal(_as_date(first_day))
    end = _ntz_literal(_as_date(last_day) + _dt.timedelta(days=1))
    return (ts >= start) & (ts < end)


def within_times(ts: Column | str, start, end) -> Column:
    """Both bounds inclusive."""
    ts = _col(ts)
    return (ts >= _ntz_literal(start)) & (ts <= _ntz_literal(end))


HMS_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def parse_hms_us(text: Column | str) -> Column:
    """``HH:mm:ss`` text to microseconds since midnight; NULL for other text."""
    t = _col(text)
    hh = F.regexp_extract(t, HMS_PATTERN, 1)
    mm = F.regexp_extract(t, HMS_PATTERN, 2)
    ss = F.regexp_extract(t, HMS_PATTERN, 3)
    seconds = hh.cast("long") * 3600 + mm.cast("long") * 60 + ss.cast("long")
    return F.when(t.rlike(HMS_PATTERN), seconds * MICROS_PER_SECOND)


def format_hms(us: Column | str) -> Column:
    """Microseconds since midnight as ``HH:mm:ss`` (fractions truncated)."""
    us = _col(us)
    secs = F.floor(us / F.lit(MICROS_PER_SECOND))
    return F.when(
        us.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(secs / 3600).cast("int"),
            F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
            F.pmod(secs, F.lit(60)).cast("int"),
        ),
    )
