"""Injectable clock: the marts read the current date and time, so callers may pin them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_micros(value: dt.datetime | str) -> int:
    """Microseconds since the epoch of a UTC instant (naive values are read as UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - _EPOCH
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value: dt.datetime | str | int) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the session time zone."""
    micros = value if isinstance(value, int) else to_micros(value)
    return F.timestamp_micros(F.lit(micros))


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The report date: the given date, or the current date when none is given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def now_timestamp(now: dt.datetime | str | None) -> Column:
    """The audit time stamp: the given UTC instant, or the current time."""
    if now is None:
        return F.current_timestamp()
    return instant(now)


def utc_day(ts: Column) -> Column:
    """Calendar day of a TIMESTAMP in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
