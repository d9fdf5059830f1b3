"""Compact UTC time stamps, and UTC dates and hours independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def compact_utc_time(text: Column) -> Column:
    """Parse ``yyyyMMddHHmmss`` text as a UTC instant.

    NULL unless the text is exactly 14 ASCII digits forming a real time
    (so month 13, day 32, 30 February and hour 24 are NULL). The explicit
    ``+0000`` offset keeps the result independent of the session time zone.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ"))
    return F.when(text.rlike(r"^[0-9]{14}\z"), parsed)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    hours = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))
