"""Local-time expressions that do not depend on the session time zone.

Instants are stored as ``TIMESTAMP`` (UTC internally). ``from_utc_timestamp`` shifts
the internal value to the business wall clock; reading the shifted value through
``unix_micros`` gives the local date, hour and weekday without ever consulting
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelane.settings import BUSINESS_TZ

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000

# ISO-8601 with a 'T' or a space, optional seconds and fraction, and a required UTC offset.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([+-]\d{2}:?\d{2}|Z)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _local_micros(ts: Column | str, tz: str) -> Column:
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_date(ts: Column | str, tz: str = BUSINESS_TZ) -> Column:
    """Calendar date of an instant on the wall clock of ``tz``."""
    return F.date_from_unix_date(F.floor(_local_micros(ts, tz) / _MICROS_PER_DAY).cast("int"))


def local_hour(ts: Column | str, tz: str = BUSINESS_TZ) -> Column:
    """Hour 0-23 of an instant on the wall clock of ``tz``."""
    return F.floor(F.pmod(_local_micros(ts, tz), F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("int")


def local_minute(ts: Column | str, tz: str = BUSINESS_TZ) -> Column:
    """Minute 0-59 of an instant on the wall clock of ``tz``."""
    return F.floor(F.pmod(_local_micros(ts, tz), F.lit(_MICROS_PER_HOUR)) / _MICROS_PER_MINUTE).cast("int")


def local_weekday(ts: Column | str, tz: str = BUSINESS_TZ) -> Column:
    """Local weekday with Monday 0 and Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(F.unix_date(local_date(ts, tz)) + 3, F.lit(7)).cast("int")


def whole_seconds(ts: Column | str) -> Column:
    """Epoch seconds with fractions dropped, for comparisons in whole seconds."""
    return F.unix_seconds(_col(ts))


def parse_local_instant(text: Column | str) -> Column:
    """Parse local ISO text with a UTC offset to the instant it names; NULL when unparsable."""
    t = F.trim(_col(text))
    return F.when(t.rlike(ISO_WITH_OFFSET), F.try_to_timestamp(t))


def lead_days(start: Column | str, booked: Column | str) -> Column:
    """Whole 24-hour periods from booking to start; 0 when negative or unknown."""
    secs = F.unix_seconds(_col(start)) - F.unix_seconds(_col(booked))
    return F.coalesce(F.greatest(F.floor(secs / 86400), F.lit(0)), F.lit(0)).cast("int")


def day_bounds(day: dt.date, tz: str = BUSINESS_TZ) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants ``[start, end)`` of a local calendar day, for scan-level range filters."""
    zone = ZoneInfo(tz)
    lo = dt.datetime.combine(day, dt.time(0), tzinfo=zone).astimezone(dt.timezone.utc)
    hi = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), tzinfo=zone).astimezone(dt.timezone.utc)
    return lo, hi


def range_bounds(first: dt.date, last: dt.date, tz: str = BUSINESS_TZ) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants covering the local days ``first`` through ``last`` inclusive."""
    return day_bounds(first, tz)[0], day_bounds(last, tz)[1]
