"""Local calendar columns computed from UTC instants.

Dates and hours are derived arithmetically from epoch milliseconds after a
zone shift, so the result never depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import re
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoppulse.settings import LOCAL_TZ

_DAY_MS = 86_400_000
_HOUR_MS = 3_600_000
_DAY_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(_col(ts))


def local_millis(ts, tz: str = LOCAL_TZ) -> Column:
    """Milliseconds since the local epoch: the instant with the zone offset added."""
    return F.unix_millis(F.from_utc_timestamp(_col(ts), tz))


def local_day(ts, tz: str = LOCAL_TZ) -> Column:
    """Local calendar day as a DATE (an int inside Spark, cheap to group and compare)."""
    return F.date_from_unix_date(F.floor(local_millis(ts, tz) / _DAY_MS).cast("int"))


def local_date(ts, tz: str = LOCAL_TZ) -> Column:
    """Local calendar day as 'yyyy-MM-dd'."""
    return local_day(ts, tz).cast("string")


def local_hour(ts, tz: str = LOCAL_TZ) -> Column:
    """Local hour of day as two digits '00'..'23'."""
    hour = F.floor(F.pmod(local_millis(ts, tz), F.lit(_DAY_MS)) / _HOUR_MS)
    return F.lpad(hour.cast("string"), 2, "0")


def parse_day(day: str | None) -> dt.date | None:
    """Strict 'yyyy-MM-dd' parse of a report parameter; None when invalid."""
    if day is None or not _DAY_RE.match(day):
        return None
    try:
        return dt.date.fromisoformat(day)
    except ValueError:
        return None


def _tzinfo(tz: str) -> dt.tzinfo:
    m = re.fullmatch(r"(?:UTC|GMT)?([+-])(\d{1,2}):?(\d{2})?", tz)
    if m:
        sign = 1 if m.group(1) == "+" else -1
        return dt.timezone(sign * dt.timedelta(hours=int(m.group(2)), minutes=int(m.group(3) or 0)))
    if tz in ("UTC", "Z", "GMT"):
        return dt.timezone.utc
    return zoneinfo.ZoneInfo(tz)


def day_bounds_utc(day: dt.date, tz: str = LOCAL_TZ, days: int = 1) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants [start, end) covering ``days`` local days from ``day``.

    Used as plain range predicates on timestamp columns so that Parquet
    row-group statistics and partition filters can skip data.
    """
    zone = _tzinfo(tz)
    start = dt.datetime.combine(day, dt.time(), zone)
    end = dt.datetime.combine(day + dt.timedelta(days=days), dt.time(), zone)
    return start.astimezone(dt.timezone.utc), end.astimezone(dt.timezone.utc)


def local_instant(text: str, tz: str = LOCAL_TZ) -> dt.datetime:
    """A local wall-clock time 'yyyy-MM-dd[ HH:mm[:ss]]' as a UTC datetime."""
    value = dt.datetime.fromisoformat(text)
    return value.replace(tzinfo=_tzinfo(tz)).astimezone(dt.timezone.utc)


def previous_day(day) -> Column:
    """The 'yyyy-MM-dd' text one calendar day before, null for an invalid date."""
    c = _col(day)
    parsed = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    return F.date_sub(parsed, 1).cast("string")


def business_date(now=None, tz: str = LOCAL_TZ) -> Column:
    """Today's local date as 'yyyy-MM-dd'; ``now`` defaults to the query's start time."""
    return local_date(F.current_timestamp() if now is None else _col(now), tz)


def hour_of_millis(ms, tz: str = LOCAL_TZ) -> Column:
    """Local hour 'HH' of an epoch-milliseconds column."""
    return local_hour(F.timestamp_millis(_col(ms)), tz)



def day_end_local_millis(day) -> Column:
    """Local-epoch milliseconds of the midnight that ends a 'yyyy-MM-dd' day.

    Comparable with ``local_millis`` of an instant in the same zone.
    """
    return (F.unix_date(F.to_date(_col(day))).cast("long") + 1) * _DAY_MS
