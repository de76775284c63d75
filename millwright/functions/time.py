"""Calendar helpers on zone-free timestamps.

Two notions of "days between" coexist in the plant reports and must not be
mixed: *boundaries crossed* (how many midnights, hours or minutes lie between
two wall-clock values, so 23:59 to 00:01 is one day) and *elapsed* time
(floor of the exact duration). Both are computed from the wall-clock fields,
so the result does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot date used by every "as of" rule unless the caller passes another.
AS_OF = dt.date(2026, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of: dt.date | str = AS_OF) -> Column:
    return F.lit(str(as_of)).cast("date")


def as_of_timestamp(as_of: dt.date | str = AS_OF) -> Column:
    """Midnight starting ``as_of`` as a zone-free timestamp."""
    return F.lit(str(as_of)).cast("date").cast("timestamp_ntz")


def day_boundaries(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative if end is earlier)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``."""
    s, e = _col(start), _col(end)
    return (day_boundaries(s, e).cast("long") * 24 + F.hour(e) - F.hour(s)).cast("long")


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``."""
    s, e = _col(start), _col(end)
    minute_of_day_e = F.hour(e) * 60 + F.minute(e)
    minute_of_day_s = F.hour(s) * 60 + F.minute(s)
    return (day_boundaries(s, e).cast("long") * 1440 + minute_of_day_e - minute_of_day_s).cast(
        "long"
    )


def _elapsed_micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))


def elapsed_days_floor(start: Column | str, end: Column | str) -> Column:
    """Floor of the exact elapsed days from ``start`` to ``end``, as int."""
    micros = _elapsed_micros(_col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed hours from ``start`` to ``end`` as a double."""
    return _elapsed_micros(_col(start), _col(end)).cast("double") / 3_600_000_000.0


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed minutes from ``start`` to ``end`` as a double."""
    return _elapsed_micros(_col(start), _col(end)).cast("double") / 60_000_000.0


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(d)), "month")
