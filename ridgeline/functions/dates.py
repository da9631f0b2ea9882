"""Date and time expressions shared by the reports.

All timestamps are zone-less (``timestamp_ntz``). ``trunc`` works on dates, so
buckets are built from it and cast back, which keeps them zone-less;
``date_trunc`` would turn them into session-zone timestamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def month_start(col: Column | str) -> Column:
    """First day of the month at 00:00."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month").cast("timestamp_ntz")


def week_start(col: Column | str) -> Column:
    """Monday of the week at 00:00."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "week").cast("timestamp_ntz")


def hour_start(col: Column | str) -> Column:
    """The hour at minute 0, computed on the zone-less value itself."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("HOUR", F.hour(c), F.to_date(c).cast("timestamp_ntz"))


def cutoff(as_of: str | dt.date, days: int) -> Column:
    """Midnight of ``as_of - days``: "last N days" means strictly after it."""
    start = as_date(as_of) - dt.timedelta(days=days)
    # A text literal keeps the value zone-less; a Python datetime literal would
    # pass through the session time zone.
    return F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")


def in_last_days(col: Column | str, as_of: str | dt.date, days: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c > cutoff(as_of, days)


def completed_years(start: Column, end: Column) -> Column:
    """Whole calendar years from ``start`` to ``end`` (2022-03-10 .. 2025-03-09 is 2)."""
    return F.timestamp_diff("YEAR", start, end)


_DAY_US = 86_400_000_000


def wall_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, read off its
    calendar fields, so no session time zone (and no daylight-saving gap) enters."""
    c = F.col(col) if isinstance(col, str) else col
    days = F.datediff(F.to_date(c), F.lit(dt.date(1970, 1, 1))).cast("long")
    within = (
        F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    )
    return days * F.lit(_DAY_US) + within


def from_wall_micros(micros: Column) -> Column:
    """Inverse of ``wall_micros``: the zone-less timestamp at that offset."""
    days = F.floor(micros / F.lit(_DAY_US)).cast("int")
    rest = micros - days.cast("long") * F.lit(_DAY_US)
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), days)
    hours = F.floor(rest / F.lit(3_600_000_000)).cast("int")
    minutes = F.floor((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    seconds = ((rest % F.lit(60_000_000)).cast("decimal(16,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hours, minutes, seconds)


def days_between(start: Column, end: Column) -> Column:
    """Exact difference in days as a double (seconds / 86,400)."""
    return (wall_micros(end) - wall_micros(start)) / F.lit(float(_DAY_US))


def whole_days(from_ts: Column, as_of: str | dt.date) -> Column:
    """Whole days from the date of ``from_ts`` to ``as_of``."""
    return F.datediff(F.lit(as_date(as_of)), F.to_date(from_ts))



def ntz_to_instant(col: Column | str) -> Column:
    """A zone-less timestamp as the instant whose UTC wall clock it shows.

    Event-time operators (watermarks, windows) need instants; this mapping is
    independent of the session time zone, so windows stay aligned to the
    wall-clock hours of the data.
    """
    return F.timestamp_micros(wall_micros(col))


def instant_to_ntz(col: Column | str) -> Column:
    """Inverse of ``ntz_to_instant``."""
    c = F.col(col) if isinstance(col, str) else col
    return from_wall_micros(F.unix_micros(c))
