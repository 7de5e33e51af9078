"""Calendar fields in an explicit time zone, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(ts: Column | str, tz: str = "UTC") -> Column:
    """Local wall-clock time of an instant in ``tz``, as ``timestamp_ntz``.

    The session zone only decides how an instant is displayed; converting
    through it explicitly gives the same dates and hours in any session.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz"))


def day_of(ts: Column | str, tz: str = "UTC") -> Column:
    return F.to_date(wall_clock(ts, tz))


def month_of(ts: Column | str, tz: str = "UTC") -> Column:
    """``yyyy-MM`` of an instant in ``tz``."""
    return F.date_format(wall_clock(ts, tz), "yyyy-MM")


def hour_of(ts: Column | str, tz: str = "UTC") -> Column:
    return F.hour(wall_clock(ts, tz))


def weekday_monday0(ts: Column | str, tz: str = "UTC") -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(wall_clock(ts, tz))


def weekday_sunday1(ts: Column | str, tz: str = "UTC") -> Column:
    """Weekday with Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(wall_clock(ts, tz))


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (negative when reversed)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000)).cast("bigint")


def utc_timestamp(text: str) -> Column:
    """A timestamp literal given in ISO form with an explicit zone or UTC."""
    return F.to_timestamp(F.lit(text.replace("Z", "+00:00")))
