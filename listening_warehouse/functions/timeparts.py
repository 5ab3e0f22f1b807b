"""Event time and calendar parts.

Event times arrive as epoch milliseconds. The warehouse keeps them at whole-second grain as a
zone-less timestamp holding UTC wall-clock time: 1970-01-01 00:00:00 plus ``ts div 1000``
seconds, so milliseconds are cut toward zero. Interval arithmetic on a zone-less timestamp
never consults the session time zone, so every derived part is the same in any zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_MINUTE = 60_000


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def epoch_seconds(ts_col: str = "ts") -> Column:
    """Whole seconds of epoch milliseconds, integer division truncating toward zero."""
    return F.expr(f"{_quoted(ts_col)} div 1000")


def start_time(ts_col: str = "ts") -> Column:
    """Zone-less event second: 1970-01-01 00:00:00 + (ts div 1000) seconds; NULL for NULL."""
    return F.expr(
        f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + ({_quoted(ts_col)} div 1000) * INTERVAL '1' SECOND")


def event_date(ts_col: str = "ts") -> Column:
    """UTC calendar date of the event second."""
    return F.to_date(start_time(ts_col))


def hour(c: Column) -> Column:
    return F.hour(c)


def day(c: Column) -> Column:
    return F.dayofmonth(c)


def iso_week(c: Column) -> Column:
    """ISO-8601 week number (weeks start Monday; 2021-01-03 is week 53)."""
    return F.weekofyear(c)


def iso_week_year(c: Column) -> Column:
    """ISO-8601 week-numbering year, which differs from the calendar year near New Year."""
    return F.extract(F.lit("YEAROFWEEK"), c).cast("int")


def month(c: Column) -> Column:
    return F.month(c)


def year(c: Column) -> Column:
    """Calendar year (not the ISO week-year)."""
    return F.year(c)


def weekday(c: Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(c) - 1


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")


def time_parts(start: Column) -> list[Column]:
    """The six calendar columns of the time dimension, in table order."""
    return [
        hour(start).cast("int").alias("hour"),
        day(start).cast("int").alias("day"),
        iso_week(start).cast("int").alias("week"),
        month(start).cast("int").alias("month"),
        year(start).cast("int").alias("year"),
        weekday(start).cast("int").alias("weekday"),
    ]
