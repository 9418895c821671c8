"""Column expressions for timezone-naive timestamps.

Review timestamps have no time zone. They are stored as `timestamp_ntz` and never converted to a
timezone-aware type here, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# `yyyy-MM-dd`, optionally followed by ` HH:mm:ss`. Year 0000 is rejected as invalid.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse `text` as a timestamp, returning null for an unsupported format or invalid value."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def is_before(time: Column, cutoff: Column) -> Column:
    """Check whether `time` is strictly before `cutoff`; false if either is null."""
    return F.coalesce(time < cutoff, F.lit(False))


def subtract_days(time: Column, days: int) -> Column:
    """Subtract `days` days from `time`, preserving the time of day."""
    return time - F.make_dt_interval(F.lit(days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def calendar_days_between(start: Column, end: Column) -> Column:
    """Count calendar days from `start` to `end`; negative if `end` is on an earlier date."""
    return F.datediff(end.cast("date"), start.cast("date"))


def day_start(time: Column) -> Column:
    """Truncate `time` to the start of the day."""
    return time.cast("date").cast("timestamp_ntz")


def month_end(time: Column) -> Column:
    """Return the last day of the month containing `time`, as a date."""
    return F.last_day(time.cast("date"))


def month_index(time: Column) -> Column:
    """Return a sequential month index in which every January is a multiple of 12."""
    return F.year(time) * 12 + F.month(time) - 1


def month_start(index: Column) -> Column:
    """Convert a `month_index` value to the first day of that month, as a date."""
    return F.make_date(F.floor(index / 12), index % 12 + 1, F.lit(1))


def month_label(time: Column, default: str) -> Column:
    """Format `time` as `yyyy-MM`, or return `default` if it is null."""
    return F.coalesce(
        F.substring(time.cast("date").cast("string"), 1, 7), F.lit(default)
    )


def calendar_years_since(time: Column, anchor: datetime) -> Column:
    """Count calendar years from `time` to `anchor`, including both the first and last year."""
    return F.lit(anchor.year + 1) - F.year(time)
