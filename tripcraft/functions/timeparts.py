"""Calendar and clock parts of wall-clock (time-zone free) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcraft.functions.rounding import round_ratio


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end``.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval that does
    not depend on the session time zone, so a clock change never shifts it.
    """
    return (end - start).cast("long")


def duration_minutes(start: Column, end: Column) -> Column:
    """Trip duration in minutes, rounded to 2 places, halves away from zero."""
    return round_ratio(duration_seconds(start, end), F.lit(60), 2)


def week_of_year(d: Column) -> Column:
    """Week number with weeks starting on Sunday; days before the first Sunday are week 0."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def weekend_flag(day_of_week: Column) -> Column:
    """True on Sunday (1) and Saturday (7); false, never null, otherwise."""
    return F.coalesce(day_of_week.isin(1, 7), F.lit(False))


MICROS_PER_HOUR = 3_600_000_000


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970 to a time-zone free timestamp, as clocks show it."""
    c = F.col(ts) if isinstance(ts, str) else ts
    since = (c - F.expr("timestamp_ntz'1970-01-01 00:00:00'")).cast("decimal(20,6)")
    return (since * 1_000_000).cast("long")


def from_wall_clock_hours(hours: str) -> Column:
    """The time-zone free timestamp so many hours after 1970 began."""
    return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, cast({hours} as int))")
