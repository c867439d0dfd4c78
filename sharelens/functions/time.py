"""Time expressions computed from absolute microseconds.

Every calendar value is a UTC value derived from ``unix_micros``, so the
results do not depend on the session time zone and stay inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Full English weekday names, Monday first (day_index 1..7).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# ISO-8601 date-time: T or space separator, optional fraction, optional Z or offset.
ISO_TIMESTAMP_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"
_ZONE_RE = r"(Z|[+-]\d{2}:?\d{2})$"


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0-23."""
    return F.pmod(F.floor(micros(ts) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_day_index(ts: Column) -> Column:
    """UTC weekday as 1 = Monday .. 7 = Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(micros(ts) / MICROS_PER_DAY)
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def weekday_name(day_index: Column) -> Column:
    """Full English name for a 1..7 Monday-first index."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day_index)


def elapsed_micros(start: Column, end: Column) -> Column:
    return micros(end) - micros(start)


def whole_days(start: Column, end: Column) -> Column:
    """Completed 24-hour spans from start to end (floor), not midnights crossed."""
    return F.floor(elapsed_micros(start, end) / MICROS_PER_DAY).cast("long")


def elapsed_hours(start: Column, end: Column) -> Column:
    """Exact elapsed hours as a double."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Exact elapsed minutes as a double."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_MINUTE))


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to a timestamp; zone-less text is UTC; anything else is NULL."""
    zoned = F.when(text.rlike(_ZONE_RE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP_RE), zoned.try_cast("timestamp"))


def month_bounds(year: int, month: int) -> tuple[str, str]:
    """Half-open UTC range [first instant of the month, first instant of the next)."""
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01 00:00:00Z", f"{ny:04d}-{nm:02d}-01 00:00:00Z"


def in_month(ts: Column, year: int, month: int) -> Column:
    """A plain range predicate, so Parquet can push it down."""
    start, stop = month_bounds(year, month)
    return (ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(stop).cast("timestamp"))
