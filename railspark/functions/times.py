"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railspark.session import LOCAL_TZ

# ISO 8601 date-time with seconds, an optional fraction (kept to the microsecond)
# and a Z or +hh:mm offset, e.g. 2024-03-15T06:24:00.000Z.
ISO_INSTANT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"

# Service days and file-name dates.
DAY_PATTERN = "yyyy-MM-dd"


def iso_instant(text: Column) -> Column:
    """Parse feed time text to a UTC instant; anything else becomes NULL.

    The shape is checked with a regular expression and the value converted
    with Spark's own ISO 8601 cast, which is much cheaper than a pattern
    formatter; out-of-range fields (hour 25, 30 February) still give NULL.
    """
    return F.when(text.rlike(ISO_INSTANT_REGEX), text.try_cast("timestamp"))


def is_observed(actual_text: Column) -> Column:
    """A stop is observed when its actual time holds a valid instant."""
    return iso_instant(actual_text).isNotNull()


def strict_day(text: Column, what: str = "departureDate") -> Column:
    """Parse yyyy-MM-dd text to a date; NULL stays NULL, bad text fails the job."""
    parsed = F.try_to_date(text, DAY_PATTERN)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), text)),
    ).otherwise(parsed)


def lenient_day(text: Column) -> Column:
    """Parse yyyy-MM-dd text to a date, NULL when it is not a calendar date."""
    return F.try_to_date(text, DAY_PATTERN)


def local_time(instant: Column, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant (session zone must be UTC)."""
    return F.from_utc_timestamp(instant, tz)


def local_hhmm(instant: Column, tz: str = LOCAL_TZ) -> Column:
    """HH:mm clock text in ``tz``; NULL for a NULL instant."""
    return F.date_format(local_time(instant, tz), "HH:mm")


def local_day(instant: Column, tz: str = LOCAL_TZ) -> Column:
    """The calendar day in ``tz`` of a UTC instant."""
    return F.to_date(local_time(instant, tz))


def iso_weekday(day: Column) -> Column:
    """ISO weekday, Monday 1 .. Sunday 7."""
    return F.weekday(day) + 1


def english_day_name(day: Column) -> Column:
    """Full English day name, Monday .. Sunday."""
    return F.date_format(day, "EEEE")
