"""Date and time arithmetic that is independent of the session time zone and locale.

Timestamps are represented as *epoch hours*: whole hours since 1970-01-01 00:00 UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
SECONDS_PER_HOUR = 3600
MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# English weekday names in report display order.
WEEKDAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Round a timestamp down to its epoch hour."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def ceil_epoch_hour(timestamp: Column | str) -> Column:
    """Return the first epoch hour that starts at or after a timestamp."""
    return to_epoch_hour(F.timestamp_micros(F.unix_micros(timestamp) - 1)) + 1


def to_local_epoch_hour(timestamp: Column | str, time_zone: str) -> Column:
    """Like ``to_epoch_hour``, but using the local time in ``time_zone``."""
    return to_epoch_hour(
        timestamp if time_zone == "UTC" else F.from_utc_timestamp(timestamp, time_zone)
    )


def slot_to_epoch_hour() -> Column:
    """Convert a row's ``sample_date`` and ``sample_hour`` to an epoch hour."""
    return F.unix_date("sample_date").cast("bigint") * HOURS_PER_DAY + F.col(
        "sample_hour"
    )


def date_of(hour: Column) -> Column:
    """Return the date of an epoch hour."""
    return F.date_from_unix_date(F.floor(hour / HOURS_PER_DAY).cast("int"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_of(to_epoch_hour(timestamp))


def hour_of_day(hour: Column) -> Column:
    """Return the hour of day (0 to 23) of an epoch hour."""
    return F.pmod(hour, F.lit(HOURS_PER_DAY)).cast("int")


def epoch_hour_to_timestamp(hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(hour * SECONDS_PER_HOUR)


def epoch_hour_to_slot_columns(hour: Column) -> dict[str, Column]:
    """Split an epoch hour into ``sample_date`` and ``sample_hour``, for use with ``withColumns``."""
    return {"sample_date": date_of(hour), "sample_hour": hour_of_day(hour)}


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def weekday_position(date: Column | str) -> Column:
    """Return the ISO day of week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def weekday_number(date: Column | str) -> Column:
    """Return the zero-based day of week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date) - 1


def weekday_name(position: Column) -> Column:
    """Return the English weekday name for a ``weekday_position``."""
    return F.element_at(F.lit(WEEKDAY_NAMES), position)
