"""Date and time arithmetic on ``timestamp_ntz``, independent of the session time zone.

``date_trunc``, ``timestamp_diff`` and ``unix_micros`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofweek,
    expr,
    lit,
    trunc,
    unix_date,
    weekday,
    when,
)

from skyledger.functions.exact import trunc_divide
from skyledger.settings import RUN_TIME

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)
_RUN_OFFSET = RUN_TIME.hour * HOUR + RUN_TIME.minute * MINUTE


def timestamp_lit(value: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def interval_lit(microseconds: int) -> Column:
    """Convert a duration in microseconds to an interval literal."""
    return expr(f"INTERVAL {microseconds} MICROSECONDS")


def to_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return trunc_divide(timestamp - timestamp_lit(_EPOCH), interval_lit(1))


def datetime_to_micros(value: datetime) -> int:
    """Convert a naive datetime to epoch microseconds; the scalar equivalent of :func:`to_micros`."""
    return (value - _EPOCH) // timedelta(microseconds=1)


def from_micros(microseconds: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return timestamp_lit(_EPOCH) + interval_lit(1) * microseconds


def epoch_day(timestamp: Column) -> Column:
    """Return whole days since the Unix epoch."""
    return unix_date(timestamp.cast("date"))


def epoch_hour(timestamp: Column) -> Column:
    """Return whole hours since the Unix epoch."""
    return epoch_day(timestamp).cast("long") * 24 + F.hour(timestamp)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of the given :func:`epoch_hour`."""
    return from_micros(hour * HOUR)


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def day_of_week(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (dayofweek(day) - 1).cast("long")


def day_type(day: Column) -> Column:
    """Return ``weekend`` for Saturday and Sunday, otherwise ``weekday``."""
    return when(weekday(day) >= 5, "weekend").otherwise("weekday")


def next_run_time(fetch_date: Column) -> Column:
    """Return the start time of the nightly run scheduled to process ``fetch_date``."""
    return fetch_date.cast("timestamp_ntz") + interval_lit(DAY + _RUN_OFFSET)


def first_run_date_after(created_at: Column) -> Column:
    """Return the date of the first nightly run that starts strictly after ``created_at``."""
    return (created_at + interval_lit(DAY - _RUN_OFFSET)).cast("date")


def to_local_time(timestamp: Column, utc_offset_minutes: Column) -> Column:
    """Convert a UTC timestamp to station local time. A null offset is treated as UTC."""
    return timestamp + interval_lit(MINUTE) * coalesce(utc_offset_minutes, lit(0))
