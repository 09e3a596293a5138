"""Calendar arithmetic on dates and timezone-naive timestamps.

Source timestamps have no time zone. Spark's ``date_trunc`` and ``timestampdiff`` would convert
them through the session time zone and shift those in a daylight-saving gap, so neither is used.
"""

from __future__ import annotations

import math
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    floor,
    greatest,
    hour,
    least,
    lit,
    make_dt_interval,
    month,
    to_date,
    trunc,
    weekday,
    year,
)

from greenlane.functions.logic import as_column

MONDAY = 0
FRIDAY = 4

# Timestamps outside this range are clamped to the first or last time bucket. This does not affect
# results, and bounds the number of buckets even if the data contains sentinel dates.
TIME_BUCKET_RANGE = (date(2000, 1, 1), date(2050, 1, 1))


def wall_clock(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week."""
    return trunc(to_date(timestamp), "week")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def month_number(day: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(day) * 12 + month(day)


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries from ``start`` to ``end``, ignoring the day of the month."""
    return month_number(end) - month_number(start)


def days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return datediff(end, start) + 1


def seconds_interval(seconds: float) -> Column:
    """Convert seconds to a day-time interval that can be added to a timestamp."""
    return make_dt_interval(secs=lit(seconds))


def interval_since_midnight(value: time) -> Column:
    """Return the interval from midnight to the given time of day."""
    return seconds_interval(
        value.hour * 3600 + value.minute * 60 + value.second + value.microsecond / 1e6
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def as_hours(seconds: Column) -> Column:
    """Convert seconds to fractional hours."""
    return seconds.cast("double") / 3600


def is_working_day(day: Column | str) -> Column:
    """Check whether the date falls on Monday to Friday. Holidays are not excluded."""
    return weekday(day) <= FRIDAY


def time_bucket(timestamp: Column | str, bucket_width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket. The timestamp must not be null."""
    start, end = map(wall_clock, TIME_BUCKET_RANGE)
    elapsed = seconds_between(start, least(greatest(timestamp, start), end))
    return floor(elapsed / math.ceil(bucket_width.total_seconds())).cast("int")
