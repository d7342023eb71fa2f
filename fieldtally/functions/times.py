"""UTC calendar periods and elapsed time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    struct,
    timestamp_seconds,
    to_csv,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from fieldtally.functions.numbers import integer_divide

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def month_start(time: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(time), "month")


def quarter_start(day: Column | str) -> Column:
    return trunc(day, "quarter")


def half_year_start(day: Column | str) -> Column:
    """Return the first day of a date's half-year: 1 January or 1 July."""
    return make_date(year(day), when(month(day) > 6, 7).otherwise(1), lit(1))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count whole 24-hour periods, truncating toward zero: 23:00 to 01:00 the next day is 0."""
    return integer_divide(elapsed_micros(start, end), lit(MICROS_PER_DAY))


def fractional_days(start: Column | str, end: Column | str) -> Column:
    return elapsed_micros(start, end) / MICROS_PER_DAY


def fractional_hours(start: Column | str, end: Column | str) -> Column:
    return elapsed_micros(start, end) / MICROS_PER_HOUR


def format_utc(time: Column, pattern: str) -> Column:
    """Format a timestamp in UTC. Unlike ``date_format``, ``to_csv`` accepts a time zone, but it fails on nulls."""
    return when(
        time.isNotNull(),
        to_csv(struct(time), {"timestampFormat": pattern, "timeZone": "UTC"}),
    )
