"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide integers exactly, avoiding the precision loss of floating-point division."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def time_bucket_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the timestamp's bucket index, counting ``interval``-sized buckets from the epoch."""
    return floor_div(unix_micros(timestamp), to_micros(interval))


def explode_time_buckets(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Explode a time range into one row per overlapping bucket, for use as an equi-join key."""
    return explode(
        sequence(time_bucket_index(start, interval), time_bucket_index(end, interval))
    )


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round the timestamp down to a multiple of ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def bucket_end(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the end of the timestamp's bucket. Buckets are start-exclusive and end-inclusive."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros + pmod(-epoch_micros, lit(to_micros(interval)))
    )


def shift_time(
    timestamp: Column | str, interval: timedelta, periods: Column | int = 1
) -> Column:
    """Shift the timestamp forward by ``periods`` intervals."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(periods).cast("long") * to_micros(interval)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the timestamp's hour of day (0 to 23) in UTC."""
    return pmod(time_bucket_index(timestamp, HOUR), lit(24)).cast("int")


def utc_midnight(date: Column | str) -> Column:
    """Return the UTC start-of-day timestamp for the date."""
    return timestamp_micros(unix_date(date).cast("long") * to_micros(DAY))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` after truncating both to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)
