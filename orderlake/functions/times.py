"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

Several Spark time functions first convert to the session time zone, so daylight saving time can affect the
result. These expressions use only intervals and are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function("div", time - _epoch(), F.expr("INTERVAL '0.000001' SECOND"))


def time_bucket(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return floor_div(epoch_micros(time), bucket_seconds * MICROS_PER_SECOND)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return _epoch() + time_bucket(time, SECONDS_PER_HOUR) * F.expr("INTERVAL '1' HOUR")


def day_of(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return time.cast("DATE")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounding towards negative infinity."""
    return floor_div(epoch_micros(end) - epoch_micros(start), MICROS_PER_SECOND)


def expiry_micros() -> Column:
    """Return a reported order's expiry time in epoch microseconds, or null if unknown."""
    # Clamp the duration to avoid 64-bit overflow. The limit is already beyond any date Spark can display.
    max_days = 50_000_000
    days = F.col("duration_days").cast("BIGINT")
    clamped_days = (
        F.when(days > max_days, max_days)
        .when(days < -max_days, -max_days)
        .otherwise(days)
    )
    return epoch_micros(F.col("issued_at")) + clamped_days * (
        SECONDS_PER_DAY * MICROS_PER_SECOND
    )


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
