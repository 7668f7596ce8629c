"""Exact integer arithmetic for numbers, durations and timestamps."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

from keyfold.columns import ColumnOrName


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity without converting to double."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), to_microseconds(timedelta(days=1))).cast(
            "int"
        )
    )
