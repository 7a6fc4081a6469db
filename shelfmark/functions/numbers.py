"""Numeric and date expressions that are independent of the session configuration."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    conv,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    size,
    try_divide,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 when the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def power_of_two_floor(number: Column) -> Column:
    """Round a positive integer down to the nearest power of two. Return 0 for 0."""
    leading_bit = regexp_replace(F.bin(number), "(?<=.)1", "0")
    return conv(leading_bit, 2, 10).cast("int")


def mean_absolute(values: Column | str) -> Column:
    """Return the mean absolute value of an array's non-null elements, or null if it has none."""
    non_null = array_compact(values)
    total = aggregate(non_null, lit(0.0), lambda acc, x: acc + F.abs(x))
    return try_divide(total, size(non_null))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
