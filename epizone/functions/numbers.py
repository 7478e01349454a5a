"""Safe arithmetic that handles non-finite values, division by zero and floating-point rounding errors."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, try_mod, when


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above every other number."""
    return when(F.abs(number) <= sys.float_info.max, number)


def whole_count(number: Column) -> Column:
    """Truncate toward zero to a bigint, returning 0 if the value is missing or overflows 64 bits."""
    in_range = (number >= -(2.0**63)) & (number < 2.0**63)
    return when(in_range, number.try_cast("bigint")).otherwise(0)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rate_per_100k(count: Column, population: Column) -> Column:
    """Return cases per 100,000 people, or null if the population is 0."""
    return finite_or_null(try_divide(count, population) * 100_000)


def rounded_percent(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` rounded to one decimal place, or null if ``total`` is 0.

    Uses integer arithmetic because floating-point division cannot guarantee half-up rounding.
    """
    count = count.cast("decimal(19,0)")
    total = total.cast("decimal(19,0)")
    dividend = count * 2000 + total
    divisor = total * 2
    tenths = try_divide(dividend - try_mod(dividend, divisor), divisor).cast(
        "decimal(23,0)"
    )
    return (tenths / 10).cast("decimal(23,1)")
