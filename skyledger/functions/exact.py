"""Exact fixed-point arithmetic.

Published temperatures have two decimals, rounded half away from zero. Spark's decimal ``avg`` rounds to six places
first, which can cause double-rounding errors, and floating-point sums depend on partition order. Integer hundredths
avoid both problems, and their partial sums can be merged in any order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, lit, pmod, rint, sqrt, when

READING_TYPE = "decimal(5,2)"
STATISTIC_TYPE = "decimal(9,2)"


def decimal_literal(value: float) -> Column:
    """Return an exact literal, so comparisons with decimal columns stay exact and support predicate pushdown.

    Whole numbers become integer literals, which Spark compares with a decimal column as plain longs.
    """
    return lit(int(value) if value == int(value) else Decimal(str(value)))


def trunc_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round toward negative infinity. The divisor must be positive."""
    return trunc_divide(dividend - pmod(dividend, lit(divisor)), divisor)


def ceil_divide(dividend: Column, divisor: int) -> Column:
    """Divide and round up. The dividend must be non-negative."""
    return trunc_divide(dividend + (divisor - 1), divisor)


def round_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round to the nearest integer, half away from zero. The divisor must be positive."""
    divisor = lit(divisor)
    return trunc_divide(
        dividend * 2 + when(dividend < 0, -divisor).otherwise(divisor), divisor * 2
    )


def to_hundredths(temperature: Column) -> Column:
    """Round a temperature to two decimals and convert it to integer hundredths.

    Rounding uses decimal arithmetic. Scaling uses a double, which is faster and preserves all eight digits.
    """
    return rint(temperature.cast("decimal(8,2)").cast("double") * 100).cast("long")


def sum_hundredths(temperature: Column) -> Column:
    """Sum the rounded temperatures and return the total in integer hundredths.

    Spark sums decimals of up to eight digits as plain longs, so only the total needs converting.
    """
    return (F.sum(temperature.cast("decimal(8,2)")) * 100).cast("long")


def from_hundredths(value: Column, data_type: str = STATISTIC_TYPE) -> Column:
    """Convert integer hundredths to a decimal."""
    return (value * decimal_literal(0.01)).cast(data_type)


def fahrenheit_to_celsius(fahrenheit: Column) -> Column:
    """Convert a decimal temperature from Fahrenheit to Celsius, rounded to the source's three decimals."""
    return (round_divide((fahrenheit - 32) * 5000, 9) * decimal_literal(0.001)).cast(
        "decimal(9,3)"
    )


def mean_from_sum(total_hundredths: Column, count: Column) -> Column:
    """Compute the exact mean from a sum and count, rounded once to two decimals; null if the count is zero."""
    return when(count > 0, from_hundredths(round_divide(total_hundredths, count)))


def rounded_mean(temperature: Column) -> Column:
    """Aggregate the rounded temperatures into their exact mean, rounded once. Nulls are ignored."""
    return mean_from_sum(sum_hundredths(temperature), F.count(temperature))


def stddev_from_moments(total: Column, sum_of_squares: Column, count: Column) -> Column:
    """Compute the exactly rounded sample standard deviation from moments of integer hundredths; null for one value.

    The result rounds to k exactly when four times the variance lies in [(2k-1)^2, (2k+1)^2), so only the integer part
    of that product matters, and it is small enough for a floating-point square root to give the correct result.
    """
    count = count.cast("decimal(18,0)")
    total = total.cast("decimal(18,0)")
    variance_numerator = count * sum_of_squares - total * total
    twice_stddev = floor(
        sqrt(trunc_divide(variance_numerator * 4, count * (count - 1)))
    )
    return when(count > 1, from_hundredths(trunc_divide(twice_stddev + 1, 2)))
