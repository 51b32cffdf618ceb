"""Percentages, exact comparisons of fractions and PASS/FAIL results."""

from pyspark.sql import Column
from pyspark.sql.functions import rint, try_divide, when

PASS = "PASS"
FAIL = "FAIL"


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage to one decimal place, using half-even rounding.

    Rounding happens on tenths of a percent, where a tie is exactly representable as a double.
    """
    return rint(try_divide(numerator * 1000.0, denominator)) / 10


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals, since a bigint overflows at about three billion rows each."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def verdict(passed: Column) -> Column:
    """Return PASS if the condition is true, or FAIL if it is false or null."""
    return when(passed, PASS).otherwise(FAIL)
