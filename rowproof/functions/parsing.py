"""Parsers that convert raw text to typed values. Invalid input returns null and never raises."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, when

# Year-month-day from year 1, with or without leading zeros in month and day.
DATE_PATTERN = r"(?!0000)[0-9]{4}-(?:0?[1-9]|1[0-2])-(?:0?[1-9]|[12][0-9]|3[01])"
# A decimal number in ASCII digits, with optional sign, exponent and surrounding spaces.
NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the regular expression; false for null."""
    return coalesce(text.rlike(rf"\A(?:{pattern})\z"), lit(False))


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date, or return null if it is malformed or not a valid calendar date."""
    return when(matches(text, DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number to the nearest double, or return null for any other input.

    The pattern rejects values that a plain cast would accept, such as ``1d``, ``0x1p3`` and ``NaN``.
    """
    return finite_or_null(when(matches(text, NUMBER_PATTERN), text.try_cast("double")))


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null.

    Modulo infinity preserves finite numbers and turns infinite ones into NaN. Unlike a ``when``,
    it references its argument only once, so an expensive expression is evaluated only once.
    """
    return nanvl(number % math.inf, lit(None).cast("double"))
