"""Exact money arithmetic: totals must not depend on the order in which rows are added."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, raise_error, when

from rowproof.functions.parsing import finite_or_null, parse_number

MONEY_TYPE = "decimal(28,6)"
CENTS_TYPE = "decimal(38,2)"


def text_to_money(text: Column) -> Column:
    """Parse a raw amount into a decimal for summing. Unparseable text becomes 0 and null stays null."""
    return when(text.isNotNull(), _cast_to_money(parse_number(text)))


def number_to_money(number: Column) -> Column:
    """Cast a numeric amount to a decimal for summing. Non-finite values become 0 and null stays null."""
    return when(number.isNotNull(), _cast_to_money(finite_or_null(number)))


def to_cents(total: Column) -> Column:
    """Round the total to two decimal places, with ties rounded away from zero."""
    return F.round(total, 2).cast(CENTS_TYPE)


def _cast_to_money(number: Column) -> Column:
    """Cast to six decimal places, treating null as 0. Overflow fails the job rather than corrupting a total."""
    overflow_error = raise_error(
        lit("An amount of 1e22 or more in size cannot be totalled exactly")
    )
    return coalesce(coalesce(number, lit(0.0)).try_cast(MONEY_TYPE), overflow_error)
