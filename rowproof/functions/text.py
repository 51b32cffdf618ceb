"""Helpers for raw text columns."""

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat_ws, length, lit, nullif, translate, when

MAX_SHAPE_LENGTH = 40
# Space, tab, carriage return, line feed and no-break space.
WHITESPACE = " \t\r\n\u00a0"


def shape(text: Column) -> Column:
    """Build a format mask by replacing ASCII uppercase letters, lowercase letters and digits with A, a and 9.

    Text over 40 characters maps to LONG, since free text has no format worth profiling.
    """
    masked = translate(
        text, ascii_uppercase + ascii_lowercase + digits, "A" * 26 + "a" * 26 + "9" * 10
    )
    return when(length(text) > MAX_SHAPE_LENGTH, "LONG").otherwise(masked)


def strip_to_null(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return nullif(btrim(text, lit(WHITESPACE)), lit(""))


def ascii_upper(text: Column) -> Column:
    """Upper-case ASCII letters only; ``upper`` would also turn a dotless i into I."""
    return when(
        text.rlike("[a-z]"), translate(text, ascii_lowercase, ascii_uppercase)
    ).otherwise(text)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def changed_fields(before: Column, after: Column, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    return concat_matching_names(
        {field: ~before[field].eqNullSafe(after[field]) for field in fields}
    )
