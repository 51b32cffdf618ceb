"""Data quality rules and their built-in tests.

A test takes a column and returns a predicate that is true for *failing* values. Any function with
this signature can be used, and it may reference other columns::

    Rule("X01", "SHIPPED_EARLY", CONSISTENCY, "shipped_on", lambda day: day < F.col("ordered_on"))

A predicate that evaluates to null counts as a pass, so missing, malformed and out-of-range
values each fail only their own rule.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, lit

from rowproof.functions.parsing import matches, parse_date, parse_number

COMPLETENESS = "Completeness"
VALIDITY = "Validity"
UNIQUENESS = "Uniqueness"
ACCURACY = "Accuracy"
CONSISTENCY = "Consistency"

STANDARD_SUITE = "standard"
TRIAL_SUITE = "trial"

Test = Callable[[Column], Column]


@dataclass(frozen=True)
class Unique:
    """Reject duplicates of a value seen earlier in the batch, whether or not the earlier row is valid.

    Nulls and values that do not match the optional ``pattern`` always pass. ``within`` lists the other
    columns of a composite key.
    """

    pattern: str | None = None
    within: tuple[str, ...] = ()

    def applies_to(self, value: Column) -> Column:
        return (
            value.isNotNull() if self.pattern is None else matches(value, self.pattern)
        )


@dataclass(frozen=True)
class Rule:
    """A named data quality test on a single column."""

    rule_id: str
    name: str
    dimension: str
    field: str
    test: Test | Unique
    suite: str = STANDARD_SUITE

    @property
    def flag(self) -> str:
        """The name of the column holding this rule's per-row failure flag or aggregated failure count."""
        return re.sub(r"\W", "_", f"{self.rule_id}_{self.name}").lower()

    @property
    def sole_flag(self) -> str:
        """The name of the column counting rows that fail only this rule. The space avoids collisions with any ``flag``."""
        return f"{self.flag} alone"

    @property
    def compares_rows(self) -> bool:
        """Whether evaluating a row depends on other rows in the batch."""
        return isinstance(self.test, Unique)

    def fails(self) -> Column:
        """Return the non-nullable failure predicate of a row-level rule."""
        return coalesce(self.test(col(self.field)), lit(False))


def not_null() -> Test:
    """Reject nulls. Blank strings pass."""
    return lambda value: value.isNull()


def pattern(regex: str) -> Test:
    """Reject non-null strings that do not fully match ``regex``."""
    return lambda text: text.isNotNull() & ~matches(text, regex)


def has_length(expected_length: int) -> Test:
    """Reject non-null strings whose length differs from ``expected_length``."""
    return lambda text: length(text) != expected_length


def one_of(allowed: Iterable[object], *, allow_null: bool = False) -> Test:
    """Reject values with no exact match in ``allowed``, including nulls unless ``allow_null`` is set."""
    allowed = list(allowed)
    return lambda value: ~coalesce(value.isin(allowed), lit(allow_null))


def valid_date() -> Test:
    """Reject non-null strings that are not valid year-month-day dates."""
    return lambda text: parse_date(text).isNull() & text.isNotNull()


def not_after(last_day: date) -> Test:
    """Reject strings that parse to a date after ``last_day``."""
    return lambda text: parse_date(text) > lit(last_day.isoformat()).cast("date")


def not_before(first_day: date) -> Test:
    """Reject strings that parse to a date before ``first_day``."""
    return lambda text: parse_date(text) < lit(first_day.isoformat()).cast("date")


def numeric() -> Test:
    """Reject non-null strings that are not finite decimal numbers."""
    return lambda text: parse_number(text).isNull() & text.isNotNull()


def above(limit: float) -> Test:
    """Reject strings that parse to a number less than or equal to ``limit``."""
    return lambda text: parse_number(text) <= limit


def at_most(limit: float) -> Test:
    """Reject strings that parse to a number greater than ``limit``."""
    return lambda text: parse_number(text) > limit
