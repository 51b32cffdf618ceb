"""Load rules from a configuration table with one row per rule, so new rules need no code changes."""

from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, regexp_like, when

from rowproof.errors import RuleError
from rowproof.functions.parsing import parse_date, parse_number
from rowproof.operators import rules
from rowproof.operators.rules import Rule

CATALOG_SCHEMA = (
    "rule_id STRING, rule_name STRING, dimension STRING, field_name STRING, rule_kind STRING, "
    "argument STRING, allowed_values ARRAY<STRING>, suite STRING"
)

# Maps each rule_kind to its test factory and the name of the setting passed to that factory.
RULE_KINDS: dict[str, tuple[Callable, str | None]] = {
    "not_null": (rules.not_null, None),
    "pattern": (rules.pattern, "pattern"),
    "unique": (rules.Unique, "pattern"),
    "valid_date": (rules.valid_date, None),
    "not_after": (rules.not_after, "date"),
    "not_before": (rules.not_before, "date"),
    "numeric": (rules.numeric, None),
    "above": (rules.above, "number"),
    "at_most": (rules.at_most, "number"),
    "one_of": (rules.one_of, "allowed_values"),
}


def read_rules(catalog: DataFrame, target_df: DataFrame) -> list[Rule]:
    """Return the catalog's rules sorted by ID and validated against the schema of ``target_df``.

    Raises ``RuleError`` for an unknown kind, unknown field or invalid argument before any target data is read.
    Arguments use the same parsers and regex engine as the data.
    """
    argument = col("argument")
    takes_pattern = col("rule_kind").isin(
        [kind for kind, (_, setting) in RULE_KINDS.items() if setting == "pattern"]
    )
    parsed_catalog = catalog.withColumns(
        {
            "pattern": argument,
            "compiled": when(takes_pattern, regexp_like(lit(""), argument)),
            "date": parse_date(argument),
            "number": parse_number(argument),
        }
    )
    try:
        entries = sorted(parsed_catalog.collect(), key=lambda entry: entry.rule_id)
    except PySparkException as error:
        if error.getCondition() != "INVALID_PARAMETER_VALUE.PATTERN":
            raise
        raise RuleError(
            f"The catalog has the unusable pattern {error.getMessageParameters()['value']}"
        ) from error
    string_fields = {
        name for name, data_type in target_df.dtypes if data_type == "string"
    }
    return [_build_rule(entry, string_fields) for entry in entries]


def _build_rule(entry: Row, string_fields: set[str]) -> Rule:
    if entry.rule_kind not in RULE_KINDS:
        raise RuleError(
            f"Rule {entry.rule_id} has the unknown kind {entry.rule_kind!r}"
        )
    if entry.field_name not in string_fields:
        raise RuleError(
            f"Rule {entry.rule_id} tests {entry.field_name!r}, which is no text field of the table"
        )
    test_factory, setting = RULE_KINDS[entry.rule_kind]
    if setting and entry[setting] is None:
        raise RuleError(
            f"Rule {entry.rule_id} has no usable {setting}; its argument is {entry.argument!r}"
        )
    test = test_factory(entry[setting]) if setting else test_factory()
    return Rule(
        entry.rule_id,
        entry.rule_name,
        entry.dimension,
        entry.field_name,
        test,
        entry.suite,
    )
