"""Suggest rules that nearly all previously accepted orders satisfy, and evaluate them on a new batch."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, rint

from rowproof.functions.parsing import finite_or_null
from rowproof.operators import rules as tests
from rowproof.operators.ordered import top_n_per_group, with_running_aggregates
from rowproof.operators.rules import (
    ACCURACY,
    COMPLETENESS,
    TRIAL_SUITE,
    VALIDITY,
    Rule,
    Test,
)
from rowproof.operators.tally import value_counts
from rowproof.operators.validation import RULE_COLUMNS, count_failures, explode_rules
from rowproof.orders import ORDER_FIELDS

TEXT_FIELDS = tuple(field for field in ORDER_FIELDS if field != "amount")
# Minimum percentage of accepted values that must satisfy a rule for it to be suggested.
MIN_SUPPORT_PCT = 99
# Minimum frequency, as a percentage, for a value to be included in the allowed values.
MIN_VALUE_FREQUENCY_PCT = 1
MAX_ALLOWED_VALUES = 10

TRIAL_SCHEMA = (
    "field_name STRING, rule_kind STRING, argument STRING, failed_count BIGINT"
)


@dataclass(frozen=True)
class Suggestion(Rule):
    """An inferred rule. ``name`` is the rule kind and ``argument`` is the inferred parameter as a string."""

    argument: str | None = None


def suggest_rules(accepted: DataFrame) -> list[Suggestion]:
    """Infer rules from a clean table. Only counts and the most frequent values are collected to the driver."""
    counts = accepted.agg(
        F.count("*").alias("rows"),
        F.count(finite_or_null(col("amount"))).alias("finite_amounts"),
        *[F.count(field).alias(field) for field in ORDER_FIELDS],
    ).first()
    required_fields = [
        field
        for field in ORDER_FIELDS
        if _has_min_support(counts[field], counts["rows"])
    ]
    return [
        *[
            _build_suggestion(field, "not_null", COMPLETENESS, tests.not_null())
            for field in required_fields
        ],
        *_suggest_length_rules(accepted, counts.asDict()),
        *_suggest_allowed_values(accepted, counts.asDict()),
        *_suggest_max_amount(accepted, counts["finite_amounts"]),
    ]


def evaluate_suggestions(suggestions: list[Suggestion], orders: DataFrame) -> DataFrame:
    """Count the raw orders that each suggested rule would reject."""
    if not suggestions:
        return orders.sparkSession.createDataFrame([], TRIAL_SCHEMA)
    rule_results = explode_rules(
        suggestions,
        field_name=lambda rule: lit(rule.field),
        rule_kind=lambda rule: lit(rule.name),
        argument=lambda rule: lit(rule.argument).cast("string"),
        failed_count=lambda rule: col(rule.flag),
    )
    return count_failures(orders, suggestions).select(rule_results).drop(*RULE_COLUMNS)


def _suggest_length_rules(
    accepted: DataFrame, non_null_counts: dict[str, int]
) -> list[Suggestion]:
    length_counts = value_counts(
        accepted.select(*[F.length(field).alias(field) for field in TEXT_FIELDS]),
        TEXT_FIELDS,
    )
    modal_lengths = (
        length_counts.dropna()
        .groupBy("field_name")
        .agg(max_by("value", "count"), F.max("count"))
    )
    return [
        _build_suggestion(
            field, "length", VALIDITY, tests.has_length(length), str(length)
        )
        for field, length, count in modal_lengths.collect()
        if _has_min_support(count, non_null_counts[field])
    ]


def _suggest_allowed_values(
    accepted: DataFrame, non_null_counts: dict[str, int]
) -> list[Suggestion]:
    counts = value_counts(accepted, TEXT_FIELDS).dropna()
    top_values = top_n_per_group(
        counts, ["field_name"], [desc("count")], MAX_ALLOWED_VALUES + 1
    ).collect()
    suggestions = []
    for field in TEXT_FIELDS:
        frequent_values = {
            row["value"]: row["count"]
            for row in top_values
            if row["field_name"] == field
            and row["count"] * 100 >= non_null_counts[field] * MIN_VALUE_FREQUENCY_PCT
        }
        if len(frequent_values) <= MAX_ALLOWED_VALUES and _has_min_support(
            sum(frequent_values.values()), non_null_counts[field]
        ):
            test = tests.one_of(frequent_values, allow_null=True)
            suggestions.append(
                _build_suggestion(
                    field, "one_of", VALIDITY, test, ",".join(sorted(frequent_values))
                )
            )
    return suggestions


def _suggest_max_amount(accepted: DataFrame, finite_count: int) -> list[Suggestion]:
    """Suggest a maximum amount. Rounding up preserves order, so it runs first to leave fewer values to rank."""
    if not finite_count:
        return []
    amounts = accepted.select(finite_or_null(col("amount")).alias("amount")).dropna()
    rounded_up = rint("amount") + (rint("amount") < col("amount")).cast("int")
    counts = amounts.groupBy(rounded_up.alias("ceiling")).count()
    cumulative_counts = with_running_aggregates(
        counts, ["ceiling"], sums={"below": col("count")}
    )
    candidate_bounds = cumulative_counts.filter(
        (col("below") + col("count")) * 100 >= finite_count * MIN_SUPPORT_PCT
    )
    upper_bound = candidate_bounds.agg(F.min("ceiling")).first()[0]
    return [
        _build_suggestion(
            "amount",
            "at_most",
            ACCURACY,
            tests.at_most(upper_bound),
            str(math.ceil(upper_bound)),
        )
    ]


def _has_min_support(passing_count: int, total_count: int) -> bool:
    return total_count > 0 and passing_count * 100 >= total_count * MIN_SUPPORT_PCT


def _build_suggestion(
    field: str, kind: str, dimension: str, test: Test, argument: str | None = None
) -> Suggestion:
    return Suggestion(
        f"{field}.{kind}", kind, dimension, field, test, TRIAL_SUITE, argument
    )
