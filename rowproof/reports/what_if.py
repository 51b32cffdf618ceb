"""Impact analysis for enabling trial rules or repairing formatting errors."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest

from rowproof.functions.ratios import percent
from rowproof.operators.rules import STANDARD_SUITE, TRIAL_SUITE, Rule
from rowproof.operators.validation import (
    failed_rule_ids,
    sum_rule_failures,
    explode_rules,
    validate,
)
from rowproof.orders import ORDER_FIELDS, STANDARD_POLICY, OrderPolicy
from rowproof.repairs import normalize_fields

IMPACT_SCHEMA = (
    "rule_id STRING, rule_name STRING, failed_count BIGINT, newly_failed BIGINT, only_this_rule BIGINT, "
    "quality_pct_after DOUBLE"
)


def evaluate_trial_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each trial rule, count the rows that pass the standard suite but would fail that rule."""
    trial_rules = [rule for rule in rules if rule.suite == TRIAL_SUITE]
    if not trial_rules:
        return df.sparkSession.createDataFrame([], IMPACT_SCHEMA)
    is_valid = (
        sum_rule_failures([rule for rule in rules if rule.suite == STANDARD_SUITE]) == 0
    )
    fails_one_trial = sum_rule_failures(trial_rules) == 1
    impact = explode_rules(
        trial_rules,
        failed_count=lambda rule: count_if(rule.flag),
        newly_failed=lambda rule: count_if(col(rule.flag) & is_valid),
        only_this_rule=lambda rule: count_if(
            col(rule.flag) & is_valid & fails_one_trial
        ),
    )
    counts_df = validate(df, rules).flagged.agg(
        impact, count("*").alias("rows"), count_if(is_valid).alias("kept")
    )
    quality_pct_after = percent(col("kept") - col("newly_failed"), col("rows"))
    return counts_df.withColumn("quality_pct_after", quality_pct_after).drop(
        "dimension", "rows", "kept"
    )


def evaluate_repairs(
    orders_df: DataFrame, policy: OrderPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the repaired rows whose values or failed rules change, with the failed rules before and after.

    Repaired columns are added alongside the originals and validated in the same suite, which avoids
    a join. An unmodified row can also be affected, by becoming a duplicate of a repaired row.
    """
    repaired_cols = {field: f"repaired_{field}" for field in ORDER_FIELDS}
    rules_after = [
        replace(rule, name=f"{rule.name}_REPAIRED", field=repaired_cols[rule.field])
        for rule in policy.rules
    ]
    wide_df = orders_df.withColumns(
        {
            repaired_cols[field]: value
            for field, value in normalize_fields(policy).items()
        }
    )
    is_modified = greatest(
        *[~col(field).eqNullSafe(col(repaired_cols[field])) for field in ORDER_FIELDS]
    )
    validated_df = validate(
        wide_df.withColumn("touched", is_modified), [*policy.rules, *rules_after]
    ).flagged.select(
        "row_num",
        *[col(repaired_cols[field]).alias(field) for field in ORDER_FIELDS],
        failed_rule_ids(policy.rules).alias("rules_before"),
        failed_rule_ids(rules_after).alias("rules_after"),
        "touched",
    )
    return validated_df.filter(
        col("touched") | (col("rules_before") != col("rules_after"))
    ).drop("touched")
