"""Score a failure log against an answer key of injected defects.

The answer key lists the row whose id was overwritten, whereas a uniqueness rule flags whichever row
of the pair comes later. Row-level comparisons therefore exclude such rules; they are evaluated by
their counts, or by ``classify_duplicate_outcomes``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    count_if,
    explode_outer,
    lit,
    struct,
    try_divide,
    when,
)

from rowproof.faults.injection import DUPLICATE
from rowproof.functions.ratios import verdict
from rowproof.operators.rules import Rule
from rowproof.operators.skew import with_group_aggregates
from rowproof.operators.tally import generate_constant_rows, union_and_sum
from rowproof.operators.validation import Validation, explode_rules
from rowproof.orders import STANDARD_POLICY, OrderPolicy
from rowproof.sources.scratch import materialize


@dataclass(frozen=True)
class Score:
    """Materialized counts comparing a failure log with an answer key, one row per rule name or defect type."""

    tally: DataFrame
    rules: Sequence[Rule]

    @classmethod
    def of(cls, comparison_df: DataFrame, rules: Sequence[Rule]) -> "Score":
        """Build a score by aggregating the output of ``join_answer_key_with_log``."""
        is_expected = col("expected") > 0
        is_found = col("found") > 0
        counts_df = comparison_df.groupBy("defect_type").agg(
            F.sum("expected").alias("expected"),
            F.sum("found").alias("found"),
            count_if(is_expected & is_found).alias("hits"),
            count_if(~is_found).alias("missed"),
            count_if(~is_expected).alias("false_alarms"),
        )
        rules_df = generate_constant_rows(
            comparison_df.sparkSession, explode_rules(rules)
        )
        joined_df = counts_df.join(
            rules_df.select("rule_id", col("rule_name").alias("defect_type")),
            "defect_type",
            "full",
        )
        return cls(materialize(joined_df.fillna(0)), rules)

    def by_rule(self) -> DataFrame:
        """Return each rule's expected and found counts, whether they match, and its row-level error counts."""
        return self.tally.dropna(subset="rule_id").select(
            "rule_id",
            col("defect_type").alias("rule_name"),
            "expected",
            "found",
            verdict(col("expected") == col("found")).alias("result"),
            *[
                when(_is_row_level_defect(self.rules), col(metric)).alias(metric)
                for metric in ("missed", "false_alarms")
            ],
        )

    def overall(self) -> DataFrame:
        """Return one row with total false negatives and false positives, and a pass flag based only on rule counts."""
        is_row_level = _is_row_level_defect(self.rules)
        return self.tally.agg(
            F.sum(when(is_row_level, col("missed")).otherwise(0)).alias("total_missed"),
            F.sum(when(is_row_level, col("false_alarms")).otherwise(0)).alias(
                "total_false_alarms"
            ),
            bool_and(col("rule_id").isNull() | (col("expected") == col("found"))).alias(
                "all_rules_match"
            ),
        )

    def precision_and_recall(self) -> DataFrame:
        """Return precision and recall per rule name or defect type, along with the ``overall`` metrics."""
        true_positives = col("hits")
        metrics_df = self.tally.filter(_is_row_level_defect(self.rules)).select(
            "defect_type",
            "hits",
            "missed",
            "false_alarms",
            try_divide(true_positives, true_positives + col("false_alarms")).alias(
                "precision_rate"
            ),
            try_divide(true_positives, true_positives + col("missed")).alias(
                "recall_rate"
            ),
            self.overall().select(struct("*")).scalar().alias("overall"),
        )
        return metrics_df.select("*", "overall.*").drop("overall")


def find_false_negatives(comparison_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the distinct answer key entries that are missing from the failure log."""
    return comparison_df.filter(
        _is_row_level_defect(rules) & (col("found") == 0)
    ).select("row_num", "defect_type")


def find_false_positives(comparison_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the failure log entries that are not in the answer key."""
    false_positives_df = comparison_df.filter(
        _is_row_level_defect(rules) & (col("expected") == 0)
    )
    return false_positives_df.select("row_num", col("defect_type").alias("rule_name"))


def confusion_matrix(validation: Validation, answer_key_df: DataFrame) -> DataFrame:
    """Count rows by injected defect type and failed rule; null means no injected defect or no failed rule."""
    failed_rules = array_compact(
        array(*[when(col(rule.flag), rule.name) for rule in validation.rules])
    )
    labelled_df = validation.flagged.join(
        answer_key_df.select("row_num", "defect_type").distinct(), "row_num", "left"
    )
    flag_counts_df = labelled_df.groupBy("defect_type", *validation.flags).count()
    exploded_df = flag_counts_df.select(
        "defect_type", explode_outer(failed_rules).alias("rule_name"), "count"
    )
    return exploded_df.groupBy("defect_type", "rule_name").agg(
        F.sum("count").alias("row_count")
    )


def classify_duplicate_outcomes(
    orders_df: DataFrame,
    answer_key_df: DataFrame,
    policy: OrderPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Classify each injected duplicate as FLAGGED, PARTNER_FLAGGED or MISSED (neither row flagged)."""
    row_num = col("row_num")
    first_row_num = col("first")
    valid_ids_df = orders_df.filter(policy.id_is_well_formed()).select(
        "row_num", "order_id"
    )
    duplicates_df = materialize(
        with_group_aggregates(
            valid_ids_df,
            ["order_id"],
            "row_num",
            {"first": F.min(row_num)},
            how="inner",
        )
    )
    paired_df = with_group_aggregates(
        duplicates_df,
        ["order_id"],
        "row_num",
        {"second": F.min(when(row_num > first_row_num, row_num))},
    )
    injected_df = (
        answer_key_df.filter(col("defect_type") == DUPLICATE)
        .select("row_num")
        .distinct()
    )
    outcome = (
        when(row_num > first_row_num, "FLAGGED")
        .when(row_num == first_row_num, "PARTNER_FLAGGED")
        .otherwise("MISSED")
    )
    return injected_df.join(paired_df, "row_num", "left").select(
        "row_num",
        outcome.alias("outcome"),
        when(row_num > first_row_num, row_num)
        .otherwise(col("second"))
        .alias("flagged_row_num"),
    )


def join_answer_key_with_log(
    answer_key_df: DataFrame, failure_log_df: DataFrame
) -> DataFrame:
    """Count answer key entries (``expected``) and failure log entries (``found``) per row and defect type."""
    expected_df = answer_key_df.select(
        "row_num", "defect_type", lit(1).alias("expected")
    )
    found_df = failure_log_df.select(
        "row_num", col("rule_name").alias("defect_type"), lit(1).alias("found")
    )
    return union_and_sum([expected_df, found_df], ["row_num", "defect_type"])


def _is_row_level_defect(rules: Sequence[Rule]) -> Column:
    return ~col("defect_type").isin([rule.name for rule in rules if rule.compares_rows])
