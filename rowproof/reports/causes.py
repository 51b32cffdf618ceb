"""Root cause analysis reports for failures in a validated batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    to_date,
    trunc,
    when,
    xxhash64,
)

from rowproof.functions.draws import DEFAULT_SEED, RowRandomGenerator
from rowproof.functions.ratios import exact_product
from rowproof.operators.ordered import top_n_per_group, with_running_aggregates
from rowproof.operators.rules import COMPLETENESS
from rowproof.operators.validation import (
    Validation,
    failed_value,
    most_failed_rule_id,
    unpivot_rule_counts,
)
from rowproof.sources.scratch import materialize

# Sentinel rule ID that every row fails; it sorts before all real rule IDs.
ALL_ROWS_KEY = ""


def compute_rule_cooccurrence(validation: Validation) -> DataFrame:
    """Return pairs of rules that fail together; a ``lift`` above 1 means more often than expected by chance.

    Rows are aggregated by flag combination first, so only the counts are exploded into the co-occurrence
    matrix. The diagonal holds each rule's failure count, and the ``ALL_ROWS_KEY`` sentinel gives the total row count.
    """
    combination_counts = validation.flagged.groupBy(*validation.flags).count()
    failed_rule_ids = [when(col(rule.flag), rule.rule_id) for rule in validation.rules]
    exploded_rule_id = explode(
        array_compact(array(lit(ALL_ROWS_KEY), *failed_rule_ids))
    )
    exploded_pairs = combination_counts.withColumn(
        "rule_a", exploded_rule_id
    ).withColumn("rule_b", exploded_rule_id)
    matrix = exploded_pairs.groupBy("rule_a", "rule_b").agg(
        F.sum("count").alias("both_failed")
    )
    marginal_keys = {"a_failed": ["rule_a"], "b_failed": ["rule_b"], "rows": []}
    pairs = matrix.withColumns(
        {
            name: F.max("both_failed").over(Window.partitionBy(*keys))
            for name, keys in marginal_keys.items()
        }
    )
    lift = expr("double(both_failed) * rows / (double(a_failed) * b_failed)")
    is_pair = (col("rule_a") != ALL_ROWS_KEY) & (col("rule_a") < col("rule_b"))
    return pairs.filter(is_pair).withColumn("lift", lift).drop("rows")


def get_top_failed_values(validation: Validation, top_n: int = 10) -> DataFrame:
    """Return each rule's most frequent failed values. Completeness rules only fail on null, so they are excluded."""
    failure_log = validation.failure_log(failed_value(validation.rules)).filter(
        col("dimension") != COMPLETENESS
    )
    value_counts = failure_log.groupBy("rule_id", "bad_value").agg(
        count("*").alias("violations"), F.min(validation.row_id).alias("first_row_num")
    )
    top_values = top_n_per_group(
        value_counts,
        ["rule_id"],
        [desc("violations"), asc_nulls_first("bad_value")],
        top_n,
    )
    return top_values.select(
        "rule_id", "place", "bad_value", "violations", "first_row_num"
    )


def sample_failed_rows(
    validation: Validation,
    columns: Sequence[str],
    sample_size: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a deterministic uniform sample of failed rows for each rule, with the rule's total failure count."""
    failure_log = materialize(
        validation.failure_log(*columns).drop("rule_name", "dimension")
    )
    random_sort_key = xxhash64(
        "rule_id", RowRandomGenerator(seed, validation.row_id).ticket("example")
    )
    sample = top_n_per_group(
        failure_log, ["rule_id"], [random_sort_key], sample_size, "example_no"
    )
    rule_totals = failure_log.groupBy("rule_id").agg(count("*").alias("failed_count"))
    sample_with_totals = sample.join(broadcast(rule_totals), "rule_id")
    return sample_with_totals.select(
        "rule_id", "example_no", "failed_count", validation.row_id, *columns
    )


def find_failure_hotspots(
    validation: Validation, min_failures: int = 5, min_rate_ratio: int = 5
) -> DataFrame:
    """Find (feed, week) groups where a rule's failure rate is at least ``min_rate_ratio`` times its rate elsewhere."""
    weekly_counts = validation.counts(
        "feed", trunc(to_date("sent_at"), "week").alias("week_start")
    )
    cell_counts = unpivot_rule_counts(
        materialize(weekly_counts),
        validation.rules,
        "feed",
        "week_start",
        "total_records",
    )
    cell_counts = cell_counts.withColumnsRenamed(
        {"total_records": "cell_rows", "failed_count": "cell_failed"}
    )
    rule_totals = cell_counts.groupBy("rule_id").agg(
        F.sum("cell_rows").alias("all_rows"), F.sum("cell_failed").alias("all_failed")
    )
    cell_rows = col("cell_rows")
    cell_failed = col("cell_failed")
    rest_rows = col("all_rows") - cell_rows
    rest_failed = col("all_failed") - cell_failed
    return (
        cell_counts.filter(
            col("week_start").isNotNull() & (cell_failed >= min_failures)
        )
        .join(broadcast(rule_totals), "rule_id")
        .filter(
            (rest_rows > 0)
            & (
                exact_product(cell_failed, rest_rows)
                >= exact_product(rest_failed * min_rate_ratio, cell_rows)
            )
        )
        .select(
            "feed",
            "week_start",
            "rule_id",
            "cell_rows",
            "cell_failed",
            (cell_failed / cell_rows).alias("cell_rate"),
            (rest_failed / rest_rows).alias("rest_rate"),
        )
    )


def find_failure_bursts(validation: Validation, min_rows: int = 5) -> DataFrame:
    """Find bursts of consecutive failed rows by grouping on the running count of valid rows (gaps and islands)."""
    row_id = validation.row_id
    flagged = validation.flagged.select(row_id, "violations", *validation.flags)
    with_valid_count = with_running_aggregates(
        flagged, [row_id], sums={"valid_before": (~validation.any_failed).cast("long")}
    )
    bursts = (
        with_valid_count.filter(validation.any_failed)
        .groupBy("valid_before")
        .agg(
            F.min(row_id).alias("first_row_num"),
            F.max(row_id).alias("last_row_num"),
            count("*").alias("row_count"),
            F.sum("violations").alias("violations"),
            *[count_if(flag).alias(flag) for flag in validation.flags],
        )
    )
    long_bursts = bursts.filter(col("row_count") >= min_rows)
    top_rule_id = most_failed_rule_id(validation.rules).alias("top_rule_id")
    return long_bursts.select(
        "first_row_num", "last_row_num", "row_count", "violations", top_rule_id
    )
