"""Drill-down queries that identify the rows, customers and runs behind a failed reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from rowproof.audit.figures import (
    LoadedTables,
    build_clean_violation_conditions,
    join_summary_with_log_counts,
)
from rowproof.audit.reconciliation import (
    NO_DUPLICATE_IDS,
    compute_source_target_metrics,
)
from rowproof.functions.money import (
    CENTS_TYPE,
    number_to_money,
    text_to_money,
    to_cents,
)
from rowproof.functions.parsing import parse_number
from rowproof.functions.text import changed_fields
from rowproof.operators.skew import join_lookup
from rowproof.operators.tally import union_and_sum
from rowproof.operators.validation import RECORD_COUNTS
from rowproof.orders import ORDER_FIELDS, STANDARD_POLICY, OrderPolicy

RECOUNT_COLUMNS = ("raw_rows", "clean_rows", "failed_rows")


def find_summary_mismatches(
    summary_df: DataFrame, log_df: DataFrame, load_key: tuple[str, ...] = ()
) -> DataFrame:
    """Return rules whose summary and log counts differ, including rules that appear only in the log."""
    summary_count = col("summary_count")
    problem = when(summary_count.isNull(), "NOT_IN_SUMMARY").when(
        summary_count != col("log_count"), "COUNT_DIFFERS"
    )
    return (
        join_summary_with_log_counts(summary_df, log_df, load_key)
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )


def find_clean_violations(
    clean_df: DataFrame,
    load_key: tuple[str, ...] = (),
    policy: OrderPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return one row per clean row and failed check, including every row that shares a duplicate id."""
    key_cols = [*load_key, "order_id"]
    duplicate_ids_df = (
        clean_df.groupBy(*key_cols)
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    violation_conditions = {
        NO_DUPLICATE_IDS.name: col("holders").isNotNull(),
        **build_clean_violation_conditions(policy),
    }
    failed_check = explode(
        array(
            *[when(condition, name) for name, condition in violation_conditions.items()]
        )
    ).alias("check_name")
    violations_df = join_lookup(clean_df, duplicate_ids_df, key_cols).filter(
        greatest(*violation_conditions.values())
    )
    return violations_df.select(failed_check, *load_key, *ORDER_FIELDS).dropna(
        subset="check_name"
    )


def find_untraceable_entries(
    log_df: DataFrame, raw_df: DataFrame, load_key: tuple[str, ...] = ()
) -> DataFrame:
    """Return log entries that have no matching raw row (ORPHAN) or whose values differ from it (ALTERED)."""
    join_keys = [*load_key, "row_num"]
    entry_counts_df = log_df.groupBy(
        *join_keys, "rule_id", struct(*ORDER_FIELDS).alias("quoted")
    ).count()
    raw_values_df = raw_df.select(*join_keys, struct(*ORDER_FIELDS).alias("received"))
    is_orphan = col("received").isNull()
    comparison_df = entry_counts_df.join(raw_values_df, join_keys, "left").withColumns(
        {
            "changed_fields": when(is_orphan, "").otherwise(
                changed_fields(col("received"), col("quoted"), ORDER_FIELDS)
            ),
            "problem": when(is_orphan, "ORPHAN").otherwise("ALTERED"),
        }
    )
    return (
        comparison_df.filter(is_orphan | (col("changed_fields") != ""))
        .groupBy(*join_keys, "rule_id", "changed_fields", "problem")
        .agg(F.sum("count").alias("log_rows"))
    )


def find_row_differences(tables: LoadedTables) -> DataFrame:
    """Return rows whose occurrence counts differ between the unlogged raw rows and the clean table."""
    key_cols = [*tables.load_key, *ORDER_FIELDS]
    source_df = _get_unlogged_rows(tables).withColumn(
        "amount", parse_number(col("amount"))
    )
    count_dfs = [
        source_df.select(*key_cols, lit(1).alias("source_rows")),
        tables.clean.select(*key_cols, lit(1).alias("target_rows")),
    ]
    source_rows = col("source_rows")
    target_rows = col("target_rows")
    problem = (
        when(target_rows == 0, "MISSING")
        .when(source_rows == 0, "UNEXPECTED")
        .otherwise("COUNT_DIFFERS")
    )
    return (
        union_and_sum(count_dfs, key_cols)
        .filter(source_rows != target_rows)
        .withColumn("problem", problem)
    )


def find_customer_differences(tables: LoadedTables) -> DataFrame:
    """Return customers whose row counts or totals differ between source and target, across all loads."""
    amount = col("amount")
    source_df = _get_unlogged_rows(tables).select(
        "customer_id",
        lit(1).alias("source_rows"),
        text_to_money(amount).alias("source_total"),
    )
    target_df = tables.clean.select(
        "customer_id",
        lit(1).alias("target_rows"),
        number_to_money(amount).alias("target_total"),
    )
    total_cols = [
        to_cents(zeroifnull(name)).alias(name)
        for name in ("source_total", "target_total")
    ]
    return (
        union_and_sum([source_df, target_df], ["customer_id"])
        .select("customer_id", "source_rows", "target_rows", *total_cols)
        .withColumn(
            "difference", (col("target_total") - col("source_total")).cast(CENTS_TYPE)
        )
        .filter((col("source_rows") != col("target_rows")) | (col("difference") != 0))
    )


def find_misclassified_rows(
    raw_df: DataFrame,
    log_df: DataFrame,
    load_key: tuple[str, ...] = (),
    policy: OrderPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Count the failure log's false negatives and false positives per load and rule.

    Counts and totals can reconcile even if the loader ran with a rule disabled. That can only be
    detected by revalidating the raw rows.
    """
    key_cols = [*load_key, "row_num", "rule_id"]
    expected_failures_df = (
        policy.validate(raw_df, load_key)
        .failure_log()
        .select(*key_cols, lit(1).alias("due"))
    )
    comparison_df = union_and_sum(
        [expected_failures_df, log_df.select(*key_cols, lit(1).alias("logged"))],
        key_cols,
    )
    counts_df = comparison_df.groupBy(*load_key, "rule_id").agg(
        F.sum("due").alias("failing_rows"),
        count_if(col("logged") == 0).alias("unlogged_rows"),
        count_if(col("due") == 0).alias("unfounded_rows"),
    )
    return counts_df.filter(col("unlogged_rows") + col("unfounded_rows") > 0)


def find_run_history_mismatches(runs_df: DataFrame, tables: LoadedTables) -> DataFrame:
    """Return loads that are missing from the run history or whose recorded counts differ from the actual counts."""
    key_cols = list(tables.load_key)
    recorded_counts_df = runs_df.groupBy(*key_cols, *RECORD_COUNTS).count()
    actual_counts_df = compute_source_target_metrics(tables, key_cols).select(
        *key_cols, *RECOUNT_COLUMNS
    )
    is_mismatch = greatest(
        *[
            col(recorded) != col(actual)
            for recorded, actual in zip(RECORD_COUNTS, RECOUNT_COLUMNS)
        ]
    )
    problem = when(col("run_count") == 0, "NO_RUN").when(
        col("wrong_runs") > 0, "FIGURES_DIFFER"
    )
    return (
        actual_counts_df.join(recorded_counts_df, key_cols, "full")
        .fillna(0, subset=[*RECOUNT_COLUMNS, "count"])
        .groupBy(*key_cols, *RECOUNT_COLUMNS)
        .agg(
            F.sum("count").alias("run_count"),
            F.sum(when(is_mismatch, col("count")).otherwise(0)).alias("wrong_runs"),
        )
        .select(
            *key_cols,
            problem.alias("problem"),
            "run_count",
            "wrong_runs",
            *RECOUNT_COLUMNS
        )
        .dropna(subset="problem")
    )


def _get_unlogged_rows(tables: LoadedTables) -> DataFrame:
    """Return raw rows that are absent from the failure log and therefore expected in the clean table."""
    return tables.raw.join(
        tables.log.select(*tables.source_row).distinct(), tables.source_row, "left_anti"
    )
