"""Source-to-target reconciliation: nine checks, run across the whole warehouse or per load.

Each check compares two expressions over the per-load metrics. Each metric is aggregated once,
regardless of how many checks use it, and all checks are evaluated together on the small result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    forall,
    inline,
    lit,
    struct,
    zeroifnull,
)

from rowproof.audit import figures
from rowproof.audit.figures import LoadedTables
from rowproof.errors import ChecksFailedError
from rowproof.functions.money import to_cents
from rowproof.functions.ratios import PASS, verdict
from rowproof.operators.tally import union_and_sum

MetricsQuery = Callable[[LoadedTables], DataFrame]


@dataclass(frozen=True)
class Check:
    """A check that passes if two SQL expressions over the ``needs`` metrics are non-null and equal to the cent."""

    name: str
    expected: str
    actual: str
    needs: tuple[MetricsQuery, ...]


def _build_clean_row_check(check_name: str) -> Check:
    return Check(check_name, "0", check_name, (figures.clean_figures,))


SOURCE_TARGET_METRICS = (
    figures.raw_figures,
    figures.clean_figures,
    figures.log_figures,
)

# The nine standard checks. Their names appear in the report's check_name column.
RECORD_COUNT = Check(
    "record_count_reconciliation",
    "raw_rows",
    "clean_rows + failed_rows",
    SOURCE_TARGET_METRICS,
)
AMOUNT_TOTAL = Check(
    "amount_total_reconciliation",
    "raw_total",
    "zeroifnull(clean_total) + zeroifnull(failed_total)",
    SOURCE_TARGET_METRICS,
)
SUMMARY_MATCHES_LOG = Check(
    "failed_by_rule_matches_summary", "0", "wrong_counts", (figures.summary_figures,)
)
NO_DUPLICATE_IDS = Check(
    "no_duplicate_ids_in_clean", "0", "repeated_ids", (figures.repeated_id_figures,)
)
NO_NULLS = _build_clean_row_check("no_nulls_in_clean")
NO_NON_POSITIVE_AMOUNTS = _build_clean_row_check("no_non_positive_amounts_in_clean")
NO_FUTURE_DATES = _build_clean_row_check("no_future_dates_in_clean")
ONLY_VALID_STATUSES = _build_clean_row_check("only_valid_statuses_in_clean")
FAILED_ROWS_EXIST_IN_RAW = Check(
    "failed_rows_exist_in_raw", "0", "orphan_entries", (figures.orphan_figures,)
)

STANDARD_CHECKS = (
    RECORD_COUNT,
    AMOUNT_TOTAL,
    SUMMARY_MATCHES_LOG,
    NO_DUPLICATE_IDS,
    NO_NULLS,
    NO_NON_POSITIVE_AMOUNTS,
    NO_FUTURE_DATES,
    ONLY_VALID_STATUSES,
    FAILED_ROWS_EXIST_IN_RAW,
)


def reconcile(
    tables: LoadedTables, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Reconcile all loads together, returning one row per check with an overall ``all_passed`` flag."""
    return _run_checks(tables, checks, (), "all_passed")


def reconcile_each_load(
    tables: LoadedTables, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Reconcile each load separately, returning one row per load and check with a ``load_passed`` flag."""
    return _run_checks(tables, checks, tables.load_key, "load_passed")


def require_all_passed(report_df: DataFrame) -> None:
    """Raise ``ChecksFailedError`` unless every result in the report (one row per check) is PASS."""
    failed_checks = (
        report_df.filter(~col("result").eqNullSafe(PASS)).select("check_name").collect()
    )
    if failed_checks:
        raise ChecksFailedError(
            f"These checks failed: {', '.join(str(check.check_name) for check in failed_checks)}"
        )


def compute_source_target_metrics(
    tables: LoadedTables, group_cols: Sequence[str]
) -> DataFrame:
    """Combine the raw, clean and log metrics into one row per group."""
    return union_and_sum([query(tables) for query in SOURCE_TARGET_METRICS], group_cols)


def compute_record_counts(tables: LoadedTables) -> DataFrame:
    """Return the counts used by the record count check and their difference, per load."""
    difference = expr(RECORD_COUNT.actual) - expr(RECORD_COUNT.expected)
    return compute_source_target_metrics(tables, tables.load_key).select(
        *tables.load_key,
        col("raw_rows").alias("source_count"),
        col("clean_rows").alias("valid_count"),
        col("log_rows").alias("failed_count"),
        "failed_rows",
        difference.alias("difference"),
        verdict(difference == 0).alias("result"),
    )


def compute_amount_totals(tables: LoadedTables) -> DataFrame:
    """Return the per-load totals used by the amount check, each summed exactly and then rounded to cents."""
    check_result = _build_check_result(AMOUNT_TOTAL)
    return compute_source_target_metrics(tables, tables.load_key).select(
        *tables.load_key,
        check_result["expected"].alias("expected"),
        to_cents(zeroifnull("clean_total")).alias("valid_total"),
        to_cents(zeroifnull("failed_total")).alias("failed_total"),
        check_result["actual"].alias("actual"),
        check_result["result"].alias("result"),
    )


def summarize_tables(tables: LoadedTables) -> DataFrame:
    """Return one row of table counts and totals with no pass/fail result; ``failed_count`` counts log entries."""
    return compute_source_target_metrics(tables, ()).select(
        col("raw_rows").alias("source_count"),
        col("clean_rows").alias("valid_count"),
        col("log_rows").alias("failed_count"),
        to_cents(col("raw_total")).alias("source_total"),
        to_cents(col("clean_total")).alias("valid_total"),
    )


def _run_checks(
    tables: LoadedTables,
    checks: Sequence[Check],
    group_cols: Sequence[str],
    passed_col: str,
) -> DataFrame:
    required_queries = dict.fromkeys(query for check in checks for query in check.needs)
    metrics_df = union_and_sum(
        [query(tables) for query in required_queries], group_cols
    )
    results_df = metrics_df.select(
        *group_cols,
        array(*[_build_check_result(check) for check in checks]).alias("outcomes"),
    )
    all_passed = forall("outcomes", lambda check_result: check_result["result"] == PASS)
    return results_df.withColumn(passed_col, all_passed).select(
        *group_cols, inline("outcomes"), passed_col
    )


def _build_check_result(check: Check) -> Column:
    expected, actual = (
        to_cents(expr(sql_expr)) for sql_expr in (check.expected, check.actual)
    )
    return struct(
        lit(check.name).alias("check_name"),
        expected.alias("expected"),
        actual.alias("actual"),
        verdict(expected == actual).alias("result"),
    )
