"""Queries that audit and reconcile historical warehouse loads."""

from pyspark.sql import DataFrame, SparkSession

from rowproof.audit import differences
from rowproof.audit import reconciliation as checks
from rowproof.audit.integrity import ForeignKey, audit_foreign_keys
from rowproof.audit.sql_checks import run_sql_checks
from rowproof.queries import shared_sql as sql
from rowproof.queries.tables import read_table, read_warehouse

AUDITED = ("loaded_raw", "loaded_clean", "loaded_failures", "loaded_summary")
LOAD_KEY = ("load_id",)

# Example user-defined checks in Spark SQL.
USER_CHECKS = (
    """
    SELECT 'no_ids_in_two_loads', 0L, count(*), if(count(*) = 0, 'PASS', 'FAIL')
    FROM (SELECT 1 FROM loaded_clean WHERE order_id IS NOT NULL GROUP BY order_id HAVING min(load_id) < max(load_id))
    """,
    """
    SELECT 'clean_ids_exist_in_raw', 0L, zeroifnull(sum(holders)), if(count(*) = 0, 'PASS', 'FAIL')
    FROM (SELECT load_id, order_id, count(*) AS holders FROM loaded_clean WHERE order_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT load_id, order_id, true AS in_raw FROM loaded_raw) USING (load_id, order_id)
    WHERE in_raw IS NULL
    """,
    """
    SELECT 'no_repeated_log_entries', 0L, count(*), if(count(*) = 0, 'PASS', 'FAIL')
    FROM (SELECT 1 FROM loaded_failures GROUP BY load_id, row_num, rule_id HAVING count(*) > 1)
    """,
    """
    SELECT 'every_load_has_a_run', 0L, count(*), if(count(*) = 0, 'PASS', 'FAIL')
    FROM (SELECT DISTINCT load_id FROM loaded_raw) ANTI JOIN (SELECT DISTINCT load_id FROM load_runs) USING (load_id)
    """,
    """
    SELECT 'no_negative_summary_counts', 0L, count(*), if(count(*) = 0, 'PASS', 'FAIL')
    FROM loaded_summary WHERE failed_count < 0
    """,
)

# Each entry is (child table, foreign key, parent table, referenced key).
RELATIONS = (
    ("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("lineitem", "l_partkey", "part", "p_partkey"),
    ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    ("orders", "o_custkey", "customer", "c_custkey"),
    ("customer", "c_nationkey", "nation", "n_nationkey"),
)


def reconciliation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine reconciliation checks across all loads combined, with an overall pass/fail flag."""
    return checks.reconcile(read_warehouse(spark, data_dir, with_summary=True))


RECONCILIATION_SUITE_SQL = sql.suite(*AUDITED)


def reconciliation_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine reconciliation checks per load and flag the loads that pass them all."""
    return checks.reconcile_each_load(
        read_warehouse(spark, data_dir, with_summary=True)
    )


RECONCILIATION_BY_LOAD_SQL = f"""
WITH terms AS {sql.check_terms_sql(*AUDITED)}
SELECT load_id, check_name, {sql.CHECK_OUTCOME}, bool_and(result = 'PASS') OVER (PARTITION BY load_id) AS load_passed
FROM (FROM (SELECT DISTINCT load_id FROM terms), {sql.CHECK_NAMES}) LEFT JOIN terms USING (load_id, check_name)
GROUP BY load_id, check_name"""


def record_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each load's source row count equals its valid plus failed row counts."""
    return checks.compute_record_counts(read_warehouse(spark, data_dir))


RECORD_COUNT_RECONCILIATION_SQL = """
SELECT load_id, coalesce(raw, 0) AS source_count, coalesce(clean, 0) AS valid_count,
    coalesce(entries, 0) AS failed_count, coalesce(logged, 0) AS failed_rows,
    valid_count + failed_rows - source_count AS difference, if(difference = 0, 'PASS', 'FAIL') AS result
FROM (SELECT load_id, count(*) AS raw FROM loaded_raw GROUP BY ALL)
FULL JOIN (SELECT load_id, count(*) AS clean FROM loaded_clean GROUP BY ALL) USING (load_id)
FULL JOIN (SELECT load_id, count(*) AS entries, count(DISTINCT row_num) AS logged FROM loaded_failures GROUP BY ALL)
    USING (load_id)"""


def amount_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each load's source amount total equals its valid plus failed totals, to the cent."""
    return checks.compute_amount_totals(read_warehouse(spark, data_dir))


AMOUNT_TOTAL_RECONCILIATION_SQL = f"""
SELECT load_id, raw::DECIMAL(38, 2) AS expected, coalesce(clean, 0)::DECIMAL(38, 2) AS valid_total,
    coalesce(logged, 0)::DECIMAL(38, 2) AS failed_total,
    (coalesce(clean, 0) + coalesce(logged, 0))::DECIMAL(38, 2) AS actual,
    if(expected = actual, 'PASS', 'FAIL') AS result
FROM (SELECT load_id, sum({sql.TEXT_MONEY}) AS raw FROM loaded_raw GROUP BY ALL)
FULL JOIN (SELECT load_id, sum({sql.NUMBER_MONEY}) AS clean FROM loaded_clean GROUP BY ALL) USING (load_id)
FULL JOIN (
    SELECT load_id, sum(worth) AS logged
    FROM (SELECT load_id, max({sql.TEXT_MONEY}) AS worth FROM loaded_failures GROUP BY load_id, row_num) GROUP BY ALL
) USING (load_id)"""


def _run_single_check(
    spark: SparkSession, data_dir: str, check: checks.Check
) -> DataFrame:
    return checks.reconcile(
        read_warehouse(spark, data_dir, with_summary=True), [check]
    ).drop("all_passed")


def _single_check_sql(name: str) -> str:
    return f"SELECT * EXCLUDE (all_passed) FROM ({RECONCILIATION_SUITE_SQL}) WHERE check_name = '{name}'"


def failed_by_rule_matches_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every failure count in the summary matches the failure log."""
    return _run_single_check(spark, data_dir, checks.SUMMARY_MATCHES_LOG)


def no_duplicate_ids_in_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that order IDs in the clean table are unique within each load."""
    return _run_single_check(spark, data_dir, checks.NO_DUPLICATE_IDS)


def no_nulls_in_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the clean table has no null values."""
    return _run_single_check(spark, data_dir, checks.NO_NULLS)


def no_non_positive_amounts_in_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the clean table has no zero or negative amounts."""
    return _run_single_check(spark, data_dir, checks.NO_NON_POSITIVE_AMOUNTS)


def no_future_dates_in_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no order date in the clean table sorts after the as-of date."""
    return _run_single_check(spark, data_dir, checks.NO_FUTURE_DATES)


def only_valid_statuses_in_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the clean table has no unknown statuses."""
    return _run_single_check(spark, data_dir, checks.ONLY_VALID_STATUSES)


def failed_rows_exist_in_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every failure log entry references an existing raw row."""
    return _run_single_check(spark, data_dir, checks.FAILED_ROWS_EXIST_IN_RAW)


FAILED_BY_RULE_MATCHES_SUMMARY_SQL = _single_check_sql("failed_by_rule_matches_summary")
NO_DUPLICATE_IDS_IN_CLEAN_SQL = _single_check_sql("no_duplicate_ids_in_clean")
NO_NULLS_IN_CLEAN_SQL = _single_check_sql("no_nulls_in_clean")
NO_NON_POSITIVE_AMOUNTS_IN_CLEAN_SQL = _single_check_sql(
    "no_non_positive_amounts_in_clean"
)
NO_FUTURE_DATES_IN_CLEAN_SQL = _single_check_sql("no_future_dates_in_clean")
ONLY_VALID_STATUSES_IN_CLEAN_SQL = _single_check_sql("only_valid_statuses_in_clean")
FAILED_ROWS_EXIST_IN_RAW_SQL = _single_check_sql("failed_rows_exist_in_raw")


def count_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, clean and failure log row counts in a single row."""
    return checks.summarize_tables(read_warehouse(spark, data_dir)).select(
        "source_count", "valid_count", "failed_count"
    )


COUNT_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM loaded_raw) AS source_count, (SELECT count(*) FROM loaded_clean) AS valid_count,
    (SELECT count(*) FROM loaded_failures) AS failed_count"""


def amount_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and clean amount totals in a single row."""
    return checks.summarize_tables(read_warehouse(spark, data_dir)).select(
        "source_total", "valid_total"
    )


AMOUNT_OVERVIEW_SQL = f"""
SELECT (SELECT sum({sql.TEXT_MONEY}) FROM loaded_raw)::DECIMAL(38, 2) AS source_total,
    (SELECT sum({sql.NUMBER_MONEY}) FROM loaded_clean)::DECIMAL(38, 2) AS valid_total"""


def summary_log_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find count mismatches between the reported summary and the failure log, by load and rule."""
    summary_df = read_table(spark, data_dir, "loaded_summary")
    failures_df = read_table(spark, data_dir, "loaded_failures")
    return differences.find_summary_mismatches(summary_df, failures_df, LOAD_KEY)


SUMMARY_LOG_MISMATCHES_SQL = """
SELECT load_id, rule_name, failed_count AS summary_count, count(row_num) AS log_count,
    if(failed_count IS NULL, 'NOT_IN_SUMMARY', 'COUNT_DIFFERS') AS problem
FROM loaded_summary FULL JOIN loaded_failures USING (load_id, rule_name)
GROUP BY ALL HAVING failed_count IS DISTINCT FROM log_count"""


def clean_table_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that violate each check on the clean table."""
    return differences.find_clean_violations(
        read_table(spark, data_dir, "loaded_clean"), LOAD_KEY
    )


CLEAN_TABLE_OFFENDERS_SQL = """
SELECT 'no_duplicate_ids_in_clean' AS check_name, * FROM loaded_clean
QUALIFY count(*) OVER (PARTITION BY load_id, order_id) > 1
""" + "\n".join(
    f"UNION ALL SELECT '{name}', * FROM loaded_clean WHERE {predicate}"
    for name, predicate in sql.CLEAN_FAULTS.items()
)


def failure_log_traceability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failure log entries that are orphaned or whose values differ from the referenced source row."""
    failures_df = read_table(spark, data_dir, "loaded_failures")
    raw_df = read_table(spark, data_dir, "loaded_raw")
    return differences.find_untraceable_entries(failures_df, raw_df, LOAD_KEY)


FAILURE_LOG_TRACEABILITY_SQL = """
SELECT *, count(*) AS log_rows FROM (
    SELECT load_id, row_num, rule_id,
        if(raw.row_num IS NULL, '', concat_ws(',',
            if(log.order_id IS DISTINCT FROM raw.order_id, 'order_id', NULL),
            if(log.customer_id IS DISTINCT FROM raw.customer_id, 'customer_id', NULL),
            if(log.order_date IS DISTINCT FROM raw.order_date, 'order_date', NULL),
            if(log.amount IS DISTINCT FROM raw.amount, 'amount', NULL),
            if(log.status IS DISTINCT FROM raw.status, 'status', NULL))) AS changed_fields,
        if(raw.row_num IS NULL, 'ORPHAN', 'ALTERED') AS problem
    FROM loaded_failures log LEFT JOIN loaded_raw raw USING (load_id, row_num))
WHERE problem = 'ORPHAN' OR changed_fields <> '' GROUP BY ALL"""


def source_target_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are missing, duplicated, unexpected or modified in the target compared with the source."""
    return differences.find_row_differences(read_warehouse(spark, data_dir))


_BOTH_SIDES = f"""(
    SELECT load_id, order_id, customer_id, order_date, {sql.parse_number_sql("amount")} AS amount, status, true AS in_source
    FROM loaded_raw ANTI JOIN loaded_failures USING (load_id, row_num)
    UNION ALL SELECT *, false FROM loaded_clean)"""
SOURCE_TARGET_ROW_DIFF_SQL = f"""
SELECT load_id, {sql.FIELDS},
    count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS target_rows,
    CASE WHEN target_rows = 0 THEN 'MISSING' WHEN source_rows = 0 THEN 'UNEXPECTED' ELSE 'COUNT_DIFFERS' END AS problem
FROM {_BOTH_SIDES} GROUP BY load_id, {sql.FIELDS} HAVING source_rows <> target_rows"""


def customer_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose row counts or amount totals differ between source and target."""
    return differences.find_customer_differences(read_warehouse(spark, data_dir))


CUSTOMER_TOTAL_RECONCILIATION_SQL = f"""
SELECT customer_id, count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS target_rows,
    coalesce(sum({sql.NUMBER_MONEY}) FILTER (in_source), 0)::DECIMAL(38, 2) AS source_total,
    coalesce(sum({sql.NUMBER_MONEY}) FILTER (NOT in_source), 0)::DECIMAL(38, 2) AS target_total,
    target_total - source_total AS difference
FROM {_BOTH_SIDES} GROUP BY customer_id HAVING source_rows <> target_rows OR difference <> 0"""


def load_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate the raw rows and report mismatches with the failure log, by load and rule."""
    raw_df = read_table(spark, data_dir, "loaded_raw")
    failures_df = read_table(spark, data_dir, "loaded_failures")
    return differences.find_misclassified_rows(raw_df, failures_df, LOAD_KEY)


LOAD_REVALIDATION_SQL = f"""
SELECT load_id, rule_id, count(due.row_num) AS failing_rows, count(*) - count(logged.row_num) AS unlogged_rows,
    count(*) - count(due.row_num) AS unfounded_rows
FROM (SELECT load_id, row_num, unnest(failed) AS rule_id FROM {sql.validated_table_sql("loaded_raw", "load_id")}) due
FULL JOIN (SELECT DISTINCT load_id, row_num, rule_id FROM loaded_failures) logged USING (load_id, row_num, rule_id)
GROUP BY ALL HAVING unlogged_rows + unfounded_rows > 0"""


def custom_sql_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five user-defined SQL checks, with an overall pass/fail flag."""
    return run_sql_checks(
        USER_CHECKS,
        {name: read_table(spark, data_dir, name) for name in (*AUDITED, "load_runs")},
    )


CUSTOM_SQL_CHECKS_SQL = """
SELECT check_name, 0::BIGINT AS expected, actual, if(actual = 0, 'PASS', 'FAIL') AS result,
    max(actual) OVER () = 0 AS all_passed
FROM (
    SELECT 'no_ids_in_two_loads' AS check_name, count(order_id) AS actual
    FROM (SELECT order_id FROM loaded_clean GROUP BY ALL HAVING count(DISTINCT load_id) > 1)
    UNION ALL SELECT 'clean_ids_exist_in_raw', count(order_id)
    FROM loaded_clean ANTI JOIN loaded_raw USING (load_id, order_id)
    UNION ALL SELECT 'no_repeated_log_entries', count(*)
    FROM (SELECT load_id, row_num, rule_id FROM loaded_failures GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'every_load_has_a_run', count(DISTINCT load_id) FROM loaded_raw ANTI JOIN load_runs USING (load_id)
    UNION ALL SELECT 'no_negative_summary_counts', count(*) FROM loaded_summary WHERE failed_count < 0)"""


def run_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that are missing from the run history or whose recorded counts differ from the actual counts."""
    return differences.find_run_history_mismatches(
        read_table(spark, data_dir, "load_runs"), read_warehouse(spark, data_dir)
    )


RUN_HISTORY_AUDIT_SQL = f"""
SELECT load_id, if(count(run_timestamp) = 0, 'NO_RUN', 'FIGURES_DIFFER') AS problem, count(run_timestamp) AS run_count,
    count(*) FILTER (total_records <> raw_rows OR valid_records <> clean_rows OR failed_records <> logged)
        AS wrong_runs,
    raw_rows, clean_rows, logged AS failed_rows
FROM (
    SELECT *, coalesce(source_count, 0) AS raw_rows, coalesce(valid_count, 0) AS clean_rows,
        coalesce(failed_rows, 0) AS logged
    FROM load_runs FULL JOIN ({RECORD_COUNT_RECONCILIATION_SQL}) USING (load_id))
GROUP BY load_id, raw_rows, clean_rows, logged HAVING run_count = 0 OR wrong_runs > 0"""


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows, null keys and unreferenced parent rows for each foreign key in the order schema."""
    table_names = {
        name for child, _, parent, _ in RELATIONS for name in (child, parent)
    }
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    foreign_keys = [
        ForeignKey(tables[child], child_key, tables[parent], parent_key)
        for child, child_key, parent, parent_key in RELATIONS
    ]
    return audit_foreign_keys(foreign_keys)


REFERENTIAL_INTEGRITY_AUDIT_SQL = "\nUNION ALL".join(
    f"""
SELECT '{child_key}' AS relation, count(*) AS child_rows, count(*) - count({child_key}) AS null_keys,
    count({child_key}) FILTER ({parent_key} IS NULL) AS orphan_rows,
    count(DISTINCT {child_key}) FILTER ({parent_key} IS NULL) AS orphan_keys,
    (SELECT count(*) FROM {parent} ANTI JOIN {child} ON {child_key} = {parent_key}) AS childless_parents,
    if(orphan_rows = 0, 'PASS', 'FAIL') AS result
FROM {child} LEFT JOIN (SELECT DISTINCT {parent_key} FROM {parent}) ON {child_key} = {parent_key}"""
    for child, child_key, parent, parent_key in RELATIONS
)
