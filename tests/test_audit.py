"""Tests that each audit check passes on a consistent load and fails on the corruption it is meant to detect."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when

from rowproof import LoadedTables, reconcile, require_all_passed, run_sql_checks
from rowproof.audit import reconciliation as checks
from rowproof.errors import ChecksFailedError, RuleError
from rowproof.orders import ORDER_FIELDS, STANDARD_POLICY, to_clean_schema
from tests.helpers import order_id, make_orders_df, rows


@pytest.fixture(scope="module")
def load(spark):
    raw_df = make_orders_df(
        spark, {}, {}, {"amount": "abc"}, {"amount": "-7.25", "status": None}
    )
    validation = STANDARD_POLICY.validate(raw_df).stored()
    clean_df = to_clean_schema(validation.valid_rows())
    log_df = validation.failure_log(*ORDER_FIELDS)
    return LoadedTables(raw_df, clean_df, log_df, validation.summary())


def override_first_order(field, value):
    is_first_order = col("order_id") == order_id(1)
    return {field: when(is_first_order, lit(value)).otherwise(col(field))}


def get_failed_checks(tables):
    return {
        name: actual
        for name, _, actual, result, _ in rows(reconcile(tables))
        if result == "FAIL"
    }


def test_consistent_load_passes_and_counts_row_with_two_failures_once(load):
    require_all_passed(reconcile(load))
    assert rows(checks.compute_amount_totals(load)) == [
        (*map(Decimal, ("193.75", "201.00", "-7.25", "193.75")), "PASS")
    ]
    assert rows(checks.compute_record_counts(load)) == [(4, 2, 3, 2, 0, "PASS")]


@pytest.mark.parametrize(
    ("field", "value", "expected"),
    [
        ("amount", 100.51, {checks.AMOUNT_TOTAL.name: Decimal("193.76")}),
        (
            "amount",
            0.0,
            {
                checks.AMOUNT_TOTAL.name: Decimal("93.25"),
                checks.NO_NON_POSITIVE_AMOUNTS.name: 1,
            },
        ),
        ("order_id", order_id(2), {checks.NO_DUPLICATE_IDS.name: 1}),
        ("order_date", "2026-3-1", {checks.NO_FUTURE_DATES.name: 1}),
        ("status", "Lost", {checks.ONLY_VALID_STATUSES.name: 1}),
        ("status", None, {checks.NO_NULLS.name: 1}),
    ],
)
def test_modified_clean_row_fails_only_relevant_checks(load, field, value, expected):
    assert (
        get_failed_checks(
            replace(
                load, clean=load.clean.withColumns(override_first_order(field, value))
            )
        )
        == expected
    )


def test_missing_log_entry_fails_record_count_and_summary_checks(load):
    corrupted_load = replace(load, log=load.log.filter("rule_id <> 'R09'"))
    assert get_failed_checks(corrupted_load) == {
        checks.RECORD_COUNT.name: 3,
        checks.SUMMARY_MATCHES_LOG.name: 1,
    }
    with pytest.raises(ChecksFailedError, match=checks.RECORD_COUNT.name):
        require_all_passed(reconcile(corrupted_load))


def test_counts_orphaned_log_entries(load):
    orphaned_log_df = load.log.withColumn("row_num", col("row_num") + 100)
    assert get_failed_checks(replace(load, log=orphaned_log_df)) == {
        checks.FAILED_ROWS_EXIST_IN_RAW.name: 3
    }


def test_amount_overflow_raises_but_does_not_affect_record_count_check(load):
    overflow_load = replace(
        load, raw=load.raw.withColumns(override_first_order("amount", "-1e22"))
    )
    require_all_passed(reconcile(overflow_load, [checks.RECORD_COUNT]))
    with pytest.raises(PySparkException, match="1e22"):
        reconcile(overflow_load).collect()


def test_sql_check_passes_only_with_single_pass_row(spark):
    statements = [
        "-- a comment\nWITH big AS (SELECT * FROM numbers WHERE id > 9) SELECT 'a{}', 0, count(*), 'PASS' FROM big;",
        "SELECT 'lower case', 0, 0, 'pass' -- another",
        "SELECT 'null', 0, 0, NULL",
        "SELECT 'many rows', 0, 0, 'PASS' FROM numbers",
        "SELECT 'no rows', 0, 0, 'PASS' FROM numbers WHERE id < 0",
    ]
    report = rows(
        run_sql_checks(statements, {"numbers": spark.range(3)}),
        "check_name",
        "result",
        "all_passed",
    )
    expected_failures = [
        (name, "FAIL", False)
        for name in ("lower case", "many rows", "null", "sql_check_5")
    ]
    assert report == [("a{}", "PASS", False), *expected_failures]
    assert not spark.catalog.tableExists("numbers")


def test_sql_checks_support_mixed_value_types(spark):
    statements = [
        "SELECT 'count', 3, count(*), 'PASS' FROM numbers",
        "SELECT 'date', DATE '2026-09-01', DATE '2026-09-02', 'FAIL'",
        "SELECT 'text', 'Shipped', NULL, 'FAIL'",
    ]
    assert rows(run_sql_checks(statements, {"numbers": spark.range(3)})) == [
        ("count", "3", "3", "PASS", False),
        ("date", "2026-09-01", "2026-09-02", "FAIL", False),
        ("text", "Shipped", None, "FAIL", False),
    ]
    assert rows(run_sql_checks(statements[:1], {"numbers": spark.range(3)})) == [
        ("count", 3, 3, "PASS", True)
    ]


def test_rejects_sql_check_with_wrong_columns(spark):
    with pytest.raises(RuleError, match="must give"):
        run_sql_checks(["SELECT id FROM numbers"], {"numbers": spark.range(3)})
