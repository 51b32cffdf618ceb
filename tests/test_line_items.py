"""Tests for what line item validation reads and writes. The line items are synthetic and the task failure is simulated."""

from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from rowproof.errors import RowCountMismatchError
from rowproof.operators.rules import VALIDITY, Rule
from rowproof.operators.validation import RECORD_COUNTS, validate
from rowproof.plans.line_items import validate_lines
from tests.helpers import column, make_df, rows, get_executed_stages

LINE_SCHEMA = (
    "l_orderkey BIGINT, l_linenumber INT, l_quantity DOUBLE, l_discount DOUBLE, l_returnflag STRING, "
    "l_shipdate TIMESTAMP_NTZ"
)
DAY = datetime(2001, 1, 1)


def make_line_item(order_key, line_number, quantity=1.0):
    return (order_key, line_number, quantity, 0.1, "A", DAY)


def run_line_validation(spark, folder, lines, order_keys=(1,)):
    orders_df = make_df(
        spark,
        "o_orderkey BIGINT, o_orderdate TIMESTAMP_NTZ",
        [(key, DAY) for key in order_keys],
    )
    return validate_lines(make_df(spark, LINE_SCHEMA, lines), orders_df, folder)


def count_scanned_rows(df):
    stages = get_executed_stages(df.sparkSession, df.collect)
    return sum(stage.inputRecords() for stage in stages if stage.inputBytes())


def test_summary_and_metrics_do_not_rescan_line_items(spark, folder):
    lines = [
        make_line_item(1, line_number, quantity=float(line_number % 10))
        for line_number in range(100)
    ]
    validation = run_line_validation(spark, folder, lines)
    assert (
        count_scanned_rows(validation.summary())
        == count_scanned_rows(validation.metrics())
        == 0
    )
    assert rows(validation.metrics()) == [(100, 90, 10, 90.0)]


@pytest.mark.parametrize(
    ("lines", "valid", "failed_rules"),
    [
        ([], [], []),
        ([make_line_item(1, 1)], [make_line_item(1, 1)], []),
        ([make_line_item(1, 1)] * 3, [make_line_item(1, 1)], ["L02"] * 2),
        ([make_line_item(1, None)] * 2, [], ["L01"] * 2),
        ([make_line_item(None, 1)] * 2, [], ["L01", "L01", "L02", "L07", "L07"]),
        ([(None,) * 6], [], ["L01", "L05", "L07"]),
    ],
)
def test_outputs_match_counts_for_nulls_duplicates_and_empty_input(
    spread_spark, folder, lines, valid, failed_rules
):
    validation = run_line_validation(spread_spark, folder, lines)
    assert rows(spread_spark.read.parquet(f"{folder}/valid")) == valid
    assert (
        column(spread_spark.read.parquet(f"{folder}/failures"), "rule_id")
        == failed_rules
    )
    assert rows(validation.counts(), *RECORD_COUNTS) == [
        (len(lines), len(valid), len(lines) - len(valid))
    ]
    summary = rows(validation.summary(), "rule_id", "failed_count")
    assert summary == [
        (rule.rule_id, failed_rules.count(rule.rule_id)) for rule in validation.rules
    ]


def test_join_fan_out_from_duplicate_order_key_aborts_validation(spark, folder):
    with pytest.raises(RowCountMismatchError):
        run_line_validation(spark, folder, [make_line_item(1, 1)], order_keys=(1, 1))


def test_task_retry_does_not_double_count_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("power cut")

    numbers_df = spark.range(1000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id BIGINT"
    )
    odd_rule = Rule("X01", "ODD", VALIDITY, "id", lambda number: number % 2 == 1)
    validation = validate(numbers_df, [odd_rule], row_id="id").stored()
    assert rows(validation.counts(), *RECORD_COUNTS) == [(1000, 500, 500)]
    assert rows(validation.counts(col("id") < 10), *RECORD_COUNTS) == [
        (10, 5, 5),
        (990, 495, 495),
    ]
