"""Test the physical plan properties that the library relies on to scale to large datasets."""

import re

import pytest

from rowproof.queries import (
    dashboard,
    files,
    get_queries_by_name,
    reconciliation,
    rules,
)
from tests.helpers import get_physical_plan

CORE_QUERIES = [
    "apply_rule_suite",
    "failed_records",
    "valid_records",
    "validation_summary",
    "repair_and_revalidate",
    "reconciliation_suite",
    "reconciliation_by_load",
    "source_target_row_diff",
    "quality_scorecard",
    "csv_structure_audit",
    "false_alarms",
]


def get_scanned_columns(df):
    return sorted(
        re.findall(
            r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", get_physical_plan(df))
        )
    )


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_core_queries_avoid_python_udfs_windows_cross_joins_and_forced_broadcasts(
    spread_spark, small_data, name
):
    plan = get_physical_plan(get_queries_by_name()[name](spread_spark, small_data))
    assert not re.search("Python|Pandas|Arrow|Window|Cartesian|Broadcast", plan)


def test_summary_shuffles_only_order_ids_and_has_no_joins(spread_spark, small_data):
    summary_df = rules.validation_summary(spread_spark, small_data)
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", get_physical_plan(summary_df)
    ) == ["order_id"]
    assert "Join" not in get_physical_plan(summary_df)
    assert get_scanned_columns(summary_df) == [
        "order_id",
        "order_id,customer_id,order_date,amount,status",
    ]


def test_duplicate_detection_scans_only_two_columns(spread_spark, small_data):
    assert get_scanned_columns(rules.failed_records(spread_spark, small_data)) == [
        "row_num,order_id",
        "row_num,order_id,customer_id,order_date,amount,status",
    ]


def test_selecting_current_uploads_does_not_shuffle_file_contents(spark, medium_data):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4KB")
    plan = get_physical_plan(files.csv_structure_audit(session, medium_data))
    assert "content_text" in plan
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"]
    assert "content_text" not in plan.partition("BroadcastExchange")[2]


def test_reconciliation_checks_prune_unused_columns(spread_spark, small_data):
    assert get_scanned_columns(
        reconciliation.only_valid_statuses_in_clean(spread_spark, small_data)
    ) == ["load_id,status"]
    counts_df = reconciliation.record_count_reconciliation(spread_spark, small_data)
    assert get_scanned_columns(counts_df) == ["load_id", "load_id", "load_id,row_num"]


@pytest.mark.parametrize(
    "query", [dashboard.top_bad_values, dashboard.failure_examples]
)
def test_top_n_queries_apply_limit_before_shuffle(spread_spark, small_data, query):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(query(spread_spark, small_data)),
    )
