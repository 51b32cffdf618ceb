"""Tests for order generation and defect injection: exact counts, correct defect types, and determinism."""

import re
from collections import Counter

import pytest

from rowproof.errors import InputError
from rowproof.faults.generator import generate_valid_orders
from rowproof.faults.injection import (
    DUPLICATE,
    QUOTAS,
    VALUE_QUOTAS,
    answer_key,
    select_defect_rows,
    inject_defects,
)
from rowproof.faults.scoring import Score, join_answer_key_with_log
from rowproof.orders import ORDER_FIELDS, STANDARD_POLICY, OrderPolicy
from rowproof.plans.seeding import get_baseline_orders
from rowproof.queries import dashboard, faults, rules
from rowproof.queries.tables import read_source_orders
from rowproof.reports.causes import sample_failed_rows
from tests.helpers import column, rows


def test_generated_orders_are_valid_and_cover_value_ranges(spark):
    orders_df = generate_valid_orders(spark, 5000)
    row_nums, ids, customers, dates, amounts, statuses = zip(*rows(orders_df))
    assert (row_nums, ids) == (
        tuple(range(2, 5002)),
        tuple(f"ORD{number:09}" for number in range(1, 5001)),
    )
    assert set(customers) == {f"CUST{number:04}" for number in range(1, 301)}
    assert (min(dates), max(dates), set(statuses)) == (
        "2026-01-01",
        "2026-08-29",
        set(STANDARD_POLICY.statuses),
    )
    assert all(
        re.fullmatch(r"\d+\.\d\d", amount) and 100 <= float(amount) <= 5000
        for amount in amounts
    )
    assert STANDARD_POLICY.validate(orders_df).failure_log().isEmpty()


def test_rejects_order_count_exceeding_id_width(spark):
    with pytest.raises(InputError, match="digits"):
        generate_valid_orders(spark, 100_000, policy=OrderPolicy(id_digits=5))


@pytest.mark.parametrize("seed", [42, 7])
def test_validation_detects_exactly_the_injected_defects(spark, seed):
    corrupted_df = inject_defects(generate_valid_orders(spark, 2000, seed), seed=seed)
    validation = STANDARD_POLICY.validate(corrupted_df).stored()
    counts = [
        count for _, count in rows(validation.summary(), "rule_id", "failed_count")
    ]
    assert counts == [10, 10, 10, 20, 20, 25, 15, 25, 10, 15]
    assert rows(validation.metrics()) == [(2000, 1840, 160, 92.0)]
    joined_df = join_answer_key_with_log(
        answer_key(corrupted_df), validation.failure_log()
    )
    assert rows(Score.of(joined_df, STANDARD_POLICY.rules).overall()) == [(0, 0, True)]


def test_injection_depends_on_seed_but_not_partitioning(spark, spread_spark):
    corrupted_df = inject_defects(generate_valid_orders(spark, 3000).coalesce(1))
    assert rows(corrupted_df) == rows(
        inject_defects(
            generate_valid_orders(spread_spark, 3000).repartition(7, "amount")
        )
    )
    assert (
        rows(answer_key(corrupted_df))
        == rows(select_defect_rows(corrupted_df))
        != rows(select_defect_rows(corrupted_df, seed=1))
    )


@pytest.mark.parametrize("quota", [500, 1000, 1500])
def test_duplicate_ids_are_sampled_from_valid_rows_with_replacement(spark, quota):
    records = rows(
        inject_defects(generate_valid_orders(spark, 8000), {DUPLICATE: quota}),
        "row_num",
        "order_id",
        "donor_row_num",
    )
    valid_ids_by_row = {
        row_num: order_id for row_num, order_id, donor in records if donor is None
    }
    duplicates = [
        (row_num, order_id, donor)
        for row_num, order_id, donor in records
        if donor is not None
    ]
    assert len(duplicates) == 4 * quota
    assert all(valid_ids_by_row[donor] == order_id for _, order_id, donor in duplicates)
    expected_donors = len(valid_ids_by_row) * (
        1 - (1 - 1 / len(valid_ids_by_row)) ** len(duplicates)
    )
    assert len({donor for *_, donor in duplicates}) == pytest.approx(
        expected_donors, rel=0.03
    )
    assert sum(donor < row_num for row_num, _, donor in duplicates) == pytest.approx(
        len(duplicates) / 2, rel=0.1
    )


def test_quotas_round_down_and_defects_are_distributed_across_input(spark):
    defect_rows = rows(select_defect_rows(spark.range(39_999).toDF("row_num")))
    assert Counter(defect for _, defect in defect_rows) == {
        defect: quota * 20 - 1 for defect, quota in QUOTAS.items()
    }
    quartile_counts = Counter(
        (defect, row_num // 10_000) for row_num, defect in defect_rows
    )
    assert all(
        quartile_counts[defect, quartile] > quota * 2.5
        for defect, quota in QUOTAS.items()
        for quartile in range(4)
    )


def test_value_defect_changes_one_source_field_and_fails_matching_rule(
    spark, small_data
):
    baseline_df = get_baseline_orders(read_source_orders(spark, small_data))
    corrupted_df = faults.inject_value_defects(spark, small_data)
    for before, (*after, defect) in zip(
        rows(baseline_df), rows(corrupted_df), strict=True
    ):
        assert sum(old != new for old, new in zip(before, after)) == (
            defect is not None
        )
    assert rows(
        STANDARD_POLICY.validate(corrupted_df).failure_log(), "row_num", "rule_name"
    ) == rows(answer_key(corrupted_df))
    assert set(column(answer_key(corrupted_df), "defect_type")) == set(VALUE_QUOTAS)


def test_each_injected_duplicate_reduces_distinct_id_count_by_one(spark, small_data):
    _, original_ids, ids, donors = zip(
        *rows(faults.inject_duplicate_keys(spark, small_data))
    )
    assert (
        len(set(original_ids)) - len(set(ids))
        == len(ids) // 100
        == sum(donor is not None for donor in donors)
    )


def test_defect_queries_select_the_same_rows(spark, small_data):
    assigned_df = faults.assign_defects(spark, small_data)
    seeded_df = faults.seed_test_dataset(spark, small_data)
    assert column(assigned_df, "row_num") == column(
        read_source_orders(spark, small_data), "row_num"
    )
    assert rows(answer_key(assigned_df)) == rows(
        faults.defect_answer_key(spark, small_data)
    )
    assert column(assigned_df, "defect_type") == column(seeded_df, "defect_type")
    unmodified_rows = rows(seeded_df.filter("defect_type IS NULL").drop("defect_type"))
    assert set(unmodified_rows) < set(
        rows(generate_valid_orders(spark, assigned_df.count()))
    )


def test_failure_examples_come_from_log_and_are_independent_of_partitioning(
    spark, spread_spark, small_data
):
    examples_df = dashboard.failure_examples(spark, small_data)
    log_rows = rows(
        rules.failed_records(spark, small_data), "rule_id", "row_num", *ORDER_FIELDS
    )
    failure_counts = Counter(rule_id for rule_id, *_ in log_rows)
    expected = [
        (rule_id, i + 1, count)
        for rule_id, count in failure_counts.items()
        for i in range(min(count, 20))
    ]
    assert rows(examples_df, "rule_id", "example_no", "failed_count") == expected
    assert set(rows(examples_df, "rule_id", "row_num", *ORDER_FIELDS)) < set(log_rows)
    repartitioned_df = read_source_orders(spread_spark, small_data).repartition(
        5, "amount"
    )
    assert rows(
        sample_failed_rows(STANDARD_POLICY.validate(repartitioned_df), ORDER_FIELDS)
    ) == rows(examples_df)
