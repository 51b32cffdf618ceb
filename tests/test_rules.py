"""Test the standard rules on individual field values, and test custom rule suites."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from rowproof import OrderPolicy, Rule, Unique, read_rules, validate
from rowproof.errors import RowCountMismatchError, RuleError
from rowproof.operators.catalog import CATALOG_SCHEMA
from rowproof.operators.rules import CONSISTENCY, UNIQUENESS
from rowproof.operators.validation import (
    count_failures,
    data_quality_pct,
    failed_rule_ids,
    require_counts_reconciled,
)
from rowproof.orders import ORDER_FIELDS, STANDARD_POLICY
from rowproof.repairs import realign_shifted_fields, normalize_fields
from rowproof.reports.what_if import evaluate_repairs, evaluate_trial_rules
from tests.helpers import VALID_ORDER, make_df, order_id, make_orders_df, rows

# Each case is (field, synthetic value set on an otherwise valid order, ID of the rule it fails or "").
FIELD_VALUE_CASES = [
    ("order_id", None, ""),
    *[
        ("order_id", text, "R04")
        for text in ("ORD-XYZ", "", "ord000000001", "ORD0000000001")
    ],
    *[("order_id", text, "R04") for text in ("ORD000000001\n", "ORD00000000١")],
    ("customer_id", None, "R02"),
    ("customer_id", "", ""),
    ("order_date", None, "R01"),
    *[
        ("order_date", text, "")
        for text in ("2026-09-01", "2026-3-1", "2024-02-29", "0001-01-01")
    ],
    *[
        ("order_date", text, "R06")
        for text in ("not_a_date", "2026-13-45", "2026-02-29", "0000-01-01")
    ],
    *[
        ("order_date", text, "R06")
        for text in ("2026", "2026/03/01", "2026-03-01 10:00:00", " 2026-03-01", "")
    ],
    *[
        ("order_date", text, "R07")
        for text in ("2026-09-02", "2026-12-25", "9999-12-31")
    ],
    ("amount", None, "R03"),
    *[("amount", text, "") for text in ("1e3", "+5", ".5", "5.", "0.001", " 5 ")],
    *[("amount", text, "R08") for text in ("-50.00", "0", "-0", "1e-999")],
    *[("amount", text, "R09") for text in ("abc", "", ".", "1,000", "12abc")],
    *[
        ("amount", text, "R09")
        for text in ("1d", "0x1p3", "1e999", "inf", "NaN", "\t5")
    ],
    *[("status", text, "") for text in STANDARD_POLICY.statuses],
    *[("status", text, "R10") for text in (None, "Returnd", "shipped", "Shipped ")],
]


def get_failed_rules(batch_df, policy=STANDARD_POLICY):
    validated_df = policy.validate(batch_df).flagged.select(
        "row_num", failed_rule_ids(policy.rules)
    )
    return [rule_ids for _, rule_ids in rows(validated_df)]


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def verdicts(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    batch_df = make_orders_df(
        session, *[{field: text} for field, text, _ in FIELD_VALUE_CASES]
    )
    return {
        (field, text): rule_ids
        for (field, text, _), rule_ids in zip(
            FIELD_VALUE_CASES, get_failed_rules(batch_df)
        )
    }


@pytest.mark.parametrize(("field", "text", "rule_id"), FIELD_VALUE_CASES)
def test_value_fails_only_expected_rule(verdicts, field, text, rule_id):
    assert verdicts[field, text] == rule_id


def test_only_later_occurrences_of_well_formed_id_are_duplicates(spark):
    ids = [order_id(1), order_id(1), None, None, "12345", "12345", order_id(1)]
    assert get_failed_rules(
        make_orders_df(spark, *[{"order_id": order_id} for order_id in ids])
    ) == ["", "R05", "", "", "R04", "R04", "R05"]


def test_duplicate_is_flagged_even_when_first_occurrence_is_invalid(spark):
    batch_df = make_orders_df(spark, {"amount": "-5"}, {"order_id": order_id(1)})
    assert get_failed_rules(batch_df) == ["R08", "R05"]
    assert STANDARD_POLICY.validate(batch_df).valid_rows().isEmpty()


def test_row_with_two_violations_is_logged_twice_but_counted_once(spark):
    batch_df = make_orders_df(
        spark,
        {},
        {},
        {"amount": "-5"},
        {"customer_id": None, "amount": "-9"},
        {"status": "???"},
    )
    validation = STANDARD_POLICY.validate(batch_df)
    assert rows(validation.failure_log(), "row_num", "rule_id") == [
        (4, "R08"),
        (5, "R02"),
        (5, "R08"),
        (6, "R10"),
    ]
    assert rows(validation.metrics()) == [(5, 2, 3, 40.0)]
    counts = [
        count for _, count in rows(validation.summary(), "rule_id", "failed_count")
    ]
    assert counts == [0, 1, 0, 0, 0, 0, 0, 2, 0, 1]


def test_missing_row_raises_row_count_mismatch(spark):
    batch_df = make_orders_df(spark, {}, {}, {"customer_id": None, "amount": None})
    validation = STANDARD_POLICY.validate(batch_df)
    assert (
        require_counts_reconciled(
            batch_df, validation.valid_rows(), validation.failure_log()
        )["failed_records"]
        == 1
    )
    with pytest.raises(RowCountMismatchError, match="3 rows came in"):
        require_counts_reconciled(
            batch_df, validation.valid_rows().limit(1), validation.failure_log()
        )


def test_data_quality_pct_rounds_half_to_even(spark):
    counts_df = make_df(
        spark,
        "valid_records BIGINT, total_records BIGINT",
        [(1, 2000), (3, 2000), (1841, 2000), (0, 0)],
    )
    assert rows(counts_df.select(data_quality_pct())) == [
        (0.0,),
        (0.2,),
        (92.0,),
        (None,),
    ]


def test_policy_configures_id_width_cutoff_date_and_statuses(spark):
    policy = OrderPolicy(id_digits=5, as_of=date(2026, 2, 1), statuses=("Lost",))
    batch_df = make_orders_df(
        spark,
        {"order_id": "ORD00001", "order_date": "2026-02-01", "status": "Lost"},
        {},
    )
    assert get_failed_rules(batch_df, policy) == ["", "R04,R07,R10"]


def test_suite_supports_custom_schema_with_composite_keys_and_batches(spread_spark):
    stays_df = make_df(
        spread_spark,
        "hotel STRING, seq INT, room INT, night INT, left_on INT",
        [
            ("a", 1, 7, 1, 2),
            ("a", 2, 7, 1, 0),
            ("a", 3, 8, 1, None),
            (None, 1, 7, 1, 2),
            (None, 2, 7, 1, 2),
        ],
    )
    suite = [
        Rule("1", "DOUBLE_BOOKED", UNIQUENESS, "night", Unique(within=("room",))),
        Rule("2", "LEFT_EARLY", CONSISTENCY, "left_on", lambda day: day < col("night")),
    ]
    validation = validate(stays_df, suite, row_id="seq", batch_by=["hotel"])
    assert rows(validation.failed_rows(), "hotel", "seq", "failed_rules") == [
        ("a", 2, "1,2"),
        (None, 2, "1"),
    ]
    count_columns = ["hotel", "total_records", *validation.flags]
    assert rows(count_failures(stays_df, suite, ["hotel"]), *count_columns) == rows(
        validation.counts(), *count_columns
    )


@pytest.mark.parametrize(
    ("suite", "message"),
    [
        ([], "no rules"),
        (STANDARD_POLICY.rules * 2, "shares the name"),
        ([Rule("1", "A", UNIQUENESS, "sku", Unique())], "sku"),
    ],
)
def test_rejects_invalid_suite(spark, suite, message):
    with pytest.raises(RuleError, match=message):
        validate(make_orders_df(spark), suite)


def test_rejects_input_column_that_validation_would_overwrite(spark):
    with pytest.raises(RuleError, match="violations"):
        STANDARD_POLICY.validate(
            make_orders_df(spark).withColumn("violations", lit("none"))
        )


@pytest.mark.parametrize(
    ("field", "kind", "argument", "message"),
    [
        ("amount", "is_prime", None, "unknown kind"),
        ("weight", "not_null", None, "no text field"),
        ("row_num", "numeric", None, "no text field"),
        ("amount", "above", "ten", "no usable number"),
        ("order_date", "not_after", "2026-02-30", "no usable date"),
        ("order_id", "pattern", None, "no usable pattern"),
        ("order_id", "unique", "ORD[0-9", "unusable pattern"),
        ("status", "one_of", None, "no usable allowed_values"),
    ],
)
def test_rejects_invalid_catalog_entry(spark, field, kind, argument, message):
    catalog_df = make_df(
        spark,
        CATALOG_SCHEMA,
        [("X1", "NAME", "Validity", field, kind, argument, None, "trial")],
    )
    with pytest.raises(RuleError, match=message):
        read_rules(catalog_df, make_orders_df(spark))


def test_impact_report_is_empty_without_trial_rules(spark):
    assert (
        rows(evaluate_trial_rules(make_orders_df(spark, {}), STANDARD_POLICY.rules))
        == []
    )


def test_repair_can_turn_unmodified_row_into_duplicate(spark):
    malformed_order = {
        "order_id": " ord000000002",
        "order_date": "01/03/2026",
        "amount": "7,5 ",
        "status": "SHIPPED\n",
    }
    result_df = evaluate_repairs(make_orders_df(spark, malformed_order, {}, {}))
    assert rows(
        result_df, "row_num", "order_date", "amount", "rules_before", "rules_after"
    ) == [
        (2, "2026-03-01", "7.5", "R04,R06,R09,R10", ""),
        (3, "2026-03-01", "100.50", "", "R05"),
    ]
    assert rows(result_df.withColumns(normalize_fields()), *ORDER_FIELDS) == rows(
        result_df, *ORDER_FIELDS
    )


def test_realigns_fields_shifted_left_or_right(spark):
    valid_values = [order_id(1), *VALID_ORDER.values()]
    shifted_left = dict(zip(ORDER_FIELDS, [*valid_values[1:], "--"]))
    shifted_right = dict(zip(ORDER_FIELDS, ["7", *valid_values]))
    realigned_df = realign_shifted_fields(
        make_orders_df(spark, shifted_left, shifted_right, {}, {"amount": "Shipped"})
    )
    assert rows(realigned_df) == [
        (2, "LEFT", None, *valid_values[1:]),
        (3, "RIGHT", *valid_values[:-1], None),
    ]


def test_catalog_supports_over_1000_rules(spark):
    limit_rules = [
        (
            f"L{n:04}",
            f"OVER_{n}",
            "Accuracy",
            "amount",
            "at_most",
            str(n),
            None,
            "standard",
        )
        for n in range(1001)
    ]
    batch_df = make_orders_df(spark, {"amount": "700"}, {"amount": "1e4"})
    suite = read_rules(make_df(spark, CATALOG_SCHEMA, limit_rules), batch_df)
    assert rows(validate(batch_df, suite).flagged, "violations") == [(700,), (1001,)]
