"""Query tests on small datasets with hand-computed expected results. Inputs cover both sides of every boundary."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rowproof.orders import STANDARD_POLICY
from rowproof.queries import get_queries_by_name
from rowproof.queries.tables import SCHEMAS
from tests.helpers import (
    HEADER,
    VALID_ORDER,
    make_arrow_table,
    assert_same_rows,
    august_date,
    order_id,
    rows,
    make_order_records,
)
from tests.hostile_tables import LINE_SCHEMAS

NO_DATE = {"order_date": None}
NO_CUSTOMER = {"customer_id": None}
NEGATIVE = {"amount": "-1"}
BAD_STATUS = {"status": "Lost"}
CUSTOMER_ID = VALID_ORDER["customer_id"]
RULES_BY_ID = {rule.rule_id: rule for rule in STANDARD_POLICY.rules}


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables and return its rows, optionally selecting columns. Other tables are empty."""

    def run_query(query_name: str, *columns: str, **tables: list) -> list[tuple]:
        for name, schema in (SCHEMAS | LINE_SCHEMAS).items():
            records = (
                make_order_records(tables.get(name, []))
                if name == "orders_source"
                else tables.get(name, [])
            )
            pq.write_table(
                make_arrow_table(schema, records[::-1]), tmp_path / f"{name}.parquet"
            )
        return rows(get_queries_by_name()[query_name](spark, str(tmp_path)), *columns)

    return run_query


def make_order_overrides(number: int, **overrides) -> dict:
    return {"order_id": order_id(number), **overrides}


def make_snapshot_records(*row_specs: tuple[int, int, dict]) -> list[dict]:
    """Build snapshot records from (day of August, order number, column overrides) tuples."""
    return make_order_records(
        make_order_overrides(number, snapshot_date=august_date(day)) | overrides
        for day, number, overrides in row_specs
    )


def raw(load_id: int, row_num: int, **overrides) -> dict:
    return {
        "load_id": load_id,
        "row_num": row_num,
        "order_id": order_id(row_num),
        **VALID_ORDER,
        **overrides,
    }


def clean(load_id: int, row_num: int, **overrides) -> dict:
    return raw(load_id, row_num, amount=100.5) | overrides


def make_error_log_record(
    load_id: int, row_num: int, rule_id: str, **overrides
) -> dict:
    rule = RULES_BY_ID[rule_id]
    return raw(
        load_id,
        row_num,
        rule_id=rule_id,
        rule_name=rule.name,
        dimension=rule.dimension,
        **overrides,
    )


def make_upload_record(
    upload_id: int, file_stem: str, hour: int, content: str
) -> tuple:
    return upload_id, key(file_stem), datetime(2026, 9, 1, hour), content


def key(file_stem: str) -> str:
    return f"raw/orders/date=2026-08-01/{file_stem}.csv"


class TestDuplicates:
    def test_duplicate_order_id(self, answer):
        source = [make_order_overrides(7, **NO_DATE)] * 2 + [
            make_order_overrides(7, **NO_DATE, amount="100.5"),
            make_order_overrides(8),
        ]
        source += [{"order_id": None}, {"order_id": "x"}] * 2
        expected = [(3, order_id(7), 2, 3, True), (4, order_id(7), 2, 3, False)]
        assert answer("duplicate_order_id", orders_source=source) == expected

    def test_near_duplicate_orders_are_at_most_three_days_apart(self, answer):
        source = [{"order_date": f"2026-03-{day}"} for day in (10, 14, 13, 7)]
        source += [
            {"order_date": "2026-03-17", "amount": "100.5"},
            {"order_date": "2026-03-10", **BAD_STATUS},
        ]
        source += [{"order_date": "2026-03-10", "amount": "100.51"}]
        columns = ("row_num", "first_match_row_num", "earlier_matches")
        assert answer("near_duplicate_orders", *columns, orders_source=source) == [
            (4, 2, 2),
            (5, 2, 1),
            (6, 3, 1),
        ]

    def test_duplicate_clusters_link_transitively_by_id_and_content(self, answer):
        linked_rows = [
            make_order_overrides(1, amount="0"),
            make_order_overrides(2, amount="-0"),
            make_order_overrides(2, amount="5.0"),
            make_order_overrides(3, amount="5"),
        ]
        unmatched_rows = [
            {"order_id": "x", "amount": "abc"},
            {"order_id": None, **NO_CUSTOMER},
        ] * 2
        assert answer(
            "duplicate_clusters", orders_source=linked_rows + unmatched_rows
        ) == [(row, 2, 4) for row in (2, 3, 4, 5)]

    def test_resent_files(self, answer):
        uploads = [
            make_upload_record(1, "late", 9, "x"),
            make_upload_record(3, "tied", 8, "x"),
            make_upload_record(2, "first", 8, "x"),
        ]
        uploads += [
            make_upload_record(4, "replaced", 1, "x"),
            make_upload_record(5, "replaced", 1, "x\n"),
        ]
        expected = [(key("late"), key("first"), 3), (key("tied"), key("first"), 3)]
        assert answer("resent_files", order_uploads=uploads) == expected


class TestRules:
    def test_lineitem_rule_suite(self, answer):
        ordered_at = datetime(2001, 1, 1)
        last_valid_time = datetime(2001, 9, 1, 23, 59)
        line_items = [
            (1, 1, 1, 1, 0.1, 0.0, "A", ordered_at),
            (1, 1, 1, 2, 1.0, 1.0, "N", last_valid_time),
            *[(1, 1, 1, 3, 1.0, -0.0, "R", ordered_at)] * 3,
            *[(1, 1, 1, None, 0.0, 1.01, "a", ordered_at - timedelta(seconds=1))] * 2,
            (2, 1, 1, 1, math.nan, -0.01, None, last_valid_time + timedelta(minutes=1)),
        ]
        actual = answer(
            "lineitem_rule_suite", lineitem=line_items, orders=[(1, 1, ordered_at)]
        )
        assert actual == [
            (f"L0{rule}", count, 8)
            for rule, count in enumerate([3, 2, 3, 3, 3, 1, 1, 2], 1)
        ]

    def test_csv_structure_audit(self, answer):
        files = {
            "a": f"{HEADER},status\r1,2,3,4,5\r\n\n1,2,3,4,5,6",
            "b": f"{HEADER}\n1,2,3,4,5,",
            "c": "status,Amount,order_id,order_date\n1,2,3,4,5",
            "d": f'{HEADER}\n"1""',
        }
        uploads = [
            make_upload_record(number, name, 0, content)
            for number, (name, content) in enumerate(files.items())
        ]
        assert answer("csv_structure_audit", order_uploads=uploads) == [
            (key("a"), "OK", "", 1, False, 2, 1, 0),
            (key("b"), "LONG_RECORD", "", 0, False, 1, 0, 1),
            (key("c"), "MISSING_COLUMN", "customer_id,amount", 1, True, 1, 0, 1),
            (key("d"), "UNCLOSED_QUOTE", *[None] * 6),
        ]

    def test_rule_change_impact(self, answer):
        catalog = [
            (
                "S",
                "NO_DATE",
                "Completeness",
                "order_date",
                "not_null",
                None,
                None,
                "standard",
            ),
            ("T1", "LARGE", "Accuracy", "amount", "at_most", "200", None, "trial"),
            (
                "T2",
                "NO_CUSTOMER",
                "Completeness",
                "customer_id",
                "not_null",
                None,
                None,
                "trial",
            ),
        ]
        over_limit = {"amount": "200.01"}
        source = [
            {"amount": "200"},
            over_limit,
            over_limit | NO_CUSTOMER,
            over_limit | NO_DATE,
        ]
        actual = answer(
            "rule_change_impact", orders_source=source, rule_catalog=catalog
        )
        assert actual == [
            ("T1", "LARGE", 3, 2, 1, 25.0),
            ("T2", "NO_CUSTOMER", 1, 1, 0, 50.0),
        ]

    def test_rules_are_suggested_at_99_percent_pass_rate_but_not_98(self, answer):
        clean_rows = [
            clean(
                1,
                n,
                order_id="x" * n if n > 2 else None,
                customer_id=f"{n:02}",
                order_date=None,
                amount=n - 0.5,
            )
            for n in range(1, 101)
        ]
        clean_rows[0]["status"], clean_rows[1]["status"] = None, "Lost"
        source = [
            {"amount": "99", "customer_id": "ab"},
            {"amount": "99.01", "status": "Pending"},
            {"status": None},
        ]
        assert answer(
            "learned_rule_suggestions", loaded_clean=clean_rows, orders_source=source
        ) == [
            ("amount", "at_most", "99", 2),
            ("amount", "not_null", None, 0),
            ("customer_id", "length", "2", 2),
            ("customer_id", "not_null", None, 0),
            ("status", "not_null", None, 1),
            ("status", "one_of", "Lost,Shipped", 1),
        ]


class TestAudit:
    WAREHOUSE = {
        "loaded_raw": [
            raw(1, 2),
            raw(1, 3, amount="-0.50", status=None),
            raw(2, 2),
            raw(2, 3, amount="abc"),
        ],
        "loaded_clean": [clean(1, 2), clean(2, 2, amount=100.51)],
        "loaded_failures": [
            make_error_log_record(1, 3, rule_id, amount="-0.50", status=None)
            for rule_id in ("R08", "R10")
        ],
        "loaded_summary": [(3, "R01", "NULL_ORDER_DATE", "Completeness", 1)],
    }

    def test_reconciliation_by_load(self, answer):
        checks = answer("reconciliation_by_load", **self.WAREHOUSE)
        assert [(check[0], check[-1]) for check in checks] == [(1, True)] * 9 + [
            (2, False)
        ] * 9 + [(3, False)] * 9
        assert [check[:4] for check in checks if check[4] == "FAIL"] == [
            (2, "amount_total_reconciliation", Decimal("100.50"), Decimal("100.51")),
            (2, "record_count_reconciliation", 2, 1),
            (3, "amount_total_reconciliation", None, 0),
            (3, "failed_by_rule_matches_summary", 0, 1),
        ]

    def test_count_overview_counts_log_entries(self, answer):
        assert answer("count_overview", **self.WAREHOUSE) == [(4, 2, 2)]

    def test_amount_overview(self, answer):
        assert answer("amount_overview", **self.WAREHOUSE) == [
            (Decimal("200.50"), Decimal("201.01"))
        ]

    def test_summary_log_mismatches(self, answer):
        summary_counts = {"R01": 2, "R02": 1, "R03": 0, "R04": 1}
        summary = [
            (1, rule_id, RULES_BY_ID[rule_id].name, "any", count)
            for rule_id, count in summary_counts.items()
        ]
        error_log = [
            make_error_log_record(1, 2, "R01"),
            make_error_log_record(1, 2, "R02"),
        ] * 2 + [make_error_log_record(2, 2, "R01")]
        assert answer(
            "summary_log_mismatches", loaded_summary=summary, loaded_failures=error_log
        ) == [
            (1, "INVALID_ORDER_ID", 1, 0, "COUNT_DIFFERS"),
            (1, "NULL_CUSTOMER_ID", 1, 2, "COUNT_DIFFERS"),
            (2, "NULL_ORDER_DATE", None, 1, "NOT_IN_SUMMARY"),
        ]

    def test_clean_table_offenders(self, answer):
        valid_rows = [
            clean(1, 2, order_date="2026-09-01", amount=1e-9),
            clean(2, 2, amount=math.nan),
        ]
        invalid_rows = [
            clean(3, 2, order_date="2026-09-02"),
            clean(4, 2, order_date="2026-3-1"),
            clean(5, 2, amount=-0.0),
        ]
        invalid_rows += [
            clean(6, 2, status="shipped"),
            *[clean(7, 2, order_id=None, status=None)] * 2,
        ]
        assert answer(
            "clean_table_offenders",
            "load_id",
            "check_name",
            loaded_clean=valid_rows + invalid_rows,
        ) == [
            (3, "no_future_dates_in_clean"),
            (4, "no_future_dates_in_clean"),
            (5, "no_non_positive_amounts_in_clean"),
            (6, "only_valid_statuses_in_clean"),
            *[(7, "no_duplicate_ids_in_clean")] * 2,
            *[(7, "no_nulls_in_clean")] * 2,
        ]

    def test_failure_log_traceability(self, answer):
        error_log = [
            make_error_log_record(1, 2, "R01", **NO_DATE),
            make_error_log_record(1, 2, "R01", amount="100.5"),
            *[make_error_log_record(2, 2, "R02")] * 2,
        ]
        assert answer(
            "failure_log_traceability",
            loaded_raw=[raw(1, 2, **NO_DATE)],
            loaded_failures=error_log,
        ) == [
            (1, 2, "R01", "order_date,amount", "ALTERED", 1),
            (2, 2, "R02", "", "ORPHAN", 2),
        ]

    def test_source_target_row_diff(self, answer):
        tables = {
            "loaded_raw": [
                raw(1, 2, amount="-0"),
                raw(1, 3, amount="abc"),
                raw(1, 4),
                raw(1, 5),
                raw(1, 6),
            ],
            "loaded_clean": [
                clean(1, 2, amount=0.0),
                clean(1, 3, amount=None),
                clean(1, 4, amount=100.51),
            ],
            "loaded_failures": [make_error_log_record(1, 6, "R01")],
        }
        tables["loaded_clean"] += [clean(1, 5)] * 2
        columns = ("order_id", "amount", "source_rows", "target_rows", "problem")
        assert answer("source_target_row_diff", *columns, **tables) == [
            (order_id(4), 100.5, 1, 0, "MISSING"),
            (order_id(4), 100.51, 0, 1, "UNEXPECTED"),
            (order_id(5), 100.5, 1, 2, "COUNT_DIFFERS"),
        ]

    def test_customer_totals_are_rounded_half_away_from_zero_after_summing(
        self, answer
    ):
        source = [
            ("a", "0.002"),
            ("a", "0.003"),
            ("b", "1.004"),
            (None, "abc"),
            ("logged", "9"),
        ]
        target = [("a", 0.002), ("a", 0.002), ("b", 0.995)]
        actual = answer(
            "customer_total_reconciliation",
            loaded_raw=[
                raw(n, 2, customer_id=customer, amount=amount)
                for n, (customer, amount) in enumerate(source)
            ],
            loaded_clean=[
                clean(9, 2, customer_id=customer, amount=amount)
                for customer, amount in target
            ],
            loaded_failures=[make_error_log_record(4, 2, "R01")],
        )
        assert actual == [
            ("a", 2, 2, Decimal("0.01"), 0, Decimal("-0.01")),
            (None, 1, 0, 0, 0, 0),
        ]

    def test_load_revalidation(self, answer):
        raw_rows = [
            raw(1, 2, amount="0"),
            raw(1, 3, amount="0"),
            raw(1, 4, amount="0.01"),
            raw(2, 2, **NO_DATE),
        ]
        error_log = [
            make_error_log_record(1, 2, "R08"),
            make_error_log_record(1, 4, "R08"),
            *[make_error_log_record(2, 2, "R01")] * 2,
        ]
        assert answer(
            "load_revalidation", loaded_raw=raw_rows, loaded_failures=error_log
        ) == [(1, "R08", 2, 1, 1)]

    def test_run_history_audit(self, answer):
        run_time = datetime(2026, 8, 1, 12)
        runs = [
            (1, run_time, 2, 1, 1, 0.0),
            (1, run_time, 2, 1, 2, 50.0),
            *[(4, run_time, 0, 0, 0, None)] * 2,
        ]
        actual = answer("run_history_audit", **self.WAREHOUSE, load_runs=runs)
        assert actual == [
            (1, "FIGURES_DIFFER", 2, 1, 2, 1, 1),
            (2, "NO_RUN", 0, 0, 2, 1, 0),
        ]

    def test_referential_integrity_audit(self, answer):
        actual = answer(
            "referential_integrity_audit",
            lineitem=[(1, 1, None), (9, 1, 1), (9, 1, 1), (8, None, 1)],
            orders=[(1, 1), (2, None)],
            customer=[(1, 5)],
            part=[(1,), (2,), (3,)],
            supplier=[(1,)],
            nation=[(1,), (1,)],
        )
        assert actual == [
            ("c_nationkey", 1, 0, 1, 1, 2, "FAIL"),
            ("l_orderkey", 4, 0, 3, 2, 1, "FAIL"),
            ("l_partkey", 4, 1, 0, 0, 2, "PASS"),
            ("l_suppkey", 4, 1, 0, 0, 0, "PASS"),
            ("o_custkey", 2, 1, 0, 0, 0, "PASS"),
        ]


class TestScoring:
    def test_defect_confusion_matrix(self, answer):
        injected_defects = [(2, "A"), (2, "A"), (2, "B"), (3, "A"), (99, "A")]
        source = [NO_DATE | NEGATIVE, {}, NEGATIVE, {}, {}]
        assert answer(
            "defect_confusion_matrix",
            orders_source=source,
            planted_defects=injected_defects,
        ) == [
            ("A", "NEGATIVE_AMOUNT", 1),
            ("A", "NULL_ORDER_DATE", 1),
            ("A", None, 1),
            ("B", "NEGATIVE_AMOUNT", 1),
            ("B", "NULL_ORDER_DATE", 1),
            (None, "NEGATIVE_AMOUNT", 1),
            (None, None, 2),
        ]

    def test_duplicate_key_scoring(self, answer):
        injected_defects = [
            (row_num, "DUPLICATE_ORDER_ID") for row_num in (2, 4, 4, 6, 99)
        ] + [(3, "OTHER")]
        source = [make_order_overrides(7)] * 3 + [{"order_id": "x"}] * 2
        actual = answer(
            "duplicate_key_scoring",
            orders_source=source,
            planted_defects=injected_defects,
        )
        assert actual == [
            (2, "PARTNER_FLAGGED", 3),
            (4, "FLAGGED", 4),
            (6, "MISSED", None),
            (99, "MISSED", None),
        ]

    def test_answer_key_verdict_scores_by_row_but_passes_on_counts(self, answer):
        injected_defects = [
            (row_num, "NEGATIVE_AMOUNT") for row_num in (2, 2, 2, 6)
        ] + [(6, "STALE_DATE")]
        actual = answer(
            "answer_key_verdict",
            orders_source=[NEGATIVE] * 4 + [{}],
            planted_defects=injected_defects,
        )
        scores = {name: metrics for name, *metrics in actual}
        assert len(scores) == 10
        assert scores["NEGATIVE_AMOUNT"] == [1, 1, 3, 0.25, 0.5, 2, 3, True]
        assert scores["STALE_DATE"] == [0, 1, 0, None, 0.0, 2, 3, True]
        assert scores["FUTURE_DATE"] == [0, 0, 0, None, None, 2, 3, True]


class TestDashboard:
    def test_quality_trend_window_excludes_runs_exactly_168_hours_old(self, answer):
        start = datetime(2026, 8, 1)
        week = timedelta(hours=168)
        runs = [(1, start, 0, 0, 0, None), (2, start + week, 10, 10, 0, 100.0)]
        runs += [(3, start + 2 * week - timedelta(seconds=1), 30, 0, 30, 0.0)]
        runs += [(4, start + 2 * week, 5, 4, 1, 80.0)] * 2
        actual = answer(
            "quality_trend",
            "load_id",
            "run_rank",
            "week_runs",
            "week_quality_pct",
            load_runs=runs,
        )
        assert actual == [
            (1, 1, 1, None),
            (2, 2, 1, 100.0),
            (3, 3, 2, 25.0),
            (4, 4, 3, 20.0),
            (4, 4, 3, 20.0),
        ]

    def test_quality_by_dimension(self, answer):
        source = [
            NO_DATE | NO_CUSTOMER | BAD_STATUS,
            NEGATIVE | BAD_STATUS,
            make_order_overrides(1, amount="7"),
            {},
        ]
        assert answer("quality_by_dimension", orders_source=source) == [
            ("Accuracy", 1, 1, 75.0, 0.0),
            ("Completeness", 2, 1, 75.0, 100.5),
            ("Consistency", 0, 0, 100.0, 0.0),
            ("Uniqueness", 1, 1, 75.0, 7.0),
            ("Validity", 2, 2, 50.0, 100.5),
        ]

    def test_quality_by_feed_month_distinguishes_null_groups_from_subtotals(
        self, answer
    ):
        july = date(2026, 7, 1)
        in_july = {"feed": "web", "sent_at": datetime(2026, 7, 31, 23, 59, 59, 999_999)}
        source = [
            in_july,
            in_july | NEGATIVE,
            {"feed": "web", "sent_at": datetime(2026, 8, 1)} | NEGATIVE,
            NO_CUSTOMER,
        ]
        expected = [
            ("all", None, None, 4, 1, 3, 1, 25.0),
            ("feed", "web", None, 3, 1, 2, 1, 100 / 3),
            ("feed", None, None, 1, 0, 1, 0, 0.0),
            ("feed_month", "web", july, 2, 1, 1, 1, 50.0),
            ("feed_month", "web", august_date(1), 1, 0, 1, 1, 0.0),
            ("feed_month", None, None, 1, 0, 1, 0, 0.0),
            ("month", None, july, 2, 1, 1, 1, 50.0),
            ("month", None, august_date(1), 1, 0, 1, 1, 0.0),
            ("month", None, None, 1, 0, 1, 0, 0.0),
        ]
        assert_same_rows(
            answer("quality_by_feed_month", orders_source=source), expected
        )

    def test_feed_in_event_time_order_has_no_late_arrivals(self, answer):
        events = [
            ("web", 100),
            ("slow", 0),
            ("slow", 1),
            ("web", 100),
            ("web", 77),
            ("web", 76),
            (None, 90),
        ]
        source = [
            {"feed": feed, "sent_at": datetime(2026, 8, 1) + timedelta(hours=hours)}
            for feed, hours in events
        ]
        actual = answer(
            "late_arrivals_by_feed", orders_source=[*source, {"feed": "web"}]
        )
        assert actual == [
            ("slow", 2, 0, 0, 0.0, 100.0),
            ("web", 4, 2, 1, 24.0, 24.0),
            (None, 1, 0, 0, 0.0, 10.0),
        ]

    def test_worst_customers_returns_top_100_with_ties_in_byte_order(self, answer):
        source = [
            {"customer_id": f"c{number:03}"} | NEGATIVE for number in range(100)
        ] + [NO_CUSTOMER] * 3
        source += [
            {"customer_id": "z"} | overrides
            for overrides in (BAD_STATUS, NO_DATE, {}, {})
        ]
        actual = answer("worst_customers", orders_source=source)
        assert actual == [
            *[(f"c{n:03}", n + 2, 1, 1, 1.0, "R08") for n in range(99)],
            ("z", 1, 4, 2, 0.5, "R01"),
        ]

    def test_rule_cooccurrence(self, answer):
        source = [
            NO_DATE | NEGATIVE | BAD_STATUS,
            NO_DATE | NEGATIVE,
            NO_DATE,
            NO_CUSTOMER,
            {},
            {},
        ]
        actual = answer("rule_cooccurrence", orders_source=source)
        assert actual == [
            ("R01", "R08", 2, 3, 2, 2.0),
            ("R01", "R10", 1, 3, 1, 2.0),
            ("R08", "R10", 1, 2, 1, 3.0),
        ]

    def test_top_bad_values_returns_top_10_with_nulls_first_on_ties(self, answer):
        source = [{"status": status} | NO_DATE for status in [*"zabcdefghZz", None]]
        ties = [(None, 13), ("Z", 11), *zip("abcdefg", range(3, 10))]
        expected = [
            ("R10", rank, value, 1, row_num)
            for rank, (value, row_num) in enumerate(ties, 2)
        ]
        assert answer("top_bad_values", orders_source=source) == [
            ("R10", 1, "z", 2, 2),
            *expected,
        ]

    def test_hotspot_requires_five_failures_at_five_times_the_rate_of_other_rows(
        self, answer
    ):
        sunday = {"sent_at": datetime(2026, 8, 9, 23)}
        monday = {"sent_at": datetime(2026, 8, 10)}
        hotspot_rows = (
            [NO_DATE | NEGATIVE | BAD_STATUS] * 4
            + [NO_DATE | NEGATIVE]
            + [NEGATIVE] * 4
            + [{}] * 6
        )
        other_rows = [monday | NO_DATE | NEGATIVE, NEGATIVE] + [{}] * 13
        actual = answer(
            "failure_hotspots",
            orders_source=[sunday | overrides for overrides in hotspot_rows]
            + other_rows,
        )
        assert_same_rows(actual, [(None, august_date(3), "R01", 15, 5, 1 / 3, 1 / 15)])

    def test_burst_requires_five_consecutive_failed_rows_ignoring_row_num_gaps(
        self, answer
    ):
        source = (
            [NEGATIVE] * 4
            + [{}]
            + [BAD_STATUS, BAD_STATUS, NO_DATE, NO_DATE, NO_DATE | BAD_STATUS]
            + [{}]
        )
        source = [
            overrides | {"row_num": 10**index}
            for index, overrides in enumerate(source + [NEGATIVE] * 6)
        ]
        expected = [(10**5, 10**9, 5, 6, "R01"), (10**11, 10**16, 6, 6, "R08")]
        assert answer("failure_bursts", orders_source=source) == expected

    def test_column_profile(self, answer):
        source = [
            {"status": status}
            for status in ("", "  ", "\t", "b", "b", "B", "B", "é😀é", None)
        ]
        profile = {
            name: metrics
            for name, *metrics in answer("column_profile", orders_source=source)
        }
        assert len(profile) == 6
        assert profile["status"] == [9, 1, 2, 6, 0, 3, "B", 2]
        assert profile["feed"] == [9, 9, 0, 0, None, None, None, 0]

    def test_value_pattern_profile_labels_values_over_40_characters_as_long(
        self, answer
    ):
        source = [
            {"status": status}
            for status in (None, "Ab-1 é", "Zz-0 é", "😀" * 40, "x" * 41)
        ]
        actual = [
            row[1:]
            for row in answer("value_pattern_profile", orders_source=source)
            if row[0] == "status"
        ]
        assert actual == [
            ("Aa-9 é", 2, 0.5, 3),
            ("LONG", 1, 0.25, 6),
            ("😀" * 40, 1, 0.25, 5),
        ]

    def test_order_id_gaps(self, answer):
        source = [
            make_order_overrides(number) for number in (0, 2, 2, 3, 999_999_999)
        ] + [{"order_id": "ORD1"}, {"order_id": None}]
        assert answer("order_id_gaps", orders_source=source) == [
            (1, 1, 1),
            (4, 999_999_998, 999_999_995),
        ]


class TestSnapshots:
    def test_snapshot_is_flagged_shrunk_only_below_half_the_previous_row_count(
        self, answer
    ):
        row_counts = {1: 10, 3: 5, 4: 2}
        snapshots = make_snapshot_records(
            *[(day, 1, {}) for day, count in row_counts.items() for _ in range(count)]
        )
        assert answer("snapshot_calendar", order_snapshots=snapshots) == [
            (august_date(1), 10, None, None, "OK"),
            (august_date(2), 0, august_date(1), 10, "MISSING"),
            (august_date(3), 5, august_date(1), 10, "OK"),
            (august_date(4), 2, august_date(3), 5, "SHRUNK"),
        ]

    def test_snapshot_diff(self, answer):
        order_versions = [
            (1, 1, NO_DATE),
            (4, 1, NO_DATE),
            (4, 1, NEGATIVE),
            (5, 1, {"amount": "100.5"}),
        ]
        snapshots = make_snapshot_records(
            *order_versions, (1, 2, {}), (5, 2, {}), (4, 3, {"order_id": "x"})
        )
        assert answer("snapshot_diff", order_snapshots=snapshots) == [
            (august_date(4), order_id(2), august_date(1), "REMOVED", ""),
            (
                august_date(5),
                order_id(1),
                august_date(4),
                "CHANGED",
                "order_date,amount",
            ),
            (august_date(5), order_id(2), august_date(4), "ADDED", ""),
        ]

    def test_status_regressions(self, answer):
        status_history = [
            "Pending",
            "Shipped",
            "Lost",
            "Pending",
            "Delivered",
            "Delivered",
            "Cancelled",
            "Shipped",
            "Cancelled",
        ]
        snapshots = make_snapshot_records(
            *[
                (day, 1, {"status": status})
                for day, status in [*enumerate(status_history, 1), (3, "Pending")]
            ]
        )
        assert [
            row[1:] for row in answer("status_regressions", order_snapshots=snapshots)
        ] == [
            (august_date(4), "Pending", august_date(2), "Shipped"),
            (august_date(7), "Cancelled", august_date(6), "Delivered"),
            (august_date(8), "Shipped", august_date(7), "Cancelled"),
        ]

    def test_alert_requires_five_failures_at_over_twice_the_seven_snapshot_baseline_rate(
        self, answer
    ):
        def make_row_specs(
            day: int,
            row_count: int,
            no_date: int = 0,
            negative: int = 0,
            bad_status: int = 0,
        ) -> list[tuple]:
            defects = (
                [NO_DATE] * no_date + [NEGATIVE] * negative + [BAD_STATUS] * bad_status
            )
            return [
                (day, number, overrides)
                for number, overrides in enumerate(
                    defects + [{}] * (row_count - len(defects))
                )
            ]

        baseline = make_row_specs(2, 14, 3, 2) + [
            row for day in (3, 5, 7, 9, 11, 13) for row in make_row_specs(day, 1)
        ]
        snapshots = make_snapshot_records(
            *make_row_specs(1, 9, negative=9),
            *baseline,
            *make_row_specs(20, 20, 6, 5, 4),
        )
        alerts = answer("rule_regression_alerts", order_snapshots=snapshots)
        actual = {
            (snapshot_date.day, rule_id): metrics
            for snapshot_date, rule_id, *metrics in alerts
        }
        assert len(actual) == 90
        assert actual[1, "R08"] == [9, 1.0, None, False]
        assert actual[20, "R01"] == [6, 0.3, 0.15, False]
        assert actual[20, "R08"] == [5, 0.25, 0.1, True]
        assert actual[20, "R10"] == [4, 0.2, 0.0, False]

    def test_defect_repair_times(self, answer):
        recurring_defect = [
            (1, 1, NEGATIVE),
            (2, 1, {}),
            (3, 1, NEGATIVE),
            (9, 1, NEGATIVE),
            (13, 1, {}),
            (14, 1, NEGATIVE),
        ]
        snapshots = make_snapshot_records(
            *recurring_defect,
            (1, 2, NEGATIVE),
            (3, 2, {}),
            (1, 3, NEGATIVE),
            (4, 3, NO_DATE),
        )
        actual = {
            rule_id: metrics
            for rule_id, *metrics in answer(
                "defect_repair_times", order_snapshots=snapshots
            )
        }
        assert len(actual) == 8
        assert actual["R08"] == [5, 4, 1, 4.0, 2.5, 10]
        assert actual["R01"] == [1, 0, 1, None, None, None]
        assert actual["R10"] == [0, 0, 0, None, None, None]

    def test_distribution_drift_treats_equal_amounts_as_ties(self, answer):
        baseline = [
            (1, number, {"amount": amount})
            for number, amount in enumerate(["1", "2", "2", "3"])
        ]
        comparison = [
            (2, 1, {"amount": "2.0", "status": "Pending"}),
            (2, 2, {"amount": "2"}),
            (2, 2, {"amount": "9"}),
        ]
        actual = answer(
            "distribution_drift",
            order_snapshots=make_snapshot_records(
                *baseline, *comparison, (3, 1, NEGATIVE)
            ),
        )
        assert actual == [
            (august_date(1), 4, 0.0, 0.0),
            (august_date(2), 2, 0.25, 0.5),
            (august_date(3), 0, None, None),
        ]
