"""Tests for batch job outputs, including reruns, interrupted runs and empty input."""

import csv
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, dayofmonth

from rowproof.errors import ChecksFailedError, InputError, RowCountMismatchError
from rowproof.orders import CLEAN_SCHEMA, ORDER_FIELDS
from rowproof.plans import batch, deliveries, intake, loading, publishing
from rowproof.plans.backfill import Backfill
from rowproof.plans.daily_run import (
    FAILED_RULES_TABLE,
    SCORECARD_TABLE,
    run_daily_pipeline,
)
from rowproof.plans.maintenance import RepairableWarehouse, insert_new_orders
from rowproof.plans.merging import CurrentOrders, OrderVersions, Quarantine
from rowproof.queries.tables import SCHEMAS
from rowproof.reports import dashboard
from rowproof.sources.csv import write_csv
from rowproof.sources.database import CatalogDatabase, FolderDatabase
from rowproof.sources.landing import LandingStore
from tests.helpers import (
    HEADER,
    august_date,
    column,
    make_df,
    order_id,
    make_orders_df,
    rows,
    snapshots,
    get_executed_stages,
    make_landing_store,
)

INVALID_AMOUNT = {"amount": "-1"}
FAR = 5_000_000


def read_csv_output(folder, name):
    """Read the records of a CSV output as dicts of strings, in file name order."""
    files = sorted(Path(batch.output_path(folder, name)).glob("*.csv"))
    return [
        record
        for file in files
        for record in csv.DictReader(file.read_text().splitlines())
    ]


def filter_by_snapshot_days(snapshots_df, *days):
    return snapshots_df.filter(dayofmonth("snapshot_date").isin(*days))


def test_log_is_written_in_row_order_and_rerun_overwrites_all_outputs(
    spread_spark, folder
):
    batch.validate_batch(
        make_orders_df(spread_spark, *[{"status": None, **INVALID_AMOUNT}, {}] * 40),
        folder,
    )
    log_entries = [
        (int(entry["row_num"]), entry["rule_id"])
        for entry in read_csv_output(folder, batch.LOG_OUTPUT)
    ]
    assert log_entries == [
        (row_num, rule_id) for row_num in range(2, 82, 2) for rule_id in ("R08", "R10")
    ]
    batch.validate_batch(make_orders_df(spread_spark), folder)
    assert (
        read_csv_output(folder, batch.VALID_OUTPUT)
        == read_csv_output(folder, batch.LOG_OUTPUT)
        == []
    )
    assert [
        entry["failed_count"] for entry in read_csv_output(folder, batch.SUMMARY_OUTPUT)
    ] == ["0"] * 10


def test_row_dropped_on_write_aborts_batch(spark, folder, monkeypatch):
    monkeypatch.setattr(
        "rowproof.sources.csv.write_csv", lambda df, path: write_csv(df.limit(1), path)
    )
    with pytest.raises(RowCountMismatchError):
        batch.validate_batch(make_orders_df(spark, {}, {}), folder)


def test_scoring_reports_false_negatives_false_positives_and_count_based_verdict(
    spark, folder
):
    result = batch.validate_batch(
        make_orders_df(spark, INVALID_AMOUNT, {}, {"order_id": order_id(2)}), folder
    )
    answer_key_df = make_df(
        spark,
        SCHEMAS["planted_defects"],
        [(3, "NEGATIVE_AMOUNT"), (3, "DUPLICATE_ORDER_ID")],
    )
    batch.score_batch(result, answer_key_df, folder)
    assert read_csv_output(folder, "missed_defects") == [
        {"row_num": "3", "defect_type": "NEGATIVE_AMOUNT"}
    ]
    assert read_csv_output(folder, "false_alarms") == [
        {"row_num": "2", "rule_name": "NEGATIVE_AMOUNT"}
    ]
    assert list(read_csv_output(folder, "answer_key_verdict")[0].values()) == [
        "1",
        "1",
        "true",
    ]


def test_quarantines_unreadable_files_and_records_with_type_mismatches(spark, folder):
    # The malformed files are synthetic.
    files = {
        "a": f"{HEADER}\n1,c,2026-3-1,5,s\n2,c,soon,1d,s\n3",
        "b": f'{HEADER}\n"cut',
        "c": "",
        "d": f"{HEADER}\n,,,,,",
    }
    files_by_key = {
        f"raw/orders/date=2026-08-01/{name}.csv": text for name, text in files.items()
    }
    landing = make_landing_store(spark, f"{folder}/store", files_by_key)
    assert rows(intake.read_typed(landing, folder), "file_row", "amount") == [
        (2, 5.0),
        (4, None),
    ]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert rows(quarantine_df, "file_row", "amount", "misfit_fields") == [
        (3, "1d", "order_date,amount")
    ]
    assert rows(
        spark.read.parquet(f"{folder}/unreadable"), "verdict", "content_text"
    ) == [
        ("LONG_RECORD", files["d"]),
        ("MISSING_COLUMN", files["c"]),
        ("UNCLOSED_QUOTE", files["b"]),
    ]


def test_empty_latest_snapshot_is_not_skipped_and_ingestion_is_idempotent(
    spark, folder
):
    files = {
        "raw/orders/date=2026-08-01/a.csv": f"{HEADER}\nx",
        "raw/orders/date=2026-08-02/a.csv": "",
    }
    landing = make_landing_store(spark, f"{folder}/store", files)
    assert (
        intake.validate_latest(landing, f"{folder}/latest").counts["total_records"] == 0
    )
    intake.ingest_snapshots(landing, folder)
    ingested_df = intake.ingest_snapshots(landing, folder)
    assert rows(ingested_df, "snapshot_date", "row_num", "order_id") == [
        (august_date(1), 2, "x")
    ]


def test_republishing_overwrites_daily_outputs_even_with_empty_results(spark, folder):
    landing = LandingStore(spark, folder)
    days = [august_date(1), august_date(2), august_date(3)]
    records = [
        (day.day, number, overrides)
        for day in days
        for number, overrides in enumerate([{}, INVALID_AMOUNT])
    ]
    publishing.publish_snapshots(landing, snapshots(spark, *records), days)
    publishing.publish_snapshots(
        landing, snapshots(spark, (1, 1, {}), (2, 1, {}), (2, 2, {})), days[1:]
    )
    row_counts = [
        [
            len(read_csv_output(landing.results_folder(day), name))
            for name in publishing.OUTPUT_SCHEMAS
        ]
        for day in days
    ]
    assert row_counts == [[1, 1, 10], [2, 0, 10], [0, 0, 10]]
    assert publishing.count_published_records(landing, days).count() == 9


def test_published_log_is_in_row_order(spread_spark, folder):
    landing = LandingStore(spread_spark, folder)
    days = [august_date(1), august_date(2)]
    publishing.publish_snapshots(
        landing,
        snapshots(spread_spark, *[(1, 1, INVALID_AMOUNT), (2, 1, INVALID_AMOUNT)] * 40),
        days,
    )
    row_nums = [
        int(entry["row_num"])
        for entry in read_csv_output(landing.results_folder(days[1]), batch.LOG_OUTPUT)
    ]
    assert row_nums == sorted(row_nums) != []


def test_catalog_load_preserves_raw_values_and_appends_only_to_history(spark, folder):
    spark.sql(f"CREATE DATABASE loading_test LOCATION '{folder}/database'")
    database = CatalogDatabase(spark, "loading_test")
    raw_df = make_orders_df(spark, {}, {"amount": "", "status": ' "a",\n'})
    batch.validate_batch(raw_df, folder)
    for hour in (6, 7):
        loading.load_results(
            raw_df, folder, database, datetime(2026, 9, 2, hour, microsecond=5)
        )
    tables = loading.read_loaded_tables(database)
    assert rows(tables.raw) == rows(raw_df)
    assert rows(tables.clean, "order_date", "amount") == [("2026-03-01", 100.5)]
    assert rows(tables.log, "amount", "status") == [("", ' "a",\n')] * 2
    history_df = database.read(loading.HISTORY_TABLE)
    assert rows(history_df) == [
        (datetime(2026, 9, 2, hour), 2, 1, 1, 50.0) for hour in (6, 7)
    ]


def test_rejected_export_leaves_target_table_unchanged(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    database = FolderDatabase(spark, f"{tmp_path}/database")
    export_path.write_bytes(f'Status,{HEADER}\r,"a\r\nb",N/A\r\r,,,,,'.encode())
    deliveries.ingest_export(spark, str(export_path), database, "raw")
    export_path.write_text(f'{HEADER}\n"cut')
    with pytest.raises(InputError, match="export.csv ends inside quotes"):
        deliveries.ingest_export(spark, str(export_path), database, "raw")
    assert rows(database.read("raw")) == [(2, "a\r\nb", *[None] * 4), (3, *[None] * 5)]


def test_loads_deliveries_by_date_despite_failed_checks_and_unreadable_files(
    spark, folder
):
    valid_csv = f"{HEADER}\n{order_id(1)},c,2026-01-05,7.5,Pending"
    files = {"1/a": "", "2/a": valid_csv, "2/b": valid_csv, "2/c": '"'}
    files_by_key = {
        f"raw/orders/date=2026-08-0{name}.csv": text for name, text in files.items()
    }
    landing = make_landing_store(spark, f"{folder}/store", files_by_key)
    database = FolderDatabase(spark, f"{folder}/database")
    with pytest.raises(ChecksFailedError, match="failed: amount_total_reconciliation$"):
        deliveries.warehouse_deliveries(landing, database, folder)
    checks_df = spark.read.parquet(f"{folder}/checks")
    metrics = rows(
        checks_df,
        "snapshot_date",
        "all_passed",
        "unreadable_files",
        "total_records",
        "failed_records",
    )
    assert (
        metrics
        == [(august_date(1), False, 1, 0, 0)] * 9
        + [(august_date(2), True, 1, 2, 1)] * 9
    )
    assert [
        entry["row_number"]
        for entry in read_csv_output(
            landing.results_folder(august_date(2)), batch.LOG_OUTPUT
        )
    ] == ["3"]
    assert rows(database.read(loading.LOG_TABLE), "row_num", "rule_id") == [(3, "R05")]
    assert column(database.read(loading.HISTORY_TABLE), "total_records") == [0, 2]
    object_keys = column(spark.read.parquet(f"{folder}/keys"), "object_key")
    assert object_keys[:4] == list(files_by_key)
    assert len({key.rpartition("/")[0] for key in object_keys[4:]}) == 6


def test_daily_run_writes_reports_before_raising_on_failed_checks(spark, folder):
    landing = LandingStore(spark, f"{folder}/store")
    database = FolderDatabase(spark, f"{folder}/database")
    with pytest.raises(ChecksFailedError, match="failed: no_nulls_in_clean$"):
        run_daily_pipeline(
            make_orders_df(spark, {"order_id": "N/A"}, {"amount": ""}),
            landing,
            database,
            august_date(2),
        )
    assert rows(database.read(SCORECARD_TABLE)) == [(2, 1, 1, 50.0, 0, 1)]
    assert column(database.read(FAILED_RULES_TABLE), "rule_name") == ["NULL_AMOUNT"]
    with pytest.raises(InputError, match="already holds"):
        run_daily_pipeline(make_orders_df(spark, {}), landing, database, august_date(1))


def test_daily_run_parses_snapshot_only_for_validation_and_reports_without_scanning(
    spread_spark, folder
):
    landing = LandingStore(spread_spark, folder)
    database = FolderDatabase(spread_spark, f"{folder}/database")
    orders_df = make_orders_df(spread_spark, *[{}, INVALID_AMOUNT] * 20)
    runs = []
    stages = get_executed_stages(
        spread_spark,
        lambda: runs.append(
            run_daily_pipeline(orders_df, landing, database, august_date(1))
        ),
    )
    # Any scan of over 20 rows is a scan of the batch. Expect 2 of the CSV (rows and IDs), 4 of the validated rows
    # (valid output, sorted log twice, raw table) and 3 of the raw table (history and two checks).
    assert (
        sum(stage.inputRecords() > 20 for stage in stages if stage.inputBytes())
        == 2 + 4 + 3
    )
    for report in (dashboard.scorecard, dashboard.failed_rules):
        assert report(runs[0].batch.validation).inputFiles() == []


@pytest.mark.parametrize(
    ("changes", "counts", "failed_rules"),
    [
        ([], (0, 0, 0), []),
        # The malformed status is synthetic.
        (
            [
                {},
                {"order_id": order_id(1)},
                {"status": '\r"a",\r\n\n'},
                dict.fromkeys(["row_num", *ORDER_FIELDS]),
            ],
            (4, 1, 3),
            [("R01", 1, 0), ("R02", 1, 0), ("R03", 1, 0), ("R05", 1, 1), ("R10", 2, 1)],
        ),
    ],
)
def test_daily_run_counts_handle_empty_input_nulls_duplicates_and_line_breaks(
    spark, folder, changes, counts, failed_rules
):
    database = FolderDatabase(spark, f"{folder}/database")
    run = run_daily_pipeline(
        make_orders_df(spark, *changes),
        LandingStore(spark, folder),
        database,
        august_date(1),
        strict=False,
    )
    assert tuple(run.batch.counts.values()) == counts
    for table in (SCORECARD_TABLE, loading.HISTORY_TABLE):
        assert rows(database.read(table), *run.batch.counts) == [counts]
    assert (
        rows(
            database.read(FAILED_RULES_TABLE),
            "rule_id",
            "failed_count",
            "sole_cause_rows",
        )
        == failed_rules
    )


def test_daily_run_aborts_before_loading_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    landing = LandingStore(spark, str(tmp_path))
    database = FolderDatabase(spark, f"{tmp_path}/database")
    monkeypatch.setattr(
        "rowproof.sources.csv.write_csv", lambda df, path: write_csv(df.limit(1), path)
    )
    with pytest.raises(RowCountMismatchError, match="2 rows came in, but 1 valid"):
        run_daily_pipeline(
            make_orders_df(spark, {}, {}), landing, database, august_date(1)
        )
    assert not (tmp_path / "database").exists()


@pytest.mark.parametrize("stop_day", [1, 2])
def test_backfill_skips_completed_dates_and_overwrites_interrupted_date(
    spark, folder, stop_day
):
    backfill = Backfill(spark, folder, dates_per_step=1)
    processed_dates = []
    backfill.run(
        snapshots(spark, (1, 1, INVALID_AMOUNT), (2, 1, INVALID_AMOUNT)),
        should_stop=lambda days: days == [august_date(stop_day)],
    )
    corrected_df = snapshots(spark, (1, 1, {}), (2, 1, {}))
    for _ in range(2):
        backfill.run(corrected_df, should_stop=processed_dates.extend)
    expected_dates = [august_date(day) for day in range(stop_day, 3)]
    assert (
        processed_dates
        == column(spark.read.parquet(f"{folder}/valid"), "snapshot_date")
        == expected_dates
    )
    assert spark.read.parquet(f"{folder}/failures").count() == stop_day - 1
    history_df = backfill.history.read()
    assert rows(history_df, "snapshot_date", "failed_records") == [
        (august_date(1), stop_day - 1),
        (august_date(2), 0),
    ]


@pytest.mark.parametrize("table_type", [CurrentOrders, OrderVersions, Quarantine])
def test_incremental_merge_of_late_and_replayed_snapshots_matches_bulk_merge(
    spark, folder, table_type
):
    updated_amount = {"amount": "7"}
    order_histories = {
        1: [{}, updated_amount, {}, updated_amount],
        2: [INVALID_AMOUNT, {}, INVALID_AMOUNT],
        3: [None, INVALID_AMOUNT],
        4: [INVALID_AMOUNT, {}, {}],
        FAR: [{}, INVALID_AMOUNT, updated_amount],
    }
    records = [
        (day, number, overrides)
        for number, history in order_histories.items()
        for day, overrides in enumerate(history, 1)
    ]
    snapshots_df = snapshots(
        spark, *[record for record in records if record[2] is not None]
    )
    bulk = table_type(spark, f"{folder}/a")
    incremental = table_type(spark, f"{folder}/b")
    bulk.merge(snapshots_df)
    for days in ([1, 3], [4], [2], [2, 3]):
        table_type(spark, f"{folder}/b").merge(
            filter_by_snapshot_days(snapshots_df, *days)
        )
    assert rows(incremental.table.read()) == rows(bulk.table.read()) != []
    if table_type is OrderVersions:
        assert (
            incremental.table.read().filter(col("order_id") == order_id(1)).count() == 4
        )
    if table_type is Quarantine:
        quarantined_rows = rows(
            incremental.table.read(), "order_id", "held_since", "failed_snapshots"
        )
        assert quarantined_rows == [
            (order_id(2), august_date(3), 1),
            (order_id(3), august_date(2), 1),
        ]
        released_rows = rows(incremental.released.read(), "order_id", "released_on")
        assert released_rows == [
            (order_id(2), august_date(2)),
            (order_id(4), august_date(2)),
            (order_id(FAR), august_date(3)),
        ]


def test_quarantine_records_each_release_and_unidentified_row_once(spark, folder):
    invalid_id_records = [(4, 2, {"order_id": "?"}), (4, 3, {"order_id": None})]
    snapshots_df = snapshots(
        spark,
        (1, 1, INVALID_AMOUNT),
        (2, 1, INVALID_AMOUNT),
        (4, 1, {}),
        *invalid_id_records,
    )
    quarantine = Quarantine(spark, folder)
    for days in ([1], [2, 4], [2, 4]):
        quarantine.merge(filter_by_snapshot_days(snapshots_df, *days))
    released_df = quarantine.released.read()
    assert rows(released_df, "held_since", "released_on", "failed_snapshots") == [
        (august_date(1), august_date(4), 2)
    ]
    assert rows(
        spark.read.parquet(f"{folder}/unidentified"), "order_id", "failed_rules"
    ) == [("?", "R04")]
    assert rows(quarantine.table.read()) == []


def test_insert_new_orders_is_idempotent_and_preserves_existing_rows(spark, folder):
    database = FolderDatabase(spark, folder)
    existing_rows = [(4, order_id(1)), (4, None), (9, order_id(1))]
    database.replace(
        "clean", make_df(spark, f"load_id BIGINT, {CLEAN_SCHEMA}", existing_rows)
    )
    for _ in range(2):
        insert_new_orders(
            make_orders_df(spark, {}, {}, {"order_id": None}),
            database,
            "clean",
            f"{folder}/skipped",
        )
    assert rows(database.read("clean"), "load_id", "order_id") == [
        *existing_rows,
        (10, order_id(2)),
    ]
    skipped_rows = rows(
        spark.read.parquet(f"{folder}/skipped"), "outcome", "first_load_id"
    )
    assert skipped_rows == [
        ("ALREADY_LOADED", 4),
        ("ALREADY_LOADED", 10),
        ("NO_ID", None),
    ]


def test_rebuild_replaces_only_loads_with_mismatched_counts(spark, folder):
    raw_df = make_orders_df(
        spark,
        {"load_id": 1},
        {"load_id": 2},
        {"load_id": 2, **INVALID_AMOUNT},
        schema=SCHEMAS["loaded_raw"],
    )
    warehouse = RepairableWarehouse(spark, folder)
    warehouse.clean.replace(
        make_df(
            spark,
            SCHEMAS["loaded_clean"],
            [(1, "wrong but counted"), (FAR, "left over")],
        )
    )
    assert rows(warehouse.rebuild(raw_df)) == [(2, 1, 0, 1, 0), (FAR, 0, 1, 0, 0)]
    assert rows(warehouse.clean.read(), "load_id", "order_id") == [
        (1, "wrong but counted"),
        (2, order_id(2)),
    ]
    assert rows(warehouse.rebuild(raw_df)) == []
