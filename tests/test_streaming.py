"""Tests for crash recovery and late data in streaming jobs. Orders and files are synthetic; crashes are simulated."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowproof.orders import FEED_SCHEMA, ORDER_FIELDS
from rowproof.streaming import intake, monitors
from rowproof.streaming.replay import replay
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


def make_sent_orders_df(spark, *order_specs):
    """Build a DataFrame of feed orders from (day of August, field overrides) pairs."""
    row_overrides = [
        {"feed": "web", "sent_at": datetime(2026, 8, day, 12), **overrides}
        for day, overrides in order_specs
    ]
    return make_orders_df(spark, *row_overrides, schema=FEED_SCHEMA)


def crash_before_commit(job, run, monkeypatch):
    """Simulate a crash after the next micro-batch is written but before Spark commits it."""
    original_write_batch = job.write_batch

    def write_and_crash(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(job, "write_batch", write_and_crash)
        run()


def test_order_id_state_survives_crash_and_rows_are_routed_exactly_once(
    spark, folder, monkeypatch
):
    job = intake.ValidateOrders(spark, folder)
    input_df = make_sent_orders_df(
        spark,
        (1, INVALID_AMOUNT),
        (1, {}),
        (1, {"order_id": order_id(2)}),
        (1, {"order_id": order_id(1)}),
        (1, {}),
    )
    crash_before_commit(
        job, lambda: replay(job, [input_df.filter("row_num < 5")]), monkeypatch
    )
    routed_df = replay(job, [input_df.filter("row_num >= 5")])
    assert rows(routed_df, "row_num", "failed_rules") == [
        (2, "R08"),
        (3, ""),
        (4, "R05"),
        (5, "R05"),
        (6, ""),
    ]
    assert column(spark.read.parquet(f"{folder}/valid"), "row_num") == [3, 6]


def test_order_micro_batch_is_read_by_one_stage_without_caching(
    spread_spark, folder, monkeypatch
):
    job = intake.ValidateOrders(spread_spark, folder)
    stages = []
    is_cached = []
    original_write_batch = job.write_batch

    def write_and_record(batch_df, batch_id):
        is_cached.append(batch_df.is_cached)
        stages.extend(
            get_executed_stages(
                spread_spark, lambda: original_write_batch(batch_df, batch_id)
            )
        )

    monkeypatch.setattr(job, "write_batch", write_and_record)
    replay(
        job, [make_sent_orders_df(spread_spark, *[(1, {}), (1, INVALID_AMOUNT)] * 5)]
    )
    # Stages: shuffle IDs to the state store, match orders to their ID's first row number, then write each output.
    assert [stage.shuffleWriteRecords() for stage in stages] == [10, 20, 0, 0]
    assert is_cached == [False]


def test_routing_handles_null_ids_duplicates_and_empty_batches_without_changing_fields(
    spark, folder
):
    null_id = {"order_id": None}
    duplicate = {"row_num": 9, "order_id": order_id(9)}
    row_overrides = [
        null_id,
        null_id,
        dict.fromkeys(ORDER_FIELDS),
        *[{"order_id": ""}] * 2,
        duplicate,
        duplicate,
    ]
    input_df = make_orders_df(
        spark,
        *row_overrides,
        *[{**duplicate, "row_num": 10}] * 2,
        {**duplicate, "row_num": None},
        schema=FEED_SCHEMA,
    )
    routed_df = replay(
        intake.ValidateOrders(spark, folder), [input_df.limit(0), input_df]
    )
    assert rows(routed_df, "row_num", "failed_rules") == [
        *[(2, ""), (3, ""), (4, "R01,R02,R03,R10"), (5, "R04"), (6, "R04")],
        *[(9, ""), (9, ""), (10, "R05"), (10, "R05"), (None, "R05")],
    ]
    valid_df, quarantine_df = (
        spark.read.parquet(f"{folder}/{output}").drop("batch_id")
        for output in ("valid", "quarantine")
    )
    assert valid_df.dtypes == input_df.dtypes
    assert rows(valid_df.union(quarantine_df.drop("failed_rules"))) == rows(input_df)


def test_delivery_is_written_exactly_once_when_batch_is_retried(
    spark, folder, monkeypatch
):
    job = intake.DeduplicateDeliveries(spark, folder)
    replay(job, [make_sent_orders_df(spark, (9, {}))])
    crash_before_commit(
        job,
        lambda: replay(
            job, [make_sent_orders_df(spark, (9, {}), (9, {"sent_at": None}))]
        ),
        monkeypatch,
    )
    deliveries_df = replay(
        job,
        [
            make_sent_orders_df(
                spark, (9, INVALID_AMOUNT), (9, {"sent_at": None}), (1, {})
            )
        ],
    )
    assert column(deliveries_df, "order_id") == [
        order_id(number) for number in (1, 1, 2, 3)
    ]


def test_upsert_never_overwrites_order_with_stale_or_invalid_row(
    spark, folder, monkeypatch
):
    job = intake.UpsertOrders(spark, folder)
    newer_df = snapshots(
        spark,
        (5, 1, {"amount": "5"}),
        (5, 1, {"amount": "6"}),
        (6, 1, INVALID_AMOUNT),
        (6, 2, {"order_id": None}),
    )
    crash_before_commit(job, lambda: replay(job, [newer_df]), monkeypatch)
    current_df = replay(job, [snapshots(spark, (4, 1, {"amount": "4"}))])
    assert rows(current_df, "snapshot_date", "amount") == [(august_date(5), 5.0)]
    assert column(spark.read.parquet(f"{folder}/quarantine"), "failed_rules") == [
        "R08",
        "U01",
    ]


def test_files_are_ingested_exactly_once_and_unreadable_files_do_not_fail_job(
    spark, folder, monkeypatch
):
    def upload_files(files):
        contents_by_key = {
            f"raw/orders/date=2026-08-01/{name}.csv": text
            for name, text in files.items()
        }
        return make_landing_store(spark, f"{folder}/store", contents_by_key)

    job = intake.WatchRawFiles(
        upload_files({"a": f"{HEADER}\nx", "b": "no,such,columns"}), folder
    )
    crash_before_commit(job, job.run, monkeypatch)
    upload_files({"c": f"{HEADER}\nx\ny", "d": "", "_e": f"{HEADER}\nx\ny\nz"})
    for _ in range(2):
        job.run()
    assert column(job.result(), "total_records") == [1, 2, 3]
    assert [
        spark.read.parquet(f"{folder}/{name}").count()
        for name in ("failures", "unreadable")
    ] == [30, 2]


def test_window_counts_survive_crash_and_include_late_rows(spark, folder, monkeypatch):
    job = monitors.QualityWindows(spark, folder)
    crash_before_commit(
        job,
        lambda: replay(job, [make_sent_orders_df(spark, (1, {}), (30, {}))]),
        monkeypatch,
    )
    assert (
        column(
            replay(job, [make_sent_orders_df(spark, (1, INVALID_AMOUNT))]),
            "quality_pct",
        )
        == [50.0] * 4 + [100.0] * 4
    )


def test_late_rows_merge_and_split_incidents(spark, folder):
    job = monitors.QualityIncidents(spark, folder)

    def replay_and_get_incidents(*order_specs):
        incidents_df = replay(job, [make_sent_orders_df(spark, *order_specs)])
        return [
            (start.day, end.day)
            for start, end in rows(incidents_df, "first_day", "last_day")
        ]

    assert replay_and_get_incidents(
        *[(1, INVALID_AMOUNT), (3, INVALID_AMOUNT)] * 3,
        (2, INVALID_AMOUNT),
        (2, INVALID_AMOUNT),
    ) == [(1, 1), (3, 3)]
    assert replay_and_get_incidents((2, INVALID_AMOUNT)) == [(1, 3)]
    assert replay_and_get_incidents(*[(2, {})] * 9) == [(1, 1), (3, 3)]


def test_late_rows_shorten_and_retract_feed_gaps(spark, folder):
    job = monitors.FeedSilences(spark, folder)
    open_gaps_df = replay(
        job, [make_sent_orders_df(spark, (1, {}), (3, {"feed": "store"}))]
    )
    assert rows(open_gaps_df, "feed", "resumed_at", "silent_hours") == [
        ("web", None, 48.0)
    ]
    assert column(
        replay(
            job, [make_sent_orders_df(spark, (2, {"sent_at": datetime(2026, 8, 2, 6)}))]
        ),
        "silent_hours",
    ) == [30.0]
    assert (
        rows(
            replay(
                job,
                [make_sent_orders_df(spark, (3, {"sent_at": datetime(2026, 8, 3)}))],
            )
        )
        == []
    )


def test_reconciliation_mismatch_clears_when_matching_row_arrives(
    spark, folder, monkeypatch
):
    job = monitors.SourceTargetBalance(spark, folder)

    def replay_inputs(raw=(), clean=(), log=()):
        return replay(
            job,
            *[
                [make_df(spark, job.input_schemas[-1], records)]
                for records in (raw, clean, log)
            ],
        )

    crash_before_commit(
        job,
        lambda: replay_inputs(clean=[(1, None), (1, "b")], log=[(1, "a", 2)]),
        monkeypatch,
    )
    assert column(job.result(), "order_id") == ["a", "b", None]
    assert rows(replay_inputs(raw=[(1, None), (1, "a")], log=[(1, "a", 2)])) == [
        (1, "b", 0, 1, 0)
    ]
    assert column(replay_inputs(raw=[(5000, "c")]), "order_id") == ["b", "c"]
    assert [
        shard.name
        for shard in Path(folder).glob(f"table/version={job.table.version()}/shard=*")
    ] == ["shard=5"]
