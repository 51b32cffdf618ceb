"""Tests for CSV I/O, the landing store, versioned tables and scratch space. Malformed files are synthetic."""

import csv
import io
import random
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, floor, lit

from rowproof.errors import InputError
from rowproof.orders import ORDER_FIELDS
from rowproof.plans import intake
from rowproof.queries.files import scan_typed_csv
from rowproof.sources import exports, folders, objects, scratch
from rowproof.sources.csv import MISSING_TOKENS, read_csv, write_csv
from rowproof.sources.exports import Export, write_export
from rowproof.sources.inputs import read_source, read_orders, read_snapshots
from rowproof.sources.landing import UPLOAD_SCHEMA, LandingStore
from rowproof.sources.raw_files import RawScan, infer_types_by_file
from rowproof.sources.versioned import RETAINED_VERSIONS, VersionedTable
from tests.helpers import (
    HEADER,
    august_date,
    column,
    make_df,
    sort_rows,
    make_orders_df,
    rows,
    snapshots,
    make_landing_store,
)
from tests.hostile_tables import EDGE_CASE_STRINGS, generate_csv_text


def test_csv_round_trip_preserves_values(spark, folder):
    texts = [
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        "\\",
        '\\"',
        "a\0b",
        "\ufeffa",
        "\n\n",
        "z," * 20_000,
    ]
    df = make_df(
        spark,
        "first STRING, id BIGINT, last STRING",
        [(text, row_id, text) for row_id, text in enumerate(texts)],
    )
    write_csv(df, folder)
    assert rows(read_csv(spark, folder, df.schema)) == rows(df)


def test_text_csv_preserves_invalid_values_and_converts_missing_tokens_to_null(
    spark, tmp_path
):
    lines = [
        "a,b",
        *(f'{token},"{token}"' for token in MISSING_TOKENS),
        "",
        '007," NA"',
        '"x\ny","say ""hi"""',
    ]
    (tmp_path / "in.csv").write_bytes(("\ufeff" + "\r\n".join(lines)).encode())
    null_rows = [(row_num, None, None) for row_num in range(2, 2 + len(MISSING_TOKENS))]
    result_df = Export.read(spark, str(tmp_path / "in.csv")).as_text()
    assert rows(result_df, "row_num", "a", "b") == [
        *null_rows,
        (21, "007", " NA"),
        (22, "x\ny", 'say "hi"'),
    ]


def test_csv_round_trip_preserves_microseconds(spark, folder):
    df = make_df(
        spark,
        "id INT, sent_at TIMESTAMP_NTZ",
        [(1, datetime(2026, 3, 8, 2, 30, 0, 123456)), (2, None)],
    )
    write_csv(df, folder)
    assert rows(read_csv(spark, folder, df.schema)) == rows(df)


@pytest.fixture
def splitting_spark(spark, monkeypatch):
    """Return a session that simulates large inputs by reading small files in many splits of many blocks each."""
    monkeypatch.setattr(exports, "BLOCK_BYTES", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('a,b\n1,2\n"3,4\n' + "5,6\n" * 998, "bad.csv ends inside quotes"),
        ("a,b\n\n1,,3\n", "bad.csv has a record with more fields"),
        ("b,a\n1,2\n", "another header than .*bad.csv"),
    ],
    ids=["open quote", "long record", "other header"],
)
def test_malformed_file_raises_error_with_file_name(
    splitting_spark, tmp_path, text, complaint
):
    (tmp_path / "bad.csv").write_text(text)
    (tmp_path / "good.csv").write_text('a,b\n"7",8\n')
    with pytest.raises(InputError, match=complaint):
        Export.read(splitting_spark, str(tmp_path))


def test_row_numbers_follow_file_order_across_files_and_splits(
    splitting_spark, tmp_path
):
    for name, row_nums in {
        "a": range(2, 50),
        "b": range(50, 3000),
        "c": (),
        "d": range(3000, 4000),
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            "\n" * 90 + "".join(f"{line}\n" for line in ("number,more", *row_nums))
        )
    result_df = Export.read(splitting_spark, str(tmp_path)).as_text()
    assert rows(result_df) == [
        (row_num, str(row_num), None) for row_num in range(2, 4000)
    ]


def test_multi_split_read_matches_python_csv_module(splitting_spark, tmp_path):
    fuzz_text = "".join(
        random.Random(5).choices(
            ['"', '"', ",", "é", "a", "\n", "\n", "\r\n", "\r"], k=12_000
        )
    )
    text = f'{"," * 40}\n"{"long\n" * 2000}",x\n{fuzz_text}'
    text += (
        ""
        if list(csv.reader(io.StringIO(f"{text}\nEND", newline="")))[-1] == ["END"]
        else '"'
    )
    (tmp_path / "in.csv").write_bytes(text.encode())
    _, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    assert (
        splitting_spark.read.text(str(tmp_path))
        .select("_metadata.file_block_start")
        .distinct()
        .count()
        > 5
    )
    assert rows(Export.read(splitting_spark, str(tmp_path)).records) == list(
        enumerate(expected, 2)
    )


def test_export_writes_single_sorted_file_and_overwrites_on_rerun(
    spread_spark, tmp_path
):
    df = make_df(
        spread_spark, "n INT, text STRING", list(enumerate(EDGE_CASE_STRINGS * 5))[::-1]
    )
    for export_df in (df.limit(0), df):
        write_export(export_df, f"{tmp_path}/out.csv", ["text", "n"], order_by="n")
        with open(tmp_path / "out.csv", newline="", encoding="utf-8") as file:
            assert list(csv.reader(file)) == [
                ["text", "n"],
                *([text or "", str(n)] for n, text in rows(export_df)),
            ]
    assert [entry.name for entry in tmp_path.iterdir()] == ["out.csv"]


def test_schema_inference_ignores_missing_tokens_and_leaves_dates_as_strings(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text(
        "count,Amount,day,,amount\n1,2.5,2026-03-01,7,3\n2,N/A,2026-03-02,abc,NULL\n"
    )
    inferred_df = read_source(spark, str(tmp_path))
    expected_types = {
        "count": "bigint",
        "Amount_2": "double",
        "day": "string",
        "_4": "string",
        "amount": "double",
    }
    assert inferred_df.dtypes == list(expected_types.items())
    assert rows(inferred_df) == [
        (1, 2.5, "2026-03-01", "7", 3.0),
        (2, None, "2026-03-02", "abc", None),
    ]


def test_types_are_inferred_per_raw_file(spark):
    records = f'"1",{2**63 - 1},{2**63},1e3,N/A,5\n +2 ,{-(2**63)},1,1,,1d\n3,0,1,1'
    files = [
        ("full", f"{HEADER},amount\n{records}"),
        ("headed", HEADER),
        ("unreadable", "a\n1"),
    ]
    inferred_types = rows(
        infer_types_by_file(
            make_df(spark, "object_key STRING, content_text STRING", files)
        )
    )
    assert inferred_types == [
        ("full", 1, "order_id", "bigint", 0, 0, None),
        ("full", 2, "customer_id", "bigint", 0, 0, None),
        ("full", 3, "order_date", "double", 0, 0, None),
        ("full", 4, "amount", "double", 0, 0, None),
        ("full", 5, "status", "double", 3, 0, None),
        ("full", 6, "amount", "string", 1, 1, 3),
        *[
            ("headed", column_no, field, "string", 0, 0, None)
            for column_no, field in enumerate(ORDER_FIELDS, 1)
        ],
    ]


def test_read_orders_casts_parquet_to_strings_and_rejects_missing_columns(
    spark, folder
):
    typed_df = (
        make_orders_df(spark, {}, {})
        .drop("row_num")
        .withColumn("amount", lit(2.5))
        .coalesce(1)
    )
    typed_df.write.parquet(f"{folder}/whole.parquet")
    typed_df.drop("status").write.parquet(f"{folder}/partial.parquet")
    assert rows(read_orders(spark, f"{folder}/whole.parquet"), "row_num", "amount") == [
        (2, "2.5"),
        (3, "2.5"),
    ]
    with pytest.raises(InputError, match="no column status"):
        read_orders(spark, f"{folder}/partial.parquet")


def test_source_row_numbers_must_be_non_null_and_unique(spark, tmp_path):
    (tmp_path / "twice").mkdir()
    for name in "ab":
        (tmp_path / "twice" / f"{name}.csv").write_text(
            f"row_num,{HEADER}\n2,ORD000000001"
        )
    with pytest.raises(InputError, match="row_num 2 more than once"):
        read_orders(spark, str(tmp_path / "twice"))
    snapshots(spark, (1, 1, {}), (2, 1, {"row_num": 2})).write.parquet(
        f"{tmp_path}/two_days"
    )
    assert read_snapshots(spark, f"{tmp_path}/two_days").count() == 2
    make_orders_df(spark, {"row_num": None}).write.parquet(f"{tmp_path}/unnumbered")
    with pytest.raises(InputError, match="without a usable row_num"):
        read_orders(spark, f"{tmp_path}/unnumbered")


def parse_with_csv_module(text):
    """Parse records with Python's csv module, or return [] if unreadable. A sentinel line detects unclosed quotes."""
    *parsed_rows, last_row = filter(
        None, csv.reader(io.StringIO(text.removeprefix("\ufeff") + "\nEND", newline=""))
    )
    header, *records = parsed_rows or [[]]
    if (
        last_row != ["END"]
        or set(ORDER_FIELDS) - set(header)
        or any(len(record) > len(header) for record in records)
    ):
        return []
    padded = [record + [""] * len(header) for record in records]
    values = [
        [record[header.index(field)] for field in ORDER_FIELDS] for record in padded
    ]
    return [
        [None if value in MISSING_TOKENS else value for value in record]
        for record in values
    ]


def test_raw_file_parsing_matches_python_csv_module(spark):
    rng = random.Random(11)
    tokens = ['"', '"', ",", "a", " ", "\n", "\r\n", "\r", "\\"]
    fuzz_texts = [
        HEADER + "\n" + "".join(rng.choices(tokens, k=12)) for _ in range(800)
    ]
    large_texts = [HEADER + '\n"' + '""x' * 30_000 + '",b', HEADER + '\n"a",b' * 20_000]
    texts = [generate_csv_text(rng) for _ in range(300)] + fuzz_texts + large_texts
    files = [(str(index), august_date(1), text) for index, text in enumerate(texts)]
    expected = [
        (snapshot_date, key, file_row, *record)
        for key, snapshot_date, text in files
        for file_row, record in enumerate(parse_with_csv_module(text), 2)
    ]
    scan = RawScan.of(
        make_df(
            spark, "object_key STRING, snapshot_date DATE, content_text STRING", files
        )
    )
    assert rows(scan.records()) == sort_rows(expected)


def test_inventory_accepts_any_prefix_and_store_prevents_path_traversal(
    spark, tmp_path
):
    raw_key = "raw/orders/date=2026-08-01/a.csv"
    landing = make_landing_store(
        spark,
        f"{tmp_path}/the store",
        {raw_key: "é", "raw/orders_test/b.csv": "", "../up.txt": "x"},
    )
    assert rows(landing.inventory("raw/orders/")) == [
        (raw_key, 2, august_date(1), True)
    ]
    assert column(landing.inventory("raw/ord"), "object_key") == [
        raw_key,
        "raw/orders_test/b.csv",
    ]
    assert column(landing.inventory("../"), "object_key") == ["../up.txt"]
    assert (
        rows(landing.inventory("nothing/here/"))
        == rows(landing.inventory(f"{raw_key}/"))
        == []
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["the store"]
    assert column(landing.raw_files(), "object_key") == [raw_key]


def test_externally_written_files_are_read_with_original_names(spark, tmp_path):
    names = [".a.csv", "_b.csv", "c%20d.csv", "e:f.csv"]
    partition_dir = tmp_path / "raw/orders/date=2026-08-01"
    partition_dir.mkdir(parents=True)
    for name in [*names, "_SUCCESS", ".a.csv.crc"]:
        (partition_dir / name).write_text(f"{HEADER}\n{name}")
    landing = LandingStore(spark, str(tmp_path))
    keys = [f"raw/orders/date=2026-08-01/{name}" for name in names]
    assert column(landing.inventory(), "object_key") == keys
    assert rows(
        RawScan.of(landing.raw_files()).records(), "object_key", "order_id"
    ) == list(zip(keys, names))


@pytest.mark.parametrize("step", [1, -1], ids=["file first", "folder first"])
def test_arbitrary_object_keys_round_trip(spark, folder, step, monkeypatch):
    monkeypatch.setattr(objects, "NAMES_PER_BATCH", 2)
    raw_keys = [
        f"raw/orders/date=2026-08-0{day}/{'漢' * length}.csv"
        for day, length in ((1, 30), (2, 300))
    ]
    keys = [
        "",
        "raw",
        "raw/orders",
        "raw/",
        "raw//x",
        *raw_keys,
        f"{raw_keys[0]}/x",
        "a\0b",
        "_SUCCESS",
        f"{objects.ESCAPED}a+",
    ]
    landing = LandingStore(spark, folder)
    landing.put(
        make_df(
            spark, "object_key STRING, content_text STRING", [*zip(keys, keys)][::step]
        ).coalesce(1)
    )
    assert rows(landing.inventory(), "object_key", "size_bytes") == sorted(
        (key, len(key.encode())) for key in keys
    )
    assert rows(landing.raw_files(), "object_key", "content_text") == list(
        zip(raw_keys, raw_keys)
    )
    assert list(landing.dates()) == [august_date(2), august_date(1)]


def test_require_latest_date_raises_without_raw_files(spark, folder):
    landing = make_landing_store(
        spark, folder, {"raw/orders/date=2026-08-01/a.csv.tmp": HEADER}
    )
    with pytest.raises(InputError, match="no raw file"):
        landing.require_latest_date()


def test_empty_batch_overwrites_only_its_partition_and_remains_latest(spark, folder):
    landing = LandingStore(spark, folder)
    snapshots_df = snapshots(
        spark, (1, 1, {"status": " N/A ", "amount": ""}), (2, 1, {}), (2, 2, {})
    )
    landing.land_snapshots(snapshots_df)
    assert rows(landing.read_landed()) == rows(snapshots_df)
    landing.land(make_orders_df(spark), august_date(2))
    assert rows(landing.read_landed()) == rows(snapshots_df)[:1]
    assert landing.latest_date() == august_date(2)


@pytest.fixture
def table(spark, folder):
    versioned_table = VersionedTable(spark, folder, "id BIGINT", floor(col("id") / 10))
    versioned_table.replace(spark.range(30))
    return versioned_table


def test_rewrite_replaces_only_affected_shards(spark, table):
    table.rewrite(
        spark.range(12, 13), lambda existing_df: existing_df.filter("id = 15")
    )
    assert column(table.read(), "id") == [*range(10), 15, *range(20, 30)]
    assert [Path(path).parts[-2:] for path in table.superseded()] == [
        ("version=1", "shard=1")
    ]


def test_all_rows_can_be_deleted_from_shard(spark, table):
    table.rewrite(spark.range(1), lambda existing_df: existing_df.limit(0))
    assert column(table.read(), "id") == list(range(10, 30))
    table.replace(spark.range(2))
    assert column(table.read(), "id") == [0, 1]
    assert [Path(path).name for path in table.superseded()] == [
        "version=1",
        "version=2",
    ]


def test_rewrite_cannot_overwrite_unread_shard(spark, table):
    with pytest.raises(PySparkException, match="outside the shards"):
        table.rewrite(
            spark.range(1),
            lambda existing_df: existing_df.unionByName(spark.range(25, 26)),
        )
    assert column(table.read(), "id") == list(range(30))


def test_failed_rewrite_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException):
        table.rewrite(
            spark.range(30),
            lambda existing_df: existing_df.filter(
                assert_true(col("id") < 25).isNull()
            ),
        )
    spark.range(99, 100).write.parquet(f"{table.path}/version=2/shard=9")
    assert column(table.read(), "id") == list(range(30))
    table.rewrite(spark.range(1), lambda existing_df: existing_df)
    assert (table.version(), column(table.read(), "id")) == (3, list(range(30)))


def test_repeated_commits_retain_fixed_number_of_versions(spark, table):
    def commit_until(version):
        while table.version() < version:
            table.replace(
                spark.range(10, 10 + table.version() % 10 + 1, numPartitions=1),
                shards=[1],
            )
        return len(table.superseded()), len(list(Path(table.path).glob("*/shard=*")))

    assert (
        commit_until(5)
        == commit_until(50)
        == (RETAINED_VERSIONS - 1, RETAINED_VERSIONS + 2)
    )
    assert column(table.read(), "id") == list(range(30))


def test_writer_preserves_versions_from_earlier_runs(spark, table):
    reopened_table = VersionedTable(spark, table.path, "id BIGINT")
    for _ in range(RETAINED_VERSIONS + 1):
        reopened_table.replace(spark.range(1))
    assert [Path(path).name for path in reopened_table.superseded()] == [
        "version=1",
        "version=3",
        "version=4",
    ]


def test_scratch_folders_are_created_in_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None) or ""
    first_path = scratch.scratch_folder(spark, "a")
    second_path = scratch.scratch_folder(spark, "a")
    assert first_path != second_path
    assert first_path.startswith(checkpoint_dir)


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    before = scratch.scratch_folder(spark, "a")
    with scratch.scratch_scope():
        inside = scratch.scratch_folder(spark, "a")
        assert folders.exists(spark, inside)
    after = scratch.scratch_folder(spark, "a")
    assert [folders.exists(spark, path) for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.materialize(spark.range(3)).count() == 3
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.scratch_folder(spark, "a")


def test_type_inference_is_not_much_slower_for_one_large_file_than_many_small_files(
    spark, folder
):
    def time_inference(num_files: int, records_per_file: int) -> float:
        keys = [
            f"raw/orders/date=2026-08-01/{index:03}.csv" for index in range(num_files)
        ]
        malformed_key = "raw/orders/date=2026-08-01/broken.csv"
        root = f"{folder}/{num_files}"
        text = f"{HEADER}\n" + "7,C1,2026-08-01,1.5,Shipped\n" * records_per_file
        landing = make_landing_store(
            spark, root, dict.fromkeys(keys, text) | {malformed_key: '"cut'}
        )
        start = time.monotonic()
        inferred_types = rows(
            intake.infer_types(landing, root),
            "object_key",
            "column_no",
            "inferred_type",
        )
        elapsed = time.monotonic() - start
        expected_types = ["bigint", "string", "string", "double", "string"]
        assert inferred_types == [
            (key, *entry) for key in keys for entry in enumerate(expected_types, 1)
        ]
        assert rows(spark.read.parquet(f"{root}/unreadable")) == [
            (malformed_key, "UNCLOSED_QUOTE", '"cut')
        ]
        return elapsed

    assert 4 * time_inference(num_files=200, records_per_file=30) > time_inference(
        num_files=1, records_per_file=6000
    )


@pytest.fixture
def large_batches(spark, monkeypatch):
    """Count Arrow batches over 2 MB in the input (``given``) and output (``made``) of Python tasks."""
    counts = {
        direction: spark.sparkContext.accumulator(0) for direction in ("given", "made")
    }
    dataframe_class = type(spark.range(0))
    original_map_in_arrow = dataframe_class.mapInArrow

    def count_large_batches(direction, batches):
        for batch in batches:
            counts[direction].add(int(batch.nbytes > 2 << 20))
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batches: count_large_batches(
                "made", func(count_large_batches("given", batches))
            ),
            schema,
        )

    monkeypatch.setattr(dataframe_class, "mapInArrow", instrumented_map_in_arrow)
    return counts


def generate_large_files() -> dict[str, str]:
    """Generate 6 MB of raw files, each containing one order whose ID is the file index."""
    texts = (
        f"{HEADER},remark\n{index},C1,2026-08-01,1.5,Shipped,{'x' * 20_000}\n"
        for index in range(300)
    )
    return {
        f"raw/orders/date=2026-08-01/{index:03}.csv": text
        for index, text in enumerate(texts)
    }


def test_uploads_are_written_in_small_batches(spark, folder, large_batches):
    files = generate_large_files()
    uploads = [
        (index, key, datetime(2026, 8, 1), files[key])
        for index, key in enumerate(files)
    ]
    make_df(spark, UPLOAD_SCHEMA, uploads).coalesce(1).write.parquet(
        f"{folder}/order_uploads.parquet"
    )
    typed_rows = rows(scan_typed_csv(spark, folder), "object_key", "order_id", "amount")
    assert typed_rows == [(key, str(index), 1.5) for index, key in enumerate(files)]
    assert large_batches["given"].value == 0


def test_raw_files_are_read_in_small_batches(spark, folder, large_batches):
    session = spark.newSession()
    files = generate_large_files()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    records_df = intake.ingest_snapshots(
        make_landing_store(session, folder, files), folder
    )
    expected = [(index + 2, key, str(index)) for index, key in enumerate(files)]
    assert rows(records_df, "row_num", "object_key", "order_id") == expected
    assert large_batches["made"].value == 0
