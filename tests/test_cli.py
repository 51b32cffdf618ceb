"""End-to-end CLI tests, from batch generation to load reconciliation. All orders are synthetic."""

from pathlib import Path

import pytest

from rowproof.cli import main
from tests.helpers import HEADER, rows, snapshots


@pytest.fixture
def rowproof(spark, capsys):
    """Provide a function that runs a CLI command, asserts its exit status, and returns its output without spaces."""

    def run(command, status=0):
        assert main(command.split()) == status
        return "".join(capsys.readouterr()).replace(" ", "")

    return run


def test_generate_validate_load_and_reconcile(rowproof, folder):
    batch_args = f"{folder}/damaged_orders --output {folder}/out"
    database_args = f"--database {folder}/db"
    assert "|INVALID_DATE|25|" in rowproof(f"--id-digits 5 generate --output {folder}")
    report = rowproof(
        f"--id-digits 5 validate {batch_args} --answer-key {folder}/answer_key"
    )
    assert "|2000|1840|160|92.0|" in report
    assert "|0|0|true|" in report
    assert "|orders_clean|1840|" in rowproof(f"load {batch_args} {database_args}")
    assert rowproof(f"reconcile {database_args}").count("|PASS|true|") == 9

    Path(folder, "own.sql").write_text(
        "SELECT 'all_rows_valid', 0, count(*), 'FAIL' FROM failed_records;"
    )
    report = rowproof(f"reconcile {database_args} --sql {folder}/own.sql", status=1)
    assert "|all_rows_valid|0.00|160.00|FAIL|false|" in report
    assert report.count("|PASS|false|") == 9


def test_processes_plain_csv_through_landing_store(rowproof, folder):
    Path(folder, "orders.csv").write_text(
        f"{HEADER}\nORD000000001,c,2026-01-05,7.5,Pending\nORD000000002,N/A,,x,\n"
    )
    store_args = f"--store {folder}/store"
    assert "norawfile" in rowproof(
        f"validate-latest {store_args} --output {folder}/out", status=1
    )
    rowproof(f"land {folder}/orders.csv {store_args} --date 2026-08-01")
    assert "|2|1|1|50.0|" in rowproof(
        f"validate-latest {store_args} --output {folder}/out"
    )
    assert "|2026-08-01|failed_records|4|1|" in rowproof(f"publish {store_args}")
    assert "|2026-08-01|true|" in rowproof(f"list {store_args} --prefix raw/")
    report = rowproof(
        f"run {folder}/orders.csv {store_args} --database {folder}/db --date 2026-08-02"
    )
    assert report.count("|PASS|true|") == 9


def test_processes_externally_delivered_file_end_to_end(rowproof, spark, folder):
    partition_dir = Path(folder, "store/raw/orders/date=2026-08-01")
    partition_dir.mkdir(parents=True)
    (partition_dir / "orders.csv").write_text(
        f"{HEADER}\nORD000000001,c,2026-01-05,7.5,Pending\nORD000000001,N/A,,x,\n"
    )
    store_args = f"--store {folder}/store"
    database_args = f"--database {folder}/db"
    assert "|2026-08-01|failed_records|5|1|" in rowproof(f"publish {store_args}")
    assert "|orders_raw|2|" in rowproof(
        f"load {partition_dir} --output {folder}/store/results/date=2026-08-01 {database_args}"
    )
    assert rowproof(f"reconcile {database_args}").count("|PASS|true|") == 9

    rowproof(f"validate-latest {store_args} --output {folder}/out")
    assert "|validation_runs|2|" in rowproof(
        f"load {folder}/out/records --output {folder}/out {database_args}"
    )
    rowproof(f"--show 1 list {store_args} --save {folder}/keys")
    files = [path for path in Path(folder, "store").rglob("[!._]*") if path.is_file()]
    assert spark.read.parquet(f"{folder}/keys").count() == len(files) > 3


def test_backfill_stream_and_merge_snapshots(rowproof, spark, folder):
    snapshots_path = f"{folder}/exports.parquet"
    snapshots(spark, (1, 1, {}), (2, 1, {"amount": "7"})).write.parquet(snapshots_path)
    assert "|2026-08-02|1|1|0|0|100.0|" in rowproof(
        f"backfill {snapshots_path} --output {folder}/backfill"
    )
    assert "|7.0|" in rowproof(
        f"stream upsert {snapshots_path} --output {folder}/stream"
    )
    assert "reads3folders" in rowproof(
        f"stream balance {snapshots_path} --output {folder}/balance", status=1
    )
    rowproof(f"merge versions {snapshots_path} --output {folder}/versions")
    assert rows(
        spark.read.parquet(f"{folder}/versions/versions"), "version_no", "amount"
    ) == [(1, 100.5), (2, 7.0)]


def test_multi_load_reconciliation_and_built_in_query(
    rowproof, spark, small_data, folder
):
    table_args = "--tables loaded_raw loaded_clean loaded_failures loaded_summary --load-key load_id"
    assert "Thesechecksfailed" in rowproof(
        f"reconcile --database {small_data} {table_args}", status=1
    )
    rowproof(f"query validation_summary {small_data} --save {folder}/summary")
    assert spark.read.parquet(f"{folder}/summary").count() == 10
