"""Load upstream deliveries into the warehouse, from one large export or all files in the landing store."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from rowproof.audit.reconciliation import reconcile, require_all_passed
from rowproof.errors import InputError
from rowproof.operators.tally import stack
from rowproof.orders import ORDER_FIELDS, STANDARD_POLICY, OrderPolicy
from rowproof.plans.batch import validate_batch
from rowproof.plans.intake import scan_store, write_partitioned_by_date
from rowproof.plans.loading import load_results, read_loaded_tables
from rowproof.sources.csv import nullify_missing
from rowproof.sources.database import Database
from rowproof.sources.exports import Export
from rowproof.sources.landing import LandingStore, filter_raw_files
from rowproof.sources.scratch import scratch_folder, scratch_scope, store


@scratch_scope()
def ingest_export(
    spark: SparkSession, path: str, database: Database, table: str
) -> None:
    """Overwrite a table with an export's order fields as strings, plus a ``row_number`` in file order.

    An export that cannot be read in full is rejected before the table is modified.
    """
    export = Export.read(spark, path)
    if missing_fields := [
        field for field in ORDER_FIELDS if field not in export.header
    ]:
        raise InputError(f"{path} has no column {', '.join(missing_fields)}")
    columns = [
        nullify_missing(get("fields", export.header.index(field))).alias(field)
        for field in ORDER_FIELDS
    ]
    database.replace(
        table, export.records.select(col("file_row").alias("row_number"), *columns)
    )


@scratch_scope()
def warehouse_deliveries(
    landing: LandingStore,
    database: Database,
    folder: str,
    policy: OrderPolicy = STANDARD_POLICY,
    *,
    strict: bool = True,
) -> DataFrame:
    """Validate, publish, load and reconcile each date's raw files, oldest first, and return the checks per date.

    Writes the ``checks``, the ``unreadable`` files and the full store inventory (``keys``) under ``folder``.
    In ``strict`` mode, a failed check raises ``ChecksFailedError`` after all dates are processed.
    """
    landing.require_latest_date()
    scan = scan_store(landing, folder)
    unreadable_counts = dict(
        filter_raw_files(scan.unreadable()).groupBy("snapshot_date").count().collect()
    )
    records_df = write_partitioned_by_date(
        scan.numbered_records(),
        f"{scratch_folder(landing.spark, 'deliveries')}/records",
    )

    @scratch_scope()
    def process_date(day: date) -> DataFrame:
        batch_df = records_df.filter(col("snapshot_date") == day).select(
            "row_num", *ORDER_FIELDS
        )
        validate_batch(
            batch_df,
            landing.results_folder(day),
            policy.rules,
            number_heading="row_number",
        )
        record_counts = load_results(
            batch_df, landing.results_folder(day), database, datetime.now()
        )
        metrics = {"unreadable_files": unreadable_counts.get(day, 0), **record_counts}
        checks_df = reconcile(read_loaded_tables(database, policy)).select(
            lit(day).alias("snapshot_date"),
            "*",
            *[lit(value).cast("long").alias(name) for name, value in metrics.items()],
        )
        return store(checks_df, f"{folder}/checks/date={day}")

    checks_df = stack([process_date(day) for day in sorted(landing.dates())])
    store(landing.inventory(), f"{folder}/keys")
    if strict:
        require_all_passed(checks_df)
    return checks_df
