"""Queries that run a job end to end, including reruns and restarts, and return its persisted output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from rowproof.operators.tally import stack
from rowproof.orders import (
    ORDER_FIELDS,
    RUN_SCHEMA,
    STANDARD_POLICY,
    get_snapshot_dates,
)
from rowproof.plans import batch, loading, publishing
from rowproof.plans.backfill import Backfill
from rowproof.plans.daily_run import run_daily_pipeline
from rowproof.plans.maintenance import RepairableWarehouse, insert_new_orders
from rowproof.plans.merging import CurrentOrders, OrderVersions, Quarantine
from rowproof.queries import shared_sql as sql
from rowproof.queries.tables import (
    order_snapshots,
    read_table,
    read_source_orders,
    validate_source_orders,
)
from rowproof.sources.database import FolderDatabase
from rowproof.sources.landing import LandingStore
from rowproof.sources.scratch import materialize, scratch_folder

LOAD_TIMES = (datetime(2026, 9, 2, 6), datetime(2026, 9, 2, 7))


def _create_scratch_store(spark: SparkSession) -> LandingStore:
    return LandingStore(spark, scratch_folder(spark, "store")).create()


def _create_scratch_database(spark: SparkSession) -> FolderDatabase:
    return FolderDatabase(spark, scratch_folder(spark, "database"))


def _create_database_with_history(spark: SparkSession, data_dir: str) -> FolderDatabase:
    database = _create_scratch_database(spark)
    database.replace(
        loading.HISTORY_TABLE, read_table(spark, data_dir, "load_runs").drop("load_id")
    )
    return database


def validate_orders_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the batch, write CSV outputs and compare per-rule failure counts with the ground truth."""
    output_dir = scratch_folder(spark, "outputs")
    result = batch.validate_batch(read_source_orders(spark, data_dir), output_dir)
    score = batch.score_batch(
        result, read_table(spark, data_dir, "planted_defects"), output_dir
    )
    return result.with_figures(score.by_rule().drop("missed", "false_alarms"))


VALIDATE_ORDERS_BATCH_SQL = f"""
SELECT rule_id, rule_name, expected, found, if(expected = found, 'PASS', 'FAIL') AS result,
    total_records, valid_records, failed_records, {sql.QUALITY_PCT}
FROM {sql.COUNTS_VS_ANSWER_KEY}, (SELECT {sql.RECORD_COUNTS} FROM {sql.SOURCE})"""


def write_result_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid rows, failure log and summary as CSV, and count the records in each."""
    outputs = batch.validate_batch(
        read_source_orders(spark, data_dir), scratch_folder(spark, "outputs")
    ).outputs
    output_dfs = {
        batch.VALID_OUTPUT: outputs.valid,
        batch.LOG_OUTPUT: outputs.log,
        batch.SUMMARY_OUTPUT: outputs.summary,
    }
    return stack(
        df.agg(lit(name).alias("output_name"), count("*").alias("record_count"))
        for name, df in output_dfs.items()
    )


WRITE_RESULT_CSV_SQL = f"""
SELECT 'orders_valid' AS output_name, count(*) AS record_count FROM {sql.SOURCE} WHERE len(failed) = 0
UNION ALL SELECT 'failed_records', count(*) FROM {sql.SOURCE_LOG}
UNION ALL SELECT 'validation_summary', 10"""


def _load_and_count_rows(
    spark: SparkSession,
    data_dir: str,
    database: FolderDatabase,
    run_times: tuple[datetime, ...],
) -> DataFrame:
    orders_df = read_source_orders(spark, data_dir).select("row_num", *ORDER_FIELDS)
    output_dir = scratch_folder(spark, "outputs")
    batch.validate_batch(orders_df, output_dir)
    for run_time in run_times:
        loading.load_results(orders_df, output_dir, database, run_time)
    return loading.count_table_rows(database)


def _table_sizes_sql(history_count_sql: str) -> str:
    return f"""
SELECT replace(output_name, 'orders_valid', 'orders_clean') AS table_name, record_count AS row_count
FROM ({WRITE_RESULT_CSV_SQL})
UNION ALL SELECT 'orders_raw', count(*) FROM orders_source
UNION ALL SELECT 'validation_runs', {history_count_sql}"""


def load_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch twice into a database with existing run history and return each table's row count."""
    return _load_and_count_rows(
        spark, data_dir, _create_database_with_history(spark, data_dir), LOAD_TIMES
    )


LOAD_RESULT_TABLES_SQL = _table_sizes_sql("(SELECT count(*) + 2 FROM load_runs)")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count after the initial load into an empty database."""
    return _load_and_count_rows(
        spark, data_dir, _create_scratch_database(spark), LOAD_TIMES[:1]
    )


TABLE_ROW_COUNTS_SQL = _table_sizes_sql("1")


def append_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch's metrics to the run history and return the updated table."""
    database = _create_database_with_history(spark, data_dir)
    loading.record_run(
        database, validate_source_orders(spark, data_dir).metrics(), LOAD_TIMES[0]
    )
    return database.read(loading.HISTORY_TABLE, RUN_SCHEMA)


APPEND_RUN_HISTORY_SQL = f"""
SELECT * EXCLUDE (load_id) FROM load_runs
UNION ALL SELECT TIMESTAMP '2026-09-02 06:00:00', {sql.RECORD_COUNTS}, {sql.QUALITY_PCT} FROM {sql.SOURCE}"""


def land_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every snapshot as CSV, rerun the latest date and summarize each date partition."""
    snapshots_df = order_snapshots(spark, data_dir)
    landing = _create_scratch_store(spark)
    landing.land_snapshots(snapshots_df)
    if latest_date := landing.latest_date():
        landing.land(
            snapshots_df.filter(col("snapshot_date") == latest_date), latest_date
        )
    return publishing.summarize_landed_snapshots(landing)


LAND_RAW_SNAPSHOT_SQL = f"""
SELECT snapshot_date, 'raw/orders/date=' || snapshot_date AS folder, count(*) AS record_count,
    min(row_num) AS first_row_num, max(row_num) AS last_row_num,
    sum(len([text FOR text IN [{sql.FIELDS}] IF coalesce(text, '') = '']))::BIGINT AS empty_fields,
    sum(length(concat({sql.FIELDS})))::BIGINT AS total_chars
FROM order_snapshots GROUP BY snapshot_date"""


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every snapshot, then read only the latest date partition from the store."""
    landing = _create_scratch_store(spark)
    landing.land_snapshots(order_snapshots(spark, data_dir))
    return landing.read_landed(landing.require_latest_date())


READ_LATEST_SNAPSHOT_SQL = (
    "SELECT * FROM order_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER ()"
)


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every snapshot's outputs, rerun the latest date and count the published records."""
    snapshots_df = order_snapshots(spark, data_dir)
    landing = _create_scratch_store(spark)
    snapshot_dates = get_snapshot_dates(snapshots_df)
    for dates_to_publish in (snapshot_dates, snapshot_dates[-1:]):
        publishing.publish_snapshots(landing, snapshots_df, dates_to_publish)
    return publishing.count_published_records(landing, snapshot_dates)


PUBLISH_RESULTS_SQL = f"""
WITH days AS (
    SELECT snapshot_date, {sql.RECORD_COUNTS}, sum(len(failed))::BIGINT AS entries FROM {sql.SNAPSHOTS} GROUP BY ALL)
SELECT snapshot_date, 'orders_valid' AS output_name, valid_records AS record_count, valid_records AS source_rows
FROM days
UNION ALL SELECT snapshot_date, 'failed_records', entries, failed_records FROM days
UNION ALL SELECT snapshot_date, 'validation_summary', 10, NULL FROM days"""


def end_to_end_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the batch and return the nine check results with the run's record counts."""
    database = _create_scratch_database(spark)
    checks_df = run_daily_pipeline(
        read_source_orders(spark, data_dir),
        _create_scratch_store(spark),
        database,
        STANDARD_POLICY.as_of,
        strict=False,
    ).checks
    latest_counts = max_by(
        struct("total_records", "valid_records", "failed_records"), "run_timestamp"
    )
    latest_run = (
        database.read(loading.HISTORY_TABLE, RUN_SCHEMA).agg(latest_counts).scalar()
    )
    return checks_df.withColumn("run", latest_run).select(*checks_df.columns, "run.*")


END_TO_END_QUALITY_RUN_SQL = rf"""
WITH raw AS (
    SELECT 0 AS load_id, row_num,
        [text FOR text IN [COLUMNS('order_id|customer_id|order_date|amount|status')] IF text NOT IN {sql.MISSING}][1]
        AS "\0"
    FROM orders_source),
batch AS (SELECT * FROM {sql.validated_table_sql("raw")}),
clean AS (SELECT * REPLACE (number AS amount) FROM batch WHERE len(failed) = 0),
log AS (SELECT *, unnest(failed) AS rule_name FROM batch),
summary AS (SELECT load_id, rule_name, count(*) AS failed_count FROM log GROUP BY ALL)
SELECT * FROM ({sql.suite("raw", "clean", "log", "summary")}), (SELECT {sql.RECORD_COUNTS} FROM batch)"""


def resume_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all snapshots, stop just before committing the last dates, resume and return the history."""
    snapshots_df = order_snapshots(spark, data_dir)
    backfill_dir = scratch_folder(spark, "backfill")
    latest_date = snapshots_df.agg(F.max("snapshot_date")).first()[0]
    Backfill(spark, backfill_dir).run(
        snapshots_df, should_stop=lambda dates: latest_date in dates
    )
    resumed_backfill = Backfill(spark, backfill_dir)
    resumed_backfill.run(snapshots_df)
    return resumed_backfill.history.read()


RESUME_SNAPSHOT_BACKFILL_SQL = f"""
SELECT snapshot_date, {sql.RECORD_COUNTS}, sum(len(failed))::BIGINT AS violations, {sql.QUALITY_PCT}
FROM {sql.SNAPSHOTS} GROUP BY snapshot_date"""


def _merge_incrementally(
    target: CurrentOrders | OrderVersions | Quarantine, snapshots: DataFrame
) -> DataFrame:
    """Merge all dates except the latest, then merge the latest twice to simulate a retry."""
    snapshot_date = col("snapshot_date")
    latest_date = snapshots.agg(F.max("snapshot_date")).first()[0]
    for date_filter in (
        snapshot_date < latest_date,
        snapshot_date == latest_date,
        snapshot_date == latest_date,
    ):
        target.merge(snapshots.filter(date_filter))
    return target.table.read()


def upsert_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert snapshots incrementally and return the latest valid record for each order that was ever valid."""
    return _merge_incrementally(
        CurrentOrders(spark, scratch_folder(spark, "current")),
        order_snapshots(spark, data_dir),
    )


UPSERT_CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, day AS order_date, number AS amount, status,
    min(snapshot_date) OVER (PARTITION BY order_id) AS first_snapshot, snapshot_date AS last_snapshot
FROM {sql.OBSERVATIONS} WHERE len(failed) = 0
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY order_id)"""


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the SCD Type 2 history of valid orders, with effective dates for each version."""
    return _merge_incrementally(
        OrderVersions(spark, scratch_folder(spark, "versions")),
        order_snapshots(spark, data_dir),
    )


ORDER_VERSION_HISTORY_SQL = f"""
SELECT order_id, (row_number() OVER life)::INT AS version_no, customer_id, day AS order_date, number AS amount, status,
    snapshot_date AS valid_from, lead(snapshot_date) OVER life AS valid_to
FROM (
    SELECT * FROM {sql.OBSERVATIONS} WHERE len(failed) = 0
    QUALIFY (customer_id, day, number, status) IS DISTINCT FROM
        lag((customer_id, day, number, status)) OVER (PARTITION BY order_id ORDER BY snapshot_date))
WINDOW life AS (PARTITION BY order_id ORDER BY snapshot_date)"""


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshots incrementally and return the orders still in quarantine."""
    return _merge_incrementally(
        Quarantine(spark, scratch_folder(spark, "quarantine")),
        order_snapshots(spark, data_dir),
    )


QUARANTINE_RELEASE_SQL = f"""
WITH sightings AS {sql.OBSERVATIONS}
SELECT order_id, min(snapshot_date) AS held_since, max(snapshot_date) AS last_seen, count(*) AS failed_snapshots,
    arg_max({sql.FAILED_RULES}, snapshot_date) AS failed_rules
FROM sightings held
WHERE NOT EXISTS (
    FROM sightings WHERE order_id = held.order_id AND snapshot_date >= held.snapshot_date AND len(failed) = 0)
GROUP BY order_id"""


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new valid orders into a copy of the clean table, rerun and return the first run's outcomes."""
    database = _create_scratch_database(spark)
    database.replace(loading.CLEAN_TABLE, read_table(spark, data_dir, "loaded_clean"))
    valid_df = materialize(
        validate_source_orders(spark, data_dir)
        .valid_rows()
        .select("row_num", *ORDER_FIELDS)
    )
    first_run_df = insert_new_orders(
        valid_df, database, loading.CLEAN_TABLE, scratch_folder(spark, "skipped")
    )
    insert_new_orders(
        valid_df, database, loading.CLEAN_TABLE, scratch_folder(spark, "skipped")
    )
    return first_run_df


APPEND_NEW_ORDERS_SQL = f"""
SELECT row_num, order_id,
    CASE WHEN order_id IS NULL THEN 'NO_ID' WHEN min(load_id) IS NULL THEN 'INSERTED' ELSE 'ALREADY_LOADED' END
        AS outcome,
    min(load_id) AS first_load_id
FROM {sql.SOURCE} LEFT JOIN loaded_clean USING (order_id) WHERE len(failed) = 0 GROUP BY row_num, order_id"""


def rebuild_failed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild loads with mismatched row counts in a copy of the warehouse and return the changes per load."""
    warehouse = RepairableWarehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.clean.replace(read_table(spark, data_dir, "loaded_clean"))
    warehouse.log.replace(read_table(spark, data_dir, "loaded_failures"))
    return warehouse.rebuild(read_table(spark, data_dir, "loaded_raw"))


REBUILD_FAILED_LOADS_SQL = f"""
WITH broken AS (
    SELECT load_id FROM (
        SELECT load_id, 1 AS sign FROM loaded_raw UNION ALL SELECT load_id, -1 FROM loaded_clean
        UNION ALL SELECT load_id, -1 FROM loaded_failures GROUP BY load_id, row_num)
    GROUP BY load_id HAVING sum(sign) <> 0),
raw AS {sql.validated_table_sql("loaded_raw", "load_id")},
new_clean AS (SELECT load_id, order_id, customer_id, order_date, number, status FROM raw WHERE len(failed) = 0),
old_clean AS (FROM loaded_clean),
new_log AS (SELECT load_id, row_num, unnest(failed) FROM raw),
old_log AS (SELECT load_id, row_num, rule_id FROM loaded_failures)
SELECT load_id,
    (SELECT count(*) FROM (FROM new_clean EXCEPT ALL FROM old_clean) WHERE load_id = broken.load_id) AS clean_added,
    (SELECT count(*) FROM (FROM old_clean EXCEPT ALL FROM new_clean) WHERE load_id = broken.load_id) AS clean_removed,
    (SELECT count(*) FROM (FROM new_log EXCEPT ALL FROM old_log) WHERE load_id = broken.load_id) AS log_added,
    (SELECT count(*) FROM (FROM old_log EXCEPT ALL FROM new_log) WHERE load_id = broken.load_id) AS log_removed
FROM broken"""
