"""Queries that replay a table through a streaming job, with restarts, and return the job's persisted output."""

from pyspark.sql import DataFrame, SparkSession

from rowproof.queries import shared_sql as sql
from rowproof.queries.files import PARSED_FILES
from rowproof.queries.tables import (
    order_snapshots,
    read_table,
    read_source_orders,
    read_warehouse,
)
from rowproof.sources.landing import LandingStore, get_latest_uploads
from rowproof.sources.scratch import scratch_folder
from rowproof.streaming import intake, monitors
from rowproof.streaming.replay import replay, split_by_range, split_by_hash


def _shuffled_source(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_hash(read_source_orders(spark, data_dir), "row_num")


def stream_validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source orders as a stream and return each order's destination (valid or quarantine)."""
    job = intake.ValidateOrders(spark, scratch_folder(spark, "stream"))
    return replay(job, split_by_range(read_source_orders(spark, data_dir), "row_num"))


STREAM_VALIDATE_ORDERS_SQL = f"""
SELECT row_num, order_id, if(len(failed) = 0, 'VALID', 'QUARANTINE') AS destination, {sql.FAILED_RULES} AS failed_rules
FROM {sql.SOURCE}"""


def stream_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each raw file once as it arrives in the landing store and return per-file quality metrics."""
    landing = LandingStore(spark, scratch_folder(spark, "store")).create()
    job = intake.WatchRawFiles(landing, scratch_folder(spark, "stream"))
    for batch in split_by_hash(
        read_table(spark, data_dir, "order_uploads"), "object_key"
    ):
        landing.put(get_latest_uploads(batch))
        job.run()
    return job.result()


STREAM_RAW_FILES_SQL = f"""
WITH {PARSED_FILES}
SELECT object_key, snapshot_date, {sql.RECORD_COUNTS}, sum(len(failed))::BIGINT AS violations
FROM {sql.validated_table_sql("numbered", "object_key")} GROUP BY ALL"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of deliveries in which duplicates can arrive arbitrarily late."""
    return replay(
        intake.DeduplicateDeliveries(spark, scratch_folder(spark, "stream")),
        _shuffled_source(spark, data_dir),
    )


STREAM_DROP_RESENDS_SQL = (
    f"SELECT DISTINCT {sql.FIELDS}, feed, sent_at FROM orders_source"
)


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order snapshots and return the latest valid record for each order."""
    job = intake.UpsertOrders(spark, scratch_folder(spark, "stream"))
    return replay(job, split_by_hash(order_snapshots(spark, data_dir), "snapshot_date"))


_FAILS_ALONE = "len([id FOR id IN failed IF id <> 'R05']) > 0"
STREAM_UPSERT_ORDERS_SQL = f"""
SELECT order_id, snapshot_date, row_num, customer_id, day AS order_date, number AS amount, status
FROM {sql.SNAPSHOTS} WHERE id_ok AND NOT {_FAILS_ALONE}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY snapshot_date DESC, row_num) = 1"""


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's quality metrics over 24-hour windows that slide every six hours."""
    return replay(
        monitors.QualityWindows(spark, scratch_folder(spark, "stream")),
        _shuffled_source(spark, data_dir),
    )


STREAM_QUALITY_WINDOWS_SQL = f"""
SELECT feed, time_bucket(INTERVAL 6 HOURS, sent_at) - to_hours(back) AS window_start, count(*) AS total_records,
    count(*) FILTER ({_FAILS_ALONE}) AS failed_records,
    100 * (total_records - failed_records) / total_records AS quality_pct
FROM {sql.SOURCE}, (SELECT unnest([0, 6, 12, 18]) AS back) WHERE sent_at IS NOT NULL GROUP BY feed, window_start"""


def stream_quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days on which a feed's failure rate exceeds 25%."""
    return replay(
        monitors.QualityIncidents(spark, scratch_folder(spark, "stream")),
        _shuffled_source(spark, data_dir),
    )


STREAM_QUALITY_INCIDENTS_SQL = f"""
WITH bad_days AS (
    SELECT feed, sent_at::DATE AS sent_day, count(*) AS size, count(*) FILTER ({_FAILS_ALONE}) AS failing
    FROM {sql.SOURCE} WHERE feed IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY ALL HAVING failing >= 3 AND 4 * failing > size)
SELECT feed, min(sent_day) AS first_day, max(sent_day) AS last_day, sum(size)::BIGINT AS total_records,
    sum(failing)::BIGINT AS failed_records
FROM (SELECT *, sent_day - (row_number() OVER (PARTITION BY feed ORDER BY sent_day))::INT AS incident FROM bad_days)
GROUP BY feed, incident"""


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactivity gaps of at least 24 hours in each feed, including ongoing gaps."""
    return replay(
        monitors.FeedSilences(spark, scratch_folder(spark, "stream")),
        _shuffled_source(spark, data_dir),
    )


STREAM_FEED_SILENCES_SQL = """
SELECT feed, sent_at AS silent_from, lead(sent_at) OVER (PARTITION BY feed ORDER BY sent_at) AS resumed_at,
    (epoch_us(coalesce(resumed_at, max(sent_at) OVER ())) - epoch_us(sent_at)) / 3600e6 AS silent_hours
FROM (SELECT DISTINCT feed, sent_at FROM orders_source WHERE feed IS NOT NULL AND sent_at IS NOT NULL)
QUALIFY silent_hours >= 24"""


def stream_source_target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs whose row counts never reconcile across independent raw, clean and failure log streams."""
    tables = read_warehouse(spark, data_dir)
    batches_per_table = [
        split_by_hash(df, *df.columns) for df in (tables.raw, tables.clean, tables.log)
    ]
    return replay(
        monitors.SourceTargetBalance(spark, scratch_folder(spark, "stream")),
        *batches_per_table,
    )


STREAM_SOURCE_TARGET_BALANCE_SQL = """
SELECT load_id, order_id, count(raw) AS raw_rows, count(clean) AS clean_rows, count(DISTINCT row_num) AS failed_rows
FROM (
    SELECT load_id, order_id, 1 AS raw FROM loaded_raw
    UNION ALL BY NAME SELECT load_id, order_id, 1 AS clean FROM loaded_clean
    UNION ALL BY NAME SELECT load_id, order_id, row_num FROM loaded_failures)
GROUP BY load_id, order_id HAVING raw_rows <> clean_rows + failed_rows"""
