"""Queries over CSV files staged from ``order_uploads`` or exported from ``orders_source``."""

from pyspark.sql import DataFrame, SparkSession

from rowproof.operators.validation import failed_rule_ids
from rowproof.orders import ORDER_FIELDS
from rowproof.plans import deliveries, intake
from rowproof.plans.loading import RAW_TABLE
from rowproof.queries import shared_sql as sql
from rowproof.queries.tables import read_table, read_source_orders
from rowproof.reports.duplicates import find_duplicate_uploads
from rowproof.sources.database import FolderDatabase
from rowproof.sources.exports import write_export
from rowproof.sources.landing import LandingStore, get_latest_uploads, filter_raw_files
from rowproof.sources.raw_files import audit_structure
from rowproof.sources.scratch import scratch_folder

_KEY_DATE = "regexp_extract(object_key, '^raw/orders/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+[.]csv$', 1)"
OBJECTS = f"""(
    SELECT *, {sql.parse_date_sql(_KEY_DATE)} AS snapshot_date FROM order_uploads
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1)"""

# Tokenize each file into fields, each with its trailing comma or line terminator. The tokens cover
# the entire text unless there is an unclosed quote.
PARSED_FILES = rf"""
files AS (
    SELECT object_key, snapshot_date, regexp_replace(content_text, '^\x{{FEFF}}', '') || E'\n' AS text,
        regexp_extract_all(text, '("([^"]|"")*"([^",\r\n][^,\r\n]*)?|[^",\r\n][^,\r\n]*|)[,\r\n]') AS tokens,
        array_to_string(tokens, '') = text AS closed
    FROM {OBJECTS} WHERE snapshot_date IS NOT NULL),
cells AS (
    SELECT *, regexp_replace(token, '[,\r\n]$', '') AS cell,
        count(*) FILTER (NOT suffix(token, ',')) OVER (PARTITION BY object_key ORDER BY place DESC) AS lines_to_end
    FROM (SELECT object_key, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM files WHERE closed)),
lines AS (
    SELECT object_key, row_number() OVER (PARTITION BY object_key ORDER BY lines_to_end DESC) AS file_row,
        list(if(prefix(cell, '"'), replace(regexp_extract(cell, '^"(([^"]|"")*)"', 1), '""', '"')
            || regexp_replace(cell, '^"([^"]|"")*"', ''), cell) ORDER BY place) AS fields
    FROM cells GROUP BY object_key, lines_to_end HAVING count(*) > 1 OR min(cell) <> ''),
headers AS (
    SELECT files.*, coalesce(fields, []) AS header,
        ['order_id', 'customer_id', 'order_date', 'amount', 'status'] AS wanted,
        [list_position(header, name) FOR name IN wanted IF name IN header] AS places,
        [name FOR name IN wanted IF name NOT IN header] AS lacking
    FROM files LEFT JOIN lines ON files.object_key = lines.object_key AND file_row = 1),
structure AS (
    SELECT headers.object_key, snapshot_date, closed, header, places, lacking, count(fields) AS records,
        count(*) FILTER (len(fields) < len(header)) AS shorter, count(*) FILTER (len(fields) > len(header)) AS longer,
        CASE WHEN NOT closed THEN 'UNCLOSED_QUOTE' WHEN len(lacking) > 0 THEN 'MISSING_COLUMN'
            WHEN longer > 0 THEN 'LONG_RECORD' ELSE 'OK' END AS verdict
    FROM headers LEFT JOIN lines ON headers.object_key = lines.object_key AND file_row > 1
    GROUP BY headers.object_key, snapshot_date, closed, header, places, lacking),
records AS (
    SELECT object_key, snapshot_date, file_row,
        kept[1] AS order_id, kept[2] AS customer_id, kept[3] AS order_date, kept[4] AS amount, kept[5] AS status
    FROM (
        SELECT *, [if(fields[place] IN {sql.MISSING}, NULL, fields[place]) FOR place IN places] AS kept
        FROM structure JOIN lines USING (object_key) WHERE verdict = 'OK' AND file_row > 1)),
numbered AS (
    SELECT *, 1 + row_number() OVER (PARTITION BY snapshot_date ORDER BY object_key, file_row) AS row_num
    FROM records)"""


def _build_landing_store(spark: SparkSession, data_dir: str) -> LandingStore:
    landing = LandingStore(spark, scratch_folder(spark, "store")).create()
    landing.put(get_latest_uploads(read_table(spark, data_dir, "order_uploads")))
    return landing


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object in the landing store with its size, snapshot date and latest-snapshot flag."""
    return _build_landing_store(spark, data_dir).inventory()


SNAPSHOT_INVENTORY_SQL = f"""
SELECT object_key, strlen(content_text) AS size_bytes, snapshot_date,
    coalesce(snapshot_date = max(snapshot_date) OVER (), false) AS is_latest
FROM {OBJECTS}"""


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all parseable raw files as string columns, converting missing-value tokens to null."""
    scan = intake.scan_store(
        _build_landing_store(spark, data_dir), scratch_folder(spark, "intake")
    )
    return scan.records().drop("snapshot_date")


SCAN_RAW_CSV_SQL = (
    f"WITH {PARSED_FILES} SELECT object_key, file_row, {sql.FIELDS} FROM records"
)


def scan_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records with typed dates and amounts, quarantining records that fail to parse."""
    return intake.read_typed(
        _build_landing_store(spark, data_dir), scratch_folder(spark, "intake")
    ).drop("snapshot_date")


SCAN_TYPED_CSV_SQL = f"""
WITH {PARSED_FILES}
SELECT object_key, file_row, order_id, customer_id, day AS order_date, number AS amount, status
FROM {sql.validated_table_sql("numbered")} WHERE NOT list_has_any(failed, ['R06', 'R09'])"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each parseable raw file and count the non-numeric values that force a string type."""
    return intake.infer_types(
        _build_landing_store(spark, data_dir), scratch_folder(spark, "intake")
    )


INFER_CSV_TYPES_SQL = f"""
WITH {PARSED_FILES},
named AS (
    SELECT object_key, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM structure WHERE verdict = 'OK'),
valued AS (
    SELECT named.*, file_row, if(fields[column_no] IN {sql.MISSING}, NULL, fields[column_no]) AS cell,
        cell IS NOT NULL AND {sql.parse_number_sql("cell")} IS NULL AS is_text,
        NOT regexp_matches(cell, '[.eE]') AND try_cast(cell AS BIGINT) IS NOT NULL AS is_whole
    FROM named LEFT JOIN lines ON named.object_key = lines.object_key AND file_row > 1)
SELECT object_key, column_no, column_name,
    CASE WHEN bool_or(is_text) OR count(file_row) = 0 THEN 'string'
        WHEN bool_and(coalesce(is_whole, false)) THEN 'bigint' ELSE 'double' END AS inferred_type,
    count(file_row) - count(cell) AS null_count, count(*) FILTER (is_text) AS text_count,
    min(file_row) FILTER (is_text) AS first_text_row
FROM valued GROUP BY object_key, column_no, column_name"""


def source_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's row number within its snapshot and within its file."""
    records_df = intake.ingest_snapshots(
        _build_landing_store(spark, data_dir), scratch_folder(spark, "intake")
    )
    return records_df.select(
        "snapshot_date", "row_num", "object_key", "file_row", "order_id"
    )


SOURCE_ROW_NUMBER_SQL = f"""
WITH {PARSED_FILES} SELECT snapshot_date, row_num, object_key, file_row, order_id FROM numbered"""


def validate_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest snapshot as one batch and return each record with its failed rules."""
    validation = intake.validate_latest(
        _build_landing_store(spark, data_dir), scratch_folder(spark, "intake")
    ).validation
    failed_rules = failed_rule_ids(validation.rules).alias("failed_rules")
    return validation.flagged.select(
        "snapshot_date", "row_num", "object_key", *ORDER_FIELDS, failed_rules
    )


VALIDATE_LATEST_SNAPSHOT_SQL = f"""
WITH {PARSED_FILES}
SELECT snapshot_date, row_num, object_key, {sql.FIELDS}, {sql.FAILED_RULES} AS failed_rules
FROM {sql.validated_table_sql("numbered", "snapshot_date")} WHERE snapshot_date = (SELECT max(snapshot_date) FROM files)"""


def sender_files_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, publish, load and reconcile each date's raw files, and return check results and record counts."""
    database = FolderDatabase(spark, scratch_folder(spark, "database"))
    intake_dir = scratch_folder(spark, "intake")
    return deliveries.warehouse_deliveries(
        _build_landing_store(spark, data_dir), database, intake_dir, strict=False
    )


SENDER_FILES_TO_WAREHOUSE_SQL = f"""
WITH {PARSED_FILES},
batch AS (SELECT *, snapshot_date AS load_id FROM {sql.validated_table_sql("numbered", "snapshot_date")}),
clean AS (SELECT * REPLACE (number AS amount) FROM batch WHERE len(failed) = 0),
log AS (SELECT *, unnest(failed) AS rule_name FROM batch),
summary AS (SELECT load_id, rule_name, count(*) AS failed_count FROM log GROUP BY ALL),
days AS (SELECT snapshot_date AS load_id, count(*) FILTER (verdict <> 'OK') AS unreadable FROM structure GROUP BY ALL),
checks AS (
    SELECT load_id, check_name, {sql.CHECK_OUTCOME}, bool_and(result = 'PASS') OVER (PARTITION BY load_id) AS all_passed
    FROM days CROSS JOIN {sql.CHECK_NAMES}
    LEFT JOIN {sql.check_terms_sql("batch", "clean", "log", "summary")} USING (load_id, check_name)
    GROUP BY load_id, check_name)
SELECT load_id AS snapshot_date, checks.* EXCLUDE (load_id), unreadable AS unreadable_files,
    coalesce(total_records, 0) AS total_records, coalesce(valid_records, 0) AS valid_records,
    coalesce(failed_records, 0) AS failed_records
FROM checks JOIN days USING (load_id)
LEFT JOIN (SELECT load_id, {sql.RECORD_COUNTS} FROM batch GROUP BY ALL) USING (load_id)"""


def ingest_large_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the batch to one CSV file without row numbers, then ingest it, numbering records in file order."""
    export_path = f"{scratch_folder(spark, 'export')}/orders.csv"
    write_export(
        read_source_orders(spark, data_dir),
        export_path,
        ORDER_FIELDS,
        order_by="row_num",
    )
    database = FolderDatabase(spark, scratch_folder(spark, "database"))
    deliveries.ingest_export(spark, export_path, database, RAW_TABLE)
    return database.read(RAW_TABLE)


INGEST_LARGE_EXPORT_SQL = f"""
SELECT 1 + row_number() OVER (ORDER BY row_num) AS row_number,
    {", ".join(f"if({field} IN {sql.MISSING}, NULL, {field}) AS {field}" for field in ORDER_FIELDS)}
FROM orders_source"""


def csv_structure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw file is parseable and how its structure differs from the expected schema."""
    return audit_structure(
        get_latest_uploads(
            filter_raw_files(read_table(spark, data_dir, "order_uploads"))
        )
    )


CSV_STRUCTURE_AUDIT_SQL = f"""
WITH {PARSED_FILES}
SELECT object_key, verdict FROM structure WHERE NOT closed
UNION ALL BY NAME
SELECT object_key, verdict, coalesce(array_to_string(lacking, ','), '') AS missing_columns,
    (len(header) - len(places))::INT AS extra_columns, places <> list_sort(places) AS reordered,
    records AS record_count, shorter AS short_records, longer AS long_records
FROM structure WHERE closed"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files that are exact duplicates of an earlier upload under a different object key."""
    return find_duplicate_uploads(read_table(spark, data_dir, "order_uploads"))


RESENT_FILES_SQL = f"""
SELECT object_key, first(object_key) OVER (PARTITION BY content_text ORDER BY uploaded_at, upload_id) AS original_key,
    count(*) OVER (PARTITION BY content_text) AS copies
FROM {OBJECTS} WHERE snapshot_date IS NOT NULL QUALIFY object_key <> original_key"""
