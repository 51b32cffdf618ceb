"""Input tables for the built-in queries, each stored as ``NAME.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from rowproof.audit.figures import LoadedTables
from rowproof.faults.injection import ANSWER_KEY_SCHEMA
from rowproof.operators.catalog import CATALOG_SCHEMA
from rowproof.operators.validation import Validation
from rowproof.orders import (
    BATCH_SCHEMA,
    CLEAN_SCHEMA,
    FEED_SCHEMA,
    LOG_SCHEMA,
    RUN_SCHEMA,
    SNAPSHOT_SCHEMA,
    STANDARD_POLICY,
    SUMMARY_SCHEMA,
)
from rowproof.sources.database import FolderDatabase
from rowproof.sources.landing import UPLOAD_SCHEMA

SCHEMAS = {
    # The incoming batch to validate, and the defects injected into it for testing.
    "orders_source": FEED_SCHEMA,
    "planted_defects": ANSWER_KEY_SCHEMA,
    # Every upload to the landing store, including the file contents.
    "order_uploads": UPLOAD_SCHEMA,
    # Daily full snapshots of in-progress orders.
    "order_snapshots": SNAPSHOT_SCHEMA,
    # Output tables from historical batch loads.
    "loaded_raw": f"load_id BIGINT, {BATCH_SCHEMA}",
    "loaded_clean": f"load_id BIGINT, {CLEAN_SCHEMA}",
    "loaded_failures": f"load_id BIGINT, {LOG_SCHEMA}",
    "loaded_summary": f"load_id BIGINT, {SUMMARY_SCHEMA}",
    "load_runs": f"load_id BIGINT, {RUN_SCHEMA}",
    # Config-driven rule definitions.
    "rule_catalog": CATALOG_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, applying its declared schema if it has one."""
    return FolderDatabase(spark, data_dir).read(name, SCHEMAS.get(name))


def read_source_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders_source")


def order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_snapshots")


def validate_source_orders(spark: SparkSession, data_dir: str) -> Validation:
    """Validate ``orders_source`` as a single batch against the standard rules."""
    return STANDARD_POLICY.validate(read_source_orders(spark, data_dir))


def read_warehouse(
    spark: SparkSession, data_dir: str, *, with_summary: bool = False
) -> LoadedTables:
    """Read the raw, clean and failure tables from historical loads, and optionally the summary table."""
    names = ["loaded_raw", "loaded_clean", "loaded_failures"] + (
        ["loaded_summary"] if with_summary else []
    )
    return LoadedTables(
        *[read_table(spark, data_dir, name) for name in names], load_key=("load_id",)
    )
