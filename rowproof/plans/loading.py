"""Load a batch and its validation outputs into the tables used for reconciliation and dashboards."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rowproof.audit.figures import LoadedTables
from rowproof.operators.tally import generate_constant_rows, stack
from rowproof.operators.validation import (
    RECORD_COUNTS,
    reconcile_record_counts,
    data_quality_pct,
)
from rowproof.orders import (
    BATCH_SCHEMA,
    CLEAN_SCHEMA,
    LOG_SCHEMA,
    STANDARD_POLICY,
    SUMMARY_SCHEMA,
    OrderPolicy,
    to_clean_schema,
)
from rowproof.plans.batch import Outputs
from rowproof.sources.database import Database, replace_tables

RAW_TABLE = "orders_raw"
CLEAN_TABLE = "orders_clean"
LOG_TABLE = "failed_records"
SUMMARY_TABLE = "validation_summary"
HISTORY_TABLE = "validation_runs"
LOADED_TABLES = (RAW_TABLE, CLEAN_TABLE, LOG_TABLE, SUMMARY_TABLE, HISTORY_TABLE)


def load_results(
    batch_df: DataFrame, folder: str, database: Database, run_time: datetime
) -> dict[str, int]:
    """Overwrite four tables with the batch and its outputs in ``folder``, then append the run to the history.

    The history row is written last, using counts from the loaded tables, so it marks a complete load.
    Returns its total, valid and failed record counts.
    """
    outputs = Outputs.read(folder, batch_df)
    replace_tables(
        database,
        {
            RAW_TABLE: batch_df,
            CLEAN_TABLE: to_clean_schema(outputs.valid),
            LOG_TABLE: outputs.log,
            SUMMARY_TABLE: outputs.summary,
        },
    )
    tables = read_loaded_tables(database)
    counts = (
        reconcile_record_counts(tables.raw, tables.clean, tables.log).first().asDict()
    )
    columns = [lit(count).cast("long").alias(name) for name, count in counts.items()]
    record_run(
        database, generate_constant_rows(batch_df.sparkSession, *columns), run_time
    )
    return counts


def record_run(database: Database, counts_df: DataFrame, run_time: datetime) -> None:
    """Append a run's record counts to the history table, with its local timestamp truncated to seconds."""
    run_timestamp = (
        lit(f"{run_time:%Y-%m-%d %H:%M:%S}")
        .cast("timestamp_ntz")
        .alias("run_timestamp")
    )
    database.append(
        HISTORY_TABLE,
        counts_df.select(run_timestamp, *RECORD_COUNTS, data_quality_pct()),
    )


def read_loaded_tables(
    database: Database, policy: OrderPolicy = STANDARD_POLICY
) -> LoadedTables:
    """Read the most recently loaded tables for reconciliation."""
    return LoadedTables(
        database.read(RAW_TABLE, BATCH_SCHEMA),
        database.read(CLEAN_TABLE, CLEAN_SCHEMA),
        database.read(LOG_TABLE, LOG_SCHEMA),
        database.read(SUMMARY_TABLE, SUMMARY_SCHEMA),
        policy=policy,
    )


def count_table_rows(
    database: Database, tables: Sequence[str] = LOADED_TABLES
) -> DataFrame:
    """Return the row count of each table."""
    return stack(
        database.read(table).agg(
            lit(table).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in tables
    )
