"""Publish validation outputs to the landing store's date-partitioned results folders."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    zeroifnull,
)

from rowproof.operators.tally import union_and_sum
from rowproof.orders import (
    FIELDS_SCHEMA,
    LOG_SCHEMA,
    ORDER_FIELDS,
    STANDARD_POLICY,
    SUMMARY_SCHEMA,
    OrderPolicy,
)
from rowproof.plans.batch import (
    LOG_OUTPUT,
    SUMMARY_OUTPUT,
    VALID_OUTPUT,
    output_path,
    build_output_tables,
)
from rowproof.session import run_concurrently
from rowproof.sources.csv import read_csv, write_csv
from rowproof.sources.landing import RAW_PREFIX, LandingStore
from rowproof.sources.scratch import scratch_scope

OUTPUT_SCHEMAS = {
    VALID_OUTPUT: FIELDS_SCHEMA,
    LOG_OUTPUT: LOG_SCHEMA,
    SUMMARY_OUTPUT: SUMMARY_SCHEMA,
}


@scratch_scope()
def publish_snapshots(
    landing: LandingStore,
    snapshots: DataFrame,
    days: Sequence[date],
    policy: OrderPolicy = STANDARD_POLICY,
) -> None:
    """Validate each given day independently and overwrite its three outputs, leaving other days unchanged.

    Each output is written once for all days. A partitioned write skips days with no rows, so empty
    outputs are written separately to clear stale data from earlier runs.
    """
    selected_df = snapshots.filter(col("snapshot_date").isin(*days)).select(
        "snapshot_date", "row_num", *ORDER_FIELDS
    )
    validation = policy.validate_snapshots(selected_df).stored()
    output_dfs = [
        df.withColumnRenamed("snapshot_date", "date").withColumn("output", lit(name))
        for name, df in build_output_tables(validation).items()
    ]
    publish = partial(
        write_csv, path=landing.results_root, partition_by=["date", "output"]
    )
    run_concurrently(landing.spark, *[partial(publish, df) for df in output_dfs])

    count_cols = {
        VALID_OUTPUT: "valid_records",
        LOG_OUTPUT: "failed_records",
        SUMMARY_OUTPUT: "total_records",
    }
    daily_counts = validation.metrics().collect()
    written_partitions = {
        (row.snapshot_date, name)
        for row in daily_counts
        for name, count_col in count_cols.items()
        if row[count_col]
    }
    empty_partitions = [
        (day, name)
        for day in days
        for name in count_cols
        if (day, name) not in written_partitions
    ]
    if empty_partitions:
        empty_outputs = build_output_tables(
            policy.validate(selected_df.drop("snapshot_date").limit(0))
        )
        for day, name in empty_partitions:
            write_csv(
                empty_outputs[name], output_path(landing.results_folder(day), name)
            )


def read_published(
    landing: LandingStore, output_name: str, days: Sequence[date]
) -> DataFrame:
    """Read one published output for the given days, including a ``snapshot_date`` column."""
    paths = [output_path(landing.results_folder(day), output_name) for day in days]
    df = read_csv(
        landing.spark,
        paths,
        f"{OUTPUT_SCHEMAS[output_name]}, date DATE",
        basePath=landing.results_root,
    )
    return df.withColumnRenamed("date", "snapshot_date").drop("output")


def count_published_records(landing: LandingStore, days: Sequence[date]) -> DataFrame:
    """Count the published records and distinct source rows per day and output."""
    valid_df, log_df, summary_df = (
        read_published(landing, name, days) for name in OUTPUT_SCHEMAS
    )
    failed_rows_df = log_df.groupBy("snapshot_date", "row_num").agg(
        count("*").alias("entries")
    )
    counts_df = union_and_sum(
        [
            valid_df.select("snapshot_date", lit(1).alias("valid")),
            failed_rows_df.select("snapshot_date", "entries", lit(1).alias("failed")),
            summary_df.select("snapshot_date", lit(1).alias("rules")),
        ],
        ["snapshot_date"],
    )
    counts_by_output = {
        VALID_OUTPUT: (counts_df["valid"], counts_df["valid"]),
        LOG_OUTPUT: (counts_df["entries"], counts_df["failed"]),
        SUMMARY_OUTPUT: (counts_df["rules"], lit(None)),
    }
    output_structs = [
        struct(
            lit(name).alias("output_name"),
            record_count.alias("record_count"),
            source_rows.alias("source_rows"),
        )
        for name, (record_count, source_rows) in counts_by_output.items()
    ]
    return counts_df.select("snapshot_date", inline(array(*output_structs)))


def summarize_landed_snapshots(landing: LandingStore) -> DataFrame:
    """Compute control totals from each landed day's files to help detect missing rows or changed values."""
    lengths = [zeroifnull(F.length(field)).cast("long") for field in ORDER_FIELDS]
    return (
        landing.read_landed()
        .groupBy("snapshot_date")
        .agg(
            concat(lit(f"{RAW_PREFIX}/date="), "snapshot_date").alias("folder"),
            count("*").alias("record_count"),
            F.min("row_num").alias("first_row_num"),
            F.max("row_num").alias("last_row_num"),
            F.sum(sum((length == 0).cast("int") for length in lengths)).alias(
                "empty_fields"
            ),
            F.sum(sum(lengths)).alias("total_chars"),
        )
    )
