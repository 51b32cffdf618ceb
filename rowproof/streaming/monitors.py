"""Streaming jobs that monitor the feeds and the warehouse.

None uses a watermark, because late data must always be counted. The three feed monitors store a few
aggregates per feed and day, so their state grows with the number of days rather than with data volume.
"""

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    isnull,
    lead,
    lit,
    row_number,
    to_date,
    window,
)

from rowproof.functions.ratios import percent
from rowproof.operators.skew import join_null_safe
from rowproof.operators.tally import stack
from rowproof.operators.validation import validate
from rowproof.orders import OrderPolicy
from rowproof.plans.maintenance import load_shard
from rowproof.sources.versioned import VersionedTable
from rowproof.streaming.runtime import ROCKSDB_STATE_CONFIG, StreamJob

LOADED_ID_SCHEMA = "load_id BIGINT, order_id STRING"


class Monitor(StreamJob):
    """Base class for jobs that update a single result table, ``folder/table``, on every micro-batch."""

    schema: str

    @cached_property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/table", self.schema, self.shard()
        )

    def shard(self) -> Column | None:
        """Return the shard key expression, or None if the table is small enough to rewrite in full."""
        return None

    def result(self) -> DataFrame:
        return self.table.read()


class QualityWindows(Monitor):
    """Computes each feed's data quality over 24-hour ``sent_at`` windows that slide every six hours."""

    schema = "feed STRING, window_start TIMESTAMP_NTZ, total_records BIGINT, failed_records BIGINT, quality_pct DOUBLE"
    output_mode = "complete"
    length = "24 hours"
    slide = "6 hours"

    def transform(self, orders: DataFrame) -> DataFrame:
        """Pre-aggregate by six-hour tumbling window, so only the counts are copied to the four sliding windows."""
        windowed = orders.dropna(subset="sent_at").withColumn(
            "period", window("sent_at", self.slide)["start"]
        )
        return _count_failures(windowed, self.policy, "feed", "period")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        total = F.sum("total_records")
        failed = F.sum("failed_records")
        windows = batch_df.groupBy(
            "feed",
            window("period", self.length, self.slide)["start"].alias("window_start"),
        )
        self.table.replace(
            windows.agg(
                total.alias("total_records"),
                failed.alias("failed_records"),
                percent(total - failed, total).alias("quality_pct"),
            )
        )


class QualityIncidents(Monitor):
    """Detects consecutive days on which a feed has at least three failed rows and a failure rate above 25%."""

    schema = "feed STRING, first_day DATE, last_day DATE, total_records BIGINT, failed_records BIGINT"
    output_mode = "complete"
    least_failures = 3
    tolerated_share = 0.25

    def transform(self, orders: DataFrame) -> DataFrame:
        feed_orders = orders.dropna(subset=["feed", "sent_at"])
        return _count_failures(
            feed_orders, self.policy, "feed", to_date("sent_at").alias("day")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        total = col("total_records")
        failed = col("failed_records")
        incident_days = batch_df.filter(
            (failed >= self.least_failures) & (failed > total * self.tolerated_share)
        )
        # Gaps and islands: the date minus its row number within the feed is constant across consecutive days.
        island_key = date_sub(
            "day", row_number().over(Window.partitionBy("feed").orderBy("day"))
        )
        incidents = (
            incident_days.withColumn("run", island_key)
            .groupBy("feed", "run")
            .agg(
                F.min("day").alias("first_day"),
                F.max("day").alias("last_day"),
                F.sum(total).alias("total_records"),
                F.sum(failed).alias("failed_records"),
            )
        )
        self.table.replace(incidents.drop("run"))


class FeedSilences(Monitor):
    """Detects feed gaps of 24 hours or more. Ongoing gaps are measured up to the latest record of any feed.

    Such a gap cannot fit within one calendar day, so only each day's first and last timestamps are needed.
    """

    input_schemas = ("feed STRING, sent_at TIMESTAMP_NTZ",)
    schema = "feed STRING, silent_from TIMESTAMP_NTZ, resumed_at TIMESTAMP_NTZ, silent_hours DOUBLE"
    output_mode = "complete"

    def transform(self, orders: DataFrame) -> DataFrame:
        feed_days = orders.dropna(subset=["feed", "sent_at"]).groupBy(
            "feed", to_date("sent_at").alias("day")
        )
        return feed_days.agg(
            F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("silent_from")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        gaps = batch_df.withColumn(
            "resumed_at",
            lead("first_sent").over(Window.partitionBy("feed").orderBy("day")),
        )
        gap_end = coalesce("resumed_at", batch_df.agg(F.max("silent_from")).scalar())
        gap_hours = (gap_end - col("silent_from")).cast("decimal(24,6)").cast(
            "double"
        ) / 3600
        gap_durations = gaps.select(
            "feed", "silent_from", "resumed_at", gap_hours.alias("silent_hours")
        )
        self.table.replace(gap_durations.filter(col("silent_hours") >= 24))


class SourceTargetBalance(Monitor):
    """Reports order ids whose raw row count does not currently reconcile with their clean plus failed row counts.

    The three streams are unioned and aggregated instead of joined, so any of them may run ahead. Each
    micro-batch rewrites only the load shards it has rows for.
    """

    input_schemas = (
        LOADED_ID_SCHEMA,
        LOADED_ID_SCHEMA,
        f"{LOADED_ID_SCHEMA}, row_num BIGINT",
    )
    schema = (
        f"{LOADED_ID_SCHEMA}, raw_rows BIGINT, clean_rows BIGINT, failed_rows BIGINT"
    )
    output_mode = "update"
    settings = ROCKSDB_STATE_CONFIG
    key = ("load_id", "order_id")

    def shard(self) -> Column:
        return load_shard()

    def transform(
        self, raw_df: DataFrame, clean_df: DataFrame, failure_log_df: DataFrame
    ) -> DataFrame:
        # Deduplicate on the map side first, so that no single task receives every duplicate of a log entry.
        log_entries = failure_log_df.select(*self.key, "row_num")
        failed_df = log_entries.mapInArrow(
            _deduplicate_batches, log_entries.schema
        ).dropDuplicates()
        streams = {"raw_rows": raw_df, "clean_rows": clean_df, "failed_rows": failed_df}
        tagged = stack(
            df.select(*self.key, lit(True).alias(name)) for name, df in streams.items()
        )
        return tagged.groupBy(*self.key).agg(
            *[count(name).alias(name) for name in streams]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_keys = batch_df.select(*self.key, lit(True).alias("recounted"))
        mismatches = batch_df.filter(
            col("raw_rows") != col("clean_rows") + col("failed_rows")
        )

        def merge_mismatches(existing: DataFrame) -> DataFrame:
            unchanged = join_null_safe(existing, updated_keys, self.key, "left").filter(
                isnull("recounted")
            )
            return unchanged.drop("recounted").unionByName(mismatches)

        self.table.rewrite(batch_df, merge_mismatches)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(batch.schema.names).aggregate(
            []
        ).to_batches()


def _count_failures(
    orders: DataFrame, policy: OrderPolicy, *group_by: str | Column
) -> DataFrame:
    validation = validate(orders, policy.row_rules)
    return validation.flagged.groupBy(*group_by).agg(
        count("*").alias("total_records"),
        count_if(validation.any_failed).alias("failed_records"),
    )
