"""Streaming ingestion jobs that validate, deduplicate and upsert orders."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from rowproof.operators.rules import COMPLETENESS, Rule, not_null
from rowproof.operators.tally import stack
from rowproof.operators.validation import RECORD_COUNTS, validate
from rowproof.orders import (
    FIELDS_SCHEMA,
    ORDER_FIELDS,
    ORDER_VALUES,
    SNAPSHOT_SCHEMA,
    STANDARD_POLICY,
    TYPED_VALUES_SCHEMA,
    OrderPolicy,
    with_typed_values,
)
from rowproof.plans.merging import order_shard
from rowproof.sources import folders
from rowproof.sources.landing import LandingStore, filter_raw_files
from rowproof.sources.objects import with_contents
from rowproof.sources.raw_files import RawScan
from rowproof.sources.scratch import materialize, scratch_scope
from rowproof.sources.versioned import VersionedTable
from rowproof.streaming.runtime import ROCKSDB_STATE_CONFIG, StreamJob, cached

FILE_SCHEMA = "object_key STRING, content_text STRING"
# Source files are small. By default a task would read only 32 of them, and list only one.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256KB",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}
# By default RocksDB preallocates 4 MB of disk per state partition on startup, which adds up over frequent restarts.
NO_PREALLOCATION_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}


class ValidateOrders(StreamJob):
    """Routes each order to ``valid`` or ``quarantine``. Orders must arrive in ``row_num`` order.

    The state store tracks the first row number of every well-formed order id. Using an aggregation
    allows a map-side combine, and each micro-batch updates state only for the ids it contains.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_CONFIG | NO_PREALLOCATION_SETTINGS

    def transform(self, orders: DataFrame) -> DataFrame:
        """Union the orders with one marker row per well-formed id, holding its lowest row number in ``first``."""
        markers = (
            orders.filter(self.policy.id_is_well_formed())
            .groupBy("order_id")
            .agg(F.min("row_num").alias("first"))
        )
        return stack([orders, markers])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_dup = self.policy.id_is_well_formed() & ~col("is_first")
        rules = [
            replace(rule, test=lambda _: is_dup) if rule.compares_rows else rule
            for rule in self.policy.rules
        ]
        validation = validate(_flag_first_occurrences(batch_df), rules)
        valid_df = validation.valid_rows()
        failed_df = validation.failed_rows()
        with cached(validation.flagged):
            # Write sequentially: concurrent writes would both compute the partitions that are not cached yet.
            self.append(batch_id, valid=valid_df.drop("is_first"))
            self.append(batch_id, quarantine=failed_df.drop("is_first"))

    def result(self) -> DataFrame:
        """Return each order's destination and failed rules."""
        valid_df = self.appended("valid", "row_num BIGINT, order_id STRING")
        quarantine_df = self.appended(
            "quarantine", "row_num BIGINT, order_id STRING, failed_rules STRING"
        )
        routed_df = valid_df.withColumns(
            {"destination": lit("VALID"), "failed_rules": lit("")}
        )
        return routed_df.unionByName(
            quarantine_df.withColumn("destination", lit("QUARANTINE"))
        )

    def _write_computed_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the micro-batch without caching it, since this job reads it only once."""
        self.write_batch(batch_df, batch_id)


def _flag_first_occurrences(batch_df: DataFrame) -> DataFrame:
    """Return the micro-batch's orders, with ``is_first`` set where ``row_num`` matches a marker row's ``first``.

    Each window partition holds one order and at most one marker row, however often an id is duplicated.
    The order fields are packed into one struct column to keep the marker rows narrow during the sort.
    """
    order_struct = when(
        isnull("first"), struct(*batch_df.drop("row_num", "first").columns)
    )
    keyed = batch_df.select(
        coalesce("first", "row_num").alias("row_num"), order_struct.alias("order")
    )
    # A stream's shuffle partition count is fixed on its first run, so repartition to scale with the micro-batch.
    repartitioned = keyed.repartition(batch_df.rdd.getNumPartitions(), "row_num")
    flagged = repartitioned.withColumn(
        "is_first", bool_or(isnull("order")).over(Window.partitionBy("row_num"))
    )
    return flagged.filter(isnotnull("order")).select("row_num", "order.*", "is_first")


class WatchRawFiles(StreamJob):
    """Validates each new raw file in a landing store as a separate batch.

    Appends to ``valid``, ``failures``, ``unreadable`` and ``files``. Spark's file source skips files
    that are empty or have unsupported names. On startup and then hourly, those files are copied to
    the ``overlooked`` folder, which the stream also reads.
    """

    input_schemas = ()
    settings = SMALL_FILE_SETTINGS

    def __init__(
        self, landing: LandingStore, folder: str, policy: OrderPolicy = STANDARD_POLICY
    ):
        super().__init__(landing.spark, folder, policy)
        self.landing = landing
        self.overlooked = f"{folder}/overlooked"

    @scratch_scope()
    def sweep(self) -> None:
        folders.make_folder(self.spark, self.overlooked)
        copied_files = self.spark.read.schema(FILE_SCHEMA).parquet(self.overlooked)
        new_files = materialize(
            self.landing.unstreamed_raw_objects().join(
                copied_files, "object_key", "left_anti"
            )
        )
        if not new_files.isEmpty():
            with_contents(new_files, self.landing.root).write.mode("append").parquet(
                self.overlooked
            )

    def transform(self) -> DataFrame:
        skipped_files = filter_raw_files(
            self.spark.readStream.schema(FILE_SCHEMA).parquet(self.overlooked)
        )
        return RawScan.of(
            self.landing.arriving_raw_files().unionByName(skipped_files)
        ).rows

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scan = RawScan(batch_df)
        validation = validate(
            scan.records(),
            self.policy.rules,
            "file_row",
            ["object_key", "snapshot_date"],
        )
        with cached(validation.flagged):
            self.append(
                batch_id,
                valid=validation.valid_rows(),
                failures=validation.failure_log(*ORDER_FIELDS),
                files=validation.counts().drop(*validation.flags),
                unreadable=scan.unreadable(),
            )

    def result(self) -> DataFrame:
        """Return record and violation counts for each readable file that has records."""
        counts_schema = ", ".join(
            f"{name} BIGINT" for name in (*RECORD_COUNTS, "violations")
        )
        return self.appended(
            "files", f"object_key STRING, snapshot_date DATE, {counts_schema}"
        )


class DeduplicateDeliveries(StreamJob):
    """Appends each distinct delivery to ``deliveries`` once, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a delivery to one task. An aggregation combines them
    on the map side instead, and a delivery is new if it was first and last seen in the same micro-batch.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_CONFIG

    def transform(self, orders: DataFrame) -> DataFrame:
        # In a streaming query this is the micro-batch timestamp, which a retry restores from the checkpoint.
        timestamped = orders.withColumn("seen_at", current_timestamp())
        is_new = (F.min("seen_at") == F.max("seen_at")).alias("is_new")
        return (
            timestamped.groupBy(*ORDER_FIELDS, "feed", "sent_at")
            .agg(is_new)
            .filter("is_new")
            .drop("is_new")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append(batch_id, deliveries=batch_df)

    def result(self) -> DataFrame:
        return self.appended(
            "deliveries", f"{FIELDS_SCHEMA}, feed STRING, sent_at TIMESTAMP_NTZ"
        )


class UpsertOrders(StreamJob):
    """Upserts each order's latest valid row into ``current`` and appends invalid rows to ``quarantine``.

    Rows are ranked by latest snapshot date, then lowest row number, so arrival order and replays have no effect.
    """

    input_schemas = (SNAPSHOT_SCHEMA,)
    schema = (
        f"order_id STRING, snapshot_date DATE, row_num BIGINT, {TYPED_VALUES_SCHEMA}"
    )

    @cached_property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/current", self.schema, order_shard()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        id_not_null_rule = Rule(
            "U01", "NULL_ORDER_ID", COMPLETENESS, "order_id", not_null()
        )
        validation = validate(batch_df, [*self.policy.row_rules, id_not_null_rule])
        self.append(batch_id, quarantine=validation.failed_rows())
        updates = with_typed_values(validation.valid_rows())
        sort_key = struct(-unix_date("snapshot_date"), "row_num")
        latest = min_by(
            struct("snapshot_date", "row_num", *ORDER_VALUES), sort_key
        ).alias("winner")
        self.table.rewrite(
            batch_df.filter(self.policy.id_is_well_formed()),
            lambda existing: stack([existing, updates])
            .groupBy("order_id")
            .agg(latest)
            .select("order_id", "winner.*"),
        )

    def result(self) -> DataFrame:
        return self.table.read()
