"""Tables maintained incrementally from daily snapshots: current orders, version history and quarantine."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from rowproof.operators.tally import stack
from rowproof.operators.validation import failed_rule_ids, validate
from rowproof.orders import (
    ORDER_VALUES,
    STANDARD_POLICY,
    TYPED_VALUES_SCHEMA,
    OrderPolicy,
    order_number,
    with_typed_values,
)
from rowproof.session import run_concurrently
from rowproof.sources.scratch import materialize, scratch_scope
from rowproof.sources.versioned import VersionedTable

# Ids are sequential and older orders stop changing, so a day's orders fall into only a few shards.
ORDERS_PER_SHARD = 1_000_000


def order_shard() -> Column:
    """Return the shard number for a row, based on its order number range. Requires a well-formed id."""
    return floor(order_number() / ORDERS_PER_SHARD)


class CurrentOrders:
    """One row per order that was ever valid, with the values from its latest valid observation."""

    SCHEMA = f"order_id STRING, {TYPED_VALUES_SCHEMA}, first_snapshot DATE, last_snapshot DATE"

    def __init__(
        self, spark: SparkSession, path: str, policy: OrderPolicy = STANDARD_POLICY
    ):
        self.policy = policy
        self.table = VersionedTable(spark, path, self.SCHEMA, order_shard())

    def merge(self, snapshots: DataFrame) -> None:
        """Upsert valid orders from complete snapshots. Idempotent and independent of arrival order and batching."""
        snapshot_date = col("snapshot_date")
        valid_df = (
            self.policy.validate_snapshots(snapshots)
            .valid_rows()
            .dropna(subset="order_id")
        )
        updates_df = with_typed_values(valid_df).withColumns(
            {"first_snapshot": snapshot_date, "last_snapshot": snapshot_date}
        )

        def upsert(existing_df: DataFrame) -> DataFrame:
            merged_df = (
                stack([existing_df, updates_df])
                .groupBy("order_id")
                .agg(
                    max_by(struct(*ORDER_VALUES), "last_snapshot").alias("latest"),
                    F.min("first_snapshot").alias("first_snapshot"),
                    F.max("last_snapshot").alias("last_snapshot"),
                )
            )
            return merged_df.select(
                "order_id", "latest.*", "first_snapshot", "last_snapshot"
            )

        self.table.rewrite(snapshots.filter(self.policy.id_is_well_formed()), upsert)


class OrderObservations:
    """One observation per order and snapshot date: the typed values and failed rules of the order's first row.

    Tables that depend on date order are recomputed from this one, for only the shards affected by
    a merge. A late-arriving snapshot therefore gives the same result as an on-time one, and a
    merge that fails between two table writes can be recovered by rerunning it.
    """

    SCHEMA = f"order_id STRING, snapshot_date DATE, {TYPED_VALUES_SCHEMA}, failed_rules STRING"

    def __init__(self, spark: SparkSession, path: str, policy: OrderPolicy):
        self.policy = policy
        self.table = VersionedTable(spark, path, self.SCHEMA, order_shard())

    def merge(self, snapshots: DataFrame) -> list[int]:
        """Upsert observations by order id and snapshot date, and return the affected shards."""
        rules = self.policy.row_rules
        flagged_df = validate(self.policy.sightings(snapshots), rules).flagged
        updates_df = with_typed_values(flagged_df).withColumns(
            {"failed_rules": failed_rule_ids(rules), "is_new": lit(True)}
        )
        shards = self.table.shards_of(snapshots.filter(self.policy.id_is_well_formed()))
        latest_values = max_by(
            struct(*ORDER_VALUES, "failed_rules"), isnotnull("is_new")
        ).alias("newest")
        merged_df = (
            stack([self.table.read(shards), updates_df])
            .groupBy("order_id", "snapshot_date")
            .agg(latest_values)
        )
        self.table.replace(
            merged_df.select("order_id", "snapshot_date", "newest.*"), shards
        )
        return shards


class OrderVersions:
    """SCD Type 2 history of valid orders, with each version's effective dates, stored in ``folder/versions``."""

    SCHEMA = f"order_id STRING, version_no INT, {TYPED_VALUES_SCHEMA}, valid_from DATE, valid_to DATE"

    def __init__(
        self, spark: SparkSession, folder: str, policy: OrderPolicy = STANDARD_POLICY
    ):
        self.sightings = OrderObservations(spark, f"{folder}/sightings", policy)
        self.table = VersionedTable(
            spark, f"{folder}/versions", self.SCHEMA, order_shard()
        )

    def merge(self, snapshots: DataFrame) -> None:
        """Merge complete snapshots. Idempotent and independent of arrival order and batching."""
        shards = self.sightings.merge(snapshots)
        valid_df = self.sightings.table.read(shards).filter(col("failed_rules") == "")
        order_window = Window.partitionBy("order_id").orderBy("snapshot_date")
        values = struct(*ORDER_VALUES)
        flagged_df = valid_df.withColumn(
            "unchanged", lag(values).over(order_window).eqNullSafe(values)
        )
        versions_df = flagged_df.filter(~col("unchanged")).select(
            "order_id",
            row_number().over(order_window).alias("version_no"),
            *ORDER_VALUES,
            col("snapshot_date").alias("valid_from"),
            lead("snapshot_date").over(order_window).alias("valid_to"),
        )
        self.table.replace(versions_df, shards)


class Quarantine:
    """Orders whose latest observation fails validation, stored in ``folder/held``.

    ``folder/released`` records each release. ``folder/unidentified`` holds failed rows that cannot
    be tracked across snapshots because they have no well-formed id.
    """

    SCHEMA = "order_id STRING, held_since DATE, last_seen DATE, failed_snapshots BIGINT, failed_rules STRING"

    def __init__(
        self, spark: SparkSession, folder: str, policy: OrderPolicy = STANDARD_POLICY
    ):
        self.folder = folder
        self.policy = policy
        self.sightings = OrderObservations(spark, f"{folder}/sightings", policy)
        self.table = VersionedTable(spark, f"{folder}/held", self.SCHEMA, order_shard())
        self.released = VersionedTable(
            spark,
            f"{folder}/released",
            f"{self.SCHEMA}, released_on DATE",
            order_shard(),
        )

    @scratch_scope()
    def merge(self, snapshots: DataFrame) -> None:
        """Merge complete snapshots. Idempotent and independent of arrival order and batching."""
        shards = self.sightings.merge(snapshots)
        periods_df = materialize(
            _build_quarantine_periods(self.sightings.table.read(shards))
        )
        is_quarantined = col("released_on").isNull()
        unidentified_df = validate(
            snapshots.filter(~self.policy.id_is_well_formed()), self.policy.row_rules
        ).failed_rows()
        unidentified_writer = unidentified_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        run_concurrently(
            snapshots.sparkSession,
            lambda: self.table.replace(
                periods_df.filter(is_quarantined).drop("released_on"), shards
            ),
            lambda: self.released.replace(periods_df.filter(~is_quarantined), shards),
            lambda: unidentified_writer.partitionBy("snapshot_date").parquet(
                f"{self.folder}/unidentified"
            ),
        )


def _build_quarantine_periods(observations_df: DataFrame) -> DataFrame:
    """Return one row per quarantine period, grouping each order's failed observations by their next valid date."""
    snapshot_date = col("snapshot_date")
    is_valid = col("failed_rules") == ""
    latest_first_window = Window.partitionBy("order_id").orderBy(snapshot_date.desc())
    return (
        observations_df.withColumn(
            "released_on",
            F.min(when(is_valid, snapshot_date)).over(latest_first_window),
        )
        .filter(~is_valid)
        .groupBy("order_id", "released_on")
        .agg(
            F.min(snapshot_date).alias("held_since"),
            F.max(snapshot_date).alias("last_seen"),
            count("*").alias("failed_snapshots"),
            max_by("failed_rules", snapshot_date).alias("failed_rules"),
        )
    )
