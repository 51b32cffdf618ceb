"""Maintenance jobs for a multi-load warehouse: insert new orders and rebuild loads that fail reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, isnull, lit, when, zeroifnull

from rowproof.audit.figures import LoadedTables
from rowproof.audit.reconciliation import compute_record_counts
from rowproof.errors import RowCountMismatchError
from rowproof.operators.skew import find_hot_keys, join_lookup
from rowproof.operators.tally import union_and_sum, stack
from rowproof.orders import (
    CLEAN_SCHEMA,
    LOG_SCHEMA,
    ORDER_FIELDS,
    STANDARD_POLICY,
    OrderPolicy,
    to_clean_schema,
)
from rowproof.sources.database import Database
from rowproof.sources.scratch import materialize, store
from rowproof.sources.versioned import VersionedTable

LOAD_KEY = ("load_id",)
LOADS_PER_SHARD = 1000

INSERTED = "INSERTED"
ALREADY_LOADED = "ALREADY_LOADED"
NO_ID = "NO_ID"


def load_shard() -> Column:
    """Return the shard number for a row, based on its ``load_id`` range."""
    return floor(col("load_id") / LOADS_PER_SHARD)


def insert_new_orders(
    valid_orders: DataFrame, database: Database, table: str, skipped_path: str
) -> DataFrame:
    """Append orders whose ids are not in the clean table as one new load, and return each order's outcome.

    Skipped orders overwrite the table at ``skipped_path``, along with the skip reason. Existing rows are
    never rewritten. The job is idempotent: a rerun, even after a partial append, inserts only missing orders.
    """
    clean_df = database.read(table, f"load_id BIGINT, {CLEAN_SCHEMA}")
    existing_ids_df = (
        clean_df.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.min("load_id").alias("first_load_id"))
    )
    outcome = (
        when(isnull("order_id"), NO_ID)
        .when(isnull("first_load_id"), INSERTED)
        .otherwise(ALREADY_LOADED)
    )
    outcomes_df = materialize(
        join_lookup(valid_orders, existing_ids_df, ["order_id"]).withColumn(
            "outcome", outcome
        )
    )
    store(outcomes_df.filter(col("outcome") != INSERTED), skipped_path)
    next_load_id = clean_df.agg(zeroifnull(F.max("load_id")) + 1).first()[0]
    new_orders_df = to_clean_schema(outcomes_df.filter(col("outcome") == INSERTED))
    database.append(
        table,
        new_orders_df.select(
            lit(next_load_id).cast("long").alias("load_id"), *ORDER_FIELDS
        ),
    )
    return outcomes_df.select("row_num", "order_id", "outcome", "first_load_id")


class RepairableWarehouse:
    """A clean table and a failure log, sharded by ``load_id`` range so that individual loads can be replaced."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: OrderPolicy = STANDARD_POLICY
    ):
        self.policy = policy
        self.clean = VersionedTable(
            spark, f"{folder}/clean", f"load_id BIGINT, {CLEAN_SCHEMA}", load_shard()
        )
        self.log = VersionedTable(
            spark, f"{folder}/log", f"load_id BIGINT, {LOG_SCHEMA}", load_shard()
        )

    def broken_loads(self, raw_df: DataFrame) -> DataFrame:
        """Return each ``load_id`` whose clean and logged row counts do not reconcile with its raw row count."""
        counts_df = compute_record_counts(
            LoadedTables(raw_df, self.clean.read(), self.log.read(), load_key=LOAD_KEY)
        )
        return counts_df.filter(col("difference") != 0).select(*LOAD_KEY)

    def rebuild(self, raw_df: DataFrame) -> DataFrame:
        """Revalidate and replace unreconciled loads, and return the added and removed row counts per load."""
        broken_loads_df = materialize(self.broken_loads(raw_df))
        hot_keys = find_hot_keys(
            stack(
                df.select(*LOAD_KEY)
                for df in (raw_df, self.clean.read(), self.log.read())
            ),
            LOAD_KEY,
        )
        validation = self.policy.validate(
            join_lookup(raw_df, broken_loads_df, LOAD_KEY, "inner", hot_keys), LOAD_KEY
        ).stored()
        change_counts = [
            _replace_loads(
                self.clean,
                broken_loads_df,
                hot_keys,
                to_clean_schema(validation.valid_rows()),
                ORDER_FIELDS,
                "clean",
            ),
            _replace_loads(
                self.log,
                broken_loads_df,
                hot_keys,
                validation.failure_log(*ORDER_FIELDS),
                ("row_num", "rule_id"),
                "log",
            ),
        ]
        if unreconciled_count := self.broken_loads(raw_df).count():
            raise RowCountMismatchError(
                f"{unreconciled_count} loads do not add up even after the rebuild"
            )
        return union_and_sum([broken_loads_df, *change_counts], LOAD_KEY)


def _replace_loads(
    table: VersionedTable,
    loads_df: DataFrame,
    hot_keys: list[int],
    new_df: DataFrame,
    compare_cols: tuple[str, ...],
    prefix: str,
) -> DataFrame:
    """Replace the given loads' rows, and return added and removed row counts from a diff on ``compare_cols``."""
    flagged_loads_df = loads_df.withColumn("replaced", lit(True))
    old_df = join_lookup(table.read(), flagged_loads_df, LOAD_KEY, "inner", hot_keys)

    def replace_rows(existing_df: DataFrame) -> DataFrame:
        unchanged_df = join_lookup(
            existing_df, flagged_loads_df, LOAD_KEY, hot=hot_keys
        ).filter(isnull("replaced"))
        return unchanged_df.drop("replaced").unionByName(new_df)

    table.rewrite(loads_df, replace_rows)
    key_cols = [*LOAD_KEY, *compare_cols]
    net_change = col("surplus")
    signed_dfs = [
        df.select(*key_cols, lit(sign).alias("surplus"))
        for df, sign in ((new_df, 1), (old_df, -1))
    ]
    return union_and_sum(signed_dfs, key_cols).select(
        *LOAD_KEY,
        greatest(net_change, lit(0)).alias(f"{prefix}_added"),
        greatest(-net_change, lit(0)).alias(f"{prefix}_removed"),
    )
