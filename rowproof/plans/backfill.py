"""Resumable backfill job that validates dated snapshots and writes their outputs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowproof.operators.validation import RECORD_COUNTS, data_quality_pct
from rowproof.orders import (
    ORDER_FIELDS,
    STANDARD_POLICY,
    OrderPolicy,
    get_snapshot_dates,
)
from rowproof.session import run_concurrently
from rowproof.sources.scratch import materialize, scratch_scope, store
from rowproof.sources.versioned import VersionedTable

HISTORY_SCHEMA = (
    "snapshot_date DATE, total_records BIGINT, valid_records BIGINT, failed_records BIGINT, violations BIGINT, "
    "data_quality_pct DOUBLE"
)


@dataclass(frozen=True)
class Backfill:
    """A backfill whose entire state is the ``valid``, ``failures`` and ``history`` tables in one folder.

    The history table is the checkpoint: a date is recorded there only after its outputs are written.
    A restart therefore skips completed dates and overwrites partial output from incomplete ones.
    """

    spark: SparkSession
    folder: str
    policy: OrderPolicy = STANDARD_POLICY
    dates_per_step: int = 14

    @property
    def history(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/history", HISTORY_SCHEMA)

    def run(
        self,
        snapshots_df: DataFrame,
        should_stop: Callable[[Sequence[date]], bool] = lambda dates: False,
    ) -> None:
        """Process pending dates, oldest first, in chunks of ``dates_per_step``.

        ``should_stop`` is called after each step's outputs are written. If it returns true, the job
        exits without recording that step in the history.
        """
        completed_dates = set(get_snapshot_dates(self.history.read()))
        pending_dates = [
            day
            for day in get_snapshot_dates(snapshots_df)
            if day not in completed_dates
        ]
        for start in range(0, len(pending_dates), self.dates_per_step):
            step_dates = pending_dates[start : start + self.dates_per_step]
            with scratch_scope():
                counts_df = self._store_outputs(
                    snapshots_df.filter(col("snapshot_date").isin(step_dates))
                )
                if should_stop(step_dates):
                    return
                self.history.replace(self.history.read().unionByName(counts_df))

    def _store_outputs(self, snapshots_df: DataFrame) -> DataFrame:
        """Overwrite the output partitions for the given snapshots and return their history rows."""
        validation = self.policy.validate_snapshots(snapshots_df).stored()
        counts_df = materialize(
            validation.counts().select(
                "snapshot_date", *RECORD_COUNTS, "violations", data_quality_pct()
            )
        )
        daily_counts = counts_df.collect()

        def overwrite_partitions(table: str, df: DataFrame, count_column: str) -> None:
            path = f"{self.folder}/{table}"
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("snapshot_date").parquet(path)
            # Dynamic overwrite skips dates with no rows, so clear any stale data from an interrupted run.
            for row in daily_counts:
                if row[count_column] == 0:
                    store(
                        df.drop("snapshot_date").limit(0),
                        f"{path}/snapshot_date={row.snapshot_date}",
                    )

        run_concurrently(
            self.spark,
            lambda: overwrite_partitions(
                "valid", validation.valid_rows(), "valid_records"
            ),
            lambda: overwrite_partitions(
                "failures", validation.failure_log(*ORDER_FIELDS), "failed_records"
            ),
        )
        return counts_df
