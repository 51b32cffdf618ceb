"""Shared runtime for streaming jobs: query startup and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowproof.errors import InputError
from rowproof.orders import FEED_SCHEMA, STANDARD_POLICY, OrderPolicy
from rowproof.session import run_concurrently, is_local_mode, unless_set
from rowproof.sources import folders

# Per-order state outgrows the heap, so it is stored on disk in RocksDB with changelog checkpointing.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
CLEANUP_INTERVAL_SECONDS = 3600


class StreamJob(ABC):
    """Base class for streaming jobs that store their outputs and checkpoint in one folder.

    After a failure Spark reruns the last micro-batch with the same batch id, so ``write_batch``
    must be idempotent.
    """

    input_schemas: Sequence[str] = (FEED_SCHEMA,)
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, folder: str, policy: OrderPolicy = STANDARD_POLICY
    ):
        self.spark = spark
        self.folder = folder
        self.policy = policy

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Only this step can keep state between micro-batches."""
        return streams[0]

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the output of ``transform`` for one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result the job has written so far."""

    def sweep(self) -> None:
        """Scan for input that the streaming source cannot discover. No-op by default."""

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Run from the checkpoint until caught up or, given a trigger interval like ``"1 minute"``, until stopped."""
        self.sweep()
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write_computed_once)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        settings = dict(self.settings)
        if is_local_mode(self.spark):
            # State partitions are never coalesced, and Spark's default of 200 is meant for a cluster.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with unless_set(self.spark, settings):
            query = writer.start()
            try:
                while not query.awaitTermination(CLEANUP_INTERVAL_SECONDS):
                    self.sweep()
            finally:
                query.stop()

    def run_on_inboxes(self, *input_dirs: str, every: str | None = None) -> None:
        """Run the job on Parquet file streams, with one input folder per entry in ``input_schemas``."""
        if len(input_dirs) != len(self.input_schemas):
            raise InputError(
                f"{type(self).__name__} reads {len(self.input_schemas)} folders, not {len(input_dirs)}"
            )
        readers = [
            self.spark.readStream.schema(schema) for schema in self.input_schemas
        ]
        self.run(
            *[
                reader.parquet(input_dir)
                for reader, input_dir in zip(readers, input_dirs)
            ],
            every=every,
        )

    def append(self, batch_id: int, **outputs: DataFrame) -> None:
        """Append a micro-batch to the named outputs. Each batch has its own partition, which a retry overwrites."""
        dfs_by_path = {
            f"{self.folder}/{output_name}/batch_id={batch_id}": df
            for output_name, df in outputs.items()
        }
        run_concurrently(
            self.spark,
            *[
                partial(df.write.parquet, path, "overwrite")
                for path, df in dfs_by_path.items()
            ],
        )

    def appended(self, output_name: str, schema: str) -> DataFrame:
        """Read an output with the given schema, or return an empty DataFrame if no batch has been written."""
        path = f"{self.folder}/{output_name}"
        if not folders.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).drop("batch_id")

    def _write_computed_once(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.write_batch(batch_df, batch_id)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Temporarily cache a DataFrame for several writes. Unlike a scratch table, this leaves no per-batch data."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
