"""Replay stored tables through a streaming job in batches, for backfills or restart testing."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from rowproof.streaming.runtime import StreamJob

NUM_REPLAY_BATCHES = 3


def replay(job: StreamJob, *tables: Sequence[DataFrame]) -> DataFrame:
    """Run the job over the tables, each given as a sequence of batches, and return its result.

    Each batch is written as new input files. The job then resumes from its checkpoint and stops
    once it has caught up, so it restarts between consecutive batches.
    """
    input_dirs = [f"{job.folder}/inbox-{index}" for index in range(len(tables))]
    for batch_dfs in zip(*tables):
        for df, schema, input_dir in zip(batch_dfs, job.input_schemas, input_dirs):
            df.select(*StructType.fromDDL(schema).fieldNames()).write.mode(
                "append"
            ).parquet(input_dir)
        job.run_on_inboxes(*input_dirs)
    return job.result()


def split_by_range(
    df: DataFrame, column: str, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split the DataFrame into equal-width ranges of an integer column, in ascending order."""
    min_value, max_value = df.agg(
        zeroifnull(F.min(column)), zeroifnull(F.max(column))
    ).first()
    bounds = [
        min_value + (max_value - min_value + 1) * index // num_batches
        for index in range(num_batches + 1)
    ]
    return [
        df.filter(col(column).between(start, end - 1))
        for start, end in pairwise(bounds)
    ]


def split_by_hash(
    df: DataFrame, *columns: str | Column, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split the DataFrame by a hash of the columns, so that each batch mixes early and late rows."""
    return [
        df.filter(pmod(xxhash64(*columns), lit(num_batches)) == index)
        for index in range(num_batches)
    ]
