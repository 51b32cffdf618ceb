"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from rowproof.session import is_local_mode, unless_set
from rowproof.sources.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
DROP_FINISHED_SHUFFLES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the cluster's checkpoint directory and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits or, if there is none, on application exit.
    """
    parent = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not parent:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        parent = f"file://{tempfile.gettempdir()}"
    folder = TemporaryFolder(spark, parent, f"rowproof-{label}")
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or function on exit. Use for work that returns no DataFrame."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and read it back from a scratch table.

    This truncates the lineage, enables downstream column pruning, and gives the planner accurate size statistics.
    """
    return store(
        rows, f"{scratch_folder(rows.sparkSession, 'table')}/rows", compression="zstd"
    )


def materialized[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a multi-step job to materialize its result as a scratch table and clean up its intermediate data.

    The job's first argument must be a DataFrame. Its steps exchange results through scratch tables, so
    the shuffle files of a completed step are never needed again, even after executor loss.
    """

    @wraps(job)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = scratch_folder(rows.sparkSession, "table")
        with scratch_scope(), unless_set(rows.sparkSession, DROP_FINISHED_SHUFFLES):
            return store(
                job(rows, *args, **kwargs), f"{folder}/rows", compression="zstd"
            )

    return wrapper


def store(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return the stored copy."""
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_in_slices(
    step: Callable[[Column], DataFrame],
    keys: Sequence[str],
    num_slices: int,
    folder: str,
) -> DataFrame:
    """Run a step sequentially on hash-partitioned slices of the keys and materialize the combined output.

    ``step`` receives the filter predicate for a slice and must process each key independently. Within a
    ``materialized`` job, only one slice's shuffle files and scratch tables are on disk at a time.
    """
    paths = [f"{folder}/slice-{slice_id}" for slice_id in range(num_slices)]
    for slice_id, path in enumerate(paths):
        with scratch_scope():
            slice_df = store(
                step(pmod(xxhash64(*keys), lit(num_slices)) == slice_id),
                path,
                compression="zstd",
            )
    return slice_df.sparkSession.read.schema(slice_df.schema).parquet(*paths)
