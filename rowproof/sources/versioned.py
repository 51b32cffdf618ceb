"""A versioned, copy-on-write Parquet table.

Plain Parquet cannot be overwritten safely by a job that also reads it. Each update is written to a new
``version=N`` folder and is committed only once its marker file exists, so a failed update leaves the
table unchanged. The marker holds a manifest mapping each live shard to its version, so readers open
only those shards. Concurrent writers are not supported.
"""

import json
from collections import deque
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, raise_error, when, zeroifnull
from pyspark.sql.types import StructType

from rowproof.sources import folders

COMMIT_MARKER = "_COMMITTED"
MAX_SHARDS = 1024
# Above this many shards, rows are rebalanced by shard before writing, to avoid small files.
FEW_SHARDS = 16
# Number of versions, including the current one, kept intact for in-flight readers.
RETAINED_VERSIONS = 3


class VersionedTable:
    """A table at ``path``, optionally sharded so that an update rewrites only the affected shards.

    ``shard_by`` is an integer shard key shared by rows that are updated together, such as an order
    number range or a month. The cost of an update then scales with its size rather than the table's.

    A writer deletes its own output once no retained version references it, so a streaming table does not
    grow with each micro-batch. It never deletes data from earlier runs; use ``superseded`` to list that.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        shard_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._shard = (
            lit(0) if shard_by is None else pmod(zeroifnull(shard_by), lit(MAX_SHARDS))
        )
        self._kept: deque[tuple[int, dict[int, int]]] = deque(maxlen=RETAINED_VERSIONS)
        self._written: dict[int, tuple[folders.OwnedFolder, set[int]]] = {}

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return self._current()[0]

    def shards_of(self, df: DataFrame) -> list[int]:
        """Return the distinct shards that the rows of ``df`` belong to."""
        return [shard for (shard,) in df.select(self._shard).distinct().collect()]

    def read(self, shards: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given shards."""
        manifest_entries = self._current()[1].items()
        paths = [
            self._folder(version, shard)
            for shard, version in manifest_entries
            if shards is None or shard in shards
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, df: DataFrame, shards: Collection[int] | None = None) -> None:
        """Overwrite the whole table, or only the given shards, with ``df``."""
        _, manifest = self._current()
        shard_col = self._shard
        if shards is not None:
            unexpected_shard_error = raise_error(
                lit("A change gave a row outside the shards that it read")
            )
            shard_col = when(shard_col.isin(*shards), shard_col).otherwise(
                unexpected_shard_error
            )
        replaced = manifest.keys() if shards is None else shards
        sharded_df = df.withColumn("shard", shard_col)
        if len(replaced) > FEW_SHARDS:
            sharded_df = sharded_df.hint("rebalance", "shard")

        version = max(self._numbered(self.path), default=0) + 1
        folder = folders.OwnedFolder(self.spark, self._folder(version))
        sharded_df.write.mode("append").partitionBy("shard").parquet(folder.path)
        written = self._numbered(folder.path)
        manifest = {
            shard: ver for shard, ver in manifest.items() if shard not in replaced
        } | dict.fromkeys(written, version)
        folders.write_line(
            self.spark,
            f"{folder.path}/{COMMIT_MARKER}",
            json.dumps(sorted(manifest.items())),
        )

        self._written[version] = (folder, written)
        self._kept.append((version, manifest))
        self._expire()

    def rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the shards that rows of ``affected_df`` belong to, and overwrite them with the result."""
        shards = self.shards_of(affected_df)
        self.replace(transform(self.read(shards)), shards)

    def superseded(self) -> list[str]:
        """List the shard and version folders that later versions have superseded and that are eligible for cleanup."""
        current_version, manifest = self._current()
        paths = []
        for version in sorted(
            version
            for version in self._numbered(self.path)
            if version < current_version
        ):
            shards = (
                sorted(self._numbered(self._folder(version)))
                if version in manifest.values()
                else [None]
            )
            paths += [
                self._folder(version, shard)
                for shard in shards
                if manifest.get(shard) != version
            ]
        return paths

    def _expire(self) -> None:
        retained_entries = {
            entry for _, manifest in self._kept for entry in manifest.items()
        }
        for version in self._written.keys() - dict(self._kept).keys():
            folder, shards = self._written[version]
            for shard in [
                shard for shard in shards if (shard, version) not in retained_entries
            ]:
                folder.remove_part(f"shard={shard}")
                shards.remove(shard)
            if not shards:
                self._written.pop(version)
                folder.remove()

    def _current(self) -> tuple[int, dict[int, int]]:
        """Return the latest committed version and its shard-to-version manifest."""
        for version in sorted(self._numbered(self.path), reverse=True):
            if folders.exists(
                self.spark, marker_path := f"{self._folder(version)}/{COMMIT_MARKER}"
            ):
                return version, dict(
                    json.loads(folders.read_first_line(self.spark, marker_path))
                )
        return 0, {}

    def _numbered(self, parent: str) -> set[int]:
        """Return the version or shard numbers of the subfolders of ``parent``."""
        names = (name for name, _ in folders.iter_children(self.spark, parent))
        return {
            int(name.partition("=")[2])
            for name in names
            if name.startswith(("version=", "shard="))
        }

    def _folder(self, version: int, shard: int | None = None) -> str:
        return f"{self.path}/version={version}" + (
            "" if shard is None else f"/shard={shard}"
        )
