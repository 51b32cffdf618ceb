"""The landing store: date-partitioned raw snapshots and their published results, under one root folder.

::

    raw/orders/date=YYYY-MM-DD/NAME.csv     the raw files for a date form one batch
    results/date=YYYY-MM-DD/output=NAME/    valid rows, failure log and summary
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    regexp_extract,
    struct,
    substr,
)

from rowproof.errors import InputError
from rowproof.functions.parsing import parse_date
from rowproof.operators.skew import with_group_aggregates
from rowproof.orders import BATCH_SCHEMA, ORDER_FIELDS
from rowproof.sources import folders
from rowproof.sources.csv import read_csv, write_csv
from rowproof.sources.objects import iter_keys, list_objects, put_objects, with_contents
from rowproof.sources.scratch import materialize

RAW_PREFIX = "raw/orders"
DATE_FOLDER_PATTERN = r"date=([0-9]{4}-[0-9]{2}-[0-9]{2})"
RAW_KEY_PATTERN = rf"\A{RAW_PREFIX}/{DATE_FOLDER_PATTERN}/[^/]+\.csv\z"

UPLOAD_SCHEMA = "upload_id BIGINT, object_key STRING, uploaded_at TIMESTAMP_NTZ, content_text STRING"
WHOLE_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
WHOLE_FILE_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
# File names that Spark's file stream source can reliably discover and open on every file system.
STREAMED_FILENAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9=._-]{0,200}\.csv"
LANDED_FILENAME_PATTERN = re.compile(r"part-[0-9]+-[0-9a-f-]{36}[-.]c[0-9]+\.csv")


@dataclass(frozen=True)
class LandingStore:
    """A landing store at any location that Spark can read and write."""

    spark: SparkSession
    root: str

    @property
    def raw_root(self) -> str:
        return f"{self.root}/{RAW_PREFIX}"

    @property
    def results_root(self) -> str:
        return f"{self.root}/results"

    def raw_folder(self, day: date) -> str:
        return f"{self.raw_root}/date={day.isoformat()}"

    def results_folder(self, day: date) -> str:
        return f"{self.results_root}/date={day.isoformat()}"

    def create(self) -> "LandingStore":
        """Create the top-level folders so that a store without data reads as empty rather than missing."""
        folders.make_folder(self.spark, self.raw_root)
        folders.make_folder(self.spark, self.results_root)
        return self

    def put(self, objects_df: DataFrame) -> None:
        """Store each row's ``content_text`` under its ``object_key``."""
        put_objects(objects_df, self.root)

    def inventory(self, prefix: str = "") -> DataFrame:
        """List every object under a key prefix with its size and, for raw files, its snapshot date."""
        objects_df = list_objects(self.spark, self.root, prefix).drop("path")
        is_latest = col("snapshot_date") == lit(self.latest_date())
        dated_df = objects_df.withColumn("snapshot_date", extract_snapshot_date())
        return dated_df.withColumn("is_latest", coalesce(is_latest, lit(False)))

    def dates(self) -> Iterator[date]:
        """Iterate over the dates that have a raw file, even an empty one, newest first.

        Each partition is listed only until its first raw file is found.
        """
        days = []
        for name, _ in folders.iter_children(self.spark, self.raw_root):
            if date_match := re.fullmatch(DATE_FOLDER_PATTERN, name):
                with suppress(ValueError):
                    days.append(date.fromisoformat(date_match[1]))
        return (day for day in sorted(days, reverse=True) if any(self._raw_names(day)))

    def latest_date(self) -> date | None:
        return next(self.dates(), None)

    def require_latest_date(self) -> date:
        latest = self.latest_date()
        if latest is None:
            raise InputError(
                f"There is no raw file under {self.raw_root}; land a snapshot first"
            )
        return latest

    def raw_objects(self, day: date | None = None) -> DataFrame:
        """List the raw files for one date, or for all dates by default."""
        prefix = f"{RAW_PREFIX}/date={day}/" if day else f"{RAW_PREFIX}/"
        return filter_raw_files(list_objects(self.spark, self.root, prefix))

    def raw_files(self, day: date | None = None) -> DataFrame:
        """Read the full text of the raw files for one date, or for all dates by default."""
        return filter_raw_files(with_contents(self.raw_objects(day), self.root))

    def arriving_raw_files(self) -> DataFrame:
        """Read ``raw_files`` as a stream that emits each new file once, excluding ``unstreamed_raw_objects``."""
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(WHOLE_FILE_SCHEMA)
            .options(**WHOLE_FILE_OPTIONS)
        )
        files_df = reader.load(self.raw_root).filter(
            col("_metadata.file_name").rlike(rf"\A{STREAMED_FILENAME_PATTERN}\z")
        )
        key = substr(
            "path", lit(len(folders.qualify_path(self.spark, self.root)) + 2)
        ).alias("object_key")
        return filter_raw_files(
            files_df.select(key, col("content").cast("string").alias("content_text"))
        )

    def unstreamed_raw_objects(self) -> DataFrame:
        """List the raw files that the stream skips because they are empty or have an unsupported name."""
        is_streamed = (col("size_bytes") > 0) & col("object_key").rlike(
            rf"/{STREAMED_FILENAME_PATTERN}\z"
        )
        return self.raw_objects().filter(~is_streamed)

    def was_landed(self, day: date) -> bool:
        """Return whether the snapshot was written by ``land`` (and so has row numbers) rather than by external producers."""
        name = next(self._raw_names(day), None)
        if name is None or not all(
            map(LANDED_FILENAME_PATTERN.fullmatch, self._raw_names(day))
        ):
            return False
        return folders.read_first_line(
            self.spark, f"{self.raw_folder(day)}/{name}"
        ) == ",".join(["row_num", *ORDER_FIELDS])

    def land(self, orders_df: DataFrame, day: date) -> None:
        """Write a batch unchanged as the day's snapshot. Even an empty batch overwrites the existing snapshot."""
        write_csv(orders_df.select("row_num", *ORDER_FIELDS), self.raw_folder(day))

    def land_snapshots(self, snapshots_df: DataFrame) -> None:
        """Overwrite the partition of each ``snapshot_date`` in the input in one pass, leaving other dates unchanged."""
        dated_df = snapshots_df.select(
            "row_num", *ORDER_FIELDS, col("snapshot_date").alias("date")
        )
        write_csv(dated_df, self.raw_root, ["date"])

    def read_landed(self, *days: date) -> DataFrame:
        """Read the landed snapshots for the given dates (default: all) exactly as written, with ``snapshot_date``."""
        paths = [self.raw_folder(day) for day in days] or self.raw_root
        landed_df = read_csv(
            self.spark, paths, f"{BATCH_SCHEMA}, date DATE", basePath=self.raw_root
        )
        return landed_df.select(
            col("date").alias("snapshot_date"), "row_num", *ORDER_FIELDS
        )

    def _raw_names(self, day: date) -> Iterator[str]:
        folder = f"{RAW_PREFIX}/date={day}"
        names = (
            key.removeprefix(f"{folder}/")
            for key in iter_keys(self.spark, self.root, folder)
        )
        return (name for name in names if re.fullmatch(r"[^/]+\.csv", name))


def extract_snapshot_date() -> Column:
    """Extract the date from a raw file's ``object_key``; return null for any other object."""
    return parse_date(regexp_extract("object_key", RAW_KEY_PATTERN, 1))


def filter_raw_files(objects_df: DataFrame) -> DataFrame:
    """Filter objects to raw files and add their ``snapshot_date``."""
    return objects_df.withColumn("snapshot_date", extract_snapshot_date()).filter(
        col("snapshot_date").isNotNull()
    )


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Deduplicate an upload log to the latest upload per key, chosen without reading file contents.

    Few uploads are superseded. Materializing their ids first gives the planner accurate size
    statistics, so it broadcasts the ids instead of shuffling the contents.
    """
    aggregates = {"last": max_by("upload_id", struct("uploaded_at", "upload_id"))}
    duplicates_df = with_group_aggregates(
        uploads_df.drop("content_text"),
        ["object_key"],
        "upload_id",
        aggregates,
        how="inner",
    )
    superseded_df = materialize(
        duplicates_df.filter(col("upload_id") != col("last")).select("upload_id")
    )
    return uploads_df.join(superseded_df, "upload_id", "left_anti")
