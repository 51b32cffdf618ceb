"""Write, list and read individual files by name from Spark tasks, which Spark's built-in sources cannot do.

Spark's writers generate their own file names, and its scans skip files that are empty or whose names
start with a dot or an underscore. Tasks therefore use pyarrow file systems here.

A key is the file's path relative to the root, so producers can upload files under any name. A path
segment is percent-encoded and prefixed with an escape marker only if it cannot be used as a file name:
it is empty, too long, ``.`` or ``..``, reserved for internal files, or needed as both a file and a folder.
As a result, no key can resolve to a path outside the store.
"""

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import accumulate, batched, groupby
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowproof.operators.tally import generate_constant_rows
from rowproof.session import unless_set
from rowproof.sources import folders

ESCAPED = "~rowproof~"
CONTINUED = "/~rowproof+"
# Suffix for a file that was renamed because its path collides with a folder.
BESIDE = "+"
DRAFT = ".rowproof-draft-"
# Internal files that Spark, Hadoop and this module write alongside the data.
OWN_FILE = re.compile(
    rf"_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc|{re.escape(DRAFT)}.*", re.DOTALL
)
LONGEST_NAME = 255
# Folders down to this depth (that of raw/orders/date=D) are distributed across tasks.
SHARED_OUT_DEPTH = 3
NAMES_PER_BATCH = 10_000
BYTES_PER_BATCH = 1 << 20
# By default Spark sends Python thousands of whole files per Arrow batch, and the worker retains that memory.
FEW_FILES_AT_ONCE = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

# (path, is_folder, size_bytes); the size is None if the listing does not provide it.
Entry = tuple[str, bool, int | None]
ENTRY_SCHEMA = "path STRING, is_folder BOOLEAN, size_bytes BIGINT, object_key STRING"


def put_objects(objects_df: DataFrame, root: str) -> None:
    """Write each row's ``content_text`` to the file identified by its ``object_key``.

    Each write is atomic, so partial files are never visible to a streaming reader or after executor loss.
    """
    file_system, base_path = open_store(objects_df.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content in zip(
                batch["object_key"].to_pylist(), batch["content_text"]
            ):
                _write_file(file_system, base_path, key, content.as_buffer())
            yield batch.select(["object_key"])

    written_df = objects_df.select("object_key", "content_text").mapInArrow(
        write_files, "object_key STRING"
    )
    with unless_set(objects_df.sparkSession, FEW_FILES_AT_ONCE):
        written_df.write.format("noop").mode("append").save()


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List the ``object_key``, ``size_bytes`` and ``path`` of every object whose key starts with the prefix.

    The task listing a folder only streams its file names. These are then repartitioned to avoid skew, so
    a single task does not have to stat (or, in ``with_contents``, read) every file in a large folder.
    """
    file_system, base_path = open_store(spark, root)
    folder_prefix = re.match(r"(?:[A-Za-z0-9][A-Za-z0-9=._-]{0,254}/)*", prefix)[0]
    num_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )

    def expand_entries(
        depth: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        input_entries = (
            entry
            for batch in batches
            for entry in zip(*batch.select([0, 1, 2]).to_pydict().values())
        )
        for entries in batched(
            _expand_folders(input_entries, partial(_list_entries, file_system), depth),
            NAMES_PER_BATCH,
        ):
            paths, folder_flags, sizes = zip(*entries)
            keys = [path_to_key(path[len(base_path) + 1 :]) for path in paths]
            columns = {
                "path": paths,
                "is_folder": folder_flags,
                "size_bytes": pa.array(sizes, pa.int64()),
                "object_key": keys,
            }
            yield pa.record_batch(columns)

    def fetch_file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array(
                [
                    file.size
                    for file in file_system.get_file_info(batch["path"].to_pylist())
                ],
                pa.int64(),
            )
            yield batch.set_column(2, "size_bytes", sizes).drop_null()

    root_entry = (f"{base_path}/{folder_prefix}".rstrip("/"), True, 0)
    entries_df = generate_constant_rows(spark, *map(lit, root_entry)).toDF(
        "path", "is_folder", "size_bytes"
    )
    if (fanout_depth := SHARED_OUT_DEPTH - folder_prefix.count("/")) > 0:
        entries_df = entries_df.mapInArrow(
            partial(expand_entries, fanout_depth), ENTRY_SCHEMA
        ).repartition(num_partitions)
    files_df = entries_df.mapInArrow(partial(expand_entries, math.inf), ENTRY_SCHEMA)
    files_df = files_df.filter(col("object_key").startswith(prefix)).repartition(
        num_partitions, "path"
    )
    if _is_local_file_system(file_system):
        files_df = files_df.mapInArrow(fetch_file_sizes, ENTRY_SCHEMA)
    return files_df.select("object_key", "size_bytes", "path")


def with_contents(objects_df: DataFrame, root: str) -> DataFrame:
    """Read the listed objects and return their ``object_key`` and full ``content_text``."""
    file_system, _ = open_store(objects_df.sparkSession, root)

    def read_bytes(path: str) -> bytes:
        with file_system.open_input_stream(path, compression=None) as file:
            return file.read()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for _, end_offsets in groupby(
                accumulate(batch["size_bytes"].to_pylist()),
                lambda end: end // BYTES_PER_BATCH,
            ):
                chunk = batch.slice(start, len(list(end_offsets)))
                contents = pa.array(
                    [read_bytes(path) for path in chunk["path"].to_pylist()],
                    pa.binary(),
                )
                yield pa.record_batch(
                    {"object_key": chunk["object_key"], "content": contents}
                )
                start += len(chunk)

    listing_df = objects_df.select("object_key", "size_bytes", "path")
    contents_df = listing_df.mapInArrow(read_files, "object_key STRING, content BINARY")
    return contents_df.select(
        "object_key", col("content").cast("string").alias("content_text")
    )


def iter_keys(spark: SparkSession, root: str, folder: str) -> Iterator[str]:
    """Lazily yield the object keys under a folder in the store."""
    file_system, base_path = open_store(spark, root)

    def iter_paginated_entries(path: str) -> Iterator[Entry]:
        listing = folders.iter_children(spark, root + path.removeprefix(base_path))
        return ((f"{path}/{name}", is_folder, None) for name, is_folder in listing)

    list_folder = (
        partial(_list_entries, file_system)
        if _is_local_file_system(file_system)
        else iter_paginated_entries
    )
    for path, *_ in _expand_folders(
        [(f"{base_path}/{folder}", True, None)], list_folder, math.inf
    ):
        yield path_to_key(path[len(base_path) + 1 :])


def key_to_path(key: str) -> str:
    """Convert an object key to a file path relative to the store root."""

    def is_safe_segment(segment: str) -> bool:
        is_reserved = (
            segment in ("", ".", "..")
            or segment.startswith(ESCAPED[:-1])
            or OWN_FILE.fullmatch(segment)
        )
        return (
            not is_reserved
            and "\0" not in segment
            and len(segment.encode()) <= LONGEST_NAME
        )

    return "/".join(
        segment if is_safe_segment(segment) else _escape_segment(segment)
        for segment in key.split("/")
    )


def path_to_key(name: str) -> str:
    return "/".join(
        (
            unquote(segment.removeprefix(ESCAPED).removesuffix(BESIDE))
            if segment.startswith(ESCAPED)
            else segment
        )
        for segment in name.replace(CONTINUED, "").split("/")
    )


def open_store(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Return the pyarrow file system that tasks use to access ``root``, and the root's path within it."""
    uri = re.sub(r"\As3a:", "s3:", folders.qualify_path(spark, root))
    return fs.FileSystem.from_uri(quote(uri, safe=":/@="))


def _escape_segment(segment: str) -> str:
    """Percent-encode a segment and add the escape marker, splitting it into subfolders if it is too long."""
    return ESCAPED + CONTINUED.join(
        map("".join, batched(quote(segment), LONGEST_NAME - len(ESCAPED + BESIDE)))
    )


def _move_to_fallback_path(
    file_system: fs.FileSystem, file: str, base_path: str, key: str
) -> None:
    """Move a file to its fallback path when its default path collides with a folder. Both decode to the same key."""
    folder, slash, filename = key.rpartition("/")
    path = f"{base_path}/{key_to_path(folder) if slash else ''}{slash}{_escape_segment(filename)}{BESIDE}"
    file_system.create_dir(path.rpartition("/")[0])
    file_system.move(file, path)


def _write_file(
    file_system: fs.FileSystem, base_path: str, key: str, content: pa.Buffer
) -> None:
    path = f"{base_path}/{key_to_path(key)}"
    is_hierarchical = file_system.type_name in ("local", "hdfs")
    write_path = f"{base_path}/{DRAFT}{uuid4().hex}" if is_hierarchical else path
    if is_hierarchical:
        _create_parent_folders(file_system, base_path, key)
    with file_system.open_output_stream(write_path, compression=None) as file:
        file.write(content)
    if is_hierarchical:
        try:
            file_system.move(write_path, path)
        except OSError:
            _move_to_fallback_path(file_system, write_path, base_path, key)


def _create_parent_folders(
    file_system: fs.FileSystem, base_path: str, key: str
) -> None:
    """Create the parent folders for a key, moving any conflicting file to its fallback path."""
    folder = f"{base_path}/{key_to_path(key)}".rpartition("/")[0]
    with suppress(OSError):
        file_system.create_dir(folder)
        return
    for slash in re.finditer("/", key):
        ancestor_path = f"{base_path}/{key_to_path(key[: slash.start()])}"
        if file_system.get_file_info(ancestor_path).is_file:
            # Another task may be moving the same file concurrently.
            with suppress(OSError):
                _move_to_fallback_path(
                    file_system, ancestor_path, base_path, key[: slash.start()]
                )
    file_system.create_dir(folder)


def _is_local_file_system(file_system: fs.FileSystem) -> bool:
    return file_system.type_name == "local"


def _list_entries(file_system: fs.FileSystem, folder: str) -> Iterator[Entry]:
    """Yield a folder's entries. Local listings are streamed; on other file systems, pyarrow fetches them eagerly."""
    if not _is_local_file_system(file_system):
        listing = file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        yield from ((entry.path, not entry.is_file, entry.size) for entry in listing)
    elif os.path.isdir(folder):
        with os.scandir(folder) as listing:
            yield from ((entry.path, entry.is_dir(), None) for entry in listing)


def _expand_folders(
    entries: Iterable[Entry],
    list_folder: Callable[[str], Iterator[Entry]],
    depth: float,
) -> Iterator[Entry]:
    """Recursively replace folder entries with their children, up to ``depth`` levels, skipping internal files."""
    for entry in entries:
        path, is_folder, _ = entry
        if is_folder and depth:
            children = (
                child
                for child in list_folder(path)
                if not OWN_FILE.fullmatch(child[0].rpartition("/")[2])
            )
            yield from _expand_folders(children, list_folder, depth - 1)
        else:
            yield entry
