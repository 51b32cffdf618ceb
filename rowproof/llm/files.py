"""Helpers for writing files directly from Spark tasks."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from rowproof.errors import InputError
from rowproof.sources.objects import open_store


def create_output_folder(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Create an output folder. Raise ``InputError`` if it is not empty, to avoid mixing old and new files."""
    file_system, path = open_store(spark, folder)
    if file_system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise InputError(f"The output folder {folder} is not empty")
    file_system.create_dir(path)
    return file_system, path


@contextmanager
def whole_file(file_system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write atomically by renaming a hidden temporary file, so a lost or retried task never leaves partial output.

    The temporary file is deleted if the write fails. Only a killed process leaves one behind, and it is never read.
    """
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            yield file
        file_system.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
