"""File system utilities built on the session's Hadoop FileSystem API, supporting any URI that Spark can read.

These calls are intended for small listings such as dates and versions. Data files are listed by Spark tasks.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by executors."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.exists(hadoop_path)


def iter_children(spark: SparkSession, path: str) -> Iterator[tuple[str, bool]]:
    """Lazily yield ``(name, is_folder)`` for each entry in a folder."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    if file_system.exists(hadoop_path):
        statuses = file_system.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().getName(), status.isDirectory()


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the path of one file that a scan of the folder would read, or None if there is none."""
    for name, is_folder in iter_children(spark, path):
        if not name.startswith((".", "_")):
            if file_path := (
                find_data_file(spark, f"{path}/{name}")
                if is_folder
                else f"{path}/{name}"
            ):
                return file_path
    return None


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Atomically create a single-line file."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    with closing(
        file_system.create(temp_path := hadoop_path.suffix(".draft"), False)
    ) as file:
        file.write(line.encode())
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"{path} could not be created")


def read_first_line(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    java_io = spark._jvm.java.io
    with closing(
        java_io.BufferedReader(
            java_io.InputStreamReader(file_system.open(hadoop_path), "UTF-8")
        )
    ) as file:
        return file.readLine() or ""


class OwnedFolder:
    """A folder created by this instance, and therefore safe for it to delete. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._created = _get_file_system_and_path(spark, path)
        if self._file_system.exists(self._created):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._created)

    def remove_part(self, name: str) -> None:
        self._file_system.delete(self._created.suffix(f"/{name}"), True)

    def remove(self) -> None:
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)


class TemporaryFolder(OwnedFolder):
    """A randomly named folder that is deleted on application exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self._file_system.deleteOnExit(self._created)


def _get_file_system_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
