"""File operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FolderSize(NamedTuple):
    """The file count and total size of a folder."""

    files: int
    bytes: int


class TempFolder:
    """A new, uniquely named folder in ``parent``, deleted on application exit at the latest.

    As a context manager, it returns its path and deletes the folder when the block exits.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        make_folder(spark, self.path)
        self._system, self._located = _get_filesystem_and_path(spark, self.path)
        self._system.deleteOnExit(self._located)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._located, True)
        self._system.cancelDeleteOnExit(self._located)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a mounted disk or share, rather than HDFS or an object store."""
    fs, _ = _get_filesystem_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components, counted from the file system root."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def list_partition_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the ``<column>=<value>`` partition folders."""
    return [name for name in list_names(spark, folder) if "=" in name]


def get_folder_size(spark: SparkSession, folder: str) -> FolderSize:
    """Return the file count and total size of a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return FolderSize(summary.getFileCount(), summary.getLength())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents unless they exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. If ``target`` exists, the folder is moved into it without overwriting."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, which must not exist yet."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
