"""A versioned, partitioned Parquet table with atomic commits.

Each write goes to ``<root>/data/write=<id>/<column>=<value>/`` and is immutable. A version is a
list of these folders, so a merge can read the partitions it replaces, an interrupted job exposes
no partial data, and readers get snapshot isolation.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from onblock.session import SharedConfigDefault
from onblock.sources import files
from onblock.sources.commits import CommitConflict, CommitLog
from onblock.sources.parquet import empty_table, is_streamed, read_table, write_files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
REWRITE_TASKS_PER_CORE = 4

_MIN_PARTITIONS_DEFAULT = SharedConfigDefault("spark.sql.files.minPartitionNum")
_WITHOUT_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def partition_name(value: int | date | None) -> str:
    """Format a partition value the way Spark writes it in a folder name."""
    return NULL_PARTITION if value is None else str(value)


def partition_of(folder: str) -> str:
    """Return a data folder's partition name, or an empty string if the table is unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


def is_versioned(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a committed table version."""
    return CommitLog(spark, folder).latest() > 0


def check_overwrite_allowed(spark: SparkSession, *folders: str) -> None:
    """Raise for versioned tables and streaming sinks, where an overwrite loses job progress."""
    for folder in folders:
        if is_versioned(spark, folder):
            raise ValueError(
                f"{folder} is a versioned table; change it by the job that keeps it"
            )
        if is_streamed(spark, folder):
            raise ValueError(f"{folder} is maintained by a stream")


@dataclass(frozen=True)
class Snapshot:
    """A committed table version: its data folders and progress markers, such as a watermark."""

    version: int = 0
    folders: Sequence[str] = ()
    marks: Mapping[str, Any] = field(default_factory=dict)

    @property
    def partitions(self) -> set[str]:
        """The names of the partitions that contain data."""
        return set(map(partition_of, self.folders))

    def folders_in(self, partitions: Collection[str]) -> list[str]:
        """Return the data folders of the given partitions."""
        return [folder for folder in self.folders if partition_of(folder) in partitions]

    def changed_since(self, previous: "Snapshot") -> set[str]:
        """Return the partitions with folders added or removed since ``previous``."""
        return set(map(partition_of, set(self.folders) ^ set(previous.folders)))


@dataclass(frozen=True)
class StagedChange:
    """An uncommitted change to the ``base`` snapshot: staged folders and the data they replace.

    It can be committed unless a concurrent writer has modified a ``replaced`` partition, removed a
    ``dropped`` folder or updated one of the ``marks``. Plain appends never conflict.
    """

    base: Snapshot
    added: Sequence[str]
    replaced: frozenset[str] = frozenset()
    dropped: frozenset[str] = frozenset()
    marks: Mapping[str, Any] = field(default_factory=dict)

    def applied_to(self, current: Snapshot) -> Snapshot:
        """Apply this change to ``current`` and return the result, or raise `CommitConflict`."""
        conflicts = [
            *(self.replaced & current.changed_since(self.base)),
            *self.dropped.difference(current.folders),
            *(
                key
                for key in self.marks
                if current.marks.get(key) != self.base.marks.get(key)
            ),
        ]
        if conflicts:
            raise CommitConflict(
                f"changed since version {self.base.version}: {sorted(conflicts)}"
            )
        superseded = self.dropped.union(current.folders_in(self.replaced))
        retained = [folder for folder in current.folders if folder not in superseded]
        return Snapshot(
            current.version + 1,
            [*retained, *self.added],
            {**current.marks, **self.marks},
        )


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``root``, optionally partitioned by an integer or date column."""

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: str | None = None

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot of ``version`` (default: latest). Version 0 is the empty table."""
        version = self._log.latest() if version is None else version
        return Snapshot(**self._log.read(version)) if version else Snapshot()

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the table as of ``snapshot`` (default: latest)."""
        return self.read_folders((snapshot or self.snapshot()).folders)

    def read_or_plain(self) -> DataFrame:
        """Read the latest version, or read ``root`` as plain Parquet if there are no commits."""
        latest = self.snapshot()
        if latest.version:
            return self.read(latest)
        return read_table(self.spark, self.root, self.schema)

    def own_snapshot(self, *allowed_markers: str) -> Snapshot:
        """Return the latest snapshot for a job that tracks progress with ``allowed_markers``.

        Raises if ``root`` holds a plain table or streaming sink, which the first commit would hide,
        or if the table has other progress markers, because the job would duplicate its rows.
        """
        if set(files.list_names(self.spark, self.root)) - {"_commits", "data"}:
            raise ValueError(
                f"{self.root} holds a plain or streamed table, which would be hidden"
            )
        latest = self.snapshot()
        if unexpected := sorted(set(latest.marks).difference(allowed_markers)):
            raise ValueError(
                f"{self.root} is kept by another kind of job, which marks {unexpected}"
            )
        return latest

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given data folders."""
        paths = [f"{self._data}/{folder}" for folder in folders]
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self._data)
        return reader.parquet(*paths).select(*self.schema.names)

    def sizes_of(self, folders: Iterable[str]) -> dict[str, files.FolderSize]:
        """Return the file count and total size of each given data folder."""
        return {
            name: files.get_folder_size(self.spark, f"{self._data}/{name}")
            for name in folders
        }

    def partitions_in(self, df: DataFrame) -> frozenset[str]:
        """Return the names of the table partitions that the rows of ``df`` belong to."""
        if not self.partition_by:
            return frozenset([""] if df.count() else [])
        values = df.select(self.partition_by).distinct().collect()
        return frozenset(partition_name(value) for (value,) in values)

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to write a few evenly sized files, regardless of input partitioning."""
        return df.hint("rebalance", *filter(None, [self.partition_by]))

    def stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` to new data folders, which are invisible to readers until committed."""
        write_folder = f"write=w{uuid4().hex}"
        path = f"{self._data}/{write_folder}"
        write_files(
            df.to(self.schema), path, self.partition_by, **_WITHOUT_SUCCESS_FILE
        )
        if not self.partition_by:
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in files.list_partition_folders(self.spark, path)
        ]

    def restage(self, df: DataFrame) -> list[str]:
        """Stage rows read from existing data folders, where file sizes are skewed.

        Spark plans one task per core and packs the largest files together, so a few tasks process
        most rows. Using several smaller tasks per core keeps all cores busy without a shuffle.
        """
        min_partitions = (
            REWRITE_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        with _MIN_PARTITIONS_DEFAULT.applied_to(self.spark, min_partitions):
            return self.stage(df)

    def commit(self, change: StagedChange) -> Snapshot:
        """Commit a change on top of the latest version, or raise `CommitConflict`."""
        while True:
            next_snapshot = change.applied_to(self.snapshot())
            if self._log.try_write(next_snapshot.version, asdict(next_snapshot)):
                return next_snapshot

    def append(
        self, df: DataFrame, markers: Mapping[str, Any] | None = None
    ) -> Snapshot:
        """Append ``df`` and update the progress ``markers`` in one atomic commit."""
        base = self.snapshot() if markers else Snapshot()
        return self.commit(StagedChange(base, self.stage(df), marks=markers or {}))

    def expired_folders(self, oldest_version_kept: int) -> list[str]:
        """Return the paths referenced only by older versions, for a retention policy to delete."""
        in_use = self.snapshot(oldest_version_kept).folders
        older = (
            self.snapshot(version).folders for version in range(1, oldest_version_kept)
        )
        return [
            f"{self._data}/{name}"
            for name in sorted(set().union(*older).difference(in_use))
        ]

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.root)

    @property
    def _data(self) -> str:
        return f"{self.root}/data"
