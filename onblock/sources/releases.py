"""Versioned sets of tables that are published atomically and retained for later reads."""

from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from onblock.session import run_concurrently
from onblock.sources.commits import CommitConflict, CommitLog
from onblock.sources.parquet import read_table, overwrite_and_read


@dataclass(frozen=True)
class Release:
    """A published snapshot of a set of tables. Reuse it for consistent reads across tables."""

    spark: SparkSession
    number: int
    published_at: datetime
    folder: str
    schemas: Mapping[str, StructType]

    def read(self, table: str) -> DataFrame:
        """Read one table from the release."""
        return read_table(self.spark, f"{self.folder}/{table}", self.schemas[table])

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables in the release, keyed by name."""
        return {table: self.read(table) for table in self.schemas}


class ReleaseStore:
    """The releases stored under ``root``, numbered from 1 in order of publication."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._log = CommitLog(spark, root)

    def release(self, version: int) -> Release:
        """Return the release with the given version number."""
        commit = self._log.read(version)
        return Release(
            self.spark,
            version,
            datetime.fromisoformat(commit["published_at"]),
            f"{self._log.root}/{commit['folder']}",
            {
                table: StructType.fromJson(schema)
                for table, schema in commit["schemas"].items()
            },
        )

    def latest(self) -> Release | None:
        """Return the latest release, if any."""
        version = self._log.latest()
        return self.release(version) if version else None

    def as_of(self, timestamp: datetime) -> Release | None:
        """Return the release that was current at a timezone-aware ``timestamp``, if any."""
        versions = range(1, self._log.latest() + 1)
        version = bisect_right(
            versions, timestamp, key=lambda n: self.release(n).published_at
        )
        return self.release(version) if version else None

    def draft(self) -> "Draft":
        """Start a draft of the next release."""
        return Draft(self._log, self.latest())

    def publish(
        self, tables: Mapping[str, DataFrame], published_at: datetime | None = None
    ) -> Release:
        """Write ``tables`` concurrently and publish them once all writes have succeeded."""
        draft = self.draft()
        run_concurrently(
            self.spark, [partial(draft.write, *table) for table in tables.items()]
        )
        return draft.publish(published_at)


class Draft:
    """An unpublished release. An abandoned draft is invisible to readers and needs no cleanup."""

    def __init__(self, commit_log: CommitLog, previous: Release | None):
        self.previous = previous
        self._log = commit_log
        self._name = f"release-{uuid4().hex}"
        self._folder = f"{commit_log.root}/{self._name}"
        self._schemas: dict[str, StructType] = {}

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table to the draft and read it back for use by downstream tables."""
        stored_df = overwrite_and_read(df, f"{self._folder}/{table}")
        self._schemas[table] = stored_df.schema
        return stored_df

    def publish(self, published_at: datetime | None = None) -> Release:
        """Commit the release, or raise `CommitConflict` if another writer published first."""
        published_at = (published_at or datetime.now(UTC)).astimezone(UTC)
        if self.previous and published_at < self.previous.published_at:
            raise ValueError(
                f"release {self.previous.number} is dated after {published_at}"
            )
        version = self.previous.number + 1 if self.previous else 1
        commit = {
            "published_at": published_at.isoformat(),
            "folder": self._name,
            "schemas": {
                table: schema.jsonValue() for table, schema in self._schemas.items()
            },
        }
        if not self._log.try_write(version, commit):
            raise CommitConflict(f"release {version} was published by another writer")
        return Release(
            self._log.spark, version, published_at, self._folder, dict(self._schemas)
        )
