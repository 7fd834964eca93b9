"""A log of numbered JSON commits that record which Parquet folders make up a table.

Spark first writes the data to a new folder. Writing the next commit then publishes it atomically,
so output from failed or in-progress jobs is never visible to readers.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from onblock.sources import files

_COMMIT_FILE = "note.json"


class CommitConflict(RuntimeError):
    """A concurrent writer changed data this one had read. Nothing was committed; recompute it."""


@dataclass(frozen=True)
class CommitLog:
    """The immutable commits in ``<root>/_commits``, numbered consecutively from 1."""

    spark: SparkSession
    root: str

    def latest(self) -> int:
        """Return the latest version, or 0. Uses binary search, as listing a long log is slow."""
        upper_bound = 1
        while self._is_used(upper_bound):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not self._is_used(n)
        )

    def read(self, version: int) -> dict[str, Any]:
        """Read the commit for the given version."""
        return json.loads(self._text_of(version))

    def try_write(self, version: int, commit: dict[str, Any]) -> bool:
        """Write a commit, or return False if the version already exists.

        Each commit has its own folder because renaming a folder, unlike a file, never overwrites
        the target. If two writers race, only the first reads back its own payload for the version.
        """
        payload = json.dumps(commit, indent=1)
        staging_dir = f"{self.root}/_commits/draft-{uuid4().hex}"
        files.write_text(self.spark, f"{staging_dir}/{_COMMIT_FILE}", payload)
        files.move(self.spark, staging_dir, self._folder(version))
        return self._text_of(version) == payload

    def _text_of(self, version: int) -> str:
        return files.read_text(self.spark, f"{self._folder(version)}/{_COMMIT_FILE}")

    def _is_used(self, version: int) -> bool:
        return files.exists(self.spark, self._folder(version))

    def _folder(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}"
