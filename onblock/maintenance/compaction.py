"""Packing the small files that many appends leave in a versioned table into large ones."""

import logging
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from onblock.session import run_concurrently
from onblock.sources.files import FolderSize
from onblock.sources.versioned import (
    StagedChange,
    Snapshot,
    VersionedTable,
    partition_of,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

CompactionTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CompactionResult:
    """The number of data files in a partition before and after compaction."""

    partition: str
    files_before: int
    files_after: int


def compact(
    table: VersionedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    min_writes: int = 1,
    fold: CompactionTransform | None = None,
) -> list[CompactionResult]:
    """Compact partitions with at least ``min_writes`` writes into files of about ``target_bytes``.

    Writes whose files average at least half the target size are skipped, so the cost scales with
    the volume of small files rather than the table size. No shuffle is needed. Each partition is
    committed separately, so an interrupted run keeps its progress. Loads can run concurrently.

    ``fold`` is an optional transform that may drop rows superseded by other rows being compacted.
    """
    base = table.snapshot()
    jobs = [
        partial(_compact_partition, table, base, partition, target_bytes, fold)
        for partition, write_count in sorted(
            Counter(map(partition_of, base.folders)).items()
        )
        if write_count >= min_writes
    ]
    return run_concurrently(table.spark, jobs)


def compact_staged(table: VersionedTable, staged: Sequence[str]) -> list[str]:
    """Shuffle small staged files into fewer files and return the folders to commit instead."""
    small_folders = _select_small_file_folders(
        table.sizes_of(staged), TARGET_FILE_BYTES
    )
    fragmented = [folder for folder, size in small_folders.items() if size.files > 1]
    compacted = (
        table.stage(table.rebalanced(table.read_folders(fragmented)))
        if fragmented
        else []
    )
    return [*(folder for folder in staged if folder not in fragmented), *compacted]


def _compact_partition(
    table: VersionedTable,
    base: Snapshot,
    partition: str,
    target_bytes: int,
    fold: CompactionTransform | None,
) -> CompactionResult:
    sizes = table.sizes_of(base.folders_in([partition]))
    small_folders = _select_small_file_folders(sizes, target_bytes)
    target_file_count = math.ceil(
        sum(size.bytes for size in small_folders.values()) / target_bytes
    )
    files_before = files_after = _file_count(sizes)
    if _file_count(small_folders) > target_file_count:
        df = table.read_folders(small_folders)
        compacted = table.stage((fold(df) if fold else df).coalesce(target_file_count))
        table.commit(StagedChange(base, compacted, dropped=frozenset(small_folders)))
        files_after += _file_count(table.sizes_of(compacted)) - _file_count(
            small_folders
        )
        log.info(
            "compacted partition %s from %d to %d files",
            partition,
            files_before,
            files_after,
        )
    return CompactionResult(partition, files_before, files_after)


def _select_small_file_folders(
    sizes: Mapping[str, FolderSize], target_bytes: int
) -> dict[str, FolderSize]:
    return {
        folder: size
        for folder, size in sizes.items()
        if size.bytes < size.files * target_bytes / 2
    }


def _file_count(sizes: Mapping[str, FolderSize]) -> int:
    return sum(size.files for size in sizes.values())
