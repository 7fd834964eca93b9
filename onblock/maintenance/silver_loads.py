"""Monthly loads and backfills of a versioned Silver table, which may run concurrently.

A load is append-only and commits its watermark atomically with its rows. A backfill overwrites
whole year partitions, so it must not lose late-arriving rows from a concurrent load: the commit
detects the conflict, and only the affected years are rebuilt.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from onblock.maintenance.compaction import compact_staged
from onblock.plans.gold import filter_years
from onblock.plans.silver import to_silver
from onblock.sources.commits import CommitConflict
from onblock.sources.versioned import (
    StagedChange,
    Snapshot,
    VersionedTable,
    partition_name,
    partition_of,
)

log = logging.getLogger(__name__)

WATERMARK = "ingested_until_micros"
MAX_BACKFILL_ATTEMPTS = 5


@dataclass(frozen=True)
class BackfillReport:
    """The snapshot committed by a backfill and the years rebuilt after commit conflicts."""

    snapshot: Snapshot
    redone_years: frozenset[int]


def get_watermark(snapshot: Snapshot) -> Column:
    """Return the latest ``ingested_at`` processed as of a snapshot; null before the first load."""
    return F.timestamp_micros(F.lit(snapshot.marks.get(WATERMARK)).cast("bigint"))


def is_after_watermark(snapshot: Snapshot) -> Column:
    """True for rows ingested after the snapshot's watermark."""
    watermark = get_watermark(snapshot)
    return watermark.isNull() | (F.col("ingested_at") > watermark)


def stage_load(
    silver: VersionedTable, bronze: DataFrame, rebalance: bool = False
) -> StagedChange | None:
    """Stage new Bronze records as Silver rows without committing; return None if there are none.

    The watermark filter is pushed down to the scan, and the next watermark is observed in the same
    pass. Each task writes one file per year in its input. With ``rebalance``, the small files
    caused by late-arriving rows are compacted immediately.
    """
    base = silver.own_snapshot(WATERMARK)
    staged_folders, new_watermark = _stage_silver_rows(
        silver, bronze.filter(is_after_watermark(base))
    )
    if new_watermark is None:
        return None
    folders = compact_staged(silver, staged_folders) if rebalance else staged_folders
    return StagedChange(base, folders, marks={WATERMARK: new_watermark})


def load_new_rows(
    silver: VersionedTable, bronze: DataFrame, rebalance: bool = False
) -> Snapshot:
    """Append newly ingested rows, including late data for past years, and return the snapshot."""
    change = stage_load(silver, bronze, rebalance)
    return silver.commit(change) if change else silver.snapshot()


def stage_backfill(
    silver: VersionedTable,
    bronze: DataFrame,
    years: Iterable[int],
    base: Snapshot | None = None,
) -> StagedChange:
    """Rebuild ``years`` without committing. Rows after the watermark are left to incremental loads."""
    base = base or silver.snapshot()
    years = list(years)
    staged_folders, _ = _stage_silver_rows(
        silver, filter_years(bronze, years).filter(~is_after_watermark(base))
    )
    return StagedChange(
        base, staged_folders, replaced=frozenset(map(partition_name, years))
    )


def commit_backfill(
    silver: VersionedTable, bronze: DataFrame, change: StagedChange
) -> BackfillReport:
    """Commit a staged backfill atomically; on conflict, rebuild the changed years and retry."""
    rebuilt_years: set[int] = set()
    for _ in range(MAX_BACKFILL_ATTEMPTS - 1):
        try:
            return BackfillReport(silver.commit(change), frozenset(rebuilt_years))
        except CommitConflict as conflict:
            log.warning("backfill met a conflict and catches up: %s", conflict)
        current = silver.snapshot()
        stale_partitions = change.replaced & current.changed_since(change.base)
        reusable_folders = [
            folder
            for folder in change.added
            if partition_of(folder) not in stale_partitions
        ]
        restaged = stage_backfill(silver, bronze, map(int, stale_partitions), current)
        change = StagedChange(
            current, [*reusable_folders, *restaged.added], change.replaced
        )
        rebuilt_years.update(map(int, stale_partitions))
    return BackfillReport(silver.commit(change), frozenset(rebuilt_years))


def backfill(
    silver: VersionedTable, bronze: DataFrame, years: Iterable[int]
) -> BackfillReport:
    """Rebuild ``years`` of an already loaded Silver table from Bronze, e.g. after a rule change."""
    if WATERMARK not in silver.own_snapshot(WATERMARK).marks:
        raise ValueError(
            f"nothing has been loaded into {silver.root}, so nothing can be rebuilt"
        )
    return commit_backfill(silver, bronze, stage_backfill(silver, bronze, years))


def _stage_silver_rows(
    silver: VersionedTable, records: DataFrame
) -> tuple[list[str], int | None]:
    """Stage records as Silver rows; return the folders and max ``ingested_at`` in microseconds."""
    observation = Observation()
    metrics = F.count("*").alias("rows"), F.unix_micros(F.max("ingested_at")).alias(
        "until"
    )
    folders = silver.stage(to_silver(records.observe(observation, *metrics)))
    log.info(
        "silver: %d rows read, %d years staged", observation.get["rows"], len(folders)
    )
    return folders, observation.get["until"]
