"""Merging rows into a versioned table. Only the partitions they belong to are read or rewritten."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onblock.operators.joins import broadcast_limit, estimate_size_bytes, with_join_hint
from onblock.sources.versioned import (
    NULL_PARTITION,
    StagedChange,
    VersionedTable,
    partition_name,
)

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


def merge_into(
    table: VersionedTable,
    arriving: DataFrame,
    combine: MergeFn,
    marks: Mapping[str, Any] | None = None,
) -> None:
    """Overwrite affected partitions with ``combine(existing, arriving)``, in one commit with ``marks``.

    ``arriving`` is read more than once, so materialize or cache it if it is expensive to compute.
    """
    snapshot = table.snapshot()
    if affected_partitions := table.partitions_in(arriving):
        staged = table.stage(
            combine(
                table.read_folders(snapshot.folders_in(affected_partitions)), arriving
            )
        )
        table.commit(
            StagedChange(
                snapshot, staged, replaced=affected_partitions, marks=marks or {}
            )
        )


def upsert(
    table: VersionedTable,
    arriving: DataFrame,
    keys: Sequence[str],
    keep: Column | None = None,
) -> None:
    """Upsert ``arriving``, replacing existing rows with the same ``keys``, which must not be null.

    An incoming row that does not satisfy ``keep`` acts as a delete. The operation is idempotent.
    Partitions are rewritten in batches whose incoming keys fit within the broadcast limit, then
    committed together. Only partitions that exceed the limit on their own are shuffled.

    ``arriving`` is read more than once, so materialize or cache it if it is expensive to compute.
    """
    snapshot, staged = table.snapshot(), []
    key_bytes = _key_bytes_by_partition(table, arriving, keys)
    # If the keys omit the partition column, matching rows may be in any affected partition.
    max_batch_bytes = (
        broadcast_limit(table.spark)
        if table.partition_by in keys
        else sum(key_bytes.values())
    )
    for batch in _batch_by_size(key_bytes, max_batch_bytes):
        existing = table.read_folders(snapshot.folders_in(batch))
        changes = (
            arriving
            if len(batch) == len(key_bytes)
            else _filter_to_partitions(table, arriving, batch)
        )
        changed_keys = with_join_hint(
            changes.select(*keys), sum(key_bytes[partition] for partition in batch)
        )
        unchanged = existing.join(changed_keys, list(keys), "anti")
        upserts = changes if keep is None else changes.filter(keep)
        merged = unchanged.unionByName(
            table.rebalanced(upserts.select(*existing.columns))
        )
        staged += table.restage(merged)
    if key_bytes:
        table.commit(StagedChange(snapshot, staged, replaced=frozenset(key_bytes)))


def find_existing_matches(
    table: VersionedTable, arriving: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows in the affected partitions whose ``keys`` match an incoming row.

    Existing rows are not shuffled as long as the incoming keys fit within the broadcast limit.
    """
    return _matches_and_key_bytes(table, arriving, keys, ())[0]


def find_new_rows(
    table: VersionedTable,
    arriving: DataFrame,
    key: str,
    pruning_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the deduplicated incoming rows whose key is not yet in the table.

    Rows with the same key must be exact duplicates, with the same partition and values. This allows
    data skipping: a file is read only if its min/max ranges for the integer ``pruning_cols`` overlap
    those of the incoming rows.
    """
    existing, key_bytes = _matches_and_key_bytes(table, arriving, [key], pruning_cols)
    return arriving.dropDuplicates([key]).join(
        with_join_hint(existing.select(key), key_bytes), key, "anti"
    )


def append_new_rows(
    table: VersionedTable,
    arriving: DataFrame,
    key: str,
    pruning_cols: Sequence[str] = (),
) -> None:
    """Append the rows returned by `find_new_rows`. The operation is idempotent."""
    table.append(find_new_rows(table, arriving, key, pruning_cols))


def _key_bytes_by_partition(
    table: VersionedTable, arriving: DataFrame, keys: Sequence[str]
) -> dict[str, int]:
    by_partition = arriving.groupBy(table.partition_by or F.lit(""))
    sizes = by_partition.agg(estimate_size_bytes(arriving.select(*keys))).collect()
    return {partition_name(value): size for value, size in sizes}


def _filter_to_partitions(
    table: VersionedTable, df: DataFrame, partitions: Sequence[str]
) -> DataFrame:
    partition = F.coalesce(
        F.col(table.partition_by).cast("string"), F.lit(NULL_PARTITION)
    )
    return df.filter(partition.isin(*partitions))


def _batch_by_size(sizes: Mapping[str, int], max_bytes: int) -> list[list[str]]:
    """Group partitions into batches of at most ``max_bytes``, with all oversized ones in a final batch."""
    batches = [[]]
    oversized = []
    remaining_bytes = max_bytes
    for partition, size in sorted(sizes.items()):
        if size > max_bytes:
            oversized.append(partition)
            continue
        if size > remaining_bytes:
            batches.append([])
            remaining_bytes = max_bytes
        batches[-1].append(partition)
        remaining_bytes -= size
    return [batch for batch in (*batches, oversized) if batch]


def _matches_and_key_bytes(
    table: VersionedTable,
    arriving: DataFrame,
    keys: Sequence[str],
    pruning_cols: Sequence[str],
) -> tuple[DataFrame, int]:
    snapshot = table.snapshot()
    incoming_keys = arriving.select(*keys)
    if not snapshot.folders:
        return table.read(snapshot), 0
    partitions, key_bytes, *ranges = arriving.agg(
        F.collect_set(F.struct(table.partition_by or F.lit(""))),
        estimate_size_bytes(incoming_keys),
        *(F.array(F.min(name), F.max(name)) for name in pruning_cols),
    ).first()
    existing = table.read_folders(
        snapshot.folders_in({partition_name(value) for (value,) in partitions})
    )
    for name, bounds in zip(pruning_cols, ranges):
        existing = existing.filter(F.col(name).between(*bounds))
    return (
        existing.join(
            with_join_hint(incoming_keys.distinct(), key_bytes), list(keys), "semi"
        ),
        key_bytes,
    )
